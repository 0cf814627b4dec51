"""Plain-text streaming jobs: topic audit logs, consumer groups, and relays between files and topics."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.functions.text import replace_newlines
from marketflow.operators.frames import bounds
from marketflow.sources import kafka
from marketflow.sources.inputs import (
    RECORD_TOPIC,
    TICK_TOPIC,
    read_table,
    stream_messages,
)
from marketflow.sources.store import Commit, Store
from marketflow.sources.topics import Topic
from marketflow.streaming.runner import consume, start, await_termination


def topic_audit_log_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    topic: str = RECORD_TOPIC,
) -> DataFrame:
    """Write every message in a topic to the `audit_log` text files, one line per message.

    Returns `audit_index`, which maps each line to its offset.
    """
    store = Store.for_job(spark, "topic_audit_log_stream", output_dir)

    def write_lines(commit: Commit, batch_df: DataFrame) -> None:
        line_expr = replace_newlines(
            "concat('Received message: ', coalesce(message, 'null'))"
        )
        lines_df = commit.cache(
            batch_df.selectExpr("msg_offset", f"{line_expr} AS line")
        )
        commit.append("audit_log", lines_df.select("line"), form="text")
        commit.append("audit_index", lines_df)

    consume(stream_messages(spark, data_dir, topic), store, "audit", write_lines, every)
    return store.read("audit_index", if_absent="msg_offset BIGINT, line STRING")


def relay_line_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream a directory of text files and relay their lines unchanged through a file-backed topic to output files.

    Returns each distinct `line` in the output files with its count as `copies`.
    """
    store = Store.for_job(spark, "relay_line_files", output_dir)
    topic_path = f"{store.root}/topics/lines"
    output_path = f"{store.root}/lines"
    lines_df = spark.readStream.text(input_dir).selectExpr("value AS message")
    source_query = start(
        lines_df.writeStream.format("parquet").option("path", topic_path),
        store,
        "line_source",
        every,
    )
    try:
        if every is None:
            await_termination(source_query, "line_source")
        messages_df = spark.readStream.schema(lines_df.schema).parquet(topic_path)
        sink_query = start(
            messages_df.writeStream.format("text").option("path", output_path),
            store,
            "line_sink",
            every,
        )
        await_termination(sink_query, "line_sink")
    finally:
        source_query.stop()
    return spark.read.text(output_path).groupBy("value").count().toDF("line", "copies")


def forward_topic(
    spark: SparkSession,
    output_dir: str,
    topic: str,
    servers: str,
    every: str | None = None,
) -> None:
    """Forward the messages a job has published under `output_dir` to the Kafka topic of the same name.

    Ticks are keyed by ticker and sent in order, which downstream late-tick filtering relies on. Progress is tracked
    in a separate store, so the publishing job can run concurrently.
    """
    messages_df = Topic.under(spark, output_dir, topic).stream()
    store = Store(spark, f"{output_dir}/forwarded/{topic}")
    consume(
        messages_df,
        store,
        "forward",
        lambda _commit, batch_df: kafka.send(batch_df, servers, topic),
        every,
    )


def join_consumer_group(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    group: str,
    start_at: str,
    topic: str = TICK_TOPIC,
) -> Store:
    """Initialize a new consumer group at the `earliest` or `latest` offset and return the group's store."""
    if start_at not in ("earliest", "latest"):
        raise ValueError("A group starts at the earliest or the latest offset.")
    store = Store(spark, f"{output_dir}/{group}")
    if not store.counter("joined"):
        with store.commit() as commit:
            commit.counters["joined"] = 1
            if start_at == "latest" and not spark.conf.get(kafka.SERVERS_CONF, None):
                commit.counters["joined_after"] = bounds(
                    read_table(spark, data_dir, topic), "msg_offset"
                )[1]
    return store


def consume_as_group(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    group: str,
    start_at: str = "earliest",
    every: str | None = None,
    topic: str = TICK_TOPIC,
) -> DataFrame:
    """Append a topic's messages to a consumer group's `messages` table, tagged with the `run_no` that consumed them.

    A new group starts at the `earliest` or `latest` offset. Later runs resume from its stored offset, even if it has
    not consumed anything yet. Groups are independent: each has its own store at `<output_dir>/<group>`.
    """
    store = join_consumer_group(spark, data_dir, output_dir, group, start_at, topic)
    with store.commit() as commit:
        run_no = commit.counters["runs"] = store.counter("runs") + 1
    servers = spark.conf.get(kafka.SERVERS_CONF, None)
    messages_df = (
        kafka.read_topic(spark, servers, topic, start_at)
        if servers
        else stream_messages(spark, data_dir, topic)
    )
    if store.counter("joined_after", None) is not None:
        messages_df = messages_df.where(
            f"msg_offset > {store.counter('joined_after')}L"
        )

    def append_messages(commit: Commit, batch_df: DataFrame) -> None:
        commit.append(
            "messages",
            batch_df.selectExpr("msg_offset", f"{run_no} AS run_no", "message"),
        )

    consume(messages_df, store, "group", append_messages, every)
    return store.read(
        "messages", if_absent="msg_offset BIGINT, run_no INT, message STRING"
    )
