"""Tests for the table store, topics, databases and text files."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketflow import session
from marketflow.plans.upkeep import compact_table
from marketflow.sources import databases, kafka
from marketflow.sources.databases import Database
from marketflow.sources.folders import Folder
from marketflow.sources.inputs import stream_messages
from marketflow.sources.store import Partitioning, Store
from marketflow.sources.topics import Topic
from marketflow.streaming.lines import forward_topic
from tests.support import list_data_files, collect_sorted_rows


def test_failed_write_leaves_all_tables_unchanged(spark, output_dir):
    store = Store(spark, output_dir)
    store.create(first=spark.range(2), second=spark.range(1))
    with pytest.raises(Exception, match="broken"), store.commit() as commit:
        commit.append("first", spark.range(2, 4))
        commit.replace("second", spark.range(1).where("raise_error('broken') IS NULL"))
        commit.counters["step"] = 1
    reopened = Store(spark, output_dir)
    assert (
        reopened.read("first").count(),
        reopened.read("second").count(),
        reopened.counter("step"),
    ) == (2, 1, 0)


def test_concurrent_writer_fails_without_overwriting_first_commit(spark, output_dir):
    first_writer = Store(spark, output_dir)
    second_writer = Store(spark, output_dir)
    first_writer.save("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.save("numbers", spark.range(5))
    assert Store(spark, output_dir).read("numbers").count() == 1


@pytest.mark.parametrize("renames", range(1, 7))
def test_commit_interrupted_between_renames_is_recovered_on_reopen(
    spark, output_dir, renames
):
    store = Store(spark, output_dir)
    original_publish = Folder.publish
    completed_renames = []
    store.create(
        {"numbers": Partitioning("tens", "id DIV 10")},
        numbers=spark.range(5, 25),
        log=spark.range(1),
    )

    def publish_or_interrupt(folder: Folder, draft: str, name: str) -> None:
        if len(completed_renames) == renames:
            raise InterruptedError
        completed_renames.append(original_publish(folder, draft, name))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        InterruptedError
    ), store.commit() as commit:
        patch.setattr(Folder, "publish", publish_or_interrupt)
        commit.replace_partitions("numbers", spark.range(19, 21))
        commit.append("log", spark.range(1, 2, numPartitions=1))
    reopened = Store(spark, output_dir)
    assert (
        reopened.read("log").count(),
        collect_sorted_rows(reopened.read("numbers"))[4:],
    ) == (2, [(9,), (19,), (20,)])


def test_upsert_rewrites_only_affected_partitions_as_plain_parquet(spark, output_dir):
    store = Store(spark, output_dir)
    store.create(
        {"numbers": Partitioning("tens", "id DIV 10")},
        numbers=spark.range(20).selectExpr("id", "0 AS batch"),
    )
    unaffected_files = list_data_files(output_dir, "numbers/tens=0")
    with store.commit() as commit:
        commit.upsert(
            "numbers", spark.range(19, 21).selectExpr("id", "1 AS batch"), ["id"]
        )
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/numbers")) == [
        (i, int(i >= 19), i // 10) for i in range(21)
    ]
    assert list_data_files(output_dir, "numbers/tens=0") == unaffected_files


def test_compaction_merges_files_in_selected_partitions(spark, output_dir):
    store = Store(spark, output_dir)
    for number in range(6):
        with store.commit() as commit:
            commit.append(
                "numbers",
                spark.range(number, number + 1),
                Partitioning("odd", "id % 2"),
            )
    compact_table(spark, output_dir, "numbers", where="id = 1")
    assert [
        len(list_data_files(output_dir, f"numbers/odd={odd}")) for odd in (0, 1)
    ] == [3, 1]
    assert Store(spark, output_dir).read("numbers").count() == 6


def test_save_does_not_overwrite_unmanaged_directory(spark, output_dir):
    Path(output_dir, "notes").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="no table"):
        Store(spark, output_dir).save("notes", spark.range(1))


def test_reading_missing_table_raises_unless_schema_is_given(spark, output_dir):
    assert Store(spark, output_dir).read("missing", if_absent="id INT").isEmpty()
    with pytest.raises(LookupError, match="no table missing"):
        Store(spark, output_dir).read("missing")


def test_csv_round_trip_is_lossless(spark, output_dir):
    texts = [
        "",
        None,
        " padded ",
        'a "quote", a comma',
        "two\nlines",
        "return\r",
        "back\\slash",
        "#hash",
        "note",
    ]
    rows = [(text, datetime(2024, 3, 10, 2, 30), 0.1 + 0.2) for text in texts]
    df = spark.createDataFrame(
        rows, "note STRING, moment TIMESTAMP_NTZ, price DOUBLE"
    ).coalesce(1)
    assert collect_sorted_rows(
        Store(spark, output_dir).save("export", df, form="csv")
    ) == collect_sorted_rows(df)


def test_publish_assigns_increasing_offsets_and_is_idempotent_per_label(
    spark, output_dir
):
    topic = Topic(spark, output_dir)
    assert topic.read().isEmpty()
    for label, id_range in (
        ("a", (10, 12)),
        ("none", (0, 0)),
        ("b", (-5, -3)),
        ("a", (50, 60)),
    ):
        topic.publish(
            spark.range(*id_range).selectExpr("id", "STRING(id) AS message"),
            "id",
            label,
        )
    assert [message for _, message in collect_sorted_rows(topic.read())] == [
        "10",
        "11",
        "-5",
        "-4",
    ]


def test_kafka_offsets_are_unique_and_preserve_per_partition_order(spark):
    records_df = spark.sql(
        "SELECT * FROM VALUES (0, 8L, 'c'), (1, 7L, 'b'), (0, 7L, 'a') AS t(`partition`, `offset`, v)"
    )
    messages_df = kafka.from_kafka_records(
        records_df.selectExpr(
            "*", "BINARY(v) AS value", "timestamp_seconds(60) AS `timestamp`"
        )
    )
    assert [row[1:] for row in collect_sorted_rows(messages_df)] == [
        (datetime(1970, 1, 1, 0, 1), text) for text in "abc"
    ]


def test_outgoing_records_are_keyed_by_ticker_and_ordered_by_offset(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    message_expr = "to_json(struct(STRING(id % 7) AS Ticker, id)) AS message"
    messages_df = spark.range(200).selectExpr("id AS msg_offset", message_expr)
    records_df = kafka.to_kafka_records(
        messages_df.orderBy(F.hash("message")).repartition(5)
    )
    records = records_df.selectExpr("*", "spark_partition_id() AS task").collect()
    for ticker in range(7):
        ticker_records = [record for record in records if record.key == str(ticker)]
        assert [json.loads(record.value)["id"] for record in ticker_records] == list(
            range(ticker, 200, 7)
        )
        assert len({record.task for record in ticker_records}) == 1
    assert len({record.task for record in records}) > 1


def test_forward_topic_sends_each_batch_once(spark, output_dir, monkeypatch):
    sent = []
    monkeypatch.setattr(
        kafka,
        "send",
        lambda batch_df, *destination: sent.append(
            (collect_sorted_rows(batch_df, "message"), destination)
        ),
    )
    for text in ("first", "second"):
        Topic.under(spark, output_dir, "ticks").publish(
            spark.sql(f"SELECT 1L AS id, '{text}' AS message"), "id"
        )
        forward_topic(spark, output_dir, "ticks", "broker")
    assert sent == [([(text,)], ("broker", "ticks")) for text in ("first", "second")]


def test_kafka_consumer_can_start_at_latest_offset(spark, setting, monkeypatch):
    monkeypatch.setattr(kafka, "read_topic", kafka.reader_options)
    for name, value in {
        kafka.SERVERS_CONF: "broker",
        kafka.STARTING_OFFSETS_CONF: "latest",
        kafka.BATCH_MESSAGES_CONF: "500",
    }.items():
        setting(name, value)
    options = stream_messages(spark, "unused", "ticks")
    assert (
        options.items()
        >= {
            "subscribe": "ticks",
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": "500",
        }.items()
    )


def test_partial_database_write_resumes_without_duplicates(spark):
    rows = [
        (-(2**62), "Ünï  ", datetime(2024, 3, 10, 2, 30), 0.1),
        (5, None, None, None),
        (2**62, "", None, 1e300),
    ]
    df = spark.createDataFrame(
        rows, "id BIGINT, ticker STRING, bar_time TIMESTAMP_NTZ, price DOUBLE"
    ).coalesce(1)
    database = Database.from_settings(spark)
    for batch_df in (df.where("id = 5"), df, df):
        database.create_table("bars", df, "id")
        database.insert_absent("bars", batch_df, "id")
    assert collect_sorted_rows(database.read("bars", "id")) == rows


def test_cluster_requires_shared_database(spark, monkeypatch):
    monkeypatch.setattr(databases, "is_single_process", lambda _spark: False)
    with pytest.raises(ValueError, match=databases.URL_CONF):
        Database.from_settings(spark)


def test_intermediate_data_is_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(Store.for_job(spark, "job", None).root).is_relative_to(checkpoint_dir)
    assert all(
        checkpoint_dir in file
        for file in session.checkpoint(spark.range(3)).inputFiles()
    )
