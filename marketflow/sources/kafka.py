"""Kafka source and sink. Requires Spark's Kafka connector on the classpath."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.functions.times import utc_time
from marketflow.schemas import IN_ORDER

SERVERS_CONF = "spark.marketflow.kafka.servers"
STARTING_OFFSETS_CONF = "spark.marketflow.kafka.start"
BATCH_MESSAGES_CONF = "spark.marketflow.kafka.batchMessages"

_MAX_PARTITIONS = 1 << 16

# Producer settings: compression, batch size in bytes, linger time, and idempotent retries to preserve ordering.
_PRODUCER_OPTIONS = {
    "kafka.compression.type": "gzip",
    "kafka.batch.size": 16384,
    "kafka.linger.ms": 10,
    "kafka.retries": 5,
    "kafka.enable.idempotence": "true",
}


def read_topic(
    spark: SparkSession, servers: str, topic: str, start: str = "earliest"
) -> DataFrame:
    """Stream a topic as `msg_offset`, `received_at` and `message`. `start` is ignored once a checkpoint exists."""
    return from_kafka_records(
        spark.readStream.format("kafka")
        .options(**reader_options(spark, servers, topic, start))
        .load()
    )


def reader_options(spark: SparkSession, servers: str, topic: str, start: str) -> dict:
    """Build the options for Spark's Kafka source."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": start,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    if max_offsets := spark.conf.get(BATCH_MESSAGES_CONF, None):
        options["maxOffsetsPerTrigger"] = max_offsets
    return options


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with offsets that are unique across the topic and ordered per partition.

    Kafka does not guarantee ordering across partitions, so per-ticker ordering requires the producer to key by ticker.
    """
    return records_df.selectExpr(
        f"`offset` * {_MAX_PARTITIONS} + `partition` AS msg_offset",
        f"{utc_time('`timestamp`')} AS received_at",
        "CAST(value AS STRING) AS message",
    ).withMetadata("msg_offset", {IN_ORDER: True})


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keyed and partitioned by ticker and sorted by offset within each partition.

    Messages without a ticker get a null key and are distributed across partitions with no ordering guarantee.
    """
    keyed_df = messages_df.selectExpr(
        "get_json_object(message, '$.Ticker') AS key", "message AS value", "msg_offset"
    )
    salted_df = keyed_df.selectExpr(
        "*", "IF(key IS NULL, msg_offset, 0) AS lane"
    ).repartition("key", "lane")
    return salted_df.sortWithinPartitions("msg_offset").select("key", "value")


def send(messages_df: DataFrame, servers: str, topic: str) -> None:
    """Send a batch of messages to a topic with at-least-once delivery and per-ticker ordering."""
    options = {"kafka.bootstrap.servers": servers, "topic": topic, **_PRODUCER_OPTIONS}
    to_kafka_records(messages_df).write.format("kafka").options(**options).save()
