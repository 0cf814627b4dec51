"""Batch and streaming readers for the input tables in a data directory.

Each table is a Parquet file or directory named `<name>.parquet`. If it is missing, readers fall back to a stored
table or topic of the same name, so jobs can be chained by using one job's output directory as another's input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from marketflow.schemas import INPUT_SCHEMAS, MESSAGE_SCHEMA
from marketflow.sources import kafka
from marketflow.sources.folders import Folder
from marketflow.sources.store import Store
from marketflow.sources.topics import Topic, with_arrival_time

TICK_TOPIC = "tick_messages"
RECORD_TOPIC = "date_records"


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, or any topic. A missing `optional` table is read as empty."""
    schema = INPUT_SCHEMAS.get(name, MESSAGE_SCHEMA)
    folder = Folder(spark, data_dir)
    if folder.has(f"{name}.parquet"):
        return spark.read.schema(schema).parquet(folder.path(f"{name}.parquet"))
    if (topic := Topic.under(spark, data_dir, name)).exists():
        return with_arrival_time(topic.read())
    stored_table = Store(spark, data_dir).read(
        name, if_absent=schema if optional else None
    )
    return stored_table.select(StructType.fromDDL(schema).names)


def read_bars(
    spark: SparkSession, data_dir: str, timeframe: str | None = None
) -> DataFrame:
    """Read the staged bars, optionally filtered by timeframe."""
    bars = read_table(spark, data_dir, "stock_data")
    return bars if timeframe is None else bars.where(col("timeframe") == timeframe)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the Parquet files of an input table as a stream.

    Each micro-batch includes all files added since the previous one, so file order within a batch is irrelevant.
    Jobs use the sequence column to order each batch and to split large ones.
    """
    relative_path = f"{name}.parquet"
    # The streaming file source only accepts directories and globs, so pass a single file as a glob.
    pattern = (
        f"{{{relative_path}}}"
        if Folder(spark, data_dir).is_file(relative_path)
        else relative_path
    )
    return spark.readStream.schema(schema or INPUT_SCHEMAS[name]).parquet(
        f"{data_dir}/{pattern}"
    )


def stream_messages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a topic from Kafka if brokers are configured, otherwise from the data directory."""
    if bootstrap_servers := spark.conf.get(kafka.SERVERS_CONF, None):
        return kafka.read_topic(
            spark,
            bootstrap_servers,
            name,
            spark.conf.get(kafka.STARTING_OFFSETS_CONF, "earliest"),
        )
    if Folder(spark, data_dir).has(f"{name}.parquet"):
        return stream_table(spark, data_dir, name, MESSAGE_SCHEMA)
    if (topic := Topic.under(spark, data_dir, name)).exists():
        return with_arrival_time(topic.stream())
    raise LookupError(f"There is no topic {name} in {data_dir}.")


def stream_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tick message topic."""
    return stream_messages(spark, data_dir, TICK_TOPIC)
