"""Replicate a table downstream from the connector envelopes of its snapshot."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators.records import parse_envelope_payloads
from marketflow.operators.transforms import NINE_HOURS_MILLIS
from marketflow.plans.connectors.extracts import snapshot_tables
from marketflow.sources.inputs import read_table, stream_messages
from marketflow.sources.store import Commit, Store
from marketflow.streaming.runner import consume


def connector_table_replication(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "market_trades",
    topic_prefix: str = "warehouse-",
    time_field: str = "transaction_time",
    amount: int = NINE_HOURS_MILLIS,
) -> DataFrame:
    """Replicate a table through a snapshot topic, shifting `time_field` back by `amount` milliseconds.

    The table's first column must be its integer key. A restart resumes the in-progress snapshot.
    """
    store = Store.for_job(spark, "connector_table_replication", output_dir)
    source_df = read_table(spark, data_dir, table)
    chain = [{"type": "subtract_millis", "field": time_field, "amount": amount}]
    snapshot_tables(
        lambda *_: source_df,
        {table: source_df.columns[0]},
        store,
        topic_prefix,
        chain,
        label="snapshot",
    )
    envelope_sink_stream(spark, store.root, store.root, topic_prefix + table, table)
    return Store(spark, store.root).read(table, if_absent=source_df.schema.toDDL())


def envelope_sink_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    topic: str,
    table: str,
    every: str | None = None,
) -> None:
    """Append a topic's envelope payloads to a table, deriving its schema solely from the envelope schemas."""

    def append_batch(commit: Commit, batch_df: DataFrame) -> None:
        if (payloads_df := parse_envelope_payloads(batch_df)) is not None:
            commit.append(table, payloads_df)

    consume(
        stream_messages(spark, data_dir, topic),
        Store(spark, output_dir),
        f"{table}_sink",
        append_batch,
        every,
    )
