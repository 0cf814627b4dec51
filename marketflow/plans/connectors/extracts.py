"""Publish table snapshots or incremental extracts as connector envelopes, to topics named `<prefix><table>`."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketflow.functions.text import quoted_name
from marketflow.operators.records import with_envelope
from marketflow.operators.transforms import NINE_HOURS_MILLIS, build_chain
from marketflow.sources.databases import Database
from marketflow.sources.store import Store
from marketflow.sources.topics import Topic

DATE_SHIFT_CHAIN = (
    {"type": "subtract_millis", "field": "date", "amount": NINE_HOURS_MILLIS},
)


def snapshot_tables(
    read_table: Callable[[str, str], DataFrame],
    tables: Mapping[str, str],
    store: Store,
    topic_prefix: str,
    chain: Sequence[Mapping] = (),
    label: str | None = None,
) -> dict[str, DataFrame]:
    """Apply a transform chain and publish a full snapshot of `tables`, a mapping of table name to integer key column.

    `read_table` is called with a table's name and key. Returns each table's published rows with their `message`.
    Passing a `label` makes publishing idempotent.
    """
    transform = build_chain(chain)
    return {
        table: _publish_rows(
            transform(read_table(table, key)),
            table,
            key,
            Topic.of(store, topic_prefix + table),
            label,
        )
        for table, key in tables.items()
    }


def extract_new_rows(
    source_df: DataFrame,
    table: str,
    key: str,
    column: str,
    store: Store,
    topic_prefix: str,
) -> DataFrame:
    """Publish rows whose incrementing `column` exceeds the high-water mark, then advance the mark to their maximum.

    Returns the published rows with `message`, `run_no` and `mark_after` (the new high-water mark). A run interrupted
    before committing its mark is recovered from the messages it already wrote.
    """
    state_table = f"{table}_mark"
    incrementing_column = col(quoted_name(column))
    data_type = source_df.schema[column].dataType
    high_water_mark = (
        store.read(state_table).first()["mark"] if state_table in store else None
    )
    new_rows_df = (
        source_df
        if high_water_mark is None
        else source_df.where(incrementing_column > lit(high_water_mark).cast(data_type))
    )
    run_no = store.counter(state_table) + 1
    published_df = _publish_rows(
        new_rows_df, table, key, Topic.of(store, topic_prefix + table), f"run-{run_no}"
    )
    high_water_mark = (
        published_df.select(F.max(incrementing_column).cast("string")).first()[0]
        or high_water_mark
    )
    with store.commit() as commit:
        commit.counters[state_table] = run_no
        commit.replace(
            state_table,
            store.spark.sql("SELECT STRING(:mark) AS mark", {"mark": high_water_mark}),
        )
    return published_df.withColumns(
        {"run_no": lit(run_no), "mark_after": lit(high_water_mark).cast(data_type)}
    )


def database_snapshot(
    spark: SparkSession,
    output_dir: str,
    tables: Mapping[str, str],
    topic_prefix: str,
    url: str | None = None,
    chain: Sequence[Mapping] = DATE_SHIFT_CHAIN,
) -> None:
    """Snapshot database tables (e.g. `{"dim_date": "date_id"}`) to topics, shifting `date` back 9 hours by default."""
    snapshot_tables(
        Database.from_settings(spark, url).read,
        tables,
        Store(spark, output_dir),
        topic_prefix,
        chain,
    )


def database_increment(
    spark: SparkSession,
    output_dir: str,
    table: str,
    key: str,
    column: str,
    topic_prefix: str,
    url: str | None = None,
) -> DataFrame:
    """Publish the rows added to a database table since the last run. The filter is pushed down to the database."""
    source_df = Database.from_settings(spark, url).read(table, key)
    return extract_new_rows(
        source_df, table, key, column, Store(spark, output_dir), topic_prefix
    )


def _publish_rows(
    df: DataFrame, table: str, key: str, topic: Topic, label: str | None = None
) -> DataFrame:
    return topic.publish(with_envelope(df, table, key), key, label)
