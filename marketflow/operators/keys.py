"""Key-based operations: deduplication, and matching a batch against a stored table.

Keys list their time or id column first. Sorts then mostly compare a single number, and stored files are ordered by
the column in which a batch spans a narrow range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from marketflow.operators.skew import (
    broadcast_if_small,
    find_skewed_keys,
    memory_size_sql,
)
from marketflow.session import get_broadcast_bytes


def deduplicate_by_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Keep the first row per key according to `order_by`, such as `bar_id` or `msg_offset DESC`.

    Spark applies the rank limit in every task before the shuffle, so even a heavily duplicated key shuffles only one
    row per task.
    """
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by}) AS copy_no",
    )
    return ranked.where("copy_no = 1").drop("copy_no")


def deduplicate_by_ticker_time(
    df: DataFrame,
    time_col: str,
    order_by: str,
    partition_cols: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Keep the first row per ticker and `time_col`, partitioned by `partition_cols` to avoid a downstream shuffle.

    The calendar must bound each group's distinct times, e.g. a ticker's dates or its times within one day. Only skewed
    tickers can have enough duplicates to exceed that bound, so only they are deduplicated in an extra shuffle.
    """
    if skewed_tickers := find_skewed_keys(df, "ticker"):
        non_skewed, skewed = skewed_tickers.split(df)
        df = non_skewed.unionByName(
            deduplicate_by_key(skewed, [time_col, "ticker"], order_by)
        )
    return deduplicate_by_key(
        df.repartition(*partition_cols), [*partition_cols, time_col], order_by
    )


def prefilter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter a large table, without shuffling it, to a superset of the rows that match the batch's keys.

    The batch's range on the first key column is pushed down to the scan for data skipping. If the measured size of the
    batch's keys is within the broadcast threshold, a broadcast semi join filters the remaining rows.
    """
    keys, leading_col = batch.select(*key), key[0]
    stats_exprs = (
        f"STRING(min({leading_col}))",
        f"STRING(max({leading_col}))",
        memory_size_sql(keys),
    )
    low, high, size_bytes = keys.selectExpr(*stats_exprs).first()
    data_type = keys.schema[leading_col].dataType.simpleString()
    in_range = stored.where(
        col(leading_col).between(lit(low).cast(data_type), lit(high).cast(data_type))
    )
    if size_bytes > get_broadcast_bytes(batch.sparkSession):
        return in_range
    return in_range.join(broadcast(keys), list(key), "left_semi")


def find_new_rows(batch: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the batch rows whose key is not yet in the stored table."""
    return batch.join(
        prefilter_by_batch_keys(stored.select(*key), batch, key).distinct(),
        list(key),
        "left_anti",
    )


def upsert_rows(
    existing: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `existing` by key. Both must have at most one row per key."""
    return existing.join(
        broadcast_if_small(updates.select(*key)), list(key), "left_anti"
    ).unionByName(updates)


def cluster_by(df: DataFrame, *columns: str) -> DataFrame:
    """Sort rows across and within files, so that Parquet statistics on the leading columns enable data skipping."""
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)
