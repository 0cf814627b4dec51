"""Skew-aware row numbering within keys of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketflow.operators.frames import aggregate
from marketflow.operators.skew import find_skewed_keys
from marketflow.session import checkpoint, get_parallelism


def with_row_numbers(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Add `place`, the 1-based row number per key in ascending order of `order_cols`, which must have no ties.

    Skewed keys are range-partitioned, ranked within each partition, and offset by the row count of earlier partitions.
    """
    order_by = ", ".join(order_cols)
    skewed_keys = find_skewed_keys(df, key)
    unskewed_df, skewed_df = skewed_keys.split(df) if skewed_keys else (df, None)
    ranked = unskewed_df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS place"
    )
    if skewed_df is None:
        return ranked
    # Range boundaries come from a random sample, so checkpoint to keep them consistent across both uses.
    repartitioned = skewed_df.repartitionByRange(
        get_parallelism(df.sparkSession), key, *order_cols
    )
    ranged = checkpoint(
        repartitioned.selectExpr("*", "spark_partition_id() AS range_no")
    )
    offsets = aggregate(ranged, [key, "range_no"], size="count(*)").selectExpr(
        key,
        "range_no",
        f"sum(size) OVER (PARTITION BY {key} ORDER BY range_no) - size AS earlier",
    )
    rank_sql = f"INT(earlier + row_number() OVER (PARTITION BY {key}, range_no ORDER BY {order_by})) AS place"
    return ranked.unionByName(
        ranged.join(offsets, [key, "range_no"]).selectExpr(*df.columns, rank_sql)
    )
