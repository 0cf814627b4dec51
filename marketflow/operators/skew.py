"""Table size estimation, skew detection, repartitioning and skew-resistant joins."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from marketflow.functions.text import quoted_name
from marketflow.operators.frames import unique_column_name
from marketflow.session import block_rows, get_broadcast_bytes, get_parallelism

# Maximum number of skewed keys to inline in a query plan.
MAX_LISTED_KEYS = 1000

# Memory overhead per row, excluding its values.
_ROW_OVERHEAD_BYTES = 48

# Minimum compressed input size that justifies a separate task.
_MIN_TASK_BYTES = 256 * 1024

# Compute-intensive keys vary in cost, so use more tasks than cores to balance the load.
_TASKS_PER_CORE = 3

# Number of size classes for keys of known size, and the size ratio between consecutive classes.
_SIZE_CLASSES, _SIZE_RATIO = 4, 4


class SkewedKeys(NamedTuple):
    """A `condition` matching keys with more than one block of rows, and the row count of the largest key."""

    condition: Column
    most_rows: int

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into (unskewed, skewed) DataFrames."""
        return rows.where(~self.condition), rows.where(self.condition)


def find_skewed_keys(
    rows: DataFrame, key: str, size: int | None = None
) -> SkewedKeys | None:
    """Return the keys with more than `size` rows (default: one block), or None. Keys must be non-null.

    If there are too many skewed keys to list, all keys are treated as skewed, which is still correct for any key.
    """
    key_counts = _collect_top_skewed_keys(rows.groupBy(key).count(), size)
    if not key_counts:
        return None
    condition = (
        col(key).isin(list(key_counts))
        if len(key_counts) < MAX_LISTED_KEYS
        else lit(True)
    )
    return SkewedKeys(condition, max(key_counts.values()))


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    small: bool | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with at most one row per key, using an inner, left or left-semi join.

    Broadcast the table if `fits_broadcast` allows, otherwise fall back to `salted_join`. Pass `small` to reuse the
    result of an earlier size check.
    """
    if fits_broadcast(lookup_df) if small is None else small:
        return rows.join(broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, key, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    sizes: str | None = None,
) -> DataFrame:
    """Join like `lookup_join`, but shuffle both sides, for lookup tables that grow with the data.

    Rows with skewed or null keys are salted by source partition ID to preserve their existing distribution. Skewed
    keys beyond `MAX_LISTED_KEYS` are left to Spark's skew join optimization. `sizes` can name a lookup column with
    approximate row counts per key, which avoids counting `rows`; that column is excluded from the result.
    """
    counts = (
        rows.groupBy(key).count()
        if sizes is None
        else lookup_df.select(key, col(sizes).alias("count"))
    )
    needs_salt = col(key).isNull() | col(key).isin(
        list(_collect_top_skewed_keys(counts))
    )
    num_salts = when(needs_salt, get_parallelism(rows.sparkSession)).otherwise(1)
    salt_col = unique_column_name(lookup_df, unique_column_name(rows, "salt"))
    salted = rows.withColumn(salt_col, spark_partition_id() % num_salts)
    replicated = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(
        replicated if sizes is None else replicated.drop(sizes), [key, salt_col], how
    ).drop(salt_col)


def repartition_scan(df: DataFrame, unique_col: str) -> DataFrame:
    """Repartition a scan before expensive work, but only if it has so few splits that most cores would be idle."""
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _MIN_TASK_BYTES,
    )
    return (
        df.repartition(num_tasks, unique_col)
        if num_tasks > 2 and num_tasks > 2 * df.rdd.getNumPartitions()
        else df
    )


def repartition_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Hash-partition by key so Spark doesn't coalesce small but compute-intensive groups, such as models to train."""
    return rows.repartition(get_parallelism(rows.sparkSession, _TASKS_PER_CORE), *key)


def repartition_largest_first(
    rows: DataFrame, key: Sequence[str], size: str, max_size: int
) -> DataFrame:
    """Like `repartition_by_key`, but schedule the largest keys first. `size` ranges up to roughly `max_size`."""
    tasks_per_class = (
        get_parallelism(rows.sparkSession, _TASKS_PER_CORE * _SIZE_CLASSES)
        // _SIZE_CLASSES
    )
    size_class = expr(
        f"least(greatest(floor(log({_SIZE_RATIO}, {max_size} / {size})), 0), {_SIZE_CLASSES - 1})"
    )
    return rows.repartitionById(
        tasks_per_class * _SIZE_CLASSES,
        (size_class * tasks_per_class + pmod(F.hash(*key), tasks_per_class)).cast(
            "int"
        ),
    )


def repartition_by_block(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition by key and `block`. Hash collisions would overload some tasks and leave others empty."""
    return rows.repartitionByRange(
        get_parallelism(rows.sparkSession, _TASKS_PER_CORE), *key, "block"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `fits_broadcast` allows. Intended for joins with evenly distributed keys."""
    return broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a table's measured in-memory size is within the broadcast limit. File size is not a safe proxy."""
    return df.selectExpr(memory_size_sql(df)).first()[0] <= get_broadcast_bytes(
        df.sparkSession
    )


def memory_size_sql(df: DataFrame) -> str:
    """Return a SQL aggregate for a table's in-memory size. Nested values count as twice their length as strings."""
    sizes = [f"{_ROW_OVERHEAD_BYTES + 8 * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            sizes.append(f"coalesce(octet_length({quoted_name(name)}), 0)")
        elif "<" in dtype:
            sizes.append(f"coalesce(2L * octet_length(STRING({quoted_name(name)})), 0)")
    return f"coalesce(sum({' + '.join(sizes)}), 0)"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate from the input files without running a job; very large if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _collect_top_skewed_keys(counts: DataFrame, size: int | None = None) -> dict:
    skewed_counts = counts.where(f"count > {size or block_rows(counts.sparkSession)}")
    return dict(skewed_counts.orderBy(desc("count")).limit(MAX_LISTED_KEYS).collect())
