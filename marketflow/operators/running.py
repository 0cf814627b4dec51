"""Running high-water marks for distinguishing new ticks from late and replayed ones."""

from pyspark.sql import DataFrame

from marketflow.operators.frames import aggregate, bounds, with_columns
from marketflow.operators.skew import broadcast_if_small, find_skewed_keys, lookup_join
from marketflow.session import block_rows, checkpoint

# Average number of slices per block of rows, which leaves headroom for dense ranges.
_SLICES_PER_BLOCK = 16


def with_watermarks(ticks: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add `mark_before` and `accepted` to ticks that have a ticker, a timestamp and a unique `msg_offset`.

    `mark_before` is the maximum of the ticker's `last_processed_time` in `watermarks` and the timestamps of its
    preceding ticks. A tick is accepted if it is strictly later: given 1, 3, 2, 3, 5, only 1, the first 3 and 5 are.
    """
    joined = lookup_join(
        with_previous_max(ticks, "ticker", "msg_offset", "bar_time"),
        watermarks,
        "ticker",
    )
    watermarked = joined.selectExpr(
        *ticks.columns, "greatest(previous_max, last_processed_time) AS mark_before"
    )
    return watermarked.selectExpr(
        "*", "coalesce(bar_time > mark_before, true) AS accepted"
    )


def with_previous_max(
    df: DataFrame, key: str, order_col: str, value_col: str
) -> DataFrame:
    """Add `previous_max`: the maximum `value_col` over the key's preceding rows, by the unique integer `order_col`.

    Skewed keys are split into slices of `order_col` and scanned in parallel. The maximum carried into each slice
    is computed recursively from the per-slice maxima.
    """
    skewed_keys = find_skewed_keys(df, key)
    unskewed_df, skewed_df = skewed_keys.split(df) if skewed_keys else (df, None)
    unskewed_result = with_columns(
        unskewed_df, previous_max=_previous_max_sql(value_col, key, order_col)
    )
    if skewed_df is None:
        return unskewed_result
    slice_sql, slices = _compute_slices(
        skewed_df, key, order_col, value_col, skewed_keys.most_rows
    )
    prefix_maxima = with_previous_max(slices, key, "position", "peak").selectExpr(
        key, "position AS slice", "previous_max AS inherited"
    )
    sliced = with_columns(skewed_df, slice=slice_sql).join(
        broadcast_if_small(prefix_maxima), [key, "slice"]
    )
    slice_max_sql = _previous_max_sql(value_col, f"{key}, slice", order_col)
    return unskewed_result.unionByName(
        sliced.selectExpr(
            *df.columns, f"greatest(inherited, {slice_max_sql}) AS previous_max"
        )
    )


def _compute_slices(
    df: DataFrame, key: str, order_col: str, value_col: str, max_rows: int
) -> tuple[str, DataFrame]:
    """Return the SQL expression for a row's slice, and each slice's `position` and maximum value (`peak`) per key.

    `order_col` may have arbitrary gaps, so the slices are narrowed until the largest one's row count fits a block.
    """
    block_size = block_rows(df.sparkSession)
    low, high = bounds(df, order_col)
    width = high - low + 1
    while True:
        width = max(width * block_size // (max_rows * _SLICES_PER_BLOCK), block_size)
        slice_sql = f"{order_col} DIV {width}L"
        sliced = with_columns(df, position=slice_sql)
        slices = checkpoint(
            aggregate(
                sliced, [key, "position"], peak=f"max({value_col})", size="count(*)"
            )
        )
        _, max_rows = bounds(slices, "size")
        if max_rows <= block_size or width == block_size:
            return slice_sql, slices


def _previous_max_sql(value_col: str, partition_by: str, order_by: str) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"max({value_col}) OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"
