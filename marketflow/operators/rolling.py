"""Moving averages, differences and sliding windows over a series."""

from collections.abc import Sequence
from math import gcd

from marketflow.operators.series import BLOCK_WINDOW, Series

# Window sizes, in rows, of the short and long moving averages.
MOVING_AVERAGE_SPANS = (30, 90)
AVERAGE_LOOKBACK = max(MOVING_AVERAGE_SPANS) - 1


def with_moving_averages(
    series: Series,
    spans: Sequence[int] = MOVING_AVERAGE_SPANS,
    full_windows: bool = False,
) -> Series:
    """Add `ma<span>`: the mean of the non-null close prices in the last `span` rows.

    With `full_windows`, the mean is null unless the window has `span` non-null closes. Spark recomputes a sliding
    frame for every row, so only a frame of `gcd(*spans)` rows is summed, and longer windows add up its lagged sums.
    """
    step = gcd(*spans)
    partial_sums = series.with_columns(
        step_sum=f"coalesce(sum(close_price) OVER ({BLOCK_WINDOW} ROWS {step - 1} PRECEDING), 0)",
        closes_so_far=f"count(close_price) OVER ({BLOCK_WINDOW} ROWS UNBOUNDED PRECEDING)",
    )
    averages = {}
    for span in spans:
        lagged_sums = [
            f"lag(step_sum, {offset}, 0D) OVER ({BLOCK_WINDOW})"
            for offset in range(step, span, step)
        ]
        total = " + ".join(["step_sum", *lagged_sums])
        count = f"closes_so_far - lag(closes_so_far, {span}, 0L) OVER ({BLOCK_WINDOW})"
        averages[f"ma{span}"] = (
            f"IF({count} >= {span if full_windows else 1}, ({total}) / ({count}), NULL)"
        )
    return partial_sums.with_columns(**averages).transform(
        lambda df: df.drop("step_sum", "closes_so_far")
    )


def with_differences(series: Series) -> Series:
    """Add `previous_time` and `close_diff`, the change from the previous row's close."""
    return series.with_columns(
        previous_time=f"lag(bar_time) OVER ({BLOCK_WINDOW})",
        close_diff=f"close_price - lag(close_price) OVER ({BLOCK_WINDOW})",
    )


def with_lag_arrays(series: Series, num_lags: int, **columns: str) -> Series:
    """For each `name=column` pair, add an array of the column's values in the previous `num_lags` rows, oldest first."""
    frame = f"OVER ({BLOCK_WINDOW} ROWS BETWEEN {num_lags} PRECEDING AND 1 PRECEDING)"
    return series.with_columns(
        **{name: f"collect_list({column}) {frame}" for name, column in columns.items()}
    )
