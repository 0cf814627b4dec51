"""Raw bars from the quote vendor: daily bars have a date, intraday bars a timestamp."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketflow.functions.numbers import is_finite
from marketflow.functions.times import time_literal
from marketflow.operators.frames import aggregate
from marketflow.operators.skew import lookup_join
from marketflow.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS

# Ordered from coarsest to finest.
INTRADAY_TIMEFRAMES = ("1h", "15m", "5m", "1m")


def normalise_quote_times(quotes: DataFrame) -> DataFrame:
    """Normalise quotes to a single `bar_time` column, falling back to midnight of `bar_date`."""
    bar_time = "coalesce(bar_time, CAST(bar_date AS TIMESTAMP_NTZ)) AS bar_time"
    return quotes.selectExpr(
        "quote_id", "ticker", "timeframe", bar_time, *BAR_VALUE_COLUMNS
    )


def filter_due_quotes(
    quotes: DataFrame,
    start_times: DataFrame,
    timeframes: Sequence[str],
    end: date | datetime,
) -> DataFrame:
    """Return the distinct, complete quotes in `timeframes` from each ticker's `start` up to but excluding `end`."""
    predicate = " AND ".join(
        [
            *map(is_finite, PRICE_COLUMNS),
            "volume IS NOT NULL",
            f"bar_time < {time_literal(end)}",
        ]
    )
    valid_quotes = (
        normalise_quote_times(quotes)
        .where(col("timeframe").isin(*timeframes))
        .where(predicate)
    )
    return (
        lookup_join(valid_quotes, start_times, "ticker", "inner")
        .where("bar_time >= start")
        .drop("start")
        .distinct()
    )


def finest_latest_times(published: DataFrame) -> DataFrame:
    """Return each ticker's watermark after a poll: the latest time of its finest timeframe, overriding coarser ones."""
    timeframe_rank = f"array_position(array{INTRADAY_TIMEFRAMES}, timeframe)"
    latest = aggregate(published, ["ticker", "timeframe"], latest="max(bar_time)")
    return aggregate(
        latest, ["ticker"], last_processed_time=f"max_by(latest, {timeframe_rank})"
    )
