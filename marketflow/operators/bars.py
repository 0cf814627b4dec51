"""Deduplication, selection and resampling of price bars."""

from collections.abc import Mapping
from datetime import date
from math import gcd

from pyspark.sql import DataFrame

from marketflow.functions.times import period_start, time_literal
from marketflow.operators.frames import aggregate, with_columns
from marketflow.operators.keys import deduplicate_by_key, deduplicate_by_ticker_time
from marketflow.operators.skew import lookup_join
from marketflow.schemas import BAR_VALUE_COLUMNS, TIME_KEY
from marketflow.session import checkpoint

# Intraday timeframes and their length in minutes.
INTRADAY_MINUTES = {"5m": 5, "15m": 15, "1h": 60}

_DAY_KEY = ("ticker", "bar_date")


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the first staged bar per ticker and time, regardless of timeframe."""
    return deduplicate_by_key(
        bars.where("ticker IS NOT NULL AND bar_time IS NOT NULL"), TIME_KEY, "bar_id"
    )


def minute_bars(bars: DataFrame) -> DataFrame:
    """Keep the first staged one-minute bar per ticker and time, add `bar_date`, and partition by ticker and date."""
    bars_1m = bars.where(
        "timeframe = '1m' AND ticker IS NOT NULL AND bar_time IS NOT NULL"
    ).drop("timeframe")
    return deduplicate_by_ticker_time(
        with_columns(bars_1m, bar_date="DATE(bar_time)"), "bar_time", "bar_id", _DAY_KEY
    )


def bar_aggregates(order_by: str = "bar_time") -> dict[str, str]:
    """Return the OHLCV roll-up expressions. The open is the minimum open; the close is the last by `order_by`."""
    return {
        "open_price": "min(open_price)",
        "high_price": "max(high_price)",
        "low_price": "min(low_price)",
        "close_price": f"max_by(close_price, {order_by})",
        "volume": "sum(volume)",
    }


def daily_bars(bars_1m: DataFrame) -> DataFrame:
    """Aggregate to one bar per ticker and `bar_date`, adding the first open, the last bar time and the bar count."""
    return aggregate(
        bars_1m,
        _DAY_KEY,
        **bar_aggregates(),
        first_open="min_by(open_price, bar_time)",
        close_time="max(bar_time)",
        bars="count(*)",
    )


def intraday_bars(
    bars_1m: DataFrame, timeframes: Mapping[str, int] = INTRADAY_MINUTES
) -> DataFrame:
    """Resample minute bars to several timeframes, pre-aggregating once at their greatest common divisor."""
    base_bars = aggregate(
        with_columns(
            bars_1m, piece=period_start("bar_time", gcd(*timeframes.values()))
        ),
        [*_DAY_KEY, "piece"],
        **bar_aggregates(),
        bars="count(*)",
    )
    map_entries = ", ".join(
        f"'{timeframe}', {length}" for timeframe, length in timeframes.items()
    )
    periods = base_bars.selectExpr(
        "*", f"explode(map({map_entries})) AS (timeframe, length)"
    )
    periods = with_columns(periods, bar_time=period_start("piece", "length"))
    bars = aggregate(
        periods,
        [*_DAY_KEY, "timeframe", "bar_time"],
        **bar_aggregates("piece"),
        bars="sum(bars)",
    )
    return bars.drop("bar_date")


def consolidate_bars(day_bars: DataFrame, day: date) -> DataFrame:
    """Consolidate a day's bars into one daily staging row per ticker, keeping the highest `bar_id`.

    `changed` is false only if the ticker's day already consisted of a single consolidated row.
    """
    metadata_aggs = {
        "bar_id": "max(bar_id)",
        "changed": "count(*) > 1 OR NOT any(consolidated)",
    }
    bars = aggregate(
        day_bars,
        ["ticker"],
        **metadata_aggs,
        **bar_aggregates("struct(bar_time, bar_id)"),
    )
    return with_columns(
        bars, bar_time=time_literal(day), timeframe="'1d'", consolidated="true"
    )


def get_latest_bars(bars: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` bars per ticker, ranked by `recency`.

    A cutoff leaves only a few rows per ticker to sort and shuffle. Timestamps are hashed into buckets, whose maxima are
    all distinct, so none of the latest bars can be older than the `limit`-th largest bucket maximum.
    """
    valid_bars = bars.where("ticker IS NOT NULL AND bar_time IS NOT NULL")
    bucketed = with_columns(valid_bars, time_class=f"pmod(hash(bar_time), {4 * limit})")
    cutoffs = aggregate(
        aggregate(bucketed, ["ticker", "time_class"], latest="max(bar_time)"),
        ["ticker"],
        cutoff=f"get(sort_array(collect_list(latest), false), {limit - 1})",
    )
    recent = lookup_join(valid_bars, checkpoint(cutoffs), "ticker", "inner").where(
        "cutoff IS NULL OR bar_time >= cutoff"
    )
    recency = (
        "row_number() OVER (PARTITION BY ticker ORDER BY bar_time DESC) AS recency"
    )
    ranked = deduplicate_bars(recent).selectExpr(
        "ticker", recency, "bar_id", "bar_time", "timeframe", *BAR_VALUE_COLUMNS
    )
    return ranked.where(f"recency <= {limit}")
