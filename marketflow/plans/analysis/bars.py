"""Queries and rollups over the staged bars."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from marketflow.functions.calendars import trading_date
from marketflow.functions.times import in_period, time_literal
from marketflow.operators.bars import (
    daily_bars,
    deduplicate_bars,
    intraday_bars,
    get_latest_bars,
    minute_bars,
)
from marketflow.schemas import BAR_VALUE_COLUMNS
from marketflow.sources.inputs import read_bars
from marketflow.sources.store import Store


def minute_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all staged minute bars into one bar per ticker and day."""
    return daily_bars(minute_bars(read_bars(spark, data_dir)))


def intraday_bar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the staged minute bars into 5-minute, 15-minute and hourly bars."""
    return intraday_bars(minute_bars(read_bars(spark, data_dir)))


def latest_bars_preview(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the latest bars for each ticker, by event time rather than ingestion time."""
    return get_latest_bars(read_bars(spark, data_dir), count)


def target_date_bars(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 29)
) -> DataFrame:
    """Return the bars for the trading date of `as_of`. Weekends resolve to the preceding Friday."""
    target_date = trading_date(as_of)
    bars = read_bars(spark, data_dir).where(
        in_period("bar_time", target_date, target_date + timedelta(days=1))
    )
    return deduplicate_bars(bars).selectExpr(
        "ticker",
        "bar_time",
        f"DATE '{target_date}' AS target_date",
        "timeframe",
        *BAR_VALUE_COLUMNS,
    )


def history_today_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = date(2024, 12, 30),
) -> DataFrame:
    """Write earlier days' bars to the `history` table and today's to `today`, and return both with their `period`."""
    bars = read_bars(spark, data_dir).where(
        f"bar_time < {time_literal(today + timedelta(days=1))}"
    )
    bars = deduplicate_bars(bars).selectExpr(
        "ticker", "bar_time", "close_price", "volume"
    )
    store = Store.for_job(spark, "history_today_split", output_dir)
    with store.commit() as commit:
        commit.replace("history", bars.where(f"bar_time < {time_literal(today)}"))
        commit.replace("today", bars.where(f"bar_time >= {time_literal(today)}"))
    history_df, today_df = (
        store.read(period).selectExpr(
            "ticker", "bar_time", f"'{period}' AS period", "close_price", "volume"
        )
        for period in ("history", "today")
    )
    return history_df.unionByName(today_df)
