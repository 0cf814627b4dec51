"""Watermarks: the `last_processed_time` of each ticker, from which its incremental loads resume."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from marketflow.functions.times import time_literal
from marketflow.operators.frames import aggregate

# Defaults for tickers without a watermark: daily history starts at a fixed date, intraday bars one week back.
HISTORY_START = datetime(2015, 1, 1)
INTRADAY_LOOKBACK = timedelta(days=7)


def get_watchlist_tickers(watchlist: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers in the watchlist."""
    return watchlist.select("ticker").where("ticker IS NOT NULL").distinct()


def get_resume_points(
    watchlist: DataFrame, watermarks: DataFrame, now: datetime
) -> DataFrame:
    """Return the start times of the daily and intraday loads for each watchlist ticker."""
    combined = watchlist.selectExpr("ticker", "true AS watched").unionByName(
        watermarks, allowMissingColumns=True
    )
    tickers = aggregate(
        combined, ["ticker"], watched="any(watched)", mark="max(last_processed_time)"
    )
    return tickers.where("watched AND ticker IS NOT NULL").selectExpr(
        "ticker",
        "mark IS NOT NULL AS has_mark",
        f"coalesce(mark, {time_literal(HISTORY_START)}) AS history_start",
        f"coalesce(mark, {time_literal(now - INTRADAY_LOOKBACK)}) AS intraday_start",
    )


def latest_times(bars: DataFrame) -> DataFrame:
    """Return the watermarks for a batch of bars: the latest bar time per ticker."""
    return aggregate(
        bars.where("bar_time IS NOT NULL"),
        ["ticker"],
        last_processed_time="max(bar_time)",
    )


def diff_watermarks(watermarks: DataFrame, batch_watermarks: DataFrame) -> DataFrame:
    """Return each ticker's `old_mark`, `new_mark` and `action` when the batch watermarks overwrite the stored ones."""
    old = watermarks.selectExpr(
        "ticker", "last_processed_time AS old_mark", "true AS stored"
    )
    new = batch_watermarks.selectExpr("ticker", "last_processed_time AS batch_mark")
    return old.join(new, "ticker", "full").selectExpr(
        "ticker",
        "old_mark",
        "coalesce(batch_mark, old_mark) AS new_mark",
        "CASE WHEN stored IS NULL THEN 'inserted' WHEN batch_mark IS NULL THEN 'kept' ELSE 'updated' END AS action",
    )


def upsert_watermarks(watermarks: DataFrame, batch_watermarks: DataFrame) -> DataFrame:
    """Upsert the batch watermarks. A batch watermark overwrites the stored one even if it is earlier."""
    return diff_watermarks(watermarks, batch_watermarks).selectExpr(
        "ticker", "new_mark AS last_processed_time"
    )
