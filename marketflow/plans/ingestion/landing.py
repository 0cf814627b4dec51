"""Land vendor quotes in a layout that supports partition pruning and data skipping."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from marketflow.functions.times import in_period
from marketflow.operators.marks import get_watchlist_tickers
from marketflow.operators.quotes import INTRADAY_TIMEFRAMES, normalise_quote_times
from marketflow.operators.skew import lookup_join
from marketflow.schemas import PRICE_COLUMNS
from marketflow.sources.inputs import read_table
from marketflow.sources.store import Partitioning, Store
from marketflow.sources.text_files import read_watchlist


def bar_range_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeframe: str = "5m",
    start: datetime = datetime(2024, 12, 24, 10),
    end: datetime = datetime(2024, 12, 30, 12),
    watchlist_csv: str | None = None,
) -> DataFrame:
    """Write all quotes to the landing table, then run a range query on it for the watchlist tickers."""
    landed_quotes = land_quotes(
        read_table(spark, data_dir, "quote_bars"),
        Store.for_job(spark, "bar_range_scan", output_dir),
    )
    return select_requested_bars(
        landed_quotes,
        read_watchlist(spark, data_dir, watchlist_csv),
        timeframe,
        start,
        end,
    )


def land_quotes(quotes: DataFrame, store: Store) -> DataFrame:
    """Write quotes to `landed_quotes`, partitioned by timeframe and sorted by time, without a shuffle."""
    normalised = normalise_quote_times(quotes).withColumn(
        "folder", _timeframe_partition(col("timeframe"))
    )
    return store.save(
        "landed_quotes",
        normalised.sortWithinPartitions("folder", "bar_time"),
        Partitioning("folder"),
    )


def select_requested_bars(
    landed_quotes: DataFrame,
    tickers: DataFrame,
    timeframe: str,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return deduplicated bars for the given tickers and timeframe in [start, end), replacing NaN prices with null."""
    in_timeframe = (col("folder") == _timeframe_partition(lit(timeframe))) & (
        col("timeframe") == timeframe
    )
    quotes_in_range = landed_quotes.where(in_timeframe).where(
        in_period("bar_time", start, end)
    )
    bars = lookup_join(
        quotes_in_range, get_watchlist_tickers(tickers), "ticker", "left_semi"
    ).distinct()
    price_exprs = [f"nanvl({column}, NULL) AS {column}" for column in PRICE_COLUMNS]
    return bars.selectExpr("quote_id", "ticker", "bar_time", *price_exprs, "volume")


def _timeframe_partition(timeframe: Column) -> Column:
    """Return the partition value. Unknown timeframes map to "other", since they may not be safe directory names."""
    return when(timeframe.isin("1d", *INTRADAY_TIMEFRAMES), timeframe).otherwise(
        "other"
    )
