"""Daily prices on regular calendars."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators import price_files
from marketflow.operators.daily import (
    SEASONAL_PERIOD_DAYS,
    daily_closes,
    decompose,
    interpolate,
    with_previous_close,
)
from marketflow.sources.inputs import read_bars
from marketflow.sources.store import Store
from marketflow.sources.text_files import read_price_history


def previous_business_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each daily close with the previous business day's close, without falling back to an older one."""
    return with_previous_close(daily_closes(read_bars(spark, data_dir)))


def daily_close_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex each ticker's daily closes to calendar days and interpolate the missing values."""
    return interpolate(daily_closes(read_bars(spark, data_dir)))


def seasonal_decomposition(
    spark: SparkSession, data_dir: str, period: int = SEASONAL_PERIOD_DAYS
) -> DataFrame:
    """Decompose each ticker's daily price into trend, seasonal and residual components."""
    return decompose(daily_closes(read_bars(spark, data_dir)), period)


def price_history_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Parse downloaded price files into a typed table, deduplicated by ticker and date.

    Writes `daily_prices`, `rejected_lines` (invalid or duplicate dates) and `unreadable_cells` (parse failure counts).
    """
    raw_df = read_price_history(spark, data_dir, csv_dir)
    store = Store.for_job(spark, "price_history_clean", output_dir)
    with store.commit() as commit:
        prices_df = commit.cache(price_files.parse_daily_prices(raw_df))
        commit.replace("daily_prices", prices_df)
        commit.replace("rejected_lines", price_files.rejected_lines(raw_df, prices_df))
        commit.replace("unreadable_cells", price_files.unreadable_cells(prices_df))
    return store.read("daily_prices")


def business_day_fill(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Reindex each ticker's price history to business days, forward-filling and then backfilling gaps."""
    return price_files.business_day_prices(read_price_history(spark, data_dir, csv_dir))
