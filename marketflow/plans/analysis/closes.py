"""Time series statistics of close prices per ticker. All timeframes are included unless one is specified."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators.autocorrelation import (
    MAX_LAG,
    autocorrelations,
    correlograms,
    partial_autocorrelations,
)
from marketflow.operators.quartiles import (
    approximate_quartiles,
    box_plot_stats,
    find_outliers,
)
from marketflow.operators.rolling import (
    AVERAGE_LOOKBACK,
    with_differences,
    with_moving_averages,
)
from marketflow.operators.series import Series
from marketflow.operators.unit_root import (
    find_differencing_orders,
    unit_root_lookback,
    run_adf_tests,
)
from marketflow.sources.inputs import read_bars


def moving_averages_full_window(
    spark: SparkSession, data_dir: str, timeframe: str | None = None
) -> DataFrame:
    """Compute 30- and 90-row moving averages for charts. Each average is null until its window is full."""
    series = Series.of(read_bars(spark, data_dir, timeframe), lookback=AVERAGE_LOOKBACK)
    averages_df = with_moving_averages(series, full_windows=True).rows()
    return averages_df.selectExpr("ticker", "bar_time", "close_price", "ma30", "ma90")


def close_differences(
    spark: SparkSession, data_dir: str, timeframe: str | None = None
) -> DataFrame:
    """Compute first differences of each ticker's close prices. A null close drops both its row and the next."""
    differences_df = with_differences(
        Series.of(read_bars(spark, data_dir, timeframe), lookback=1)
    ).rows()
    return differences_df.where("close_diff IS NOT NULL").selectExpr(
        "ticker", "bar_time", "previous_time", "close_diff"
    )


def stationarity_test(
    spark: SparkSession, data_dir: str, timeframe: str | None = None
) -> DataFrame:
    """Test each ticker's close prices for a unit root (augmented Dickey-Fuller)."""
    series = Series.of_closes(read_bars(spark, data_dir, timeframe), unit_root_lookback)
    return run_adf_tests(series, [0]).drop("diff_order")


def stationarity_test_differenced(
    spark: SparkSession, data_dir: str, timeframe: str | None = None
) -> DataFrame:
    """Test each ticker's price changes for a unit root, to check whether first-order differencing is enough."""
    series = Series.of_closes(read_bars(spark, data_dir, timeframe), unit_root_lookback)
    return run_adf_tests(series, [1]).drop("diff_order")


def differencing_order(
    spark: SparkSession, data_dir: str, timeframe: str | None = None
) -> DataFrame:
    """Find the differencing order that makes each ticker's close prices stationary."""
    return find_differencing_orders(
        Series.of_closes(read_bars(spark, data_dir, timeframe), unit_root_lookback)
    )


def close_box_plot(
    spark: SparkSession, data_dir: str, timeframe: str | None = None
) -> DataFrame:
    """Compute exact box plot statistics of each ticker's close prices."""
    return box_plot_stats(Series.of_closes(read_bars(spark, data_dir, timeframe)))


def close_outliers(
    spark: SparkSession, data_dir: str, timeframe: str | None = None
) -> DataFrame:
    """Return the close prices outside their ticker's IQR fences."""
    return find_outliers(Series.of_closes(read_bars(spark, data_dir, timeframe)))


def close_quartiles_approx(
    spark: SparkSession, data_dir: str, timeframe: str | None = None
) -> DataFrame:
    """Approximate the quartiles of all staged close prices per ticker, in one cheap pass."""
    return approximate_quartiles(read_bars(spark, data_dir, timeframe))


def close_autocorrelation(
    spark: SparkSession,
    data_dir: str,
    timeframe: str | None = None,
    max_lag: int = MAX_LAG,
) -> DataFrame:
    """Compute each ticker's autocorrelation by lag, with its 95% confidence band."""
    series = Series.of_closes(read_bars(spark, data_dir, timeframe), max_lag)
    return autocorrelations(correlograms(series, max_lag))


def close_partial_autocorrelation(
    spark: SparkSession,
    data_dir: str,
    timeframe: str | None = None,
    max_lag: int = MAX_LAG,
) -> DataFrame:
    """Compute each ticker's partial autocorrelation by lag, with its 95% confidence band."""
    series = Series.of_closes(read_bars(spark, data_dir, timeframe), max_lag)
    return partial_autocorrelations(correlograms(series, max_lag))
