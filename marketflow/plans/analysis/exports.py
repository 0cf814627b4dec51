"""Export analysis results for downstream charting and modelling tools."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators.autocorrelation import (
    MAX_LAG,
    autocorrelations,
    correlograms,
    partial_autocorrelations,
)
from marketflow.operators.daily import daily_closes, decompose
from marketflow.operators.quartiles import box_plot_stats
from marketflow.operators.rolling import AVERAGE_LOOKBACK, with_moving_averages
from marketflow.operators.series import Series
from marketflow.operators.unit_root import unit_root_lookback, run_adf_tests
from marketflow.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUE_COLUMNS
from marketflow.session import kept_on_disk
from marketflow.sources.inputs import read_bars
from marketflow.sources.store import Store
from marketflow.tables.star import StarSchema


def moving_average_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the staged bars into the star schema, then export the joined tables with moving averages as CSV."""
    store = Store.for_job(spark, "moving_average_export", output_dir)
    star = StarSchema(store)
    with store.commit() as commit:
        star.insert(commit, read_bars(spark, data_dir).dropna(subset=BAR_KEY), "bar_id")
    return export_star(spark, store.root)


def export_star(spark: SparkSession, output_dir: str) -> DataFrame:
    """Join the star schema tables, add 30- and 90-row moving averages and overwrite the `moving_averages` CSV."""
    star = StarSchema(Store(spark, output_dir))
    with star_averages(star) as averages_df:
        return star.store.save("moving_averages", averages_df, form="csv")


@contextmanager
def star_averages(star: StarSchema) -> Iterator[DataFrame]:
    """Yield the joined star schema with 30- and 90-row moving averages. Write the result inside the `with` block.

    The join is persisted and reused to detect skewed tickers, split them into blocks and evaluate all the windows.
    """
    with kept_on_disk(
        star.with_prices(star.named_facts()).selectExpr(*BAR_COLUMNS, "price_id")
    ) as bars_df:
        series = Series.of(
            bars_df,
            ["timeframe", *BAR_VALUE_COLUMNS],
            AVERAGE_LOOKBACK,
            arrival="price_id",
        )
        yield with_moving_averages(series).rows().selectExpr(
            *BAR_COLUMNS, "ma30", "ma90"
        )


def ticker_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full exploratory analysis, write every result and return one overview row per ticker.

    The series is sorted once and reused. A rerun overwrites all results in a single commit.
    """
    bars_df = read_bars(spark, data_dir)
    closes = Series.of_closes(
        bars_df,
        lambda max_rows: max(AVERAGE_LOOKBACK, MAX_LAG, unit_root_lookback(max_rows)),
    )
    store = Store.for_job(spark, "ticker_analysis_run", output_dir)
    with store.commit() as commit:
        series = with_moving_averages(closes).transform(commit.cache)
        correlogram_df = commit.cache(correlograms(series))
        box_stats_df = commit.cache(box_plot_stats(series))
        averages_df = series.rows().selectExpr(
            "ticker", "bar_time", "close_price", "ma30", "ma90"
        )
        commit.replace("moving_averages", averages_df, form="csv")
        commit.replace("stationarity_tests", run_adf_tests(series, [0, 1]))
        commit.replace("box_plots", box_stats_df)
        commit.replace("seasonal_decomposition", decompose(daily_closes(bars_df)))
        commit.replace("autocorrelations", autocorrelations(correlogram_df))
        commit.replace(
            "partial_autocorrelations", partial_autocorrelations(correlogram_df)
        )
        commit.replace(
            "overview", _build_ticker_overview(series, box_stats_df, correlogram_df)
        )
    return store.read("overview")


def _build_ticker_overview(
    series: Series, box_stats_df: DataFrame, correlogram_df: DataFrame
) -> DataFrame:
    summary_df = series.aggregate(
        n="count(*)",
        first_time="min(bar_time)",
        last_time="max(bar_time)",
        last_close="max_by(close_price, bar_time)",
        ma30="max_by(ma30, bar_time)",
        ma90="max_by(ma90, bar_time)",
        mean_diff="try_divide(max_by(close_price, bar_time) - min_by(close_price, bar_time), count(*) - 1)",
    )
    joined_df = summary_df.join(
        box_stats_df.selectExpr("ticker", "median AS median_close"), "ticker"
    )
    joined_df = joined_df.join(
        correlogram_df.selectExpr("ticker", "acfs[1] AS acf_1"), "ticker", "left"
    )
    return joined_df.selectExpr("* EXCEPT (mean_diff, acf_1)", "mean_diff", "acf_1")
