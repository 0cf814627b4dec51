"""Linear baseline for the sequence models, and model-agnostic forecast evaluation."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.models import CHANNELS, WINDOW_STEPS
from marketflow.operators.least_squares import fit_least_squares, fitted_value
from marketflow.operators.metrics import error_metrics
from marketflow.operators.rolling import AVERAGE_LOOKBACK, with_moving_averages
from marketflow.operators.series import BLOCK_WINDOW, Series
from marketflow.operators.skew import lookup_join
from marketflow.operators.splits import last_training_row
from marketflow.sources.inputs import read_bars
from marketflow.sources.store import Store

MIN_CLOSES = 100

_LAG_FEATURES = {
    f"previous_{channel}": f"lag({channel}) OVER ({BLOCK_WINDOW})"
    for channel in CHANNELS
}
_LOOKBACK = AVERAGE_LOOKBACK + 1


def linear_forecast_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeframe: str | None = None,
) -> DataFrame:
    """Regress each ticker's close on the lagged close and moving averages, and predict its holdout period.

    Writes the least-squares `coefficients`. Tickers with too few rows or collinear features produce no output.
    """
    series = Series.of_closes(read_bars(spark, data_dir, timeframe), _LOOKBACK).where(
        f"n >= {MIN_CLOSES}"
    )
    train_end = last_training_row(WINDOW_STEPS)
    fitted_df = fit_least_squares(
        _build_examples(series, str(WINDOW_STEPS), train_end),
        "ticker",
        list(_LAG_FEATURES),
        "close_price",
    )
    coefficients_df = Store.for_job(spark, "linear_forecast_baseline", output_dir).save(
        "coefficients", fitted_df
    )
    return lookup_join(
        _build_examples(series, train_end, "n"), coefficients_df, "ticker", "inner"
    ).selectExpr(
        "ticker",
        "bar_time",
        "close_price AS actual",
        f"{fitted_value(list(_LAG_FEATURES))} AS predicted",
    )


def score_forecasts(
    forecasts_df: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write and return per-ticker error `metrics`, computed from the `ticker`, `actual` and `predicted` columns."""
    store = Store.for_job(forecasts_df.sparkSession, "score_forecasts", output_dir)
    return store.save("metrics", error_metrics(forecasts_df))


def _build_examples(series: Series, after_row: str, last_row: str) -> DataFrame:
    """Return rows in (`after_row`, `last_row`] with lag features, computing averages only for the required rows."""
    series_slice = series.where(
        f"row_no > {after_row} - {_LOOKBACK} AND row_no <= {last_row}"
    )
    return (
        with_moving_averages(series_slice)
        .with_columns(**_LAG_FEATURES)
        .rows()
        .where(f"row_no > {after_row}")
    )
