"""Feature engineering for next-close models: scaling, sliding windows and chronological splits."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.models import CHANNELS, WINDOW_STEPS
from marketflow.operators.rolling import (
    AVERAGE_LOOKBACK,
    with_lag_arrays,
    with_moving_averages,
)
from marketflow.operators.scaling import Scaler
from marketflow.operators.series import Series
from marketflow.operators.splits import fold_number, is_held_out
from marketflow.sources.inputs import read_bars
from marketflow.sources.store import Store


def feature_scaling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeframe: str | None = None,
) -> DataFrame:
    """Min-max scale the close and its moving averages to [0, 1] across all tickers, writing the ranges to `scalers`."""
    series = with_moving_averages(
        Series.of_closes(read_bars(spark, data_dir, timeframe), AVERAGE_LOOKBACK)
    )
    scaler = Scaler.fit(series.rows(), CHANNELS)
    Store.for_job(spark, "feature_scaling", output_dir).save(
        "scalers", scaler.as_table(spark)
    )
    scaled_exprs = (
        f"{scaler.sql(channel)} AS {channel.removesuffix('_price')}_scaled"
        for channel in CHANNELS
    )
    return series.rows().selectExpr("ticker", "bar_time", "close_price", *scaled_exprs)


def sequence_windows(
    spark: SparkSession,
    data_dir: str,
    timeframe: str | None = None,
    steps: int = WINDOW_STEPS,
) -> DataFrame:
    """Build sliding windows over each ticker's scaled series, each labelled with the next close."""
    series = with_moving_averages(
        Series.of_closes(
            read_bars(spark, data_dir, timeframe), AVERAGE_LOOKBACK + steps
        )
    )
    scaler = Scaler.fit(series.rows(), CHANNELS)
    scaled = series.with_columns(
        label=scaler.sql("close_price"),
        short=scaler.sql("ma30"),
        long=scaler.sql("ma90"),
    )
    windows_df = with_lag_arrays(
        scaled, steps, closes="label", ma30s="short", ma90s="long"
    ).rows()
    return windows_df.where(f"row_no > {steps}").selectExpr(
        "ticker",
        "bar_time",
        "closes",
        "ma30s",
        "ma90s",
        "label",
        f"{is_held_out(steps)} AS is_test",
    )


def chronological_split_folds(
    spark: SparkSession, data_dir: str, timeframe: str | None = None
) -> DataFrame:
    """Assign each ticker's rows chronologically to an 80/20 train/test split and to five contiguous folds."""
    closes_df = Series.of_closes(read_bars(spark, data_dir, timeframe)).rows()
    return closes_df.selectExpr(
        "ticker",
        "bar_time",
        "row_no",
        f"IF({is_held_out()}, 'test', 'train') AS split",
        f"{fold_number()} AS fold",
    )
