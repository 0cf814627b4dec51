"""Monitor the saved next-close forecast models against live ticks."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from marketflow.models import CHANNELS, WINDOW_STEPS
from marketflow.operators.blockwise import Block, flat_map, pack
from marketflow.operators.marks import latest_times
from marketflow.operators.metrics import error_totals, merged_totals, metrics_of_totals
from marketflow.operators.rolling import AVERAGE_LOOKBACK, with_moving_averages
from marketflow.operators.running import with_watermarks
from marketflow.operators.scaling import Scaler
from marketflow.operators.series import Series
from marketflow.operators.skew import lookup_join
from marketflow.operators.ticks import TickValidator
from marketflow.plans.forecasting.sequences import train_on_all_windows
from marketflow.plans.forecasting.training_set import (
    MIN_CLOSES,
    MODELS,
    SCALERS,
    block_examples,
    predict,
)
from marketflow.sources.inputs import read_bars, stream_ticks
from marketflow.sources.store import Commit, Store
from marketflow.streaming.runner import consume_ticks

_PRICED_TICK_VALIDATOR = TickValidator(
    ("Ticker", "Datetime", "Close"), limit_names=False
)

# Number of closes needed for one input window and its moving averages.
_LOOKBACK = WINDOW_STEPS + AVERAGE_LOOKBACK

_CLOSE_COLUMNS = ("msg_offset", "ticker", "bar_time", "close_price")
_FORECAST_SCHEMA = "msg_offset BIGINT, ticker STRING, bar_time TIMESTAMP_NTZ, actual DOUBLE, previous_close DOUBLE, predicted DOUBLE"


def forecast_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compare each close newer than its ticker's watermark with its forecast, and update the error `metrics` table.

    The first run trains the models on the staged history and saves them. They are not retrained afterwards, and
    `recent_closes` stores each ticker's lookback window between batches.
    """
    store = Store.for_job(spark, "forecast_monitor_stream", output_dir)
    if "recent_closes" not in store:
        bars_df = read_bars(spark, data_dir)
        train_on_all_windows(store, bars_df)
        lookback_df = (
            Series.of_closes(bars_df)
            .rows()
            .where(f"n >= {MIN_CLOSES} AND row_no > n - {_LOOKBACK}")
        )
        store.create(
            recent_closes=lookback_df.selectExpr(
                "BIGINT(NULL) AS msg_offset", *_CLOSE_COLUMNS[1:]
            )
        )
    models_df = store.read(MODELS)
    scaler = Scaler.load(store.read(SCALERS), CHANNELS)

    def evaluate_batch(commit: Commit, ticks_df: DataFrame) -> None:
        recent_df = store.read("recent_closes")
        scorable_df = lookup_join(
            ticks_df.select(*_CLOSE_COLUMNS),
            models_df.select("ticker"),
            "ticker",
            "left_semi",
        )
        accepted_df = commit.cache(
            with_watermarks(scorable_df, latest_times(recent_df))
            .where("accepted")
            .select(*_CLOSE_COLUMNS)
        )
        series = Series.of(
            accepted_df.unionByName(recent_df),
            ["msg_offset", "close_price"],
            _LOOKBACK,
            arrival="msg_offset",
        )
        series = with_moving_averages(series).transform(commit.cache)
        joined_df = accepted_df.join(
            _compute_forecasts(series, models_df, scaler), ["ticker", "bar_time"]
        )
        forecasts_df = commit.cache(
            joined_df.selectExpr(
                *_CLOSE_COLUMNS[:3],
                "close_price AS actual",
                "previous_close",
                "predicted",
            )
        )
        totals_df = error_totals(forecasts_df)
        totals_df = commit.cache(
            merged_totals(
                store.read("error_totals", if_absent=totals_df.schema.toDDL()),
                totals_df,
            )
        )
        commit.append("forecasts", forecasts_df)
        commit.replace("error_totals", totals_df)
        commit.replace("metrics", metrics_of_totals(totals_df))
        commit.replace(
            "recent_closes",
            series.rows().where(f"row_no > n - {_LOOKBACK}").select(*_CLOSE_COLUMNS),
        )

    consume_ticks(
        stream_ticks(spark, data_dir),
        store,
        "monitor",
        _PRICED_TICK_VALIDATOR,
        evaluate_batch,
        every,
    )
    return store.read("forecasts", if_absent=_FORECAST_SCHEMA)


def _compute_forecasts(
    series: Series, models_df: DataFrame, scaler: Scaler
) -> DataFrame:
    """Return the previous close and the predicted close for each row preceded by a full input window."""

    def forecast_block(row: dict) -> list[dict]:
        scaled_preds = np.concatenate(
            [predict(examples.windows, row) for examples in block_examples(row, scaler)]
        )
        start_idx = row["length"] - len(scaled_preds)
        closes = Block.unpack(row).values[:, 0]
        prices = {
            "previous": closes[start_idx - 1 : -1],
            "next": scaler.restore(scaled_preds, "close_price"),
        }
        return [{"ticker": row["ticker"], "times": row["times"][start_idx:], **prices}]

    blocks_df = lookup_join(
        pack(series, CHANNELS).union(), models_df.drop("n"), "ticker", "inner"
    )
    schema = "ticker STRING, times ARRAY<TIMESTAMP_NTZ>, previous ARRAY<DOUBLE>, next ARRAY<DOUBLE>"
    return flat_map(blocks_df, forecast_block, schema).selectExpr(
        "ticker",
        "inline(arrays_zip(times, previous, next)) AS (bar_time, previous_close, predicted)",
    )
