"""Tests for feature preparation and next-close models, evaluated on holdout data."""

import json
import math
import time

import numpy as np
import pandas as pd
import pytest
from marketflow.plans.analysis.sql import CLOSES
from marketflow.plans.forecasting import features, sequences, sql
from marketflow.session import BLOCK_ROWS_CONF
from marketflow.sources.store import Store
from marketflow.streaming.forecasts import forecast_monitor_stream
from tests.support import (
    assert_matches_sql,
    list_data_files,
    job_name,
    random_walk,
    collect_sorted_rows,
    run_sql,
    write_closes,
)

SERIES = {
    "WAVE": 100 + 10 * np.sin(np.arange(280) / 3),
    "WALK": random_walk(141, 1),
    "FLAT": np.full(60, 50.0),
    "LEAST": random_walk(32, 2),
    "SHORT": random_walk(31, 3),
}
TRAINABLE_TICKERS = SERIES.keys() - {"SHORT"}


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory) -> str:
    input_dir = str(tmp_path_factory.mktemp("series"))
    write_closes(input_dir, SERIES)
    return input_dir


def held_out(ticker: str) -> int:
    return math.ceil((len(SERIES[ticker]) - 30) / 5)


def assert_beats_naive_baseline(predictions: pd.DataFrame) -> None:
    """Assert that every holdout close is predicted and that WAVE's MAE is under half the last-value baseline's."""
    by_ticker = dict(list(predictions.sort_values("bar_time").groupby("ticker")))
    assert (
        by_ticker.keys() == TRAINABLE_TICKERS
        and np.isfinite(predictions["predicted"]).all()
    )
    for ticker, group in by_ticker.items():
        np.testing.assert_array_equal(
            group["actual"], SERIES[ticker][-held_out(ticker) :]
        )
    wave = by_ticker["WAVE"]
    assert (wave["predicted"] - wave["actual"]).abs().mean() < wave[
        "actual"
    ].diff().abs().mean() / 2


@pytest.mark.parametrize(
    "job, expected",
    [
        (features.feature_scaling, sql.SCALED_FEATURES_SQL),
        (features.sequence_windows, sql.SLIDING_WINDOWS_SQL),
        (features.chronological_split_folds, sql.SPLITS_AND_FOLDS_SQL),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, small_sample, any_blocks, job, expected):
    assert_matches_sql(job(spark, small_sample), expected, small_sample)


def test_constant_feature_scales_to_zero_and_range_is_stored(
    spark, data_dir, output_dir
):
    write_closes(data_dir, {"FLAT": np.full(100, 0.1)})
    scaled = features.feature_scaling(spark, data_dir, output_dir).toPandas()
    np.testing.assert_allclose(scaled.filter(like="_scaled"), 0, atol=1e-12)
    assert collect_sorted_rows(Store(spark, output_dir).read("scalers"))[0] == (
        "close_price",
        0.1,
        0.1,
    )


def test_sample_forecasts_are_accurate_and_beat_moving_average(spark, sample):
    means = run_sql(
        f"SELECT *, lag(ma30) OVER (PARTITION BY ticker ORDER BY row_no) AS mean FROM ({CLOSES})",
        sample,
    )
    forecast = (
        sequences.sequence_forecast(spark, sample)
        .toPandas()
        .merge(means.to_pandas())
        .query("actual != 0")
    )
    errors, baseline_errors = (
        (forecast[column] / forecast["actual"] - 1).abs()
        for column in ("predicted", "mean")
    )
    assert (errors < 0.05).mean() >= 0.9
    assert errors.median() < baseline_errors.median()


def test_forecasts_match_with_and_without_block_splitting(
    spark, staged, output_dir, small_blocks
):
    blockwise = (
        sequences.sequence_forecast(spark, staged, output_dir)
        .toPandas()
        .sort_values(["ticker", "bar_time"])
    )
    assert_beats_naive_baseline(blockwise)
    spark.conf.unset(BLOCK_ROWS_CONF)
    unsplit = (
        sequences.sequence_forecast(spark, staged, output_dir)
        .toPandas()
        .sort_values(["ticker", "bar_time"])
    )
    np.testing.assert_allclose(blockwise["predicted"], unsplit["predicted"])
    store = Store(spark, output_dir)
    assert collect_sorted_rows(store.read("skipped_tickers")) == [("SHORT", 31)]
    assert dict(collect_sorted_rows(store.read("metrics"), "ticker", "n_test")) == {
        ticker: held_out(ticker) for ticker in TRAINABLE_TICKERS
    }


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    def fit_weights(holdout_closes: np.ndarray, run_name: str) -> list[tuple]:
        scaler_bounds = {"LOW": [0], "HIGH": [1000]}
        write_closes(
            str(tmp_path / run_name),
            {"A": np.append(random_walk(110, 1), holdout_closes), **scaler_bounds},
        )
        sequences.sequence_forecast(
            spark, str(tmp_path / run_name), str(tmp_path / run_name / "output")
        )
        return collect_sorted_rows(
            Store(spark, str(tmp_path / run_name / "output")).read("models")
        )

    assert fit_weights(random_walk(20, 2), "first") == fit_weights(
        random_walk(20, 3), "second"
    )


def test_hyperparameter_search_resumes_and_flags_best_trial(spark, staged, output_dir):
    sequences.sequence_model_search(spark, staged, output_dir, trials=10)
    first_run_files = list_data_files(output_dir, "trials")
    trials = (
        sequences.sequence_model_search(spark, staged, output_dir)
        .toPandas()
        .sort_values("trial_no")
    )
    store = Store(spark, output_dir)
    assert list_data_files(output_dir, "trials") > first_run_files
    assert set(trials["ticker"]) == TRAINABLE_TICKERS
    for ticker, group in trials.groupby("ticker"):
        assert (
            list(group["trial_no"]) == list(range(20)) and group["settings"].is_unique
        )
        assert json.loads(group["settings"].iat[0]).keys() == {
            "recent_changes",
            "channels",
            "penalty",
        }
        assert set(group["n_validation"]) == {held_out(ticker)}
        assert set(group["n_train"]) == {len(SERIES[ticker]) - 30 - held_out(ticker)}
        assert list(np.flatnonzero(group["is_best"])) == [np.argmin(group["val_loss"])]
    assert store.read("best_trials").count() == len(TRAINABLE_TICKERS)


def test_tuned_forecast_loss_matches_best_trial_per_ticker(
    spark, staged, small_sample, output_dir
):
    forecast = sequences.tuned_sequence_forecast(spark, staged, output_dir).toPandas()
    assert_beats_naive_baseline(forecast)
    best_trials_df = sequences.sequence_model_search(spark, staged, output_dir).where(
        "is_best"
    )
    best_losses = dict(collect_sorted_rows(best_trials_df, "ticker", "val_loss"))
    store = Store(spark, output_dir)
    assert dict(zip(forecast["ticker"], forecast["val_loss"])) == best_losses
    _, low, high = collect_sorted_rows(store.read("scalers"))[0]
    losses = {
        ticker: mse / (high - low) ** 2
        for ticker, mse in collect_sorted_rows(store.read("metrics"), "ticker", "mse")
    }
    assert losses == pytest.approx(best_losses, rel=1e-4)
    for overrides in ({"data_dir": small_sample}, {"data_dir": staged, "seed": 1}):
        with pytest.raises(ValueError, match="other bars or settings"):
            sequences.tuned_sequence_forecast(spark, output_dir=output_dir, **overrides)


def test_saved_models_predict_next_close(spark, staged, any_blocks):
    scores = {
        row.ticker: row for row in sequences.next_close_scoring(spark, staged).collect()
    }
    assert {ticker: row.last_close for ticker, row in scores.items()} == {
        ticker: SERIES[ticker][-1] for ticker in TRAINABLE_TICKERS
    }
    assert scores["WAVE"].predicted == pytest.approx(
        100 + 10 * math.sin(280 / 3), abs=0.5
    )
    assert scores["FLAT"].predicted == pytest.approx(50)
