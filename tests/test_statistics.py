"""Tests for statistics not expressible in SQL, checked against textbook implementations on full series."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from marketflow.plans.analysis import closes
from marketflow.plans.forecasting.baselines import (
    linear_forecast_baseline,
    score_forecasts,
)
from tests.support import random_walk, collect_sorted_rows, write_closes

SERIES = {
    "WALK": random_walk(400, 1),
    "HIGH": random_walk(211, 2, start=1e6),
    "NOISE": np.diff(random_walk(901, 3)),
    "SMOOTH": np.convolve(random_walk(305, 4), np.ones(6) / 6, "valid"),
    "TWICE": np.cumsum(random_walk(141, 5, start=0)),
    "TWENTY": random_walk(20, 6),
    "SHORT": random_walk(19, 7),
    "ONE": np.ones(1),
    "FLAT": np.full(150, 0.1),
    "LINE": np.arange(150) * 0.1,
}


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory) -> str:
    series_dir = str(tmp_path_factory.mktemp("series"))
    write_closes(series_dir, SERIES)
    return series_dir


def fit_adf_regression(
    values: np.ndarray, lags: int, start: int
) -> tuple[np.ndarray, np.ndarray, float]:
    diffs = np.diff(values)
    design = np.array(
        [[values[t], 1, *diffs[t - lags : t]] for t in range(start, len(diffs))]
    )
    design[:, 0] -= design[:, 0].mean()
    coefficients = np.linalg.lstsq(design, diffs[start:])[0]
    return design, coefficients, np.sum((diffs[start:] - design @ coefficients) ** 2)


def compute_reference_adf(values: np.ndarray) -> tuple[int, int, float] | None:
    """Fit one regression per lag order and return the selected lag, refit observation count and ADF statistic."""
    n = len(values)
    if n < 20 or np.ptp(np.diff(values)) < 1e-9:
        return None
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    best_lag = min(
        range(max_lag + 1),
        key=lambda lags: (n - 1 - max_lag)
        * math.log(fit_adf_regression(values, lags, max_lag)[2])
        + 2 * lags,
    )
    design, coefficients, squared_error = fit_adf_regression(values, best_lag, best_lag)
    variance = (
        squared_error
        / (len(design) - best_lag - 2)
        * np.linalg.inv(design.T @ design)[0, 0]
    )
    return best_lag, len(design), coefficients[0] / math.sqrt(variance)


def critical_5(n_obs: int) -> float:
    return -2.86154 - 2.8903 / n_obs - 4.234 / n_obs**2 - 40.04 / n_obs**3


def p_value(t: float) -> float:
    if not -18.83 <= t <= 2.74:
        return float(t > 0)
    coefficients = (
        [0.038269, 1.4412, 2.1659]
        if t <= -1.61
        else [-0.010368, -0.12745, 0.93202, 1.7339]
    )
    return NormalDist().cdf(np.polyval(coefficients, t))


@pytest.mark.parametrize(
    "job, order",
    [(closes.stationarity_test, 0), (closes.stationarity_test_differenced, 1)],
)
def test_adf_results_match_reference_regressions(spark, staged, any_blocks, job, order):
    results = {row.ticker: row for row in job(spark, staged).collect()}
    assert set(results) == {
        ticker for ticker, values in SERIES.items() if len(values) > order
    }
    for ticker, row in results.items():
        values = np.diff(SERIES[ticker], order)
        assert row.n == len(values)
        if expected := compute_reference_adf(values):
            assert (row.used_lag, row.n_obs, row.adf_statistic) == pytest.approx(
                expected, rel=1e-7
            ), ticker
            assert (row.p_value, row.critical_5) == pytest.approx(
                (p_value(expected[2]), critical_5(row.n_obs))
            )
            assert row.critical_1 < row.critical_5 < row.critical_10
        else:
            assert set(row[2:]) == {None}, ticker


def test_adf_statistic_is_scale_invariant_for_long_series(spark, data_dir):
    values = random_walk(4003, 8)
    write_closes(data_dir, {"PLAIN": values, "HUGE": values * 1e151})
    results = collect_sorted_rows(
        closes.stationarity_test(spark, data_dir), "used_lag", "n_obs", "adf_statistic"
    )
    assert results == [pytest.approx(compute_reference_adf(values), rel=1e-9)] * 2


def test_differencing_stops_at_first_stationary_order(spark, staged, any_blocks):
    def find_stationary_order(values: np.ndarray) -> tuple:
        for order in range(3):
            result = compute_reference_adf(np.diff(values, order))
            if result is None:
                break
            if result[2] < critical_5(result[1]):
                return order, pytest.approx(result[2])
        return None, None

    actual = {
        ticker: tuple(result)
        for ticker, *result in collect_sorted_rows(
            closes.differencing_order(spark, staged)
        )
    }
    assert actual == {
        ticker: find_stationary_order(values) for ticker, values in SERIES.items()
    }
    assert [actual[ticker][0] for ticker in ("NOISE", "WALK", "TWICE")] == [0, 1, 2]


def test_partial_autocorrelations_solve_yule_walker_equations(spark, staged):
    pacf_pdf = (
        closes.close_partial_autocorrelation(spark, staged)
        .toPandas()
        .sort_values("lag")
    )
    assert set(pacf_pdf["ticker"]) == {
        ticker
        for ticker, values in SERIES.items()
        if len(values) > 80 and np.ptp(values)
    }
    for ticker, ticker_pdf in pacf_pdf.groupby("ticker"):
        centred = SERIES[ticker] - SERIES[ticker].mean()
        acf = np.correlate(centred, centred, "full")[len(centred) - 1 :] / (
            centred @ centred
        )
        lag_ranges = [np.arange(order) for order in range(1, 41)]
        expected = [
            np.linalg.solve(acf[abs(lags[:, None] - lags)], acf[lags + 1])[-1]
            for lags in lag_ranges
        ]
        np.testing.assert_allclose(ticker_pdf["pacf"], [1, *expected], atol=1e-8)
        np.testing.assert_allclose(
            ticker_pdf["band"], [0, *[1.959964 / math.sqrt(len(centred))] * 40]
        )


def test_linear_baseline_matches_ordinary_least_squares(spark, staged, any_blocks):
    forecasts_pdf = (
        linear_forecast_baseline(spark, staged).toPandas().sort_values("bar_time")
    )
    assert set(forecasts_pdf["ticker"]) == {"WALK", "HIGH", "NOISE", "SMOOTH", "TWICE"}
    for ticker, ticker_pdf in forecasts_pdf.groupby("ticker"):
        mean_close = SERIES[ticker].mean()
        centred = pd.Series(SERIES[ticker] - mean_close)
        moving_averages = [
            centred.rolling(window_size, min_periods=1).mean()
            for window_size in (1, 30, 90)
        ]
        features = np.column_stack([np.ones(len(centred)), *moving_averages])[29:-1]
        labels = centred.to_numpy()[30:]
        train_size = len(labels) - math.ceil(len(labels) / 5)
        coefficients = np.linalg.lstsq(features[:train_size], labels[:train_size])[0]
        np.testing.assert_array_equal(
            ticker_pdf["actual"], SERIES[ticker][30 + train_size :]
        )
        np.testing.assert_allclose(
            ticker_pdf["predicted"],
            features[train_size:] @ coefficients + mean_close,
            rtol=1e-9,
            atol=1e-7,
        )


def test_relative_error_metrics_exclude_zero_actuals(spark):
    rows = [("A", 100.0, 104.0), ("A", 100.0, 95.0), ("A", 0.0, 1.0), ("B", 0.0, 2.0)]
    forecasts_df = spark.createDataFrame(
        rows, "ticker STRING, actual DOUBLE, predicted DOUBLE"
    )
    mixed_metrics, zero_only_metrics = collect_sorted_rows(
        score_forecasts(forecasts_df)
    )
    assert mixed_metrics[1:] == pytest.approx(
        (3, 14, math.sqrt(14), 10 / 3, 1 - 42 / (20_000 / 3), 1, 50, 0.955)
    )
    assert zero_only_metrics == ("B", 1, 4, 2, 2, None, 1, None, None)
