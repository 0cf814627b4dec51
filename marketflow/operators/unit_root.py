"""Augmented Dickey-Fuller (ADF) test with a constant, computed for all tickers in one pass.

Each block reduces its rows of one wide regression to the R factor of a QR decomposition, and factors are merged by
stacking. Regressions for smaller lag orders and for the differenced series use linear combinations of the same
columns, so no second pass is needed. The few extra observations they can use come from the head of the series.
"""

import math
from collections.abc import Iterator, Sequence
from typing import TypedDict

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from marketflow.operators.blockwise import Block, Reduction, pack, reduce_series
from marketflow.operators.frames import aggregate
from marketflow.operators.series import Series

MIN_VALUES = 20
MAX_DIFF_ORDER = 2

# MacKinnon (1994): polynomials in t (lowest power first) whose normal CDF gives the p-value, and their valid ranges.
_SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
_LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
_LOWEST_T = -18.83
_SWITCH_T = -1.61
_HIGHEST_T = 2.74

# MacKinnon (2010): the 1%, 5% and 10% critical values as polynomials in 1 / observations.
_CRITICAL_VALUES = {
    "critical_1": (-3.43035, -6.5393, -16.786, -79.433),
    "critical_5": (-2.86154, -2.8903, -4.234, -40.04),
    "critical_10": (-2.56677, -1.5384, -2.809),
}

# A column's residual against the preceding columns is rounding error if below this fraction of the largest close.
_NOISE_TOLERANCE = 1e-12

# Rows are factorized in chunks that fit in the CPU cache.
_CHUNK_ROWS = 2000

# A Gram matrix with at most this condition number still gives twelve significant digits.
_MAX_CONDITION_NUMBER = 1e4

_RESULT_SCHEMA = (
    "ticker STRING, diff_order INT, n BIGINT, used_lag INT, n_obs BIGINT, adf_statistic DOUBLE, p_value DOUBLE, "
    "critical_1 DOUBLE, critical_5 DOUBLE, critical_10 DOUBLE"
)


class _RegressionSummary(TypedDict):
    """The wide regression's R `factor`, and the closes that precede its first observation (`head`)."""

    factor: np.ndarray
    head: np.ndarray
    largest_close: float


def max_lag(n: int) -> int:
    """Return the maximum lag order to try for `n` values (Schwert's rule)."""
    return max(min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2), 0)


def unit_root_lookback(most_rows: int) -> int:
    """Return the lookback that a series needs for `run_adf_tests`."""
    return max_lag(most_rows) + 1 + MAX_DIFF_ORDER


def run_adf_tests(series: Series, diff_orders: Sequence[int]) -> DataFrame:
    """Run the ADF test on each ticker's closes for every differencing order in `diff_orders`.

    Return one row per ticker and `diff_order` with a non-empty differenced series. Only `n` is populated if there
    are fewer than 20 values, or if the maximum-lag regression is singular or fits perfectly.
    """

    def finalize(key: dict, summary: _RegressionSummary) -> Iterator[dict]:
        for diff_order in diff_orders:
            if (n := key["n"] - diff_order) > 0:
                yield {
                    "diff_order": diff_order,
                    "n": n,
                    **_run_adf_test(summary, diff_order, n),
                }

    return reduce_series(
        pack(series, ["close_price"]),
        Reduction(_summarise_block, _merge_summaries, finalize, _RESULT_SCHEMA),
    )


def find_differencing_orders(series: Series) -> DataFrame:
    """Return each ticker's lowest differencing order, up to two, that rejects a unit root at the 5% level.

    The result is null if no order does, or if the test at a lower order can't be computed.
    """
    tests = run_adf_tests(series, range(MAX_DIFF_ORDER + 1)).selectExpr(
        "*", "adf_statistic < critical_5 AS passed"
    )
    stop_sql = "min_by(struct(diff_order, adf_statistic, passed), diff_order) FILTER (WHERE passed IS NOT FALSE)"
    return aggregate(tests, ["ticker"], stop=stop_sql).selectExpr(
        "ticker",
        "IF(stop.passed, stop.diff_order, NULL) AS diff_order",
        "IF(stop.passed, stop.adf_statistic, NULL) AS adf_statistic",
    )


def _build_design_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Build the ADF matrix: constant, lagged level, `lags` lagged differences (latest first), current difference."""
    if len(values) < lags + 2:
        return np.empty((0, lags + 3))
    diffs = sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    return np.column_stack(
        [np.ones(len(diffs)), values[lags:-1], diffs[:, 1:], diffs[:, 0]]
    )


def _stacked_qr_factor(*parts: np.ndarray) -> np.ndarray:
    stacked = np.vstack(parts)
    return np.linalg.qr(stacked, mode="r") if len(stacked) else stacked


def _factorize_design_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Compute the R factor by Cholesky decomposition of the Gram matrix, or by the slower QR if it is ill-conditioned."""
    chunks = [
        values[start : start + _CHUNK_ROWS + lags + 1]
        for start in range(0, len(values), _CHUNK_ROWS)
    ]
    mean = values.mean()
    with np.errstate(all="ignore"):
        gram = sum(
            design.T @ design
            for design in (_build_design_matrix(chunk - mean, lags) for chunk in chunks)
        )
        scaled_gram = gram / np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))
    if (
        not np.isfinite(scaled_gram).all()
        or np.linalg.cond(scaled_gram) > _MAX_CONDITION_NUMBER
    ):
        return _stacked_qr_factor(
            *(_stacked_qr_factor(_build_design_matrix(chunk, lags)) for chunk in chunks)
        )
    factor = np.linalg.cholesky(gram).T
    factor[:, 1] += mean * factor[:, 0]
    return factor


def _summarise_block(row: dict) -> _RegressionSummary:
    block = Block.unpack(row)
    closes = block.values[:, 0]
    lookback = unit_root_lookback(block.n)
    return _RegressionSummary(
        factor=_factorize_design_matrix(
            block.borrowing(lookback).values[:, 0], lookback - 1
        ),
        head=closes[: lookback if block.start == 0 else 0],
        largest_close=np.abs(closes).max(),
    )


def _merge_summaries(parts: Sequence[_RegressionSummary]) -> _RegressionSummary:
    return _RegressionSummary(
        factor=_stacked_qr_factor(*(part["factor"] for part in parts)),
        head=max((part["head"] for part in parts), key=len),
        largest_close=max(part["largest_close"] for part in parts),
    )


def _build_reduced_design_matrix(
    summary: _RegressionSummary, diff_order: int, lags: int
) -> np.ndarray:
    """Build a small matrix with the same fit as the full design matrix of the closes differenced `diff_order` times."""
    factor = summary["factor"]
    lagged_level = factor[:, 1]
    diffs = np.roll(factor[:, 2:], 1, axis=1)
    for _ in range(diff_order):
        lagged_level = diffs[:, 1]
        diffs = diffs[:, :-1] - diffs[:, 1:]
    reduced = np.column_stack(
        [factor[:, 0], lagged_level, diffs[:, 1 : lags + 1], diffs[:, 0]]
    )
    return np.vstack(
        [reduced, _build_design_matrix(np.diff(summary["head"], diff_order), lags)]
    )


def _run_adf_test(summary: _RegressionSummary, diff_order: int, n: int) -> dict:
    if n < MIN_VALUES:
        return {}
    max_lag_factor = _stacked_qr_factor(
        _build_reduced_design_matrix(summary, diff_order, max_lag(n))
    )
    common_n_obs = n - 1 - max_lag(n)
    if not np.all(
        np.abs(max_lag_factor.diagonal()[1:])
        > _NOISE_TOLERANCE * summary["largest_close"] * math.sqrt(common_n_obs)
    ):
        return {}

    rss_by_lag = np.cumsum(max_lag_factor[::-1, -1] ** 2)[::-1][2:]
    lag = int(
        np.argmin(common_n_obs * np.log(rss_by_lag) + 2 * np.arange(len(rss_by_lag)))
    )

    # With the lagged level as the last regressor, its t-statistic follows directly from the refitted R factor.
    refit = _stacked_qr_factor(
        _build_reduced_design_matrix(summary, diff_order, lag)[
            :, [0, *range(2, lag + 2), 1, -1]
        ]
    )
    n_obs = n - 1 - lag
    statistic = float(
        np.sign(refit[-2, -2])
        * refit[-2, -1]
        / abs(refit[-1, -1])
        * math.sqrt(n_obs - lag - 2)
    )
    critical_values = {
        name: _evaluate_polynomial(coeffs, 1 / n_obs)
        for name, coeffs in _CRITICAL_VALUES.items()
    }
    return {
        "used_lag": lag,
        "n_obs": n_obs,
        "adf_statistic": statistic,
        "p_value": _p_value(statistic),
        **critical_values,
    }


def _p_value(statistic: float) -> float:
    if statistic < _LOWEST_T:
        return 0.0
    if statistic > _HIGHEST_T:
        return 1.0
    z_score = _evaluate_polynomial(
        _SMALL_P_COEFFICIENTS if statistic <= _SWITCH_T else _LARGE_P_COEFFICIENTS,
        statistic,
    )
    return math.erfc(-z_score / math.sqrt(2)) / 2


def _evaluate_polynomial(coeffs: Sequence[float], x: float) -> float:
    return sum(coeff * x**power for power, coeff in enumerate(coeffs))
