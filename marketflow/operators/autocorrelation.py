"""Single-pass autocorrelation and partial autocorrelation of each ticker's closes.

Each block sums the lagged products of its deviations from its own mean. These sums can be re-centred on any other
mean, so they can be merged without computing the mean of the whole series first.
"""

from collections.abc import Iterator, Sequence
from typing import TypedDict

import numpy as np
from pyspark.sql import DataFrame

from marketflow.operators.blockwise import Block, Reduction, pack, reduce_series
from marketflow.operators.series import Series

MAX_LAG = 40

# Two-sided 95% critical value of the standard normal distribution.
_Z_SCORE_95 = 1.959964


class _LagSums(TypedDict):
    """Partial aggregates per lag: count of close `pairs`, and `totals` and `products` of deviations from the `mean`."""

    mean: float
    lowest: float
    highest: float
    pairs: np.ndarray
    totals: np.ndarray
    products: np.ndarray


def correlograms(series: Series, max_lag: int = MAX_LAG) -> DataFrame:
    """Return `n` and the ACF and PACF arrays per ticker with non-constant closes. Requires a lookback of `max_lag`.

    `acfs` ends at lag min(`max_lag`, n - 1). `pacfs` is null unless there are more than twice `max_lag` closes.
    """

    def finalise(key: dict, sums: _LagSums) -> Iterator[dict]:
        if sums["lowest"] < sums["highest"]:
            acfs = sums["products"][: key["n"]] / sums["products"][0]
            yield {
                "acfs": acfs,
                "pacfs": _durbin_levinson(acfs) if key["n"] > 2 * max_lag else None,
            }

    schema = "ticker STRING, n BIGINT, acfs ARRAY<DOUBLE>, pacfs ARRAY<DOUBLE>"
    reduction = Reduction(
        lambda row: _compute_lag_sums(Block.unpack(row), max_lag),
        _merge_lag_sums,
        finalise,
        schema,
    )
    return reduce_series(pack(series, ["close_price"]), reduction)


def autocorrelations(correlogram: DataFrame) -> DataFrame:
    """Return the ACF per ticker and lag, with the half-width of Bartlett's 95% confidence band."""
    prior_sum_squares = "aggregate(slice(acfs, 2, lag - 1), 0D, (total, value) -> total + value * value)"
    return correlogram.selectExpr("*", "posexplode(acfs) AS (lag, acf)").selectExpr(
        "ticker",
        "lag",
        "acf",
        f"IF(lag = 0, 0D, {_Z_SCORE_95}D * sqrt((1 + 2 * {prior_sum_squares}) / n)) AS band",
    )


def partial_autocorrelations(correlogram: DataFrame) -> DataFrame:
    """Return the PACF per lag for tickers with enough closes, with the half-width of the 95% confidence band."""
    lags = correlogram.selectExpr("ticker", "n", "posexplode(pacfs) AS (lag, pacf)")
    return lags.selectExpr(
        "ticker", "lag", "pacf", f"IF(lag = 0, 0D, {_Z_SCORE_95}D / sqrt(n)) AS band"
    )


def _compute_lag_sums(block: Block, max_lag: int) -> _LagSums:
    closes = block.values[:, 0]
    n_lookback = block.first_own - block.start
    mean = closes[n_lookback:].mean()
    deviations, (pairs, totals, products) = closes - mean, np.zeros((3, max_lag + 1))
    for lag in range(min(max_lag + 1, len(closes))):
        start = max(n_lookback, lag)
        current = deviations[start:]
        lagged = deviations[start - lag : len(closes) - lag]
        pairs[lag], totals[lag], products[lag] = (
            len(current),
            current.sum() + lagged.sum(),
            current @ lagged,
        )
    return _LagSums(
        mean=mean,
        lowest=closes.min(),
        highest=closes.max(),
        pairs=pairs,
        totals=totals,
        products=products,
    )


def _merge_lag_sums(parts: Sequence[_LagSums]) -> _LagSums:
    stacked = {name: np.array([part[name] for part in parts]) for name in parts[0]}
    pairs = stacked["pairs"]
    totals = stacked["totals"]
    products = stacked["products"]
    mean = np.average(stacked["mean"], weights=pairs[:, 0])
    shifts = (stacked["mean"] - mean)[:, None]
    return _LagSums(
        mean=mean,
        lowest=stacked["lowest"].min(),
        highest=stacked["highest"].max(),
        pairs=pairs.sum(axis=0),
        totals=(totals + 2 * shifts * pairs).sum(axis=0),
        products=(products + shifts * totals + shifts**2 * pairs).sum(axis=0),
    )


def _durbin_levinson(acfs: np.ndarray) -> np.ndarray:
    """Compute the PACF as the last Yule-Walker coefficient of each order, solving the orders recursively."""
    pacfs, coeffs = np.ones(len(acfs)), np.empty(0)
    for order in range(1, len(acfs)):
        prior_acfs = acfs[1:order]
        pacfs[order] = (acfs[order] - coeffs[::-1] @ prior_acfs) / (
            1 - coeffs @ prior_acfs
        )
        coeffs = np.append(coeffs - pacfs[order] * coeffs[::-1], pacfs[order])
    return pacfs
