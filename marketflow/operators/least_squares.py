"""Ordinary least squares per key for a small number of features, solved in SQL from a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketflow.operators.frames import aggregate

# A feature is collinear if its residual variance is below these fractions of its variance or its squared mean.
_VARIANCE_TOLERANCE = 1e-12
_MEAN_SQUARE_TOLERANCE = 1e-24


def fit_least_squares(
    df: DataFrame, key: str, features: Sequence[str], label: str
) -> DataFrame:
    """Fit an `intercept` and a `<feature>_weight` for each feature, per key. Keys with collinear features are dropped.

    The covariance matrix is reduced by Gauss-Jordan elimination, one projection per pivot.
    """
    columns = [*features, label]
    n_features = len(features)
    means = {f"mean_{i}": f"avg({column})" for i, column in enumerate(columns)}
    tolerances = {
        f"floor_{i}": f"greatest({_VARIANCE_TOLERANCE} * var_pop({name}), {_MEAN_SQUARE_TOLERANCE} * pow(avg({name}), 2))"
        for i, name in enumerate(features)
    }
    covariances = {
        f"cell_{i}_{j}": f"covar_pop({columns[min(i, j)]}, {columns[max(i, j)]})"
        for i in range(n_features)
        for j in range(n_features + 1)
    }
    system = aggregate(df, [key], **means, **tolerances, **covariances)
    for pivot in range(n_features):
        divisor = (
            f"IF(cell_{pivot}_{pivot} > floor_{pivot}, cell_{pivot}_{pivot}, NULL)"
        )
        reduced = []
        for j in range(pivot + 1, n_features + 1):
            ratio = f"cell_{pivot}_{j} / {divisor}"
            for i in range(n_features):
                cell = (
                    ratio
                    if i == pivot
                    else f"cell_{i}_{j} - cell_{i}_{pivot} * {ratio}"
                )
                reduced.append(f"{cell} AS cell_{i}_{j}")
        system = system.selectExpr(key, *means, *tolerances, *reduced)
    weighted_sum = " + ".join(
        f"cell_{i}_{n_features} * mean_{i}" for i in range(n_features)
    )
    weights = [
        f"cell_{i}_{n_features} AS {name}_weight" for i, name in enumerate(features)
    ]
    return system.selectExpr(
        key, f"mean_{n_features} - ({weighted_sum}) AS intercept", *weights
    ).where("intercept IS NOT NULL")


def fitted_value(features: Sequence[str]) -> str:
    """Return the SQL prediction expression for a row that has been joined to its coefficients."""
    return " + ".join(["intercept", *(f"{name}_weight * {name}" for name in features)])
