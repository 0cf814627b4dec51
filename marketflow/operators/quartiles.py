"""Exact quartiles and box plot statistics of each ticker's closes."""

from dataclasses import replace

from pyspark.sql import DataFrame

from marketflow.operators.frames import aggregate
from marketflow.operators.series import Series
from marketflow.operators.skew import lookup_join
from marketflow.session import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey fences lie this many IQRs beyond the quartiles; a close within the tolerance of a fence is not an outlier.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

# The sketch's rank error is 1 / accuracy. A bracket extends five times that error to each side of its quartile.
_SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 5 / _SKETCH_ACCURACY

_QUARTILE_FRACTIONS_SQL = (
    f"array({', '.join(f'{fraction}D' for fraction in QUARTILES.values())})"
)


def with_quartiles(series: Series) -> Series:
    """Add the exact, linearly interpolated `q1`, `median` and `q3` of each ticker's closes to its rows."""
    whole = series.whole.selectExpr(
        "*",
        f"percentile(close_price, {_QUARTILE_FRACTIONS_SQL}) OVER (PARTITION BY ticker) AS cuts",
    )
    whole = whole.selectExpr(
        "* EXCEPT (cuts)", *(f"cuts[{i}] AS {name}" for i, name in enumerate(QUARTILES))
    )
    if series.split is None:
        return replace(series, whole=whole)
    split_rows = checkpoint(series.split.where("NOT borrowed"))
    return replace(
        series,
        whole=whole,
        split=lookup_join(
            split_rows, checkpoint(_long_series_quartiles(split_rows)), "ticker"
        ),
    )


def box_plot_stats(series: Series) -> DataFrame:
    """Return the quartiles, whiskers and outlier count per ticker."""
    return _with_outlier_side(series).aggregate(
        n="count(*)",
        **{name: f"max({name})" for name in QUARTILES},
        whisker_low="least(min(close_price) FILTER (WHERE side IS NULL), max(q1))",
        whisker_high="greatest(max(close_price) FILTER (WHERE side IS NULL), max(q3))",
        outliers="count(side)",
    )


def find_outliers(series: Series) -> DataFrame:
    """Return the closes outside the Tukey fences, with the `side` and value of the `fence` they cross."""
    outliers = _with_outlier_side(series).rows().where("side IS NOT NULL")
    return outliers.selectExpr(
        "ticker",
        "bar_time",
        "close_price",
        "side",
        "IF(side = 'low', low_fence, high_fence) AS fence",
    )


def approximate_quartiles(bars: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate quartiles within a rank error of 1 / `accuracy`, using mergeable sketches instead of a sort."""
    summary = aggregate(
        bars.where("ticker IS NOT NULL AND close_price IS NOT NULL"),
        ["ticker"],
        n="count(*)",
        min_close="min(close_price)",
        cuts=f"percentile_approx(close_price, {_QUARTILE_FRACTIONS_SQL}, {accuracy})",
        max_close="max(close_price)",
    )
    quartile_exprs = [f"cuts[{i}] AS {name}" for i, name in enumerate(QUARTILES)]
    return summary.selectExpr("ticker", "n", "min_close", *quartile_exprs, "max_close")


def _with_outlier_side(series: Series) -> Series:
    margin = f"{IQR_MULTIPLIER}D * (q3 - q1)"
    with_fences = with_quartiles(series).with_columns(
        low_fence=f"q1 - {margin}", high_fence=f"q3 + {margin}"
    )
    return with_fences.with_columns(
        side=f"""CASE WHEN close_price < low_fence - {FENCE_TOLERANCE} THEN 'low'
                      WHEN close_price > high_fence + {FENCE_TOLERANCE} THEN 'high' END"""
    )


def _long_series_quartiles(df: DataFrame) -> DataFrame:
    """Compute exact quartiles of a long series without a full sort.

    A quantile sketch brackets each quartile. Closes within a bracket are counted by value, and all others are binned
    by the gap they fall in, which leaves about 0.3% of the closes to rank.
    """
    edges = ", ".join(
        f"{fraction - _BRACKET_MARGIN}D, {fraction + _BRACKET_MARGIN}D"
        for fraction in QUARTILES.values()
    )
    sketch = aggregate(
        df,
        ["ticker"],
        edges=f"percentile_approx(close_price, array({edges}), {_SKETCH_ACCURACY})",
    )
    brackets = [
        (f"edges[{2 * i}]", f"edges[{2 * i + 1}]") for i in range(len(QUARTILES))
    ]
    in_bracket = " OR ".join(
        f"(close_price >= {low} AND close_price <= {high})" for low, high in brackets
    )
    binned = lookup_join(df, checkpoint(sketch), "ticker").selectExpr(
        "ticker",
        "n",
        "close_price",
        f"IF(n <= {_SKETCH_ACCURACY} OR {in_bracket}, close_price, NULL) AS exact_value",
        " + ".join(f"INT(close_price > {high})" for _, high in brackets) + " AS gap",
    )
    bins = aggregate(
        binned,
        ["ticker", "n", "gap", "exact_value"],
        value="min(close_price)",
        closes="count(*)",
    )
    ranked = bins.selectExpr(
        "*", "sum(closes) OVER (PARTITION BY ticker ORDER BY value) AS closes_so_far"
    )
    quartiles = {}
    for name, fraction in QUARTILES.items():
        position = f"((n - 1) * {fraction}D)"
        lower = f"min(value) FILTER (WHERE closes_so_far > floor({position}))"
        upper = f"min(value) FILTER (WHERE closes_so_far > ceil({position}))"
        quartiles[name] = (
            f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"
        )
    return aggregate(ranked, ["ticker", "n"], **quartiles).drop("n")
