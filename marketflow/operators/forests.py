"""Parallel training of one random forest per key, where Spark ML would need a separate job for each."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketflow.models.trees import sum_tree_predictions
from marketflow.operators.frames import aggregate, with_columns
from marketflow.operators.skew import repartition_by_key
from marketflow.session import block_rows

TREES = 100
SEED = 42

# Target workload per group (trees times rows), measured in blocks of rows.
_BLOCKS_PER_GROUP = 6


def fit_predict_forests(
    df: DataFrame, features: Sequence[str], n_trees: int = TREES, seed: int = SEED
) -> DataFrame:
    """Fit `price` on the `learn` rows of each `ticker` and `fit`; return the `predict` rows with `predicted` added.

    Each forest has one row per `price_date` and role, so the date range bounds its input size. Tickers with more days
    (`n`) have their trees spread over more groups, and Spark averages the predictions.
    """
    model_rows = df.where("learn OR predict")
    with_tree_count = with_columns(
        model_rows,
        share=f"INT(greatest({_BLOCKS_PER_GROUP * block_rows(df.sparkSession)} DIV n, 1))",
    )
    replicated = with_columns(
        with_tree_count, first_tree=f"explode(sequence(0, {n_trees - 1}, share))"
    )
    columns, feature_cols = df.columns, list(features)

    def fit_predict_group(table: pa.Table) -> pa.Table:
        train = table.filter(table["learn"]).sort_by("price_date")
        queries = table.filter(table["predict"])
        if len(train) and len(queries):
            first_tree = table["first_tree"][0].as_py()
            trees_per_group = table["share"][0].as_py()
            prices = _to_matrix(train, ["price"])[:, 0]
            tree_ids = range(first_tree, min(first_tree + trees_per_group, n_trees))
            sums = sum_tree_predictions(
                _to_matrix(train, feature_cols),
                prices,
                _to_matrix(queries, feature_cols),
                tree_ids,
                seed,
            )
            outputs = (
                sums,
                np.full_like(sums, prices.min()),
                np.full_like(sums, prices.max()),
            )
        else:
            queries = queries.slice(0, 0)
            outputs = np.empty((3, 0))
        return pa.table(
            [*queries.select(columns).columns, *outputs],
            [*columns, "votes", "lowest", "highest"],
        )

    group_key = ("ticker", "fit", "first_tree")
    schema = (
        f"{df.schema.toNullable().toDDL()}, votes DOUBLE, lowest DOUBLE, highest DOUBLE"
    )
    partial_sums = (
        repartition_by_key(replicated, group_key)
        .groupBy(*group_key)
        .applyInArrow(fit_predict_group, schema)
    )
    # Clipping only guards against rounding error: the exact mean is always within the range of the labels.
    return aggregate(
        partial_sums,
        columns,
        predicted=f"least(greatest(sum(votes) / {n_trees}, min(lowest)), max(highest))",
    )


def _to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.array([table[column].to_numpy() for column in columns], float).T
