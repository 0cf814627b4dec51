"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from marketflow.operators.frames import aggregate
from marketflow.operators.skew import salted_join
from marketflow.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node in its component. `edges` has two integer columns.

    Path lengths shrink geometrically across iterations. The steps use only aggregations and joins, so a node's
    neighbourhood never has to fit in a single task.
    """
    non_loop_edges = edges.toDF("one", "other").where("one != other")
    edges = checkpoint(
        non_loop_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["node"], lowest="min(root)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(edges, _min_neighbours(edges).toDF("root", "lowest"), "root")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _min_neighbours(edges), "node", "inner")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("posexplode(array(node, root)) AS (side, node)")
    return (
        aggregate(endpoints, ["node"], tangled="count(*) > 1 AND min(side) = 0")
        .where("tangled")
        .count()
        == 0
    )
