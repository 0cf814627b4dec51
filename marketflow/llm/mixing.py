"""Weighted source mixing: allocate a token budget over a hierarchy, then sample each leaf from seeded, shuffled epochs.

Budgets and cutoffs are computed from a narrow table of token counts. The texts are joined to just one row per leaf.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    struct,
    to_json,
    try_element_at,
)

from marketflow.llm.corpus import with_struct_fields, split_words
from marketflow.operators.frames import aggregate, unique_column_name, with_columns
from marketflow.operators.skew import lookup_join
from marketflow.session import checkpoint

MAX_EPOCHS = 2

# Combined with the seed and the epoch number to give a document's sort key within an epoch.
_DOC_HASH = "xxhash64(doc_id, text)"


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: the column that names its nodes, and their weights relative to their siblings.

    Keys of `weights` are node names such as `de`, or full paths such as `news/de`, which take precedence. Unlisted
    nodes and nodes with a null name get the `default` weight. A weight of 0 excludes a node.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative."
            )

    def weight(self, depth: int) -> Column:
        """Return the weight of the node at the 1-based `depth` of a leaf's `path`."""
        weight_map = map_from_arrays(
            lit(list(self.weights)), lit([float(w) for w in self.weights.values()])
        )
        lookup_keys = (
            array_join(F.slice("path", 1, depth), "/", ""),
            col("path")[depth - 1],
        )
        matches = (
            try_element_at(weight_map.cast("MAP<STRING, DOUBLE>"), key)
            for key in lookup_keys
        )
        return coalesce(*matches, lit(float(self.default)))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None = None,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Sample `budget` tokens (default: the corpus total) and return one row per selected document and epoch.

    `allocate_budget` assigns each leaf a budget. A leaf's documents are reshuffled with the seed for every epoch and
    selected in that order until the budget is met. Adds `epoch` (0-based), `place` (the sort key within the epoch),
    `n_tokens` and `taken_tokens`, which is below `n_tokens` only at the budget cutoff. Texts are not truncated.

    `tokens` is a document's token count and defaults to its word count. Documents with no tokens, such as null and
    empty texts, are never selected. Null is a valid node name. Rows with the same id and text share a sort key, so
    they are selected together, and at the cutoff they split the remaining budget, rounded up.
    """
    token_count = expr(f"size({split_words('text')})") if tokens is None else tokens
    path = array(*(col(level.column).cast("string") for level in levels))
    counted_docs = with_struct_fields(
        docs, struct(token_count.cast("long").alias("n_tokens"))
    ).where("n_tokens > 0")
    doc_sizes = checkpoint(
        counted_docs.select(
            path.alias("path"), expr(f"{_DOC_HASH} AS identity"), "n_tokens"
        )
    )
    leaves = aggregate(
        doc_sizes, ["path"], tokens="sum(n_tokens)", documents="count(*)"
    )
    cutoffs = _find_budget_cutoffs(
        doc_sizes, allocate_budget(leaves, levels, budget, max_epochs), seed
    )

    leaf_col = unique_column_name(docs, "leaf")
    cutoff_col = unique_column_name(docs, "cut")
    joined = lookup_join(
        counted_docs.withColumn(leaf_col, to_json(path)),
        cutoffs.toDF(leaf_col, cutoff_col),
        leaf_col,
        "inner",
    )
    num_epochs = f"{cutoff_col}.epoch + IF({_shuffle_key(seed, f'{cutoff_col}.epoch', _DOC_HASH)} <= {cutoff_col}.place, 1, 0)"
    sampled = with_columns(
        joined,
        epoch=f"explode(slice(sequence(0, {cutoff_col}.epoch), 1, {num_epochs}))",
    )
    sampled = with_columns(sampled, place=_shuffle_key(seed, "epoch", _DOC_HASH))
    taken_tokens = f"IF(epoch = {cutoff_col}.epoch AND place = {cutoff_col}.place, {cutoff_col}.tokens, n_tokens)"
    return with_columns(sampled, taken_tokens=taken_tokens).drop(leaf_col, cutoff_col)


def allocate_budget(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None = None,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Add a `budget` column to `leaves`, based on each leaf's `path` of node names and its `tokens`.

    A node's capacity is `max_epochs` times the tokens in its subtree. Each node splits its budget among its children
    by weight, and anything above a child's capacity is redistributed to its siblings, also by weight. Only the excess
    over their combined capacity goes to the parent's siblings. Budgets are integers that sum to `budget`, or to the
    total capacity if that is lower.
    """
    weights = array(*(level.weight(depth) for depth, level in enumerate(levels, 1)))
    capacity = f"IF(array_min(weights) > 0, BIGINT(tokens * DOUBLE({max_epochs})), 0)"
    tree = checkpoint(
        with_columns(leaves.withColumn("weights", weights), supply=capacity)
    )
    requested = "sum(tokens)" if budget is None else f"{int(budget)}L"
    budgets = aggregate(
        tree,
        [expr("slice(path, 1, 0) AS node")],
        budget=f"least({requested}, sum(supply))",
    )
    for depth in range(len(levels)):
        group_keys = [
            expr(f"slice(path, 1, {depth}) AS parent"),
            expr(f"slice(path, 1, {depth + 1}) AS node"),
        ]
        children = aggregate(
            tree.where("supply > 0"),
            group_keys,
            supply="sum(supply)",
            weight=f"max(weights[{depth}])",
        )
        budgets = _allocate_among_siblings(
            children.join(budgets.toDF("parent", "total"), "parent")
        )
    return (
        tree.join(budgets.toDF("path", "budget"), "path", "left")
        .fillna(0, "budget")
        .drop("weights", "supply")
    )


def _allocate_among_siblings(children: DataFrame) -> DataFrame:
    # Water-filling: order the children by when they reach capacity, and compute a candidate rate for each as if it
    # were the first unsaturated child. The actual rate, in tokens per unit of weight, is the largest candidate.
    window_asc = "PARTITION BY parent ORDER BY supply / weight, node"
    window_desc = "PARTITION BY parent ORDER BY supply / weight DESC, node DESC"
    rate = f"(total + supply - sum(supply) OVER ({window_asc})) / sum(weight) OVER ({window_desc})"
    share = "least(supply, weight * max(rate) OVER (PARTITION BY parent))"
    shares = with_columns(with_columns(children, rate=rate), share=share)
    remainder_rank = "row_number() OVER (PARTITION BY parent ORDER BY share >= supply, floor(share) - share, node)"
    unallocated = "total - sum(floor(share)) OVER (PARTITION BY parent)"
    return shares.selectExpr(
        "node", f"floor(share) + IF({remainder_rank} <= {unallocated}, 1, 0) AS budget"
    )


def _shuffle_key(seed: int, epoch: str, doc_hash: str) -> str:
    return f"xxhash64({seed}L, {epoch}, {doc_hash})"


def _find_budget_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Find the epoch and sort key at which each leaf's budget runs out, and the tokens left for that document.

    To avoid sorting a whole leaf, the sort keys of its n documents are split into about sqrt(n) range buckets. One
    running total finds the cutoff bucket, and a second finds the cutoff within it.
    """
    cutoff_exprs = (
        "INT(budget DIV tokens) AS epoch",
        "budget % tokens AS rest",
        "63 - INT(log2(documents) / 2) AS low_bits",
    )
    budgets = checkpoint(
        budgets.where("budget > 0").selectExpr("to_json(path) AS leaf", *cutoff_exprs)
    )
    keyed_docs = lookup_join(
        with_columns(doc_sizes, leaf="to_json(path)"), budgets, "leaf", "inner"
    )
    keyed_docs = with_columns(keyed_docs, place=_shuffle_key(seed, "epoch", "identity"))
    keyed_docs = with_columns(keyed_docs, stretch="shiftright(place, low_bits)")
    cutoff_buckets = checkpoint(
        _find_cutoff_unit(keyed_docs, "stretch").selectExpr(
            "leaf", "stretch AS last_stretch", "rest"
        )
    )
    bucket_docs = lookup_join(
        keyed_docs.drop("rest"), cutoff_buckets, "leaf", "inner"
    ).where("stretch = last_stretch")
    cutoffs = budgets.drop("rest").join(
        _find_cutoff_unit(bucket_docs, "place"), "leaf", "left"
    )
    return checkpoint(
        cutoffs.selectExpr(
            "leaf", "struct(epoch, place, ceil(rest / documents) AS tokens) AS cut"
        )
    )


def _find_cutoff_unit(keyed_docs: DataFrame, unit_col: str) -> DataFrame:
    """Find the `unit_col` value that exhausts each leaf's remaining budget (`rest`), and the budget left for it."""
    unit_totals = aggregate(
        keyed_docs,
        ["leaf", "rest", unit_col],
        tokens="sum(n_tokens)",
        documents="count(*)",
    )
    remaining = with_columns(
        unit_totals,
        rest=f"rest + tokens - sum(tokens) OVER (PARTITION BY leaf ORDER BY {unit_col})",
    )
    return remaining.where("rest BETWEEN 1 AND tokens")
