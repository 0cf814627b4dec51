"""Bagged regression trees, grown to full depth with exact splits on all features."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Trees are trained in batches, sized to keep the work buffers at about this length.
_SAMPLES_PER_BATCH = 30_000

# Sentinel gain for an invalid split: between equal values or past the end of a node.
_NO_SPLIT = -1

# Flags for samples routed to the left and right child. All other samples are flagged 0.
_SIDES = np.array([[1], [2]], np.int8)


class _Splits(NamedTuple):
    """Best split per node: whether one exists, its feature and threshold, and the left child's sample count."""

    possible: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left_size: np.ndarray


class _TreeBuilder:
    """Builds a forest in batches of up to `batch_size` trees, reusing the presorted features and work buffers.

    A sample is a row drawn by a tree, indexed as `tree * n_rows + row`. `order[f]` lists the samples of the current
    level, grouped by node and sorted by feature f within each node. `sizes` holds each node's sample count.
    """

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        queries: np.ndarray,
        batch_size: int,
    ):
        n_rows = len(labels)
        sorted_idx = features.T.argsort(kind="stable")
        self.ascending = np.hstack(
            [sorted_idx + tree * n_rows for tree in range(batch_size)]
        ).copy()

        # A value's rank is its first index in the sorted column. Ranks use far less CPU cache than values.
        self.columns = np.take_along_axis(features.T, sorted_idx, axis=1).copy()
        ranks = np.array(
            [
                column.searchsorted(values)
                for column, values in zip(self.columns, features.T)
            ]
        )
        self.ranks = np.tile(ranks.astype(np.min_scalar_type(n_rows)), batch_size)
        self.labels = np.tile(labels, batch_size)
        self.asked = np.tile(queries.T, batch_size).copy()
        self.queries = len(queries)

        # Pack each sample's centred label and weight into a complex number, so one lookup and cumsum cover both.
        self.pairs, self.sums = np.empty((2, batch_size * n_rows), complex)
        self.gains = np.empty(self.ranks.size)
        self.side = np.empty(batch_size * n_rows, np.int8)
        self.orders = np.empty(self.ranks.size, np.intp)

    def predict(self, counts: np.ndarray) -> np.ndarray:
        """Fit one batch of trees from their bootstrap counts and return predictions indexed by tree and query."""
        sample_weight = counts.ravel().astype(float)
        in_bag = counts.ravel() > 0
        sizes = np.count_nonzero(counts, axis=1)
        self.pairs.imag[: len(sample_weight)] = sample_weight
        order = self._by_feature(self.orders, sizes.sum())
        for samples, sorted_idx in zip(order, self.ascending[:, : len(sample_weight)]):
            _take_unchecked(
                sorted_idx, _take_unchecked(in_bag, sorted_idx).nonzero()[0], samples
            )

        predictions = np.empty(len(counts) * self.queries)
        pending = np.arange(len(predictions))
        node_ids = np.arange(len(counts)).repeat(self.queries)
        while True:
            mean, splits = self._best_splits(sample_weight, order, sizes)
            has_split = _take_unchecked(splits.possible, node_ids)
            if not has_split.all():
                at_leaf = (~has_split).nonzero()[0]
                active = has_split.nonzero()[0]
                predictions[_take_unchecked(pending, at_leaf)] = _take_unchecked(
                    mean, _take_unchecked(node_ids, at_leaf)
                )
                pending = _take_unchecked(pending, active)
                node_ids = _take_unchecked(node_ids, active)
            if not len(pending):
                return predictions.reshape(len(counts), self.queries)

            values = _take_unchecked(
                self.asked,
                _take_unchecked(splits.feature * self.asked.shape[1], node_ids)
                + pending,
            )
            child_ids = node_ids + len(sizes) * (
                values > _take_unchecked(splits.threshold, node_ids)
            )
            visited = np.zeros(2 * len(sizes), bool)
            visited[child_ids] = True
            node_ids = _take_unchecked(visited.cumsum() - 1, child_ids)
            order, sizes = self._next_level(order, sizes, splits, visited)

    def _best_splits(
        self, sample_weight: np.ndarray, order: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, _Splits]:
        """Return each node's mean label and the split that most reduces its squared error."""
        ends = sizes.cumsum()
        starts, last_idx = ends - sizes, ends - 1
        weights = _take_unchecked(sample_weight, order[0])
        labels = _take_unchecked(self.labels, order[0])
        total_weights = np.add.reduceat(weights, starts)
        mean = np.add.reduceat(weights * labels, starts) / total_weights
        impure = _is_impure(labels, starts, last_idx)
        labels -= mean.repeat(sizes)
        self.pairs.real[order[0]] = np.multiply(weights, labels, labels)
        gains = self._gains(order, sizes, total_weights)

        position_gain = gains.max(axis=0)
        position_gain[last_idx] = _NO_SPLIT
        best_gain = np.maximum.reduceat(position_gain, starts)
        candidates = (position_gain == best_gain.repeat(sizes)).nonzero()[0]
        split_idx = (
            candidates
            if len(candidates) == len(sizes)
            else candidates[candidates.searchsorted(starts)]
        )
        feature = (gains.take(split_idx, axis=1, mode="wrap") == best_gain).argmax(
            axis=0
        )

        neighbours = _take_unchecked(
            order,
            feature * order.shape[1]
            + np.array([split_idx, np.minimum(split_idx + 1, last_idx)]),
        )
        ranks = _take_unchecked(self.ranks, feature * self.ranks.shape[1] + neighbours)
        lower, upper = _take_unchecked(
            self.columns, feature * self.columns.shape[1] + ranks
        )
        midpoint = (lower + upper) / 2
        threshold = np.where(midpoint < upper, midpoint, lower)
        return mean, _Splits(
            impure & (best_gain > _NO_SPLIT), feature, threshold, split_idx + 1 - starts
        )

    def _gains(
        self, order: np.ndarray, sizes: np.ndarray, total_weights: np.ndarray
    ) -> np.ndarray:
        """Return the gain of splitting after each position in `order`, per feature. Undefined at a node's last sample."""
        weight_offset = (total_weights.cumsum() - total_weights).repeat(sizes)
        node_weight = total_weights.repeat(sizes)
        gains = self._by_feature(self.gains, order.shape[1])
        sums = self.sums[: order.shape[1]]
        label_sums, weight_sums, (left, right) = (
            sums.real,
            sums.imag,
            np.empty((2, len(sums))),
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            for gain, samples, ranks in zip(gains, order, self.ranks):
                # Centred labels sum to zero within each node, so one cumulative sum covers all nodes.
                np.add.accumulate(_take_unchecked(self.pairs, samples), out=sums)
                np.subtract(weight_sums, weight_offset, left)
                left *= np.subtract(node_weight, left, right)
                np.divide(np.square(label_sums, right), left, gain)
                sorted_ranks = _take_unchecked(ranks, samples)
                gain[(sorted_ranks[:-1] == sorted_ranks[1:]).nonzero()[0]] = _NO_SPLIT
        return gains

    def _next_level(
        self, order: np.ndarray, sizes: np.ndarray, splits: _Splits, visited: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sample order and sizes of the visited children, all left children first. Overwrites `order`."""
        n_samples = order.shape[1]
        child_sizes = np.array([splits.left_size, sizes - splits.left_size])
        split_order = _take_unchecked(
            order, (splits.feature * n_samples).repeat(sizes) + np.arange(n_samples)
        )
        self.side[split_order] = (_SIDES * visited.reshape(2, -1)).T.repeat(
            child_sizes.T.ravel()
        )
        sizes = child_sizes.compress(visited)
        next_order = self._by_feature(self.orders, sizes.sum())
        for samples, next_samples in zip(order, next_order):
            # Right-child indices are offset by the sample count; wrapping maps them back onto the same samples.
            indices = (
                (_take_unchecked(self.side, samples) == _SIDES).ravel().nonzero()[0]
            )
            next_samples[:] = samples.take(indices, mode="wrap")
        return next_order, sizes

    def _by_feature(self, buffer: np.ndarray, n_samples: int) -> np.ndarray:
        return buffer[: len(self.columns) * n_samples].reshape(-1, n_samples)


def sum_tree_predictions(
    features: np.ndarray,
    labels: np.ndarray,
    queries: np.ndarray,
    tree_ids: Sequence[int],
    seed: int,
) -> np.ndarray:
    """Fit the given trees of a forest and sum their predictions for each query.

    A tree's bootstrap sample depends only on the seed and its id, not on which task fits it.
    """
    n_rows = len(labels)
    total = np.zeros(len(queries))
    batch_size = max(min(_SAMPLES_PER_BATCH // n_rows, len(tree_ids)), 1)
    builder = _TreeBuilder(features, labels, queries, batch_size)
    for start in range(0, len(tree_ids), batch_size):
        rngs = (
            np.random.default_rng([seed, tree_id])
            for tree_id in tree_ids[start : start + batch_size]
        )
        counts = np.stack(
            [
                np.bincount(rng.integers(n_rows, size=n_rows), minlength=n_rows)
                for rng in rngs
            ]
        )
        total += builder.predict(counts).sum(axis=0)
    return total


def fit_and_predict(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return predictions indexed by tree and query, given each tree's bootstrap `counts` per row.

    All trees are built level by level, and the queries are routed down at the same time. No tree is ever stored, and
    nodes that no query reaches are not split further.
    """
    return _TreeBuilder(features, labels, queries, len(counts)).predict(counts)


def _is_impure(
    labels: np.ndarray, starts: np.ndarray, last_idx: np.ndarray
) -> np.ndarray:
    """Return whether each node contains more than one distinct label."""
    changes = np.empty(len(labels), bool)
    np.not_equal(labels[:-1], labels[1:], changes[:-1])
    changes[last_idx] = False
    return np.logical_or.reduceat(changes, starts)


def _take_unchecked(
    values: np.ndarray, indices: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Gather values at flat indices known to be valid. Bounds checking would cost more than the lookup itself."""
    return values.take(indices, None, out, "wrap")
