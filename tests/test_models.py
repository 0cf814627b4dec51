"""The NumPy arithmetic inside tasks, compared with slow and plain versions."""

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from marketflow.models import trees
from tests.support import random_walk


def make_training_windows(closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.column_stack(
        [closes, random_walk(len(closes), 8) / 100, random_walk(len(closes), 9) / 100]
    )
    return sliding_window_view(values[:-1], 30, axis=0).transpose(0, 2, 1), closes[30:]


def enumerate_tree_predictions(
    features: np.ndarray, labels: np.ndarray, query: np.ndarray
) -> list[float]:
    """What a fully grown tree predicts, under every way of breaking ties between equally good cuts."""
    cuts = []
    for feature, values in enumerate(features.T):
        distinct = np.unique(values)
        for threshold in (distinct[:-1] + distinct[1:]) / 2:
            side = (values <= threshold) == (query[feature] <= threshold)
            cuts.append(
                (sum(labels[part].var() * part.sum() for part in (side, ~side)), side)
            )
    if not cuts or np.ptp(labels) == 0:
        return [labels.mean()]
    least = min(error for error, _ in cuts)
    best = [side for error, side in cuts if error < least + 1e-9]
    return [
        outcome
        for side in best
        for outcome in enumerate_tree_predictions(features[side], labels[side], query)
    ]


def test_trees_grown_together_match_trees_grown_one_node_at_a_time():
    random = np.random.default_rng(1)
    features = np.column_stack(
        [random.normal(size=40).round(1), random.integers(3, size=40), np.ones(40)]
    )
    labels = 3 * features[:, 0] + random.normal(size=40)
    queries = random.normal(size=(12, 3))
    counts = random.poisson(1, size=(4, 40))
    for drawn, predictions in zip(
        counts, trees.fit_and_predict(features, labels, counts, queries)
    ):
        for query, predicted in zip(queries, predictions):
            outcomes = enumerate_tree_predictions(
                features.repeat(drawn, axis=0), labels.repeat(drawn), query
            )
            assert np.isclose(outcomes, predicted).any()


def test_trees_cope_with_constant_features_and_labels():
    same = np.ones((6, 2))
    varied = np.arange(12.0).reshape(6, 2)
    assert trees.sum_tree_predictions(
        varied, np.full(6, 2.0), same[:1], range(5), 42
    ) == [10.0]
    assert trees.fit_and_predict(
        same, np.arange(6.0), np.ones((1, 6), int), varied[:1]
    ) == [[2.5]]


def test_a_tree_is_the_same_whichever_task_grows_it():
    features = np.random.default_rng(2).normal(size=(80, 1))
    labels = features[:, 0] ** 2
    shares = [
        trees.sum_tree_predictions(features, labels, features, share, 42)
        for share in ([0, 2], [1])
    ]
    np.testing.assert_allclose(
        sum(shares),
        trees.sum_tree_predictions(features, labels, features, range(3), 42),
    )


def test_a_forest_sorts_its_features_once_however_many_batches_its_trees_take():
    sorts = []

    class Counted(np.ndarray):
        def argsort(self, *args, **options) -> np.ndarray:
            sorts.append(self.size)
            return np.asarray(self).argsort(*args, **options)

    features = np.random.default_rng(6).normal(size=(1000, 3))
    trees.sum_tree_predictions(
        features.view(Counted), features[:, 0], features[:2], range(100), 42
    )
    assert sum(sorts) == features.size


def test_a_batch_of_trees_leaves_no_trace_in_the_next():
    random = np.random.default_rng(7)
    features = random.normal(size=(7000, 1)).round(2)
    labels = features[:, 0] + random.normal(size=7000)
    queries = random.normal(size=(20, 1))
    alone = sum(
        trees.sum_tree_predictions(features, labels, queries, [tree], 42)
        for tree in range(10)
    )
    np.testing.assert_allclose(
        trees.sum_tree_predictions(features, labels, queries, range(10), 42), alone
    )


@pytest.mark.parametrize("rows", [255, 257, 65_537])
def test_trees_tell_all_values_apart_in_a_series_of_any_length(rows):
    features = np.column_stack([np.zeros(rows), np.arange(rows)[::-1]])
    asked = features[[0, 1, rows // 2, -2, -1]]
    predicted = trees.fit_and_predict(
        features, features[:, 1], np.ones((1, rows), int), asked
    )
    np.testing.assert_array_equal(predicted[0], asked[:, 1])
