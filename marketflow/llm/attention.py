"""A small causal self-attention model in NumPy: what one task does with its windows.

The network is one transformer block: embeddings, masked attention with a learned bias per distance, and a feed-forward
layer, both with residual connections. Its softmax has two levels, first a class of symbols and then a member of it.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from marketflow.llm.words import group_offsets, group_positions, concat_ranges

# Only logits beyond this are shifted by their maximum before a softmax, for that is slow and seldom needed.
_SAFE_LOGIT = 60.0


@dataclass(frozen=True)
class Architecture:
    """The model's sizes. A window has `context` symbols that are only read, and then `stride` that are scored."""

    symbols: int = 2048
    classes: int = 16
    width: int = 16
    hidden: int = 16
    context: int = 4
    stride: int = 12

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """The shape of each weight array. The extra embedding is for padding."""
        square = (self.width, self.width)
        return {
            "embedding": (self.symbols + 1, self.width),
            "query": square,
            "key": square,
            "value": square,
            "distance": (self.context + self.stride,),
            "expand": (self.width, self.hidden),
            "contract": (self.hidden, self.width),
            "classes": (self.classes, self.width),
            "members": (self.symbols, self.width),
        }

    def windows(
        self, symbols: np.ndarray, counts: np.ndarray, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Overlapping windows over texts of `counts` symbols each, and their number per text.

        Every symbol of a text, and the `end` after it, is among the last `stride` of exactly one window. Before a text
        stand `end` symbols, and after it the padding symbol, which is never scored.
        """
        per_text = counts // self.stride + 1
        starts = group_offsets(per_text * self.stride + self.context + 1)
        line = np.full(starts[-1], self.symbols, np.uint16)
        line[starts[:-1, None] + np.arange(self.context + 1)] = end
        line[concat_ranges(starts[:-1] + self.context + 1, counts)] = symbols
        line[starts[:-1] + self.context + 1 + counts] = end
        firsts = np.repeat(starts[:-1], per_text) + self.stride * group_positions(
            per_text
        )
        return (
            sliding_window_view(line, self.context + self.stride + 1)[firsts],
            per_text,
        )


class Network:
    """The model with the flat vector `weights`. Class `c` has the symbols from `class_bounds[c]` up to the next."""

    def __init__(
        self, shape: Architecture, class_bounds: np.ndarray, weights: np.ndarray
    ):
        self.shape = shape
        self.class_bounds = class_bounds
        self.weights = weights
        shapes = shape.shapes()
        parts = np.split(
            weights, group_offsets([math.prod(one) for one in shapes.values()])[1:-1]
        )
        self._arrays = {
            name: part.reshape(shapes[name]) for name, part in zip(shapes, parts)
        }
        self._classes = np.repeat(
            np.arange(len(class_bounds) - 1), np.diff(class_bounds)
        )
        self._distances = (
            np.arange(shape.stride)[:, None]
            + shape.context
            - np.arange(shape.context + shape.stride)
        )

    @classmethod
    def initial(cls, shape: Architecture, counts: np.ndarray, seed: int) -> "Network":
        """A random network that starts out as the unigram model of the symbols' falling, positive `counts`."""
        mass = np.cumsum(np.sqrt(counts))
        inner = np.searchsorted(
            mass, mass[-1] * np.arange(1, shape.classes) / shape.classes, "right"
        )
        bounds = np.unique([0, *inner, shape.symbols])
        size = sum(map(math.prod, shape.shapes().values()))
        network = cls(
            shape,
            bounds,
            np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32),
        )
        arrays = network._arrays
        class_counts = np.add.reduceat(counts, bounds[:-1])
        arrays["distance"][:] = -np.log1p(np.arange(len(arrays["distance"])))
        arrays["classes"][: len(class_counts), 0] = np.log2(class_counts / counts.sum())
        arrays["members"][:, 0] = np.log2(
            counts / np.repeat(class_counts, np.diff(bounds))
        )
        return network

    def log_probabilities(
        self, windows: np.ndarray, gradient: "Network | None" = None
    ) -> np.ndarray:
        """The natural log-probability of each scored symbol of the windows, and 0 for padding.

        A `gradient` whose weights are zero receives the derivatives of the negated sum. Arrays are overwritten as
        soon as they have served, since the time goes into moving them through the processor's cache.
        """
        arrays = self._arrays
        context = self.shape.context
        width = self.shape.width
        inputs = windows[:, :-1].astype(np.intp)
        by_window = (len(windows), self.shape.stride, -1)
        seen = arrays["embedding"].take(inputs, axis=0)
        own = seen[:, context:].reshape(-1, width)
        keys = _transposed(seen)
        # With one head, queries and keys meet only in this product, and values can be projected after mixing.
        pairing = arrays["query"] @ arrays["key"].T / math.sqrt(width)
        queries = (own @ pairing).reshape(by_window)
        attention = self._attend(queries, keys)
        mixed = (attention @ seen).reshape(-1, width)
        state = mixed @ arrays["value"]
        state += own
        active = state @ arrays["expand"]
        active *= (gate := active > 0)
        output = active @ arrays["contract"]
        output += state
        # A constant feature, whose weights are the softmax's biases.
        output[:, 0] = 1

        slopes = {} if gradient is None else gradient._arrays
        scores = self._predict(
            output, windows[:, context + 1 :].ravel(), slopes
        ).reshape(len(windows), -1)
        if gradient is None:
            return scores

        d_state = output
        d_state[:, 0] = 0
        np.matmul(active.T, d_state, out=slopes["contract"])
        d_active = np.matmul(d_state, _transposed(arrays["contract"]), out=active)
        d_active *= gate
        np.matmul(state.T, d_active, out=slopes["expand"])
        d_state += np.matmul(d_active, _transposed(arrays["expand"]), out=state)
        np.matmul(mixed.T, d_state, out=slopes["value"])
        d_mixed = np.matmul(d_state, _transposed(arrays["value"]), out=state).reshape(
            by_window
        )
        d_logits = d_mixed @ keys
        d_logits -= _row_sums(d_logits * attention)
        d_logits *= attention
        np.add.at(
            slopes["distance"], self._distances.ravel(), d_logits.sum(axis=0).ravel()
        )
        d_queries = np.matmul(d_logits, seen, out=mixed.reshape(by_window)).reshape(
            -1, width
        )
        d_pairing = own.T @ d_queries / math.sqrt(width)
        slopes["query"][:], slopes["key"][:] = (
            d_pairing @ arrays["key"],
            d_pairing.T @ arrays["query"],
        )
        d_seen = np.matmul(attention.mT, d_mixed, out=seen)
        d_seen += np.matmul(d_logits.mT, queries, out=keys.reshape(seen.shape))
        d_state += np.matmul(d_queries, _transposed(pairing), out=state)
        d_seen[:, context:] += d_state.reshape(by_window)
        _scatter_add_rows(slopes["embedding"], inputs, d_seen)
        return scores

    def train(self, batches: Iterable[tuple[np.ndarray, float]]) -> None:
        """Take one Adam step for each batch of windows, at the learning rate that comes with it."""
        slopes, momentum, variance = np.zeros((3, len(self.weights)), np.float32)
        gradient = Network(self.shape, self.class_bounds, slopes)
        for step, (windows, rate) in enumerate(batches, 1):
            slopes.fill(0)
            self.log_probabilities(windows, gradient)
            # This trace keeps the moments of unused symbols out of the slow subnormal range.
            slopes += 1e-9
            momentum *= 0.9
            momentum += slopes
            variance *= 0.99
            variance += np.square(slopes, out=slopes)
            spread = np.sqrt(variance, out=slopes)
            spread += 1
            change = np.divide(momentum, spread, out=spread)
            change *= rate * math.sqrt(1 - 0.99**step)
            self.weights -= change

    def _attend(self, queries: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """How much each scored position of each window looks at each position up to itself."""
        attention = queries @ keys
        if attention.max() > _SAFE_LOGIT or attention.min() < -_SAFE_LOGIT:
            attention = np.where(self._distances >= 0, attention, -np.inf)
            attention -= attention.max(axis=2, keepdims=True)
        np.exp(attention, out=attention)
        attention *= np.exp(self._arrays["distance"]).take(self._distances) * (
            self._distances >= 0
        )
        attention /= _row_sums(attention)
        return attention

    def _predict(
        self, output: np.ndarray, targets: np.ndarray, slopes: dict
    ) -> np.ndarray:
        """The targets' log-probabilities. If there are `slopes` to fill, `output` is replaced by its derivatives."""
        order = targets.argsort(kind="stable")
        back = np.empty(len(targets), np.intp)
        back[order] = np.arange(len(targets))
        # In this order each class's targets lie together, and the padding comes last.
        symbols = targets.take(order).astype(np.intp)
        edges = symbols.searchsorted(self.class_bounds)
        count = edges[-1]
        scores = np.zeros(len(targets), output.dtype)
        states = output.take(order[:count], axis=0)
        classes = self._classes.take(symbols[:count])
        levels = {
            "classes": _SoftmaxLevel(
                classes, np.array([0, len(edges) - 1]), np.array([0, count])
            ),
            "members": _SoftmaxLevel(symbols[:count], self.class_bounds, edges),
        }
        both_ways = (states, _transposed(states))
        d_states = np.empty_like(output)
        for (name, level), d_own in zip(levels.items(), (output, d_states)):
            scores[:count] += _compute_level_log_probs(
                *both_ways, level, self._arrays[name], slopes.get(name), d_own
            )
        if slopes:
            d_states[count:] = 0
            d_states[:count] += output[:count]
            d_states.take(back, axis=0, out=output, mode="clip")
        return scores.take(back) * math.log(2)


class _SoftmaxLevel(NamedTuple):
    """Sorted choices. Those between two `edges` are made among the options between the matching two `bounds`."""

    choices: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray


def _compute_level_log_probs(
    states: np.ndarray,
    columns: np.ndarray,
    level: _SoftmaxLevel,
    weights: np.ndarray,
    slopes: np.ndarray | None,
    d_states: np.ndarray,
) -> np.ndarray:
    """The log2-probabilities of a level's choices, from logits in bits. With `slopes`, it fills `d_states` too.

    `columns` are the transposed states. One array holds a block of logits for each group, with a row per option.
    """
    choices, bounds, edges = level
    counts = edges[1:] - edges[:-1]
    starts = np.array([0, *accumulate((counts * (bounds[1:] - bounds[:-1])).tolist())])
    picks = choices * counts.repeat(counts) + (
        starts[:-1] - bounds[:-1] * counts - edges[:-1]
    ).repeat(counts)
    picks += np.arange(len(picks))
    odds = np.empty(starts[-1], states.dtype)
    totals = np.empty(len(states), states.dtype)
    groups = [
        (
            slice(low, high),
            slice(first, end),
            odds[start:stop].reshape(high - low, end - first),
        )
        for (low, first, start), (high, end, stop) in pairwise(
            zip(bounds.tolist(), edges.tolist(), starts.tolist())
        )
    ]
    for options, rows, block in groups:
        np.matmul(weights[options], columns[:, rows], out=block)
    chosen = odds.take(picks)
    ones = np.ones(len(weights), states.dtype)
    if odds.max() > _SAFE_LOGIT or chosen.min() < -_SAFE_LOGIT:
        for _, _, block in groups:
            block -= block.max(axis=0)
        chosen = odds.take(picks)
    for options, rows, block in groups:
        np.matmul(ones[options], np.exp2(block, out=block), out=totals[rows])
    if slopes is not None:
        np.subtract.at(odds, picks, totals)
        scales = math.log(2) / totals
        for options, rows, block in groups:
            block *= scales[rows]
            np.matmul(block, states[rows], out=slopes[options])
            np.matmul(block.T, weights[options], out=d_states[rows])
    return chosen - np.log2(totals)


def _transposed(matrices: np.ndarray) -> np.ndarray:
    """A transposed copy, which multiplies several times faster than a transposed view."""
    return matrices.mT.copy()


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Each value replaced by the sum of its row. NumPy sums and broadcasts short rows slowly, but multiplies fast."""
    size = values.shape[-1]
    return np.matmul(
        values.reshape(-1, size), np.ones((size, size), values.dtype)
    ).reshape(values.shape)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add to rows of even width that may repeat. NumPy is fast at this only in one dimension, here of number pairs."""
    pairs = table.view(np.result_type(table, np.complex64))
    cells = np.arange(pairs.size).reshape(pairs.shape).take(rows.ravel(), axis=0)
    np.add.at(pairs.ravel(), cells.ravel(), values.view(pairs.dtype).ravel())
