"""Text quality classifier trained with positive-unlabelled (PU) learning, so it needs no negative examples.

The class prior, the fraction of high-quality text in the corpus, comes from best-bin estimation (Garg et al., 2021).
A logistic model then minimises the non-negative unbiased risk (Kiryo et al., 2017).
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    zip_with,
)

from marketflow.llm.quality_features import FEATURES, text_features
from marketflow.session import checkpoint

# Maximum number of rows sampled from each of the positive and unlabelled tables to fit the weights.
SAMPLE_ROWS = 50_000

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
_L2_PENALTY = 0.5
_MIN_STD = 0.01

# Best-bin estimation: bins per unit of log-odds, the histogram range, and the confidence bound's failure probability.
_BINS_PER_UNIT = 50
_MAX_LOG_ODDS = 20
_CONFIDENCE_DELTA = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over `quality_features.FEATURES`, and the class prior used to fit it."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def log_odds(self, features: Column) -> Column:
        """Return the log-odds that a text with these features is high quality."""
        products = zip_with(
            features, lit(list(self.weights)), lambda value, weight: value * weight
        )
        return aggregate(
            products, lit(self.bias), lambda total, product: total + product
        )

    def score(self, features: Column) -> Column:
        """Return the probability that a text with these features is high quality, or 0 if it has no words."""
        return coalesce(1 / (1 + exp(-self.log_odds(features))), lit(0.0))


def train_quality_model(
    positives: DataFrame, unlabelled: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Train on the `text` of trusted positives and of an unlabelled corpus, which may include them.

    The prior is estimated from all rows, and the weights from up to `sample_rows` rows of each table. Samples are
    reweighted to match their table's score distribution, since a sample with fewer positives than the prior implies
    would bias the model towards accepting low-quality text. The result is independent of partitioning.

    Null and empty texts are ignored, and duplicate rows count once per occurrence. If either table has no text, the
    model scores every text 0.5.
    """
    positive_df, unlabelled_df = (
        checkpoint(docs.select(text_features("text").alias("features"))).dropna()
        for docs in (positives, unlabelled)
    )
    samples = _sample_distinct_rows(positive_df, sample_rows), _sample_distinct_rows(
        unlabelled_df, sample_rows
    )
    if not all(map(len, samples)):
        return QualityModel((0.0,) * len(FEATURES), 0.0, 0.5)
    ranker = QualityModel(*_minimise(_separation_gradients, *samples), prior=0.5)
    histograms = _compute_score_histogram(
        positive_df, ranker
    ), _compute_score_histogram(unlabelled_df, ranker)
    prior = estimate_class_prior(*histograms)
    sample_weights = [
        compute_sample_weights(rows @ ranker.weights + ranker.bias, counts)
        for rows, counts in zip(samples, histograms)
    ]
    return QualityModel(
        *_minimise(
            lambda pos, unl: risk_gradients(pos, unl, prior, sample_weights), *samples
        ),
        prior,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` from 0 to 1, computed on each row's full text. Null and empty texts score 0."""
    return docs.withColumn("score", model.score(text_features("text")))


def estimate_class_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled rows from two histograms in ascending score order.

    Above a score that no negative reaches, the ratio of the two tail probabilities equals the prior. Uses the tail
    whose ratio has the lowest upper confidence bound.
    """
    pos_tail, unl_tail = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in (positives, unlabelled)
    )
    margin = sum(
        math.sqrt(math.log(4 / _CONFIDENCE_DELTA) / (2 * counts.sum()))
        for counts in (positives, unlabelled)
    )
    pos_tail, unl_tail = pos_tail[pos_tail > 0], unl_tail[pos_tail > 0]
    return float((unl_tail / pos_tail)[np.argmin((unl_tail + margin) / pos_tail)])


def compute_sample_weights(log_odds: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Return the fraction of the table each sampled row represents, assigning each bin to the nearest sampled rows."""
    sample_bins = np.clip(
        (log_odds + _MAX_LOG_ODDS) * _BINS_PER_UNIT, 0, len(histogram) - 1
    ).astype(int)
    bins, bin_indices, sample_counts = np.unique(
        sample_bins, return_inverse=True, return_counts=True
    )
    population_counts = np.add.reduceat(
        histogram, [0, *((bins[:-1] + bins[1:]) // 2 + 1)]
    )
    return (population_counts / sample_counts)[bin_indices] / histogram.sum()


def risk_gradients(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    sample_weights: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients of the non-negative risk with respect to the log-odds of both samples.

    The risk is `prior * P(+) + max(0, U(-) - prior * P(-))`, where P and U are the samples' mean logistic losses under
    the given label, weighted by `sample_weights`. The second term estimates the loss on negatives. It only goes
    negative through overfitting, in which case the returned gradients push it back towards zero instead.
    """
    pos_weights = prior * sample_weights[0]
    unl_weights = sample_weights[1]
    pos_as_neg_grad = pos_weights * _sigmoid(positives)
    unl_grad = unl_weights * _sigmoid(unlabelled)
    if unl_weights @ np.logaddexp(0, unlabelled) < pos_weights @ np.logaddexp(
        0, positives
    ):
        return pos_as_neg_grad, -unl_grad
    return -pos_weights * _sigmoid(-positives) - pos_as_neg_grad, unl_grad


def _separation_gradients(
    positives: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute logistic loss gradients for positive vs. unlabelled classification, which ranks texts without a prior."""
    return -_sigmoid(-positives) / len(positives), _sigmoid(unlabelled) / len(
        unlabelled
    )


def _minimise(
    gradient_fn: Callable, positives: np.ndarray, unlabelled: np.ndarray
) -> tuple[tuple[float, ...], float]:
    """Fit the weights and bias with full-batch Adam on standardised features."""
    mean = unlabelled.mean(axis=0)
    std = np.maximum(unlabelled.std(axis=0), _MIN_STD)
    x_pos, x_unl = (
        np.column_stack([(rows - mean) / std, np.ones(len(rows))])
        for rows in (positives, unlabelled)
    )
    weights, momentum, variance = np.zeros((3, x_pos.shape[1]))
    for step in range(1, _TRAINING_STEPS + 1):
        pos_grad, unl_grad = gradient_fn(x_pos @ weights, x_unl @ weights)
        gradient = pos_grad @ x_pos + unl_grad @ x_unl
        gradient[:-1] += _L2_PENALTY / len(x_pos) * weights[:-1]
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        weights = weights - step_size * momentum / (np.sqrt(variance) + 1e-9)
    unscaled_weights = weights[:-1] / std
    return tuple(unscaled_weights.tolist()), float(
        weights[-1] - unscaled_weights @ mean
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _sample_distinct_rows(df: DataFrame, limit: int) -> np.ndarray:
    """Sample up to `limit` distinct rows by hash, returning all of them if they fit within the limit."""
    hashed = df.selectExpr("features", "xxhash64(features) AS lot")
    distinct_count = hashed.selectExpr(
        "greatest(approx_count_distinct(lot), 1)"
    ).first()[0]
    sample = (
        hashed.where(f"pmod(lot, {distinct_count}) < {2 * limit}")
        .distinct()
        .orderBy("lot")
        .limit(limit)
        .toArrow()
    )
    return (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
        .astype(np.float64)
    )


def _compute_score_histogram(df: DataFrame, ranker: QualityModel) -> np.ndarray:
    max_bin = 2 * _MAX_LOG_ODDS * _BINS_PER_UNIT
    bin_index = floor(
        (ranker.log_odds(col("features")) + _MAX_LOG_ODDS) * _BINS_PER_UNIT
    )
    bins = (
        df.groupBy(least(greatest(bin_index, lit(0)), lit(max_bin)).alias("bin"))
        .count()
        .toArrow()
    )
    return np.bincount(bins["bin"], bins["count"], max_bin + 1)
