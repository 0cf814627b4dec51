"""Tests for the positive-unlabelled (PU) quality classifier. The low-quality documents are synthetic."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketflow.llm import queries
from marketflow.llm.quality_classifier import (
    estimate_class_prior,
    risk_gradients,
    compute_sample_weights,
    score_quality,
    train_quality_model,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_dicts,
    make_documents,
    make_edge_case_documents,
    random_text,
)


def test_predicts_held_out_labels(spark, sample):
    scores = queries.quality_scores(spark, sample).toPandas()
    labelled = scores.merge(pq.read_table(f"{sample}/labels.parquet").to_pandas())
    held_out = labelled[labelled.held_out]
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
    assert scores.prior[0] == pytest.approx(labelled.quality.mean(), abs=0.06)


@pytest.mark.parametrize("sample_rows", [10_000, 150])
def test_detects_low_quality_text_and_estimates_prior_without_negative_labels(
    spark, sample_rows
):
    positives = [random_text(80 + i % 50, i) for i in range(600)]
    negatives = [
        (
            random_text(100, i).replace(" ", "$$$ ")
            if i % 2
            else f"{random_text(3, i)} " * 30
        )
        for i in range(200)
    ]
    corpus = make_documents(spark, positives[300:] + negatives)
    model = train_quality_model(
        make_documents(spark, positives[:300]), corpus, sample_rows
    )
    predicted_positive = np.array(
        [row["score"] >= 0.5 for row in collect_dicts(score_quality(corpus, model))]
    )
    assert model.prior == pytest.approx(0.6, abs=0.05)
    assert (
        predicted_positive[:300].mean() >= 0.97 and not predicted_positive[300:].any()
    )


def test_model_is_independent_of_partitioning(spark):
    positives = [random_text(80 + i % 50, i) for i in range(200)]
    tables = make_documents(spark, positives[:100]), make_documents(
        spark, positives[100:] + ["buy now! " * 40] * 50
    )
    model_a, model_b = (
        train_quality_model(*(docs.repartition(num_partitions) for docs in tables), 40)
        for num_partitions in (1, 7)
    )
    assert model_a == model_b


def test_sample_weights_represent_nearest_ranked_rows():
    histogram = np.bincount([500, 520, 1400, 1500], [1, 3, 2, 4], 2001)
    assert compute_sample_weights(
        np.array([10.0, -10.0, 10.0]), histogram
    ) == pytest.approx([0.3, 0.4, 0.3])


def test_class_prior_is_ratio_in_purest_tail_with_enough_samples():
    assert estimate_class_prior(
        np.array([0, 400, 599, 1]), np.array([3000, 2800, 4200, 0])
    ) == pytest.approx(0.7)


@pytest.mark.parametrize("shift, overfitted", [(0, False), (6, True)])
def test_non_negative_risk_gradients_match_finite_differences(shift, overfitted):
    def objective(log_odds: np.ndarray) -> float:
        negative_risk = weights[1] @ np.logaddexp(0, log_odds[5:]) - 0.7 * weights[
            0
        ] @ np.logaddexp(0, log_odds[:5])
        assert (negative_risk < 0) == overfitted
        return (
            -negative_risk
            if overfitted
            else 0.7 * weights[0] @ np.logaddexp(0, -log_odds[:5]) + negative_risk
        )

    weights = np.arange(1, 6) / 15, np.arange(1, 8) / 28
    log_odds = np.random.default_rng(0).normal(size=12) + shift * (np.arange(12) < 5)
    numerical_gradient = [
        (objective(log_odds + delta) - objective(log_odds - delta)) / 2e-6
        for delta in 1e-6 * np.eye(12)
    ]
    gradients = risk_gradients(log_odds[:5], log_odds[5:], 0.7, weights)
    np.testing.assert_allclose(np.concatenate(gradients), numerical_gradient, atol=1e-7)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = collect_dicts(
        score_quality(
            docs.withColumnRenamed("n_chars", "score"), train_quality_model(docs, docs)
        )
    )
    assert [row["score"] > 0 for row in rows] == [
        bool((row["text"] or "").strip()) for row in rows
    ]
    assert len(rows) == 10 and all(row["score"] <= 1 for row in rows)
    assert_extra_columns_preserved(rows)


def test_model_trained_without_positives_returns_neutral_score(spark):
    empty_docs = make_documents(spark, [])
    docs = make_documents(spark, ["some text"])
    model = train_quality_model(empty_docs, docs)
    assert score_quality(docs, model).first().score == 0.5
    assert score_quality(empty_docs, model).isEmpty()
