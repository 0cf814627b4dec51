"""Tests for the attention model, its distributed training on Spark, and the unigram baseline."""

import base64
import math
import os
from pathlib import Path

import numpy as np
import pytest

from marketflow.llm import queries, sql
from marketflow.llm.attention import Architecture, Network
from marketflow.llm.corpus import is_held_out, read_documents
from marketflow.llm.language_model import TrainingSchedule, score_texts, train_on_texts
from marketflow.llm.subwords import ID_TYPE, VOCABULARY_FILE, subword_ids
from marketflow.llm.unigram import count_words
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_dicts,
    make_documents,
    make_edge_case_documents,
)
from tests.support import assert_matches_sql

TINY_ARCHITECTURE = Architecture(
    symbols=12, classes=3, width=4, hidden=6, context=2, stride=3
)
SHORT = TrainingSchedule(shard_tokens=8000, phases=2, batch_windows=8)


def make_tiny_network(weight_std: float) -> Network:
    initial = Network.initial(TINY_ARCHITECTURE, 1 / np.arange(1, 13), seed=0)
    return Network(
        TINY_ARCHITECTURE,
        initial.class_bounds,
        np.random.default_rng(1).normal(0, weight_std, len(initial.weights)),
    )


def test_windows_overlap_and_score_each_token_and_eos_once():
    windows, window_counts = TINY_ARCHITECTURE.windows(
        np.array([1, 2, 3, 4, 5, 6, 7]), np.array([6, 0, 1]), end=0
    )
    targets = windows[:, TINY_ARCHITECTURE.context + 1 :].ravel()
    assert (
        targets[targets < TINY_ARCHITECTURE.symbols].tolist(),
        window_counts.tolist(),
    ) == ([1, 2, 3, 4, 5, 6, 0, 0, 7, 0], [3, 1, 1])
    assert windows[:2].tolist() == [[0, 0, 0, 1, 2, 3], [1, 2, 3, 4, 5, 6]]


@pytest.mark.parametrize("spread", [0.5, 6], ids=["usual", "huge_logits"])
def test_predictions_are_normalised_and_causal(spread):
    windows = np.array(
        [[3, 1, 4, 1, token, 11 - token] for token in range(12)], np.uint16
    )
    log_probs = make_tiny_network(spread).log_probabilities(windows)
    assert np.exp(log_probs[:, 1]).sum() == pytest.approx(1)
    assert np.ptp(log_probs[:, 0]) < 1e-6


def test_predictions_attend_to_full_window():
    log_probs = make_tiny_network(0.5).log_probabilities(
        np.array([[3, 1, 4, 1, 5, 9], [2, 1, 4, 1, 5, 9]], np.uint16)
    )
    assert (np.abs(log_probs[0] - log_probs[1]) > 1e-4).all()


def test_gradient_matches_finite_differences():
    network = make_tiny_network(0.5)
    gradient = make_tiny_network(0)
    windows, _ = TINY_ARCHITECTURE.windows(
        np.random.default_rng(2).integers(0, 12, 20), np.array([13, 7]), end=0
    )
    network.log_probabilities(windows, gradient)

    def loss(delta: np.ndarray) -> float:
        return (
            -Network(TINY_ARCHITECTURE, network.class_bounds, network.weights + delta)
            .log_probabilities(windows)
            .sum()
        )

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.weights))
    ]
    np.testing.assert_allclose(gradient.weights, numerical_gradient, atol=1e-6)


def test_subword_ids_decode_to_lowercased_words(spark):
    texts = ["Hello,  WORLD\n<|endoftext|> É\u00a0x 😀 hello,", "", None, "y" * 500]
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    id_to_token = {
        int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)
    }
    for row in collect_dicts(
        make_documents(spark, texts).withColumn("ids", subword_ids(spark, "text"))
    ):
        expected = b"".join(
            b" " + word for word in (row["text"] or "").encode().lower().split()
        )
        assert (
            b"".join(
                id_to_token[token_id] for token_id in np.frombuffer(row["ids"], ID_TYPE)
            )
            == expected
        )


def test_shard_averaging_learns_long_range_dependency_regardless_of_partitioning(spark):
    pairs = {"red": "stop", "green": "go", "blue": "wait"}
    colours = np.random.default_rng(0).choice(list(pairs), (400, 20))
    docs = make_documents(
        spark,
        [
            " ".join(f"{colour} always means {pairs[colour]}" for colour in row)
            for row in colours
        ],
    )
    models = [
        train_on_texts(docs.repartition(num_partitions), schedule=SHORT)
        for num_partitions in (1, 5)
    ]
    np.testing.assert_allclose(
        models[0].network.weights, models[1].network.weights, atol=1e-4
    )
    eval_docs = make_documents(spark, ["red always means stop", "red always means go"])
    correct_score, incorrect_score = (
        row["score"] for row in collect_dicts(score_texts(eval_docs, models[0]))
    )
    assert correct_score > incorrect_score + 1


def test_job_matches_sql_and_model_is_comparable_to_unigram_baseline(spark, sample):
    result = queries.language_model_scores(spark, sample)
    scores = assert_matches_sql(result, sql.UNIGRAM_SCORES_SQL, sample).to_pandas()
    held_out = scores[scores.held_out]
    assert np.isfinite(scores.score).all() and (scores.score < 0).all()
    assert held_out.score.sum() > 1.05 * held_out.base_score.sum()


def test_unigram_scores_match_sql_with_words_outside_broadcast_vocabulary(
    spark, small_sample
):
    docs = read_documents(spark, small_sample).withColumn(
        "held_out", is_held_out(10, 0)
    )
    model = count_words(docs.where("NOT held_out"))
    scored = model.add_scores(
        docs.withColumn("part", model.common_part("text", common_words=50)), "part"
    )
    assert_matches_sql(
        scored,
        f"SELECT * EXCLUDE (train_tokens) FROM ({sql.UNIGRAM_SCORES_SQL})",
        small_sample,
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = collect_dicts(
        score_texts(
            docs, train_on_texts(docs, schedule=TrainingSchedule(shard_tokens=100_000))
        )
    )
    scores = [row["score"] for row in rows]
    assert len(rows) == 10 and all(-math.inf < score < 0 for score in scores)
    assert scores[1:3] == pytest.approx([scores[0]] * 2) and scores[4] == pytest.approx(
        scores[5]
    )
    assert scores[3] < 100 * scores[4]
    assert_extra_columns_preserved(rows)


def test_model_trained_on_empty_corpus_can_score(spark):
    empty_docs = make_documents(spark, [])
    model = train_on_texts(empty_docs)
    assert score_texts(empty_docs, model).isEmpty()
    assert -50 < score_texts(make_documents(spark, ["a b"]), model).first().score < 0
