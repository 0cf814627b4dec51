"""Tests for the MinHash similarity join and connected components against brute-force references."""

from itertools import combinations

import numpy as np
import pytest

from marketflow.llm import jaccard_join, queries, sql
from marketflow.llm.components import connected_components
from marketflow.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)
from marketflow.llm.minhash import (
    Banding,
    SimilarityConfig,
    compute_band_hashes,
    choose_banding,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_dicts,
    make_documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import assert_matches_sql, collect_sorted_rows


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for i in np.random.default_rng(seed).integers(0, len(words), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def brute_force_similar_pairs(texts: list[str]) -> list[tuple[int, int, float]]:
    tokenised = [text.lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenised
    ]
    pairs = (
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in combinations(range(len(texts)), 2)
    )
    return [pair for pair in pairs if pair[2] >= 0.8]


def label_connected_components(num_nodes: int, edges: list[tuple]) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst, *_ in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return a cluster with pairs above and below the threshold, a transitive chain, a shared passage, and a pair exactly at 0.8."""
    cluster = [
        apply_random_edits(random_text(150, 0), 1 + i % 4, i) for i in range(120)
    ]
    chain = [
        " ".join(random_text(400, 1).split()[start : start + 100])
        for start in range(0, 160, 8)
    ]
    shared_prefix_texts = [
        f"{random_text(60, 2)} {random_text(10 + i, 100 + i)}" for i in range(30)
    ]
    return [
        *cluster,
        *chain,
        *shared_prefix_texts,
        random_text(14, 3),
        " ".join(random_text(14, 3).split()[:12]),
        "two words",
    ]


def test_chooses_longest_bands_that_meet_target_recall():
    assert choose_banding(0.8, 0.9999, 192) == Banding(31, 6)
    assert (
        Banding(31, 6).recall(0.8)
        >= 0.9999
        > max(Banding(30, 6).recall(0.8), Banding(27, 7).recall(0.8))
    )
    with pytest.raises(ValueError, match="can't reach"):
        choose_banding(0.1, 0.9999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    shingle_hashes = np.random.default_rng(0).integers(0, 2**64, (500, 100), np.uint64)
    left, right = (
        compute_band_hashes(list(subset), Banding(31, 6), seed=0)
        for subset in (shingle_hashes[:, :90], shingle_hashes[:, 10:])
    )
    assert (left == right).mean() == pytest.approx(0.8**6, abs=0.015)


def test_classes_and_link_counts_match_brute_force(
    spark, texts, no_broadcast, small_blocks
):
    near_duplicates = [
        apply_random_edits(random_text(400, 4), 1 + i % 7, i) for i in range(60)
    ]
    corpus = [
        *texts,
        *near_duplicates,
        *near_duplicates[:5],
        *[texts[5]] * 80,
        "TWO \n words",
    ]
    edges = brute_force_similar_pairs(corpus)
    docs = make_documents(spark, corpus)
    config = SimilarityConfig(block_nodes=16)
    class_ids = label_connected_components(len(corpus), edges)
    degrees = np.bincount(
        [node for edge in edges for node in edge[:2]], minlength=len(corpus)
    )
    assert collect_sorted_rows(similarity_classes(docs, config)) == list(
        zip(range(len(corpus)), class_ids, degrees)
    )
    assert collect_sorted_rows(drop_near_duplicates(docs, config), "doc_id") == [
        (class_id,) for class_id in sorted(set(class_ids))
    ]


def test_large_near_duplicate_cluster_needs_no_tile_verification(spark, monkeypatch):
    verify_tiles = jaccard_join.verify_tiles
    tile_row_counts = []

    def verify_tiles_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return verify_tiles(tiles, *args)

    monkeypatch.setattr(jaccard_join, "verify_tiles", verify_tiles_spy)
    docs = make_documents(spark, [f"{random_text(200, 0)} {i}" for i in range(3000)])
    assert set(
        collect_sorted_rows(similarity_classes(docs), "class_id", "n_links")
    ) == {(0, 2999)}
    assert tile_row_counts == [0]


def test_returns_each_pair_once_with_exact_similarity(spark, texts):
    expected_pairs = brute_force_similar_pairs(texts)
    assert (
        collect_sorted_rows(
            find_similar_pairs(
                make_documents(spark, texts), SimilarityConfig(block_nodes=16)
            )
        )
        == expected_pairs
    )
    assert expected_pairs[-1][2] == 0.8


def test_job_matches_sql(spark, sample):
    assert_matches_sql(
        queries.near_duplicate_classes(spark, sample),
        sql.SIMILARITY_CLASSES_SQL,
        sample,
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    singletons = [(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 0)]
    assert collect_sorted_rows(similarity_classes(docs)) == [
        *singletons,
        *[(5, 5, 1)] * 2,
        *[(6, 6, 0)] * 2,
        *[(None, None, 0)] * 2,
    ]
    deduplicated = collect_dicts(drop_near_duplicates(docs))
    assert [row["doc_id"] for row in deduplicated] == [1, 2, 3, 4, 5, 6, 6, None, None]
    assert_extra_columns_preserved(deduplicated)


def test_handles_empty_input(spark):
    assert similarity_classes(make_documents(spark, [])).isEmpty()


def test_connected_components_of_shuffled_chain_and_random_graph(spark):
    rng = np.random.default_rng(0)
    chain = rng.permutation(40).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *map(tuple, rng.integers(40, 140, (70, 2)).tolist()),
    ]
    expected = [
        (node, root)
        for node, root in enumerate(label_connected_components(140, edges))
        if node != root
    ]
    assert (
        collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT"))
        )
        == expected
    )
