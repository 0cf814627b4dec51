"""Partition the Jaccard join's candidate pairs into bounded-size tiles and verify them.

Shared LSH band buckets with the same minimum node form a *cell*. Near duplicates share most of their buckets, so they
are shuffled only a few times instead of once per band. Large cells are split into blocks, and each pair of blocks is a
*tile*. A tile verifies only the pairs whose first matching band belongs to its cell, so each pair is verified once.

A member of a large cell that is similar enough to the cell's minimum node is assigned that node as its *hub*. Nodes
with the same hub are never compared, so the cost of a large near-duplicate cluster is linear in its size.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketflow.llm.minhash import (
    MAX_BANDS,
    SimilarityConfig,
    build_ngram_sets,
    jaccard_similarities,
)
from marketflow.llm.words import make_text_udf
from marketflow.operators.frames import aggregate, with_columns
from marketflow.operators.skew import lookup_join, salted_join
from marketflow.session import checkpoint, get_parallelism

_TILE_KEY = ("cell", "low_block", "high_block")
_SIMILARITY_CHUNK_ROWS = 256
_ROWS_PER_BATCH = 10_000


class TileLinks(NamedTuple):
    """A tile's members and verified pairs. `left` and `right` are indices into `members`."""

    members: list[dict]
    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


def assign_cells(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign nodes to cells, returning one row per `cell` and `node`.

    `own_bands` is a bitmask of the bands that map the node to the cell. `load` is the fraction of a block it occupies.
    """
    entries = nodes.selectExpr("node", "explode(bands) AS bucket")
    buckets = aggregate(entries, ["bucket"], cell="min(node)", nodes="count(*)").where(
        "nodes > 1"
    )
    # Few buckets are shared, so use a shuffle hash join to avoid sorting all the entries.
    entries = salted_join(
        entries,
        checkpoint(buckets).hint("shuffle_hash"),
        "bucket",
        "inner",
        sizes="nodes",
    )
    members = aggregate(
        entries,
        ["cell", "node"],
        own_bands=f"bit_or(shiftleft(1L, INT(bucket & {MAX_BANDS})))",
    )
    load_expr = f"least(1, greatest(1 / {similarity.block_nodes}, grams / {similarity.block_grams})) AS load"
    return checkpoint(members.join(nodes.selectExpr("node", load_expr), "node"))


def find_hubs(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    hub_threshold: float,
) -> DataFrame:
    """Return the `hub` of each `node` that has one.

    A hub is the minimum node of a large cell, with a Jaccard similarity to the member of at least `hub_threshold`.
    """

    def is_similar_to_hub(node_texts: list[bytes], hub_texts: pa.Array) -> pa.Array:
        hub_texts = hub_texts.dictionary_encode()
        hub_sets = build_ngram_sets(
            hub_texts.dictionary.to_pylist(), similarity.gram_words
        )
        pairs = [
            (ngrams, hub_sets[i])
            for ngrams, i in zip(
                build_ngram_sets(node_texts, similarity.gram_words),
                hub_texts.indices.tolist(),
            )
        ]
        n_shared = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        return pa.array(
            n_shared / (np.array([len(a) + len(b) for a, b in pairs]) - n_shared)
            >= hub_threshold
        )

    large_cells = checkpoint(
        aggregate(members, ["cell"], load="sum(load)", nodes="count(*)")
        .where("load > 1")
        .drop("load")
    )
    if large_cells.isEmpty():
        return members.selectExpr("node", "cell AS hub").limit(0)
    candidate_hubs = large_cells.join(
        texts.selectExpr("node AS cell", "text AS hub_text"), "cell"
    )
    large_cell_members = lookup_join(
        members.select("cell", "node"), large_cells, "cell", "left_semi"
    ).join(texts, "node")
    candidate_pairs = salted_join(
        large_cell_members, candidate_hubs, "cell", "inner", sizes="nodes"
    )
    matches = candidate_pairs.where(
        make_text_udf(is_similar_to_hub, "BOOLEAN")("text", "hub_text")
    )
    return checkpoint(aggregate(matches, ["node"], hub="min(cell)"))


def build_tiles(members: DataFrame, hubs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per tile and node with all columns of `texts`, partitioned and sorted by tile key.

    In a large cell, nodes of the dominant hub go into separate `settled` blocks, paired only with the `open` blocks.
    """
    assigned = checkpoint(members.join(hubs, "node", "left"))
    hub_loads = aggregate(
        assigned,
        ["cell", "hub"],
        load="sum(load)",
        hub_load="sum(IF(hub IS NULL, 0, load))",
    )
    block_counts = {
        "open": "INT(ceil(sum(load) - max(hub_load)))",
        "settled": "INT(ceil(max(hub_load)))",
    }
    layout = aggregate(
        hub_loads,
        ["cell"],
        load="sum(load)",
        main="max_by(hub, hub_load)",
        **block_counts,
    ).where("load > 1")
    assigned = (
        lookup_join(assigned, checkpoint(layout.drop("load")), "cell")
        .fillna({"open": 1, "settled": 0})
        .where("open > 0")
    )
    block_expr = "INT(IF(hub = main, open + pmod(xxhash64(node), settled), pmod(xxhash64(node), open)))"
    partner_expr = "explode(sequence(0, IF(hub = main, open, open + settled) - 1))"
    replicated = with_columns(
        assigned.join(texts, "node"), block=block_expr, partner=partner_expr
    )
    replicated = with_columns(
        replicated,
        low_block="least(block, partner)",
        high_block="greatest(block, partner)",
    )
    tiles = replicated.selectExpr(
        *_TILE_KEY,
        "block",
        "own_bands",
        "coalesce(hub, -1 - node) AS hub",
        *texts.columns,
    )
    # Range partitioning balances row counts, whereas hash partitioning could put several large tiles in one partition.
    n_partitions = get_parallelism(members.sparkSession, tasks_per_core=3)
    return tiles.repartitionByRange(n_partitions, *_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY
    )


def verify_tiles(
    tiles: DataFrame,
    similarity: SimilarityConfig,
    report: Callable[[TileLinks], list[pa.Array]],
    schema: str,
) -> DataFrame:
    """Verify each tile's candidate pairs and convert the matches to output columns with `report`."""
    column_names = [column.split()[0] for column in schema.split(",")]

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _SIMILARITY_CHUNK_ROWS)
            for batch in batches
            for offset in range(0, len(batch), _SIMILARITY_CHUNK_ROWS)
        )
        buffer, buffered_rows = [], 0
        for _, members in groupby(
            (row for chunk in chunks for row in chunk.to_pylist()),
            itemgetter(*_TILE_KEY),
        ):
            if links := _find_tile_links(list(members), similarity):
                buffer.append(pa.record_batch(report(links), column_names))
                buffered_rows += len(buffer[-1])
            if buffered_rows >= _ROWS_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return tiles.mapInArrow(verify_partition, schema)


def _find_tile_links(
    members: list[dict], similarity: SimilarityConfig
) -> TileLinks | None:
    fields = ("block", "hub", "bands", "own_bands")
    blocks, hubs, bands, band_masks = (
        np.array([member[name] for member in members]) for name in fields
    )
    low_block = members[0]["low_block"]
    high_block = members[0]["high_block"]
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    band_matches = bands[left, None] == bands[None, right]
    candidates = band_matches.any(axis=2) & (
        band_masks[left, None] >> band_matches.argmax(axis=2) & 1 == 1
    )
    candidates &= hubs[left, None] != hubs[None, right]
    if low_block == high_block:
        candidates &= left[:, None] < right[None]
    if not candidates.any():
        return None
    scores = jaccard_similarities(
        build_ngram_sets([member["text"] for member in members], similarity.gram_words),
        left,
        right,
    )
    rows, columns = np.nonzero(candidates & (scores >= similarity.threshold))
    return (
        TileLinks(members, left[rows], right[columns], scores[rows, columns])
        if len(rows)
        else None
    )
