"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

Documents with identical n-gram sets collapse into one *node*, so exact duplicates add almost no cost. Nodes are
shuffled by band hash and verified against their full sets in `candidate_tiles`. Each tile emits link counts and a
spanning forest instead of all its pairs. The similarity classes are the connected components of these forests.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from marketflow.llm.candidate_tiles import (
    TileLinks,
    assign_cells,
    find_hubs,
    build_tiles,
    verify_tiles,
)
from marketflow.llm.components import connected_components
from marketflow.llm.corpus import row_key
from marketflow.llm.minhash import (
    SimilarityConfig,
    compute_band_hashes,
    choose_banding,
    build_ngram_sets,
)
from marketflow.llm.words import group_offsets, make_text_udf
from marketflow.operators.frames import aggregate, unique_column_name, with_columns
from marketflow.operators.keys import deduplicate_by_key
from marketflow.operators.skew import salted_join
from marketflow.session import checkpoint

_FOREST_SCHEMA = "node BIGINT, root BIGINT, links BIGINT"


def similarity_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` and `n_links`, the number of other rows it is linked to.

    A class is a connected component of linked rows. Its id is their lowest `doc_id`, or null if all are null. Null and
    empty texts have no links. Duplicate rows are treated like any other exact match, and ids need not be unique.
    """
    # Jaccard distance obeys the triangle inequality, so sets within half the maximum distance of a hub are all linked.
    assignments = _assign_classes(
        docs, config, closeness=(1 + config.threshold) / 2 + 1e-12
    )
    return assignments.selectExpr(
        "doc_id",
        "coalesce(keeper.doc_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id row of each of the `similarity_classes`, unchanged. Ties are broken deterministically."""
    key_col = unique_column_name(docs, "row_key")
    linked = _assign_classes(docs, config, closeness=config.threshold).where(
        "keeper IS NOT NULL"
    )
    decisions = aggregate(
        linked,
        [col("row_key").alias(key_col)],
        stays="bool_or(row_key = keeper.row_key)",
        rows="count(*)",
    )
    decisions = checkpoint(decisions.where("NOT stays OR rows > 1"))
    keyed_docs = docs.withColumn(key_col, row_key())
    # A shuffle hash join on the small key set avoids sorting the texts.
    unique_docs = keyed_docs.join(
        decisions.select(key_col).hint("shuffle_hash"), key_col, "left_anti"
    ).drop(key_col)
    if decisions.where("stays").isEmpty():
        return unique_docs
    duplicate_docs = keyed_docs.join(
        decisions.where("stays").select(key_col), key_col, "left_semi"
    )
    packed = duplicate_docs.selectExpr(f"{key_col} AS row_key", "struct(*) AS row")
    return unique_docs.union(
        deduplicate_by_key(packed, ["row_key"], "STRING(row)")
        .select("row.*")
        .drop(key_col)
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the similar pairs of distinct n-gram sets as `doc_id`, `other_id` and `similarity`.

    Rows with the same set are represented by their lowest id. A group of near-duplicates produces quadratically many
    pairs, so prefer `similarity_classes` unless the pairs themselves are needed.
    """

    def list_pairs(links: TileLinks) -> list[pa.Array]:
        doc_ids = pa.array([member["doc_id"] for member in links.members], pa.int64())
        return [
            doc_ids.take(links.left),
            doc_ids.take(links.right),
            pa.array(links.similarity),
        ]

    nodes = _build_nodes(_compute_sketches(docs, config))
    members = assign_cells(nodes, config)
    empty_hubs = nodes.selectExpr("node", "node AS hub").limit(0)
    tiles = build_tiles(members, empty_hubs, _get_candidate_texts(docs, nodes, members))
    pairs = verify_tiles(
        tiles, config, list_pairs, "one BIGINT, other BIGINT, similarity DOUBLE"
    )
    ordered_pairs = pairs.selectExpr(
        "array_sort(array(one, other)) AS ids", "similarity"
    )
    return ordered_pairs.selectExpr(
        "ids[0] AS doc_id", "ids[1] AS other_id", "similarity"
    )


def _assign_classes(
    docs: DataFrame, config: SimilarityConfig, closeness: float
) -> DataFrame:
    """Return each row's id and key, plus `n_links` and the class representative (`keeper`) for rows with links.

    All nodes with a similarity of at least `closeness` to the same hub are treated as linked to each other.
    """
    sketches = _compute_sketches(docs, config)
    nodes = _build_nodes(sketches)
    members = assign_cells(nodes, config)
    texts = _get_candidate_texts(docs, nodes, members)
    hubs = find_hubs(members, texts, config, closeness)
    verified = verify_tiles(
        build_tiles(members, hubs, texts), config, _summarise_tile_links, _FOREST_SCHEMA
    )
    forests = checkpoint(
        verified.unionByName(
            _build_hub_links(hubs.join(texts.select("node", "copies"), "node"))
        )
    )
    roots = connected_components(forests.select("node", "root"))
    links_and_roots = forests.drop("root").unionByName(roots, allowMissingColumns=True)
    linked = nodes.drop("bands").join(
        aggregate(links_and_roots, ["node"], links="sum(links)", root="min(root)"),
        "node",
        "left",
    )
    linked = with_columns(
        linked, n_links="copies - 1 + coalesce(links, 0)", root="coalesce(root, node)"
    )
    linked = checkpoint(linked.where("n_links > 0"))
    representatives = aggregate(linked, ["root"], keeper="min(first)", nodes="count(*)")
    classes = salted_join(
        linked.select("root", "digest", "copies", "n_links"),
        representatives,
        "root",
        "inner",
        sizes="nodes",
    )
    return salted_join(
        sketches.drop("bands"), checkpoint(classes), "digest", sizes="copies"
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's id and key with the size, 128-bit digest and band hashes of its n-gram set."""
    sketches = docs.select(
        "doc_id", row_key().alias("row_key"), _sketch_column(config).alias("sketch")
    )
    return checkpoint(sketches.select("doc_id", "row_key", "sketch.*"))


def _sketch_column(config: SimilarityConfig) -> Column:
    banding = choose_banding(config.threshold, config.recall, config.max_hashes)

    def sketch_chunk(texts: list[bytes]) -> pa.Array:
        ngram_sets = build_ngram_sets(texts, config.gram_words)
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        digests = [
            xxhash.xxh3_128_hexdigest(ngrams.tobytes()) if len(ngrams) else None
            for ngrams in ngram_sets
        ]
        hashes = compute_band_hashes(
            [ngrams for ngrams in ngram_sets if len(ngrams)], banding, config.seed
        )
        bands = pa.ListArray.from_arrays(
            group_offsets((sizes > 0) * banding.bands), hashes.ravel()
        )
        return pa.StructArray.from_arrays(
            [sizes, pa.array(digests, pa.string()), bands], ["grams", "digest", "bands"]
        )

    return make_text_udf(
        sketch_chunk, "grams BIGINT, digest STRING, bands ARRAY<BIGINT>"
    )("text")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct n-gram set, with a `node` id, row count (`copies`) and lowest-id row (`first`)."""
    first_row_expr = "min(struct(doc_id IS NULL AS unnamed, doc_id, row_key))"
    aggregations = dict(
        first=first_row_expr,
        copies="count(*)",
        grams="first(grams)",
        bands="first(bands)",
    )
    distinct_sets = aggregate(sketches.where("grams > 0"), ["digest"], **aggregations)
    return checkpoint(with_columns(distinct_sets, node="monotonically_increasing_id()"))


def _get_candidate_texts(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return one text per node with candidates. Texts are smaller than n-gram sets, so tasks recompute the sets."""
    candidate_nodes = nodes.join(members, "node", "left_semi").select(
        "node", "first.doc_id", "first.row_key", "copies", "bands"
    )
    texts = docs.select(row_key().alias("row_key"), col("text").cast("binary"))
    return checkpoint(
        deduplicate_by_key(
            texts.join(candidate_nodes, "row_key").drop("row_key"), ["node"], "node"
        )
    )


def _build_hub_links(hub_members: DataFrame) -> DataFrame:
    hub_sizes = aggregate(
        hub_members, ["hub"], all_copies="sum(copies)", nodes="count(*)"
    )
    joined = salted_join(hub_members, hub_sizes, "hub", "inner", sizes="nodes")
    return joined.selectExpr("node", "hub AS root", "all_copies - copies AS links")


def _summarise_tile_links(links: TileLinks) -> list[pa.Array]:
    """Return each linked node in a tile, the lowest node in its component, and the number of rows it is linked to."""
    nodes, copies = (
        np.array([member[field] for member in links.members])
        for field in ("node", "copies")
    )
    src = np.concatenate([links.left, links.right])
    dst = np.concatenate([links.right, links.left])
    link_counts = np.zeros_like(copies)
    roots = nodes.copy()
    np.add.at(link_counts, src, copies[dst])
    while (roots[links.left] != roots[links.right]).any():
        np.minimum.at(roots, src, roots[dst])
    return [pa.array(column[link_counts > 0]) for column in (nodes, roots, link_counts)]
