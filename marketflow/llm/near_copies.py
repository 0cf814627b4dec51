"""Near-duplicate grouping within each host, using only DataFrame operations.

Uses the same n-grams and banding as `jaccard_join`. Each text in an LSH bucket is verified against the bucket's hub:
its smallest set, which has the fewest n-grams beyond those the bucket shares. The cost is thus linear in group size.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from marketflow.llm.components import connected_components
from marketflow.llm.corpus import let, split_words
from marketflow.llm.minhash import SimilarityConfig, choose_banding
from marketflow.operators.frames import aggregate
from marketflow.operators.skew import salted_join, repartition_by_key
from marketflow.session import checkpoint


def group_near_duplicates(
    texts: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the group `root` of each `node` that has near duplicates, given columns `node` (unique), `host` and `text`.

    Groups are the connected components of the verified matches between texts and their hubs.
    """
    ngram_sets = checkpoint(
        repartition_by_key(texts, ["node"]).selectExpr(
            "node", "host", f"{_ngram_hashes(config)} AS grams"
        )
    )
    buckets = checkpoint(
        ngram_sets.selectExpr(
            "node",
            "size(grams) AS size",
            f"explode_outer({_lsh_buckets(config)}) AS cell",
        )
    )
    hubs = aggregate(
        buckets, ["cell"], hub="min(struct(size, node)).node", nodes="count(*)"
    ).where("nodes > 1")
    members = salted_join(buckets, checkpoint(hubs), "cell", "inner", "nodes").where(
        "node != hub"
    )
    candidate_pairs = checkpoint(members.select("node", "hub").distinct())
    hub_sets = ngram_sets.selectExpr("node AS hub", "grams AS hub_grams").join(
        candidate_pairs.groupBy("hub").count(), "hub"
    )
    paired_sets = salted_join(
        candidate_pairs.join(ngram_sets, "node"), hub_sets, "hub", "inner", "count"
    )
    jaccard = let(
        "n",
        "size(array_intersect(grams, hub_grams))",
        "n / (size(grams) + size(hub_grams) - n)",
    )
    roots = connected_components(
        paired_sets.where(f"{jaccard} >= {config.threshold}").select("node", "hub")
    )
    return roots.union(roots.selectExpr("root AS node", "root").distinct())


def _ngram_hashes(config: SimilarityConfig) -> str:
    words = split_words(f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')")
    ngram_size = config.gram_words
    starts = f"sequence(1, greatest(size(words) - {ngram_size - 1}, 1))"
    return let(
        "words",
        words,
        f"array_distinct(transform({starts}, i -> xxhash64(slice(words, i, {ngram_size}))))",
    )


def _lsh_buckets(config: SimilarityConfig) -> str:
    bands, rows = choose_banding(config.threshold, config.recall, config.max_hashes)
    seeds = f"transform(sequence(1, {rows}), i -> xxhash64({config.seed}, band, i))"
    minhashes = f"transform({seeds}, seed -> array_min(transform(grams, gram -> xxhash64(gram ^ seed))))"
    return f"transform(sequence(1, {bands}), band -> xxhash64(host, {minhashes}))"
