"""Host-level link graph extraction and trust/distrust propagation, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    lit,
    regexp_extract_all,
    translate,
)

from marketflow.operators.frames import aggregate
from marketflow.operators.skew import lookup_join
from marketflow.session import block_rows, checkpoint

DAMPING = 0.85
ITERATIONS = 20

_STEPS_PER_CHECKPOINT = 4
_TOLERANCE = 1e-9

# Comments and scripts are matched only to skip them. Group 1 captures the target host of each anchor that is not
# marked nofollow, sponsored or ugc.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"|a(?![^<>]*\srel\s*=[^<>=]*(?:nofollow|sponsored|ugc))(?=\s)[^<>]*?\shref\s*=\s*[\"']?\s*(?:https?:)?//"
    r"([^/?#\"'\s<>]+))"
)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (`source`, `target`) links from each page's `host` to the other hosts linked in its `html`.

    Links inside comments or scripts, and links marked nofollow, sponsored or ugc, are ignored.
    """
    targets = array_distinct(regexp_extract_all("html", lit(_LINK_PATTERN), 1))
    links = pages.select(col("host").alias("source"), explode(targets).alias("target"))
    links = links.withColumn("target", lower_ascii(col("target")))
    return links.where("source != '' AND target != '' AND source != target").distinct()


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from `seeds` (columns `host` and `trusted`).

    Trust is personalised PageRank from the trusted seeds over `links`, which must be distinct. Distrust propagates
    from the untrusted seeds over the reversed links, since a host controls its outbound links but not its inbound
    ones. Each seed contributes one unit of rank, so thresholds are independent of graph size. This scaling also
    replaces redistributing the rank of dangling nodes to the seeds, which would only multiply all ranks by a constant.

    Iteration stops early once the ranks converge. Seeds containing a null are ignored.
    """
    seed_ranks = checkpoint(
        seeds.selectExpr(f"{_node_key('trusted', 'host')} AS node", "1D AS rank")
        .dropna()
        .distinct()
    )
    edges, senders = _weighted_edges(links, damping)
    ranks, total_rank = seed_ranks, seed_ranks.count()
    for step in range(1, iterations + 1):
        salted_ranks = ranks.join(senders, "node").selectExpr(
            "node", "rank", "explode(sequence(0, parts - 1)) AS part"
        )
        contributions = salted_ranks.join(edges, ["node", "part"]).selectExpr(
            "receiver AS node", "rank * weight AS rank"
        )
        ranks = aggregate(
            contributions.unionByName(seed_ranks), ["node"], rank="sum(rank)"
        )
        if step % _STEPS_PER_CHECKPOINT == 1:
            ranks = checkpoint(ranks)
            previous_total = total_rank
            total_rank = ranks.selectExpr("coalesce(sum(rank), 0)").first()[0]
            if total_rank - previous_total <= _TOLERANCE:
                break
    host_ranks = ranks.selectExpr(
        "substr(node, 2) AS host", "node LIKE '+%' AS trusted", "rank"
    )
    return aggregate(
        host_ranks,
        ["host"],
        trust="sum(IF(trusted, rank, 0))",
        distrust="sum(IF(trusted, 0, rank))",
    )


def _node_key(trusted: str, host: str) -> str:
    """Build SQL for a node key: `+host` for trust or `-host` for distrust, so one loop propagates both."""
    return f"concat(CASE {trusted} WHEN true THEN '+' WHEN false THEN '-' END, {host})"


def _weighted_edges(links: DataFrame, damping: float) -> tuple[DataFrame, DataFrame]:
    """Return edges weighted by damping / out-degree, salted for high-degree nodes, and each sender's salt count."""
    forward = f"named_struct('node', {_node_key('true', 'source')}, 'receiver', {_node_key('true', 'target')})"
    backward = f"named_struct('node', {_node_key('false', 'target')}, 'receiver', {_node_key('false', 'source')})"
    edges = checkpoint(links.selectExpr(f"inline(array({forward}, {backward}))"))
    salt_count = f"INT(ceil(count(*) / {block_rows(links.sparkSession)}))"
    senders = checkpoint(
        aggregate(edges, ["node"], degree="count(*)", parts=salt_count)
    )
    weighted = lookup_join(edges, senders, "node", "inner").selectExpr(
        "node",
        "pmod(hash(receiver), parts) AS part",
        "receiver",
        f"DOUBLE({damping}) / degree AS weight",
    )
    return checkpoint(weighted), senders.drop("degree")
