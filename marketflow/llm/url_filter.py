"""URL filtering with explicit allow/block rules, falling back to host trust scores from the link graph."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    split,
    when,
)

from marketflow.llm.link_graph import extract_host_links, lower_ascii, propagate_trust
from marketflow.operators.frames import aggregate, unique_column_name, with_columns
from marketflow.operators.skew import lookup_join
from marketflow.session import checkpoint

# Minimum distrust required to block a host, as a fraction of one blocked seed's distrust.
MIN_DISTRUST = 0.1


class Rule(NamedTuple):
    """An `allow` or `block` rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def match_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Parse `url` into `host` and `path`, and add the matching `rule` and its `verdict` (null if no rule matches).

    The host follows the first `://` and is ASCII-lowercased; the path excludes the query and fragment. Both are empty
    if the URL is null or has no `://`. The longest matching rule takes precedence, with ties going to the first listed.
    """
    host, path = (
        coalesce(regexp_extract("url", "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    dotted_host = concat(lit("."), "host")
    best_match = lit(None).cast("ARRAY<STRING>")
    for rule in sorted(reversed(rules), key=lambda rule: len(rule.host + rule.path)):
        is_match = dotted_host.endswith(f".{rule.host}") & col("path").startswith(
            rule.path
        )
        best_match = when(
            is_match, lit([rule.host + rule.path, rule.verdict])
        ).otherwise(best_match)
    parsed_df = pages.withColumns({"host": lower_ascii(host), "path": path})
    return parsed_df.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def derive_seed_hosts(
    pages: DataFrame, rules: Sequence[Rule], blocked_words: Sequence[str] = ()
) -> DataFrame:
    """Derive seed hosts (`host`, `trusted`) for use when no curated list is available.

    A host is a blocked seed if a dot- or hyphen-delimited part of its name is a blocked word, or if the rules block
    most of its pages. Otherwise it is a trusted seed if the rules allow most of its pages.
    """
    hosts = aggregate(
        match_rules(pages.select("url"), rules).where("host != ''"),
        ["host"],
        allowed="2 * count_if(verdict = 'allow') > count(*)",
        blocked="2 * count_if(verdict = 'block') > count(*)",
    )
    has_blocked_word = arrays_overlap(
        split("host", "[.-]"), lit(list(blocked_words)).cast("ARRAY<STRING>")
    )
    is_trusted = when(has_blocked_word | col("blocked"), False).when(
        col("allowed"), True
    )
    return hosts.select("host", is_trusted.alias("trusted")).dropna()


def classify_urls(
    pages: DataFrame,
    seeds: DataFrame,
    rules: Sequence[Rule] = (),
    min_distrust: float = MIN_DISTRUST,
) -> DataFrame:
    """Add the `match_rules` columns, with a non-null `verdict`, and the host's `trust` and `distrust` to each page.

    Pages that match no rule use their host's verdict. Seed hosts keep their label and are blocked if labels conflict.
    Other hosts are blocked if their distrust is at least `min_distrust` and exceeds their trust. Hosts unreachable from
    any seed and pages without a host are allowed. Null HTML and duplicate pages contribute no additional links.
    """
    matched_df = match_rules(pages, rules)
    seeds = checkpoint(seeds.select("host", "trusted"))
    ranks = propagate_trust(extract_host_links(matched_df), seeds)
    ranks = ranks.join(
        aggregate(seeds, ["host"], trusted="bool_and(trusted)"), "host", "left"
    )
    is_blocked = f"coalesce(NOT trusted, distrust >= {min_distrust} AND round(distrust - trust, 9) > 0)"
    scores_col = unique_column_name(matched_df, "judged")
    hosts = checkpoint(
        ranks.selectExpr(
            "host", f"struct(trust, distrust, {is_blocked} AS blocked) AS {scores_col}"
        )
    )
    return with_columns(
        lookup_join(matched_df, hosts, "host"),
        verdict=f"coalesce(verdict, IF({scores_col}.blocked, 'block', 'allow'))",
        trust=f"coalesce({scores_col}.trust, 0)",
        distrust=f"coalesce({scores_col}.distrust, 0)",
    ).drop(scores_col)
