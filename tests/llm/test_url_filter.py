"""Tests for URL rules and trust/distrust propagation on the link graph. All hosts and pages are synthetic."""

import numpy as np

from marketflow.llm import queries, sql
from marketflow.llm.link_graph import extract_host_links, propagate_trust
from marketflow.llm.recipe import URL_RULES
from marketflow.llm.url_filter import classify_urls, match_rules
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_dicts,
    table,
    with_internal_column_names,
)
from tests.support import assert_matches_sql, collect_sorted_rows

SEED_SCHEMA = "host STRING, trusted BOOLEAN"


def test_job_matches_sql_and_blocks_suspicious_hosts(spark, sample):
    pages = assert_matches_sql(
        queries.url_verdicts(spark, sample), sql.MATCHED_URL_RULES_SQL, sample
    ).to_pandas()
    matched = pages[pages.rule.notna()]
    unmatched = pages[pages.rule.isna()]
    assert set(zip(matched.rule, matched.verdict)) == {
        (rule.host + rule.path, rule.verdict) for rule in URL_RULES
    }
    assert set(
        unmatched[unmatched.host.str.contains("casino|pills|spam|bets|adult")].verdict
    ) == {"block"}
    assert (unmatched.verdict == "allow").mean() > 0.8


def test_matches_longest_rule_for_host_or_its_subdomains(spark):
    expected = {
        "HTTP://A.Example.NET/en/x?u=http://b/#c": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://example.net:80/": ("example.net:80", "/", None, None),
        "x://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = table(
        spark, "pages", [dict(page_id=i, url=url) for i, url in enumerate(expected)]
    )
    matched = collect_sorted_rows(
        match_rules(pages, URL_RULES), "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in matched] == list(expected.values())


def test_extracts_only_followable_links_to_external_hosts(spark):
    html = """<A class=x HREF='HTTP://One.org/a'> <a href=//two.org> <a href="https://one.org?b"> <a href="/local">
        <a href="http://self.org/"> <a rel="nofollow" href="http://no.org"> <a href="http://no.org" rel=ugc>
        <!-- <a href="http://no.org"> --> <script>'<a href="http://no.org">'</script> <area href="http://no.org">
        <a data-href="http://no.org"> <a href="mailto:x@no.org">"""
    pages = spark.createDataFrame([("self.org", html)], "host STRING, html STRING")
    assert collect_sorted_rows(extract_host_links(pages)) == [
        ("self.org", "one.org"),
        ("self.org", "two.org"),
    ]


def test_ranks_match_personalised_pagerank_on_skewed_graph(
    spark, small_blocks, no_broadcast
):
    adjacency = np.random.default_rng(0).random((100, 100)) < 0.03
    adjacency[0, :] = adjacency[:, 1] = True
    np.fill_diagonal(adjacency, False)
    links = spark.createDataFrame(
        [(str(a), str(b)) for a, b in np.argwhere(adjacency)],
        "source STRING, target STRING",
    )
    seed_rows = [
        ("0", True),
        ("5", True),
        ("5", True),
        ("1", False),
        (None, True),
        ("2", None),
    ]
    seeds = spark.createDataFrame(seed_rows, SEED_SCHEMA)
    ranks = (
        propagate_trust(links, seeds, iterations=7)
        .toPandas()
        .astype({"host": int})
        .sort_values("host")
    )
    for column, edges, seed_nodes in (
        ("trust", adjacency, [0, 5]),
        ("distrust", adjacency.T, [1]),
    ):
        expected = initial_ranks = np.isin(np.arange(100), seed_nodes).astype(float)
        for _ in range(7):
            expected = (
                initial_ranks
                + 0.85 * (expected / np.maximum(edges.sum(axis=1), 1)) @ edges
            )
        np.testing.assert_allclose(ranks[column], expected)


def test_blocks_hosts_linking_to_blocked_hosts_but_not_hosts_linked_from_them(spark):
    links = {
        "portal.org": ["paper.org"],
        "paper.org": ["spam.org"],
        "spam.org": ["victim.org"],
        "farm.org": ["spam.org"],
        "feeder.org": ["farm.org"],
        "victim.org": [],
        "both.org": [],
    }
    pages = [
        dict(
            page_id=i,
            url=f"http://{host}/",
            html="".join(f'<a href="http://{target}/">' for target in targets),
        )
        for i, (host, targets) in enumerate(links.items())
    ]
    pages += [
        dict(page_id=7, url="http://farm.org/fr/"),
        pages[0],
        dict(page_id=8, html="<a " * 100_000),
        {},
    ]
    seed_rows = [
        ("portal.org", True),
        ("spam.org", False),
        ("both.org", True),
        ("both.org", False),
    ]
    seeds = spark.createDataFrame(seed_rows, SEED_SCHEMA)
    rows = collect_dicts(
        classify_urls(
            with_internal_column_names(table(spark, "pages", pages)), seeds, URL_RULES
        ),
        "page_id",
    )
    assert [row["page_id"] for row in rows if row["verdict"] == "block"] == [2, 3, 4, 6]
    assert [row["page_id"] for row in rows if row["verdict"] == "allow"] == [
        0,
        0,
        1,
        5,
        7,
        8,
        None,
    ]
    assert_extra_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert queries.judge_pages(table(spark, "pages", [])).isEmpty()
