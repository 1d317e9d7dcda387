"""Tests for URL rules, and for host reputation against closed-form PageRank. All hosts are fake."""

from __future__ import annotations

import numpy as np
import pytest

from tallymill.llm import urls
from tallymill.llm.queries import URL_RULES
from tallymill.sources.files import Location
from tallymill.sources.scratch import Scratch
from tests.llm.support import add_conflicting_columns
from tests.support.compare import collect_sorted_rows

SEED_SCHEMA = "host string, trust double, distrust double"


def pages(spark, *rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    df = spark.createDataFrame(rows_with_ids, "page_id long, url string, html string")
    return add_conflicting_columns(df)


def test_applies_longest_matching_rule(spark):
    cases = {
        "http://ORG/": ("org", "/", "org/", "allow"),
        "x://A.Example.org/en/12?/es/": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "x://notexample.org/es/#a": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=http://b.com/de/": ("example.org", "", None, None),
        "http://É.com/DE/": ("É.com", "/DE/", None, None),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = urls.apply_url_rules(
        pages(spark, *((url, None) for url in cases)), URL_RULES
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == list(cases.values())


def test_host_graph_counts_only_followable_cross_host_links(spark):
    html = """<A class=x HREF='HTTPS://B.net/x'> <a href=//b.net> <a href="/c.net"> <a href=//a.net>
        <a rel="nofollow" href="//d.net"> <!-- <a href="//e.net"> --> <abbr href="//f.net">
        <script>'<a href="//g.net">'</script>"""
    long_html = "<p>text</p>" * 200_000 + '<a href="http://h.net/sponsored">'
    pages_df = pages(
        spark,
        *[("http://a.net/", html)] * 2,
        ("http://a.net/", long_html),
        (None, html),
    )
    assert collect_sorted_rows(urls.build_host_graph(pages_df)) == [
        ("a.net", "b.net", 2),
        ("a.net", "h.net", 1),
    ]


def test_reputation_matches_personalized_pagerank_in_both_directions(
    spark, many_partitions
):
    random = np.random.default_rng(0)
    weights = random.integers(1, 4, (30, 30)) * (random.random((30, 30)) < 0.08)
    weights[0, 1:], weights[5] = 1, 0
    seeds = np.zeros((30, 2))
    seeds[[0, 1], 0], seeds[[5, 6], 1] = (1, 0.5), 1
    edges = [
        (f"{src:02}", f"{dst:02}", int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    reputation_df = urls.compute_host_reputation(
        spark.createDataFrame(edges, "source string, target string, weight long"),
        spark.createDataFrame(
            [(f"{i:02}", *row) for i, row in enumerate(seeds.tolist())], SEED_SCHEMA
        ),
        damping=0.4,
    )

    def solve_pagerank(
        adjacency: np.ndarray, seed_scores: np.ndarray, opposing_seeds: np.ndarray
    ) -> np.ndarray:
        adjacency = adjacency * (opposing_seeds < 1)
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        return np.linalg.solve(np.eye(30) - 0.4 * transition_matrix.T, seed_scores)

    _, trust, distrust = zip(*collect_sorted_rows(reputation_df))
    assert trust == pytest.approx(
        solve_pagerank(weights, seeds[:, 0], seeds[:, 1]), abs=2e-3
    )
    assert distrust == pytest.approx(
        solve_pagerank(weights.T, seeds[:, 1], seeds[:, 0]), abs=2e-3
    )


def test_keeps_at_most_two_iterations_on_disk(spark, monkeypatch):
    folders, on_disk_counts = [], []

    def create_tracked_scratch(session, label: str) -> Scratch:
        scratch = Scratch(session, label)
        if label == "scores":
            folders.append(Location(session, scratch.path))
            on_disk_counts.append(sum(folder.exists() for folder in folders))
        return scratch

    monkeypatch.setattr(urls, "Scratch", create_tracked_scratch)
    cycle_df = spark.sql(
        "VALUES ('a', 'b', 1), ('b', 'a', 1) AS links(source, target, weight)"
    )
    seeds_df = spark.createDataFrame([("a", 1.0, None)], SEED_SCHEMA)
    reputation_df = urls.compute_host_reputation(
        cycle_df, seeds_df, damping=0.5, tolerance=0.1
    )
    assert collect_sorted_rows(reputation_df) == [
        ("a", 1 + 1 / 4 + 1 / 16, 0),
        ("b", 1 / 2 + 1 / 8, 0),
    ]
    assert on_disk_counts == [1, 2, 2, 2, 2]
    assert not any(folder.exists() for folder in folders)
    assert urls.compute_host_reputation(cycle_df, seeds_df.limit(0)).isEmpty()


def test_blocks_pages_linking_to_blocked_hosts_unless_trusted_or_allowed_by_rule(spark):
    def make_page(url: str | None, *target_hosts: str) -> tuple:
        return (
            url,
            "".join(f'<a href="http://{host}/">' for host in target_hosts) or None,
        )

    pages_df = pages(
        spark,
        make_page("http://casino.net/"),
        make_page("http://farm.net/", "casino.net"),
        make_page("http://feeder.net/", "farm.net"),
        make_page("http://good.org/", "news.net"),
        make_page("http://news.net/", "casino.net"),
        make_page("http://casino.org/"),
        make_page("http://occasinonal.net/"),
        make_page(None),
    )
    classified_df = urls.classify_urls(
        pages_df, URL_RULES, urls.compute_host_seeds(pages_df, URL_RULES, ["casino"])
    )
    assert [
        verdict
        for _, verdict in collect_sorted_rows(classified_df, "page_id", "verdict")
    ] == [
        *["block"] * 3,
        *["allow"] * 5,
    ]
