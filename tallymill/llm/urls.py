"""URL classification by allow and block rules, falling back to link-based host reputation.

Trust propagates forward along links from trusted hosts, and distrust backward from blocked hosts,
each as a personalised PageRank. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from tallymill.graph.layout import PartitionedEdges
from tallymill.operators.sets import union_by_name
from tallymill.operators.skew import spread_join
from tallymill.sources.scratch import Scratch, materialize

ALLOW, BLOCK = "allow", "block"
KINDS = ("trust", "distrust")

# Comments and scripts are matched too, with an empty group, so that links inside them are skipped.
LINK_TARGET = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"|a(?![^<>]*\srel\s*=\s*[\"']?[\w\s]*\b(?:nofollow|ugc|sponsored)\b)"
    r"(?=\s)[^<>]*?\shref\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'\s<>]+))"
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), r"://([^/?#]*)([^?#]*)", group)


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, longest matching `rule` and its `verdict`.

    `rule` and `verdict` are null if no rule matches, and block rules win ties. A null URL or one
    without `://` has an empty host and path. The rules compile to a single expression, so pass long
    host lists as seeds instead.
    """
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    best_match = coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    return pages.select(
        "page_id",
        _lower_ascii(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    ).withColumns({"rule": best_match["rule"], "verdict": best_match["verdict"]})


def build_host_graph(pages: DataFrame) -> DataFrame:
    """Build edges between hosts, where `weight` counts the `source` pages that link to `target`.

    Self-links and links marked nofollow, ugc or sponsored are excluded.
    """
    targets = transform(regexp_extract_all("html", lit(LINK_TARGET)), _lower_ascii)
    edges = pages.select(
        _lower_ascii(_extract_url_part(1)).alias("source"),
        explode_outer(array_distinct(targets)).alias("target"),
    )
    cross_host_edges = edges.filter(
        "source != target AND source != '' AND target != ''"
    )
    return cross_host_edges.groupBy("source", "target").agg(count("*").alias("weight"))


def compute_host_seeds(
    pages: DataFrame, rules: Sequence[UrlRule], blocked_words: Sequence[str]
) -> DataFrame:
    """Return the fractions of each `host`'s pages that rules allow (`trust`) and block (`distrust`).

    A host with one of `blocked_words` in its name gets a trust of 0 and a distrust of 1.
    """
    words_pattern = "|".join(map(re.escape, blocked_words)) or "(?!)"
    has_blocked_word = col("host").rlike(f"(?<![a-z])(?:{words_pattern})(?![a-z])")
    allowed_ratio, blocked_ratio = (
        count_if(col("verdict") == v) / count("*") for v in (ALLOW, BLOCK)
    )
    return (
        apply_url_rules(pages, rules)
        .groupBy("host")
        .agg(
            when(has_blocked_word, 0.0).otherwise(allowed_ratio).alias("trust"),
            when(has_blocked_word, 1.0).otherwise(blocked_ratio).alias("distrust"),
        )
    )


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Propagate `trust` and `distrust` from `seeds` to each `host` reachable over `links`.

    Scores are in the seeds' units rather than normalized to sum to 1, so thresholds don't depend on
    the number of hosts. A seed with a weight of 1 or more is treated as certain and receives no
    score of the opposite kind. Iteration stops when the residual of each kind is at most
    `tolerance` times its initial total.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be from 0 to below 1, and tolerance above 0")

    # Run both propagations together, on a graph with one node per host and score kind.
    def make_node(kind: str, host_col: str, alias: str) -> Column:
        return struct(lit(kind).alias("kind"), col(host_col).alias("host")).alias(alias)

    edge_structs = array(
        struct(
            make_node("trust", "source", "node"),
            make_node("trust", "target", "next"),
            "weight",
        ),
        struct(
            make_node("distrust", "target", "node"),
            make_node("distrust", "source", "next"),
            "weight",
        ),
    )
    seed_structs = [
        struct(
            make_node(kind, "host", "node"),
            make_node(opposite, "host", "next"),
            col(kind).alias("w"),
        )
        for kind, opposite in permutations(KINDS)
    ]
    with Scratch(links.sparkSession, "reputation") as scratch:
        seed_weights = scratch.save(
            seeds.select(inline(array(*seed_structs))).filter("w > 0")
        )
        all_edges = scratch.save(
            links.dropna().filter("weight > 0").select(inline(edge_structs))
        )
        excluded_targets = seed_weights.filter("w >= 1").select("next")
        edges = scratch.save(
            spread_join(
                all_edges, excluded_targets, "next", "left_anti", spread_by="node"
            )
        )
        return _personalised_pagerank(edges, seed_weights, damping, tolerance)


class _PageRankState:
    """Materialized state of one PageRank iteration.

    `scores` holds each node's cumulative `score` and its residual (`fresh`). `moving` holds the
    total residual of each kind.
    """

    def __init__(self, contributions: DataFrame) -> None:
        node_scores = contributions.groupBy("node").agg(
            *(F.sum(c).alias(c) for c in ("score", "fresh"))
        )
        observation = Observation()
        self.scratch = Scratch(contributions.sparkSession, "scores")
        self.scores = self.scratch.save(
            node_scores.observe(observation, *_sums_by_kind("fresh"))
        )
        self.moving = observation.get


def _sums_by_kind(column: str) -> list[Column]:
    values_by_kind = {
        kind: when(col("node.kind") == kind, col(column)) for kind in KINDS
    }
    return [
        coalesce(F.sum(value), lit(0.0)).alias(kind)
        for kind, value in values_by_kind.items()
    ]


def _personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Sum the seed weights over successive damped hops, propagating only the residual (`fresh`).

    Each iteration's table is deleted once the next is written, so at most two are on disk.
    """
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("total"))
    transitions = spread_join(edges, out_weights, "node", spread_by="next").select(
        "node", "next", (col("weight") / col("total") * damping).alias("share")
    )
    state = _PageRankState(
        seeds.selectExpr("node", "double(w) AS score", "double(w) AS fresh")
    )
    initial_residuals = state.moving
    with PartitionedEdges(transitions, "node", "next") as partitioned_edges:
        while any(
            state.moving[kind] > tolerance * initial_residuals[kind] for kind in KINDS
        ):
            contributions = partitioned_edges.join(state.scores.dropna()).selectExpr(
                "next AS node", "fresh * share AS score", "fresh * share AS fresh"
            )
            with state.scratch:
                state = _PageRankState(
                    union_by_name(state.scores.drop("fresh"), contributions)
                )
    with state.scratch:
        return materialize(
            state.scores.groupBy("node.host").agg(*_sums_by_kind("score"))
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame,
    min_distrust: float = 0.1,
    trust_margin: float = 2.0,
) -> DataFrame:
    """Return the `apply_url_rules` rows with a final `verdict` and host `trust` and `distrust`.

    If no rule matches, a URL is blocked when its host's distrust is at least `min_distrust` and
    more than `trust_margin` times its trust. Empty hosts and hosts unreachable from any seed are
    therefore allowed. A null `html` has no links, and duplicate pages are counted each time.
    """
    reputation = compute_host_reputation(build_host_graph(pages), seeds)
    scored_df = spread_join(
        apply_url_rules(pages, rules), reputation, "host", "left", spread_by="page_id"
    )
    trust = col("trust")
    distrust = col("distrust")
    reputation_verdict = when(
        (distrust >= min_distrust) & (distrust > trust * trust_margin), BLOCK
    )
    verdict = coalesce("verdict", reputation_verdict, lit(ALLOW)).alias("verdict")
    return scored_df.fillna({"trust": 0.0, "distrust": 0.0}).select(
        "page_id", "host", "path", "rule", verdict, trust, distrust
    )
