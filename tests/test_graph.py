"""Test wallet graph jobs on topologies that are rare in random ledgers: chains, cycles and hubs."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random

from pyspark.sql.functions import spark_partition_id
from pytest import approx

from tallymill.graph import ancestry, clusters, components, ranking, tracing
from tallymill.operators.skew import spread_join
from tests.support.compare import collect_sorted_rows
from tests.support.rows import at, make_transfer


def test_finds_chain_and_hub_clusters_across_many_chunks(ledger, many_partitions):
    chain = [f"chain{i:03}" for i in range(300)]
    Random(0).shuffle(chain)
    spokes = [f"spoke{i:03}" for i in range(100)]
    edges = [
        *pairwise(chain),
        *((spoke, "the hub") for spoke in spokes),
        ("x", "y"),
        ("z", "z"),
    ]
    clusters_df = clusters.find_wallet_clusters(
        ledger(*(make_transfer("p2p", *edge, 1) for edge in edges)), links_per_chunk=16
    )
    assert collect_sorted_rows(clusters_df) == sorted(
        [(wallet, "chain000", 300) for wallet in chain]
        + [(wallet, "spoke000", 101) for wallet in [*spokes, "the hub"]]
        + [("x", "x", 2), ("y", "x", 2)]
    )


def test_creation_root_is_resolved_for_deep_trees_and_null_for_cycles(ledger):
    chain = [f"w{i:02}" for i in range(41)]
    edges = [*pairwise(chain), ("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")]
    duplicate_creation = make_transfer("create", "other", "w20", 0, at(13))
    roots_df = ancestry.find_creation_roots(
        ledger(
            *(make_transfer("create", *edge, 0) for edge in edges), duplicate_creation
        )
    )
    assert collect_sorted_rows(roots_df, "wallet", "root", "depth", "family_size") == [
        *((wallet, None, None, None) for wallet in "abcd"),
        *(
            (wallet, "w00", depth, 40)
            for depth, wallet in enumerate(chain[1:], start=1)
        ),
    ]


def spy_on_joins(monkeypatch, module) -> list[tuple[int, int]]:
    """Record the hottest key's row count and task count for each `spread_join` in `module`."""
    join_stats = []

    def spread_join_spy(df, lookup_df, key, *args, **kwargs):
        joined_df = spread_join(df, lookup_df, key, *args, **kwargs)
        key_partitions = joined_df.select(key, spark_partition_id()).collect()
        for hot_key, count in Counter(value for value, _ in key_partitions).most_common(
            1
        ):
            join_stats.append(
                (
                    count,
                    len(
                        {
                            partition_id
                            for value, partition_id in key_partitions
                            if value == hot_key
                        }
                    ),
                )
            )
        return joined_df

    monkeypatch.setattr(module, "spread_join", spread_join_spy)
    return join_stats


def test_creation_root_join_spreads_hot_key_across_tasks(
    ledger, many_partitions, monkeypatch
):
    join_stats = spy_on_joins(monkeypatch, ancestry)
    transfers_df = ledger(
        *(make_transfer("create", "hub", f"w{i}", 0) for i in range(200))
    )
    assert set(
        collect_sorted_rows(
            ancestry.find_creation_roots(transfers_df), "root", "family_size"
        )
    ) == {("hub", 200)}
    row_count, task_count = max(join_stats)
    assert row_count == 200
    assert task_count > 4


def test_cluster_labelling_spreads_giant_component_across_tasks(
    ledger, many_partitions, monkeypatch
):
    join_stats = spy_on_joins(monkeypatch, components)
    transfers_df = ledger(
        *(make_transfer("p2p", "hub", f"w{i}", 1) for i in range(200))
    )
    cluster_rows = collect_sorted_rows(
        clusters.find_wallet_clusters(transfers_df, links_per_chunk=150)
    )
    assert {row[1:] for row in cluster_rows} == {("hub", 201)}
    row_count, task_count = max(join_stats)
    assert row_count > 66
    assert task_count > 2


def test_trace_funds_computes_earliest_arrival_and_min_hops_independently(ledger):
    edges = [
        ("T", "a", 1),
        ("a", "b", 2),
        ("T", "b", 5),
        ("b", "early", 3),
        ("b", "late", 6),
        ("a", "simultaneous", 1),
        ("late", "T", 7),
    ]
    transfers_df = ledger(
        *(make_transfer("other", src, dst, 1, at(hour)) for src, dst, hour in edges)
    )
    assert collect_sorted_rows(tracing.trace_funds(transfers_df, "T")) == [
        ("a", at(1), 1),
        ("b", at(2), 1),
        ("early", at(3), 3),
        ("late", at(6), 2),
    ]


def test_trace_funds_reaches_end_of_long_chain(ledger):
    chain = [f"w{i:02}" for i in range(24)]
    transfers = [
        make_transfer("p2p", *edge, 1, at(hour))
        for hour, edge in enumerate(pairwise(chain), 1)
    ]
    direct_transfer = make_transfer("other", chain[0], chain[-1], 1, at(99))
    assert collect_sorted_rows(
        tracing.trace_funds(ledger(*transfers, direct_transfer), chain[0])
    ) == [
        *((wallet, at(hops), hops) for hops, wallet in enumerate(chain[1:-1], start=1)),
        (chain[-1], at(23), 1),
    ]


def test_pagerank_weights_by_amount_and_redistributes_dangling_node_scores(ledger):
    transfers_df = ledger(
        make_transfer("p2p", "a", "b", 3), make_transfer("p2p", "a", "c", 1)
    )
    base_score = 0.15 / 3 + 0.85 * (2 / 3) / 3
    assert collect_sorted_rows(
        ranking.compute_wallet_pagerank(transfers_df, iterations=1)
    ) == [
        ("a", approx(base_score)),
        ("b", approx(base_score + 0.85 / 4)),
        ("c", approx(base_score + 0.85 / 12)),
    ]
