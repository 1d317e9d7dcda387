"""Trace where funds from a wallet could have gone, using temporal reachability."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.functions.ledger import has_distinct_endpoints
from tallymill.graph.layout import PartitionedEdges
from tallymill.sources.scratch import Scratch, materialize

# Long paths take many iterations, so the accumulated arrivals are periodically merged into one table.
MERGE_INTERVAL = 10


def trace_funds(transfers: DataFrame, origin: str) -> DataFrame:
    """Return wallets reachable from `origin` via payments with strictly increasing timestamps.

    `first_reached` is the earliest arrival time and `hops` is the minimum number of payments over
    all such paths. After n iterations, each wallet has its earliest arrival within n hops. Each
    iteration keeps only the arrivals it improved, which form the next iteration's frontier.
    """
    payments_df = transfers.filter(
        (col("amount") > 0) & has_distinct_endpoints() & (col("destination") != origin)
    ).selectExpr("source", "destination AS wallet", "time")
    first_hop_df = payments_df.filter(col("source") == origin)
    with Scratch(transfers.sparkSession, "tracing") as scratch:
        frontier_df = scratch.save(
            _aggregate_min_arrivals(
                first_hop_df.selectExpr("*", "time AS first_reached", "1 AS hops")
            )
        )
        start_time = frontier_df.select(F.min("first_reached")).scalar()
        edges_df = payments_df.filter(
            (col("source") != origin) & (col("time") > start_time)
        )
        visited_df = frontier_df
        with PartitionedEdges(
            edges_df.distinct(), "source", "wallet"
        ) as partitioned_edges:
            for iteration in count(1):
                frontier_df = scratch.save(
                    _filter_improved_arrivals(
                        scratch.save(_expand_frontier(partitioned_edges, frontier_df)),
                        visited_df,
                    )
                )
                if frontier_df.isEmpty():
                    break
                visited_df = visited_df.unionByName(frontier_df)
                if iteration % MERGE_INTERVAL == 0:
                    visited_df = scratch.save(_aggregate_min_arrivals(visited_df))
        return materialize(_aggregate_min_arrivals(visited_df))


def _aggregate_min_arrivals(arrivals_df: DataFrame) -> DataFrame:
    return arrivals_df.groupBy("wallet").agg(
        *(F.min(c).alias(c) for c in ("first_reached", "hops"))
    )


def _expand_frontier(
    partitioned_edges: PartitionedEdges, frontier_df: DataFrame
) -> DataFrame:
    """Return the earliest arrival at each wallet one hop from the frontier."""
    senders_df = frontier_df.selectExpr(
        "wallet AS source", "first_reached AS funded", "hops"
    )
    next_hop_df = partitioned_edges.join(senders_df).filter("time > funded")
    return _aggregate_min_arrivals(
        next_hop_df.selectExpr("wallet", "time AS first_reached", "hops + 1 AS hops")
    )


def _filter_improved_arrivals(
    arrivals_df: DataFrame, visited_df: DataFrame
) -> DataFrame:
    """Keep arrivals that are earlier than every known arrival at the same wallet.

    The inner join lets Spark broadcast a small set of arrivals instead of shuffling `visited_df`.
    """
    candidates_df = arrivals_df.selectExpr("wallet", "first_reached AS arrival")
    unimproved_df = visited_df.join(candidates_df, "wallet").filter(
        "first_reached <= arrival"
    )
    return arrivals_df.join(unimproved_df.select("wallet"), "wallet", "left_anti")
