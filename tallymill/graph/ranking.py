"""Weighted PageRank over the peer-to-peer (p2p) payment graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr

from tallymill.functions.ledger import has_type, has_distinct_endpoints
from tallymill.functions.money import zero_if_null
from tallymill.graph.layout import PartitionedEdges
from tallymill.operators.lookup import with_group_totals
from tallymill.sources.scratch import Scratch, materialize


def compute_wallet_pagerank(
    transfers: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each p2p wallet's PageRank `score`, weighting edges by amount. Scores sum to 1.

    Dangling nodes (wallets with no outgoing payments) distribute their score evenly across all
    wallets. That mass is the remainder not propagated along edges, so each iteration only needs to
    store the contributions received through edges.
    """
    payments_df = transfers.filter(
        has_type("p2p") & has_distinct_endpoints() & (col("amount") > 0)
    )
    with Scratch(transfers.sparkSession, "ranking") as scratch:
        flows_df = scratch.save(
            payments_df.groupBy("source", "destination").agg(
                F.sum("amount").alias("amount")
            )
        )
        endpoints_df = flows_df.select(
            explode(array("source", "destination")).alias("wallet")
        )
        wallets_df = scratch.save(endpoints_df.distinct())
        with_outflow_df = with_group_totals(
            flows_df, "source", spread_by="destination", out=(F.sum, "amount")
        )
        edges_df = with_outflow_df.selectExpr(
            "source AS wallet", "destination", "amount / out AS share"
        )
        uniform_weight = 1 / max(wallets_df.count(), 1)

        def compute_score(contribs_df: DataFrame) -> Column:
            propagated_mass = contribs_df.select(
                zero_if_null(F.sum("received"))
            ).scalar()
            return (1 - propagated_mass * damping) * uniform_weight + zero_if_null(
                "received"
            ) * damping

        contribs_df = wallets_df.selectExpr("wallet", "0D AS received").limit(0)
        with PartitionedEdges(edges_df, "wallet", "destination") as partitioned_edges:
            for _ in range(iterations):
                contribs_df = scratch.save(
                    partitioned_edges.join(contribs_df, "left")
                    .withColumn("score", compute_score(contribs_df))
                    .groupBy(col("destination").alias("wallet"))
                    .agg(expr("sum(score * share) AS received"))
                )
        wallet_contribs_df = wallets_df.join(contribs_df, "wallet", "left")
        return materialize(
            wallet_contribs_df.select(
                "wallet", compute_score(contribs_df).alias("score")
            )
        )
