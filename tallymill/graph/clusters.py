"""Cluster wallets into connected components of the peer-to-peer (p2p) payment graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least

from tallymill.functions.ledger import has_type, has_distinct_endpoints
from tallymill.graph.components import LINKS_PER_CHUNK, connected_components
from tallymill.sources.scratch import Scratch


def find_wallet_clusters(
    transfers: DataFrame, links_per_chunk: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Return each p2p wallet's cluster ID (the cluster's minimum wallet ID) and cluster size."""
    edges_df = transfers.filter(has_type("p2p") & has_distinct_endpoints()).select(
        least("source", "destination").alias("a"),
        greatest("source", "destination").alias("b"),
    )
    result_scratch = Scratch(transfers.sparkSession, "clusters")
    components_df = connected_components(
        edges_df.distinct(), result_scratch, links_per_chunk
    )
    return components_df.selectExpr(
        "node AS wallet", "component AS cluster_id", "size AS cluster_size"
    )
