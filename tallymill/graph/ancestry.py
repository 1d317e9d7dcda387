"""Wallet creation trees: trace each created wallet back to its root ancestor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tallymill.functions.ledger import has_type, has_distinct_endpoints
from tallymill.functions.money import zero_if_null
from tallymill.operators.lookup import with_group_totals
from tallymill.operators.sets import union_by_name
from tallymill.operators.skew import spread_join
from tallymill.sources.scratch import Scratch, materialize


def find_creation_roots(transfers: DataFrame) -> DataFrame:
    """Return the `parent`, `root`, `depth` and `family_size` of each created wallet.

    The last three are null for wallets that are in a creation cycle or descend from one.
    """
    parents = (
        transfers.filter(has_type("create") & has_distinct_endpoints())
        .groupBy(col("destination").alias("wallet"))
        .agg(F.min(struct("time", "tx_hash", "source"))["source"].alias("parent"))
    )
    with Scratch(transfers.sparkSession, "ancestry") as scratch:
        resolved_df, cyclic_df = _resolve_roots(parents, scratch)
        with_size_df = with_group_totals(
            resolved_df, "ancestor", spread_by="wallet", size=(F.sum, lit(1))
        )
        ancestry_df = with_size_df.selectExpr(
            "wallet",
            "parent",
            "ancestor AS root",
            "CAST(depth AS INT)",
            "size AS family_size",
        )
        return materialize(
            union_by_name(ancestry_df, cyclic_df.select("wallet", "parent"))
        )


def _resolve_roots(parents: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Split wallets into those that resolve to a root and those that lead to a cycle.

    Uses pointer jumping: each unresolved wallet advances to its ancestor's ancestor, doubling the
    distance covered. Depths are contiguous, so once an iteration resolves no wallets, all remaining
    wallets lead to a cycle.
    """
    unresolved_df = scratch.save(
        parents.selectExpr("*", "parent AS ancestor", "1L AS depth", "false AS at_root")
    )
    resolved_df = unresolved_df.limit(0)
    while True:
        ancestors_df = unresolved_df.unionByName(resolved_df).selectExpr(
            "wallet AS ancestor",
            "ancestor AS next",
            "depth AS further",
            "at_root AS next_is_root",
        )
        updated_df = scratch.save(
            spread_join(
                unresolved_df, ancestors_df, "ancestor", "left", spread_by="wallet"
            ).select(
                "wallet",
                "parent",
                coalesce("next", "ancestor").alias("ancestor"),
                (col("depth") + zero_if_null("further")).alias("depth"),
                coalesce("next_is_root", lit(True)).alias("at_root"),
            )
        )
        newly_resolved_df = updated_df.filter("at_root")
        unresolved_df = updated_df.filter("NOT at_root")
        if newly_resolved_df.isEmpty():
            return resolved_df, unresolved_df
        resolved_df = resolved_df.unionByName(newly_resolved_df)
