"""Measure spender overlap to find apps that are rewarded for the same wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from tallymill.functions.ledger import APP_ID_COL
from tallymill.operators.skew import spread_join
from tallymill.operators.spenders import filter_wallet_spending
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.sources.scratch import materialize


def shared_spenders(
    transfers: DataFrame, block_size: int = 64, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the shared spender count and Jaccard index for each pair of overlapping apps.

    Only pairs with a common spender are generated. Single-app wallets are filtered out first, and
    wallets with identical app sets are aggregated together. To limit skew, large app sets are split
    into blocks of about `block_size`, so pair generation is distributed across tasks.
    """
    wallet_apps = materialize(
        filter_wallet_spending(transfers, policy)
        .select("source", APP_ID_COL)
        .distinct()
    )
    block_counts = (
        wallet_apps.groupBy("source")
        .count()
        .filter(col("count") > 1)
        .select("source", ceil(col("count") / block_size).alias("blocks"))
    )
    blocks = (
        wallet_apps.join(block_counts, "source")
        .groupBy("source", pmod(xxhash64(APP_ID_COL), col("blocks")).alias("block"))
        .agg(sort_array(collect_list(APP_ID_COL)).alias("apps"))
    )
    replicated_blocks = blocks.select(
        "source",
        explode(sequence(lit(0), "block")).alias("block"),
        col("apps").alias("partners"),
    )
    block_pairs = (
        blocks.join(replicated_blocks, ["source", "block"])
        .groupBy("apps", "partners")
        .count()
    )
    overlap = app_pairs = materialize(
        block_pairs.select(
            "count",
            "partners",
            (col("apps") != col("partners")).alias("across_blocks"),
            explode("apps").alias("one"),
        )
        .select("count", "across_blocks", "one", explode("partners").alias("other"))
        .filter(col("across_blocks") | (col("one") < col("other")))
        .groupBy(
            least("one", "other").alias("app_a"),
            greatest("one", "other").alias("app_b"),
        )
        .agg(F.sum("count").alias("shared"))
    )
    spender_counts = materialize(wallet_apps.groupBy(APP_ID_COL).count())
    for side, other_side in (("a", "b"), ("b", "a")):
        side_counts = spender_counts.toDF(f"app_{side}", f"spenders_{side}")
        overlap = spread_join(
            overlap,
            side_counts,
            f"app_{side}",
            spread_by=f"app_{other_side}",
            keys_from=app_pairs,
        )
    union_size = col("spenders_a") + col("spenders_b") - col("shared")
    jaccard = (col("shared") / union_size).alias("jaccard")
    return overlap.select(
        "app_a", "app_b", "shared", "spenders_a", "spenders_b", jaccard
    )
