"""Bounded-size sketches for approximate distinct counts, quantiles and heavy-hitter wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from tallymill.functions.dates import week_start
from tallymill.functions.ledger import APP_ID_COL
from tallymill.operators.spenders import compute_spender_totals, filter_wallet_spending
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.sources import schemas
from tallymill.sources.tables import DatePartitionedTable

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}


class SpenderSketches:
    """Persisted HyperLogLog sketches of spenders, one per date and app.

    Sketches are mergeable, so distinct spenders can be estimated for any period without rescanning
    the ledger.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = schemas.schema(
            date=schemas.DATE, digital_service_id=schemas.STRING, sketch=schemas.BINARY
        )
        self.table = DatePartitionedTable(spark, root, "spender_sketches", schema)

    def update(self, transfers: DataFrame, policy: Policy = DEFAULT_POLICY) -> None:
        """Overwrite the sketch partitions for the dates in `transfers`."""
        # Hash wallet IDs first because HLL sketches ignore empty strings.
        sketch = hll_sketch_agg(xxhash64("source"), HLL_LG_CONFIG_K).alias("sketch")
        self.table.overwrite(
            filter_wallet_spending(transfers, policy)
            .groupBy("date", APP_ID_COL)
            .agg(sketch)
        )

    def estimates(self) -> DataFrame:
        """Estimate each app's distinct spenders per day, per week and over all time."""
        periods = {"day": col("date"), "week": week_start("date"), "all": lit(None)}
        grains = [
            struct(lit(grain).alias("grain"), start.cast("date").alias("period"))
            for grain, start in periods.items()
        ]
        return (
            self.table.read()
            .select("*", inline(array(*grains)))
            .groupBy(APP_ID_COL, "grain", "period")
            .agg(
                coalesce("period", F.min("date")).alias("period_start"),
                hll_sketch_estimate(hll_union_agg("sketch")).alias("spenders"),
            )
            .drop("period")
        )


def compute_spend_quantiles(
    transfers: DataFrame, accuracy: int = 1_000, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate quantiles of daily wallet spend per app, with relative rank error 1 / `accuracy`."""
    total = col("total").cast("double")
    summary = (
        compute_spender_totals(transfers, policy)
        .groupBy(APP_ID_COL)
        .agg(
            count("*").alias("spender_days"),
            F.min(total).alias("min_total"),
            percentile_approx(total, list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
            F.max(total).alias("max_total"),
        )
    )
    quantile_cols = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return summary.select(
        APP_ID_COL, "spender_days", "min_total", *quantile_cols, "max_total"
    )


def find_heavy_hitter_wallets(
    transfers: DataFrame, registry: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return wallets that account for more than `min_share` of all transfer legs.

    Fewer than 1 / `min_share` wallets can qualify. A frequent-items sketch selects at most
    2 / `min_share` candidates with no false negatives, and only those are counted exactly.
    """
    total_legs = transfers.select(count("source") + count("destination")).scalar()
    endpoints = transfers.select(
        explode(array("source", "destination")).alias("wallet")
    ).dropna()
    frequent_items = endpoints.freqItems(["wallet"], min_share / 2)
    candidates = frequent_items.select(explode("wallet_freqItems").alias("wallet"))
    heavy_hitters = (
        endpoints.join(broadcast(candidates), "wallet", "left_semi")
        .groupBy("wallet")
        .agg(count("*").alias("legs"))
        .withColumn("all_legs", total_legs)
        .filter(col("legs") > col("all_legs") * min_share)
    )
    registered_wallets = (
        registry.select("wallet").distinct().withColumn("registered", lit(True))
    )
    return heavy_hitters.join(registered_wallets, "wallet", "left").fillna(False)
