"""Cluster spending wallets by payment frequency, amount and type."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log1p,
)

from tallymill.functions.ledger import has_type
from tallymill.functions.money import token_sum
from tallymill.operators.spenders import filter_wallet_spending
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.sources.scratch import materialize


def build_spending_profiles(
    transfers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate each wallet's active days, payment count, total and p2p share across all apps."""
    return (
        filter_wallet_spending(transfers, policy)
        .groupBy("source")
        .agg(
            count_distinct("date").alias("active_days"),
            count("*").alias("payments"),
            token_sum().cast("double").alias("total"),
            (count_if(has_type("p2p")) / count("*")).alias("p2p_share"),
        )
    )


def segment_spenders(
    transfers: DataFrame, num_segments: int = 5, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return spending profiles with a `segment` from k-means on standardised features.

    Counts and totals are log-transformed before scaling.
    """
    profiles = materialize(build_spending_profiles(transfers, policy))
    feature_array = array(
        log1p("active_days"),
        log1p("payments"),
        log1p(greatest("total", lit(0))),
        "p2p_share",
    )
    if not profiles.select(F.min(feature_array) != F.max(feature_array)).first()[0]:
        # k-means needs at least two distinct points.
        return profiles.withColumn("segment", lit(0))
    vectors = profiles.withColumn("point", array_to_vector(feature_array))
    scaled = (
        StandardScaler(inputCol="point", outputCol="features")
        .fit(vectors)
        .transform(vectors)
    )
    model = KMeans(k=num_segments, seed=0, tol=0.01, predictionCol="segment").fit(
        scaled
    )
    return model.transform(scaled).select(*profiles.columns, "segment")
