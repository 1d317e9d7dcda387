"""Compute spend track metrics: spender counts and amounts spent per app and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallymill.functions.ledger import (
    APP_ID_COL,
    all_not_null,
    is_spending,
    spend_tier,
    tier_reward,
)
from tallymill.functions.money import token_sum
from tallymill.operators.activity import get_daily_app_names
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.sources import schemas


def filter_wallet_spending(
    transfers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return spending rows with a non-null source wallet, which can be tracked over time."""
    return transfers.filter(is_spending(policy) & all_not_null("source"))


def compute_spender_totals(
    transfers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Sum spending per date, app and source, and assign a tier. Null sources count as one spender."""
    return (
        transfers.filter(is_spending(policy))
        .groupBy("date", APP_ID_COL, "source")
        .agg(count("*").alias("payments"), token_sum().alias("total"))
        .withColumn("tier", spend_tier(col("total"), policy))
    )


def count_spenders_by_tier(
    spender_totals: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute daily active spenders (`das`), tier counts, and tiered and flat claims per date and app."""
    tier_counts = [
        count_if(col("tier") == tier).alias(column)
        for tier, column in enumerate(policy.tier_columns, start=1)
    ]
    return spender_totals.groupBy("date", APP_ID_COL).agg(
        count("*").alias("das"),
        *tier_counts,
        F.sum(tier_reward("tier", policy)).alias("max_payout_feb_onwards"),
        (count("*") * policy.flat_reward).alias("max_payout_jan"),
    )


def compute_spender_counts(
    transfers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the `count_spenders_by_tier` output directly from ledger transfers."""
    return count_spenders_by_tier(compute_spender_totals(transfers, policy), policy)


def spender_buckets(transfers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the daily bucket table: spender counts with the name from the app's latest spending row."""
    app_names = get_daily_app_names(transfers.filter(is_spending(policy)))
    columns = schemas.spender_buckets(policy.tier_columns).names
    return (
        compute_spender_counts(transfers, policy)
        .join(app_names, ["date", APP_ID_COL])
        .select(columns)
    )
