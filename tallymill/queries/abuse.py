"""Queries that detect reward farming within individual apps and across the wallet graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import abuse
from tallymill.functions.ledger import APP_ID_COL
from tallymill.functions.money import cast_amounts_to_double
from tallymill.graph import ancestry, clusters, ranking, tracing
from tallymill.operators.balances import get_tracked_legs
from tallymill.plans.booked import BookedPayoutView
from tallymill.policy import DEFAULT_POLICY
from tallymill.sources.inputs import Inputs


def wash_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise P2P payments returned to the sender within an hour, per app and date."""
    return cast_amounts_to_double(
        abuse.wash_round_trips(Inputs(spark, folder).transfers)
    )


def app_funded_spends(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise spends that only return a recent payment from the same app, per app and date."""
    return cast_amounts_to_double(
        abuse.app_funded_spends(Inputs(spark, folder).transfers)
    )


def tier_floor_gaming(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each app's tiered claim from wallets spending exactly a tier minimum."""
    return abuse.tier_floor_gaming(Inputs(spark, folder).transfers)


def spender_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each app's daily spender count with its trailing 14-day baseline and flag spikes."""
    return abuse.spender_spikes(Inputs(spark, folder).transfers)


def spender_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of five spender-days per app and tier for manual review."""
    return cast_amounts_to_double(
        abuse.sample_spender_days(Inputs(spark, folder).transfers)
    )


def time_weighted_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each app wallet's daily time-weighted mean balance and the minimum used for rewards."""
    inputs = Inputs(spark, folder)
    legs = get_tracked_legs(inputs.transfers, inputs.developer_wallets)
    mean_balances = abuse.with_mean_balance(
        BookedPayoutView(inputs).wallet_holdings, legs
    )
    return cast_amounts_to_double(
        mean_balances.select(
            "wallet", "date", APP_ID_COL, "min_balance", "mean_balance"
        )
    )


def p2p_wallet_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group wallets into the connected components of the P2P payment graph."""
    return clusters.find_wallet_clusters(Inputs(spark, folder).transfers)


def wallet_creation_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Find the root ancestor of each created wallet in the wallet creation graph."""
    return ancestry.find_creation_roots(Inputs(spark, folder).transfers)


def payout_fund_tracing(spark: SparkSession, folder: str) -> DataFrame:
    """Find wallets that reward funds could have reached, with earliest arrival and minimum hops."""
    return tracing.trace_funds(
        Inputs(spark, folder).transfers, DEFAULT_POLICY.treasury_wallet
    )


def wallet_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each wallet's PageRank on the P2P payment graph, weighted by amount."""
    return ranking.compute_wallet_pagerank(Inputs(spark, folder).transfers)
