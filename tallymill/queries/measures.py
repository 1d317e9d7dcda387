"""Queries for app and wallet metrics across all dates in the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.ledger import APP_ID_COL
from tallymill.functions.money import cast_amounts_to_double
from tallymill.operators import activity, balances, spenders
from tallymill.plans.booked import BookedPayoutView
from tallymill.sources.inputs import Inputs


def active_apps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the apps with transfers on each date and their spend and buy reward eligibility."""
    return activity.get_active_apps(Inputs(spark, folder).transfers)


def app_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each app's name history with the effective date range of each name."""
    return activity.build_app_name_history(Inputs(spark, folder).transfers)


def spender_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total spend and resulting reward tier per wallet, app and date."""
    return cast_amounts_to_double(
        spenders.compute_spender_totals(Inputs(spark, folder).transfers)
    )


def spender_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each app's daily spender counts by tier and the resulting reward claim."""
    return spenders.spender_buckets(Inputs(spark, folder).transfers)


def tracked_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated registrations of wallets whose balances the hold track updates."""
    tracked_df = balances.get_tracked_wallets(Inputs(spark, folder).developer_wallets)
    return tracked_df.select("wallet", APP_ID_COL, "purpose").distinct()


def double_entry_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Split each transfer into a debit leg for its source and a credit leg for its destination."""
    return cast_amounts_to_double(
        balances.to_double_entry_legs(Inputs(spark, folder).transfers)
    )


def wallet_running_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tracked wallet's debits and credits with the running intraday balance change."""
    inputs = Inputs(spark, folder)
    legs = balances.get_tracked_legs(inputs.transfers, inputs.developer_wallets)
    return cast_amounts_to_double(balances.with_running_balances(legs))


def wallet_day_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each wallet's daily inflow, outflow and intraday low, and its cumulative net change."""
    return cast_amounts_to_double(
        balances.compute_wallet_positions(Inputs(spark, folder).transfers)
    )


def wallet_daily_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each app wallet's daily minimum and closing balances since its opening snapshot."""
    return cast_amounts_to_double(
        BookedPayoutView(Inputs(spark, folder)).wallet_holdings
    )


def app_daily_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Sum wallet balances per app and date, before applying the hold cap."""
    return cast_amounts_to_double(BookedPayoutView(Inputs(spark, folder)).app_holdings)


def app_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return each app's daily and cumulative net flow (payments to users minus user spend)."""
    return cast_amounts_to_double(
        activity.compute_net_flows(Inputs(spark, folder).transfers)
    )


def lifetime_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return each app's net flow (payments to users minus user spend) over the entire ledger."""
    return cast_amounts_to_double(
        activity.compute_lifetime_flows(Inputs(spark, folder).transfers)
    )


def buy_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return each eligible app's net flow not covered by prior buy rewards, per active date."""
    return cast_amounts_to_double(BookedPayoutView(Inputs(spark, folder)).buy_demand)
