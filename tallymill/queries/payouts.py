"""Queries for each payout allocation step, computed for all dates from booked payout history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.money import cast_amounts_to_double
from tallymill.plans.booked import BookedPayoutView
from tallymill.sources.inputs import Inputs


def carryover_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unpaid budget (accruals plus additions minus payouts) for each planned date."""
    carryover_df = BookedPayoutView(Inputs(spark, folder)).carryover_pool
    return cast_amounts_to_double(
        carryover_df.select(
            "date", "last_paid_date", "paid_to_date", "additions", "carryover_total"
        )
    )


def track_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum daily payout for the spend, hold and buy tracks."""
    return BookedPayoutView(Inputs(spark, folder)).track_budgets


def capped_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active app's daily holdings, capped at its total payouts before that date."""
    return cast_amounts_to_double(
        BookedPayoutView(Inputs(spark, folder)).capped_holdings
    )


def spend_track_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each app's spender-based claim and its share of the spend budget."""
    return BookedPayoutView(Inputs(spark, folder)).track_payouts("spend")


def hold_track_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active app's interest on capped holdings and its share of the hold budget."""
    return BookedPayoutView(Inputs(spark, folder)).track_payouts("hold")


def buy_track_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each app's outstanding buy demand and its share of the buy budget."""
    return BookedPayoutView(Inputs(spark, folder)).track_payouts("buy")


def merged_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each paid app's payouts before dampening, with one column per track."""
    return BookedPayoutView(Inputs(spark, folder)).merged_payouts


def dampened_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final payouts after dampening any app with more than 50% of a track."""
    return BookedPayoutView(Inputs(spark, folder)).final_payouts
