"""Compute buy demand: the tokens an app has disbursed that buy rewards have not yet covered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, raise_error, when

from tallymill.functions.ledger import APP_ID_COL, APP_NAME_COL, all_not_null
from tallymill.functions.money import MAX_PAYOUT, zero_if_null, payout, tokens
from tallymill.operators.accounts import with_accounts
from tallymill.operators.activity import build_daily_app_activity
from tallymill.policy import DEFAULT_POLICY, Policy


def has_demand() -> Column:
    """Check that the app has an eligible transfer on the row's date and a non-null net flow to date."""
    return all_not_null("eligible_name", "earn_minus_spends")


def uncovered_demand() -> Column:
    """Return lifetime net flow minus buy rewards paid, to five decimal places. May be negative."""
    error_message = format_string(
        f"the net flow of app %s is {MAX_PAYOUT:.0e} or more in size", APP_ID_COL
    )
    is_too_large = F.abs("earn_minus_spends") >= MAX_PAYOUT
    net_flow = when(is_too_large, raise_error(error_message)).otherwise(
        col("earn_minus_spends")
    )
    return tokens(payout(net_flow) - payout(zero_if_null("buy_paid")))


def build_demand_table(activity_with_accounts: DataFrame) -> DataFrame:
    """Build the buy demand table from daily app activity already joined with account totals."""
    return activity_with_accounts.filter(has_demand()).select(
        APP_ID_COL,
        col("eligible_name").alias(APP_NAME_COL),
        "earn_minus_spends",
        zero_if_null("buy_paid").alias("total_buy_demand_payouts"),
        lit(0.0).alias("min_balance"),
        uncovered_demand().alias("buy_demand"),
        "date",
    )


def buy_demand(
    transfers: DataFrame, payouts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each eligible app's buy demand per active date, net of earlier `payouts`."""
    return build_demand_table(
        with_accounts(build_daily_app_activity(transfers, policy), payouts)
    )
