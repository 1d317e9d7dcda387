"""Compute each app's claim in each reward track, before budgets are applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from tallymill.functions.ledger import APP_ID_COL, APP_NAME_COL
from tallymill.functions.money import zero_if_null
from tallymill.operators.accounts import with_accounts
from tallymill.operators.demand import has_demand, uncovered_demand
from tallymill.policy import DEFAULT_POLICY, Policy


def spend_claim(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the flat spend claim before `policy.tiered_from` and the tiered claim from then on."""
    is_tiered = col("date") >= policy.tiered_from
    return when(is_tiered, col("max_payout_feb_onwards")).otherwise(
        col("max_payout_jan")
    )


def capped_balance() -> Column:
    """Cap `holdings` at `prior_payout`. Null if holdings are positive and the app was never paid."""
    holdings = col("holdings").cast("double")
    prior_payout = col("prior_payout").cast("double")
    return when(holdings > zero_if_null(prior_payout), prior_payout).otherwise(holdings)


def hold_claim(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return one day's interest on the capped balance. A negative balance gives a negative claim."""
    return zero_if_null(capped_balance() * policy.hold_rate)


def buy_claim(demand: Column) -> Column:
    """Floor buy demand at 0, so that one app's surplus never offsets another app's claim."""
    return greatest(demand.cast("double"), lit(0.0))


def capped_holdings(
    holdings: DataFrame,
    active_apps: DataFrame,
    payouts: DataFrame,
    legacy_payouts: DataFrame,
) -> DataFrame:
    """Return holdings for the dates and apps in `active_apps`, capped at each app's prior payouts."""
    active_holdings = holdings.join(
        active_apps, ["date", APP_ID_COL], "left_semi"
    ).select("date", APP_ID_COL, "holdings")
    holdings_with_accounts = with_accounts(active_holdings, payouts, legacy_payouts)
    return holdings_with_accounts.select(
        *active_holdings.columns,
        "prior_payout",
        capped_balance().alias("capped_balance"),
    )


def build_app_metrics(
    daily_activity: DataFrame,
    spender_counts: DataFrame,
    holdings: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Join the ledger metrics for each active app and date. None of them depend on payouts.

    The app name comes from its spending rows, falling back to its holdings, then its buy demand.
    """
    spend_df = spender_counts.select(
        "date", APP_ID_COL, spend_claim(policy).alias("spend_claim")
    )
    hold_df = holdings.select(
        "date", APP_ID_COL, col(APP_NAME_COL).alias("hold_name"), "holdings"
    )
    app_name = coalesce(
        "spend_name", "hold_name", when(has_demand(), col("eligible_name"))
    )
    return (
        daily_activity.join(spend_df, ["date", APP_ID_COL], "left")
        .join(hold_df, ["date", APP_ID_COL], "left")
        .select(
            "date",
            APP_ID_COL,
            app_name.alias(APP_NAME_COL),
            "spend_claim",
            "holdings",
            "eligible_name",
            "earn_minus_spends",
        )
    )


def claim_columns(policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    """Return the three claim expressions for `build_app_metrics` rows joined with account totals.

    The claim for a missing track is 0.
    """
    return {
        "spend_claim": zero_if_null("spend_claim"),
        "hold_claim": hold_claim(policy),
        "buy_claim": buy_claim(when(has_demand(), uncovered_demand())),
    }
