"""Pre-run data quality checks and post-run payout audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import audit, quality
from tallymill.functions.money import cast_amounts_to_double
from tallymill.plans import impact
from tallymill.plans.booked import BookedPayoutView
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.sources.inputs import Inputs


def ledger_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid, duplicate and late-arriving ledger rows per date."""
    return quality.compute_ledger_quality_metrics(Inputs(spark, folder).transfers)


def run_readiness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each date is booked, ready to run or blocked, with the blocking reason."""
    inputs = Inputs(spark, folder)
    return quality.check_run_readiness(
        inputs.transfers, inputs.track_proportions, inputs.payout_history
    )


def wallet_registry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the hold track would omit, stop updating or misattribute each app wallet."""
    inputs = Inputs(spark, folder)
    return quality.audit_registry(
        inputs.transfers, inputs.developer_wallets, inputs.opening_holdings
    )


def memo_attribution_check(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise how often a transfer's attributed app matches the app ID in its memo."""
    return cast_amounts_to_double(
        quality.summarize_memo_attribution(Inputs(spark, folder).transfers)
    )


def track_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top app and its payout share for each track and booked date."""
    return audit.track_concentration(Inputs(spark, folder).payout_history)


def track_budget_use(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each track's budget with the claimed and paid amounts for every ledger date."""
    view = BookedPayoutView(Inputs(spark, folder))
    budgets = view.track_budgets.join(
        view.inputs.transfers.select("date").distinct(), "date"
    )
    return audit.compute_budget_utilization(budgets, view.claims, view.final_payouts)


def payout_explanation(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each app's payout into its claim and the budget and leader limit adjustments."""
    view = BookedPayoutView(Inputs(spark, folder))
    return audit.payout_explanation(view.prorated_claims, view.final_payouts)


def flat_reward_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each app's payout difference if the flat spender reward had remained in effect."""
    flat_reward_policy = Policy(tiered_from=DEFAULT_POLICY.horizon)
    return cast_amounts_to_double(
        impact.compute_policy_impact(Inputs(spark, folder), flat_reward_policy)
    )


def repeat_delivery_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each app's payout difference if the ledger were deduplicated."""
    return cast_amounts_to_double(
        impact.compute_deduplication_impact(Inputs(spark, folder))
    )


def payout_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find booked payouts that are duplicated, negative, or paid to an inactive or excluded app."""
    inputs = Inputs(spark, folder)
    return audit.find_payout_violations(inputs.payout_history, inputs.transfers)


def settlement_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the weekly amount owed to each app against the treasury's payments."""
    inputs = Inputs(spark, folder)
    return audit.settlement_reconciliation(
        inputs.transfers, inputs.payout_history, inputs.developer_wallets
    )
