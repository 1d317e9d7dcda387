"""Impact analysis of how a policy or data change would affect each app's payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.ledger import APP_ID_COL, APP_NAME_COL
from tallymill.operators.repeats import deduplicate_transfers
from tallymill.plans.booked import BookedPayoutView
from tallymill.plans.restatement import adjustments
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.session import run_in_parallel
from tallymill.sources.inputs import Inputs

PAYOUT_INPUT_COLUMNS = (
    "date",
    "time",
    "tx_hash",
    "tx_type",
    "source",
    "destination",
    "amount",
    APP_ID_COL,
    APP_NAME_COL,
)


def compute_payout_impact(
    current: BookedPayoutView, alternative: BookedPayoutView
) -> DataFrame:
    """Return each app's total payout under both views, and alternative minus current.

    Both views read the payouts as booked, so this measures only the direct effect on each date.
    Effects that would carry over through the payout pool require a restatement.
    """
    tasks = [lambda: current.final_payouts, lambda: alternative.final_payouts]
    totals_df = adjustments(*run_in_parallel(current.inputs.spark, tasks))
    return totals_df.toDF(
        APP_ID_COL, "current_total", "alternative_total", "difference"
    )


def compute_policy_impact(
    inputs: Inputs, proposed_policy: Policy, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the payout impact of adopting `proposed_policy`."""
    current = BookedPayoutView(inputs, policy)
    return compute_payout_impact(current, current.under(proposed_policy))


def compute_deduplication_impact(
    inputs: Inputs, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the payout impact of deduplicating transfers that were delivered more than once."""
    # Re-reading the deduplicated transfers needs no shuffle, so they are not materialized.
    deduplicated_df = deduplicate_transfers(inputs.transfers).select(
        *PAYOUT_INPUT_COLUMNS
    )
    alternative = BookedPayoutView(inputs.with_transfers(deduplicated_df), policy)
    return compute_payout_impact(BookedPayoutView(inputs, policy), alternative)
