"""Compute the payout steps for any date from the booked payout history, without saving results."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.functions.ledger import APP_ID_COL
from tallymill.operators import (
    activity,
    allocation,
    balances,
    budgets,
    claims,
    demand,
    spenders,
)
from tallymill.operators.accounts import with_accounts
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.session import run_in_parallel
from tallymill.sources.inputs import Inputs
from tallymill.sources.scratch import materialize

# The policy fields that `BookedPayoutView.ledger_measures` depends on.
MEASURE_POLICY_FIELDS = (
    "excluded_ids",
    "excluded_names",
    "tiers",
    "flat_reward",
    "tracked_purposes",
)


class BookedPayoutView:
    """Exposes every step of the payout calculation for all ledger dates at once.

    Each date uses the payouts booked before it, and no computed result feeds into another date.
    Use this to explain or audit a booked date, or to see what a different policy would have paid.
    To compute new dates that depend on each other, use `plans.daily.DailyJob`.
    """

    def __init__(self, inputs: Inputs, policy: Policy = DEFAULT_POLICY) -> None:
        self.inputs = inputs
        self.policy = policy

    @cached_property
    def carryover_pool(self) -> DataFrame:
        inputs = self.inputs
        return budgets.carryover_pool(
            inputs.payout_history,
            inputs.track_proportions,
            inputs.carryover_additions,
            self.policy,
        )

    @cached_property
    def track_budgets(self) -> DataFrame:
        return budgets.track_budgets(self.carryover_pool, self.policy)

    @cached_property
    def wallet_holdings(self) -> DataFrame:
        inputs = self.inputs
        return balances.wallet_holdings(
            inputs.transfers,
            inputs.developer_wallets,
            inputs.opening_holdings,
            self.policy,
        )

    @cached_property
    def app_holdings(self) -> DataFrame:
        return balances.app_holdings(self.wallet_holdings)

    @cached_property
    def capped_holdings(self) -> DataFrame:
        inputs = self.inputs
        active_apps = activity.get_active_apps(inputs.transfers, self.policy)
        return claims.capped_holdings(
            self.app_holdings, active_apps, inputs.payout_history, inputs.legacy_payouts
        )

    @cached_property
    def buy_demand(self) -> DataFrame:
        return demand.buy_demand(
            self.inputs.transfers, self.inputs.payout_history, self.policy
        )

    def track_payouts(self, track: str) -> DataFrame:
        """Return a track's `claim` and capped payout per date and app, reading only what it needs."""
        match track:
            case "spend":
                track_df = spenders.compute_spender_counts(
                    self.inputs.transfers, self.policy
                )
                claim = claims.spend_claim(self.policy)
            case "hold":
                track_df = self.capped_holdings
                claim = claims.hold_claim(self.policy)
            case "buy":
                track_df = self.buy_demand
                claim = claims.buy_claim(col("buy_demand"))
            case _:
                raise ValueError(f"unknown track: {track}")
        claims_df = materialize(
            track_df.select("date", APP_ID_COL, claim.alias(f"{track}_claim"))
        )
        prorated_df = allocation.prorate_to_budget(
            claims_df, self.track_budgets, [track]
        )
        return prorated_df.withColumnRenamed(f"{track}_claim", "claim")

    @cached_property
    def ledger_measures(self) -> list[DataFrame]:
        """The daily app activity, spender counts and app holdings that all claims derive from."""
        return [
            activity.build_daily_app_activity(self.inputs.transfers, self.policy),
            spenders.compute_spender_counts(self.inputs.transfers, self.policy),
            self.app_holdings,
        ]

    def under(self, policy: Policy) -> BookedPayoutView:
        """Return a view of the same inputs under a different policy.

        If the policies agree on `MEASURE_POLICY_FIELDS`, the ledger metrics are materialized once
        and shared by both views.
        """
        new_view = BookedPayoutView(self.inputs, policy)
        if all(
            getattr(policy, field) == getattr(self.policy, field)
            for field in MEASURE_POLICY_FIELDS
        ):
            materialize_tasks = (
                partial(materialize, df) for df in self.ledger_measures
            )
            new_view.ledger_measures = self.ledger_measures = run_in_parallel(
                self.inputs.spark, materialize_tasks
            )
        return new_view

    @cached_property
    def claims(self) -> DataFrame:
        """All three claims per date and active app, materialized so later steps don't rescan the ledger."""
        inputs, policy = self.inputs, self.policy
        app_metrics = claims.build_app_metrics(*self.ledger_measures, policy)
        metrics_with_accounts = with_accounts(
            app_metrics, inputs.payout_history, inputs.legacy_payouts
        )
        return materialize(
            metrics_with_accounts.withColumns(claims.claim_columns(policy))
        )

    @cached_property
    def prorated_claims(self) -> DataFrame:
        return allocation.prorate_to_budget(self.claims, self.track_budgets)

    @cached_property
    def merged_payouts(self) -> DataFrame:
        return allocation.merge_tracks(self.prorated_claims)

    @cached_property
    def final_payouts(self) -> DataFrame:
        return allocation.dampen_monopoly(self.merged_payouts, self.policy)
