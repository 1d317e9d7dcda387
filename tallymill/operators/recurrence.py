"""Compute payouts sequentially, carrying account totals forward from one date to the next.

A date's payouts affect the next date's budget, hold cap and buy demand. Proration and dampening
are nonlinear, so a window function cannot replace this loop. It operates on one row per app and
never reads the ledger.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, lit

from tallymill.functions.ledger import APP_ID_COL
from tallymill.operators import accounts, allocation, budgets, claims
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.sources import schemas
from tallymill.sources.scratch import Scratch
from tallymill.sources.tables import create_empty_df


@dataclass(frozen=True)
class DailyPayoutResult:
    """Results for one date. All are stable, as they derive from the materialized `claims` table."""

    day: date
    claims: DataFrame
    merged: DataFrame
    final: DataFrame


class SequentialPayoutCalculator:
    """Computes payouts in date order, starting from `opening_accounts` and updating the totals.

    `calendar` is the `build_budget_calendar` output for those dates. Only its rows and two rows of
    totals per date are collected to the driver; per-app data stays in tables under `scratch`.
    """

    def __init__(
        self,
        opening_accounts: DataFrame,
        calendar: DataFrame,
        scratch: Scratch,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        self._scratch = scratch
        self._standing = scratch.save(opening_accounts)
        self._calendar = {row.date: row.asDict() for row in calendar.collect()}
        # The column expressions are the same for every date, so build them once.
        self._claims = claims.claim_columns(policy)
        self._budgets = budgets.budget_columns(policy)
        self._account_totals = accounts.account_aggregates()
        self._totals = [*allocation.claim_aggregates(), *self._account_totals]
        self._prorated = allocation.prorated_payout_columns()
        self._payout_totals = allocation.payout_aggregates()
        self._dampened = allocation.dampened_payout_columns(policy)

    def pay(self, day: date, app_metrics: DataFrame) -> DailyPayoutResult:
        """Compute the next date's payouts from its `build_app_metrics` rows and credit the accounts."""
        # The full join keeps inactive apps with claims of 0, which carries their accounts forward.
        metrics_with_accounts = app_metrics.filter(col("date") == day).join(
            self._standing, APP_ID_COL, "full"
        )
        observation = Observation()
        observed_claims = metrics_with_accounts.withColumns(self._claims).observe(
            observation, *self._totals
        )
        claims_df = self._scratch.save(observed_claims)
        if day in self._calendar:
            merged_payouts = self._merge(
                claims_df, self._calendar[day] | observation.get
            )
            final_payouts = self._dampen(merged_payouts)
        else:
            merged_payouts = final_payouts = create_empty_df(
                claims_df.sparkSession, schemas.PAYOUTS
            )

        account_entries = claims_df.selectExpr(*accounts.ACCOUNT_COLUMNS).unionByName(
            accounts.to_account_entries(final_payouts)
        )
        self._standing = account_entries.groupBy(APP_ID_COL).agg(*self._account_totals)
        return DailyPayoutResult(day, claims_df, merged_payouts, final_payouts)

    def _merge(
        self, claims_df: DataFrame, daily_values: dict[str, object]
    ) -> DataFrame:
        claims_with_budgets = claims_df.withColumns(
            _to_literals(daily_values)
        ).withColumns(self._budgets)
        return allocation.merge_tracks(claims_with_budgets.withColumns(self._prorated))

    def _dampen(self, merged_payouts: DataFrame) -> DataFrame:
        totals = merged_payouts.select(self._payout_totals).first().asDict()
        payouts_with_totals = merged_payouts.withColumns(_to_literals(totals))
        return allocation.select_payout_columns(
            payouts_with_totals.withColumns(self._dampened)
        )


def _to_literals(values: dict[str, object]) -> dict[str, Column]:
    return {name: lit(value) for name, value in values.items()}
