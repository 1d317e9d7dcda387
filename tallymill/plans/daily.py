"""Daily job that computes each date's final payouts from the ledger and prior payouts.

Payouts must be computed in date order, but ledger metrics do not depend on payouts. A run therefore
computes metrics for its whole range at once, then iterates over the dates with one row per app.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from tallymill.functions.dates import DateRange
from tallymill.operators import accounts, activity, balances, budgets, claims
from tallymill.operators.demand import build_demand_table
from tallymill.operators.recurrence import DailyPayoutResult, SequentialPayoutCalculator
from tallymill.operators.spenders import spender_buckets
from tallymill.plans.history import LedgerHistory
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.session import run_in_parallel
from tallymill.sources.inputs import Inputs
from tallymill.sources.scratch import Scratch
from tallymill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INPUT_TABLES = (
    "transfers",
    "developer_wallets",
    "opening_holdings",
    "legacy_payouts",
    "track_proportions",
    "carryover_additions",
)


@dataclass(frozen=True)
class DailyJob:
    """Writes daily tables to `warehouse`, whose final payouts also serve as state for later dates.

    Balances and lifetime flows include every row in the ledger at the start of a run, including
    late-arriving rows. Only a warehouse's first run scans the full history; see `plans.history`.
    """

    inputs: Inputs
    warehouse: Warehouse
    policy: Policy = DEFAULT_POLICY

    def require_no_gap(self, day: date) -> None:
        """Raise unless the date before `day` is booked, since a gap distorts the payout pool."""
        previous_day = day - timedelta(days=1)
        if day > self.policy.first_date and not self.warehouse.is_booked(previous_day):
            raise ValueError(
                f"{previous_day} is not booked yet, so {day} would be paid out of order"
            )

    def run_day(self, day: date) -> DataFrame:
        """Compute or recompute one date, and return its stored final payouts."""
        return self.replay(DateRange(day, day))

    def backfill(self, dates: DateRange) -> DataFrame:
        """Resume from the first unfinished date, and return the final payouts for all `dates`."""
        self.policy.require_before_horizon(dates.last)
        if unfinished := self.warehouse.unfinished(dates):
            self.replay(DateRange(unfinished[0], dates.last))
        return self.warehouse.payouts.read(dates)

    def replay(self, dates: DateRange) -> DataFrame:
        """Overwrite `dates` in every daily table, and return their stored final payouts."""
        self.policy.require_before_horizon(dates.last)
        self.inputs.require(*INPUT_TABLES)
        self.warehouse.require_closed_before(dates.first)
        self.warehouse.reopen(dates)
        spark = self.inputs.spark
        with Scratch(spark, "daily") as scratch:
            metrics_df, calculator = run_in_parallel(
                spark,
                [
                    partial(self._measure, dates, scratch),
                    partial(self._sequence, dates, scratch),
                ],
            )
            first_day, *remaining_days = dates
            result = calculator.pay(first_day, metrics_df)
            for day in remaining_days:
                # Write each date while computing the next; writes still happen in date order.
                tasks = [
                    partial(self._store, result),
                    partial(calculator.pay, day, metrics_df),
                ]
                _, result = run_in_parallel(spark, tasks)
            self._store(result)
        return self.warehouse.payouts.read(dates)

    def _sequence(
        self, dates: DateRange, scratch: Scratch
    ) -> SequentialPayoutCalculator:
        """Build a payout calculator from the range's budgets and each app's prior payouts."""
        inputs = self.inputs
        booked_df = self.warehouse.payouts.read()
        opening_accounts_df = accounts.get_accounts_before(
            booked_df, inputs.legacy_payouts, dates.first
        )
        calendar_df = budgets.build_budget_calendar(
            inputs.track_proportions, inputs.carryover_additions
        )
        return SequentialPayoutCalculator(
            opening_accounts_df,
            calendar_df.filter(dates.covers()),
            scratch,
            self.policy,
        )

    def _measure(self, dates: DateRange, scratch: Scratch) -> DataFrame:
        """Write the range's spender buckets and holdings, and return its daily app metrics."""
        inputs = self.inputs
        warehouse = self.warehouse
        policy = self.policy
        transfers_df = inputs.transfers.filter(dates.covers())
        legs_df = balances.get_tracked_legs(
            transfers_df, inputs.developer_wallets, policy
        )

        def compute_activity_and_holdings() -> DataFrame:
            initial_state = LedgerHistory(
                inputs, warehouse.carries, policy
            ).starting_point(dates, scratch)
            balances_df = balances.compute_daily_balances(
                initial_state.snapshots, legs_df, dates
            )
            tasks = [
                partial(
                    scratch.save,
                    activity.build_daily_app_activity(
                        transfers_df, policy, initial_state.flows
                    ),
                ),
                partial(warehouse.holdings.overwrite, balances_df),
                partial(
                    warehouse.carries.replace_date, dates.last, initial_state.carry
                ),
            ]
            return run_in_parallel(inputs.spark, tasks)[0]

        def write_spender_buckets() -> None:
            warehouse.spender_buckets.overwrite(spender_buckets(transfers_df, policy))

        activity_df, _ = run_in_parallel(
            inputs.spark, [compute_activity_and_holdings, write_spender_buckets]
        )
        metrics_df = claims.build_app_metrics(
            activity_df,
            warehouse.spender_buckets.read(dates),
            balances.app_holdings(warehouse.holdings.read(dates)),
            policy,
        )
        # Cluster by date so that each daily step can skip the other dates' files.
        return scratch.save(
            metrics_df.hint("rebalance", "date").sortWithinPartitions("date")
        )

    def _store(self, result: DailyPayoutResult) -> None:
        """Write one date's remaining tables, final payouts last, and mark the date finished."""
        warehouse, day = self.warehouse, result.day
        run_in_parallel(
            warehouse.spark,
            [
                partial(
                    warehouse.buy_demand.replace_date,
                    day,
                    build_demand_table(result.claims),
                ),
                partial(warehouse.merged_payouts.replace_date, day, result.merged),
            ],
        )
        warehouse.payouts.replace_date(day, result.final)
        warehouse.finish(day)
        log.info("finished %s", day)
