"""Cumulative ledger totals, checkpointed between runs so that history is scanned only once.

A date's checkpoint (`carry`) holds the totals of the rows dated and loaded by the end of that date.
A run starts from the nearest checkpoint and reads the dates in between, plus rows loaded since for
older dates. Late-arriving rows are thus included from the next run on, as in a full recompute.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, count, lit, posexplode, xxhash64

from tallymill.functions.dates import DateRange
from tallymill.functions.ledger import APP_ID_COL, all_not_null
from tallymill.functions.money import zero_if_null
from tallymill.operators import balances
from tallymill.operators.activity import signed_flow
from tallymill.operators.sets import union_by_name
from tallymill.policy import Policy
from tallymill.sources.inputs import Inputs
from tallymill.sources.scratch import Scratch
from tallymill.sources.tables import DatePartitionedTable

log = logging.getLogger(__name__)

GROUP_KEYS = ("wallet", "opened_on", APP_ID_COL)
SUM_COLUMNS = ("amount", "flows", "transfers")


@dataclass(frozen=True)
class InitialState:
    """Wallet `snapshots` and lifetime `flows` as of the day before a run's first date.

    `carry` is the checkpoint for the run's last date.
    """

    snapshots: DataFrame
    flows: DataFrame
    carry: DataFrame


@dataclass(frozen=True)
class LedgerHistory:
    """Computes cumulative ledger totals incrementally from the checkpoints in `carries`."""

    inputs: Inputs
    carries: DatePartitionedTable
    policy: Policy

    def starting_point(self, dates: DateRange, scratch: Scratch) -> InitialState:
        previous_day = dates.first - timedelta(days=1)
        totals_df = scratch.save(self.totals(previous_day, dates.last))
        opening_totals_df = totals_df.filter("NOT is_carry")
        deltas_df = opening_totals_df.filter(all_not_null("wallet")).select(
            "wallet", "amount"
        )
        flows_df = opening_totals_df.filter(
            all_not_null(APP_ID_COL) & (col("flows") > 0)
        )
        return InitialState(
            balances.apply_snapshot_deltas(
                self.inputs.opening_holdings, deltas_df, previous_day
            ),
            flows_df.select(APP_ID_COL, col("amount").alias("earn_minus_spends")),
            totals_df.filter("is_carry").withColumn("date", lit(dates.last)),
        )

    def totals(self, as_of_date: date, end_date: date) -> DataFrame:
        """Return wallet and app totals through `as_of_date`, plus the checkpoint for `end_date`.

        Checkpoint rows are flagged with `is_carry`.
        """
        transfers_df = self.inputs.transfers
        base_date = self._nearest_carry(as_of_date)
        if base_date:
            lower_bound = min(base_date, as_of_date)
            range_df = transfers_df.filter(
                (col("date") > lower_bound) & (col("date") <= max(base_date, end_date))
            )
            incremental_df = range_df.unionByName(self._late_rows(lower_bound))
            is_in_base = _is_in_carry_forward(base_date)
        else:
            incremental_df = transfers_df.filter(col("date") <= end_date)
            is_in_base = lit(False)
        # One sign per target total: 1 adds a row missing from the base checkpoint, and -1 reverses
        # a row that the base includes but the target does not.
        signs = array(
            (col("date") <= as_of_date).cast("int") - is_in_base.cast("int"),
            _is_in_carry_forward(end_date).cast("int") - is_in_base.cast("int"),
        )
        signed_df = incremental_df.withColumn("signs", signs)
        checkpoint_df = self.carries.read([base_date] if base_date else [])
        partial_dfs = [
            self._wallet_changes(signed_df),
            signed_df.groupBy(APP_ID_COL, "signs").agg(
                F.sum(signed_flow()).alias("amount"),
                count(signed_flow()).alias("flows"),
                count("*").alias("transfers"),
            ),
            self._followed_wallets().withColumn("signs", lit([0, 1])),
            checkpoint_df.filter("wallet IS NULL OR opened_on < date").withColumn(
                "signs", lit([1, 1])
            ),
        ]
        return (
            union_by_name(*partial_dfs)
            .select("*", posexplode("signs").alias("place", "sign"))
            .groupBy(*GROUP_KEYS, (col("place") == 1).alias("is_carry"))
            .agg(*(F.sum(col(name) * col("sign")).alias(name) for name in SUM_COLUMNS))
        )

    def _followed_wallets(self) -> DataFrame:
        """Return tracked wallets with their opening snapshot date, after which transfers apply."""
        tracked_df = balances.get_tracked_wallets(
            self.inputs.developer_wallets, self.policy
        )
        opening_dates_df = self.inputs.opening_holdings.select(
            "wallet", col("date").alias("opened_on")
        )
        return opening_dates_df.join(tracked_df, "wallet", "left_semi")

    def _wallet_changes(self, signed_df: DataFrame) -> DataFrame:
        legs_df = balances.get_tracked_legs(
            signed_df, self.inputs.developer_wallets, self.policy, ["signs"]
        )
        daily_deltas_df = legs_df.groupBy("wallet", "date", "signs").agg(
            F.sum("amount").alias("amount")
        )
        opening_dates_df = self.inputs.opening_holdings.select(
            "wallet", col("date").alias("opened_on")
        )
        return daily_deltas_df.join(opening_dates_df, "wallet").filter(
            "date > opened_on"
        )

    def _late_rows(self, day: date) -> DataFrame:
        return self.inputs.transfers.filter((col("date") <= day) & ~_is_loaded_by(day))

    def _nearest_carry(self, day: date) -> date | None:
        nearest_date = min(
            self.carries.folders(), key=lambda d: (abs(d - day), d), default=None
        )
        if nearest_date and not self._still_holds(nearest_date):
            log.warning(
                "rows or wallets up to %s have changed; reading all history",
                nearest_date,
            )
            return None
        return nearest_date

    def _still_holds(self, day: date) -> bool:
        """Validate a checkpoint: no rows deleted or backdated, and the same wallets tracked.

        Old dates are only counted, which a date-partitioned ledger can answer from file footers.
        """
        checkpoint_df = self.carries.read([day])
        history_df = self.inputs.transfers.filter(col("date") <= day)

        def count_rows(df: DataFrame) -> Column:
            return df.select(count("*")).scalar()

        def compute_fingerprint(wallets_df: DataFrame) -> Column:
            opened_df = wallets_df.filter(col("opened_on") < day)
            return opened_df.select(bit_xor(xxhash64("wallet", "opened_on"))).scalar()

        checkpoint_count = checkpoint_df.select(
            zero_if_null(F.sum("transfers"))
        ).scalar()
        counts_match = (
            count_rows(history_df) - count_rows(self._late_rows(day))
            == checkpoint_count
        )
        wallets_match = compute_fingerprint(checkpoint_df).eqNullSafe(
            compute_fingerprint(self._followed_wallets())
        )
        return (
            self.inputs.spark.range(1).select(counts_match & wallets_match).first()[0]
        )


def _is_loaded_by(day: date) -> Column:
    return col("loaded_at") < datetime.combine(day + timedelta(days=1), time(), UTC)


def _is_in_carry_forward(day: date) -> Column:
    return (col("date") <= day) & _is_loaded_by(day)
