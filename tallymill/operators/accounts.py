"""Cumulative payouts per app: the state carried from one day's payouts to the next.

An account has `prior_payout` (all payouts, including the legacy programme), `buy_paid` (buy track
only), and `paid_to_date` and `last_paid_date` (current programme only). Each is null until a
matching payout has been recorded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, isnull, lit

from tallymill.functions.ledger import APP_ID_COL, all_not_null
from tallymill.functions.money import zero_if_null, payout
from tallymill.functions.windows import cumulative_window
from tallymill.operators.sets import union_by_name

_SUM_COLUMNS = ("prior_payout", "buy_paid", "paid_to_date")
ACCOUNT_COLUMNS = (APP_ID_COL, *_SUM_COLUMNS, "last_paid_date")


def to_account_entries(
    payouts: DataFrame, legacy_payouts: DataFrame | None = None
) -> DataFrame:
    """Map payout rows to the account schema, ready to be aggregated with `account_aggregates`."""
    entries = payouts.select(
        APP_ID_COL,
        payout("total_payout").alias("prior_payout"),
        payout("buy_payout").alias("buy_paid"),
        payout("total_payout").alias("paid_to_date"),
        col("date").alias("last_paid_date"),
    )
    if legacy_payouts is None:
        return entries
    legacy_entries = legacy_payouts.filter(all_not_null(APP_ID_COL)).select(
        APP_ID_COL, payout(zero_if_null("amount")).alias("prior_payout")
    )
    return union_by_name(entries, legacy_entries)


def account_aggregates() -> list[Column]:
    """Return the aggregates that combine entries, or accounts and new entries, into an account."""
    sums = [F.sum(column).alias(column) for column in _SUM_COLUMNS]
    return [*sums, F.max("last_paid_date").alias("last_paid_date")]


def get_accounts_before(
    payouts: DataFrame, legacy_payouts: DataFrame, day: date
) -> DataFrame:
    """Return the account of every app with a payout before `day`."""
    prior_payouts = payouts.filter(col("date") < day)
    return (
        to_account_entries(prior_payouts, legacy_payouts)
        .groupBy(APP_ID_COL)
        .agg(*account_aggregates())
    )


def compute_lifetime_payouts(
    payouts: DataFrame, legacy_payouts: DataFrame, day: date
) -> DataFrame:
    """Return each app's `prior_payout` before `day`, across the current and legacy programmes."""
    return get_accounts_before(payouts, legacy_payouts, day).select(
        APP_ID_COL, "prior_payout"
    )


def with_accounts(
    df: DataFrame, payouts: DataFrame, legacy_payouts: DataFrame | None = None
) -> DataFrame:
    """Add cumulative `prior_payout` and `buy_paid` from the payouts before each row's date.

    `df` has one row per date and app, so each window partition is bounded by the number of dates.
    """
    daily_entries = (
        to_account_entries(payouts, legacy_payouts)
        .groupBy(APP_ID_COL, col("last_paid_date").alias("date"))
        .agg(*account_aggregates())
        .withColumn("is_entry", lit(True))
    )
    # Undated legacy amounts sort first. A date's payouts sort after its input row to exclude them.
    window = cumulative_window(
        [APP_ID_COL], asc_nulls_first("date"), asc_nulls_first("is_entry")
    )
    running_totals = {
        column: F.sum(column).over(window) for column in ("prior_payout", "buy_paid")
    }
    return (
        union_by_name(df, daily_entries)
        .withColumns(running_totals)
        .filter(isnull("is_entry"))
        .select(*df.columns, *running_totals)
    )
