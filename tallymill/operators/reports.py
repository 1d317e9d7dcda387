"""Build the weekly report tables: per-app totals, sheets pivoted by day and leaderboards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    isnull,
    lit,
    nullif,
    struct,
    unix_date,
)

from tallymill.functions.dates import DateRange, week_start
from tallymill.functions.ledger import APP_ID_COL, APP_NAME_COL, latest
from tallymill.functions.money import round_to_cents, round_to_millionths, payout_sum
from tallymill.operators.balances import app_holdings
from tallymill.operators.ordering import with_row_number
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.sources import schemas

PAYOUT_COLUMNS = ("spend_payout", "hold_payout", "buy_payout", "total_payout")
BUY_DEMAND_COLUMNS = (
    "lifetime_earns_minus_spends",
    "prior_buy_demand_payouts",
    "min_balance",
    "buy_demand",
)


def _totals(payouts: DataFrame, *group_cols: Column | str) -> DataFrame:
    return payouts.groupBy(*group_cols).agg(
        *(payout_sum(column).alias(column) for column in PAYOUT_COLUMNS),
        latest(col(APP_NAME_COL), "date").alias(APP_NAME_COL),
    )


def compute_weekly_totals(payouts: DataFrame, week: DateRange) -> DataFrame:
    """Sum the four payout columns per paid app for `week`, keeping the app's latest name."""
    return _totals(payouts.filter(week.covers()), APP_ID_COL)


def with_payout_wallet(
    totals: DataFrame, registry: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add `wallet`: the app's first payout wallet in sort order, or null if it has none."""
    payout_wallets = (
        registry.filter(col("purpose") == policy.payout_purpose)
        .groupBy(APP_ID_COL)
        .agg(F.min("wallet").alias("wallet"))
    )
    return totals.join(payout_wallets, APP_ID_COL, "left")


def build_weekly_summary(
    payouts: DataFrame,
    registry: DataFrame,
    contacts: DataFrame,
    week: DateRange,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return weekly totals with each app's payout wallet and first contact by email, then name."""
    nulls_last_key = struct(isnull("email"), "email", isnull("contact"), "contact")
    first_contacts = (
        contacts.groupBy(APP_ID_COL)
        .agg(F.min(nulls_last_key).alias("first"))
        .select(APP_ID_COL, "first.contact", "first.email")
    )
    totals = with_payout_wallet(compute_weekly_totals(payouts, week), registry, policy)
    return totals.join(first_contacts, APP_ID_COL, "left")


def get_weekly_payouts_by_date(payouts: DataFrame, week: DateRange) -> DataFrame:
    """Return the week's payouts, aggregated to one row per app and date."""
    daily_totals = _totals(payouts.filter(week.covers()), APP_ID_COL, "date")
    return daily_totals.select(APP_ID_COL, *PAYOUT_COLUMNS, "date", APP_NAME_COL)


def weekly_spenders(
    buckets: DataFrame, week: DateRange, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the week's spender and tier counts per app and date."""
    return buckets.filter(week.covers()).select(
        APP_ID_COL, "date", "das", *policy.tier_columns
    )


def get_weekly_holdings(holdings: DataFrame, week: DateRange) -> DataFrame:
    """Aggregate the week's wallet balances into uncapped holdings per app and date."""
    return app_holdings(holdings.filter(week.covers())).select(
        APP_ID_COL, "date", "holdings"
    )


def get_weekly_buy_demand(demand: DataFrame, week: DateRange) -> DataFrame:
    """Return the week's buy demand per app and date, using the report's column names."""
    renamed_df = demand.filter(week.covers()).withColumnsRenamed(
        {
            "earn_minus_spends": "lifetime_earns_minus_spends",
            "total_buy_demand_payouts": "prior_buy_demand_payouts",
        }
    )
    return renamed_df.select(APP_ID_COL, *BUY_DEMAND_COLUMNS, "date", APP_NAME_COL)


def pivot_by_day(
    df: DataFrame, week: DateRange, metrics: Mapping[str, Column]
) -> DataFrame:
    """Pivot daily rows to one row per app, with columns `<metric>_d1`, `<metric>_d2` and so on.

    Columns are created for every day of `week` and are null where an app has no row.
    """
    day_numbers = list(range(1, len(week) + 1))
    pivoted_df = (
        df.withColumn("day", datediff("date", lit(week.first)) + 1)
        .groupBy(APP_ID_COL)
        .pivot("day", day_numbers)
        .agg(*(F.max(value).alias(name) for name, value in metrics.items()))
    )
    return pivoted_df.toDF(
        APP_ID_COL, *(f"{name}_d{day}" for day in day_numbers for name in metrics)
    )


def _round_money_columns(*columns: str) -> dict[str, Column]:
    return {column: round_to_cents(column) for column in columns}


def build_summary_sheet(summary: DataFrame) -> DataFrame:
    """Round the summary to cents and drop personal data so it can be shared more widely."""
    return summary.drop("contact", "email").withColumns(
        _round_money_columns(*PAYOUT_COLUMNS)
    )


def build_payouts_sheet(daily_payouts: DataFrame, week: DateRange) -> DataFrame:
    """Pivot the output of `get_weekly_payouts_by_date` by day."""
    return pivot_by_day(daily_payouts, week, _round_money_columns(*PAYOUT_COLUMNS))


def build_spend_sheet(
    spenders: DataFrame, week: DateRange, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Pivot the output of `weekly_spenders` by day."""
    return pivot_by_day(
        spenders, week, {c: col(c) for c in ("das", *policy.tier_columns)}
    )


def build_hold_sheet(holdings: DataFrame, week: DateRange) -> DataFrame:
    """Pivot the output of `get_weekly_holdings` by day."""
    return pivot_by_day(holdings, week, _round_money_columns("holdings"))


def build_buy_sheet(demand: DataFrame, week: DateRange) -> DataFrame:
    """Pivot the output of `get_weekly_buy_demand` by day."""
    return pivot_by_day(demand, week, _round_money_columns(*BUY_DEMAND_COLUMNS))


def build_payout_csv_rows(summary: DataFrame) -> DataFrame:
    """Round the summary to cents and index it from 0 by app ID. Empty strings become null."""
    numbered_df = with_row_number(summary, "position", [APP_ID_COL])
    string_columns = {
        c: nullif(col(c), lit("")) for c in (APP_NAME_COL, "wallet", "contact", "email")
    }
    columns = {
        "row_index": col("position") - 1,
        **_round_money_columns(*PAYOUT_COLUMNS),
        **string_columns,
    }
    return numbered_df.withColumns(columns).select(schemas.PAYOUT_CSV.names)


def leaderboard(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Return each app's name, pay and `rank` by total payout. Ties go to the lower app ID."""
    app_totals = totals.select(
        *group_cols,
        APP_ID_COL,
        col(APP_NAME_COL).alias("app"),
        round_to_millionths("total_payout").alias("total"),
    )
    ranked_df = with_row_number(
        app_totals, "rank", [desc("total"), APP_ID_COL], group_cols
    )
    return ranked_df.select(
        *group_cols, APP_ID_COL, "rank", "app", round_to_cents("total").alias("pay")
    )


def weekly_leaderboards(payouts: DataFrame) -> DataFrame:
    """Build a leaderboard for every week in `payouts`, with each app's rank in the previous week."""
    totals = _totals(payouts, week_start("date").alias("week_start"), APP_ID_COL)
    previous_week_window = (
        Window.partitionBy(APP_ID_COL)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    leaderboards = leaderboard(totals, "week_start")
    return leaderboards.withColumn(
        "previous_rank", F.max("rank").over(previous_week_window)
    )
