"""Payout limits per track and date: the daily budget plus a share of the carryover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, datediff, isnull, lit, when

from tallymill.functions.ledger import all_not_null
from tallymill.functions.money import zero_if_null, payout
from tallymill.functions.windows import preceding_rows_window, cumulative_window
from tallymill.operators.sets import union_by_name
from tallymill.policy import DEFAULT_POLICY, TRACKS, Policy

_PROPORTION_COLUMNS = [f"{track}_proportion" for track in TRACKS]


def _single_partition_key() -> list[Column]:
    """Return a window key that puts all dates in one partition, for data aggregated by date.

    The number of dates bounds the partition size. Without a key, Spark would warn on every run.
    """
    return [isnull("date")]


def build_budget_calendar(proportions: DataFrame, additions: DataFrame) -> DataFrame:
    """Build one row per date in `proportions`, with the cumulative pool `additions` through it.

    Duplicate dates are deduplicated by taking the maximum of each proportion.
    """
    planned = proportions.withColumnRenamed("day", "date").withColumn(
        "planned", lit(True)
    )
    calendar = (
        union_by_name(planned, additions)
        .filter(all_not_null("date"))
        .groupBy("date")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("planned", *_PROPORTION_COLUMNS)
            ),
            F.sum(payout("amount")).alias("added"),
        )
    )
    cumulative_additions = F.sum("added").over(
        cumulative_window(_single_partition_key(), "date")
    )
    return (
        calendar.withColumn("additions", zero_if_null(cumulative_additions))
        .filter("planned")
        .select("date", *_PROPORTION_COLUMNS, "additions")
    )


def with_paid_to_date(calendar: DataFrame, payouts: DataFrame) -> DataFrame:
    """Add the latest date and the total of the `payouts` before each date; null if there are none."""
    daily_payouts = payouts.groupBy("date").agg(
        F.sum(payout("total_payout")).alias("paid")
    )
    window = preceding_rows_window(
        _single_partition_key(), "date", asc_nulls_first("paid")
    )
    history_cols = {
        "last_paid_date": F.max(when(all_not_null("paid"), col("date"))).over(window),
        "paid_to_date": F.sum("paid").over(window),
    }
    timeline = union_by_name(calendar, daily_payouts)
    return timeline.withColumns(history_cols).filter(isnull("paid")).drop("paid")


def carryover_total(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the budget accrued through the last paid date, plus additions, minus payouts.

    The pool is 0 until the first payout, and may be negative afterwards.
    """
    days_accrued = datediff("last_paid_date", lit(policy.accrual_anchor))
    paid = col("paid_to_date").cast("double")
    added = col("additions").cast("double")
    return zero_if_null(days_accrued * float(policy.daily_budget) - paid + added)


def carryover_pool(
    payouts: DataFrame,
    proportions: DataFrame,
    additions: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the budget calendar with each date's `carryover_total`, based on prior payouts."""
    calendar = with_paid_to_date(build_budget_calendar(proportions, additions), payouts)
    return calendar.withColumn("carryover_total", carryover_total(policy))


def budget_columns(policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    """Build columns that amortise the pool over the days left and split the day's budget by track."""
    days_left = datediff(lit(policy.horizon), "date")
    day_budget = carryover_total(policy) / days_left + policy.daily_budget
    track_limits = {
        f"{track}_max_payout": day_budget * col(f"{track}_proportion")
        for track in TRACKS
    }
    return {"days_left": days_left, "day_budget": day_budget, **track_limits}


def track_budgets(pools: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute `budget_columns` for each `carryover_pool` date before the policy horizon."""
    budget_cols = budget_columns(policy)
    before_horizon = pools.filter(col("date") < policy.horizon)
    return before_horizon.withColumns(budget_cols).select(
        "date", "carryover_total", *budget_cols
    )
