"""Wallet balances for the hold track, rolled forward from a snapshot through the ledger.

A wallet's legs are ordered by time, then transaction hash, then signed amount descending,
so a transaction's credits are applied before its debits.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    desc,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    when,
)

from tallymill.functions.dates import (
    MICROS_PER_MINUTE,
    DateRange,
    date_spine,
    time_bucket,
)
from tallymill.functions.ledger import APP_ID_COL, APP_NAME_COL, all_not_null
from tallymill.functions.money import zero_if_null, token_amount, tokens
from tallymill.functions.windows import cumulative_window
from tallymill.operators.ordering import with_running_sums
from tallymill.operators.skew import SKEW_SAMPLE_FRACTION, spread_join
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.sources import schemas

# To limit skew, a wallet's transactions are only sorted within time buckets of this length.
TIME_BUCKET_MICROS = 5 * MICROS_PER_MINUTE


def get_tracked_wallets(
    registry: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Filter the registry to wallets whose balances earn hold rewards."""
    return registry.filter(
        col("purpose").isin(*policy.tracked_purposes) & all_not_null("wallet")
    )


def to_double_entry_legs(
    transfers: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each transfer into a source debit and a destination credit in a single scan."""
    legs_expr = (
        "inline(array("
        "struct(source AS wallet, false AS incoming, -amount AS amount), "
        "struct(destination AS wallet, true AS incoming, amount AS amount)))"
    )
    return (
        transfers.withColumn("amount", token_amount())
        .selectExpr("date", "time", "tx_hash", legs_expr, *extra_cols)
        .filter(all_not_null("wallet"))
    )


def get_tracked_legs(
    transfers: DataFrame,
    registry: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the legs of tracked wallets, with `extra_cols`. Duplicate registrations add no rows.

    Filter `transfers` by date first: with a large registry, they are sampled to detect hot keys.
    """
    wallets = get_tracked_wallets(registry, policy).select("wallet")
    legs = to_double_entry_legs(transfers, extra_cols)
    return spread_join(
        legs,
        wallets,
        "wallet",
        "left_semi",
        spread_by="time",
        sample=SKEW_SAMPLE_FRACTION,
        screen=True,
    )


def with_running_balances(legs: DataFrame) -> DataFrame:
    """Add each leg's sequence number and running balance change, per wallet and date."""
    with_sums = with_running_sums(
        legs.drop("incoming"),
        {"leg_no": lit(1), "running_change": col("amount")},
        order=["time", "tx_hash", desc("amount")],
        within=["wallet", "date"],
    )
    return with_sums.select(
        "wallet", "date", "leg_no", "time", "tx_hash", "amount", "running_change"
    )


def build_postings(legs: DataFrame) -> DataFrame:
    """Aggregate legs per wallet and transaction. Duplicate legs are combined before the shuffle."""
    return legs.groupBy("wallet", "date", "time", "tx_hash").agg(
        count("*").alias("legs"),
        F.sum(when(col("incoming"), col("amount")).otherwise(0)).alias("inflow"),
        F.sum("amount").alias("net_change"),
        F.max("amount").alias("first_leg"),
    )


def aggregate_daily_movements(legs: DataFrame) -> DataFrame:
    """Compute `legs`, `inflow`, `net_change` and the minimum running change per wallet and date."""
    return roll_up_bucket_movements(aggregate_bucket_movements(legs))


def aggregate_bucket_movements(legs: DataFrame) -> DataFrame:
    """Compute the `aggregate_daily_movements` metrics per wallet, date and time bucket (`slot`)."""
    # Legs are in descending order, so a transaction's running sum is lowest after its first or last.
    transactions = build_postings(legs).withColumns(
        {
            "lowest_change": least("first_leg", "net_change"),
            "slot": time_bucket("time", TIME_BUCKET_MICROS),
        }
    )
    return _roll_up_movements(
        transactions, ["wallet", "date", "slot"], ["time", "tx_hash"]
    )


def roll_up_bucket_movements(bucket_movements: DataFrame) -> DataFrame:
    """Roll up bucket movements into daily movements. Requires all buckets of a wallet's date."""
    return _roll_up_movements(
        bucket_movements.repartition("wallet"), ["wallet", "date"], ["slot"]
    )


def _roll_up_movements(
    movements: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Aggregate consecutive movements into one row per `keys`, with the minimum running change."""
    prior_change = F.sum("net_change").over(cumulative_window(keys, *order_by)) - col(
        "net_change"
    )
    return (
        movements.withColumn("dip", prior_change + col("lowest_change"))
        .groupBy(*keys)
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("legs", "inflow", "net_change")
            ),
            F.min("dip").alias("lowest_change"),
        )
    )


def compute_wallet_positions(transfers: DataFrame) -> DataFrame:
    """Compute the daily movements and cumulative net change of every wallet in the ledger."""
    return aggregate_daily_movements(to_double_entry_legs(transfers)).select(
        "wallet",
        "date",
        "legs",
        "inflow",
        (col("inflow") - col("net_change")).alias("outflow"),
        "net_change",
        "lowest_change",
        F.sum("net_change")
        .over(cumulative_window(["wallet"], "date"))
        .alias("net_to_date"),
    )


def roll_forward_holdings(
    snapshots: DataFrame, movements: DataFrame, end_date: Column
) -> DataFrame:
    """Compute each wallet's daily minimum and closing balance after its snapshot, up to `end_date`.

    `snapshots` has one row per wallet. Inactive dates are forward-filled, and a null balance stays
    null. Movements on or before the snapshot date are already included in the snapshot.
    """
    # Forward-fill inactive dates last, so the generated rows are never shuffled.
    window = Window.partitionBy("wallet").orderBy("date")
    is_first = lag("date").over(window).isNull()
    intervals = _compute_post_snapshot_balances(snapshots, movements).withColumns(
        {
            "since": when(is_first, date_add("snapshot_date", 1)).otherwise(
                col("date")
            ),
            "until": date_sub(lead("date").over(window), 1),
        }
    )
    closing_balance = when(
        col("day") >= col("date"), col("end_of_day_balance")
    ).otherwise(col("snapshot_balance"))
    min_balance = when(col("day") == col("date"), col("min_balance")).otherwise(
        closing_balance
    )
    return (
        intervals.withColumn("until", least("until", end_date))
        .withColumn("day", date_spine(col("since"), col("until")))
        .select("wallet", "day", min_balance, closing_balance, APP_NAME_COL, APP_ID_COL)
        .toDF(*schemas.HOLDINGS.names)
    )


def compute_movement_balances(snapshots: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the `movements` after each wallet's snapshot, with its app and resulting balances."""
    return _compute_post_snapshot_balances(snapshots, movements).filter(
        all_not_null("date")
    )


def _compute_post_snapshot_balances(
    snapshots: DataFrame, movements: DataFrame
) -> DataFrame:
    """Compute balances on each active date after a wallet's snapshot, or one null-date row if none."""
    initial_balances = snapshots.select(
        "wallet",
        APP_NAME_COL,
        APP_ID_COL,
        tokens("end_of_day_balance").alias("snapshot_balance"),
        col("date").alias("snapshot_date"),
    )
    join_condition = expr("wallet = mover AND date > snapshot_date")
    closing_balance = col("snapshot_balance") + F.sum("net_change").over(
        cumulative_window(["wallet"], "date")
    )
    opening_balance = col("end_of_day_balance") - col("net_change")
    return (
        initial_balances.join(
            movements.withColumnRenamed("wallet", "mover"), join_condition, "left"
        )
        .withColumn("end_of_day_balance", closing_balance)
        .withColumn("min_balance", opening_balance + least("lowest_change", lit(0)))
    )


def last_ledger_date(transfers: DataFrame) -> Column:
    """Return the latest date in the ledger as a scalar subquery."""
    return transfers.select(F.max("date")).scalar()


def wallet_holdings(
    transfers: DataFrame,
    registry: DataFrame,
    opening_balances: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute daily balances through the last ledger date for wallets with an opening balance."""
    movements = aggregate_daily_movements(get_tracked_legs(transfers, registry, policy))
    return roll_forward_holdings(
        opening_balances, movements, last_ledger_date(transfers)
    )


def advance_snapshots(snapshots: DataFrame, legs: DataFrame, day: date) -> DataFrame:
    """Advance snapshots older than `day` to the end of that day. Needs only sums, so no sorting."""
    daily_deltas = (
        legs.filter(col("date") <= day).groupBy("wallet", "date").sum("amount")
    )
    snapshot_dates = snapshots.select("wallet", col("date").alias("taken_on"))
    unapplied_deltas = daily_deltas.join(snapshot_dates, "wallet").filter(
        "date > taken_on"
    )
    deltas = unapplied_deltas.groupBy("wallet").agg(
        F.sum("sum(amount)").alias("amount")
    )
    return apply_snapshot_deltas(snapshots, deltas, day)


def apply_snapshot_deltas(
    snapshots: DataFrame, deltas: DataFrame, day: date
) -> DataFrame:
    """Advance snapshots older than `day` to the end of that day by adding each wallet's `amount`."""
    return snapshots.join(deltas, "wallet", "left").select(
        "wallet",
        greatest("date", lit(day)).alias("date"),
        (tokens("end_of_day_balance") + zero_if_null("amount")).alias(
            "end_of_day_balance"
        ),
        APP_NAME_COL,
        APP_ID_COL,
    )


def compute_daily_balances(
    snapshots: DataFrame, legs: DataFrame, dates: DateRange
) -> DataFrame:
    """Compute balances on `dates` for wallets with a snapshot from the day before `dates` or later."""
    current_snapshots = snapshots.filter(col("date") >= dates.first - timedelta(days=1))
    return roll_forward_holdings(
        current_snapshots,
        aggregate_daily_movements(legs.filter(dates.covers())),
        lit(dates.last),
    )


def app_holdings(holdings: DataFrame) -> DataFrame:
    """Sum the per-wallet minimum and closing balances by date and app."""
    return (
        holdings.filter(all_not_null(APP_ID_COL))
        .groupBy("date", APP_ID_COL)
        .agg(
            F.max(APP_NAME_COL).alias(APP_NAME_COL),
            count("*").alias("wallets"),
            F.sum(tokens("min_balance")).alias("holdings"),
            F.sum(tokens("end_of_day_balance")).alias("closing_balance"),
        )
    )
