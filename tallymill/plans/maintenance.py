"""Incremental updates to individual daily tables, without running the full daily job."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallymill.functions.dates import DateRange, date_partition_filter
from tallymill.functions.ledger import APP_ID_COL, is_late_arriving, is_spending
from tallymill.functions.money import zero_if_null
from tallymill.operators import balances
from tallymill.operators.spenders import spender_buckets
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.sources import schemas
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import DatePartitionedTable, dates_of


class SpenderBucketArchive:
    """Append-only archive of spender buckets: each date is written once and never updated."""

    def __init__(
        self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self.policy = policy
        bucket_schema = schemas.spender_buckets(policy.tier_columns)
        self.table = DatePartitionedTable(
            spark,
            root,
            "bucket_archive",
            schemas.schema(*bucket_schema, load_no=schemas.INTEGER),
        )

    def load(self, transfers_df: DataFrame, load_no: int) -> None:
        """Append the dates missing from the table. Other ledger dates are not read."""
        buckets_df = spender_buckets(transfers_df, self.policy)
        self.table.append_new_dates(buckets_df.withColumn("load_no", lit(load_no)))


def refresh_late_dates(
    buckets_table: DatePartitionedTable,
    transfers_df: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Recompute dates with late-arriving spend rows, and return the changes per date and app."""

    def select_metrics(df: DataFrame, suffix: str) -> DataFrame:
        claim = col("max_payout_feb_onwards").alias(f"claim_{suffix}")
        return df.select("date", APP_ID_COL, col("das").alias(f"das_{suffix}"), claim)

    late_counts_df = (
        transfers_df.filter(is_spending(policy) & is_late_arriving(policy))
        .groupBy("date", APP_ID_COL)
        .agg(count("*").alias("late_rows"))
    )
    # Materialize the old values first, because the refresh overwrites their files.
    before_df = materialize(
        late_counts_df.join(
            select_metrics(buckets_table.read(), "before"), ["date", APP_ID_COL], "left"
        )
    )
    stale_dates = dates_of(before_df)
    buckets_table.overwrite(
        spender_buckets(transfers_df.filter(date_partition_filter(stale_dates)), policy)
    )

    das_before = zero_if_null("das_before")
    claim_before = zero_if_null("claim_before")
    has_changed = (das_before != col("das_after")) | (
        claim_before != col("claim_after")
    )
    return before_df.join(
        select_metrics(buckets_table.read(stale_dates), "after"), ["date", APP_ID_COL]
    ).select(
        "date",
        APP_ID_COL,
        "late_rows",
        das_before.alias("das_before"),
        "das_after",
        claim_before.alias("claim_before"),
        "claim_after",
        has_changed.alias("changed"),
    )


def roll_snapshot_forward(
    holdings_table: DatePartitionedTable,
    transfers_df: DataFrame,
    registry_df: DataFrame,
    day: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply the transfers of `day` to the previous snapshot, then write and return the balances."""
    previous_snapshot_df = holdings_table.read([day - timedelta(days=1)])
    dates = DateRange(day, day)
    legs_df = balances.get_tracked_legs(
        transfers_df.filter(dates.covers()), registry_df, policy
    )
    holdings_table.replace_date(
        day, balances.compute_daily_balances(previous_snapshot_df, legs_df, dates)
    )
    return holdings_table.read([day])
