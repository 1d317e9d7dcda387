"""Reprocess booked dates after late or corrected data to find overpaid and underpaid apps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.functions.dates import DateRange
from tallymill.functions.ledger import APP_ID_COL
from tallymill.functions.money import zero_if_null, payout, tokens
from tallymill.operators.sets import union_by_name
from tallymill.plans.daily import DailyJob


def restate(job: DailyJob, booked_df: DataFrame, dates: DateRange) -> DataFrame:
    """Replay `dates` on a copy of the booked payouts, and return each app's adjustment.

    The copy is written to the job's warehouse, which must be new so no real payout is overwritten.
    """
    if job.warehouse.payouts.folders():
        raise ValueError(
            f"{job.warehouse.root} already holds payouts; restate into a new folder"
        )
    job.warehouse.import_payouts(booked_df)
    return adjustments(booked_df.filter(dates.covers()), job.replay(dates))


def adjustments(booked_df: DataFrame, restated_df: DataFrame) -> DataFrame:
    """Return each app's booked and restated totals. A positive `adjustment` is owed to the app."""
    booked_amounts_df = booked_df.select(
        APP_ID_COL, payout("total_payout").alias("booked_total")
    )
    restated_amounts_df = restated_df.select(
        APP_ID_COL, payout("total_payout").alias("restated_total")
    )
    return (
        union_by_name(booked_amounts_df, restated_amounts_df)
        .groupBy(APP_ID_COL)
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("booked_total", "restated_total")
            )
        )
        .withColumn("adjustment", tokens(col("restated_total") - col("booked_total")))
    )
