"""Queries that run the daily job on a warehouse seeded with the booked payouts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallymill.functions.dates import DateRange
from tallymill.functions.ledger import APP_ID_COL
from tallymill.functions.money import cast_amounts_to_double, payout_sum
from tallymill.operators.reports import PAYOUT_COLUMNS
from tallymill.operators.settlement import PayerAccount
from tallymill.plans.cycle import backfill_and_publish_week
from tallymill.plans.daily import DailyJob
from tallymill.plans.restatement import restate
from tallymill.plans.weekly import ReportPublisher
from tallymill.queries.weekly import TREASURY
from tallymill.sources.inputs import Inputs
from tallymill.sources.scratch import resolve_output_root
from tallymill.sources.warehouse import Warehouse

FIRST_OPEN_DATE = date(2020, 2, 1)


def _create_daily_job(spark: SparkSession, folder: str, root: str | None) -> DailyJob:
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark, resolve_output_root(spark, root))
    warehouse.import_payouts(inputs.payout_history)
    return DailyJob(inputs, warehouse)


def daily_payout_run(
    spark: SparkSession,
    folder: str,
    *,
    run_date: date = FIRST_OPEN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Write `run_date` to all five daily tables and return its final payout per app."""
    return _create_daily_job(spark, folder, root).run_day(run_date)


def incremental_payout_run(
    spark: SparkSession,
    folder: str,
    *,
    run_date: date = date(2020, 2, 2),
    root: str | None = None,
) -> DataFrame:
    """Backfill the previous date, then compute `run_date` from its totals and newly loaded rows."""
    job = _create_daily_job(spark, folder, root)
    previous_date = run_date - timedelta(days=1)
    job.backfill(DateRange(previous_date, previous_date))
    return job.run_day(run_date)


def payout_day_rerun(
    spark: SparkSession,
    folder: str,
    *,
    dates: Sequence[date] = (date(2020, 1, 20), date(2020, 1, 14)),
    root: str | None = None,
) -> DataFrame:
    """Rerun booked dates sequentially and return the full payout table grouped by date and app."""
    job = _create_daily_job(spark, folder, root)
    for day in dates:
        job.run_day(day)
    return (
        job.warehouse.payouts.read()
        .groupBy("date", APP_ID_COL)
        .agg(
            count("*").alias("stored_rows"),
            *(payout_sum(c).alias(c) for c in PAYOUT_COLUMNS),
        )
    )


def payout_backfill(
    spark: SparkSession,
    folder: str,
    *,
    first: date = FIRST_OPEN_DATE,
    last: date = date(2020, 2, 22),
    root: str | None = None,
) -> DataFrame:
    """Backfill a date range, with each date building on earlier ones, and return final payouts."""
    return _create_daily_job(spark, folder, root).backfill(DateRange(first, last))


def payout_restatement(
    spark: SparkSession,
    folder: str,
    *,
    first: date = date(2020, 1, 26),
    last: date = date(2020, 1, 31),
    root: str | None = None,
) -> DataFrame:
    """Recompute booked dates from the current ledger and return each app's payout adjustment."""
    job = DailyJob(
        Inputs(spark, folder), Warehouse(spark, resolve_output_root(spark, root))
    )
    return cast_amounts_to_double(
        restate(job, job.inputs.payout_history, DateRange(first, last))
    )


def ledger_to_settlement(
    spark: SparkSession,
    folder: str,
    *,
    first: date = FIRST_OPEN_DATE,
    run_date: date = date(2020, 2, 23),
    account: PayerAccount = TREASURY,
    root: str | None = None,
) -> DataFrame:
    """Backfill open dates, publish the weekly report, and return app totals, ranks and payments."""
    job = _create_daily_job(spark, folder, root)
    publisher = ReportPublisher(spark, f"{job.warehouse.root}/reports", run_date)
    report = backfill_and_publish_week(job, first, publisher, account)
    app_payments = report.summary.select(APP_ID_COL, "total_payout").join(
        report.instructions, APP_ID_COL
    )
    return report.with_rank_and_batch(app_payments).selectExpr(
        APP_ID_COL,
        "total_payout",
        "rank",
        "destination",
        "CAST(amount AS DOUBLE)",
        "payable",
        "batch",
    )
