"""Run the daily and weekly jobs end to end: backfill the open dates, then settle the week."""

from __future__ import annotations

from datetime import date

from tallymill.functions.dates import DateRange
from tallymill.operators.settlement import PayerAccount
from tallymill.plans.daily import DailyJob
from tallymill.plans.weekly import (
    DailyResults,
    ReportPublisher,
    WeeklyReport,
    run_weekly_report,
)


def backfill_and_publish_week(
    job: DailyJob,
    first_open_date: date,
    publisher: ReportPublisher,
    account: PayerAccount,
) -> WeeklyReport:
    """Backfill through the end of the publisher's week, then publish that week.

    Safe to rerun after an interruption: completed dates are skipped and published outputs are
    overwritten. Batches keep their sequence numbers, so the network accepts each one only once.
    """
    week = publisher.week
    job.backfill(DateRange(first_open_date, week.last))
    daily_results = DailyResults.from_warehouse(job.warehouse, week)
    return run_weekly_report(job.inputs, daily_results, publisher, account)
