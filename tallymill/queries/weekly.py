"""Queries for the weekly report and its components. The week's payouts must already be booked."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.ledger import APP_ID_COL, APP_NAME_COL
from tallymill.functions.money import cast_amounts_to_double
from tallymill.operators import accounts, reports, settlement, spenders
from tallymill.operators.settlement import PayerAccount
from tallymill.plans import weekly
from tallymill.policy import DEFAULT_POLICY
from tallymill.sources.inputs import Inputs
from tallymill.sources.scratch import resolve_output_root

RUN_DATE = date(2020, 2, 9)
# Address of the all-zero key, which nobody can sign for. Production runs pass their own account.
UNSIGNABLE_ADDRESS = "GAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAWHF"
TREASURY = PayerAccount(DEFAULT_POLICY.treasury_wallet, 1000, UNSIGNABLE_ADDRESS)


def _create_publisher(
    spark: SparkSession, root: str | None, run_date: date
) -> weekly.ReportPublisher:
    return weekly.ReportPublisher(spark, resolve_output_root(spark, root), run_date)


def _cast_metrics_to_double(sheet_df: DataFrame) -> DataFrame:
    return sheet_df.selectExpr(
        APP_ID_COL, *(f"CAST({column} AS DOUBLE)" for column in sheet_df.columns[1:])
    )


def weekly_report_run(
    spark: SparkSession,
    folder: str,
    *,
    run_date: date = RUN_DATE,
    account: PayerAccount = TREASURY,
    root: str | None = None,
) -> DataFrame:
    """Publish the report and return its summary with each app's prior payouts, rank and batch."""
    inputs = Inputs(spark, folder)
    publisher = _create_publisher(spark, root, run_date)
    daily_results = weekly.DailyResults.from_ledger(inputs, publisher.week)
    report = weekly.run_weekly_report(inputs, daily_results, publisher, account)
    summary_df = report.sheets["summary"].select(
        APP_ID_COL, APP_NAME_COL, "wallet", *reports.PAYOUT_COLUMNS
    )
    return report.with_rank_and_batch(
        summary_df.join(report.sheets["prior_lifetime"], APP_ID_COL, "left")
    )


def weekly_report_manifest(
    spark: SparkSession,
    folder: str,
    *,
    run_date: date = RUN_DATE,
    account: PayerAccount = TREASURY,
    root: str | None = None,
) -> DataFrame:
    """Publish the report and transaction envelope files, and return their manifest."""
    inputs = Inputs(spark, folder)
    root = resolve_output_root(spark, root)
    publisher = weekly.ReportPublisher(spark, root, run_date, with_envelopes=True)
    daily_results = weekly.DailyResults.from_ledger(inputs, publisher.week)
    return weekly.run_weekly_report(inputs, daily_results, publisher, account).manifest


def weekly_summary(
    spark: SparkSession,
    folder: str,
    *,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Stage each app's weekly payout totals with its name, payout wallet and contact."""
    inputs = Inputs(spark, folder)
    publisher = _create_publisher(spark, root, run_date)
    summary_df = reports.build_weekly_summary(
        inputs.payout_history,
        inputs.developer_wallets,
        inputs.app_contacts,
        publisher.week,
    )
    return publisher.stage("totals", summary_df)


def weekly_payout_csv(
    spark: SparkSession,
    folder: str,
    *,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Publish the summary as CSV and return the written rows."""
    summary_df = weekly_summary(spark, folder, run_date=run_date, root=root)
    return _create_publisher(spark, root, run_date).payout_csv(summary_df)


def weekly_leaderboard_json(
    spark: SparkSession,
    folder: str,
    *,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Publish the weekly leaderboard as a single JSON document and return its records."""
    publisher = _create_publisher(spark, root, run_date)
    totals_df = reports.compute_weekly_totals(
        Inputs(spark, folder).payout_history, publisher.week
    )
    return publisher.leaderboard(reports.leaderboard(totals_df))


def weekly_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leaderboard for every booked week, with each app's previous-week rank."""
    return reports.weekly_leaderboards(Inputs(spark, folder).payout_history)


def weekly_prior_payouts(
    spark: SparkSession, folder: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each app's total payouts before the report week, including legacy payouts."""
    inputs = Inputs(spark, folder)
    week = DEFAULT_POLICY.report_week(run_date)
    return cast_amounts_to_double(
        accounts.compute_lifetime_payouts(
            inputs.payout_history, inputs.legacy_payouts, week.first
        )
    )


def weekly_payouts_by_date(
    spark: SparkSession, folder: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the week's payouts, one row per app and date, summing repeated bookings."""
    week = DEFAULT_POLICY.report_week(run_date)
    return reports.get_weekly_payouts_by_date(
        Inputs(spark, folder).payout_history, week
    )


def weekly_spenders(
    spark: SparkSession, folder: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the week's spender and tier counts, one row per app and date."""
    counts_df = spenders.compute_spender_counts(Inputs(spark, folder).transfers)
    return reports.weekly_spenders(counts_df, DEFAULT_POLICY.report_week(run_date))


def weekly_holdings(
    spark: SparkSession, folder: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the week's uncapped holdings, one row per app and date."""
    inputs = Inputs(spark, folder)
    week = DEFAULT_POLICY.report_week(run_date)
    return cast_amounts_to_double(
        reports.get_weekly_holdings(weekly.compute_week_holdings(inputs, week), week)
    )


def weekly_buying(
    spark: SparkSession, folder: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the week's buy demand, one row per app and date."""
    inputs = Inputs(spark, folder)
    week = DEFAULT_POLICY.report_week(run_date)
    return cast_amounts_to_double(
        reports.get_weekly_buy_demand(weekly.compute_week_demand(inputs, week), week)
    )


def weekly_payouts_sheet(
    spark: SparkSession, folder: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Pivot the week's daily payouts to one row per app."""
    payouts_df = weekly_payouts_by_date(spark, folder, run_date=run_date)
    return _cast_metrics_to_double(
        reports.build_payouts_sheet(payouts_df, DEFAULT_POLICY.report_week(run_date))
    )


def weekly_spend_sheet(
    spark: SparkSession, folder: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Pivot the week's daily spender and tier counts to one row per app."""
    counts_df = weekly_spenders(spark, folder, run_date=run_date)
    return reports.build_spend_sheet(counts_df, DEFAULT_POLICY.report_week(run_date))


def weekly_hold_sheet(
    spark: SparkSession, folder: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Pivot the week's daily holdings to one row per app."""
    holdings_df = weekly_holdings(spark, folder, run_date=run_date)
    return _cast_metrics_to_double(
        reports.build_hold_sheet(holdings_df, DEFAULT_POLICY.report_week(run_date))
    )


def weekly_buy_sheet(
    spark: SparkSession, folder: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Pivot the week's daily buy demand to one row per app."""
    demand_df = weekly_buying(spark, folder, run_date=run_date)
    return _cast_metrics_to_double(
        reports.build_buy_sheet(demand_df, DEFAULT_POLICY.report_week(run_date))
    )


def payment_instructions(
    spark: SparkSession, folder: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one payment per app for the week, net of deductions, with a `payable` flag."""
    inputs = Inputs(spark, folder)
    week = DEFAULT_POLICY.report_week(run_date)
    totals_df = reports.compute_weekly_totals(inputs.payout_history, week)
    return settlement.payment_instructions(
        reports.with_payout_wallet(totals_df, inputs.developer_wallets),
        inputs.payout_deductions,
    )


def weekly_payment_batches(
    spark: SparkSession,
    folder: str,
    *,
    run_date: date = RUN_DATE,
    account: PayerAccount = TREASURY,
    root: str | None = None,
) -> DataFrame:
    """Publish the week's payments as sequenced transactions and return one row per payment."""
    instructions_df = payment_instructions(spark, folder, run_date=run_date)
    batches_df = _create_publisher(spark, root, run_date).payments(
        instructions_df, account
    )
    return settlement.explode_payment_batches(batches_df)


def payment_envelope_files(
    spark: SparkSession,
    folder: str,
    *,
    run_date: date = RUN_DATE,
    account: PayerAccount = TREASURY,
    root: str | None = None,
) -> DataFrame:
    """Write each payment batch as an unsigned transaction file and return the decoded contents."""
    instructions_df = payment_instructions(spark, folder, run_date=run_date)
    publisher = _create_publisher(spark, root, run_date)
    batches_df = publisher.payments(instructions_df, account)
    return publisher.envelopes(
        batches_df, Inputs(spark, folder).wallet_addresses, account
    )
