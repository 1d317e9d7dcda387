"""Weekly job that stages the report tables, then publishes reports and payments."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta
from fnmatch import fnmatch
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, regexp_extract, when

from tallymill.functions.dates import DateRange
from tallymill.functions.ledger import APP_ID_COL
from tallymill.functions.money import (
    cast_amounts_to_double,
    round_to_cents,
    zero_if_null,
)
from tallymill.operators import (
    accounts,
    balances,
    demand,
    reports,
    settlement,
    spenders,
)
from tallymill.operators.envelopes import (
    resolve_payment_addresses,
    encode_envelopes,
    summarize_envelopes,
    build_network_batches,
)
from tallymill.operators.sets import union_by_name
from tallymill.operators.settlement import PayerAccount
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.session import run_in_parallel
from tallymill.sources import documents, schemas
from tallymill.sources.files import Location
from tallymill.sources.inputs import Inputs
from tallymill.sources.scratch import Scratch
from tallymill.sources.tables import create_empty_df, overwrite_table
from tallymill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PAYOUT_CSV = "payout.csv"
LEADERBOARD = "payout_leaderboard.json"
MANIFEST = "manifest.json"
ENVELOPE_FILE_TEMPLATE = "xdr%s.xdr"
WIDE_SHEETS = ("payouts", "spend", "hold", "buy")


class IncompleteWeekError(RuntimeError):
    """Raised when the daily job has not finished every date in the settlement week."""


@dataclass(frozen=True)
class DailyResults:
    """Daily input tables for a report. `payouts` also covers the dates before the report week."""

    payouts: DataFrame
    spender_buckets: DataFrame
    holdings: DataFrame
    buy_demand: DataFrame

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse, week: DateRange) -> DailyResults:
        """Read the daily job's output, raising if any date in `week` is unfinished."""
        if unfinished := warehouse.unfinished(week):
            raise IncompleteWeekError(
                f"unfinished dates: {', '.join(map(str, unfinished))}"
            )
        warehouse.require_closed_before(week.first)
        return cls(
            warehouse.payouts.read(),
            warehouse.spender_buckets.read(week),
            warehouse.holdings.read(week),
            warehouse.buy_demand.read(week),
        )

    @classmethod
    def from_ledger(
        cls, inputs: Inputs, week: DateRange, policy: Policy = DEFAULT_POLICY
    ) -> DailyResults:
        """Build results for an externally booked week from payout history and ledger metrics."""
        return cls(
            inputs.payout_history,
            spenders.compute_spender_counts(inputs.transfers, policy),
            compute_week_holdings(inputs, week, policy),
            compute_week_demand(inputs, week, policy),
        )


def compute_week_holdings(
    inputs: Inputs, week: DateRange, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute daily wallet balances for `week`. Only that week's transfer legs are sorted."""

    def get_legs(date_filter: Column) -> DataFrame:
        transfers_df = inputs.transfers.filter(date_filter)
        return balances.get_tracked_legs(transfers_df, inputs.developer_wallets, policy)

    previous_day = week.first - timedelta(days=1)
    snapshots_df = balances.advance_snapshots(
        inputs.opening_holdings, get_legs(col("date") <= previous_day), previous_day
    )
    return balances.compute_daily_balances(snapshots_df, get_legs(week.covers()), week)


def compute_week_demand(
    inputs: Inputs, week: DateRange, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute buy demand through `week`, net of booked payouts. Later dates are not read."""
    date_filter = col("date") <= week.last
    return demand.buy_demand(
        inputs.transfers.filter(date_filter),
        inputs.payout_history.filter(date_filter),
        policy,
    )


class ReportPublisher:
    """Writes the outputs of one weekly run to `<root>/<run date>`.

    Each output method overwrites one output and returns it as read back from the written files.
    If `with_envelopes` is set, payments are also encoded as network transaction envelopes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_date: date,
        policy: Policy = DEFAULT_POLICY,
        with_envelopes: bool = False,
    ) -> None:
        self.spark = spark
        self.policy = policy
        self.with_envelopes = with_envelopes
        self.week = policy.report_week(run_date)
        self.folder = f"{root}/{run_date.isoformat()}"
        self.staging_folder = f"{root}/staging"
        self._dates = {
            "start_date": str(self.week.first),
            "end_date": str(self.week.last),
        }

    def withdraw(self) -> None:
        """Truncate a previous run's manifest and envelopes so consumers cannot use stale files."""
        for name in Location(self.spark, self.folder).children():
            if name == MANIFEST or fnmatch(name, ENVELOPE_FILE_TEMPLATE % "*"):
                Location(self.spark, f"{self.folder}/{name}").write_text("")

    def set_status(self, status: str) -> None:
        """Write the status file that tells readers if the outputs are complete and consistent."""
        Location(self.spark, f"{self.folder}/status").write_text(status)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write a staging table. It may contain PII, so it is stored outside `folder`."""
        return overwrite_table(
            cast_amounts_to_double(df), f"{self.staging_folder}/{name}"
        )

    def payout_csv(self, summary_df: DataFrame) -> DataFrame:
        """Write the finance team's summary, the only output with contacts and emails."""
        path = f"{self.folder}/{PAYOUT_CSV}"
        documents.write_csv_file(
            reports.build_payout_csv_rows(summary_df), path, order="row_index"
        )
        return documents.read_csv(self.spark, path, schemas.PAYOUT_CSV)

    def sheet(self, name: str, df: DataFrame) -> DataFrame:
        """Write one report sheet as CSV, sorted by app ID."""
        path = f"{self.folder}/{name}"
        documents.write_csv(df, path, order=APP_ID_COL)
        return documents.read_csv(self.spark, path, df.schema)

    def leaderboard(self, ranked_df: DataFrame) -> DataFrame:
        """Write the public leaderboard as a single JSON document."""
        path = f"{self.folder}/{LEADERBOARD}"
        documents.write_json_document(
            ranked_df.select("rank", "app", "pay"), path, "rank", self._dates
        )
        return documents.read_leaderboard(self.spark, path)

    def payments(self, instructions_df: DataFrame, account: PayerAccount) -> DataFrame:
        """Write one record per payment batch, and write unpayable instructions separately."""
        path = f"{self.folder}/payment_batches"
        unpayable_df = instructions_df.filter(~col("payable"))

        def write_batches() -> None:
            batches_df = settlement.payment_batches(
                instructions_df, account, self.policy
            )
            documents.write_json_lines(batches_df, path, order="batch")

        def write_unpayable() -> None:
            documents.write_json_lines(
                unpayable_df, f"{self.folder}/unpayable", order=APP_ID_COL
            )

        self.withdraw()
        run_in_parallel(self.spark, [write_batches, write_unpayable])
        return documents.read_json_lines(self.spark, path, schemas.PAYMENT_BATCHES)

    def envelopes(
        self, batches_df: DataFrame, addresses_df: DataFrame, account: PayerAccount
    ) -> DataFrame:
        """Write one unsigned transaction file per batch, and a checklist of the decoded contents.

        Payments to wallets without a valid address are withheld and written to `unaddressed`.
        """
        self.withdraw()
        with Scratch(self.spark, "envelopes") as scratch:
            payments_df = scratch.save(
                resolve_payment_addresses(batches_df, addresses_df)
            )
            withheld_df = payments_df.filter("address IS NULL")[
                "batch", APP_ID_COL, "destination", "amount"
            ]
            documents.write_json_lines(
                withheld_df, f"{self.folder}/unaddressed", order=APP_ID_COL
            )
            encoded_df = encode_envelopes(
                build_network_batches(payments_df, account, self.policy)
            )
            files_df = encoded_df.select(
                format_string(ENVELOPE_FILE_TEMPLATE, "batch").alias("name"), "envelope"
            )
            written_df = create_empty_df(self.spark, encoded_df.schema)
            if documents.write_text_files(files_df, self.folder):
                written_df = self.spark.read.text(
                    f"{self.folder}/{ENVELOPE_FILE_TEMPLATE % '*'}"
                ).select(
                    regexp_extract("_metadata.file_name", r"\d+", 0)
                    .cast("long")
                    .alias("batch"),
                    col("value").alias("envelope"),
                )
        decoded_df = summarize_envelopes(written_df)
        documents.write_csv(
            decoded_df.drop("envelope"), f"{self.folder}/envelopes_checklist", "batch"
        )
        return decoded_df

    def manifest(
        self, outputs: dict[str, DataFrame], envelopes_df: DataFrame | None
    ) -> DataFrame:
        """Write a manifest of each output's record count and amount, and the wide sheets' dates."""
        entries = [_build_manifest_entry(name, df) for name, df in outputs.items()]
        if envelopes_df is not None:
            files_df = envelopes_df.select(
                format_string(ENVELOPE_FILE_TEMPLATE, "batch"),
                "payments",
                "total_amount",
            )
            entries.append(files_df.toDF("name", "records", "amount"))
        is_wide = col("name").isin(*WIDE_SHEETS)
        date_columns = {
            f"date_d{n}": when(is_wide, day) for n, day in enumerate(self.week, start=1)
        }
        path = f"{self.folder}/{MANIFEST}"
        with Scratch(self.spark, "manifest") as scratch:
            manifest_df = scratch.save(
                union_by_name(*entries).withColumns(date_columns).coalesce(1)
            )
            documents.write_json_document(manifest_df, path, "name", self._dates)
        return documents.read_json_document(self.spark, path, manifest_df.schema)


def _build_manifest_entry(name: str, df: DataFrame) -> DataFrame:
    """Return an output's name, record count and total amount (null if it has no payout column)."""
    amount_sums = [
        zero_if_null(F.sum(c))
        for c in ("total_payout", "pay", "amount")
        if c in df.columns
    ]
    amount = round_to_cents(amount_sums[0] if amount_sums else lit(None))
    return df.agg(lit(name), count("*"), amount).toDF("name", "records", "amount")


@dataclass(frozen=True)
class WeeklyReport:
    """The main results of a weekly run."""

    summary: DataFrame
    sheets: dict[str, DataFrame]
    leaderboard: DataFrame
    instructions: DataFrame
    batches: DataFrame
    manifest: DataFrame

    def with_rank_and_batch(self, apps_df: DataFrame) -> DataFrame:
        """Add each app's leaderboard rank and payment batch, if any."""
        ranks_df = self.leaderboard.select(APP_ID_COL, "rank")
        app_batches_df = settlement.explode_payment_batches(self.batches).select(
            APP_ID_COL, "batch"
        )
        return apps_df.join(ranks_df, APP_ID_COL, "left").join(
            app_batches_df, APP_ID_COL, "left"
        )


def run_weekly_report(
    inputs: Inputs,
    daily_results: DailyResults,
    publisher: ReportPublisher,
    account: PayerAccount,
) -> WeeklyReport:
    """Stage and publish all outputs for the publisher's week. A rerun overwrites them."""
    spark = inputs.spark
    week = publisher.week
    policy = publisher.policy
    tables = {
        "totals": reports.build_weekly_summary(
            daily_results.payouts,
            inputs.developer_wallets,
            inputs.app_contacts,
            week,
            policy,
        ),
        "payouts_by_date": reports.get_weekly_payouts_by_date(
            daily_results.payouts, week
        ),
        "spenders": reports.weekly_spenders(
            daily_results.spender_buckets, week, policy
        ),
        "holdings": reports.get_weekly_holdings(daily_results.holdings, week),
        "buying": reports.get_weekly_buy_demand(daily_results.buy_demand, week),
        "prior_payouts": accounts.compute_lifetime_payouts(
            daily_results.payouts, inputs.legacy_payouts, week.first
        ),
    }
    staging_tasks = [partial(publisher.stage, name, df) for name, df in tables.items()]
    staged_tables = dict(
        zip(tables, run_in_parallel(spark, staging_tasks), strict=True)
    )

    summary_df = staged_tables["totals"]
    sheets = {
        "summary": reports.build_summary_sheet(summary_df),
        "prior_lifetime": staged_tables["prior_payouts"],
        "payouts": reports.build_payouts_sheet(staged_tables["payouts_by_date"], week),
        "spend": reports.build_spend_sheet(staged_tables["spenders"], week, policy),
        "hold": reports.build_hold_sheet(staged_tables["holdings"], week),
        "buy": reports.build_buy_sheet(staged_tables["buying"], week),
    }
    instructions_df = settlement.payment_instructions(
        summary_df, inputs.payout_deductions
    )

    def publish_leaderboard() -> tuple[DataFrame, DataFrame]:
        ranked_df = reports.leaderboard(summary_df)
        return ranked_df, publisher.leaderboard(ranked_df)

    def publish_payments() -> tuple[DataFrame, DataFrame | None]:
        written_batches_df = publisher.payments(instructions_df, account)
        if not publisher.with_envelopes:
            return written_batches_df, None
        return written_batches_df, publisher.envelopes(
            written_batches_df, inputs.wallet_addresses, account
        )

    publisher.set_status("publishing")
    publisher.withdraw()
    (
        (leaderboard_df, published_leaderboard_df),
        (batches_df, envelopes_df),
        payout_csv_df,
        *sheet_dfs,
    ) = run_in_parallel(
        spark,
        [
            publish_leaderboard,
            publish_payments,
            partial(publisher.payout_csv, summary_df),
            *(partial(publisher.sheet, name, df) for name, df in sheets.items()),
        ],
    )
    published_sheets = dict(zip(sheets, sheet_dfs, strict=True))
    published_files = {
        PAYOUT_CSV: payout_csv_df,
        LEADERBOARD: published_leaderboard_df,
        "payment_batches": settlement.explode_payment_batches(batches_df),
    }
    manifest_df = publisher.manifest(published_sheets | published_files, envelopes_df)
    publisher.set_status("published")
    log.info("published %s to %s in %s", week.first, week.last, publisher.folder)
    return WeeklyReport(
        summary_df,
        published_sheets,
        leaderboard_df,
        instructions_df,
        batches_df,
        manifest_df,
    )
