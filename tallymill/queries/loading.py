"""Queries for ledger ingestion and maintenance of individual daily tables."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.analytics.quality import compute_control_totals
from tallymill.functions.dates import utc_date
from tallymill.functions.ledger import APP_ID_COL, APP_NAME_COL, is_late_arriving
from tallymill.functions.money import cast_amounts_to_double, zero_if_null
from tallymill.operators.classification import OWNER_COLUMNS
from tallymill.operators.spenders import spender_buckets
from tallymill.plans.loading import (
    FeedStore,
    IncrementalLedger,
    MergedLedger,
    ValidatedLedger,
    write_classified_transfers,
)
from tallymill.plans.maintenance import (
    SpenderBucketArchive,
    refresh_late_dates,
    roll_snapshot_forward,
)
from tallymill.policy import DEFAULT_POLICY
from tallymill.sources.inputs import Inputs
from tallymill.sources.loads import TARGET_FILE_BYTES
from tallymill.sources.scratch import resolve_output_root
from tallymill.sources.warehouse import Warehouse


def ledger_validated_load(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Write the ledger by date, quarantine invalid rows, and return totals per date and status."""
    ledger = ValidatedLedger(spark, resolve_output_root(spark, root))
    ledger.load(Inputs(spark, folder))
    return cast_amounts_to_double(
        compute_control_totals(ledger.read_all(), "date", "status")
    )


def ledger_classification(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Label raw payments with app, type and user, write them by date, and return the result."""
    ledger = write_classified_transfers(
        Inputs(spark, folder), resolve_output_root(spark, root)
    )
    payment_cols = ("date", "time", "tx_hash", "source", "destination", "amount")
    label_cols = (
        *OWNER_COLUMNS.values(),
        "tx_type",
        APP_ID_COL,
        APP_NAME_COL,
        "user_wallet_id",
    )
    return ledger.read().select(*payment_cols, *label_cols)


def ledger_compaction(
    spark: SparkSession,
    folder: str,
    *,
    first_compaction: date = date(2020, 2, 9),
    file_bytes: int = TARGET_FILE_BYTES,
    root: str | None = None,
) -> DataFrame:
    """Load daily batches, compact at `first_compaction` and at the end, and return daily totals."""
    transfers = Inputs(spark, folder).transfers
    ledger = IncrementalLedger(spark, resolve_output_root(spark, root))
    load_date = utc_date("loaded_at")
    for load_filter in (load_date < first_compaction, load_date >= first_compaction):
        ledger.load(transfers.filter(load_filter))
        ledger.compact(file_bytes)

    rewrite_counts = ledger.rewrites()
    compaction_stats = spark.createDataFrame(
        [
            (day, batch_count, rewrite_counts.get(day))
            for day, batch_count in ledger.pieces_loaded().items()
        ],
        "date date, pieces_loaded long, rewrites long",
    ).withColumn("rewrites", zero_if_null("rewrites"))
    return cast_amounts_to_double(
        compaction_stats.join(compute_control_totals(ledger.read(), "date"), "date")
    )


def feed_ingest(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Ingest valid feed lines, quarantine invalid ones, and return every line with its status."""
    store = FeedStore(spark, resolve_output_root(spark, root))
    store.ingest_new(Inputs(spark, folder).transfer_feed)
    return store.read_all().drop("file_name")


def feed_merge(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Upsert the feed's transactions into a stored ledger and return the merged ledger."""
    inputs = Inputs(spark, folder)
    ledger = MergedLedger(spark, resolve_output_root(spark, root))
    ledger.initialise(inputs.transfers)
    ledger.merge(inputs.transfer_feed)
    return ledger.table.read().select(
        "date",
        "time",
        "tx_hash",
        "source",
        "destination",
        "amount",
        "tx_type",
        APP_ID_COL,
        "origin",
    )


def append_unloaded_days(
    spark: SparkSession,
    folder: str,
    *,
    first_load_at: datetime = datetime(2020, 1, 25, 12, tzinfo=UTC),
    root: str | None = None,
) -> DataFrame:
    """Archive the spender buckets as of `first_load_at`, then append the dates not yet loaded."""
    transfers = Inputs(spark, folder).transfers
    first_load_filter = (col("loaded_at") < first_load_at) & (
        col("date") < first_load_at.date()
    )
    archive = SpenderBucketArchive(spark, resolve_output_root(spark, root))
    archive.load(transfers.filter(first_load_filter), load_no=1)
    archive.load(transfers, load_no=2)
    archived_df = archive.table.read()
    return archived_df.select(
        "date", APP_ID_COL, *archived_df.drop("date", APP_ID_COL, APP_NAME_COL).columns
    )


def late_row_refresh(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Write buckets from on-time rows, refresh dates with late rows, and return the changes."""
    transfers = Inputs(spark, folder).transfers
    buckets_table = Warehouse(spark, resolve_output_root(spark, root)).spender_buckets
    buckets_table.overwrite(
        spender_buckets(transfers.filter(~is_late_arriving(DEFAULT_POLICY)))
    )
    return refresh_late_dates(buckets_table, transfers)


def holding_snapshot_roll(
    spark: SparkSession,
    folder: str,
    *,
    run_date: date = DEFAULT_POLICY.first_date,
    root: str | None = None,
) -> DataFrame:
    """Write the previous date's opening snapshots and roll them forward to `run_date`."""
    inputs = Inputs(spark, folder)
    previous_date = run_date - timedelta(days=1)
    holdings_table = Warehouse(spark, resolve_output_root(spark, root)).holdings
    holdings_table.append_new_dates(
        inputs.opening_holdings.filter(col("date") == previous_date)
    )
    return roll_snapshot_forward(
        holdings_table, inputs.transfers, inputs.developer_wallets, run_date
    )
