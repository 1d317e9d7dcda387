"""Run streaming jobs over all available input. Pass the same `root` to resume an earlier run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics.quality import compute_control_totals
from tallymill.functions.money import cast_amounts_to_double
from tallymill.sources.inputs import Inputs
from tallymill.sources.scratch import resolve_output_root
from tallymill.streaming.ingest import DeduplicatedLedgerStream, FeedStream
from tallymill.streaming.measures import (
    BuyDemandStream,
    SpenderBucketStream,
    WalletBalanceStream,
)
from tallymill.streaming.monitors import (
    AppVolumeStream,
    EarnSpendAlertStream,
    SessionStream,
)


def stream_feed_ingest(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Ingest each feed line exactly once and return a load summary per file."""
    job = FeedStream(spark, resolve_output_root(spark, root))
    return cast_amounts_to_double(
        job.catch_up(Inputs(spark, folder).stream("transfer_feed"))
    )


def stream_drop_repeats(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Write the deduplicated ledger and return its control totals per date."""
    job = DeduplicatedLedgerStream(spark, resolve_output_root(spark, root))
    ledger_df = job.catch_up(Inputs(spark, folder).stream("transfers"))
    return cast_amounts_to_double(compute_control_totals(ledger_df, "date"))


def stream_spender_buckets(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Incrementally update each app's daily spender tier counts and claims."""
    job = SpenderBucketStream(spark, resolve_output_root(spark, root))
    return job.catch_up(Inputs(spark, folder).stream("transfers"))


def stream_wallet_balances(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Track each app wallet's balances on dates with activity, correcting for late transfers."""
    inputs = Inputs(spark, folder)
    job = WalletBalanceStream(
        spark,
        resolve_output_root(spark, root),
        inputs.developer_wallets,
        inputs.opening_holdings,
    )
    return job.catch_up(inputs.stream("transfers"))


def stream_buy_demand(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Incrementally update each app's outstanding buy demand without rescanning the ledger."""
    inputs = Inputs(spark, folder)
    job = BuyDemandStream(
        spark, resolve_output_root(spark, root), inputs.payout_history
    )
    return job.catch_up(inputs.stream("transfers"))


def stream_app_volume(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Aggregate each app's transfer volume over 24-hour windows that slide every six hours."""
    job = AppVolumeStream(spark, resolve_output_root(spark, root))
    return cast_amounts_to_double(
        job.catch_up(Inputs(spark, folder).stream("transfers"))
    )


def stream_wallet_sessions(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Sessionize transfers per user and app; a gap of more than 30 minutes ends a session."""
    job = SessionStream(spark, resolve_output_root(spark, root))
    return cast_amounts_to_double(
        job.catch_up(Inputs(spark, folder).stream("transfers"))
    )


def stream_earn_spend_pairs(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Emit an alert when a wallet earns and then spends the same amount within ten minutes."""
    job = EarnSpendAlertStream(spark, resolve_output_root(spark, root))
    return job.catch_up(Inputs(spark, folder).stream("transfers"))
