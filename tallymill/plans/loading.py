"""Ledger ingestion: validated bulk loads, extract files, and upserts of corrections."""

from __future__ import annotations

from collections import Counter
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    current_timestamp,
    isnull,
    lit,
    unix_date,
    when,
    xxhash64,
)

from tallymill.functions.dates import (
    timestamp_range_filter,
    date_partition_filter,
    utc_date,
)
from tallymill.operators.classification import classify
from tallymill.operators.screening import prefilter_by_keys, split_by_key_filter
from tallymill.operators.sets import union_by_name
from tallymill.operators.skew import SKEW_SAMPLE_FRACTION, spread_join
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.session import run_in_parallel
from tallymill.sources import schemas
from tallymill.sources.feed import ACCEPTED, parse_feed
from tallymill.sources.files import Location
from tallymill.sources.inputs import Inputs
from tallymill.sources.loads import LoadLog
from tallymill.sources.schemas import LONG, STRING, schema
from tallymill.sources.scratch import Scratch
from tallymill.sources.tables import (
    DatePartitionedTable,
    LineQuarantine,
    VersionedTable,
    dates_of,
)


def get_payment_status() -> Column:
    """Return the first validation failure for a transfer, or `accepted` if it is valid."""
    has_wallets = ((col("source") != "") & (col("destination") != "")).eqNullSafe(True)
    return (
        when(~has_wallets, "missing_wallet")
        .when(isnull("amount"), "missing_amount")
        .when(col("amount") < 0, "negative_amount")
        .otherwise(ACCEPTED)
    )


class ValidatedLedger:
    """A date-partitioned ledger that quarantines rows that fail payment validation."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.accepted = DatePartitionedTable(spark, root, "ledger", schemas.TRANSFERS)
        self.quarantine = DatePartitionedTable(
            spark, root, "rejected_transfers", schema(*schemas.TRANSFERS, status=STRING)
        )

    def load(self, inputs: Inputs) -> None:
        """Overwrite the date partitions present in the input, so that loading is idempotent."""
        inputs.check("transfers")
        transfers_df = inputs.transfers.withColumn("status", get_payment_status())
        dates = dates_of(transfers_df)
        is_accepted = col("status") == ACCEPTED
        run_in_parallel(
            inputs.spark,
            [
                partial(
                    self.accepted.replace_dates, dates, transfers_df.filter(is_accepted)
                ),
                partial(
                    self.quarantine.replace_dates,
                    dates,
                    transfers_df.filter(~is_accepted),
                ),
            ],
        )

    def read_all(self) -> DataFrame:
        """Return all accepted and quarantined rows with their `status`."""
        accepted_df = self.accepted.read().withColumn("status", lit(ACCEPTED))
        return accepted_df.unionByName(self.quarantine.read())


def write_classified_transfers(
    inputs: Inputs, root: str, policy: Policy = DEFAULT_POLICY
) -> DatePartitionedTable:
    """Classify the raw transfers and overwrite their date partitions in a table under `root`."""
    ledger = DatePartitionedTable(
        inputs.spark, root, "classified_ledger", schemas.TRANSFERS
    )
    with Scratch(inputs.spark, "classify") as scratch:
        ledger.overwrite(
            classify(inputs.transfers, inputs.developer_wallets, scratch, policy)
        )
    return ledger


class IncrementalLedger(LoadLog):
    """A date-partitioned ledger in which the rows that arrived on one UTC day form one load."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, "loaded_ledger", schemas.TRANSFERS)

    def load(self, transfers_df: DataFrame) -> None:
        """Load complete arrival days, skipping any that were already loaded."""
        self.record_loads(
            transfers_df.withColumn("load_id", unix_date(utc_date("loaded_at")))
        )

    def pieces_loaded(self) -> dict[date, int]:
        """Return the number of loads that wrote to each date, regardless of later compaction."""
        completed_ids = self._numbers("loads", "done")
        if completed_ids <= self._numbers("loads", "dates"):
            date_lists = (
                self._marker("loads", load_id, "dates").read_text()
                for load_id in completed_ids
            )
            return Counter(
                date.fromisoformat(day) for days in date_lists for day in days.split()
            )
        # Fall back to scanning the table when a load has no marker file listing its dates.
        return dict(
            self.read()
            .groupBy("date")
            .agg(count_distinct(utc_date("loaded_at")))
            .collect()
        )

    def _in_loads(self, load_ids: list[int]) -> Column:
        return timestamp_range_filter(
            "loaded_at", min(load_ids), max(load_ids)
        ) & super()._in_loads(load_ids)


class FeedStore:
    """Stores parsed extract lines by date and quarantines raw lines that fail to parse."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        table_schema = schema(
            *schemas.FEED_RECORD, line_id=LONG, file_name=STRING, line_hash=LONG
        )
        self.accepted = LoadLog(spark, root, "feed_rows", table_schema)
        self.quarantine = LineQuarantine(spark, root, replaced_by="load_id")

    def ingest_new(self, lines_df: DataFrame) -> None:
        """Ingest lines not yet stored, matching on file name, line number and text hash."""
        file_name_range = lines_df.select(
            F.min("file_name"), F.max("file_name")
        ).first()
        stored_df = union_by_name(
            self.accepted.read(), _add_line_hash(self.quarantine.read())
        )
        candidates_df = stored_df.filter(col("file_name").between(*file_name_range))
        new_lines_df = _add_line_hash(lines_df).join(
            candidates_df, ["file_name", "line_id", "line_hash"], "left_anti"
        )
        self.ingest(new_lines_df, self.accepted.claim_load())

    def ingest(self, lines_df: DataFrame, load_id: int) -> None:
        """Write each line to either the accepted table or quarantine. Idempotent per `load_id`."""
        with Scratch(self.spark, "feed") as scratch:
            parsed_df = scratch.save(parse_feed(_add_line_hash(lines_df)))
            is_accepted = col("status") == ACCEPTED
            rejected_df = parsed_df.filter(~is_accepted).withColumn(
                "load_id", lit(load_id)
            )
            run_in_parallel(
                self.spark,
                [
                    partial(
                        self.accepted.record, load_id, parsed_df.filter(is_accepted)
                    ),
                    partial(self.quarantine.record, rejected_df),
                ],
            )

    def read_all(self) -> DataFrame:
        """Return all loaded lines with their `status`; only accepted lines have transfer fields."""
        accepted_df = self.accepted.read().withColumn("status", lit(ACCEPTED))
        lines_df = union_by_name(accepted_df, self.quarantine.read())
        return lines_df.select(
            "line_id", "file_name", "status", *schemas.FEED_RECORD.names
        )


def _add_line_hash(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("line_hash", xxhash64("line_text"))


class MergedLedger:
    """A date-partitioned ledger that keeps only the latest delivery of each transaction.

    `origin` records whether a row was `kept` from the initial load, or came from the extract file
    `file_name` and either `replaced` initial rows or was `inserted`.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.table = VersionedTable(
            spark,
            root,
            "ledger",
            schema(*schemas.TRANSFERS, origin=STRING, file_name=STRING),
        )
        self.quarantine = LineQuarantine(spark, root, replaced_by="file_name")

    def initialise(self, transfers_df: DataFrame) -> None:
        """Run the initial load that extracts are merged into, unless it has already completed."""
        success_marker = Location(self.spark, f"{self.table.path}_initialised")
        if not success_marker.exists():
            self.table.overwrite_from_scan(
                transfers_df.withColumns(
                    {"origin": lit("kept"), "file_name": lit(None)}
                )
            )
            success_marker.write_text("")

    def merge(self, lines_df: DataFrame) -> None:
        """Upsert transactions from complete extract files, rewriting only changed partitions."""
        revision = self.table.next_revision()
        with Scratch(self.spark, "merge") as scratch:
            parsed_df = scratch.save(parse_feed(lines_df))
            is_accepted = col("status") == ACCEPTED
            compute_changes = partial(
                self._changed_dates, parsed_df.filter(is_accepted), scratch
            )
            run_in_parallel(
                self.spark,
                [
                    partial(self.table.revise, revision, compute_changes),
                    partial(self.quarantine.record, parsed_df.filter(~is_accepted)),
                ],
            )

    def _changed_dates(
        self, accepted_df: DataFrame, scratch: Scratch
    ) -> tuple[list[date], DataFrame]:
        target_df = self.table.read()
        hash_columns = [*schemas.FEED_RECORD.names, "file_name"]
        row_hash = xxhash64(*hash_columns, *map(isnull, hash_columns)).alias("digest")
        # A correction can move a transaction to another date, so all partitions are searched.
        index_df = target_df.select("tx_hash", "date", "file_name", "origin", row_hash)
        latest_file = F.max("file_name").alias("latest")
        source_keys_df = scratch.save(accepted_df.groupBy("tx_hash").agg(latest_file))
        # Materialize so that skew detection before each join does not rescan the ledger.
        candidates_df = scratch.save(
            prefilter_by_keys(index_df, source_keys_df, "tx_hash")
        )
        matched_df = scratch.save(
            _skew_join_on_tx_hash(
                candidates_df, source_keys_df, "left_semi", spread_by="digest"
            )
        )
        upsert_keys_df = scratch.save(
            _get_latest_deliveries(source_keys_df, matched_df)
        )
        upserts_df = _skew_join_on_tx_hash(
            accepted_df, upsert_keys_df, "inner", spread_by="line_id"
        )
        upserts_df = upserts_df.filter("file_name = latest")
        superseded_df = scratch.save(
            _skew_join_on_tx_hash(
                matched_df, upsert_keys_df, "left_semi", spread_by="digest"
            )
        )

        signed_df = union_by_name(
            upserts_df.select("date", row_hash, lit(1).alias("sign")),
            superseded_df.select("date", "digest", lit(-1).alias("sign")),
        )
        net_changes_df = signed_df.groupBy("date", "digest").agg(
            F.sum("sign").alias("added")
        )
        changed_dates = dates_of(net_changes_df.filter(col("added") != 0))

        changed_partitions_df = target_df.filter(
            date_partition_filter(changed_dates)
        ).withColumn("digest", row_hash)
        # One correction rewrites its whole partition, but only rows that may be replaced are joined.
        possible_matches_df, unaffected_df = split_by_key_filter(
            changed_partitions_df, superseded_df, "tx_hash"
        )
        retained_df = _skew_join_on_tx_hash(
            possible_matches_df,
            upsert_keys_df,
            "left_anti",
            spread_by="digest",
            keys_from=candidates_df,
        )
        new_rows_df = upserts_df.filter(
            date_partition_filter(changed_dates)
        ).withColumn("loaded_at", current_timestamp())
        return changed_dates, union_by_name(
            unaffected_df, retained_df.hint("rebalance", "date"), new_rows_df
        )


def _skew_join_on_tx_hash(
    df: DataFrame,
    keys_df: DataFrame,
    how: str,
    *,
    spread_by: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join on `tx_hash`, distributing the rows of skewed keys across partitions."""
    return spread_join(
        df,
        keys_df,
        "tx_hash",
        how,
        spread_by=spread_by,
        sample=SKEW_SAMPLE_FRACTION,
        keys_from=keys_from,
    )


def _get_latest_deliveries(
    source_keys_df: DataFrame, matched_df: DataFrame
) -> DataFrame:
    """Return each incoming hash's `latest` file and origin, unless a newer file is stored."""
    stored_df = matched_df.groupBy("tx_hash").agg(
        F.max("file_name").alias("stored_file"),
        bool_or(~col("origin").eqNullSafe("inserted")).alias("in_first_load"),
    )
    origin = when(col("in_first_load"), "replaced").otherwise("inserted")
    return (
        source_keys_df.join(stored_df, "tx_hash", "left")
        .filter(isnull("stored_file") | (col("stored_file") <= col("latest")))
        .select("tx_hash", "latest", origin.alias("origin"))
    )
