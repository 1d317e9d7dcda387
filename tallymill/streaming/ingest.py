"""Streaming ledger ingestion: parse extract files and deduplicate transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.money import overflow_safe_token_sum
from tallymill.operators.repeats import deduplicate_transfers
from tallymill.operators.screening import split_by_key_filter
from tallymill.plans.loading import FeedStore
from tallymill.session import copying_in_small_tasks
from tallymill.sources import schemas
from tallymill.sources.feed import ACCEPTED
from tallymill.sources.loads import LoadLog
from tallymill.sources.scratch import Scratch
from tallymill.streaming.job import StreamJob
from tallymill.streaming.state import StateTable


class FeedStream(StreamJob):
    """Ingests extract lines as they arrive, and flags files with over `max_bad_lines` rejects."""

    def __init__(self, spark: SparkSession, root: str, max_bad_lines: int = 10) -> None:
        super().__init__(spark, root)
        self.store = FeedStore(spark, root)
        self.logs = [self.store.accepted]
        self.max_bad_lines = max_bad_lines

    def absorb(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        self.store.ingest(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return one summary row per extract file. Valid lines in flagged files are still loaded."""
        lines_by_file = self.store.read_all().groupBy("file_name")
        return lines_by_file.agg(
            count_if(col("status") == ACCEPTED).alias("accepted"),
            count_if(col("status") != ACCEPTED).alias("rejected"),
            overflow_safe_token_sum().alias("amount"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        ).withColumn("over_limit", col("rejected") > self.max_bad_lines)


class DeduplicatedLedgerStream(StreamJob):
    """Deduplicates transfers, keeping the first delivery no matter how late a duplicate arrives."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.ledger = LoadLog(spark, root, "distinct_ledger", schemas.TRANSFERS)
        self.logs = [self.ledger]
        state_schema = schemas.schema(date=schemas.DATE, fingerprint=schemas.BINARY)
        self.seen = StateTable(
            spark, f"{root}/fingerprints", state_schema, spread_by="fingerprint"
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        # A streaming query splits input files using the configuration captured when it starts.
        with copying_in_small_tasks(stream_df.sparkSession):
            return super().start(stream_df, interval)

    def absorb(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        deduplicated_df = deduplicate_transfers(batch_df)
        key_cols = self.seen.schema.names
        seen_keys_df = scratch.save(
            self.seen.matching(deduplicated_df.select(key_cols), batch_id)
        )
        if not seen_keys_df.isEmpty():
            candidates_df, new_df = split_by_key_filter(
                deduplicated_df, seen_keys_df, "fingerprint"
            )
            false_positives_df = candidates_df.join(
                seen_keys_df, key_cols, "left_anti"
            ).hint("rebalance", "date")
            deduplicated_df = new_df.unionByName(scratch.save(false_positives_df))
        self.ledger.record(batch_id, deduplicated_df, from_scan=True)
        self.seen.record(batch_id, deduplicated_df)

    def result(self) -> DataFrame:
        return self.ledger.read().select(schemas.TRANSFERS.names)
