"""Storage for unbounded streaming state, so that a micro-batch's cost scales with its own keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, row_number, struct
from pyspark.sql.types import StructType

from tallymill.functions.dates import date_partition_filter
from tallymill.operators.sets import union_by_name
from tallymill.sources import schemas
from tallymill.sources.files import Location
from tallymill.sources.tables import conform_to_schema, create_empty_df

NUM_BUCKETS = 4_096
MERGED_AT_ONCE = 8


class StateTable:
    """A log-structured Parquet table where each micro-batch writes a *delta* of its changed rows.

    With a `key`, rows are upserted; otherwise they are appended. Files are sorted by date and by a
    hash bucket of the `spread_by` column, so lookups can skip most of the data.

    Compaction is tiered: every eighth delta is merged with the previous seven into the next level,
    and the same rule applies at each level. The base-8 digits of the batch count therefore identify
    the active folders. A batch only overwrites an inactive folder, so it can be safely retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        spread_by: str,
        key: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._bucket = pmod(F.hash(spread_by), NUM_BUCKETS)
        self._order = ["date", "bucket"] if "date" in schema.names else ["bucket"]
        self._stored_schema = schemas.schema(
            *schema,
            bucket=schemas.INTEGER,
            batch_id=schemas.LONG,
            removed=schemas.BOOLEAN,
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of the last committed batch."""
        count_file = Location(self.spark, f"{self.path}/batches")
        return self._current(
            self._scan(
                _get_batch_folders(
                    int(count_file.read_text()) if count_file.exists() else 0
                )
            )
        )

    def matching(
        self, lookup_df: DataFrame, batch_id: int, predicate: Column | None = None
    ) -> DataFrame:
        """Return the rows that match `lookup_df` (null-safe), as they were before `batch_id`.

        `lookup_df` must contain the `spread_by` column and may contain other key columns. If
        `predicate` holds for a row, it must also hold for all later versions of that row.
        """
        if not batch_id:
            return create_empty_df(self.spark, self.schema)
        stored_df = self._scan(_get_batch_folders(batch_id))
        bucketed_df = lookup_df.withColumn("bucket", self._bucket)
        filter_values_df = bucketed_df.agg(
            *(collect_set(c).alias(c) for c in self._order if c in bucketed_df.columns)
        )
        filter_values = filter_values_df.first().asDict()
        stored_df = stored_df.filter(
            f"bucket IN ({', '.join(map(str, filter_values['bucket'])) or 'NULL'})"
        )
        if dates := filter_values.get("date"):
            stored_df = stored_df.filter(
                date_partition_filter(dates) & (col("date") >= min(dates).isoformat())
            )
        if predicate is not None:
            stored_df = stored_df.filter(predicate)
        keys_df = lookup_df.select(struct("*").alias("wanted"))
        join_condition = struct(*lookup_df.columns) == col("wanted")
        return self._current(stored_df.join(keys_df, join_condition, "left_semi"))

    def record(
        self, batch_id: int, updates_df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Write a batch's updates, plus tombstones for `removed`. Must be called for every batch."""
        delta_df = updates_df.withColumn("removed", lit(False))
        if removed is not None:
            delta_df = union_by_name(delta_df, removed.withColumn("removed", lit(True)))
        delta_df = delta_df.withColumns(
            {"bucket": self._bucket, "batch_id": lit(batch_id)}
        )
        delta_df = conform_to_schema(delta_df, self._stored_schema)
        folders_before = set(_get_batch_folders(batch_id))
        folders_after = set(_get_batch_folders(batch_id + 1))
        if folders_to_compact := folders_before - folders_after:
            delta_df = self._latest(
                delta_df.unionByName(self._scan(sorted(folders_to_compact)))
            )
        (target_folder,) = folders_after - folders_before
        sorted_df = delta_df.hint("rebalance", self._order[0]).sortWithinPartitions(
            *self._order
        )
        sorted_df.write.mode("overwrite").parquet(f"{self.path}/{target_folder}")
        Location(self.spark, f"{self.path}/batches").write_text(str(batch_id + 1))

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self._stored_schema)
        paths = (f"{self.path}/{folder}" for folder in folders)
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _latest(self, stored_df: DataFrame) -> DataFrame:
        if not self.key:
            return stored_df
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("batch_id"))
        )
        return stored_df.withColumn("age", version_rank).filter("age = 1").drop("age")

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return self._latest(stored_df).filter("NOT removed").select(self.schema.names)


def _get_batch_folders(num_batches: int) -> list[str]:
    """Return the folders that hold the first `num_batches` batches."""
    folders, level = [], 0
    while num_batches:
        num_batches, digit = divmod(num_batches, MERGED_AT_ONCE)
        folders += [f"level{level}-{index}" for index in range(digit)]
        level += 1
    return folders
