"""A table partitioned by date and load ID, with idempotent loads and small-file compaction."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    isnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallymill.session import copying_in_small_tasks, run_in_parallel
from tallymill.sources import schemas
from tallymill.sources.files import Location
from tallymill.sources.tables import (
    COMPRESSION,
    DatePartitionedTable,
    is_in_large_file,
    create_empty_df,
)

TARGET_FILE_BYTES = 128 << 20


class LoadLog(DatePartitionedTable):
    """A table where each load adds a `load_id` subpartition to every date it has rows for.

    A load ID identifies a fixed set of rows, so writing the same load again is a no-op.
    """

    partition_columns = ("date", "load_id")

    def __init__(
        self, spark: SparkSession, root: str, name: str, schema: StructType
    ) -> None:
        super().__init__(
            spark, root, name, schemas.schema(*schema, load_id=schemas.LONG)
        )
        self._records = f"{self.path}_records"
        self._merged = DatePartitionedTable(spark, self._records, "merged", schema)

    def claim_load(self) -> int:
        """Reserve and return a new load ID. IDs of interrupted loads are never reused."""
        marker_names = Location(self.spark, f"{self._records}/loads").children()
        load_id = (
            max((int(name.partition(".")[0]) for name in marker_names), default=-1) + 1
        )
        self._marker("loads", load_id, "claimed").write_text("")
        return load_id

    def record(self, load_id: int, df: DataFrame, *, from_scan: bool = False) -> None:
        """Write `df` as load `load_id`. Set `from_scan` if `df` is cheap to rescan."""
        if not self._marker("loads", load_id, "done").exists():
            write_fn = self.overwrite_from_scan if from_scan else self.overwrite
            self._store(
                [load_id], partial(write_fn, df.withColumn("load_id", lit(load_id)))
            )

    def record_loads(self, df: DataFrame) -> None:
        """Write multiple complete loads, identified by the `load_id` column, in a single write."""
        clustered_groups = collect_list(when(col("together"), col("group"))).alias(
            "together"
        )
        dates = collect_set(col("date").cast("string")).alias("dates")
        with copying_in_small_tasks(df.sparkSession):
            loads_df = (
                self._groups(df, "load_id", "date")
                .groupBy("load_id")
                .agg(clustered_groups, dates)
            )
            loads_by_id = {load.load_id: load for load in loads_df.collect()}
        if new_ids := sorted(loads_by_id.keys() - self._numbers("loads", "done")):
            for load_id in new_ids:
                self._marker("loads", load_id, "dates").write_text(
                    " ".join(loads_by_id[load_id].dates)
                )
            is_clustered = self._in_groups(
                group for load_id in new_ids for group in loads_by_id[load_id].together
            )
            new_loads_df = df.filter(self._in_loads(new_ids))
            self._store(
                new_ids, partial(self.overwrite_from_scan, new_loads_df, is_clustered)
            )

    def pieces(self, day: date) -> set[int]:
        """Return the load IDs of a date's subpartitions. Compaction keeps only the highest ID."""
        names = Location(self.spark, self._folder(day)).children()
        return {
            int(name.removeprefix("load_id="))
            for name in names
            if name.startswith("load_id=")
        }

    def dates_in(self, load_id: int) -> list[date]:
        """Return the sorted dates that have a subpartition for `load_id`."""
        return [day for day in sorted(self.folders()) if load_id in self.pieces(day)]

    def compact(
        self,
        target_file_bytes: int = TARGET_FILE_BYTES,
        min_pieces: int = 2,
        before: float = math.inf,
    ) -> list[date]:
        """Compact each date with at least `min_pieces` subpartitions into one; return those dates.

        Dates containing an uncommitted load or a load ID >= `before` are skipped. The rows are
        staged and verified by checksum before anything is replaced. If interrupted, the next load
        or compaction first completes this one from the staged copy.
        """
        if target_file_bytes <= 0:
            raise ValueError("the target file size must be positive")
        self._finish_compaction()
        eligible_ids = {
            load_id for load_id in self._numbers("loads", "done") if load_id < before
        }
        partitions = ((day, self.pieces(day)) for day in sorted(self.folders()))
        dates = [
            day
            for day, load_ids in partitions
            if len(load_ids) >= min_pieces and load_ids <= eligible_ids
        ]
        if dates:
            expected_checksum = self._stage(self.read(dates))
            staged_checksums = self._checksums(self._merged.read(dates))
            if _total(staged_checksums) != expected_checksum:
                raise RuntimeError(
                    f"the merged rows of {self.path} differ from the stored ones"
                )
            compaction_id = len(self._numbers("compactions", "staged"))
            plan = " ".join(map(str, [target_file_bytes, *dates]))
            self._marker("compactions", compaction_id, "plan").write_text(plan)
            self._marker("compactions", compaction_id, "staged").write_text("")
            self._finish_compaction(
                {day: row_count for day, row_count, _ in staged_checksums}
            )
        return dates

    def rewrites(self) -> Counter[date]:
        """Return the number of times each date has been compacted."""
        compaction_ids = self._numbers("compactions", "done")
        return Counter(
            day
            for compaction_id in compaction_ids
            for day in self._plan(compaction_id)[1]
        )

    def _in_loads(self, load_ids: list[int]) -> Column:
        return col("load_id").isin(load_ids)

    def _store(self, load_ids: list[int], write_fn: Callable[[], None]) -> None:
        self._finish_compaction()
        write_fn()
        for load_id in load_ids:
            self._marker("loads", load_id, "done").write_text("")

    def _stage(self, source_df: DataFrame) -> tuple[int, int]:
        """Copy `source_df` to the staging table and return the checksum of the source rows.

        Large files are checksummed by an observation on the scan that copies them. Small files are
        rescanned: they are shuffled, and a stage retry would double-count pre-shuffle metrics.
        """
        observation = Observation()
        large_files_df = source_df.filter(is_in_large_file()).observe(
            observation, *self._checksum()
        )
        small_files_df = source_df.filter(~is_in_large_file())
        flagged_df = large_files_df.withColumn("stays", lit(True)).union(
            small_files_df.withColumn("stays", lit(False))
        )
        self._merged.overwrite_from_scan(flagged_df, stays=col("stays"))
        return _total([observation.get, *self._checksums(small_files_df)])

    def _checksum(self) -> list[Column]:
        """Build row count and hash sum aggregates. All data columns are hashed, even `date`."""
        columns = self._merged.schema.names
        row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(38,0)")
        return [count("*").alias("row_count"), F.sum(row_hash).alias("digest")]

    def _checksums(self, df: DataFrame) -> list[Row]:
        return df.groupBy("date").agg(*self._checksum()).collect()

    def _finish_compaction(
        self, known_row_counts: dict[date, int] | None = None
    ) -> None:
        """Commit staged compactions, counting rows per date unless `known_row_counts` is given."""
        for compaction_id in self._numbers("compactions", "staged") - self._numbers(
            "compactions", "done"
        ):
            target_file_bytes, dates = self._plan(compaction_id)
            row_counts = known_row_counts or dict(
                self._merged.read(dates).groupBy("date").count().collect()
            )
            swap_jobs = [
                partial(self._swap_in, day, row_counts[day], target_file_bytes)
                for day in dates
            ]
            with copying_in_small_tasks(self.spark):
                run_in_parallel(self.spark, swap_jobs)
            self._marker("compactions", compaction_id, "done").write_text("")
            # Truncate the staging table, which can be as large as the table itself.
            empty_writer = create_empty_df(self.spark, self._merged.schema).write
            empty_writer.option("partitionOverwriteMode", "static").parquet(
                self._merged.path, "overwrite", partitionBy="date"
            )

    def _swap_in(self, day: date, row_count: int, target_file_bytes: int) -> None:
        """Overwrite a date partition with its staged rows, resizing files without a shuffle."""
        num_files = math.ceil(self._merged.bytes_of(day) / target_file_bytes)
        load_id = max(self.pieces(day) or self._numbers("loads", "done"))
        staged_df = (
            self._merged.read([day]).withColumn("load_id", lit(load_id)).drop("date")
        )
        writer = staged_df.coalesce(num_files).write.options(
            partitionOverwriteMode="static",
            compression=COMPRESSION,
            maxRecordsPerFile=math.ceil(row_count / num_files),
        )
        writer.parquet(self._folder(day), "overwrite", partitionBy="load_id")

    def _plan(self, compaction_id: int) -> tuple[int, list[date]]:
        target_file_bytes, *dates = (
            self._marker("compactions", compaction_id, "plan").read_text().split()
        )
        return int(target_file_bytes), [date.fromisoformat(day) for day in dates]

    def _marker(self, operation: str, operation_id: int, state: str) -> Location:
        return Location(
            self.spark, f"{self._records}/{operation}/{operation_id}.{state}"
        )

    def _numbers(self, operation: str, state: str) -> set[int]:
        marker_names = Location(self.spark, f"{self._records}/{operation}").children()
        return {
            int(name.partition(".")[0])
            for name in marker_names
            if name.endswith(f".{state}")
        }


def _total(checksums: Sequence[Row | dict]) -> tuple[int, int]:
    """Return the total row count and digest sum across `checksums`."""
    row_count = sum(checksum["row_count"] for checksum in checksums)
    return row_count, sum(int(checksum["digest"] or 0) for checksum in checksums)
