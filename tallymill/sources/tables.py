"""Date-partitioned Parquet tables that are updated one whole partition at a time."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from tallymill.functions.dates import date_partition_filter, utc_date
from tallymill.session import copying_in_small_tasks, run_in_parallel
from tallymill.sources import schemas
from tallymill.sources.files import Location

# Compresses hashes and wallet addresses much better than Snappy, which has no entropy coding.
COMPRESSION = "zstd"

# A group is clustered and skips the shuffle if at least this share of its files get this many rows.
LONG_RUN_SHARE = 0.25
LONG_RUN_ROWS = 10_000

# Files of at least this size in a date-partitioned table count as clustered, without a scan.
LARGE_FILE_BYTES = 512 << 10


def is_in_large_file() -> Column:
    """Return a predicate for rows in large files. Both it and its negation enable file pruning."""
    return col("_metadata.file_size") >= LARGE_FILE_BYTES


def dates_of(rows: DataFrame) -> list[date]:
    """Return the sorted distinct `date` values. Their low cardinality makes collecting safe."""
    return sorted(row.date for row in rows.select("date").distinct().collect())


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order and cast them to its types."""
    return rows.selectExpr(
        *(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) `{f.name}`" for f in schema)
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at `path`, or return an empty DataFrame if it doesn't exist yet."""
    if not Location(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Fully overwrite an unpartitioned table and return its new contents."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class DatePartitionedTable:
    """A table at `<root>/<name>`, partitioned by date and created on first write.

    Concurrent writers are not supported.
    """

    partition_columns: tuple[str, ...] = ("date",)

    def __init__(
        self, spark: SparkSession, root: str, name: str, schema: StructType
    ) -> None:
        self.spark = spark
        self.path = f"{root}/{name}"
        self.schema = schema

    def folders(self) -> set[date]:
        """Return the dates of all existing partitions, including empty ones."""
        names = Location(self.spark, self.path).children()
        return {
            date.fromisoformat(name[5:]) for name in names if name.startswith("date=")
        }

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the table, or only `dates` if given, without listing files in other partitions."""
        if dates is None:
            return read_table(self.spark, self.path, self.schema)
        paths = [
            self._folder(day) for day in sorted(self.folders().intersection(dates))
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)

    def bytes_of(self, day: date) -> int:
        """Return the size in bytes of an existing date partition."""
        return Location(self.spark, self._folder(day)).size()

    def append(self, rows: DataFrame) -> None:
        """Append `rows` to the table."""
        self._write(self._balanced(rows), "append")

    def append_new_dates(self, rows: DataFrame) -> None:
        """Append only the rows whose date has no data in the table yet."""
        self.append(rows.filter(~date_partition_filter(dates_of(self.read()))))

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        self._write(self._balanced(rows), "overwrite")

    def overwrite_from_scan(self, rows: DataFrame, stays: Column | None = None) -> None:
        """Like `overwrite`, but shuffle only unclustered rows. Use when `rows` is cheap to rescan.

        To save a scan, pass a predicate matching the already clustered rows as `stays`. It must
        never evaluate to null, and affects only the file layout, not the data.
        """
        stays = self.in_long_runs(rows) if stays is None else stays
        with copying_in_small_tasks(rows.sparkSession):
            self._write(self._gathered(rows, stays), "overwrite")

    def in_long_runs(self, rows: DataFrame) -> Column:
        """Scan `rows` and return a predicate matching the groups that are already clustered."""
        with copying_in_small_tasks(rows.sparkSession):
            clustered_groups = self._groups(rows).filter("together").collect()
        return self._in_groups(row.group for row in clustered_groups)

    def replace_date(self, day: date, rows: DataFrame) -> None:
        """Replace the `day` partition with `rows`. Unlike `overwrite`, empty input truncates it."""
        conform_to_schema(rows, self.schema).drop("date").write.mode(
            "overwrite"
        ).parquet(self._folder(day))

    def replace_dates(self, dates: Iterable[date], rows: DataFrame) -> None:
        """Replace the partitions for `dates` with `rows`, truncating any that get no new rows."""
        self._clear_absent(dates, partial(dates_of, rows))
        self.overwrite(rows)

    def clear(self, dates: Iterable[date]) -> None:
        """Truncate the partitions for `dates`."""
        existing_dates = self.folders().intersection(dates)
        if existing_dates:
            empty_df = create_empty_df(self.spark, self.schema)
            run_in_parallel(
                self.spark,
                [partial(self.replace_date, day, empty_df) for day in existing_dates],
            )

    def _folder(self, day: date) -> str:
        return f"{self.path}/date={day.isoformat()}"

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance by date, so small partitions get one file and large ones span many tasks."""
        return conform_to_schema(rows, self.schema).hint("rebalance", "date")

    def _gathered(self, rows: DataFrame, stays: Column) -> DataFrame:
        """Rebalance like `_balanced`, but skip the shuffle for rows matching `stays`."""
        return conform_to_schema(rows.filter(stays), self.schema).union(
            self._balanced(rows.filter(~stays))
        )

    def _group(self) -> Column:
        """Hash the partition columns and the load date, if any, into a low-cardinality group key."""
        partition_cols = (
            col(c).cast(self.schema[c].dataType) for c in self.partition_columns
        )
        load_date_cols = (
            [utc_date("loaded_at")] if "loaded_at" in self.schema.names else []
        )
        return xxhash64(*partition_cols, *load_date_cols)

    def _groups(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Return one row per `group` and `keys`, with `together` set if it is already clustered."""
        task_id = spark_partition_id().alias("task")
        tagged_df = rows.select(*keys, self._group().alias("group"), task_id)
        task_counts_df = tagged_df.groupBy(*keys, "group", "task").count()
        clustered_share = avg((col("count") >= LONG_RUN_ROWS).cast("int"))
        return task_counts_df.groupBy(*keys, "group").agg(
            (clustered_share >= LONG_RUN_SHARE).alias("together")
        )

    def _in_groups(self, groups: Iterable[int]) -> Column:
        group_keys = list(groups)
        return self._group().isin(group_keys) if group_keys else lit(False)

    def _write(self, rows: DataFrame, mode: str) -> None:
        writer = rows.write.options(
            partitionOverwriteMode="dynamic", compression=COMPRESSION
        )
        writer.parquet(self.path, mode, partitionBy=list(self.partition_columns))

    def _clear_absent(
        self, dates: Iterable[date], get_incoming_dates: Callable[[], list[date]]
    ) -> None:
        if existing_dates := self.folders().intersection(dates):
            self.clear(existing_dates.difference(get_incoming_dates()))


class VersionedTable(DatePartitionedTable):
    """A date-partitioned table whose updates are computed from its current contents.

    An interrupted in-place update would destroy the rows needed to retry it. Each numbered
    revision is therefore fully staged first, and a retry applies the staged copy.
    """

    def revise(
        self,
        revision: int,
        compute_changes: Callable[[], tuple[Collection[date], DataFrame]],
    ) -> None:
        """Apply `revision` exactly once. `compute_changes` returns the dates and their new rows."""
        if self._marker(revision, "applied").exists():
            return
        if not self._marker(revision, "staged").exists():
            dates, updated_df = compute_changes()
            with copying_in_small_tasks(updated_df.sparkSession):
                writer = conform_to_schema(updated_df, self.schema).write
                writer.parquet(
                    f"{self._stage}/rows", "overwrite", compression=COMPRESSION
                )
            Location(self.spark, f"{self._stage}/dates").write_text(
                " ".join(map(str, dates))
            )
            self._marker(revision, "staged").write_text("")
        self._apply(revision)

    def next_revision(self) -> int:
        """Complete any interrupted revision and return the next unused revision number."""
        marker_names = Location(self.spark, f"{self._stage}/log").children()
        last_revision = max(
            (int(name.partition(".")[0]) for name in marker_names), default=-1
        )
        if last_revision >= 0 and f"{last_revision}.applied" not in marker_names:
            self._apply(last_revision)
        return last_revision + 1

    @property
    def _stage(self) -> str:
        return f"{self.path}_revisions"

    def _marker(self, revision: int, state: str) -> Location:
        return Location(self.spark, f"{self._stage}/log/{revision}.{state}")

    def _apply(self, revision: int) -> None:
        staged_dates = Location(self.spark, f"{self._stage}/dates").read_text().split()
        staged_df = self.spark.read.schema(self.schema).parquet(f"{self._stage}/rows")
        # A single scan finds both the dates that still have rows and the clustered groups.
        with copying_in_small_tasks(self.spark):
            groups = self._groups(staged_df, "date").collect()
        self._clear_absent(
            map(date.fromisoformat, staged_dates), lambda: [row.date for row in groups]
        )
        self.overwrite_from_scan(
            staged_df, self._in_groups(row.group for row in groups if row.together)
        )
        self._marker(revision, "applied").write_text("")
        # Truncate the staged copy, which can be as large as the table itself.
        create_empty_df(self.spark, self.schema).write.mode("overwrite").parquet(
            f"{self._stage}/rows"
        )


class LineQuarantine:
    """A quarantine table for rejected extract lines, with their raw text and status.

    Rejected lines have no usable date, so the table is partitioned by the `replaced_by` column.
    Each write overwrites the partitions present in its input.
    """

    schema = schemas.schema(*schemas.FEED_LINES, status=schemas.STRING)

    def __init__(self, spark: SparkSession, root: str, replaced_by: str) -> None:
        self.spark = spark
        self.path = f"{root}/rejected_lines_by_{replaced_by}"
        self._replaced_by = replaced_by

    def record(self, rejected_df: DataFrame) -> None:
        columns = dict.fromkeys([*self.schema.names, self._replaced_by])
        writer = rejected_df.select(*columns).write.partitionBy(self._replaced_by)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def read(self) -> DataFrame:
        return read_table(self.spark, self.path, self.schema)
