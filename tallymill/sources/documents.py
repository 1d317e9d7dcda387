"""CSV and JSON exports for users and downstream systems, written to round-trip losslessly."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    inline,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tallymill.sources import schemas
from tallymill.sources.files import Location, ManagedFolder

# RFC 4180 quoting. Spark's defaults would trim whitespace and treat backslashes as escapes.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, order: str) -> None:
    """Write CSV part files, globally sorted by the `order` column."""
    _format_doubles_as_decimals(df.orderBy(order)).write.options(**CSV_DIALECT).csv(
        path, "overwrite"
    )


def write_csv_file(df: DataFrame, path: str, order: str) -> None:
    """Write a single sorted CSV file. All rows stream through one task, which can spill to disk."""
    sorted_df = _format_doubles_as_decimals(
        df.repartition(1).sortWithinPartitions(order)
    )
    _write_single_file(
        df.sparkSession, sorted_df.write.options(**CSV_DIALECT).csv, path
    )


def _format_doubles_as_decimals(df: DataFrame) -> DataFrame:
    """Format double columns as strings without scientific notation or loss of precision."""

    def format_double(name: str) -> Column:
        default_str = col(name).cast("string")
        fixed_point = format_string("%.340f", name)
        trimmed = regexp_replace(fixed_point, r"(?<=\d)0+$", "")
        return when(default_str.contains("E"), trimmed).otherwise(default_str)

    return df.withColumns(
        {name: format_double(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def _write_single_file(
    spark: SparkSession, write_fn: Callable[[str], None], path: str
) -> None:
    with _create_staging_folder(spark, path.rpartition("/")[0]) as staging:
        write_fn(f"{staging.path}/file")
        _get_single_part_file(spark, f"{staging.path}/file").move_to(path)


def write_text_files(files_df: DataFrame, folder: str) -> set[str]:
    """Write each row's `text` to the file `<folder>/<name>` and return the file names."""
    spark = files_df.sparkSession
    with _create_staging_folder(spark, folder) as staging:
        files_df.repartition("name").write.partitionBy("name").text(
            f"{staging.path}/files"
        )
        entries = Location(spark, f"{staging.path}/files").children()
        names = {
            entry.removeprefix("name=")
            for entry in entries
            if entry.startswith("name=")
        }
        for name in names:
            _get_single_part_file(spark, f"{staging.path}/files/name={name}").move_to(
                f"{folder}/{name}"
            )
    return names


def _create_staging_folder(spark: SparkSession, folder: str) -> ManagedFolder:
    """Create a staging folder in `folder`. Spark picks its own file names, so output is renamed."""
    return ManagedFolder(spark, f"{folder}/_staging-{uuid.uuid4().hex}")


def _get_single_part_file(spark: SparkSession, folder: str) -> Location:
    (part_file,) = (
        name for name in Location(spark, folder).children() if name.startswith("part-")
    )
    return Location(spark, f"{folder}/{part_file}")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output, failing on a header mismatch or a malformed row."""
    # A random `nullValue` matches no data, so an empty field is null and a quoted one is a string.
    reader = spark.read.options(**CSV_DIALECT, nullValue=uuid.uuid4().hex)
    return reader.csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def write_json_lines(df: DataFrame, path: str, order: str) -> None:
    """Write one JSON object per row, including null fields, sorted by the `order` column."""
    df.orderBy(order).write.mode("overwrite").json(path, ignoreNullFields=False)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_json_lines` output, failing on a malformed line."""
    return spark.read.json(path, schema, mode="FAILFAST")


def write_json_document(df: DataFrame, path: str, order: str, config: dict) -> None:
    """Write `{"data": [...], "config": {...}}` as a single file, with one record per line.

    Records are serialized in parallel and never collected into an array. Only the serialized lines
    stream through the single task that writes the file, and that task can spill to disk.
    """
    record_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    is_first = col(order) == df.select(F.min(order)).scalar()
    body_df = df.select(
        lit(1).alias("section"),
        order,
        concat(when(is_first, " ").otherwise(","), record_json).alias("line"),
    )
    envelope_df = df.sparkSession.sql(
        "VALUES (0, :opening), (2, :closing) AS frame(section, line)",
        {"opening": '{"data": [', "closing": f'], "config": {json.dumps(config)}}}'},
    )
    lines_df = body_df.unionByName(envelope_df, allowMissingColumns=True).repartition(1)
    sorted_df = lines_df.sortWithinPartitions("section", order).select("line")
    _write_single_file(df.sparkSession, sorted_df.write.text, path)


def read_json_document(
    spark: SparkSession, path: str, record_schema: StructType
) -> DataFrame:
    """Read the records from a file written by `write_json_document`."""
    document_schema = schemas.schema(data=ArrayType(record_schema))
    return spark.read.json(
        path, document_schema, multiLine=True, mode="FAILFAST"
    ).select(inline("data"))


def read_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    """Read a leaderboard document as one row per record, with its start and end dates."""
    document_df = spark.read.json(
        path, schemas.LEADERBOARD_DOCUMENT, multiLine=True, mode="FAILFAST"
    )
    return document_df.select(inline("data"), "config.start_date", "config.end_date")
