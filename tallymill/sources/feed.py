"""Parsing and validation of raw JSON lines from ledger extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    get_json_object,
    isnull,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, VariantType

from tallymill.functions.ledger import all_not_null
from tallymill.sources import schemas

ACCEPTED = "accepted"

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z"
_NUMERIC_TYPE_PATTERN = "^(BIGINT|DECIMAL|DOUBLE)"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Parse fields as strings so that invalid values aren't mistaken for missing ones. `amount` is a
# variant to preserve its JSON type, which distinguishes the number 12 from the string "12".
_RAW_RECORD_SCHEMA = schemas.schema(
    **dict.fromkeys(schemas.FEED_RECORD.names, schemas.STRING)
    | {"amount": VariantType()}
)


def parse_feed(lines_df: DataFrame) -> DataFrame:
    """Add a validation `status` to each line, and typed transfer fields to each accepted line.

    The first matching status applies: `malformed` if the line is not exactly one JSON object,
    `missing_field` if the hash, date or time is null, `bad_value` if the date, time or amount can't
    be parsed, and otherwise `accepted`. Invalid lines never raise. Supports batch and streaming.
    """
    raw_df = _parse_raw_records(lines_df)
    amount_type = schema_of_variant("amount")
    typed_columns = {
        "date": _null_unless_matches("date", _DATE_PATTERN).try_cast("date"),
        "time": _null_unless_matches("time", _TIMESTAMP_PATTERN).try_cast(
            schemas.TIMESTAMP
        ),
        "amount": col("amount").try_cast("double"),
    }
    # An amount that isn't a valid variant, such as an object with duplicate keys, parses as null.
    is_unparseable = (
        isnull("amount") & get_json_object("line_text", "$.amount").isNotNull()
    )
    is_invalid_amount = is_unparseable | (
        (amount_type != "VOID") & ~amount_type.rlike(_NUMERIC_TYPE_PATTERN)
    )
    status = (
        when(~col("is_object"), "malformed")
        .when(~all_not_null("tx_hash", "date", "time"), "missing_field")
        .when(
            typed_columns["date"].isNull()
            | typed_columns["time"].isNull()
            | is_invalid_amount,
            "bad_value",
        )
        .otherwise(ACCEPTED)
    )
    is_accepted = col("status") == ACCEPTED
    fields = [
        when(is_accepted, typed_columns.get(name, col(name))).alias(name)
        for name in schemas.FEED_RECORD.names
    ]
    return raw_df.withColumn("status", status).select(
        *lines_df.columns, "status", *fields
    )


def _parse_raw_records(lines_df: DataFrame) -> DataFrame:
    """Parse lines into raw fields, setting `is_object` if the line is exactly one JSON object.

    Spark's parser ignores trailing content after the first JSON value. To detect it, the line is
    wrapped in an array and followed by a sentinel, which must parse as the second element. The
    sentinel is the line's own hash, so the line cannot contain it.
    """
    sentinel = xxhash64("line_text").cast("string")
    wrapped_json = concat(
        lit("["), "line_text", lit(',{"tx_hash":"'), sentinel, lit('"}]')
    )
    # `explode` blocks predicate pushdown, which would re-parse the JSON for each downstream filter.
    parsed_df = lines_df.select(
        "*",
        explode(
            array(
                from_json(
                    wrapped_json, ArrayType(_RAW_RECORD_SCHEMA), _STRICT_JSON_OPTIONS
                )
            )
        ),
    )
    record, trailer = get("col", 0), get("col", 1)
    is_object = record.isNotNull() & trailer["tx_hash"].eqNullSafe(sentinel)
    flagged_df = parsed_df.select(
        *lines_df.columns, is_object.alias("is_object"), record.alias("record")
    )
    return flagged_df.select(*lines_df.columns, "is_object", "record.*")


def _null_unless_matches(column: str, pattern: str) -> Column:
    return when(col(column).rlike(rf"\A{pattern}\z"), col(column))
