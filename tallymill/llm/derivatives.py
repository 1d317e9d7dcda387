"""Derive linked metadata (WAT) and plain-text (WET) records from WARC responses."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.responses import HttpResponse, parse_html
from tallymill.llm.warc import (
    CorruptRecordError,
    Fields,
    WarcRecord,
    has_digest_mismatch,
    digest,
    iter_arrow_batches,
    read_warc,
    write_warc,
)
from tallymill.sources.scratch import Scratch

DERIVATIVE_SCHEMA = pa.schema(
    {
        "warc_type": "string",
        "record_id": "string",
        "refers_to": "string",
        "target_uri": "string",
        "warc_date": "string",
        "source_block_digest": "string",
        "source_payload_digest": "string",
        "block_digest": "string",
        "content_length": "int64",
        "problem": "string",
        "record": "binary",
    }
)

# Headers copied from the source response, as (output column, source header, derived header).
INHERITED_HEADERS = (
    ("refers_to", "warc-record-id", "WARC-Refers-To"),
    ("target_uri", "warc-target-uri", "WARC-Target-URI"),
    ("warc_date", "warc-date", "WARC-Date"),
    ("source_block_digest", "warc-block-digest", "WARC-Source-Block-Digest"),
    ("source_payload_digest", "warc-payload-digest", "WARC-Source-Payload-Digest"),
)
CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
EXTENSIONS = {"metadata": "warc.wat.gz", "conversion": "warc.wet.gz"}
HTML_TYPES = ("text/html", "application/xhtml+xml")


def derive_records(records: DataFrame) -> DataFrame:
    """Derive `DERIVATIVE_SCHEMA` rows from the WARC responses in the binary `record` column.

    Every response produces a `metadata` record with all of its WARC and HTTP headers and, for HTML,
    the title, meta tags and links. A successful HTML or plain-text response also produces a
    `conversion` record with its text, which is empty for an empty body. On a digest mismatch or an
    undecodable body, there is no conversion record and the metadata reports the `problem`. A null
    or unparseable record produces a row with only `problem` set, and other record types are
    skipped. Record ids are deterministic, so reruns and duplicate responses produce identical
    records. No shuffle is required.
    """

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_records = (
            value.as_py() or b"" for batch in batches for value in batch["record"]
        )
        return iter_arrow_batches(
            (row for data in raw_records for row in _derive_from_record(data)),
            DERIVATIVE_SCHEMA,
        )

    return records.select("record").mapInArrow(
        derive_partition, from_arrow_schema(DERIVATIVE_SCHEMA)
    )


def build_derivatives(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Write the derivatives of the WARC files at `input_path` and return their index.

    Creates `metadata`, `conversion` and `index` directories under `output_dir`. The index is a
    Parquet table of the `derive_records` output, including error rows, without the `record` column.
    """
    with Scratch(spark, "derivatives") as scratch:
        derived = scratch.save(derive_records(read_warc(spark, input_path)))
        for warc_type, extension in EXTENSIONS.items():
            write_warc(
                derived.where(col("warc_type") == warc_type),
                f"{output_dir}/{warc_type}",
                extension,
            )
        derived.drop("record").write.parquet(f"{output_dir}/index")
    return spark.read.parquet(f"{output_dir}/index")


def _derive_from_record(data: bytes) -> Iterator[dict]:
    try:
        source = WarcRecord.parse(data)
    except CorruptRecordError as error:
        yield {"problem": str(error)}
        return
    headers = {name.lower(): value for name, value in source.fields}
    if headers.get("warc-type") != "response":
        return
    metadata, text = _extract_metadata_and_text(source, headers)
    extra_fields = []
    if text is not None:
        conversion_row = _build_derivative_row("conversion", text, headers, [])
        extra_fields = [("WARC-Concurrent-To", conversion_row["record_id"])]
        yield conversion_row
    metadata_row = _build_derivative_row(
        "metadata", json.dumps(metadata), headers, extra_fields
    )
    yield metadata_row | {"problem": metadata.get("Problem")}


def _extract_metadata_and_text(
    source: WarcRecord, headers: dict[str, str]
) -> tuple[dict, str | None]:
    """Return a response's metadata (partial if the record is corrupt) and its text, if any."""
    metadata: dict = {"WARC-Headers": source.fields}
    text = None
    try:
        if has_digest_mismatch(headers.get("warc-block-digest", ""), source.block):
            raise CorruptRecordError("block digest is wrong")
        response = HttpResponse.parse(source.block)
        metadata |= {"HTTP-Status": response.status, "HTTP-Headers": response.fields}
        # Crawlers differ on whether the digest includes chunked transfer encoding, so accept both.
        expected_digest = headers.get("warc-payload-digest", "")
        if has_digest_mismatch(
            expected_digest, response.payload
        ) and has_digest_mismatch(expected_digest, response.body):
            raise CorruptRecordError("payload digest is wrong")
        if response.status // 100 == 2 and response.media_type in HTML_TYPES:
            text, metadata["HTML"] = parse_html(response.decoded())
        elif response.status // 100 == 2 and response.media_type == "text/plain":
            text = response.decoded()
    except CorruptRecordError as error:
        metadata["Problem"] = str(error)
    return metadata, text


def _build_derivative_row(
    warc_type: str, content: str, headers: dict[str, str], extra_fields: Fields
) -> dict:
    block = content.encode(errors="replace")
    block_digest = digest(block)
    record_key = f"{headers.get('warc-record-id')} {warc_type} {block_digest}"
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"
    fields = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        *[
            (target, headers[source])
            for _, source, target in INHERITED_HEADERS
            if source in headers
        ],
        *extra_fields,
        ("WARC-Block-Digest", block_digest),
        ("Content-Type", CONTENT_TYPES[warc_type]),
    ]
    return {column: headers.get(source) for column, source, _ in INHERITED_HEADERS} | {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": block_digest,
        "content_length": len(block),
        "record": WarcRecord(fields, block).encode(),
    }
