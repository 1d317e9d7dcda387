"""Parse WARC records (ISO 28500), and read and write WARC files with Spark's text data source."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallymill.sources.files import Location

BLANK_LINE = b"\r\n\r\n"
MAGIC = b"WARC/1."

_FIELD = re.compile(r"^([^\s:]+):[ \t]*(.*(?:\n[ \t].*)*)", re.MULTILINE)
_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE)

Fields = list[tuple[str, str]]


class CorruptRecordError(ValueError):
    """Raised when a record cannot be parsed. The message gives the reason."""


def parse_header_fields(header: bytes) -> Fields:
    """Parse WARC or HTTP header fields in order, unfolding continuation lines."""
    matches = _FIELD.findall(header.decode(errors="replace"))
    return [(name, " ".join(value.split())) for name, value in matches]


@dataclass(frozen=True)
class WarcRecord:
    """A record's header fields and its content block."""

    fields: Fields
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> WarcRecord:
        start, length = _find_block_span(data)
        if not data.startswith(MAGIC) or length is None:
            raise CorruptRecordError("no WARC header")
        if len(data) < start + length:
            raise CorruptRecordError("block is cut off")
        return cls(parse_header_fields(data[:start]), data[start : start + length])

    def encode(self) -> bytes:
        """The record's bytes. Its `Content-Length` is added here."""
        lines = "".join([f"{name}: {value}\r\n" for name, value in self.fields])
        header = f"WARC/1.1\r\n{lines}Content-Length: {len(self.block)}\r\n\r\n"
        return header.encode() + self.block + BLANK_LINE


def _find_block_span(data: bytes) -> tuple[int, int | None]:
    """Return the content block's start offset and its declared length (None if missing)."""
    start = data.find(BLANK_LINE) + len(BLANK_LINE)
    length_match = _LENGTH.search(data, 0, start)
    return start, int(length_match[1]) if length_match else None


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def has_digest_mismatch(labelled_digest: str, data: bytes) -> bool:
    """Return True if the hex or base32 digest uses a known algorithm and doesn't match `data`."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    if expected == actual.hex():
        return False
    return expected.rstrip("=") != base64.b32encode(actual).decode().lower().rstrip("=")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read `.warc` and `.warc.gz` files incrementally into rows of `file` and `record` bytes.

    Files are split at every apparent record start, and fragments of one content block are
    reassembled using its declared length. A nested archive that spans two input splits of an
    uncompressed file yields corrupt records; compressed files are always read as a single split.
    """
    fragments_df = spark.read.text(
        path, lineSep=(BLANK_LINE + MAGIC).decode()
    ).selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "CAST(value AS BINARY)"
    )

    def reassemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        return iter_arrow_batches(
            _reassemble_records(rows), pa.schema({"file": "string", "record": "binary"})
        )

    return fragments_df.mapInArrow(reassemble_partition, "file string, record binary")


def _reassemble_records(fragments: Iterable[tuple[str, int, bytes]]) -> Iterator[dict]:
    buffer = bytearray()
    current_split = None
    expected_size = 0
    for file, split_start, fragment in fragments:
        is_same_split = current_split == (file, split_start)
        if buffer and is_same_split and len(buffer) < expected_size:
            buffer += BLANK_LINE + MAGIC + fragment
            continue
        if buffer:
            yield {
                "file": current_split[0],
                "record": _restore_record_delimiter(buffer, expected_size),
            }
        is_file_start = split_start == 0 and not is_same_split
        buffer = bytearray(fragment if is_file_start else MAGIC + fragment)
        current_split = (file, split_start)
        start, length = _find_block_span(buffer)
        expected_size = start + (length or 0)
    if buffer:
        yield {
            "file": current_split[0],
            "record": _restore_record_delimiter(buffer, expected_size),
        }


def _restore_record_delimiter(record: bytearray, expected_size: int) -> bytes:
    """Restore the trailing blank line that splitting strips from all but a file's last record."""
    return bytes(record + BLANK_LINE if len(record) == expected_size else record)


def iter_arrow_batches(
    rows: Iterable[dict],
    schema: pa.Schema,
    max_bytes: int = 4 << 20,
    max_rows: int = 4_096,
) -> Iterator[pa.RecordBatch]:
    """Yield rows as Arrow batches, flushing at `max_bytes` of `record` data or `max_rows` rows."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("record", b""))
        if batch_bytes >= max_bytes or len(batch) >= max_rows:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def write_warc(records: DataFrame, output_dir: str, extension: str = "warc.gz") -> None:
    """Write each non-null `record` as a separate gzip member to files in a new `output_dir`.

    Spark's text writer commits the files, so task retries leave no partial output. It appends a
    separator to every row, so each member's trailing zero byte is stripped and written as that
    separator.
    """

    def compress_records(column: pa.Array) -> pa.Array:
        compressed = (
            gzip.compress(record, 6, mtime=0) for record in column.to_pylist()
        )
        # The last byte is non-zero only for records of 16 MB or more; append an empty member then.
        empty_member = gzip.compress(b"", mtime=0)
        zero_terminated = (
            member + empty_member if member[-1] else member for member in compressed
        )
        return pa.array([member[:-1] for member in zero_terminated], pa.binary())

    spark = records.sparkSession
    lines = arrow_udf(compress_records, "binary")("record").cast("string")
    records.dropna(subset="record").select(lines).write.text(
        output_dir, "none", lineSep="\0"
    )
    for name in Location(spark, output_dir).children():
        if name.endswith(".txt"):
            path = f"{output_dir}/{name}"
            Location(spark, path).move_to(path.removesuffix("txt") + extension)
