"""Tests for deriving metadata and text records from synthetic crawl responses, and WARC I/O."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from email import message_from_bytes

import pytest

from tallymill.llm.derivatives import build_derivatives, derive_records
from tallymill.llm.responses import parse_html
from tallymill.llm.warc import read_warc, write_warc
from tests.llm.support import add_conflicting_columns
from tests.support.compare import collect_sorted_rows

SAMPLE_HTML = """<!DOCTYPE html><title>Café &amp; co</title><meta name=robots content='all'>
<script>let t = "</p>";</script><!-- <p>hidden --><p>One <b>bo</b>ld
word, 1 < 2<br><A title="a>b" HREF="/next?a=1&amp;b=2">more</A>"""
EXPECTED_TEXT = "Café & co\nOne bold word, 1 < 2\nmore"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    name: str, body: bytes, *headers: str, status=200, kind="response"
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status} Fine", *headers, "", ""]).encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{name}>\r\n"
        f"WARC-Date: 2020-02-01T00:00:00Z\r\nWARC-Target-URI: http://example.com/{name}\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\nWARC-Payload-Digest: {sha1(body)}\r\n"
        f"X-Note: folded\r\n  line\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict, bytes]:
    warc_header, _, rest = record.removeprefix(b"WARC/1.1\r\n").partition(b"\r\n\r\n")
    fields = dict(message_from_bytes(warc_header))
    assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    assert fields["WARC-Block-Digest"] == sha1(rest[:-4])
    return fields, rest[:-4]


def records(spark, *raw_records: bytes | None):
    return add_conflicting_columns(
        spark.createDataFrame([(record,) for record in raw_records], "record binary")
    )


def test_derivatives_preserve_source_identity_headers_and_digests(spark):
    headers = ("Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: B")
    derived_df = derive_records(
        records(spark, *[response("a", SAMPLE_HTML.encode(), *headers)] * 2)
    )
    outputs = [
        record for _, record in collect_sorted_rows(derived_df, "warc_type", "record")
    ]
    assert (outputs[0], outputs[2]) == (outputs[1], outputs[3])
    (conversion, text), (metadata, payload) = parse_record(outputs[0]), parse_record(
        outputs[2]
    )

    assert text.decode() == EXPECTED_TEXT
    for fields in (conversion, metadata):
        assert fields["WARC-Refers-To"] == "<urn:x:a>"
        assert fields["WARC-Target-URI"] == "http://example.com/a"
        assert fields["WARC-Source-Payload-Digest"] == sha1(SAMPLE_HTML.encode())
    assert metadata["WARC-Concurrent-To"] == conversion["WARC-Record-ID"]
    assert metadata["WARC-Record-ID"] != conversion["WARC-Record-ID"]
    payload = json.loads(payload)
    assert ["X-Note", "folded line"] in payload["WARC-Headers"]
    assert payload["HTTP-Headers"][1:] == [["Set-Cookie", "a"], ["Set-Cookie", "B"]]
    assert payload["HTML"] == {
        "Title": "Café & co",
        "Metas": [{"name": "robots", "content": "all"}],
        "Links": [{"element": "a", "url": "/next?a=1&b=2", "text": "more"}],
    }


def test_decodes_bodies_and_reports_corrupt_records(spark):
    compressed = gzip.compress(SAMPLE_HTML.encode())
    chunked = b"5\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    derived_rows = derive_records(
        records(
            spark,
            response(
                "packed",
                chunked,
                "Transfer-Encoding: chunked",
                "Content-Encoding: gzip",
            ),
            response(
                "latin",
                SAMPLE_HTML.encode("latin-1"),
                "Content-Type: text/html; charset=Latin-1",
            ),
            response(
                "plain", b"<b> " * 500_000, "Content-Type: text/plain; charset=nonsense"
            ),
            response("empty", b""),
            response("image", b"\x89PNG", "Content-Type: image/png"),
            response("gone", b"Not found", status=404),
            response("asked", b"", kind="request"),
            # Deliberately corrupted.
            response("altered", b"abc").replace(b"abc\r", b"abd\r"),
            response("garbled", b"\xff\xff\xff", "Content-Encoding: gzip"),
            response("cut", b"abcdefgh")[:-9],
            None,
        )
    ).collect()
    conversions = (row for row in derived_rows if row.warc_type == "conversion")
    texts = {
        row.refers_to[7:-1]: parse_record(row.record)[1].decode() for row in conversions
    }
    assert texts == {
        "packed": EXPECTED_TEXT,
        "latin": EXPECTED_TEXT,
        "plain": "<b> " * 500_000,
        "empty": "",
    }
    assert sum(row.warc_type == "metadata" for row in derived_rows) == 8
    assert {row.problem: row.refers_to for row in derived_rows if row.problem} == {
        "block digest is wrong": "<urn:x:altered>",
        "body can't be decoded as gzip": "<urn:x:garbled>",
        "block is cut off": None,
        "no WARC header": None,
    }


@pytest.mark.parametrize("unit", ["<", "<a ", '<a b="', "<!--", "<script>", "<a b='>"])
def test_parses_unclosed_markup_in_linear_time(unit):
    assert parse_html(unit * 100_000)[1]["Links"] == []


def test_warc_files_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    nested = response("nested", b"\r\n\r\n" + response("inner", b"x") * 2)
    originals = [
        nested,
        response("bytes", bytes(range(256))),
        response("huge", bytes(17 << 20)),
    ]
    write_warc(records(spark, *originals, None).coalesce(1), str(tmp_path / "out"))

    (warc_path,) = (tmp_path / "out").glob("*.warc.gz")
    assert gzip.decompress(warc_path.read_bytes()) == b"".join(originals)
    assert zlib.decompressobj(31).decompress(warc_path.read_bytes()) == nested
    assert [
        row.record for row in read_warc(spark, str(tmp_path / "out")).collect()
    ] == originals


def test_builds_derivative_files_and_index_from_multi_split_archive(spark, tmp_path):
    crawl_records = (response(str(i), SAMPLE_HTML.encode()) for i in range(40))
    (tmp_path / "crawl.warc").write_bytes(b"".join(crawl_records))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    index_df = build_derivatives(
        session, str(tmp_path / "crawl.warc"), str(tmp_path / "out")
    )

    assert collect_sorted_rows(index_df.groupBy("warc_type", "problem").count()) == [
        ("conversion", None, 40),
        ("metadata", None, 40),
    ]
    assert list((tmp_path / "out" / "metadata").glob("*.warc.wat.gz"))
    conversions = read_warc(spark, str(tmp_path / "out" / "conversion")).collect()
    assert [parse_record(row.record)[1].decode() for row in conversions] == [
        EXPECTED_TEXT
    ] * 40
