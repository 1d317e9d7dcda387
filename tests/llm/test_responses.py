"""Tests for decoding HTTP response bodies, using synthetic responses."""

from __future__ import annotations

import gzip

import pytest

from tallymill.llm.responses import HttpResponse
from tallymill.llm.warc import CorruptRecordError


def decoded(header: str, body: bytes) -> str:
    return HttpResponse.parse(
        f"HTTP/1.1 200 OK\r\n{header}\r\n\r\n".encode() + body
    ).decoded()


@pytest.mark.parametrize(
    ("named", "meant", "text"),
    [
        ("ISO-8859-1", "cp1252", "“5 €”"),
        ("us-ascii", "cp1252", "café"),
        ("gb2312", "gbk", "繁體"),
    ],
)
def test_charset_resolution_matches_browser_behavior(named, meant, text):
    assert (
        decoded(f"Content-Type: text/html; charset={named}", text.encode(meant)) == text
    )


def test_rejects_truncated_compressed_body():
    text = " ".join(map(str, range(2_000)))
    compressed = gzip.compress(text.encode())
    header = "Content-Encoding: gzip"
    assert (decoded(header, compressed), decoded(header, b"")) == (text, "")
    with pytest.raises(CorruptRecordError, match="cut off"):
        decoded(header, compressed[: len(compressed) // 2])
