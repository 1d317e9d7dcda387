"""Parse archived HTTP responses and extract text and links from HTML pages."""

from __future__ import annotations

import codecs
import re
import zlib
from dataclasses import dataclass
from html import unescape

from tallymill.llm.warc import CorruptRecordError, Fields, parse_header_fields

# Bodies that decompress beyond this size are reported as corrupt so they can't exhaust task memory.
MAX_DECODED_BYTES = 128 << 20

_HTTP_HEADER_BLOCK = re.compile(rb"HTTP/[\d.]+ (\d{3}).*?\r?\n\r?\n", re.DOTALL)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)

# Pages often declare these charsets but use a superset, so decode with the superset as browsers do.
SUPERSET_CODECS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
}

# HTML elements that start a new line in the extracted text.
BLOCK_ELEMENTS = (
    "address article aside blockquote body br caption dd div dl dt figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th title tr ul"
).split()

_ATTRIBUTES = r"""((?:[^<>"']++|"[^<"]*+"|'[^<']*+'|["'])*+)"""
_NON_VISIBLE_MARKUP = re.compile(
    r"(?is)<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))"
)
_TAG = re.compile(rf"<([/!?]?)([a-zA-Z][\w:-]*+){_ATTRIBUTES}>")
_ATTRIBUTE = re.compile(
    r"""(?<![\w:-])([\w:-]++)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S+))"""
)
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}
_LINE_BREAKS = dict.fromkeys(BLOCK_ELEMENTS, "\0")


@dataclass(frozen=True)
class HttpResponse:
    """A parsed HTTP response. `body` is the raw body, and `payload` is the de-chunked body."""

    status: int
    fields: Fields
    headers: dict[str, str]
    body: bytes
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> HttpResponse:
        if not (header_match := _HTTP_HEADER_BLOCK.match(block)):
            raise CorruptRecordError("no HTTP header")
        fields = parse_header_fields(header_match[0])
        body = block[header_match.end() :]
        headers = {name.lower(): value.lower() for name, value in fields}
        payload = (
            _decode_chunked(body)
            if "chunked" in headers.get("transfer-encoding", "")
            else body
        )
        return cls(int(header_match[1]), fields, headers, body, payload)

    @property
    def media_type(self) -> str:
        return self.headers.get("content-type", "text/html").partition(";")[0].strip()

    def decoded(self) -> str:
        """Decode the payload using the charset in its header or first bytes, or else as UTF-8."""
        content = self.payload
        if (
            content_encoding := self.headers.get("content-encoding", "identity")
        ) != "identity":
            content = _decompress(content, content_encoding)
        if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
            return content.decode("utf-16", "replace")
        charset_match = _CHARSET.search(
            self.headers.get("content-type", "")
        ) or _CHARSET.search(content[:1024].decode("latin-1"))
        try:
            codec = codecs.lookup(charset_match[1] if charset_match else "utf-8").name
            text = content.decode(SUPERSET_CODECS.get(codec, codec), "replace")
        except (LookupError, UnicodeError):
            text = content.decode("utf-8", "replace")
        return text.removeprefix("\ufeff")


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers de-chunk the body but keep the header, so a body with no chunks is returned as is.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress(content: bytes, content_encoding: str) -> bytes:
    """Decompress a gzip, zlib or raw deflate stream. A truncated stream is treated as corrupt."""
    for window_bits in (zlib.MAX_WBITS + 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            decompressed = decompressor.decompress(content, MAX_DECODED_BYTES + 1)
        except zlib.error:
            continue
        if len(decompressed) > MAX_DECODED_BYTES:
            raise CorruptRecordError("body is too large once decompressed")
        if content_encoding in ("gzip", "x-gzip", "deflate"):
            if content and not decompressor.eof:
                raise CorruptRecordError("compressed body is cut off")
            return decompressed
    raise CorruptRecordError(f"body can't be decoded as {content_encoding}")


def parse_html(markup: str) -> tuple[str, dict]:
    """Extract a page's visible text (one line per block) and its `Title`, `Metas` and `Links`."""
    leading_text, *tokens = _TAG.split(
        _NON_VISIBLE_MARKUP.sub("", markup.replace("\0", ""))
    )
    text_parts = [leading_text]
    title = None
    metas = []
    links = []
    for tag_prefix, tag, attributes, trailing_text in zip(*[iter(tokens)] * 4):
        tag = tag.lower()
        text_parts += _LINE_BREAKS.get(tag, ""), trailing_text
        if tag_prefix:
            continue
        if tag in _LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag]):
                links.append(
                    {
                        "element": tag,
                        "url": url,
                        "text": _normalize_text(trailing_text) * (tag == "a"),
                    }
                )
        elif tag == "meta":
            metas.append(_parse_attributes(attributes))
        elif tag == "title" and title is None:
            title = _normalize_text(trailing_text)
    lines = map(_normalize_text, filter(None, "".join(text_parts).split("\0")))
    return "\n".join(filter(None, lines)), {
        "Title": title,
        "Metas": metas,
        "Links": links,
    }


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): unescape(a or b or c)
        for name, a, b, c in _ATTRIBUTE.findall(raw_attributes)
    }


def _normalize_text(text: str) -> str:
    return " ".join(unescape(text).split())
