"""Exact token counting with finite-state transducers, without materializing the tokens."""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers import pre_tokenizers

from tallymill.llm.ragged import RaggedArray
from tallymill.llm.tasks import broadcast, apply_text_udf
from tallymill.llm.transducers import (
    CHUNK_SIZE,
    DIGIT,
    END,
    END_BYTE,
    LAST_BLANK,
    LAST_SPACE,
    LETTER,
    LONG_MARK,
    OTHER,
    SHORT_MARK,
    SPACE,
    STARTS_PIECE,
    MergeCounter,
    PreTokenizer,
    transduce,
)

# English contraction suffixes that the byte-level pre-tokenizer keeps with their apostrophe.
CONTRACTIONS = (b"s", b"t", b"m", b"d", b"re", b"ve", b"ll")

SYMBOLS_PER_SCAN = 4_096 * CHUNK_SIZE
UNKNOWN_CHAR_CLASS = 255


class TokenCounter:
    """Token counter for a byte-level BPE tokenizer, compiled from its merges and special tokens."""

    def __init__(
        self, merges: list[tuple[bytes, bytes]], special_tokens: list[str]
    ) -> None:
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._cutter = PreTokenizer()
        self._counter = MergeCounter(merges)
        self._kinds = np.full(0x110000, UNKNOWN_CHAR_CLASS, np.uint8)

    @classmethod
    def from_file(cls, path: str) -> TokenCounter:
        """Load a `tokenizers` JSON file. Raises ValueError unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or config["normalizer"]
            or any(model.get(option) for option in unsupported_options)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_decoder = _build_byte_decoder()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            tuple(bytes(map(byte_decoder.get, part)) for part in pair) for pair in pairs
        ]
        return cls(merges, [token["content"] for token in added_tokens])

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text. A special token counts as 1 and is a text boundary."""
        delimiter = bytes([END_BYTE])
        encoded = texts.cast(pa.binary()).tolist()
        delimited, special_counts = zip(
            *(self._special.subn(delimiter, text) for text in encoded)
        )
        stream = RaggedArray.of_sizes(
            np.frombuffer(delimiter.join([*delimited, b""]), np.uint8),
            [len(text) + 1 for text in delimited],
        )
        is_char_start = stream.values & 0xC0 != 0x80
        char_classes = self._characters(stream.values, is_char_start)
        piece_starts, _ = transduce(
            self._cutter.step, _pad_to_chunk_size(char_classes, END)
        )
        symbols = stream.values.astype(np.uint16)
        symbols[is_char_start] += piece_starts[: len(char_classes)] * STARTS_PIECE
        return pa.array(stream.sums(self._emitted(symbols)) + special_counts)

    def _emitted(self, symbols: np.ndarray) -> np.ndarray:
        padded = _pad_to_chunk_size(symbols, END_BYTE + STARTS_PIECE)
        token_counts = np.empty(len(padded), np.int64)
        state = 0
        for start in range(0, len(padded), SYMBOLS_PER_SCAN):
            scan = slice(start, start + SYMBOLS_PER_SCAN)
            state = self._counter.make_room(state)
            token_counts[scan], state = transduce(
                self._counter.step, padded[scan], state
            )
        return token_counts[: len(symbols)]

    def _characters(self, data: np.ndarray, is_char_start: np.ndarray) -> np.ndarray:
        """Classify every character of a byte stream terminated by `END_BYTE`."""
        lead_bytes = data[is_char_start]
        classes = np.append(
            self._kinds_of(np.arange(128)), np.full(128, END, np.uint8)
        ).take(lead_bytes)
        non_ascii = data[(data >= 0x80) & (data != END_BYTE)].tobytes().decode()
        code_points = np.frombuffer(non_ascii.encode("utf-32-le"), np.uint32)
        classes[(lead_bytes >= 0x80) & (lead_bytes != END_BYTE)] = self._kinds_of(
            code_points
        )

        last_spaces = np.flatnonzero(
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & (classes[1:] != END)
        )
        classes[last_spaces] = np.where(
            lead_bytes[last_spaces] == ord(" "), LAST_BLANK, LAST_SPACE
        )
        apostrophes = np.flatnonzero(lead_bytes == ord("'"))
        for suffix in CONTRACTIONS:
            lookahead = lead_bytes.take(
                apostrophes[:, None] + 1 + np.arange(len(suffix)), mode="clip"
            )
            apostrophe_class = SHORT_MARK if len(suffix) == 1 else LONG_MARK
            classes[apostrophes[(lookahead == list(suffix)).all(axis=1)]] = (
                apostrophe_class
            )
        return classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._kinds[code_points] == UNKNOWN_CHAR_CLASS]
        ).tolist():
            self._kinds[code_point] = _classify_char(chr(code_point))
        return self._kinds[code_points]


def _classify_char(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version can differ from Python's."""
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    for example, char_class in (("a", LETTER), ("1", DIGIT), ("!", OTHER)):
        if len(pre_tokenize(example + character)) == 1:
            return char_class
    return SPACE


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes.

    Printable bytes other than space represent themselves; the rest use code points from U+0100 up.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(n): b for n, b in enumerate(remapped, 256)
    }


def _pad_to_chunk_size(symbols: np.ndarray, pad_value: int) -> np.ndarray:
    return np.pad(symbols, (0, -len(symbols) % CHUNK_SIZE), constant_values=pad_value)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row. Both counts are 0 for null or empty text.

    Token counts match the `tokenizers` library, without added BOS or EOS tokens. The tokenizer file
    is read on the driver only. Invalid UTF-8 bytes are tokenized as U+FFFD.
    """
    counter = broadcast(docs.sparkSession, TokenCounter.from_file(tokenizer_path))
    return docs.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        apply_text_udf(lambda texts: counter.value.count(texts), "long").alias(
            "n_tokens"
        ),
    )
