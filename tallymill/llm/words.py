"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.ragged import RaggedArray

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)

# Byte translation tables that lowercase ASCII letters and map word separators to spaces.
_BYTES = [bytes([code]) for code in range(256)]
_WHITESPACE_SPLIT_TABLE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
_PUNCTUATION_SPLIT_TABLE = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.view(np.uint64) + GOLDEN_RATIO_64
    values ^= values >> np.uint64(30)
    values *= MIX_FIRST
    values ^= values >> np.uint64(27)
    values *= MIX_SECOND
    values ^= values >> np.uint64(31)
    return values


def tokenize_on_whitespace(texts: pa.Array) -> RaggedArray:
    """Split on ASCII whitespace, lowercase ASCII letters and return the token hashes."""
    return _hash_words(texts, _WHITESPACE_SPLIT_TABLE)


def tokenize_alphanumeric(texts: pa.Array) -> RaggedArray:
    """Return the hashes of lowercased runs of Unicode letters, marks and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return _hash_words(normalized, _PUNCTUATION_SPLIT_TABLE)


def _hash_words(texts: pa.Array, translation_table: bytes) -> RaggedArray:
    """Hash each word's bytes in 8-byte blocks."""
    raw = RaggedArray.of_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    data = raw.values.tobytes().translate(translation_table) + b" " * 8
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
    )
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    hashes = mix(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    block_indices = RaggedArray.ranges((lengths[long_words] - 1) // 8, starts=1)
    word_indices = block_indices.spread(long_words)
    byte_offsets = 8 * block_indices.values
    tail_blocks = uint64_view[starts[word_indices] + byte_offsets]
    tail_blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    hashes[long_words] += block_indices.sums(mix(tail_blocks ^ mix(byte_offsets)))
    return RaggedArray(
        hashes + lengths.view(np.uint64), np.searchsorted(starts, raw.offsets)
    )


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each text's sliding windows of `width` words, in order.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    padded_starts = words.offsets[:-1] + np.arange(len(words)) * (width - 1)
    length = len(words.values) + len(words) * (width - 1)
    padded = np.zeros(length + width, np.uint64)
    padded[RaggedArray.ranges(words.sizes, padded_starts).values] = words.values
    window_hashes = padded[:length].copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[offset : offset + length]
    positions = RaggedArray.ranges(
        np.maximum(words.sizes - width + 1, words.sizes > 0), padded_starts
    )
    return RaggedArray(mix(window_hashes[positions.values]), positions.offsets)
