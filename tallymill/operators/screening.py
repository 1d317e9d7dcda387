"""Prefilter rows by join key to avoid shuffling those that a join with a large table would drop."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tallymill.sources.sizes import fits_broadcast_limit

# A blocked Bloom filter: a key sets a few bits of one 64-bit word. With 2**19 words it is at most
# 8 MB as a table, and has a false positive rate of about 1 in 30 at four million keys.
WORD_BITS = 19
BITS_PER_KEY = 4


def build_bloom_filter(keys_df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter with one (`_word`, `_bits`) row per nonzero word, `2**WORD_BITS` at most."""
    return keys_df.groupBy(_word(key).alias("_word")).agg(
        bit_or(_mask(key)).alias("_bits")
    )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter `rows` to those whose `key` may be in `keys_df`, without shuffling `rows`.

    Key sets within the session's broadcast limit are matched exactly. Larger ones use a Bloom
    filter, which allows false positives, so an exact join must follow. `key` must have the same
    type on both sides.
    """
    return _join_key_filter(rows, keys_df, key, "left_semi")


def split_by_key_filter(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches (see `prefilter_by_keys`) and definite non-matches."""
    return _join_key_filter(rows, keys_df, key, "left_semi"), _join_key_filter(
        rows, keys_df, key, "left_anti"
    )


def _join_key_filter(
    rows: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    keys_df = keys_df.select(key)
    if fits_broadcast_limit(keys_df):
        return rows.join(broadcast(keys_df), key, how)
    might_contain = (_word(key) == col("_word")) & (
        _mask(key).bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(broadcast(build_bloom_filter(keys_df, key)), might_contain, how)


def _word(key: str) -> Column:
    return shiftrightunsigned(xxhash64(key), 64 - WORD_BITS)


def _mask(key: str) -> Column:
    """Return the key's bitmask within its word. Each position comes from six low bits of the hash."""
    bit_positions = (
        shiftright(xxhash64(key), 6 * n).bitwiseAND(63) for n in range(BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    bits = (
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
