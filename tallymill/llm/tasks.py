"""Helpers for text processing on executors: size-bounded Arrow UDFs, joins and broadcasts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tallymill.llm.ragged import RaggedArray

SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 4_096


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `SLICE_BYTES` bytes and `MAX_SLICE_ROWS` rows.

    Texts are never split. A text over the byte limit gets its own slice.
    """
    offsets = RaggedArray.of_bytes(texts).offsets
    start = 0
    while start < len(texts):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right") - 1 - start
        )
        num_rows = int(np.clip(rows_within_limit, 1, MAX_SLICE_ROWS))
        yield texts.slice(start, num_rows)
        start += num_rows


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column | str = "text",
) -> Column:
    """Apply `func` as an Arrow UDF to size-bounded slices of the sanitized text column."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return arrow_udf(apply, return_type)(sanitize_text(column))


def join_texts(
    texts_df: DataFrame, metadata_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join texts to narrow per-document metadata, using a shuffle hash join to avoid a sort."""
    return texts_df.join(metadata_df.hint("shuffle_hash"), key, how)


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even where its class can't be imported."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object to the executors, where workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
