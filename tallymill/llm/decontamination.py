"""Benchmark contamination detection using size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it. Items are
therefore partitioned by size, and for each partition a document is split into windows of that size.
The containment threshold gives a lower bound on the MinHash collision probability between an item
and a window, which determines how many collisions make a candidate. Candidates are then verified
against the full text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline_outer, octet_length, pmod, xxhash64

from tallymill.llm.ragged import RaggedArray
from tallymill.llm.tasks import broadcast, apply_text_udf, sanitize_text
from tallymill.llm.words import mix, tokenize_alphanumeric, shingles
from tallymill.operators.sets import union_by_name
from tallymill.sources.scratch import materialize

HASHES = 48
MISS_RATE = 1e-5

# The benchmark is indexed in blocks of roughly this many bytes. Each block costs one corpus scan.
BLOCK_BYTES = 32 << 20
SIGNATURE_BYTES = 8 * HASHES

MATCHES = "array<struct<item_id: long, shared_shingles: long, containment: double>>"

# Multiplying by an odd number permutes 32-bit hashes.
_PERMUTATIONS = mix(np.arange(HASHES)).astype(np.uint32) | np.uint32(1)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return (`doc_id`, `item_id`) pairs whose shingle containment is at least `threshold`.

    Containment is the fraction of the item's shingles found in the document. `shared_shingles` and
    `containment` are exact, and the false negative rate at the threshold is below `MISS_RATE`.
    Shingles are `width` words long and ignore case and punctuation. An item with fewer words only
    matches a text consisting of exactly those words, and a null or wordless item never matches.
    Duplicate items count once; duplicate documents and null ids are reported as is.
    """
    return union_by_name(
        *(
            docs.select("doc_id", inline_outer(matches)).dropna(subset="containment")
            for matches in _build_match_columns(benchmark, width, threshold)
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` would match, without shuffling them."""
    for block, matches in enumerate(_build_match_columns(benchmark, width, threshold)):
        # Materialize between blocks so that a task holds only one block's index at a time.
        docs = (materialize(docs) if block else docs).filter(F.size(matches) == 0)
    return docs


def _build_match_columns(
    benchmark: DataFrame, width: int, threshold: float
) -> Iterator[Column]:
    """Yield one `MATCHES` column per benchmark block, computed from the `text` column."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + SIGNATURE_BYTES)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / BLOCK_BYTES)
    for block in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block
        ).toArrow()
        index = broadcast(
            benchmark.sparkSession, ContainmentIndex(block_items, width, threshold)
        )
        yield apply_text_udf(
            lambda texts, index=index: index.value.search(texts), MATCHES
        )


class SizePartition:
    """MinHash signatures of similarly sized items, sorted per permutation for binary search."""

    def __init__(self, items: np.ndarray, sets: RaggedArray, threshold: float) -> None:
        self.window, self.votes = _choose_lsh_params(int(sets.sizes.min()), threshold)
        hashes = sets.values.astype(np.uint32)
        starts = sets.offsets[:-1]
        minhashes = np.array(
            [np.minimum.reduceat(hashes * p, starts) for p in _PERMUTATIONS]
        )
        self._items = items.astype(np.int32)[np.argsort(minhashes, axis=1)].ravel()
        self._minima = np.sort(minhashes, axis=1)
        self._mask = np.uint32((1 << min(minhashes.size.bit_length() + 5, 24)) - 1)
        self._may_hold = np.zeros(self._mask + 1, bool)
        self._may_hold[minhashes & self._mask] = True

    def candidates(self, sequences: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (row, candidate items) for each text with enough MinHash collisions.

        Items built from a common template share MinHashes, so they are expanded one text at a time.
        """
        windows, window_rows = _build_shingle_windows(sequences, self.window)
        runs = np.hstack(
            [
                self._equal_runs(
                    permutation, (windows * multiplier).min(axis=0), window_rows
                )
                for permutation, multiplier in enumerate(_PERMUTATIONS)
            ]
        )
        runs_per_row = np.bincount(runs[0], minlength=len(sequences))
        runs_by_row = RaggedArray.of_sizes(np.argsort(runs[0]), runs_per_row)
        for row in np.flatnonzero(runs_per_row >= self.votes).tolist():
            _, starts, lengths = runs[:, runs_by_row[row]]
            colliding_items = self._items[RaggedArray.ranges(lengths, starts).values]
            items, collision_counts = np.unique(colliding_items, return_counts=True)
            if len(candidate_items := items[collision_counts >= self.votes]):
                yield row, candidate_items

    def _equal_runs(
        self, permutation: int, minhashes: np.ndarray, window_rows: np.ndarray
    ) -> np.ndarray:
        """Return a (row, start, length) column of matching items per distinct MinHash of a text."""
        windows = np.flatnonzero(self._may_hold.take(minhashes & self._mask))
        distinct_keys = np.unique(window_rows[windows] << 32 | minhashes[windows])
        item_hashes = self._minima[permutation]
        query_hashes = distinct_keys.astype(np.uint32)
        start, end = (
            np.searchsorted(item_hashes, query_hashes, side)
            for side in ("left", "right")
        )
        runs = np.array(
            [distinct_keys >> 32, permutation * len(item_hashes) + start, end - start]
        )
        return runs[:, end > start]


def _choose_lsh_params(size: int, threshold: float) -> tuple[int, int]:
    """Return the window size and minimum collision count for items of at least `size` shingles.

    An item's minimum-hash shingle occurs in the text with probability `threshold`. It is then also
    the minimum of its window, unless another shingle in that window has a lower hash.
    """
    window = 1 << (size - 1).bit_length()
    while True:
        p = threshold * size / (size + window - 1)
        pmf = (
            math.comb(HASHES, k) * p**k * (1 - p) ** (HASHES - k) for k in range(HASHES)
        )
        min_collisions = sum(cdf <= MISS_RATE for cdf in accumulate(pmf))
        if min_collisions:
            return window, min_collisions
        if window == 1:
            raise ValueError(
                f"{HASHES} hashes can't reliably find a containment of {threshold}"
            )
        window //= 2


class ContainmentIndex:
    """Index over a block of items (`item_id`, `text`), partitioned by size at powers of two."""

    def __init__(self, items: pa.Table, width: int, threshold: float) -> None:
        self._width, self._threshold = width, threshold
        self._ids = items["item_id"].combine_chunks()
        self._sets, _ = shingles(
            tokenize_alphanumeric(items["text"].combine_chunks()), width
        ).distinct()
        non_empty = np.flatnonzero(self._sets.sizes)
        size_classes = np.frexp(self._sets.sizes[non_empty] - 1)[1]
        partition_rows = (
            non_empty[size_classes == size_class]
            for size_class in np.unique(size_classes)
        )
        self._partitions = [
            SizePartition(rows, self._sets.take(rows), threshold)
            for rows in partition_rows
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the `MATCHES` array for each text, in item order."""
        sequences = shingles(tokenize_alphanumeric(texts), self._width)
        pair_chunks = [np.empty((3, 0), np.int64)]
        for partition in self._partitions:
            for row, candidates in partition.candidates(sequences):
                items, overlaps = self._verified(candidates, sequences[row])
                pair_chunks.append(
                    np.array([np.full(len(items), row), items, overlaps])
                )
        pairs = np.hstack(pair_chunks)
        rows, items, overlaps = pairs[:, np.lexsort((pairs[1], pairs[0]))]
        matches = pa.StructArray.from_arrays(
            [self._ids.take(items), overlaps, overlaps / self._sets.sizes[items]],
            ["item_id", "shared_shingles", "containment"],
        )
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), matches)

    def _verified(
        self, items: np.ndarray, sequence: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `items` that pass the exact containment check, with their overlap sizes."""
        text_shingles = np.sort(sequence)
        sets = self._sets.take(items)
        is_in_text = (
            text_shingles.take(np.searchsorted(text_shingles, sets.values), mode="clip")
            == sets.values
        )
        overlaps = sets.sums(is_in_text.astype(np.int64))
        is_contained = overlaps / sets.sizes >= self._threshold
        return items[is_contained], overlaps[is_contained]


def _build_shingle_windows(
    sequences: RaggedArray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return windows as matrix columns, and their rows. Short windows repeat their last shingle."""
    window_ids = RaggedArray.ranges(-(-sequences.sizes // size))
    starts = window_ids.spread(sequences.offsets[:-1]) + window_ids.values * size
    last_positions = window_ids.spread(sequences.offsets[1:] - 1)
    positions = np.minimum(starts + np.arange(size)[:, None], last_positions)
    return sequences.values.astype(np.uint32).take(positions), window_ids.owners
