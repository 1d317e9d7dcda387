"""Size bands, bitmap signatures and band keys for shingle sets, and per-tile set comparison."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallymill.llm.ragged import RaggedArray
from tallymill.llm.tiles import get_bool_mask
from tallymill.llm.words import mix

# Band b covers set sizes in [2**b, 2**(b + 1)). The band is stored in the lowest bits of a key.
BAND_MASK = 63

SIGNATURE_SCHEMA = "size long, digest binary, bitmap binary, keys array<long>"
SHINGLE_SET_SCHEMA = "size long, bitmap binary, shingles binary"


def get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1


def signatures(sets: RaggedArray, threshold: Fraction) -> pa.Array:
    """Return a `SIGNATURE_SCHEMA` struct per sorted set. Only equal sets share a digest."""
    digests = [
        hashlib.blake2b(sets[row], digest_size=16).digest() for row in range(len(sets))
    ]
    keys = compute_band_keys(sets, threshold)
    columns = [sets.sizes, digests, build_bitmaps(sets).to_binary(), keys.to_lists()]
    return pa.StructArray.from_arrays(columns, ["size", "digest", "bitmap", "keys"])


def serialize_shingle_sets(sets: RaggedArray) -> pa.Array:
    """Serialize each sorted set as a `SHINGLE_SET_SCHEMA` struct for exact comparison."""
    columns = [sets.sizes, build_bitmaps(sets).to_binary(), sets.to_binary()]
    return pa.StructArray.from_arrays(columns, ["size", "bitmap", "shingles"])


def build_bitmaps(sets: RaggedArray) -> RaggedArray:
    """Build an XOR bitmap for each set, with two to four bits per element.

    Each element flips the bit it hashes to. Shared elements cancel out, so the Hamming distance
    between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    widths = 4 << np.maximum(get_size_band(sets.sizes), 4)
    starts = np.cumsum(widths) - widths
    bit_indices = sets.spread(starts) + (
        sets.values.view(np.int64) & sets.spread(widths - 1)
    )
    parity = np.bincount(bit_indices, minlength=widths.sum()).astype(np.uint8) & 1
    return RaggedArray.of_sizes(np.packbits(parity), widths // 8)


def compute_band_keys(sets: RaggedArray, threshold: Fraction) -> RaggedArray:
    """Compute blocking keys such that two similar sets always share one in the smaller set's band.

    Each set gets keys in its own band and in every lower band that could contain a similar set.
    """
    min_match_sizes = -(-sets.sizes * threshold.numerator // threshold.denominator)
    min_bands = get_size_band(min_match_sizes)
    bands = RaggedArray.ranges(
        (get_size_band(sets.sizes) - min_bands + 1) * (sets.sizes > 0), min_bands
    )
    keys = _compute_segment_keys(sets.take(bands.owners), bands.values, threshold)
    return RaggedArray(keys.values, keys.offsets[bands.offsets])


def _compute_segment_keys(
    sets: RaggedArray, bands: np.ndarray, threshold: Fraction
) -> RaggedArray:
    """Split the hash range into segments and hash the contents of each set's largest segments.

    Sets that differ in at most d elements differ in at most d segments, so their d + 1 largest
    segments have one in common. Large segments are the least likely to match in unrelated sets.
    """

    def get_max_differences(sizes: np.ndarray) -> np.ndarray:
        return (
            sizes * (threshold.denominator - threshold.numerator) // threshold.numerator
        )

    band_max_diffs = get_max_differences((2 << bands) - 1)
    segments = RaggedArray.ranges(band_max_diffs * 4 // 3 + 8)
    high_bits = (sets.values >> np.uint64(32)).view(np.int64)
    segment_ids = sets.spread(segments.offsets[:-1]) + (
        high_bits * sets.spread(segments.sizes) >> 32
    )
    contents = RaggedArray.of_sizes(
        sets.values, np.bincount(segment_ids, minlength=len(segments.values))
    )

    inverted_sizes = 255 - np.minimum(contents.sizes, 255)
    ranked = np.sort(
        segments.owners << 40 | inverted_sizes << 32 | np.arange(len(contents))
    )
    key_counts = np.minimum(get_max_differences(sets.sizes), band_max_diffs) + 1
    positions = RaggedArray.ranges(key_counts, segments.offsets[:-1])
    top_segments = ranked[positions.values] & 0xFFFFFFFF
    hashes = mix(
        contents.sums(sets.values)[top_segments] + mix(segments.values[top_segments])
    )
    return RaggedArray(
        hashes.view(np.int64) & ~BAND_MASK | positions.spread(bands), positions.offsets
    )


def spanning_links(tile: pa.RecordBatch, threshold: Fraction) -> dict[str, np.ndarray]:
    """Cluster a tile's similar sets and link each `id` to `root`, the lowest id in its component.

    A pair is similar if it passes the bitmap filter and, when the tile has a `shingles` column, the
    exact intersection check. Pairs that are already in the same component are skipped.
    """
    ids = tile["id"].to_numpy()
    sizes = tile["size"].to_numpy()
    bitmaps = _fold_bitmaps(RaggedArray.of_bytes(tile["bitmap"]).view(np.uint64))
    is_exact = "shingles" in tile.schema.names
    sets = RaggedArray.of_bytes(tile["shingles"]).view(np.uint64) if is_exact else None
    overlap_ratio = threshold / (1 + threshold)
    roots = np.arange(len(ids))
    is_pending = get_bool_mask(tile, "is_right")
    for row in np.flatnonzero(get_bool_mask(tile, "is_left")).tolist():
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (roots != roots[row]))
        if not len(candidates):
            continue
        size_sums = sizes[candidates] + sizes[row]
        min_overlaps = -(
            -size_sums * overlap_ratio.numerator // overlap_ratio.denominator
        )
        diff_bits = np.bitwise_count(
            bitmaps.take(candidates, axis=1) ^ bitmaps[:, row, None]
        )
        max_overlaps = (size_sums - diff_bits.sum(axis=0, dtype=np.int64)) // 2
        may_match = (
            np.minimum(max_overlaps, np.minimum(sizes[candidates], sizes[row]))
            >= min_overlaps
        )
        candidates = candidates[may_match]
        min_overlaps = min_overlaps[may_match]
        while len(candidates):
            candidate = candidates[0]
            min_overlap = min_overlaps[0]
            candidates = candidates[1:]
            min_overlaps = min_overlaps[1:]
            if (
                not is_exact
                or intersection_size(sets[row], sets[candidate]) >= min_overlap
            ):
                new_root, old_root = sorted((roots[row], roots[candidate]))
                roots[roots == old_root] = new_root
                is_unmerged = roots[candidates] != new_root
                candidates = candidates[is_unmerged]
                min_overlaps = min_overlaps[is_unmerged]
    linked_rows = np.flatnonzero(roots != np.arange(len(ids)))
    band, anchor = (field.to_numpy()[linked_rows] for field in tile["block"].flatten())
    return {
        "band": band,
        "anchor": anchor,
        "id": ids[linked_rows],
        "root": ids[roots[linked_rows]],
        "reaches_lowest": roots[linked_rows] == 0,
    }


def _fold_bitmaps(bitmaps: RaggedArray) -> np.ndarray:
    """XOR-fold the bitmaps to the narrowest width and return them as the columns of a matrix."""
    width = bitmaps.sizes.min()
    folded = np.bitwise_xor.reduceat(
        bitmaps.values.reshape(-1, width), bitmaps.offsets[:-1] // width
    )
    return np.ascontiguousarray(folded.T)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the values in both arrays. `left` must be distinct, `right` sorted and non-empty."""
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )
