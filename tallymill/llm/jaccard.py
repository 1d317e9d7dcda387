"""Exact Jaccard self-join of word shingle sets, using size-banded tiles of bitmap signatures.

1. Compute a size, digest, bitmap and band keys for each text, and deduplicate identical sets.
2. Group the sets that share a key within a size band into a block. Similar sets always share a
   key, so blocking loses no pairs and avoids quadratic growth in the number of tiles per band.
3. Compare bitmaps in tiles to get an upper bound on each overlap, and connect the candidate pairs.
4. Recompute shingles for the candidates only, and verify them in tiles with exact intersections.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    length,
    lit,
    min_by,
    sequence,
    struct,
)

from tallymill.graph.components import compute_component_labels, connected_components
from tallymill.llm.bitmaps import (
    BAND_MASK,
    SIGNATURE_SCHEMA,
    SHINGLE_SET_SCHEMA,
    signatures,
    spanning_links,
    serialize_shingle_sets,
)
from tallymill.llm.ragged import RaggedArray
from tallymill.llm.tasks import join_texts, apply_text_udf
from tallymill.llm.tiles import (
    build_block_tiles,
    compare_tiles,
    build_all_pairs_tiles,
    find_shared_keys,
    build_star_tiles,
)
from tallymill.llm.words import shingles, tokenize_on_whitespace
from tallymill.operators.skew import spread_join
from tallymill.session import freeing_shuffle_files
from tallymill.sources.scratch import Scratch, materialize

# Size limits for each of a tile's two groups. They are approximate, as rows are assigned by hash.
GROUP_ROWS = 4_096
GROUP_BYTES = 16 << 20

TILE_LINKS = "band long, anchor long, id long, root long, reaches_lowest boolean"


def cluster_by_jaccard(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the lowest id in its cluster.

    Two texts are linked if the Jaccard similarity of their distinct `width`-word shingles is at
    least `threshold`. Texts are split on ASCII whitespace with A-Z lowercased, and shingles are
    compared as 64-bit hashes. A text with fewer than `width` words is a single shingle. Wordless
    texts, null texts and rows with a null id have no links. Duplicate rows are preserved in the
    result, and an id shared by different texts may merge their clusters.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    spark = docs.sparkSession
    rational_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    signature = apply_text_udf(
        lambda batch: signatures(_build_shingle_sets(batch, width), rational_threshold),
        SIGNATURE_SCHEMA,
    )
    with Scratch(spark, "jaccard") as scratch, freeing_shuffle_files(spark):
        doc_signatures = scratch.save(
            texts.select("id", signature.alias("set")).select("id", "set.*")
        )
        valid_signatures = doc_signatures.filter("id IS NOT NULL AND size > 0")
        distinct_sets = scratch.save(
            valid_signatures.groupBy("digest", "size", "bitmap").agg(
                F.min("id").alias("id")
            )
        )
        candidates = _find_candidate_components(
            valid_signatures, distinct_sets, rational_threshold, scratch
        )
        components = _verified(candidates, texts, width, rational_threshold, scratch)
        digest_components = distinct_sets.join(components, "id", "left").select(
            "digest", coalesce("component", "id").alias("component")
        )
        clustered = spread_join(
            doc_signatures, digest_components, "digest", "left", spread_by="id"
        )
        component_id_expr = (
            "IF(id IS NULL, NULL, coalesce(component, id)) AS component_id"
        )
        return materialize(
            clustered.selectExpr(
                "id AS doc_id", "size AS n_shingles", component_id_expr
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document in each `cluster_by_jaccard` cluster, with all of its columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept.
    """
    clusters = cluster_by_jaccard(docs, width, threshold).dropna(subset="doc_id")
    keep_flags = clusters.groupBy("doc_id").agg(
        bool_or(col("doc_id") == col("component_id")).alias("stays"),
        count("*").alias("n"),
    )
    affected_ids = materialize(keep_flags.filter("NOT stays OR n > 1").drop("n"))
    deduplicated = join_texts(docs, affected_ids, "doc_id", "left_anti")
    if not (duplicate_ids := affected_ids.filter("stays")).isEmpty():
        first_row = min_by(struct("*"), struct("text")).alias("row")
        duplicate_rows = docs.join(duplicate_ids, "doc_id", "left_semi")
        deduplicated = deduplicated.unionByName(
            duplicate_rows.groupBy("doc_id").agg(first_row).select("row.*")
        )
    return deduplicated.select([f"`{name}`" for name in docs.columns])


def _build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    return shingles(tokenize_on_whitespace(texts), width).distinct()[0]


def _find_candidate_components(
    doc_signatures: DataFrame,
    distinct_sets: DataFrame,
    threshold: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Return the connected components of the candidate pairs that pass the bitmap filter."""
    block = struct(col("key").bitwiseAND(BAND_MASK).alias("band"), "anchor").alias(
        "block"
    )
    block_assignments = (
        find_shared_keys(doc_signatures, scratch).select(block, "id").distinct()
    )
    members = block_assignments.join(distinct_sets, "id", "left_semi")
    edges = _find_similarity_edges(
        members, distinct_sets.drop("digest"), _group_capacity(0.5), threshold, scratch
    )
    return compute_component_labels(edges, scratch).selectExpr(
        "node AS id", "label AS component"
    )


def _verified(
    candidates: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Split candidate components into the components connected by exact Jaccard similarity."""
    shingle_set = apply_text_udf(
        lambda batch: serialize_shingle_sets(_build_shingle_sets(batch, width)),
        SHINGLE_SET_SCHEMA,
    )
    candidate_sets = join_texts(texts, candidates, "id").select(
        "id", "component", shingle_set.alias("set")
    )
    sets = scratch.save(
        candidate_sets.select("id", "component", "set.*").distinct()
    ).filter("size > 0")
    min_match_size = ceil(col("size") * threshold.numerator / threshold.denominator)
    bands = sequence(
        *(length(F.bin(size)).cast("long") - 1 for size in (min_match_size, "size"))
    )
    members = sets.select(
        "id", col("component").alias("anchor"), explode(bands).alias("band")
    )
    blocks = members.select(struct("band", "anchor").alias("block"), "id")
    edges = _find_similarity_edges(
        blocks, sets.drop("component"), _group_capacity(8), threshold, scratch
    )
    return connected_components(edges, scratch).selectExpr("node AS id", "component")


def _group_capacity(bytes_per_shingle: float) -> Column:
    """Return the row limit per group, assuming the largest set size in the block's band."""
    max_rows_by_bytes = ceil(
        GROUP_BYTES / bytes_per_shingle / F.pow(2.0, col("block.band") + 1)
    )
    return least(max_rows_by_bytes, lit(GROUP_ROWS))


def _find_similarity_edges(
    members: DataFrame,
    sets: DataFrame,
    capacity: Column,
    threshold: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Return enough edges (`a`, `b`) to connect all similar members of each block.

    A large block is first compared against its lowest-id member. Members connected to it need no
    pairwise comparison with each other, so the cost of a large near-duplicate cluster is linear.
    """

    def find_tile_edges(tiles: DataFrame) -> DataFrame:
        compare = partial(spanning_links, threshold=threshold)
        return compare_tiles(tiles.join(sets, "id"), compare, TILE_LINKS)

    members = scratch.save(members)
    if (star_tiles := build_star_tiles(members, capacity, scratch)) is None:
        edges = find_tile_edges(build_block_tiles(members))
    else:
        star_edges = scratch.save(find_tile_edges(star_tiles))
        reachability = star_edges.selectExpr(
            "struct(band, anchor) AS block", "id", "reaches_lowest"
        )
        flagged_members = scratch.save(
            members.join(reachability, ["block", "id"], "left").fillna(False)
        )
        remaining_tiles = build_all_pairs_tiles(
            flagged_members, capacity, scratch, settled=col("reaches_lowest")
        )
        edges = star_edges.unionByName(find_tile_edges(remaining_tiles))
    return edges.selectExpr("id AS a", "root AS b")
