"""Near-duplicate embedding detection using Euclidean p-stable LSH and exact cosine verification.

For unit vectors, a cosine threshold is equivalent to a Euclidean distance. Each hash table
quantises several Gaussian projections of a vector, so nearby vectors often share a bucket and
distant ones rarely do.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    expr,
    forall,
    lit,
    max_by,
    size,
    struct,
    when,
    xxhash64,
)

from tallymill.graph.components import connected_components
from tallymill.llm.ragged import RaggedArray
from tallymill.llm.tiles import (
    build_block_tiles,
    compare_tiles,
    build_all_pairs_tiles,
    get_bool_mask,
    find_shared_keys,
    build_star_tiles,
)
from tallymill.llm.words import mix
from tallymill.operators.lookup import with_group_totals
from tallymill.operators.skew import spread_join
from tallymill.sources.scratch import Scratch, materialize

GROUP_ROWS = 1_024
HASHED_AT_ONCE = 512

LINKS = "id long, links long, root long"
CORES = "id long, copies long, core long"

# Quantisation cell width, as a multiple of the distance equivalent to the cosine threshold.
CELL_WIDTH = 5.0
# Target expected number of false positive collisions per vector in each hash table.
STRANGERS_PER_BUCKET = 0.005


@dataclass(frozen=True)
class HashFamily:
    """LSH family of `tables` hash tables, each with `projections` quantised to cells of `width`."""

    width: float
    projections: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls, num_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> HashFamily:
        """Choose parameters that keep buckets sparse and meet `miss_rate` for `num_vectors`."""
        distance = max(math.sqrt(2 - 2 * threshold), 1e-3)
        width = CELL_WIDTH * distance
        p_near, p_far = (
            _collision_probability(width / d) for d in (distance, math.sqrt(2))
        )
        projections = math.ceil(
            math.log(STRANGERS_PER_BUCKET / max(num_vectors, 1), p_far)
        )
        tables = math.ceil(math.log(miss_rate) / math.log1p(-(p_near**projections)))
        return cls(width, projections, tables, seed)

    def buckets(self, embeddings: pa.Array, scopes: pa.Array) -> pa.Array:
        """Return each vector's bucket key in every table. Different `scopes` get different keys."""
        vectors = RaggedArray.of_lists(embeddings)
        scope_hashes = scopes.to_numpy()
        keys = np.empty((len(vectors), self.tables), np.int64)
        for dim in np.unique(vectors.sizes).tolist():
            rng = np.random.default_rng([self.seed, dim])
            directions = rng.standard_normal((dim, self.tables * self.projections))
            shifts = rng.random(self.tables * self.projections)
            multipliers = rng.integers(1 << 63, size=(self.tables, self.projections))
            dim_rows = np.flatnonzero(vectors.sizes == dim)
            for rows in np.array_split(
                dim_rows, math.ceil(len(dim_rows) / HASHED_AT_ONCE)
            ):
                projected = _normalize_rows(vectors.take(rows)) @ directions
                cells = np.floor(projected / self.width + shifts).astype(np.int64)
                keys[rows] = (cells.reshape(-1, *multipliers.shape) * multipliers).sum(
                    axis=2
                )
        keys += mix(scope_hashes[:, None] + np.arange(self.tables)).view(np.int64)
        return RaggedArray(
            keys.ravel(), np.arange(len(keys) + 1) * self.tables
        ).to_lists()


def _collision_probability(ratio: float) -> float:
    """Return the collision probability of one projection, given `ratio` = cell width / distance."""
    correction = math.sqrt(2 / math.pi) / ratio * -math.expm1(-(ratio**2) / 2)
    return math.erf(ratio / math.sqrt(2)) - correction


def cluster_embeddings(
    vectors: DataFrame, threshold: float = 0.93, miss_rate: float = 0.005, seed: int = 0
) -> DataFrame:
    """Cluster near-duplicates and return `vec_id`, `n_links`, `component_id` and `kept` per row.

    `component_id` is the lowest id in the row's connected component, and `kept` marks that id.
    Two embeddings are linked only if they have the same `label` and dimension and their cosine
    similarity, in double precision, is at least `threshold`. The false negative rate is `miss_rate`
    at the threshold and far lower for closer pairs. A row has no links if its id, label or
    embedding is null, or if the embedding is zero or has a null or non-finite element. Duplicate
    rows count as copies of each other, and each one appears in the result.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    rows = vectors.select(
        col("vec_id").cast("long").alias("id"),
        "label",
        "embedding",
        _embedding_digest().alias("digest"),
    )
    with Scratch(vectors.sparkSession, "embeddings") as scratch:
        distinct_vectors = scratch.save(
            rows.dropna(subset="digest")
            .groupBy("digest", "label", "embedding")
            .agg(F.min("id").alias("id"), count("*").alias("copies"))
        )
        max_label_count = (
            distinct_vectors.groupBy("label").count().agg(F.max("count")).first()[0]
            or 0
        )
        family = HashFamily.tuned(max_label_count, threshold, miss_rate, seed)
        edges = scratch.save(
            _find_similarity_edges(
                _assign_blocks(distinct_vectors, family, scratch), threshold, scratch
            )
        )
        components = connected_components(
            edges.selectExpr("id AS a", "root AS b"), scratch
        )
        digest_components = (
            distinct_vectors.join(
                edges.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
            )
            .join(components.selectExpr("node AS id", "component"), "id", "left")
            .selectExpr(
                "digest",
                "copies - 1 + coalesce(links, 0) AS links",
                "coalesce(component, id) AS component",
            )
        )
        clustered = spread_join(
            rows.select("id", "digest"),
            digest_components,
            "digest",
            "left",
            spread_by="id",
        )
        result = clustered.selectExpr(
            "id AS vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(component, id) AS component_id",
            "id <=> coalesce(component, id) AS kept",
        )
        return materialize(result)


def _embedding_digest() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if the row can't be linked."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    hashes = (
        xxhash64(lit(half), "label", "embedding").alias(half)
        for half in ("high", "low")
    )
    return when(has_id_and_label & is_finite & is_nonzero, struct(*hashes))


def _assign_blocks(
    distinct_vectors: DataFrame, family: HashFamily, scratch: Scratch
) -> DataFrame:
    """Assign each vector to the `block` of each shared bucket; `earlier` has its lower anchors."""

    def compute_buckets(embeddings: pa.Array, scopes: pa.Array) -> pa.Array:
        return family.buckets(embeddings, scopes)

    scoped = distinct_vectors.withColumn(
        "scope", struct("label", size("embedding").alias("size"))
    )
    keys = arrow_udf(compute_buckets, "array<long>")("embedding", xxhash64("scope"))
    keyed = scratch.save(scoped.select("id", keys.alias("keys")))
    preceding_window = (
        Window.partitionBy("id")
        .orderBy("anchor")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    members = (
        find_shared_keys(keyed, scratch)
        .select("id", "anchor")
        .distinct()
        .withColumn("earlier", collect_list("anchor").over(preceding_window))
        .join(scoped, "id")
        .selectExpr(
            "struct(anchor, scope) AS block", "id", "earlier", "embedding", "copies"
        )
    )
    return scratch.save(members)


def _find_similarity_edges(
    members: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return edges from each vector to a connected `root`, with partial counts of its `links`.

    Vectors within half the threshold angle of one centre form a clique, called a *core*. Its links
    are counted without pairwise comparison, so the cost of a large, dense cluster is linear.
    """
    capacity = lit(GROUP_ROWS)

    def find_tile_edges(tiles: DataFrame) -> DataFrame:
        return compare_tiles(
            tiles, partial(_compare_cosine_tile, threshold=threshold), LINKS
        )

    if (
        star_tiles := build_star_tiles(
            members.filter("size(earlier) = 0"), capacity, scratch
        )
    ) is None:
        return find_tile_edges(build_block_tiles(members.withColumn("core", col("id"))))

    core_members = compare_tiles(
        star_tiles, partial(_find_core_members, threshold=threshold), CORES
    )
    cores = scratch.save(core_members.distinct())
    with_core = members.join(cores.drop("copies"), "id", "left")
    with_core = scratch.save(with_core.withColumn("core", coalesce("core", "id")))
    oversized_cores = (
        with_core.groupBy("block", "core").count().filter(col("count") > GROUP_ROWS)
    )
    largest_cores = scratch.save(
        oversized_cores.groupBy("block").agg(max_by("core", "count").alias("largest"))
    )
    with_largest_core = spread_join(
        with_core, largest_cores, "block", "left", spread_by="id"
    )
    core_totals = with_group_totals(
        cores, "core", spread_by="id", total=(F.sum, "copies")
    )
    core_edges = core_totals.selectExpr("id", "total - copies AS links", "core AS root")
    remaining_tiles = build_all_pairs_tiles(
        with_largest_core, capacity, scratch, settled=expr("core <=> largest")
    )
    return core_edges.unionByName(find_tile_edges(remaining_tiles))


def _normalize_rows(vectors: RaggedArray) -> np.ndarray:
    """L2-normalize same-dimension vectors into matrix rows, scaling first to avoid overflow."""
    matrix = vectors.values.reshape(len(vectors), -1).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _find_core_members(tile: pa.RecordBatch, threshold: float) -> dict[str, np.ndarray]:
    """Return the rows within half the threshold angle of the first row, with a rounding margin."""
    ids = tile["id"].to_numpy()
    unit_vectors = _normalize_rows(RaggedArray.of_lists(tile["embedding"]))
    in_core = unit_vectors @ unit_vectors[0] >= math.sqrt((1 + threshold) / 2) + 1e-9
    copies = tile["copies"].to_numpy()[in_core]
    return {"id": ids[in_core], "copies": copies, "core": np.full(len(copies), ids[0])}


def _compare_cosine_tile(
    tile: pa.RecordBatch, threshold: float
) -> dict[str, np.ndarray]:
    """Link a tile's vectors by cosine similarity. A pair counts only in its lowest-anchor block."""
    ids = tile["id"].to_numpy()
    unit_vectors = _normalize_rows(RaggedArray.of_lists(tile["embedding"]))
    left, right = (
        np.flatnonzero(get_bool_mask(tile, side)) for side in ("is_left", "is_right")
    )
    adjacency = np.zeros((len(ids), len(ids)), bool)
    adjacency[left[:, None], right] = (
        unit_vectors[left] @ unit_vectors[right].T >= threshold
    )
    cores = tile["core"].to_numpy()
    adjacency = (adjacency | adjacency.T) & (cores[:, None] != cores)
    if not adjacency.any():
        return dict.fromkeys(("id", "links", "root"), ids[:0])

    earlier_anchors = RaggedArray.of_lists(tile["earlier"])
    anchors, anchor_counts = np.unique(earlier_anchors.values, return_counts=True)
    anchor_rows = earlier_anchors.owners
    for anchor in anchors[anchor_counts > 1]:
        already_compared = anchor_rows[earlier_anchors.values == anchor]
        adjacency[already_compared[:, None], already_compared] = False
    rows = np.flatnonzero(adjacency.any(axis=1))
    link_counts = adjacency[rows] @ tile["copies"].to_numpy()
    return {
        "id": ids[rows],
        "links": link_counts,
        "root": ids[_label_components(adjacency)[rows]],
    }


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest index in its component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
