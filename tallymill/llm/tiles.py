"""Blocking for similarity search, with candidate rows partitioned into tiles of bounded size.

Rows that share a key form a *block*. A block that is too large for one task is split into groups,
and each pair of groups is a *tile*. Rows are compared within tasks, so candidate pairs are never
materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallymill.operators.skew import SKEW_SAMPLE_FRACTION, find_skewed_keys, spread_join
from tallymill.sources.scratch import Scratch

TILES_PER_BATCH = 256

TileComparator = Callable[[pa.RecordBatch], dict[str, np.ndarray]]


def find_shared_keys(keyed_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Explode (`id`, `keys`) rows to (`id`, `key`, `anchor`), keeping keys that may be shared.

    An anchor is a low id that represents the key. Similar rows share many keys but few anchors, so
    blocking by anchor co-locates the same rows as blocking by key, with far less duplication.
    """

    def explode_keys(df: DataFrame) -> DataFrame:
        return df.select("id", explode("keys").alias("key"))

    sample_df = explode_keys(keyed_df.sample(SKEW_SAMPLE_FRACTION, seed=0))
    skewed_keys = scratch.save(
        find_skewed_keys(sample_df, "key", F.min("id").alias("anchor")).drop("_salts")
    )
    # Skewed keys already have an anchor, so their rows need not share a window partition.
    key_window = Window.partitionBy("key", when(col("anchor").isNotNull(), col("id")))
    min_shared_id = when(count("*").over(key_window) > 1, F.min("id").over(key_window))
    anchored_df = explode_keys(keyed_df).join(broadcast(skewed_keys), "key", "left")
    return anchored_df.withColumn("anchor", coalesce("anchor", min_shared_id)).dropna(
        subset="anchor"
    )


def build_star_tiles(
    members: DataFrame, max_group_size: Column, scratch: Scratch
) -> DataFrame | None:
    """Build tiles that pair the lowest id of each oversized block with all its other members.

    Returns None if no block is oversized. `members` has `block` and `id` columns, and
    `max_group_size` computes the number of rows per group from `block`.
    """
    block_stats = members.groupBy("block").agg(
        ceil(count("*") / max_group_size).alias("groups"), F.min("id").alias("centre")
    )
    large_blocks = scratch.save(block_stats.filter("groups > 1"))
    if large_blocks.isEmpty():
        return None
    all_groups = sequence(lit(0), col("groups") - 1)
    groups = when(expr("id = centre"), all_groups).otherwise(
        array(_hash_bucket("groups"))
    )
    joined_df = spread_join(members, large_blocks, "block", spread_by="id")
    tiled_df = joined_df.select(*members.columns, explode(groups).alias("group"))
    return tiled_df.withColumn("partners", array("group"))


def build_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, for use when `build_star_tiles` finds no oversized block."""
    return members.withColumns({"group": lit(0), "partners": lit([0])})


def build_all_pairs_tiles(
    members: DataFrame,
    max_group_size: Column,
    scratch: Scratch,
    settled: Column | None = None,
) -> DataFrame:
    """Assign each member a `group` and `partners` so every pair in a block is compared once.

    The exception is pairs of `settled` members in an oversized block. These members go into
    separate groups that are not compared with each other.
    """
    settled = lit(False) if settled is None else settled
    block_stats = members.groupBy("block").agg(
        (count("*") > max_group_size).alias("is_large"),
        greatest(ceil(count_if(~settled) / max_group_size), lit(1)).alias("open"),
        ceil(count_if(settled) / max_group_size).alias("closed"),
    )
    large_blocks = scratch.save(block_stats.filter("is_large").drop("is_large"))
    joined_df = spread_join(members, large_blocks, "block", "left", spread_by="id")
    in_closed_group = settled & (col("closed") > 0)
    group = when(in_closed_group, col("open") + _hash_bucket("closed")).otherwise(
        _hash_bucket("open")
    )
    num_partners = col("open") + when(in_closed_group, 0).otherwise(col("closed"))
    return joined_df.fillna({"open": 1, "closed": 0}).select(
        *members.columns,
        group.alias("group"),
        sequence(lit(0), num_partners - 1).alias("partners"),
    )


def _hash_bucket(num_buckets_col: str) -> Column:
    return pmod(xxhash64("id"), col(num_buckets_col))


def compare_tiles(
    tiled_df: DataFrame, comparator: TileComparator, schema: str
) -> DataFrame:
    """Apply `comparator` to each tile's rows, sorted by `id`, and return its output columns.

    In a single-group tile, `is_left` and `is_right` are true for every row. In a two-group tile
    they identify the row's group, and only cross-group pairs belong to the tile.
    """
    tile_key = struct(
        "block",
        least("group", "partner").alias("left"),
        greatest("group", "partner").alias("right"),
    )
    sorted_df = (
        tiled_df.withColumn("partner", explode("partners"))
        .withColumns(
            {
                "tile": tile_key,
                "is_left": col("group") <= col("partner"),
                "is_right": col("group") >= col("partner"),
            }
        )
        .withColumn(
            "opens", row_number().over(Window.partitionBy("tile").orderBy("id")) == 1
        )
        .sortWithinPartitions("tile", "id")
        .drop("tile", "group", "partner", "partners")
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batched(
            map(comparator, _rebatch_by_tile(batches)), TILES_PER_BATCH
        ):
            yield pa.record_batch(
                {
                    name: np.concatenate([result[name] for result in results])
                    for name in results[0]
                }
            )

    return sorted_df.mapInArrow(compare_partition, schema)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per tile by splitting at tile boundaries; much cheaper than a grouped map."""
    parts: list[pa.RecordBatch] = []
    for batch in batches:
        start = 0
        for boundary in np.flatnonzero(get_bool_mask(batch, "opens")).tolist():
            if boundary > start:
                parts.append(batch.slice(start, boundary - start))
            if parts:
                yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)
            parts, start = [], boundary
        parts.append(batch.slice(start))
    if parts:
        yield pa.concat_batches(parts)


def get_bool_mask(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].to_numpy(zero_copy_only=False)
