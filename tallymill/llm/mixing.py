"""Mix sources to target weights using balanced sampling (the cube method).

A source's target divided by its size is the expected number of copies of each of its documents.
Every document gets the integer part, and the fractional part is an inclusion probability. The
*flight phase* runs a random walk on these probabilities in the null space of two balancing
constraints, the source's word count and document count, until all but a few are 0 or 1 (Deville
and Tillé, Biometrika 2004). The *landing phase* rounds the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    floor,
    get,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallymill.llm.tasks import join_texts
from tallymill.operators.ordering import with_row_number
from tallymill.operators.sets import union_by_name
from tallymill.operators.skew import spread_join
from tallymill.sources.scratch import Scratch, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BLOCK_ROWS = 512
LANDING_ROWS = 12
BLOCKS_MERGED = BLOCK_ROWS // LANDING_ROWS
EPSILON = 1e-9


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to each distinct `source` in code point order, nulls last."""
    sources_df = docs.select("source").distinct()
    ranked_df = with_row_number(sources_df, "place", [col("source").asc_nulls_last()])
    weight = get(
        lit([float(weight) for weight in weights]), (col("place") - 1) % len(weights)
    )
    return ranked_df.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's number of `copies` in the mix and the resulting word count, `taken`.

    The word budget, `volume` times the total word count, is split across sources by `weight`. Each
    `target` is capped at `max_copies` times the `source_size`, and the excess is redistributed.
    A null source is treated like any other, and sources without a positive weight contribute
    nothing. A null text has `size` 0. Rows with the same `doc_id` (including null) and `source`
    count as one document. The result depends on `seed` but not on partitioning.
    """
    # Wrap the join key in a struct to make the joins null-safe.
    stratum = struct("source").alias("stratum")
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
    with Scratch(docs.sparkSession, "mix") as scratch:
        sizes_df = scratch.save(
            docs.groupBy("doc_id", stratum).agg(F.sum(word_count).alias("size"))
        )
        weights_df = (
            weights.filter("weight > 0")
            .groupBy(stratum)
            .agg(F.sum("weight").alias("weight"))
        )
        sources_df = scratch.save(
            sizes_df.groupBy("stratum")
            .agg(
                F.sum("size").alias("source_size"),
                ceil(F.count("*") / BLOCK_ROWS).alias("blocks"),
            )
            .join(weights_df, "stratum", "left")
            .withColumn("weight", coalesce(col("weight").cast("double"), lit(0.0)))
        )
        targets_df = scratch.save(_with_source_targets(sources_df, volume, max_copies))
        fractional_df = spread_join(
            sizes_df, targets_df, "stratum", spread_by="doc_id"
        ).withColumns(
            {
                "copies": coalesce(try_divide("target", "source_size"), lit(0.0)),
                "block": pmod(xxhash64("doc_id"), col("blocks")),
            }
        )
        return materialize(
            _round_copies(fractional_df, seed, scratch).selectExpr(
                "doc_id",
                "size",
                "source_size",
                "target",
                "size * CAST(copies AS LONG) AS taken",
                "CAST(copies AS INT)",
                "stratum.source",
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs` according to its `copies` in `plan`."""
    keyed_df = docs.select(
        struct("doc_id", "source").alias("key"), struct("*").alias("row")
    )
    copies_df = plan.filter("copies > 0").select(
        struct("doc_id", "source").alias("key"), "copies"
    )
    return join_texts(keyed_df, copies_df, "key").select(
        inline(array_repeat("row", col("copies")))
    )


def _with_source_targets(
    sources_df: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Add each source's `target` word count by water-filling.

    The level (words per unit of weight) rises until uncapped sources absorb the remaining budget.
    """
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining = F.sum("source_size") * volume - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources_df.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level * (1 + 1e-14):
            return sources_df.withColumn("target", least(cap, weight * level)).drop(
                "weight"
            )
        level = next_level


def _round_copies(fractional_df: DataFrame, seed: int, scratch: Scratch) -> DataFrame:
    """Round `copies` to integers with the cube method.

    The flight phase runs per block within each source. Rows that are still fractional are merged
    into fewer blocks on each iteration, and the landing phase runs once a single block remains.
    """

    def round_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("draw", "ascending")])
        sizes = block["size"].to_numpy().astype(float)
        copies = block["copies"].to_numpy()
        rng = np.random.default_rng(abs(block["draw"][0].as_py()))
        probs = run_flight_phase(copies % 1, sizes, rng)
        if block["blocks"][0].as_py() == 1:
            probs = run_landing_phase(probs, sizes, rng)
        copies_index = block.schema.get_field_index("copies")
        return block.set_column(copies_index, "copies", [copies // 1 + probs])

    is_integer = col("copies") % 1 == 0
    rounded_dfs = []
    for iteration in count():
        seeded_df = fractional_df.withColumn(
            "draw", xxhash64("doc_id", lit(seed), lit(iteration))
        )
        blocks = seeded_df.groupBy("stratum", "block")
        updated_df = scratch.save(
            blocks.applyInArrow(round_block, seeded_df.schema.simpleString())
        )
        rounded_dfs.append(updated_df.filter(is_integer))
        fractional_df = updated_df.filter(~is_integer).withColumns(
            {
                "block": floor(col("block") / BLOCKS_MERGED),
                "blocks": ceil(col("blocks") / BLOCKS_MERGED),
            }
        )
        if fractional_df.isEmpty():
            return union_by_name(*rounded_dfs)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round inclusion probabilities to 0 or 1 until at most `LANDING_ROWS` are fractional.

    This preserves the word total, the document total and each probability's expected value. Every
    triple of documents has a direction that changes neither total, and steps forward or backward
    along it until one of its probabilities reaches 0 or 1. Earlier documents are processed first.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero(probs % 1)) > LANDING_ROWS:
        num_triples = min(len(undecided) // 3, len(undecided) - LANDING_ROWS)
        triples = undecided[: 3 * num_triples].reshape(-1, 3)
        direction, current = np.cross(sizes[triples], np.ones(3)), probs[triples]
        direction[~direction.any(axis=1)] = (1, -1, 0)
        slack = np.where(direction > 0, 1 - current, current)
        with np.errstate(divide="ignore"):
            max_forward, max_backward = (
                (gap / np.abs(direction)).min(axis=1) for gap in (slack, 1 - slack)
            )
        step = np.where(
            rng.random(num_triples) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        rounded = updated.round()
        probs[triples] = np.where(np.abs(updated - rounded) < EPSILON, rounded, updated)
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining probabilities by exhaustive search.

    Among outcomes within one document of the expected count, pick the closest in word count.
    """
    undecided = rng.permutation(np.flatnonzero(probs % 1))
    outcomes = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    errors = outcomes - probs[undecided]
    doc_errors = np.abs(errors.sum(axis=1))
    word_errors = np.abs(errors @ sizes[undecided])
    rounded = probs.copy()
    rounded[undecided] = outcomes[
        np.lexsort((doc_errors, word_errors, doc_errors > 1 + EPSILON))[0]
    ]
    return rounded
