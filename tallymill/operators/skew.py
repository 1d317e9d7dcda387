"""Skew-aware shuffle joins that salt only the skewed keys to spread them across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
)

from tallymill.operators.screening import prefilter_by_keys
from tallymill.session import get_shuffle_partitions
from tallymill.sources.scratch import materialize
from tallymill.sources.sizes import fits_broadcast_limit

# A key is skewed if its row count exceeds the average shuffle partition's divided by this number.
SLICES_PER_PARTITION = 4

# Large enough to detect skewed keys in a very large table. Affects the plan, never the result.
SKEW_SAMPLE_FRACTION = 0.02


def find_skewed_keys(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return the skewed keys in `rows` and the number of salt buckets (`_salts`) each one needs.

    There are always fewer skewed keys than `SLICES_PER_PARTITION` times the number of shuffle
    partitions, so the result can be broadcast.
    """
    num_slices = SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    total_rows = rows.select(count("*")).scalar()
    key_counts = rows.groupBy(key).agg(count("*").alias("_salts"), *aggregates)
    num_salts = ceil(try_divide(col("_salts") * num_slices, total_rows)).cast("int")
    return (
        key_counts.filter("_salts > 1")
        .withColumn("_salts", num_salts)
        .filter("_salts > 1")
    )


def add_salt(
    rows: DataFrame, skewed_keys: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Add `_salt`: a hash bucket of the `spread_by` column for skewed keys, and 0 otherwise."""
    salt = pmod(F.hash(spread_by), coalesce("_salts", lit(1)))
    return (
        rows.join(broadcast(skewed_keys), key, "left")
        .withColumn("_salt", salt)
        .drop("_salts")
    )


def replicate_by_salt(lookup: DataFrame, skewed_keys: DataFrame, key: str) -> DataFrame:
    """Replicate each row for every `_salt` that `add_salt` can assign to its key."""
    salts = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
    return (
        lookup.join(broadcast(skewed_keys), key, "left")
        .withColumn("_salt", salts)
        .drop("_salts")
    )


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    sample: float = 1.0,
    keys_from: DataFrame | None = None,
    screen: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join of two large tables, salting skewed keys in `rows`.

    A lookup within the session's broadcast limit is broadcast. Otherwise skew is detected by
    counting the keys in a `sample` of `rows`, so `rows` should be a scan with all filters applied.
    If it is more expensive to compute, pass the scan its keys come from as `keys_from`. Set `screen`
    for an inner or semi join in which most rows have no match, to drop them before the shuffle.
    """
    if screen and how not in ("inner", "left_semi"):
        raise ValueError(f"a {how} join needs the rows that screening leaves out")
    if fits_broadcast_limit(lookup):
        return rows.join(broadcast(lookup), key, how)
    if screen:
        rows = prefilter_by_keys(rows, lookup, key)
    key_source = rows if keys_from is None else keys_from
    skewed_keys = find_skewed_keys(key_source.select(key).sample(sample, seed=0), key)
    if sample < 1:
        # Both sides of the join must use skewed keys from exactly the same sample.
        skewed_keys = materialize(skewed_keys)
    salted_df = add_salt(rows, skewed_keys, key, spread_by)
    return salted_df.join(
        replicate_by_salt(lookup, skewed_keys, key), [key, "_salt"], how
    ).drop("_salt")
