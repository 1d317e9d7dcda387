"""Deduplicate transfers that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, unhex, xxhash64

from tallymill.operators.screening import split_by_key_filter
from tallymill.sources import schemas
from tallymill.sources.scratch import materialize


def transfer_fingerprint() -> Column:
    """Return a SHA-256 hash of every transfer column except `loaded_at`.

    Duplicates can then be found by shuffling 32 bytes instead of rows with kilobytes of free text.
    """
    # Adding 0 normalizes -0.0 to 0.0.
    canonical_exprs = {
        "time": "unix_micros(time)",
        "date": "unix_date(date)",
        "amount": "amount + 0D",
    }
    string_exprs = [
        f"CAST({canonical_exprs.get(name, name)} AS STRING)"
        for name in schemas.TRANSFERS.names
        if name != "loaded_at"
    ]
    # Length-prefix each value so that its contents can't be mistaken for a separator or a null.
    prefixed_fields = ", ".join(
        f"coalesce(octet_length({expr}), -1), {expr}" for expr in string_exprs
    )
    return unhex(sha2(F.expr(f"concat_ws(':', {prefixed_fields})"), 256))


def deduplicate_transfers(transfers: DataFrame) -> DataFrame:
    """Return the earliest loaded row of each transfer, with its `fingerprint`.

    A 64-bit hash of the payment identifies candidate duplicates. Only those rows are shuffled and
    compared in full; the rest skip the shuffle. `transfers` is read several times.
    """
    payment_hash = xxhash64(
        "tx_hash", "time", "source", "destination", col("amount") + 0.0
    )
    hashed_df = transfers.withColumn("_payment", payment_hash)
    duplicate_hashes = (
        hashed_df.groupBy("_payment").count().filter("count > 1").select("_payment")
    )
    candidates_df, unique_df = split_by_key_filter(
        hashed_df, materialize(duplicate_hashes), "_payment"
    )
    earliest_df = (
        _keep_earliest_per_fingerprint(candidates_df.drop("_payment"))
        .drop("fingerprint")
        .hint("rebalance", "date")
    )
    deduplicated_df = unique_df.drop("_payment").unionByName(materialize(earliest_df))
    return deduplicated_df.withColumn("fingerprint", transfer_fingerprint())


def _keep_earliest_per_fingerprint(transfers: DataFrame) -> DataFrame:
    # Spark also applies the row_number limit before the shuffle, so duplicates are dropped early.
    row_number = F.row_number().over(
        Window.partitionBy("fingerprint").orderBy("loaded_at")
    )
    return (
        transfers.withColumn("fingerprint", transfer_fingerprint())
        .withColumn("delivery", row_number)
        .filter(col("delivery") == 1)
        .drop("delivery")
    )
