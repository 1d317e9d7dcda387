"""Add per-key aggregates to a large DataFrame whose keys may be skewed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

NUM_SALT_BUCKETS = 4_096


def with_group_totals(
    df: DataFrame,
    key: str,
    *,
    spread_by: str,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like a window but salted to split a group across tasks.

    Each keyword maps an output column to an aggregate function (`sum`, `min` or `max`) and its
    input. Rows with a null `key` are dropped.
    """
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), NUM_SALT_BUCKETS))
    partial_totals = salted_df.groupBy(key, "_salt").agg(
        *(
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        )
    )
    key_window = Window.partitionBy(key)
    total_columns = {
        name: agg_func(name).over(key_window)
        for name, (agg_func, _) in aggregations.items()
    }
    return salted_df.join(
        partial_totals.withColumns(total_columns), [key, "_salt"]
    ).drop("_salt")
