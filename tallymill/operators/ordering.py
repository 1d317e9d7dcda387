"""Row numbers and running sums over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, spark_partition_id

from tallymill.functions.money import zero_if_null
from tallymill.functions.windows import preceding_rows_window, cumulative_window
from tallymill.sources.scratch import materialize


def with_running_sums(
    df: DataFrame,
    sum_exprs: Mapping[str, Column],
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum of each non-null expression in `sum_exprs`, per `within` group.

    Rows are range-partitioned evenly, regardless of group boundaries. Each partition is summed
    independently, then offset by the group's total from earlier partitions. The `within` columns
    must not be null.
    """
    group_cols = list(within) or ["_group"]
    partition_keys = [*group_cols, "_slice"]
    # The input partition ID breaks ties, so that even a run of identical rows can be split.
    # Range boundaries are sampled, so materialize the result to keep both reads consistent.
    partitioned_df = materialize(
        df.withColumns({"_group": lit(0), "_slice": spark_partition_id()})
        .repartitionByRange(*within, *order, "_slice")
        .withColumn("_slice", spark_partition_id())
    )
    offset_cols = {name: f"_{name}_before" for name in sum_exprs}
    partition_totals = partitioned_df.groupBy(*partition_keys).agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    offsets = partition_totals.select(
        *partition_keys,
        *(
            F.sum(name)
            .over(preceding_rows_window(group_cols, "_slice"))
            .alias(offset_cols[name])
            for name in sum_exprs
        ),
    ).dropna()
    # Safe to broadcast: a partition continues at most one group from earlier partitions, so there
    # are fewer offsets than shuffle partitions.
    joined_df = partitioned_df.join(broadcast(offsets), partition_keys, "left")
    return joined_df.select(
        *df.columns,
        *(
            (
                F.sum(expr).over(cumulative_window(partition_keys, *order))
                + zero_if_null(offset_cols[name])
            ).alias(name)
            for name, expr in sum_exprs.items()
        ),
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col` with consecutive 1-based row numbers in `order`, per `within` group."""
    return with_running_sums(df, {output_col: lit(1)}, order, within)
