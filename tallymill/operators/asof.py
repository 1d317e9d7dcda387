"""An as-of join that tolerates skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, bool_or, col, lit, struct

from tallymill.functions.dates import MICROS_PER_HOUR, time_bucket
from tallymill.functions.ledger import all_not_null
from tallymill.functions.windows import preceding_rows_window, cumulative_window
from tallymill.operators.sets import union_by_name
from tallymill.sources.scratch import materialize


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    output_col: str,
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Add the struct `output_col`: the latest event with matching `keys` at or before `time`.

    The struct has the event's `time` and other non-key columns, which also break ties; it is null
    if no event matches. Row-event pairs are never generated. Instead, each key's timeline is split
    into time buckets that are forward-filled independently, each seeded with the latest event from
    earlier buckets.
    """
    value_cols = [column for column in events.columns if column not in (*keys, "time")]
    event_structs = events.select(
        *keys, "time", struct("time", *value_cols).alias(output_col)
    )
    unioned = materialize(
        union_by_name(df.withColumn("_is_row", lit(True)), event_structs)
    )
    timeline = unioned.withColumn("_slot", time_bucket("time", bucket_micros))
    seed_events = (
        timeline.groupBy(*keys, "_slot")
        .agg(F.max(output_col).alias(output_col), bool_or("_is_row").alias("_has_rows"))
        .withColumn(
            output_col, F.max(output_col).over(preceding_rows_window(keys, "_slot"))
        )
        .filter(col("_has_rows") & all_not_null(output_col))
        .drop("_has_rows")
    )
    window = cumulative_window(
        [*keys, "_slot"], asc_nulls_first("time"), asc_nulls_first("_is_row")
    )
    return (
        union_by_name(timeline, seed_events)
        .withColumn(output_col, F.max(output_col).over(window))
        .filter("_is_row")
        .select(*df.columns, output_col)
    )
