"""DataFrame size estimates from file-based optimizer statistics, without running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def fits_broadcast_limit(df: DataFrame) -> bool:
    """The optimizer's size for `table` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold_bytes = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold_bytes
    )
