"""Spark settings that force large-data execution plans on small test tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable shuffle partition coalescing and automatic broadcast joins."""
    for key, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in LARGE_DATA_SETTINGS:
            spark.conf.unset(key)
