"""Helpers for measuring how many ledger rows a job reads and how many bytes it shuffles."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path
from random import Random
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

from tests.support.rows import at, make_transfer

LARGE_LEDGER_ROWS = 24_000
DETAIL_BYTES = 400
LARGE_LEDGER_BYTES = LARGE_LEDGER_ROWS * DETAIL_BYTES


def generate_large_ledger() -> list[dict]:
    """Generate two dates of synthetic transfers, with random `tx_details` dominating their size."""
    rng = Random(0)
    return [
        make_transfer(
            "spend", "u", "w", 1, at(days=2 * n // LARGE_LEDGER_ROWS), tx_hash=f"t{n}"
        )
        | {"tx_details": rng.randbytes(DETAIL_BYTES // 2).hex()}
        for n in range(LARGE_LEDGER_ROWS)
    ]


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the number of rows its tasks read from files, per Spark's event log."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            job()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_text().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the total size of the new shuffle files it leaves in a local session."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            f
            for local_dir in local_dirs
            for f in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        ):
            try:
                sizes[file] = file.stat().st_size
            except FileNotFoundError:
                continue
        return sizes

    sizes_before = get_shuffle_file_sizes()
    job()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in sizes_before
    )
