"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, survives executor loss, and gives the optimizer
accurate size statistics for choosing join strategies.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.files import ManagedFolder


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


class Scratch:
    """A temporary folder for intermediate tables.

    It is deleted on leaving the `with` block if used as a context manager, else on application exit.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = ManagedFolder(
            spark,
            f"{_get_shared_scratch_dir(spark)}/tallymill-{label}-{uuid.uuid4().hex}",
        )
        self.path = self._folder.path

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    def release(self) -> None:
        """Delete the folder and all tables saved in it."""
        self._folder.release()

    def save(self, rows: DataFrame) -> DataFrame:
        """Eagerly write `rows` to Parquet and return a DataFrame that reads the written files."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


_step_scratch: ContextVar[Scratch | None] = ContextVar("step_scratch", default=None)


@contextmanager
def releasing_tables(spark: SparkSession, label: str) -> Iterator[Scratch]:
    """Yield a `Scratch` that also stores the output of `materialize` calls within the block.

    Intended for steps of a long-running application that write their results before the block ends.
    """
    with Scratch(spark, label) as scratch:
        token = _step_scratch.set(scratch)
        try:
            yield scratch
        finally:
            _step_scratch.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage so that multiple consumers can reuse the result.

    The data is kept until the enclosing `releasing_tables` block, if any, or the application exits.
    """
    return (_step_scratch.get() or Scratch(rows.sparkSession, "table")).save(rows)


def resolve_output_root(spark: SparkSession, root: str | None) -> str:
    """Return `root` if given, otherwise a temporary folder that is deleted on application exit."""
    return root or Scratch(spark, "run").path
