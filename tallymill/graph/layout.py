"""Pre-partitioned edges that iterative graph jobs can join repeatedly without reshuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.operators.skew import find_skewed_keys, replicate_by_salt, add_salt
from tallymill.session import get_shuffle_partitions
from tallymill.sources.scratch import Scratch


class PartitionedEdges:
    """Cached edges, partitioned and sorted by the `start` join key, with skewed keys salted.

    Use as a context manager. The cache is backed by a scratch table, from which Spark recomputes
    partitions after executor loss.
    """

    def __init__(self, edges: DataFrame, start: str, end: str) -> None:
        spark = edges.sparkSession
        self._start = start
        self._scratch = Scratch(spark, "edges")
        saved_edges_df = self._scratch.save(edges)
        self._hubs = self._scratch.save(find_skewed_keys(saved_edges_df, start))
        self.edges = (
            add_salt(saved_edges_df, self._hubs, start, spread_by=end)
            .repartition(get_shuffle_partitions(spark), start, "_salt")
            .sortWithinPartitions(start, "_salt")
            .persist()
        )

    def __enter__(self) -> PartitionedEdges:
        return self

    def __exit__(self, *_: object) -> None:
        self.edges.unpersist()
        self._scratch.release()

    def join(self, values_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the edges to `values_df` on the `start` column. Only `values_df` is shuffled."""
        replicated_df = replicate_by_salt(values_df, self._hubs, self._start)
        return self.edges.join(replicated_df, [self._start, "_salt"], how).drop("_salt")
