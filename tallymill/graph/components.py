"""Connected components of a graph with numeric or string node IDs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from tallymill.operators.lookup import with_group_totals
from tallymill.operators.skew import spread_join
from tallymill.sources.scratch import Scratch

LINKS_PER_CHUNK = 500_000

Batches = Iterator[pa.RecordBatch]


def connected_components(
    links: DataFrame, scratch: Scratch, links_per_chunk: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Return each `node` in the edge list (`a`, `b`) with its `component` and component `size`.

    A component is identified by its minimum node ID. The result is stored in `scratch`.
    """
    with Scratch(links.sparkSession, "components") as temp_scratch:
        labels_df = _label_by_contraction(
            links.select("a", "b"), temp_scratch, links_per_chunk, level=0
        )
        components_df = with_group_totals(
            labels_df,
            "label",
            spread_by="node",
            component=(F.min, "node"),
            size=(F.sum, lit(1)),
        )
        return scratch.save(components_df.drop("label"))


def compute_component_labels(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each `node` in the edge list (`a`, `b`) with its component's representative `label`.

    The representative is an arbitrary node of the component. This avoids the shuffles that
    `connected_components` needs to find the minimum node ID and the component size.
    """
    return _label_by_contraction(
        links.select("a", "b"), scratch, LINKS_PER_CHUNK, level=0
    )


def _label_by_contraction(
    links: DataFrame, scratch: Scratch, links_per_chunk: int, level: int
) -> DataFrame:
    """Assign the same `label` to all nodes in a component using recursive graph contraction.

    At each level, tasks contract the local components within bounded chunks of edges. Two local
    components that share a node become an edge in the next level, until only one chunk remains.
    Representatives are chosen by a hash that is reseeded at each level, so even a long chain needs
    only a logarithmic number of levels.
    """
    links = scratch.save(links)
    num_chunks = max(math.ceil(links.count() / links_per_chunk), 1)
    seed = lit(level)
    node_type = links.schema["a"].dataType.simpleString()
    hashed_df = links.coalesce(num_chunks).select(
        "a", "b", xxhash64(seed, "a"), xxhash64(seed, "b")
    )
    local_labels_df = scratch.save(
        hashed_df.mapInArrow(
            _make_chunk_contractor(links_per_chunk), f"node {node_type}, b {node_type}"
        )
    )
    if num_chunks == 1:
        return local_labels_df.toDF("node", "label")

    min_hash_label = F.min(struct(xxhash64(seed, "b"), "b"))["b"]
    representatives_df = scratch.save(
        local_labels_df.groupBy("node").agg(min_hash_label.alias("a"))
    )
    # A node has at most one local label per chunk, so this join has no skewed keys.
    contracted_edges_df = (
        local_labels_df.join(representatives_df, "node")
        .filter("a != b")
        .select("a", "b")
        .distinct()
    )
    next_labels_df = _label_by_contraction(
        contracted_edges_df.orderBy("a", "b"), scratch, links_per_chunk, level + 1
    )
    labels_df = spread_join(
        representatives_df,
        next_labels_df.toDF("a", "label"),
        "a",
        "left",
        spread_by="node",
    )
    return scratch.save(labels_df.selectExpr("node", "coalesce(label, a) AS label"))


def _make_chunk_contractor(links_per_chunk: int) -> Callable[[Batches], Batches]:
    """Build a `mapInArrow` function mapping each node to its local component's lowest-hash node.

    Nested functions are pickled by value, so executors don't need this package installed.
    """

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, hash_a, hash_b = pa.Table.from_batches(chunk).columns
        endpoints = pa.concat_arrays(a.chunks + b.chunks).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        node_hashes = np.empty(len(endpoints.dictionary), np.int64)
        node_hashes[codes] = np.concatenate([hash_a.to_numpy(), hash_b.to_numpy()])
        sort_indices = np.argsort(node_hashes)
        left, right = np.argsort(sort_indices)[codes].reshape(2, -1)

        parent = np.arange(len(node_hashes))
        while not np.array_equal(left := parent[left], right := parent[right]):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
        nodes = endpoints.dictionary.take(sort_indices)
        return pa.record_batch({"node": nodes, "b": nodes.take(parent)})

    def contract_partition(batches: Batches) -> Batches:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            for offset in range(0, len(batch), links_per_chunk):
                chunk.append(batch.slice(offset, links_per_chunk))
                if sum(map(len, chunk)) >= links_per_chunk:
                    yield contract_chunk(chunk)
                    chunk = []
        if chunk:
            yield contract_chunk(chunk)

    return contract_partition
