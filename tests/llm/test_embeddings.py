"""Tests that hash-based near-duplicate vector detection matches an all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallymill.llm import embeddings
from tests.llm.support import label_connected_components, add_conflicting_columns
from tests.support.compare import collect_sorted_rows


def classes(spark, vectors, labels, ids=None) -> list[tuple]:
    rows = list(zip(ids or range(len(vectors)), vectors, labels))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return collect_sorted_rows(
        embeddings.cluster_embeddings(add_conflicting_columns(df))
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("spread", [0.13, 0.27])
def test_counts_each_edge_once_in_skewed_cluster(
    spark, monkeypatch, many_partitions, spread
):
    monkeypatch.setattr(embeddings, "GROUP_ROWS", 16)
    random = np.random.default_rng(0)
    cluster = random.normal(size=32) + spread * random.normal(size=(90, 32))
    unrelated = random.normal(size=(100, 32))
    duplicates = cluster[[0] * 30]
    vectors = np.vstack([unrelated, cluster, duplicates, 5 * cluster[:3]])
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)

    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    component_ids = label_connected_components(len(vectors), np.argwhere(adjacency))
    assert classes(spark, vectors.tolist(), labels.tolist()) == [
        (i, degree - 1, component_ids[i], component_ids[i] == i)
        for i, degree in enumerate(adjacency.sum(1))
    ]


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    random = np.random.default_rng(1)
    first, noise = (unit(random.normal(size=(1_000, 64))) for _ in range(2))
    orthogonal = unit(noise - (noise * first).sum(axis=1, keepdims=True) * first)
    cosines = np.repeat([0.930001, 0.929999], 500)[:, None]
    second = cosines * first + np.sqrt(1 - cosines**2) * orthogonal
    degrees = [
        row[1]
        for row in classes(spark, np.vstack([first, second]).tolist(), [0] * 2_000)
    ]
    assert sum(degrees[:500]) >= 490
    assert sum(degrees[500:1_000]) == 0


def test_invalid_vectors_are_singletons_and_duplicates_cluster_together(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_vectors = [
        [1.0, 1.0],
        [1.0, 1.0],
        [1e300, 1e300],
        [1.0, 1.0, 0.0],
        *[[1.0, 1.0]] * 3,
    ]
    ids = [*range(12), 20, 20, 21, 22, 23, 24, None]
    actual = classes(
        spark, invalid_vectors + valid_vectors, [0] * 16 + [None, None, 0], ids
    )
    assert actual == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(20, 2, 20, True)] * 2,
        (21, 2, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in (22, 23, 24, None)),
    ]
