"""Tests that data mixing meets word and document targets and preserves inclusion probabilities."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tallymill.llm import mixing
from tests.llm.support import documents
from tests.support.compare import collect_sorted_rows


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    random = np.random.default_rng(0)
    sizes = np.append(random.integers(1_000, size=50), [7] * 10)
    probabilities = random.random(60)
    samples = np.array(
        [mixing.run_flight_phase(probabilities, sizes, random) for _ in range(1_500)]
    )
    assert (np.count_nonzero(samples % 1, axis=1) <= mixing.LANDING_ROWS).all()
    assert samples.sum(axis=1) == pytest.approx(probabilities.sum())
    assert samples @ sizes == pytest.approx(probabilities @ sizes)
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.05)


def test_caps_targets_at_twice_source_size_and_redistributes_excess(spark):
    sizes = {"B": 10, "a": 40, "b": 0, "é": 100, None: 150}
    docs_df = documents(
        spark, ["w " * size or None for size in sizes.values()], source=[*sizes]
    )
    weights_df = mixing.assign_cyclic_weights(docs_df, (3, 1, 2))
    assert collect_sorted_rows(weights_df) == [
        ("B", 3),
        ("a", 1),
        ("b", 2),
        ("é", 3),
        (None, 1),
    ]
    assert collect_sorted_rows(
        mixing.plan_mix(docs_df, weights_df, volume=1.5), "doc_id", "target", "copies"
    ) == [
        (0, 20, 2),
        (1, 80, 2),
        (2, 0, 0),
        (3, 200, 2),
        (4, pytest.approx(150), 1),
    ]


def test_balances_skewed_source_across_blocks_regardless_of_partitioning(
    spark, many_partitions
):
    random = Random(0)
    texts = ["w\n" * int(random.lognormvariate(4, 1)) for _ in range(4_000)]
    docs_df = documents(
        spark, texts, source=random.choices(["hot", "cold", None], [8, 1, 1], k=4_000)
    )
    weights_df = spark.createDataFrame(
        [("hot", 5), ("cold", 2), (None, 1)], ["source", "weight"]
    )
    plan_df = mixing.plan_mix(docs_df, weights_df, volume=0.7)

    for _, source_pdf in plan_df.toPandas().groupby("source", dropna=False):
        sampling_rate = source_pdf.target.iloc[0] / source_pdf["size"].sum()
        assert source_pdf.taken.sum() == pytest.approx(
            source_pdf.target.iloc[0], rel=0.01
        )
        assert source_pdf.copies.sum() == pytest.approx(
            sampling_rate * len(source_pdf), abs=1.001
        )
        assert set(source_pdf.copies) == {int(sampling_rate), int(sampling_rate) + 1}
    assert collect_sorted_rows(
        mixing.plan_mix(docs_df.repartition(7), weights_df, volume=0.7)
    ) == collect_sorted_rows(plan_df)


def test_apply_mix_replicates_whole_rows(spark):
    texts = ["a b", "a b", "c " * 600_000, "d", "unweighted"]
    docs_df = documents(
        spark, texts, doc_id=[1, 1, 2, None, 3], source=[None] * 4 + ["other"]
    )
    weights_df = spark.createDataFrame([(None, 1.0)], "source string, weight double")
    mixed_df = mixing.apply_mix(docs_df, mixing.plan_mix(docs_df, weights_df, volume=3))
    assert mixed_df.dtypes == docs_df.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id")] == [
        1,
        1,
        1,
        1,
        2,
        2,
        None,
        None,
    ]
