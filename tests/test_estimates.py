"""Test that sketches stay within their error bounds and tiling preserves exact overlaps."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tallymill import Inputs
from tallymill.analytics import overlap, sketches
from tallymill.functions.ledger import APP_ID_COL
from tallymill.queries import usage, usage_sql
from tests.support.compare import assert_matches_sql, collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_spender_counts_are_within_tolerance(spark, folder):
    exact_rows = run_sql(usage_sql.EXACT_ACTIVE_SPENDERS, folder).to_pylist()
    expected = sorted(tuple(row.values()) for row in exact_rows)
    assert collect_sorted_rows(usage.approx_active_spenders(spark, folder)) == [
        (*period, pytest.approx(spender_count, rel=0.05))
        for *period, spender_count in expected
    ]


def test_high_cardinality_sketches_stay_small_and_merge_without_double_counting(
    spark, tmp_path
):
    spends_df = spark.range(400_000).selectExpr(
        "date_add(DATE '2020-02-02', CAST(id DIV 200000 AS INT)) AS date",
        "CAST(id % 300000 AS STRING) AS source",
        "'spend' AS tx_type",
        "'A' AS digital_service_id",
        "'A' AS digital_service_name",
    )
    store = sketches.SpenderSketches(spark, str(tmp_path))
    store.update(spends_df)
    exact_counts = [
        ("all", 300_000),
        ("day", 200_000),
        ("day", 200_000),
        ("week", 300_000),
    ]
    assert collect_sorted_rows(store.estimates(), "grain", "spenders") == [
        (grain, pytest.approx(count, rel=0.03)) for grain, count in exact_counts
    ]
    assert store.table.read().filter("length(sketch) > 17000").isEmpty()


def test_approx_quantiles_are_observed_totals_within_rank_tolerance(spark, folder):
    exact_rows = run_sql(usage_sql.SORTED_SPENDER_TOTALS, folder).to_pylist()
    totals_by_app = {row[APP_ID_COL]: row["totals"] for row in exact_rows}
    estimates = usage.approx_spend_quantiles(spark, folder).collect()
    assert sorted(row[APP_ID_COL] for row in estimates) == sorted(totals_by_app)
    for row in estimates:
        totals = totals_by_app[row[APP_ID_COL]]
        count = len(totals)
        tolerance = 0.01 * len(totals) + 1
        assert (row.spender_days, row.min_total, row.max_total) == (
            count,
            totals[0],
            totals[-1],
        )
        for column, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(totals, row[column]) + 1
            max_rank = bisect_right(totals, row[column])
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_shared_spenders_match_sql_with_small_block_size(spark, awkward_folder):
    overlap_df = overlap.shared_spenders(
        Inputs(spark, awkward_folder).transfers, block_size=2
    )
    assert_matches_sql(overlap_df, usage_sql.SHARED_SPENDERS, awkward_folder)
