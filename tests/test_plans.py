"""Test the physical plan properties that let jobs scale to a large, skewed ledger."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallymill import DEFAULT_POLICY, Inputs, Policy, Warehouse
from tallymill.functions.dates import DateRange, date_partition_filter
from tallymill.graph.layout import PartitionedEdges
from tallymill.operators import balances, skew, spenders
from tallymill.plans.booked import BookedPayoutView
from tallymill.plans.daily import DailyJob
from tallymill.plans.history import LedgerHistory
from tallymill.queries.catalog import get_all_queries
from tests.support.rows import DAY, at, day, make_transfer

QUERIES = get_all_queries()

WINDOW_QUERIES = [
    "app_name_history",
    "app_funded_spends",
    "buy_demand",
    "capped_holdings",
    "rolling_active_spenders",
    "spender_retention",
    "spender_spikes",
    "tier_transitions",
    "time_weighted_balances",
    "wallet_day_movements",
    "wallet_running_balances",
    "weekly_leaderboards",
]


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.fixture
def inputs(spark, small_folder, ledger, tmp_path):
    """Return the sample inputs with a date-partitioned ledger."""
    transfers_df = ledger(
        make_transfer("spend", "u", "w", 1),
        make_transfer("spend", "u", "w", 1, at(days=1)),
    )
    transfers_df.write.partitionBy("date").parquet(str(tmp_path / "ledger"))
    return Inputs(spark, small_folder, transfers=str(tmp_path / "ledger"))


def compute_single_day_holdings(inputs: Inputs) -> DataFrame:
    date_range = DateRange(DAY, DAY)
    legs_df = balances.get_tracked_legs(
        inputs.transfers.where(date_range.covers()), inputs.developer_wallets
    )
    return balances.compute_daily_balances(inputs.opening_holdings, legs_df, date_range)


def find_unbounded_broadcast_columns(plan_text: str) -> list[str]:
    """Return the columns of each broadcast in the plan, except skewed keys and Bloom filters."""
    broadcasts = re.findall(r"\) BroadcastExchange\nInput .*: (.*)", plan_text)
    return [
        columns
        for columns in broadcasts
        if not re.search(r"_salts|\[_word, _bits\]", columns)
    ]


@pytest.mark.parametrize("name", WINDOW_QUERIES)
def test_no_python_udf_cross_join_or_unpartitioned_window(
    spark, small_folder, plan, name
):
    plan_text = plan(QUERIES[name](spark, small_folder))
    assert "windowspecdefinition" in plan_text
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan_text
    )
    assert not re.search(
        r"windowspecdefinition\((\w+ (ASC|DESC)|specifiedwindowframe)", plan_text
    )


@pytest.mark.parametrize("name", ["top_spenders", "spender_audit_sample"])
def test_top_n_per_group_applies_limit_before_shuffle(spark, small_folder, plan, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan(QUERIES[name](spark, small_folder))
    )


def test_spender_counts_prune_partitions_and_columns(inputs, plan):
    plan_text = plan(
        spenders.compute_spender_counts(inputs.transfers).where(f"date = '{DAY}'")
    )
    assert re.search(rf"PartitionFilters: .*date = {DAY}", plan_text)
    assert "In(tx_type, [p2p,spend])" in plan_text
    assert not re.search(
        "ReadSchema: .*(tx_details|tx_hash|memo_text|destination)", plan_text
    )
    assert "SortAggregate" not in plan_text


def test_date_filter_prunes_partitions_in_every_spender_bucket_scan(inputs, plan):
    plan_text = plan(
        spenders.spender_buckets(inputs.transfers).where(
            ~date_partition_filter([DAY, day(3)])
        )
    )
    pruned_scans = re.findall(
        r"PartitionFilters: .*NOT unix_date\(date\) IN", plan_text
    )
    assert len(pruned_scans) == plan_text.count("ReadSchema:") >= 2


def test_small_registry_is_broadcast(inputs, plan):
    plan_text = plan(compute_single_day_holdings(inputs))
    assert re.search(r"BroadcastHashJoin LeftSemi", plan_text)
    assert "[wallet]" in find_unbounded_broadcast_columns(plan_text)


def test_large_registry_join_is_salted_and_keeps_pruning_and_slot_partitioning(
    inputs, plan, many_partitions
):
    plan_text = plan(compute_single_day_holdings(inputs))
    assert find_unbounded_broadcast_columns(plan_text) == []
    assert "hashpartitioning(wallet, _salt" in plan_text
    assert "hashpartitioning(wallet, date, slot" in plan_text
    assert re.search(rf"PartitionFilters: .*date >= {DAY}.*date <= {DAY}", plan_text)


@pytest.mark.parametrize("name", ["wallet_daily_holdings", "wallet_registry_audit"])
def test_bloom_filter_drops_user_wallets_when_registry_is_large(
    spark, small_folder, plan, many_partitions, name
):
    plan_text = plan(QUERIES[name](spark, small_folder))
    assert re.search(
        r"BroadcastHashJoin.*\nLeft keys .*xxhash64\(wallet.*\n.*\[_word\]", plan_text
    )
    assert find_unbounded_broadcast_columns(plan_text) == []


@pytest.mark.parametrize(
    "name", ["weekly_buy_sheet", "payment_instructions", "capped_holdings"]
)
def test_no_forced_broadcast_of_data_that_scales_with_app_count(
    spark, small_folder, plan, many_partitions, name
):
    assert (
        find_unbounded_broadcast_columns(plan(QUERIES[name](spark, small_folder))) == []
    )


def find_ledger_scans(plan_text: str) -> list[str]:
    return re.findall(r"Location: .*/ledger\]\n(?:.+\n)*", plan_text)


def test_incremental_run_scans_only_new_partition_and_late_arriving_rows(
    spark, inputs, plan, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    DailyJob(inputs, warehouse).run_day(DAY)
    history = LedgerHistory(inputs, warehouse.carries, DEFAULT_POLICY)
    scans = find_ledger_scans(plan(history.totals(DAY, day(1))))
    new_partition_scans = [
        scan for scan in scans if re.search(rf"PartitionFilters: .*date > {DAY}", scan)
    ]
    late_row_scans = [scan for scan in scans if "GreaterThanOrEqual(loaded_at" in scan]
    assert (len(scans), len(new_partition_scans), len(late_row_scans)) == (4, 2, 2)


def test_policies_with_identical_measures_share_ledger_scans(inputs, plan):
    def count_ledger_scans(view: BookedPayoutView) -> list[int]:
        return [
            len(find_ledger_scans(plan(measure))) for measure in view.ledger_measures
        ]

    current_view = BookedPayoutView(inputs)
    assert (
        count_ledger_scans(current_view.under(Policy(excluded_ids=("A",))))
        == count_ledger_scans(current_view)
        == [1, 1, 2]
    )
    assert (
        count_ledger_scans(current_view.under(Policy(tiered_from=day(9))))
        == count_ledger_scans(current_view)
        == [0, 0, 0]
    )


@pytest.fixture
def hub_edges(spark):
    """Return skewed edges, half of which start at a single hub vertex."""
    return spark.range(4_000).selectExpr("IF(id % 2 = 0, 0, id) AS start", "id AS end")


def count_hub_tasks(df: DataFrame) -> int:
    rows = df.withColumn("task", spark_partition_id()).collect()
    return len({row.task for row in rows if row.start == 0})


def test_partitioned_edges_are_not_reshuffled(spark, hub_edges, plan, many_partitions):
    with PartitionedEdges(hub_edges, "start", "end") as partitioned_edges:
        joined_df = partitioned_edges.join(spark.range(4_000).toDF("start"))
        assert count_hub_tasks(joined_df) > 4
        plan_parts = plan(
            partitioned_edges.join(spark.range(9).toDF("start"))
        ).partition("InMemoryTableScan")
        assert "SortMergeJoin" in plan_parts[0]
        assert "Exchange" not in plan_parts[0]


def test_spread_join_distributes_skewed_key_across_tasks(
    spark, hub_edges, many_partitions
):
    joined_df = skew.spread_join(
        hub_edges, spark.range(4_000).toDF("start"), "start", spread_by="end"
    )
    assert joined_df.count() == 4_000
    assert count_hub_tasks(joined_df) > 4
    assert skew.find_skewed_keys(hub_edges, "start").collect() == [(0, 16)]
