"""Tests for the daily job: single-day runs, backfills, reruns and failure recovery."""

from __future__ import annotations

from copy import copy
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_dt_interval, pmod

from tallymill import DEFAULT_POLICY, Inputs, Warehouse
from tallymill.functions.dates import DateRange
from tallymill.operators.demand import buy_demand
from tallymill.operators.settlement import PayerAccount
from tallymill.plans.cycle import backfill_and_publish_week
from tallymill.plans.daily import DailyJob
from tallymill.plans.history import LedgerHistory
from tallymill.plans.weekly import DailyResults, ReportPublisher, IncompleteWeekError
from tallymill.queries import measures_sql
from tallymill.sources.scratch import Scratch
from tallymill.sources.tables import DatePartitionedTable
from tallymill.sources.warehouse import IncompleteDatesError
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.faults import stopped_at
from tests.support.rows import (
    DAY,
    at,
    day,
    opening,
    payout,
    make_track_proportions,
    registration,
    make_transfer,
    write_inputs,
)

DATES = DateRange(day(2), day(4))
TABLES = ("spender_buckets", "holdings", "buy_demand", "merged_payouts", "payouts")


def create_job(spark, input_dir, warehouse_dir) -> DailyJob:
    job = DailyJob(Inputs(spark, input_dir), Warehouse(spark, str(warehouse_dir)))
    job.warehouse.import_payouts(job.inputs.payout_history)
    return job


def read_warehouse_tables(job: DailyJob) -> dict[str, list[tuple]]:
    return {
        name: collect_sorted_rows(getattr(job.warehouse, name).read())
        for name in TABLES
    }


def list_partition_files(job: DailyJob, partition_date: date) -> set[Path]:
    return set(Path(job.warehouse.root).glob(f"*/date={partition_date}/*.parquet"))


@pytest.fixture(scope="module")
def backfilled(spark, awkward_folder, tmp_path_factory) -> DailyJob:
    job = create_job(spark, awkward_folder, tmp_path_factory.mktemp("backfilled"))
    assert not job.backfill(DATES).isEmpty()
    return job


@pytest.fixture
def job(spark, awkward_folder, tmp_path) -> DailyJob:
    return create_job(spark, awkward_folder, tmp_path)


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("spender_buckets", measures_sql.SPENDER_BUCKETS),
        ("holdings", measures_sql.WALLET_DAILY_HOLDINGS),
    ],
    ids=["spender_buckets", "holdings"],
)
def test_stored_measures_match_sql_for_backfill_range(
    backfilled, awkward_folder, name, statement
):
    range_query = (
        f"FROM ({statement}) WHERE date BETWEEN '{DATES.first}' AND '{DATES.last}'"
    )
    assert_matches_sql(
        getattr(backfilled.warehouse, name).read(), range_query, awkward_folder
    )


def test_daily_runs_match_backfill(job, backfilled):
    for run_date in DATES:
        job.run_day(run_date)
    assert read_warehouse_tables(job) == read_warehouse_tables(backfilled)


def test_incremental_run_matches_full_scan_with_late_arriving_rows(
    spark, job, awkward_folder, tmp_path, caplog
):
    full_scan_job = create_job(spark, awkward_folder, tmp_path / "cold")
    delay = make_dt_interval(pmod(F.hash("tx_hash"), 9))
    transfers_df = job.inputs.transfers.withColumn("loaded_at", col("time") + delay)
    for run_date in DATES:
        load_cutoff = at(36, days=(run_date - DAY).days)
        available_inputs = job.inputs.with_transfers(
            transfers_df.filter(transfers_df.loaded_at < load_cutoff)
        )
        replace(job, inputs=available_inputs).run_day(run_date)
        with patch.object(LedgerHistory, "_nearest_carry", return_value=None):
            replace(full_scan_job, inputs=available_inputs).run_day(run_date)
    assert "reading all history" not in caplog.text
    assert read_warehouse_tables(job) == read_warehouse_tables(full_scan_job)


@pytest.mark.parametrize("change", ["nothing", "rows", "register"])
def test_checkpoint_is_reused_for_earlier_dates_unless_history_changed(
    spark, backfilled, caplog, change
):
    inputs = copy(backfilled.inputs)
    checkpoints = backfilled.warehouse.carries
    if change == "rows":
        inputs.transfers = inputs.transfers.filter("tx_hash > 'hash2'")
    if change == "register":
        inputs.developer_wallets = inputs.developer_wallets.limit(0)

    def collect_initial_state(
        checkpoint_table: DatePartitionedTable,
    ) -> list[list[tuple]]:
        with Scratch(spark, "test") as scratch:
            history = LedgerHistory(inputs, checkpoint_table, backfilled.policy)
            state = history.starting_point(DateRange(day(-30), day(-30)), scratch)
            return [
                collect_sorted_rows(state.snapshots),
                collect_sorted_rows(state.flows),
            ]

    assert collect_initial_state(checkpoints) == collect_initial_state(
        DatePartitionedTable(spark, checkpoints.path, "none", checkpoints.schema)
    )
    assert ("reading all history" in caplog.text) == (change != "nothing")


def test_wallet_keeps_one_snapshot_when_opening_date_moves_later(spark, tmp_path):
    def create_history(opening_offset: int) -> LedgerHistory:
        input_dir = write_inputs(
            tmp_path / str(opening_offset),
            developer_wallets=[registration("w")],
            opening_holdings=[opening("w", 5, on=day(opening_offset))],
        )
        return LedgerHistory(Inputs(spark, input_dir), checkpoints, DEFAULT_POLICY)

    checkpoints = Warehouse(spark, str(tmp_path)).carries
    with Scratch(spark, "test") as scratch:
        checkpoints.replace_date(
            DAY, create_history(1).starting_point(DateRange(DAY, DAY), scratch).carry
        )
        snapshots_df = (
            create_history(2)
            .starting_point(DateRange(day(4), day(4)), scratch)
            .snapshots
        )
        assert collect_sorted_rows(
            snapshots_df, "wallet", "date", "end_of_day_balance"
        ) == [("w", day(3), 5)]


def test_failed_rerun_of_imported_date_blocks_later_payouts(spark, job, awkward_folder):
    def rerun_and_collect_payouts(daily_job: DailyJob) -> list[tuple]:
        daily_job.run_day(day(-12))
        return collect_sorted_rows(daily_job.run_day(day(2)))

    expected = rerun_and_collect_payouts(
        create_job(spark, awkward_folder, f"{job.warehouse.root}/unstopped")
    )
    with stopped_at(DailyJob, "_measure", lambda *_: True):
        job.run_day(day(-12))
    with pytest.raises(IncompleteDatesError, match=str(day(-12))):
        job.run_day(day(2))
    job.warehouse.finish(DAY)
    with pytest.raises(IncompleteDatesError):
        DailyResults.from_warehouse(job.warehouse, DateRange(DAY, DAY))
    assert rerun_and_collect_payouts(job) == expected != []


def test_net_flow_overflow_error_identifies_app(ledger, table):
    with pytest.raises(Exception, match="net flow of app A is 1e.22 or more"):
        buy_demand(
            ledger(make_transfer("earn", "w", "u", 2e22)), table("payout_history")
        ).collect()


@pytest.mark.parametrize("table", ["merged_payouts", "payouts"])
def test_failed_backfill_resumes_from_first_incomplete_date(job, backfilled, table):
    target_table = getattr(job.warehouse, table)
    with stopped_at(
        DatePartitionedTable,
        "replace_date",
        lambda t, partition_date, _: t is target_table and partition_date == day(3),
    ):
        job.backfill(DATES)
    assert job.warehouse.unfinished(DATES) == [day(3), day(4)]
    assert job.warehouse.payouts.read([day(3), day(4)]).isEmpty()

    completed_files = list_partition_files(job, day(2))
    job.backfill(DATES)
    assert read_warehouse_tables(job) == read_warehouse_tables(backfilled)
    assert list_partition_files(job, day(2)) == completed_files


def test_backfill_skips_completed_dates(backfilled):
    files_before = list_partition_files(backfilled, DATES.last)
    backfilled.backfill(DATES)
    assert list_partition_files(backfilled, DATES.last) == files_before


def test_rerun_is_idempotent_and_leaves_other_partitions_unchanged(backfilled):
    tables_before = read_warehouse_tables(backfilled)
    other_partition_files = [
        list_partition_files(backfilled, day(offset)) for offset in (-1, 2, 4)
    ]
    backfilled.run_day(day(3))
    assert read_warehouse_tables(backfilled) == tables_before
    assert [
        list_partition_files(backfilled, day(offset)) for offset in (-1, 2, 4)
    ] == other_partition_files


def test_rerun_with_no_results_clears_partition_in_every_table(spark, tmp_path):
    earlier_payout = payout("A", day(-1), spend=5)
    input_dir = write_inputs(
        tmp_path / "first",
        transfers=[
            make_transfer("spend", "u", "w", 5),
            make_transfer("earn", "w", "u", 9),
        ],
        payout_history=[earlier_payout, payout("A", DAY, spend=6)],
        track_proportions=[make_track_proportions(DAY)],
    )
    job = create_job(spark, input_dir, tmp_path / "warehouse")
    assert job.run_day(DAY).count() == 1

    replace(job, inputs=Inputs(spark, write_inputs(tmp_path / "corrected"))).run_day(
        DAY
    )
    job.warehouse.import_payouts(job.inputs.payout_history)
    assert read_warehouse_tables(job) == dict.fromkeys(TABLES, []) | {
        "payouts": [tuple(earlier_payout.values())]
    }


def test_rejects_dates_on_or_after_horizon(backfilled):
    with pytest.raises(ValueError, match="horizon"):
        backfilled.run_day(date(2021, 1, 1))
    with pytest.raises(ValueError, match="horizon"):
        backfilled.backfill(DateRange(DATES.first, date(2021, 1, 2)))
    assert backfilled.warehouse.unfinished(DATES) == []


def test_missing_inputs_fail_before_partitions_are_cleared(spark, backfilled, tmp_path):
    with pytest.raises(FileNotFoundError, match="transfers"):
        replace(backfilled, inputs=Inputs(spark, str(tmp_path))).run_day(DATES.first)
    assert backfilled.warehouse.unfinished(DATES) == []


def test_gap_check_requires_previous_date_to_be_imported_or_complete(backfilled):
    for run_date in (backfilled.policy.first_date, DAY, day(5)):
        backfilled.require_no_gap(run_date)
    with pytest.raises(ValueError, match=f"{day(5)} is not booked"):
        backfilled.require_no_gap(day(6))


def test_week_with_incomplete_date_is_not_settled(spark, job, tmp_path):
    publisher = ReportPublisher(spark, str(tmp_path / "reports"), date(2020, 2, 23))
    with pytest.raises(IncompleteWeekError, match="2020-02-02"):
        backfill_and_publish_week(
            job, publisher.week.last, publisher, PayerAccount("TREASURY", 0)
        )
    assert not (tmp_path / "reports").exists()
