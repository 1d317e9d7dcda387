"""Check one day against hand-calculated results to catch bugs shared with the reference SQL."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pytest import approx

from tallymill import Inputs, Warehouse
from tallymill.functions.dates import DateRange
from tallymill.functions.ledger import APP_ID_COL
from tallymill.operators import reports
from tallymill.plans.booked import BookedPayoutView
from tallymill.plans.daily import DailyJob
from tests.support.compare import assert_identical, collect_sorted_rows
from tests.support.rows import (
    DAY,
    make_app_amount,
    at,
    day,
    opening,
    payout,
    make_track_proportions,
    registration,
    make_transfer,
    write_inputs,
)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    opening_balances = {"A": 1_000_000.0, "B": 500_000.0, "C": 100_000.0, "D": 7.0}
    folder = write_inputs(
        tmp_path_factory.mktemp("worked"),
        transfers=[
            make_transfer("earn", "wA", "u1", 2000, at(1)),
            make_transfer("spend", "u1", "wA", 4, at(2)),
            make_transfer("p2p", "u1", "u2", 6, at(3)),
            make_transfer("spend", "u2", "wA", 1000, at(4)),
            make_transfer("spend", "u3", "wA", 0.5, at(5)),
            make_transfer("spend", "u4", "wB", 1, at(6), "B"),
            make_transfer("p2p", "u5", "u1", 99.5, at(7), "C"),
            make_transfer("create", "wC", "u6", 895.5, at(8), "C"),
            make_transfer("spend", "u7", "wK", 50, at(9), "own1"),
        ],
        developer_wallets=[registration(f"w{app}", app) for app in opening_balances],
        opening_holdings=[
            opening(f"w{app}", balance, app)
            for app, balance in opening_balances.items()
        ],
        payout_history=[
            payout("A", day(-1), 599_900, buy=100),
            payout("B", day(-1), 400_000),
        ],
        legacy_payouts=[make_app_amount("B", 100_000), make_app_amount("L", 7)],
        track_proportions=[make_track_proportions(DAY, 0.00006, 0.49994, 0.5)],
        carryover_additions=[{"date": DAY, "amount": 1_251_000_000}],
    )
    return Inputs(spark, folder)


@pytest.fixture(scope="module")
def warehouse(spark, inputs, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    warehouse.import_payouts(inputs.payout_history)
    DailyJob(inputs, warehouse).run_day(DAY)
    return warehouse


def test_carryover_pool_is_allocated_over_remaining_days(inputs):
    assert collect_sorted_rows(BookedPayoutView(inputs).track_budgets) == [
        (
            DAY,
            16_750_000_000,
            335,
            550_000_000,
            approx(33_000),
            approx(274_967_000),
            275_000_000,
        )
    ]


def test_spenders_are_counted_by_tier(warehouse):
    assert collect_sorted_rows(warehouse.spender_buckets.read()) == [
        (1, 0, 1, 0, 0, 6_000, 15_000, "C", "C", DAY),
        (1, 1, 0, 0, 0, 3_000, 15_000, "B", "B", DAY),
        (3, 0, 1, 0, 1, 36_000, 45_000, "A", "A", DAY),
    ]


def test_holdings_include_min_and_end_of_day_balances(warehouse):
    assert collect_sorted_rows(
        warehouse.holdings.read(), "wallet", "min_balance", "end_of_day_balance"
    ) == [
        ("wA", 998_000, 999_004.5),
        ("wB", 500_000, 500_001),
        ("wC", 99_104.5, 99_104.5),
        ("wD", 7, 7),
    ]


def test_buy_demand_is_net_of_prior_buy_payouts(warehouse):
    assert collect_sorted_rows(
        warehouse.buy_demand.read(), APP_ID_COL, "earn_minus_spends", "buy_demand"
    ) == [
        ("A", 995.5, 895.5),
        ("B", -1, -1),
        ("C", 895.5, 895.5),
    ]


def test_holdings_are_capped_at_lifetime_payouts(inputs):
    assert collect_sorted_rows(
        BookedPayoutView(inputs).capped_holdings, APP_ID_COL, "capped_balance"
    ) == [
        ("A", 600_000),
        ("B", 500_000),
        ("C", None),
    ]


def test_only_spend_payouts_are_limited_by_budget(warehouse):
    assert collect_sorted_rows(
        warehouse.merged_payouts.read(), APP_ID_COL, *reports.PAYOUT_COLUMNS[:3]
    ) == [
        ("A", approx(26_400), approx(821.917806), 895.5),
        ("B", approx(2_200), approx(684.931505), 0),
        ("C", approx(4_400), 0, 895.5),
    ]


def test_track_shares_above_50_percent_are_reduced(warehouse):
    assert collect_sorted_rows(
        warehouse.payouts.read([DAY]), APP_ID_COL, *reports.PAYOUT_COLUMNS
    ) == [
        ("A", approx(19_800), approx(776.255706), 895.5, approx(21_471.755706)),
        ("B", approx(4_400), approx(730.593605), 0, approx(5_130.593605)),
        ("C", approx(8_800), 0, 895.5, approx(9_695.5)),
    ]


def test_daily_job_matches_booked_view_exactly(inputs, warehouse):
    assert_identical(
        warehouse.payouts.read([DAY]), BookedPayoutView(inputs).final_payouts
    )


def test_leaderboard_ranks_apps_by_final_total(warehouse):
    totals_df = reports.compute_weekly_totals(
        warehouse.payouts.read(), DateRange(DAY, DAY)
    )
    assert collect_sorted_rows(
        reports.leaderboard(totals_df), "rank", "app", "pay"
    ) == [
        (1, "A", Decimal("21471.76")),
        (2, "C", Decimal("9695.50")),
        (3, "B", Decimal("5130.59")),
    ]
