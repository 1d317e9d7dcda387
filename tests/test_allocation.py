"""Tests for budgets, the hold cap, proration and monopoly dampening."""

from __future__ import annotations

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from tallymill import Inputs, Policy
from tallymill.functions.ledger import APP_ID_COL
from tallymill.operators import allocation, budgets
from tallymill.plans.booked import BookedPayoutView
from tests.support.compare import collect_sorted_rows
from tests.support.rows import (
    DAY,
    make_app_amount,
    day,
    opening,
    payout,
    make_track_proportions,
    make_transfer,
    write_inputs,
)

AMOUNTS = st.lists(
    st.integers(0, 10**9).map(lambda units: units / 100), min_size=1, max_size=8
)


@pytest.fixture
def prorate(table):
    def run(claims, budget):
        claims_df = table(
            "payout_history", [payout(str(n), spend=c) for n, c in enumerate(claims)]
        )
        budget_df = table(
            "track_proportions", [make_track_proportions(DAY, spend=budget)]
        )
        prorated_df = allocation.prorate_to_budget(
            claims_df.selectExpr("date", APP_ID_COL, "spend_payout AS spend_claim"),
            budget_df.selectExpr("day AS date", "spend_proportion AS spend_max_payout"),
            ["spend"],
        )
        return [
            amount
            for _, amount in collect_sorted_rows(
                prorated_df, APP_ID_COL, "spend_payout"
            )
        ]

    return run


@pytest.fixture
def dampen(table):
    def run(amounts, **policy_overrides):
        payouts_df = table(
            "payout_history", [payout(str(n), spend=x) for n, x in enumerate(amounts)]
        )
        dampened_df = allocation.dampen_monopoly(payouts_df, Policy(**policy_overrides))
        return [
            amount
            for _, amount in collect_sorted_rows(
                dampened_df, APP_ID_COL, "spend_payout"
            )
        ]

    return run


@pytest.mark.parametrize(
    ("claims", "budget", "expected"),
    [
        ([60, 40], 50, [30, 20]),
        ([60, 40], 500, [60, 40]),
        ([60, 40], None, [60, 40]),
        ([60, -10], 25, [30, -5]),
        ([5, -5], -1, [5, -5]),
        ([0, 0], 0, [0, 0]),
    ],
)
def test_proration_only_scales_claims_down(prorate, claims, budget, expected):
    assert prorate(claims, budget) == approx(expected)


@given(AMOUNTS, st.integers(0, 10**7))
def test_track_payout_is_min_of_total_claims_and_budget(prorate, claims, budget):
    assert sum(prorate(claims, budget)) == approx(min(sum(claims), budget))


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([50, 50], [50, 50]),
        ([60, 30, 10], [160 / 3, 35, 35 / 3]),
        ([80, 20], [60, 40]),
        ([90, 0], [60, 0]),
        ([3e8, 1e-8], [2e8, 1e8]),
        ([90, 5, -5], [60, 0, 0]),
        ([5, -5], [5, -5]),
        ([0, 0], [0, 0]),
    ],
)
def test_dampening_reduces_top_app_share_above_half(dampen, amounts, expected):
    assert dampen(amounts) == approx(expected)


def test_dampening_uses_policy_threshold_and_ceiling(dampen):
    assert dampen([70, 30], monopoly_threshold=0.4, monopoly_ceiling=0.7) == approx(
        [55, 45]
    )


@given(AMOUNTS.filter(lambda amounts: sum(amount > 0 for amount in amounts) >= 2))
def test_dampening_preserves_track_total_with_multiple_paid_apps(dampen, amounts):
    assert sum(dampen(amounts)) == approx(sum(amounts))


def test_carryover_pool_accrues_to_last_paid_date_and_is_zero_before_first_payout(
    table,
):
    first_paid_date = date(2020, 1, 10)
    pool_df = budgets.carryover_pool(
        table("payout_history", [payout("A", first_paid_date, spend=1e9)]),
        table(
            "track_proportions",
            [
                make_track_proportions(first_paid_date),
                make_track_proportions(DAY),
                make_track_proportions(DAY),
            ],
        ),
        table(
            "carryover_additions",
            [{"date": first_paid_date, "amount": 3}, {"amount": 50}],
        ),
    )
    assert collect_sorted_rows(pool_df, "date", "carryover_total") == [
        (first_paid_date, 0),
        (DAY, 4e9 + 3),
    ]


def test_dates_on_or_after_horizon_have_no_budget(table):
    proportions = [make_track_proportions(day(offset)) for offset in (334, 335, 336)]
    pool_df = budgets.carryover_pool(
        table("payout_history"),
        table("track_proportions", proportions),
        table("carryover_additions"),
    )
    assert collect_sorted_rows(budgets.track_budgets(pool_df), "date", "days_left") == [
        (date(2020, 12, 31), 1)
    ]


def test_hold_track_pays_excluded_apps_but_not_inactive_or_never_paid_apps(
    spark, tmp_path
):
    balances = {"own1": 1000, "idle": 1000, "new": 1000, "overdrawn": -1000}
    input_dir = write_inputs(
        tmp_path,
        transfers=[
            make_transfer("other", "u", "v", 5, app=app)
            for app in ("own1", "new", "overdrawn")
        ],
        opening_holdings=[
            opening(app, balance, app) for app, balance in balances.items()
        ],
        legacy_payouts=[make_app_amount("own1", 400), make_app_amount("idle", 400)],
        track_proportions=[make_track_proportions(DAY)],
    )
    view = BookedPayoutView(Inputs(spark, input_dir), Policy(hold_rate=0.01))
    assert collect_sorted_rows(view.capped_holdings, APP_ID_COL, "capped_balance") == [
        ("new", None),
        ("overdrawn", -1000),
        ("own1", 400),
    ]
    assert collect_sorted_rows(
        view.merged_payouts, APP_ID_COL, "hold_payout", "total_payout"
    ) == [("own1", 4, 4)]
