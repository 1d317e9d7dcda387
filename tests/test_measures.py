"""Test edge cases of spender tiers, wallet balances and buy demand."""

from __future__ import annotations

from decimal import Decimal
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st

from tallymill import Policy, Tier
from tallymill.functions.ledger import APP_ID_COL, APP_NAME_COL
from tallymill.operators import activity, balances, demand, spenders
from tests.support.compare import collect_sorted_rows
from tests.support.rows import (
    DAY,
    at,
    day,
    opening,
    payout,
    registration,
    make_transfer,
)

BALANCE_COLUMNS = ("wallet", "date", "min_balance", "end_of_day_balance")


def test_tier_lower_bound_is_inclusive(ledger):
    totals = [0.99, 1, 9.99, 10, 100, 1000]
    transfers_df = ledger(
        *(make_transfer("spend", f"u{total}", "w", total) for total in totals)
    )
    assert collect_sorted_rows(spenders.compute_spender_counts(transfers_df)) == [
        (DAY, "A", 6, 2, 1, 1, 1, 54_000, 90_000)
    ]


def test_amounts_sum_without_floating_point_error(ledger):
    transfers_df = ledger(
        *(make_transfer("spend", "u", "w", amount) for amount in (0.7, 0.2, 0.1, None))
    )
    assert collect_sorted_rows(
        spenders.compute_spender_totals(transfers_df), "payments", "total", "tier"
    ) == [(4, 1, 1)]


def test_null_sources_count_as_one_spender_and_null_app_id_or_name_is_excluded(ledger):
    transfers_df = ledger(
        make_transfer("spend", None, "w", 6),
        make_transfer("p2p", None, "w", 6),
        make_transfer("spend", "u", "w", 6, name=None),
        make_transfer("spend", "u", "w", 6, app=None, name="A"),
    )
    assert collect_sorted_rows(
        spenders.compute_spender_counts(transfers_df), "das", "s10_99"
    ) == [(1, 1)]


def test_spender_buckets_use_policy_tiers_and_exclusions(ledger):
    policy = Policy(
        excluded_ids=(), excluded_names=(), tiers=(Tier("big", 5, 7),), flat_reward=2
    )
    transfers_df = ledger(
        make_transfer("spend", "u", "w", 5, app="own1"),
        make_transfer("spend", "v", "w", 4, app="own1"),
        make_transfer("spend", "v", "w", 9, app=None),
    )
    assert collect_sorted_rows(spenders.spender_buckets(transfers_df, policy)) == [
        (2, 1, 7, 4, "own1", "own1", DAY)
    ]


def test_buy_demand_returns_one_row_for_renamed_app(ledger, table):
    transfers_df = ledger(
        make_transfer("earn", "w", "u", 10, at(1), name="Old"),
        make_transfer("earn", "w", "u", 20, at(2), name="New"),
    )
    payouts_df = table(
        "payout_history", [payout("A", day(-1), buy=5), payout("A", DAY, buy=99)]
    )
    assert collect_sorted_rows(
        demand.buy_demand(transfers_df, payouts_df),
        APP_ID_COL,
        APP_NAME_COL,
        "buy_demand",
    ) == [("A", "New", 25)]


def test_buy_demand_rounds_half_away_from_zero_after_netting(ledger, table):
    transfers_df = ledger(
        make_transfer("earn", "w", "u", 1), make_transfer("earn", "w", "u", 0, app="B")
    )
    payouts_df = table(
        "payout_history", [payout(app, day(-1), buy=0.000015) for app in "AB"]
    )
    assert collect_sorted_rows(
        demand.buy_demand(transfers_df, payouts_df), APP_ID_COL, "buy_demand"
    ) == [
        ("A", Decimal("0.99999")),
        ("B", Decimal("-0.00002")),
    ]


def test_reused_app_name_starts_new_validity_interval(ledger):
    names_by_day = {0: "X", 3: "X", 4: "x", 9: "X"}
    transfers_df = ledger(
        *(
            make_transfer("p2p", "u", "v", 1, at(days=n), name=names_by_day[n])
            for n in names_by_day
        )
    )
    assert collect_sorted_rows(
        activity.build_app_name_history(transfers_df),
        "valid_from",
        "valid_to",
        APP_NAME_COL,
        "active_dates",
    ) == [
        (day(0), day(4), "X", 2),
        (day(4), day(9), "x", 1),
        (day(9), None, "X", 1),
    ]


def test_self_transfer_does_not_change_balance(ledger, table):
    holdings_df = balances.wallet_holdings(
        ledger(make_transfer("other", "w", "w", 30)),
        table(
            "developer_wallets", [registration("w"), registration("w", purpose="hold")]
        ),
        table("opening_holdings", [opening("w", 100)]),
    )
    assert collect_sorted_rows(holdings_df, *BALANCE_COLUMNS) == [("w", DAY, 100, 100)]


def test_holdings_require_opening_row_and_update_only_tracked_wallets(ledger, table):
    holdings_df = balances.wallet_holdings(
        ledger(
            make_transfer("other", "unopened", "ops", 5),
            make_transfer("other", "unknown", "u", 5),
        ),
        table(
            "developer_wallets",
            [
                registration("unopened"),
                registration("unknown"),
                registration("ops", purpose="ops"),
            ],
        ),
        table("opening_holdings", [opening("ops", 9), opening("unknown", None)]),
    )
    assert collect_sorted_rows(holdings_df, *BALANCE_COLUMNS) == [
        ("ops", DAY, 9, 9),
        ("unknown", DAY, None, None),
    ]


def test_holdings_use_booking_date_and_forward_fill_inactive_dates(ledger, table):
    holdings_df = balances.wallet_holdings(
        ledger(
            make_transfer("earn", "w", "u", 999, at(days=-1)),
            make_transfer("earn", "w", "u", 40, at(23)),
            make_transfer("spend", "u", "w", 15, at(25), date=DAY),
            make_transfer("spend", "u", "w", 1, at(days=2)),
        ),
        table("developer_wallets", [registration("w")]),
        table("opening_holdings", [opening("w", 100)]),
    )
    assert collect_sorted_rows(holdings_df, *BALANCE_COLUMNS) == [
        ("w", day(0), 60, 75),
        ("w", day(1), 75, 75),
        ("w", day(2), 75, 76),
    ]


LEGS = st.lists(
    st.tuples(
        st.sampled_from([0, 1, 5, 6, 600]), st.sampled_from("ab"), st.integers(-9, 9)
    ),
    min_size=1,
    max_size=30,
)


@given(LEGS)
def test_running_balances_and_daily_minimum_match_cumulative_sum(
    ledger, many_partitions, legs
):
    transfers_df = ledger(
        *(
            make_transfer(
                "other", None, "w", amount, at(minutes=minute), tx_hash=tx_hash
            )
            for minute, tx_hash, amount in legs
        )
    )
    sorted_legs = sorted(legs, key=lambda leg: (leg[0], leg[1], -leg[2]))
    running_totals = list(accumulate(amount for *_, amount in sorted_legs))

    legs_df = balances.to_double_entry_legs(transfers_df)
    running_balances = collect_sorted_rows(
        balances.with_running_balances(legs_df), "leg_no", "running_change"
    )
    movements = collect_sorted_rows(
        balances.aggregate_daily_movements(legs_df),
        "legs",
        "net_change",
        "lowest_change",
    )
    assert running_balances == list(enumerate(running_totals, start=1))
    assert movements == [(len(legs), running_totals[-1], min(running_totals))]
