"""Test audit and usage queries on synthetic boundary cases against hand-calculated results.

`DAY` is a Saturday, so `day(-6)` and `day(1)` are the first days of their weeks.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from hashlib import sha256

import pytest
from pytest import approx

from tallymill.queries.catalog import get_all_queries
from tests.support.compare import collect_sorted_rows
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


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, transfers=(), **tables) -> list[tuple]:
        folder = write_inputs(tmp_path / name, transfers=transfers, **tables)
        return collect_sorted_rows(get_all_queries()[name](spark, folder))

    return run_query


def spend(wallet, amount=1, on=0, app="A", **columns) -> dict:
    return make_transfer("spend", wallet, "w", amount, at(12, days=on), app, **columns)


def test_ledger_quality_report(run):
    valid_row = spend("u", tx_hash="a", loaded_at=at(36))
    rows = [
        valid_row,
        valid_row | {"loaded_at": at(36, microseconds=1)},
        make_transfer("Spend", None, None, None, tx_hash="b", name=None),
        make_transfer("p2p", "u", "u", -1, at(24), date=DAY, tx_hash="b"),
    ]
    assert run("ledger_quality_report", rows) == [
        (DAY, 4, 2, 1, 1, 1, 1, 1, 1, 1, 1, 1)
    ]


def test_run_readiness_check(run):
    actual = run(
        "run_readiness_check",
        [spend("u", on=offset) for offset in (-31, 0, 1, 2, 3, 335)],
        payout_history=[payout("A", day(-1))] * 2,
        track_proportions=[
            *(make_track_proportions(day(offset)) for offset in (-31, 0, 1, 2, 2, 4)),
            make_track_proportions(day(3), spend=0.500002),
        ],
    )
    assert actual[0] == (date(2020, 1, 1), 1, 1, 0, True, "ready")
    assert actual[30:36] == [
        (day(-1), 0, 0, 2, False, "booked"),
        (DAY, 1, 1, 0, True, "ready"),
        (day(1), 1, 1, 0, True, "waiting"),
        (day(2), 1, 2, 0, False, "bad_proportions"),
        (day(3), 1, 1, 0, False, "bad_proportions"),
        (day(4), 0, 1, 0, True, "no_transfers"),
    ]
    assert actual[366:] == [(date(2021, 1, 1), 1, 0, 0, False, "past_horizon")]


def test_wallet_registry_audit(run):
    registrations = [
        *map(registration, "aabce"),
        registration("b", "B"),
        registration("d", "A", "ops"),
    ]
    opening_holdings = [opening("a", 1), opening("d", 1), opening("e", 1, app=None)]
    rows = [make_transfer("p2p", *wallet_pair, 1) for wallet_pair in ("aa", "ab", "uv")]
    tables = {"developer_wallets": registrations, "opening_holdings": opening_holdings}
    assert run("wallet_registry_audit", rows, **tables) == [
        ("a", 1, True, True, 2, "ok"),
        ("b", 2, True, False, 1, "shared"),
        ("c", 1, True, False, 0, "no_opening"),
        ("d", 1, False, True, 0, "frozen"),
        ("e", 1, True, True, 0, "wrong_app"),
    ]


def test_memo_attribution_check(run):
    memos = ["1-abc-", "1-abc-x", "1-ABC-", "1-abcde-", " 1-abc-", None]
    rows = [spend("u", 2, app="abc", memo_text=memo) for memo in memos]
    rows.append(spend("u", None, app=None, memo_text="1-abcd-"))
    assert run("memo_attribution_check", rows) == [
        ("abc", "ABC", "conflict", 1, 2),
        ("abc", "abc", "match", 2, 4),
        ("abc", None, "no_memo", 3, 6),
        (None, "abcd", "recoverable", 1, 0),
    ]


def test_track_concentration(run):
    payouts = [
        payout("B", spend=1, hold=3),
        payout("B", spend=1),
        payout("A", spend=2, hold=-1),
    ]
    assert run("track_concentration", payout_history=payouts) == [
        (DAY, "buy", 0, 0, "A", 0, None, False),
        (DAY, "hold", 2, 3, "B", 1, 1.5, True),
        (DAY, "spend", 4, 2, "A", 2, 0.5, False),
    ]


class TestADayOfTwoApps:
    """App A claims 12,000 and app B 3,000, so A's 80% share of the track is reduced to 60%."""

    ROWS = (
        make_transfer("p2p", "u", "x", 100),
        make_transfer("p2p", "v", "x", 9, app="B"),
    )
    HALF_THE_CLAIMS = (
        make_track_proportions(DAY, spend=7_500 / 500_000_000, hold=0.0, buy=None),
    )

    def test_track_budget_use(self, run):
        assert run(
            "track_budget_use", self.ROWS, track_proportions=self.HALF_THE_CLAIMS
        ) == [
            (DAY, "buy", None, 0, 0, 0, False, None),
            (DAY, "hold", 0, 0, 0, 0, False, None),
            (DAY, "spend", approx(7_500), 15_000, 2, approx(7_500), True, approx(1)),
        ]

    def test_payout_explanation(self, run):
        assert run(
            "payout_explanation", self.ROWS, track_proportions=self.HALF_THE_CLAIMS
        ) == [
            (DAY, "A", "spend", 12_000, approx(-6_000), approx(-1_500), approx(4_500)),
            (DAY, "B", "spend", 3_000, approx(-1_500), approx(1_500), approx(3_000)),
        ]

    def test_flat_reward_impact(self, run):
        assert run(
            "flat_reward_impact",
            self.ROWS,
            track_proportions=[make_track_proportions(DAY)],
        ) == [
            ("A", approx(9_000), 15_000, 6_000),
            ("B", approx(6_000), 15_000, 9_000),
        ]

    def test_repeat_delivery_impact(self, run):
        """A duplicate transfer moves B's spender up one tier, so A receives 5/9 of 18,000."""
        rows = [*self.ROWS, self.ROWS[1] | {"loaded_at": at(20)}]
        assert run(
            "repeat_delivery_impact",
            rows,
            track_proportions=[make_track_proportions(DAY)],
        ) == [
            ("A", approx(10_000), approx(9_000), -1_000),
            ("B", approx(8_000), approx(6_000), -2_000),
        ]


def test_payout_history_audit(run):
    payouts = [
        payout("A", spend=1),
        payout("A", spend=2, name="other"),
        payout("B", spend=1),
    ]
    payouts += [
        payout("C", spend=2, hold=-1),
        payout("own1", hold=1),
        payout("own2", buy=1),
    ]
    rows = [
        *(spend("u", app=app) for app in ("A", "C", "own1", "own2")),
        spend("u", on=1, app="B"),
    ]
    assert run("payout_history_audit", rows, payout_history=payouts) == [
        (DAY, "A", 2, 3, True, False, False, False),
        (DAY, "B", 1, 1, False, True, False, False),
        (DAY, "C", 1, 1, False, False, False, True),
        (DAY, "own2", 1, 1, False, False, True, False),
    ]


def test_settlement_reconciliation(run):
    payments = [("A", 1.34, 15), ("A", 1.34, 21), ("B", 2.67, 15), ("C", 3, 15)]
    payments += [("D", 3, 22), ("x", None, 15)]
    amount_due, week_start = Decimal("2.68"), day(-6)
    assert run(
        "settlement_reconciliation",
        [
            make_transfer("other", "TREASURY", wallet, amount, at(days=offset))
            for wallet, amount, offset in payments
        ],
        payout_history=[payout(app, spend=2.675) for app in "ABCD"],
        developer_wallets=[
            *(registration(app, app) for app in "ABCD"),
            registration("A", "Z"),
        ],
    ) == [
        (week_start, "A", amount_due, amount_due, 2, "settled"),
        (week_start, "B", amount_due, Decimal("2.67"), 1, "short"),
        (week_start, "C", amount_due, 3, 1, "over"),
        (week_start, "D", amount_due, None, 0, "unpaid"),
        (week_start, None, None, 0, 1, "unexpected"),
        (day(1), "D", None, 3, 1, "unexpected"),
    ]


def test_volume_rollup(run):
    common_fields = {"tx_hash": "h", "user_wallet_id": "u"}
    rows = [
        spend("u", 1, **common_fields),
        make_transfer(None, "u", "v", 2, **common_fields),
        spend("v", None),
    ]
    assert run("volume_rollup", rows) == [
        (0, None, None, None, None, 3, 2, 1, 3),
        (1, DAY, None, None, None, 3, 2, 1, 3),
        (2, DAY, None, None, None, 3, 2, 1, 3),
        (3, DAY, None, "A", None, 3, 2, 1, 3),
        (4, DAY, None, "A", "spend", 2, 2, 1, 1),
        (4, DAY, None, "A", None, 1, 1, 1, 2),
    ]


def test_rolling_active_spenders(run):
    rows = [spend("u"), spend("u"), spend("v", on=6), spend(None, on=36)]
    metrics_by_offset = {
        (row[1] - DAY).days: row[2:] for row in run("rolling_active_spenders", rows)
    }
    assert list(metrics_by_offset) == list(range(37))
    assert [metrics_by_offset[offset] for offset in (0, 6, 7, 29, 30, 36)] == [
        (1, 1, 1, 1),
        (1, 2, 2, 0.5),
        (0, 1, 2, 0),
        (0, 0, 2, 0),
        (0, 0, 1, 0),
        (0, 0, 0, None),
    ]


def test_spender_retention(run):
    rows = [
        spend("u", on=-6),
        spend("v"),
        spend("v", on=1),
        spend("u", on=15),
        spend("x", on=7),
    ]
    assert run("spender_retention", rows) == [
        ("A", day(-6), 0, 2, 2, 1),
        ("A", day(-6), 1, 1, 2, 0.5),
        ("A", day(-6), 3, 1, 2, 0.5),
        ("A", day(1), 0, 1, 1, 1),
    ]


def test_tier_transitions(run):
    rows = [
        spend("u"),
        spend("u", 9.99999, 1),
        spend("u", 10, 5),
        spend("v"),
        spend("v", on=2),
    ]
    assert run("tier_transitions", rows) == [
        ("A", 1, 1, 2, 1.5, 2 / 3),
        ("A", 1, 2, 1, 4, 1 / 3),
    ]


def test_top_spenders(run):
    rows = [*map(spend, "abcdefghijk"), spend("k", 9, on=-6), spend("a", 0, on=1)]
    assert run("top_spenders", rows) == [
        (day(-6), "A", 1, "k", 10, 2, 0.5),
        *(
            (day(-6), "A", rank, wallet, 1, 1, 0.05)
            for rank, wallet in enumerate("abcdefghi", 2)
        ),
        (day(1), "A", 1, "a", 0, 1, None),
    ]


def test_activation_funnel(run):
    rows = [make_transfer("create", "w", wallet, 0, at(0)) for wallet in "abcd"]
    earn_times = {"a": at(168), "b": at(1), "c": at(2), "d": at(168, microseconds=1)}
    spend_times = {"a": at(168), "b": at(168, microseconds=1), "c": at(1)}
    rows += [
        make_transfer("earn", "w", wallet, 1, event_time)
        for wallet, event_time in earn_times.items()
    ]
    rows += [
        make_transfer("spend", wallet, "w", 1, event_time)
        for wallet, event_time in spend_times.items()
    ]
    assert run("activation_funnel", rows) == [(day(-6), "A", 4, 3, 1, 604_800)]


def test_shared_spenders(run):
    wallet_app_pairs = [
        "uA",
        "uA",
        "uB",
        "vA",
        "vB",
        "vC",
        "xA",
        (None, "A"),
        ("u", "own1"),
    ]
    rows = [spend(wallet, app=app) for wallet, app in wallet_app_pairs]
    assert run("shared_spenders", rows) == [
        ("A", "B", 2, 3, 2, 2 / 3),
        ("A", "C", 1, 3, 1, 1 / 3),
        ("B", "C", 1, 2, 1, 1 / 2),
    ]


def test_approx_busiest_wallets(run):
    rows = [make_transfer("earn", "hub", f"u{i}", 1) for i in range(2_489)]
    rows += [make_transfer("p2p", "even", "even", 1)] * 5 + [
        make_transfer("p2p", "over", None, 1)
    ] * 12
    assert run(
        "approx_busiest_wallets", rows, developer_wallets=[registration("hub")] * 2
    ) == [
        ("hub", 2_489, 5_000, True),
        ("over", 12, 5_000, False),
    ]


def test_wash_round_trips(run):
    return_times = {
        "a": at(23, seconds=3_600),
        "b": at(23, seconds=3_600, microseconds=1),
        "c": at(23),
    }
    rows = [make_transfer("p2p", wallet, "x", 5, at(23)) for wallet in "aabc"]
    rows += [
        make_transfer("p2p", "x", wallet, 5, event_time)
        for wallet, event_time in return_times.items()
    ]
    assert run("wash_round_trips", rows) == [
        (DAY, "A", 5, 2, 10, 1),
        (day(1), "A", 2, 0, 0, 0),
    ]


def test_app_funded_spends(run):
    earn_amounts = [("a", 5), ("b", 5), ("c", 5), ("c", 6)]
    spend_delays = [("a", 600), ("b", 600.000001), ("c", 0), ("d", 0)]
    rows = [
        make_transfer("earn", "w", wallet, amount, at(1))
        for wallet, amount in earn_amounts
    ]
    rows += [
        make_transfer("spend", wallet, "w", 5, at(1, seconds=delay))
        for wallet, delay in spend_delays
    ]
    assert run("app_funded_spends", rows) == [(DAY, "A", 4, 3, 1, 5, approx(400))]


def test_tier_floor_gaming(run):
    rows = [spend("u", 1), spend("u", 10, 1), spend("u", 999.9, 2), spend("u", 0.1, 2)]
    rows += [spend("v", 100.00001), spend("v", 0.99999, 1)]
    assert run("tier_floor_gaming", rows) == [("A", 4, 3, 51_000, 39_000, 39 / 51, 1)]


def test_spender_spikes(run):
    rows = [spend("u", on=offset, app=app) for offset in range(14) for app in "AB"]
    rows += [spend(wallet, on=14) for wallet in "abcd"]
    rows += [spend(wallet, on=14, app="B") for wallet in [*"abcd", None, None]]
    assert run("spender_spikes", rows) == [
        (day(14), "A", 4, 1, 0, 3, False),
        (day(14), "B", 5, 1, 0, 4, True),
    ]


def test_spender_audit_sample(run):
    wallets_by_hash = sorted(
        "abcdefg", key=lambda wallet: sha256(f"2020-02-01|A|{wallet}".encode()).digest()
    )
    assert run(
        "spender_audit_sample", [*map(spend, "abcdefg"), spend("x", 10), spend(None)]
    ) == [
        *(("A", 1, DAY, wallet, 1, 7, 1.4) for wallet in sorted(wallets_by_hash[:5])),
        ("A", 2, DAY, "x", 10, 1, 1),
    ]


def test_time_weighted_balances(run):
    rows = [
        make_transfer("earn", "w", "u", amount, at(hour), date=DAY)
        for amount, hour in ((40, 18), (10, 25))
    ]
    assert run(
        "time_weighted_balances",
        [*rows, make_transfer("p2p", "u", "v", 1, at(30))],
        developer_wallets=[registration("w")],
        opening_holdings=[opening("w", 100)],
    ) == [("w", DAY, "A", 50, 90), ("w", day(1), "A", 50, 50)]


def test_weekly_leaderboards(run):
    payouts = [payout("B", spend=1), payout("A", spend=1)]
    payouts += [payout("B", day(1), 2), payout("A", day(8), 3)]
    assert run("weekly_leaderboards", payout_history=payouts) == [
        (day(-6), "A", 1, "A", 1, None),
        (day(-6), "B", 2, "B", 1, None),
        (day(1), "B", 1, "B", 2, 2),
        (day(8), "A", 1, "A", 3, None),
    ]


def test_app_net_flow(run):
    outflows = [
        make_transfer("earn", "w", "u", 0.1),
        make_transfer("create", "w", "u", 0.2),
    ]
    rows = [
        *outflows,
        make_transfer("p2p", "u", "v", 9, at(days=1)),
        spend("u", 1, on=2),
    ]
    assert run("app_net_flow", rows) == [
        (DAY, "A", 0.3, 0, 0.3, 0.3),
        (day(2), "A", 0, 1, -1, -0.7),
    ]


def test_ledger_classification(run):
    wallet_pairs = [
        ("a", "u"),
        ("u", "b"),
        ("u", "v"),
        ("a", "b"),
        ("TREASURY", "a"),
        (None, "u"),
    ]
    rows = [
        make_transfer("spend", *pair, 1, at(hour), "wrong")
        for hour, pair in enumerate(wallet_pairs)
    ]
    rows.append(make_transfer("create", "a", "u", 0, at(9), memo_text="1-memo-x"))
    named_wallet = registration("b", "B", "ops") | {"digital_service_name": "Bee"}
    registrations = [
        registration("a", "Z"),
        registration("a"),
        registration("u", None),
        named_wallet,
        named_wallet,
    ]
    assert [
        row[6:]
        for row in run("ledger_classification", rows, developer_wallets=registrations)
    ] == [
        ("A", None, "earn", "A", "other", "u"),
        (None, "B", "spend", "B", "Bee", "u"),
        (None, None, "p2p", "other", "other", "u"),
        ("A", "B", "other", "A", "other", None),
        (None, "A", "other", "A", "other", None),
        (None, None, "other", "other", "other", None),
        ("A", None, "create", "memo", "other", "u"),
    ]
