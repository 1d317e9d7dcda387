"""Synthetic edge-case input tables with frequent ties, nulls, duplicates and boundary values.

Values are drawn from small pools, so rows collide far more often than in a real ledger.
"""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal
from random import Random

from tests.support.rows import (
    make_app_amount,
    at,
    day,
    opening,
    payout,
    make_track_proportions,
    registration,
    make_transfer,
)

# The last two sort differently by code point than by UTF-16 code unit.
APPS = [
    "app1",
    "app2",
    "App1",
    "app1 ",
    "own1",
    "OWN1",
    "other",
    "",
    "Ａ",
    "\U0001f600",
]
NAMES = [
    "One",
    "one",
    "Two, Inc.",
    ' "Three"\\ ',
    "Четыре\r\n4",
    "",
    "TestApp",
    "other",
    None,
]
USERS = [*(f"user{number}" for number in range(14)), "USER1", "", "Ａ", "\U0001f600"]
APP_WALLETS = [f"wallet{number}" for number in range(14)]
TX_TYPES = ["earn", "spend", "p2p"] * 4 + ["create", "other", "SPEND", "earn ", None]
AMOUNTS = [
    0.0,
    -0.0,
    0.1,
    0.2,
    0.7,
    1.0,
    9.99999,
    10.0,
    100.0,
    1e3,
    -5.0,
    2345678.90123,
    None,
]
DEDUCTIONS = [Decimal("0.20"), Decimal(-1), Decimal(10**7), None]
MEMOS = [
    "1-app1-x",
    "1-app2-",
    "1-abc-\n",
    "1-ab-",
    "1-abcde-",
    " 1-app1-",
    "x\n1-app1-",
    "",
    None,
]

# Every time threshold the jobs use, at the exact boundary and one microsecond either side.
DELAYS = [
    timedelta(seconds=seconds, microseconds=offset_micros)
    for seconds in (0, 600, 1_800, 3_600, 168 * 3_600)
    for offset_micros in (-1, 0, 0, 1)
]


def tables(seed: int, size: int = 1_200) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice
    transfers = [row for _ in range(size) for row in _generate_transfer_scenario(rng)]
    rng.shuffle(transfers)
    payout_amounts = [0.0, 0.0, 0.125, 2.675, 1_000.5, 1_000.5, 250_000.00001, -40.25]
    proportions = [0.5, 0.25, 0.25, 1e-5, 1e-6, 1e-9, 0.0, None]
    return {
        "transfers": transfers,
        "transfer_feed": _generate_feed_lines(rng, transfers),
        "developer_wallets": [
            registration(
                choice([*APP_WALLETS, "", None]),
                choice([*APPS, None]),
                choice(["reward", "reward", "hold", "ops", "HOLD", None]),
            )
            for _ in range(30)
        ],
        "opening_holdings": [
            opening(
                wallet,
                choice([0.0, -1_000.0, 0.00001, 5e7, 2e9, None]),
                choice([*APPS, None]),
                day(choice([-32, -32, -32, -60, -10, -1, 0, 3, 40])),
                name=choice(NAMES),
            )
            for wallet in [*APP_WALLETS[2:], "user0", ""]
        ],
        "payout_history": [
            payout(
                choice(APPS),
                day(-rng.randint(1, 30)),
                *rng.choices(payout_amounts, k=3),
                name=name,
            )
            for name in rng.choices(NAMES, k=220)
        ],
        "legacy_payouts": [
            make_app_amount(
                choice([*APPS, "retired", None]), choice([7.0, 1e8, -3.0, None])
            )
            for _ in range(9)
        ],
        "app_contacts": [
            {
                "digital_service_id": app,
                "contact": choice(NAMES),
                "email": choice(NAMES),
            }
            for app in rng.choices([*APPS, None], k=20)
        ],
        "payout_deductions": [
            make_app_amount(choice([*APPS, None]), choice(DEDUCTIONS)) for _ in range(7)
        ],
        "wallet_addresses": [],
        "wallet_reviews": [
            {
                "review_id": review_id,
                "wallet": choice(USERS),
                "reviewed_on": day(choice([27, 28, 29, 30])),
                "is_fake": choice([True, False, None]),
            }
            for review_id in range(25)
        ],
        "track_proportions": [
            make_track_proportions(
                track_date,
                *(rng.choices(proportions, k=3) if rng.random() < 0.7 else ()),
            )
            for track_date in [
                *map(day, range(-33, 24)),
                day(334),
                day(335),
                day(336),
                None,
            ]
            for _ in range(choice([0, 1, 1, 1, 1, 1, 1, 1, 2]))
        ],
        "carryover_additions": [
            {"date": addition_date, "amount": amount}
            for addition_date, amount in [
                (day(-40), 1e9),
                (day(0), 5e8),
                (day(0), 5e8),
                (day(2), None),
                (None, 7.0),
                (day(12), -1e12),
                (day(14), 1e12),
            ]
        ],
    }


def _generate_transfer_scenario(rng: Random) -> list[dict]:
    """Generate a transfer, often with follow-ups at boundary delays and sometimes a redelivery."""
    choice = rng.choice
    tx_type = choice(TX_TYPES)
    user = choice([*USERS, None])
    counterparty = choice([*APP_WALLETS, "TREASURY", None])
    if tx_type in ("p2p", "create"):
        counterparty = choice([*USERS, "wallet0"])
    wallet_pair = (
        (counterparty, user) if tx_type in ("earn", "create") else (user, counterparty)
    )
    if tx_type == "other":
        wallet_pair = (choice(["TREASURY", "wallet3"]), counterparty)
    event_time = at(choice([0, 9, 9, 23.75]), days=rng.randint(-34, 21))
    app = choice([*APPS, "app1", "app1", "app1", "app2", None])
    transfers = [make_transfer(tx_type, *wallet_pair, choice(AMOUNTS), event_time, app)]
    for _ in range(choice([0, 1, 2])):
        previous = transfers[-1]
        next_tx_type = {"earn": "spend", "create": "earn"}.get(
            previous["tx_type"], previous["tx_type"]
        )
        wallet_pair = (
            wallet_pair if previous["tx_type"] == "create" else wallet_pair[::-1]
        )
        transfers.append(
            make_transfer(
                next_tx_type,
                *wallet_pair,
                previous["amount"],
                previous["time"] + choice(DELAYS),
                app,
            )
        )
    for row in transfers:
        row["date"] += timedelta(days=choice([0] * 12 + [-1, 1]))
        load_cutoff = at(36, days=(row["date"] - day(0)).days)
        row.update(
            tx_hash=f"hash{rng.randrange(400)}",
            digital_service_name=choice(NAMES),
            memo_text=choice(MEMOS),
            business_unit=choice(["games", "Games", None]),
            user_wallet_id=user,
            loaded_at=choice(
                [row["time"]] * 6 + [load_cutoff + choice(DELAYS), load_cutoff]
            ),
        )
    if rng.random() < 0.2:
        original = transfers[0]
        transfers.append(
            original
            | choice([{}, {"loaded_at": at(days=30)}, {"amount": choice(AMOUNTS)}])
        )
    return transfers


def _generate_feed_lines(rng: Random, transfers: list[dict]) -> list[dict]:
    """Generate feed lines that duplicate, update or add transactions, some deliberately malformed."""
    choice = rng.choice
    invalid_fields = [
        {"date": "2020-02-30"},
        {"time": "noon"},
        {"amount": "12"},
        {"tx_hash": None},
    ]
    lines = []
    for line_id, row in enumerate(rng.sample(transfers, 120)):
        record = row | {
            "tx_hash": f"hash{rng.randrange(370, 430)}",
            "date": str(row["date"]),
            "time": row["time"].isoformat().replace("+00:00", "Z"),
            "loaded_at": "ignored",
        }
        text = json.dumps(
            record | choice([{}] * 12 + invalid_fields),
            ensure_ascii=choice([True, False]),
        )
        text = choice([text] * 15 + [text[:-1], text + text, f"[{text}]", "", None])
        lines.append(
            {
                "line_id": line_id,
                "file_name": f"extract-{line_id % 3}",
                "line_text": text,
            }
        )
    return lines
