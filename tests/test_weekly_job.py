"""Tests for the weekly report's tables, payments and published files."""

from __future__ import annotations

import csv
import json
from decimal import Decimal
from pathlib import Path

import pytest

from tallymill import Inputs
from tallymill.functions.dates import DateRange
from tallymill.functions.ledger import APP_ID_COL
from tallymill.operators import reports, settlement
from tallymill.plans.weekly import DailyResults, ReportPublisher, run_weekly_report
from tallymill.queries.weekly import weekly_report_manifest
from tests.support.accounts import KEYS, address
from tests.support.compare import collect_sorted_rows
from tests.support.faults import stopped_at
from tests.support.rows import (
    DAY,
    make_app_amount,
    day,
    payout,
    registration,
    write_inputs,
)

WEEK = DateRange(DAY, day(6))
RUN_DATE = day(21)
ACCOUNT = settlement.PayerAccount("TREASURY", 1000)


@pytest.fixture
def totals(table):
    return lambda *payouts: reports.compute_weekly_totals(
        table("payout_history", payouts), WEEK
    )


@pytest.fixture
def publication(spark, tmp_path):
    return ReportPublisher(spark, str(tmp_path / "reports"), RUN_DATE)


def read_published_outputs(folder: Path | str) -> dict[str, str]:
    """Return the text of each output under `folder` by name, concatenating part files in order."""
    contents = {file.name: file.read_text() for file in Path(folder).glob("[!._]*.*")}
    for part_file in sorted(Path(folder).rglob("part-*")):
        output_name = str(part_file.parent.relative_to(folder))
        contents[output_name] = (
            contents.get(output_name, "") + part_file.read_bytes().decode()
        )
    return contents


def test_report_week_starts_three_weeks_before_run_date(publication):
    assert publication.week == WEEK


def test_payouts_sheet_aligns_values_by_app(table):
    payouts_df = table(
        "payout_history", [payout("A", day(0), 1), payout("B", day(1), 2)]
    )
    sheet_df = reports.build_payouts_sheet(
        reports.get_weekly_payouts_by_date(payouts_df, WEEK), WEEK
    )
    assert collect_sorted_rows(
        sheet_df, APP_ID_COL, "spend_payout_d1", "spend_payout_d2", "total_payout_d7"
    ) == [
        ("A", 1, None, None),
        ("B", None, 2, None),
    ]


def test_leaderboard_rounds_half_up_and_breaks_ties_by_lowest_app_id(
    totals, many_partitions
):
    amounts = {"B": 2.675, "A": 2.6749999999, "C": 0.125}
    leaderboard_df = reports.leaderboard(
        totals(*(payout(app, spend=amount) for app, amount in amounts.items()))
    )
    assert collect_sorted_rows(leaderboard_df, "rank", APP_ID_COL, "pay") == [
        (1, "A", Decimal("2.68")),
        (2, "B", Decimal("2.68")),
        (3, "C", Decimal("0.13")),
    ]


def test_deductions_are_exact_and_can_make_payment_unpayable(totals, table):
    totals_df = totals(
        payout("A", spend=100.10), payout("B", spend=5), payout("C", spend=5)
    )
    wallets = [
        registration("w2"),
        registration("w1"),
        registration("w1"),
        registration("w3", "B"),
    ]
    deductions = [make_app_amount("A", Decimal("0.10"))] * 2 + [
        make_app_amount("B", Decimal(10))
    ]
    instructions_df = settlement.payment_instructions(
        reports.with_payout_wallet(totals_df, table("developer_wallets", wallets)),
        table("payout_deductions", deductions),
    )
    assert collect_sorted_rows(
        instructions_df, APP_ID_COL, "destination", "amount", "payable"
    ) == [
        ("A", "w1", Decimal("99.90"), True),
        ("B", "w3", Decimal("-5.00"), False),
        ("C", None, Decimal("5.00"), False),
    ]


@pytest.mark.parametrize(
    ("payments", "sizes"),
    [(0, []), (13, [13]), (25, [25]), (26, [25, 1]), (51, [25, 25, 1])],
)
def test_every_payment_is_in_exactly_one_batch(
    totals, table, many_partitions, payments, sizes
):
    apps = [f"app{i:02}" for i in range(payments)]
    totals_df = totals(*(payout(app, spend=1) for app in apps)).selectExpr(
        "*", "'w' AS wallet"
    )
    instructions_df = settlement.payment_instructions(
        totals_df, table("payout_deductions")
    )
    batches = (
        settlement.payment_batches(instructions_df, ACCOUNT).orderBy("batch").collect()
    )

    assert [(batch.sequence, batch.fee) for batch in batches] == [
        (1001 + i, 100 * size) for i, size in enumerate(sizes)
    ]
    assert [
        payment[APP_ID_COL] for batch in batches for payment in batch.operations
    ] == apps


def test_payout_csv_round_trips_special_characters(table, publication):
    # Synthetic contact values covering common CSV quoting and escaping edge cases.
    texts = [" a ", 'q"q', '""', "c,c", "b\\", '\\"', "#", "Ж😀", "null"]
    texts += ["l\nf", "c\rr", "w\r\nw", "\n", "\r"]
    apps = [f"#{i:02}" for i in range(len(texts))]
    contacts = [
        {APP_ID_COL: app, "contact": t, "email": t}
        for app, t in zip(apps, texts, strict=True)
    ]
    summary_df = reports.build_weekly_summary(
        table("payout_history", [payout(app, spend=1e21) for app in apps]),
        table("developer_wallets"),
        table("app_contacts", contacts),
        WEEK,
    )
    published_df = publication.payout_csv(summary_df)
    assert collect_sorted_rows(published_df, "row_index", "contact", "email") == [
        (i, text, text) for i, text in enumerate(texts)
    ]

    with Path(publication.folder, "payout.csv").open(
        newline="", encoding="utf-8"
    ) as file:
        records = list(csv.DictReader(file))
    assert [record["email"] for record in records] == texts
    assert (records[0]["total_payout"], records[0]["buy_payout"]) == (
        f"{10**21}.00",
        "0.00",
    )


@pytest.mark.parametrize(
    ("payouts", "records"),
    [
        ([], []),
        (
            [payout("A", spend=1, name=None), payout("B", spend=2.5, name='"B"\n')],
            [
                {"rank": 1, "app": '"B"\n', "pay": 2.5},
                {"rank": 2, "app": None, "pay": 1},
            ],
        ),
    ],
)
def test_leaderboard_is_written_as_single_json_object(
    totals, publication, many_partitions, payouts, records
):
    published_df = publication.leaderboard(reports.leaderboard(totals(*payouts)))
    assert json.loads(
        Path(publication.folder, "payout_leaderboard.json").read_text()
    ) == {
        "data": records,
        "config": {"start_date": "2020-02-01", "end_date": "2020-02-07"},
    }
    assert published_df.count() == len(records)


def test_run_publishes_all_outputs_and_rerun_overwrites_only_same_week(
    spark, publication, tmp_path
):
    folder = write_inputs(
        tmp_path / "inputs",
        payout_history=[
            payout("A", spend=3),
            payout("B", spend=4),
            payout("A", day(-1), 1),
        ],
        developer_wallets=[registration("wA")],
        # Fictitious contact details.
        app_contacts=[
            {APP_ID_COL: "A", "contact": "Sam Sample", "email": "sam@example.com"}
        ],
    )
    inputs = Inputs(spark, folder)
    other_week_dir = tmp_path / "reports" / str(day(14))
    other_week_dir.mkdir(parents=True)

    def run_report() -> dict[str, str]:
        run_weekly_report(
            inputs, DailyResults.from_ledger(inputs, WEEK), publication, ACCOUNT
        )
        return read_published_outputs(publication.folder)

    outputs = run_report()
    sheets = ("summary", "prior_lifetime", "payouts", "spend", "hold", "buy")
    manifest_names = {
        "payout.csv",
        "payout_leaderboard.json",
        "payment_batches",
        *sheets,
    }
    assert outputs.keys() == manifest_names | {"manifest.json", "unpayable"}
    assert {
        entry["name"] for entry in json.loads(outputs["manifest.json"])["data"]
    } == manifest_names
    assert [name for name, text in outputs.items() if "sam" in text.lower()] == [
        "payout.csv"
    ]
    assert json.loads(outputs["unpayable"])[APP_ID_COL] == "B"
    assert len(list(Path(publication.staging_folder).iterdir())) == 6

    status_file = Path(publication.folder, "status")
    with stopped_at(ReportPublisher, "sheet", lambda _, name, rows: name == "hold"):
        run_report()
    assert status_file.read_text() == "publishing"
    assert read_published_outputs(publication.folder)["manifest.json"] == ""
    assert run_report() == outputs
    assert status_file.read_text() == "published"
    assert other_week_dir.exists()


def test_manifest_lists_record_counts_totals_and_dates(spark, tmp_path):
    folder = write_inputs(
        tmp_path / "inputs",
        payout_history=[
            payout("A", spend=3.005, name="two\nlines"),
            payout("B", spend=4),
        ],
        legacy_payouts=[
            make_app_amount("A", 705_545_440.19354),
            make_app_amount("B", 1.5e-7),
        ],
        developer_wallets=[registration("wA"), registration("wB", "B")],
        payout_deductions=[make_app_amount("A", Decimal(1))],
        wallet_addresses=[{"entry_id": 1, "wallet": "wA", "address": address(KEYS[1])}],
    )
    manifest_df = weekly_report_manifest(
        spark, folder, run_date=RUN_DATE, root=str(tmp_path)
    )
    null_dates, total = [None] * 7, Decimal("7.01")
    assert collect_sorted_rows(manifest_df) == [
        ("buy", 0, None, *WEEK),
        ("hold", 0, None, *WEEK),
        ("payment_batches", 2, Decimal("6.01"), *null_dates),
        ("payout.csv", 2, total, *null_dates),
        ("payout_leaderboard.json", 2, total, *null_dates),
        ("payouts", 2, None, *WEEK),
        ("prior_lifetime", 2, None, *null_dates),
        ("spend", 0, None, *WEEK),
        ("summary", 2, total, *null_dates),
        ("xdr0.xdr", 1, Decimal("2.01"), *null_dates),
    ]
    prior_lifetime_csv = read_published_outputs(tmp_path / str(RUN_DATE))[
        "prior_lifetime"
    ]
    assert prior_lifetime_csv.splitlines()[1:] == ["A,705545440.19354", "B,0.00000015"]
