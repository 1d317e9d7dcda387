"""End-to-end CLI tests, from an empty warehouse to transaction files."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymill import Policy, Tier
from tallymill.cli import main
from tallymill.queries.catalog import get_all_queries
from tests.support.accounts import KEYS, address
from tests.support.rows import (
    DAY,
    at,
    day,
    payout,
    make_track_proportions,
    registration,
    make_transfer,
    write_inputs,
)


def records(output_path: Path) -> list[dict]:
    part_files = (
        [output_path] if output_path.is_file() else sorted(output_path.glob("part-*"))
    )
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def test_pays_settles_and_restates_one_day(spark, tmp_path, capsys):
    def create_inputs(name: str, spenders: str) -> str:
        return write_inputs(
            tmp_path / name,
            transfers=[make_transfer("spend", wallet, "w", 5) for wallet in spenders],
            developer_wallets=[registration(address(KEYS[1]))],
            payout_history=[payout("A", day(-1), spend=1)],
            track_proportions=[make_track_proportions(DAY)],
        )

    policy_path = tmp_path / "policy.toml"
    policy_path.write_text(f'report_days = 1\ntreasury_wallet = "{address(KEYS[0])}"')
    common_args = f"--warehouse {tmp_path}/warehouse --policy {policy_path} --inputs"
    on_time_dir = create_inputs("on_time", "u")
    complete_dir = create_inputs("complete", "uv")
    weekly_command = f"weekly {day(21)} {common_args} {on_time_dir} --reports {tmp_path} --sequence 7 --envelopes"

    main(f"import-history {common_args} {on_time_dir}".split())
    with pytest.raises(SystemExit):
        main(weekly_command.split())
    assert f"unfinished dates: {DAY}" in capsys.readouterr().err

    main(f"{weekly_command} --backfill-from {DAY}".split())
    (batch,) = records(tmp_path / str(day(21)) / "envelopes_checklist")
    assert (batch["sequence"], batch["fee"], batch["total_amount"]) == (
        "8",
        "100",
        "2000.00",
    )

    main(
        f"restate {DAY} {DAY} {common_args} {complete_dir} --copy {tmp_path}/restated".split()
    )
    (adjustment_row,) = records(tmp_path / "restated" / "adjustments")
    assert float(adjustment_row["adjustment"]) == 2000

    with pytest.raises(SystemExit):
        main(
            f"restate {DAY} {DAY} {common_args} {complete_dir} --copy {tmp_path}/warehouse".split()
        )
    assert "already holds payouts" in capsys.readouterr().err


def test_daily_run_after_gap_requires_allow_gap_flag(spark, tmp_path, capsys):
    input_dir = write_inputs(
        tmp_path / "inputs",
        transfers=[make_transfer("spend", "u", "w", 5)],
        track_proportions=[make_track_proportions(DAY)],
    )
    daily_command = f"daily {DAY} --inputs {input_dir} --warehouse {tmp_path}/warehouse"
    with pytest.raises(SystemExit):
        main(daily_command.split())
    assert f"{day(-1)} is not booked" in capsys.readouterr().err

    main(f"{daily_command} --allow-gap".split())
    assert pq.read_table(tmp_path / "warehouse" / "payouts")[
        "total_payout"
    ].to_pylist() == [2000]


def test_reports_imported_week_without_daily_runs(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "inputs", payout_history=[payout("A", DAY, spend=3)]
    )
    common_args = (
        f"--inputs {input_dir} --warehouse {tmp_path}/warehouse --reports {tmp_path}"
    )
    main(f"weekly {day(21)} {common_args} --sequence 0 --imported".split())
    (payout_row,) = records(tmp_path / str(day(21)) / "payout.csv")
    assert payout_row["total_payout"] == "3.00"


def test_load_and_compact_are_idempotent(spark, tmp_path, capsys):
    rows = [
        make_transfer("p2p", "u", "v", 1),
        make_transfer("p2p", "u", "v", 2, loaded_at=at(days=3)),
    ]
    input_dir = write_inputs(tmp_path / "inputs", transfers=rows)
    for _ in range(2):
        main(f"load --inputs {input_dir} --store {tmp_path}".split())
        main(f"compact --store {tmp_path} --file-mb 1".split())
    assert capsys.readouterr().out == "merged 1 dates\nmerged 0 dates\n"
    assert sorted(pq.read_table(tmp_path / "loaded_ledger")["amount"].to_pylist()) == [
        1,
        2,
    ]


def test_query_validates_date_parameter_and_writes_to_output_path(
    spark, small_folder, tmp_path
):
    command = f"query weekly_spenders --inputs {small_folder} --output {tmp_path}/result --set"
    with pytest.raises(SystemExit):
        main(f"{command} cutoff={day(21)}".split())
    main(f"{command} run_date={day(21)}".split())
    assert min(pq.read_table(tmp_path / "result")["date"].to_pylist()) == DAY


def test_list_command_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition("(")[0] for line in lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in lines)


def test_policy_file_overrides_only_specified_fields(tmp_path):
    path = tmp_path / "policy.toml"
    path.write_text("""
        horizon = 2020-02-01
        excluded_ids = ["x"]
        tiers = [{column = "n", floor = 1, reward = 2}]""")
    expected = Policy(horizon=DAY, excluded_ids=("x",), tiers=(Tier("n", 1, 2),))
    assert Policy.from_toml(str(path)) == expected


@pytest.mark.parametrize(
    "text", ["budget = 1", "batch_size = 0", "monopoly_ceiling = 0.4", "tiers = []"]
)
def test_rejects_invalid_policy(tmp_path, text):
    (tmp_path / "policy.toml").write_text(text)
    with pytest.raises(ValueError):
        Policy.from_toml(str(tmp_path / "policy.toml"))
