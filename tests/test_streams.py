"""Verify that streams match batch results across arrival orders, batch boundaries and restarts."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymill import Inputs
from tallymill.queries import streams, streams_sql
from tallymill.sources import schemas
from tallymill.sources.scratch import Scratch
from tallymill.streaming.ingest import DeduplicatedLedgerStream
from tallymill.streaming.measures import SpenderBucketStream, WalletBalanceStream
from tallymill.streaming.monitors import SessionStream
from tallymill.streaming.state import StateTable
from tests.support import awkward
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.faults import stopped_at
from tests.support.rows import (
    to_arrow_table,
    at,
    day,
    opening,
    registration,
    make_transfer,
)
from tests.support.traffic import (
    LARGE_LEDGER_BYTES,
    generate_large_ledger,
    measure_shuffle_bytes,
)

STREAM_NAMES = [name for name in vars(streams) if name.startswith("stream_")]


def add_input_file(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Append `rows` to an input table as a new Parquet file."""
    dataset_dir = folder / f"{table_name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary path and rename, so a running stream never reads a partial file.
    temp_file = folder / "arriving"
    pq.write_table(to_arrow_table(table_name, rows), temp_file)
    temp_file.rename(dataset_dir / f"{len(list(dataset_dir.iterdir()))}.parquet")


@pytest.fixture(scope="module")
def tables():
    tables = awkward.tables(seed=2, size=4_000)
    transfers_in_range = [
        row for row in tables["transfers"] if day(-2) <= row["date"] <= day(4)
    ]
    return tables | {
        "transfers": transfers_in_range,
        "transfer_feed": tables["transfer_feed"][:40],
    }


@pytest.mark.parametrize("name", STREAM_NAMES)
def test_out_of_order_and_replayed_batches_match_batch_result(
    spark, tables, tmp_path, name
):
    folder = tmp_path / "inputs"
    streaming_tables = ("transfers", "transfer_feed")

    def add_batch(batch_index: int) -> None:
        for table_name in streaming_tables:
            add_input_file(folder, table_name, tables[table_name][batch_index::2])

    def run_stream():
        return getattr(streams, name)(spark, str(folder), root=str(tmp_path / "job"))

    for table_name in schemas.INPUT_SCHEMAS.keys() - streaming_tables:
        add_input_file(folder, table_name, tables[table_name])
    add_batch(0)
    run_stream()
    add_batch(1)
    # Fail after the batch writes its output but before Spark commits it, forcing a replay.
    with stopped_at(Scratch, "__exit__", lambda scratch, *_: "-batch-" in scratch.path):
        run_stream()
    result_df = run_stream()
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), str(folder))


def test_running_stream_updates_spender_tier(spark, tmp_path):
    job = SpenderBucketStream(spark, str(tmp_path / "job"))
    add_input_file(tmp_path, "transfers", [make_transfer("spend", "u", "w", 6)])
    query = job.start(
        Inputs(spark, str(tmp_path)).stream("transfers"), interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.result(), "das", "s1_9", "s10_99") == [(1, 1, 0)]
        add_input_file(tmp_path, "transfers", [make_transfer("spend", "u", "w", 4)])
        # The first call may return after a trigger that listed files just before the new one arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_sorted_rows(job.result(), "das", "s1_9", "s10_99") == [(1, 0, 1)]
    finally:
        query.stop()


def test_late_transfer_merges_sessions_across_midnight(spark, tmp_path):
    def make_spend(hour: float) -> dict:
        return make_transfer("spend", "u", "w", 1, at(hour), user_wallet_id="u")

    job = SessionStream(spark, str(tmp_path / "job"))
    inputs = Inputs(spark, str(tmp_path))
    add_input_file(tmp_path, "transfers", [make_spend(23.75), make_spend(24.75)])
    assert job.catch_up(inputs.stream("transfers")).count() == 2

    add_input_file(tmp_path, "transfers", [make_transfer("other", "w", "w", 1)])
    add_input_file(tmp_path, "transfers", [make_spend(24.25)])
    sessions_df = job.catch_up(inputs.stream("transfers", files_per_batch=1))
    assert collect_sorted_rows(sessions_df) == [("u", "A", at(23.75), at(24.75), 3, 3)]


def test_deduplication_shuffles_only_candidate_duplicates(
    spark, many_partitions, tmp_path
):
    rows = generate_large_ledger()
    near_duplicate, late_near_duplicate = (
        rows[0] | {"tx_details": text} for text in ("alike", "later")
    )
    job = DeduplicatedLedgerStream(spark, str(tmp_path / "job"))
    inputs = Inputs(spark, str(tmp_path))
    add_input_file(
        tmp_path, "transfers", [rows[1] | {"loaded_at": at(99)}, *rows, near_duplicate]
    )
    assert (
        measure_shuffle_bytes(spark, lambda: job.catch_up(inputs.stream("transfers")))
        < LARGE_LEDGER_BYTES / 3
    )

    add_input_file(
        tmp_path, "transfers", [rows[2] | {"loaded_at": at(99)}, late_near_duplicate]
    )
    columns = ("tx_hash", "tx_details", "loaded_at")
    actual = collect_sorted_rows(job.catch_up(inputs.stream("transfers")), *columns)
    assert sorted(actual) == sorted(
        tuple(map(row.get, columns))
        for row in [*rows, near_duplicate, late_near_duplicate]
    )


def test_deduplicates_on_all_columns_except_loaded_at(spark, tmp_path):
    original = make_transfer("p2p", "a:1:b", None, 0.0, tx_hash="h")
    duplicates = [
        original | {"loaded_at": at(days=90)},
        original | {"amount": -0.0, "loaded_at": at(13)},
    ]
    distinct_rows = [
        original | {"destination": ""},
        original | {"source": "a", "destination": "b"},
        original | {"time": at(12, microseconds=1)},
    ]
    add_input_file(tmp_path, "transfers", [*duplicates, original, *distinct_rows])
    job = DeduplicatedLedgerStream(spark, str(tmp_path / "job"))
    deduplicated_df = job.catch_up(Inputs(spark, str(tmp_path)).stream("transfers"))
    assert collect_sorted_rows(deduplicated_df, "loaded_at") == [(at(12),)] * 4


def test_late_row_updates_only_affected_state_keys(spark, table, tmp_path):
    def make_payment(user_id: int, day_offset: int, amount: int = 1) -> dict:
        wallet = f"u{user_id}"
        app = f"app{user_id % 10}"
        event_time = at(user_id % 24, days=day_offset)
        return make_transfer(
            "spend", wallet, app, amount, event_time, app, user_wallet_id=wallet
        )

    apps = [f"app{i}" for i in range(10)]
    developer_wallets_df = table(
        "developer_wallets", [registration(app, app) for app in apps]
    )
    opening_holdings_df = table(
        "opening_holdings", [opening(app, 5, app) for app in apps]
    )
    jobs = [
        SpenderBucketStream(spark, str(tmp_path / "a")),
        SessionStream(spark, str(tmp_path / "b")),
        DeduplicatedLedgerStream(spark, str(tmp_path / "c")),
        WalletBalanceStream(
            spark, str(tmp_path / "d"), developer_wallets_df, opening_holdings_df
        ),
    ]
    history = [
        make_payment(user_id, day_offset)
        for user_id in range(300)
        for day_offset in range(4)
    ]
    for rows in (history, [make_payment(7, day_offset=2, amount=9)]):
        add_input_file(tmp_path, "transfers", rows)
        for job in jobs:
            job.catch_up(Inputs(spark, str(tmp_path)).stream("transfers"))

    delta_row_counts = {
        path.parent.name: len(pq.read_table(path))
        for path in tmp_path.glob("*/*/level0-1")
    }
    single_update_tables = (
        "totals",
        "buckets",
        "sessions",
        "fingerprints",
        "legs",
        "slots",
    )
    assert delta_row_counts == dict.fromkeys(single_update_tables, 1) | {"balances": 2}
    balances_df = jobs[-1].result().filter("wallet = 'app7'")
    assert collect_sorted_rows(balances_df, "end_of_day_balance") == [
        (35,),
        (65,),
        (104,),
        (134,),
    ]


def test_delta_compaction_preserves_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallymill.streaming.state.MERGED_AT_ONCE", 2)
    state_schema = schemas.schema(wallet=schemas.STRING, value=schemas.LONG)
    state, expected = (
        StateTable(spark, str(tmp_path), state_schema, "wallet", ["wallet"]),
        {},
    )
    wallets = ["a", None, "b", "a", "c", None, "d"]
    for batch_id, (wallet, deleted_wallet) in enumerate(
        zip(wallets, ["x", "x", "a", "x", "b", "x", "c"])
    ):
        upserts_df, deletes_df = (
            spark.createDataFrame([(w, batch_id)], state_schema)
            for w in (wallet, deleted_wallet)
        )
        for _ in range(1 + (batch_id == 3)):
            state.record(batch_id, upserts_df, deletes_df)
        previous_df = state.matching(upserts_df.select("wallet"), batch_id)
        assert dict(collect_sorted_rows(previous_df)) == {
            w: value for w, value in expected.items() if w == wallet
        }
        expected = {
            w: value for w, value in expected.items() if w != deleted_wallet
        } | {wallet: batch_id}
    assert (
        dict(collect_sorted_rows(state.read())) == expected == {"a": 3, None: 5, "d": 6}
    )
    assert len(list(tmp_path.glob("level*"))) == 3


def test_stream_deduplicates_after_log_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallymill.streaming.job.COMPACT_EVERY", 4)
    for amount in (1, 2, 3, 4, 1):
        add_input_file(tmp_path, "transfers", [make_transfer("p2p", "u", "v", amount)])
    job = DeduplicatedLedgerStream(spark, str(tmp_path / "job"))
    deduplicated_df = job.catch_up(
        Inputs(spark, str(tmp_path)).stream("transfers", files_per_batch=1)
    )
    assert collect_sorted_rows(deduplicated_df, "amount") == [(1,), (2,), (3,), (4,)]
    assert len(job.ledger.pieces(day(0))) <= 2
