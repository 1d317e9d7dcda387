"""Test extract line parsing, load idempotency and recovery from interrupted loads."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymill import Inputs, Warehouse
from tallymill.operators import screening
from tallymill.operators.spenders import spender_buckets
from tallymill.plans.loading import (
    FeedStore,
    IncrementalLedger,
    MergedLedger,
    ValidatedLedger,
)
from tallymill.plans.maintenance import (
    SpenderBucketArchive,
    refresh_late_dates,
    roll_snapshot_forward,
)
from tallymill.queries.loading import feed_ingest, feed_merge
from tallymill.queries.streams import stream_feed_ingest
from tallymill.sources import schemas
from tallymill.sources.feed import parse_feed
from tallymill.sources.inputs import SchemaMismatchError
from tallymill.sources.tables import DatePartitionedTable, LineQuarantine
from tests.support.compare import collect_sorted_rows
from tests.support.faults import stopped_at
from tests.support.rows import (
    DAY,
    to_arrow_table,
    at,
    day,
    opening,
    registration,
    make_transfer,
    write_inputs,
)
from tests.support.traffic import (
    LARGE_LEDGER_BYTES,
    generate_large_ledger,
    count_rows_read,
    measure_shuffle_bytes,
)


def line(**fields) -> str:
    return json.dumps(
        {"tx_hash": "h", "date": str(DAY), "time": f"{DAY}T10:00:00Z"} | fields
    )


# Synthetic extract lines by expected parse status. Most are deliberately invalid.
LINES_BY_STATUS = {
    "accepted": [
        line(),
        f" {line()}\n",
        line(amount=None),
        line(amount=-1e-5),
        line(amount=10**20),
        line(unknown={"date": [1]}, Amount="x"),
        line(date="2020-02-29", time="2020-02-29T23:59:59.999999Z"),
    ],
    "malformed": [
        None,
        "",
        "null",
        "7",
        '"text"',
        line()[:-1],
        line() + " junk",
        line() + line(),
        f"{line()},{line()}",
        f"{line()},{line()}]",
        f"[{line()}]",
        line().replace('"', "'"),
        line(amount=float("nan")),
    ],
    "missing_field": [
        "{}",
        line(tx_hash=None),
        line(time=None, amount="bad"),
        line().replace("date", "DATE"),
    ],
    "bad_value": [
        *(
            line(date=text)
            for text in ("2020-02-30", "2020-2-1", "2020-02-01 ", "", 20200201)
        ),
        line(date="0000-01-01"),
        line(time="2020-02-01T24:00:00Z"),
        line(time="2020-02-01T10:00:60Z"),
        line(time="2020-02-01T10:00:00"),
        line(time="2020-02-01T10:00:00+00:00"),
        line(time="2020-02-01T10:00:00.1234567Z"),
        line(time="2021-02-29T10:00:00Z"),
        *(line(amount=value) for value in ("12", "", True, [1], {"value": 1})),
        line(amount={"a": 1, "b": 2}).replace('"b"', '"a"'),
    ],
}


@pytest.fixture
def feed(table):
    def build_feed(**lines_by_file: list[str]):
        lines = [
            (file_name, text)
            for file_name, texts in lines_by_file.items()
            for text in texts
        ]
        rows = [
            {"line_id": line_id, "file_name": file_name, "line_text": text}
            for line_id, (file_name, text) in enumerate(lines)
        ]
        return table("transfer_feed", rows)

    return build_feed


def list_partition_files(table: DatePartitionedTable, day_offset: int) -> set[Path]:
    files = set(Path(table.path, f"date={day(day_offset)}").glob("*.parquet"))
    assert files
    return files


def test_parse_feed_assigns_first_matching_status(feed):
    parsed_df = parse_feed(feed(**LINES_BY_STATUS))
    assert (
        collect_sorted_rows(
            parsed_df.filter("status != file_name"), "line_text", "status"
        )
        == []
    )


def test_parse_feed_casts_fields_and_preserves_strings(feed):
    text = line(time=f"{DAY}T10:00:00.5Z", amount=12, source=" é\n", memo_text="")
    columns = ("date", "time", "amount", "source", "memo_text", "destination")
    assert collect_sorted_rows(parse_feed(feed(a=[text])), *columns) == [
        (DAY, at(10, milliseconds=500), 12.0, " é\n", "", None)
    ]


def test_ingest_is_idempotent(spark, feed, tmp_path):
    store = FeedStore(spark, str(tmp_path))
    feed_df = feed(a=[line(), line(), "junk"])
    store.ingest(feed_df, load_id=0)
    store.ingest(feed_df, load_id=0)
    assert collect_sorted_rows(store.accepted.read(), "line_id") == [(0,), (1,)]
    assert collect_sorted_rows(store.quarantine.read()) == [
        (2, "a", "junk", "malformed")
    ]


def test_load_handles_calendar_boundary_dates(spark, feed, tmp_path):
    dates = ["0001-01-01", "1582-10-10", "9999-12-31"]
    feed_df = feed(
        a=[line(tx_hash=text, date=text, time=f"{text}T00:00:00Z") for text in dates]
    )
    store = FeedStore(spark, str(tmp_path))
    merged_ledger = MergedLedger(spark, str(tmp_path))
    store.ingest(feed_df, load_id=0)
    merged_ledger.merge(feed_df)
    for table in (store.accepted, merged_ledger.table):
        assert [
            str(stored_date)
            for (stored_date,) in collect_sorted_rows(table.read(), "date")
        ] == dates


def test_reload_overwrites_its_partitions_in_accepted_and_quarantine_tables(
    spark, tmp_path
):
    store = ValidatedLedger(spark, str(tmp_path / "store"))
    initial_rows = [
        make_transfer("p2p", "u", "v", -1),
        make_transfer("p2p", "u", "v", 2, at(days=-1)),
    ]
    store.load(Inputs(spark, write_inputs(tmp_path / "first", transfers=initial_rows)))
    corrected_dir = write_inputs(
        tmp_path / "second", transfers=[make_transfer("p2p", "u", "v", 1)] * 2
    )
    for _ in range(2):
        store.load(Inputs(spark, corrected_dir))
    assert collect_sorted_rows(store.accepted.read(), "amount") == [(1,), (1,), (2,)]
    assert store.quarantine.read().isEmpty()


def test_load_raises_on_schema_mismatch(spark, tmp_path):
    arrow_table = to_arrow_table("transfers", [make_transfer("p2p", "u", "v", 1)]).drop(
        ["amount", "memo_text"]
    )
    pq.write_table(
        arrow_table.append_column("amount", pa.array(["1"])),
        tmp_path / "transfers.parquet",
    )
    with pytest.raises(
        SchemaMismatchError, match="amount is string.*memo_text is missing"
    ):
        ValidatedLedger(spark, str(tmp_path / "store")).load(
            Inputs(spark, str(tmp_path))
        )
    assert not (tmp_path / "store").exists()


class TestMerge:
    MERGED = [
        ("moved", day(1), 7, "replaced"),
        ("new", day(2), 8, "inserted"),
        ("new", day(2), 8, "inserted"),
        ("stays", day(1), 3, "kept"),
        ("untouched", day(-1), 4, "kept"),
    ]

    @pytest.fixture
    def store(self, spark, ledger, tmp_path):
        store = MergedLedger(spark, str(tmp_path))
        rows = [("moved", 0, 1), ("moved", 0, 2), ("stays", 1, 3), ("untouched", -1, 4)]
        store.initialise(
            ledger(
                *(
                    make_transfer(
                        "p2p", "u", "v", amount, at(days=offset), tx_hash=tx_hash
                    )
                    for tx_hash, offset, amount in rows
                )
            )
        )
        return store

    @pytest.fixture
    def lines(self, feed):
        return feed(
            extract1=[
                line(tx_hash="moved", amount=6),
                line(tx_hash="stays", amount="bad"),
            ],
            extract2=[line(tx_hash="moved", date=str(day(1)), amount=7)]
            + [line(tx_hash="new", date=str(day(2)), amount=8)] * 2,
        )

    def rows(self, store):
        return collect_sorted_rows(
            store.table.read(), "tx_hash", "date", "amount", "origin"
        )

    def test_rewrites_only_changed_partitions(self, store, lines):
        untouched_files = list_partition_files(store.table, -1)
        store.merge(lines)
        rewritten_files = list_partition_files(store.table, 1)
        store.merge(lines)
        store.merge(lines.filter("file_name = 'extract1'"))
        assert self.rows(store) == self.MERGED
        assert (
            list_partition_files(store.table, -1),
            list_partition_files(store.table, 1),
        ) == (untouched_files, rewritten_files)
        assert store.quarantine.read().count() == 1

    def test_retry_recovers_partition_lost_in_interrupted_merge(self, store, lines):
        with stopped_at(DatePartitionedTable, "_write", lambda *_: True):
            store.merge(lines)
        store.table.clear([day(1)])
        store.merge(lines)
        assert self.rows(store) == self.MERGED


def test_merge_shuffles_only_candidate_rows(
    spark, feed, many_partitions, monkeypatch, tmp_path
):
    # Shrink the Bloom filter to force false positives, which the exact join must then retain.
    monkeypatch.setattr(screening, "WORD_BITS", 1)
    rows = [
        *generate_large_ledger(),
        make_transfer("p2p", "u", "v", 1, tx_hash="late", loaded_at=at(99)),
    ]
    transfers_df = Inputs(
        spark, write_inputs(tmp_path / "inputs", transfers=rows)
    ).transfers
    corrected_hashes = {row["tx_hash"] for row in rows[:-1:2_000]}
    feed_df = feed(a=[line(tx_hash=tx_hash, amount=7) for tx_hash in corrected_hashes])
    store = MergedLedger(spark, str(tmp_path / "store"))

    assert (
        measure_shuffle_bytes(spark, lambda: store.initialise(transfers_df))
        < LARGE_LEDGER_BYTES / 4
    )
    assert (
        measure_shuffle_bytes(spark, lambda: store.merge(feed_df))
        < LARGE_LEDGER_BYTES / 4
    )
    unchanged_rows = [
        (row["tx_hash"], row["date"], 1)
        for row in rows
        if row["tx_hash"] not in corrected_hashes
    ]
    merged_rows = collect_sorted_rows(store.table.read(), "tx_hash", "date", "amount")
    assert sorted(merged_rows) == sorted(
        unchanged_rows + [(tx_hash, DAY, 7) for tx_hash in corrected_hashes]
    )


def test_merge_does_not_scan_ledger_for_skewed_hashes_or_emptied_partitions(
    spark, feed, many_partitions, tmp_path
):
    null_hash_row = make_transfer(None, None, None, None, tx_hash=None)
    moved_row = make_transfer("p2p", "u", "v", 1, at(days=5), tx_hash="moved")
    unchanged_rows = [*generate_large_ledger(), null_hash_row, null_hash_row]
    input_dir = write_inputs(
        tmp_path / "inputs", transfers=[*unchanged_rows, moved_row, moved_row]
    )
    store = MergedLedger(spark, str(tmp_path / "store"))
    store.initialise(Inputs(spark, input_dir).transfers)
    feed_df = feed(a=[line(tx_hash="moved", amount=7)] * 2 + [None])

    assert count_rows_read(spark, lambda: store.merge(feed_df)) < 6.1 * len(
        unchanged_rows
    )
    merged_rows = collect_sorted_rows(store.table.read(), "tx_hash", "date", "amount")
    expected = [(row["tx_hash"], row["date"], row["amount"]) for row in unchanged_rows]
    assert Counter(merged_rows) == Counter(expected + [("moved", DAY, 7)] * 2)


def test_archived_partitions_are_immutable(spark, ledger, tmp_path):
    archive = SpenderBucketArchive(spark, str(tmp_path))
    rows = [
        make_transfer("p2p", f"user{hour}", "v", 1, at(hour)) for hour in (1, 2, 25)
    ]
    archive.load(ledger(rows[0]), 1)
    archive.load(ledger(*rows), 2)
    archive.load(ledger(*rows), 3)
    assert collect_sorted_rows(archive.table.read(), "date", "das", "load_no") == [
        (DAY, 1, 1),
        (day(1), 1, 2),
    ]


def test_refresh_rewrites_only_partitions_with_late_arriving_rows(
    spark, ledger, tmp_path
):
    on_time_rows = [
        make_transfer("spend", "u", "w", 10),
        make_transfer("spend", "u", "w", 10, at(days=1), loaded_at=at(36, days=1)),
    ]
    late_refund = make_transfer("spend", "u", "w", -1, loaded_at=at(36, microseconds=1))
    buckets_table = Warehouse(spark, str(tmp_path)).spender_buckets
    buckets_table.overwrite(spender_buckets(ledger(*on_time_rows)))
    on_time_files = list_partition_files(buckets_table, 1)

    changes_df = refresh_late_dates(buckets_table, ledger(*on_time_rows, late_refund))
    assert collect_sorted_rows(changes_df) == [(DAY, "A", 1, 1, 1, 6_000, 3_000, True)]
    assert list_partition_files(buckets_table, 1) == on_time_files


def test_snapshot_roll_forward_rerun_overwrites_its_rows(
    spark, ledger, table, tmp_path
):
    holdings_table = Warehouse(spark, str(tmp_path)).holdings
    holdings_table.append(
        table("opening_holdings", [opening("w", 9), opening("old", 1, on=day(-2))])
    )
    registry_df = table("developer_wallets", [registration("w")])
    for amount in (1, 2):
        roll_snapshot_forward(
            holdings_table,
            ledger(make_transfer("earn", "w", "u", amount)),
            registry_df,
            DAY,
        )
    assert collect_sorted_rows(
        holdings_table.read(), "date", "wallet", "end_of_day_balance"
    ) == [
        (day(-2), "old", 1),
        (day(-1), "w", 9),
        (DAY, "w", 7),
    ]


def write_feed_inputs(
    input_dir: Path, file_name: str, lines_by_id: dict[int, str], **tables
) -> str:
    feed_rows = [
        {"line_id": line_id, "file_name": file_name, "line_text": text}
        for line_id, text in lines_by_id.items()
    ]
    return write_inputs(input_dir, transfer_feed=feed_rows, **tables)


def test_incremental_ingest_is_exactly_once_after_interruption(spark, tmp_path):
    root = tmp_path / "store"
    first_dir = write_feed_inputs(tmp_path / "first", "a", {0: line(), 1: "junk"})
    second_dir = write_feed_inputs(
        tmp_path / "second", "a", {0: line(), 10: line(), 11: "junk"}
    )
    feed_ingest(spark, first_dir, root=str(root))
    with stopped_at(LineQuarantine, "record", lambda *_: True):
        feed_ingest(spark, second_dir, root=str(root))
    feed_ingest(spark, second_dir, root=str(root))

    files = set(root.rglob("*.parquet"))
    stored_df = feed_ingest(spark, first_dir, root=str(root))
    assert collect_sorted_rows(stored_df, "line_id") == [(0,), (1,), (10,), (11,)]
    assert set(root.rglob("*.parquet")) == files


def test_incremental_merge_preserves_earlier_corrections(spark, tmp_path):
    ledger_rows = [
        make_transfer("p2p", "u", "v", 1, tx_hash=tx_hash)
        for tx_hash in ("fixed", "moved")
    ]
    corrections = {
        0: line(tx_hash="fixed", amount=777),
        1: line(tx_hash="moved", date=str(day(1))),
    }
    first_dir = write_feed_inputs(
        tmp_path / "first", "a", corrections, transfers=ledger_rows
    )
    second_dir = write_feed_inputs(
        tmp_path / "second",
        "b",
        {2: line(tx_hash="new", amount=2)},
        transfers=ledger_rows,
    )
    for input_dir in (first_dir, second_dir, second_dir):
        merged_df = feed_merge(spark, input_dir, root=str(tmp_path / "store"))
    assert collect_sorted_rows(merged_df, "tx_hash", "date", "amount", "origin") == [
        ("fixed", DAY, 777, "replaced"),
        ("moved", day(1), None, "replaced"),
        ("new", DAY, 2, "inserted"),
    ]


def test_per_file_totals_handle_extreme_amounts(spark, tmp_path):
    input_dir = write_feed_inputs(
        tmp_path, "a", {0: line(amount=1e35), 1: line(amount=1), 2: line()}
    )
    assert collect_sorted_rows(
        stream_feed_ingest(spark, input_dir), "accepted", "amount"
    ) == [(3, 1e35)]


def test_compaction_resumes_after_interruption_and_skips_unfragmented_partitions(
    spark, ledger, tmp_path
):
    store = IncrementalLedger(spark, str(tmp_path))
    late_row = make_transfer("p2p", None, "v", 2, loaded_at=at(99))
    transfers_df = ledger(
        make_transfer("p2p", "u", "v", 1),
        late_row,
        late_row,
        make_transfer("p2p", "u", "v", 3, at(30)),
    )
    store.load(transfers_df)
    unfragmented_files = set(Path(store.path, f"date={day(1)}").rglob("*.parquet"))
    with stopped_at(IncrementalLedger, "_swap_in", lambda *_: True):
        store.compact()
    store.clear([DAY])

    assert store.compact() == []
    store.load(transfers_df)
    assert collect_sorted_rows(
        store.read(), *schemas.TRANSFERS.names
    ) == collect_sorted_rows(transfers_df)
    assert (len(store.pieces(DAY)), store.rewrites()) == (1, {DAY: 1})
    assert (
        set(Path(store.path, f"date={day(1)}").rglob("*.parquet")) == unfragmented_files
    )
