"""Tests for the I/O cost and output file layout of ledger loading and compaction."""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymill import Inputs
from tallymill.functions.dates import timestamp_range_filter
from tallymill.plans.loading import IncrementalLedger
from tallymill.queries.loading import ledger_compaction
from tallymill.sources import schemas
from tallymill.sources.tables import DatePartitionedTable
from tests.support.compare import collect_sorted_rows
from tests.support.rows import DAY, to_arrow_table, at, make_transfer, write_inputs
from tests.support.traffic import (
    LARGE_LEDGER_BYTES,
    LARGE_LEDGER_ROWS,
    generate_large_ledger,
    count_rows_read,
    measure_shuffle_bytes,
)


def write_with_row_groups(
    input_dir: Path, rows: list[dict], row_group_size: int
) -> str:
    pq.write_table(
        to_arrow_table("transfers", rows),
        input_dir / "transfers.parquet",
        row_group_size=row_group_size,
    )
    return str(input_dir)


def test_compaction_splits_large_segments_to_target_size_without_shuffle(
    spark, tmp_path
):
    rows = [
        *generate_large_ledger(),
        make_transfer("p2p", None, "v", 2, loaded_at=at(99)),
    ]
    transfers_df = Inputs(
        spark, write_inputs(tmp_path / "inputs", transfers=rows)
    ).transfers
    store = IncrementalLedger(spark, str(tmp_path / "store"))
    target_bytes = 1 << 20

    assert (
        measure_shuffle_bytes(spark, lambda: store.load(transfers_df))
        < LARGE_LEDGER_BYTES / 10
    )
    assert (
        measure_shuffle_bytes(spark, lambda: store.compact(target_bytes))
        < LARGE_LEDGER_BYTES / 10
    )
    assert collect_sorted_rows(
        store.read(), *schemas.TRANSFERS.names
    ) == collect_sorted_rows(transfers_df)
    assert (len(store.pieces(DAY)), store.rewrites()) == (1, {DAY: 1})
    file_sizes = [
        file.stat().st_size
        for file in Path(store.path, f"date={DAY}").rglob("*.parquet")
    ]
    assert len(file_sizes) <= 4
    assert max(file_sizes) <= target_bytes


def test_incremental_load_scans_already_loaded_days_only_once(spark, tmp_path):
    rows = [
        *generate_large_ledger(),
        make_transfer("p2p", None, "v", 2, loaded_at=at(99)),
    ]
    transfers_df = Inputs(spark, write_with_row_groups(tmp_path, rows, 1_000)).transfers
    store = IncrementalLedger(spark, str(tmp_path / "store"))
    store.load(transfers_df.filter("amount = 1"))

    assert (
        len(rows)
        <= count_rows_read(spark, lambda: store.load(transfers_df))
        < 1.1 * LARGE_LEDGER_ROWS
    )
    assert store.read().count() == len(rows)


def test_compaction_validates_and_copies_large_segments_in_same_scan(spark, tmp_path):
    late_row = make_transfer("p2p", None, "v", None, tx_hash=None, loaded_at=at(99))
    rows = [
        *(row for row in generate_large_ledger() if row["date"] == DAY),
        late_row,
        late_row,
    ]
    transfers_df = Inputs(
        spark, write_inputs(tmp_path / "inputs", transfers=rows)
    ).transfers
    store = IncrementalLedger(spark, str(tmp_path / "store"))
    store.load(transfers_df)

    assert count_rows_read(spark, store.compact) == 3 * len(rows) + rows.count(late_row)
    assert collect_sorted_rows(
        store.read(), *schemas.TRANSFERS.names
    ) == collect_sorted_rows(transfers_df)


@pytest.mark.parametrize("lost", ["t0", "late"])
def test_compaction_keeps_original_segments_if_output_is_missing_a_row(
    spark, tmp_path, monkeypatch, lost
):
    rows = [
        *generate_large_ledger(),
        make_transfer("p2p", None, "v", 2, tx_hash="late", loaded_at=at(99)),
    ]
    store = IncrementalLedger(spark, str(tmp_path / "store"))
    original_write = DatePartitionedTable._write
    store.load(
        Inputs(spark, write_inputs(tmp_path / "inputs", transfers=rows)).transfers
    )

    def write_with_missing_row(table, staged_df, mode):
        original_write(table, staged_df.filter(staged_df.tx_hash != lost), mode)

    monkeypatch.setattr(DatePartitionedTable, "_write", write_with_missing_row)
    with pytest.raises(RuntimeError, match="differ from the stored ones"):
        store.compact()
    assert (len(store.pieces(DAY)), store.read().count()) == (2, len(rows))


def test_counts_loaded_segments_without_scan_when_listed_in_load_metadata(
    spark, ledger, tmp_path
):
    late_row = make_transfer(None, None, None, None, tx_hash=None, loaded_at=at(99))
    store = IncrementalLedger(spark, str(tmp_path))
    store.load(ledger(make_transfer("p2p", "u", "v", 1), late_row, late_row))
    assert count_rows_read(spark, store.pieces_loaded) == 0
    assert store.pieces_loaded() == {DAY: 2}

    store.record(store.claim_load(), ledger(late_row | {"loaded_at": at(123)}))
    assert store.pieces_loaded() == {DAY: 3}


def test_load_preserves_nulls_duplicates_and_day_boundary_timestamps(spark, tmp_path):
    load_times = [
        at(),
        at(),
        at(days=8, microseconds=-1),
        at(days=8),
        at(days=9, microseconds=-1),
    ]
    rows = [
        make_transfer("p2p", None, "", 1, loaded_at=load_time)
        for load_time in [*load_times, None]
    ]
    rows.append(make_transfer(None, None, None, None, tx_hash=None))
    totals_df = ledger_compaction(spark, write_with_row_groups(tmp_path, rows, 1))
    assert collect_sorted_rows(totals_df) == [(DAY, 3, 2, 6, 1, 5)]
    assert ledger_compaction(spark, write_inputs(tmp_path / "empty")).isEmpty()


@pytest.mark.parametrize(
    "day", ["0001-01-01", "1582-10-10", "1970-01-01", "9999-12-31"]
)
def test_timestamp_range_filter_keeps_rows_at_calendar_boundaries(spark, tmp_path, day):
    load_time = datetime.fromisoformat(day).replace(tzinfo=UTC)
    epoch_day = (load_time - datetime(1970, 1, 1, tzinfo=UTC)).days
    input_dir = write_with_row_groups(
        tmp_path, [make_transfer("p2p", "u", "v", 1, loaded_at=load_time)], 1
    )
    transfers_df = Inputs(spark, input_dir).transfers
    assert (
        transfers_df.filter(
            timestamp_range_filter("loaded_at", epoch_day, epoch_day)
        ).count()
        == 1
    )
