"""Test the storage cost of computing the payout impact of duplicate deliveries."""

from __future__ import annotations

from pytest import approx

from tallymill.queries.audits import repeat_delivery_impact
from tallymill.sources.scratch import Scratch
from tests.support.compare import collect_sorted_rows
from tests.support.rows import (
    DAY,
    at,
    make_track_proportions,
    make_transfer,
    write_inputs,
)


def test_deduplication_does_not_materialize_ledger(spark, monkeypatch, tmp_path):
    """The duplicate raises the claim from 6,000 to 12,000; as the only app, A gets two thirds."""
    rows = [make_transfer("spend", "u", "w", 1, tx_hash=f"t{n}") for n in range(99)]
    rows.append(rows[0] | {"loaded_at": at(20)})
    input_dir = write_inputs(
        tmp_path, transfers=rows, track_proportions=[make_track_proportions(DAY)]
    )
    original_save, saved_row_counts = Scratch.save, []

    def save_spy(scratch, df):
        saved_df = original_save(scratch, df)
        saved_row_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(Scratch, "save", save_spy)
    impact = collect_sorted_rows(repeat_delivery_impact(spark, input_dir))
    assert impact == [("A", approx(8_000), approx(4_000), approx(-4_000))]
    assert max(saved_row_counts) == 1
