"""Tests that tiles are bounded in size and cover each pair within a block exactly once."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql.functions import col, lit

from tallymill.llm.tiles import build_all_pairs_tiles
from tallymill.sources.scratch import Scratch


def test_skips_only_pairs_where_both_members_are_settled(spark):
    members_df = spark.range(300).selectExpr("IF(id < 295, 0, 1) AS block", "id")
    with Scratch(spark, "test") as scratch:
        rows = build_all_pairs_tiles(
            members_df, lit(10), scratch, settled=col("id") >= 25
        ).collect()

    for a, b in combinations(rows, 2):
        if a.block == b.block:
            share_tile = a.group in b.partners and b.group in a.partners
            assert share_tile == (a.block == 1 or min(a.id, b.id) < 25)
    assert max(Counter((row.block, row.group) for row in rows).values()) <= 20
    assert max(len(row.partners) for row in rows if row.id >= 25) == 3
