"""Tests for the generic operators against reference implementations, and for scratch storage."""

from __future__ import annotations

from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallymill.functions.dates import DateRange, utc_date, week_start
from tallymill.operators import screening
from tallymill.operators.asof import asof_join
from tallymill.operators.lookup import with_group_totals
from tallymill.operators.ordering import with_row_number
from tallymill.operators.skew import find_skewed_keys, spread_join
from tallymill.session import run_in_parallel
from tallymill.sources.files import Location, ManagedFolder
from tallymill.sources.scratch import Scratch, materialize, releasing_tables
from tests.support.compare import assert_identical, collect_sorted_rows
from tests.support.rows import at, day, make_transfer

USER_EVENTS = st.tuples(
    st.sampled_from("uv"), st.sampled_from([0, 1, 59, 60, 61, 600, 5_000])
)


@given(
    st.lists(USER_EVENTS, max_size=8),
    st.lists(st.tuples(USER_EVENTS, st.integers(1, 3)), max_size=8),
)
def test_asof_join_finds_latest_event_across_time_buckets(ledger, spends, earns):
    spends_df = ledger(
        *(make_transfer("spend", wallet, "w", 0, at(minutes=m)) for wallet, m in spends)
    )
    earns_df = ledger(
        *(make_transfer("earn", user, "w", x, at(minutes=m)) for (user, m), x in earns)
    )
    joined_df = asof_join(
        spends_df.select("source", "time"),
        earns_df.select("source", "time", "amount"),
        ["source"],
        "last",
    )

    def get_latest_amount(wallet: str, minute: int) -> int | None:
        prior_events = [
            (m, amount) for (w, m), amount in earns if w == wallet and m <= minute
        ]
        return max(prior_events)[1] if prior_events else None

    assert collect_sorted_rows(joined_df, "source", "time", "last.amount") == [
        (wallet, at(minutes=minute), get_latest_amount(wallet, minute))
        for wallet, minute in sorted(spends)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, many_partitions, how):
    df = spark.range(300).selectExpr("nullif(least(id, 5), 0) AS key", "id")
    lookup_df = spark.sql(
        "VALUES (5L, 'a'), (5L, 'b'), (2L, 'c'), (NULL, 'd') AS t(key, value)"
    )
    salted_df = spread_join(df, lookup_df, "key", how, spread_by="id")
    assert_identical(salted_df, df.join(lookup_df, "key", how))


def test_salted_join_keeps_all_rows_with_inaccurate_skew_estimate(
    spark, many_partitions
):
    df = spark.range(300).selectExpr("least(id, 5) AS key", "id")
    lookup_df = spark.range(2, 6).toDF("key")
    misleading_keys_df = df.selectExpr("2L AS key")
    salted_df = spread_join(
        df, lookup_df, "key", spread_by="id", sample=0.5, keys_from=misleading_keys_df
    )
    assert_identical(salted_df, df.join(lookup_df, "key"))


def test_skewed_key_gets_more_salts_with_more_shuffle_partitions(spark):
    large_session = spark.newSession()
    large_session.conf.set("spark.sql.shuffle.partitions", "300")
    salt_counts = [
        collect_sorted_rows(
            find_skewed_keys(
                session.range(9_000).selectExpr("greatest(id, 2999) AS key"), "key"
            )
        )
        for session in (spark, large_session)
    ]
    assert salt_counts == [[(2_999, 11)], [(2_999, 400)]]


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, many_partitions):
    df = spark.range(200_000).selectExpr("concat('w', id) AS key", "id")
    filtered_df = screening.prefilter_by_keys(df, df.filter("id % 10 = 0"), "key")
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert matches == 20_000
    assert false_positives < 20


def test_saturated_bloom_filter_stays_bounded_and_join_stays_exact(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(screening, "WORD_BITS", 2)
    df = spark.range(900).selectExpr("nullif(least(id, 600), 0) AS key", "id")
    lookup_df = df.filter("id % 3 = 0").select("key")
    assert screening.build_bloom_filter(lookup_df, "key").count() == 4
    joined_df = spread_join(
        df, lookup_df, "key", "left_semi", spread_by="id", screen=True
    )
    assert_identical(joined_df, df.filter("key % 3 = 0"))
    with pytest.raises(ValueError, match="screening"):
        spread_join(df, lookup_df, "key", "left_anti", spread_by="id", screen=True)


def test_salted_group_totals_match_window_aggregation(spark, many_partitions):
    df = spark.range(10_000).selectExpr("least(id DIV 2, 3) AS key", "id")
    salted_df = with_group_totals(
        df, "key", spread_by="id", low=(F.min, "id"), total=(F.sum, "id")
    )
    expected_df = df.selectExpr(
        "*",
        "min(id) OVER (PARTITION BY key) AS low",
        "sum(id) OVER (PARTITION BY key) AS total",
    )
    assert_identical(salted_df, expected_df)


def test_row_numbering_distributes_identical_rows_across_partitions(
    spark, many_partitions
):
    df = spark.range(4_000, numPartitions=8).selectExpr("'hot' AS key", "0 AS value")
    numbered_df = with_row_number(df, "position", ["value"], ["key"])
    assert collect_sorted_rows(numbered_df, "position") == [
        (number,) for number in range(1, 4_001)
    ]
    assert numbered_df.groupBy(spark_partition_id()).count().count() > 2


def test_weeks_start_on_sunday_and_dates_are_utc(ledger):
    timestamps = [
        at(microseconds=-1),
        at(24),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    transfers_df = ledger(
        *(make_transfer("p2p", "u", "v", 1, timestamp) for timestamp in timestamps)
    )
    dates_df = transfers_df.select(
        utc_date("time").alias("day"), week_start("date").alias("week")
    )
    assert collect_sorted_rows(dates_df) == [
        (date(1969, 12, 31), date(1969, 12, 28)),
        (day(-1), day(-6)),
        (day(1), day(1)),
    ]


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        DateRange(day(1), day(0))


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark, "test") as scratch:
        assert scratch.save(spark.range(3)).count() == 3
    assert not Location(spark, scratch.path).exists()


def test_releasing_tables_deletes_only_tables_materialized_in_its_scope(spark):
    before_df = materialize(spark.range(1))
    with releasing_tables(spark, "step"):
        numbered_df = with_row_number(spark.range(3), "place", ["id"])
        [threaded_df] = run_in_parallel(spark, [lambda: materialize(spark.range(2))])
        files = [numbered_df.inputFiles()[0], threaded_df.inputFiles()[0]]
        assert all(Location(spark, file).exists() for file in files)
    after_df = materialize(spark.range(4))
    assert not any(Location(spark, file).exists() for file in files)
    assert (before_df.count(), after_df.count()) == (1, 4)


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_scratch_requires_shared_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(SimpleNamespace(sparkContext=spark_context, conf={}), "test")
