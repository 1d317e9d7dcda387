"""App engagement metrics for dashboards: volume, active spenders, retention and activation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    expr,
    grouping_id,
    inline,
    lead,
    least,
    lit,
    row_number,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tallymill.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    date_spine,
    utc_date,
    week_start,
)
from tallymill.functions.ledger import (
    APP_ID_COL,
    SPENDING_TYPES,
    all_not_null,
    has_type,
)
from tallymill.functions.money import zero_if_null, token_sum
from tallymill.functions.windows import cumulative_window
from tallymill.operators.balances import last_ledger_date
from tallymill.operators.sets import union_by_name
from tallymill.operators.skew import SKEW_SAMPLE_FRACTION, spread_join
from tallymill.operators.spenders import compute_spender_totals, filter_wallet_spending
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.sources.scratch import materialize

ROLLING_WINDOW_DAYS = (1, 7, 30)


def volume_rollup(transfers: DataFrame) -> DataFrame:
    """Roll up transfer volume by date, business unit, app and transaction type, with subtotals.

    `level` is the number of keys a row is grouped by; 0 is the grand total.
    """
    keys = ["date", "business_unit", APP_ID_COL, "tx_type"]
    level = (len(keys) - bit_count(grouping_id())).alias("level")

    def compute_rollup(df: DataFrame, **metrics: Column) -> DataFrame:
        return df.rollup(*keys).agg(
            level, *(metric.alias(name) for name, metric in metrics.items())
        )

    # A distinct count shuffles its input once per rollup level. Most hashes are unique, so run it
    # only on the duplicated ones and subtract their extra rows from the plain row count.
    duplicate_hashes = materialize(
        transfers.groupBy("tx_hash").count().filter(col("count") > 1)
    )
    duplicate_hash_rows = spread_join(
        transfers,
        duplicate_hashes,
        "tx_hash",
        "left_semi",
        spread_by="destination",
        sample=SKEW_SAMPLE_FRACTION,
    )
    user_count = count_distinct("user_wallet_id")
    partial_rollups = union_by_name(
        compute_rollup(
            transfers, rows=count("*"), tokens=token_sum(), users=user_count
        ),
        compute_rollup(
            duplicate_hash_rows, surplus=count("*") - count_distinct("tx_hash")
        ),
        # Emit a grand total row even when the ledger is empty.
        transfers.sparkSession.range(1).select(lit(0).alias("level")),
    )
    row_count, duplicate_count, user_count, amount = (
        zero_if_null(F.sum(name)) for name in ("rows", "surplus", "users", "tokens")
    )
    return partial_rollups.groupBy("level", *keys).agg(
        row_count.alias("transfer_count"),
        (row_count - duplicate_count).alias("transactions"),
        user_count.alias("users"),
        amount.alias("amount"),
    )


def rolling_active_spenders(
    transfers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count exact distinct spenders per app and date over rolling 1, 7 and 30-day windows.

    Each spender day opens an interval that ends when the window expires or the wallet spends
    again. Only a +1 delta at the start and a -1 delta at the end are emitted, and their cumulative
    sum gives the counts, so the cost is independent of the window length.
    """
    next_spend_date = lead("date").over(
        Window.partitionBy(APP_ID_COL, "source").orderBy("date")
    )
    spender_days = (
        filter_wallet_spending(transfers, policy)
        .select(APP_ID_COL, "source", "date")
        .distinct()
    )
    boundary_events = [
        struct(
            lit(window_days).alias("span"), day.alias("day"), lit(delta).alias("step")
        )
        for window_days in ROLLING_WINDOW_DAYS
        for day, delta in (
            (col("date"), 1),
            (least("next_day", date_add("date", window_days)), -1),
        )
    ]
    daily_deltas = (
        spender_days.withColumn("next_day", next_spend_date)
        .select(APP_ID_COL, inline(array(*boundary_events)))
        .groupBy(APP_ID_COL, col("day").alias("date"))
        .agg(
            *(
                zero_if_null(
                    F.sum(when(col("span") == window_days, col("step")))
                ).alias(f"step_{window_days}")
                for window_days in ROLLING_WINDOW_DAYS
            )
        )
    )
    rolling_counts = {
        f"spenders_{window_days}d": F.sum(f"step_{window_days}").over(
            cumulative_window([APP_ID_COL], "date")
        )
        for window_days in ROLLING_WINDOW_DAYS
    }
    next_delta_date = lead("date").over(Window.partitionBy(APP_ID_COL).orderBy("date"))
    return (
        daily_deltas.withColumns({**rolling_counts, "next_step": next_delta_date})
        .withColumn(
            "until", least(date_sub("next_step", 1), last_ledger_date(transfers))
        )
        .select(
            APP_ID_COL,
            date_spine(col("date"), col("until")).alias("date"),
            *rolling_counts,
        )
        .withColumn("stickiness", try_divide("spenders_1d", "spenders_30d"))
    )


def spender_retention(
    transfers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute week-by-week retention for each app's weekly cohorts of new spenders."""
    spender_weeks = (
        filter_wallet_spending(transfers, policy)
        .select(APP_ID_COL, "source", week_start("date").alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(APP_ID_COL, "source"))
        )
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    # Every member is active in the cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_spenders").over(
        Window.partitionBy(APP_ID_COL, "cohort_week")
    )
    return (
        spender_weeks.groupBy(APP_ID_COL, "cohort_week", weeks_since)
        .agg(count("*").alias("active_spenders"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_spenders") / col("cohort_size"))
    )


def tier_transitions(
    transfers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count tier transitions between each wallet's consecutive spending days, per app."""
    spender_window = Window.partitionBy(APP_ID_COL, "source").orderBy("date")
    transitions = compute_spender_totals(
        transfers.filter(all_not_null("source")), policy
    ).select(
        APP_ID_COL,
        col("tier").alias("from_tier"),
        lead("tier").over(spender_window).alias("to_tier"),
        datediff(lead("date").over(spender_window), "date").alias("gap"),
    )
    from_tier_total = F.sum("moves").over(Window.partitionBy(APP_ID_COL, "from_tier"))
    return (
        transitions.filter(all_not_null("to_tier"))
        .groupBy(APP_ID_COL, "from_tier", "to_tier")
        .agg(count("*").alias("moves"), avg("gap").alias("mean_gap_days"))
        .withColumn("share", col("moves") / from_tier_total)
    )


def top_spenders(
    transfers: DataFrame, limit: int = 10, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the top `limit` spenders per week and app, with their share of total spending."""
    keys = ["week_start", APP_ID_COL]
    spending = filter_wallet_spending(transfers, policy).withColumn(
        "week_start", week_start("date")
    )
    # A day-of-week bitmask counts distinct dates without a second shuffle.
    weekday_mask = bit_or(expr("shiftleft(1, dayofweek(date))"))
    wallet_totals = spending.groupBy(*keys, "source").agg(
        token_sum().alias("total"),
        bit_count(weekday_mask).cast("long").alias("active_days"),
    )
    # Spark also applies the row_number limit before the shuffle, so large apps shuffle few rows.
    rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("total"), "source"))
    top_wallets = wallet_totals.withColumn("rank", rank).filter(col("rank") <= limit)
    app_totals = spending.groupBy(*keys).agg(
        token_sum().cast("double").alias("overall")
    )
    share = try_divide(col("total").cast("double"), "overall").alias("share")
    return top_wallets.join(app_totals, keys).select(
        *keys, "rank", "source", "total", "active_days", share
    )


def activation_funnel(transfers: DataFrame, window_hours: int = 168) -> DataFrame:
    """Count new wallets per week and app, and how many earned then spent within `window_hours`."""
    created_wallets = materialize(
        transfers.filter(has_type("create") & all_not_null("destination", APP_ID_COL))
        .groupBy(col("destination").alias("wallet"))
        .agg(F.min(struct("time", APP_ID_COL, "date")).alias("first"))
        .select(
            "wallet",
            f"first.{APP_ID_COL}",
            week_start("first.date").alias("week_start"),
            unix_micros("first.time").alias("created_at"),
        )
    )
    deadline = col("created_at") + window_hours * MICROS_PER_HOUR
    window_dates = date_spine(
        utc_date(timestamp_micros("created_at")), utc_date(timestamp_micros(deadline))
    )

    def find_conversions(
        wallets: DataFrame,
        df: DataFrame,
        wallet_col: str,
        start_col: str,
        output_col: str,
    ) -> DataFrame:
        """Return each wallet's first event time in `df` between `start_col` and the deadline."""
        # Adding the day to the join key reduces skew from hot wallets and drops their events on
        # dates outside the window.
        events = df.select(
            col(wallet_col).alias("wallet"),
            APP_ID_COL,
            utc_date("time").alias("day"),
            unix_micros("time").alias("at"),
        )
        return (
            events.join(
                wallets.withColumn("day", window_dates), ["wallet", APP_ID_COL, "day"]
            )
            .filter(col("at").between(col(start_col), deadline))
            .groupBy(created_wallets.columns)
            .agg(F.min("at").alias(output_col))
        )

    earns = transfers.filter(has_type("earn"))
    spends = transfers.filter(has_type(*SPENDING_TYPES))
    earners = materialize(
        find_conversions(
            created_wallets, earns, "destination", "created_at", "earned_at"
        )
    )
    spenders = find_conversions(earners, spends, "source", "earned_at", "spent_at")
    funnel_stages = union_by_name(
        created_wallets.withColumn("is_creation", lit(True)), earners, spenders
    )
    return funnel_stages.groupBy("week_start", APP_ID_COL).agg(
        count("is_creation").alias("created"),
        count("earned_at").alias("earned"),
        count("spent_at").alias("spent"),
        (avg(col("spent_at") - col("created_at")) / MICROS_PER_SECOND).alias(
            "mean_seconds_to_spend"
        ),
    )
