"""Detect reward abuse by apps: wash trading, tier-minimum spending and inflated balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    row_number,
    sha2,
    sqrt,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from tallymill.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    micros_since_midnight,
    time_bucket,
)
from tallymill.functions.ledger import (
    APP_ID_COL,
    all_not_null,
    has_type,
    has_distinct_endpoints,
    tier_reward,
)
from tallymill.functions.money import zero_if_null, token_amount, tokens
from tallymill.operators.asof import asof_join
from tallymill.operators.spenders import compute_spender_counts, compute_spender_totals
from tallymill.policy import DEFAULT_POLICY, Policy


def wash_round_trips(transfers: DataFrame, window_seconds: int = 3_600) -> DataFrame:
    """Summarize p2p payments returned for the same amount within the window, per date and app.

    Timestamps are grouped into buckets of `window_seconds`. A payment counts as returned if the
    last reverse payment in its bucket comes after it, or the first one in the next bucket falls
    within the window. This avoids a pairwise self-join.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    join_keys = [APP_ID_COL, "source", "destination", "amount", "slot"]
    candidates = (
        transfers.filter(
            has_type("p2p") & all_not_null(APP_ID_COL) & has_distinct_endpoints()
        )
        .filter(col("amount") > 0)
        .withColumns(
            {"slot": time_bucket("time", window_micros), "at": unix_micros("time")}
        )
    )
    distinct_payments = candidates.groupBy(*join_keys, "date", "at").agg(
        count("*").alias("copies")
    )
    reverse_payments = (
        candidates.selectExpr(
            APP_ID_COL,
            "destination AS source",
            "source AS destination",
            "amount",
            "stack(2, slot, at, NULL, slot - 1, NULL, at) AS (slot, in_slot, in_next)",
        )
        .groupBy(*join_keys)
        .agg(
            F.max("in_slot").alias("last_in_slot"),
            F.min("in_next").alias("first_in_next"),
        )
    )
    sent_at, row_count = col("at"), col("copies")
    is_returned = (col("last_in_slot") > sent_at) | (
        col("first_in_next") <= sent_at + window_micros
    )
    return (
        distinct_payments.join(reverse_payments, join_keys, "left")
        .groupBy("date", APP_ID_COL)
        .agg(
            F.sum(row_count).alias("p2p_count"),
            zero_if_null(F.sum(when(is_returned, row_count))).alias("returned_count"),
            zero_if_null(F.sum(when(is_returned, tokens("amount") * row_count))).alias(
                "returned_amount"
            ),
            count_distinct(when(is_returned, col("source"))).alias("returned_wallets"),
        )
    )


def app_funded_spends(transfers: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Summarize spends funded by the app itself, per date and app.

    A spend counts as recycled if it has the same amount as the wallet's latest earn and follows it
    within `window_seconds`.
    """
    app_transfers = transfers.filter(all_not_null(APP_ID_COL)).withColumn(
        "amount", zero_if_null("amount")
    )
    spends = (
        app_transfers.filter(has_type("spend") & all_not_null("source"))
        .groupBy(APP_ID_COL, col("source").alias("wallet"), "time", "date", "amount")
        .agg(count("*").alias("copies"))
    )
    earns = (
        app_transfers.filter(has_type("earn") & all_not_null("destination"))
        .groupBy(APP_ID_COL, col("destination").alias("wallet"), "time")
        .agg(F.max("amount").alias("amount"))
    )
    wait_seconds = (
        unix_micros("time") - unix_micros("funding.time")
    ) / MICROS_PER_SECOND
    is_recycled = (col("funding.amount") == col("amount")) & (
        wait_seconds <= window_seconds
    )
    row_count = col("copies")
    funded_count = F.sum(when(all_not_null("funding"), row_count))
    return (
        asof_join(spends, earns, [APP_ID_COL, "wallet"], "funding")
        .groupBy("date", APP_ID_COL)
        .agg(
            F.sum(row_count).alias("spend_count"),
            zero_if_null(funded_count).alias("funded_count"),
            zero_if_null(F.sum(when(is_recycled, row_count))).alias("recycled_count"),
            zero_if_null(F.sum(when(is_recycled, token_amount() * row_count))).alias(
                "recycled_amount"
            ),
            (F.sum(wait_seconds * row_count) / funded_count).alias("mean_wait_seconds"),
        )
    )


def tier_floor_gaming(
    transfers: DataFrame, min_floor_days: int = 3, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the share of each app's tiered claim from wallets spending exactly a tier minimum."""
    is_at_floor = col("total").isin([tier.floor for tier in policy.tiers])
    reward = tier_reward("tier", policy)
    metrics = {
        "spender_days": count("*"),
        "floor_days": count_if(is_at_floor),
        "tiered_claim": F.sum(reward),
        "floor_claim": zero_if_null(F.sum(when(is_at_floor, reward))),
    }
    wallet_metrics = (
        compute_spender_totals(transfers.filter(all_not_null("source")), policy)
        .filter(col("tier") > 0)
        .groupBy(APP_ID_COL, "source")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return wallet_metrics.groupBy(APP_ID_COL).agg(
        *(F.sum(name).alias(name) for name in metrics),
        try_divide(F.sum("floor_claim"), F.sum("tiered_claim")).alias("floor_share"),
        count_if(col("floor_days") >= min_floor_days).alias("habitual_wallets"),
    )


def spender_spikes(
    transfers: DataFrame,
    baseline_days: int = 14,
    threshold: float = 3.0,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Flag spikes in each app's daily active spenders by z-score against a trailing baseline."""
    app_window = Window.partitionBy(APP_ID_COL)
    baseline_window = app_window.orderBy(unix_date("date")).rangeBetween(
        -baseline_days, -1
    )
    # Inactive dates add zero to both sums. Integer sums avoid catastrophic cancellation in the variance.
    das = col("das").cast("decimal(19,0)")
    total, sum_squares = (
        zero_if_null(F.sum(term).over(baseline_window)) for term in (das, das * das)
    )
    daily_stats = compute_spender_counts(transfers, policy).select(
        "date",
        APP_ID_COL,
        "das",
        (total.cast("double") / baseline_days).alias("baseline_mean"),
        (sqrt(sum_squares * baseline_days - total * total) / baseline_days).alias(
            "baseline_sd"
        ),
        datediff("date", F.min("date").over(app_window)).alias("age"),
    )
    deviation = col("das") - col("baseline_mean")
    return (
        daily_stats.filter(col("age") >= baseline_days)
        .drop("age")
        .withColumn("score", F.round(deviation / greatest("baseline_sd", lit(1.0)), 6))
        .withColumn("spike", col("score") > threshold)
    )


def sample_spender_days(
    transfers: DataFrame, sample_size: int = 5, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Take a stratified sample of up to `sample_size` spender days per app and tier.

    Rows are selected by hash, so the sample is reproducible. `weight` is the number of spender
    days each sampled row represents.
    """
    stratum_keys = [APP_ID_COL, "tier"]
    spender_days = compute_spender_totals(
        transfers.filter(all_not_null("source")), policy
    )
    sample_hash = sha2(
        concat_ws("|", col("date").cast("string"), APP_ID_COL, "source"), 256
    )
    # Spark also applies the row_number limit before the shuffle, so large strata shuffle few rows.
    sample_rank = row_number().over(
        Window.partitionBy(*stratum_keys).orderBy(sample_hash)
    )
    sampled = spender_days.withColumn("draw", sample_rank).filter(
        col("draw") <= sample_size
    )
    stratum_sizes = spender_days.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(sample_size))
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys, "date", "source", "total", "stratum_size", weight.alias("weight")
    )


def with_mean_balance(holdings: DataFrame, legs: DataFrame) -> DataFrame:
    """Add each wallet's time-weighted daily `mean_balance` to `holdings`."""
    elapsed_micros = least(
        greatest(micros_since_midnight("time", "date"), lit(0)), lit(MICROS_PER_DAY)
    )
    # The closing balance counts every leg for the full day, so correct it by each leg's amount
    # multiplied by the time before it took effect.
    adjustments = legs.groupBy("wallet", "date").agg(
        F.sum(col("amount") * elapsed_micros).alias("not_yet_moved")
    )
    # Compute relative to the minimum balance so rounding can't push the mean below it.
    weighted_excess = (
        col("end_of_day_balance") - col("min_balance")
    ) * MICROS_PER_DAY - zero_if_null("not_yet_moved")
    mean_balance = (
        col("min_balance").cast("double")
        + weighted_excess.cast("double") / MICROS_PER_DAY
    )
    joined = holdings.join(adjustments, ["wallet", "date"], "left")
    return joined.select(*holdings.columns, mean_balance.alias("mean_balance"))
