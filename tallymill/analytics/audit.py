"""Audit booked payouts against policy rules, budgets and treasury transfers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    inline,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tallymill.functions.dates import week_start
from tallymill.functions.ledger import APP_ID_COL
from tallymill.functions.money import (
    round_to_cents,
    round_to_millionths,
    zero_if_null,
    payout,
    payout_sum,
    token_sum,
)
from tallymill.operators.sets import union_by_name
from tallymill.policy import DEFAULT_POLICY, TRACKS, Policy


def _unpivot_tracks(**builders: Callable[[str], Column]) -> Column:
    """Unpivot to one row per `track`. Each keyword names a column and builds its value per track."""
    track_structs = [
        struct(
            lit(track).alias("track"),
            *(build(track).alias(name) for name, build in builders.items()),
        )
        for track in TRACKS
    ]
    return inline(array(*track_structs))


def track_concentration(
    payouts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the top-earning app and its share of the total payout per date and track."""
    app_payouts = (
        payouts.groupBy("date", APP_ID_COL)
        .agg(*(F.sum(payout(f"{track}_payout")).alias(track) for track in TRACKS))
        .select("date", APP_ID_COL, _unpivot_tracks(paid=col))
    )
    track_stats = app_payouts.groupBy("date", "track").agg(
        F.sum("paid").cast("double").alias("track_total"),
        F.max("paid").cast("double").alias("top_payout"),
        F.min(struct(-round_to_millionths("paid"), APP_ID_COL))[APP_ID_COL].alias(
            "leader_id"
        ),
        count_if(round_to_millionths("paid") > 0).alias("earners"),
    )
    top_share = try_divide("top_payout", "track_total")
    exceeds_threshold = F.round(zero_if_null(top_share), 9) > policy.monopoly_threshold
    return track_stats.withColumns(
        {"top_share": top_share, "over_half": exceeds_threshold}
    )


def compute_budget_utilization(
    budgets: DataFrame, claims: DataFrame, payouts: DataFrame
) -> DataFrame:
    """Compare each track's budget with its claimed and paid totals for every date in `budgets`."""
    claim_totals = claims.groupBy("date").agg(
        *(payout_sum(f"{track}_claim").alias(f"{track}_claimed") for track in TRACKS),
        *(
            count_if(col(f"{track}_claim") > 0).alias(f"{track}_claimants")
            for track in TRACKS
        ),
    )
    payout_totals = payouts.groupBy("date").agg(
        *(payout_sum(f"{track}_payout").alias(f"{track}_paid") for track in TRACKS)
    )
    per_track = _unpivot_tracks(
        budget=lambda track: col(f"{track}_max_payout"),
        claimed=lambda track: zero_if_null(f"{track}_claimed"),
        claimants=lambda track: zero_if_null(f"{track}_claimants"),
        paid=lambda track: zero_if_null(f"{track}_paid"),
    )
    return (
        budgets.join(claim_totals, "date", "left")
        .join(payout_totals, "date", "left")
        .select("date", per_track)
        .withColumn("over_budget", (col("claimed") > col("budget")).eqNullSafe(True))
        .withColumn("used_share", try_divide("paid", "budget"))
    )


def payout_explanation(prorated: DataFrame, final: DataFrame) -> DataFrame:
    """Break down the adjustments from claim to final payout per date, app and claimed track.

    `budget_effect` is the change from prorating claims to the budget. `leader_effect` is the change
    from capping the track's top app, and is null if the app was not paid because its total across
    tracks was not positive.
    """
    final_payouts = final.select(
        "date", APP_ID_COL, *(col(f"{t}_payout").alias(f"{t}_final") for t in TRACKS)
    )
    per_track = _unpivot_tracks(
        claim=lambda track: col(f"{track}_claim").cast("double"),
        budget_effect=lambda track: col(f"{track}_payout") - col(f"{track}_claim"),
        leader_effect=lambda track: col(f"{track}_final") - col(f"{track}_payout"),
        payout=lambda track: zero_if_null(f"{track}_final"),
    )
    joined = prorated.join(final_payouts, ["date", APP_ID_COL], "left")
    return joined.select("date", APP_ID_COL, per_track).filter("claim != 0")


def find_payout_violations(
    payouts: DataFrame, transfers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find duplicate or negative payouts and those to inactive or excluded apps, by date and app."""
    has_spend_or_buy_payout = (col("spend_payout") != 0) | (col("buy_payout") != 0)
    payout_summary = payouts.groupBy("date", APP_ID_COL).agg(
        count("*").alias("booked_rows"),
        payout_sum("total_payout").alias("total_payout"),
        bool_or(
            col(APP_ID_COL).isin(list(policy.excluded_ids)) & has_spend_or_buy_payout
        ).alias("excluded"),
        bool_or(least(*(f"{track}_payout" for track in TRACKS)) < 0).alias("negative"),
    )
    active_apps = (
        transfers.select("date", APP_ID_COL).distinct().withColumn("active", lit(True))
    )
    return (
        payout_summary.join(active_apps, ["date", APP_ID_COL], "left")
        .select(
            "date",
            APP_ID_COL,
            "booked_rows",
            "total_payout",
            (col("booked_rows") > 1).alias("doubled"),
            isnull("active").alias("idle"),
            "excluded",
            "negative",
        )
        .filter("doubled OR idle OR excluded OR negative")
    )


def settlement_reconciliation(
    transfers: DataFrame,
    payouts: DataFrame,
    registry: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Reconcile the amount owed to each app per week with treasury transfers to its wallets.

    Payments to unregistered wallets are reported under a null app ID.
    """
    wallet_owners = registry.groupBy(col("wallet").alias("destination")).agg(
        F.min(APP_ID_COL).alias(APP_ID_COL)
    )
    settled_week = date_sub(week_start("date"), policy.report_lag_days)
    treasury_payments = (
        transfers.filter(col("source") == policy.treasury_wallet)
        .groupBy(settled_week.alias("week_start"), "destination")
        .agg(token_sum().alias("sent"), count("*").alias("payments"))
        .join(wallet_owners, "destination", "left")
    )
    amounts_owed = payouts.select(
        week_start("date").alias("week_start"),
        APP_ID_COL,
        payout("total_payout").alias("owed"),
    )
    status = (
        when(isnull("owed"), "unexpected")
        .when(isnull("sent"), "unpaid")
        .when(col("sent") < col("owed"), "short")
        .when(col("sent") > col("owed"), "over")
        .otherwise("settled")
    )
    return (
        union_by_name(amounts_owed, treasury_payments)
        .groupBy("week_start", APP_ID_COL)
        .agg(
            round_to_cents(F.sum("owed")).alias("owed"),
            round_to_cents(F.sum("sent")).alias("sent"),
            zero_if_null(F.sum("payments")).alias("payments"),
        )
        .withColumn("status", status)
    )
