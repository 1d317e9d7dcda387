"""Prorate each date's budget across claims and limit the top earner's share of each track.

Both steps need per-date totals across all apps. A window would put those apps in one task, so each
step is split into an aggregation and column expressions over its result. The DataFrame operators
broadcast the totals (one row per date); `recurrence` applies the same expressions date by date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, try_divide, when

from tallymill.functions.money import zero_if_null, payout, payout_sum
from tallymill.policy import DEFAULT_POLICY, TRACKS, Policy
from tallymill.sources import schemas


def prorate_to_budget(
    claims: DataFrame, budgets: DataFrame, tracks: Sequence[str] = TRACKS
) -> DataFrame:
    """Add `<track>_payout` for each `<track>_claim`, scaled down where claims exceed the budget.

    Claims are never scaled up, and a null budget means no limit. Dates without a budget row
    pay nothing and are dropped.
    """
    daily_totals = (
        claims.groupBy("date")
        .agg(*claim_aggregates(tracks))
        .join(broadcast(budgets), "date")
    )
    payout_cols = prorated_payout_columns(tracks)
    prorated = claims.join(broadcast(daily_totals), "date").withColumns(payout_cols)
    return prorated.select(*claims.columns, *payout_cols)


def merge_tracks(prorated: DataFrame) -> DataFrame:
    """Return one payout row per date and app with a positive total across the three tracks."""
    return select_payout_columns(prorated).filter("total_payout > 0")


def dampen_monopoly(payouts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Redistribute part of an app's payout to the others if its track share exceeds the threshold.

    Shares between the threshold and 1 map linearly to between the threshold and the ceiling. A sole
    earner's reduction is not redistributed, so it returns to the carryover pool.
    """
    totals = payouts.groupBy("date").agg(*payout_aggregates())
    with_totals = payouts.join(broadcast(totals), "date")
    return select_payout_columns(
        with_totals.withColumns(dampened_payout_columns(policy))
    )


def select_payout_columns(df: DataFrame) -> DataFrame:
    """Select the payout schema's columns, with `total_payout` as the sum of the three tracks."""
    total = expr(" + ".join(f"{track}_payout" for track in TRACKS))
    return df.withColumn("total_payout", total).selectExpr(*schemas.PAYOUTS.names)


def claim_aggregates(tracks: Sequence[str] = TRACKS) -> list[Column]:
    """Return the per-date claim aggregates required by `prorated_payout_columns`."""
    return [payout_sum(f"{track}_claim").alias(f"{track}_claimed") for track in tracks]


def prorated_payout_columns(tracks: Sequence[str] = TRACKS) -> dict[str, Column]:
    """Build each track's payout from its claim, its budget and the date's `claim_aggregates`."""

    def prorate(track: str) -> Column:
        claim, total_claimed, budget = (
            col(f"{track}_{suffix}") for suffix in ("claim", "claimed", "max_payout")
        )
        over_budget = (total_claimed != 0) & (total_claimed > budget)
        return when(over_budget, claim / total_claimed * budget).otherwise(claim)

    return {f"{track}_payout": prorate(track) for track in tracks}


def payout_aggregates() -> list[Column]:
    """Return the per-date aggregates of merged payouts required by `dampened_payout_columns`."""
    return [
        *(F.sum(payout(f"{track}_payout")).alias(f"{track}_total") for track in TRACKS),
        *(F.max(payout(f"{track}_payout")).alias(f"{track}_top") for track in TRACKS),
    ]


def dampened_payout_columns(policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    """Build each track's final payout from its merged payout and the date's `payout_aggregates`."""
    threshold = policy.monopoly_threshold
    slope = (policy.monopoly_ceiling - threshold) / (1 - threshold)

    def dampen(track: str) -> Column:
        app_payout = col(f"{track}_payout")
        total_decimal = payout(f"{track}_total")
        top_decimal = payout(f"{track}_top")
        # Subtract as decimals to avoid catastrophic cancellation when one app has nearly everything.
        others_total = (total_decimal - top_decimal).cast("double")
        total = total_decimal.cast("double")
        top = top_decimal.cast("double")
        threshold_amount = total * threshold
        leader_payout = threshold_amount + (top - threshold_amount) * slope
        non_leader_payout = zero_if_null(
            try_divide((total - leader_payout) * app_payout, others_total)
        )
        adjusted_payout = when(
            payout(app_payout) == top_decimal, leader_payout
        ).otherwise(non_leader_payout)
        return when(try_divide(top, total) > threshold, adjusted_payout).otherwise(
            app_payout
        )

    return {f"{track}_payout": dampen(track) for track in TRACKS}
