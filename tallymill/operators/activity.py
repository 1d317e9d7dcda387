"""Daily activity per app: transfer counts, app names and net token flow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, count_if, lag, lead, when

from tallymill.functions.ledger import (
    APP_ID_COL,
    DISBURSEMENT_TYPES,
    APP_NAME_COL,
    all_not_null,
    has_type,
    is_eligible,
    is_spending,
    latest,
)
from tallymill.functions.money import token_amount, token_sum
from tallymill.functions.windows import cumulative_window
from tallymill.operators.sets import union_by_name
from tallymill.policy import DEFAULT_POLICY, Policy


def get_active_apps(transfers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count transfers per date and app, and flag eligibility for spend and buy rewards."""
    return (
        transfers.filter(all_not_null(APP_ID_COL))
        .groupBy("date", APP_ID_COL)
        .agg(
            count("*").alias("transfer_count"),
            count_if(is_eligible(policy)).alias("eligible_count"),
        )
        .withColumn("eligible", col("eligible_count") > 0)
    )


def get_daily_app_names(transfers: DataFrame) -> DataFrame:
    """Return the latest non-null app name per date and app."""
    # Selecting a string can't use hash aggregation, so first reduce to the latest time per name.
    last_seen = (
        transfers.filter(all_not_null(APP_ID_COL, APP_NAME_COL))
        .groupBy("date", APP_ID_COL, APP_NAME_COL)
        .agg(F.max("time").alias("time"))
    )
    return last_seen.groupBy("date", APP_ID_COL).agg(
        latest(col(APP_NAME_COL), "time").alias(APP_NAME_COL)
    )


def build_app_name_history(transfers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of app names. Each app's current row has a null `valid_to`."""
    window = Window.partitionBy(APP_ID_COL).orderBy("date")
    name_changed = ~lag(APP_NAME_COL).over(window).eqNullSafe(col(APP_NAME_COL))
    versions = (
        get_daily_app_names(transfers)
        .withColumn("renamed", name_changed)
        .withColumn(
            "spell", count_if("renamed").over(cumulative_window([APP_ID_COL], "date"))
        )
        .groupBy(APP_ID_COL, "spell", APP_NAME_COL)
        .agg(F.min("date").alias("valid_from"), count("*").alias("active_dates"))
    )
    valid_to = lead("valid_from").over(Window.partitionBy(APP_ID_COL).orderBy("spell"))
    return versions.select(
        APP_ID_COL,
        APP_NAME_COL,
        "valid_from",
        valid_to.alias("valid_to"),
        "active_dates",
    )


def signed_flow() -> Column:
    """Return a transfer's contribution to its app's net outflow to users; null for excluded types."""
    amount = token_amount()
    return when(has_type(*DISBURSEMENT_TYPES), amount).when(has_type("spend"), -amount)


def compute_net_flows(transfers: DataFrame) -> DataFrame:
    """Compute disbursements, user spending, and daily and cumulative net flow per date and app."""
    return (
        _filter_flow_transfers(transfers)
        .groupBy("date", APP_ID_COL)
        .agg(
            token_sum(has_type(*DISBURSEMENT_TYPES)).alias("earned"),
            token_sum(has_type("spend")).alias("spent"),
        )
        .withColumn("net_flow", col("earned") - col("spent"))
        .withColumn(
            "earn_minus_spends",
            F.sum("net_flow").over(cumulative_window([APP_ID_COL], "date")),
        )
    )


def compute_lifetime_flows(transfers: DataFrame) -> DataFrame:
    """Compute each app's `earn_minus_spends` over all of `transfers`."""
    return (
        _filter_flow_transfers(transfers)
        .groupBy(APP_ID_COL)
        .agg(F.sum(signed_flow()).alias("earn_minus_spends"))
    )


def build_daily_app_activity(
    transfers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    prior_flows: DataFrame | None = None,
) -> DataFrame:
    """Build one row per date and active app in a single ledger scan.

    `eligible_name` is the name on the app's latest eligible transfer, or null if it had none;
    `spend_name` is the equivalent for its spending rows.
    `earn_minus_spends` is its cumulative net flow through that date, or null if it never had any.
    `prior_flows` is the output of `compute_lifetime_flows` for dates before those in `transfers`.
    """
    activity_by_name = (
        transfers.filter(all_not_null(APP_ID_COL))
        .groupBy("date", APP_ID_COL, APP_NAME_COL)
        .agg(
            F.max("time").alias("time"),
            F.max(when(is_spending(policy), col("time"))).alias("spent_at"),
            F.sum(signed_flow()).alias("net_flow"),
        )
    )
    daily_activity = activity_by_name.groupBy("date", APP_ID_COL).agg(
        latest(when(is_eligible(policy), col(APP_NAME_COL)), "time").alias(
            "eligible_name"
        ),
        latest(when(all_not_null("spent_at"), col(APP_NAME_COL)), "spent_at").alias(
            "spend_name"
        ),
        F.sum("net_flow").alias("net_flow"),
    )
    if prior_flows is not None:
        opening_flows = prior_flows.select(
            APP_ID_COL, col("earn_minus_spends").alias("net_flow")
        )
        daily_activity = union_by_name(daily_activity, opening_flows)
    cumulative_flow = F.sum("net_flow").over(
        cumulative_window([APP_ID_COL], asc_nulls_first("date"))
    )
    return daily_activity.withColumn("earn_minus_spends", cumulative_flow).filter(
        all_not_null("date")
    )


def _filter_flow_transfers(transfers: DataFrame) -> DataFrame:
    return transfers.filter(
        all_not_null(APP_ID_COL) & has_type(*DISBURSEMENT_TYPES, "spend")
    )
