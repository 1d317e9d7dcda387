"""Column expressions that classify ledger rows by app, transfer type and reward eligibility."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
)

from tallymill.functions.dates import MICROS_PER_HOUR, micros_since_midnight
from tallymill.policy import Policy

APP_ID_COL = "digital_service_id"
APP_NAME_COL = "digital_service_name"

KNOWN_TYPES = ("earn", "spend", "p2p", "create", "other")
SPENDING_TYPES = ("spend", "p2p")
DISBURSEMENT_TYPES = ("earn", "create")


def has_type(*tx_types: str) -> Column:
    """Check whether the transfer's type is one of `tx_types`."""
    return col("tx_type").isin(*tx_types)


def all_not_null(*columns: str) -> Column:
    """Check whether all of `columns` are non-null."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def has_distinct_endpoints() -> Column:
    """Check whether the transfer's source and destination are non-null and different."""
    return col("source") != col("destination")


def parse_memo_app_id() -> Column:
    """Extract the app ID from a memo's `1-<app>-` prefix, or null if there is no match."""
    return nullif(regexp_extract("memo_text", r"\A1-([A-Za-z0-9]{3,4})-", 1), lit(""))


def is_eligible(policy: Policy) -> Column:
    """Check whether the row's app is eligible for spend and buy rewards. Never returns null."""
    is_excluded = col(APP_ID_COL).isin(list(policy.excluded_ids)) | col(
        APP_NAME_COL
    ).isin(list(policy.excluded_names))
    return all_not_null(APP_ID_COL, APP_NAME_COL) & ~is_excluded


def is_spending(policy: Policy) -> Column:
    """Check whether the row is a spend or p2p transfer in an eligible app."""
    return has_type(*SPENDING_TYPES) & is_eligible(policy)


def is_late_arriving(policy: Policy) -> Column:
    """Check whether the row was loaded after the processing cutoff for its date."""
    return (
        micros_since_midnight("loaded_at", "date")
        > policy.processing_delay_hours * MICROS_PER_HOUR
    )


def spend_tier(daily_total: Column, policy: Policy) -> Column:
    """Return the 1-based tier for a spender's `daily_total`, or 0 if below the lowest tier."""
    tier = lit(0)
    for tier_number, tier_config in enumerate(policy.tiers, start=1):
        tier = when(daily_total >= tier_config.floor, tier_number).otherwise(tier)
    return tier


def tier_reward(tier: Column | str, policy: Policy) -> Column:
    """Return the reward an app earns per spender in `tier`."""
    return get(
        lit([0, *(tier_config.reward for tier_config in policy.tiers)]), tier
    ).cast("long")


def latest(value: Column, order_col: str) -> Column:
    """Aggregate to the non-null `value` with the highest `order_col`, breaking ties by max value."""
    return F.max(when(value.isNotNull(), struct(order_col, value.alias("value"))))[
        "value"
    ]
