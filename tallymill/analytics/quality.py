"""Data quality checks to run on the inputs before making payouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    isnull,
    least,
    lit,
    nullif,
    when,
)

from tallymill.functions.dates import date_spine, utc_date
from tallymill.functions.ledger import (
    APP_ID_COL,
    KNOWN_TYPES,
    APP_NAME_COL,
    all_not_null,
    has_type,
    is_late_arriving,
    parse_memo_app_id,
)
from tallymill.functions.money import zero_if_null, token_sum
from tallymill.operators.repeats import transfer_fingerprint
from tallymill.operators.screening import prefilter_by_keys
from tallymill.operators.sets import union_by_name
from tallymill.policy import DEFAULT_POLICY, TRACKS, Policy

PROPORTION_TOLERANCE = 1e-6


def compute_control_totals(transfers: DataFrame, *keys: str) -> DataFrame:
    """Compute row, transaction and amount totals by `keys` for source-to-target reconciliation."""
    return transfers.groupBy(*keys).agg(
        count("*").alias("row_count"),
        count_distinct("tx_hash").alias("transactions"),
        token_sum().alias("amount"),
    )


def compute_ledger_quality_metrics(
    transfers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count rows, transactions, duplicate rows and failures of each quality check per date."""
    failure_conditions = {
        "missing_wallet": ~all_not_null("source", "destination"),
        "missing_amount": isnull("amount"),
        "negative_amount": col("amount") < 0,
        "untagged": ~all_not_null(APP_ID_COL, APP_NAME_COL),
        "unknown_type": isnull("tx_type") | ~has_type(*KNOWN_TYPES),
        "self_transfers": col("source") == col("destination"),
        "off_date": utc_date("time") != col("date"),
        "late_rows": is_late_arriving(policy),
    }
    distinct_rows = transfers.groupBy("date", "tx_hash", transfer_fingerprint()).agg(
        count("*").alias("copies"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    return distinct_rows.groupBy("date").agg(
        F.sum("copies").alias("row_count"),
        count_distinct("tx_hash").alias("transactions"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        *(F.sum(name).alias(name) for name in failure_conditions),
    )


def check_run_readiness(
    transfers: DataFrame,
    proportions: DataFrame,
    payouts: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the run status of each date from the programme start to the last ledger date.

    The status is `booked`, `ready`, or the reason the date is blocked.
    """
    proportion_cols = [col(f"{track}_proportion") for track in TRACKS]
    # Round so floating-point error can't change the result for a sum exactly at the tolerance.
    sum_error = F.round(F.abs(sum(proportion_cols) - 1), 12)
    is_valid = (least(*proportion_cols) >= 0) & (sum_error <= PROPORTION_TOLERANCE)

    def tag_dates(df: DataFrame, date_expr: Column, kind: str) -> DataFrame:
        return df.select(date_expr.alias("date"), lit(kind).alias("kind"))

    ledger_end = transfers.select(F.max("date").alias("last"))
    sources = {
        "in_calendar": (ledger_end, date_spine(lit(policy.first_date), col("last"))),
        "transfer_count": (transfers, col("date")),
        "proportion_rows": (proportions, col("day")),
        "sound_rows": (proportions.filter(is_valid), col("day")),
        "booked_rows": (payouts, col("date")),
        "booked_on_eve": (payouts, date_add("date", 1)),
    }
    daily_counts = (
        union_by_name(*(tag_dates(*source, kind) for kind, source in sources.items()))
        .groupBy("date")
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in sources))
        .filter(col("in_calendar") > 0)
    )
    proportions_ok = (col("proportion_rows") == 1) & (col("sound_rows") == 1)
    status = (
        when(col("booked_rows") > 0, "booked")
        .when(col("date") >= policy.horizon, "past_horizon")
        .when(col("transfer_count") == 0, "no_transfers")
        .when(~proportions_ok, "bad_proportions")
        .when(
            (col("date") > policy.first_date) & (col("booked_on_eve") == 0), "waiting"
        )
        .otherwise("ready")
    )
    return daily_counts.select(
        "date",
        "transfer_count",
        "proportion_rows",
        "booked_rows",
        proportions_ok.alias("proportions_ok"),
        status.alias("status"),
    )


def audit_registry(
    transfers: DataFrame,
    registry: DataFrame,
    openings: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Check each wallet in `registry` or `openings` for issues affecting its hold track balance."""
    is_tracked = col("purpose").isin(*policy.tracked_purposes)
    wallet_records = union_by_name(
        registry.select(
            "wallet", APP_ID_COL, lit(True).alias("listed"), is_tracked.alias("tracked")
        ),
        openings.select("wallet", APP_ID_COL, lit(True).alias("has_opening")),
    )
    is_registered_to_app = col("listed") & all_not_null(APP_ID_COL)
    wallets = (
        wallet_records.filter(all_not_null("wallet"))
        .groupBy("wallet", APP_ID_COL)
        .agg(
            *(
                (count_if(flag) > 0).alias(flag)
                for flag in ("listed", "tracked", "has_opening")
            )
        )
        .groupBy("wallet")
        .agg(
            count_if(is_registered_to_app).alias("registered_apps"),
            bool_or("tracked").alias("tracked"),
            bool_or("has_opening").alias("has_opening"),
            bool_or(is_registered_to_app & col("has_opening")).alias("app_agrees"),
        )
    )
    endpoints = explode(array("source", nullif(col("destination"), col("source"))))
    audited_endpoints = prefilter_by_keys(
        transfers.select(endpoints.alias("wallet")).dropna(), wallet_records, "wallet"
    )
    transfer_counts = audited_endpoints.groupBy("wallet").count()
    finding = (
        when(col("registered_apps") > 1, "shared")
        .when(col("tracked") & ~col("has_opening"), "no_opening")
        .when(col("has_opening") & ~col("tracked"), "frozen")
        .when(col("has_opening") & ~col("app_agrees"), "wrong_app")
        .otherwise("ok")
    )
    return wallets.join(transfer_counts, "wallet", "left").select(
        "wallet",
        "registered_apps",
        "tracked",
        "has_opening",
        zero_if_null("count").alias("transfer_count"),
        finding.alias("finding"),
    )


def summarize_memo_attribution(transfers: DataFrame) -> DataFrame:
    """Summarize row count and amount by credited app ID and the app ID parsed from the memo."""
    outcome = (
        when(isnull("memo_app_id"), "no_memo")
        .when(isnull(APP_ID_COL), "recoverable")
        .when(col(APP_ID_COL) == col("memo_app_id"), "match")
        .otherwise("conflict")
    )
    return (
        transfers.withColumn("memo_app_id", parse_memo_app_id())
        .groupBy(APP_ID_COL, "memo_app_id")
        .agg(
            outcome.alias("outcome"),
            count("*").alias("row_count"),
            token_sum().alias("amount"),
        )
    )
