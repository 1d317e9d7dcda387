"""Churn prediction for each app's spenders."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, datediff, expr, lit, when

from tallymill.functions.ledger import APP_ID_COL
from tallymill.models.scoring import fit_scorer
from tallymill.operators.spenders import filter_wallet_spending
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.sources.scratch import materialize

# SQL aggregates over `age`, the number of days from a spending date to the prediction date.
FEATURES = {
    "recency": "ln(1 + min(age))",
    "idle_days": "CAST(least(min(age), 28) AS DOUBLE)",
    "tenure": "ln(1 + max(age))",
    "frequency": "ln(count(age))",
    "days_in_last_week": "ln(1 + count_if(age < 7))",
    "days_in_last_fortnight": "ln(1 + count_if(age < 14))",
    "days_in_last_month": "ln(1 + count_if(age < 28))",
    "missed_visits": "ln(1 + min(age) * count(age) / (7 + max(age) - min(age)))",
}


def predict_churn(
    transfers: DataFrame,
    cutoff: date,
    horizon_days: int = 14,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict the probability of no spending in `horizon_days` after `cutoff`, per app and spender.

    The model is trained on features as of one horizon before `cutoff`, where the labels are known.
    No data dated after `cutoff` is read.
    """
    spending_df = filter_wallet_spending(transfers, policy).filter(
        col("date") <= cutoff
    )
    activity_df = materialize(
        spending_df.select(APP_ID_COL, "source", "date").distinct()
    )
    model = fit_scorer(
        _build_labeled_features(activity_df, cutoff - timedelta(days=horizon_days)),
        list(FEATURES),
    )
    scored_df = model.transform(_build_labeled_features(activity_df, cutoff))
    return scored_df.select(
        APP_ID_COL, "source", "last_spend_date", "active_days", "score"
    )


def _build_labeled_features(activity_df: DataFrame, as_of_date: date) -> DataFrame:
    """Compute spender features at `as_of_date`; `label` is true if there is no later activity."""
    age = when(col("date") <= as_of_date, datediff(lit(as_of_date), "date"))
    return (
        activity_df.withColumn("age", age)
        .groupBy(APP_ID_COL, "source")
        .agg(
            date_sub(lit(as_of_date), F.min("age")).alias("last_spend_date"),
            count("age").alias("active_days"),
            (F.max("date") <= as_of_date).alias("label"),
            *(expr(sql_expr).alias(name) for name, sql_expr in FEATURES.items()),
        )
        .filter(col("active_days") > 0)
    )
