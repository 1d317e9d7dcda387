"""Queries that train a model on the input tables and return its predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.models import churn, forecast, segments, transfer_types
from tallymill.models.fake_spenders import FakeSpenderModel
from tallymill.sources.inputs import Inputs
from tallymill.sources.scratch import resolve_output_root


def fake_spender_scores(
    spark: SparkSession,
    folder: str,
    *,
    test_from: date = date(2020, 3, 1),
    root: str | None = None,
) -> DataFrame:
    """Score each spending wallet's probability of being fake, using reviews before `test_from`."""
    inputs = Inputs(spark, folder)
    model = FakeSpenderModel(spark, resolve_output_root(spark, root))
    return model.train(inputs.transfers, inputs.wallet_reviews, test_from)


def spender_churn_scores(
    spark: SparkSession, folder: str, *, cutoff: date = date(2020, 2, 8)
) -> DataFrame:
    """Predict churn probability (no spend in the two weeks after `cutoff`) per app and spender."""
    return churn.predict_churn(Inputs(spark, folder).transfers, cutoff)


def spender_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each spending wallet and assign it to one of five behavioural segments."""
    return segments.segment_spenders(Inputs(spark, folder).transfers)


def app_spender_forecast(
    spark: SparkSession, folder: str, *, cutoff: date = date(2020, 2, 15)
) -> DataFrame:
    """Forecast each app's daily spender count for the week after `cutoff`."""
    return forecast.forecast_spenders(Inputs(spark, folder).transfers, cutoff)


def transfer_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the transfer type for unlabelled transfers and for a held-out test split."""
    inputs = Inputs(spark, folder)
    return transfer_types.infer_transfer_types(
        inputs.transfers, inputs.developer_wallets
    )
