"""Test model accuracy on held-out data and check for data leakage."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tallymill import Inputs
from tallymill.functions.ledger import APP_ID_COL, KNOWN_TYPES
from tallymill.models import churn, forecast, segments, transfer_types
from tallymill.models.fake_spenders import FakeSpenderModel, build_review_labels
from tallymill.queries import measures_sql, predictions, predictions_sql
from tests.support.compare import (
    assert_identical,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.support.rows import day, make_transfer, write_inputs

TEST_START_DATE = date(2020, 3, 1)


@pytest.fixture(scope="module")
def inputs(spark, medium_folder):
    return Inputs(spark, medium_folder)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    score_diffs = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def test_training_period_review_takes_precedence_over_test_period_reviews(table):
    verdicts = [
        ("both", 27, True),
        ("both", 28, True),
        ("both", 28, False),
        ("both", 29, True),
        ("late", 28, None),
        ("late", 30, True),
        ("late", 29, False),
        ("undecided", 28, None),
    ]
    reviews = [
        {
            "review_id": review_id,
            "wallet": wallet,
            "reviewed_on": day(offset),
            "is_fake": is_fake,
        }
        for review_id, (wallet, offset, is_fake) in enumerate(verdicts)
    ]
    assert collect_sorted_rows(
        build_review_labels(table("wallet_reviews", reviews), TEST_START_DATE)
    ) == [
        ("both", False, "train"),
        ("late", True, "test"),
    ]


def test_fake_spender_model_meets_auc_threshold_without_label_leakage(
    spark, inputs, tmp_path
):
    model = FakeSpenderModel(spark, str(tmp_path))
    reviews_df = inputs.wallet_reviews
    scored_df = model.train(inputs.transfers, reviews_df, TEST_START_DATE)
    labels_df = build_review_labels(reviews_df, TEST_START_DATE)
    test_pdf = scored_df.where("split = 'test'").join(labels_df, "wallet").toPandas()
    auc = area_under_roc(test_pdf.label, test_pdf.score)
    assert auc >= 0.75
    assert model.quality()["area_under_roc"] == pytest.approx(auc)

    scores = scored_df.select("wallet", "score").toArrow()
    model.train(
        inputs.transfers,
        reviews_df.where(col("reviewed_on") < TEST_START_DATE),
        TEST_START_DATE,
    )
    rescored_df = FakeSpenderModel(spark, str(tmp_path)).score(inputs.transfers)
    assert_tables_equal(rescored_df.toArrow(), scores)


def test_churn_model_meets_auc_threshold_without_temporal_leakage(
    inputs, medium_folder
):
    cutoff = date(2020, 2, 8)
    labels_pdf = run_sql(predictions_sql.CHURN_OUTCOMES, medium_folder).to_pandas()
    scores = churn.predict_churn(inputs.transfers, cutoff).toArrow()
    joined_pdf = labels_pdf.merge(scores.to_pandas())
    assert len(joined_pdf) == len(labels_pdf) == len(scores)
    assert area_under_roc(joined_pdf.churned, joined_pdf.score) >= 0.75

    history_df = inputs.transfers.where(col("date") <= cutoff)
    assert_tables_equal(churn.predict_churn(history_df, cutoff).toArrow(), scores)


def test_segments_explain_most_of_the_variance(inputs):
    wallets_pdf = segments.segment_spenders(inputs.transfers).toPandas()
    features = np.log1p(wallets_pdf[["active_days", "payments", "total"]].clip(lower=0))
    features["p2p_share"] = wallets_pdf.p2p_share
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(wallets_pdf.segment).transform("mean")
    assert set(wallets_pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.36 * (scaled**2).to_numpy().sum()


def test_forecast_beats_seasonal_naive_baseline_without_temporal_leakage(
    inputs, medium_folder
):
    cutoff = date(2020, 2, 15)
    counts = run_sql(measures_sql.SPENDER_COUNTS, medium_folder)
    daily_spenders = {
        (row[APP_ID_COL], row["date"].toordinal()): row["das"]
        for row in counts.to_pylist()
    }
    forecast_df = forecast.forecast_spenders(inputs.transfers, cutoff)

    model_error = naive_error = 0
    for app, forecast_date, last_week, predicted in collect_sorted_rows(forecast_df):
        actual = daily_spenders.get((app, forecast_date.toordinal()), 0)
        assert last_week == daily_spenders.get((app, forecast_date.toordinal() - 7), 0)
        model_error += abs(predicted - actual)
        naive_error += abs(last_week - actual)
    assert model_error < 0.9 * naive_error

    history_df = inputs.transfers.where(col("date") <= cutoff)
    assert_identical(forecast.forecast_spenders(history_df, cutoff), forecast_df)


def test_forecast_trains_on_months_old_history(ledger):
    def make_spends(app: str, offsets: range, spender_count_fn) -> list[dict]:
        user_days = (
            (offset, user)
            for offset in offsets
            for user in range(spender_count_fn(offset))
        )
        return [
            make_transfer("spend", f"u{user}", "w", 1, app=app, date=day(offset))
            for offset, user in user_days
        ]

    base_rows = make_spends("A", range(-139, 1), lambda _: 20)
    base_rows += make_spends("new", range(-6, 1), lambda _: 40)
    old_growth_rows = make_spends(
        "B", range(-139, -69), lambda offset: 1 + (offset + 139) // 7 * 9
    )
    base_forecast, augmented_forecast = (
        collect_sorted_rows(
            forecast.forecast_spenders(ledger(*rows), day(0)).where(
                f"{APP_ID_COL} = 'new'"
            )
        )
        for rows in (base_rows, base_rows + old_growth_rows)
    )
    assert len(base_forecast) == len(augmented_forecast) == 7
    assert base_forecast != augmented_forecast


def test_transfer_type_inference_meets_accuracy_threshold_without_label_leakage(inputs):
    inferred_df = transfer_types.infer_transfer_types(
        inputs.transfers, inputs.developer_wallets
    )
    test_pdf = inferred_df.where("split = 'test'").toPandas()
    assert (test_pdf.tx_type == test_pdf.predicted_type).mean() >= 0.9

    is_training = col("tx_type").isin(*KNOWN_TYPES) & ~col("tx_hash").endswith("0")
    masked_df = inputs.transfers.withColumn(
        "tx_type", when(is_training, col("tx_type"))
    )
    masked_inferred_df = transfer_types.infer_transfer_types(
        masked_df, inputs.developer_wallets
    )
    assert_identical(
        masked_inferred_df.drop("tx_type", "split"),
        inferred_df.drop("tx_type", "split"),
    )


@pytest.fixture(scope="module")
def single_transfer_folder(tmp_path_factory):
    transfer = make_transfer("spend", "u", None, None, tx_hash="0")
    return write_inputs(tmp_path_factory.mktemp("single"), transfers=[transfer])


@pytest.mark.parametrize("tables", ["awkward_folder", "single_transfer_folder"])
@pytest.mark.parametrize(
    ("query", "is_valid"),
    [
        (predictions.fake_spender_scores, "score BETWEEN 0 AND 1"),
        (predictions.spender_churn_scores, "score BETWEEN 0 AND 1"),
        (predictions.spender_segments, "segment BETWEEN 0 AND 4"),
        (predictions.app_spender_forecast, "forecast_das BETWEEN 0 AND 100"),
        (predictions.transfer_type_inference, f"predicted_type IN {KNOWN_TYPES}"),
    ],
)
def test_predictions_are_valid_on_dirty_or_sparse_data(
    spark, request, tables, query, is_valid
):
    predictions_df = query(spark, request.getfixturevalue(tables))
    assert collect_sorted_rows(
        predictions_df.selectExpr(f"{is_valid} AS valid").distinct()
    ) == [(True,)]
