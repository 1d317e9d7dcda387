"""Score how likely a spending wallet is to be farming rewards, using reviewed wallets as labels."""

from __future__ import annotations

import json
import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    log1p,
    struct,
    try_divide,
    unix_date,
    when,
)

from tallymill.functions.ledger import SPENDING_TYPES, all_not_null, has_type
from tallymill.functions.money import zero_if_null
from tallymill.models.scoring import evaluate, fit_scorer
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.session import run_in_parallel
from tallymill.sources.files import Location
from tallymill.sources.scratch import materialize

log = logging.getLogger(__name__)


def build_wallet_features(
    transfers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build one row of numeric features per spending `wallet` in a single ledger scan.

    Reward-farming wallets tend to transfer exactly a tier's minimum, to be funded and created by
    other users rather than by an app, and to pay each other.
    """
    legs = transfers.selectExpr(
        "stack(2, source, false, destination, true) AS (wallet, incoming)",
        "date",
        "amount",
        "tx_type",
        "app_wallet_sender IS NULL AND app_wallet_sender_2 IS NULL AS from_user",
    )
    is_incoming = col("incoming")
    is_payment = ~is_incoming & has_type(*SPENDING_TYPES)
    is_receipt = is_incoming & has_type("earn", "p2p")
    is_tier_floor = col("amount").isin([tier.floor for tier in policy.tiers])
    log_amount = when(is_payment, log1p(greatest("amount", lit(0))))
    spend_day = when(is_payment, unix_date("date"))

    def match_rate(condition: Column, population: Column) -> Column:
        return try_divide(count_if(population & condition), count_if(population))

    features = {
        "payments": log1p(count_if(is_payment)),
        "receipts": log1p(count_if(is_receipt)),
        "days_spanned": log1p(F.max(spend_day) - F.min(spend_day)),
        "spent_at_floor": match_rate(is_tier_floor, is_payment),
        "received_at_floor": match_rate(is_tier_floor, is_receipt),
        "spent_on_users": match_rate(has_type("p2p"), is_payment),
        "received_from_users": match_rate(has_type("p2p"), is_receipt),
        "created_by_user": match_rate(
            col("from_user"), is_incoming & has_type("create")
        ),
        "smallest_payment": F.min(log_amount),
        "largest_payment": F.max(log_amount),
    }
    return (
        legs.filter(all_not_null("wallet"))
        .groupBy("wallet")
        .agg(*(zero_if_null(feature).alias(name) for name, feature in features.items()))
        .filter(col("payments") > 0)
    )


def build_review_labels(reviews: DataFrame, test_from: date) -> DataFrame:
    """Return the `label` and `split` of each wallet with a non-null review result.

    A wallet with a result before `test_from` goes in the training split, labelled with the latest
    such result. Any other wallet goes in the test split, labelled with its latest result overall.
    """
    for_training = (col("reviewed_on") < test_from).alias("for_training")
    selected_review = F.max(struct(for_training, "reviewed_on", "review_id", "is_fake"))
    return (
        reviews.filter(all_not_null("is_fake"))
        .groupBy("wallet")
        .agg(
            selected_review["is_fake"].alias("label"),
            when(selected_review["for_training"], "train")
            .otherwise("test")
            .alias("split"),
        )
    )


class FakeSpenderModel:
    """A fake spender classifier, persisted under `root` with its test-set metrics."""

    def __init__(
        self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self.spark = spark
        self.policy = policy
        self._model_path = f"{root}/fake_spender_model"
        self._report = Location(spark, f"{root}/fake_spender_quality.json")

    def train(
        self, transfers: DataFrame, reviews: DataFrame, test_from: date
    ) -> DataFrame:
        """Fit, save and evaluate the model. Return every spending wallet's `split` and `score`."""
        features = build_wallet_features(transfers, self.policy)
        wallets = materialize(
            features.join(build_review_labels(reviews, test_from), "wallet", "left")
        )
        model = fit_scorer(
            wallets.filter("split = 'train'"), features.drop("wallet").columns
        )
        scored = model.transform(wallets)
        metrics, _ = run_in_parallel(
            self.spark,
            [
                lambda: evaluate(scored.filter("split = 'test'")),
                lambda: model.write().overwrite().save(self._model_path),
            ],
        )
        self._report.write_text(json.dumps(metrics))
        log.info("quality on the test wallets: %s", metrics)
        return scored.select("wallet", "split", "score").fillna({"split": "unlabelled"})

    def score(self, transfers: DataFrame) -> DataFrame:
        """Score every spending wallet with the saved model, without retraining."""
        features = build_wallet_features(transfers, self.policy)
        return (
            PipelineModel.load(self._model_path)
            .transform(features)
            .select("wallet", "score")
        )

    def quality(self) -> dict[str, float | None]:
        """Load the saved test-set metrics."""
        return json.loads(self._report.read_text())
