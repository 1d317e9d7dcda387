"""Predict the type of transfers whose type is missing or unknown."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, when

from tallymill.functions.ledger import KNOWN_TYPES, has_type
from tallymill.operators.skew import SKEW_SAMPLE_FRACTION, spread_join
from tallymill.sources.scratch import materialize

# Each feature is a nullable boolean. None depends on the transfer type, which is the label.
FEATURE_EXPRS = {
    "from_app": "source_registered OR nvl(app_wallet_sender, app_wallet_sender_2) IS NOT NULL",
    "to_app": (
        "destination_registered OR nvl(app_wallet_recipient, app_wallet_recipient_2) IS NOT NULL"
    ),
    "from_user": "source = user_wallet_id",
    "to_user": "destination = user_wallet_id",
    "has_memo": "memo_text IS NOT NULL",
    "moves_nothing": "amount = 0",
    "whole_amount": "amount = rint(amount)",
}
MAGNITUDE_EXPR = "floor(log2(1 + abs(amount)))"


def infer_transfer_types(
    transfers: DataFrame, registry: DataFrame, holdout_suffix: str = "0"
) -> DataFrame:
    """Return a `predicted_type` for rows of unknown type and for a holdout set used in evaluation.

    Rows of a known type whose hash ends in `holdout_suffix` form the `test` split. The other rows
    of a known type train a decision tree. They are first counted per feature combination and label,
    so the cost of fitting the tree doesn't grow with the ledger.
    """
    labelled_split = when(col("tx_hash").endswith(holdout_suffix), "test").otherwise(
        "train"
    )
    split = when(has_type(*KNOWN_TYPES), labelled_split).otherwise("unknown")
    features = {
        name: F.expr(f"nvl(CAST({expr} AS INT), -1)")
        for name, expr in {**FEATURE_EXPRS, "magnitude": MAGNITUDE_EXPR}.items()
    }
    features_df = _with_registration_flags(transfers, registry).withColumns(
        {"split": split, **features}
    )
    known_types = lit(list(KNOWN_TYPES))
    label = (array_position(known_types, col("tx_type")) - 1).alias("label")
    train_df = materialize(
        features_df.filter("split = 'train'").groupBy(*features, label).count()
    )

    inference_df = features_df.filter("split != 'train'")
    if train_df.isEmpty():
        predictions = inference_df.withColumn(
            "prediction", lit(KNOWN_TYPES.index("other"))
        )
    else:
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            DecisionTreeClassifier(weightCol="count", maxDepth=6, seed=0),
        ]
        predictions = Pipeline(stages=stages).fit(train_df).transform(inference_df)
    return predictions.select(
        "tx_hash",
        "time",
        "source",
        "destination",
        "amount",
        "tx_type",
        "split",
        known_types[col("prediction").cast("int")].alias("predicted_type"),
    )


def _with_registration_flags(transfers: DataFrame, registry: DataFrame) -> DataFrame:
    wallets = materialize(
        registry.select("wallet", lit(True).alias("registered")).distinct()
    )
    skew_join = partial(
        spread_join,
        spread_by="tx_hash",
        sample=SKEW_SAMPLE_FRACTION,
        keys_from=transfers,
    )
    for join_key in ("source", "destination"):
        transfers = skew_join(
            transfers,
            wallets.toDF(join_key, f"{join_key}_registered"),
            join_key,
            "left",
        )
    return transfers
