"""Binary logistic regression shared by the fake spender and churn models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tallymill.sources.scratch import Scratch


def fit_scorer(examples: DataFrame, feature_cols: Sequence[str]) -> PipelineModel:
    """Fit a model whose `transform` adds `score`, the probability that the boolean `label` is true.

    Iteratively reweighted least squares needs only a few passes over the data. One all-zero example
    per class is added as a prior, so fitting succeeds even if a class is missing.
    """
    spark = examples.sparkSession
    prior = spark.range(2, numPartitions=1).selectExpr(
        "id = 1 AS label", *(f"0D AS `{feature}`" for feature in feature_cols)
    )
    train_df = examples.select("label", *feature_cols).unionByName(prior)
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial",
            regParam=0.01,
            tol=1e-4,
            maxIter=25,
            predictionCol="score",
        ),
    ]
    with Scratch(spark, "training") as scratch:
        materialized_df = scratch.save(
            train_df.withColumn("label", col("label").cast("double"))
        )
        return Pipeline(stages=stages).fit(materialized_df)


def evaluate(scored: DataFrame) -> dict[str, float | None]:
    """Return the class counts and the ROC AUC, which is None unless both classes are present."""
    label = col("label")
    positives, negatives = scored.select(count_if(label), count_if(~label)).first()
    auc = None
    if positives and negatives:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        auc = evaluator.evaluate(scored.select("score", label.cast("double")))
    return {"positives": positives, "negatives": negatives, "area_under_roc": auc}
