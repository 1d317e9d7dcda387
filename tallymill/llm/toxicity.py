"""Toxicity scores from FTRL-proximal logistic regression on hashed word n-grams and skip-grams."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.llm.learning import (
    Example,
    SparseFeatures,
    Ftrl,
    SampleLimits,
    draw_stratified_sample,
    build_examples,
    sigmoid,
)
from tallymill.llm.ragged import RaggedArray
from tallymill.llm.tasks import broadcast, apply_text_udf
from tallymill.llm.words import GOLDEN_RATIO_64, mix, tokenize_alphanumeric

# Offset to the second word of an n-gram: 0 for unigrams, 1 for bigrams and 2 for skip-grams.
NGRAM_OFFSETS = (0, 1, 2)
# Each offset has its own hash range, so the far more numerous pairs can't collide with unigrams.
HASH_BITS = 21
NUM_FEATURES = len(NGRAM_OFFSETS) << HASH_BITS
# Most pairs occur once, so they should need more evidence than unigrams to survive the L1 penalty.
PAIR_WEIGHT = 0.5
# Normalize texts as if they had about 70 more words. Otherwise a word that is only weakly
# correlated with toxicity could dominate the score of a very short text.
NORM_SMOOTHING = 100.0
# Additive smoothing of each n-gram's per-label document count, so one occurrence has little effect.
PRIOR_PSEUDOCOUNT = 10

DEFAULT_SAMPLE_LIMITS = SampleLimits(texts=20_000, bytes=32 << 20)
DEFAULT_LEARNER = Ftrl(alpha=30.0, beta=0.02, l1=0.3, l2=1e-4, epochs=5)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model. Only non-zero `weights` and their `columns` are sent to executors."""

    columns: np.ndarray
    weights: np.ndarray
    intercept: float

    @cached_property
    def _dense(self) -> np.ndarray:
        weights = np.zeros(NUM_FEATURES, np.float32)
        weights[self.columns] = self.weights
        return weights

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(word_grams(texts).dot(self._dense) + self.intercept))


def word_grams(texts: pa.Array) -> SparseFeatures:
    """Extract hashed unigrams, bigrams and skip-grams from each text, with log-scaled counts."""
    words = tokenize_alphanumeric(texts)
    words_remaining = words.spread(words.offsets[1:] - 1) - np.arange(len(words.values))
    ngrams = np.empty((len(words.values), len(NGRAM_OFFSETS)), np.uint32)
    for index, offset in enumerate(NGRAM_OFFSETS):
        second_words = np.where(
            words_remaining >= offset, np.roll(words.values, -offset), 0
        )
        hashes = mix(words.values * GOLDEN_RATIO_64 + second_words) >> np.uint64(
            64 - HASH_BITS
        )
        ngrams[:, index] = hashes + np.uint64(index << HASH_BITS)
    columns, counts = RaggedArray(
        ngrams.ravel(), words.offsets * len(NGRAM_OFFSETS)
    ).distinct()
    values = 1 + np.log(counts, dtype=np.float32)
    values[columns.values >= 1 << HASH_BITS] *= PAIR_WEIGHT
    return SparseFeatures(columns, values, NORM_SMOOTHING)


def compute_log_count_scales(
    examples: list[Example], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each n-gram's squared log-count ratio between labels 1 and 0 (Wang and Manning, 2012).

    Scaling features by this value favours discriminative n-grams. Without it, a model trained on
    few toxic texts also assigns weight to their common words, causing false positives.
    """
    counts = np.zeros((2, num_features), np.float32)
    for (columns, _), label in zip(examples, labels):
        counts[label, columns] += 1
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    counts *= totals.sum() / totals
    counts += PRIOR_PSEUDOCOUNT
    return np.log(counts[1] / counts[0]) ** 2


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    learner: Ftrl = DEFAULT_LEARNER,
) -> ToxicityModel:
    """Fit a model of `labels.toxic` on a sample within `limits`, class-balanced where possible.

    Labels other than 0 and 1, and labels without a matching document, are ignored. A text with both
    labels counts once for each. If either class is missing, the model scores every text 0.
    """
    labels_df = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    sample = draw_stratified_sample(docs, labels_df.filter("label IN (0, 1)"), limits)
    if sample.labels != [0, 1]:
        return ToxicityModel(np.empty(0, np.int32), np.empty(0, np.float32), -math.inf)
    examples = build_examples(sample.texts, word_grams)
    targets = sample.classes[:, None]
    scales = compute_log_count_scales(examples, sample.classes, NUM_FEATURES)
    for columns, values in examples:
        values *= scales[columns]
    [weights], [intercept] = learner.fit(examples, targets, NUM_FEATURES, sigmoid)
    # Fold the scales into the weights so that executors don't need a separate lookup table.
    nonzero = np.flatnonzero(weights).astype(np.int32)
    return ToxicityModel(nonzero, weights[nonzero] * scales[nonzero], float(intercept))


def _toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = broadcast(spark, model)
    return apply_text_udf(lambda texts: broadcast_model.value.score(texts), "double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and toxicity `score` from 0 to 1.

    A text that is null or has no words is scored from the intercept alone.
    """
    return docs.select(
        "doc_id", _toxicity_score(docs.sparkSession, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows of `docs` that score below `threshold`. Requires no shuffle."""
    return docs.filter(_toxicity_score(docs.sparkSession, model) < threshold)
