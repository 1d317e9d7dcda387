"""Training utilities for sparse linear text classifiers: stratified sampling and FTRL-Proximal."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tallymill.llm.ragged import RaggedArray
from tallymill.llm.tasks import iter_text_slices, sanitize_text
from tallymill.sources.scratch import Scratch

MAX_LABELS = 256

Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of texts and total bytes in a training sample.

    Texts are never truncated. Any text larger than one eighth of `bytes` is excluded.
    """

    texts: int
    bytes: int


@dataclass(frozen=True)
class LabeledSample:
    """Labeled texts, where `classes` holds each text's index into `labels`."""

    texts: pa.Array
    classes: np.ndarray
    labels: list


def draw_stratified_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> LabeledSample:
    """Sample distinct texts with their `label`, as balanced across labels as the data allows.

    The sample depends only on the texts, not on row order or partitioning. Sampling runs on text
    hashes, so only the selected texts are shuffled and collected.
    """
    texts_df = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "hash", xxhash64("text")
    )
    hashes_df = texts_df.select(
        "doc_id", "hash", octet_length("text").alias("bytes")
    ).distinct()
    labeled_df = hashes_df.join(
        labels.select("doc_id", "label").dropna().distinct(), "doc_id"
    )
    with Scratch(docs.sparkSession, "sample") as scratch:
        deduped_df = labeled_df.groupBy("hash", "bytes", "label").agg(
            F.min("doc_id").alias("id")
        )
        candidates_df = scratch.save(deduped_df)
        label_counts_df = candidates_df.groupBy("label").count()
        if label_counts_df.count() > MAX_LABELS:
            raise ValueError(
                f"a classifier takes at most {MAX_LABELS} different labels"
            )
        # Approximate each text's rank within its label, so that labels are sampled evenly.
        rank = (col("hash") / 2.0**64 + 0.5) * col("count")
        sampled = (
            candidates_df.join(broadcast(label_counts_df), "label")
            .filter((rank <= 2 * limits.texts) & (col("bytes") <= limits.bytes // 8))
            .orderBy(rank, "label")
            .limit(limits.texts)
            .selectExpr("id AS doc_id", "hash", "label", "bytes")
            .toArrow()
        )
    within_budget = sampled.filter(
        pa.array(np.cumsum(sampled["bytes"].to_numpy()) <= limits.bytes)
    )
    sample_keys_df = broadcast(docs.sparkSession.createDataFrame(within_budget))
    sample_df = (
        texts_df.join(sample_keys_df, ["doc_id", "hash"])
        .select("hash", "label", "text")
        .distinct()
    )
    table = sample_df.toArrow().sort_by([("hash", "ascending"), ("label", "ascending")])
    unique_labels, classes = np.unique(table["label"].to_numpy(), return_inverse=True)
    sample = LabeledSample(
        table["text"].combine_chunks(), classes, unique_labels.tolist()
    )
    del table
    pa.default_memory_pool().release_unused()
    return sample


class SparseFeatures:
    """One sparse vector per text. `columns` holds each text's distinct feature indices.

    Vectors are L2-normalized, with `padding` added to the squared norm before scaling.
    """

    def __init__(
        self, columns: RaggedArray, values: np.ndarray, padding: float = 0.0
    ) -> None:
        self.columns = columns
        norms = np.sqrt(columns.sums(values * values) + padding)
        self.values = values / columns.spread(np.maximum(norms, np.float32(1e-12)))

    def __iter__(self) -> Iterator[Example]:
        """Iterate over the vectors as float16, since training holds the whole sample in memory."""
        values = RaggedArray(self.values.astype(np.float16), self.columns.offsets)
        return ((self.columns[row], values[row]) for row in range(len(values)))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        products = weights.take(self.columns.values) * self.values
        return self.columns.sums(products.astype(np.float64))


def build_examples(
    texts: pa.Array, featurize: Callable[[pa.Array], SparseFeatures]
) -> list[Example]:
    return [
        example
        for text_slice in iter_text_slices(texts)
        for example in featurize(text_slice)
    ]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal (follow-the-regularized-leader) optimizer (McMahan et al., KDD 2013).

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. A weight
    stays exactly 0 until its accumulated gradient exceeds `l1` in magnitude. Together, `l1` and
    `l2` form an elastic net penalty.
    """

    alpha: float
    beta: float
    l1: float
    l2: float
    epochs: int
    # Value of the constant bias feature, chosen to be on the same scale as the text features.
    constant: float = 0.05

    def fit(
        self,
        examples: list[Example],
        targets: np.ndarray,
        num_features: int,
        activation: Callable[[np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Minimize log loss and return the weights (a row per `targets` column) and intercepts."""
        z = np.zeros((num_features + 1, targets.shape[1]), np.float32)
        sqrt_n = np.zeros_like(z)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row in rng.permutation(len(examples)):
                indices = np.append(examples[row][0], num_features)
                values = np.append(examples[row][1], np.float32(self.constant))
                prev_z = z.take(indices, axis=0)
                prev_sqrt_n = sqrt_n.take(indices, axis=0)
                weights = self._weights(prev_z, prev_sqrt_n)
                error = (activation(values @ weights) - targets[row]).astype(np.float32)
                gradient = values[:, None] * error
                new_sqrt_n = np.sqrt(prev_sqrt_n * prev_sqrt_n + gradient * gradient)
                z[indices] = (
                    prev_z
                    + gradient
                    - (new_sqrt_n - prev_sqrt_n) / self.alpha * weights
                )
                sqrt_n[indices] = new_sqrt_n
        weights = np.zeros_like(z)
        is_nonzero = np.abs(z) > self.l1
        weights[is_nonzero] = self._weights(z[is_nonzero], sqrt_n[is_nonzero])
        return np.ascontiguousarray(weights[:-1].T), weights[-1] * self.constant

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )
