"""Language identification by sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.llm.learning import (
    SparseFeatures,
    Ftrl,
    SampleLimits,
    draw_stratified_sample,
    build_examples,
    softmax,
)
from tallymill.llm.ragged import RaggedArray
from tallymill.llm.tasks import (
    SLICE_BYTES,
    broadcast,
    apply_text_udf,
    iter_text_slices,
    sanitize_text,
)

UNDETERMINED = "und"

LONGEST_GRAM = 3
HASH_BITS = 18
DIMENSIONS = 1 << HASH_BITS
# Fibonacci hashing: an odd multiplier near 2**32 / golden ratio mixes the product's high bits well.
MULTIPLIER = np.uint32(0x9E3779B1)

SAMPLE = SampleLimits(texts=10_000, bytes=24 << 20)
LEARNER = Ftrl(alpha=2.0, beta=0.05, l1=0.01, l2=0.01, epochs=2)

# Hold out every Nth sampled text per language to calibrate the softmax temperature.
CALIBRATE_EVERY = 5
TEMPERATURES = np.geomspace(1 / 16, 16, 161)


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier over TF-IDF vectors, with one `weights` row and intercept per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its calibrated probability."""
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            features = tf_idf(texts, self.idf)
            margins = (
                np.column_stack([features.dot(row) for row in self.weights])
                + self.intercepts
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probs[has_letter, 1:] = softmax(margins[has_letter] / self.temperature)
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, probs.max(axis=1)], ["lang_pred", "score"]
        )


def count_char_ngrams(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct n-gram hashes of each lowercased, space-padded text and their counts."""
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    padded = pc.binary_join_element_wise(" ", lowered, " " * (LONGEST_GRAM - 1), "")
    joined = RaggedArray.of_bytes(padded).values.tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    if len(texts) == 1:
        return _count_single_text_ngrams(code_points)
    lengths = pc.utf8_length(padded).to_numpy().astype(np.int64)
    starts = RaggedArray.ranges(
        lengths - LONGEST_GRAM + 1, np.cumsum(lengths) - lengths
    )
    ngram_hashes = _hash_ngrams(code_points).take(starts.values, axis=0).ravel()
    return RaggedArray(ngram_hashes, starts.offsets * LONGEST_GRAM).distinct()


def _count_single_text_ngrams(
    code_points: np.ndarray,
) -> tuple[RaggedArray, np.ndarray]:
    """Count n-grams in chunks, since a single-text slice can exceed the slice size limit."""
    starts = range(0, len(code_points) - LONGEST_GRAM + 1, SLICE_BYTES)
    chunks = (
        code_points[start : start + SLICE_BYTES + LONGEST_GRAM - 1] for start in starts
    )
    counts = sum(
        np.bincount(_hash_ngrams(chunk).ravel(), minlength=DIMENSIONS)
        for chunk in chunks
    )
    indices = np.flatnonzero(counts).astype(np.uint32)
    return RaggedArray.of_sizes(indices, [len(indices)]), counts[indices]


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Hash n-grams into one column per length and one row per position where the longest fits."""
    hashes = np.zeros(len(code_points) - LONGEST_GRAM + 1, np.uint32)
    ngrams = np.empty((len(hashes), LONGEST_GRAM), np.uint32)
    for offset in range(LONGEST_GRAM):
        hashes = (hashes + code_points[offset : offset + len(hashes)]) * MULTIPLIER
        ngrams[:, offset] = hashes >> np.uint32(32 - HASH_BITS)
    return ngrams


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseFeatures:
    indices, counts = count_char_ngrams(texts)
    return SparseFeatures(
        indices, (1 + np.log(counts, dtype=np.float32)) * idf.take(indices.values)
    )


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each hashed n-gram over `docs`. Unseen n-grams get 0."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(DIMENSIONS, np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                doc_freqs += np.bincount(
                    count_char_ngrams(text_slice)[0].values, minlength=DIMENSIONS
                )
        indices = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"gram": indices, "holders": doc_freqs[indices]})

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_doc_freqs, "gram long, holders long"
    )
    ngrams, doc_freqs = partial_counts.groupBy("gram").sum("holders").toArrow().columns
    idf = np.zeros(DIMENSIONS, np.float32)
    idf[ngrams.to_numpy()] = 1 + np.log((1 + docs.count()) / (1 + doc_freqs.to_numpy()))
    return idf


def fit_language_model(
    docs: DataFrame, limits: SampleLimits = SAMPLE, learner: Ftrl = LEARNER
) -> LanguageModel:
    """Fit a model that predicts `lang` from `text`.

    Rows with a null `lang` or no letters in `text` are ignored. Document frequencies use all
    remaining rows. The weights are fitted on a stratified sample within `limits` that is as
    balanced across languages as the data allows.
    """
    labeled_df = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    idf = compute_idf(labeled_df)
    sample = draw_stratified_sample(
        labeled_df, docs.selectExpr("doc_id", "lang AS label"), limits
    )
    if not sample.labels:
        return LanguageModel([], idf, np.empty((0, DIMENSIONS)), np.empty(0), 1.0)

    examples = build_examples(sample.texts, partial(tf_idf, idf=idf))
    targets = np.eye(len(sample.labels))[sample.classes]
    is_holdout = (targets.cumsum(axis=0) * targets).sum(axis=1) % CALIBRATE_EVERY == 0
    train, holdout = (
        [examples[i] for i in np.flatnonzero(mask)]
        for mask in (~is_holdout, is_holdout)
    )
    weights, intercepts = learner.fit(train, targets[~is_holdout], DIMENSIONS, softmax)
    margins = np.array(
        [weights[:, indices] @ values + intercepts for indices, values in holdout]
    )
    temperature = fit_temperature(margins, targets[is_holdout])
    return LanguageModel(sample.labels, idf, weights, intercepts, temperature)


def fit_temperature(margins: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on the holdout set, or 1 if it is empty.

    The one-hot targets are Laplace-smoothed, so a holdout set with no errors yields a confidence
    consistent with its size rather than a probability of 1.
    """
    num_rows, num_classes = targets.shape
    if not num_rows:
        return 1.0
    smoothed = (targets * num_rows + 1) / (num_rows + num_classes)
    log_likelihoods = [
        (smoothed * np.log(softmax(margins / t) + 1e-30)).sum() for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmax(log_likelihoods)])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text, returning `doc_id`, `lang_pred` and `score`.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the language that sorts first.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    prediction = apply_text_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")
