"""Tests for FTRL, stratified sampling, and the language and toxicity models on synthetic data."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import language, toxicity
from tallymill.llm.learning import (
    Ftrl,
    SampleLimits,
    draw_stratified_sample,
    sigmoid,
    softmax,
)
from tests.llm.support import documents, generate_words
from tests.support.compare import collect_sorted_rows

ALPHABETS = {"aa": "aeioubcd", "bb": "aeioubxy", "cc": "абвгдеж"}


def test_ftrl_matches_published_update_rule():
    alpha = 0.5
    beta = 1.0
    l1 = 0.2
    l2 = 0.1
    feature_value = 0.8
    z = n = expected_weight = 0.0
    for _ in range(6):
        gradient = (
            1 / (1 + math.exp(-expected_weight * feature_value)) - 1
        ) * feature_value
        z += (
            gradient
            - (math.sqrt(n + gradient**2) - math.sqrt(n)) / alpha * expected_weight
        )
        n += gradient**2
        expected_weight = -(z - math.copysign(l1, z)) / (
            (beta + math.sqrt(n)) / alpha + l2
        )

    example = (np.array([0, 2]), np.array([feature_value, 0.01], np.float32))
    learner = Ftrl(alpha, beta, l1, l2, epochs=6, constant=0)
    weights, _ = learner.fit([example], np.ones((1, 1)), 3, sigmoid)
    assert weights.tolist() == [[pytest.approx(expected_weight, rel=1e-5), 0, 0]]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.normal(size=(5_000, 3))
    targets = rng.multinomial(1, softmax(logits))
    assert language.fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_stratified_sample_is_bounded_balanced_and_deterministic(spark):
    texts = [f"text {i:04}" for i in range(1_000)] + ["text 0000"] * 500
    docs_df = documents(spark, texts)
    labels_df = docs_df.selectExpr("doc_id", "doc_id < 100 AS label")
    sample = draw_stratified_sample(
        docs_df, labels_df, SampleLimits(texts=100, bytes=720)
    )
    assert len(sample.texts) == 80
    assert 25 < sample.classes.sum() < 55
    assert (
        draw_stratified_sample(
            docs_df.coalesce(1), labels_df, SampleLimits(80, 10_000)
        ).texts
        == sample.texts
    )


def test_char_ngram_counts_match_for_chunked_and_batched_texts(monkeypatch):
    monkeypatch.setattr(language, "SLICE_BYTES", 4)
    texts = ["Abab ab😀 abab", "", "abc", "İx"]
    ngrams, counts = language.count_char_ngrams(pa.array(texts))
    per_text_results = [language.count_char_ngrams(pa.array([text])) for text in texts]
    assert ngrams.values.tolist() == [
        ngram for text_ngrams, _ in per_text_results for ngram in text_ngrams.values
    ]
    assert counts.tolist() == [
        count for _, text_counts in per_text_results for count in text_counts
    ]


def test_identifies_languages_from_text_only(spark):
    rng = Random(0)

    def generate_text(lang: str, num_words: int) -> str:
        return " ".join(
            "".join(rng.choices(ALPHABETS[lang], k=5)) for _ in range(num_words)
        )

    langs = [*ALPHABETS] * 40
    train_texts = [generate_text(lang, 30) for lang in langs]
    train_df = documents(spark, [*train_texts, None, "x"], lang=[*langs, "zz", None])
    model = language.fit_language_model(train_df.union(train_df))
    assert model.languages == [*ALPHABETS]
    assert np.count_nonzero(model.weights) < 0.01 * model.weights.size

    mostly_cc_text = generate_text("aa", 1_000) + " " + generate_text("cc", 150_000)
    texts = [
        *(generate_text(lang, 12) for lang in langs),
        mostly_cc_text,
        None,
        "",
        "12 ?!",
    ]
    predictions = collect_sorted_rows(
        language.identify_languages(documents(spark, texts), model)
    )
    assert [lang for _, lang, _ in predictions] == [*langs, "cc", "und", "und", "und"]
    assert all(0.5 < score <= 1 for *_, score in predictions[:-3])
    assert [score for *_, score in predictions[-3:]] == [0, 0, 0]


def test_unlabelled_training_data_gives_undetermined_language_and_zero_toxicity(spark):
    docs_df = documents(spark, ["some words"], lang=[None])
    predictions_df = language.identify_languages(
        docs_df, language.fit_language_model(docs_df)
    )
    assert collect_sorted_rows(predictions_df) == [(0, "und", 0)]
    model = toxicity.fit_toxicity_model(
        docs_df, docs_df.selectExpr("doc_id", "CAST(NULL AS INT) AS toxic")
    )
    assert collect_sorted_rows(toxicity.score_toxicity(docs_df, model)) == [(0, 0)]


def test_short_text_is_flagged_by_strong_feature_but_not_weak_feature():
    feature_indices = toxicity.word_grams(pa.array(["meanwhile", "grumblex"])).columns
    model = toxicity.ToxicityModel(
        np.array([feature_indices[0][0], feature_indices[1][0]]), np.array([6, 100]), -4
    )
    scores = model.score(
        pa.array(["Meanwhile.", "meanwhile " * 50, "Grumblex!"])
    ).to_numpy()
    assert (scores >= 0.5).tolist() == [False, False, True]


def test_ngrams_are_scaled_by_squared_log_count_ratio():
    common, insult, rare, polite, unseen = range(5)
    doc_features = [[common, insult]] * 9 + [[common, rare]] + [[common, polite]] * 90
    examples = [(np.array(indices), np.ones(2)) for indices in doc_features]
    scales = toxicity.compute_log_count_scales(
        examples, np.repeat([1, 0], [10, 90]), unseen + 1
    )
    expected_ratios = [1, 10, 2, 1 / 11, 1]
    assert scales.tolist() == pytest.approx(
        [math.log(ratio) ** 2 for ratio in expected_ratios], abs=1e-5
    )


def test_class_with_only_empty_texts_gives_finite_scores(spark):
    docs_df = documents(spark, [None, "", "grumblex", "grumblex you", "you grumblex"])
    model = toxicity.fit_toxicity_model(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id > 1) AS toxic")
    )
    assert all(
        0 <= score <= 1
        for _, score in collect_sorted_rows(toxicity.score_toxicity(docs_df, model))
    )


def test_learns_toxic_unigrams_bigrams_and_skip_grams(spark):
    rng = Random(1)
    phrases_by_label = [
        ["away go", "toad {} you", "you toad"],
        ["GRUMBLEX!", "go away", "you {} toad"],
    ]

    def generate_text(label: int) -> str:
        phrase = rng.choice(phrases_by_label[label]).format(*generate_words(rng, 1))
        return " ".join([*generate_words(rng, 8), phrase, *generate_words(rng, 8)])

    labels = [i % 2 for i in range(800)]
    labels_df = spark.createDataFrame(
        [*enumerate(labels[:600])] * 2, "doc_id long, toxic int"
    )
    long_text = " ".join(generate_words(rng, 200_000))
    docs_df = documents(spark, [*map(generate_text, labels), None, "", long_text])
    model = toxicity.fit_toxicity_model(docs_df, labels_df)
    assert len(model.weights) < 200

    scores = [
        score
        for _, score in collect_sorted_rows(toxicity.score_toxicity(docs_df, model))
    ]
    assert np.mean((np.array(scores[600:800]) >= 0.5) == labels[600:]) >= 0.97
    assert scores[800] == scores[801]
    assert all(0 <= score <= 1 for score in scores)
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert collect_sorted_rows(non_toxic_df, "doc_id") == [
        (doc_id,) for doc_id, score in enumerate(scores) if score < 0.5
    ]
