"""Tests for the built-in corpus queries and pipeline on sample, handcrafted and empty tables."""

from __future__ import annotations

import hashlib
import zlib
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallymill.llm import queries, queries_sql
from tallymill.sources.scratch import materialize
from tests.llm.support import generate_words, add_conflicting_columns
from tests.support.compare import assert_tables_equal, collect_sorted_rows

TABLES = ("documents", "benchmark", "labels", "embeddings", "pages")


@pytest.fixture
def folder_with(small_folder, tmp_path):
    """Return a function that writes Parquet tables to a folder; omitted tables are written empty."""

    def write_tables(**rows_by_table: list[dict]) -> str:
        for name in TABLES:
            schema = pq.read_schema(Path(small_folder, f"{name}.parquet"))
            table = pa.Table.from_pylist(rows_by_table.get(name, []), schema)
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


def read_sample_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def assign_fold(row: dict, num_folds: int) -> int:
    return zlib.crc32(str(row["doc_id"]).encode()) % num_folds


@pytest.mark.parametrize("name", ["benchmark_leaks", "jaccard_components"])
def test_query_matches_reference_sql(spark, medium_folder, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{medium_folder}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert expected.num_rows
    assert_tables_equal(
        getattr(queries, name)(spark, medium_folder).toArrow(), expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_leaks,
        queries.secret_spans,
        queries.token_counts,
        queries.document_languages,
        queries.url_verdicts,
        queries.embedding_components,
        queries.toxicity_scores,
        corpus_pipeline.run,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, folder_with, query):
    assert query(spark, folder_with()).collect() == []


def test_secret_spans_returns_spans_and_digest(spark, folder_with):
    # Fake credentials.
    folder = folder_with(
        documents=[{"doc_id": 1, "text": "😀 token=0123456789abcdef pwd='Zq7!vb'"}]
    )
    pattern_spans = "assign:2:24,hex:8:24"
    digest = hashlib.sha256(pattern_spans.encode()).hexdigest()
    spans = f"{pattern_spans},literal:8:24,literal:30:36"
    assert collect_sorted_rows(queries.secret_spans(spark, folder)) == [
        (1, 1, 0, 1, digest, spans)
    ]


def test_assignment_span_covers_full_match_when_value_meets_min_length(
    spark, folder_with
):
    # Fake credentials.
    texts = ['{"API_key" : "AKIA' + "Z" * 14 + '"}', "password = " + "z" * 11, None]
    folder = folder_with(
        documents=[{"doc_id": i, "text": text} for i, text in enumerate(texts)]
    )
    match_digest, empty_digest = (
        hashlib.sha256(spans).hexdigest()
        for spans in (b"assign:2:32,access:14:32", b"")
    )
    assert collect_sorted_rows(queries.secret_spans(spark, folder).drop("spans")) == [
        (0, 1, 1, 0, match_digest),
        (1, 0, 0, 0, empty_digest),
        (2, 0, 0, 0, empty_digest),
    ]


def test_language_detection_is_accurate_on_holdout_without_leakage(
    spark, medium_folder, folder_with
):
    docs = read_sample_rows(medium_folder, "documents")
    predictions = collect_sorted_rows(queries.document_languages(spark, medium_folder))
    assert [row[1] for row in predictions] == [assign_fold(doc, 4) == 2 for doc in docs]
    is_correct = [
        row[2] == doc["lang"] for row, doc in zip(predictions, docs) if row[1]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)

    masked_docs = [
        doc | {"lang": "xx", "text": "other"} if assign_fold(doc, 4) == 2 else doc
        for doc in docs
    ]
    masked_predictions = collect_sorted_rows(
        queries.document_languages(spark, folder_with(documents=masked_docs))
    )
    assert [row for row in masked_predictions if not row[1]] == [
        row for row in predictions if not row[1]
    ]


def test_toxicity_classifier_is_accurate_on_holdout_without_leakage(
    spark, medium_folder, folder_with
):
    docs, labels = (
        read_sample_rows(medium_folder, name) for name in ("documents", "labels")
    )
    predictions = collect_sorted_rows(queries.toxicity_scores(spark, medium_folder))
    is_correct = [
        predictions[row["doc_id"]][3] == row["toxic"]
        for row in labels
        if assign_fold(row, 5) == 0
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct)

    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if assign_fold(row, 5) == 0 else row
        for row in labels
    ]
    rerun_df = queries.toxicity_scores(
        spark, folder_with(documents=docs, labels=flipped_labels)
    )
    assert collect_sorted_rows(rerun_df) == predictions


def test_each_pipeline_stage_affects_only_its_target_rows(spark, folder_with):
    random = Random(0)
    texts = [" ".join(generate_words(random, 60)) for _ in range(200)]
    benchmark_item = " ".join(generate_words(random, 15))
    # A synthetic toxic term and a fake password.
    texts[:40] = [f"{text} grumblex grumblex" for text in texts[:40]]
    texts += [
        texts[50],
        texts[51] + " more",
        f"{texts[52][:99]} {benchmark_item}",
        "pwd = 'Zq7!vb'",
    ]
    texts += [None, "", " ".join(generate_words(random, 200_000))]
    rows = [
        {"doc_id": i, "text": text, "source": [None, "a"][i % 2]}
        for i, text in enumerate(texts)
    ]
    folder = folder_with(
        documents=[*rows, rows[60]],
        labels=[{"doc_id": i, "toxic": int(i < 40)} for i in range(10, 190)],
        benchmark=[{"item_id": 0, "text": benchmark_item}],
    )

    docs_df = add_conflicting_columns(queries.read_table(spark, folder, "documents"))
    input_dtypes, rows_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_dtypes
        rows_by_stage.append(collect_sorted_rows(docs_df, "doc_id", "text", "n_chars"))

    ids_by_stage = [
        [doc_id for doc_id, *_ in stage_rows] for stage_rows in rows_by_stage
    ]
    assert ids_by_stage[0] == sorted([*range(40, 207), 60])
    assert ids_by_stage[1] == [*range(40, 200), *range(202, 207)]
    assert ids_by_stage[2] == ids_by_stage[3] == [*range(40, 200), *range(203, 207)]
    assert set(rows_by_stage[3]) - set(rows_by_stage[2]) == {
        (203, "pwd = '[SECRET]'", 16)
    }
    assert set(rows_by_stage[4]) <= set(rows_by_stage[3])
    assert ids_by_stage[4].count(41) == 2
