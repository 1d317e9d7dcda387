"""Tests that the containment search matches a brute-force item-by-document comparison."""

from __future__ import annotations

import re
import tracemalloc
from random import Random

import pyarrow as pa
import pytest

from tallymill.llm import decontamination
from tests.llm.support import (
    documents,
    apply_random_edits,
    generate_words,
    build_shingle_set,
)
from tests.support.compare import collect_sorted_rows


def benchmark(spark, items, ids=None):
    df = documents(spark, items, doc_id=ids or range(len(items)))
    return df.withColumnRenamed("doc_id", "item_id")


def find_overlaps_brute_force(texts, items, threshold) -> list[tuple]:
    def build_shingle_sets(texts):
        return [
            build_shingle_set(re.findall(r"[^\W_]+", (text or "").lower()), 5)
            for text in texts
        ]

    item_sets = build_shingle_sets(items)
    return [
        (
            doc_id,
            item_id,
            len(doc_set & item_set),
            len(doc_set & item_set) / len(item_set),
        )
        for doc_id, doc_set in enumerate(build_shingle_sets(texts))
        for item_id, item_set in enumerate(item_sets)
        if item_set and len(doc_set & item_set) / len(item_set) >= threshold
    ]


def generate_contaminated_corpus(
    random: Random, copies: int
) -> tuple[list[str], list[str]]:
    """Generate texts and the benchmark items of varying length that they contain.

    Each text embeds an item verbatim, with edits, or split into two distant halves.
    """
    items = [
        generate_words(random, length)
        for length in (5, 6, 7, 9, 13, 21, 22, 37, 70, 300)
    ]
    texts = []
    for item in items * copies:
        edited = apply_random_edits(
            random, item, random.randint(0, 1 + len(item) // 15)
        )
        split_at = random.choice([0, len(edited) // 2])
        prefix = generate_words(random, random.randrange(300))
        gap = generate_words(random, 500)
        texts.append(
            " ".join(prefix + edited[:split_at] + gap + edited[split_at:] + prefix[::2])
        )
    return texts, [" ".join(item) for item in items]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_index_search_matches_brute_force(threshold):
    texts, items = generate_contaminated_corpus(Random(0), copies=30)
    table = pa.table({"item_id": range(len(items)), "text": items})
    matches = decontamination.ContainmentIndex(table, 5, threshold).search(
        pa.array(texts)
    )
    actual = [
        (doc_id, *match.values())
        for doc_id, row in enumerate(matches.tolist())
        for match in row
    ]
    assert actual == find_overlaps_brute_force(texts, items, threshold)
    assert 50 < len(actual) < len(texts)


def test_search_memory_is_bounded_when_items_and_texts_share_a_template():
    random = Random(2)
    template = generate_words(random, 20)
    items = [" ".join(template + generate_words(random, 10)) for _ in range(1_000)]
    texts = [" ".join(template + generate_words(random, 3)) for _ in range(200)]
    texts += [" ".join([*template * 5_000, items[7]]), items[3] + " " + items[900]]
    table = pa.table({"item_id": range(len(items)), "text": items})
    index = decontamination.ContainmentIndex(table, 5, 0.8)

    tracemalloc.start()
    matches = index.search(pa.array(texts))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    actual = [
        (doc_id, *match.values())
        for doc_id, row in enumerate(matches.tolist())
        for match in row
    ]
    assert actual == find_overlaps_brute_force(texts, items, 0.8)
    assert [match[:2] for match in actual] == [(200, 7), (201, 3), (201, 900)]
    assert peak_bytes < 16 << 20


def test_handles_edge_case_rows_and_multi_block_benchmark(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 4_000)
    random = Random(1)
    texts, items = generate_contaminated_corpus(random, copies=1)
    items += [None, "", "Too short"]
    texts += [
        None,
        "",
        "too SHORT!",
        "far too short",
        f"“{items[4].upper()}”, she said",
    ]
    texts.append(" ".join([*generate_words(random, 300_000), items[1]]))
    docs_df = documents(spark, texts)
    duplicated_items_df = benchmark(spark, items * 2, [*range(len(items))] * 2)

    expected = find_overlaps_brute_force(texts, items, 0.8)
    assert (
        collect_sorted_rows(
            decontamination.find_contamination(docs_df, duplicated_items_df)
        )
        == expected
    )
    assert {12, 14, 15} <= {doc_id for doc_id, *_ in expected}
    clean_df = decontamination.drop_contaminated(
        docs_df.union(docs_df), duplicated_items_df
    )
    clean_ids = set(range(len(texts))) - {doc_id for doc_id, *_ in expected}
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id") == sorted(
        [(doc_id,) for doc_id in clean_ids] * 2
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs_df = documents(spark, ["one two three four five"])
    assert decontamination.drop_contaminated(docs_df, benchmark(spark, [])).count() == 1
