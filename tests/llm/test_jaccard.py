"""Tests that the Jaccard similarity join yields the same clusters as an all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from tallymill.llm import bitmaps, jaccard, words
from tests.llm import support
from tests.llm.support import documents, apply_random_edits, generate_words
from tests.support.compare import collect_sorted_rows


def generate_near_duplicates(
    random: Random, lengths: list[int], members: int
) -> list[str]:
    """Generate groups of texts with similarities on both sides of typical thresholds."""
    texts = []
    for length in lengths:
        base = generate_words(random, length)
        for _ in range(members):
            texts.append(
                " ".join(
                    apply_random_edits(
                        random, base, random.randint(0, 1 + length // 30)
                    )
                )
            )
            texts.append(
                " ".join(
                    base + generate_words(random, random.randint(0, 1 + length // 4))
                )
            )
    random.shuffle(texts)
    return texts


def find_similar_pairs(texts, width: int, threshold: Fraction) -> list[tuple[int, int]]:
    shingle_sets = [
        support.build_shingle_set(support.split_on_whitespace(text), width)
        for text in texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a & b and len(a & b) >= threshold * len(a | b)
    ]


def cluster_brute_force(texts, width: int, threshold: Fraction) -> list[tuple]:
    sizes = (
        len(support.build_shingle_set(support.split_on_whitespace(text), width))
        for text in texts
    )
    cluster_ids = support.label_connected_components(
        len(texts), find_similar_pairs(texts, width, threshold)
    )
    return list(zip(range(len(texts)), sizes, cluster_ids))


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "0.9", "1"])
def test_similar_sets_always_share_a_band_key(threshold):
    texts = generate_near_duplicates(
        Random(1), [1, 2, 3, 7, 9, 15, 17, 31, 33, 60, 66, 127, 250], members=8
    )
    shingle_sets, _ = words.shingles(
        words.tokenize_on_whitespace(pa.array(texts)), 2
    ).distinct()
    band_keys = bitmaps.compute_band_keys(shingle_sets, Fraction(threshold))
    pairs = find_similar_pairs(texts, 2, Fraction(threshold))
    assert pairs
    assert all(set(band_keys[a]) & set(band_keys[b]) for a, b in pairs)


def test_clusters_match_brute_force_on_edge_case_and_long_texts(spark):
    random = Random(2)
    long_words = generate_words(random, 200_000)
    short_words = generate_words(random, 12)
    texts = [
        None,
        "",
        " \n",
        "",
        "A b",
        "a\tB",
        "É",
        "é",
        "a b c",
        "x x x x x",
        "x x x",
    ]
    texts += [
        " ".join(short_words),
        " ".join(short_words[:-1]),
        " ".join(long_words),
        " ".join(apply_random_edits(random, long_words, 9)),
    ]
    texts += generate_near_duplicates(random, [5, 17, 33, 64, 130, 250], members=4)
    actual = collect_sorted_rows(
        jaccard.cluster_by_jaccard(documents(spark, texts), width=3, threshold=0.9)
    )
    assert actual == cluster_brute_force(texts, 3, Fraction(9, 10))
    assert actual[12] == (12, 9, 11)


def test_splits_skewed_group_across_tiles_without_losing_edges(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(jaccard, "GROUP_ROWS", 6)
    texts = (
        generate_near_duplicates(Random(3), [64, 40], members=40)
        + ["the same five words here"] * 80
    )
    clusters_df = jaccard.cluster_by_jaccard(documents(spark, texts))
    assert collect_sorted_rows(clusters_df) == cluster_brute_force(
        texts, 5, Fraction(4, 5)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    texts = ["a b", "a b", "A B", "c", "c", None, None, "a b"]
    docs_df = documents(spark, texts, doc_id=[1, 1, 2, 3, 4, 5, 6, None]).select(
        "n", "text", "doc_id"
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (1,),
        (3,),
        (5,),
        (6,),
        (None,),
    ]


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.cluster_by_jaccard(documents(spark, []), threshold=0)
