"""Tests that vectorized word and shingle hashing matches a pure-Python reference."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import tasks, words
from tests.llm import support

TEXT_FRAGMENTS = st.sampled_from(
    [*"aAb\0É \t\n\x0b\x1c\xa0😀", "abcdefgh", "abcdefghabcdefgh"]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=8
)


@settings(max_examples=300)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_shingles_are_equal(texts, width):
    sliced = pa.array(["skipped", *texts]).slice(1)
    shingle_hashes, _ = words.shingles(
        words.tokenize_on_whitespace(sliced), width
    ).distinct()
    actual = [set(shingle_hashes[i]) for i in range(len(texts))]
    expected = [
        support.build_shingle_set(support.split_on_whitespace(text), width)
        for text in texts
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_alphanumeric_tokenizer_ignores_case_and_punctuation_in_any_script():
    tokens = words.tokenize_alphanumeric(
        pa.array(["«Élan», she’d—ЖДУ 42!", "élan she d жду 42", "?!"])
    )
    assert tokens[0].tolist() == tokens[1].tolist()
    assert tokens.sizes.tolist() == [5, 5, 0]


def test_slicing_preserves_every_text_intact():
    texts = ["a", "b" * (tasks.SLICE_BYTES + 1), *[""] * (tasks.MAX_SLICE_ROWS + 1)]
    slices = [
        text_slice.to_pylist() for text_slice in tasks.iter_text_slices(pa.array(texts))
    ]
    assert [len(text_slice) for text_slice in slices] == [1, 1, tasks.MAX_SLICE_ROWS, 1]
    assert sum(slices, []) == texts
