"""Tests that transducer-based token counts exactly match the `tokenizers` library."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm.tokens import TokenCounter, count_tokens
from tallymill.llm.transducers import CHUNK_SIZE, MergeCounter, transduce
from tests.llm.support import documents
from tests.support.compare import collect_sorted_rows

TEXT_FRAGMENTS = [*"'''   \n\t\r\x1c\x85\xa0\u3000stmdrevlS1²!-é漢😀\u0301\0"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|", " the"]


def get_tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module")
def assert_exact():
    counter, tokenizer = (
        cls.from_file(get_tokenizer_path()) for cls in (TokenCounter, Tokenizer)
    )

    def assert_counts_match(texts: list[str]) -> None:
        expected = [
            len(tokens)
            for tokens in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert counter.count(pa.array(texts)).to_pylist() == expected

    return assert_counts_match


def test_chunk_transitions_compose_for_non_synchronizing_transducer():
    symbols = np.random.default_rng(0).integers(7, size=37 * CHUNK_SIZE)
    outputs, final_state = transduce(
        lambda states, inputs: ((states + inputs) % 7,) * 2, symbols, state=3
    )
    assert outputs.tolist() == ((3 + symbols.cumsum()) % 7).tolist()
    assert final_state == outputs[-1]


def test_counts_match_for_whitespace_contractions_and_special_tokens(assert_exact):
    random = Random(0)
    assert_exact(
        [
            "".join(random.choices(TEXT_FRAGMENTS, k=random.randrange(30)))
            for _ in range(5_000)
        ]
    )


@settings(max_examples=100)
@given(st.lists(st.text(), min_size=1))
def test_counts_match_for_arbitrary_unicode(assert_exact, texts):
    assert_exact(texts)


def test_counts_match_for_pretokens_spanning_many_chunks(assert_exact):
    runs = [
        fragment * repeats
        for fragment in (*"a-=0 \n", "ab", "ÃÂ")
        for repeats in (333, 2_001)
    ]
    assert_exact(
        [*runs, "b" + "a" * 600_000, "".join(Random(1).choices("etaoinshr", k=20_000))]
    )


def test_counts_match_for_source_code_when_cache_is_cleared_midway(
    assert_exact, monkeypatch
):
    monkeypatch.setattr(MergeCounter, "MAX_REMEMBERED", 1_000)
    monkeypatch.setattr("tallymill.llm.tokens.SYMBOLS_PER_SCAN", 50 * CHUNK_SIZE)
    assert_exact([Path(os.__file__).read_text()])


def test_counts_tokens_for_every_row(spark):
    texts = [None, "", "é<|endoftext|>", "é<|endoftext|>", " word" * 400_000]
    counts_df = count_tokens(
        documents(spark, texts, doc_id=[0, 1, 2, 2, None]), get_tokenizer_path()
    )
    assert collect_sorted_rows(counts_df) == [
        (0, 0, 0),
        (1, 0, 0),
        *[(2, 15, 2)] * 2,
        (None, 2_000_000, 400_000),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.from_file(get_tokenizer_path("word_bpe_49k.json"))
