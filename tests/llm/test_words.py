"""Tests for word tokenization against a regex reference, and for word hashing."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from muster.llm.words import ALPHANUMERIC, NON_WHITESPACE, split_words, iter_text_chunks

TEXTS = st.lists(st.none() | st.text("abAB \n\t.\x00É🏧", max_size=60), max_size=8)


@given(TEXTS, st.integers(0, 3))
@settings(deadline=None, database=None)
def test_split_words_matches_regex_on_sliced_arrays(texts, offset):
    for char_classes, pattern in (
        (NON_WHITESPACE, rb"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        words = split_words(pa.array(texts, pa.string())[offset:], char_classes)
        expected = [
            re.findall(pattern, (text or "").encode().lower())
            for text in texts[offset:]
        ]
        assert np.diff(words.bounds).tolist() == [len(matches) for matches in expected]
        assert words.strings().to_pylist() == [
            word.decode() for matches in expected for word in matches
        ]


@given(st.lists(st.text("ab\x00", min_size=1, max_size=30), max_size=40))
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(words):
    hashes = (
        split_words(pa.array([" ".join(words * 2)]), NON_WHITESPACE).hashes().tolist()
    )
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words * 2, hashes)))


def test_chunking_preserves_all_rows_without_splitting_texts():
    texts = ["a" * 50, None, "", "b" * 3, "c" * 8, "d"]
    chunks = list(iter_text_chunks([pa.record_batch({"text": texts})], size=10))
    assert len(chunks) == 3
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
