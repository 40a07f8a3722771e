"""Tests for the vectorized tokenization and hashing utilities shared by the operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.arrays import cut
from riskframe.llm.frames import add_text_annotations, slice_by_bytes
from riskframe.llm.words import hash_ngrams, is_letter, split_words
from tests.support import collect_column

TEXTS = st.lists(st.text("ab \n\t\x0b\0é中😀\xa0", max_size=40), max_size=6)


def decode_words(words):
    return [
        words.data[start:][:length].tobytes().decode()
        for start, length in zip(words.starts, words.lengths)
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_regex_tokenization(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^\x20\x09-\x0d]+", text) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert decode_words(words) == sum(expected, [])


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, ngram_size):
    words = split_words(pa.array(texts * 2, pa.string()))
    hashes = hash_ngrams(words.hashes(), words.counts, ngram_size)[0].tolist()
    tokenized = [re.findall(r"[^\x20\x09-\x0d]+", text) for text in texts * 2]
    ngrams = [
        tuple(tokens[start : start + ngram_size])
        for tokens in tokenized
        for start in range(len(tokens) - ngram_size + 1)
    ]
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )


def test_split_words_supports_unicode_letters():
    assert decode_words(split_words(pa.array(["naïve—中文 42x 😀"]), is_letter)) == [
        "naïve",
        "中文",
        "x",
    ]


def test_overlapping_chunks_cover_each_list():
    list_indices, starts, lengths = cut(np.array([3, 0, 7]), 4, 2)
    assert list(zip(list_indices, starts, lengths)) == [
        (0, 0, 3),
        (2, 3, 4),
        (2, 5, 4),
        (2, 7, 3),
    ]


def test_slice_by_bytes_preserves_text_boundaries():
    assert slice_by_bytes(pa.array(["aa", "", "b" * 30, "c", "d"]), 10) == [
        slice(0, 3),
        slice(3, 5),
    ]


def test_invalid_utf8_does_not_fail_task(spark):
    # A deliberately malformed UTF-8 sequence.
    malformed_df = spark.sql("SELECT cast(unhex('61C32062') AS string) AS text")
    word_counts_df = add_text_annotations(
        malformed_df, "text", lambda texts: [split_words(texts).counts], "n long"
    )
    assert collect_column(word_counts_df, "n") == [2]
