"""Tests for exact substring deduplication."""

import random
from collections import Counter

import pytest

from riskframe.llm.substring_dedup import (
    PERIODS,
    find_difference_cover,
    remove_repeated_passages,
    find_repeated_spans,
)
from riskframe.runtime import create_small_df
from tests.llm.support import DOCUMENT_SCHEMA, make_distinct_words, documents
from tests.support import index_by_key, collect_column, records


def brute_force_substring_dedup(texts, window):
    tokenized = [
        [word.decode() for word in (text or "").encode().split()] for text in texts
    ]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in tokenized
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for doc_id, (words, ngrams) in enumerate(zip(tokenized, ngrams_by_doc)):
        removed_positions = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(window)
        }
        text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield {
            "doc_id": doc_id,
            "text": text,
            "n_words": len(words),
            "n_removed": len(removed_positions),
        }


def test_difference_covers_have_minimum_size():
    assert [len(find_difference_cover(period)) for period in PERIODS] == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize(
    "window, rows_per_batch", [(35, 1), (35, 1000), (12, 3), (50, 7), (2, 5)]
)
def test_substring_dedup_matches_brute_force(spark, configure, window, rows_per_batch):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    rng = random.Random(window)
    source_words = make_distinct_words(3000, "é")

    def sample_excerpt():
        start = rng.randrange(len(source_words))
        return " ".join(source_words[start : start + rng.randrange(3 * window)])

    texts = [
        rng.choice(["\n", " \t", " x "]).join(sample_excerpt() for _ in range(3))
        for _ in range(50)
    ]
    texts += [
        None,
        "",
        " \n",
        "la " * window,
        "lo " * (window + 1),
        " ".join(make_distinct_words(30_000) + source_words[:99]),
    ]
    deduped_df = remove_repeated_passages(documents(spark, texts), window)
    assert records(deduped_df.orderBy("doc_id")) == list(
        brute_force_substring_dedup(texts, window)
    )


def test_finds_minimum_length_match_at_every_offset_pair(spark):
    texts, expected = [], []
    for length in (34, 35):
        for case, offsets in enumerate((a, b) for a in range(21) for b in range(21)):
            passage = make_distinct_words(length, f"p{length}-{case}-")
            for offset in offsets:
                texts.append(
                    " ".join(make_distinct_words(offset, f"d{len(texts)}-") + passage)
                )
                expected.append(35 if length == 35 else 0)
    deduped_df = remove_repeated_passages(documents(spark, texts).repartition(4))
    assert collect_column(deduped_df.orderBy("doc_id"), "n_removed") == expected


def test_spans_report_word_offsets_of_repeated_passages(spark):
    passage = make_distinct_words(40)
    spans_df = find_repeated_spans(
        documents(spark, [" ".join(["a", *passage, "b", *passage]), "nothing repeats"])
    )
    assert records(spans_df) == [
        {
            "id": 0,
            "version": 0,
            "spans": [{"start": 1, "stop": 41}, {"start": 42, "stop": 82}],
        }
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    first, second = (" ".join(make_distinct_words(40, prefix)) for prefix in "ab")
    rows = [
        (*row, "x", "y", "z")
        for row in [(None, first), (1, first), (2, second), (2, second), (2, "short")]
    ]
    docs_df = create_small_df(
        spark, rows, f"{DOCUMENT_SCHEMA}, id string, spans string, n_words string"
    )
    deduped_rows = records(
        remove_repeated_passages(docs_df).orderBy("doc_id", "n_words")
    )
    assert [row["n_removed"] for row in deduped_rows] == [0, 0, 0, 40, 40]
    assert {(row["id"], row["spans"]) for row in deduped_rows} == {("x", "y")}


@pytest.mark.parametrize("rows_per_batch", [1, 1000])
def test_texts_with_same_id_drop_only_their_own_repeated_spans(
    spark, configure, rows_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    passage, first, second, third = (
        " ".join(make_distinct_words(40, prefix)) for prefix in "pabc"
    )
    texts = [f"{passage} {first}", f"{second} {passage}", third]
    deduped_df = remove_repeated_passages(
        create_small_df(spark, [(7, text) for text in texts], DOCUMENT_SCHEMA)
    )
    assert sorted(collect_column(deduped_df, "text")) == [first, second, third]


def test_empty_input_returns_no_rows(spark):
    assert index_by_key(remove_repeated_passages(documents(spark, [])), "doc_id") == {}
