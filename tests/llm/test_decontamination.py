"""Tests for benchmark item retrieval and verification. All questions and answers are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from riskframe.llm.decontamination import (
    to_continuation_items,
    drop_leaking_documents,
    find_leaks,
)
from riskframe.llm.wand import InvertedIndex
from riskframe.runtime import create_small_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_distinct_words,
    documents,
    generate_text,
)
from tests.support import index_by_key, collect_column, records

BENCHMARK_SCHEMA = "item_id long, question string, answer string"
QUESTION = "Which river, flowing north past the old salt mines, did the surveyors of Elmsworth cross first?"


@pytest.mark.parametrize("block", [1, 4, 32])
def test_wand_matches_exhaustive_scoring(block):
    rng = np.random.default_rng(block)
    impacts = rng.random((40, 500)) ** 4 * (
        rng.random((40, 500)) < rng.random((40, 1)) ** 2
    )
    terms, entries = np.nonzero(impacts)
    index = InvertedIndex(terms, entries, impacts[terms, entries], block)
    for _ in range(40):
        query, threshold = rng.permutation(40)[: rng.integers(15)], rng.uniform(0.05, 2)
        term_ids, scores = index.numbers_of(query), impacts[query].sum(axis=0)
        hits = dict(index.retrieve(term_ids[term_ids >= 0], threshold))
        assert hits == pytest.approx(
            {entry: scores[entry] for entry in np.flatnonzero(scores >= threshold)}
        )
        hits_in_range = dict(index.retrieve(term_ids[term_ids >= 0], 0, 200, 230))
        assert hits_in_range == pytest.approx(
            {entry: scores[entry] for entry in range(200, 230) if scores[entry]}
        )


def test_question_and_answer_are_verified_separately(spark):
    texts = [
        f"Quiz. {QUESTION.upper()}\nAnswer: the Orl!",
        f"{QUESTION.replace('salt', 'tin')} It was the Orl.",
        f"Nobody knows this: {QUESTION}",
        "The Orl is flowing north past the old salt mines to this day.",
        " ".join(sorted(QUESTION.split())) + " the Orl",
    ]
    leaks = index_by_key(
        find_leaks(
            documents(spark, texts),
            create_small_df(spark, [(7, QUESTION, "The Orl")], BENCHMARK_SCHEMA),
        ),
        "doc_id",
    )
    overlaps = {
        doc_id: (row["question_overlap"], row["answer_overlap"])
        for doc_id, row in leaks.items()
    }
    assert overlaps == {0: (1, 1), 1: (15 / 16, 1), 2: (1, 0)}


@pytest.mark.parametrize("index_words", [1_000_000, 1_000])
def test_detects_injected_items_at_any_offset_without_false_positives(
    spark, index_words
):
    rng = random.Random(7)
    passages = [
        generate_text(rng, num_words) for num_words in [8, 15, 64, 65, 66, 400] * 4
    ]
    items_df = to_continuation_items(
        create_small_df(spark, list(enumerate(passages)), "item_id long, text string")
    )
    injected_item_ids = [doc_id % len(passages) for doc_id in range(140)]
    texts = [
        f"{generate_text(rng, offset)} {passages[item_id]} {generate_text(rng, 70)}"
        for offset, item_id in enumerate(injected_item_ids)
    ]
    texts += [
        f"{generate_text(rng, 40_000)} {passages[0]}",
        *(generate_text(rng, 500) for _ in range(100)),
    ]
    leaks = records(
        find_leaks(documents(spark, texts), items_df, index_words=index_words)
    )
    assert sorted((row["doc_id"], row["item_id"]) for row in leaks) == list(
        enumerate([*injected_item_ids, 0])
    )


def test_detects_excerpts_from_any_position_in_item(spark):
    items = [make_distinct_words(59), make_distinct_words(200, "long")]
    cases = [(0, 10, 40)] + [
        (item_id, start, size)
        for item_id in (0, 1)
        for size in (12, 13)
        for start in range(len(items[item_id]) - size + 1)
    ]
    texts = [
        " ".join(make_distinct_words(start, "x") + items[item_id][start : start + size])
        for item_id, start, size in cases
    ]
    benchmark_df = create_small_df(
        spark, list(enumerate(map(" ".join, items))), "item_id long, text string"
    )
    leaks = records(
        find_leaks(
            documents(spark, texts), to_continuation_items(benchmark_df)
        ).orderBy("doc_id")
    )
    expected = [
        (doc_id, item_id)
        for doc_id, (item_id, _, size) in enumerate(cases)
        if size >= 13
    ]
    assert [(row["doc_id"], row["item_id"]) for row in leaks] == expected
    assert tuple(leaks[0].values()) == pytest.approx((0, 0, 38 / 57, 20 / 30, 20 / 29))
    assert tuple(leaks[1].values()) == pytest.approx((49, 0, 11 / 57, 13 / 30, 0))


@pytest.mark.parametrize("index_words", [1_000_000, 100])
def test_long_matches_of_same_item_accumulate_across_document(spark, index_words):
    item = make_distinct_words(59)
    other_item = make_distinct_words(59, "other")
    phrase = make_distinct_words(7, "phrase")
    gap = make_distinct_words(500, "gap")
    texts = [
        item[-7:] + gap + item[:7],
        item[:6] + gap + item[20:26] + gap + item[40:46],
        item[:12] + gap + item[:12],
        item[:12] + other_item[:12],
        phrase + gap + item[:12],
    ]
    items = [item, other_item, phrase + make_distinct_words(45, "third") + phrase]
    benchmark_df = create_small_df(
        spark, list(enumerate(map(" ".join, items))), "item_id long, text string"
    )
    leaks_df = find_leaks(
        documents(spark, map(" ".join, texts)),
        to_continuation_items(benchmark_df),
        index_words=index_words,
    )
    assert [tuple(row.values()) for row in records(leaks_df)] == [
        pytest.approx((0, 0, 5 / 57, 7 / 30, 7 / 29))
    ]


def test_bm25_is_normalised_by_item_self_score(spark):
    common_words = make_distinct_words(6, "common")
    unique_words = make_distinct_words(24)
    items = [
        common_words + unique_words + common_words,
        common_words + make_distinct_words(9, "other"),
        make_distinct_words(5, "third"),
    ]
    term_freqs = [Counter(zip(words, words[1:], words[2:])) for words in items]
    saturation = 1.2 * (
        0.25
        + 0.75
        * term_freqs[0].total()
        * 3
        / sum(counts.total() for counts in term_freqs)
    )

    def bm25_weight(term):
        doc_freq = sum(term in counts for counts in term_freqs)
        return (
            math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freqs[0][term]
            / (term_freqs[0][term] + saturation)
        )

    excerpt = items[0][:22]
    expected = sum(map(bm25_weight, zip(excerpt, excerpt[1:], excerpt[2:]))) / sum(
        map(bm25_weight, term_freqs[0])
    )
    benchmark_df = create_small_df(
        spark, list(enumerate(map(" ".join, items))), "item_id long, text string"
    )
    leaks_df = find_leaks(
        documents(spark, [" ".join(excerpt)]), to_continuation_items(benchmark_df)
    )
    assert collect_column(leaks_df, "bm25") == [pytest.approx(expected)]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    items = [
        (1, QUESTION, None),
        (1, QUESTION, None),
        (2, None, QUESTION),
        (None, QUESTION, ""),
        (3, "so", "what"),
    ]
    items = create_small_df(
        spark,
        [(*item, "x") for item in [*items, (4, None, None)]],
        f"{BENCHMARK_SCHEMA}, text string",
    )
    doc_rows = [
        (None, QUESTION),
        (1, QUESTION),
        (1, QUESTION),
        (2, None),
        (3, ""),
        (4, "so what"),
    ]
    docs_df = create_small_df(
        spark,
        [(*row, "x", "y") for row in doc_rows],
        f"{DOCUMENT_SCHEMA}, item_id string, id string",
    )

    leaks = records(find_leaks(docs_df, items).drop("bm25").orderBy("item_id"))
    assert [tuple(row.values()) for row in leaks] == [(1, 1, 1, None), (1, 2, None, 1)]
    clean_df = drop_leaking_documents(docs_df, items)
    assert clean_df.columns == docs_df.columns and collect_column(
        clean_df.orderBy("doc_id"), "doc_id"
    ) == [None, 2, 3, 4]
    assert (
        records(find_leaks(docs_df.limit(0), items))
        == records(find_leaks(docs_df, items.limit(0)))
        == []
    )
