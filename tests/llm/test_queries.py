"""Tests for the corpus queries against the sample tables."""

import re
import zlib

import numpy as np
import pytest

from riskframe.llm import queries, queries_sql
from tests.llm.test_jaccard_join import (
    brute_force_jaccard_clusters as brute_force_classes,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    records,
    run_sql,
    read_input_table,
)


def read_document_texts(data_dir):
    return [
        row["text"]
        for row in sorted(
            read_input_table(data_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.line_dedup, queries_sql.LINE_DEDUP_SQL),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP_SQL),
    ],
    ids=["lines", "substrings"],
)
def test_exact_deduplication_matches_reference_sql(spark, sample_dir, query, statement):
    assert_same_rows(query(spark, sample_dir), run_sql(sample_dir, statement))


def test_nearest_neighbours_recall(spark, sample_dir):
    rows = sorted(
        read_input_table(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    cosines = vectors @ vectors.T / np.linalg.norm(vectors, axis=1)
    ground_truth = {
        (query_id, n)
        for query_id in range(0, len(rows), 50)
        for n in np.argsort(-cosines[query_id])[1:6]
    }
    results_df = queries.nearest_neighbours(spark, sample_dir)
    assert results_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert len(
        {(row["query_id"], row["vec_id"]) for row in records(results_df)} & ground_truth
    ) >= 0.95 * len(ground_truth)


def test_extracts_text_without_markup_from_every_page(spark, sample_dir):
    pages = index_by_key(queries.page_texts(spark, sample_dir), "page_id")
    assert pages.keys() == {
        row["page_id"] for row in read_input_table(sample_dir, "pages")
    }
    assert all(0 < row["n_chars"] == len(row["text"]) for row in pages.values())
    assert not any(re.search("</|&amp;|©", row["text"]) for row in pages.values())


def test_jaccard_clusters_match_brute_force(spark, sample_dir):
    clusters_df = queries.jaccard_classes(spark, sample_dir).orderBy("doc_id")
    assert records(clusters_df) == brute_force_classes(read_document_texts(sample_dir))


def test_every_document_is_encoded_losslessly(spark, sample_dir):
    encoded_df = queries.piece_encodings(spark, sample_dir)
    assert encoded_df.filter("lossless AND size(ids) > 0").count() == len(
        read_document_texts(sample_dir)
    )


def test_benchmark_leaks_match_substring_search(spark, sample_dir):
    texts = [" ".join(text.split()) for text in read_document_texts(sample_dir)]
    items = {
        row["item_id"]: " ".join(row["text"].split())
        for row in read_input_table(sample_dir, "benchmark")
    }
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in items.items()
        if item in text
    }
    assert {
        (row["doc_id"], row["item_id"])
        for row in records(queries.benchmark_leaks(spark, sample_dir))
    } == expected


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = index_by_key(
        queries.language_predictions(spark, sample_dir), "doc_id"
    )
    held_out = [
        row
        for row in read_input_table(sample_dir, "documents")
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.98
    )


@pytest.mark.parametrize(
    "query, label, fold, folds",
    [
        (queries.toxicity_scores, "toxic", 2, 4),
        (queries.quality_scores, "quality", 0, 5),
    ],
)
def test_classifier_accuracy_on_held_out_documents(
    spark, sample_dir, query, label, fold, folds
):
    predictions = index_by_key(query(spark, sample_dir), "doc_id")
    assert len(predictions) == len(read_document_texts(sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, row in predictions.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in predictions.values()
    )
    held_out = [
        row
        for row in read_input_table(sample_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]]["predicted"] == row[label] for row in held_out]
        )
        > 0.93
    )
