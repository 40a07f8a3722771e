"""Tests for word-level and document-level language identification."""

import random
from itertools import product

import numpy as np
import pytest

from riskframe.llm import crf, language
from riskframe.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from riskframe.runtime import create_small_df
from tests.llm.support import DOCUMENT_SCHEMA, documents, generate_text
from tests.support import collect_column, records

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(8)
    rows = [
        (doc_id, generate_text(rng, 60, lang), lang)
        for doc_id, lang in enumerate(["ka"] * 300 + ["zo"] * 10)
    ]
    edge_case_rows = [
        (400, None, "xx"),
        (401, "123", "yy"),
        (402, "unlabelled", None),
        (None, "kari", "ka"),
        rows[0],
    ]
    return create_small_df(spark, rows + edge_case_rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


@pytest.mark.parametrize("stretch_words", [1, 2, 128])
def test_forward_backward_matches_brute_force(monkeypatch, stretch_words):
    monkeypatch.setattr(crf, "STRETCH_WORDS", stretch_words)
    rng = np.random.default_rng(9)
    lengths = np.array([5, 0, 1, 4])
    emissions = 3 * rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))

    marginals = np.zeros((10, 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(10), [5, 6]):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        weights = np.exp(
            emissions[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)

    assert crf.compute_marginals(emissions, lengths, transitions) == pytest.approx(
        marginals
    )
    assert crf.compute_expectations(emissions, lengths, transitions)[
        1
    ] == pytest.approx(transition_counts)


def test_identifies_language_of_unseen_documents(spark, model):
    rng, langs = random.Random(10), ["ka", "zo"] * 30
    texts = [generate_text(rng, rng.choice([2, 10, 300]), lang) for lang in langs] + [
        generate_text(rng, 60_000, "zo").upper()
    ]
    predictions = records(
        identify_languages(documents(spark, texts), model).orderBy("doc_id")
    )
    assert model.languages == ["ka", "zo"]
    assert [row["lang_pred"] for row in predictions] == [*langs, "zo"]
    assert all(0.9 < row["score"] <= 1 for row in predictions)


def test_labels_words_in_code_switched_text(spark, model):
    rng = random.Random(11)
    # The Greek word carries no signal for either language, so its label is inferred from adjacent words.
    text = f"{generate_text(rng, 200)}, {generate_text(rng, 3, 'zo')} ψ {generate_text(rng, 3, 'zo')}; {generate_text(rng, 2)} ψ kari"
    (prediction,) = records(identify_languages(documents(spark, [text]), model))
    assert [tuple(segment.values()) for segment in prediction["segments"]] == [
        (0, 200, "ka"),
        (200, 207, "zo"),
        (207, 211, "ka"),
    ]
    assert prediction["score"] == pytest.approx(204 / 211, abs=0.005)


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled):
    def collect_sample(docs_df, sample_docs, sample_bytes):
        return language._collect_training_sample(
            docs_df, "doc_id", "text", "lang", sample_docs, sample_bytes
        )

    assert 30 <= len(collect_sample(labelled, 60, 10**6)) <= 40
    assert collect_sample(labelled, 60, 10)["language"].to_pylist() == ["ka", "zo"]
    assert collect_sample(labelled, 60, 10**4) == collect_sample(
        labelled.repartition(5), 60, 10**4
    )


def test_training_uses_every_sampled_word(spark, monkeypatch):
    seen_offsets = set()

    class FeaturesSpy(language._Features):
        def __init__(self, data, starts, *args):
            super().__init__(data, starts, *args)
            seen_offsets.update(starts.tolist())

    monkeypatch.setattr(language, "_Features", FeaturesSpy)
    rng = random.Random(24)
    rows = [
        (doc_id, generate_text(rng, 1_001, lang), lang)
        for doc_id, lang in enumerate(["ka"] * 150 + ["zo"] * 3)
    ]
    train_language_model(create_small_df(spark, rows, LABELLED_SCHEMA))
    assert len(seen_offsets) == 153 * 1_001


def test_learns_language_from_one_long_text_without_spaces(spark):
    rng = random.Random(22)
    rows = [
        (1, "".join(rng.choices("山川日月水火", k=100_000)), "han"),
        (2, generate_text(rng, 500), "ka"),
    ]
    model = train_language_model(create_small_df(spark, rows, LABELLED_SCHEMA))
    predictions_df = identify_languages(
        documents(spark, ["日月山", "火水" * 50_000, "kari tomu"]), model
    )
    assert collect_column(predictions_df.orderBy("doc_id"), "lang_pred") == [
        "han",
        "han",
        "ka",
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    texts = [
        None,
        "",
        "12 + 3 😀 \u0301",
        "kari tomu",
        "kari tomu",
        "zorvëx",
        "kari tomu zorvëx üghdré",
    ]
    rows = [(doc_id, text, "x", "y") for doc_id, text in enumerate(texts)]
    docs_df = create_small_df(
        spark, rows, f"{DOCUMENT_SCHEMA}, score string, lang_pred string"
    )
    predictions = records(identify_languages(docs_df, model).orderBy("doc_id"))
    assert [
        (row["lang_pred"], row["score"], row["segments"]) for row in predictions[:3]
    ] == [("und", 0, [])] * 3
    assert [row["lang_pred"] for row in predictions[3:6]] == ["ka", "ka", "zo"]

    assert [
        tuple(row.values())
        for row in records(filter_by_language(docs_df, model).orderBy("doc_id"))
    ] == rows[3:]
    assert sorted(
        collect_column(
            filter_by_language(docs_df, model, ["ka"], min_score=0.8), "doc_id"
        )
    ) == [3, 4]
    assert records(identify_languages(docs_df.limit(0), model)) == []


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([(1, "a", "ka")], ("ka", 1))]
)
def test_model_trained_on_zero_or_one_language(spark, rows, expected):
    model = train_language_model(create_small_df(spark, rows, LABELLED_SCHEMA))
    (prediction,) = records(identify_languages(documents(spark, ["some words"]), model))
    assert (prediction["lang_pred"], prediction["score"]) == expected
