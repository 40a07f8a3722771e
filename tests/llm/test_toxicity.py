"""Restoring disguised text and scoring it. The insults and their disguises are made up for the tests."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import deobfuscation
from riskframe.llm.deobfuscation import (
    deobfuscate_batch,
    deobfuscate_texts,
    train_character_model,
)
from riskframe.llm.toxicity import score_toxicity, train_toxicity_model
from riskframe.runtime import create_small_df
from tests.llm.support import DOCUMENT_SCHEMA, documents, generate_text
from tests.support import collect_column, records

EXAMPLE_SCHEMA = "text string, label int"
INSULTS = ["nitwit", "fool", "slob", "crétin"]
OBFUSCATED_INSULTS = {
    "n1tw1t": "nitwit",
    "N!7W!T": "nitwit",
    "f00l": "fool",
    "$l0b": "slob",
    "foooooool": "fool",
    "sl000bbb": "slob",
    "n i t w i t": "nitwit",
    "f.0.0.l": "fool",
    "nit-wit": "nitwit",
    "c r é t 1 n": "crétin",
    "crééétin": "crétin",
}


def generate_toxic_text(rng, insults):
    return " ".join(
        f"{generate_text(rng, 25)} {insult}" for insult in rng.choices(insults, k=3)
    )


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(12)
    rows = [(generate_toxic_text(rng, INSULTS), 1) for _ in range(60)]
    rows += [
        (f"{generate_text(rng, 80)}, {rng.randrange(3000)} kari!", 0)
        for _ in range(300)
    ]
    return create_small_df(
        spark, rows + [(None, 0), ("", 0), ("kari", None), ("kari", 5)], EXAMPLE_SCHEMA
    )


@pytest.fixture(scope="module")
def characters(examples):
    return train_character_model(examples)


@pytest.fixture(scope="module")
def model(examples, characters):
    return train_toxicity_model(examples, characters)


def test_character_probabilities_sum_to_one_in_every_context(characters):
    assert np.allclose(
        np.exp(characters.log_chances).reshape(-1, 32).sum(axis=1), 1, atol=1e-5
    )


def test_character_model_is_independent_of_partitioning(examples, characters):
    assert np.array_equal(
        train_character_model(examples.repartition(3)).log_chances,
        characters.log_chances,
    )


def test_restores_obfuscated_words_and_preserves_plain_text(characters):
    plain_texts = ["kari 1500 tomu!", "fool! 3 + 4 | 1 2 3", "", "中文 😀\n"]
    texts = (
        [f"kari {obfuscated} tomu" for obfuscated in OBFUSCATED_INSULTS]
        + list(OBFUSCATED_INSULTS)
        + plain_texts
    )
    expected = (
        [f"kari {word} tomu" for word in OBFUSCATED_INSULTS.values()]
        + list(OBFUSCATED_INSULTS.values())
        + plain_texts
    )
    assert deobfuscate_batch(pa.array(texts), characters).to_pylist() == expected


def test_viterbi_matches_brute_force(characters):
    candidates, channel_probs = deobfuscation._build_channel_model()
    symbols = deobfuscation._build_symbol_table()
    rng = random.Random(13)

    def score_path(path):
        text = "".join(letter for letter, _ in path)
        codes = symbols[list(text.encode())].astype(int)
        ngrams = codes[:-3] << 15 | codes[1:-2] << 10 | codes[2:-1] << 5 | codes[3:]
        return (
            characters.log_chances[ngrams].sum(dtype=float)
            + sum(np.log(p) for _, p in path),
            text[3:-3],
        )

    def get_candidates(observation):
        special_outputs = {0: chr(observation & 0xFF), 1: ""}
        return [
            (special_outputs.get(code, chr(code)), p)
            for code, p in zip(candidates[observation], channel_probs[observation])
            if p
        ]

    texts = ["".join(rng.choices("kaoot1 0.$", k=8)) for _ in range(60)]
    for text, restored in zip(
        texts, deobfuscate_batch(pa.array(texts), characters).to_pylist()
    ):
        observations = deobfuscation._encode_observations(
            deobfuscation._to_code_points(pa.array([text]))[0]
        )
        scored_paths = [
            score_path(path) for path in product(*map(get_candidates, observations))
        ]
        assert max(
            score for score, decoded in scored_paths if decoded == restored
        ) == pytest.approx(max(scored_paths)[0])


def test_classifies_unseen_texts_despite_obfuscation(spark, model):
    rng = random.Random(14)
    toxic_texts = [
        generate_toxic_text(rng, insults)
        for insults in (INSULTS, list(OBFUSCATED_INSULTS))
        for _ in range(25)
    ]
    clean_texts = [
        generate_text(rng, n_words) for n_words in [1, 10, 80, 500] * 12 + [50_000]
    ]
    scores = collect_column(
        score_toxicity(documents(spark, toxic_texts + clean_texts), model).orderBy(
            "doc_id"
        ),
        "score",
    )
    assert (
        min(scores[: len(toxic_texts)]) > 0.7 and max(scores[len(toxic_texts) :]) < 0.3
    )


def test_detects_toxic_passage_in_long_text_given_enough_training_examples(
    spark, characters
):
    rng = random.Random(21)
    rows = [(generate_toxic_text(rng, INSULTS), 1) for _ in range(500)] + [
        (generate_text(rng, 80), 0) for _ in range(500)
    ]
    model = train_toxicity_model(
        create_small_df(spark, rows, EXAMPLE_SCHEMA), characters
    )
    clean_text = generate_text(rng, 20_000)
    toxic_text = f"{clean_text} n1tw1t f00l sl0b"
    scores = collect_column(
        score_toxicity(documents(spark, [clean_text, toxic_text]), model).orderBy(
            "doc_id"
        ),
        "score",
    )
    assert scores[0] < 0.1 and scores[1] > 0.9


def test_handles_edge_case_rows_and_column_name_collisions(spark, model, characters):
    texts = [None, "", "f00l", "f00l", "a" * 300_000, "k 4 " * 50_000]
    rows = [(doc_id, text, "x", 7) for doc_id, text in enumerate(texts)]
    docs_df = create_small_df(
        spark, rows, f"{DOCUMENT_SCHEMA}, score string, restored int"
    )
    scores = collect_column(score_toxicity(docs_df, model).orderBy("doc_id"), "score")
    assert 0 < scores[0] == scores[1] == min(scores) < scores[2] == scores[3] <= 1
    assert collect_column(
        deobfuscate_texts(docs_df, characters).orderBy("doc_id"), "restored"
    )[:3] == ["", "", "fool"]
    assert records(score_toxicity(docs_df.limit(0), model)) == []


@pytest.mark.parametrize(
    "rows, score",
    [([], 0.5), ([("kari", 0)], 0), ([("fool", 1)], 1), ([("", 0), ("", 1)], 0.5)],
)
def test_uninformative_training_data_yields_constant_score(spark, rows, score):
    examples = create_small_df(spark, rows, EXAMPLE_SCHEMA)
    model = train_toxicity_model(examples, train_character_model(examples))
    scored_df = score_toxicity(documents(spark, ["fool", None]), model)
    assert collect_column(scored_df, "score") == [pytest.approx(score, abs=0.01)] * 2
