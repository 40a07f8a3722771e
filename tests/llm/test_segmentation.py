"""Tests for n-best SentencePiece encoding and for decoding."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskframe.errors import InputError
from riskframe.llm.segmentation import (
    MODEL_FILE,
    apply_alternative_edits,
    decode,
    encode,
    load_vocabulary,
)
from riskframe.runtime import create_small_df
from tests.llm.support import DOCUMENT_SCHEMA, documents, generate_text
from tests.support import collect_column, records


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def model_bytes():
    return (Path(os.environ["TOKENIZER_DIR"]) / MODEL_FILE).read_bytes()


def get_n_best_encodings(spark, vocabulary, texts, n_best):
    """Return each text's encodings as (score, ids) pairs, highest score first."""
    encoded_df = encode(documents(spark, texts), vocabulary, n_best)
    expanded_df = encoded_df.withColumn(
        "others",
        F.transform(
            "alternatives", lambda alt: apply_alternative_edits(F.col("ids"), alt)
        ),
    )
    return [
        [
            (row["score"], row["ids"]),
            *zip((alt["score"] for alt in row["alternatives"]), row["others"]),
        ]
        for row in records(expanded_df.orderBy("doc_id"))
    ]


def enumerate_encodings(vocabulary, text):
    if not text:
        return [[]]
    prefixes = {length: text[:length].encode() for length in range(1, len(text) + 1)}
    prefix_encodings = [
        (length, [vocabulary.ids[prefix]])
        for length, prefix in prefixes.items()
        if prefix in vocabulary.ids
    ]
    if text[0].encode() not in vocabulary.ids:
        prefix_encodings.append(
            (1, vocabulary.byte_ids[list(text[0].encode())].tolist())
        )
    return [
        prefix_ids + suffix_ids
        for length, prefix_ids in prefix_encodings
        for suffix_ids in enumerate_encodings(vocabulary, text[length:])
    ]


@pytest.mark.parametrize("n_best", [1, 4, 25])
def test_n_best_encodings_match_brute_force(spark, vocabulary, n_best):
    texts = [
        "the cat sat on it",
        "unbelievable",
        "a b c d e f",
        "x   y ",
        "7",
        "é\n𝔘▁ab",
        "aaaaaaa",
        "to to to to to",
    ]
    for text, encodings in zip(
        texts, get_n_best_encodings(spark, vocabulary, texts, n_best)
    ):
        all_encodings = enumerate_encodings(vocabulary, f" {text}")
        assert [score for score, _ in encodings] == sorted(
            vocabulary.scores[ids].sum() for ids in all_encodings
        )[::-1][:n_best]
        assert all(
            ids in all_encodings and vocabulary.scores[ids].sum() == score
            for score, ids in encodings
        )
        assert len({tuple(ids) for _, ids in encodings}) == len(encodings)


def test_scores_match_sentencepiece_lattice_search(spark, model_bytes):
    vocabulary = load_vocabulary(keep_ranks=True)
    # SentencePiece only supports lattice search for unigram models, so append a protobuf field that sets that type.
    processor = SentencePieceProcessor(model_proto=model_bytes + b"\x12\x02\x18\x01")
    texts = ["segmentation of running text", "Hello world", "internationalisation"]
    for text, encodings in zip(
        texts, get_n_best_encodings(spark, vocabulary, texts, 6)
    ):
        expected = processor.nbest_encode(text, nbest_size=6)
        assert [score for score, _ in encodings] == [
            vocabulary.scores[ids].sum() for ids in expected
        ]


def test_n_best_includes_sentencepiece_encoding_of_plain_text(
    spark, vocabulary, model_bytes
):
    text = "The harbour reopened on Monday, after a week of work, and the first boat left at dawn."
    (encodings,) = get_n_best_encodings(spark, vocabulary, [text], 4)
    reference_ids = SentencePieceProcessor(model_proto=model_bytes).encode(text)
    assert reference_ids in [ids for _, ids in encodings] and len(
        encodings[0][1]
    ) <= len(reference_ids)


def test_every_encoding_round_trips(spark, vocabulary, model_bytes):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("ab  \n\r\t\0é▁中😀<s>\u0301", k=rng.randrange(60)))
        for _ in range(200)
    ]
    texts += [
        "",
        " ",
        " " * 3000,
        "a" * 20_000,
        "中文" * 3000,
        generate_text(rng, 50_000, "zo"),
    ]
    encoded_df = encode(documents(spark, texts), vocabulary)
    rows = records(encoded_df.withColumn("decoded", decode("ids", vocabulary)))
    assert all(row["lossless"] and row["decoded"] == row["text"] for row in rows)

    processor = SentencePieceProcessor(model_proto=model_bytes)
    for text, encodings in zip(
        texts, get_n_best_encodings(spark, vocabulary, texts, 3)
    ):
        assert {processor.decode(ids) for _, ids in encodings} == {text}


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary):
    a_id = vocabulary.ids[b" a"]
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    id_lists = [None, [], [1, a_id, 2], [a_id, None], [a_id, 10**6], [lead_byte_id]]
    ids_df = create_small_df(
        spark, list(enumerate(id_lists)), "n int, ids array<int>"
    ).coalesce(1)
    decoded_df = ids_df.withColumn("text", decode("ids", vocabulary)).orderBy("n")
    assert collect_column(decoded_df, "text") == ["", "", "a", "a ⁇ ", "a ⁇ ", "�"]


def test_handles_edge_case_rows_and_column_name_collisions(spark, vocabulary):
    docs_df = create_small_df(
        spark,
        [(None, None, "x"), (1, "a b", "x"), (1, "a b", "x")],
        f"{DOCUMENT_SCHEMA}, ids string",
    )
    null_row, first, second = records(encode(docs_df, vocabulary).orderBy("doc_id"))
    assert null_row == {
        "doc_id": None,
        "text": None,
        "ids": [],
        "score": 0,
        "lossless": True,
        "alternatives": [],
    }
    assert first == second
    assert records(encode(docs_df.limit(0), vocabulary)) == []


def test_rejects_model_with_lossy_normalization(tmp_path, model_bytes):
    # The appended protobuf field makes the model collapse whitespace.
    (tmp_path / "lossy.model").write_bytes(model_bytes + b"\x1a\x02\x20\x01")
    with pytest.raises(InputError, match="leave text unchanged"):
        load_vocabulary(str(tmp_path / "lossy.model"))
