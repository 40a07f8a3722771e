"""Tests for the corpus pipeline stages, from raw documents to token ids."""

import random

import pytest

import corpus_pipeline
from riskframe.llm.segmentation import decode, load_vocabulary
from riskframe.runtime import materialize, create_small_df
from tests.llm.support import generate_text
from tests.support import index_by_key, collect_column, records

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

RNG = random.Random(20)
ARTICLE = generate_text(RNG, 200)
OTHER = generate_text(RNG, 80, "zo")
ITEM = generate_text(RNG, 30)
FOOTER = generate_text(RNG, 8)
TEXTS = [
    (f"{ARTICLE}\n{FOOTER}", "ka"),
    (f"{OTHER}\n{FOOTER}", "zo"),
    ("404 !!! 500", "ka"),
    (None, None),
    (f"{ARTICLE}\n{FOOTER}", "ka"),
    (f"{ARTICLE} kari", None),
    (f"{generate_text(RNG, 99)} {ITEM}", "ka"),
    (generate_text(RNG, 30_000), "ka"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, lang, "web", text and len(text))
        for doc_id, (text, lang) in enumerate(TEXTS)
    ]
    create_small_df(spark, rows, CORPUS_SCHEMA).write.parquet(
        f"{directory}/documents.parquet"
    )
    create_small_df(
        spark, [(1, ITEM), (2, None)], "item_id long, text string"
    ).write.parquet(f"{directory}/benchmark.parquet")
    return str(directory)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    colliding_columns = [
        "score",
        "lang_pred",
        "n_lines",
        "class_id",
        "id",
        "item_id",
        "others",
        "a.b",
    ]
    docs_df = docs_df.union(docs_df.filter("doc_id = 1")).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in colliding_columns)
    )
    expected_dtypes = docs_df.dtypes
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        doc_ids_by_stage[name] = sorted(collect_column(docs_df, "doc_id"))
        assert docs_df.dtypes == expected_dtypes
    assert doc_ids_by_stage == {
        "language_id": [0, 1, 1, 4, 5, 6, 7],
        "line_dedup": [0, 1, 1, 5, 6, 7],
        "jaccard_join": [0, 1, 6, 7],
        "decontamination": [0, 1, 7],
    }
    assert all(row["n_chars"] == len(row["text"]) for row in records(docs_df))
    assert {row[name] for row in records(docs_df) for name in colliding_columns} == {
        "mine"
    }


def test_token_ids_decode_to_cleaned_documents(spark, corpus_dir, tmp_path):
    corpus_pipeline.main([corpus_dir, str(tmp_path)])
    encoded_df = spark.read.parquet(str(tmp_path))
    decoded_by_id = index_by_key(
        encoded_df.select("doc_id", decode("ids", load_vocabulary()).alias("text")),
        "doc_id",
    )
    assert {doc_id: row["text"] for doc_id, row in decoded_by_id.items()} == {
        0: TEXTS[0][0],
        1: OTHER,
        7: TEXTS[7][0],
    }


def test_contaminated_documents_are_still_dropped_after_line_dedup(spark, tmp_path):
    rng = random.Random(23)
    item = "\n".join(generate_text(rng, num_words) for num_words in (11, 30, 11))
    texts = [
        f"{generate_text(rng, 90)} {middle} {generate_text(rng, 90)}"
        for middle in (item, item, "kari")
    ]
    rows = [(doc_id, text, "ka", "web", len(text)) for doc_id, text in enumerate(texts)]
    create_small_df(spark, rows, CORPUS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_small_df(spark, [(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert collect_column(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == [2]


@pytest.mark.parametrize(
    "rows, counts",
    [
        ([], [0] * 5),
        (
            [(None,) * 5, (1, "", "ka", "", 0), (2, "no language", None, None, None)],
            [1, 1, 3, 3, 3],
        ),
    ],
)
def test_each_stage_handles_empty_input_and_null_values(
    spark, corpus_dir, rows, counts
):
    docs_df = create_small_df(spark, rows, CORPUS_SCHEMA)
    assert [
        len(records(stage(spark, docs_df, corpus_dir)))
        for _, stage in corpus_pipeline.STAGES
    ] == counts
