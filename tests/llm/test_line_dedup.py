"""Tests for line-level deduplication across documents."""

import random

from riskframe.llm import line_dedup
from riskframe.llm.frames import select_keyed_texts, text_key
from riskframe.llm.line_dedup import deduplicate_lines, build_keep_bitmaps
from riskframe.runtime import create_small_df
from tests.llm.support import DOCUMENT_SCHEMA, documents, get_physical_plan
from tests.support import index_by_key, records


def brute_force_line_dedup(texts):
    def normalize(line):
        return line.encode().strip().lower().decode()

    first_doc_by_line, deduped_rows = {}, []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept_lines = [
            x
            for x in lines
            if len(normalize(x)) < 10
            or first_doc_by_line.setdefault(normalize(x), doc_id) == doc_id
        ]
        deduped_rows.append(
            {"doc_id": doc_id, "text": "\n".join(kept_lines), "n_lines": len(lines)}
        )
        deduped_rows[-1]["n_dropped"] = len(lines) - len(kept_lines)
    return deduped_rows


def test_line_dedup_matches_brute_force(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    line_pool = [f"line number {i}" for i in range(3000)] + [
        "A Very Common Line"
    ] * 1500
    line_pool += [
        " a very common line\r",
        "\x0bA VERY COMMON LINE\t",
        "a very common line\xa0",
        "",
        "ninechars",
    ] * 30
    line_pool += [
        "ÉCOLE NORMALE",
        "éCOLE NORMALE",
        "École normale",
        "😀" * 9,
        "😀" * 10,
    ] * 30
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.choice([1, 3, 63, 64, 65, 200])))
        for _ in range(120)
    ]
    texts += [
        None,
        "",
        "\n",
        "\n".join(
            [f"its own line {n}" for n in range(20_000)] + ["a very common line", "end"]
        ),
    ]
    assert records(
        deduplicate_lines(documents(spark, texts)).orderBy("doc_id")
    ) == brute_force_line_dedup(texts)


def test_bitmap_stores_only_words_with_cleared_bits(spark):
    lines = [f"its own line {i}" for i in range(1000)]
    lines[1] = lines[703] = "the shared line"
    bitmaps = records(
        build_keep_bitmaps(
            documents(spark, ["the shared line\nthe shared line", "\n".join(lines)])
        )
    )
    expected_bitmap = [{"word": 0, "bits": ~2}, {"word": 10, "bits": 2**63 - 1}]
    assert bitmaps == [{"id": 1, "version": 0, "keep_bitmap": expected_bitmap}]


def test_plan_uses_range_partitioning_and_no_python_udfs(spark):
    docs_df = documents(spark, ["the shared line"] * 2)
    line_hashes_df = line_dedup._hash_lines(
        select_keyed_texts(docs_df, text_key(docs_df, "doc_id", "text"), "text"), 10
    )
    plan = get_physical_plan(line_dedup._find_duplicate_lines(line_hashes_df))
    assert (
        plan.partition("Window")[2]
        .partition("Exchange ")[2]
        .startswith("rangepartitioning")
    )
    assert "Python" not in plan + get_physical_plan(deduplicate_lines(docs_df))


def test_downstream_filter_does_not_recompute_split(spark):
    deduped_df = deduplicate_lines(documents(spark, ["the shared line"] * 2))
    assert get_physical_plan(deduped_df.filter("text != ''")).count("split(") == 1


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(doc_id, "the shared line", "x", "y", "z") for doc_id in (None, 1, 1, 2, 2)]
    docs_df = create_small_df(
        spark, rows, f"{DOCUMENT_SCHEMA}, id string, keep_bitmap string, n_lines string"
    )
    deduped_rows = records(deduplicate_lines(docs_df).orderBy("doc_id"))
    assert [row["n_dropped"] for row in deduped_rows] == [0, 0, 0, 1, 1]
    assert {
        (row["id"], row["keep_bitmap"], row["n_lines"]) for row in deduped_rows
    } == {("x", "y", 1)}


def test_texts_with_same_id_drop_only_their_own_duplicate_lines(spark):
    rows = [
        (1, "the shared line"),
        (2, "the shared line\na line of the first"),
        (2, None),
    ]
    rows += [(2, "a line of the second\nthe shared line")]
    deduped_rows = records(
        deduplicate_lines(create_small_df(spark, rows, DOCUMENT_SCHEMA)).filter(
            "doc_id = 2"
        )
    )
    n_dropped_by_text = {row["text"]: row["n_dropped"] for row in deduped_rows}
    assert n_dropped_by_text == {
        "a line of the first": 1,
        "a line of the second": 1,
        "": 0,
    }


def test_empty_input_returns_no_rows(spark):
    assert index_by_key(deduplicate_lines(documents(spark, [])), "doc_id") == {}
