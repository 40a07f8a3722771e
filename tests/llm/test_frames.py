"""Tests for the Spark helpers shared by the operators."""

import subprocess
import sys
from pathlib import Path

import pytest

import corpus_pipeline
from riskframe.llm.frames import (
    BATCH_BYTES_SETTING,
    filter_by_ids,
    prepare_text_for_arrow,
)
from riskframe.llm.phases import SHUFFLE_CLEANUP_SETTING
from riskframe.llm.substring_dedup import find_repeated_spans
from riskframe.locations import list_directory
from riskframe.runtime import get_shared_dir
from tests.llm.support import documents, get_physical_plan
from tests.support import collect_column

# Runs every corpus query with the library importable only on the driver.
WITHOUT_LIBRARY_IN_TASKS = """
import inspect, sys
repository, data_dir, shared = sys.argv[1:]
sys.path.insert(0, repository)
from riskframe.llm import queries
from riskframe.runtime import get_session
spark = get_session("local[4]", {"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": shared})
for name, query in inspect.getmembers(queries, inspect.isfunction):
    if query.__module__ == queries.__name__ and not name.startswith("_"):
        assert query(spark, data_dir).collect(), name
"""


@pytest.mark.parametrize(
    "max_broadcast, join", [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_broadcasts_ids_only_up_to_row_count_threshold(spark, max_broadcast, join):
    filtered_df = filter_by_ids(
        documents(spark, list("abc")), "doc_id", spark.range(2), "anti", max_broadcast
    )
    assert join in get_physical_plan(filtered_df) and collect_column(
        filtered_df, "text"
    ) == ["c"]


def test_respects_session_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "12345")
    prepare_text_for_arrow(session.range(1), "id")
    assert session.conf.get(BATCH_BYTES_SETTING) == "12345"


def test_operator_cleans_up_intermediate_tables_and_restores_config(spark):
    original_tables = set(list_directory(spark, get_shared_dir(spark)))
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    find_repeated_spans(documents(spark, ["word " * 40]))
    assert len(set(list_directory(spark, get_shared_dir(spark))) - original_tables) == 1
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting


@pytest.mark.slow
def test_queries_run_without_library_on_executors(sample_dir, tmp_path, monkeypatch):
    monkeypatch.delenv("PYTHONPATH", raising=False)
    arguments = [
        Path(corpus_pipeline.__file__).parent,
        Path(sample_dir).with_name("sf0.001"),
        tmp_path / "shared",
    ]
    subprocess.run(
        [sys.executable, "-c", WITHOUT_LIBRARY_IN_TASKS, *arguments],
        cwd=tmp_path,
        check=True,
        timeout=600,
    )
