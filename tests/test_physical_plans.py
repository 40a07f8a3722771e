"""Tests for physical plan properties that matter at scale but are not visible in results on small tables."""

import re

import pytest

from riskframe.ml.training import Holdout
from riskframe.operators.exports import parse_valid_payments
from riskframe.operators.scorecards import Scorecard
from riskframe.plans import (
    cleaning,
    evaluation,
    exploration,
    ingestion,
    sampling,
    scoring,
)
from riskframe.sources.readers import read_payment_log, read_table
from tests.odd_tables import CSV_HEADER
from tests.support import SMALL_UPLOAD_MODELS

# Bytecode size above which the JVM interprets a method instead of JIT-compiling it.
HUGE_METHOD_LIMIT = 8_000


@pytest.fixture
def plan_of(spark, odd_dir, configure, capsys):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(query, mode="simple"):
        query(spark, odd_dir).explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_pushes_down_filters_and_partially_deduplicates_before_single_shuffle(
    plan_of,
):
    post_shuffle, pre_shuffle = plan_of(cleaning.clean_transactions).split("Exchange")
    assert "partial_min(row_id" in pre_shuffle
    assert "PushedFilters: [IsNotNull" in pre_shuffle
    assert "Sort" not in pre_shuffle + post_shuffle


def test_fraud_by_type_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<type:string,isFraud:int>" in plan_of(
        exploration.fraud_by_type
    )


def test_preview_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 100, Partial", plan_of(ingestion.upload_preview)
    )


def test_upload_scoring_avoids_hash_shuffle(plan_of):
    assert "Exchange hashpartitioning" not in plan_of(scoring.score_uploaded_files)


def test_roc_points_avoids_global_sort_of_scores(plan_of):
    sorts = re.findall(r"Sort \[.*fraud_probability.*", plan_of(evaluation.roc_points))
    assert sorts and all("slice" in sort for sort in sorts)


@pytest.mark.parametrize(
    "query",
    [
        exploration.fraud_by_recipient,
        exploration.fraud_trend_by_step,
        sampling.stratified_split,
        evaluation.roc_area_exact,
        evaluation.precision_recall_points,
        evaluation.missed_frauds,
        ingestion.upload_overview,
    ],
)
def test_plan_has_no_single_partition_python_udf_or_cross_join(plan_of, query):
    assert not re.search(
        "SinglePartition|EvalPython|CartesianProduct|NestedLoopJoin", plan_of(query)
    )


@pytest.mark.parametrize(
    "query",
    [
        cleaning.coerce_upload_cells,
        ingestion.infer_log_schema,
        scoring.score_uploaded_files,
    ],
)
def test_parser_codegen_stays_below_huge_method_limit(plan_of, query):
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", plan_of(query, "codegen"))
    ]
    assert 0 < min(method_sizes) <= max(method_sizes) < HUGE_METHOD_LIMIT


def test_filtering_csv_log_does_not_reparse_lines(plan_of, tmp_path):
    (tmp_path / "log.csv").write_text(CSV_HEADER)
    assert "split(" not in plan_of(
        lambda spark, _: read_payment_log(spark, str(tmp_path)).dropna()
    )


def test_filtering_exports_does_not_reparse_lines(plan_of):
    plan = plan_of(
        lambda spark, input_dir: parse_valid_payments(
            read_table(spark, input_dir, "log_lines")
        ).dropna()
    )
    assert plan.count("split(") == 1


def test_exported_upload_is_not_rescored(plan_of):
    assert "RLIKE" not in plan_of(scoring.score_upload_with_scorecard)


@pytest.mark.parametrize("name", ["scorecard", "logistic_regression", "random_forest"])
def test_filtering_by_prediction_does_not_rescore_rows(spark, odd_dir, plan_of, name):
    if name == "scorecard":
        model = Scorecard.newest(read_table(spark, odd_dir, "scorecards"))
    else:
        model = Holdout.of_upload(
            read_table(spark, odd_dir, "training_rows")
        ).training.fit(SMALL_UPLOAD_MODELS[name])
    flagged_df = model.score(read_table(spark, odd_dir, "scoring_rows")).filter(
        "fraud_prediction = 1"
    )
    assert plan_of(lambda *_: flagged_df).count("RLIKE") == 5
