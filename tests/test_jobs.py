"""What the batch jobs write. The files that they read, malformed lines too, are made up for the tests."""

import csv
import io

import pytest
from pyspark.ml import PipelineModel

from riskframe.errors import InputError
from riskframe.jobs import evaluation, exploration, ingestion, preparation, scoring
from riskframe.locations import list_directory
from riskframe.ml.model import FraudModel
from riskframe.plans import evaluation_sql, features_sql
from riskframe.plans.training import (
    train_and_compare_classifiers,
    train_tree_on_oversample,
)
from riskframe.runtime import get_shared_dir
from riskframe.sources.readers import read_payment_log, read_table
from tests import brute_force
from tests.odd_tables import BYTE_ORDER_MARK, CSV_HEADER, INPUT_COLUMNS, to_csv_line
from tests.support import (
    BASE_PAYMENT,
    SMALL_UPLOAD_MODELS,
    assert_same_rows,
    index_by_key,
    collect_column,
    read_csv_export,
    records,
    run_sql,
    read_input_table,
)


@pytest.fixture(autouse=True)
def no_table_is_left_behind(spark):
    """Assert that each job cleans up its intermediate tables, even on failure."""
    existing_entries = set(list_directory(spark, get_shared_dir(spark)))
    yield
    assert not [
        name
        for name in set(list_directory(spark, get_shared_dir(spark))) - existing_entries
        if name.startswith("table-")
    ]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def folder_of(tmp_path):
    def write_input_files(files):
        (tmp_path / "input").mkdir()
        for name, lines in files.items():
            (tmp_path / "input" / name).write_text("\n".join(lines), encoding="utf-8")
        return str(tmp_path / "input")

    return write_input_files


def test_load_exports_is_idempotent_and_quarantines_malformed_lines(
    spark, folder_of, output
):
    valid_line = to_csv_line(BASE_PAYMENT)
    invalid_line = to_csv_line(BASE_PAYMENT | {"step": "x"})
    input_dir = folder_of(
        {
            "a.csv": [CSV_HEADER, valid_line, "cut,off", "", CSV_HEADER],
            "b.csv": [CSV_HEADER, valid_line, invalid_line],
        }
    )
    for _ in range(2):
        ingestion.load_exports(spark, input_dir, output)
    payments_df = read_payment_log(spark, f"{output}/lines/destination=payments")
    assert records(payments_df.select(*BASE_PAYMENT)) == [BASE_PAYMENT] * 2
    quarantine_df = spark.read.parquet(f"{output}/lines/destination=quarantine").select(
        "file_name", "line", "status"
    )
    assert sorted(quarantine_df.collect()) == [
        ("a.csv", "cut,off", "field_count"),
        ("b.csv", invalid_line, "bad_number"),
    ]


def test_load_upload_files_parses_each_file_with_its_own_header(
    spark, configure, folder_of, output
):
    configure("spark.sql.files.maxPartitionBytes", "1024")
    files = {
        "long.csv": [
            BYTE_ORDER_MARK + ",".join(INPUT_COLUMNS),
            *["DEBIT,1,2,3,4,5"] * 200,
            'bro"ken',
            "DEBIT,1,2,3,4,5,6",
        ],
        "backwards.csv": [",".join(reversed(INPUT_COLUMNS)), '5,4,3,2,"1",DEBIT'],
        "refused.csv": [",".join(INPUT_COLUMNS[2:]), "1,2,3,4"],
    }
    loaded_df = ingestion.load_upload_files(
        spark, folder_of(files), output, purpose="predict"
    )
    assert (
        loaded_df.select(*INPUT_COLUMNS).collect()
        == [("DEBIT", "1", "2", "3", "4", "5")] * 201
    )
    quarantine_df = spark.read.parquet(f"{output}/lines/destination=quarantine")
    assert sorted(collect_column(quarantine_df, "status")) == [
        "broken_quoting",
        "surplus_fields",
    ]
    rejected_df = spark.read.parquet(f"{output}/refused_uploads").select(
        "file_name", "missing_columns"
    )
    assert rejected_df.collect() == [("refused.csv", "type, amount")]


def test_load_csv_log_is_idempotent_and_quarantines_malformed_lines(
    spark, folder_of, output
):
    reversed_payment = dict(reversed(BASE_PAYMENT.items()))
    quoted_line = ",".join(f'"{value}"' for value in reversed_payment.values())
    input_dir = folder_of(
        {
            "a.csv": [CSV_HEADER, 'a,"b', to_csv_line(BASE_PAYMENT)],
            "b.csv": [",".join(reversed_payment), quoted_line],
        }
    )
    for _ in range(2):
        ingestion.load_csv_log(spark, input_dir, output)
    payments_df = read_payment_log(spark, f"{output}/lines/destination=payments")
    assert records(payments_df.select(*BASE_PAYMENT)) == [BASE_PAYMENT] * 2
    quarantine_df = spark.read.parquet(f"{output}/lines/destination=quarantine").select(
        "line_no", "line", "status"
    )
    assert quarantine_df.collect() == [(1, 'a,"b', "broken_quoting")]


def test_inspect_files_reports_column_profiles_preview_and_rejected_files(
    spark, configure, folder_of, output
):
    configure("spark.sql.files.maxPartitionBytes", "1024")
    lines = [
        "NA,1,2,3,4,5,0",
        *["DEBIT,1,2,3,4,5,1"] * 200,
        "DEBIT,1.5,3000000000,x,4,5",
        'bro"ken',
    ]
    files = {
        "fit.csv": [",".join([*INPUT_COLUMNS, "isFraud"]), *lines],
        "my notes.csv": ["memo,", "hello"],
        "empty.csv": [],
    }
    profile_df = ingestion.inspect_files(spark, folder_of(files), output).orderBy(
        "file_path", "column_no"
    )
    assert collect_column(profile_df, "inferred_type") == [
        "string",
        "double",
        "bigint",
        "string",
        *["int"] * 3,
        *["string"] * 2,
    ]
    first, *_, last = profile_df.drop(
        "file_path", "column_no", "inferred_type"
    ).collect()
    assert (first, last) == (
        ("type", True, 202, 1, 200, 201, "DEBIT"),
        ("", False, 1, 0, None, 0, None),
    )
    assert (
        collect_column(
            spark.read.parquet(f"{output}/preview").orderBy("line_no"), "line"
        )
        == lines[:50]
    )
    rejected_files = index_by_key(
        spark.read.parquet(f"{output}/refused_uploads"), "file_name"
    )
    assert rejected_files.keys() == {"my notes.csv", "empty.csv"}
    assert rejected_files["empty.csv"]["missing_columns"] == ", ".join(
        [*INPUT_COLUMNS, "isFraud"]
    )


def test_saved_preprocessor_transforms_new_rows(spark, odd_dir, output):
    preparation.build_preprocessor(spark, f"{odd_dir}/training_rows.parquet", output)
    preprocessor_path = f"{output}/preprocessor"
    preprocessed_df = preparation.apply_preprocessor(
        spark, f"{odd_dir}/scoring_rows.parquet", preprocessor_path, output
    )
    assert_same_rows(
        preprocessed_df.select("row_id", "features"),
        run_sql(odd_dir, features_sql.PREPROCESS_SCORING_ROWS),
    )


def test_explore_log_writes_all_chart_tables(spark, odd_dir, output):
    def read_output(name):
        return spark.read.parquet(f"{output}/{name}")

    exploration.explore_log(spark, f"{odd_dir}/payment_log.parquet", output)
    log_rows = read_input_table(odd_dir, "payment_log")
    sample_rows = brute_force.undersample(brute_force.clean(log_rows), below="028f5c28")
    assert sum(collect_column(read_output("raw_class_counts"), "n_rows")) == len(
        log_rows
    )
    assert sum(
        collect_column(read_output("raw_type_totals"), "Total_Transactions")
    ) == len(log_rows)
    assert sum(collect_column(read_output("sample_class_counts"), "n_rows")) == len(
        sample_rows
    )
    assert sum(collect_column(read_output("sample_amount_boxes"), "n_rows")) == len(
        sample_rows
    )
    assert sum(
        collect_column(read_output("sample_type_counts"), "frauds")
    ) == brute_force.count_frauds(sample_rows)
    assert (
        read_output("sample_correlations").count(),
        read_output("sample_balance_density").count(),
    ) == (78, 2 * 221)


def test_training_job_metrics_match_saved_model(spark, data_dir, output):
    train, test = brute_force.split_by_fraction(
        brute_force.clean(read_input_table(data_dir, "payment_log"))
    )
    comparison = index_by_key(
        train_and_compare_classifiers(spark, data_dir, output), "model"
    )
    assert comparison.keys() == {
        "decision_tree",
        "logistic_regression",
        "random_forest",
    }
    for name, row in comparison.items():
        assert (row["train_rows"], row["test_rows"]) == (len(train), len(test))
        assert row["auc"] > (0.65 if name == "decision_tree" else 0.75)
    assert sum(
        collect_column(spark.read.parquet(f"{output}/confusion_counts"), "n_rows")
    ) == 3 * len(test)

    log_df = read_table(spark, data_dir, "payment_log")
    scores = index_by_key(
        FraudModel.load(spark, f"{output}/model").score(log_df), "row_id"
    )
    pipeline_scores = index_by_key(
        PipelineModel.load(f"{output}/pipeline").transform(log_df), "row_id"
    )
    assert all(
        row["fraud_prediction"] == scores[row_id]["fraud_prediction"]
        for row_id, row in pipeline_scores.items()
    )
    holdout_scores = [scores[row["row_id"]] for row in test]
    assert (
        comparison["logistic_regression"].items()
        >= brute_force.confusion_counts(holdout_scores).items()
    )
    assert comparison["logistic_regression"]["auc"] == pytest.approx(
        brute_force.roc_auc(holdout_scores)
    )


def test_train_and_score_uses_requested_model_and_preserves_extra_columns(
    spark, odd_dir, folder_of, output
):
    columns = [*INPUT_COLUMNS, "acct. `no`"]
    input_dir = folder_of(
        {
            "upload.csv": [
                ",".join(columns),
                "DEBIT,1e1,2,3,4,-0.0,first",
                "DEBIT, 10.0 ,2,3,4,0,second",
            ]
        }
    )
    paths = (f"{odd_dir}/training_rows.parquet", input_dir, output)
    scored_df = scoring.train_and_score(
        spark, *paths, model="gradient_boosting", recipes=SMALL_UPLOAD_MODELS
    )
    assert set(collect_column(scored_df, "model")) == {"gradient_boosting"}
    first, second = read_csv_export(f"{output}/fraud_predictions")
    assert list(first) == [*columns, "fraud_prediction", "fraud_probability"]
    assert first["fraud_probability"] == second["fraud_probability"]
    with pytest.raises(InputError, match="choose from"):
        scoring.train_and_score(spark, *paths, model="crystal_ball")


def test_export_overwrites_previous_output_and_preserves_input_values(
    spark, sample_dir, odd_dir, output
):
    for input_dir in (sample_dir, odd_dir):
        scoring.score_with_newest_scorecard(
            spark,
            f"{input_dir}/scoring_rows.parquet",
            f"{input_dir}/scorecards.parquet",
            output,
        )
    exported_by_id = {
        int(row["row_id"]): row
        for row in read_csv_export(f"{output}/fraud_predictions")
    }
    source_rows = read_input_table(odd_dir, "scoring_rows")
    assert len(exported_by_id) == len(source_rows)
    assert all(
        exported_by_id[source["row_id"]][name] == (source[name] or "")
        for source in source_rows
        for name in (*INPUT_COLUMNS, "memo")
    )


def test_evaluation_reports_match_reference_sql(spark, odd_dir, output):
    evaluation.evaluate_scores(
        spark, f"{odd_dir}/holdout_scores.parquet", output, column="score"
    )
    sql_by_table = {
        "leaderboard": evaluation_sql.MODEL_LEADERBOARD,
        "metrics": evaluation_sql.METRIC_DISPLAY_ROWS,
        "class_reports": evaluation_sql.PER_CLASS_REPORT,
        "threshold_sweep": evaluation_sql.THRESHOLD_SWEEP,
    }
    for table, sql in sql_by_table.items():
        expected = run_sql(odd_dir, sql)
        assert_same_rows(
            spark.read.parquet(f"{output}/{table}").select(expected.column_names),
            expected,
        )
