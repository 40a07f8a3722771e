"""Helpers for building test inputs and comparing results."""

import csv
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.classification import Classifier
from pyspark.sql import DataFrame

from riskframe.ml import recipes
from riskframe.runtime import create_small_df
from riskframe.schema import PAYMENT_SCHEMA
from tests import brute_force

# All payments and accounts in the tests are synthetic.
BASE_PAYMENT = {
    "step": 1,
    "type": "PAYMENT",
    "amount": 10.0,
    "nameOrig": "C1",
    "oldbalanceOrg": 50.0,
    "newbalanceOrig": 40.0,
    "nameDest": "M1",
    "oldbalanceDest": 0.0,
    "newbalanceDest": 10.0,
    "isFraud": 0,
    "isFlaggedFraud": 0,
}

# Fast-fitting models for tests that check pipeline logic rather than model quality.
SMALL_UPLOAD_MODELS = {
    "logistic_regression": recipes.PENALIZED_LOGISTIC.with_settings(maxIter=10),
    "random_forest": recipes.BALANCED_RANDOM_FOREST.with_settings(
        numTrees=5, maxDepth=4
    ),
    "gradient_boosting": recipes.SHALLOW_GBT.with_settings(maxIter=3),
}


def payment_log(spark, overrides):
    """Create a payment log with one row per dict of overrides to ``BASE_PAYMENT``. Row IDs start at 1."""
    rows = [
        (row_id, *(BASE_PAYMENT | override).values())
        for row_id, override in enumerate(overrides, 1)
    ]
    return create_small_df(spark, rows, f"row_id bigint, {PAYMENT_SCHEMA.toDDL()}")


def records(result):
    """Collect a DataFrame or Arrow table as a list of dicts."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def index_by_key(result, key):
    """Index a result's rows by a key column, asserting that the key is unique."""
    rows = records(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_column(result, column):
    """Collect the values of one column as a list."""
    return [row[column] for row in records(result.select(column))]


def read_input_table(data_dir, table_name):
    """Read an input table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_csv_export(export_dir):
    """Read a CSV export without Spark."""
    rows = []
    for part_file in sorted(Path(export_dir).glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def run_sql(data_dir, statement) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
        return conn.sql(statement).to_arrow_table()


@contextmanager
def recorded_fits():
    """Record the params of each MLlib classifier fit in this context, read from the model and its training data."""
    fits, original_fit = [], Classifier.fit

    def fit_and_record(estimator, df):
        model = original_fit(estimator, df)
        params = {param.name: value for param, value in model.extractParamMap().items()}
        weighting_scheme = (
            _infer_weighting_scheme(df, params["weightCol"])
            if "weightCol" in params
            else None
        )
        observed = {
            "trees": len(getattr(model, "treeWeights", ())),
            "features": model.numFeatures,
            "weights": weighting_scheme,
        }
        fits.append(params | observed | {"kind": type(estimator).__name__})
        return model

    with patch.object(Classifier, "fit", fit_and_record):
        yield fits


def _infer_weighting_scheme(df, column):
    (_, non_fraud_weight, n_non_frauds), (_, fraud_weight, n_frauds) = sorted(
        df.groupBy("isFraud", column).count().collect()
    )
    half_total = (n_non_frauds + n_frauds) / 2
    schemes = {
        (1, n_non_frauds / n_frauds): "ratio",
        (half_total / n_non_frauds, half_total / n_frauds): "balanced",
    }
    return schemes.get((non_fraud_weight, fraud_weight), "unknown")


def assert_held_out_scores(scores, test_rows, least_area, threshold=0.5):
    """Assert that exactly the test rows were scored, predictions follow the threshold and AUC exceeds ``least_area``."""
    actual, expected = (
        sorted((row["row_id"], row["isFraud"]) for row in rows)
        for rows in (scores, test_rows)
    )
    assert actual == expected
    assert all(0 <= row["fraud_probability"] <= 1 for row in scores)
    assert all(
        row["fraud_prediction"] == (row["fraud_probability"] > threshold)
        for row in scores
    )
    assert brute_force.roc_auc(scores) > least_area


def assert_same_rows(actual, expected):
    """Assert that two results have the same columns and rows, ignoring row order and floating-point error."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_in_order(actual), _in_order(expected)):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def _in_order(table):
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    def sort_key(row):
        exact_values = [
            str(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(
        (
            [strip_timezone(value) for value in row.values()]
            for row in table.to_pylist()
        ),
        key=sort_key,
    )


def _is_close(found, wanted):
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-13)
    return found == wanted
