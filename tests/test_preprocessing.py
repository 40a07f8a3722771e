"""Tests for cleaning, encoding and the fitted preprocessor."""

import math

import pytest
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array

from riskframe.errors import MissingColumnsError
from riskframe.operators.cleaning import clean_payments, get_labelled_payments
from riskframe.operators.encoding import one_hot_encode_types, encode_types, index_types
from riskframe.operators.features import feature_table, impute, standardize
from riskframe.operators.preprocessing import Preprocessor
from riskframe.plans import features, features_sql
from riskframe.sources.readers import read_table
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_column,
    payment_log,
    records,
    run_sql,
)


def test_cleaning_drops_incomplete_rows_and_keeps_first_duplicate(spark):
    overrides = [
        {"nameDest": None},
        {},
        {},
        {"oldbalanceDest": -0.0},
        {"amount": math.nan},
        {"nameOrig": ""},
    ]
    assert sorted(
        collect_column(clean_payments(payment_log(spark, overrides)), "row_id")
    ) == [2, 6]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="amount, isFraud$"):
        clean_payments(
            payment_log(spark, [{}])
            .drop("isFraud")
            .withColumnRenamed("amount", "Amount")
        )


def test_feature_table_is_idempotent_and_not_cleaned_again(spark):
    features_df = feature_table(
        clean_payments(
            payment_log(spark, [{}, {"nameOrig": "C2"}, {"amount": 99.0, "type": "A"}])
        )
    )
    assert_same_rows(feature_table(features_df), features_df)
    assert get_labelled_payments(features_df).count() == 3


def test_type_encoding_matches_mllib(spark):
    df = payment_log(spark, [{"type": name} for name in "bbbccaad"]).select(
        "row_id", "type"
    )
    indexed_df = (
        StringIndexer(inputCol="type", outputCol="type_index").fit(df).transform(df)
    )
    encoded_df = (
        OneHotEncoder(inputCol="type_index", outputCol="type_encoded")
        .fit(indexed_df)
        .transform(indexed_df)
    )
    assert_same_rows(
        encode_types(df),
        encoded_df.withColumn("type_encoded", vector_to_array("type_encoded")),
    )


def test_single_type_encodes_to_empty_vector(spark):
    assert collect_column(
        encode_types(payment_log(spark, [{}, {}])), "type_encoded"
    ) == [[], []]


@pytest.mark.parametrize("encode", [index_types, encode_types])
def test_high_and_low_cardinality_indexing_paths_match(spark, odd_dir, encode):
    df = read_table(spark, odd_dir, "payment_log").select("row_id", "type")
    assert_same_rows(encode(df, max_listed=2), encode(df))


def test_high_and_low_cardinality_one_hot_paths_match(spark, odd_dir):
    scoring_df = read_table(spark, odd_dir, "scoring_rows")
    train_df = read_table(spark, odd_dir, "training_rows")
    assert_same_rows(
        one_hot_encode_types(scoring_df, train_df, max_listed=2),
        one_hot_encode_types(scoring_df, train_df),
    )


def test_high_cardinality_types_each_get_a_feature_index(spark, many_types_dir):
    feature_metadata_df = features.fit_preprocessor(spark, many_types_dir)
    assert feature_metadata_df.count() == 20_009
    assert_same_rows(
        feature_metadata_df, run_sql(many_types_dir, features_sql.FIT_PREPROCESSOR)
    )
    preprocessed_df = features.preprocess_scoring_rows(spark, many_types_dir)
    assert_same_rows(
        preprocessed_df, run_sql(many_types_dir, features_sql.PREPROCESS_SCORING_ROWS)
    )


def test_all_null_numeric_columns_are_imputed_with_zero(spark):
    (row,) = records(
        impute(payment_log(spark, [{"type": None, "oldbalanceOrg": None}]))
    )
    assert (
        row["type"],
        row["oldbalanceOrg"],
        row["balanceOrig_diff"],
        row["n_filled"],
    ) == (None, 0, 0, 3)


def test_constant_column_is_standardized_to_zero(spark):
    df = payment_log(
        spark, [{"amount": 0.1, "oldbalanceOrg": float(n % 2)} for n in range(10)]
    )
    scaled_df = standardize(df, ["amount", "oldbalanceOrg"])
    assert collect_column(scaled_df, "amount") == [0] * 10
    assert collect_column(scaled_df, "oldbalanceOrg") == pytest.approx([-1, 1] * 5)


def test_missing_value_yields_null_features_without_imputation(spark):
    log_df = payment_log(spark, [{}, {"amount": math.nan}, {"newbalanceDest": None}])
    assert collect_column(Preprocessor(5.0).transform(log_df), "features") == [
        [10, 50, 40, 0, 10, 10, 10, 0, 1],
        None,
        None,
    ]


def test_single_row_transform_matches_batch_transform(spark):
    train_df = payment_log(
        spark, [{"amount": float(amount)} for amount in (1, 2, 3, 10)]
    )
    batch_df = payment_log(
        spark,
        [
            {"amount": 5.0},
            {"amount": 1e9, "type": "NEW"},
            {"amount": None, "type": None},
        ],
    )
    preprocessor = Preprocessor.fit_full(train_df)
    batch_results = index_by_key(preprocessor.transform(batch_df), "row_id")
    assert records(preprocessor.transform(batch_df.limit(1))) == [batch_results[1]]
    assert (preprocessor.mean_amount, preprocessor.fills["amount"]) == (4, 2.5)
    assert [row["features"][-1] for row in batch_results.values()] == [1, 0, 1]
