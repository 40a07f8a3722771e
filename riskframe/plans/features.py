"""Queries that derive, encode, impute and scale model features."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.features import balance_features
from riskframe.jobs.preparation import (
    build_feature_table,
    build_preprocessor,
    fit_upload_preprocessor,
)
from riskframe.operators.balancing import ClassCounts, balanced_weight, ratio_weight
from riskframe.operators.cleaning import coerce_money_columns
from riskframe.operators.encoding import one_hot_encode_types, encode_types
from riskframe.operators.features import add_features, impute, standardize
from riskframe.operators.preprocessing import Preprocessor
from riskframe.operators.quantiles import estimate_medians
from riskframe.operators.sampling import SPLIT, split_by_hash, separate_train_test
from riskframe.plans.inputs import read_clean_log, materialize_clean_log
from riskframe.runtime import materialize, new_run_dir
from riskframe.schema import (
    FEATURES,
    INPUT_COLUMNS,
    LABEL,
    MONEY_COLUMNS,
    MONEY_FEATURES,
    ROW_ID,
    TYPE,
)
from riskframe.sources.readers import read_table, get_table_path


def _read_training_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce_money_columns(
        read_table(spark, data_dir, "training_rows").select(ROW_ID, *INPUT_COLUMNS)
    )


def prepare_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned, encoded feature table used for exploration and training."""
    return build_feature_table(
        spark, get_table_path(data_dir, "payment_log"), output or new_run_dir(spark)
    )


def type_index_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the cleaned log's payment types by frequency and one-hot encode them, dropping the last category."""
    return encode_types(materialize_clean_log(spark, data_dir, ROW_ID, TYPE))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the nine features of the cleaned log to zero mean and unit variance."""
    return standardize(
        add_features(materialize_clean_log(spark, data_dir, ROW_ID, *MONEY_COLUMNS)),
        FEATURES,
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ratio and balanced class weights to each training row to offset the class imbalance."""
    train_df, _ = separate_train_test(
        split_by_hash(read_clean_log(spark, data_dir).select(ROW_ID, LABEL))
    )
    train_df = materialize(train_df)
    counts = ClassCounts.of(train_df).require_both()
    return train_df.withColumns(
        {
            "ratio_weight": ratio_weight(counts),
            "balanced_weight": balanced_weight(counts),
        }
    )


def model_input_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned row's split, label, feature vector and class weight, fitting on training rows only."""
    split_df = materialize(
        split_by_hash(
            read_clean_log(spark, data_dir).select(ROW_ID, *MONEY_COLUMNS, LABEL)
        )
    )
    train_df, _ = separate_train_test(split_df)
    weight = ratio_weight(ClassCounts.of(train_df)).alias("classWeight")
    return (
        Preprocessor.fit_plain(train_df)
        .transform(split_df)
        .select(ROW_ID, SPLIT, LABEL, "features", weight)
    )


def upload_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features from the training upload's raw string columns, keeping rows with missing values."""
    return add_features(_read_training_inputs(spark, data_dir))


def impute_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the training upload with exact medians and the most frequent payment type."""
    return impute(materialize(_read_training_inputs(spark, data_dir))).select(
        ROW_ID, TYPE, *MONEY_FEATURES, "n_filled"
    )


def feature_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and estimate the imputation median for each monetary feature in a single pass."""
    return estimate_medians(
        _read_training_inputs(spark, data_dir).withColumns(balance_features()),
        MONEY_FEATURES,
    )


def type_indicators_with_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the scoring rows' payment types using the training categories, allowing null and unseen values."""
    scoring_df = read_table(spark, data_dir, "scoring_rows")
    train_df = read_table(spark, data_dir, "training_rows")
    return one_hot_encode_types(scoring_df, train_df).select(
        ROW_ID, "type_used", "indicators", "unseen"
    )


def fit_preprocessor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a preprocessor on the training upload, save it and return its fitted parameters by feature index."""
    return build_preprocessor(
        spark, get_table_path(data_dir, "training_rows"), output or new_run_dir(spark)
    )


def preprocess_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the scoring rows into feature vectors with a preprocessor fitted only on the training upload."""
    preprocessor = fit_upload_preprocessor(read_table(spark, data_dir, "training_rows"))
    return preprocessor.transform(read_table(spark, data_dir, "scoring_rows")).select(
        ROW_ID, "features"
    )
