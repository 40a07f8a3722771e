"""Queries that train, compare and tune models. Each raises an error unless the training set has both classes."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.measures import OUTCOMES
from riskframe.jobs import training as jobs
from riskframe.ml import recipes
from riskframe.ml.imbalance import (
    compare_imbalance_strategies,
    measure_oversampling_leakage,
)
from riskframe.ml.logistic import fit_coefficients
from riskframe.ml.training import Holdout
from riskframe.ml.tuning import (
    compare_penalties,
    cross_validate_depths,
    compute_staged_losses,
)
from riskframe.ml.walk_forward import retrain_weekly
from riskframe.plans.inputs import read_raw_log
from riskframe.runtime import new_run_dir
from riskframe.sources.readers import read_table, get_table_path


def _log_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    return Holdout.of_log(read_raw_log(spark, data_dir))


def _undersampled_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    return Holdout.of_undersampled_log(read_raw_log(spark, data_dir))


def _upload_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    return Holdout.of_upload(
        read_table(spark, data_dir, "training_rows"), pool_lone_row=False
    )


def train_and_compare_classifiers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and compare decision tree, logistic and random forest models on the raw log; save the logistic one."""
    return jobs.compare_classifiers(
        spark, get_table_path(data_dir, "payment_log"), output or new_run_dir(spark)
    )


def train_boosted_on_undersample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train two GBT models on the undersampled log, and save the one with fewer false negatives."""
    log_path = get_table_path(data_dir, "payment_log")
    return jobs.compare_boosted_models(spark, log_path, output or new_run_dir(spark))


def train_tree_on_oversample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate a decision tree on a sample, oversampling fraud in the training set only."""
    log_path = get_table_path(data_dir, "payment_log")
    return jobs.train_oversampled_tree(spark, log_path, output or new_run_dir(spark))


def train_and_rank_from_upload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train three models with their preprocessing on the labelled upload, rank them and save them all."""
    upload_path = get_table_path(data_dir, "training_rows")
    return jobs.rank_upload_models(spark, upload_path, output or new_run_dir(spark))


def advanced_model_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the model family with the highest recall at a false positive rate of up to 1%."""
    log_path = get_table_path(data_dir, "payment_log")
    return jobs.search_for_better_model(spark, log_path, output or new_run_dir(spark))


def oversampling_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many test rows leak into the training set when fraud is oversampled before the split."""
    count_columns = (
        "sample_frauds",
        "sample_non_frauds",
        "drawn_frauds",
        "train_rows",
        "test_rows",
        "leaked_rows",
    )
    return measure_oversampling_leakage(read_raw_log(spark, data_dir)).select(
        *count_columns, *OUTCOMES, "auc"
    )


def compare_imbalance_remedies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class weighting, undersampling and oversampling with an unadjusted baseline on the same test set."""
    count_columns = ("train_frauds", "train_non_frauds", "test_rows", "test_frauds")
    comparison = compare_imbalance_strategies(read_raw_log(spark, data_dir))
    return comparison.select(
        "remedy", *count_columns, *OUTCOMES, "precision", "recall", "auc"
    )


def weighted_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the log's holdout set with a class-weighted decision tree."""
    return _log_holdout(spark, data_dir).scores(recipes.WEIGHTED_TREE)


def weighted_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the log's holdout set with class-weighted logistic regression, predicting fraud above 0.3."""
    return _log_holdout(spark, data_dir).scores(recipes.WEIGHTED_LOGISTIC)


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the log's holdout set with an unweighted random forest."""
    return _log_holdout(spark, data_dir).scores(recipes.RANDOM_FOREST)


def leaf_limited_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the undersampled log's holdout set with a class-balanced GBT model of limited tree size."""
    return _undersampled_holdout(spark, data_dir).scores(recipes.LEAF_LIMITED_GBT)


def subsampled_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the undersampled log's holdout set with a GBT model that subsamples rows and features."""
    return _undersampled_holdout(spark, data_dir).scores(recipes.SUBSAMPLED_GBT)


def penalized_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the upload's holdout set with regularized, class-balanced logistic regression."""
    return _upload_holdout(spark, data_dir).scores(recipes.PENALIZED_LOGISTIC)


def balanced_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the upload's holdout set with a deep, class-balanced random forest."""
    return _upload_holdout(spark, data_dir).scores(recipes.BALANCED_RANDOM_FOREST)


def shallow_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the upload's holdout set with a shallow, unweighted GBT model."""
    return _upload_holdout(spark, data_dir).scores(recipes.SHALLOW_GBT)


def weighted_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class-weighted logistic regression coefficients for inspection and downstream use."""
    return fit_coefficients(_log_holdout(spark, data_dir).training)


def walk_forward_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the logistic regression model before each week of the log, and evaluate it on that week."""
    return retrain_weekly(read_raw_log(spark, data_dir))


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the weighted decision tree's depth using three-fold cross-validation."""
    return cross_validate_depths(read_raw_log(spark, data_dir))


def tune_logistic_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the logistic model's regularization by its loss on the upload's holdout set."""
    return compare_penalties(_upload_holdout(spark, data_dir))


def tune_boosting_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the GBT model's log loss across boosting rounds to find where it stops improving."""
    return compute_staged_losses(_undersampled_holdout(spark, data_dir))
