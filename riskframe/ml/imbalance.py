"""Experiments comparing class imbalance strategies with the same decision tree configuration."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.ml.model import FraudModel
from riskframe.ml.recipes import UNWEIGHTED_TREE, WEIGHTED_TREE
from riskframe.ml.training import Comparison, Holdout, TrainingSet, fit_models
from riskframe.operators.balancing import COPY_NO, ClassCounts, oversample
from riskframe.operators.cleaning import is_feature_table, get_labelled_payments
from riskframe.operators.preprocessing import Preprocessor
from riskframe.operators.sampling import (
    SPLIT,
    sample_for_exploration,
    sample_log,
    split_by_hash,
    separate_train_test,
    undersample,
)
from riskframe.runtime import create_small_df
from riskframe.schema import MODEL, ROW_ID

_TREE_MODEL_NAME = "decision_tree"


def _sample_payments(log_df: DataFrame) -> DataFrame:
    return (
        sample_for_exploration(get_labelled_payments(log_df))
        if is_feature_table(log_df)
        else sample_log(log_df)
    )


def _counts_to_literals(counts: Mapping[str, int]) -> dict[str, Column]:
    return {name: F.lit(count).cast("bigint") for name, count in counts.items()}


@dataclass(frozen=True)
class OversampledTree:
    """A decision tree trained on oversampled fraud rows, with one row of metrics and the class counts per stage."""

    model: FraudModel
    quality: DataFrame
    stages: Mapping[str, ClassCounts]


def fit_oversampled_tree(log_df: DataFrame) -> OversampledTree:
    """Sample and split the log, then fit a tree, oversampling fraud only in the training set to avoid leakage."""
    sample_df = _sample_payments(log_df)
    train_df, test_df = separate_train_test(split_by_hash(sample_df))
    original_counts = ClassCounts.of(train_df)
    training_set = TrainingSet(oversample(train_df), Preprocessor.fit_plain(train_df))
    comparison = Holdout(training_set, test_df).compare(
        {_TREE_MODEL_NAME: UNWEIGHTED_TREE}
    )
    counts = {
        "train_frauds": original_counts.frauds,
        "train_non_frauds": original_counts.non_frauds,
        "drawn_frauds": training_set.counts.frauds,
    }
    return OversampledTree(
        comparison.models[_TREE_MODEL_NAME],
        comparison.quality.withColumns(_counts_to_literals(counts)),
        {
            "sample": ClassCounts.of(sample_df),
            "before_oversampling": original_counts,
            "after_oversampling": training_set.counts,
        },
    )


def measure_oversampling_leakage(log_df: DataFrame) -> DataFrame:
    """Deliberately oversample before splitting and count the test rows that also appear in the training set.

    The returned row demonstrates how these ``leaked_rows`` inflate the evaluation metrics.
    """
    sample_df = _sample_payments(log_df)
    sample_counts = ClassCounts.of(sample_df)
    oversampled_df = split_by_hash(oversample(sample_df), key=(ROW_ID, COPY_NO))
    holdout = Holdout.of_split(
        oversampled_df, lambda _: Preprocessor.fit_plain(sample_df)
    )

    is_test = F.col(SPLIT) == "test"
    membership_df = oversampled_df.groupBy(ROW_ID).agg(
        F.count_if(is_test).alias("tested"), F.bool_or(~is_test).alias("trained")
    )
    leaked_count = membership_df.filter("trained").agg(F.sum("tested")).first()[0] or 0

    counts = {
        "sample_frauds": sample_counts.frauds,
        "sample_non_frauds": sample_counts.non_frauds,
        "leaked_rows": leaked_count,
    }
    total_frauds = F.col("test_frauds") + holdout.training.counts.frauds
    return holdout.compare({_TREE_MODEL_NAME: UNWEIGHTED_TREE}).quality.withColumns(
        {**_counts_to_literals(counts), "drawn_frauds": total_frauds}
    )


def compare_imbalance_strategies(log_df: DataFrame) -> DataFrame:
    """Fit and evaluate a tree for each imbalance strategy (the ``remedy`` column) on the same train/test split."""
    holdout = Holdout.of_log(log_df)
    baseline = holdout.training
    trials = {
        baseline: {"none": UNWEIGHTED_TREE, "weighted": WEIGHTED_TREE},
        TrainingSet(undersample(baseline.rows), baseline.preprocessor): {
            "undersampled": UNWEIGHTED_TREE
        },
        TrainingSet(oversample(baseline.rows), baseline.preprocessor): {
            "oversampled": UNWEIGHTED_TREE
        },
    }
    counts_df = create_small_df(
        log_df.sparkSession,
        [
            (strategy, baseline.counts.frauds, dataset.counts.non_frauds)
            for dataset in trials
            for strategy in trials[dataset]
        ],
        f"{MODEL} string, train_frauds bigint, train_non_frauds bigint",
    )
    return (
        Comparison.of(fit_models(trials), holdout.test)
        .quality.join(counts_df, MODEL)
        .withColumnRenamed(MODEL, "remedy")
    )
