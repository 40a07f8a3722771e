"""Deterministic queries that sample, split and rebalance the cleaned log."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import sampling
from riskframe.operators.balancing import COPY_NO, oversample
from riskframe.plans.inputs import read_clean_log, read_raw_log, materialize_clean_log
from riskframe.schema import LABEL, LABELLED_COLUMNS, ROW_ID


def exploration_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the log for charts and quick training: all fraud rows, plus 1% of non-fraud rows (at most 30,000)."""
    return sampling.sample_log(read_raw_log(spark, data_dir))


def undersample_non_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the class imbalance by keeping all fraud rows and 5% of non-fraud rows."""
    return sampling.undersample(read_clean_log(spark, data_dir))


def oversample_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes by replicating fraud rows to approximately match the non-fraud count."""
    oversampled_df = oversample(
        materialize_clean_log(spark, data_dir, ROW_ID, *LABELLED_COLUMNS)
    )
    return oversampled_df.select(ROW_ID, COPY_NO, *LABELLED_COLUMNS)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by hash into about 80% training and 20% test rows; assignments stay stable as the log grows."""
    return sampling.split_by_hash(read_clean_log(spark, data_dir).select(ROW_ID, LABEL))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a stratified train/test split with exactly 20% of each class in the test set."""
    return sampling.split_stratified(
        read_clean_log(spark, data_dir).select(ROW_ID, LABEL)
    )


def sampling_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and class balance after cleaning, each sampling method and the train/test split."""
    return sampling.summarize_sampling_stages(read_clean_log(spark, data_dir))
