"""Queries that clean the payment log and the training upload, and audit the dropped rows."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.cleaning import (
    audit_cleaning,
    clean_payments,
    coerce_labelled_upload,
    count_labels,
    validate_label_counts,
)
from riskframe.plans.inputs import read_raw_log
from riskframe.sources.readers import read_table


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete and duplicate payments from the log, then drop the account name columns."""
    return clean_payments(read_raw_log(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by cleaning, by class and reason, so that dropped fraud rows are visible."""
    return audit_cleaning(read_raw_log(spark, data_dir))


def coerce_upload_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the training upload's fields to numbers and a 0/1 label, dropping rows without a valid label."""
    return coerce_labelled_upload(read_table(spark, data_dir, "training_rows"))


def check_upload_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the training upload has both classes, and enough rows of each for a stratified split."""
    return validate_label_counts(
        count_labels(read_table(spark, data_dir, "training_rows"))
    )
