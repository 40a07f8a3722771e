"""Queries that ingest CSV exports and uploads."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs.ingestion import load_exports, load_upload_records
from riskframe.operators.exports import infer_column_types
from riskframe.operators.uploads import (
    validate_headers,
    preview_lines,
    summarize_training_uploads,
    validate_training_labels,
)
from riskframe.plans.inputs import read_uploads_and_lines
from riskframe.runtime import new_run_dir
from riskframe.schema import PAYMENT_COLUMNS
from riskframe.sources.readers import read_table, get_table_path


def load_transaction_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the log's CSV exports into a typed table, quarantine malformed lines and return each line's status."""
    lines_df = load_exports(
        spark, get_table_path(data_dir, "log_lines"), output or new_run_dir(spark)
    )
    return lines_df.select("line_id", "file_name", "status", *PAYMENT_COLUMNS)


def infer_log_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types from all its values to detect schema mismatches."""
    return infer_column_types(read_table(spark, data_dir, "log_lines"))


def validate_upload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload's header against the columns required for its purpose and report any missing."""
    validated_df = validate_headers(read_table(spark, data_dir, "uploads"))
    return validated_df.select("upload_id", "purpose", "missing_columns", "accepted")


def load_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all accepted uploads into one table of string columns, quarantining unparseable input."""
    return load_upload_records(
        *read_uploads_and_lines(spark, data_dir), output or new_run_dir(spark)
    )


def upload_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted training upload's source, record count and fraud count."""
    return summarize_training_uploads(*read_uploads_and_lines(spark, data_dir))


def check_labels_per_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each accepted training upload has enough rows per class for training and a stratified split."""
    return validate_training_labels(*read_uploads_and_lines(spark, data_dir))


def upload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each accepted upload: the first 50 lines for training uploads, otherwise the first 100."""
    return preview_lines(*read_uploads_and_lines(spark, data_dir))
