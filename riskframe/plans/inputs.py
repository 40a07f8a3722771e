"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.cleaning import clean_payments
from riskframe.runtime import materialize
from riskframe.sources.readers import read_table


def read_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw payment log."""
    return read_table(spark, data_dir, "payment_log")


def read_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment log and drop incomplete and duplicate rows, for single-pass queries."""
    return clean_payments(read_raw_log(spark, data_dir))


def materialize_clean_log(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the given columns of the cleaned log to avoid recomputing it in multi-pass queries."""
    return materialize(read_clean_log(spark, data_dir).select(*columns))


def read_uploads_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the uploaded files' headers and data lines."""
    return read_table(spark, data_dir, "uploads"), read_table(
        spark, data_dir, "upload_lines"
    )
