"""Ingest CSV exports and uploads into typed tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import exports, uploads
from riskframe.runtime import scratch_tables
from riskframe.schema import ROW_ID
from riskframe.sources.csv_files import parse_log_files
from riskframe.sources.demo import DEMO_ROWS, generate_demo_payments
from riskframe.sources.readers import read_lines, read_upload_files
from riskframe.sources.writers import write_csv, write_table, write_tables

DESTINATION = "destination"
QUARANTINE = "quarantine"


def _write_with_quarantine(
    parsed: DataFrame, is_valid: Column, table: str, path: str
) -> DataFrame:
    """Write valid lines to ``destination=<table>`` and invalid ones, with their raw text, to the quarantine partition.

    A single write parses every line once and commits it to exactly one of the two partitions.
    """
    routed = parsed.withColumns(
        {
            "line": F.when(~is_valid, F.col("line")),
            DESTINATION: F.when(is_valid, table).otherwise(QUARANTINE),
        }
    )
    return write_table(routed, path, partition_by=DESTINATION)


def load_exports(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load CSV exports of the payment log, or a Parquet table of their lines, and return each line with its status.

    Writes ``lines/destination=payments``, which the other jobs accept as a log, and
    ``lines/destination=quarantine``, which stores the raw text and status of each malformed line.
    """
    parsed = exports.parse_lines(read_lines(spark, source))
    return _write_with_quarantine(
        parsed, F.col(exports.STATUS) == exports.LOADED, "payments", f"{output}/lines"
    )


@scratch_tables()
def load_csv_log(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load standard CSV logs with any quoting and column order, and return each line with its status.

    Writes ``lines/destination=payments``, which the other jobs accept as a log, and ``lines/destination=quarantine``,
    which stores the raw text and status of each line with malformed quoting, a wrong field count or an invalid number.
    """
    parsed = parse_log_files(spark, source)
    return _write_with_quarantine(
        parsed, F.col(exports.STATUS) == exports.LOADED, "payments", f"{output}/lines"
    )


def _get_rejected_uploads(upload_files: DataFrame) -> DataFrame:
    return (
        uploads.validate_headers(upload_files)
        .filter(~F.col("accepted"))
        .drop("header", "accepted")
    )


def load_upload_records(
    upload_files: DataFrame, lines: DataFrame, output: str
) -> DataFrame:
    """Parse uploads with different schemas into one table of named string fields, and return that table.

    Writes ``lines/destination=records``, ``lines/destination=quarantine`` for lines with malformed quoting or
    extra fields, and ``refused_uploads`` with the missing columns of each rejected upload.
    """
    write_table(_get_rejected_uploads(upload_files), f"{output}/refused_uploads")
    parsed = uploads.parse_records(upload_files, lines)
    routed = _write_with_quarantine(
        parsed,
        F.col(uploads.STATUS) == uploads.STATUS_READ,
        "records",
        f"{output}/lines",
    )
    return routed.filter(F.col(DESTINATION) != QUARANTINE).drop(
        "line", uploads.STATUS, DESTINATION
    )


@scratch_tables()
def load_upload_files(
    spark: SparkSession, source: str, output: str, purpose: str = "train"
) -> DataFrame:
    """Load a directory of CSV uploads into one table of named string fields, using each file's own header."""
    return load_upload_records(*read_upload_files(spark, source, purpose), output)


@scratch_tables()
def inspect_files(
    spark: SparkSession, source: str, output: str, purpose: str = "train"
) -> DataFrame:
    """Profile a directory of CSV files and return ``columns``: each file's columns, types, size and fraud count.

    Also writes a ``preview`` of each accepted file, and ``refused_uploads`` with each rejected file's missing columns.
    """
    files, lines = read_upload_files(spark, source, purpose)

    def with_file_path(df: DataFrame) -> DataFrame:
        return (
            files.select(uploads.UPLOAD_ID, "file_path")
            .join(df, uploads.UPLOAD_ID)
            .drop(uploads.UPLOAD_ID)
        )

    tables = {
        "columns": with_file_path(uploads.describe_columns(files, lines)),
        "preview": with_file_path(uploads.preview_lines(files, lines).drop("line_id")),
        "refused_uploads": _get_rejected_uploads(files),
    }
    return write_tables(tables, output)["columns"]


def write_demo_upload(
    spark: SparkSession, output: str, rows: int = DEMO_ROWS
) -> DataFrame:
    """Write synthetic labelled payments as CSV to ``demo_upload``, as sample input for the other jobs."""
    payments = generate_demo_payments(spark, rows).drop(ROW_ID)
    write_csv(payments, f"{output}/demo_upload")
    return payments
