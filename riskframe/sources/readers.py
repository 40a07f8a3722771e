"""Read payment logs and uploads from Parquet tables and CSV files.

Malformed CSV records are never silently dropped. They are written to the ``quarantine`` location with their raw
text and rejection reason. If no quarantine location is given, the reader raises an error instead.
"""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.functions.text import markers_to_null
from riskframe.locations import is_parquet
from riskframe.operators.lookup import lookup_join
from riskframe.operators.running import add_prefix_sum
from riskframe.runtime import materialize, scratch_tables
from riskframe.schema import (
    LABELLED_COLUMNS,
    PAYMENT_COLUMNS,
    ROW_ID,
    TYPE,
    require_columns,
)
from riskframe.sources.csv_files import (
    parse_log_files,
    parse_upload_files,
    set_aside_rejected,
)
from riskframe.sources.demo import generate_demo_payments
from riskframe.sources.text_files import read_text_files


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def get_quarantine_path(output: str) -> str:
    """Return the path where a job quarantines malformed CSV records."""
    return f"{output}/quarantine"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table (a Parquet file or directory) from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_settings(spark: SparkSession, location: str) -> dict[str, Any]:
    """Read JSON settings written by ``write_settings``."""
    return json.loads(spark.read.text(location).first()[0])


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read ``line_id``, ``file_name`` and ``line`` from text files, or from a Parquet table of lines."""
    if is_parquet(spark, location):
        return spark.read.parquet(location)
    return spark.read.text(location).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_name",
        "value AS line",
    )


def read_payment_log(
    spark: SparkSession, location: str, quarantine: str | None = None
) -> DataFrame:
    """Read a payment log from a Parquet table, or from CSV files with any quoting and column order.

    If ``row_id`` is missing, it is derived from a hash of the payment columns, so samples and splits do not
    depend on how the input is partitioned.
    """
    if is_parquet(spark, location):
        payments = spark.read.parquet(location)
    else:
        with scratch_tables():
            payments = set_aside_rejected(
                materialize(parse_log_files(spark, location), outlive_block=True),
                quarantine,
            )
    if ROW_ID in payments.columns:
        return payments
    return require_columns(payments, PAYMENT_COLUMNS).withColumn(
        ROW_ID, F.xxhash64(*PAYMENT_COLUMNS)
    )


def read_upload(
    spark: SparkSession,
    location: str,
    quarantine: str | None = None,
    required: Sequence[str] = (),
    numbered: bool = False,
) -> DataFrame:
    """Read one upload from a Parquet table or CSV files, each of which must have the ``required`` columns.

    CSV fields are read as strings. Empty fields become null, as do markers such as ``NA`` in the ``type`` column.
    If ``numbered`` is set and ``row_id`` is missing, it is added as a zero-based row number across all files,
    ordered by path.
    """
    if is_parquet(spark, location):
        df = require_columns(spark.read.parquet(location), required)
        return (
            _add_parquet_row_numbers(df)
            if numbered and ROW_ID not in df.columns
            else df
        )

    with scratch_tables():
        records, column_names = parse_upload_files(spark, location, required)
        records = materialize(records, outlive_block=True)
    valid_records = set_aside_rejected(records, quarantine)
    columns = {name: F.col("cells")[index] for index, name in enumerate(column_names)}
    if TYPE in columns:
        columns[TYPE] = markers_to_null(columns[TYPE])
    if numbered and ROW_ID not in columns:
        valid_records = add_prefix_sum(records, "line_id", F.lit(1), "position").filter(
            F.isnotnull("cells")
        )
        columns[ROW_ID] = F.col("position")
    return require_columns(
        valid_records.select(*(column.alias(name) for name, column in columns.items())),
        required,
    )


def read_training_upload(
    spark: SparkSession,
    location: str | None = None,
    demo: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read the upload at ``location`` with row IDs. Without a location, use demo data if requested or raise."""
    if not (location or demo):
        raise InputError(
            "There is nothing to train on: give the location of an upload, or ask for the demo data."
        )
    if not location:
        return generate_demo_payments(spark)
    return read_upload(spark, location, quarantine, LABELLED_COLUMNS, numbered=True)


def read_upload_files(
    spark: SparkSession, location: str, purpose: str
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files with varying schemas into the file and line tables used by ``riskframe.operators.uploads``.

    Each file is one upload, with the header on its first line and one record per line.
    """
    files, lines = (
        df.withColumnRenamed("file_id", "upload_id")
        for df in read_text_files(spark, location)
    )
    return files.withColumn("purpose", F.lit(purpose)), lines.drop("line_no")


def _add_parquet_row_numbers(df: DataFrame) -> DataFrame:
    """Add ``row_id`` as the row's index in its Parquet file plus the row count of all preceding files."""
    indexed = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias(ROW_ID),
    )
    file_offset = F.sum("count").over(Window.orderBy("_file")) - F.col("count")
    offsets = materialize(
        indexed.groupBy("_file").count().select("_file", file_offset.alias("_before"))
    )
    numbered = lookup_join(indexed, offsets, "_file").withColumn(
        ROW_ID, F.col(ROW_ID) + F.col("_before")
    )
    return numbered.drop("_file", "_before")
