"""Bulk parsing of uploaded CSV files, each with its own header.

``uploads`` has one row per file, with ``upload_id``, ``file_name``, ``purpose`` and ``header_line``.
``lines`` has the files' data lines, with ``line_id``, ``upload_id`` and ``line``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.barriers import with_pushdown_barrier
from riskframe.functions.numbers import parse_decimal
from riskframe.functions.text import csv_fields, markers_to_null, strip_bom
from riskframe.operators.cleaning import count_labels, validate_label_counts
from riskframe.operators.exports import type_inference_aggs
from riskframe.operators.lookup import lookup_join
from riskframe.schema import INPUT_COLUMNS, LABEL, LABELLED_COLUMNS

UPLOAD_ID = "upload_id"
STATUS = "status"
STATUS_READ = "read"

# Preview line limits for training uploads and all other uploads.
TRAINING_PREVIEW_LINES = 50
OTHER_PREVIEW_LINES = 100


def _is_training_upload() -> Column:
    return F.col("purpose") == "train"


def validate_headers(uploads: DataFrame) -> DataFrame:
    """Add the parsed ``header``, any ``missing_columns`` required for the upload's purpose, and ``accepted``."""
    line = strip_bom(F.col("header_line"))
    column_names = F.coalesce(F.when(line != "", csv_fields(line)), F.array())
    required = F.when(_is_training_upload(), F.lit(list(LABELLED_COLUMNS))).otherwise(
        F.lit(list(INPUT_COLUMNS))
    )
    return (
        uploads.withColumn("header", column_names)
        .withColumn(
            "missing_columns", F.array_join(F.array_except(required, "header"), ", ")
        )
        .withColumn("accepted", F.col("missing_columns") == "")
    )


def record_status() -> Column:
    """Return a record's parse status from its ``fields`` and header ``width``. Short records are valid."""
    return (
        F.when(F.col("fields").isNull(), "broken_quoting")
        .when(F.size("fields") > F.col("width"), "surplus_fields")
        .otherwise(STATUS_READ)
    )


def _parse_csv_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", csv_fields(F.col("line"))).withColumn(
        STATUS, with_pushdown_barrier(record_status())
    )


def _header_index(name: str) -> Column:
    return F.array_position("header", name).cast("int") - 1


def parse_records(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse each non-empty line of an accepted upload into ``status`` and string input and label columns.

    The status is 'read', 'broken_quoting' or 'surplus_fields'; only 'read' lines have values. A field is null if
    it is missing, empty or a null marker such as ``NA``. Duplicate column names resolve to the first occurrence.
    """
    positions = F.array(*map(_header_index, LABELLED_COLUMNS))
    accepted = validate_headers(uploads).filter("accepted")
    header_info = accepted.select(
        UPLOAD_ID, F.size("header").alias("width"), positions.alias("positions")
    )
    joined = lookup_join(lines.filter(F.col("line") != ""), header_info, UPLOAD_ID)

    field_cols = (
        F.when(
            F.col(STATUS) == STATUS_READ,
            markers_to_null(F.get("fields", F.col("positions")[i])),
        ).alias(name)
        for i, name in enumerate(LABELLED_COLUMNS)
    )
    return _parse_csv_fields(joined).select(
        "line_id", UPLOAD_ID, "line", STATUS, *field_cols
    )


def _parse_valid_records(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    return (
        parse_records(uploads, lines)
        .filter(F.col(STATUS) == STATUS_READ)
        .drop("line", STATUS)
    )


def get_scoring_records(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the IDs and input columns of the valid records in accepted non-training uploads."""
    return _parse_valid_records(uploads.filter(~_is_training_upload()), lines).drop(
        LABEL
    )


def _join_training_totals(uploads: DataFrame, totals: DataFrame) -> DataFrame:
    """Return every accepted training upload with its source and totals, which are 0 if it has no records."""
    accepted = validate_headers(uploads.filter(_is_training_upload())).filter(
        "accepted"
    )
    return (
        accepted.select(UPLOAD_ID, F.col("file_name").alias("source"))
        .join(totals, UPLOAD_ID, "left")
        .fillna(0)
    )


def summarize_training_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the source, record count and label sum of each accepted training upload."""
    records = _parse_valid_records(uploads.filter(_is_training_upload()), lines)
    label_sum = F.round(F.sum(parse_decimal(F.col(LABEL))), 6)
    totals = records.groupBy(UPLOAD_ID).agg(
        F.count("*").alias("n_rows"), label_sum.alias("fraud_rows")
    )
    return _join_training_totals(uploads, totals).withColumn(
        "fraud_rows", F.col("fraud_rows").try_cast("bigint")
    )


def validate_training_labels(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each accepted training upload's labels and check whether they allow training and stratification."""
    counts = count_labels(
        _parse_valid_records(uploads.filter(_is_training_upload()), lines), [UPLOAD_ID]
    )
    return validate_label_counts(_join_training_totals(uploads, counts))


def describe_columns(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Profile each column of every upload, accepted or not, in one pass over the lines.

    Each row has the column's non-null count, first non-null value and narrowest compatible type. It also includes
    the upload's record and malformed line counts and, for accepted training uploads, the label sum.
    """
    validated = validate_headers(uploads)
    header_info = validated.select(
        UPLOAD_ID,
        F.size("header").alias("width"),
        _header_index(LABEL).alias("label_position"),
    )
    parsed = _parse_csv_fields(
        lookup_join(lines.filter(F.col("line") != ""), header_info, UPLOAD_ID)
    )

    # Every valid record yields a row at position 0; a malformed line yields one row with a null position.
    fields = F.posexplode_outer(
        F.when(F.col(STATUS) == STATUS_READ, F.col("fields"))
    ).alias("position", "cell")
    cell = F.col("cell")
    position = F.col("position")
    upload_window = Window.partitionBy(UPLOAD_ID)
    cells = parsed.select(UPLOAD_ID, "line_id", "label_position", fields).withColumn(
        "cell", markers_to_null(cell)
    )
    column_stats = cells.groupBy(UPLOAD_ID, "position").agg(
        *type_inference_aggs(cell),
        F.min_by(cell, F.when(cell.isNotNull(), F.col("line_id"))).alias("first_value"),
        F.count("*").alias("n_cells"),
        F.sum(F.when(position == F.col("label_position"), parse_decimal(cell))).alias(
            "labels"
        ),
    )

    def sum_per_upload(value: Column) -> Column:
        return F.zeroifnull(F.sum(value).over(upload_window))

    columns = validated.select(
        UPLOAD_ID,
        "purpose",
        "accepted",
        F.posexplode("header").alias("position", "column_name"),
    )
    label_sum = F.round(sum_per_upload(F.col("labels")), 6).try_cast("bigint")
    profile = columns.join(column_stats, [UPLOAD_ID, "position"], "full").select(
        UPLOAD_ID,
        (position + 1).alias("column_no"),
        "column_name",
        "accepted",
        sum_per_upload(F.when(position == 0, F.col("n_cells"))).alias("n_rows"),
        sum_per_upload(F.when(position.isNull(), F.col("n_cells"))).alias("bad_lines"),
        F.when(F.col("accepted") & _is_training_upload(), label_sum).alias(
            "fraud_rows"
        ),
        F.zeroifnull("n_values").alias("n_values"),
        "first_value",
        F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"),
    )
    return profile.filter(F.isnotnull("column_name"))


def preview_lines(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the first non-empty lines of each accepted upload, with line numbers."""
    # Spark applies a constant limit on `row_number` both before and after the shuffle, so filter on the larger
    # limit first: each task then shuffles at most that many lines per upload, regardless of upload size.
    line_no = F.row_number().over(Window.partitionBy(UPLOAD_ID).orderBy("line_id"))
    numbered = lines.filter(F.col("line") != "").withColumn("line_no", line_no)
    head_lines = numbered.filter(
        F.col("line_no") <= max(TRAINING_PREVIEW_LINES, OTHER_PREVIEW_LINES)
    )

    line_limit = F.when(_is_training_upload(), TRAINING_PREVIEW_LINES).otherwise(
        OTHER_PREVIEW_LINES
    )
    upload_limits = (
        validate_headers(uploads)
        .filter("accepted")
        .select(UPLOAD_ID, line_limit.alias("length"))
    )
    preview = head_lines.join(upload_limits, UPLOAD_ID).filter(
        F.col("line_no") <= F.col("length")
    )
    return preview.select(UPLOAD_ID, "line_no", "line_id", "line")
