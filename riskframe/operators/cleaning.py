"""Clean the payment log and coerce an upload's string columns to numeric types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskframe.functions.labels import truncate_label
from riskframe.functions.numbers import finite_or_null, parse_decimal
from riskframe.schema import (
    ACCOUNT_COLUMNS,
    FEATURES,
    LABEL,
    LABELLED_COLUMNS,
    MONEY_COLUMNS,
    PAYMENT_COLUMNS,
    ROW_ID,
    TYPE,
    missing_columns,
    require_columns,
)


def is_complete() -> Column:
    """Return a predicate that is true if a payment has no null or NaN values. Empty strings count as present."""
    checks = [f"{name} IS NOT NULL" for name in PAYMENT_COLUMNS] + [
        f"NOT isnan({name})" for name in MONEY_COLUMNS
    ]
    return F.expr(" AND ".join(checks))


def distinct_payments(log: DataFrame) -> DataFrame:
    """Drop incomplete payments and deduplicate the rest, keeping the lowest ``row_id``.

    Uses an aggregation rather than a window so that partial aggregation removes duplicates before the
    shuffle. Even a heavily duplicated payment then shuffles only one row per task.
    """
    require_columns(log, (ROW_ID, *PAYMENT_COLUMNS))
    deduplicated_df = (
        log.filter(is_complete())
        .groupBy(*PAYMENT_COLUMNS)
        .agg(F.min(ROW_ID).alias(ROW_ID))
    )
    return deduplicated_df.select(ROW_ID, *PAYMENT_COLUMNS)


def clean_payments(log: DataFrame) -> DataFrame:
    """Remove incomplete and duplicate payments, then drop the account columns needed for deduplication."""
    return distinct_payments(log).drop(*ACCOUNT_COLUMNS)


def is_feature_table(log: DataFrame) -> bool:
    """Return whether ``log`` is an already cleaned feature table: it has all features but lacks account columns."""
    return bool(missing_columns(log, ACCOUNT_COLUMNS)) and not missing_columns(
        log, FEATURES
    )


def get_labelled_payments(log: DataFrame) -> DataFrame:
    """Return the row ID, inputs and label of the clean payments in a raw log or feature table.

    A feature table is not deduplicated again: without the account columns, distinct payments would look identical.
    """
    columns = (ROW_ID, *LABELLED_COLUMNS)
    if is_feature_table(log):
        return require_columns(log, columns).select(*columns).dropna()
    return clean_payments(log).select(*columns)


def audit_cleaning(log: DataFrame) -> DataFrame:
    """Count the raw, incomplete, duplicate and clean rows in each class."""
    occurrences = F.col("count")
    payment_counts_df = (
        log.groupBy(*PAYMENT_COLUMNS).count().withColumn("complete", is_complete())
    )
    return payment_counts_df.groupBy(LABEL).agg(
        F.sum(occurrences).alias("raw_rows"),
        F.sum(F.when(F.col("complete"), 0).otherwise(occurrences)).alias(
            "incomplete_rows"
        ),
        F.sum(F.when(F.col("complete"), occurrences - 1).otherwise(0)).alias(
            "repeated_rows"
        ),
        F.count_if("complete").alias("clean_rows"),
    )


def coerce_to_double(rows: DataFrame, name: str) -> Column:
    """Coerce a string or numeric column to double; unparseable and non-finite values become null."""
    if isinstance(rows.schema[name].dataType, StringType):
        return parse_decimal(F.col(name))
    return finite_or_null(F.col(name).cast("double"))


def coerce_money_columns(rows: DataFrame) -> DataFrame:
    """Coerce the five money columns to double. Invalid values become null instead of raising an error."""
    require_columns(rows, MONEY_COLUMNS)
    return rows.withColumns(
        {name: coerce_to_double(rows, name) for name in MONEY_COLUMNS}
    )


def coerce_labelled_upload(upload: DataFrame) -> DataFrame:
    """Return the row ID, typed inputs and binary label of the uploaded rows that have a valid label."""
    require_columns(upload, (ROW_ID, *LABELLED_COLUMNS))
    label = truncate_label(coerce_to_double(upload, LABEL))
    typed_df = coerce_money_columns(upload).withColumns(
        {TYPE: F.col(TYPE).cast("string"), LABEL: label}
    )
    return typed_df.filter(F.col(LABEL).isNotNull()).select(ROW_ID, *LABELLED_COLUMNS)


def count_labels(upload: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Count an upload's missing, non-fraud, fraud and other labels, optionally grouped by ``group_keys``."""
    labels_df = require_columns(upload, [LABEL]).select(
        *group_keys, coerce_to_double(upload, LABEL).alias("number")
    )
    parsed_value = F.col("number")
    label = truncate_label(F.col("number"))
    return labels_df.groupBy(*group_keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if(parsed_value.isNull()).alias("unlabelled"),
        F.count_if(label == 0).alias("non_frauds"),
        F.count_if(label == 1).alias("frauds"),
        F.count_if(parsed_value.isNotNull() & label.isNull()).alias("other_labels"),
    )


def validate_label_counts(counts_df: DataFrame) -> DataFrame:
    """Add the minority class size and flags for whether training and a stratified split are possible."""
    min_size = F.least("frauds", "non_frauds")
    return counts_df.withColumns(
        {
            "smallest_class": min_size,
            "can_train": min_size >= 1,
            "can_stratify": min_size >= 2,
        }
    )
