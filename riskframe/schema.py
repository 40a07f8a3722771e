"""Column names and schemas for the payment data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from riskframe.errors import MissingColumnsError

ROW_ID = "row_id"
TYPE = "type"
LABEL = "isFraud"
MODEL = "model"
PROBABILITY = "fraud_probability"
PREDICTION = "fraud_prediction"

# The payment system spells "Org" and "Orig" inconsistently; the names follow its exports.
MONEY_COLUMNS = (
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
)
ACCOUNT_COLUMNS = ("nameOrig", "nameDest")
INPUT_COLUMNS = (TYPE, *MONEY_COLUMNS)
LABELLED_COLUMNS = (*INPUT_COLUMNS, LABEL)

# The nine model features, in feature vector order.
DIFFERENCE_FEATURES = ("balanceOrig_diff", "balanceDest_diff")
FLAG_FEATURES = ("is_zero_balance", "is_large_amount")
MONEY_FEATURES = (*MONEY_COLUMNS, *DIFFERENCE_FEATURES)
FEATURES = (*MONEY_FEATURES, *FLAG_FEATURES)

# Payment types defined by the source system.
PAYMENT_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")

# Fraud is predicted strictly above a threshold; the lowered one accepts more false positives for higher recall.
DEFAULT_THRESHOLD = 0.5
LOWERED_THRESHOLD = 0.3

PAYMENT_SCHEMA = StructType(
    [
        StructField("step", IntegerType()),
        StructField(TYPE, StringType()),
        StructField("amount", DoubleType()),
        StructField("nameOrig", StringType()),
        StructField("oldbalanceOrg", DoubleType()),
        StructField("newbalanceOrig", DoubleType()),
        StructField("nameDest", StringType()),
        StructField("oldbalanceDest", DoubleType()),
        StructField("newbalanceDest", DoubleType()),
        StructField(LABEL, IntegerType()),
        StructField("isFlaggedFraud", IntegerType()),
    ]
)
PAYMENT_COLUMNS = tuple(PAYMENT_SCHEMA.names)

LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line", StringType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("event_time", TimestampType()),
        StructField("arrived_at", TimestampType()),
        *(
            field
            for field in PAYMENT_SCHEMA
            if field.name not in ("step", "isFlaggedFraud")
        ),
    ]
)


def quoted_column_names(df: DataFrame) -> list[str]:
    """Return backtick-quoted column names, so dots in uploaded names are not parsed as nested field access."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns missing from ``df``, in the order given. Names must match exactly."""
    existing_columns = set(df.columns)
    return [name for name in required if name not in existing_columns]


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnsError`` listing every missing required column."""
    if missing := missing_columns(df, required):
        raise MissingColumnsError(missing)
    return df
