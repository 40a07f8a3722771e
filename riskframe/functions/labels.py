"""Column expressions for fraud labels and predictions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.numbers import sql_double
from riskframe.schema import LABEL

CLASSES = (0, 1)


def is_fraud() -> Column:
    """Return true for fraud, false for non-fraud and null for unlabelled rows."""
    return F.expr(f"{LABEL} = 1")


def lookup_by_class(values_by_class: Mapping[int, float | None]) -> Column:
    """Look up the value for a row's class; null if the class has none."""
    when_clauses = " ".join(
        f"WHEN {label} THEN {sql_double(values_by_class.get(label))}"
        for label in CLASSES
    )
    return F.expr(f"CASE {LABEL} {when_clauses} END")


def truncate_label(number: Column) -> Column:
    """Truncate a number toward zero; null unless the result is 0 or 1."""
    # Each class equals its array index, so the lookup doubles as a range check and parses `number` only once.
    return F.get(F.lit(list(CLASSES)), number.try_cast("int"))


def predict_label(probability: Column, threshold: Column | float) -> Column:
    """Predict fraud (1) strictly above the threshold, otherwise 0; null if the probability is null."""
    return (probability > threshold).cast("int")
