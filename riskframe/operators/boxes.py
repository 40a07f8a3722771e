"""Exact box-plot statistics per class."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.labels import CLASSES, lookup_by_class
from riskframe.operators.quantiles import exact_quantiles
from riskframe.schema import LABEL

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The outlier bounds (Tukey's fences) are this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def _compute_class_quartiles(rows: DataFrame, column: str) -> dict[int, list[float]]:
    values_by_class = {
        label: F.when(F.col(LABEL) == label, F.col(column)) for label in CLASSES
    }
    return exact_quantiles(rows, values_by_class, list(QUARTILES.values()))


def _outlier_bounds(quartiles: Mapping[int, Sequence[float]]) -> tuple[Column, Column]:
    return (
        lookup_by_class(
            {
                label: q1 - IQR_MULTIPLIER * (q3 - q1)
                for label, (q1, _, q3) in quartiles.items()
            }
        ),
        lookup_by_class(
            {
                label: q3 + IQR_MULTIPLIER * (q3 - q1)
                for label, (q1, _, q3) in quartiles.items()
            }
        ),
    )


def box_statistics(rows: DataFrame, column: str) -> DataFrame:
    """Return each class's quartiles, whiskers (min and max within the outlier bounds) and outlier count."""
    quartiles = _compute_class_quartiles(rows, column)
    value = F.col(column)
    in_bounds = value.between(*_outlier_bounds(quartiles))
    return rows.groupBy(LABEL).agg(
        F.count(value).alias("n_rows"),
        *(
            lookup_by_class(
                {label: values[index] for label, values in quartiles.items()}
            ).alias(name)
            for index, name in enumerate(QUARTILES)
        ),
        F.min(F.when(in_bounds, value)).alias("whisker_low"),
        F.max(F.when(in_bounds, value)).alias("whisker_high"),
        F.count_if(~in_bounds).alias("outliers"),
    )


def find_iqr_outliers(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows strictly outside their class's outlier bounds, with ``side`` set to 'low' or 'high'."""
    lower, upper = _outlier_bounds(_compute_class_quartiles(rows, column))
    value = F.col(column)
    return rows.filter(~value.between(lower, upper)).withColumn(
        "side", F.when(value < lower, "low").otherwise("high")
    )
