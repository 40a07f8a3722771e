"""Scoring with scorecards: logistic regression models stored as one table row each."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.functions.barriers import with_pushdown_barrier
from riskframe.functions.features import derived_features
from riskframe.functions.labels import predict_label, is_fraud
from riskframe.functions.measures import class_metrics
from riskframe.functions.numbers import sigmoid
from riskframe.operators.cleaning import coerce_to_double
from riskframe.runtime import checkpoint, materialize
from riskframe.schema import (
    FEATURES,
    INPUT_COLUMNS,
    LABEL,
    MONEY_COLUMNS,
    MONEY_FEATURES,
    PAYMENT_TYPES,
    PREDICTION,
    PROBABILITY,
    TYPE,
    require_columns,
)

# Each scorecard adds an expression to the query plan, and Spark's codegen can only compile so many at once.
SCORECARDS_PER_PASS = 16


@dataclass(frozen=True)
class Scorecard:
    """A logistic regression model over unscaled features and payment type, with fill values for missing inputs."""

    model_id: int
    model_name: str
    threshold: float
    large_cut: float
    intercept: float
    fills: Mapping[str, float | str]
    feature_weights: Mapping[str, float]
    type_weights: Mapping[str, float]

    @classmethod
    def from_row(cls, row: Row) -> "Scorecard":
        """Build a scorecard from a row of the scorecard table."""
        return cls(
            *(
                row[name]
                for name in (
                    "model_id",
                    "model_name",
                    "threshold",
                    "large_cut",
                    "intercept",
                )
            ),
            fills={name: row[f"fill_{name}"] for name in (TYPE, *MONEY_FEATURES)},
            feature_weights={name: row[f"w_{name}"] for name in FEATURES},
            type_weights={name: row[f"w_{name.lower()}"] for name in PAYMENT_TYPES},
        )

    @classmethod
    def newest(cls, scorecards: DataFrame) -> "Scorecard":
        """Load the scorecard with the highest ``model_id``."""
        row = scorecards.orderBy(F.desc("model_id")).first()
        if row is None:
            raise InputError("The scorecard table is empty.")
        return cls.from_row(row)

    def probability(self) -> Column:
        """Return the fraud probability expression. Monetary columns must be finite or null."""
        features = {name: F.col(name) for name in INPUT_COLUMNS} | derived_features(
            self.large_cut
        )
        features |= {
            name: F.coalesce(features[name], F.lit(fill_value))
            for name, fill_value in self.fills.items()
        }
        type_terms = (
            F.when(features[TYPE] == name, weight)
            for name, weight in self.type_weights.items()
        )
        feature_terms = (
            features[name] * weight for name, weight in self.feature_weights.items()
        )
        return sigmoid(
            sum(feature_terms, F.lit(self.intercept))
            + F.coalesce(*type_terms, F.lit(0.0))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``fraud_prediction`` and ``fraud_probability`` to a batch or stream. Monetary columns may be strings."""
        df = require_columns(df, INPUT_COLUMNS).drop(PREDICTION, PROBABILITY)
        numeric_cols = (
            coerce_to_double(df, name).alias(name) for name in MONEY_COLUMNS
        )
        inputs = df.select(F.struct("*").alias("source"), TYPE, *numeric_cols)
        return inputs.withColumn(
            PROBABILITY, with_pushdown_barrier(self.probability())
        ).select(
            "source.*",
            predict_label(F.col(PROBABILITY), self.threshold).alias(PREDICTION),
            PROBABILITY,
        )


def backtest(
    payments: DataFrame, scorecards: DataFrame, per_pass: int = SCORECARDS_PER_PASS
) -> DataFrame:
    """Compute each scorecard's confusion counts and metrics on clean payments, ``per_pass`` scorecards per scan."""
    head_rows = scorecards.take(per_pass + 1)
    if len(head_rows) <= per_pass:
        return _count_outcomes(payments, head_rows)
    materialized = materialize(payments)
    scorecard_iter = scorecards.toLocalIterator()
    results = []
    while batch := list(islice(scorecard_iter, per_pass)):
        results.append(checkpoint(_count_outcomes(materialized, batch)))
    return reduce(DataFrame.union, results)


def _count_outcomes(payments: DataFrame, scorecards: Sequence[Row]) -> DataFrame:
    models = [Scorecard.from_row(row) for row in scorecards]
    flags = {
        f"flagged_{i}": model.probability() > model.threshold
        for i, model in enumerate(models)
    }
    fraud = is_fraud()
    outcomes = [
        F.struct(
            F.lit(model.model_id),
            F.lit(model.model_name),
            F.count_if(fraud & flagged),
            F.count_if(~fraud & flagged),
            F.count_if(fraud & ~flagged),
            F.count_if(~fraud & ~flagged),
        )
        for model, flagged in zip(models, map(F.col, flags))
    ]
    schema = "array<struct<model_id bigint, model_name string, tp bigint, fp bigint, fn bigint, tn bigint>>"
    counts = (
        payments.withColumns(flags)
        .select(LABEL, *flags)
        .agg(F.array(*outcomes).cast(schema).alias("cards"))
    )
    return counts.select(F.inline("cards")).withColumns(class_metrics())
