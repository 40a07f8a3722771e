"""Preprocessing from raw rows to feature vectors, as a single object fitted on training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.features import (
    RECONCILIATION_FEATURES,
    formulas_to_columns,
    build_feature_formulas,
)
from riskframe.operators.cleaning import coerce_to_double
from riskframe.operators.encoding import (
    POSITION,
    Numbering,
    indicators,
    most_frequent_type,
    count_by_type,
)
from riskframe.operators.features import (
    fill_nulls,
    fit_medians,
    fit_scaling,
    mean_amount,
    scale,
)
from riskframe.runtime import run_concurrently, create_small_df
from riskframe.schema import (
    FEATURES,
    INPUT_COLUMNS,
    MONEY_COLUMNS,
    TYPE,
    require_columns,
)

# Internal columns, prefixed to avoid collisions with input columns.
SLOTS = "_slots"
_SOURCE_ROW = "_source_row"


@dataclass(frozen=True)
class Preprocessor:
    """Fitted parameters that transform raw rows into feature vectors. Each row is transformed independently.

    A vector holds the numeric features followed by one indicator per entry in ``types``, at any cardinality.
    """

    mean_amount: float | None
    fills: Mapping[str, float | str | None] = field(default_factory=dict)
    scaling: Mapping[str, Sequence[float]] = field(default_factory=dict)
    types: Numbering = Numbering()
    reconcile: bool = False

    @classmethod
    def fit_plain(cls, train_df: DataFrame) -> "Preprocessor":
        """Fit only the mean amount. The nine features are used without imputation or scaling."""
        return cls(mean_amount(train_df))

    @classmethod
    def fit_full(cls, train_df: DataFrame, reconcile: bool = False) -> "Preprocessor":
        """Fit the mean amount, imputation, scaling and type encoding, so every vector is complete and standardized.

        ``train_df`` must have numeric money columns. ``reconcile`` adds the reconciliation features.
        """
        fit_tasks = {
            "numbers": partial(cls._fit_numbers, train_df, reconcile),
            "types": partial(Numbering.by_name, count_by_type(train_df)),
            "mode": partial(most_frequent_type, train_df),
        }
        numeric, types, mode = run_concurrently(
            train_df.sparkSession, fit_tasks
        ).values()
        return (
            replace(numeric, fills={**numeric.fills, TYPE: mode}, types=types)
            if types.size
            else numeric
        )

    @classmethod
    def _fit_numbers(cls, train_df: DataFrame, reconcile: bool) -> "Preprocessor":
        base = cls(mean_amount(train_df), reconcile=reconcile)
        derived = base._derive(train_df)
        medians = fit_medians(derived, base.numeric_features)
        return replace(
            base,
            fills=medians,
            scaling=fit_scaling(fill_nulls(derived, medians), base.numeric_features),
        )

    @cached_property
    def numeric_features(self) -> list[str]:
        return [*FEATURES, *(RECONCILIATION_FEATURES if self.reconcile else ())]

    @property
    def inputs(self) -> tuple[str, ...]:
        """The required input columns."""
        return INPUT_COLUMNS if self.types.size else MONEY_COLUMNS

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return len(self.numeric_features) + self.types.size

    def _derive(self, df: DataFrame) -> DataFrame:
        for formulas in build_feature_formulas(self.mean_amount, self.reconcile):
            df = df.withColumns(formulas_to_columns(formulas))
        return df

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the feature vector in sparse form: numeric features in ``SLOTS`` and the one-hot index in ``POSITION``.

        ``SLOTS`` is null if a missing value has no fill value, and ``POSITION`` is null if no indicator is set.
        Money columns may be strings.
        """
        df = require_columns(df, self.inputs).drop(SLOTS, POSITION)
        type_col = F.col(TYPE) if self.types.size else F.lit(None)
        cols = [
            *(coerce_to_double(df, name).alias(name) for name in MONEY_COLUMNS),
            type_col.cast("string").alias(TYPE),
        ]
        typed = df.select(F.struct("*").alias(_SOURCE_ROW), *cols)
        prepared = self.types.locate(
            scale(fill_nulls(self._derive(typed), self.fills), self.scaling)
        )
        is_complete = F.expr(
            " AND ".join(f"{name} IS NOT NULL" for name in MONEY_COLUMNS)
        )
        slots = F.when(
            is_complete, F.array(*self.numeric_features).cast("array<double>")
        )
        return prepared.select(f"{_SOURCE_ROW}.*", slots.alias(SLOTS), POSITION)

    def transform(self, df: DataFrame, output: str = "features") -> DataFrame:
        """Add the feature vector as a dense array, which is null wherever ``prepare`` returns null ``SLOTS``."""
        dense_features = F.concat(SLOTS, indicators(F.col(POSITION), self.types.size))
        return (
            self.prepare(df.drop(output))
            .withColumn(output, dense_features)
            .drop(SLOTS, POSITION)
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature vector slot with its fitted parameters."""
        numeric = [
            (slot, name, self.fills.get(name), *self.scaling.get(name, (None, None)))
            for slot, name in enumerate(self.numeric_features)
        ]
        categorical = self.types.as_table(spark).select(
            (F.col(POSITION) + len(numeric)).alias("slot"),
            F.concat(F.lit(f"{TYPE}="), TYPE).alias("name"),
            (F.col(TYPE) == F.lit(self.fills.get(TYPE))).alias("is_mode"),
        )
        numeric = create_small_df(
            spark,
            numeric,
            "slot int, name string, fill double, center double, scale double",
        )
        return numeric.unionByName(categorical, allowMissingColumns=True)
