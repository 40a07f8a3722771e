"""Feature derivation, imputation and scaling.

Each step overwrites its output columns, so it can be reapplied to its own result. Steps that fit statistics
scan their input more than once, so materialize inputs that are expensive to compute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.features import balance_features, derived_features
from riskframe.functions.numbers import is_constant, sql_double, stable_mean
from riskframe.operators.encoding import Numbering, most_frequent_type
from riskframe.operators.quantiles import exact_quantiles
from riskframe.runtime import cached
from riskframe.schema import MONEY_FEATURES, TYPE


def mean_amount(df: DataFrame) -> float | None:
    """Return the mean of the non-null amounts."""
    return df.agg(stable_mean("amount")).first()[0]


def add_features(df: DataFrame, train_df: DataFrame | None = None) -> DataFrame:
    """Add the four derived features. The large-amount threshold is the mean of ``train_df`` (default: ``df``)."""
    return df.withColumns(
        derived_features(mean_amount(df if train_df is None else train_df))
    )


def sum_amounts_by_type(clean_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the count and the sum, min and max amount per type, the only statistics ``feature_table`` needs."""
    amount_aggs = (
        agg_fn("amount").alias(agg_fn.__name__) for agg_fn in (F.sum, F.min, F.max)
    )
    return clean_df.groupBy(TYPE, *extra_keys).agg(
        F.count("*").alias("count"), *amount_aggs
    )


def feature_table(clean_df: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Add the derived features and type index, fitted on ``totals`` (default: ``sum_amounts_by_type(clean_df)``)."""
    with cached(sum_amounts_by_type(clean_df) if totals is None else totals) as totals:
        mean = F.least(
            F.greatest(F.sum("sum") / F.sum("count"), F.min("min")), F.max("max")
        )
        features_df = clean_df.withColumns(
            derived_features(totals.agg(mean).first()[0])
        )
        return Numbering.by_frequency(
            totals.groupBy(TYPE).agg(F.sum("count").alias("count"))
        ).index(features_df)


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's exact median, or 0 if the column has no values."""
    medians = exact_quantiles(df, {name: F.col(name) for name in columns}, [0.5])
    return {name: medians[name][0] if name in medians else 0.0 for name in columns}


def fill_nulls(
    df: DataFrame, fill_values: Mapping[str, float | str | None]
) -> DataFrame:
    """Replace nulls in each given column with its fill value."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )


def impute(df: DataFrame) -> DataFrame:
    """Derive the balance differences, then impute money features with medians and the type with its mode.

    ``n_filled`` counts the missing values in each row. A difference is imputed with its own median because
    recomputing it from imputed operands would introduce a spurious balance change.
    """
    features_df = df.withColumns(balance_features())
    fill_values = {
        TYPE: most_frequent_type(df),
        **fit_medians(features_df, MONEY_FEATURES),
    }
    null_count = sum(F.col(name).isNull().cast("int") for name in fill_values)
    return fill_nulls(features_df.withColumn("n_filled", null_count), fill_values)


def fit_scaling(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return each column's mean and population standard deviation. Constant columns get a scale of 1."""
    moments = df.agg(
        *(
            F.array(stable_mean(name), F.when(~is_constant(name), F.stddev_pop(name)))
            for name in columns
        )
    ).first()
    return {
        name: (mean or 0.0, stddev or 1.0)
        for name, (mean, stddev) in zip(columns, moments)
    }


def scale(df: DataFrame, scaling: Mapping[str, Sequence[float]]) -> DataFrame:
    """Replace each column in ``scaling`` with ``(value - center) / scale``."""
    exprs = {
        name: f"(`{name}` - {sql_double(center)}) / {sql_double(std)}"
        for name, (center, std) in scaling.items()
    }
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale the columns to mean 0 and population standard deviation 1. Constant columns become 0."""
    return scale(df, fit_scaling(df, columns))
