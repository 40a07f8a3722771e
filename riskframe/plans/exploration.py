"""Exploratory queries that profile the payment log for charts and dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.features import balance_features
from riskframe.functions.labels import truncate_label
from riskframe.functions.numbers import log10_or_null
from riskframe.jobs.exploration import explore_log, sample_with_features
from riskframe.operators import profiling
from riskframe.operators.boxes import find_iqr_outliers, box_statistics
from riskframe.operators.cleaning import (
    coerce_to_double,
    coerce_money_columns,
    distinct_payments,
)
from riskframe.operators.correlation import correlations
from riskframe.operators.density import PLOT_TOLERANCE, kernel_density
from riskframe.operators.drift import compute_daily_drift
from riskframe.operators.features import add_features, feature_table
from riskframe.operators.quantiles import estimate_quantiles
from riskframe.plans.inputs import read_clean_log, read_raw_log, materialize_clean_log
from riskframe.runtime import materialize, new_run_dir, scratch_tables
from riskframe.schema import (
    FEATURES,
    INPUT_COLUMNS,
    LABEL,
    LABELLED_COLUMNS,
    MONEY_COLUMNS,
    ROW_ID,
    TYPE,
)
from riskframe.sources.readers import read_table, get_table_path

AMOUNT_PERCENTILES = (25, 50, 75, 82)


def exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the exploration chart datasets and return a per-class summary of the raw, cleaned and sampled data."""
    return explore_log(
        spark, get_table_path(data_dir, "payment_log"), output or new_run_dir(spark)
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud, non-fraud and unlabelled rows in the raw log to show the class imbalance."""
    return profiling.class_shares(read_raw_log(spark, data_dir))


def fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments and frauds per payment type in the raw log."""
    return profiling.type_totals(read_raw_log(spark, data_dir))


def type_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate payment type against class on the cleaned log."""
    return profiling.type_by_class(read_clean_log(spark, data_dir))


def amount_box_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of the amount per class over the full cleaned log."""
    return box_statistics(
        materialize_clean_log(spark, data_dir, LABEL, "amount"), "amount"
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose amount is an IQR outlier within their class, with the log10 amount for plotting."""
    outliers_df = find_iqr_outliers(
        materialize_clean_log(spark, data_dir, ROW_ID, TYPE, LABEL, "amount"), "amount"
    )
    return outliers_df.withColumn("log10_amount", log10_or_null(F.col("amount")))


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the amount's quartiles and 82nd percentile per type and class, in a single pass."""
    return estimate_quantiles(
        read_clean_log(spark, data_dir), [TYPE, LABEL], "amount", AMOUNT_PERCENTILES
    )


@scratch_tables()
def correlation_lower_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the feature table's numeric columns, including the label."""
    return correlations(
        feature_table(materialize(read_clean_log(spark, data_dir).drop(ROW_ID)))
    ).drop("n_rows")


@scratch_tables()
def exploration_sample_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric columns in the fraud-enriched sample for the exploration heatmap."""
    sample_df, _ = sample_with_features(read_raw_log(spark, data_dir))
    return correlations(sample_df).drop("n_rows")


@scratch_tables()
def correlation_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the training upload's features and label using pairwise-complete observations."""
    upload_df = read_table(spark, data_dir, "training_rows")
    numeric_df = coerce_money_columns(upload_df).select(
        *MONEY_COLUMNS, truncate_label(coerce_to_double(upload_df, LABEL)).alias(LABEL)
    )
    return correlations(add_features(materialize(numeric_df)), [*FEATURES, LABEL])


def input_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift of each model input in the live feed against the cleaned log; no labels are required."""
    return compute_daily_drift(
        materialize_clean_log(spark, data_dir, *INPUT_COLUMNS),
        read_table(spark, data_dir, "payment_feed"),
    )


def _load_balance_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = read_clean_log(spark, data_dir).withColumns(balance_features())
    return materialize(features_df.select(LABEL, "balanceOrig_diff"))


def balance_diff_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate (KDE) of the payer's balance change per class."""
    return kernel_density(_load_balance_diffs(spark, data_dir), "balanceOrig_diff")


def balance_diff_density_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the balance change KDE to a tolerance of 0.001, which is cheaper and sufficient for plotting."""
    return kernel_density(
        _load_balance_diffs(spark, data_dir),
        "balanceOrig_diff",
        tolerance=PLOT_TOLERANCE,
    )


def suspicious_pattern_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fraud rates between large transfers and cash-outs that empty the account and all other payments."""
    return profiling.fraud_rate_by_pattern(
        materialize_clean_log(spark, data_dir, TYPE, "amount", "newbalanceOrig", LABEL)
    )


def fraud_by_feature_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rates by payment type, zero-balance flag and large-amount flag."""
    return profiling.fraud_rate_by_flags(
        add_features(materialize_clean_log(spark, data_dir, *LABELLED_COLUMNS))
    )


def fraud_by_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned payments, distinct payers and frauds per recipient account."""
    return profiling.aggregate_by_recipient(
        distinct_payments(read_raw_log(spark, data_dir))
    )


def fraud_trend_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and rolling 24-hour fraud rates."""
    trend_df = profiling.fraud_rate_by_step(read_clean_log(spark, data_dir))
    return trend_df.select(
        "step", "n_rows", "frauds", "flagged", "fraud_rate", "fraud_rate_24h"
    )
