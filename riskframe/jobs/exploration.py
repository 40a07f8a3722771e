"""Build the chart tables for exploratory data analysis."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.boxes import QUARTILES, box_statistics
from riskframe.operators.cleaning import clean_payments
from riskframe.operators.correlation import correlations
from riskframe.operators.density import kernel_density
from riskframe.operators.features import sum_amounts_by_type, feature_table
from riskframe.operators.profiling import (
    class_shares,
    most_frequent_type_by_class,
    type_by_class,
    type_totals,
)
from riskframe.operators.sampling import sample_log
from riskframe.runtime import checkpoint, run_concurrently, scratch_tables
from riskframe.schema import LABEL, TYPE
from riskframe.sources.readers import get_quarantine_path, read_payment_log
from riskframe.sources.writers import write_table


def sample_with_features(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the exploration sample with features, and the cleaned log's totals by type and class.

    The features are fitted on those totals, so the cleaned log is never materialized.
    """
    totals = sum_amounts_by_type(clean_payments(log), LABEL)
    tasks = {"sample": partial(sample_log, log), "totals": partial(checkpoint, totals)}
    sample, totals = run_concurrently(log.sparkSession, tasks).values()
    return feature_table(sample, totals), totals


@scratch_tables()
def explore_log(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Profile the raw log, clean it, take a fraud-enriched sample and write one small table per chart.

    Returns the ``summary`` table, which has one row per class in the sample.
    """
    log = read_payment_log(spark, source, get_quarantine_path(output))
    tasks = {
        "raw": partial(checkpoint, log.groupBy(TYPE, LABEL).count()),
        "clean": partial(sample_with_features, log),
    }
    raw_counts, (sample, clean_totals) = run_concurrently(spark, tasks).values()

    def write_chart_table(
        name: str, transform: Callable[[DataFrame], DataFrame], df: DataFrame
    ) -> DataFrame:
        return write_table(transform(df), f"{output}/{name}")

    charts = {
        "raw_class_counts": (partial(class_shares, copies=F.col("count")), raw_counts),
        "raw_type_totals": (partial(type_totals, copies=F.col("count")), raw_counts),
        "sample_class_counts": (class_shares, sample),
        "sample_type_counts": (type_by_class, sample),
        "sample_amount_boxes": (partial(box_statistics, column="amount"), sample),
        "sample_correlations": (correlations, sample),
        "sample_balance_density": (
            partial(kernel_density, column="balanceOrig_diff"),
            sample,
        ),
    }
    tables = run_concurrently(
        spark,
        {
            name: partial(write_chart_table, name, *spec)
            for name, spec in charts.items()
        },
    )
    summary = _build_summary(
        tables["raw_class_counts"], clean_totals, sample, tables["sample_amount_boxes"]
    )
    return write_table(summary, f"{output}/summary")


def _build_summary(
    raw_counts: DataFrame,
    clean_totals: DataFrame,
    sample: DataFrame,
    box_stats: DataFrame,
) -> DataFrame:
    quartiles = (F.col(name).alias(f"amount_{name}") for name in QUARTILES)
    balance_diff_stats = sample.groupBy(LABEL).agg(
        F.avg("balanceOrig_diff").alias("diff_mean"),
        F.stddev_samp("balanceOrig_diff").alias("diff_sd"),
    )
    class_stats = (
        box_stats.withColumnRenamed("n_rows", "sample_rows")
        .join(raw_counts.withColumnRenamed("n_rows", "raw_rows"), LABEL)
        .join(
            clean_totals.groupBy(LABEL).agg(F.sum("count").alias("clean_rows")), LABEL
        )
        .join(most_frequent_type_by_class(sample), LABEL)
        .join(balance_diff_stats, LABEL)
    )
    count_columns = ("raw_rows", "clean_rows", "sample_rows")
    return class_stats.select(
        LABEL, *count_columns, "top_type", *quartiles, "diff_mean", "diff_sd"
    )
