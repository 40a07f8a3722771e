"""Counts and rates that show where fraud occurs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.labels import is_fraud
from riskframe.operators.balancing import ClassCounts
from riskframe.operators.quantiles import exact_quantiles
from riskframe.schema import FLAG_FEATURES, LABEL, TYPE

# A payment is suspicious if it has one of these types and exceeds this quantile of all amounts.
SUSPICIOUS_TYPES = ("TRANSFER", "CASH_OUT")
SUSPICIOUS_QUANTILE = 0.82

STEPS_PER_DAY = 24


def _fraud_rate_aggs() -> list[Column]:
    n_rows = F.count("*")
    frauds = F.count_if(is_fraud())
    return [
        n_rows.alias("n_rows"),
        frauds.alias("frauds"),
        (frauds / n_rows).alias("fraud_rate"),
    ]


def class_shares(rows: DataFrame, copies: Column | int = 1) -> DataFrame:
    """Compute each class's row count and share of the total, with unlabelled rows as a separate group.

    For pre-aggregated input, ``copies`` is the frequency weight of each row.
    """
    counts = rows.groupBy(LABEL).agg(F.sum(F.lit(copies)).alias("n_rows"))
    summary = counts.agg(
        F.collect_list(F.struct("*")).alias("classes"), F.sum("n_rows").alias("total")
    )
    exploded = summary.select(F.inline("classes"), "total")
    return exploded.select(
        LABEL, "n_rows", (F.col("n_rows") / F.col("total")).alias("share")
    )


def type_totals(rows: DataFrame, copies: Column | int = 1) -> DataFrame:
    """Count payments and frauds per type, weighted by ``copies``. The fraud rate uses labelled rows only."""
    frauds = F.sum(F.col(LABEL) * copies)
    n_labelled = F.sum(F.when(F.isnotnull(LABEL), copies))
    return rows.groupBy(TYPE).agg(
        F.sum(F.lit(copies)).alias("Total_Transactions"),
        frauds.alias("Total_Fraud"),
        (frauds / n_labelled).alias("fraud_rate"),
    )


def type_by_class(rows: DataFrame) -> DataFrame:
    """Cross-tabulate type against class."""
    return rows.groupBy(TYPE).agg(
        F.count_if(~is_fraud()).alias("non_frauds"),
        F.count_if(is_fraud()).alias("frauds"),
    )


def most_frequent_type_by_class(rows: DataFrame) -> DataFrame:
    """Return the most frequent type per class, breaking ties in code point order."""
    counts = rows.groupBy(LABEL, TYPE).count()
    return counts.groupBy(LABEL).agg(
        F.min_by(TYPE, F.struct(-F.col("count"), TYPE)).alias("top_type")
    )


def is_suspicious(amount_threshold: float | None) -> Column:
    """Check whether a payment is a transfer or cash-out above ``amount_threshold``."""
    return F.col(TYPE).isin(*SUSPICIOUS_TYPES) & (
        F.col("amount") > F.lit(amount_threshold)
    )


def compute_suspicious_threshold(
    rows: DataFrame, quantile: float = SUSPICIOUS_QUANTILE
) -> float | None:
    """Return the exact amount quantile used as the threshold for suspicious payments."""
    return exact_quantiles(rows, {"amount": F.col("amount")}, [quantile]).get(
        "amount", [None]
    )[0]


def fraud_rate_by_pattern(
    rows: DataFrame, quantile: float = SUSPICIOUS_QUANTILE
) -> DataFrame:
    """Compute the fraud rate by whether a payment is suspicious and whether it empties the payer's account."""
    threshold = compute_suspicious_threshold(rows, quantile)
    return rows.groupBy(
        is_suspicious(threshold).alias("suspicious"),
        (F.col("newbalanceOrig") == 0).alias("emptied"),
    ).agg(F.lit(threshold).cast("double").alias("amount_cut"), *_fraud_rate_aggs())


def fraud_rate_by_flags(features_df: DataFrame) -> DataFrame:
    """Compute the fraud rate and share of all frauds, grouped by type and the two feature flags."""
    group_stats = features_df.groupBy(TYPE, *FLAG_FEATURES).agg(*_fraud_rate_aggs())
    return group_stats.withColumn(
        "share_of_frauds",
        F.try_divide("frauds", F.lit(ClassCounts.of(features_df).frauds)),
    )


def aggregate_by_recipient(payments: DataFrame) -> DataFrame:
    """Aggregate payments, distinct payers and frauds per recipient account.

    Pre-aggregating by recipient and payer spreads high-volume merchants across tasks to avoid skew.
    """
    pair_totals = payments.groupBy("nameDest", "nameOrig").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_fraud()).alias("frauds"),
        F.sum("amount").alias("total_amount"),
        F.sum(F.when(is_fraud(), F.col("amount")).otherwise(0.0)).alias("fraud_amount"),
    )
    return pair_totals.groupBy("nameDest").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("nameOrig").alias("payers"),
        F.sum("frauds").alias("frauds"),
        (F.sum("frauds") / F.sum("n_rows")).alias("fraud_rate"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("fraud_amount").alias("fraud_amount"),
    )


def fraud_rate_by_step(rows: DataFrame) -> DataFrame:
    """Compute the fraud rate and the trailing 24-step fraud rate for each step that has payments."""
    step_stats = rows.groupBy("step").agg(
        *_fraud_rate_aggs(), F.count_if(F.col("isFlaggedFraud") == 1).alias("flagged")
    )

    # Explode each step's totals into the following steps. A window function would sort all steps in a single task.
    exploded = step_stats.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(STEPS_PER_DAY - 1)))
    )
    current_step_aggs = [
        F.max(F.when(F.col("age") == 0, F.col(name))).alias(name)
        for name in step_stats.columns
    ]
    rolling_stats = exploded.groupBy(
        (F.col("step").cast("bigint") + F.col("age")).alias("day_end")
    ).agg(
        *current_step_aggs, (F.sum("frauds") / F.sum("n_rows")).alias("fraud_rate_24h")
    )
    return rolling_stats.filter(F.col("step").isNotNull()).drop("day_end")
