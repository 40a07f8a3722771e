"""Synthetic payment data for trying the library without a real dataset."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.draws import DEFAULT_SEED, hash_to_uniform, draw
from riskframe.operators.profiling import is_suspicious, compute_suspicious_threshold
from riskframe.schema import LABEL, LABELLED_COLUMNS, ROW_ID, TYPE

# Default row count and payment type distribution of the demo data.
DEMO_ROWS = 1200
TYPE_PROBABILITIES = {
    "CASH_OUT": 0.35,
    "TRANSFER": 0.18,
    "PAYMENT": 0.28,
    "CASH_IN": 0.15,
    "DEBIT": 0.04,
}

# Mean and standard deviation of the logarithms of the amount and the opening balances.
LOG_NORMAL_PARAMS = {
    "amount": (10.2, 1.0),
    "oldbalanceOrg": (11.0, 1.2),
    "oldbalanceDest": (10.8, 1.0),
}

# Ranges for the fraction of the amount debited from the payer and credited to the recipient.
DEBIT_RATIO_RANGE = (0.75, 1.05)
CREDIT_RATIO_RANGE = (0.65, 1.2)

# Fraud probability for suspicious payments that empty the account, and for all other payments.
HIGH_RISK_FRAUD_RATE = 0.65
LOW_RISK_FRAUD_RATE = 0.015


def generate_demo_payments(
    spark: SparkSession, num_rows: int = DEMO_ROWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``num_rows`` labelled payments. The same seed gives the same rows on every cluster."""

    def sample_uniform(salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        return low + (high - low) * hash_to_uniform(draw(f"demo:{salt}", seed))

    def sample_log_normal(name: str, mean: float, stddev: float) -> Column:
        z = F.sqrt(-2 * F.log(sample_uniform(f"{name}:radius"))) * F.cos(
            sample_uniform(f"{name}:angle", 0, math.tau)
        )
        return F.round(F.exp(mean + stddev * z), 2)

    bounds = list(accumulate(TYPE_PROBABILITIES.values()))[:-1]
    type_index = sum((sample_uniform(TYPE) >= bound).cast("int") for bound in bounds)
    debit_amount = F.col("amount") * sample_uniform("debited", *DEBIT_RATIO_RANGE)
    credit_amount = F.col("amount") * sample_uniform("credited", *CREDIT_RATIO_RANGE)
    payments = (
        spark.range(num_rows)
        .toDF(ROW_ID)
        .withColumns(
            {
                name: sample_log_normal(name, *params)
                for name, params in LOG_NORMAL_PARAMS.items()
            }
        )
        .withColumns(
            {
                TYPE: F.get(F.lit(list(TYPE_PROBABILITIES)), type_index),
                "newbalanceOrig": F.round(
                    F.greatest(F.col("oldbalanceOrg") - debit_amount, F.lit(0.0)), 2
                ),
                "newbalanceDest": F.round(F.col("oldbalanceDest") + credit_amount, 2),
            }
        )
    )
    high_risk = is_suspicious(compute_suspicious_threshold(payments)) & (
        F.col("newbalanceOrig") == 0
    )
    label = (
        sample_uniform(LABEL)
        < F.when(high_risk, HIGH_RISK_FRAUD_RATE).otherwise(LOW_RISK_FRAUD_RATE)
    ).cast("int")
    return payments.withColumn(LABEL, label).select(ROW_ID, *LABELLED_COLUMNS)
