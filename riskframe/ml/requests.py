"""Score single-payment requests. Requests use the batch scoring code path, so the scores are identical."""

import math
from collections.abc import Mapping
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.errors import InputError
from riskframe.functions.text import percent_text
from riskframe.ml.model import FraudModel
from riskframe.ml.recipes import UPLOAD_MODELS, Recipe
from riskframe.ml.training import Holdout
from riskframe.operators.cleaning import coerce_money_columns
from riskframe.runtime import run_concurrently, create_small_df
from riskframe.schema import (
    INPUT_COLUMNS,
    MODEL,
    MONEY_COLUMNS,
    PAYMENT_SCHEMA,
    PAYMENT_TYPES,
    PREDICTION,
    PROBABILITY,
    require_columns,
)


@dataclass(frozen=True)
class PaymentRequest:
    """The six input fields of a payment. Rejects unknown types and negative or non-finite monetary values."""

    type: str
    amount: float
    oldbalanceOrg: float
    newbalanceOrig: float
    oldbalanceDest: float
    newbalanceDest: float

    def __post_init__(self) -> None:
        if self.type not in PAYMENT_TYPES:
            raise InputError(
                f"The type must be one of {', '.join(PAYMENT_TYPES)}, not {self.type!r}."
            )
        if invalid_fields := [
            name for name in MONEY_COLUMNS if not 0 <= getattr(self, name) < math.inf
        ]:
            raise InputError(
                f"Money must be finite and not negative: {', '.join(invalid_fields)}."
            )

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the request to a single-row DataFrame."""
        return create_small_df(
            spark,
            [astuple(self)],
            StructType([PAYMENT_SCHEMA[name] for name in INPUT_COLUMNS]),
        )


def answer(
    spark: SparkSession, models: Mapping[str, FraudModel], request: PaymentRequest
) -> DataFrame:
    """Return each model's prediction, probability and formatted percentage for the request."""
    request_df = request.as_frame(spark)
    scored_dfs = (
        model.score(request_df).withColumn(MODEL, F.lit(name))
        for name, model in models.items()
    )
    probability_text = percent_text(F.col(PROBABILITY)).alias("probability_text")
    return reduce(DataFrame.union, scored_dfs).select(
        MODEL, PREDICTION, PROBABILITY, probability_text
    )


def score_request_in_batch(
    batch_df: DataFrame, models: Mapping[str, FraudModel], request: PaymentRequest
) -> DataFrame:
    """Append the request to the batch and return each model's score for it as ``batch_probability``."""
    inputs_df = coerce_money_columns(
        require_columns(batch_df, INPUT_COLUMNS).select(*INPUT_COLUMNS)
    )
    request_df = request.as_frame(batch_df.sparkSession).withColumn(
        "asked", F.lit(True)
    )
    combined_df = inputs_df.unionByName(request_df, allowMissingColumns=True)
    request_probability = F.max(F.when(F.col("asked"), F.col(PROBABILITY)))
    actions = {
        name: model.score(combined_df).agg(request_probability).first
        for name, model in models.items()
    }
    results = [
        (name, *row)
        for name, row in run_concurrently(batch_df.sparkSession, actions).items()
    ]
    return create_small_df(
        batch_df.sparkSession, results, f"{MODEL} string, batch_probability double"
    )


def train_and_score_request(
    upload_df: DataFrame,
    batch_df: DataFrame,
    request: PaymentRequest,
    recipes: Mapping[str, Recipe] = UPLOAD_MODELS,
) -> DataFrame:
    """Train on a labelled upload and score the request with each model, both individually and within the batch.

    ``is_default`` marks the model with the highest ROC AUC on the holdout set.
    """
    comparison = Holdout.of_upload(upload_df).compare(recipes)
    request_scores_df = answer(upload_df.sparkSession, comparison.models, request)
    is_default = (F.col(MODEL) == comparison.best()).alias("is_default")
    return request_scores_df.join(
        score_request_in_batch(batch_df, comparison.models, request), MODEL
    ).select(
        MODEL,
        is_default,
        PREDICTION,
        PROBABILITY,
        "batch_probability",
        "probability_text",
    )
