"""The loss curve of a boosted model. Every payment is made up for the tests."""

from unittest.mock import Mock

import pytest
from pyspark.ml.classification import GBTClassificationModel
from riskframe.ml.model import vectorize
from riskframe.ml.recipes import SUBSAMPLED_GBT, WEIGHT_COLUMN
from riskframe.ml.training import Holdout, TrainingSet
from riskframe.ml.tuning import compute_staged_losses
from riskframe.operators.balancing import ClassCounts, balanced_weight
from tests.support import payment_log, records

RECIPE = SUBSAMPLED_GBT.with_settings(maxIter=5)


def compute_mllib_losses(model, df, round_counts):
    vectors_df = vectorize(df, model.preprocessor).withColumn(
        WEIGHT_COLUMN, balanced_weight(ClassCounts.of(df))
    )
    losses = model.classifier.evaluateEachIteration(vectors_df)
    # MLlib defines its boosting loss as twice the log loss.
    return pytest.approx(
        {n_rounds: losses[n_rounds - 1] / 2 for n_rounds in round_counts}, rel=1e-12
    )


@pytest.fixture(scope="module")
def training(spark):
    overrides = [
        {
            "amount": 2.0 * (n % 40),
            "oldbalanceOrg": n % 11.0,
            "isFraud": int(n % 7 == 0),
        }
        for n in range(300)
    ]
    return TrainingSet.plain(payment_log(spark, overrides))


@pytest.fixture(scope="module")
def model(training):
    return training.fit(RECIPE)


def test_staged_losses_match_mllib_without_calling_evaluate_each_iteration(
    spark, training, model, configure, monkeypatch
):
    # Odd-numbered amounts fall exactly on the tree split thresholds.
    overrides = [
        {"amount": float(n), "oldbalanceOrg": n % 11.0, "isFraud": int(n % 3 == 0)}
        for n in range(80)
    ]
    test_df = payment_log(spark, overrides)
    train_losses, test_losses = (
        compute_mllib_losses(model, df, [2, 4]) for df in (training.rows, test_df)
    )

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(
        GBTClassificationModel,
        "evaluateEachIteration",
        Mock(side_effect=AssertionError),
    )
    curve = records(compute_staged_losses(Holdout(training, test_df), RECIPE, every=2))
    assert {row["rounds"]: row["train_loss"] for row in curve} == train_losses
    assert {row["rounds"]: row["test_loss"] for row in curve} == test_losses
