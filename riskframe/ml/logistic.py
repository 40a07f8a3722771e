"""Log loss and coefficient reporting for logistic regression models."""

from collections.abc import Hashable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.labels import lookup_by_class
from riskframe.ml.model import FraudModel
from riskframe.ml.recipes import WEIGHTED_LOGISTIC, Recipe
from riskframe.ml.training import TrainingSet
from riskframe.operators.preprocessing import Preprocessor
from riskframe.runtime import create_small_df
from riskframe.schema import LABEL


def compute_balanced_log_losses(
    models: Mapping[Hashable, FraudModel], preprocessor: Preprocessor, df: DataFrame
) -> dict[Hashable, float | None]:
    """Compute each model's log loss in a single pass, averaging within each class and then across classes.

    The loss is computed from the log-odds, which remain accurate when a probability rounds to 0 or 1.
    """
    sign = lookup_by_class({0: 1, 1: -1})
    negated_margins = {
        f"against_{n}": sign * model.log_odds()
        for n, model in enumerate(models.values())
    }
    losses = (
        F.expr(f"avg(greatest({name}, 0D) + log1p(exp(-abs({name})))) AS {name}")
        for name in negated_margins
    )
    class_losses_df = (
        preprocessor.prepare(df)
        .withColumns(negated_margins)
        .groupBy(LABEL)
        .agg(*losses)
    )
    return dict(zip(models, class_losses_df.agg(*map(F.avg, negated_margins)).first()))


def fit_coefficients(
    training_set: TrainingSet, recipe: Recipe = WEIGHTED_LOGISTIC
) -> DataFrame:
    """Fit a logistic regression on unscaled features and return the parameters needed for external scoring."""
    model = training_set.fit(recipe)
    classifier = model.classifier
    preprocessor = training_set.preprocessor
    (loss,) = compute_balanced_log_losses(
        {"model": model}, preprocessor, training_set.rows
    ).values()
    terms = dict(
        zip(preprocessor.numeric_features, classifier.coefficients.toArray().tolist())
    )
    terms["intercept"] = classifier.intercept
    return create_small_df(
        training_set.rows.sparkSession,
        [
            (term, coefficient, preprocessor.mean_amount, loss)
            for term, coefficient in terms.items()
        ],
        "term string, coefficient double, mean_amount double, log_loss double",
    )
