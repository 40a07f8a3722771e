"""Catalogue of model configurations: classifier, hyperparameters, class weights and decision threshold."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml.classification import (
    Classifier,
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import Column

from riskframe.errors import InputError
from riskframe.functions.draws import DEFAULT_SEED
from riskframe.ml.model import CLASSIFIER_COLUMNS
from riskframe.operators.balancing import ClassCounts, balanced_weight, ratio_weight
from riskframe.schema import DEFAULT_THRESHOLD, LABEL, LOWERED_THRESHOLD

WEIGHT_COLUMN = "_weight"

# Per-row MLlib cache usage beyond binned features and subsample counts: object overhead and recent boosting residuals.
TREE_ROW_BYTES = 100
RESIDUAL_BYTES = 150


@dataclass(frozen=True)
class Recipe:
    """Training configuration for one model.

    ``inverse_penalty`` is the inverse L2 regularization strength (C) for logistic regression. The objective is half
    the sum of squared coefficients plus C times the weighted sum of losses. Weights must sum to the row count.
    """

    classifier: type[Classifier]
    settings: Mapping[str, Any]
    weight: Callable[[ClassCounts], Column] | None = None
    threshold: float = DEFAULT_THRESHOLD
    inverse_penalty: float | None = None

    @property
    def visits_per_row(self) -> int:
        """Number of times each row is processed per training pass. A random forest trains all its trees together."""
        return self.settings.get("numTrees", 1)

    @property
    def is_boosted(self) -> bool:
        """Whether the model uses gradient boosting, which trains trees sequentially with one job per tree level."""
        return self.classifier is GBTClassifier

    def cached_bytes(self, num_features: int) -> int:
        """Estimate the bytes cached during training for each row with ``num_features`` features."""
        if self.classifier not in (
            DecisionTreeClassifier,
            RandomForestClassifier,
            GBTClassifier,
        ):
            return 8 * (num_features + 2)
        # For each tree, a row stores a subsample count and, with cacheNodeIds, its node IDs for the last three levels.
        ints_per_tree = 4 if self.settings.get("cacheNodeIds") else 1
        return (
            TREE_ROW_BYTES
            + 4 * (num_features + ints_per_tree * self.visits_per_row)
            + RESIDUAL_BYTES * self.is_boosted
        )

    def with_settings(self, **overrides: Any) -> "Recipe":
        """Return a copy of the recipe with the given classifier settings overridden."""
        return replace(self, settings={**self.settings, **overrides})

    def estimator(self, counts: ClassCounts) -> Classifier:
        """Build the MLlib estimator for a training set with the given class counts."""
        estimator = self.classifier()
        settings = {"labelCol": LABEL, **CLASSIFIER_COLUMNS, **self.settings}
        if estimator.hasParam("seed"):
            settings.setdefault("seed", DEFAULT_SEED)
        if self.weight:
            settings["weightCol"] = WEIGHT_COLUMN
        if self.inverse_penalty:
            settings |= {
                "regParam": 1 / (self.inverse_penalty * counts.total),
                "standardization": False,
            }
        for name, value in settings.items():
            estimator.set(estimator.getParam(name), value)
        return estimator


# Models trained on the full payment log.
UNWEIGHTED_TREE = Recipe(DecisionTreeClassifier, {"maxDepth": 10})
WEIGHTED_TREE = replace(UNWEIGHTED_TREE, weight=ratio_weight)
WEIGHTED_LOGISTIC = Recipe(
    LogisticRegression, {"maxIter": 1000}, ratio_weight, LOWERED_THRESHOLD
)
RANDOM_FOREST = Recipe(RandomForestClassifier, {"numTrees": 50, "maxDepth": 5})

# Models trained on the undersampled log. MLlib grows trees level-wise, so depth 5 approximates
# a 31-leaf limit. It also samples features per split rather than per tree.
LEAF_LIMITED_GBT = Recipe(
    GBTClassifier,
    {"maxIter": 300, "stepSize": 0.05, "maxDepth": 5, "maxBins": 255},
    balanced_weight,
)
SUBSAMPLED_GBT = Recipe(
    GBTClassifier,
    {
        "maxIter": 300,
        "stepSize": 0.05,
        "maxDepth": 6,
        "maxBins": 255,
        "subsamplingRate": 0.8,
        "featureSubsetStrategy": "0.8",
    },
    ratio_weight,
)

# Models trained on uploads. Their features are imputed and standardised, and include the payment type.
PENALIZED_LOGISTIC = Recipe(
    LogisticRegression,
    {"maxIter": 1000, "tol": 1e-9},
    balanced_weight,
    inverse_penalty=1.0,
)
SHALLOW_GBT = Recipe(
    GBTClassifier, {"maxIter": 100, "stepSize": 0.1, "maxDepth": 3, "maxBins": 255}
)

# Cache node IDs to avoid sending all 160 partially built trees to the tasks at every level.
BALANCED_RANDOM_FOREST = Recipe(
    RandomForestClassifier,
    {"numTrees": 160, "maxDepth": 12, "minInstancesPerNode": 2, "cacheNodeIds": True},
    balanced_weight,
)

LOG_MODELS = {
    "decision_tree": WEIGHTED_TREE,
    "logistic_regression": WEIGHTED_LOGISTIC,
    "random_forest": RANDOM_FOREST,
}
BOOSTED_MODELS = {"leaf_limited": LEAF_LIMITED_GBT, "subsampled": SUBSAMPLED_GBT}
UPLOAD_MODELS = {
    "logistic_regression": PENALIZED_LOGISTIC,
    "random_forest": BALANCED_RANDOM_FOREST,
    "gradient_boosting": SHALLOW_GBT,
}


def only(catalogue: Mapping[str, Recipe], name: str) -> dict[str, Recipe]:
    """Filter a catalogue to the named model, or raise ``InputError`` listing the valid names."""
    if name not in catalogue:
        raise InputError(f"Unknown model {name!r}; choose from {', '.join(catalogue)}.")
    return {name: catalogue[name]}
