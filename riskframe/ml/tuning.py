"""Hyperparameter tuning with cross-validation and holdout validation.

MLlib's ``CrossValidator`` is unsuitable here: it reports only each candidate's mean metric, uses a binned
ROC AUC, and would not recompute the class weights for each fold.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from statistics import fmean

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskframe.ml.boosting import losses_by_size
from riskframe.ml.logistic import compute_balanced_log_losses
from riskframe.ml.recipes import (
    PENALIZED_LOGISTIC,
    SUBSAMPLED_GBT,
    WEIGHTED_TREE,
    Recipe,
)
from riskframe.ml.training import Holdout, TrainingSet, fit_models, score_with_models
from riskframe.operators.balancing import ClassCounts
from riskframe.operators.cleaning import get_labelled_payments
from riskframe.operators.evaluation import compute_metrics
from riskframe.operators.sampling import FOLD, assign_folds
from riskframe.runtime import materialize, create_small_df
from riskframe.schema import MODEL

TREE_DEPTHS = (3, 5, 10, 12)
INVERSE_PENALTIES = (0.01, 0.1, 1.0, 10.0)


def _select_best_param(losses: Mapping[Hashable, float | None]) -> Hashable:
    """Return the parameter value with the lowest loss; ties go to the smaller value, i.e. the simpler model."""
    return min(
        losses, key=lambda param: (losses[param] is None, losses[param] or 0.0, param)
    )


def cross_validate_depths(
    log: DataFrame, depths: Sequence[int] = TREE_DEPTHS, n_folds: int = 3
) -> DataFrame:
    """Return the weighted tree's ROC AUC for each depth and fold, flagging the depth with the best mean AUC."""
    folds_df = materialize(assign_folds(get_labelled_payments(log), n_folds))
    cv_rows = _cross_validate(
        folds_df,
        {depth: WEIGHTED_TREE.with_settings(maxDepth=depth) for depth in depths},
        n_folds,
    )
    results = {
        (depth, fold): (0, 0, None) for depth in depths for fold in range(n_folds)
    }
    results |= {(depth, fold): metrics for depth, fold, *metrics in cv_rows}

    aucs = {
        depth: [
            row.auc for row in cv_rows if row[MODEL] == depth and row.auc is not None
        ]
        for depth in depths
    }
    mean_aucs = {
        depth: fmean(fold_aucs) if fold_aucs else None
        for depth, fold_aucs in aucs.items()
    }
    best_depth = _select_best_param(
        {depth: None if mean is None else -mean for depth, mean in mean_aucs.items()}
    )
    return create_small_df(
        log.sparkSession,
        [
            (depth, fold, *metrics, mean_aucs[depth], depth == best_depth)
            for (depth, fold), metrics in results.items()
        ],
        "max_depth int, fold int, test_rows bigint, test_frauds bigint, auc double, mean_auc double, is_best boolean",
    )


def _cross_validate(
    df: DataFrame, recipes: Mapping[Hashable, Recipe], n_folds: int
) -> list[Row]:
    """Return the row count, fraud count and ROC AUC for each recipe and fold, training on the other folds."""
    trials = {
        TrainingSet.plain(df.filter(F.col(FOLD) != fold)): {
            (name, fold): recipe for name, recipe in recipes.items()
        }
        for fold in range(n_folds)
    }
    models = fit_models(trials)

    def score_fold(fold: int) -> DataFrame:
        fold_models = {name: models[name, fold] for name in recipes}
        return score_with_models(
            fold_models, df.filter(F.col(FOLD) == fold)
        ).withColumn(FOLD, F.lit(fold))

    scored_df = reduce(DataFrame.union, map(score_fold, range(n_folds)))
    return (
        compute_metrics(scored_df, [MODEL, FOLD])
        .select(MODEL, FOLD, "n_rows", "frauds", "auc")
        .collect()
    )


def compare_penalties(
    holdout: Holdout, inverse_penalties: Sequence[float] = INVERSE_PENALTIES
) -> DataFrame:
    """Fit a regularised logistic regression for each C and flag the one with the lowest holdout loss."""
    train_set = holdout.training
    models = train_set.fit_all(
        {c: replace(PENALIZED_LOGISTIC, inverse_penalty=c) for c in inverse_penalties}
    )
    train_losses = compute_balanced_log_losses(
        models, train_set.preprocessor, train_set.rows
    )
    test_losses = compute_balanced_log_losses(
        models, train_set.preprocessor, holdout.test
    )
    best_c = _select_best_param(test_losses)
    return create_small_df(
        holdout.test.sparkSession,
        [(c, train_losses[c], test_losses[c], c == best_c) for c in models],
        "c double, train_loss double, test_loss double, is_best boolean",
    )


def compute_staged_losses(
    holdout: Holdout, recipe: Recipe = SUBSAMPLED_GBT, every: int = 10
) -> DataFrame:
    """Fit one boosted model and return its train and test losses at intervals of ``every`` boosting rounds."""
    model = holdout.training.fit(recipe)
    test_counts = ClassCounts.of(holdout.test)
    stages = range(every, model.classifier.getNumTrees + 1, every)
    train_losses = losses_by_size(model, holdout.training.rows, stages)
    test_losses = losses_by_size(model, holdout.test, stages)

    best_stage = _select_best_param({stage: test_losses.get(stage) for stage in stages})
    row_counts = (holdout.training.counts.total, test_counts.total)
    return create_small_df(
        holdout.test.sparkSession,
        [
            (
                stage,
                *row_counts,
                train_losses[stage],
                test_losses.get(stage),
                stage == best_stage,
            )
            for stage in stages
        ],
        "rounds int, train_rows bigint, test_rows bigint, train_loss double, test_loss double, is_best boolean",
    )
