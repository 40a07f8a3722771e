"""Walk-forward validation: simulate weekly retraining and evaluate each model on payments after its training period."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.labels import is_fraud
from riskframe.functions.measures import OUTCOMES
from riskframe.ml.logistic import compute_balanced_log_losses
from riskframe.ml.model import FraudModel
from riskframe.ml.recipes import WEIGHTED_LOGISTIC
from riskframe.ml.training import TrainingSet, fit_models
from riskframe.operators.cleaning import clean_payments
from riskframe.operators.evaluation import compute_metrics
from riskframe.operators.profiling import STEPS_PER_DAY
from riskframe.runtime import (
    materialize,
    run_concurrently,
    scratch_tables,
    create_small_df,
)
from riskframe.schema import LABEL, MONEY_COLUMNS, PREDICTION, PROBABILITY, ROW_ID

STEPS_PER_WEEK = 7 * STEPS_PER_DAY
WEEK = "week"

_REPORT_SCHEMA = """week int, train_rows bigint, train_frauds bigint, test_rows bigint, test_frauds bigint,
    mean_amount double, train_loss double, tp bigint, fp bigint, fn bigint, tn bigint, auc double"""


@scratch_tables()
def retrain_weekly(log: DataFrame) -> DataFrame:
    """Evaluate weighted logistic regression on each week after the first, training on all preceding weeks.

    If a week's training data lacks a class, its counts and mean amount are reported but its loss and metrics are null.
    """
    spark = log.sparkSession
    week_col = F.floor((F.col("step").cast("bigint") - 1) / STEPS_PER_WEEK).cast("int")
    # Sorting the files by week lets each fit skip the row groups of later weeks.
    df = (
        clean_payments(log)
        .select(week_col.alias(WEEK), ROW_ID, *MONEY_COLUMNS, LABEL)
        .sortWithinPartitions(WEEK)
    )
    df = materialize(df)

    stats, n_rows, n_frauds, total_amount = {}, 0, 0, 0.0
    weekly_totals_df = df.groupBy(WEEK).agg(
        F.count("*"), F.count_if(is_fraud()), F.sum("amount")
    )
    for week, week_rows, week_frauds, week_amount in sorted(weekly_totals_df.collect()):
        if n_rows:
            stats[week] = (
                n_rows,
                n_frauds,
                week_rows,
                week_frauds,
                total_amount / n_rows,
            )
        n_rows, n_frauds, total_amount = (
            n_rows + week_rows,
            n_frauds + week_frauds,
            total_amount + week_amount,
        )

    metrics = _fit_and_evaluate(
        df, [week for week, (n, n_frauds, *_) in stats.items() if 0 < n_frauds < n]
    )
    null_metrics = [None] * (len(OUTCOMES) + 2)
    return create_small_df(
        spark,
        [(w, *stats[w], *metrics.get(w, null_metrics)) for w in stats],
        _REPORT_SCHEMA,
    )


def _fit_and_evaluate(rows: DataFrame, weeks: list[int]) -> dict[int, tuple]:
    """Return each week's training loss, test confusion matrix counts and ROC AUC."""
    if not weeks:
        return {}
    spark = rows.sparkSession
    train_sets = run_concurrently(
        spark,
        {w: partial(TrainingSet.plain, rows.filter(F.col(WEEK) < w)) for w in weeks},
    )
    models = fit_models(
        {train_set: {week: WEIGHTED_LOGISTIC} for week, train_set in train_sets.items()}
    )
    losses = run_concurrently(
        spark,
        {
            week: partial(_compute_balanced_loss, models[week], train_sets[week].rows)
            for week in weeks
        },
    )

    scored = (
        model.score(rows.filter(F.col(WEEK) == week)) for week, model in models.items()
    )
    scored = materialize(
        reduce(DataFrame.union, scored).select(WEEK, LABEL, PREDICTION, PROBABILITY)
    )
    metrics_df = compute_metrics(scored, [WEEK]).select(WEEK, *OUTCOMES, "auc")
    return {week: (losses[week], *metrics) for week, *metrics in metrics_df.collect()}


def _compute_balanced_loss(model: FraudModel, rows: DataFrame) -> float:
    """Return the balanced log loss, which is equivalent to weighting frauds by the class ratio."""
    return compute_balanced_log_losses({"model": model}, model.preprocessor, rows)[
        "model"
    ]
