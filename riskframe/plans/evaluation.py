"""Queries that evaluate and compare models using their scores on labelled cases.

Unless stated otherwise, a query uses the rows that have both a label and a score, and predicts fraud above 0.5.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.labels import predict_label
from riskframe.functions.measures import OUTCOMES, is_outcome, outcome
from riskframe.functions.numbers import finite_or_null
from riskframe.operators import curves, evaluation, selection
from riskframe.schema import (
    DEFAULT_THRESHOLD,
    LABEL,
    LOWERED_THRESHOLD,
    MODEL,
    PREDICTION,
    TYPE,
)
from riskframe.sources.readers import read_table


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.to_scored_rows(
        read_table(spark, data_dir, "holdout_scores"), "score"
    )


def apply_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score's prediction and outcome at the lowered threshold, and its prediction at the default."""
    score = F.col("score")
    scores = read_table(spark, data_dir, "holdout_scores").withColumn(
        "score", finite_or_null(score)
    )
    return scores.withColumn(
        PREDICTION, predict_label(score, LOWERED_THRESHOLD)
    ).select(
        "case_id",
        MODEL,
        LABEL,
        score,
        F.col(PREDICTION).alias("prediction"),
        predict_label(score, DEFAULT_THRESHOLD).alias("default_prediction"),
        outcome().alias("outcome"),
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's confusion matrix at the lowered and default thresholds."""
    threshold_pcts = F.lit(
        [round(100 * threshold) for threshold in (LOWERED_THRESHOLD, DEFAULT_THRESHOLD)]
    )
    scores = read_table(spark, data_dir, "holdout_scores").withColumn(
        "threshold_pct", F.explode(threshold_pcts)
    )
    keys = (MODEL, "threshold_pct")
    scored = evaluation.to_scored_rows(scores, "score", F.col("threshold_pct") / 100)
    return evaluation.confusion_matrix(evaluation.count_outcomes(scored, keys), keys)


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall, F1 and support per class and overall."""
    return evaluation.classification_report(
        evaluation.count_outcomes(_read_holdout_scores(spark, data_dir))
    )


def roc_area_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return evaluation.compute_metrics(_read_holdout_scores(spark, data_dir)).select(
        MODEL, "frauds", "non_frauds", "auc"
    )


def roc_area_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC from about 1000 score buckets, for high-cardinality scores."""
    return evaluation.compute_approx_metrics(
        _read_holdout_scores(spark, data_dir)
    ).select(MODEL, "frauds", "non_frauds", "auc")


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC curve: true positives against false positives at every distinct score."""
    return curves.roc_curve(_read_holdout_scores(spark, data_dir))


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full precision-recall curve."""
    return curves.precision_recall_curve(_read_holdout_scores(spark, data_dir))


def precision_recall_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's precision-recall curve with 100 points, regardless of the number of scores."""
    return curves.approx_precision_recall_curve(_read_holdout_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's trade-off between false negatives and false positives for thresholds from 0 to 1."""
    return curves.sweep_thresholds(_read_holdout_scores(spark, data_dir))


def threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest thresholds at which each model reaches 80, 90, 95 and 99% recall, and their cost."""
    return curves.find_thresholds_for_recall(_read_holdout_scores(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of all models, ranked by ROC AUC and then fraud-class F1."""
    ranked = selection.rank_models(
        evaluation.compute_metrics(_read_holdout_scores(spark, data_dir))
    )
    return ranked.select(
        MODEL,
        "n_rows",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "f1_weighted",
        "auc",
        "place",
    )


def metric_display_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model metrics in long format with display text, for tables and bar charts."""
    return selection.format_metrics_for_display(
        evaluation.compute_metrics(_read_holdout_scores(spark, data_dir))
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model by ROC AUC and the best model by recall."""
    best = selection.select_best_per_rule(
        evaluation.compute_metrics(_read_holdout_scores(spark, data_dir))
    )
    return best.select("rule", MODEL, "auc", "f1", "recall")


def model_quality_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report classification metrics and the total amount of missed fraud per model and payment type."""
    missed_amount = F.coalesce(
        F.when(is_outcome("fn"), finite_or_null(F.col("amount"))), F.lit(0.0)
    )
    metrics = evaluation.compute_metrics(
        _read_holdout_scores(spark, data_dir),
        [MODEL, TYPE],
        {"missed_amount": missed_amount},
    )
    return metrics.select(
        MODEL, TYPE, *OUTCOMES, "precision", "recall", "f1", "auc", "missed_amount"
    )


def missed_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the false-negative cases and the models that missed each one."""
    return evaluation.find_missed_frauds(_read_holdout_scores(spark, data_dir))
