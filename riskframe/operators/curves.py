"""ROC curves, precision-recall curves and threshold sweeps per model.

The input is a scored DataFrame, as described in ``riskframe.operators.evaluation``, with a ``model`` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.functions.labels import is_fraud
from riskframe.functions.measures import class_metrics
from riskframe.operators.lookup import lookup_join
from riskframe.operators.score_levels import (
    CUTOFFS,
    CUTOFFS_REACHED,
    SCORE_BUCKET,
    aggregate_by_score,
    estimate_fraud_score_cutoffs,
    bucketize_by_cutoffs,
)
from riskframe.runtime import checkpoint
from riskframe.schema import MODEL, PROBABILITY

RECALL_TARGETS = (80, 90, 95, 99)


def _class_counts() -> list[Column]:
    return [F.count_if(is_fraud()).alias("tp"), F.count_if(~is_fraud()).alias("fp")]


def compute_cumulative_counts(scored_df: DataFrame) -> DataFrame:
    """Compute each model's cumulative counts at or above every distinct score, returned as ``threshold``.

    ``tp``, ``fp`` and ``rank`` count frauds, non-frauds and distinct scores; ``frauds``, ``non_frauds`` and
    ``scores`` are the corresponding totals per model. ``tp_gained`` is the fraud count at exactly this score.
    """
    total_names = {"tp": "frauds", "fp": "non_frauds", "rank": "scores"}
    counts_df = aggregate_by_score(scored_df, [MODEL], _class_counts()).withColumn(
        "rank", F.lit(1)
    )

    # Each score bucket starts with a null-score offset row holding the totals of all higher buckets. Running
    # sums within a bucket then equal running sums over the whole model, which avoids a join.
    model_window = Window.partitionBy(MODEL)
    buckets_df = counts_df.groupBy(MODEL, SCORE_BUCKET).agg(
        *(F.sum(name).alias(name) for name in total_names)
    )
    offsets_df = buckets_df.select(
        MODEL,
        SCORE_BUCKET,
        *(
            (
                F.sum(name).over(model_window.orderBy(F.desc(SCORE_BUCKET)))
                - F.col(name)
            ).alias(name)
            for name in total_names
        ),
        *(
            F.sum(name).over(model_window).alias(total_name)
            for name, total_name in total_names.items()
        ),
    )
    running_window = (
        Window.partitionBy(MODEL, SCORE_BUCKET)
        .orderBy(F.desc_nulls_first(PROBABILITY))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_df = counts_df.unionByName(offsets_df, allowMissingColumns=True).select(
        MODEL,
        F.col(PROBABILITY).alias("threshold"),
        F.col("tp").alias("tp_gained"),
        *(F.sum(name).over(running_window).alias(name) for name in total_names),
        *(
            F.first(total_name).over(running_window).alias(total_name)
            for total_name in total_names.values()
        ),
    )
    return cumulative_df.filter(F.col("threshold").isNotNull())


def roc_curve(scored_df: DataFrame) -> DataFrame:
    """Return each model's true and false positive rates at every distinct score."""
    return compute_cumulative_counts(scored_df).select(
        MODEL,
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "frauds").alias("tpr"),
        F.try_divide("fp", "non_frauds").alias("fpr"),
    )


def precision_recall_curve(scored_df: DataFrame) -> DataFrame:
    """Return each model's precision and recall at every distinct score, numbered by ascending threshold.

    The curve ends with a null-threshold point at precision 1 and recall 0. If a model has no fraud rows,
    it has no false negatives, so its recall is defined as 1.
    """

    def make_point(
        point_no: Column, threshold: Column, precision: Column, recall: Column
    ) -> Column:
        fields = {
            "point_no": point_no,
            "threshold": threshold,
            "precision": precision,
            "recall": recall,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    tp = F.col("tp")
    last_point_no = F.col("scores") + 1
    recall = F.coalesce(F.try_divide(tp, "frauds"), F.lit(1.0))
    point = make_point(
        last_point_no - F.col("rank"),
        F.col("threshold"),
        tp / (tp + F.col("fp")),
        recall,
    )
    end_point = make_point(last_point_no, F.lit(None), F.lit(1.0), F.lit(0.0))
    points = F.when(F.col("rank") == 1, F.array(point, end_point)).otherwise(
        F.array(point)
    )
    return compute_cumulative_counts(scored_df).select(MODEL, F.inline(points))


def find_thresholds_for_recall(
    scored_df: DataFrame, target_pcts: Sequence[int] = RECALL_TARGETS
) -> DataFrame:
    """Find each model's highest inclusive ``cutoff`` that achieves each target recall percentage.

    Only the fraud rows are sorted. The far more numerous non-fraud rows are counted against the cutoffs unsorted.
    """
    if not all(0 < pct <= 100 for pct in target_pcts):
        raise InputError("A recall target must be above 0 and at most 100 percent.")
    targets = F.lit(sorted(target_pcts, reverse=True))
    tp = F.col("tp")
    scaled_target = F.col("target_pct") * F.col("frauds")
    candidates_df = compute_cumulative_counts(scored_df.filter(is_fraud())).withColumn(
        "target_pct", F.explode(targets)
    )
    crossings_df = candidates_df.filter(
        (100 * tp >= scaled_target) & (100 * (tp - F.col("tp_gained")) < scaled_target)
    )
    cutoffs_df = crossings_df.groupBy(MODEL).agg(
        F.sort_array(F.collect_list("threshold")).alias(CUTOFFS)
    )
    return _evaluate_at_cutoffs(
        scored_df, checkpoint(cutoffs_df), len(target_pcts)
    ).select(
        MODEL,
        F.get(targets, "position").alias("target_pct"),
        F.col("threshold").alias("cutoff"),
        "tp",
        "fp",
        "recall",
        "precision",
    )


def sweep_thresholds(scored_df: DataFrame) -> DataFrame:
    """Compute each model's confusion matrix, flagging scores strictly above each ``threshold_pct`` from 0 to 100."""
    score = F.col(PROBABILITY)
    nearest_pct = F.rint(score * 100)
    n_exceeded = nearest_pct.cast("int") + (score > nearest_pct / 100).cast("int")
    return _count_outcomes_by_cutoff(
        scored_df.withColumn(CUTOFFS_REACHED, n_exceeded), 101
    ).withColumnRenamed("position", "threshold_pct")


def approx_precision_recall_curve(scored_df: DataFrame) -> DataFrame:
    """Return each model's precision near every ``recall_pct`` from 1 to 100, without sorting its scores.

    The thresholds are approximate quantiles of the fraud scores; precision and recall at those thresholds are exact.
    """
    n_points = 100
    cutoffs_df = estimate_fraud_score_cutoffs(
        scored_df, [i / n_points for i in range(n_points)]
    )
    return _evaluate_at_cutoffs(scored_df, cutoffs_df, n_points).select(
        MODEL,
        (n_points - F.col("position")).alias("recall_pct"),
        (F.col("tp") + F.col("fn")).alias("frauds"),
        "threshold",
        "precision",
        "recall",
    )


def _evaluate_at_cutoffs(
    scored_df: DataFrame, cutoffs_df: DataFrame, size: int
) -> DataFrame:
    """Compute each model's confusion matrix at its ``size`` ascending cutoffs, flagging scores >= ``threshold``."""
    metrics_df = _count_outcomes_by_cutoff(
        bucketize_by_cutoffs(lookup_join(scored_df, cutoffs_df, MODEL), size), size
    )
    thresholds_df = cutoffs_df.select(
        MODEL, F.posexplode(CUTOFFS).alias("position", "threshold")
    )
    return metrics_df.join(thresholds_df, [MODEL, "position"])


def _count_outcomes_by_cutoff(bucketed_df: DataFrame, size: int) -> DataFrame:
    """Compute the confusion matrix at each ``position`` of ``size`` ascending cutoffs.

    Each row of ``bucketed_df`` must include the number of cutoffs that its score reaches.
    """
    counts_df = bucketed_df.groupBy(MODEL, CUTOFFS_REACHED).agg(*_class_counts())
    histograms_df = counts_df.groupBy(MODEL).agg(
        F.collect_list(F.struct(CUTOFFS_REACHED, "tp", "fp")).alias("bins"),
        F.sum("tp").alias("frauds"),
        F.sum("fp").alias("non_frauds"),
    )

    def count_flagged(field: str) -> Column:
        flagged_bins = F.filter(
            "bins", lambda bucket: bucket[CUTOFFS_REACHED] > F.col("position")
        )
        return F.aggregate(
            flagged_bins,
            F.lit(0).cast("bigint"),
            lambda acc, bucket: acc + bucket[field],
        )

    return (
        histograms_df.withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
        )
        .withColumns({"tp": count_flagged("tp"), "fp": count_flagged("fp")})
        .withColumns(
            {
                "fn": F.col("frauds") - F.col("tp"),
                "tn": F.col("non_frauds") - F.col("fp"),
            }
        )
        .withColumns(class_metrics())
        .drop("bins", "frauds", "non_frauds")
    )
