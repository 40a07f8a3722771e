"""Classification metrics for scored rows.

Scored rows have non-null ``isFraud``, ``fraud_probability`` and ``fraud_prediction`` columns, plus
grouping keys such as ``model``. All groups are evaluated together.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.labels import predict_label, is_fraud
from riskframe.functions.measures import (
    OUTCOMES,
    all_metrics,
    class_metrics,
    outcome_counts,
)
from riskframe.functions.numbers import divide_large_decimals
from riskframe.operators.lookup import lookup_join
from riskframe.operators.score_levels import (
    CUTOFFS,
    CUTOFFS_REACHED,
    SCORE_BUCKET,
    aggregate_by_score,
    estimate_fraud_score_cutoffs,
    bucketize_by_cutoffs,
)
from riskframe.schema import DEFAULT_THRESHOLD, LABEL, MODEL, PREDICTION, PROBABILITY

# Each fraud/non-fraud pair adds 2 if it is concordant (the fraud scores higher) and 1 if it is tied. Pair
# counts overflow a 64-bit integer at a few billion rows, so they are stored as decimals.
_CONCORDANCE = "points"
_PAIR_COUNT_TYPE = "decimal(19,0)"


def to_scored_rows(
    scores: DataFrame, column: str, threshold: Column | float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Convert to scored rows, dropping any without a label or a fraud probability in ``column``."""
    valid_df = scores.filter(
        F.col(LABEL).isNotNull() & F.col(column).isNotNull() & ~F.isnan(column)
    )
    return valid_df.withColumnRenamed(column, PROBABILITY).withColumn(
        PREDICTION, predict_label(F.col(PROBABILITY), threshold)
    )


def count_outcomes(scored: DataFrame, keys: Sequence[str] = (MODEL,)) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn`` and the metrics derived from them for each group."""
    return scored.groupBy(*keys).agg(*outcome_counts()).withColumns(all_metrics())


def confusion_matrix(outcomes: DataFrame, keys: Sequence[str] = (MODEL,)) -> DataFrame:
    """Unpivot outcome counts into four rows per group, including cells with a zero count."""
    cells = [
        F.struct(
            F.lit(label).alias(LABEL),
            F.lit(prediction).alias("prediction"),
            F.col(name).alias("n_rows"),
        )
        for name, (label, prediction) in OUTCOMES.items()
    ]
    return outcomes.select(*keys, F.inline(F.array(*cells)))


def classification_report(
    outcomes: DataFrame, keys: Sequence[str] = (MODEL,)
) -> DataFrame:
    """Report per-class precision, recall, F1 and support from outcome counts, plus averages and accuracy."""
    non_fraud = class_metrics(0)
    fraud = class_metrics(1)
    non_frauds = F.col("non_frauds")
    frauds = F.col("frauds")
    n_rows = F.col("n_rows")
    entries = {
        "0": (non_fraud, non_frauds),
        "1": (fraud, frauds),
        "accuracy": (dict.fromkeys(fraud, F.col("accuracy")), n_rows),
        "macro avg": (
            {name: (non_fraud[name] + fraud[name]) / 2 for name in fraud},
            n_rows,
        ),
        "weighted avg": (
            {
                name: (non_fraud[name] * non_frauds + fraud[name] * frauds) / n_rows
                for name in fraud
            },
            n_rows,
        ),
    }
    report_rows = [
        F.struct(
            F.lit(entry).alias("entry"),
            *(value.alias(name) for name, value in metrics.items()),
            support.alias("support"),
        )
        for entry, (metrics, support) in entries.items()
    ]
    return outcomes.select(*keys, F.inline(F.array(*report_rows)))


def compute_metrics(
    scored: DataFrame,
    keys: Sequence[str] = (MODEL,),
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the ``count_outcomes`` metrics, the exact ROC ``auc`` and the total of each expression in ``sums``.

    AUC is the fraction of fraud/non-fraud pairs in which the fraud scores higher, with ties counted as half.
    It is null if either class is absent. Pairs are counted with cumulative sums and never materialized.
    """
    sums = sums or {}
    sum_cols = [*OUTCOMES, *sums]
    score_levels = aggregate_by_score(
        scored, keys, [*outcome_counts(), *(F.sum(v).alias(k) for k, v in sums.items())]
    )
    buckets = _merge_score_levels(
        _with_tied_pairs(score_levels), [*keys, SCORE_BUCKET], PROBABILITY, sum_cols
    )
    return _with_metrics_and_auc(
        _merge_score_levels(buckets, keys, SCORE_BUCKET, sum_cols)
    )


def compute_approx_metrics(scored: DataFrame, n_levels: int = 1000) -> DataFrame:
    """Approximate ``compute_metrics`` per model using about ``n_levels`` score levels, avoiding a large shuffle.

    The levels are quantiles of the model's fraud scores and the intervals between them. Only pairs within the
    same interval can be misranked, which bounds the AUC error at about ``1 / n_levels + 1 / SKETCH_ACCURACY``
    regardless of the scale of the scores.
    """
    n_cutoffs = n_levels // 2
    cutoffs = estimate_fraud_score_cutoffs(
        scored, [i / (n_cutoffs - 1) for i in range(n_cutoffs)]
    )
    bucketed = bucketize_by_cutoffs(
        lookup_join(scored, cutoffs, MODEL, "left"), n_cutoffs
    )
    at_cutoff = F.get(CUTOFFS, F.col(CUTOFFS_REACHED) - 1).eqNullSafe(
        F.col(PROBABILITY)
    )
    level = 2 * F.col(CUTOFFS_REACHED) - at_cutoff.cast("int")
    level_counts = bucketed.groupBy(MODEL, level.alias("level")).agg(*outcome_counts())
    return _with_metrics_and_auc(
        _merge_score_levels(
            _with_tied_pairs(level_counts), [MODEL], "level", list(OUTCOMES)
        )
    )


def _count_pairs(frauds: Column, non_frauds: Column) -> Column:
    """Count fraud/non-fraud pairs. Null if there are no frauds, so most score levels skip slow decimal arithmetic."""
    return F.when(
        frauds > 0, frauds.cast(_PAIR_COUNT_TYPE) * non_frauds.cast(_PAIR_COUNT_TYPE)
    )


def _class_sizes() -> tuple[Column, Column]:
    return F.col("tp") + F.col("fn"), F.col("fp") + F.col("tn")


def _with_tied_pairs(levels: DataFrame) -> DataFrame:
    return levels.withColumn(_CONCORDANCE, _count_pairs(*_class_sizes()))


def _merge_score_levels(
    levels: DataFrame, keys: Sequence[str], sort_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Aggregate each group's score levels into one row, adding the concordant pairs that span different levels."""
    frauds, non_frauds = _class_sizes()
    window = (
        Window.partitionBy(*keys)
        .orderBy(sort_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative = levels.withColumn("below", F.sum(non_frauds).over(window) - non_frauds)
    return cumulative.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        F.sum(F.col(_CONCORDANCE) + _count_pairs(frauds, 2 * F.col("below"))).alias(
            _CONCORDANCE
        ),
    )


def _with_metrics_and_auc(group_totals: DataFrame) -> DataFrame:
    frauds, non_frauds = _class_sizes()
    auc = divide_large_decimals(
        F.col(_CONCORDANCE), _count_pairs(frauds, 2 * non_frauds)
    )
    return group_totals.withColumns({**all_metrics(), "auc": auc}).drop(_CONCORDANCE)


def find_missed_frauds(scored: DataFrame, case_col: str = "case_id") -> DataFrame:
    """Return the fraud cases that at least one model scored but never flagged, with the names of those models."""
    model_results = (
        scored.filter(is_fraud())
        .groupBy(case_col, MODEL)
        .agg(
            (F.max(PREDICTION) == 0).alias("missed"),
            F.max(PROBABILITY).alias(PROBABILITY),
        )
    )
    cases = model_results.groupBy(case_col).agg(
        F.count("*").cast("int").alias("models_scored"),
        F.count_if("missed").cast("int").alias("models_missed"),
        F.sort_array(F.collect_list(F.when(F.col("missed"), F.col(MODEL)))).alias(
            "missed_by"
        ),
        F.max(PROBABILITY).alias("best_score"),
    )
    return cases.filter(F.col("models_missed") > 0)
