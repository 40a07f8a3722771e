"""Model-agnostic evaluation reports computed from scores on labelled data."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.curves import approx_precision_recall_curve, sweep_thresholds
from riskframe.operators.evaluation import (
    to_scored_rows,
    classification_report,
    confusion_matrix,
    compute_metrics,
)
from riskframe.operators.selection import format_metrics_for_display, rank_models
from riskframe.runtime import checkpoint
from riskframe.schema import (
    DEFAULT_THRESHOLD,
    LABEL,
    MODEL,
    PROBABILITY,
    require_columns,
)
from riskframe.sources.writers import write_tables


def evaluate_scores(
    spark: SparkSession,
    source: str,
    output: str,
    column: str = PROBABILITY,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Evaluate the models in a Parquet table of ``model``, ``isFraud`` and scores, and return their ``leaderboard``.

    Also writes display-formatted ``metrics``, ``class_reports``, ``confusion_counts``, ``threshold_sweep`` and a
    100-point ``precision_recall`` curve per model.
    """
    required = (MODEL, LABEL, column)
    scored = to_scored_rows(
        require_columns(spark.read.parquet(source), required).select(*required),
        column,
        threshold,
    )
    metrics = checkpoint(compute_metrics(scored))
    tables = {
        "leaderboard": rank_models(metrics),
        "metrics": format_metrics_for_display(metrics),
        "class_reports": classification_report(metrics),
        "confusion_counts": confusion_matrix(metrics),
        "threshold_sweep": sweep_thresholds(scored),
        "precision_recall": approx_precision_recall_curve(scored),
    }
    return write_tables(tables, output)["leaderboard"]
