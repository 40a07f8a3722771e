"""Model ranking, selection and display formatting, from a table with one row of metrics per model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.text import metric_text
from riskframe.schema import MODEL

# The primary and tie-breaking metric for each selection rule.
SELECTION_RULES = {"auc": ("auc", "f1"), "recall": ("recall", "auc")}

# Metric display names for tables and charts.
METRIC_TITLES = {
    "accuracy": "Accuracy",
    "precision": "Precision",
    "recall": "Recall",
    "f1": "F1 Score",
    "auc": "AUC",
}


def _ranking_key(rule: str) -> Column:
    """Return a sort key that puts the best model first. Nulls sort last; ties are broken by model name."""
    primary, secondary = (
        F.coalesce(-F.col(name), F.lit(1.0)) for name in SELECTION_RULES[rule]
    )
    return F.struct(primary.alias("first"), secondary.alias("second"), MODEL)


def rank_models(metrics: DataFrame, rule: str = "auc") -> DataFrame:
    """Add ``place``, the rank under ``rule`` (1 is best). The unpartitioned window holds only one row per model."""
    return metrics.withColumn(
        "place", F.row_number().over(Window.orderBy(_ranking_key(rule)))
    )


def get_best_model_name(metrics: DataFrame, rule: str = "auc") -> str:
    """Return the name of the best model under ``rule``."""
    return metrics.orderBy(_ranking_key(rule)).first()[MODEL]


def select_best_per_rule(metrics: DataFrame) -> DataFrame:
    """Return one row per ``rule``, with the metrics of its top-ranked model."""
    rule_keys = F.array(
        *(
            F.struct(F.lit(rule).alias("rule"), _ranking_key(rule).alias("demerit"))
            for rule in SELECTION_RULES
        )
    )
    candidates = metrics.select(F.struct("*").alias("measures"), F.inline(rule_keys))
    return (
        candidates.groupBy("rule")
        .agg(F.min_by("measures", "demerit").alias("best"))
        .select("rule", "best.*")
    )


def format_metrics_for_display(metrics: DataFrame) -> DataFrame:
    """Unpivot to one row per model and metric, with its display name and formatted value."""
    renamed = metrics.select(
        MODEL, *(F.col(name).alias(title) for name, title in METRIC_TITLES.items())
    )
    long_form = renamed.unpivot(MODEL, None, "metric", "value")
    return long_form.withColumn("value_text", metric_text(F.col("value")))
