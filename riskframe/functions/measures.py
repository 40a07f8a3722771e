"""Confusion matrix counts and the classification metrics derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.schema import LABEL, PREDICTION

# The cells of a confusion matrix, as (label, prediction).
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

_TOTAL_COUNT_SQL = "tp + fp + fn + tn"


def is_outcome(name: str) -> Column:
    """Check whether a row falls into the named confusion matrix cell."""
    label, prediction = OUTCOMES[name]
    return F.expr(f"{LABEL} = {label} AND {PREDICTION} = {prediction}")


def outcome() -> Column:
    """Return the name of a row's confusion matrix cell; null if the label or prediction is null."""
    return F.coalesce(*(F.when(is_outcome(name), name) for name in OUTCOMES))


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count ``tp``, ``fp``, ``fn`` and ``tn``."""
    return [F.count_if(is_outcome(name)).alias(name) for name in OUTCOMES]


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _class_metric_formulas(label: int) -> dict[str, str]:
    tp, fp, fn = ("tp", "fp", "fn") if label == 1 else ("tn", "fn", "fp")
    return {
        "precision": _safe_divide_sql(tp, f"{tp} + {fp}"),
        "recall": _safe_divide_sql(tp, f"{tp} + {fn}"),
        "f1": _safe_divide_sql(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def class_metrics(label: int = 1) -> dict[str, Column]:
    """Compute one class's ``precision``, ``recall`` and ``f1`` from the confusion matrix counts; 0/0 yields 0."""
    return {
        name: F.expr(formula) for name, formula in _class_metric_formulas(label).items()
    }


def all_metrics() -> dict[str, Column]:
    """Compute class counts, ``accuracy``, the fraud class's metrics and ``f1_weighted``.

    ``f1`` is the fraud class's F1. ``f1_weighted`` averages both classes' F1 weighted by support, so it stays
    high even for a model that detects no fraud at all.
    """
    non_fraud = _class_metric_formulas(0)
    fraud = _class_metric_formulas(1)
    formulas = {
        "n_rows": _TOTAL_COUNT_SQL,
        "frauds": "tp + fn",
        "non_frauds": "fp + tn",
        "accuracy": _safe_divide_sql("tp + tn", _TOTAL_COUNT_SQL),
        **fraud,
        "f1_weighted": _safe_divide_sql(
            f"{fraud['f1']} * (tp + fn) + {non_fraud['f1']} * (fp + tn)",
            _TOTAL_COUNT_SQL,
        ),
    }
    return {name: F.expr(formula) for name, formula in formulas.items()}
