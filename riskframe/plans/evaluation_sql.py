"""DuckDB reference SQL for the evaluation queries."""

from riskframe.plans.shared_sql import (
    F1,
    PRECISION,
    RECALL,
    not_nan,
    confusion_counts_sql,
    ratio,
)

_WITH_VALID_SCORES = "WITH usable AS (SELECT * FROM holdout_scores WHERE isFraud IS NOT NULL AND NOT isnan(score))"


def _build_metrics_cte(group_keys: str) -> str:
    """Build the CTEs for per-group metrics; ROC AUC uses the mid-ranks of fraud rows (Mann-Whitney U)."""
    return f"""{_WITH_VALID_SCORES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY score)
        + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2 AS mid_rank
    FROM usable
), quality AS (
    SELECT {group_keys}, count(*) AS n_rows, {confusion_counts_sql("score > 0.5")}, tp + fn AS frauds, fp + tn AS non_frauds,
        (tp + tn) / n_rows AS accuracy, {PRECISION}, {RECALL}, {F1},
        (f1 * frauds + {ratio("2 * tn", "2 * tn + fp + fn")} * non_frauds) / n_rows AS f1_weighted,
        (sum(mid_rank * isFraud) - frauds * (frauds + 1) / 2) / nullif(frauds * non_frauds, 0) AS auc,
        coalesce(sum({not_nan("amount")}) FILTER (isFraud = 1 AND score <= 0.5), 0) AS missed_amount
    FROM ranked GROUP BY {group_keys}
)"""


_WITH_METRICS = _build_metrics_cte("model")

_WITH_CURVE_POINTS = f"""{_WITH_VALID_SCORES},
points AS (
    SELECT DISTINCT model, score AS threshold,
        (sum(isFraud) OVER above)::BIGINT AS tp, (sum(1 - isFraud) OVER above)::BIGINT AS fp,
        sum(isFraud) OVER whole AS frauds, sum(1 - isFraud) OVER whole AS non_frauds
    FROM usable WINDOW whole AS (PARTITION BY model), above AS (PARTITION BY model ORDER BY score DESC)
)"""

APPLY_DECISION_THRESHOLD = f"""
SELECT *, (score > 0.3)::INTEGER AS prediction, (score > 0.5)::INTEGER AS default_prediction,
    ['tn', 'fp', 'fn', 'tp'][1 + prediction + 2 * isFraud] AS outcome
FROM (SELECT case_id, model, isFraud, {not_nan("score")} AS score FROM holdout_scores)
"""

CONFUSION_COUNTS = f"""{_WITH_VALID_SCORES}
SELECT model, threshold_pct, actual AS isFraud, prediction,
    count(*) FILTER (usable.isFraud = actual AND (score > threshold_pct / 100) = (prediction = 1)) AS n_rows
FROM usable, (VALUES (30), (50)) t(threshold_pct), (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(prediction)
GROUP BY model, threshold_pct, actual, prediction
"""

PER_CLASS_REPORT = f"""{_WITH_METRICS},
classes AS (
    SELECT model, entry, {PRECISION}, {RECALL}, {F1}, tp + fn AS support
    FROM (SELECT model, '1' AS entry, tp, fp, fn FROM quality UNION ALL SELECT model, '0', tn, fn, fp FROM quality)
)
SELECT * FROM classes
UNION ALL SELECT model, 'accuracy', accuracy, accuracy, accuracy, n_rows FROM quality
UNION ALL SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
    FROM classes GROUP BY model
UNION ALL SELECT model, 'weighted avg', sum(precision * support) / sum(support),
    sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY model
"""

ROC_AREA_EXACT = f"{_WITH_METRICS} SELECT model, frauds, non_frauds, auc FROM quality"

ROC_POINTS = f"""{_WITH_CURVE_POINTS}
SELECT model, threshold, tp, fp, tp / nullif(frauds, 0) AS tpr, fp / nullif(non_frauds, 0) AS fpr FROM points
"""

PRECISION_RECALL_POINTS = f"""{_WITH_CURVE_POINTS}
SELECT model, row_number() OVER (PARTITION BY model ORDER BY threshold NULLS LAST) AS point_no,
    threshold, precision, recall
FROM (
    SELECT model, threshold, tp / (tp + fp) AS precision, coalesce(tp / nullif(frauds, 0), 1) AS recall FROM points
    UNION ALL SELECT DISTINCT model, NULL, 1, 0 FROM usable
)
"""

THRESHOLD_SWEEP = f"""{_WITH_VALID_SCORES}
SELECT model, pct::INTEGER AS threshold_pct, {confusion_counts_sql("score > pct / 100")}, {PRECISION}, {RECALL}, {F1}
FROM (SELECT *, unnest(range(101)) AS pct FROM usable) GROUP BY model, pct
"""

THRESHOLD_FOR_RECALL = f"""{_WITH_CURVE_POINTS}
SELECT model, target_pct, threshold AS cutoff, tp, fp, tp / frauds AS recall, tp / (tp + fp) AS precision
FROM (SELECT *, unnest([80, 90, 95, 99]) AS target_pct FROM points)
WHERE frauds > 0 AND 100 * tp >= target_pct * frauds
QUALIFY threshold = max(threshold) OVER (PARTITION BY model, target_pct)
"""

MODEL_LEADERBOARD = f"""{_WITH_METRICS}
SELECT model, n_rows, accuracy, precision, recall, f1, f1_weighted, auc,
    (row_number() OVER (ORDER BY auc DESC NULLS LAST, f1 DESC, model))::INTEGER AS place
FROM quality
"""

METRIC_DISPLAY_ROWS = f"""{_WITH_METRICS}
SELECT *, coalesce(round(value::DECIMAL(18, 14), 3)::VARCHAR, '') AS value_text
FROM (
    SELECT model, unnest(['Accuracy', 'Precision', 'Recall', 'F1 Score', 'AUC']) AS metric,
        unnest([accuracy, precision, recall, f1, auc]) AS value
    FROM quality
)
"""

SELECT_BEST_MODEL = f"""{_WITH_METRICS}
(SELECT 'auc' AS rule, model, auc, f1, recall FROM quality ORDER BY auc DESC NULLS LAST, f1 DESC, model LIMIT 1)
UNION ALL
(SELECT 'recall', model, auc, f1, recall FROM quality ORDER BY recall DESC, auc DESC NULLS LAST, model LIMIT 1)
"""

MODEL_QUALITY_BY_TYPE = f"""{_build_metrics_cte("model, type")}
SELECT model, type, tp, fp, fn, tn, precision, recall, f1, auc, missed_amount FROM quality
"""

MISSED_FRAUDS = f"""{_WITH_VALID_SCORES}
SELECT case_id, count(*)::INTEGER AS models_scored, (count(*) FILTER (top <= 0.5))::INTEGER AS models_missed,
    list(model ORDER BY model) FILTER (top <= 0.5) AS missed_by, max(top) AS best_score
FROM (SELECT case_id, model, max(score) AS top FROM usable WHERE isFraud = 1 GROUP BY case_id, model)
GROUP BY case_id HAVING models_missed > 0
"""
