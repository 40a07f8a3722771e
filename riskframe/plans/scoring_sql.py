"""DuckDB reference SQL for the scorecard queries."""

from riskframe.plans.ingestion_sql import WITH_UPLOADS
from riskframe.plans.shared_sql import (
    F1,
    MONEY_FROM_TEXT,
    LATEST_SCORECARD,
    PRECISION,
    RECALL,
    WITH_CLEAN,
    confusion_counts_sql,
    apply_scorecards_sql,
)

SCORE_UPLOAD_WITH_SCORECARD = f"""
WITH numbers AS (SELECT row_id, type, {MONEY_FROM_TEXT} FROM scoring_rows)
SELECT scoring_rows.*, (fraud_probability > threshold)::INTEGER AS fraud_prediction, fraud_probability
FROM scoring_rows JOIN ({apply_scorecards_sql("numbers", LATEST_SCORECARD)}) USING (row_id)
"""

SCORE_UPLOADED_FILES = f"""{WITH_UPLOADS},
numbers AS (
    SELECT line_id, upload_id, type, {MONEY_FROM_TEXT}
    FROM records JOIN uploads USING (upload_id) WHERE purpose <> 'train'
)
SELECT line_id, upload_id, (fraud_probability > threshold)::INTEGER AS fraud_prediction, fraud_probability
FROM ({apply_scorecards_sql("numbers", LATEST_SCORECARD)})
"""

BACKTEST_SCORECARDS = f"""{WITH_CLEAN}
SELECT model_id, model_name, {confusion_counts_sql("fraud_probability > threshold")}, {PRECISION}, {RECALL}, {F1}
FROM ({apply_scorecards_sql("clean", "scorecards")}) GROUP BY model_id, model_name
"""
