"""DuckDB reference SQL for the cleaning queries."""

from riskframe.plans.shared_sql import (
    IS_COMPLETE,
    MONEY_FROM_TEXT,
    WITH_CLEAN,
    parse_decimal_sql,
)

_LABEL = f"trunc({parse_decimal_sql('isFraud')})"

CLEAN_TRANSACTIONS = f"{WITH_CLEAN} SELECT * FROM clean"

CLEANING_AUDIT = f"""{WITH_CLEAN}
SELECT isFraud, count(*) AS raw_rows, count(*) FILTER (NOT complete) AS incomplete_rows,
    count(*) FILTER (complete AND NOT kept) AS repeated_rows, count(*) FILTER (kept) AS clean_rows
FROM (SELECT isFraud, {IS_COMPLETE} AS complete, row_id IN (SELECT row_id FROM clean) AS kept FROM payment_log)
GROUP BY isFraud
"""

COERCE_UPLOAD_CELLS = f"""
SELECT row_id, type, {MONEY_FROM_TEXT}, {_LABEL}::INTEGER AS isFraud FROM training_rows WHERE {_LABEL} IN (0, 1)
"""

CHECK_UPLOAD_LABELS = f"""
SELECT count(*) AS n_rows, count(*) FILTER (whole IS NULL) AS unlabelled,
    count(*) FILTER (whole = 0) AS non_frauds, count(*) FILTER (whole = 1) AS frauds,
    count(*) FILTER (whole NOT IN (0, 1)) AS other_labels, least(frauds, non_frauds) AS smallest_class,
    smallest_class >= 1 AS can_train, smallest_class >= 2 AS can_stratify
FROM (SELECT {_LABEL} AS whole FROM training_rows)
"""
