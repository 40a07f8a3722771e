"""DuckDB reference SQL for the sampling queries."""

from riskframe.plans.shared_sql import (
    IS_TEST,
    SAMPLE_HASH,
    SPLIT_HASH,
    WITH_CLEAN,
    WITH_SAMPLE,
)

_UNDERSAMPLED = f"clean WHERE isFraud = 1 OR {SAMPLE_HASH} < '0ccccccc'"
_CLASS_BALANCE_AGGS = (
    "count(*) AS n_rows, count(*) FILTER (isFraud = 1) AS frauds, count(*) FILTER (isFraud = 0) AS non_frauds, "
    "non_frauds / nullif(frauds, 0) AS class_ratio"
)

EXPLORATION_SAMPLE = f"{WITH_SAMPLE} SELECT * FROM drawn"

UNDERSAMPLE_NON_FRAUD = f"{WITH_CLEAN} SELECT * FROM {_UNDERSAMPLED}"

HOLDOUT_SPLIT = f"""{WITH_CLEAN}
SELECT row_id, isFraud, CASE WHEN {IS_TEST} THEN 'test' ELSE 'train' END AS split FROM clean
"""

STRATIFIED_SPLIT = f"""{WITH_CLEAN},
strata AS (
    SELECT *, CASE WHEN 1 IN (SELECT count(*) FROM clean GROUP BY isFraud) THEN 0 ELSE isFraud END AS stratum
    FROM clean
)
SELECT row_id, isFraud, CASE
    WHEN row_number() OVER (PARTITION BY stratum ORDER BY {SPLIT_HASH}, row_id)
        <= round(count(*) OVER (PARTITION BY stratum) / 5) THEN 'test' ELSE 'train' END AS split
FROM strata
"""

SAMPLING_STAGE_COUNTS = f"""{WITH_SAMPLE}
SELECT 'clean' AS stage, {_CLASS_BALANCE_AGGS} FROM clean
UNION ALL SELECT 'undersample', {_CLASS_BALANCE_AGGS} FROM {_UNDERSAMPLED}
UNION ALL SELECT 'exploration_sample', {_CLASS_BALANCE_AGGS} FROM drawn
UNION ALL SELECT 'test', {_CLASS_BALANCE_AGGS} FROM clean WHERE {IS_TEST}
UNION ALL SELECT 'train', {_CLASS_BALANCE_AGGS} FROM clean WHERE NOT {IS_TEST}
"""
