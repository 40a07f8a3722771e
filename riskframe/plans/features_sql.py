"""DuckDB reference SQL for the feature queries."""

from riskframe.plans.shared_sql import (
    IS_TEST,
    MONEY_FROM_TEXT,
    NUMERIC_FEATURES,
    CONTINUOUS_FEATURES,
    WITH_CLEAN,
    WITH_FEATURES,
    derived_features_sql,
    format_each,
)

_TRAINING_MEAN = "(SELECT avg(amount) FROM training_numbers)"

_WITH_SPLIT = f"""{WITH_CLEAN},
sides AS (SELECT *, CASE WHEN {IS_TEST} THEN 'test' ELSE 'train' END AS split FROM clean),
learned AS (
    SELECT count(*) FILTER (isFraud = 1) AS p, count(*) FILTER (isFraud = 0) AS n, avg(amount) AS mean_amount
    FROM sides WHERE split = 'train'
)"""

_WITH_UPLOAD = f"""
WITH training_numbers AS (SELECT row_id, type, {MONEY_FROM_TEXT} FROM training_rows),
training AS (SELECT *, {derived_features_sql(_TRAINING_MEAN)} FROM training_numbers),
known AS (
    SELECT coalesce(list(type ORDER BY type), []) AS types, first(type ORDER BY n DESC, type) AS top_type
    FROM (SELECT type, count(*) AS n FROM training_rows WHERE type IS NOT NULL GROUP BY type)
), cells AS (
    SELECT unnest(range(9)) AS slot, unnest({list(NUMERIC_FEATURES)}) AS name,
        unnest([{format_each("{0}", NUMERIC_FEATURES)}]) AS value
    FROM training
), slots AS (
    SELECT slot, name, fill, avg(filled) AS center,
        CASE WHEN min(filled) = max(filled) THEN 1 ELSE stddev_pop(filled) END AS scale
    FROM (SELECT *, coalesce(median(value) OVER (PARTITION BY slot), 0) AS fill, coalesce(value, fill) AS filled
          FROM cells)
    GROUP BY slot, name, fill
)"""

_ONE_HOT_TYPES = "list_transform(types, lambda t: (t IS NOT DISTINCT FROM coalesce(type, top_type))::DOUBLE)"
_IMPUTE_TEMPLATE = "coalesce({0}, (SELECT fill FROM slots WHERE name = '{0}')) AS {0}"
_SCALE_TEMPLATE = (
    "(SELECT (coalesce({0}, fill) - center) / scale FROM slots WHERE name = '{0}')"
)
_STANDARDIZE_TEMPLATE = (
    "CASE WHEN min({0}) OVER () = max({0}) OVER () THEN 0 "
    "ELSE ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER () END AS {0}"
)

PREPARE_FEATURE_TABLE = f"{WITH_FEATURES} SELECT * FROM features"

TYPE_INDEX_ENCODING = f"""{WITH_FEATURES}
SELECT row_id, type, type_index, list_transform(range(k - 1), lambda i: (i = type_index)::DOUBLE) AS type_encoded
FROM (SELECT *, (SELECT count(*) FROM types) AS k FROM features)
"""

STANDARDIZE_FEATURES = f"{WITH_FEATURES} SELECT row_id, {format_each(_STANDARDIZE_TEMPLATE, NUMERIC_FEATURES)} FROM features"

CLASS_WEIGHTS = f"""{_WITH_SPLIT}
SELECT row_id, isFraud, CASE WHEN isFraud = 1 THEN n / p ELSE 1 END AS ratio_weight,
    (p + n) / (2 * CASE WHEN isFraud = 1 THEN p ELSE n END) AS balanced_weight
FROM sides, learned WHERE split = 'train'
"""

MODEL_INPUT_VECTORS = f"""{_WITH_SPLIT}
SELECT row_id, split, isFraud, [{format_each("{0}", NUMERIC_FEATURES)}] AS features,
    CASE WHEN isFraud = 1 THEN n / p ELSE 1 END AS classWeight
FROM (SELECT *, {derived_features_sql("mean_amount")} FROM sides, learned)
"""

UPLOAD_FEATURES = f"{_WITH_UPLOAD} SELECT * FROM training"

IMPUTE_UPLOAD = f"""{_WITH_UPLOAD}
SELECT row_id, coalesce(type, top_type) AS type, {format_each(_IMPUTE_TEMPLATE, CONTINUOUS_FEATURES)},
    {format_each("(training.{0} IS NULL)::INTEGER", ("type", *CONTINUOUS_FEATURES), " + ")} AS n_filled
FROM training, known
"""

TYPE_INDICATORS_WITH_UNSEEN = f"""{_WITH_UPLOAD}
SELECT row_id, coalesce(type, top_type) AS type_used, {_ONE_HOT_TYPES} AS indicators,
    NOT coalesce(list_contains(types, type_used), false) AS unseen
FROM scoring_rows, known
"""

FIT_PREPROCESSOR = f"""{_WITH_UPLOAD}
SELECT slot::INTEGER AS slot, name, fill, center, scale, NULL::BOOLEAN AS is_mode FROM slots
UNION ALL
SELECT 8 + list_position(types, type), 'type=' || type, NULL, NULL, NULL, type = top_type
FROM (SELECT *, unnest(types) AS type FROM known)
"""

PREPROCESS_SCORING_ROWS = f"""{_WITH_UPLOAD}
SELECT row_id, [{format_each(_SCALE_TEMPLATE, NUMERIC_FEATURES)}] || {_ONE_HOT_TYPES} AS features
FROM (SELECT *, {derived_features_sql(_TRAINING_MEAN)} FROM (SELECT row_id, type, {MONEY_FROM_TEXT} FROM scoring_rows)), known
"""
