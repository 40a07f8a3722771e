"""DuckDB reference SQL for the exploration queries."""

from riskframe.plans.shared_sql import (
    MONEY_COLUMNS,
    MONEY_FROM_TEXT,
    NUMERIC_FEATURES,
    WITH_CLEAN,
    WITH_FEATURES,
    WITH_SAMPLE,
    parse_decimal_sql,
    derived_features_sql,
    format_each,
    not_nan,
)

_FRAUD_RATE_AGGS = "count(*) AS n_rows, count(*) FILTER (isFraud = 1) AS frauds, avg(isFraud) AS fraud_rate"
_NUMERIC_COLUMNS = [
    "step",
    *MONEY_COLUMNS,
    "isFraud",
    "isFlaggedFraud",
    *NUMERIC_FEATURES[len(MONEY_COLUMNS) :],
    "type_index",
]

_WITH_OUTLIER_BOUNDS = f"""{WITH_CLEAN},
fenced AS (
    SELECT * FROM clean JOIN (
        SELECT isFraud, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
            quantile_cont(amount, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM clean GROUP BY isFraud
    ) USING (isFraud)
)"""

EXPLORATION_REPORT = f"""{WITH_SAMPLE}
SELECT isFraud,
    (SELECT count(*) FROM payment_log o WHERE o.isFraud = drawn.isFraud) AS raw_rows,
    (SELECT count(*) FROM clean o WHERE o.isFraud = drawn.isFraud) AS clean_rows,
    count(*) AS sample_rows,
    (SELECT o.type FROM drawn o WHERE o.isFraud = drawn.isFraud
     GROUP BY o.type ORDER BY count(*) DESC, o.type LIMIT 1) AS top_type,
    quantile_cont(amount, 0.25) AS amount_q1, quantile_cont(amount, 0.5) AS amount_median,
    quantile_cont(amount, 0.75) AS amount_q3,
    avg(oldbalanceOrg - newbalanceOrig) AS diff_mean, stddev_samp(oldbalanceOrg - newbalanceOrig) AS diff_sd
FROM drawn GROUP BY isFraud
"""

CLASS_DISTRIBUTION = """
SELECT isFraud, count(*) AS n_rows, count(*) / (SELECT count(*) FROM payment_log) AS share
FROM payment_log GROUP BY isFraud
"""

FRAUD_BY_TYPE = """
SELECT type, count(*) AS Total_Transactions, sum(isFraud)::BIGINT AS Total_Fraud, avg(isFraud) AS fraud_rate
FROM payment_log GROUP BY type
"""

TYPE_CLASS_COUNTS = f"""{WITH_CLEAN}
SELECT type, count(*) FILTER (isFraud = 0) AS non_frauds, count(*) FILTER (isFraud = 1) AS frauds
FROM clean GROUP BY type
"""

AMOUNT_BOX_BY_CLASS = f"""{_WITH_OUTLIER_BOUNDS}
SELECT isFraud, count(*) AS n_rows, q1, median, q3,
    min(amount) FILTER (amount BETWEEN low AND high) AS whisker_low,
    max(amount) FILTER (amount BETWEEN low AND high) AS whisker_high,
    count(*) FILTER (amount < low OR amount > high) AS outliers
FROM fenced GROUP BY isFraud, q1, median, q3
"""

AMOUNT_OUTLIERS = f"""{_WITH_OUTLIER_BOUNDS}
SELECT row_id, type, isFraud, amount, CASE WHEN amount < low THEN 'low' ELSE 'high' END AS side,
    CASE WHEN amount > 0 THEN log10(amount) END AS log10_amount
FROM fenced WHERE amount < low OR amount > high
"""


def _build_correlation_sql(table: str, columns: list[str]) -> str:
    return f"""
    WITH cells AS (
        SELECT row_id, unnest(range({len(columns)})) AS place, unnest({columns}) AS name,
            unnest([{", ".join(columns)}]) AS value
        FROM {table}
    ), pairs AS (
        SELECT x.name AS column_x, y.name AS column_y, x.value + 0 * y.value AS a, y.value + 0 * x.value AS b
        FROM cells x JOIN cells y ON x.row_id = y.row_id AND y.place < x.place
    )
    SELECT column_x, column_y, count(a) AS n_rows,
        CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
    FROM pairs GROUP BY column_x, column_y"""


CORRELATION_LOWER_TRIANGLE = f"{WITH_FEATURES} SELECT * EXCLUDE (n_rows) FROM ({_build_correlation_sql('features', _NUMERIC_COLUMNS)})"

EXPLORATION_SAMPLE_CORRELATIONS = f"""{WITH_FEATURES},
sampled AS (SELECT * FROM features WHERE row_id IN ({WITH_SAMPLE} SELECT row_id FROM drawn))
SELECT * EXCLUDE (n_rows) FROM ({_build_correlation_sql("sampled", _NUMERIC_COLUMNS)})
"""

CORRELATION_WITH_GAPS = f"""
WITH numbers AS (SELECT row_id, {MONEY_FROM_TEXT}, trunc({parse_decimal_sql("isFraud")}) AS whole FROM training_rows),
features AS (
    SELECT *, {derived_features_sql("(SELECT avg(amount) FROM numbers)")}, CASE WHEN whole IN (0, 1) THEN whole END AS isFraud
    FROM numbers
)
SELECT * FROM ({_build_correlation_sql("features", [*NUMERIC_FEATURES, "isFraud"])})
"""

INPUT_DRIFT_DAILY = f"""{WITH_CLEAN},
payments AS (
    SELECT NULL::DATE AS event_day, type, {format_each("{0}", MONEY_COLUMNS)} FROM clean
    UNION ALL
    SELECT make_timestamp(epoch_us(event_time))::DATE, type, {", ".join(map(not_nan, MONEY_COLUMNS))}
    FROM (SELECT DISTINCT ON (event_id) * FROM payment_feed) WHERE event_time IS NOT NULL
), money AS (
    SELECT event_day, unnest({list(MONEY_COLUMNS)}) AS input_name, unnest([{format_each("{0}", MONEY_COLUMNS)}]) AS value FROM payments
), ranked AS (
    SELECT input_name, value, row_number() OVER (PARTITION BY input_name ORDER BY value) AS place,
        count(*) OVER (PARTITION BY input_name) AS n
    FROM money WHERE event_day IS NULL
), deciles AS (
    SELECT input_name, list(value) AS cuts
    FROM (SELECT *, unnest(range(1, 10)) AS j FROM ranked) WHERE place = (j * n + 9) // 10 GROUP BY input_name
), binned AS (
    SELECT event_day, 'type' AS input_name, type AS bin FROM payments
    UNION ALL
    SELECT event_day, input_name,
        CASE WHEN value IS NOT NULL THEN len(list_filter(coalesce(cuts, []), lambda cut: cut < value))::VARCHAR END
    FROM money LEFT JOIN deciles USING (input_name)
), counted AS (SELECT event_day, input_name, bin, count(*) AS n FROM binned WHERE bin IS NOT NULL GROUP BY ALL),
days AS (
    SELECT event_day, input_name, count(bin) AS n_values, count(*) - count(bin) AS n_missing
    FROM binned WHERE event_day IS NOT NULL GROUP BY ALL
), occupied AS (
    SELECT days.event_day, days.input_name, bin, sum(if(counted.event_day IS NULL, n, 0)) AS in_baseline,
        sum(if(counted.event_day IS NULL, 0, n)) AS in_day
    FROM days JOIN counted
        ON counted.input_name = days.input_name AND coalesce(counted.event_day, days.event_day) = days.event_day
    GROUP BY ALL
), shares AS (
    SELECT *, (in_baseline + 0.5) / sum(in_baseline + 0.5) OVER bins AS p,
        (in_day + 0.5) / sum(in_day + 0.5) OVER bins AS q
    FROM occupied WINDOW bins AS (PARTITION BY event_day, input_name)
)
SELECT event_day, input_name, n_values, n_missing,
    CASE WHEN n_values > 0 AND sum(in_baseline) > 0 THEN sum((q - p) * ln(q / p)) END AS drift
FROM days LEFT JOIN shares USING (event_day, input_name) GROUP BY event_day, input_name, n_values, n_missing
"""

BALANCE_DIFF_DENSITY = f"""{WITH_CLEAN},
changes AS (SELECT isFraud, oldbalanceOrg - newbalanceOrig AS d FROM clean),
widths AS (
    SELECT isFraud, stddev_samp(d) * pow(count(*), -0.2) AS h FROM changes GROUP BY isFraud HAVING min(d) < max(d)
)
SELECT isFraud, x::INTEGER AS x, h AS bandwidth,
    sum(exp(-pow((x - d) / h, 2) / 2)) / ((SELECT count(*) FROM clean) * h * sqrt(2 * pi())) AS density
FROM (SELECT *, unnest(range(-50000, 500001, 2500)) AS x FROM changes JOIN widths USING (isFraud))
GROUP BY isFraud, x, h
"""

SUSPICIOUS_PATTERN_RATES = f"""{WITH_CLEAN}
SELECT type IN ('TRANSFER', 'CASH_OUT') AND amount > amount_cut AS suspicious, newbalanceOrig = 0 AS emptied,
    amount_cut, {_FRAUD_RATE_AGGS}
FROM (SELECT *, (SELECT quantile_cont(amount, 0.82) FROM clean) AS amount_cut FROM clean) GROUP BY 1, 2, 3
"""

FRAUD_BY_FEATURE_FLAGS = f"""{WITH_FEATURES}
SELECT type, is_zero_balance, is_large_amount, {_FRAUD_RATE_AGGS},
    frauds / (SELECT nullif(sum(isFraud), 0) FROM clean) AS share_of_frauds
FROM features GROUP BY type, is_zero_balance, is_large_amount
"""

FRAUD_BY_RECIPIENT = f"""{WITH_CLEAN}
SELECT nameDest, count(*) AS n_rows, count(DISTINCT nameOrig) AS payers, count(*) FILTER (isFraud = 1) AS frauds,
    avg(isFraud) AS fraud_rate, sum(amount) AS total_amount, sum(amount * isFraud) AS fraud_amount
FROM named GROUP BY nameDest
"""

FRAUD_TREND_BY_STEP = f"""{WITH_CLEAN}
SELECT step, n_rows, frauds, flagged, fraud_rate, sum(frauds) OVER day / sum(n_rows) OVER day AS fraud_rate_24h
FROM (SELECT step, {_FRAUD_RATE_AGGS}, count(*) FILTER (isFlaggedFraud = 1) AS flagged FROM clean GROUP BY step)
WINDOW day AS (ORDER BY step::BIGINT RANGE BETWEEN 23 PRECEDING AND CURRENT ROW)
"""
