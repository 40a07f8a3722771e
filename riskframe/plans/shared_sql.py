"""DuckDB SQL fragments shared by several queries.

Column names and constants are deliberately duplicated rather than imported, so the queries also verify the
library's constants.
"""

MONEY_COLUMNS = (
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
)
CONTINUOUS_FEATURES = (*MONEY_COLUMNS, "balanceOrig_diff", "balanceDest_diff")
NUMERIC_FEATURES = (*CONTINUOUS_FEATURES, "is_zero_balance", "is_large_amount")
HEADER = (
    "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,"
    "isFraud,isFlaggedFraud"
)


def format_each(template: str, names: tuple[str, ...], separator: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in names)


def parse_decimal_sql(expr: str) -> str:
    """Return SQL that parses a string as a finite ASCII decimal, or null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') "
        f"AND isfinite(TRY_CAST(trim({expr}) AS DOUBLE)) THEN TRY_CAST(trim({expr}) AS DOUBLE) END"
    )


def parse_integer_sql(expr: str, data_type: str = "INTEGER") -> str:
    """Return SQL that parses optionally signed ASCII digits as ``data_type``, or null if invalid or out of range."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {data_type}) END"


def not_nan(number: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({number}) THEN {number} END"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 if the denominator is zero or either operand is null."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def derived_features_sql(mean_amount: str) -> str:
    """Return the select expressions for the four derived features."""
    return f"""oldbalanceOrg - newbalanceOrig AS balanceOrig_diff,
        newbalanceDest - oldbalanceDest AS balanceDest_diff,
        CASE WHEN newbalanceOrig = 0 THEN 1 ELSE 0 END AS is_zero_balance,
        CASE WHEN amount > {mean_amount} THEN 1 ELSE 0 END AS is_large_amount"""


def confusion_counts_sql(is_flagged: str) -> str:
    """Return the aggregate expressions for the four confusion matrix counts."""
    return f"""count(*) FILTER (isFraud = 1 AND {is_flagged}) AS tp,
        count(*) FILTER (isFraud = 0 AND {is_flagged}) AS fp,
        count(*) FILTER (isFraud = 1 AND NOT ({is_flagged})) AS fn,
        count(*) FILTER (isFraud = 0 AND NOT ({is_flagged})) AS tn"""


def apply_scorecards_sql(payments: str, scorecards: str) -> str:
    """Return a query that cross joins payments with scorecards and computes ``fraud_probability``."""
    type_weights = " ".join(
        f"WHEN '{name.upper()}' THEN w_{name}"
        for name in ("cash_in", "cash_out", "debit", "payment", "transfer")
    )
    return f"""
    SELECT *, 1 / (1 + exp(least(700, -(
        intercept + {format_each("coalesce({0}, fill_{0}) * w_{0}", CONTINUOUS_FEATURES, " + ")}
        + is_zero_balance * w_is_zero_balance + is_large_amount * w_is_large_amount
        + CASE coalesce(type, fill_type) {type_weights} ELSE 0 END)))) AS fraud_probability
    FROM (SELECT *, {derived_features_sql("large_cut")} FROM {payments}, {scorecards})"""


PRECISION = f"{ratio('tp', 'tp + fp')} AS precision"
RECALL = f"{ratio('tp', 'tp + fn')} AS recall"
F1 = f"{ratio('2 * tp', '2 * tp + fp + fn')} AS f1"

MONEY_FROM_TEXT = ", ".join(
    f"{parse_decimal_sql(name)} AS {name}" for name in MONEY_COLUMNS
)
LATEST_SCORECARD = "(SELECT * FROM scorecards ORDER BY model_id DESC LIMIT 1)"

SAMPLE_HASH = "md5(row_id || ':42')"
SPLIT_HASH = "md5(row_id || ':42:split')"
IS_TEST = f"{SPLIT_HASH} < '33333333'"

IS_COMPLETE = f"{format_each('{0} IS NOT NULL', tuple(HEADER.split(',')), ' AND ')} AND {format_each('NOT isnan({0})', MONEY_COLUMNS, ' AND ')}"

WITH_CLEAN = f"""
WITH named AS (
    SELECT * FROM payment_log WHERE {IS_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY {HEADER} ORDER BY row_id) = 1
), clean AS (SELECT * EXCLUDE (nameOrig, nameDest) FROM named)"""

WITH_FEATURES = f"""{WITH_CLEAN},
types AS (
    SELECT type, (row_number() OVER (ORDER BY count(*) DESC, type) - 1)::DOUBLE AS type_index
    FROM clean GROUP BY type
), features AS (
    SELECT clean.*, {derived_features_sql("(SELECT avg(amount) FROM clean)")}, type_index FROM clean JOIN types USING (type)
)"""

WITH_SAMPLE = f"""{WITH_CLEAN},
drawn AS (
    SELECT * FROM clean WHERE isFraud = 1
    UNION ALL
    (SELECT * FROM clean WHERE isFraud = 0 AND {SAMPLE_HASH} < '028f5c28' ORDER BY {SAMPLE_HASH} LIMIT 30000)
)"""

TYPED_FIELDS = f"""
    {parse_integer_sql("f[1]")} AS step, nullif(f[2], '') AS type, {parse_decimal_sql("f[3]")} AS amount,
    nullif(f[4], '') AS nameOrig, {parse_decimal_sql("f[5]")} AS oldbalanceOrg, {parse_decimal_sql("f[6]")} AS newbalanceOrig,
    nullif(f[7], '') AS nameDest, {parse_decimal_sql("f[8]")} AS oldbalanceDest, {parse_decimal_sql("f[9]")} AS newbalanceDest,
    {parse_integer_sql("f[10]")} AS isFraud, {parse_integer_sql("f[11]")} AS isFlaggedFraud"""
