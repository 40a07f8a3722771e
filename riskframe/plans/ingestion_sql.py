"""DuckDB reference SQL for the ingestion queries."""

from riskframe.plans.shared_sql import (
    HEADER,
    MONEY_COLUMNS,
    TYPED_FIELDS,
    parse_decimal_sql,
    parse_integer_sql,
)

_INPUT_COLUMNS = ["type", *MONEY_COLUMNS]
_CSV_FIELD_PATTERN = """("(?:[^"]|"")*"|[^",]*),"""


def split_csv_sql(record: str) -> str:
    """Build SQL that splits a CSV record into fields, or yields null if its quoting is malformed."""
    return f"""CASE WHEN regexp_full_match({record} || ',', '({_CSV_FIELD_PATTERN})+') THEN list_transform(
        regexp_extract_all({record} || ',', '{_CSV_FIELD_PATTERN}', 1),
        lambda x: CASE WHEN x LIKE '"%' THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) END"""


def null_if_missing(field: str) -> str:
    """Build SQL that converts an empty field or a null marker such as NA to null."""
    null_markers = (
        "'', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'null', 'NULL', 'None', 'NaN', 'nan'"
    )
    return f"CASE WHEN {field} NOT IN ({null_markers}) THEN {field} END"


def _select_field(name: str) -> str:
    return null_if_missing(f"f[list_position(names, '{name}')]") + f" AS {name}"


WITH_UPLOADS = f"""
WITH headers AS (
    SELECT *, coalesce({split_csv_sql("nullif(regexp_replace(header_line, '^' || chr(65279), ''), '')")}, []) AS names
    FROM uploads
), checked AS (
    SELECT *, list_filter(
        CASE WHEN purpose = 'train' THEN {[*_INPUT_COLUMNS, "isFraud"]} ELSE {_INPUT_COLUMNS} END,
        lambda x: NOT list_contains(names, x)) AS missing
    FROM headers
), accepted AS (SELECT * FROM checked WHERE len(missing) = 0),
records AS (
    SELECT line_id, upload_id, {", ".join(map(_select_field, [*_INPUT_COLUMNS, "isFraud"]))}
    FROM (SELECT *, {split_csv_sql("line")} AS f FROM upload_lines WHERE line <> '') JOIN accepted USING (upload_id)
    WHERE len(f) <= len(names)
)"""

LOAD_TRANSACTION_LOG = f"""
WITH split AS (
    SELECT *, string_split(line, ',') AS parts FROM log_lines WHERE line NOT IN ('', '{HEADER}')
), judged AS (
    SELECT *, CASE
        WHEN len(parts) <> 11 THEN 'field_count'
        WHEN len(list_filter(list_select(parts, [1, 10, 11]), lambda x: x <> '' AND {parse_integer_sql("x")} IS NULL))
           + len(list_filter(list_select(parts, [3, 5, 6, 8, 9]),
                             lambda x: x NOT IN ('', 'NaN') AND {parse_decimal_sql("x")} IS NULL)) > 0 THEN 'bad_number'
        ELSE 'loaded' END AS status
    FROM split
)
SELECT line_id, file_name, status, {TYPED_FIELDS}
FROM (SELECT *, CASE WHEN status = 'loaded' THEN parts END AS f FROM judged)
"""

INFER_LOG_SCHEMA = f"""
WITH cells AS (
    SELECT file_name, unnest(range(1, 12)) AS column_no, unnest(string_split(line, ',')) AS cell
    FROM log_lines WHERE line <> '{HEADER}' AND len(string_split(line, ',')) = 11
), seen AS (
    SELECT file_name, column_no, count(*) AS n_values, CASE
        WHEN bool_and({parse_integer_sql("cell")} IS NOT NULL) THEN 'int'
        WHEN bool_and({parse_integer_sql("cell", "BIGINT")} IS NOT NULL) THEN 'bigint'
        WHEN bool_and({parse_decimal_sql("cell")} IS NOT NULL OR cell = 'NaN') THEN 'double' END AS inferred_type
    FROM cells WHERE cell <> '' GROUP BY file_name, column_no
), listed AS (
    SELECT file_name, unnest(range(1, 12)) AS column_no, unnest(string_split('{HEADER}', ',')) AS column_name
    FROM (SELECT DISTINCT file_name FROM log_lines)
)
SELECT file_name, column_no::INTEGER AS column_no, column_name, coalesce(n_values, 0) AS n_values,
    coalesce(inferred_type, 'string') AS inferred_type
FROM listed LEFT JOIN seen USING (file_name, column_no)
"""

VALIDATE_UPLOAD_COLUMNS = f"""{WITH_UPLOADS}
SELECT upload_id, purpose, coalesce(array_to_string(missing, ', '), '') AS missing_columns,
    len(missing) = 0 AS accepted
FROM checked
"""

LOAD_UPLOADS = f"{WITH_UPLOADS} SELECT * FROM records"

UPLOAD_OVERVIEW = f"""{WITH_UPLOADS}
SELECT upload_id, file_name AS source, count(line_id) AS n_rows,
    trunc(round(coalesce(sum({parse_decimal_sql("isFraud")}), 0), 6))::BIGINT AS fraud_rows
FROM accepted LEFT JOIN records USING (upload_id) WHERE purpose = 'train' GROUP BY upload_id, file_name
"""

CHECK_LABELS_PER_UPLOAD = f"""{WITH_UPLOADS}
SELECT upload_id, file_name AS source, count(line_id) AS n_rows, count(line_id) - count(whole) AS unlabelled,
    count(*) FILTER (whole = 0) AS non_frauds, count(*) FILTER (whole = 1) AS frauds,
    count(*) FILTER (whole NOT IN (0, 1)) AS other_labels, least(frauds, non_frauds) AS smallest_class,
    smallest_class >= 1 AS can_train, smallest_class >= 2 AS can_stratify
FROM accepted LEFT JOIN (SELECT *, trunc({parse_decimal_sql("isFraud")}) AS whole FROM records) USING (upload_id)
WHERE purpose = 'train' GROUP BY upload_id, file_name
"""

UPLOAD_PREVIEW = f"""{WITH_UPLOADS}
SELECT upload_id, (row_number() OVER (PARTITION BY upload_id ORDER BY line_id))::INTEGER AS line_no,
    line_id, line
FROM upload_lines JOIN accepted USING (upload_id) WHERE line <> ''
QUALIFY line_no <= CASE WHEN purpose = 'train' THEN 50 ELSE 100 END
"""
