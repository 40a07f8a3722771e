"""Parsing for CSV exports of the payment log, which have eleven unquoted fields per line.

Spark's CSV reader is too permissive for financial data: it accepts ``1.5d`` and ``Inf`` as amounts and does not
report why a line was rejected.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.barriers import with_pushdown_barrier
from riskframe.functions.numbers import parse_decimal, parse_integer
from riskframe.schema import MONEY_COLUMNS, PAYMENT_COLUMNS, PAYMENT_SCHEMA, ROW_ID

HEADER = ",".join(PAYMENT_COLUMNS)
STATUS = "status"
LOADED = "loaded"

# Narrowest to widest: each type can hold the values of the types before it.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")

_MISSING_MONEY = "NaN"
_DECLARED_TYPES = {
    ROW_ID: "bigint",
    **{field.name: field.dataType.simpleString() for field in PAYMENT_SCHEMA},
}


def _parse_numeric(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return F.nullif(text, F.lit(""))
    return (
        parse_decimal(text) if data_type == "double" else parse_integer(text, data_type)
    )


def cast_fields(
    lines: DataFrame,
    fields: Mapping[str, Column],
    error: Column,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Cast the string ``fields`` to their declared types and return them with ``keep_cols`` and a ``status``.

    The status is ``error`` if it is non-null, otherwise 'bad_number' or 'loaded'. Fields are populated only for
    loaded lines. Empty fields and ``NaN`` in money columns become null.
    """
    typed = lines.withColumns(
        {
            name: _parse_numeric(field, _DECLARED_TYPES[name])
            for name, field in fields.items()
        }
    )
    parse_failures = (
        F.col(name).isNull()
        & ~field.isin(["", _MISSING_MONEY] if name in MONEY_COLUMNS else [""])
        for name, field in fields.items()
    )
    status = F.coalesce(
        error, F.when(reduce(or_, parse_failures), "bad_number").otherwise(LOADED)
    )
    values = (
        F.when(F.col(STATUS) == LOADED, F.col(name)).alias(name) for name in fields
    )
    return typed.withColumn(STATUS, with_pushdown_barrier(status)).select(
        *keep_cols, STATUS, *values
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into typed fields and a ``status``, skipping empty lines and headers.

    The status is 'loaded', 'field_count' or 'bad_number'.
    """
    fields = {
        name: F.get("_fields", position)
        for position, name in enumerate(PAYMENT_COLUMNS)
    }
    tokenized = lines.filter(~F.col("line").isin("", HEADER)).withColumn(
        "_fields", F.split("line", ",")
    )
    return cast_fields(
        tokenized,
        fields,
        F.when(F.size("_fields") != len(fields), "field_count"),
        lines.columns,
    )


def parse_valid_payments(lines: DataFrame) -> DataFrame:
    """Return the typed fields of well-formed lines. Supports batch and streaming input."""
    return parse_lines(lines).filter(F.col(STATUS) == LOADED).select(*PAYMENT_COLUMNS)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values per file and column, using only lines with eleven fields."""
    n_columns = len(PAYMENT_COLUMNS)
    is_valid = (F.size("fields") == n_columns) & (F.col("line") != HEADER)

    # Treat other lines as eleven empty fields so that a file with no valid lines still appears in the output.
    fields = F.when(is_valid, F.col("fields")).otherwise(
        F.array_repeat(F.lit(""), n_columns)
    )
    cells = lines.withColumn("fields", F.split("line", ",")).select(
        "file_name", F.posexplode(fields).alias("position", "cell")
    )
    column_stats = cells.groupBy("file_name", "position").agg(
        *type_inference_aggs(F.nullif("cell", F.lit("")))
    )
    return column_stats.select(
        "file_name",
        (F.col("position") + 1).alias("column_no"),
        F.get(F.lit(list(PAYMENT_COLUMNS)), "position").alias("column_name"),
        "n_values",
        "inferred_type",
    )


def type_inference_aggs(cell: Column) -> list[Column]:
    """Return aggregates for the non-null count ``n_values`` and the narrowest ``inferred_type`` fitting all values."""
    type_rank = (
        F.when(cell.isNull(), None)
        .when(
            parse_integer(cell, "bigint").isNotNull(),
            cell.try_cast("int").isNull().cast("int"),
        )
        .when(
            parse_decimal(cell).isNotNull() | (cell == _MISSING_MONEY),
            TYPE_WIDENING_ORDER.index("double"),
        )
        .otherwise(TYPE_WIDENING_ORDER.index("string"))
    )
    inferred_type = F.coalesce(
        F.get(F.lit(list(TYPE_WIDENING_ORDER)), F.max(type_rank)), F.lit("string")
    )
    return [F.count(cell).alias("n_values"), inferred_type.alias("inferred_type")]
