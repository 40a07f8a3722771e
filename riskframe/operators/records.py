"""Reassembly of multiline CSV records, where a quoted field contains a line break.

Spark's multiline reader processes each file in a single task, and an unclosed quote consumes the rest of the file.
This module tracks quote state only on lines with an odd number of quotes, since no other line can start or end a
multiline record. An unclosed quote therefore invalidates only its own line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import (
    closes_quote,
    csv_fields,
    csv_fields_with_breaks,
    opens_quote,
)
from riskframe.operators.lookup import lookup_join
from riskframe.operators.running import add_prefix_max, add_prefix_sum
from riskframe.runtime import materialize

# A quote spanning more lines than this is treated as unclosed; the following lines are parsed as separate records.
MAX_RECORD_LINES = 10_000


def split_records(lines: DataFrame) -> DataFrame:
    """Return one row per record, numbered by its first line, with parsed ``fields`` (null if quoting is malformed).

    ``lines`` must have ``file_id``, ``line_no``, a ``line_id`` that is sequential across all files, and ``line``,
    split on line feeds only. Empty lines between records are dropped.
    """
    if (spans := _find_multiline_records(lines)) is None:
        return _parse_single_line_records(lines)
    tagged_lines = lookup_join(lines, spans, "line_id", "left")
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_id", "line")))["line"], "\n"
    )
    grouped_lines = tagged_lines.filter(F.isnotnull("first_id")).groupBy(
        "file_id", "first_id"
    )
    merged = grouped_lines.agg(
        F.min("line_no").alias("line_no"), _strip_trailing_cr(text)
    )
    merged = merged.withColumnRenamed("first_id", "line_id").withColumn(
        "fields", csv_fields_with_breaks(F.col("line"))
    )
    return _parse_single_line_records(
        tagged_lines.filter(F.isnull("first_id"))
    ).unionByName(merged)


def _parse_single_line_records(lines: DataFrame) -> DataFrame:
    records = lines.select(
        "file_id", "line_no", "line_id", _strip_trailing_cr(F.col("line"))
    )
    return records.filter(F.col("line") != "").withColumn(
        "fields", csv_fields(F.col("line"))
    )


def _strip_trailing_cr(text: Column) -> Column:
    return (
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("line")
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame | None:
    """Map each line of a multiline record to that record's ``first_id``. Return None if no line opens a quote.

    Most lines with an odd quote count can only open or only close a quote, which determines whether the next line
    starts inside a quoted field. Ambiguous lines, such as a lone quote, can do either and toggle that state.
    """
    line = F.col("line")
    odd_lines = lines.filter(
        line.contains('"') & (F.regexp_count(line, F.lit('"')) % 2 == 1)
    )
    odd_lines = materialize(
        odd_lines.withColumns(
            {"opens": opens_quote(line), "closes": closes_quote(line)}
        ).drop("line")
    )
    if odd_lines.filter("opens").isEmpty():
        return None

    with_flips = materialize(
        add_prefix_sum(odd_lines, "line_id", F.expr("int(opens AND closes)"), "flips")
    )
    with_previous = materialize(
        add_prefix_max(
            with_flips, "line_id", F.struct("line_id", "file_id"), "previous"
        )
    )
    in_same_file = F.col("previous.file_id").eqNullSafe(F.col("file_id"))
    # An unambiguous line resets the quote state to `opens`. Adding the flip count through that line and the flip
    # count before a later line gives the state at the later line, modulo 2. A file's first odd line always resets it.
    resets_state = ~(F.col("opens") & F.col("closes") & in_same_file)
    state = F.expr(
        "struct(line_id, int(opens) + flips + int(opens AND closes) AS phase)"
    )
    with_state = add_prefix_max(
        with_previous, "line_id", F.when(resets_state, state), "settled"
    )

    first_id = F.col("previous.line_id")
    is_record_end = in_same_file & F.expr("closes AND (settled.phase + flips) % 2 = 1")
    record_ends = with_state.filter(
        is_record_end & (F.col("line_id") - first_id < MAX_RECORD_LINES)
    )
    line_ids = F.explode(F.sequence(first_id, "line_id")).alias("line_id")
    return materialize(record_ends.select(first_id.alias("first_id"), line_ids))
