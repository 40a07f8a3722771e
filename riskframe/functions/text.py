"""CSV record parsing and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that spreadsheets and data tools use for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "null",
    "NULL",
    "None",
    "NaN",
    "nan",
)

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"({_QUOTED_TEXT})"|([^",]*+))'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIRST_LINE = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_LAST_LINE = rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z'


def csv_fields(line: Column) -> Column:
    """Split a single-line CSV record into unquoted fields; null if its quoting is malformed.

    A field may be wrapped in double quotes, with embedded quotes escaped by doubling. Spark's ``from_csv`` is
    unsuitable: it needs one schema for all rows, and it repairs malformed quoting instead of reporting it.
    """
    # The line contains no newline, so a newline can replace each delimiter while the quotes are removed.
    delimited = F.substr(
        F.regexp_replace(F.concat(F.lit(","), line), f",{_FIELD}", "\n$1$2"), F.lit(2)
    )
    unescaped = F.replace(delimited, F.lit('""'), F.lit('"'))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), F.split(unescaped, "\n")
    )


def csv_fields_with_breaks(record: Column) -> Column:
    """Split a multiline CSV record. Slower than ``csv_fields``, but supports newlines in quoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    return F.when(record.rlike(_RECORD), F.transform(raw_fields, unquote))


def opens_quote(line: Column) -> Column:
    """Check whether a line, parsed as the start of a record, is well-formed and ends inside a quoted field."""
    return line.rlike(_FIRST_LINE)


def closes_quote(line: Column) -> Column:
    """Check whether a line, parsed from inside a quoted field, is the well-formed end of a record."""
    return line.rlike(_LAST_LINE)


def strip_bom(text: Column) -> Column:
    """Remove the leading byte-order mark (BOM) that some editors add to a file."""
    return F.regexp_replace(text, r"\A\x{FEFF}", "")


def markers_to_null(field: Column) -> Column:
    """Replace empty strings and null markers such as ``NA`` with null."""
    return F.when(~field.isin(*NULL_MARKERS), field)


def metric_text(value: Column) -> Column:
    """Format a metric to three decimal places, rounding half up; empty string for null."""
    return F.when(value.isNull(), "").otherwise(F.format_string("%.3f", value))


def percent_text(share: Column) -> Column:
    """Format a fraction as a percentage with two decimal places, such as ``7.25%``; empty string for null."""
    return F.when(share.isNull(), "").otherwise(F.format_string("%.2f%%", share * 100))
