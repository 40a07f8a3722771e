"""Strict numeric parsing and safe division. Missing values are always represented as null."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept strings such as "1.5d", "0x1p3" and "Infinity", so validate with a regex first.
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def sql_double(number: float | None) -> str:
    """Format a fitted value as a SQL double expression without losing precision."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # x % inf is x for a finite x and NaN otherwise. Unlike a conditional, it evaluates `number` only once.
    return F.nanvl(number % math.inf, F.lit(None))


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, exponent and surrounding spaces; null if invalid."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed ASCII integer; null if invalid or out of range for ``data_type``."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def divide_large_decimals(numerator: Column, denominator: Column) -> Column:
    """Divide integer-valued decimals below 10^26 whose ratio is at most 1; null if the denominator is 0.

    Casting operands of that size to double would round them, and equal fractions would no longer
    compare equal. Instead, two steps of long division compute the quotient's first 24 decimal places.
    """
    divisor = F.nullif(denominator, F.lit(0))
    scaled = numerator * 10**12
    high_digits = F.call_function("div", scaled, divisor).cast("decimal(13,0)")
    low_digits = F.call_function("div", scaled % divisor * 10**12, divisor).cast(
        "decimal(12,0)"
    )
    return (
        high_digits * F.lit(Decimal("1e-12")) + low_digits * F.lit(Decimal("1e-24"))
    ).cast("double")


def log10_or_null(number: Column) -> Column:
    """Return the base-10 logarithm; null unless the input is positive."""
    return F.when(number > 0, F.log10(number))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def is_constant(number: Column | str) -> Column:
    """Aggregate: whether all values are equal. Checking for zero standard deviation is prone to rounding error."""
    return F.min(number) == F.max(number)


def stable_mean(number: Column | str) -> Column:
    """Aggregate: the mean, clamped to [min, max] so that rounding never makes a constant exceed its own mean."""
    return F.least(F.greatest(F.avg(number), F.min(number)), F.max(number))
