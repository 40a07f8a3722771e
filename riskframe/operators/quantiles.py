"""Exact and approximate quantiles, computed without collecting a group's values on one node.

Spark's ``percentile`` keeps every distinct value of a group in one task. ``exact_quantiles`` instead builds a
histogram, finds the bin containing each target rank and refines only those bins. Each pass is a
pre-aggregated scan whose output size is bounded by the number of bins. Two or three passes are typical,
and double precision limits the worst case to seven.
"""

import math
from bisect import bisect_right
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numbers import sql_double

BINS_PER_DOUBLING = 32
BINS_PER_PASS = 2048
SKETCH_ACCURACY = 2000

# The smallest positive double is 2 ** -1074, so this offset makes every log2 value positive.
_LOG2_OFFSET = 1076


@dataclass(frozen=True)
class _ValueRange:
    """A range ``[low, high]`` containing ``count`` values of a series, starting at rank ``start``."""

    series: Hashable
    start: int = 0
    count: int | None = None
    low: float = -math.inf
    high: float = math.inf

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the range bounds determine it, otherwise None."""
        if rank == self.start or self.low == self.high:
            return self.low
        return self.high if rank == self.start + self.count - 1 else None

    def holds(self, column: str) -> str:
        """Return a SQL predicate that checks whether ``column`` is within the range."""
        return f"{column} >= {sql_double(self.low)} AND {column} <= {sql_double(self.high)}"


def exact_quantiles(
    df: DataFrame,
    series: Mapping[Hashable, Column],
    probabilities: Sequence[float],
    nearest_rank: bool = False,
) -> dict[Hashable, list[float]]:
    """Return the quantiles of each series, linearly interpolated at zero-based position ``probability * (n - 1)``.

    A series is an expression that evaluates to finite numbers or null. Series with no values are omitted from the
    result. ``df`` is scanned several times, so materialize it if it is expensive to compute. With ``nearest_rank``,
    each quantile is the ``ceil(probability * n)``-th smallest value instead.
    """

    def get_position(probability: Fraction, n: int) -> Fraction | int:
        return (
            max(math.ceil(probability * n) - 1, 0)
            if nearest_rank
            else probability * (n - 1)
        )

    bins = _split_ranges(df, series, [_ValueRange(name) for name in series])
    positions = {
        span.series: [
            get_position(Fraction(str(p)), sum(sub.count for sub in subranges))
            for p in probabilities
        ]
        for span, subranges in bins.items()
    }
    pending = {
        (name, rank): _ValueRange(name)
        for name, targets in positions.items()
        for position in targets
        for rank in (math.floor(position), math.ceil(position))
    }
    values = {}
    while pending:
        pending = {
            (name, rank): _find_range_for_rank(bins[span], rank)
            for (name, rank), span in pending.items()
        }
        values |= {
            (name, rank): span.value_at(rank) for (name, rank), span in pending.items()
        }
        pending = {key: span for key, span in pending.items() if values[key] is None}
        bins = _split_ranges(df, series, list(dict.fromkeys(pending.values())))

    def interpolate(name: Hashable, position: Fraction) -> float:
        lower = values[name, math.floor(position)]
        upper = values[name, math.ceil(position)]
        return lower + (upper - lower) * float(position % 1)

    return {
        name: [interpolate(name, position) for position in targets]
        for name, targets in positions.items()
    }


def _find_range_for_rank(ranges: Sequence[_ValueRange], rank: int) -> _ValueRange:
    return ranges[bisect_right(ranges, rank, key=lambda span: span.start) - 1]


def _build_bin_sql(ranges: Sequence[_ValueRange]) -> str:
    """Build SQL that maps ``value`` to an order-preserving bin within the range at index ``span``.

    Bins are logarithmic on the first pass and equal-width once bounds are known. Small ranges use one bin per value.
    """
    if ranges[0].count is None:
        return f"if(value = 0, 0D, signum(value) * rint((log2(abs(value)) + {_LOG2_OFFSET}) * {BINS_PER_DOUBLING}))"
    lower_bounds = ", ".join(sql_double(span.low) for span in ranges)
    widths = ", ".join(
        sql_double(span.high - span.low if span.count > BINS_PER_PASS else None)
        for span in ranges
    )
    return f"nvl(rint((value - array({lower_bounds})[span]) / array({widths})[span] * {BINS_PER_PASS}), value)"


def _split_ranges(
    df: DataFrame, series: Mapping[Hashable, Column], ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, list[_ValueRange]]:
    """Split all ranges into their non-empty bins in a single pass over ``df``."""
    if not ranges:
        return {}
    columns = {
        name: f"value_{index}"
        for index, name in enumerate(dict.fromkeys(span.series for span in ranges))
    }
    values = df.select(
        *(
            F.call_function("double", series[name]).alias(column)
            for name, column in columns.items()
        )
    )

    def build_range_index_sql(name: Hashable) -> str:
        cases = (
            f"WHEN {span.holds(columns[name])} THEN {i}"
            for i, span in enumerate(ranges)
            if span.series == name
        )
        return f"CASE {' '.join(cases)} END"

    # Ranges within a series are disjoint, so each row unpivots to one row per series for any number of quantiles.
    stack_args = ", ".join(
        f"{build_range_index_sql(name)}, {column}" for name, column in columns.items()
    )
    histogram = (
        values.selectExpr(f"stack({len(columns)}, {stack_args}) AS (span, value)")
        .filter("span IS NOT NULL")
        .groupBy("span", F.expr(_build_bin_sql(ranges)))
        .agg(F.count("*"), F.min("value"), F.max("value"))
    )
    bins: dict[_ValueRange, list[_ValueRange]] = {}
    for index, _, count, low, high in sorted(histogram.collect()):
        span = ranges[index]
        subranges = bins.setdefault(span, [])
        start = subranges[-1].start + subranges[-1].count if subranges else span.start
        subranges.append(_ValueRange(span.series, start, count, low, high))
    return bins


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per group in one pass, with a relative rank error of at most 1/SKETCH_ACCURACY.

    Returns the grouping keys, ``pct``, ``n_rows`` and the estimate under the original column name.
    """
    estimates = F.percentile_approx(
        column, [pct / 100 for pct in percentiles], SKETCH_ACCURACY
    )
    group_stats = df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), estimates.alias(column)
    )
    zipped = F.arrays_zip(F.lit(list(percentiles)).alias("pct"), column)
    return group_stats.select(*keys, "n_rows", F.inline(zipped)).select(
        *keys, "pct", "n_rows", column
    )


def estimate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's non-null count, null count and approximate median in one pass."""
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("n_values"),
            (F.count("*") - F.count(name)).alias("n_missing"),
            F.percentile_approx(name, 0.5, SKETCH_ACCURACY).alias("median"),
        )
        for name in columns
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))
