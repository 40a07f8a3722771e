"""Pearson correlations between all numeric columns."""

import math
from collections.abc import Sequence
from statistics import median_low

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskframe.functions.numbers import is_constant, sql_double
from riskframe.runtime import create_small_df
from riskframe.schema import ROW_ID

# Any typical value works for centring a column, so take it from the first rows to avoid an extra pass.
CENTRING_SAMPLE_ROWS = 101
# Assume catastrophic cancellation if subtracting a pair's means leaves less than this fraction of a sum of squares.
MIN_SPREAD = 1e-4


def get_numeric_columns(rows: DataFrame) -> list[str]:
    """Return the numeric column names in schema order, excluding the row ID."""
    numeric_columns = (
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_columns if name != ROW_ID]


def correlations(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Correlate each column with every preceding column, over the ``n_rows`` rows where both are present.

    The coefficient is null if either column is constant on those rows. Centred products are summed in one pass,
    whereas ``corr`` would buffer six values per pair and fail on a constant column. Only pairs affected by
    catastrophic cancellation need a second pass.
    """
    names = list(columns or get_numeric_columns(rows))
    values_df = rows.select(*names).toDF(*(f"c{x}" for x in range(len(names))))
    values_df = values_df.selectExpr(
        *(f"nanvl(double({name}), NULL) AS {name}" for name in values_df.columns)
    )
    sample_rows = values_df.take(CENTRING_SAMPLE_ROWS)
    centres = [
        median_low([row[x] for row in sample_rows if row[x] is not None] or [0])
        for x in range(len(names))
    ]
    centred_df = values_df.selectExpr(
        *(f"c{x} - {sql_double(centre)} AS c{x}" for x, centre in enumerate(centres))
    )

    sums, counts, coefficients, unstable_pairs = (
        _compute_pairwise_sums(centred_df),
        {},
        {},
        [],
    )
    for x, y in [(x, y) for x, y in sums if y < x]:
        (n, sum_x, sum_xx, sum_xy), (_, sum_y, sum_yy, _) = sums[x, y], sums[y, x]
        counts[x, y] = n
        sq_dev_x = sum_xx - sum_x * (sum_x / n)
        sq_dev_y = sum_yy - sum_y * (sum_y / n)
        if sq_dev_x > MIN_SPREAD * sum_xx and sq_dev_y > MIN_SPREAD * sum_yy:
            coefficients[x, y] = (
                (sum_xy - sum_x * (sum_y / n))
                / math.sqrt(sq_dev_x)
                / math.sqrt(sq_dev_y)
            )
        elif sum_xx and sum_yy:
            unstable_pairs.append(
                (x, y, centres[x] + sum_x / n, centres[y] + sum_y / n)
            )
    coefficients |= _correlate_with_pairwise_means(values_df, unstable_pairs)

    clipped = {
        pair: max(-1.0, min(1.0, value))
        for pair, value in coefficients.items()
        if value is not None
    }
    return create_small_df(
        rows.sparkSession,
        [
            (names[x], names[y], counts.get((x, y), 0), clipped.get((x, y)))
            for x in range(len(names))
            for y in range(x)
        ],
        "column_x string, column_y string, n_rows bigint, correlation double",
    )


def _compute_pairwise_sums(centred_df: DataFrame) -> dict[tuple[int, int], list]:
    """Return the row count and the sums of x, x * x and x * y for each column pair, where both are non-null.

    Rows are first aggregated by null pattern, then each pair sums the groups where both columns are present.
    Unpivoting to one row per x keeps the number of aggregates low enough for whole-stage code generation.
    """
    names = centred_df.columns
    if len(names) < 2:
        return {}
    null_mask = f"""concat({", ".join(f"if({name} IS NULL, '-', '+')" for name in names)}) AS gaps"""
    stack_expr = f"stack({len(names)}, {', '.join(f'{x}, {name}' for x, name in enumerate(names))}) AS (x, value)"
    products = F.expr(
        f"array({', '.join(f'sum(value * {name})' for name in names)}) AS products"
    )
    stacked_df = centred_df.selectExpr("*", null_mask).selectExpr("*", stack_expr)
    agg_df = stacked_df.groupBy("gaps", "x").agg(
        F.count("*").alias("n"), F.sum("value").alias("total"), products
    )
    pairs_df = agg_df.selectExpr(
        "x",
        "n",
        "total",
        "products[x] AS squares",
        "posexplode(products) AS (y, product)",
    )
    sums_df = (
        pairs_df.filter("product IS NOT NULL")
        .groupBy("x", "y")
        .sum("n", "total", "squares", "product")
    )
    return {(x, y): totals for x, y, *totals in sums_df.collect()}


def _correlate_with_pairwise_means(
    df: DataFrame, pairs: Sequence[tuple]
) -> dict[tuple[int, int], float | None]:
    """Recompute the given pairs' correlations, centring each on its means over rows where both are non-null."""
    coefficients = {}
    for x, y, mean_x, mean_y in pairs:
        both_not_null = F.isnotnull(f"c{x}") & F.isnotnull(f"c{y}")
        dx = F.when(both_not_null, F.col(f"c{x}") - mean_x)
        dy = F.when(both_not_null, F.col(f"c{y}") - mean_y)
        coefficient = F.try_divide(
            F.covar_pop(dx, dy), F.stddev_pop(dx) * F.stddev_pop(dy)
        )
        coefficients[x, y] = F.when(~is_constant(dx) & ~is_constant(dy), coefficient)
    return (
        dict(zip(coefficients, df.agg(*coefficients.values()).first())) if pairs else {}
    )
