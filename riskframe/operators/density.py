"""Gaussian kernel density estimation per class on a uniform grid.

Evaluating every row at every grid point would cost hundreds of exponentials per row. Instead, rows are
grouped into narrow bins. For a row u bandwidths from its bin's centre and a grid point z bandwidths from it,

    exp(-(z - u)^2 / 2) = exp(-z^2 / 2) * sum over k of  z^k / k! * u^k * exp(-u^2 / 2),

so a few moments per bin summarise all its rows at every grid point. This is the improved fast Gauss
transform of Yang, Duraiswami, Gumerov and Davis (2003). The series is truncated once its relative error is
below a tolerance, which defaults to double precision.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.labels import CLASSES, lookup_by_class
from riskframe.functions.numbers import is_constant
from riskframe.runtime import create_small_df
from riskframe.schema import LABEL

# Grid for plotting changes in the payer's balance.
BALANCE_GRID = range(-50_000, 500_001, 2_500)

FULL_PRECISION_TOLERANCE = 1e-16
PLOT_TOLERANCE = 1e-3
BINS_PER_BANDWIDTH = 64

# Beyond this many bandwidths the kernel underflows to zero in double precision.
KERNEL_RADIUS = 39


def kernel_density(
    rows: DataFrame,
    column: str,
    grid: range = BALANCE_GRID,
    tolerance: float = FULL_PRECISION_TOLERANCE,
) -> DataFrame:
    """Estimate each class's density at every grid point ``x``, using Scott's rule for the bandwidth.

    Each curve integrates to its class's fraction of the rows. A class with constant values has no
    bandwidth and is omitted. ``rows`` is scanned twice.
    """
    values_df = (
        rows.filter(F.col(LABEL).isin(*CLASSES))
        .select(LABEL, F.col(column).alias("value"))
        .dropna()
    )
    stddev_col = F.when(~is_constant("value"), F.stddev_samp("value"))
    class_stats = values_df.groupBy(LABEL).agg(F.count("*"), stddev_col).collect()
    bandwidths = {
        label: stddev * n ** (-1 / 5) for label, n, stddev in class_stats if stddev
    }
    n_rows = sum(n for _, n, _ in class_stats)

    labels_df = create_small_df(
        rows.sparkSession, [(label,) for label in bandwidths], f"{LABEL} int"
    )
    zeros_df = labels_df.select(
        LABEL,
        F.explode(F.sequence(F.lit(0), F.lit(len(grid) - 1))).alias("point"),
        F.lit(0.0),
    )
    bandwidth = lookup_by_class(bandwidths)
    kernel_sums_df = _compute_kernel_sums(
        values_df, bandwidths, grid, _count_series_terms(tolerance)
    ).union(zeros_df)
    return kernel_sums_df.groupBy(
        LABEL, (grid.start + F.col("point") * grid.step).alias("x")
    ).agg(
        bandwidth.alias("bandwidth"),
        (F.sum("kernels") / (bandwidth * (n_rows * math.sqrt(2 * math.pi)))).alias(
            "density"
        ),
    )


def _count_series_terms(tolerance: float) -> int:
    """Return the number of terms needed to keep the truncation error within ``tolerance`` at the largest z * u."""
    max_zu = KERNEL_RADIUS / (2 * BINS_PER_BANDWIDTH)
    return next(
        k
        for k in itertools.count(1)
        if math.exp(max_zu) * max_zu**k / math.factorial(k) <= tolerance
    )


def _compute_kernel_sums(
    values_df: DataFrame, bandwidths: dict[int, float], grid: range, n_terms: int
) -> DataFrame:
    """Return each bin's kernel sum at every grid point within the kernel radius."""
    h = lookup_by_class(bandwidths)
    value = F.col("value")
    centre = F.col("centre")
    u = F.col("u")
    z = F.col("z")
    bin_width = h / BINS_PER_BANDWIDTH
    radius = h * KERNEL_RADIUS

    binned_df = (
        values_df.filter(value.between(grid[0] - radius, grid[-1] + radius))
        .withColumn("centre", F.rint(value / bin_width) * bin_width)
        .withColumn("u", (value - centre) / h)
        .withColumn("damped", F.exp(-u * u / 2))
    )
    powers = itertools.accumulate(
        [u] * (n_terms - 1), lambda acc, factor: acc * factor, initial=F.col("damped")
    )
    moments_df = binned_df.groupBy(LABEL, "centre").agg(
        *(F.sum(p).alias(f"m{k}") for k, p in enumerate(powers))
    )

    first_idx = F.ceil(
        F.greatest((centre - radius - grid.start) / grid.step, F.lit(0))
    ).cast("int")
    last_idx = F.floor(
        F.least((centre + radius - grid.start) / grid.step, F.lit(len(grid) - 1))
    ).cast("int")
    series = F.lit(0.0)
    for k in reversed(range(n_terms)):
        series = F.col(f"m{k}") + series * z / (k + 1)
    return (
        moments_df.withColumn(
            "point",
            F.explode(F.when(first_idx <= last_idx, F.sequence(first_idx, last_idx))),
        )
        .withColumn("z", (grid.start + F.col("point") * grid.step - centre) / h)
        .select(LABEL, "point", (F.exp(-z * z / 2) * series).alias("kernels"))
    )
