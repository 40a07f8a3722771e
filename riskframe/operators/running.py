"""Running aggregates over a whole table, without a single-partition sort."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIONS_PER_CHUNK = 100_000


def add_prefix_sum(
    rows: DataFrame, order_col: str, value: Column, name: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value``, ordered by the unique integer ``order_col``. Scans ``rows`` twice."""
    return _before(
        rows,
        order_col,
        value,
        name,
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


def add_prefix_max(
    rows: DataFrame, order_col: str, value: Column, name: str
) -> DataFrame:
    """Add the maximum of ``value`` over the rows with a smaller ``order_col``, or null if there is none."""
    return _before(rows, order_col, value, name, F.max, F.greatest)


def _before(
    rows: DataFrame,
    order_col: str,
    value: Column,
    name: str,
    agg_fn: Callable,
    combine_fn: Callable,
) -> DataFrame:
    """Add an exclusive prefix aggregate by combining a per-chunk window with the totals of preceding chunks."""
    chunked = rows.withColumn("_chunk", F.floor(F.col(order_col) / POSITIONS_PER_CHUNK))
    preceding_chunks = Window.orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("_chunk")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_totals = chunked.groupBy("_chunk").agg(agg_fn(value).alias("_total"))
    chunk_prefixes = chunk_totals.select(
        "_chunk", agg_fn("_total").over(preceding_chunks).alias("_carried")
    )
    joined = chunked.withColumn(name, agg_fn(value).over(preceding_rows)).join(
        chunk_prefixes, "_chunk"
    )
    return joined.withColumn(name, combine_fn(F.col(name), F.col("_carried"))).drop(
        "_chunk", "_carried"
    )
