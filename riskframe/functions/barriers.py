"""Predicate pushdown barrier that stops filters from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(column: Column) -> Column:
    """Return the value unchanged, wrapped so that downstream filters read it instead of recomputing it.

    Spark pushes a filter below upstream projections by inlining their expressions, once per reference. After
    a parser or a model, that can mean hundreds of copies. The filter cannot be pushed through a generator.
    """
    return F.explode(F.array(column))
