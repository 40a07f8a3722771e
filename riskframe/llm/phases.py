"""Shuffle file and scratch table cleanup for operators that materialize a table after each phase."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from riskframe.runtime import scratch_tables

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def in_phases(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in this context, and drop its scratch tables on exit.

    Spark otherwise keeps shuffle files until a later garbage collection, although they are unused once a phase's
    table is in shared storage. With eager cleanup, executors only need enough disk space for the largest phase.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        with scratch_tables():
            yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
