"""Output writers. Every write overwrites existing output, so reruns never duplicate rows."""

import json
import logging
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskframe.locations import require_replaceable
from riskframe.runtime import run_concurrently, create_small_df

logger = logging.getLogger(__name__)

# Standard CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(
    rows: DataFrame, location: str, partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet table and read it back, so downstream actions do not recompute it."""
    spark = rows.sparkSession
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(require_replaceable(spark, location), partitionBy=partition_by)
    logger.info("Wrote %s", location)
    return spark.read.schema(rows.schema).parquet(location)


def write_tables(tables: Mapping[str, DataFrame], output: str) -> dict[str, DataFrame]:
    """Write tables concurrently, each to ``<output>/<name>``, and read them back."""
    write_actions = {
        name: partial(write_table, df, f"{output}/{name}")
        for name, df in tables.items()
    }
    return run_concurrently(next(iter(tables.values())).sparkSession, write_actions)


def write_csv(rows: DataFrame, location: str) -> None:
    """Write one CSV file with a header per task, preserving commas, quotes, spaces and line breaks in fields."""
    rows.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(
        require_replaceable(rows.sparkSession, location)
    )
    logger.info("Exported %s", location)


def write_settings(
    spark: SparkSession, settings: Mapping[str, Any], location: str
) -> None:
    """Write fitted parameters as a single line of JSON, which round-trips doubles exactly."""
    json_df = create_small_df(spark, [(json.dumps(settings),)], "value string")
    json_df.write.mode("overwrite").text(require_replaceable(spark, location))
