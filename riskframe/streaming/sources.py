"""Streaming file sources with explicit schemas. A directory is watched for new files; a single file is read once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from riskframe.functions.times import to_utc_date
from riskframe.locations import is_file, is_parquet
from riskframe.schema import FEED_SCHEMA, LINE_SCHEMA

EVENT_KEY = ("event_id",)

# Cap the micro-batch size so that a failure partway through a backlog replays only the last batch.
MAX_BATCH_BYTES = 2**40


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def _to_stream_path(spark: SparkSession, location: str) -> str:
    """Convert a single file's path to a glob matching only that file, as file streams need a directory or glob."""
    parent_dir, separator, file_name = location.rpartition("/")
    return (
        f"{parent_dir}{separator}{{{file_name}}}"
        if is_file(spark, location)
        else location
    )


def read_feed(spark: SparkSession, location: str) -> DataFrame:
    """Stream live payments from Parquet files."""
    return (
        _create_stream_reader(spark)
        .schema(FEED_SCHEMA)
        .parquet(_to_stream_path(spark, location))
    )


def select_with_key_and_day(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the event key, ``columns`` and the UTC date of ``event_time``, falling back to ``arrived_at``."""
    return events.select(
        *EVENT_KEY, *columns, to_utc_date(F.coalesce("event_time", "arrived_at"))
    )


def read_export_lines(spark: SparkSession, location: str) -> DataFrame:
    """Stream each ``line`` of the log's CSV exports, from the raw files or from a Parquet table of their lines."""
    if is_parquet(spark, location):
        return (
            _create_stream_reader(spark)
            .schema(LINE_SCHEMA)
            .parquet(_to_stream_path(spark, location))
            .select("line")
        )
    return (
        _create_stream_reader(spark).text(_to_stream_path(spark, location)).toDF("line")
    )
