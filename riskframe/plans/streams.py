"""Queries that run a streaming job over all available input and return its output table.

Rerunning a query with the same ``output`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from riskframe.runtime import new_run_dir
from riskframe.sources.readers import get_table_path
from riskframe.streaming import jobs, monitors


def stream_load_transaction_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest incoming CSV exports into a table of complete, deduplicated payments."""
    lines_path = get_table_path(data_dir, "log_lines")
    return jobs.export_loader(
        spark, lines_path, output or new_run_dir(spark)
    ).catch_up()


def stream_score_with_scorecard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score live payments as they arrive, using the latest stored scorecard."""
    feed_path = get_table_path(data_dir, "payment_feed")
    scorecards_path = get_table_path(data_dir, "scorecards")
    return jobs.scorecard_scorer(
        spark, feed_path, scorecards_path, output or new_run_dir(spark)
    ).catch_up()


def stream_score_with_trained_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train logistic regression on the full log, save it, and score live payments with the saved model."""
    feed_path = get_table_path(data_dir, "payment_feed")
    log_path = get_table_path(data_dir, "payment_log")
    return jobs.trained_model_scorer(
        spark, feed_path, log_path, output or new_run_dir(spark)
    ).catch_up()


def stream_fraud_rate_hourly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the fraud rate per hour and payment type, accepting events up to one hour late."""
    feed_path = get_table_path(data_dir, "payment_feed")
    return monitors.hourly_rate_monitor(
        spark, feed_path, output or new_run_dir(spark)
    ).catch_up()


def stream_fraud_rate_sliding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the fraud rate over a 24-hour window that slides hourly; late events update past windows."""
    feed_path = get_table_path(data_dir, "payment_feed")
    return monitors.sliding_rate_monitor(
        spark, feed_path, output or new_run_dir(spark)
    ).catch_up()


def stream_type_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running payment and fraud totals per type in a dashboard table."""
    feed_path = get_table_path(data_dir, "payment_feed")
    return monitors.type_totals_monitor(
        spark, feed_path, output or new_run_dir(spark)
    ).catch_up()


def stream_alert_quality_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the latest scorecard's daily alert count, confusion matrix, precision and recall."""
    feed_path = get_table_path(data_dir, "payment_feed")
    scorecards_path = get_table_path(data_dir, "scorecards")
    return monitors.alert_quality_monitor(
        spark, feed_path, scorecards_path, output or new_run_dir(spark)
    ).catch_up()


def stream_closed_arrival_hours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Finalize each hourly arrival window once it closes, and also report open windows and delayed events."""
    feed_path = get_table_path(data_dir, "payment_feed")
    return monitors.arrival_rate_monitor(
        spark, feed_path, output or new_run_dir(spark)
    ).catch_up()
