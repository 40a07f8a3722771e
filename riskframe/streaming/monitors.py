"""Streaming jobs that incrementally update dashboard tables from the live feed.

They are started and resumed like the jobs in ``riskframe.streaming.jobs``. Events are deduplicated by
``event_id``, so redeliveries are not counted again.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.labels import is_fraud
from riskframe.functions.measures import OUTCOMES, class_metrics, is_outcome
from riskframe.functions.numbers import finite_or_null
from riskframe.functions.times import DAY_COLUMN
from riskframe.operators.scorecards import Scorecard
from riskframe.schema import LABEL, PREDICTION, TYPE
from riskframe.streaming.sources import EVENT_KEY, select_with_key_and_day, read_feed
from riskframe.streaming.tables import Monitor, AggregationSpec

ALLOWED_LATENESS = "1 hour"

_LABEL_COUNT_COLUMNS = ("events", "labelled", "frauds")


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _label_count_exprs() -> list[Column]:
    """Return the per-event increment for each column in ``_LABEL_COUNT_COLUMNS``."""
    increments = (
        F.lit(1),
        _indicator(F.col(LABEL).isNotNull()),
        _indicator(is_fraud()),
    )
    return [expr.alias(name) for expr, name in zip(increments, _LABEL_COUNT_COLUMNS)]


def _amount_or_zero(amount: Column) -> Column:
    return F.coalesce(finite_or_null(amount), F.lit(0.0))


def _fraud_rate() -> Column:
    return F.try_divide("frauds", "labelled").alias("fraud_rate")


def _event_hour() -> Column:
    """Truncate the event time to the UTC hour, regardless of the session time zone."""
    return F.window("event_time", "1 hour")["start"]


def _is_within_allowed_lateness() -> Column:
    return F.col("arrived_at") <= F.col("event_time") + F.expr(
        f"INTERVAL {ALLOWED_LATENESS}"
    )


def _read_timestamped_feed(spark: SparkSession, source: str) -> DataFrame:
    return read_feed(spark, source).filter(F.col("event_time").isNotNull())


def hourly_rate_monitor(spark: SparkSession, source: str, output: str) -> Monitor:
    """Track the fraud rate per UTC hour and type for events that arrive at most an hour late.

    Lateness is based on each event's own ``arrived_at``, whereas a watermark would depend on other events.
    """
    on_time_df = read_feed(spark, source).filter(_is_within_allowed_lateness())
    events = select_with_key_and_day(
        on_time_df, _event_hour().alias("window_start"), TYPE, *_label_count_exprs()
    )
    agg_spec = AggregationSpec(["window_start", TYPE], _LABEL_COUNT_COLUMNS)
    return Monitor(
        events,
        output,
        EVENT_KEY,
        DAY_COLUMN,
        agg_spec,
        lambda hourly_df: hourly_df.drop(DAY_COLUMN).select("*", _fraud_rate()),
    )


def sliding_rate_monitor(spark: SparkSession, source: str, output: str) -> Monitor:
    """Track the fraud rate over 24-hour sliding windows starting at each UTC hour, with no lateness limit.

    Windows are rolled up from hourly aggregates, so each event is processed once rather than 24 times.
    """
    fraud_amount = _amount_or_zero(F.when(is_fraud(), F.col("amount"))).alias(
        "fraud_amount"
    )
    events = select_with_key_and_day(
        _read_timestamped_feed(spark, source),
        _event_hour().alias("hour"),
        *_label_count_exprs(),
        fraud_amount,
    )
    agg_spec = AggregationSpec(["hour"], [*_LABEL_COUNT_COLUMNS, "fraud_amount"])

    def aggregate_by_window(hourly_df: DataFrame) -> DataFrame:
        windowed_df = hourly_df.withColumn(
            "span", F.window("hour", "24 hours", "1 hour")
        )
        window_totals_df = replace(agg_spec, groups=["span"]).of(windowed_df)
        bounds = (
            F.col(f"span.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        )
        return window_totals_df.select(
            *bounds, *_LABEL_COUNT_COLUMNS, _fraud_rate(), "fraud_amount"
        )

    return Monitor(events, output, EVENT_KEY, DAY_COLUMN, agg_spec, aggregate_by_window)


def type_totals_monitor(spark: SparkSession, source: str, output: str) -> Monitor:
    """Track running totals of all events per payment type."""
    amount = _amount_or_zero(F.col("amount")).alias("total_amount")
    event_time = F.col("event_time").alias("last_event_time")
    events = select_with_key_and_day(
        read_feed(spark, source), TYPE, *_label_count_exprs(), amount, event_time
    )
    agg_spec = AggregationSpec(
        [TYPE], [*_LABEL_COUNT_COLUMNS, "total_amount"], ["last_event_time"]
    )

    def aggregate_by_type(daily_df: DataFrame) -> DataFrame:
        return agg_spec.of(daily_df).select(
            TYPE,
            *_LABEL_COUNT_COLUMNS,
            _fraud_rate(),
            "total_amount",
            "last_event_time",
        )

    return Monitor(events, output, EVENT_KEY, DAY_COLUMN, agg_spec, aggregate_by_type)


def alert_quality_monitor(
    spark: SparkSession, source: str, scorecards: str, output: str
) -> Monitor:
    """Track the latest scorecard's alert counts and classification metrics per UTC day."""
    scored_df = Scorecard.newest(spark.read.parquet(scorecards)).score(
        _read_timestamped_feed(spark, source)
    )
    increments = {"events": F.lit(1), "alerts": F.col(PREDICTION)} | {
        name: _indicator(is_outcome(name)) for name in OUTCOMES
    }
    events = select_with_key_and_day(
        scored_df, *(expr.alias(name) for name, expr in increments.items())
    )
    agg_spec = AggregationSpec([], list(increments))
    return Monitor(
        events,
        output,
        EVENT_KEY,
        DAY_COLUMN,
        agg_spec,
        lambda daily_df: daily_df.withColumns(class_metrics()).drop("f1"),
    )


def arrival_rate_monitor(
    spark: SparkSession, source: str, output: str, patience: str = ALLOWED_LATENESS
) -> Monitor:
    """Track the fraud rate and late event count per arrival hour and type, finalised when the hour closes.

    An hour's ``state`` changes from 'open' to 'closed' once an event arrives at least ``patience`` after its end.
    Closed rows are never updated, which suits alerting. A new event processed after its hour is published as
    closed is counted in a 'set_aside' row instead, so every event is counted exactly once across the three states.
    """
    arrival_hour = F.window("arrived_at", "1 hour")["start"].alias("arrival_hour")
    is_late = _indicator(~_is_within_allowed_lateness()).alias("late_events")
    set_aside = F.lit(False).alias("set_aside")
    events = select_with_key_and_day(
        read_feed(spark, source),
        arrival_hour,
        TYPE,
        set_aside,
        *_label_count_exprs(),
        is_late,
        "arrived_at",
    )
    agg_spec = AggregationSpec(
        ["arrival_hour", TYPE, "set_aside"],
        [*_LABEL_COUNT_COLUMNS, "late_events"],
        ["arrived_at"],
    )

    def aggregate_by_hour(daily_df: DataFrame) -> DataFrame:
        hourly_df = agg_spec.of(daily_df).withColumn(
            "clock", daily_df.agg(F.max("arrived_at")).scalar()
        )
        time_since_hour_end = F.expr(
            "(unix_seconds(clock) - unix_seconds(arrival_hour)) * INTERVAL 1 SECOND - INTERVAL 1 HOUR"
        )
        is_closed = time_since_hour_end >= F.expr(f"INTERVAL {patience}")
        state = (
            F.when(F.col("set_aside"), "set_aside")
            .when(is_closed, "closed")
            .otherwise("open")
        )
        return hourly_df.select(
            "arrival_hour",
            TYPE,
            state.alias("state"),
            *_LABEL_COUNT_COLUMNS,
            _fraud_rate(),
            "late_events",
        )

    return _WatermarkMonitor(
        events, output, EVENT_KEY, DAY_COLUMN, agg_spec, aggregate_by_hour
    )


class _WatermarkMonitor(Monitor):
    """Uses the last published closed hour as a watermark. A replayed batch sees the same one or has no new rows."""

    def _add(self, batch_df: DataFrame) -> None:
        arrival_hour = F.unix_seconds("arrival_hour")
        last_closed_hour = (
            self.table().filter("state = 'closed'").agg(F.max(arrival_hour)).first()[0]
        )
        super()._add(
            batch_df
            if last_closed_hour is None
            else batch_df.withColumn("set_aside", arrival_hour <= last_closed_hour)
        )
