"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, duplicates, restarts and failures."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskframe.ml.model import FraudModel
from riskframe.plans import streams, streams_sql
from riskframe.streaming import jobs, monitors, sources, tables
from riskframe.streaming.versions import VersionedTable
from tests import brute_force
from tests.odd_tables import CSV_HEADER, to_csv_line, write_rows
from tests.support import (
    BASE_PAYMENT,
    assert_same_rows,
    index_by_key,
    collect_column,
    records,
    run_sql,
    read_input_table,
)

FEED_JOBS = {
    "scores": (jobs.scorecard_scorer, streams_sql.STREAM_SCORE_WITH_SCORECARD),
    "hours": (monitors.hourly_rate_monitor, streams_sql.STREAM_FRAUD_RATE_HOURLY),
    "sliding": (monitors.sliding_rate_monitor, streams_sql.STREAM_FRAUD_RATE_SLIDING),
    "types": (monitors.type_totals_monitor, streams_sql.STREAM_TYPE_TOTALS),
    "alerts": (monitors.alert_quality_monitor, streams_sql.STREAM_ALERT_QUALITY_DAILY),
}


class StreamHarness:
    """Hold a streaming job's source and output directories and write its test input files."""

    def __init__(self, base_dir):
        self.path = base_dir / "inbox"
        self.path.mkdir()
        self.source = str(self.path)
        self.output = str(base_dir / "output")

    def deliver(self, *batches):
        for rows in batches:
            write_rows(rows, self.path / f"{len(list(self.path.iterdir()))}.parquet")


@pytest.fixture
def inbox(tmp_path, monkeypatch):
    monkeypatch.setattr(sources, "MAX_BATCH_BYTES", 1)
    return StreamHarness(tmp_path)


@pytest.fixture
def feed(odd_dir):
    return read_input_table(odd_dir, "payment_feed")


@pytest.mark.parametrize("name", FEED_JOBS)
def test_output_is_independent_of_restarts_batching_and_time_zone(
    spark, configure, odd_dir, inbox, feed, name
):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    create_job, reference_sql = FEED_JOBS[name]
    scorecard_args = (
        [f"{odd_dir}/scorecards.parquet"] if name in ("scores", "alerts") else []
    )
    inbox.deliver(feed[::3])
    create_job(spark, inbox.source, *scorecard_args, inbox.output).catch_up()
    inbox.deliver(feed[1::3], feed[2::3] + feed[:40])
    assert_same_rows(
        create_job(spark, inbox.source, *scorecard_args, inbox.output).catch_up(),
        run_sql(odd_dir, reference_sql),
    )


@pytest.mark.parametrize(
    "appended", ["false", "event_id % 2 = 0", "true"], ids=["before", "during", "after"]
)
def test_recovers_from_failure_before_during_or_after_append(
    spark, odd_dir, inbox, feed, monkeypatch, appended
):
    monitor = monitors.type_totals_monitor(spark, inbox.source, inbox.output)
    inbox.deliver(feed[::2], feed[1::2])
    original_accept = tables.DeduplicatingSink._accept

    def fail_in_second_batch(sink, new_df, existing_df, affected_partitions):
        if existing_df.isEmpty():
            return original_accept(sink, new_df, existing_df, affected_partitions)
        original_accept(sink, new_df.filter(appended), existing_df, affected_partitions)
        raise OSError("failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up for the test"
    ):
        patch.setattr(tables.DeduplicatingSink, "_accept", fail_in_second_batch)
        monitor.catch_up()
    assert_same_rows(
        monitor.catch_up(), run_sql(odd_dir, streams_sql.STREAM_TYPE_TOTALS)
    )


def test_handles_batch_exceeding_max_named_partitions(
    spark, odd_dir, inbox, feed, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_NAMED_PARTITIONS", 1)
    inbox.deliver(feed[::2], feed[1::2])
    result_df = monitors.type_totals_monitor(
        spark, inbox.source, inbox.output
    ).catch_up()
    assert_same_rows(result_df, run_sql(odd_dir, streams_sql.STREAM_TYPE_TOTALS))


def test_monitor_output_is_empty_without_valid_events(spark, inbox, feed):
    monitor = monitors.hourly_rate_monitor(spark, inbox.source, inbox.output)
    assert monitor.catch_up().isEmpty()
    inbox.deliver(*[[feed[0] | {"event_time": None}]] * 2)
    assert monitor.catch_up().isEmpty()


def test_running_query_ingests_new_files(spark, inbox, feed):
    monitor = monitors.type_totals_monitor(spark, inbox.source, inbox.output)
    query = monitor.start(every="100 milliseconds")
    try:
        for expected_count, event_id in enumerate((1, 2), 1):
            write_rows(
                [feed[0] | {"event_id": event_id}],
                inbox.path.parent / "arriving.parquet",
            )
            (inbox.path.parent / "arriving.parquet").rename(
                inbox.path / f"{event_id}.parquet"
            )
            query.processAllAvailable()
            assert collect_column(monitor.table(), "events") == [expected_count]
    finally:
        query.stop()


def test_closed_windows_ignore_late_duplicates(spark, odd_dir, inbox, feed):
    sorted_events = sorted(feed, key=lambda event: event["arrived_at"])
    for batch in (sorted_events[:150], sorted_events[150:] + sorted_events[:150]):
        inbox.deliver(batch)
        result_df = monitors.arrival_rate_monitor(
            spark, inbox.source, inbox.output
        ).catch_up()
    assert_same_rows(
        result_df, run_sql(odd_dir, streams_sql.STREAM_CLOSED_ARRIVAL_HOURS)
    )


def test_closed_windows_are_immutable_and_late_events_are_counted_separately(
    spark, odd_dir, inbox, feed
):
    monitor = monitors.arrival_rate_monitor(spark, inbox.source, inbox.output)
    inbox.deliver(feed[::4])
    initial_closed_rows = records(monitor.catch_up().filter("state = 'closed'"))
    inbox.deliver(feed[1::4], feed[2::4], feed[3::4])
    result_df = monitor.catch_up()

    published_rows = records(result_df)
    assert initial_closed_rows and all(
        row in published_rows for row in initial_closed_rows
    )
    assert set(collect_column(result_df, "state")) == {"closed", "open", "set_aside"}
    assert sum(collect_column(result_df, "events")) == len(
        {event["event_id"] for event in feed}
    )
    count_columns = ["events", "frauds", "late_events"]
    totals_df = (
        result_df.groupBy("arrival_hour", "type")
        .sum(*count_columns)
        .toDF("arrival_hour", "type", *count_columns)
    )
    assert_same_rows(
        totals_df,
        run_sql(odd_dir, streams_sql.STREAM_CLOSED_ARRIVAL_HOURS).select(
            totals_df.columns
        ),
    )


def test_deduplication_scan_is_pruned_to_batch_key_ranges(
    spark, configure, inbox, monkeypatch
):
    configure("spark.sql.maxMetadataStringLength", "5000")
    scans = []
    original_accept = tables.DeduplicatingSink._accept

    def capture_scans(sink, new_df, existing_df, affected_partitions):
        plan = new_df._jdf.queryExecution().executedPlan().toString()
        scans.extend(line for line in plan.splitlines() if "FileScan parquet" in line)
        original_accept(sink, new_df, existing_df, affected_partitions)

    monkeypatch.setattr(tables.DeduplicatingSink, "_accept", capture_scans)
    for filename, steps in {
        "history.csv": range(1, 101),
        "new.csv": (3, 100, 101, 102),
    }.items():
        (inbox.path / filename).write_text(
            "\n".join(to_csv_line(BASE_PAYMENT | {"step": step}) for step in steps)
        )
        result_df = jobs.export_loader(spark, inbox.source, inbox.output).catch_up()

    (scan,) = scans
    assert sorted(collect_column(result_df, "step")) == list(range(1, 103))
    assert "And(GreaterThanOrEqual(step,3),LessThanOrEqual(step,3))" in scan
    assert "And(GreaterThanOrEqual(step,100),LessThanOrEqual(step,102))" in scan
    assert "ReadSchema: struct<step:int,digest:binary>" in scan and "(2 paths)" in scan


def test_failed_publish_preserves_previous_dashboard_version(
    spark, odd_dir, inbox, feed, monkeypatch
):
    monitor = monitors.type_totals_monitor(spark, inbox.source, inbox.output)
    original_publish = VersionedTable.publish
    inbox.deliver(feed[::2])
    previous_snapshot = monitor.catch_up().toArrow()
    inbox.deliver(feed[1::2])

    def fail_while_writing(table, df):
        original_publish(
            table,
            df.withColumn(
                "events",
                F.raise_error(F.lit("failure made up for the test")).cast("long"),
            ),
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up for the test"
    ):
        patch.setattr(VersionedTable, "publish", fail_while_writing)
        monitor.catch_up()
    assert_same_rows(monitor.table(), previous_snapshot)
    assert_same_rows(
        monitor.catch_up(), run_sql(odd_dir, streams_sql.STREAM_TYPE_TOTALS)
    )


def test_writer_removes_only_its_own_old_versions(spark, tmp_path):
    VersionedTable(str(tmp_path)).publish(spark.range(1))
    table = VersionedTable(str(tmp_path))
    for row_count in range(2, 7):
        table.publish(spark.range(row_count))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["v1", "v4", "v5", "v6"]
    assert spark.read.parquet(table.current(spark)).count() == 6


def test_export_loader_deduplicates_payments_within_and_across_files(spark, inbox):
    def load_export(filename, *row_overrides):
        lines = (
            CSV_HEADER,
            *(to_csv_line(BASE_PAYMENT | overrides) for overrides in row_overrides),
        )
        (inbox.path / filename).write_text("\n".join(lines))
        return sorted(
            collect_column(
                jobs.export_loader(spark, inbox.source, inbox.output).catch_up(),
                "amount",
            )
        )

    assert load_export("first.csv", {}, {}, {"amount": "NaN"}) == [10]
    assert load_export(
        "second.csv",
        {"amount": "1e1", "oldbalanceDest": "-0.0"},
        {"amount": 20, "step": 700},
    ) == [10, 20]


def test_restarted_scorer_reuses_model_and_matches_batch_scoring(
    spark, odd_dir, sample_dir, inbox, feed
):
    for batch, log_dir in ((feed[::2], odd_dir), (feed[1::2], sample_dir)):
        inbox.deliver(batch)
        scorer = jobs.trained_model_scorer(
            spark, inbox.source, f"{log_dir}/payment_log.parquet", inbox.output
        )
        result_df = scorer.catch_up()
    batch_scores_df = FraudModel.load(spark, f"{inbox.output}/model").score(
        spark.read.parquet(inbox.source).drop("isFraud")
    )
    assert_same_rows(
        result_df.drop("scorable"),
        batch_scores_df.select(result_df.drop("scorable").columns).distinct(),
    )

    unscorable_ids = {
        event["event_id"]
        for event in feed
        if any(
            brute_force.is_missing(event[column])
            for column in brute_force.MONEY_COLUMNS
        )
    }
    assert (
        set(collect_column(result_df.filter("NOT scorable"), "event_id"))
        == unscorable_ids
    )


def test_trained_scorer_exceeds_minimum_roc_auc(spark, sample_dir):
    scores_by_event_id = index_by_key(
        streams.stream_score_with_trained_model(spark, sample_dir), "event_id"
    )
    events = records(
        run_sql(sample_dir, "SELECT DISTINCT event_id, isFraud FROM payment_feed")
    )
    scored_events = [event | scores_by_event_id[event["event_id"]] for event in events]
    assert len(scored_events) == len(scores_by_event_id)
    assert brute_force.roc_auc([row for row in scored_events if row["scorable"]]) > 0.75
