"""DuckDB batch queries giving the expected results of the streaming queries once all input is processed."""

from riskframe.plans.shared_sql import (
    IS_COMPLETE,
    MONEY_COLUMNS,
    LATEST_SCORECARD,
    PRECISION,
    RECALL,
    TYPED_FIELDS,
    not_nan,
    confusion_counts_sql,
    apply_scorecards_sql,
)

_WITH_FEED = f"""
WITH feed AS (
    SELECT DISTINCT ON (event_id) event_id, type, isFraud,
        make_timestamp(epoch_us(event_time)) AS event_time, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
        {", ".join(f"{not_nan(name)} AS {name}" for name in MONEY_COLUMNS)}
    FROM payment_feed
)"""

_EVENT_AGGS = (
    "count(*) AS events, count(isFraud) AS labelled, count(*) FILTER (isFraud = 1) AS frauds, "
    "avg(isFraud) AS fraud_rate"
)

STREAM_LOAD_TRANSACTION_LOG = f"""
SELECT DISTINCT *
FROM (SELECT {TYPED_FIELDS} FROM (SELECT string_split(line, ',') AS f FROM log_lines) WHERE len(f) = 11)
WHERE {IS_COMPLETE}
"""

STREAM_SCORE_WITH_SCORECARD = f"""{_WITH_FEED}
SELECT event_id, event_time, model_id, (fraud_probability > threshold)::INTEGER AS fraud_prediction,
    fraud_probability
FROM ({apply_scorecards_sql("feed", LATEST_SCORECARD)})
"""

STREAM_FRAUD_RATE_HOURLY = f"""{_WITH_FEED}
SELECT date_trunc('hour', event_time) AS window_start, type, {_EVENT_AGGS}
FROM feed WHERE arrived_at <= event_time + INTERVAL 1 HOUR GROUP BY 1, 2
"""

STREAM_FRAUD_RATE_SLIDING = f"""{_WITH_FEED}
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, {_EVENT_AGGS},
    coalesce(sum(amount) FILTER (isFraud = 1), 0) AS fraud_amount
FROM (SELECT *, date_trunc('hour', event_time) - to_hours(unnest(range(24))) AS window_start FROM feed)
WHERE event_time IS NOT NULL GROUP BY window_start
"""

STREAM_TYPE_TOTALS = f"""{_WITH_FEED}
SELECT type, {_EVENT_AGGS}, coalesce(sum(amount), 0) AS total_amount, max(event_time) AS last_event_time
FROM feed GROUP BY type
"""

STREAM_ALERT_QUALITY_DAILY = f"""{_WITH_FEED}
SELECT event_time::DATE AS event_day, count(*) AS events, count(*) FILTER (fraud_probability > threshold) AS alerts,
    {confusion_counts_sql("fraud_probability > threshold")}, {PRECISION}, {RECALL}
FROM ({apply_scorecards_sql("feed", LATEST_SCORECARD)}) WHERE event_time IS NOT NULL GROUP BY 1
"""

# When all input is available up front and fits in one micro-batch, there are no delayed events to report separately.
STREAM_CLOSED_ARRIVAL_HOURS = f"""{_WITH_FEED}
SELECT date_trunc('hour', arrived_at) AS arrival_hour, type,
    if(arrival_hour + INTERVAL 2 HOUR <= (SELECT max(arrived_at) FROM feed), 'closed', 'open') AS state, {_EVENT_AGGS},
    count(*) FILTER (arrived_at > event_time + INTERVAL 1 HOUR) AS late_events
FROM feed GROUP BY 1, 2
"""
