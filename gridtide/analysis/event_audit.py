"""Identify negative-price events that may be truncated by missing prices or based on bad data.

The audit is plain SQL over the published views, so analysts can run it against a store maintained
by someone else without needing its location or code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.market import HOURLY, PRICE
from gridtide.store.publishing import global_view_name

# Equi-join on region and clock hour to avoid comparing each event with every finding in its region.
EVENT_AUDIT_SQL = """
WITH events AS (
    SELECT region, event_id, event_start_utc, duration_hours,
           timestamp_micros(unix_micros(event_start_utc) - 3600000000) AS hour_before,
           event_end_utc_exclusive AS hour_after
    FROM IDENTIFIER(:events)
), event_hours AS (
    SELECT *, explode(sequence(unix_seconds(hour_before) DIV 3600,
                               unix_seconds(hour_after) DIV 3600)) AS clock_hour
    FROM events
), findings AS (
    SELECT region, resolution, observation_timestamp, 'priced' AS finding, :price AS series_name
    FROM IDENTIFIER(:hours) WHERE day_ahead_price IS NOT NULL
    UNION ALL
    SELECT region, resolution, observation_timestamp, 'issue', series_name FROM IDENTIFIER(:issues)
    UNION ALL
    SELECT region, resolution, observation_timestamp, 'gap', series_name FROM IDENTIFIER(:gaps)
), instants AS (
    SELECT region, observation_timestamp AS instant,
           unix_seconds(observation_timestamp) DIV 3600 AS clock_hour,
           count_if(finding = 'issue') AS issues,
           count_if(finding = 'gap') AS gaps,
           CASE WHEN any(finding = 'priced') THEN 'priced'
                WHEN any(finding = 'issue' AND series_name = :price) THEN 'null_price'
                WHEN any(finding = 'gap' AND series_name = :price) THEN 'missing_price'
           END AS price_state
    FROM findings
    WHERE resolution = :hourly
    GROUP BY region, observation_timestamp
), surroundings AS (
    SELECT /*+ MERGE(instants) */ *,
           instant >= event_start_utc AND instant < hour_after AS is_within
    FROM event_hours LEFT JOIN instants USING (clock_hour, region)
)
SELECT region, event_id, event_start_utc, duration_hours,
       coalesce(max(price_state) FILTER (WHERE instant = hour_before), 'unobserved') AS hour_before,
       coalesce(max(price_state) FILTER (WHERE instant = hour_after), 'unobserved') AS hour_after,
       coalesce(sum(issues) FILTER (WHERE is_within), 0) AS quality_issues,
       coalesce(sum(gaps) FILTER (WHERE is_within), 0) AS missing_measurements
FROM surroundings
GROUP BY region, event_id, event_start_utc, duration_hours
"""

_VIEWS = {
    "events": "negative_price_events",
    "hours": "hourly_market_features",
    "issues": "measurement_quality_issues",
    "gaps": "missing_hourly_measurements",
}


def audit_events(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Report data quality per event, using the views published under `prefix` by any session.

    `hour_before` and `hour_after` are 'priced' when an adjacent price confirms the event boundary,
    otherwise 'null_price', 'missing_price' or 'unobserved'. `quality_issues` and
    `missing_measurements` count issues and gaps across all series during the event.
    """
    view_names = {
        param: global_view_name(spark, view, prefix) for param, view in _VIEWS.items()
    }
    return spark.sql(
        EVENT_AUDIT_SQL, {**view_names, "price": PRICE, "hourly": HOURLY.name}
    )
