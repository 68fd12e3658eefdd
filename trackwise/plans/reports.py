"""Traffic reports over both logs: page views and unique users by event, day and span.

Each function takes a Spark session and a folder of Parquet tables (``track_log``,
``user_log``) and returns a lazy DataFrame. The SQL constants beside them state the same
results in plain SQL over views named after the tables; the test suite runs them in
DuckDB and compares.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from trackwise.operators import metrics
from trackwise.operators.conform import combined_events
from trackwise.sources.logs import track_log, user_log


def both_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both logs conformed to ``uid, created_at, event`` and stacked, duplicates kept."""
    return combined_events(track_log(spark, tables_dir), user_log(spark, tables_dir), with_source=False)


def daily_pv_uv(spark: SparkSession, tables_dir: str, day: str = "2024-09-18", tz: str = "UTC") -> DataFrame:
    """Page views and exact unique users per event for one day, across both logs."""
    return metrics.daily_pv_uv(both_logs(spark, tables_dir), day, tz)


def total_pv_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and exact unique users per event over the whole of both logs."""
    return metrics.total_pv_uv(both_logs(spark, tables_dir))


def daily_pv_uv_series(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Page views and exact unique users per event for every day, across both logs."""
    return metrics.daily_pv_uv_series(both_logs(spark, tables_dir), tz)


def range_pv_uv(
    spark: SparkSession,
    tables_dir: str,
    first: str | _dt.date = "2025-03-12",
    last: str | _dt.date = "2025-03-18",
    tz: str = "UTC",
) -> DataFrame:
    """Page views and exact unique users per event over a span of days."""
    return metrics.range_pv_uv(both_logs(spark, tables_dir), first, last, tz)


def daily_active_users(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Rows and exact distinct users per day, over both logs and all events."""
    return metrics.daily_active_users(both_logs(spark, tables_dir), tz)


def user_day_counts(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Rows per user per day across both logs."""
    return metrics.user_day_counts(both_logs(spark, tables_dir), tz)


def heavy_users(spark: SparkSession, tables_dir: str, tz: str = "UTC", min_share: float = 0.01) -> DataFrame:
    """Per day, users sending at least ``min_share`` of all rows of both logs: test accounts
    and bots to look at before reading unique-user figures."""
    return metrics.heavy_users(both_logs(spark, tables_dir), tz, min_share)


def daily_new_users(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Per day across both logs: distinct users, first-time users and returning users."""
    return metrics.daily_new_users(both_logs(spark, tables_dir), tz)


def approx_daily_uv(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Per day and event: exact page views, approximate unique users."""
    return metrics.approx_daily_uv(both_logs(spark, tables_dir), tz)


def approx_range_uv(
    spark: SparkSession,
    tables_dir: str,
    first: str | _dt.date = "2024-09-01",
    last: str | _dt.date = "2025-03-31",
    tz: str = "UTC",
) -> DataFrame:
    """Per event over a span: exact page views, approximate unique users."""
    return metrics.approx_range_uv(both_logs(spark, tables_dir), first, last, tz)


# Both logs stacked, with user-log epoch text read as whole seconds (trimmed; integers as
# is; decimals rounded half away from zero; anything else null) and each row's UTC date.
BOTH_LOGS_SQL = r"""
WITH events AS (
  SELECT uid, created_at, event FROM track_log
  UNION ALL
  SELECT uid,
         CASE WHEN regexp_full_match(trim(created_at, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(round(TRY_CAST(trim(created_at, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38, 9)))
                            AS BIGINT) END,
         event
  FROM user_log
),
dated AS (
  SELECT *,
         CASE WHEN created_at BETWEEN -62135596800 AND 253402300799
              THEN CAST(make_timestamp(created_at * 1000000) AS DATE) END AS day
  FROM events
)
"""

DAILY_PV_UV_SQL = BOTH_LOGS_SQL + """
SELECT event, count(*) AS pv, count(DISTINCT uid) AS uv
FROM dated WHERE day = DATE '2024-09-18' GROUP BY event
"""

TOTAL_PV_UV_SQL = BOTH_LOGS_SQL + """
SELECT event, count(*) AS pv, count(DISTINCT uid) AS uv FROM dated GROUP BY event
"""

DAILY_PV_UV_SERIES_SQL = BOTH_LOGS_SQL + """
SELECT day, event, count(*) AS pv, count(DISTINCT uid) AS uv
FROM dated WHERE day IS NOT NULL GROUP BY day, event
"""

RANGE_PV_UV_SQL = BOTH_LOGS_SQL + """
SELECT event, count(*) AS pv, count(DISTINCT uid) AS uv
FROM dated WHERE day BETWEEN DATE '2025-03-12' AND DATE '2025-03-18' GROUP BY event
"""

DAILY_ACTIVE_USERS_SQL = BOTH_LOGS_SQL + """
SELECT day, count(*) AS pv, count(DISTINCT uid) AS uv
FROM dated WHERE day IS NOT NULL GROUP BY day
"""

HEAVY_USERS_SQL = BOTH_LOGS_SQL + """,
totals AS (SELECT day, count(*) AS day_rows FROM dated WHERE day IS NOT NULL GROUP BY day),
per_user AS (SELECT day, uid, count(*) AS pv FROM dated WHERE day IS NOT NULL AND uid IS NOT NULL GROUP BY day, uid)
SELECT p.day, p.uid, p.pv, t.day_rows, p.pv / t.day_rows AS share
FROM per_user p JOIN totals t USING (day)
WHERE p.pv / t.day_rows >= 0.01
"""

DAILY_NEW_USERS_SQL = BOTH_LOGS_SQL + """,
user_days AS (SELECT DISTINCT day, uid FROM dated WHERE day IS NOT NULL AND uid IS NOT NULL),
first_days AS (SELECT uid, min(day) AS first_day FROM user_days GROUP BY uid)
SELECT d.day,
       count(*) AS users,
       count(*) FILTER (WHERE d.day = f.first_day) AS new_users,
       count(*) FILTER (WHERE d.day > f.first_day) AS returning_users
FROM user_days d JOIN first_days f USING (uid)
GROUP BY d.day
"""

USER_DAY_COUNTS_SQL = BOTH_LOGS_SQL + """
SELECT day, uid, count(*) AS pv
FROM dated WHERE day IS NOT NULL AND uid IS NOT NULL GROUP BY day, uid
"""
