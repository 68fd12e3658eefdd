"""Reports on who is active, which users events share, and unusual traffic.

The exact and the estimated counts each keep a table with one entry per day and event at
``path``, by default a new one in the shared folder; ``trackwise.operators.audience`` answers
other spans from it without the logs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from trackwise.operators import audience
from trackwise.plans.reports import BOTH_LOGS_SQL, both_logs
from trackwise.plans.tables import write_day_partitions
from trackwise.session import new_run_dir

USER_DAYS = "event string, uid bigint, day date"
USER_SKETCHES = "event string, users binary, day date"


def write_user_days(events: DataFrame, path: str, tz: str = "UTC") -> None:
    """Keep each day's users per event at ``path``; only the days present in ``events`` are replaced."""
    write_day_partitions(audience.user_days(events, tz), path)


def read_user_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(USER_DAYS).parquet(path)


def rolling_active_users(
    spark: SparkSession, tables_dir: str, first: str | _dt.date = "2024-09-01", last: str | _dt.date = "2025-03-31", tz: str = "UTC", path: str | None = None
) -> DataFrame:
    """Daily, weekly and monthly active users for every day, per event and over all events."""
    path = path or new_run_dir(spark, "user_days")
    write_user_days(both_logs(spark, tables_dir), path, tz)
    return audience.rolling_users(read_user_days(spark, path), first, last)


def write_user_sketches(events: DataFrame, path: str, tz: str = "UTC") -> None:
    """Keep a sketch of each day's users per event at ``path``; only the days present are replaced."""
    write_day_partitions(audience.user_sketches(events, tz), path)


def read_user_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(USER_SKETCHES).parquet(path)


def event_user_overlap(
    spark: SparkSession, tables_dir: str, first: str | _dt.date = "2024-09-01", last: str | _dt.date = "2025-03-31", tz: str = "UTC", path: str | None = None
) -> DataFrame:
    """Estimated users that every two events have in common, from daily sketches."""
    path = path or new_run_dir(spark, "user_sketches")
    write_user_sketches(both_logs(spark, tables_dir), path, tz)
    return audience.event_user_overlap(read_user_sketches(spark, path), first, last)


def traffic_anomalies(
    spark: SparkSession, tables_dir: str, first: str | _dt.date = "2024-09-01", last: str | _dt.date = "2025-03-31", tz: str = "UTC", k: float = 5.0
) -> DataFrame:
    """Days on which an event's traffic was far above or below what is usual for the weekday."""
    return audience.traffic_anomalies(both_logs(spark, tables_dir), first, last, tz, k)


ROLLING_ACTIVE_USERS_SQL = BOTH_LOGS_SQL + """,
calendar AS (SELECT CAST(unnest(generate_series(DATE '2024-09-01', DATE '2025-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
members AS (
  SELECT DISTINCT day AS active, false AS all_events, event, uid FROM dated WHERE day BETWEEN DATE '2024-08-03' AND DATE '2025-03-31'
  UNION
  SELECT DISTINCT day, true, NULL, uid FROM dated WHERE day BETWEEN DATE '2024-08-03' AND DATE '2025-03-31')
SELECT day, coalesce(all_events, true) AS all_events, event,
       count(DISTINCT uid) FILTER (WHERE active = day) AS dau,
       count(DISTINCT uid) FILTER (WHERE active > day - 7) AS wau,
       count(DISTINCT uid) AS mau
FROM calendar LEFT JOIN members ON active BETWEEN day - 29 AND day
GROUP BY 1, 2, 3
"""

TRAFFIC_ANOMALIES_SQL = BOTH_LOGS_SQL + """,
inside AS (SELECT event, day FROM dated WHERE day BETWEEN DATE '2024-09-01' AND DATE '2025-03-31'),
calendar AS (SELECT CAST(unnest(generate_series(DATE '2024-09-01', DATE '2025-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
full_days AS (
  SELECT e.event, c.day, count(i.day) AS pv
  FROM (SELECT DISTINCT event FROM inside) e CROSS JOIN calendar c
  LEFT JOIN inside i ON i.day = c.day AND i.event IS NOT DISTINCT FROM e.event GROUP BY e.event, c.day),
usual AS (SELECT *, median(pv) OVER (PARTITION BY event, dayofweek(day)) AS expected FROM full_days),
spreads AS (SELECT *, median(abs(pv - expected)) OVER (PARTITION BY event, dayofweek(day)) AS spread FROM usual)
SELECT day, event, pv, expected, spread, (pv - expected) / greatest(spread, sqrt(expected), 1) AS score
FROM spreads WHERE abs((pv - expected) / greatest(spread, sqrt(expected), 1)) > 5
"""
