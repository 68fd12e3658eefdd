"""Single-step views of the logs: the scans, projections, filters, union, counts and limit
that the reports are built from, each runnable on its own over whole tables.

They are what a reader checks first when a report looks wrong: is the row in the log, does
it survive the event, day or tag filter, how many rows does each log add to an event.
Each function takes a Spark session and a folder of Parquet tables and returns a lazy
DataFrame; the SQL constants beside them state the same results for DuckDB.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.functions.epoch import on_day
from trackwise.functions.events import is_event
from trackwise.functions.payload import json_equals
from trackwise.operators import metrics, probes
from trackwise.operators.conform import conform
from trackwise.plans.reports import both_logs
from trackwise.sources.logs import track_log


def log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracking log as stored: every row, every column."""
    return track_log(spark, tables_dir)


def log_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracking log conformed to ``uid, created_at, event`` with its event *name* as the
    event: the shape the tag probe groups by, and the one to use when a client build renamed
    its event codes."""
    return conform(track_log(spark, tables_dir), event="event_name")


def filter_event(spark: SparkSession, tables_dir: str, event_name: str = "profile_topup") -> DataFrame:
    """Tracking rows whose event name equals ``event_name`` exactly (case and spaces count)."""
    return track_log(spark, tables_dir).where(is_event(F.col("event_name"), event_name))


def filter_day(spark: SparkSession, tables_dir: str, day: str | _dt.date = "2025-03-18", tz: str = "UTC") -> DataFrame:
    """Tracking rows whose epoch time falls on ``day`` in ``tz`` (an epoch range in the scan)."""
    return track_log(spark, tables_dir).where(on_day(F.col("created_at"), day, tz))


def filter_empty_tag(spark: SparkSession, tables_dir: str, value: str = "") -> DataFrame:
    """Tracking rows whose experiment tag equals ``value`` (by default the empty string)."""
    return track_log(spark, tables_dir).where(json_equals(F.col("ext_body"), probes.TAG_PATH, value))


def filter_conjunction(
    spark: SparkSession,
    tables_dir: str,
    event_name: str = "profile_topup",
    day: str | _dt.date = "2025-03-18",
    tz: str = "UTC",
) -> DataFrame:
    """The three filters together: one event name, one day, an empty tag."""
    return probes.empty_tag_rows(track_log(spark, tables_dir), event_name, day, tz)


def log_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both logs conformed and stacked (``UNION ALL``): ``uid, created_at, event``."""
    return both_logs(spark, tables_dir)


def event_pv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per event over both logs: ``event, pv``."""
    return both_logs(spark, tables_dir).groupBy("event").agg(F.count(F.lit(1)).alias("pv"))


def event_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null users per event over both logs: ``event, uv``."""
    return metrics.total_pv_uv(both_logs(spark, tables_dir)).select("event", "uv")


def log_limit(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the tracking log, all columns: a first look at the data.

    Without an order the scan stops as soon as ``n`` rows are found.
    """
    return probes.first_rows(track_log(spark, tables_dir), n)


_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

# Both logs stacked, with the user log's epoch text read as whole seconds.
LOG_UNION_SQL = f"""
SELECT uid, created_at, event FROM track_log
UNION ALL
SELECT uid,
       CASE WHEN regexp_full_match(trim(created_at, {_WS}), {_NUMBER})
            THEN TRY_CAST(round(TRY_CAST(trim(created_at, {_WS}) AS DECIMAL(38, 9))) AS BIGINT) END,
       event
FROM user_log
"""

LOG_SCAN_SQL = "SELECT * FROM track_log"

LOG_PROJECT_SQL = "SELECT uid, created_at, event_name AS event FROM track_log"

FILTER_EVENT_SQL = "SELECT * FROM track_log WHERE event_name = 'profile_topup'"

FILTER_DAY_SQL = """
SELECT * FROM track_log
WHERE created_at BETWEEN -62135596800 AND 253402300799
  AND CAST(make_timestamp(created_at * 1000000) AS DATE) = DATE '2025-03-18'
"""

EVENT_PV_SQL = f"SELECT event, count(*) AS pv FROM ({LOG_UNION_SQL}) GROUP BY event"

EVENT_UV_SQL = f"SELECT event, count(DISTINCT uid) AS uv FROM ({LOG_UNION_SQL}) GROUP BY event"
