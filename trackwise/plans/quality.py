"""Health checks on the raw logs, and the user log's epoch normalisation.

Each function takes a Spark session and a folder of Parquet tables and returns a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackwise.operators import metrics, quality
from trackwise.operators.conform import epoch_seconds
from trackwise.sources.logs import track_log, user_log


def epoch_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user log with its text epoch as whole seconds: ``uid, created_at, event``."""
    return epoch_seconds(user_log(spark, tables_dir), "created_at")


def epoch_quality(
    spark: SparkSession, tables_dir: str, lo: int = quality.SPAN_LO, hi: int = quality.SPAN_HI
) -> DataFrame:
    """Rows of each log by epoch status (missing, unreadable, before, in_span, after)."""
    return quality.epoch_quality(track_log(spark, tables_dir), user_log(spark, tables_dir), lo, hi)


def retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client retries: groups of tracking rows equal in every column but ``event_id``."""
    return quality.retry_duplicates(track_log(spark, tables_dir))


def retry_free_pv_uv(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Page views and exact unique users per day and event from the tracking log, with each
    group of client retries counted once: set beside the plain figures, it shows how much
    retries inflate page views. Columns: ``day, event, pv, uv``."""
    deduped = quality.without_retries(track_log(spark, tables_dir), ["uid", "created_at", "event"])
    return metrics.daily_pv_uv_series(deduped, tz)


def event_name_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the event code and event name pair up in the tracking log, with row counts."""
    return quality.event_name_pairs(track_log(spark, tables_dir))


_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

EPOCH_CAST_SQL = f"""
SELECT uid,
       CASE WHEN regexp_full_match(trim(created_at, {_WS}), {_NUMBER})
            THEN TRY_CAST(round(TRY_CAST(trim(created_at, {_WS}) AS DECIMAL(38, 9))) AS BIGINT) END
         AS created_at,
       event
FROM user_log
"""

EPOCH_QUALITY_SQL = f"""
WITH t AS (
  SELECT 'track' AS source,
         CASE WHEN created_at IS NULL THEN 'missing'
              WHEN created_at < 1725148800 THEN 'before'
              WHEN created_at >= 1743465600 THEN 'after'
              ELSE 'in_span' END AS status
  FROM track_log
  UNION ALL
  SELECT 'user',
         CASE WHEN created_at IS NULL THEN 'missing'
              WHEN NOT regexp_full_match(trim(created_at, {_WS}), {_NUMBER}) THEN 'unreadable'
              WHEN TRY_CAST(trim(created_at, {_WS}) AS DOUBLE) < 1725148800 THEN 'before'
              WHEN TRY_CAST(trim(created_at, {_WS}) AS DOUBLE) >= 1743465599.5 THEN 'after'
              ELSE 'in_span' END
  FROM user_log)
SELECT source, status, count(*) AS rows FROM t GROUP BY source, status
"""

RETRY_DUPLICATES_SQL = """
SELECT min(event_id) AS first_event_id, count(*) AS copies
FROM track_log
GROUP BY uid, created_at, event, event_name, ext_body, client_time, platform, app_version, dt
HAVING count(*) >= 2
"""

EVENT_NAME_PAIRS_SQL = """
SELECT event, event_name, count(*) AS rows FROM track_log GROUP BY event, event_name
"""
