"""Date and time views of the tracking log: epoch conversions, text dates, clock checks.

Every conversion names its time zone explicitly, so results never depend on the Spark
session time zone. All work is row-local (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.functions.dates import YMD, clock_text_to_epoch_millis, is_clock_text, parse_date, text_to_date
from trackwise.functions.epoch import MAX_EPOCH, MIN_EPOCH, epoch_to_date, epoch_to_utc_wall, text_epoch_to_utc_wall
from trackwise.operators import dated
from trackwise.operators.conform import with_run_time
from trackwise.sources.logs import track_log, user_log


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's epoch seconds as UTC wall time: ``event_id, ts_utc`` (timestamp_ntz)."""
    return track_log(spark, tables_dir).select("event_id", epoch_to_utc_wall(F.col("created_at")).alias("ts_utc"))


def epoch_to_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's date in UTC, at -08:00 and at +08:00: ``event_id, d_utc, d_minus8, d_plus8``."""
    c = F.col("created_at")
    return track_log(spark, tables_dir).select(
        "event_id",
        epoch_to_date(c, "UTC").alias("d_utc"),
        epoch_to_date(c, "-08:00").alias("d_minus8"),
        epoch_to_date(c, "+08:00").alias("d_plus8"),
    )


def event_dates(
    spark: SparkSession, tables_dir: str, tz: str = "UTC", fixed: str = "2023-02-11", fmt: str = YMD
) -> DataFrame:
    """Each row's date in ``tz`` beside a fixed date parsed from text: ``event_id, d_date, fixed_date``."""
    return dated.event_dates(track_log(spark, tables_dir), fixed, fmt, ("event_id",), tz)


def client_text_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date written at the start of the device clock text: ``event_id, d_date``."""
    return track_log(spark, tables_dir).select("event_id", text_to_date(F.col("client_time")).alias("d_date"))


def arrival_dates(spark: SparkSession, tables_dir: str, fmt: str = YMD) -> DataFrame:
    """The arrival-date text parsed with an explicit pattern: ``event_id, dt_date``."""
    return track_log(spark, tables_dir).select("event_id", parse_date(F.col("dt"), fmt).alias("dt_date"))


def run_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row stamped with one run time (fixed per query): ``event_id, run_ts``."""
    return with_run_time(track_log(spark, tables_dir).select("event_id"), "run_ts")


def text_epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user log with its epoch text as UTC wall time, fractions kept."""
    ts = text_epoch_to_utc_wall(F.col("created_at")).alias("ts_utc")
    return user_log(spark, tables_dir).select("uid", ts, "event")


def late_arrivals(spark: SparkSession, tables_dir: str, tz: str = "+08:00", min_days: int = 1) -> DataFrame:
    """Rows that arrived at least ``min_days`` after their event's date.

    Columns: ``event_id, event_date, dt_date, days_late``.
    """
    rows = track_log(spark, tables_dir).select(
        "event_id",
        epoch_to_date(F.col("created_at"), tz).alias("event_date"),
        parse_date(F.col("dt")).alias("dt_date"),
    )
    late = rows.withColumn("days_late", F.datediff("dt_date", "event_date"))
    return late.where(F.col("days_late") >= F.lit(min_days))


def client_clock_skew(spark: SparkSession, tables_dir: str, tz: str = "+08:00") -> DataFrame:
    """Seconds between the device clock text and the logged epoch: ``event_id, skew_seconds``."""
    log = track_log(spark, tables_dir)
    created = F.col("created_at")
    in_range = created.between(MIN_EPOCH, MAX_EPOCH)
    client_ms = clock_text_to_epoch_millis(F.col("client_time"), tz)
    skew = (client_ms - created * F.lit(1000)).cast("double") / F.lit(1000.0)
    return log.where(in_range & is_clock_text(F.col("client_time"))).select("event_id", skew.alias("skew_seconds"))


_UTC_DATE = (
    "CASE WHEN created_at BETWEEN -62135596800 AND 253402300799 "
    "THEN CAST(make_timestamp(created_at * 1000000) AS DATE) END"
)

EPOCH_TO_TIMESTAMP_SQL = """
SELECT event_id,
       CASE WHEN created_at BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(created_at * 1000000) END AS ts_utc
FROM track_log
"""

EPOCH_TO_DATE_SQL = """
SELECT event_id,
       CASE WHEN created_at BETWEEN -62135596800 AND 253402300799
            THEN CAST(make_timestamp(created_at * 1000000) AS DATE) END AS d_utc,
       CASE WHEN created_at - 28800 BETWEEN -62135596800 AND 253402300799
            THEN CAST(make_timestamp((created_at - 28800) * 1000000) AS DATE) END AS d_minus8,
       CASE WHEN created_at + 28800 BETWEEN -62135596800 AND 253402300799
            THEN CAST(make_timestamp((created_at + 28800) * 1000000) AS DATE) END AS d_plus8
FROM track_log
"""

EVENT_DATES_SQL = f"""
SELECT event_id, {_UTC_DATE} AS d_date, DATE '2023-02-11' AS fixed_date FROM track_log
"""

TEXT_TO_DATE_SQL = r"""
SELECT event_id,
       TRY_CAST(try_strptime(NULLIF(regexp_extract(
                    trim(client_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                    '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})($|[ T])', 1), ''), '%Y-%m-%d') AS DATE) AS d_date
FROM track_log
"""

PARSE_DATE_SQL = r"""
SELECT event_id,
       CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN TRY_CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS dt_date
FROM track_log
"""

LATE_ARRIVALS_SQL = r"""
WITH d AS (
  SELECT event_id,
         CASE WHEN created_at + 28800 BETWEEN -62135596800 AND 253402300799
              THEN CAST(make_timestamp((created_at + 28800) * 1000000) AS DATE) END AS event_date,
         CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS dt_date
  FROM track_log)
SELECT event_id, event_date, dt_date, CAST(dt_date - event_date AS INTEGER) AS days_late
FROM d WHERE dt_date - event_date >= 1
"""

CLIENT_CLOCK_SKEW_SQL = r"""
WITH c AS (
  SELECT event_id, created_at,
         CASE WHEN regexp_full_match(client_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?')
              THEN epoch_ms(try_strptime(client_time, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S'])) - 28800000
              WHEN regexp_full_match(client_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z')
              THEN epoch_ms(try_strptime(client_time, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ'])) END AS client_ms
  FROM track_log
  WHERE created_at BETWEEN -62135596800 AND 253402300799)
SELECT event_id, CAST(client_ms - created_at * 1000 AS DOUBLE) / 1000.0 AS skew_seconds
FROM c WHERE client_ms IS NOT NULL
"""

TEXT_EPOCH_TO_TIMESTAMP_SQL = r"""
WITH t AS (
  SELECT uid, event, trim(created_at, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS text FROM user_log),
m AS (
  SELECT uid, event, CASE WHEN regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?')
                          THEN TRY_CAST(TRY_CAST(text AS DECIMAL(30, 6)) * 1000000 AS BIGINT) END AS micros
  FROM t)
SELECT uid, CASE WHEN micros BETWEEN -62135596800000000 AND 253402300799999999 THEN make_timestamp(micros) END AS ts_utc, event
FROM m
"""
