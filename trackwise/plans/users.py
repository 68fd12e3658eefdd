"""Reports on users over time: visits, funnels, retention and experiment readouts.

Each function takes a Spark session and a folder of Parquet tables and returns a lazy
DataFrame. The SQL constants state the same results over views named after the tables.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trackwise.operators import experiments, journeys, paths, propensity, variants
from trackwise.plans.reports import BOTH_LOGS_SQL, both_logs
from trackwise.sources.logs import ab_assignment, track_log

TOPUP_STEPS = ("profile_view", "profile_topup", "topup_success")


def user_sessions(spark: SparkSession, tables_dir: str, gap: int = 1800) -> DataFrame:
    """Each user's visits across both logs, the base for visit counts and lengths."""
    return journeys.user_sessions(both_logs(spark, tables_dir), gap)


def topup_funnel(
    spark: SparkSession, tables_dir: str, steps: Sequence[str] = TOPUP_STEPS, window: int = 86400
) -> DataFrame:
    """Where users drop out between opening a profile and a successful top-up."""
    return journeys.funnel(both_logs(spark, tables_dir), steps, window)


def user_retention(
    spark: SparkSession,
    tables_dir: str,
    first: str | _dt.date = "2024-09-01",
    last: str | _dt.date = "2025-03-31",
    tz: str = "UTC",
) -> DataFrame:
    """Per day of first visit, the users seen again each number of days later."""
    return journeys.user_retention(both_logs(spark, tables_dir), first, last, tz)


def experiment_readout(
    spark: SparkSession,
    tables_dir: str,
    shown: str = "profile_topup",
    goal: str = "topup_success",
    end: int = 1743465600,
    control: str = "ctrl",
) -> DataFrame:
    """Per experiment and variant: users, exposed, converted, and the difference from control."""
    return experiments.experiment_readout(ab_assignment(spark, tables_dir), track_log(spark, tables_dir), shown, goal, end, control)


def experiment_intervals(
    spark: SparkSession,
    tables_dir: str,
    shown: str = "profile_topup",
    goal: str = "topup_success",
    end: int = 1743465600,
    control: str = "ctrl",
) -> DataFrame:
    """Each variant's top-up success ratio against the control's, with a 95 % interval."""
    return experiments.experiment_intervals(ab_assignment(spark, tables_dir), track_log(spark, tables_dir), shown, goal, end, control)


def visit_paths(spark: SparkSession, tables_dir: str, gap: int = 1800, min_share: float = 0.01) -> DataFrame:
    """Sequences of two or three events that visitors commonly go through within one visit."""
    return paths.visit_paths(track_log(spark, tables_dir), gap, min_share)


def topup_scores(
    spark: SparkSession, tables_dir: str, cutoff: int = 1740787200, horizon: int = 2592000, goal: str = "topup_success"
) -> DataFrame:
    """How likely each user is to top up in the month after ``cutoff``, to choose whom a campaign addresses."""
    return propensity.goal_scores(both_logs(spark, tables_dir), goal, cutoff, horizon)


def event_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tracking row with the experiment variants its user had at that moment."""
    return variants.event_variants(track_log(spark, tables_dir), ab_assignment(spark, tables_dir))


EVENT_VARIANTS_SQL = """
WITH marks AS (
  SELECT uid, experiment, assigned_at, min(variant) AS variant FROM ab_assignment
  WHERE uid IS NOT NULL AND experiment IS NOT NULL AND variant IS NOT NULL AND assigned_at IS NOT NULL GROUP BY ALL),
spans AS (SELECT *, lead(assigned_at) OVER (PARTITION BY uid, experiment ORDER BY assigned_at) AS until FROM marks)
SELECT event_id, experiment, variant, assigned_at
FROM track_log t JOIN spans s ON s.uid = t.uid AND created_at >= assigned_at AND (until IS NULL OR created_at < until)
"""

USER_SESSIONS_SQL = BOTH_LOGS_SQL + """,
timed AS (SELECT uid, created_at AS t FROM events WHERE uid IS NOT NULL AND created_at IS NOT NULL),
paused AS (SELECT *, t - lag(t) OVER (PARTITION BY uid ORDER BY t) > 1800 AS opens FROM timed),
numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY uid ORDER BY t) AS visit FROM paused)
SELECT uid, min(t) AS session_start, max(t) AS session_end, count(*) AS pv FROM numbered GROUP BY uid, visit
"""

TOPUP_FUNNEL_SQL = BOTH_LOGS_SQL + """,
timed AS (SELECT DISTINCT uid, created_at AS t, event FROM events WHERE uid IS NOT NULL AND created_at IS NOT NULL),
one AS (SELECT uid, t FROM timed WHERE event = 'profile_view'),
two AS (SELECT b.uid, b.t, max(one.t) AS t0 FROM timed b JOIN one ON one.uid = b.uid AND b.t BETWEEN one.t AND one.t + 86400
        WHERE b.event = 'profile_topup' GROUP BY b.uid, b.t),
three AS (SELECT c.uid FROM timed c JOIN two ON two.uid = c.uid AND c.t >= two.t AND c.t <= two.t0 + 86400
          WHERE c.event = 'topup_success'),
steps AS (
  SELECT 1 AS step, 'profile_view' AS event, count(DISTINCT uid) AS users FROM one
  UNION ALL SELECT 2, 'profile_topup', count(DISTINCT uid) FROM two
  UNION ALL SELECT 3, 'topup_success', count(DISTINCT uid) FROM three)
SELECT step, event, users, users / nullif((SELECT count(DISTINCT uid) FROM one), 0) AS share FROM steps
"""

USER_RETENTION_SQL = BOTH_LOGS_SQL + """,
days AS (SELECT DISTINCT uid, day FROM dated
         WHERE uid IS NOT NULL AND day BETWEEN DATE '2024-09-01' AND DATE '2025-03-31'),
firsts AS (SELECT uid, min(day) AS cohort FROM days GROUP BY uid),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM firsts GROUP BY cohort)
SELECT cohort, CAST(day - cohort AS INTEGER) AS day_number, count(*) AS users, cohort_users,
       count(*) / cohort_users AS share
FROM days JOIN firsts USING (uid) JOIN sizes USING (cohort)
GROUP BY cohort, day, cohort_users
"""

EXPERIMENT_READOUT_SQL = """
WITH users AS (
  SELECT experiment, uid, min(variant) AS variant, min(assigned_at) AS assigned_at
  FROM ab_assignment
  WHERE uid IS NOT NULL AND experiment IS NOT NULL AND variant IS NOT NULL AND assigned_at IS NOT NULL
  GROUP BY experiment, uid HAVING count(DISTINCT variant) = 1),
log AS (SELECT uid, created_at AS t, event FROM track_log WHERE created_at < 1743465600),
exposed AS (
  SELECT u.experiment, u.uid, u.variant, min(t) AS seen_at
  FROM users u LEFT JOIN log l ON l.uid = u.uid AND l.event = 'profile_topup' AND t >= assigned_at
  GROUP BY ALL),
counts AS (
  SELECT experiment, variant, count(*) AS users, count(seen_at) AS exposed,
         count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM log l WHERE l.uid = e.uid AND l.event = 'topup_success' AND l.t >= e.seen_at)) AS converted
  FROM exposed e GROUP BY experiment, variant),
pooled AS (
  SELECT c.*, k.exposed AS ke, k.converted AS kc,
         (c.converted + k.converted) / nullif(c.exposed + k.exposed, 0) AS p
  FROM counts c LEFT JOIN counts k ON k.experiment = c.experiment AND k.variant = 'ctrl')
SELECT experiment, variant, users, exposed, converted, converted / nullif(exposed, 0) AS rate,
       CASE WHEN variant <> 'ctrl' THEN (converted / nullif(exposed, 0) - kc / nullif(ke, 0))
         / nullif(sqrt(p * (1 - p) * (1 / nullif(exposed, 0) + 1 / nullif(ke, 0))), 0) END AS z
FROM pooled
"""
