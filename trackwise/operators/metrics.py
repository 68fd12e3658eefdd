"""Page views (rows) and unique users (distinct non-null ``uid``) per event and day.

All counts are exact unless the function name says ``approx``. Exact distinct counts are
planned by Catalyst as a two-step aggregate: a map-side partial aggregate on
``(group, uid)``, a shuffle on those keys, then a count per group. A hot user or a hot
event therefore never lands as raw rows in one task: the map side collapses each
``(group, uid)`` to one row before anything is shuffled.

Inputs are conformed event tables (see :mod:`trackwise.operators.conform`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackwise.functions.epoch import epoch_to_date, has_date, in_span, on_day


def pv_uv(events: DataFrame, by: list[str | Column]) -> DataFrame:
    """``pv`` = rows and ``uv`` = distinct non-null ``uid`` per group."""
    return events.groupBy(*by).agg(
        F.count(F.lit(1)).alias("pv"),
        F.count_distinct(F.col("uid")).alias("uv"),
    )


def with_day(events: DataFrame, tz: str = "UTC", name: str = "day") -> DataFrame:
    """Add the calendar date of ``created_at`` in ``tz``; rows without a valid date are dropped.

    The filter is stated on the epoch (see :func:`has_date`), so it reaches the scan of a
    stored epoch column instead of being evaluated on a derived date.
    """
    return events.where(has_date(F.col("created_at"), tz)).withColumn(name, epoch_to_date(F.col("created_at"), tz))


def daily_pv_uv(events: DataFrame, day: str | _dt.date = "2024-09-18", tz: str = "UTC") -> DataFrame:
    """PV and UV per event for one calendar day in ``tz``: ``event, pv, uv``.

    The day becomes an epoch range on ``created_at``, so on a stored long column it is
    pushed into the Parquet scan and whole row groups are skipped.
    """
    return pv_uv(events.where(on_day(F.col("created_at"), day, tz)), ["event"])


def total_pv_uv(events: DataFrame) -> DataFrame:
    """PV and UV per event over every row, whatever its time: ``event, pv, uv``."""
    return pv_uv(events, ["event"])


def daily_pv_uv_series(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """PV and UV per day and event for every day present: ``day, event, pv, uv``."""
    return pv_uv(with_day(events, tz), ["day", "event"])


def range_pv_uv(
    events: DataFrame,
    first: str | _dt.date = "2025-03-12",
    last: str | _dt.date = "2025-03-18",
    tz: str = "UTC",
) -> DataFrame:
    """PV and UV per event over a span of days; a user counts once across the span."""
    return pv_uv(events.where(in_span(F.col("created_at"), first, last, tz)), ["event"])


def daily_active_users(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rows and distinct users per day over all events: ``day, pv, uv``."""
    return pv_uv(with_day(events, tz), ["day"])


def user_day_counts(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rows per user per day, to spot heavy users and test accounts: ``day, uid, pv``."""
    return (
        with_day(events.where(F.col("uid").isNotNull()), tz)
        .groupBy("day", "uid")
        .agg(F.count(F.lit(1)).alias("pv"))
    )


def heavy_users(events: DataFrame, tz: str = "UTC", min_share: float = 0.01) -> DataFrame:
    """Users whose rows make up at least ``min_share`` of a day's rows.

    Columns: ``day, uid, pv, day_rows, share``. Rows with a null user count in the day's
    total but name no user. The day totals are a separate aggregate (one row per day) joined
    back on the day, rather than a window over each day's users, so no day's users are ever
    gathered in one task. The totals are broadcast: the calendar's days bound their rows.
    """
    dated = with_day(events, tz)
    totals = dated.groupBy("day").agg(F.count(F.lit(1)).alias("day_rows"))
    per_user = dated.where(F.col("uid").isNotNull()).groupBy("day", "uid").agg(F.count(F.lit(1)).alias("pv"))
    shares = per_user.join(F.broadcast(totals), "day").withColumn("share", F.col("pv") / F.col("day_rows"))
    return shares.where(F.col("share") >= F.lit(min_share)).select("day", "uid", "pv", "day_rows", "share")


def daily_new_users(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per day, its distinct users split into first-time and returning ones.

    Columns: ``day, users, new_users, returning_users``. A user is new on the first day
    they appear in the given logs and returning on every later day they appear, so
    ``users = new_users + returning_users`` and each user is new exactly once. Rows without
    a user or without a date in the years 1 to 9999 are left out.

    The logs are read once. Distinct ``(day, uid)`` pairs are formed with a map-side
    partial aggregate, so a hot user sends at most one row per task and day; each user's
    first day is then a minimum over their own pairs (at most one per day), and the final
    counts per day are partial map-side again.
    """
    user_days = with_day(events.where(F.col("uid").isNotNull()), tz).select("day", "uid").distinct()
    first_day = F.min("day").over(Window.partitionBy("uid"))
    return user_days.withColumn("_first_day", first_day).groupBy("day").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("day") == F.col("_first_day")).alias("new_users"),
        F.count_if(F.col("day") > F.col("_first_day")).alias("returning_users"),
    )


def _approx(events: DataFrame, by: list[str], rsd: float) -> DataFrame:
    # HyperLogLog++ sketches merge map-side, so only one small sketch per group and task
    # is shuffled. A distinct count can never exceed the row count, so the estimate is
    # capped at pv.
    pv = F.count(F.lit(1))
    est = F.approx_count_distinct(F.col("uid"), rsd=rsd)
    return events.groupBy(*by).agg(pv.alias("pv"), F.least(est, pv).alias("uv_approx"))


def approx_daily_uv(events: DataFrame, tz: str = "UTC", rsd: float = 0.02) -> DataFrame:
    """Per day and event: exact PV and approximate UV: ``day, event, pv, uv_approx``."""
    return _approx(with_day(events, tz), ["day", "event"], rsd)


def approx_range_uv(
    events: DataFrame,
    first: str | _dt.date = "2024-09-01",
    last: str | _dt.date = "2025-03-31",
    tz: str = "UTC",
    rsd: float = 0.02,
) -> DataFrame:
    """Per event over a span of days: exact PV and approximate UV: ``event, pv, uv_approx``."""
    return _approx(events.where(in_span(F.col("created_at"), first, last, tz)), ["event"], rsd)
