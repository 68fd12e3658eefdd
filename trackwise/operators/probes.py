"""Experiment-tag checks on the tracking log.

The tag is the text of the payload's ``ab_tag`` member (see
:func:`trackwise.functions.payload.experiment_tag`). An empty tag (``''``) is a value of
its own: it is not a missing member, not JSON null and not ``' '``.

Filters are written so the cheap, pushable parts (event name equality, epoch range) come
first and reach the Parquet scan; the JSON test runs last on the rows that survive.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackwise.functions.epoch import epoch_to_date, has_date, in_span, on_day
from trackwise.functions.events import is_event
from trackwise.functions.payload import experiment_tag, json_equals

# Where the experiment tag sits in the payload.
TAG_PATH = "$.ab_tag"


def tag_matches(
    log: DataFrame, event_name: str = "profile_topup", value: str = "", path: str = TAG_PATH
) -> DataFrame:
    """Rows of one event name (exact match) whose experiment tag equals ``value``."""
    return log.where(is_event(F.col("event_name"), event_name) & json_equals(F.col("ext_body"), path, value))


def empty_tag_rows(
    log: DataFrame,
    event_name: str = "profile_topup",
    day: str | _dt.date = "2025-03-18",
    tz: str = "UTC",
    value: str = "",
    path: str = TAG_PATH,
) -> DataFrame:
    """Every row of one event on one day whose tag equals ``value``; all columns kept.

    The event and day tests reach the Parquet scan; the JSON test runs on what is left.
    """
    named_on_day = is_event(F.col("event_name"), event_name) & on_day(F.col("created_at"), day, tz)
    return log.where(named_on_day).where(json_equals(F.col("ext_body"), path, value))


def tag_probe(
    log: DataFrame,
    event_name: str = "profile_topup",
    day: str | _dt.date = "2025-03-18",
    tz: str = "UTC",
    n: int = 10,
    value: str = "",
    order_by: str | None = None,
    path: str = TAG_PATH,
) -> DataFrame:
    """Up to ``n`` matching rows of one event and day, as a spot check (see :func:`first_rows`)."""
    return first_rows(empty_tag_rows(log, event_name, day, tz, value, path), n, order_by)


def first_rows(df: DataFrame, n: int = 10, order_by: str | None = None) -> DataFrame:
    """At most ``n`` rows of ``df``.

    Without ``order_by`` any ``n`` rows may come back and the scan stops as soon as they
    are found; with it the result is repeatable (a per-task top-n, then a final top-n of
    at most ``n`` rows per task).
    """
    if order_by is not None:
        df = df.orderBy(order_by)
    return df.limit(n)


def tag_probe_per_day(
    log: DataFrame,
    event_name: str = "profile_topup",
    tz: str = "UTC",
    n: int = 10,
    value: str = "",
) -> DataFrame:
    """Up to ``n`` matching rows per day: ``day, event_id, created_at``.

    ``row_number() <= n`` over a day window is planned with a partial group limit before
    the shuffle, so each task sends at most ``n`` rows per day even on a hot day.
    """
    matches = (
        tag_matches(log, event_name, value)
        .where(has_date(F.col("created_at"), tz))
        .select(epoch_to_date(F.col("created_at"), tz).alias("day"), "event_id", "created_at")
    )
    w = Window.partitionBy("day").orderBy("event_id")
    return (
        matches.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= n)
        .drop("_rank")
    )


def tag_state_summary(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rows per day and event name with an empty, a set, or no tag.

    Columns: ``day, event_name, rows, empty_tag, other_tag, no_tag``.
    """
    tag = experiment_tag(F.col("ext_body"))
    dated = log.where(has_date(F.col("created_at"), tz)).select(
        epoch_to_date(F.col("created_at"), tz).alias("day"), "event_name", tag.alias("tag")
    )
    return dated.groupBy("day", "event_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("tag") == "").alias("empty_tag"),
        F.count_if(F.col("tag") != "").alias("other_tag"),
        F.count_if(F.col("tag").isNull()).alias("no_tag"),
    )


def pv_uv_by_tag(log: DataFrame, day: str | _dt.date = "2025-03-18", tz: str = "UTC") -> DataFrame:
    """PV and UV per event and tag for one day: ``event, ab_tag, pv, uv``."""
    return range_pv_uv_by_tag(log, day, day, tz)


def range_pv_uv_by_tag(
    log: DataFrame,
    first: str | _dt.date = "2025-03-12",
    last: str | _dt.date = "2025-03-18",
    tz: str = "UTC",
) -> DataFrame:
    """PV and UV per event and tag over a span of days: ``event, ab_tag, pv, uv``.

    The readout of a test that ran over the span: a user counts once per event and tag
    across all its days, which summing daily unique users would not give. The span is an
    epoch range pushed into the scan; the tag is extracted only from the rows inside it.
    """
    rows = log.where(in_span(F.col("created_at"), first, last, tz)).select(
        "event", experiment_tag(F.col("ext_body")).alias("ab_tag"), "uid"
    )
    return rows.groupBy("event", "ab_tag").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct(F.col("uid")).alias("uv")
    )


def pv_uv_by_tag_series(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """PV and UV per day, event and tag, for every day: ``day, event, ab_tag, pv, uv``.

    The per-variant daily view an experiment is read from. Rows without a date in the
    years 1 to 9999 are left out; repeats count; the distinct count is exact.
    """
    rows = log.where(has_date(F.col("created_at"), tz)).select(
        epoch_to_date(F.col("created_at"), tz).alias("day"),
        "event",
        experiment_tag(F.col("ext_body")).alias("ab_tag"),
        "uid",
    )
    return rows.groupBy("day", "event", "ab_tag").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct(F.col("uid")).alias("uv")
    )


def tag_rollout(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """When each experiment tag value was sent: ``ab_tag, first_day, last_day, days, rows``.

    One row per tag value as extracted (empty, padded and other spellings distinct; rows
    without a tag form the null group), over rows with a date in the years 1 to 9999.
    ``days`` counts the distinct days the value was seen on. Tag values are few, so the
    aggregate is partial map-side and the distinct day count shuffles at most one row per
    task, tag and day.
    """
    rows = log.where(has_date(F.col("created_at"), tz)).select(
        experiment_tag(F.col("ext_body")).alias("ab_tag"), epoch_to_date(F.col("created_at"), tz).alias("day")
    )
    return rows.groupBy("ab_tag").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("days"),
        F.count(F.lit(1)).alias("rows"),
    )


def tag_crossover_users(log: DataFrame) -> DataFrame:
    """Per experiment tag value, its users and how many of them were also sent another value.

    Columns: ``ab_tag, users, crossover_users``. A user seen under two variants of a test
    is counted in both arms and blurs the comparison, so ``crossover_users`` is the share of
    an arm to question before reading its figures. Only set tags count: the empty tag and
    rows without a tag are not a variant. Values are compared exactly as extracted, so
    ``'A'`` and ``' A'`` are two values; rows without a user are left out.

    Every step shuffles reduced rows only. Distinct ``(uid, ab_tag)`` pairs are formed with a
    map-side partial aggregate, so a hot user sends at most one row per task and tag value.
    Each user then holds at most one row per tag value (empty and missing included), so the
    per-user window gathers a bounded group however many rows the user sent. The final
    count per tag value is again partial map-side. The set-tag test is applied to the pairs
    after the window: a test on the raw rows would be pushed into the scan and extract
    every payload's tag a second time.
    """
    pairs = log.where(F.col("uid").isNotNull()).select("uid", experiment_tag(F.col("ext_body")).alias("ab_tag"))
    is_set = F.col("ab_tag") != ""
    per_user = pairs.distinct().withColumn("_values", F.count_if(is_set).over(Window.partitionBy("uid")))
    return (
        per_user.where(is_set)
        .groupBy("ab_tag")
        .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("_values") > 1).alias("crossover_users"))
    )


def tag_arm_balance(
    log: DataFrame, arm_a: str, arm_b: str, first: str | _dt.date, last: str | _dt.date, tz: str = "UTC"
) -> DataFrame:
    """How evenly a test's users fall on its two arms: ``only_a, only_b, both, chi_square``.

    Users are those whose rows carry an arm's tag on a day of ``[first, last]`` in ``tz``.
    ``chi_square`` compares the users of one arm only with an even split, and is null when
    there are none. Always one row.
    """
    tag = experiment_tag(F.col("ext_body"))
    rows = log.where(in_span(F.col("created_at"), first, last, tz) & F.col("uid").isNotNull()).select("uid", tag.alias("tag"))
    users = rows.where(F.col("tag").isin(arm_a, arm_b)).groupBy("uid").agg(
        F.bool_or(F.col("tag") == arm_a).alias("a"), F.bool_or(F.col("tag") == arm_b).alias("b")
    )
    counts = users.agg(
        F.count_if(~F.col("b")).alias("only_a"), F.count_if(~F.col("a")).alias("only_b"), F.count_if(F.col("a") & F.col("b")).alias("both")
    )
    apart = (F.col("only_a") - F.col("only_b")).cast("double")
    return counts.withColumn("chi_square", F.try_divide(apart * apart, F.col("only_a") + F.col("only_b")))
