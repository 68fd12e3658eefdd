"""Active users over windows of days, and users that events have in common.

Both start from a small table per day that is worth keeping: the set of users of each event
for exact counts, or a sketch of them for estimates. Any span is answered from that table
without the logs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackwise.operators.metrics import with_day

# Days that each figure looks back over, its own day included.
ACTIVE_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}
# Blocks that events are dealt into before every two of them are compared.
BLOCKS = 8


def user_days(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """``day, event, uid``, each once: who did what on which day. A null user stands for rows
    without one."""
    return with_day(events, tz).select("day", "event", "uid").distinct()


def span_users(days: DataFrame, first: str | _dt.date, last: str | _dt.date) -> DataFrame:
    """Exact users per event over the days ``[first, last]`` of a :func:`user_days` table: ``event, uv``."""
    inside = days.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return inside.groupBy("event").agg(F.count_distinct("uid").alias("uv"))


def rolling_users(days: DataFrame, first: str | _dt.date, last: str | _dt.date) -> DataFrame:
    """Users active on each day and in the 7 and 30 days ending there, from a :func:`user_days`
    table: ``day, all_events, event, dau, wau, mau``.

    One row for each day of the span and event with rows in those 30 days, and one per day over
    all events. A user's active days are turned into the days on which they join and leave each
    window's count, so the work grows with the table and not with the length of the windows.
    """
    longest = max(ACTIVE_WINDOWS.values())
    first, last = (F.lit(day).cast("date") for day in (first, last))
    group = ["all_events", "event"]
    near = days.where(F.col("day").between(F.date_sub(first, longest - 1), last))
    overall = near.select("day", F.lit(True).alias("all_events"), F.lit(None).cast("string").alias("event"), "uid").distinct()
    members = near.select("day", F.lit(False).alias("all_events"), "event", "uid").unionByName(overall)
    again = F.lead("day").over(Window.partitionBy(*group, "uid").orderBy("day"))
    members = members.withColumn("_again", again)

    counted = F.when(F.col("uid").isNotNull(), 1).otherwise(0)
    names = [*ACTIVE_WINDOWS, "_rows"]
    joins = [F.struct(F.col("day"), *[counted.alias(name) for name in ACTIVE_WINDOWS], F.lit(1).alias("_rows"))]
    leaves = [
        F.struct(
            F.least("_again", F.date_add("day", length)).alias("day"),
            *[(-counted if name == own else F.lit(0)).alias(name) for name in ACTIVE_WINDOWS],
            F.lit(-1 if own == "mau" else 0).alias("_rows"),
        )
        for own, length in ACTIVE_WINDOWS.items()
    ]
    changes = members.select(*group, F.inline(F.array(*joins, *leaves)))
    calendar = F.explode(F.sequence(first, last)).alias("day")
    none = [F.lit(0).alias(name) for name in names]
    every = days.sparkSession.range(1).select(F.lit(True).alias("all_events"), F.lit(None).cast("string").alias("event"))
    groups = members.where("not all_events").select(*group).distinct().unionByName(every)
    per_day = changes.unionByName(groups.select(*group, calendar).select("*", *none)).groupBy(*group, "day")
    per_day = per_day.agg(*[F.sum(name).alias(name) for name in names])
    so_far = Window.partitionBy(*group).orderBy("day")
    figures = per_day.select("day", *group, *[F.sum(name).over(so_far).alias(name) for name in names])
    shown = F.col("day").between(first, last) & (F.col("all_events") | (F.col("_rows") > 0))
    return figures.where(shown).drop("_rows")


def user_sketches(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """``day, event, users``: a theta sketch (at most 32 KB) of each day's users of each event."""
    known = with_day(events.where(F.col("uid").isNotNull() & F.col("event").isNotNull()), tz)
    return known.groupBy("day", "event").agg(F.theta_sketch_agg("uid").alias("users"))


def event_user_overlap(sketches: DataFrame, first: str | _dt.date, last: str | _dt.date) -> DataFrame:
    """Estimated users of every two events over the days ``[first, last]``, and of both:
    ``event_a, event_b, users_a, users_b, users_both``, from a :func:`user_sketches` table.

    The days' sketches are merged per event first, so the pairs are as many as the vocabulary
    of events gives, whatever the number of users. Events are dealt into blocks, and every two
    blocks meet in a task of their own.
    """
    inside = sketches.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    users = inside.groupBy("event").agg(F.theta_union_agg("users").alias("users"))
    own, every = F.pmod(F.xxhash64("event"), F.lit(BLOCKS)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
    one = users.select("*", own.alias("row"), every.alias("column"))
    two = users.select("*", every.alias("row"), own.alias("column"))
    meet = (F.col("a.row") == F.col("b.row")) & (F.col("a.column") == F.col("b.column"))
    pairs = one.alias("a").join(two.alias("b"), meet & (F.col("a.event") < F.col("b.event")))
    return pairs.select(
        F.col("a.event").alias("event_a"),
        F.col("b.event").alias("event_b"),
        F.theta_sketch_estimate("a.users").alias("users_a"),
        F.theta_sketch_estimate("b.users").alias("users_b"),
        F.theta_sketch_estimate(F.theta_intersection("a.users", "b.users")).alias("users_both"),
    )


def traffic_anomalies(events: DataFrame, first: str | _dt.date, last: str | _dt.date, tz: str = "UTC", k: float = 5.0) -> DataFrame:
    """Days on which an event's rows were far from usual for that weekday: ``day, event, pv,
    expected, spread, score``.

    ``expected`` is the median over the span's days of the same weekday, days without rows
    counting as 0, and ``spread`` the median distance from it. ``score`` is the distance in
    units of the largest of ``spread``, the root of ``expected``, and 1; rows beyond ``k`` stay.
    """
    first, last = (F.lit(day).cast("date") for day in (first, last))
    counts = with_day(events, tz).where(F.col("day").between(first, last)).groupBy("event", "day").agg(F.count(F.lit(1)).alias("pv"))
    days = counts.select("event").distinct().select("event", F.explode(F.sequence(first, last)).alias("day"), F.lit(0).cast("long").alias("pv"))
    full = counts.unionByName(days).groupBy("event", "day").agg(F.sum("pv").alias("pv"))
    alike = Window.partitionBy("event", F.weekday("day"))
    full = full.withColumn("expected", F.median("pv").over(alike))
    full = full.withColumn("spread", F.median(F.abs(F.col("pv") - F.col("expected"))).over(alike))
    score = (F.col("pv") - F.col("expected")) / F.greatest("spread", F.sqrt("expected"), F.lit(1.0))
    return full.withColumn("score", score).where(F.abs("score") > k).select("day", "event", "pv", "expected", "spread", "score")
