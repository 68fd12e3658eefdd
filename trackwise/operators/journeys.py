"""What users do over time: visits, the way through a funnel, and coming back.

Inputs are conformed event tables (see :mod:`trackwise.operators.conform`). A test account may
send a large part of all rows, so every step first reduces a user's rows to a number that
depends on the time they span, not on how many rows they sent.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackwise.functions.epoch import SECONDS_PER_DAY, epoch_to_date, in_span


def busy_users(rows: DataFrame, share: float = 0.001) -> list[int]:
    """All users with more than ``share`` of the rows, such as test accounts, and perhaps some others.

    They are ``1 / share`` users at most, however many rows there are. Runs one job, which reads
    nothing but the users. Which others are named may change from run to run, so a result must
    not depend on them.
    """
    found = rows.where("uid is not null").stat.freqItems(["uid"], share).first()
    return sorted(found[0] or [])


def cell_columns(gap: int) -> dict[str, Column]:
    """The columns that name a row's cell: a stretch of ``gap + 1`` seconds."""
    # Division cuts towards zero; the sign keeps the cells on both sides of zero apart.
    return {"_past": (F.col("created_at") < 0).alias("_past"), "_cell": F.expr(f"created_at div {gap + 1}").alias("_cell")}


def number_visits(cells: DataFrame, gap: int) -> DataFrame:
    """Adds ``_visit``, the number of the visit that a user's cell (``uid, first, last``) is part of."""
    in_order = Window.partitionBy("uid").orderBy("first")
    # Clocks may be wrong by any 64-bit value; the difference of two needs more room.
    pause = F.col("first").cast("decimal(20,0)") - F.lag("last").over(in_order)
    opened = cells.withColumn("_opens", F.when(pause > gap, 1).otherwise(0))
    return opened.withColumn("_visit", F.sum("_opens").over(in_order))


def visit_cells(timed: DataFrame, gap: int) -> tuple[DataFrame, dict[str, Column]]:
    """Stretches of time that never hold rows of two visits, with the number of their visit.

    Rows of one user in the same cell of ``gap + 1`` seconds always share a visit, so cells are
    summed up map-side and only they are put in order: ``uid``, the cell, ``first, last, pv,
    _visit``. Also gives the columns that name a row's cell.
    """
    names = cell_columns(gap)
    cells = timed.groupBy("uid", *names.values()).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count(F.lit(1)).alias("pv")
    )
    return number_visits(cells, gap), names


def user_sessions(events: DataFrame, gap: int = 1800) -> DataFrame:
    """Visits, ended by a pause of more than ``gap`` seconds: ``uid, session_start, session_end, pv``.
    Rows without a user or time are left out."""
    cells, _ = visit_cells(events.where(F.col("uid").isNotNull() & F.col("created_at").isNotNull()), gap)
    return cells.groupBy("uid", "_visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("pv").alias("pv")
    ).drop("_visit")


def funnel(events: DataFrame, steps: Sequence[str], window: int = SECONDS_PER_DAY) -> DataFrame:
    """Users reaching each of ``steps`` in order: ``step, event, users, share``.

    A user reaches a step with one row for each step up to it, at times that never decrease and
    at most ``window`` seconds from first to last. ``share`` is relative to the first step. One
    row per step, reached or not.

    A way through the funnel lies within two neighbouring stretches of time, so each row joins
    the stretch it is in and the one before, and a user's stretches are looked at separately.
    """
    if len(set(steps)) != len(steps) or not steps:
        raise ValueError("a funnel needs steps that all differ")
    stretch = F.expr(f"created_at div {max(window, SECONDS_PER_DAY)}")
    rows = events.where(F.col("uid").isNotNull() & F.col("created_at").isNotNull() & F.col("event").isin(*steps))
    rows = rows.distinct().withColumn("_stretch", F.explode(F.array(stretch, stretch - 1)))
    so_far = Window.partitionBy("uid", "_stretch").orderBy("created_at").rangeBetween(Window.unboundedPreceding, 0)
    # The latest start from which a row completes its step; rows of equal time see each other.
    start, reached = F.col("created_at"), F.lit(0)
    for number, event in enumerate(steps, 1):
        own = f"_start{number}"
        rows = rows.withColumn(own, F.when(F.col("event") == event, start))
        reached = F.when(F.col("created_at") - F.col(own) <= window, number).otherwise(reached)
        start = F.max(own).over(so_far)
    deepest = rows.select("uid", reached.alias("reached")).groupBy("uid").agg(F.max("reached").alias("reached"))
    users = deepest.agg(*[F.count_if(F.col("reached") >= n).alias(f"_{n}") for n in range(1, len(steps) + 1)])
    each = [
        F.struct(F.lit(n).alias("step"), F.lit(event).alias("event"), F.col(f"_{n}").alias("users"),
                 F.try_divide(F.col(f"_{n}"), F.col("_1")).alias("share"))
        for n, event in enumerate(steps, 1)
    ]
    return users.select(F.inline(F.array(*each)))


def user_retention(events: DataFrame, first: str | _dt.date, last: str | _dt.date, tz: str = "UTC") -> DataFrame:
    """Users seen again, by day of first visit: ``cohort, day_number, users, cohort_users, share``.

    Only rows on days of ``[first, last]`` in ``tz`` count, for the first visit too, so a
    clock at zero makes no cohort.
    """
    rows = events.where(F.col("uid").isNotNull() & in_span(F.col("created_at"), first, last, tz))
    days = rows.select("uid", epoch_to_date(F.col("created_at"), tz).alias("day")).distinct()
    cohorts = days.withColumn("cohort", F.min("day").over(Window.partitionBy("uid")))
    counts = cohorts.groupBy("cohort", F.datediff("day", "cohort").alias("day_number")).agg(F.count(F.lit(1)).alias("users"))
    # Everyone of a cohort is there on its first day.
    everyone = F.max("users").over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_users", everyone).withColumn("share", F.col("users") / F.col("cohort_users"))
