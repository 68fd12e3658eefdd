"""The experiment variants in force when an event happened.

An as-of join: each event meets the latest assignment at or before it. A user's events and
assignments are brought together once and put in order. Only a test account with a large part
of all rows is taken stretch by stretch of time, and so spread over as many tasks as it has
days; what a stretch needs from before is carried over as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackwise.functions.epoch import SECONDS_PER_DAY
from trackwise.operators.journeys import busy_users


def _carried(marks: DataFrame, rows: DataFrame) -> DataFrame:
    """The assignments that hold when a stretch begins, for every stretch with events of the user."""
    own = ["uid", "experiment", "_stretch"]
    closing = marks.groupBy(*own).agg(F.max(F.struct("assigned_at", "variant")).alias("_last"), F.lit(False).alias("_seen"))
    seen = rows.select("uid", "_stretch").distinct().join(marks.select("uid", "experiment").distinct(), "uid")
    stretches = closing.unionByName(seen.select(*own, F.lit(None).cast(closing.schema["_last"].dataType).alias("_last"), F.lit(True).alias("_seen")))
    earlier = Window.partitionBy("uid", "experiment").orderBy("_stretch").rangeBetween(Window.unboundedPreceding, -1)
    before = stretches.withColumn("_before", F.last("_last", ignorenulls=True).over(earlier)).where("_seen and _before is not null")
    return before.select(*own, "_before.assigned_at", "_before.variant")


def event_variants(log: DataFrame, assignments: DataFrame, stretch: int = SECONDS_PER_DAY, busy_share: float = 0.001) -> DataFrame:
    """``event_id, experiment, variant, assigned_at`` for every event and experiment with an
    assignment in force.

    An assignment holds from its second until the user's next one in that experiment. Of several
    variants at one time the smallest counts. Assignments with any null, and events without a
    user or time, are left out. Users with more than ``busy_share`` of all rows are taken in
    stretches of ``stretch`` seconds; neither ever changes the result.
    """
    rows = log.where(F.col("uid").isNotNull() & F.col("created_at").isNotNull())
    named = assignments.select("uid", "experiment", "variant", "assigned_at").dropna()
    busy = F.col("uid").isin(busy_users(rows.select("uid").union(named.select("uid")), busy_share))

    def part(at: str) -> Column:
        return F.when(busy, F.expr(f"{at} div {stretch}")).otherwise(0).alias("_stretch")

    rows = rows.select("event_id", "uid", "created_at", part("created_at"))
    marks = named.groupBy("uid", "experiment", "assigned_at").agg(F.min("variant").alias("variant"))
    marks = marks.select("uid", "experiment", part("assigned_at"), "assigned_at", "variant")
    marks = marks.unionByName(_carried(marks.where(busy), rows.where(busy)))

    known = marks.groupBy("uid", "_stretch").agg(F.collect_set("experiment").alias("_known"))
    marks = marks.select("uid", "_stretch", "experiment", "variant", F.col("assigned_at").alias("_at"), F.lit(False).alias("_event"))
    events = rows.select("uid", "_stretch", "event_id", F.col("created_at").alias("_at"), F.lit(True).alias("_event"))
    # All that follows stays within a user's stretch, so these rows are dealt out only once. Hashing
    # the few experiments of each user spares sorting the events twice.
    found = marks.unionByName(events, allowMissingColumns=True).join(known.hint("shuffle_hash"), ["uid", "_stretch"])
    # An event is looked at once for each experiment that its user is part of.
    found = found.withColumn("experiment", F.explode(F.when(F.col("_event"), F.col("_known")).otherwise(F.array("experiment"))))
    so_far = Window.partitionBy("uid", "_stretch", "experiment").orderBy("_at", "_event").rowsBetween(Window.unboundedPreceding, 0)
    mark = F.when(~F.col("_event"), F.struct("variant", F.col("_at").alias("assigned_at")))
    found = found.withColumn("_force", F.last(mark, ignorenulls=True).over(so_far))
    return found.where("_event and _force is not null").select("event_id", "experiment", "_force.variant", "_force.assigned_at")
