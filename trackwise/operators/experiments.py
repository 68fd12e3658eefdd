"""Experiment readouts from logged assignments and the tracking log."""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's code with its task functions, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def assigned_users(assignments: DataFrame) -> DataFrame:
    """``experiment, uid, variant, assigned_at``: users whose rows name one variant only, with
    their earliest assignment. Rows with any null are left out."""
    named = assignments.select("uid", "experiment", "variant", "assigned_at").dropna()
    users = named.groupBy("experiment", "uid").agg(
        F.min("variant").alias("variant"), F.max("variant").alias("_other"), F.min("assigned_at").alias("assigned_at")
    )
    return users.where(F.col("variant") == F.col("_other")).drop("_other")


def experiment_readout(
    assignments: DataFrame, log: DataFrame, shown: str, goal: str, end: int, control: str = "ctrl"
) -> DataFrame:
    """How each variant did: ``experiment, variant, users, exposed, converted, rate, z``.

    Exposed users have a ``shown`` row at or after their assignment; converted ones then have a
    ``goal`` row at or after the first such row. Rows from ``end`` (epoch seconds) on are left
    out. ``z`` compares ``rate`` with the control's by the pooled two-proportion test, and is
    null where that has no value.

    A user's shown rows are reduced to distinct seconds and their goal rows to the latest one
    before anything is joined, so a test account does not weigh on its join key.
    """
    rows = log.where((F.col("created_at") < end) & F.col("uid").isNotNull())
    seen = rows.where(F.col("event") == shown).select("uid", F.col("created_at").alias("seen_at")).distinct()
    reached = rows.where(F.col("event") == goal).groupBy("uid").agg(F.max("created_at").alias("reached_at"))
    users = assigned_users(assignments).alias("a")
    after = (F.col("a.uid") == F.col("s.uid")) & (F.col("s.seen_at") >= F.col("a.assigned_at"))
    exposed = users.join(seen.alias("s"), after, "left").groupBy("a.uid", "a.experiment", "a.variant").agg(F.min("s.seen_at").alias("seen_at"))
    counts = exposed.join(reached, "uid", "left").groupBy("experiment", "variant").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("seen_at").alias("exposed"),
        F.count_if(F.col("reached_at") >= F.col("seen_at")).alias("converted"),
    )
    is_control = F.col("variant") == control
    variants = Window.partitionBy("experiment")
    compared = counts.withColumns({
        "rate": F.try_divide("converted", "exposed"),
        "_exposed": F.max(F.when(is_control, F.col("exposed"))).over(variants),
        "_converted": F.max(F.when(is_control, F.col("converted"))).over(variants),
    })
    pooled = F.try_divide(F.col("converted") + F.col("_converted"), F.col("exposed") + F.col("_exposed"))
    spread = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), "exposed") + F.try_divide(F.lit(1), "_exposed")))
    z = F.try_divide(F.col("rate") - F.try_divide("_converted", "_exposed"), spread)
    return compared.withColumn("z", F.when(~is_control, z)).drop("_exposed", "_converted")


def _redrawn(draws: int):
    """How often users are drawn: a task function that sums up ``draws`` weighted redraws.

    Drawing users with replacement gives each a Poisson weight, and ``users`` of them with equal
    counts together one of mean ``users``. Seeds come from the row itself, so a task that runs
    again draws the same.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            for row in batch.to_pylist():
                rng = np.random.default_rng(zlib.crc32(repr(row).encode()))
                own = sums.setdefault((row["experiment"], row["variant"]), np.zeros((2, draws), dtype=np.int64))
                own += np.outer([row["shown"], row["goal"]], rng.poisson(row["users"], draws))
        for (experiment, variant), (shown, goal) in sums.items():
            names = [pa.array([name] * draws, pa.string()) for name in (experiment, variant)]
            yield pa.RecordBatch.from_arrays([*names, pa.array(np.arange(draws)), pa.array(shown), pa.array(goal)], ["experiment", "variant", "draw", "shown", "goal"])

    return run


def experiment_intervals(
    assignments: DataFrame, log: DataFrame, shown: str, goal: str, end: int, control: str = "ctrl", draws: int = 2000
) -> DataFrame:
    """Each variant's ratio of goal to shown rows against the control's, with a 95 % interval:
    ``experiment, variant, users, ratio, diff, low, high``.

    Users belong to the one variant their assignments name, and their rows count from the
    earliest one until before ``end`` (epoch seconds). ``users`` have such rows. ``low`` and
    ``high`` are percentiles of the difference when users are drawn anew ``draws`` times, each with
    all their rows. Users with equal counts are drawn together, so the work grows with the number
    of different counts.
    """
    rows = log.where(F.col("uid").isNotNull() & F.col("event").isin(shown, goal) & (F.col("created_at") < end))
    # A test account's rows of one second are one row here.
    seconds = rows.groupBy("uid", "created_at").agg(
        F.count_if(F.col("event") == shown).alias("shown"), F.count_if(F.col("event") == goal).alias("goal")
    )
    users = assigned_users(assignments)
    counted = users.join(seconds, "uid").where(F.col("created_at") >= F.col("assigned_at")).groupBy("experiment", "variant", "uid")
    alike = counted.agg(F.sum("shown").alias("shown"), F.sum("goal").alias("goal")).groupBy("experiment", "variant", "shown", "goal")
    alike = alike.agg(F.count(F.lit(1)).alias("users"))

    own = ["experiment", "variant"]
    totals = alike.groupBy(*own).agg(
        F.sum("users").alias("users"), F.try_divide(F.sum(F.col("goal") * F.col("users")), F.sum(F.col("shown") * F.col("users"))).alias("ratio")
    )
    totals = users.select(*own).distinct().join(totals, own, "left").fillna({"users": 0})
    redrawn = alike.mapInArrow(_redrawn(draws), "experiment string, variant string, draw long, shown long, goal long")
    redrawn = redrawn.groupBy(*own, "draw").agg(F.try_divide(F.sum("goal"), F.sum("shown")).alias("ratio"))

    def against_control(figures: DataFrame, *keys: str) -> DataFrame:
        base = figures.where(F.col("variant") == control).select("experiment", *keys, F.col("ratio").alias("_base"))
        diff = F.when(F.col("variant") != control, F.col("ratio") - F.col("_base"))
        return figures.join(base, ["experiment", *keys], "left").withColumn("diff", diff).drop("_base")

    bounds = against_control(redrawn, "draw").groupBy(*own).agg(F.percentile("diff", F.array(F.lit(0.025), F.lit(0.975))).alias("_bounds"))
    found = against_control(totals).join(bounds, own, "left")
    low, high = (F.when(F.col("diff").isNotNull(), F.get("_bounds", F.lit(i))) for i in (0, 1))
    return found.select(*own, "users", "ratio", "diff", low.alias("low"), high.alias("high"))
