"""Event sequences that are common within visits.

A path occurs in a visit when its events stand there in order, whatever lies between. Whether
two events do is told by the first row of one and the last of the other, and three by the
first row of the middle one after the first; so a visit is described by a few rows per event
and never gathered or sorted whole, however many rows a test account sends without a pause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackwise.operators.journeys import visit_cells
from trackwise.session import new_run_dir

VISIT = ["uid", "_visit"]


def _visit_rows(log: DataFrame, gap: int) -> tuple[DataFrame, list[str]]:
    """The rows of all visits that more than one row was sent in, ``uid, _visit, event, at`` and
    their cell, without repeats; and the names of the cell's columns."""
    known = log.select("uid", "created_at", "event", "event_id").dropna()
    cells, names = visit_cells(known, gap)
    in_order = Window.partitionBy("uid").orderBy("first")
    beside = [F.coalesce(near("_visit").over(in_order) == F.col("_visit"), F.lit(False)) for near in (F.lag, F.lead)]
    # Most visits are a single row; they have no paths and are left behind here.
    shared = cells.select("uid", *names, "_visit", ((F.col("pv") > 1) | beside[0] | beside[1]).alias("_shared"))
    rows = known.select("*", *names.values()).join(shared.where("_shared").drop("_shared"), ["uid", *names])
    rows = rows.groupBy(*VISIT, *names, "created_at", "event").agg(F.min("event_id").alias("event_id"))
    return rows.select(*VISIT, *names, "event", F.struct("created_at", "event_id").alias("at")), list(names)


def _telling_rows(rows: DataFrame, begins: DataFrame, cell: list[str]) -> DataFrame:
    """``uid, _visit, event, at`` of the first row of each event after the first row of any other.

    The first rows of its events cut a visit into stretches, and only an event's earliest row in
    a stretch can be such a row. Each row finds its stretch by itself, so the rows of one long
    visit are dealt out by their cells, and few of them are left for the visit as a whole.
    """
    marks = begins.groupBy(*VISIT).agg(F.collect_list("first").alias("marks"))
    cells = rows.select(*VISIT, *cell).distinct().join(marks, VISIT)
    before = F.array_max(F.filter("marks", lambda mark: mark < F.col("at")))
    placed = rows.join(cells, [*VISIT, *cell]).select(*VISIT, "event", "at", before.alias("mark"))
    return placed.where("mark is not null").groupBy(*VISIT, "event", "mark").agg(F.min("at").alias("at")).drop("mark")


def visit_paths(log: DataFrame, gap: int = 1800, min_share: float = 0.01) -> DataFrame:
    """Paths of two or three events in at least ``min_share`` of all visits of two rows and more:
    ``event_1, event_2, event_3, visits, share`` (``event_3`` null for two).

    Visits end with a pause of more than ``gap`` seconds. Rows equal in user, time and event count
    once; rows of one time are in the order of ``event_id``. Rows without any of them are left out.
    The rows of visits are written to the shared folder once, since several steps read them.
    """
    rows, cell = _visit_rows(log, gap)
    path = new_run_dir(log.sparkSession, "visit_paths")
    rows.write.parquet(path)
    rows = log.sparkSession.read.schema(rows.schema).parquet(path)

    ends = rows.groupBy(*VISIT, "event").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
    long = ends.groupBy(*VISIT).agg(F.sum("n").alias("n")).where("n > 1").select(*VISIT)
    total = long.agg(F.count(F.lit(1)).alias("total")).scalar()
    ends = ends.join(long, VISIT, "left_semi")
    # A path is no more common than its rarest event.
    usual = ends.groupBy("event").agg(F.count(F.lit(1)).alias("visits")).where(F.col("visits") >= min_share * total).select("event")
    ends = ends.join(usual, "event", "left_semi")

    begins = ends.select(*VISIT, F.col("event").alias("event_1"), "first")
    stops = ends.select(*VISIT, F.col("event").alias("last_event"), "last")
    telling = _telling_rows(rows.join(usual, "event", "left_semi"), begins, cell)
    # Each event's first row after the first row of another, which is all that longer paths need.
    middle = telling.join(begins, VISIT).where("at > first").groupBy(*VISIT, "event_1", F.col("event").alias("event_2")).agg(F.min("at").alias("at"))
    pairs = middle.select("event_1", "event_2", F.lit(None).cast("string").alias("event_3"))
    triples = middle.join(stops, VISIT).where("last > at").select("event_1", "event_2", F.col("last_event").alias("event_3"))
    counted = pairs.unionByName(triples).groupBy("event_1", "event_2", "event_3").agg(F.count(F.lit(1)).alias("visits"))
    shares = counted.withColumn("share", F.col("visits") / total)
    return shares.where(F.col("share") >= min_share)
