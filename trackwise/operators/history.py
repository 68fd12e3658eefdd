"""Every version of a delivered record with the time it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackwise.sources.logs import TRACK_COLUMNS

# What makes a version: every field of a record but its key and its arrival date.
FIELDS = [name for name in TRACK_COLUMNS if name not in ("event_id", "dt")]


def record_history(log: DataFrame, records: DataFrame) -> DataFrame:
    """``event_id, version, valid_from, valid_to`` and the record's fields in that version.

    ``log`` has the records before any delivery, whose versions have no ``valid_from``;
    ``records`` the valid deliveries with ``received_at`` and ``feed_id``, which order them. A
    delivery that changes nothing starts no version. ``valid_to`` is null for the version in force.

    Only records that were delivered again are put in order; the rest of the log, usually by far
    the larger part, passes through without a shuffle as long as the deliveries can be broadcast.
    """
    touched = records.select("event_id").distinct()
    log = log.select("event_id", *FIELDS)
    start = F.lit(None).cast("timestamp").alias("valid_from")
    first = log.select("event_id", *FIELDS, start, F.lit(None).cast("long").alias("feed_id"))
    states = first.join(touched, "event_id", "left_semi").unionByName(
        records.select("event_id", *FIELDS, F.col("received_at").alias("valid_from"), "feed_id")
    )
    order = Window.partitionBy("event_id").orderBy("valid_from", "feed_id")
    state = F.struct(*FIELDS)
    changed = (F.row_number().over(order) == 1) | ~state.eqNullSafe(F.lag(state).over(order))
    versions = states.withColumn("_changed", changed).where("_changed")
    later = Window.partitionBy("event_id").orderBy("valid_from", "feed_id")
    versions = versions.withColumns({"version": F.row_number().over(later), "valid_to": F.lead("valid_from").over(later)})
    untouched = log.join(touched, "event_id", "left_anti").select(
        "event_id", F.lit(1).alias("version"), start, start.alias("valid_to"), *FIELDS
    )
    return untouched.unionByName(versions.select("event_id", "version", "valid_from", "valid_to", *FIELDS))
