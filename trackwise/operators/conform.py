"""Bring both logs to one shape so they can be stacked and counted together.

The conformed shape is ``uid bigint, created_at bigint (epoch seconds), event string``,
optionally with a ``source`` label. The stack is a plain ``UNION ALL``: duplicates inside a
log and rows present in both logs are all kept, and no shuffle is introduced.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.functions.epoch import to_epoch_seconds

CONFORMED = ("uid", "created_at", "event")


def conform(
    log: DataFrame,
    uid: str = "uid",
    created_at: str = "created_at",
    event: str = "event",
    source: str | None = None,
) -> DataFrame:
    """Pick and rename the three shared columns and normalise the epoch to whole seconds.

    The epoch column may be stored as a number or as text; see
    :func:`trackwise.functions.epoch.to_epoch_seconds` for the rules.
    """
    dtype = log.schema[created_at].dataType.simpleString()
    cols = [
        F.col(uid).alias("uid"),
        to_epoch_seconds(F.col(created_at), dtype).alias("created_at"),
        F.col(event).cast("string").alias("event"),
    ]
    if source is not None:
        cols.append(F.lit(source).alias("source"))
    return log.select(*cols)


def epoch_seconds(df: DataFrame, name: str = "created_at") -> DataFrame:
    """``df`` with its epoch column ``name`` normalised to whole seconds (long), in place.

    See :func:`trackwise.functions.epoch.to_epoch_seconds` for the rules per stored type.
    """
    dtype = df.schema[name].dataType.simpleString()
    return df.withColumn(name, to_epoch_seconds(F.col(name), dtype))


def with_run_time(df: DataFrame, name: str = "run_ts") -> DataFrame:
    """Stamp every row with the query's start instant.

    Spark fixes ``current_timestamp()`` once per query, so every row of one run, on every
    executor, carries the same value; two runs may differ.
    """
    return df.withColumn(name, F.current_timestamp())


def union_logs(logs: Iterable[DataFrame]) -> DataFrame:
    """``UNION ALL`` of conformed logs, by column name.

    Raises before any job runs when the logs disagree on a column type (for example a
    long ``uid`` in one log and a string ``uid`` in the other), because Spark would
    otherwise coerce silently and fail, or mis-count, at run time.
    """
    logs = list(logs)
    if not logs:
        raise ValueError("union_logs needs at least one log")
    first = logs[0]
    for other in logs[1:]:
        if [f.name for f in other.schema] != [f.name for f in first.schema]:
            raise ValueError(f"logs have different columns: {first.columns} vs {other.columns}")
        for a, b in zip(first.schema, other.schema):
            if a.dataType != b.dataType:
                raise TypeError(
                    f"column {a.name!r} is {a.dataType.simpleString()} in one log "
                    f"and {b.dataType.simpleString()} in another"
                )
    out = first
    for other in logs[1:]:
        out = out.unionByName(other)
    return out


def combined_events(track: DataFrame, user: DataFrame, with_source: bool = True) -> DataFrame:
    """Both logs as one conformed event table: ``uid, created_at, event[, source]``."""
    return union_logs(
        [
            conform(track, source="track" if with_source else None),
            conform(user, source="user" if with_source else None),
        ]
    )
