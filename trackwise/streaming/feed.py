"""Continuous merge of delivered records into the tracking log.

Each micro-batch of feed lines is parsed and checked once (see
:mod:`trackwise.sources.feed`) and written, valid and quarantined lines together, under a
``batch_id`` partition. The tracking log itself is kept in parts by a hash of ``event_id``; every so
many batches the parts that were delivered to are written anew, and all others stay as they are
(see :mod:`trackwise.streaming.sinks`). The current log is that table with the few batches after
it applied on top. :func:`apply_delivery` merges a single delivery the same way without a stream.

Per ``event_id`` the latest valid delivery wins (latest ``received_at``, ties to the larger
``feed_id``). Merged rows keep both, so an older delivery that arrives later in the stream
never replaces a newer one, whether that one is merged already or not.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackwise.operators.merge import latest_per_key, upsert
from trackwise.sources.feed import parse_feed
from trackwise.sources.logs import TRACK_COLUMNS, TRACK_SCHEMA
from trackwise.streaming.sinks import FOLD_EVERY, PARTS, changed_parts, newest_fold, part_of, replace_partitions, write_fold, written

_MERGED_SCHEMA = f"feed_id bigint, received_at timestamp, {TRACK_SCHEMA}"
_MERGED_COLUMNS = ("feed_id", "received_at", *TRACK_COLUMNS)


def _write_batch(base: DataFrame, path: str, fold_every: int, parts: int = PARTS):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(batch)
        valid = F.col("reason").isNull()
        out = parsed.select(
            *[F.when(valid, F.col(c)).alias(c) if c in TRACK_COLUMNS else F.col(c) for c in _MERGED_COLUMNS],
            F.when(~valid, F.col("line")).alias("line"),
            "reason",
            F.when(valid, F.lit("valid")).otherwise(F.lit("quarantine")).alias("outcome"),
            F.when(valid, part_of(["event_id"], parts)).alias("part"),
            F.lit(batch_id).alias("batch_id"),
        )
        replace_partitions(out, os.path.join(path, "batches"), "batch_id", "outcome")
        if (batch_id + 1) % fold_every == 0 and (changed := changed_parts(batch.sparkSession, path, batch_id)):
            if newest_fold(batch.sparkSession, path, _MERGED_SCHEMA, batch_id)[1] < 0:
                changed = range(parts)  # the first fold takes over all of the base
            write_fold(_merged(base, path, before=batch_id, only=changed), path, batch_id, ["event_id"], parts, changed)

    return write


def start_feed_upsert(
    feed: DataFrame,
    base: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str = "1 minute",
    fold_every: int = FOLD_EVERY,
    parts: int = PARTS,
) -> StreamingQuery:
    """Start merging feed deliveries into the tracking log kept at ``table_path``.

    ``base`` is the log before any delivery. It is read until the first merge is written. ``parts``
    must stay the same for as long as the table lives.
    """
    write = _write_batch(base, table_path, fold_every, parts)
    writer = feed.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def apply_delivery(feed: DataFrame, base: DataFrame, table_path: str, number: int, parts: int = PARTS) -> None:
    """Merge one delivery into the tracking log kept at ``table_path``, without a stream.

    Deliveries are numbered from 0 upwards. One that was stopped is applied again under its number;
    until it is done, readers see the table with or without it, never half of it. Only the parts
    that it has records for are written anew.
    """
    _write_batch(base, table_path, 1, parts)(feed, number)


def _landed(spark: SparkSession, table_path: str) -> DataFrame:
    schema = f"{_MERGED_SCHEMA}, line string, reason string, part int, batch_id bigint, outcome string"
    return written(spark, os.path.join(table_path, "batches"), schema)


def quarantined(spark: SparkSession, table_path: str) -> DataFrame:
    """Lines that failed the checks: ``feed_id, received_at, line, reason``."""
    return _landed(spark, table_path).where(F.col("outcome") == "quarantine").select(
        "feed_id", "received_at", "line", "reason"
    )


def _merged(base: DataFrame, table_path: str, before: int | None = None, only: Sequence[int] | None = None) -> DataFrame:
    """The current table (of the parts ``only``) with the delivery each row came from (null for rows
    of ``base``)."""
    spark = base.sparkSession
    table, last = newest_fold(spark, table_path, _MERGED_SCHEMA, before, only)
    if last < 0:
        table = base.select(F.lit(None).cast("bigint").alias("feed_id"), F.lit(None).cast("timestamp").alias("received_at"), *TRACK_COLUMNS)
    later = _landed(spark, table_path).where((F.col("outcome") == "valid") & (F.col("batch_id") > last))
    if only is not None:
        later = later.where(F.col("part").isin(list(only)))
    latest = latest_per_key(later.select(*_MERGED_COLUMNS))
    held = table.where("received_at is not null").select("event_id", F.struct("received_at", "feed_id").alias("_held"))
    newer = F.col("_held").isNull() | (F.struct("received_at", "feed_id") > F.col("_held"))
    return upsert(table, latest.join(held, "event_id", "left").where(newer).drop("_held"), columns=_MERGED_COLUMNS)


def current_track_log(base: DataFrame, table_path: str) -> DataFrame:
    """The tracking log as of the last committed batch: one row per ``event_id``.

    ``base`` is the log that :func:`start_feed_upsert` was given.
    """
    return _merged(base, table_path).select(*TRACK_COLUMNS)
