"""Experiment-tag states per day and event name, kept current while tracking rows stream in.

The streaming query runs the same aggregation as the batch summary
(:func:`trackwise.operators.probes.tag_state_summary`): its state holds one row per day and
event name, so it stays small whatever the traffic, and late rows simply update their own
day. Each micro-batch emits the groups it changed (update mode); the current summary is the latest
values of every group (see :mod:`trackwise.streaming.sinks`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackwise.operators.probes import tag_state_summary
from trackwise.streaming.sinks import FOLD_EVERY, keep_latest, latest_values

_KEYS = ["day", "event_name"]
_COUNTS = "day date, event_name string, rows bigint, empty_tag bigint, other_tag bigint, no_tag bigint"


def start_tag_state_summary(
    stream: DataFrame,
    counts_path: str,
    checkpoint_path: str,
    tz: str = "UTC",
    available_now: bool = False,
    processing_time: str = "1 minute",
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Start maintaining the tag-state counts of a tracking-log stream at ``counts_path``."""
    writer = (
        tag_state_summary(stream, tz)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(keep_latest(counts_path, _COUNTS, _KEYS, fold_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_tag_state_summary(spark: SparkSession, counts_path: str) -> DataFrame:
    """The current summary: ``day, event_name, rows, empty_tag, other_tag, no_tag``."""
    return latest_values(spark, counts_path, _COUNTS, _KEYS).drop("batch_id")
