"""Continuous empty-tag capture: every tracking row of one event whose tag is empty.

A stateless filter over the stream, written by the Parquet file sink. The sink records
each committed micro-batch in its metadata log and the query's checkpoint records the
source offsets, so a restarted query resumes where it stopped: no match is written
twice and none is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackwise.operators.probes import tag_matches
from trackwise.sources.logs import TRACK_COLUMNS, TRACK_SCHEMA
from trackwise.streaming.sinks import written


def empty_tag_matches(stream: DataFrame, event_name: str = "profile_topup", value: str = "") -> DataFrame:
    """The matching rows of a tracking-log stream, all columns unchanged."""
    return tag_matches(stream, event_name, value).select(*TRACK_COLUMNS)


def start_tag_probe(
    stream: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    event_name: str = "profile_topup",
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start appending matches to the Parquet table at ``sink_path``."""
    writer = (
        empty_tag_matches(stream, event_name)
        .writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_tag_probe(spark: SparkSession, sink_path: str) -> DataFrame:
    """What the probe has captured so far (only committed batches are visible)."""
    return written(spark, sink_path, TRACK_SCHEMA).select(*TRACK_COLUMNS)
