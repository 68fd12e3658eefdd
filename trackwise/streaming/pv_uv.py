"""Daily page views and exact unique users, kept current while tracking rows stream in.

The stream is aggregated per ``(day, event, uid)`` in Spark's state store, so a late row
simply updates the count of its own day: nothing is dropped for lateness and no
watermark is needed. Each micro-batch emits the triples it changed (update mode), which are
written to the counts table (see :mod:`trackwise.streaming.sinks`): restarts neither lose nor
double count rows, and old batches are folded, so reading does not slow down with time.

The report is read from the counts table: the latest count of each triple, then per
``(day, event)`` ``pv`` = sum of counts and ``uv`` = number of non-null users. It can also
be read straight from the query's state store (:func:`read_state_pv_uv`). State holds
one entry per distinct triple, so a hot user or a hot day adds one key per event, not
one per row. For large state, run with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackwise.functions.epoch import epoch_to_date, has_date
from trackwise.streaming.sinks import FOLD_EVERY, keep_latest, latest_values

_COUNTS = "day date, event string, uid bigint, rows bigint"
_KEYS = ["day", "event", "uid"]


def user_day_counts_stream(stream: DataFrame, tz: str = "UTC") -> DataFrame:
    """Running row count per ``(day, event, uid)`` of a tracking-log stream."""
    dated = stream.where(has_date(F.col("created_at"), tz))
    days = dated.select(epoch_to_date(F.col("created_at"), tz).alias("day"), "event", "uid")
    return days.groupBy("day", "event", "uid").agg(F.count(F.lit(1)).alias("rows"))


def start_daily_pv_uv(
    stream: DataFrame,
    counts_path: str,
    checkpoint_path: str,
    tz: str = "UTC",
    available_now: bool = False,
    processing_time: str = "1 minute",
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Start maintaining the per-user daily counts behind the report at ``counts_path``."""
    writer = (
        user_day_counts_stream(stream, tz)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(keep_latest(counts_path, _COUNTS, _KEYS, fold_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_daily_pv_uv(spark: SparkSession, counts_path: str) -> DataFrame:
    """The current report: ``day, event, pv, uv`` from the latest count of every triple."""
    latest = latest_values(spark, counts_path, _COUNTS, _KEYS)
    return latest.groupBy("day", "event").agg(
        F.sum("rows").cast("bigint").alias("pv"), F.count("uid").alias("uv")
    )


def read_state_pv_uv(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """The current report read straight from the query's state: ``day, event, pv, uv``.

    The state holds one running count per ``(day, event, uid)`` as of the last committed
    micro-batch, so this reads each triple exactly once.
    """
    state = spark.read.format("statestore").load(checkpoint_path)
    count = state.schema["value"].dataType.fieldNames()[0]
    triples = state.select("key.day", "key.event", "key.uid", F.col("value").getField(count).alias("rows"))
    return triples.groupBy("day", "event").agg(
        F.sum("rows").cast("bigint").alias("pv"), F.count("uid").alias("uv")
    )
