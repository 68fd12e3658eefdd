"""Every user's visits, kept current while tracking rows stream in.

Rows of one user within the same short stretch of time always share a visit, whatever arrives
later. The stream is therefore summed up per user and stretch in Spark's state store: its
rows, and its first and last one. A late row only updates its own stretch, so nothing is
dropped for lateness and no watermark is needed. Visits are put together from the latest
stretches when they are read: a late row that fills a pause joins the visits on both sides.

State holds one entry per user and stretch, however many rows a test account sends in it. For
large state, run with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackwise.operators.journeys import cell_columns, number_visits
from trackwise.streaming.sinks import FOLD_EVERY, keep_latest, latest_values

_ROW = "struct<created_at: bigint, event_id: bigint, event: string>"
_CELLS = f"uid bigint, _past boolean, _cell bigint, pv bigint, entry {_ROW}, exit {_ROW}"
_KEYS = ["uid", "_past", "_cell"]


def visit_cells_stream(stream: DataFrame, gap: int = 1800) -> DataFrame:
    """Running rows, first and last row per user and stretch of ``gap + 1`` seconds."""
    timed = stream.where(F.col("uid").isNotNull() & F.col("created_at").isNotNull())
    row = F.struct("created_at", "event_id", "event")
    return timed.groupBy("uid", *cell_columns(gap).values()).agg(
        F.count(F.lit(1)).alias("pv"), F.min(row).alias("entry"), F.max(row).alias("exit")
    )


def start_visits(
    stream: DataFrame,
    cells_path: str,
    checkpoint_path: str,
    gap: int = 1800,
    available_now: bool = False,
    processing_time: str = "1 minute",
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Start maintaining the stretches behind the visits at ``cells_path``.

    Read them with the same ``gap``: :func:`read_visits`.
    """
    writer = (
        visit_cells_stream(stream, gap)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(keep_latest(cells_path, _CELLS, _KEYS, fold_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_visits(spark: SparkSession, cells_path: str, gap: int = 1800) -> DataFrame:
    """The current visits: ``uid, visit_start, visit_end, pv, entry_event, exit_event``.

    A pause of more than ``gap`` seconds ends a visit. Its first and last event are those of its
    rows in order of time, then ``event_id``. The order of arrival makes no difference.
    """
    latest = latest_values(spark, cells_path, _CELLS, _KEYS, together=["uid"])
    cells = latest.select("uid", "pv", "entry", "exit", F.col("entry.created_at").alias("first"), F.col("exit.created_at").alias("last"))
    visits = number_visits(cells, gap).groupBy("uid", "_visit").agg(F.sum("pv").alias("pv"), F.min("entry").alias("entry"), F.max("exit").alias("exit"))
    return visits.select(
        "uid",
        F.col("entry.created_at").alias("visit_start"),
        F.col("exit.created_at").alias("visit_end"),
        "pv",
        F.col("entry.event").alias("entry_event"),
        F.col("exit.event").alias("exit_event"),
    )
