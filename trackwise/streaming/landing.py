"""Continuous landing of tracking rows by event date, for daily reports that read one day.

Each micro-batch is conformed to ``uid, created_at, event`` and landed under
``d_date=.../batch=<prefix>-<batch id>`` folders (see
:func:`trackwise.plans.tables.land_by_day`). A micro-batch replayed after a failure
carries the same rows under the same batch id and rewrites exactly its own folders, so a
restarted query neither loses nor doubles rows; late rows land under their own day
beside the rows landed before them. Daily reports then read one day's folders with
:func:`trackwise.plans.tables.read_days`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trackwise.operators.conform import conform
from trackwise.plans.tables import land_by_day


def start_landing_by_day(
    stream: DataFrame,
    path: str,
    checkpoint_path: str,
    tz: str = "UTC",
    prefix: str = "stream",
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start landing a tracking-log stream at ``path`` by event date in ``tz``.

    ``prefix`` names this stream's batches; streams landing into one folder need prefixes
    of their own.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        land_by_day(conform(batch), path, tz, f"{prefix}-{batch_id:012d}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(land)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
