"""Intermediate tables kept in the cluster's shared folder, and Arrow helpers for map tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from trackwise.llm.words import SLICE_BYTES, slices
from trackwise.session import new_run_dir


def land(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table.

    Later steps then read files that every executor can reach: a lost executor costs the
    tasks it was running, never a recomputation of the steps before.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_slices(
    work: Callable[[pa.RecordBatch], pa.RecordBatch], text: int = 1, size: int = SLICE_BYTES
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that hands ``work`` slices of about ``size`` bytes of text.

    ``text`` is the position of the text column that decides the slices.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(text), size):
                yield work(batch.slice(lo, hi - lo))

    return run
