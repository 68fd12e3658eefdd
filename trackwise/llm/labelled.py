"""Labelled rows for classifiers, and the features that classifiers see."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.llm.store import by_slices, land
from trackwise.llm.words import distinct_each, words

# Slots of one kind of feature; a slot's number divided by this gives its kind.
SLOTS = 1 << 18

# A text's words -> one array of 64-bit feature hashes per kind, each as long as the words.
Kinds = Callable[..., list[np.ndarray]]


def feature_sets(column: pa.Array, kinds: Kinds) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct feature slots: ``(bounds, slots)``."""
    found = words(column)
    hashed = kinds(found)
    slots = np.stack([(h >> np.uint64(46)) + np.uint64(k * SLOTS) for k, h in enumerate(hashed)], axis=1)
    bounds, values = distinct_each(found.first * len(hashed), slots.reshape(-1).astype(np.int32))
    return bounds, values


def training_sample(docs: DataFrame, labels: DataFrame, kinds: Kinds, rows: int) -> DataFrame:
    """``label, slots`` for at most ``rows`` labelled documents, kept in the shared folder.

    ``docs`` has ``id, text`` and ``labels`` has ``id, label`` (0 or 1; other rows are left
    out). Which rows are taken depends on a hash of their ids alone. The bound keeps the
    table of labels small enough to send to every executor.
    """
    chosen = labels.where("id is not null and label in (0, 1)").orderBy(F.xxhash64("id"), "label").limit(rows)

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        bounds, slots = feature_sets(batch.column(1), kinds)
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(slots))
        return pa.RecordBatch.from_arrays([batch.column(0), lists], ["label", "slots"])

    known = docs.join(F.broadcast(chosen), "id").select(F.col("label").cast("int"), "text")
    return land(known.mapInArrow(by_slices(features), "label int, slots array<int>"), "training_sample")


def gathered(batches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(labels, bounds, slots)`` of a whole training sample read by one task."""
    labels, lengths, slots = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
    for batch in batches:
        lists = batch.column(1)
        bounds = lists.offsets.to_numpy()
        labels.append(batch.column(0).to_numpy())
        lengths.append(np.diff(bounds))
        slots.append(lists.values.to_numpy()[bounds[0] : bounds[-1]])
    return np.concatenate(labels), np.cumsum(np.concatenate(lengths)), np.concatenate(slots)


def slot_counts(labels: np.ndarray, bounds: np.ndarray, slots: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """In how many rows labelled 1, and labelled 0, each slot occurs."""
    counts = np.zeros((2, size), dtype=np.int64)
    for lo in range(0, len(labels), 1000):  # counting widens the slots it is given
        part = slice(lo, lo + 1000)
        ends = bounds[lo : lo + 1001]
        own, positive = slots[ends[0] : ends[-1]], np.repeat(labels[part] == 1, np.diff(ends))
        counts[1] += np.bincount(own[positive], minlength=size)
        counts[0] += np.bincount(own[~positive], minlength=size)
    return counts[1], counts[0]
