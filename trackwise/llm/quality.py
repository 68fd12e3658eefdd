"""Text quality from a Naive Bayes support vector machine.

Each n-gram present in a text has its class log-count ratio as its value: how much likelier it
is in good texts than in poor ones. A linear hinge-loss model over these values is fitted by
dual coordinate descent, and its margins become probabilities on labelled rows that it was
not fitted on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.llm.labelled import SLOTS, feature_sets, gathered, slot_counts, training_sample
from trackwise.llm.linear import calibrate, fit_hinge, margins, sigmoid
from trackwise.llm.store import by_slices
from trackwise.llm.words import Words, mix


def ngrams(w: Words) -> list[np.ndarray]:
    """Words, word pairs, word endings and last bytes."""
    pairs = w.hashes.copy()
    same = w.doc[:-1] == w.doc[1:]
    pairs[:-1][same] = mix(w.hashes[:-1][same] * np.uint64(3) + w.hashes[1:][same])
    last = mix(w.text[w.start + w.length - 1].astype(np.uint64) + np.uint64(1)) if len(w.start) else w.hashes
    return [w.hashes, pairs, w.ending(), last]


KINDS = 4


def _fit(batches):
    labels, bounds, slots = gathered(batches)
    size = KINDS * SLOTS
    weights, a, b = np.zeros(size + 1), 1.0, 0.0
    share = (labels.sum() + 1) / (len(labels) + 2)
    held = np.arange(len(labels)) % 5 == 0
    if len(set(labels[~held])) == 2 and len(set(labels[held])) == 2:
        good, poor = slot_counts(labels, bounds, slots, size)
        ratio = np.log((good + 1) / (good.sum() + size)) - np.log((poor + 1) / (poor.sum() + size))
        rows = np.flatnonzero(~held)
        own = np.concatenate([slots[bounds[i] : bounds[i + 1]] for i in rows])
        ends = np.concatenate([[0], np.cumsum(np.diff(bounds)[rows])])
        fitted = fit_hinge(ends, own, ratio, 2 * labels[rows] - 1, np.full(len(rows), 0.01))
        weights = np.append(fitted[:-1] * ratio, fitted[-1])
        a, b = calibrate(margins(bounds, slots, weights)[held], labels[held])
    else:
        b = float(np.log(share / (1 - share)))
    weights *= a
    weights[-1] += b
    yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f4").tobytes()])], ["weights"])


def quality_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = 12_000
) -> DataFrame:
    """``id_col, score`` for every row of ``docs``: the probability that its label is 1.

    ``labels`` has ``id_col`` and ``label_col`` (1 good, 0 poor; other values are left out) for
    the rows to learn from, of which at most ``sample_rows`` are used. Only texts decide a
    score: whole texts, null counting as empty. Without labels of both kinds every row gets
    the share of label 1. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    sample = training_sample(texts, known, ngrams, sample_rows)
    found = sample.coalesce(1).mapInArrow(_fit, "weights binary").first()
    weights = docs.sparkSession.sparkContext.broadcast(bytes(found.weights))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        bounds, slots = feature_sets(batch.column(1), ngrams)
        margin = margins(bounds, slots, np.frombuffer(weights.value, dtype="<f4"))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(sigmoid(margin))], [id_col, "score"])

    kind = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(by_slices(score), f"`{id_col}` {kind}, score double")
