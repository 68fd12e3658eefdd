"""Toxicity by weak supervision.

Many weak voters look at every text: lexicons of words and word beginnings that are typical
of toxic texts, and patterns over them (several different hits, dense hits). A generative
label model explains how often each pattern of votes occurs in the whole corpus. It holds
the share of toxic texts, each voter's accuracy, and the strongest correlations between
voters as a tree, so that voters that repeat each other do not count twice. The model's
posterior labels then train a linear classifier, which scores whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.llm.labelled import SLOTS, feature_sets, gathered, training_sample
from trackwise.llm.linear import calibrate, fit_hinge, margins, sigmoid
from trackwise.llm.sieve import build_sieve, passes
from trackwise.llm.store import by_slices
from trackwise.llm.words import Words, slices

BEGINNINGS = (5, 6, 7, 8)
KINDS = 1 + len(BEGINNINGS)
LEXICONS = 2 * KINDS
VOTERS = LEXICONS + 2
# An entry is in this many times the share of other texts among toxic ones, and its share
# exceeds theirs by this many standard errors.
TIMES = 10.0
TYPICAL = 2.5
# Entries this many standard errors apart whose share is not as many times higher: they have no
# vote, but the classifier sees them.
APART = 4.0
NO_VOTE = 127


def spellings(w: Words) -> list[np.ndarray]:
    """Words, and words cut after their first bytes."""
    return [w.hashes, *(w.prefix(n) for n in BEGINNINGS)]


def _label_counts(batches):
    """``slot, toxic, other``: in how many rows of each label a slot occurs. Slot -1 counts the
    rows themselves."""
    size = KINDS * SLOTS
    counts, rows = np.zeros(2 * size, dtype=np.int64), np.zeros(2, dtype=np.int64)
    for batch in batches:
        for lo, hi in slices(batch.column(1)):
            labels = batch.column(0).slice(lo, hi - lo).to_numpy()
            bounds, slots = feature_sets(batch.column(1).slice(lo, hi - lo), spellings)
            np.add.at(counts, slots + size * np.repeat(labels.astype(np.int64), np.diff(bounds)), 1)
            rows += np.bincount(labels, minlength=2)
    other, toxic = counts[:size], counts[size:]
    seen = np.flatnonzero(other + toxic)
    columns = [np.append(seen, -1).astype(np.int32), np.append(toxic[seen], rows[1]), np.append(other[seen], rows[0])]
    for lo in range(0, len(seen) + 1, 1 << 16):
        yield pa.RecordBatch.from_arrays([pa.array(c[lo : lo + (1 << 16)]) for c in columns], ["slot", "toxic", "other"])


def _lexicons(texts: DataFrame, known: DataFrame) -> np.ndarray:
    """Each slot's voter, from all labelled rows: two lexicons for each kind of spelling, the more
    and the less telling half. Slots without a vote that the classifier sees have ``NO_VOTE``,
    others -1."""
    known = known.where("id is not null and label in (0, 1)")
    sieve = texts.sparkSession.sparkContext.broadcast(build_sieve(known.select(F.xxhash64("id"))))

    def labelled(batches):
        for batch in batches:
            yield batch.filter(pa.array(passes(sieve.value, batch.column(2).to_numpy().view(np.uint64))))

    # Only texts that may have a label are shuffled, by the same join for any number of labels.
    hashed = texts.withColumn("hash", F.xxhash64("id"))
    likely = hashed.mapInArrow(labelled, hashed.schema)
    rows = likely.join(known.hint("merge"), "id").select(F.col("label").cast("int"), "text")
    counted = rows.mapInArrow(_label_counts, "slot int, toxic long, other long").groupBy("slot")
    counted = counted.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    # A slot in no more toxic rows than this cannot be TYPICAL standard errors above any share.
    found = counted.where((F.col("toxic") > TYPICAL**2) | (F.col("slot") == -1)).toArrow().sort_by("slot")
    slot, toxic, other = (found[name].to_numpy() for name in ("slot", "toxic", "other"))
    n, m = max(toxic[slot < 0].sum(), 1), max(other[slot < 0].sum(), 1)
    error = np.sqrt((toxic + 1) / n**2 + (other + 1) / m**2)
    telling = np.where(slot < 0, 0.0, (toxic / n - other / m) / error)
    votes = (telling > TYPICAL) & (toxic / n > TIMES * (other + 0.5) / m)
    voter_of = np.full(KINDS * SLOTS, -1, dtype=np.int8)
    for kind in range(KINDS):
        own = np.flatnonzero(votes & (slot // SLOTS == kind))
        own = own[np.argsort(-telling[own], kind="stable")]
        voter_of[slot[own]] = 2 * kind + (np.arange(len(own)) >= len(own) / 2)
    voter_of[slot[(telling > APART) & ~votes]] = NO_VOTE
    return voter_of


def _votes(bounds: np.ndarray, slots: np.ndarray, voter_of: np.ndarray) -> np.ndarray:
    """Each text's votes as the bits of one number."""
    voter = voter_of[slots]
    hit = np.flatnonzero((voter >= 0) & (voter < NO_VOTE))
    row = np.searchsorted(bounds, hit, side="right") - 1
    votes = np.zeros(len(bounds) - 1, dtype=np.int64)
    np.bitwise_or.at(votes, row, np.int64(1) << voter[hit].astype(np.int64))
    hits = np.bincount(row[voter[hit] < 2], minlength=len(votes))
    votes |= (hits >= 2).astype(np.int64) << LEXICONS
    return votes | ((hits * 1000 > np.diff(bounds)).astype(np.int64) << (LEXICONS + 1))


def _seen(bounds: np.ndarray, slots: np.ndarray, voter_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(bounds, slots)`` of what the classifier sees of each text: its entries, and its votes in
    slots of their own. An entry that no row of the fitting sample holds counts by its vote."""
    row, voter = np.nonzero((_votes(bounds, slots, voter_of)[:, None] >> np.arange(VOTERS)) & 1)
    entry = np.flatnonzero(voter_of[slots] >= 0)
    rows = np.concatenate([np.searchsorted(bounds, entry, side="right") - 1, row])
    own = np.concatenate([slots[entry], KINDS * SLOTS + voter])
    ends = np.cumsum(np.bincount(rows, minlength=len(bounds) - 1))
    return np.concatenate([[0], ends]), own[np.argsort(rows, kind="stable")]


class LabelModel:
    """A class with two values behind binary voters, each depending on the class and on at
    most one other voter; fitted to counted vote patterns by expectation maximisation.

    ``known`` has the labelled rows of every pattern, by class. They weigh as much as the
    whole corpus, which keeps the two classes what the labels mean by them."""

    def __init__(self, patterns: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 30):
        self.votes = (patterns[:, None] >> np.arange(VOTERS)) & 1
        share = (known[1].sum() + 1) / (known.sum() + 2)
        posterior = (known[1] + share) / (known.sum(axis=0) + 1)
        known = known * (counts.sum() / max(known.sum(), 1))
        for _ in range(rounds):
            weight = np.stack([counts * (1 - posterior), counts * posterior]) + known
            self.parent = self._tree(weight)
            posterior = self._posterior(weight)
        self.posterior = posterior

    def _joint(self, weight: np.ndarray) -> np.ndarray:
        """``[class, i, j, a, b]``: share of the class with vote ``a`` of voter i and ``b`` of j."""
        both = np.stack([1 - self.votes, self.votes], axis=2).astype(float)
        total = np.einsum("cp,pia,pjb->cijab", weight, both, both) + 0.25
        return total / total.sum(axis=(3, 4), keepdims=True)

    def _tree(self, weight: np.ndarray) -> list[int]:
        """The tree of voters that keeps most of their mutual information within a class."""
        joint = self._joint(weight)
        alone = joint.sum(axis=4)[..., None] * joint.sum(axis=3)[..., None, :]
        share = weight.sum(axis=1) / max(weight.sum(), 1e-9)
        information = np.einsum("c,cijab->ij", share, joint * np.log(joint / alone))
        parent, inside = [-1] * VOTERS, [0]
        while len(inside) < VOTERS:
            outside = [v for v in range(VOTERS) if v not in inside]
            best = max(((information[i, j], -i, -j) for i in inside for j in outside))
            parent[-best[2]] = -best[1]
            inside.append(-best[2])
        return parent

    def _posterior(self, weight: np.ndarray) -> np.ndarray:
        joint = self._joint(weight)
        log = np.log(weight.sum(axis=1) + 0.5)[:, None] + np.zeros((2, len(self.votes)))
        for voter, parent in enumerate(self.parent):
            if parent < 0:
                log += np.log(joint[:, voter, voter].diagonal(axis1=1, axis2=2))[:, self.votes[:, voter]]
            else:
                table = joint[:, parent, voter]
                table = np.log(table / table.sum(axis=2, keepdims=True))
                log += table[:, self.votes[:, parent], self.votes[:, voter]]
        return sigmoid(log[1] - log[0])


def toxicity_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_rows: int = 12_000
) -> Broadcast:
    """Weights of the classifier and the lexicons, learned from ``docs`` and their ``labels`` and
    sent to every executor (see :func:`toxicity_scores`)."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    sample = training_sample(texts, known, spellings, sample_rows)

    voter_of = spark.sparkContext.broadcast(_lexicons(texts, known))

    def vote(batches):
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                votes = _votes(*feature_sets(batch.column(0).slice(lo, hi - lo), spellings), voter_of.value)
                pattern, n = np.unique(votes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pattern), pa.array(n)], ["pattern", "n"])

    counted = texts.select("text").mapInArrow(vote, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).toArrow()
    patterns, counts = counted["pattern"].to_numpy(), counted["n"].to_numpy()

    def label_votes(batches):
        labels, bounds, slots = gathered(batches)
        votes = _votes(bounds, slots, voter_of.value) if len(labels) else np.zeros(0, np.int64)
        pattern, which = np.unique(votes, return_inverse=True)
        toxic = np.bincount(which, weights=labels == 1, minlength=len(pattern))
        both = np.bincount(which, minlength=len(pattern))
        yield pa.RecordBatch.from_arrays([pa.array(pattern), pa.array(toxic), pa.array(both)], ["pattern", "toxic", "n"])

    seen = {r.pattern: (r.toxic, r.n) for r in sample.coalesce(1).mapInArrow(label_votes, "pattern long, toxic double, n long").collect()}
    share = (sum(t for t, _ in seen.values()) + 1) / (sum(n for _, n in seen.values()) + 2)
    pairs = [seen.get(pattern, (0, 0)) for pattern in patterns.tolist()]
    known = np.array([[n - t for t, n in pairs], [t for t, _ in pairs]], dtype=float)
    posterior = dict(zip(patterns.tolist(), LabelModel(patterns, counts, known).posterior.tolist())) if pairs else {}

    def fit(batches):
        labels, bounds, slots = gathered(batches)
        weights, a, b = np.zeros(KINDS * SLOTS + VOTERS + 1), 1.0, float(np.log(share / (1 - share)))
        held = np.arange(len(labels)) % 5 == 0
        if len(set(labels[~held])) == 2 and len(set(labels[held])) == 2:
            votes = _votes(bounds, slots, voter_of.value)
            soft = np.clip([posterior.get(v, share) for v in votes.tolist()], 0.01, 0.99)
            # The row's own label is one more voter, right all but once in a thousand times.
            soft = sigmoid(np.log(soft / (1 - soft)) + np.where(labels == 1, 1, -1) * np.log(999))
            bounds, slots = _seen(bounds, slots, voter_of.value)
            # A row counts for either class as far as its posterior label says.
            rows = np.repeat(np.flatnonzero(~held), 2)
            own = np.concatenate([slots[bounds[i] : bounds[i + 1]] for i in rows])
            ends = np.concatenate([[0], np.cumsum(np.diff(bounds)[rows])])
            target = np.tile([1, -1], len(rows) // 2)
            cost = 0.1 * np.where(target > 0, soft[rows], 1 - soft[rows])
            weights = fit_hinge(ends, own, np.ones(len(weights) - 1), target, cost)
            a, b = calibrate(margins(bounds, slots, weights)[held], labels[held])
        weights *= a
        weights[-1] += b
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f4").tobytes()])], ["weights"])

    weights = np.frombuffer(sample.coalesce(1).mapInArrow(fit, "weights binary").first().weights, dtype="<f4")
    return spark.sparkContext.broadcast((weights, voter_of.value))


def _scores(column: pa.Array, model: Broadcast) -> np.ndarray:
    weights, voter_of = model.value
    return sigmoid(margins(*_seen(*feature_sets(column, spellings), voter_of), weights))


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_rows: int = 12_000
) -> DataFrame:
    """``id_col, score`` for every row of ``docs``: the probability that its label is 1.

    ``labels`` has ``id_col`` and ``label_col`` (1 toxic, 0 not; other values are left out) for
    the rows to learn from. All of them count for the lexicons, and at most ``sample_rows`` are
    used to fit the classifier; the label model counts the votes on all of ``docs``. Only whole
    texts decide a score, null counting as empty. Without labels of both kinds every row gets
    the share of label 1. An empty table gives no rows.
    """
    model = toxicity_model(docs, labels, id_col, text_col, label_col, sample_rows)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch.column(1), model))], [id_col, "score"])

    texts = docs.select(F.col(id_col), F.col(text_col))
    return texts.mapInArrow(by_slices(score), f"`{id_col}` {texts.schema[0].dataType.simpleString()}, score double")


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = 12_000,
) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``threshold`` (see
    :func:`toxicity_scores`). Rows pass through one map task each; nothing is shuffled."""
    model = toxicity_model(docs, labels, id_col, text_col, label_col, sample_rows)
    text = docs.columns.index(text_col)

    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(_scores(batch.column(text), model) < threshold))

    return docs.mapInArrow(by_slices(clean, text), docs.schema)
