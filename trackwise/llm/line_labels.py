"""Quality rules for documents, and a line labeller that tells content from boilerplate.

Plain rules count words, symbols, repeated lines and repeated phrases. Documents that pass
them are read line by line: a linear-chain conditional random field scores what a line looks
like and what it stands next to, Viterbi decoding picks the likeliest labels of all lines
together, and a document stays when enough of its words lie in content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.llm.store import by_slices, land
from trackwise.llm.words import BLANKS, Words, mix, shingles, slices, words

LINE_ENDS = np.arange(256) == 10
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
DIGITS = (np.arange(256) >= 48) & (np.arange(256) <= 57)
CALLS = np.arange(256) == 33
STOPS = np.isin(np.arange(256), list(b".!?:;"))
#: What a line looks like: steps between the values that count as different, by feature.
STEPS = {
    "words": [2, 4, 8, 16, 32, 64],
    "letters a word": [2, 3, 4, 6, 8, 12],
    "symbols a word": [0.001, 0.1, 0.3, 1, 2],
    "capitals a character": [0.001, 0.05, 0.15, 0.5],
    "digits a character": [0.001, 0.05, 0.2, 0.5],
    "exclamation marks a word": [0.001, 0.1, 0.5],
    "share of words seen before in the line": [0.001, 0.2, 0.4, 0.6, 0.8],
    "ends with a stop": [1],
    "equals an earlier line": [1],
    "common in the corpus": [1],
}
CONTENT, BOILERPLATE = 0, 1
OFFSETS = np.cumsum([0] + [len(steps) + 1 for steps in STEPS.values()])
# Lines that one chain has at most while the labeller is fitted; longer texts give several chains.
CHAIN = 32


def _summed(marks: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(marks)])


def _seen_before(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the same hash stands earlier with the same owner."""
    order = np.lexsort([hashes, owner])
    again = np.zeros(len(order), dtype=bool)
    again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    return again


def _repeated_words(w: Words, size: int = 3) -> np.ndarray:
    """How many words of each text lie in runs of ``size`` words that the text has twice or more."""
    bounds, runs = shingles(w, size)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort([runs, owner])
    same = (runs[order[1:]] == runs[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    twice = np.zeros(len(runs), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    start = w.first[owner[at]] + at - bounds[owner[at]]
    inside = np.zeros(len(w.doc), dtype=bool)
    for k in range(size):
        inside[start + k] = True
    return np.diff(_summed(inside)[w.first])


class Lines:
    """The lines with words of some texts, and the counts that the plain rules use."""

    def __init__(self, column: pa.Array):
        w, lines = words(column, BLANKS, lower=False), words(column, LINE_ENDS, lower=False)
        text, stop = w.text, lines.start + lines.length
        begins = np.zeros(len(text), dtype=bool)
        begins[w.start] = True
        begins = _summed(begins)
        has_word = begins[stop] > begins[lines.start]
        self.doc, self.hashes = lines.doc[has_word], lines.hashes[has_word]
        self.start, self.stop = lines.start[has_word], stop[has_word]
        self.first_word, self.last_word = begins[self.start], begins[self.stop]
        self.first = np.searchsorted(self.doc, np.arange(len(column) + 1))
        self.again = _seen_before(self.doc, self.hashes)
        self.words, self.text = w, text
        self.characters = _summed(~BLANKS[text] & ((text & 0xC0) != 0x80))
        self.symbols = _summed(SYMBOLS[text])

    def counts(self) -> list[np.ndarray]:
        """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of every text."""
        ends = self.words.bounds
        return [
            np.diff(self.words.first),
            np.diff(self.characters[ends]),
            np.diff(self.symbols[ends]),
            np.diff(_summed(self.again)[self.first]),
            _repeated_words(self.words),
        ]

    def features(self, common: np.ndarray) -> np.ndarray:
        """Every line's features as row numbers of the labeller's weights."""
        n = self.last_word - self.first_word
        size = self.characters[self.stop] - self.characters[self.start]

        def share(sums: np.ndarray, of: np.ndarray) -> np.ndarray:
            return (sums[self.stop] - sums[self.start]) / np.maximum(of, 1)

        line = np.repeat(np.arange(len(n)), n)
        seen = _summed(_seen_before(line, self.words.hashes))
        last = self.words.start[self.last_word - 1] + self.words.length[self.last_word - 1] - 1
        values = [
            n,
            size / np.maximum(n, 1),
            share(self.symbols, n),
            share(_summed(UPPER[self.text]), size),
            share(_summed(DIGITS[self.text]), size),
            share(_summed(CALLS[self.text]), n),
            (seen[self.last_word] - seen[self.first_word]) / np.maximum(n, 1),
            STOPS[self.text[last]],
            self.again,
            np.isin(self.hashes, common),
        ]
        binned = [np.searchsorted(steps, value, side="right") for steps, value in zip(STEPS.values(), values)]
        return (np.stack(binned, axis=1) + OFFSETS[:-1]).astype(np.int32)


def common_lines(texts: DataFrame, share: float = 0.001, least: int = 10) -> np.ndarray:
    """Hashes of lines that follow upon many different lines: ``share`` of the number of documents,
    and at least ``least``.

    The copies of one document have their lines in one order, so they make none common. There
    are at most ``1 / share`` times as many as the mean document has lines.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                found = Lines(batch.column(0).slice(lo, hi - lo))
                before = np.concatenate([[0], found.hashes[:-1]]).astype(np.uint64)
                before[found.first[:-1][np.diff(found.first) > 0]] = 0
                both = np.unique(np.stack([found.hashes, mix(before)], axis=1), axis=0).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["line", "before"])

    distinct = texts.select("text").mapInArrow(pairs, "line long, before long").distinct()
    counted = distinct.groupBy("line").count().where(F.col("count") >= max(least, share * texts.count()))
    return np.sort(counted.select("line").toArrow()["line"].to_numpy().view(np.uint64))


def _marginals(score: np.ndarray, inside: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every line's label, and expected number of label pairs, over padded chains."""
    ahead, behind = score.copy(), np.zeros_like(score)
    for t in range(1, score.shape[1]):
        come = np.logaddexp(ahead[:, t - 1, :1] + step[0], ahead[:, t - 1, 1:] + step[1])
        ahead[:, t] = np.where(inside[:, t, None], score[:, t] + come, ahead[:, t - 1])
    for t in range(score.shape[1] - 2, -1, -1):
        after = (score + behind)[:, t + 1]
        go = np.logaddexp(step[:, 0] + after[:, :1], step[:, 1] + after[:, 1:])
        behind[:, t] = np.where(inside[:, t + 1, None], go, 0)
    total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None, None]
    single = np.exp(ahead + behind - total) * inside[:, :, None]
    both = ahead[:, :-1, :, None] + step + (score + behind)[:, 1:, None, :] - total[..., None]
    return single, np.exp(np.where(inside[:, 1:, None, None], both, -np.inf)).sum(axis=(0, 1))


def fit_chains(features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, rounds: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """``(weights, steps)`` of the labeller: a weight for each feature and label, and one for each
    pair of neighbouring labels, by gradient ascent on the likelihood of all labels."""
    weights, step = np.zeros((OFFSETS[-1], 2)), np.zeros((2, 2))
    cuts = np.concatenate([np.arange(lo, hi, CHAIN) for lo, hi in zip(bounds[:-1], bounds[1:])] or [[]]).astype(int)
    if not len(cuts):
        return weights, step
    ends = np.append(cuts[1:], bounds[-1])
    line = cuts[:, None] + np.arange(CHAIN)
    inside = line < ends[:, None]
    line = np.where(inside, line, 0)
    truth = np.eye(2)[labels]
    pairs = labels[line[:, :-1]] * 2 + labels[line[:, 1:]]
    seen_pairs = np.bincount(pairs[inside[:, 1:]], minlength=4).reshape(2, 2)
    flat = features.ravel()
    slopes = [np.zeros_like(weights), np.zeros_like(step)]
    for _ in range(rounds):
        single, both = _marginals(weights[features].sum(axis=1)[line], inside, step)
        missed = truth - single[inside]
        each = np.repeat(missed, features.shape[1], axis=0)
        gradient = np.stack([np.bincount(flat, each[:, k], minlength=len(weights)) for k in (0, 1)], axis=1)
        for value, slope, change in zip((weights, step), slopes, (gradient - weights, seen_pairs - both - step)):
            slope += change**2
            value += 0.3 * change / np.sqrt(slope + 1e-9)
    return weights, step


def viterbi(score: np.ndarray, bounds: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The likeliest labels of every text's lines; ``score`` has each line's, ``bounds`` the texts."""
    best, back = score.copy(), np.zeros(score.shape, dtype=np.int8)
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    longer = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")
    for t, n in enumerate(longer[1:], 1):
        at = bounds[order[:n]] + t
        ways = best[at - 1][:, :, None] + step
        back[at] = ways.argmax(axis=1)
        best[at] += ways.max(axis=1)
    label = best.argmax(axis=1)
    for t in range(len(longer) - 1, 0, -1):
        at = bounds[order[: longer[t]]] + t
        label[at - 1] = back[at, label[at]]
    return label


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features, labels, lengths = [np.zeros((0, len(STEPS)), np.int32)], [np.zeros(0, np.int64)], [0]
    for batch in batches:
        for poor, lines in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = lines.values.to_numpy().reshape(-1, len(STEPS))
            common = own[:, -1] == OFFSETS[-1] - 1
            features.append(own)
            labels.append(np.where(common, BOILERPLATE, BOILERPLATE if poor else CONTENT))
            lengths.append(len(own))
    weights, step = fit_chains(np.concatenate(features), np.concatenate(labels), np.cumsum(lengths))
    yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([weights.ravel(), step.ravel()]).tobytes()])], ["weights"])


def quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    least_words: int = 50,
    repeated_percent: int = 50,
    least_content: float = 0.5,
    sample_rows: int = 12_000,
) -> DataFrame:
    """Every row of ``docs`` with its counts and whether it should stay.

    Columns: ``id_col, n_words`` (between white space), ``word_chars`` (characters in words),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in runs of three that the text has twice or more),
    ``base_failed`` (fewer than ``least_words`` words, or more than ``repeated_percent`` % of
    them repeated), ``content_share`` (of words, in lines labelled content) and ``kept``:
    the base rules hold and at least ``least_content`` of the words are content.

    The labeller learns from at most ``sample_rows`` labelled documents (1 good, 0 poor; others
    are left out). Lines of poor documents, and lines common all over the corpus, are
    boilerplate to it; without labels every line is content. Whole texts count, null as an
    empty one; repeated rows are judged each; an empty table gives no rows.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(common_lines(texts))
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label"))
    known = known.where("id is not null and label in (0, 1)").orderBy(F.xxhash64("id"), "label").limit(sample_rows)

    def looks(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = Lines(batch.column(1))
        rows = pa.array((lines.first * len(STEPS)).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(rows, pa.array(lines.features(common.value).ravel()))], ["poor", "lines"]
        )

    sample = texts.join(F.broadcast(known), "id").select((F.col("label") == 0).alias("poor"), "text")
    sample = land(sample.mapInArrow(by_slices(looks), "poor boolean, lines array<int>"), "line_labels")
    fitted = np.frombuffer(sample.coalesce(1).mapInArrow(_fit, "weights binary").first().weights)
    weights, step = fitted[:-4].reshape(-1, 2), fitted[-4:].reshape(2, 2)

    def judged(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = Lines(batch.column(1))
        counts = lines.counts()
        label = viterbi(weights[lines.features(common.value)].sum(axis=1), lines.first, step)
        content = _summed(np.where(label == CONTENT, lines.last_word - lines.first_word, 0))[lines.first]
        failed = (counts[0] < least_words) | (100 * counts[4] > repeated_percent * counts[0])
        share = np.diff(content) / np.maximum(counts[0], 1)
        columns = [*counts, failed, share, ~failed & (share >= least_content)]
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names)

    names = [id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content_share", "kept"]
    types = [texts.schema[0].dataType.simpleString(), *["long"] * 5, "boolean", "double", "boolean"]
    return texts.mapInArrow(by_slices(judged), ", ".join(f"`{name}` {kind}" for name, kind in zip(names, types)))
