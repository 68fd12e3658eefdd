"""Quality rules against plain counting, and the line labeller against trying all labels.
All texts are made up."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from trackwise.llm.line_labels import OFFSETS, STEPS, _marginals, fit_chains, quality_rules, viterbi

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = Counter(line for line in (text or "").split("\n") if WORD.search(line))
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(repeated), failed


def _prose(dice: random.Random) -> str:
    return "\n".join(" ".join(dice.choice("alpha beta gamma delta épsilon zeta eta theta".split()) + str(dice.choice("abcdefgh")) for _ in range(20)) + "." for _ in range(6))


def test_rules_and_labels(spark):
    dice = random.Random(1)
    good, poor = [_prose(dice) for _ in range(60)], [re.sub(r"(\w+)", r"\1$$$ ###", _prose(dice)) for _ in range(40)]
    odd = [None, "", " \n ", "a b c a b c", "same line\nsame line\n same line\n\n", "x " * 30_000, "<a>|%&\r\n" * 20, good[0], good[0]]
    mixed = [good[1] + "\n" + poor[1].split("\n")[0], good[2].split("\n")[0] + "\n" + poor[2]]
    texts = good + poor + odd + mixed
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"label": F.lit(1), "id": F.lit("x")})
    known = [(i, int(i < 60)) for i in range(0, 100, 2)] + [(1, None), (None, 1), (3, 7)]
    found = quality_rules(docs, spark.createDataFrame(known, "doc_id long, quality int"))
    rows = {r.doc_id: r for r in found.collect()}
    assert [tuple(rows[i])[1:7] for i in range(len(texts))] == [counted(text) for text in texts]
    assert all(rows[i].kept for i in range(60)) and not any(rows[i].kept for i in range(60, 100))
    # Both kinds of lines in one text are told apart.
    assert rows[len(texts) - 2].kept and 0.5 < rows[len(texts) - 2].content_share < 1
    assert not rows[len(texts) - 1].kept and 0 < rows[len(texts) - 1].content_share < 0.5
    assert not any(r.kept for r in rows.values() if r.base_failed)


def test_without_labels_and_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = spark.createDataFrame([(1, _prose(random.Random(2)))], "doc_id long, text string")
    assert quality_rules(docs, none).first().kept
    assert quality_rules(docs.limit(0), none).count() == 0


def test_decoding_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 0, 1, 7, 10])
    score, step = rng.normal(size=(10, 2)), rng.normal(size=(2, 2))
    label = viterbi(score, bounds, step)

    def value(lo, labels):
        return sum(score[lo + i, k] for i, k in enumerate(labels)) + sum(step[a, b] for a, b in zip(labels, labels[1:]))

    for lo, hi in zip(bounds[:-1], bounds[1:]):
        ways = list(itertools.product((0, 1), repeat=hi - lo))
        assert tuple(label[lo:hi]) == max(ways, key=lambda labels: value(lo, labels))
    # Probabilities of single labels and of pairs are those summed over all labellings.
    ways = list(itertools.product((0, 1), repeat=6))
    weight = np.exp([value(1, labels) for labels in ways])
    single, both = _marginals(np.pad(score[None, 1:7], ((0, 0), (0, 2), (0, 0))), np.arange(8)[None] < 6, step)
    assert np.allclose(single[0, :6, 1], (np.array(ways).T * weight).sum(axis=1) / weight.sum())
    pairs = sum(w * sum(a == 0 and b == 1 for a, b in zip(labels, labels[1:])) for w, labels in zip(weight, ways))
    assert np.isclose(both[0, 1], pairs / weight.sum())


def test_neighbours_decide_unclear_lines():
    # Lines of kinds 0 and 1 keep to themselves; kind 2 takes the label of those around it.
    rng = np.random.default_rng(1)
    labels = np.repeat(rng.integers(0, 2, 200), 10)
    kind = np.where(rng.random(2000) < 0.5, 2, labels)
    features = np.tile(OFFSETS[:-1], (2000, 1)).astype(np.int32)
    features[:, 0] += kind.astype(np.int32)
    assert features.shape[1] == len(STEPS)
    bounds = np.arange(0, 2001, 10)
    weights, step = fit_chains(features, labels, bounds)
    found = viterbi(weights[features].sum(axis=1), bounds, step)
    assert (found == labels).mean() > 0.99
