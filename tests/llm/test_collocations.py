"""Collocations against counting every run of words. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from trackwise.llm.collocations import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(rows: list[tuple], least: int, top: int) -> list[tuple]:
    found: dict = defaultdict(Counter)
    for language, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[language or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 4, len(words)) + 1))
    out = []
    for language, count in found.items():
        total = sum(n for phrase, n in count.items() if len(phrase) == 1)
        frequent = {phrase: n for phrase, n in count.items() if len(phrase) > 1 and n >= least}
        held = {p[i:j] for p, n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and 100 * n >= 80 * count[p[i:j]]}
        rows = []
        for p in frequent.keys() - held:
            score, k = min((2_000_000 * count[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(language, rank, p.decode(), -a, l, r, total, -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def _texts() -> list[tuple]:
    dice = random.Random(3)
    words = ["New", "york", "city", "hall", "of", "the", "ä", "\x01b", "a,b", "end.", "\n", "\t", "É"]
    rows = [(dice.choice(["en", "de", None]), " ".join(dice.choices(words, range(len(words), 0, -1), k=dice.choice([1, 3, 50])))) for _ in range(150)]
    return rows + rows[:20] + [("en", None), ("en", ""), ("fr", "once only"), ("en", "new york city hall " * 3000)]


# Fingerprints of few bits are shared by many phrases.
@pytest.mark.parametrize("bits", [64, 9])
def test_collocations_are_those_counted_by_hand(spark, bits):
    rows = _texts()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5).withColumns({"id": F.lit(1), "size": F.lit("x"), "print": F.lit(0)})
    got = collocations(docs, least=8, top=25, bits=bits)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == counted(rows, 8, 25)


def test_no_frequent_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([("en", "a b")], "lang string, text string")).count() == 0
