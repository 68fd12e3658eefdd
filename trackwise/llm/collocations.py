"""Collocations: phrases whose words stand together far more often than apart.

Every run of words gets a Rabin-Karp fingerprint from prefix polynomials over its text's word
hashes, so runs of all lengths cost one subtraction each. Only fingerprints are shuffled, each
with its count and a pointer to one document that holds it. A phrase can only be frequent if
its parts are, so longer runs are looked up in a sieve of the shorter ones first. The frequent
phrases are then read from the documents pointed at. Fingerprints that several phrases share
are told by a second polynomial, and those phrases are counted by their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackwise.llm.sieve import build_sieve, passes
from trackwise.llm.store import land
from trackwise.llm.words import mix, slices, words

BREAKS = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])
SEPARATORS = BREAKS | np.isin(np.arange(256), list(b" \t"))
# Bases of the two polynomials; odd numbers, so that their powers can be divided by.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
# Bytes of text whose phrases are summed up before they are shuffled.
SUMMED_BYTES = 1 << 21
FOUND = "print long, n long, check long, id long"


class Phrases:
    """All runs of words between punctuation in some texts, told apart by language.

    The run of no words stands for every word of its language, so its count is their number.
    """

    def __init__(self, languages: pa.Array, texts: pa.Array, bits: int):
        self.words = w = words(texts, SEPARATORS)
        self.piece = np.cumsum(BREAKS[w.text])[w.start] + w.doc if len(w.start) else w.start
        codes = languages.dictionary_encode()
        hashed = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in codes.dictionary.to_pylist()]
        self.language = np.array(hashed, dtype=np.uint64)[codes.indices.to_numpy()][w.doc]
        self.shift = np.uint64(64 - bits)
        self.prefix = []
        for base in BASES:
            power, inverse = (np.full(len(w.doc) + 1, factor, dtype=np.uint64) for factor in (base, pow(base, -1, 1 << 64)))
            power[0] = inverse[0] = 1
            power, inverse = np.cumprod(power), np.cumprod(inverse)
            self.prefix.append((np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.hashes * power[:-1])]), inverse))

    def starts(self, size: int) -> np.ndarray:
        """First words of all runs of ``size`` words."""
        if size == 0 or len(self.piece) < size:
            return np.arange(0 if size else len(self.piece))
        return np.flatnonzero(self.piece[size - 1 :] == self.piece[: len(self.piece) - size + 1])

    def prints(self, start: np.ndarray, size: int, which: int = 0) -> np.ndarray:
        total, inverse = self.prefix[which]
        value = mix((total[start + size] - total[start]) * inverse[start] + self.language[start] + np.uint64(size))
        return value if which else value >> self.shift << self.shift

    def text(self, start: int, size: int) -> str:
        w = self.words
        return " ".join(w.text[w.start[i] : w.start[i] + w.length[i]].tobytes().decode() for i in range(start, start + size))


def _batches(work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(2), SUMMED_BYTES):
                yield work(batch.slice(lo, hi - lo))

    return run


def _frequent(texts: DataFrame, sizes: tuple[int, ...], least: int, bits: int, below: tuple[int, DataFrame] | None = None) -> DataFrame:
    """``print, n, id, low, high`` of every fingerprint of ``sizes`` words found ``least`` times;
    ``below`` has a smaller size, whose runs must be frequent too, and its fingerprints."""
    parts = below[0] if below else 0
    sieve = texts.sparkSession.sparkContext.broadcast(build_sieve(below[1].select("print"))) if below else None

    def found(batch: pa.RecordBatch) -> pa.RecordBatch:
        phrases = Phrases(batch.column(1), batch.column(2), bits)
        keys, checks, docs = [], [], []
        likely = np.zeros(len(phrases.piece) + 1, dtype=bool)
        if parts:
            at = phrases.starts(parts)
            likely[at] = passes(sieve.value, phrases.prints(at, parts))
        for size in sizes:
            start = phrases.starts(size)
            if parts:
                start = start[np.logical_and.reduce([likely[start + k] for k in range(size - parts + 1)])]
            keys.append(phrases.prints(start, size))
            checks.append(phrases.prints(start, size, 1))
            docs.append(phrases.words.doc[start])
        key, check, doc = map(np.concatenate, (keys, checks, docs))
        order = np.argsort(key, kind="stable")
        key, check = key[order], check[order]
        new = np.ones(len(key), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
        first = np.flatnonzero(new)
        ids = batch.column(0).to_numpy()[doc[order[first]]]
        columns = [key[first].view(np.int64), np.diff(np.append(first, len(key))), check[first].view(np.int64), ids]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["print", "n", "check", "id"])

    groups = texts.mapInArrow(_batches(found), FOUND).groupBy("print")
    counted = groups.agg(F.sum("n").alias("n"), F.min("id").alias("id"), F.min("check").alias("low"), F.max("check").alias("high"))
    return land(counted.where(F.col("n") >= least), "collocations")


def _spelled(texts: DataFrame, wanted: Callable, longest: int, bits: int) -> DataFrame:
    """``print, check, lang, size, phrase, n`` for the runs in ``texts`` that ``wanted`` names by batch and row."""

    def spell(batch: pa.RecordBatch) -> pa.RecordBatch:
        phrases, rows = Phrases(batch.column(1), batch.column(2), bits), {}
        prints = wanted(batch)
        for size in range(longest + 1):
            start = phrases.starts(size)
            own = phrases.prints(start, size)
            hit = np.isin(own, prints)
            start, own = start[hit], own[hit].view(np.int64)
            checks, first, times = np.unique(phrases.prints(start, size, 1), return_index=True, return_counts=True)
            for i, key, check, n in zip(start[first].tolist(), own[first].tolist(), checks.view(np.int64).tolist(), times.tolist()):
                rows[key, check, batch.column(1)[int(phrases.words.doc[i])].as_py(), size, phrases.text(i, size)] = n
        columns = [*zip(*rows)] or [()] * 5
        types = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.string()]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns, types), pa.array(list(rows.values()), pa.int64())], ["print", "check", "lang", "size", "phrase", "n"])

    return texts.mapInArrow(_batches(spell), "print long, check long, lang string, size int, phrase string, n long")


def frequent_phrases(
    docs: DataFrame, longest: int = 4, least: int = 30, text_col: str = "text", language_col: str = "lang", bits: int = 64
) -> DataFrame:
    """``lang, size, phrase, n`` of every phrase of up to ``longest`` words found ``least`` times in
    a language. Size 0 counts all words of the language. ``bits`` is the length of fingerprints."""
    language = F.coalesce(F.col(f"`{language_col}`").cast("string"), F.lit("und"))
    texts = docs.select(F.monotonically_increasing_id().alias("id"), language.alias("lang"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    texts = land(texts, "collocations")
    single = _frequent(texts, (0, 1), least, bits)
    double = _frequent(texts, (2,), least, bits, (1, single))
    longer = _frequent(texts, tuple(range(3, longest + 1)), least, bits, (2, double)) if longest > 2 else double.limit(0)
    counted = single.unionAll(double).unionAll(longer)

    # One document shows how a fingerprint's phrase is spelled, if it stands for one phrase only.
    alone = counted.where("low = high")
    pointed = texts.join(alone.groupBy("id").agg(F.collect_set("print").alias("prints")), "id").select("id", "lang", "text", "prints")
    spelled = _spelled(pointed, lambda batch: batch.column(3).flatten().to_numpy().view(np.uint64), longest, bits)
    spelled = spelled.groupBy("print", F.col("check").alias("low")).agg(*[F.min(name).alias(name) for name in ("lang", "size", "phrase")])
    named = alone.join(spelled, ["print", "low"])
    named = named.select("lang", "size", "phrase", "n")
    # Shared fingerprints: a handful in any corpus, since 64 bits tell billions of phrases apart.
    shared = np.array([row[0] for row in counted.where("low <> high").select("print").collect()], dtype=np.int64).view(np.uint64)
    if len(shared):
        again = _spelled(texts, lambda batch: shared, longest, bits).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
        named = named.unionAll(again.where(F.col("n") >= least)).distinct()
    return land(named, "collocations")


def collocations(
    docs: DataFrame,
    longest: int = 4,
    least: int = 30,
    covered_percent: int = 80,
    top: int = 2000,
    text_col: str = "text",
    language_col: str = "lang",
    bits: int = 64,
) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; phrases have 2 to
    ``longest`` words of one piece and occur at least ``least`` times in the language. ``a``
    counts the phrase, ``l`` and ``r`` its two parts and ``n`` the language's words; ``score`` is
    2,000,000 a / (l + r), cut to a whole number, at the cut that gives the least (the first of
    equal ones). A phrase goes if a longer one that holds it occurs ``covered_percent`` % as
    often. Equal scores rank by ``a``, then by phrase.

    Null languages are ``und``, null texts are empty, repeated rows count each, and tables
    without frequent phrases give no rows.
    """
    known = frequent_phrases(docs, longest, least, text_col, language_col, bits)
    parts = F.split("phrase", " ")

    def joined(first, size):
        return F.array_join(F.slice(parts, first, size), " ")

    phrases = known.where("size >= 2").withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"head": joined(F.lit(1), F.col("k")), "tail": joined(F.col("k") + 1, F.col("size") - F.col("k"))})
    count = known.where("size > 0").select("lang", "phrase", "n")
    cuts = cuts.join(count.toDF("lang", "head", "l"), ["lang", "head"]).join(count.toDF("lang", "tail", "r"), ["lang", "tail"])
    # Counts may be large: their products need more than 64 bits.
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part_size")
    inside = phrases.where("size > 2").select("lang", "phrase", "size", "a", inner)
    inside = inside.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part_size") + 1)).alias("first"))
    holders = inside.groupBy("lang", joined(F.col("first"), F.col("part_size")).alias("phrase")).agg(F.max("a").alias("held"))
    covered = F.col("held").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * covered_percent
    kept = scored.join(holders, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(known.where("size = 0").select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
