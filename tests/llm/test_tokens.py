"""Token ids, packing and token files against the tokenizer library on whole texts.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import mixed
from trackwise.llm.jobs import DOCUMENTS, source_mix
from trackwise.llm.mixing import mix_sources
from trackwise.llm.packing import best_fit, pack_documents
from trackwise.llm.token_files import token_spans, write_token_files
from trackwise.llm.tokens import encode_texts, encoder

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")


def _path(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def _ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    letters = "  \n\tab1.,'sÉé́Σ\x85\x1c　<|ſẞİǅŉ日"
    odd = ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(300)]
    return [None, "", " ", "<|endoftext|>", "some <|endoftext|> text<|startoftext|>", "<|ENDOFTEXT|>", "It's  Don't.", "word " * 5000, "x" * 9000, *odd]


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_those_of_whole_texts(texts, name):
    path = _path(name)
    own, whole = encoder(path).encode, _ids(path)
    assert [t for t in texts if own(t or "").tolist() != whole(t)] == []


@pytest.mark.parametrize("name", FILES)
def test_ids_of_many_texts_at_once(texts, name):
    path = _path(name)
    whole = _ids(path)
    spaces = [f"{c}a{c}{c}word{c}" for c in map(chr, range(0x3100)) if c.isspace() or not c.isprintable()]
    plain = [t for t in texts + spaces if not set(t or "") & set("<\x1c\x1d\x1e\x1f")]
    for some in (plain, texts, ["", None], []):
        # A slice of a longer column, as tasks see them.
        bounds, ids = encode_texts(pa.array(["before", *some], pa.string()).slice(1), path)
        got = [ids[lo:hi].tolist() for lo, hi in zip(bounds[:-1], bounds[1:])]
        assert [t for t, own in zip(some, got, strict=True) if own != whole(t)] == []


def test_source_mix_counts_token_ids(spark, texts, tmp_path):
    ids = _ids(_path("byte_bpe_50k.json"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.tokens for r in source_mix(spark, str(tmp_path)).collect()}
    # Texts with a bar between blanks count as tables, a small source whose lift costs the others a few texts.
    assert len(got) > 0.9 * len(texts)
    assert got == {i: len(ids(texts[i])) for i in got}


def test_corpus_mix_uses_every_document(spark):
    _path("byte_bpe_50k.json")
    rows = [(i, f"text number {i}", "en" if i % 20 else "de", "web", 20) for i in range(400)]
    used = mixed(spark, spark.createDataFrame(rows, DOCUMENTS), "").groupBy("doc_id", "lang").count().collect()
    assert {r.doc_id for r in used} == set(range(400))
    times = {lang: sum(r["count"] for r in used if r.lang == lang) for lang in ("en", "de")}
    assert times["de"] / 20 > times["en"] / 380 and max(r["count"] for r in used) <= 4


def test_corpus_mix_shares_out_the_whole_corpus(spark):
    _path("byte_bpe_50k.json")
    rows = [(i, f"text number {i}", "en" if i % 20 else "de", "web", 20) for i in range(400)]
    # Each document once, and a mix of the corpus's own size but for what no whole document fits.
    assert 795 <= mixed(spark, spark.createDataFrame(rows, DOCUMENTS), "").count() <= 805


def test_mixes_return_every_column_unchanged(spark):
    _path("byte_bpe_50k.json")
    names = ["id", "last", "cut", "epochs", "domain", "n_tokens", "text_hash", "budget"]
    rows = [(i, f"text number {i}", "en", "web", 20) for i in range(50)]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    given = set(map(tuple, docs.collect()))
    got = mixed(spark, docs, "")
    assert got.columns == docs.columns and set(map(tuple, got.collect())) == given
    mix = mix_sources(docs, ["lang", "domain"], F.lit(1), max_epochs=1)
    assert mix.columns == [*docs.columns, "mix_epoch", "mix_tokens"] and {tuple(r)[:-2] for r in mix.collect()} == given


def test_the_mix_takes_rows_in_order_of_their_hash(spark):
    # One leaf, a budget of one epoch and a half, every row of one token: half of the rows come twice.
    docs = spark.range(101).selectExpr("id AS doc_id", "'en' AS lang")
    mix = mix_sources(docs, ["lang"], F.lit(1), share=1.5, max_epochs=2).groupBy("doc_id").count()
    twice = {r.doc_id for r in mix.where("count = 2").collect()}
    place = docs.select("doc_id", F.xxhash64(F.lit(0), F.lit(1).cast("long"), "doc_id", F.xxhash64("doc_id", "lang")).alias("hash")).collect()
    order = [r.doc_id for r in sorted(place, key=lambda r: r["hash"] % 2**64)]
    assert mix.count() == 101 and twice == set(order[:50])


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(2)
    lengths = [rng.randint(1, 63) for _ in range(500)]
    spots, used = best_fit(lengths, 64)
    free, want = [], [None] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [f for f in free if f >= lengths[i]]
        space = min(fits) if fits else 64
        if fits:
            free.remove(space)
        want[i] = 64 - space
        free.append(space - lengths[i])
    assert [offset for _, offset in spots] == want and used == len(free)


def test_packing_keeps_every_id_once(spark, texts):
    path = _path(FILES[0])
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    whole, pieces, windows = _ids(path), defaultdict(dict), defaultdict(list)
    for r in pack_documents(docs, path, size=256).collect():
        pieces[r.doc_id][r.start] = np.frombuffer(r.tokens, "<u4").tolist()
        windows[r.sequence_id].append((r.offset, r.length))
        assert r.doc_tokens == len(whole(texts[r.doc_id])) + 1
    for i, text in enumerate(texts):
        assert sum((part for _, part in sorted(pieces[i].items())), []) == [*whole(text), 1]
    for own in windows.values():
        ends = [0, *np.cumsum([n for _, n in sorted(own)])]
        assert [o for o, _ in sorted(own)] == ends[:-1] and ends[-1] <= 256
    assert pack_documents(docs.limit(0), path).count() == 0


def test_many_short_documents_are_not_held_at_once(spark, monkeypatch):
    monkeypatch.setattr("trackwise.llm.packing.HELD_PIECES", 100)
    docs = spark.range(1000).selectExpr("id AS doc_id", "'' AS text").coalesce(1)
    pieces = pack_documents(docs, _path(FILES[0]), size=64).toPandas()
    assert sorted(pieces.doc_id) == list(range(1000)) and (pieces.length == 1).all()
    # Each hundred fills one window of 64 and starts another.
    assert pieces.groupby("sequence_id").size().tolist() == [64, 36] * 10


def test_token_files_round_trip(spark, texts, tmp_path):
    path = _path(FILES[1])
    rows = [(i, t) for i, t in enumerate(texts)]
    random.Random(4).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "ids"), path)
    want, start, whole = {}, 0, _ids(path)
    for i, text in enumerate(texts):
        ids = [*whole(text), 1]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in token_spans(spark, str(tmp_path / "ids")).collect()} == want
    write_token_files(docs.limit(0), str(tmp_path / "none"), path)
    assert token_spans(spark, str(tmp_path / "none")).count() == 0
