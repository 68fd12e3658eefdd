"""Top-k search, license notices, source mixes and classifiers.

All texts, vectors and labels are made up for these tests.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from trackwise.llm.license_scan import license_labels
from trackwise.llm.mixing import mix_sources
from trackwise.llm.quality import quality_scores
from trackwise.llm.top_k import search_block, top_k
from trackwise.llm.toxicity import drop_toxic, toxicity_scores


def test_top_k_equals_all_scores(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-90, 90, (900, 8))
    vectors[100:400] = vectors[100]  # three hundred ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (None, [1] * 8), (1001, [None] * 8), (1002, [1, 2])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in top_k(df, df.where("vec_id % 50 = 0 or vec_id = 1002")).collect())
    want = []
    for q in range(0, 900, 50):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:5]
        want += [(q, k + 1, int(i), int(score[i])) for k, i in enumerate(best)]
    assert got == want
    assert top_k(df.limit(0), df).count() == 0


def test_top_k_with_repeated_rows_and_fewer_candidates(spark):
    rows = [(1, [1, 0]), (1, [1, 0]), (2, [3, 0]), (2, [3, 0]), (3, [-5, 1]), (4, [0, 0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>").withColumn("rank", F.lit("another column"))
    got = [tuple(r) for r in top_k(df, df.where("vec_id = 1"), k=9).orderBy("rank").collect()]
    assert got == [(1, 1, 2, 3), (1, 2, 2, 3), (1, 3, 4, 0), (1, 4, 3, -5)]


def test_bounds_rule_out_products():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(9000, 64))
    vectors = np.floor(vectors / np.linalg.norm(vectors, axis=1)[:, None] * 256).astype(np.int64)
    vectors[6000:] //= 8  # too short to be found: their lists are never read
    ids = rng.permutation(9000)
    best, products = search_block(ids[:50], vectors[:50], ids, vectors, 5)
    assert products < 0.6 * 50 * vectors.size
    for i in range(50):
        score = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -score)) if j != i][:5]
        own = best.query == i
        assert best.id[own].tolist() == ids[order].tolist() and best.score[own].tolist() == score[order].tolist()


def test_license_places_and_labels(spark):
    texts = [
        None,
        "plain text under the licence",
        "Released UNDER the\nMIT License. x Under the mit-license",
        "Licensed under the Apache License, Version 2.0.",
        "cc by nc cc by nc",
        "licensed under the GNU General Public License, version 3",
        "under mit the license",
    ]
    rows = license_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows}
    assert got == {
        0: (0, 0, None, None, "", ""),
        1: (5, 0, None, None, "", ""),
        2: (10, 2, 1, 6, "mit", "mit"),
        3: (8, 1, 3, 3, "apache-2", "apache-2"),
        4: (6, 2, 0, 3, "cc-by-nc", "cc-by-nc"),
        5: (9, 0, None, None, "", "gpl-3"),
        6: (4, 0, None, None, "", ""),
    }


def _labels(spark, texts):
    rows = license_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.labels for r in sorted(rows, key=lambda r: r.doc_id)]


def test_licenses_of_one_family_are_told_apart(spark):
    texts = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License. To view": "cc-by",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License. To view": "cc-by-nc",
        "licensed under the GNU Lesser General Public License version 3 or later": "lgpl-3",
        "licensed under the GNU General Public License version 3 or later": "gpl-3",
        "It is subject to the terms of the Mozilla Public License, v. 2.0. If a copy": "mpl-2",
    }
    assert _labels(spark, texts) == list(texts.values())
    others = {
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License. To view": "cc-by-sa",
        "licensed under the GNU General Public License version 2 or later": "gpl-2",
        "It is subject to the terms of the Mozilla Public License, v. 1.1. If a copy": "",
        "free of charge, to any person or organization obtaining a copy of the software. Permission is hereby granted, free of charge, "
        "to any person or organization obtaining a copy of the software": "",
    }
    assert _labels(spark, others) == list(others.values())


def test_texts_shorter_than_a_notice(spark):
    texts = {
        "Licensed under GNU General Public License version 3": "gpl-3",
        "under GNU General Public License": "",
        "version 3": "",
        "the MIT License": "",
        "Licensed under Apache License, Version 2.0": "apache-2",
    }
    assert _labels(spark, texts) == list(texts.values())


def test_standard_headers_and_first_lines_of_licenses(spark):
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    commons = 'terms and conditions of this Creative Commons {} 4.0 International Public License ("Public License").'
    legal = "Creative Commons Legal Code\n\n{} 3.0 Unported\n\n    CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE"
    texts = {
        header.format("General Public License", "2"): "gpl-2",
        header.format("General Public License", "3"): "gpl-3",
        header.format("Library General Public License", "2"): "lgpl-2",
        header.format("Lesser General Public License", "2.1"): "lgpl-2.1",
        header.format("Lesser General Public License", "3"): "lgpl-3",
        header.format("Affero General Public License", "3"): "agpl-3",
        "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991": "gpl-2",
        "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": "gpl-3",
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999": "lgpl-2.1",
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": "lgpl-3",
        "GNU AFFERO GENERAL PUBLIC LICENSE\n Version 3, 19 November 2007": "agpl-3",
        "GNU Free Documentation License\n Version 1.3, 3 November 2008": "gfdl",
        "Mozilla Public License Version 2.0\n=====": "mpl-2",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal": "cc0",
        commons.format("Attribution"): "cc-by",
        commons.format("Attribution-ShareAlike"): "cc-by-sa",
        commons.format("Attribution-NonCommercial-NoDerivatives"): "cc-by-nc-nd",
        legal.format("Attribution-ShareAlike"): "cc-by-sa",
        legal.format("Attribution-NonCommercial"): "cc-by-nc",
        # Mentions, as in the texts of other licenses.
        "either the GNU General Public License, Version 2.0, the GNU Lesser General Public License, Version 2.1, the GNU Affero "
        "General Public License, Version 3.0, or any later versions of those licenses.": "",
        "with a work licensed under version 3 of the GNU Affero General Public License into a single combined work": "",
    }
    assert _labels(spark, texts) == list(texts.values())


def test_budget_moves_to_siblings_first(spark):
    rows = [(i, "a", "x", 10) for i in range(10)] + [(100 + i, "a", "y", 10) for i in range(1000)] + [(2000 + i, "b", None, 10) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, top string, low string, size long")
    weights = spark.createDataFrame([('["a"]', 1.0), ('["b"]', 1.0), ('["a","x"]', 1.0), ('["a","y"]', 1.0)], "path string, weight double")
    mix = mix_sources(docs, ["top", "low"], F.col("size"), share=0.5, weights=weights, max_epochs=2).cache()
    used = {(r.top, r.low): r.n for r in mix.groupBy("top", "low").agg(F.sum("mix_tokens").alias("n")).collect()}
    # Of 10,050 tokens each side gets half; x can fill 200 and y takes over the rest.
    assert used == {("a", "x"): 200, ("a", "y"): 4820, ("b", None): 5020}
    assert mix.where("low = 'x'").groupBy("doc_id").count().where("count != 2").count() == 0
    assert mix_sources(docs.limit(0), ["top", "low"], F.col("size")).count() == 0


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(1600):
        text, bad, rude = rng.choices(words, k=rng.randint(5, 60)), rng.random() < 0.3, rng.random() < 0.2
        text = [w + "%%%" for w in text] if bad else text
        if rude:
            text.insert(rng.randrange(len(text)), rng.choice(["grumblefart", "grumblewort", "snotnose"]))
        rows.append((i, " ".join(text), int(not bad), int(rude)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    known, held = docs.where("doc_id % 4 != 2"), docs.where("doc_id % 4 = 2")
    for scores, label, threshold in ((quality_scores, "quality", 0.7), (toxicity_scores, "toxic", 0.3)):
        found = scores(docs.drop("quality", "toxic"), known).join(held, "doc_id").select("score", label).collect()
        right = [(r.score >= threshold) == (r[label] == 1) for r in found]
        assert len(right) == held.count() and sum(right) / len(right) > 0.97
    clean = drop_toxic(docs, known)
    assert clean.columns == docs.columns and clean.where("toxic = 1").count() < 10
    # Without labels of both kinds there is nothing to learn: one score for every row.
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "a")], "doc_id long, text string")
    for scores in (quality_scores, toxicity_scores):
        assert {r.score for r in scores(odd, known.limit(0)).collect()} == {0.5}
        assert scores(odd.limit(0), known).count() == 0


def test_toxic_words_of_a_rare_language(spark):
    rng = random.Random(5)
    rows = []
    for i in range(4000):
        # One text in forty is in the rare language, whose rude words are its own.
        rare, rude = i % 40 == 0, rng.random() < 0.2 or i % 80 == 0
        text = [f"{'q' if rare else 'w'}{rng.randrange(300)}" for _ in range(rng.randint(5, 60))]
        if rude:
            text.insert(rng.randrange(len(text)), "xoqquack" if rare else rng.choice(["grumblefart", "grumblewort", "snotnose"]))
        rows.append((i, " ".join(text), int(rude)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held = F.col("doc_id") % 3 == 2
    scores = toxicity_scores(docs.drop("toxic"), docs.where(~held), sample_rows=200)
    found = scores.join(docs.where(held & (F.col("doc_id") % 40 == 0)), "doc_id").collect()
    assert {r.toxic for r in found} == {0, 1}
    assert [r.doc_id for r in found if (r.score >= 0.3) != (r.toxic == 1)] == []
