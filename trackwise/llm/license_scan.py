"""License notices in texts, by an exact set-similarity join against templates.

A template is a short notice. A text block matches it when the block holds at least the
given share of the template's distinct words; blocks are all runs of as many words as the
template has, and a shorter text is one block. Template words are ordered by how often they occur in the whole corpus, rarest
first. A matching block must hold one of the template's first few words in that order (the
prefix), so only the surroundings of those words are looked at; texts shorter than the
matches needed are passed over (length). Licenses of one family share most of their words, so a block must also
hold, word for word, what tells its license from the others, such as the full name and the
version. What remains is verified word by word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.llm.store import by_slices
from trackwise.llm.words import PUNCTUATION, slices, words


@dataclass(frozen=True)
class Template:
    """A notice and its label. With ``percent`` 100 and ``phrase``, its words must also stand in
    order. Every phrase of ``telling`` must stand in the block as it is."""

    label: str
    text: str
    percent: int = 80
    phrase: bool = False
    telling: tuple[str, ...] = ()


# Names under which texts state their license.
PHRASES = (
    Template("mit", "under the mit license", 100, True),
    Template("apache-2", "apache license version 2", 100, True),
    Template("cc-by-nc", "cc by nc", 100, True),
)


def _gnu(label: str, name: str, version: str, date: str, before: str = "under") -> list[Template]:
    """Short notices, the standard file header, and the first lines of the license text. Without
    ``before``, a short text only speaks of the license."""
    header = f"redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, either version {version}"
    return [
        Template(label, f"licensed under the {name} version {version}", telling=(before, name, f"version {version}")),
        Template(label, f"licensed under the {name} v{version}", telling=(f"{name} v{version}",)),
        Template(label, f"{header} of the License", telling=(name, f"version {version}")),
        Template(label, f"{name} Version {version}, {date}", telling=(f"{name} version {version}", date[-4:])),
    ]


def _creative_commons(label: str, name: str) -> list[Template]:
    """Notices of all versions, and the first lines of the license texts."""
    found = []
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        found += [
            Template(label, f"licensed under a Creative Commons {name} {version} License", telling=(f"{name} {version}",)),
            Template(label, f"{label} {version}", 100, telling=(f"{label} {version}",)),
        ]
    return [
        *found,
        Template(label, f"licensed under a Creative Commons {name} 3.0 Unported License", telling=(f"{name} 3.0",)),
        Template(label, f"licensed under a Creative Commons {name} 4.0 International License", telling=(f"{name} 4.0",)),
        Template(label, f"Creative Commons Legal Code {name} 3.0 Unported Creative Commons Corporation is not a law firm", telling=(f"{name} 3.0",)),
        Template(label, f"Creative Commons {name} 4.0 International Public License", telling=(f"{name} 4.0",)),
    ]


_GPL, _LESSER, _LIBRARY = (f"GNU {kind}General Public License" for kind in ("", "Lesser ", "Library "))

# Common notices, standard file headers and the first lines of license texts, in their usual wording.
NOTICES = (
    Template("apache-2", "Licensed under the Apache License, Version 2.0", telling=("apache license", "2")),
    *_creative_commons("cc-by", "Attribution"),
    *_creative_commons("cc-by-sa", "Attribution-ShareAlike"),
    *_creative_commons("cc-by-nc", "Attribution-NonCommercial"),
    *_creative_commons("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons("cc-by-nd", "Attribution-NoDerivatives"),
    *_creative_commons("cc-by-nd", "Attribution-NoDerivs"),
    *_creative_commons("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    *_creative_commons("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivs"),
    Template("cc0", "Creative Commons Legal Code CC0 1.0 Universal", telling=("cc0 1.0 universal",)),
    *_gnu("gpl-1", _GPL, "1", "February 1989"),
    *_gnu("gpl-2", _GPL, "2", "June 1991"),
    *_gnu("gpl-3", _GPL, "3", "29 June 2007"),
    *_gnu("lgpl-2", _LIBRARY, "2", "June 1991"),
    *_gnu("lgpl-2.1", _LESSER, "2.1", "February 1999"),
    *_gnu("lgpl-3", _LESSER, "3", "29 June 2007"),
    # The GPL's own text allows combination with works "licensed under version 3 of" this one.
    *_gnu("agpl-3", "GNU Affero General Public License", "3", "19 November 2007", "under the"),
    Template(
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License",
        telling=("gnu free documentation license",),
    ),
    Template("gfdl", "GNU Free Documentation License Version 1.3, 3 November 2008", telling=("gnu free documentation license version 1.3",)),
    Template("gfdl", "GNU Free Documentation License Version 1.2, November 2002", telling=("gnu free documentation license version 1.2",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        telling=("copy of this software",),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        telling=("with or without fee is hereby granted",),
    ),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    Template("mpl-1.1", "subject to the Mozilla Public License Version 1.1", telling=("mozilla public license version 1.1",)),
    Template("mpl-1.1", "Mozilla Public License Version 1.1", 100, telling=("mozilla public license version 1.1",)),
    Template("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0", telling=("mozilla public license", "2.0")),
    Template("mpl-2", "Mozilla Public License Version 2.0", 100, telling=("mozilla public license version 2.0",)),
)


def _phrase_places(words_: np.ndarray, phrase: np.ndarray, hits: dict[int, np.ndarray]) -> np.ndarray:
    """Where ``phrase`` starts in ``words_``, in order."""
    at = hits[int(phrase[0])]
    at = at[at + len(phrase) <= len(words_)]
    for k in range(1, len(phrase)):
        at = at[words_[at + k] == phrase[k]]
    return at


class _Prepared:
    """A template's word hashes, those of its telling phrases, the corpus order of its distinct
    words, and its prefix."""

    def __init__(self, template: Template, hashes: np.ndarray, telling: list[np.ndarray], counts: dict[int, int]):
        self.template, self.hashes, self.telling = template, hashes, telling
        self.order = np.array(sorted(set(hashes.tolist()), key=lambda h: (counts.get(h, 0), h)), dtype=np.uint64)
        self.needed = -(-len(self.order) * template.percent // 100)
        self.prefix = self.order[: len(self.order) - self.needed + 1]

    def places(self, words_: np.ndarray, first: np.ndarray, doc_of: np.ndarray, hits: dict[int, np.ndarray]):
        """``(start, share)`` of every matching block in a batch of texts."""
        size = len(self.hashes)
        told = [_phrase_places(words_, phrase, hits) for phrase in self.telling]
        if not all(map(len, told)):
            return np.zeros(0, np.int64), np.zeros(0)
        at = np.concatenate([hits[h] for h in self.prefix.tolist()])
        lo, hi = first[doc_of[at]], first[doc_of[at] + 1]
        long_enough = hi - lo >= self.needed
        at, lo, hi = at[long_enough], lo[long_enough], hi[long_enough]
        starts = at[:, None] - np.arange(size)
        last = np.maximum(hi - size, lo)
        starts = np.unique(starts[(starts >= lo[:, None]) & (starts <= last[:, None])])
        stops = np.minimum(starts + size, first[doc_of[starts] + 1])
        for phrase, spots in zip(self.telling, told):
            following = np.append(spots, len(words_))[np.searchsorted(spots, starts)]
            keep = following + len(phrase) <= stops
            starts, stops = starts[keep], stops[keep]
        found, share = [np.zeros(0, np.int64)], [np.zeros(0)]
        for k in range(0, len(starts), 4096):
            part = starts[k : k + 4096]
            at = part[:, None] + np.arange(size)
            inside = at < stops[k : k + 4096, None]
            block = words_[np.minimum(at, len(words_) - 1)]
            held = sum(((block == word) & inside).any(axis=1).astype(np.int64) for word in self.order)
            keep = held >= self.needed
            if self.template.phrase:
                keep &= ((block == self.hashes) & inside).all(axis=1)
            found.append(part[keep])
            share.append(held[keep] / len(self.order))
        return np.concatenate(found), np.concatenate(share)


def license_labels(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Sequence[Template] = PHRASES,
    notices: Sequence[Template] = NOTICES,
) -> DataFrame:
    """``id_col, n_words, n_base, first_word, last_word, base_labels, labels, score`` per row.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased; null and empty
    texts have none. ``n_base`` counts the places of all ``phrases``, ``first_word`` and
    ``last_word`` are their smallest and largest start (words counted from 0, null without a
    place). ``base_labels`` lists the labels of the phrases found, and ``labels`` also those of
    the ``notices`` matched, both distinct, sorted and joined by commas. ``score`` is the largest
    share of a template found in one block, 0 without a match. Rows with repeated or null ids
    are scanned like any other; an empty table gives no rows.
    """
    templates = [*phrases, *notices]
    parts = words(pa.array([text for t in templates for text in (t.text, *t.telling)]), PUNCTUATION)
    hashes = iter([parts.hashes[lo:hi] for lo, hi in zip(parts.first[:-1], parts.first[1:])])
    vocabulary = np.unique(parts.hashes)
    # Words of the vocabulary are told by 16 bits first, which rules out nearly all others.
    likely = np.zeros(1 << 16, dtype=bool)
    likely[(vocabulary >> np.uint64(48)).astype(np.int64)] = True

    def vocabulary_places(found: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(likely[(found >> np.uint64(48)).astype(np.int64)])
        return at[np.isin(found[at], vocabulary)]

    def count(batches):
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                found = words(batch.column(0).slice(lo, hi - lo), PUNCTUATION).hashes
                own = found[vocabulary_places(found)]
                total += np.bincount(np.searchsorted(vocabulary, own), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), pa.array(total)], ["word", "n"])

    counted = docs.select(text_col).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {row.word % (1 << 64): row.n for row in counted}
    prepared = [_Prepared(t, next(hashes), [next(hashes) for _ in t.telling], counts) for t in templates]

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = words(batch.column(1), PUNCTUATION)
        at = vocabulary_places(found.hashes)
        own = found.hashes[at]
        hits = {word: at[own == np.uint64(word)] for word in vocabulary.tolist()}
        size = batch.num_rows
        n_base, score = np.zeros(size, np.int64), np.zeros(size)
        first_word, last_word = np.full(size, np.iinfo(np.int64).max), np.full(size, -1)
        base, labels = [set() for _ in range(size)], [set() for _ in range(size)]
        for item in prepared:
            starts, share = item.places(found.hashes, found.first, found.doc, hits)
            doc = found.doc[starts]
            np.maximum.at(score, doc, share)
            for row in np.unique(doc).tolist():
                labels[row].add(item.template.label)
                if item.template.phrase:
                    base[row].add(item.template.label)
            if item.template.phrase:
                place = starts - found.first[doc]
                n_base += np.bincount(doc, minlength=size)
                np.minimum.at(first_word, doc, place)
                np.maximum.at(last_word, doc, place)
        none = n_base == 0
        columns = [
            batch.column(0),
            pa.array(np.diff(found.first).astype(np.int64)),
            pa.array(n_base),
            pa.array(first_word, mask=none),
            pa.array(last_word, mask=none),
            pa.array([",".join(sorted(x)) for x in base]),
            pa.array([",".join(sorted(x)) for x in labels]),
            pa.array(score),
        ]
        return pa.RecordBatch.from_arrays(columns, [id_col, *RESULT])

    texts = docs.select(F.col(id_col), F.col(text_col))
    kinds = ", ".join(f"{name} {kind}" for name, kind in RESULT.items())
    return texts.mapInArrow(by_slices(scan), f"`{id_col}` {texts.schema[0].dataType.simpleString()}, {kinds}")


RESULT = {
    "n_words": "long",
    "n_base": "long",
    "first_word": "long",
    "last_word": "long",
    "base_labels": "string",
    "labels": "string",
    "score": "double",
}
