"""Token ids of texts from a tokenizer file, encoded word by word.

The byte-pair encodings used here never join characters across the start of a blank run, so a
text's ids are those of its words, one after the other. Words repeat, and a word seen before
is taken from the worker's memory instead of being encoded again. New words take the fastest
way that gives the same ids as the ``tokenizers`` library on the whole text.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# White space as the tokenizers' patterns see it: Unicode White_Space. str.split() also takes
# the four separators from \x1c to \x1f.
_RARE = "".join(map(chr, [9, 11, 12, 13, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_SPACE = " \n" + _RARE
_SEPARATORS = "\x1c\x1d\x1e\x1f"
# A word with the one space before it; a longer run of blanks up to its last one; that one.
_SPACED = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_WORDS = re.compile(f"[^{_SPACE}]+")
# How byte-level vocabularies cut a text before pairing its bytes.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words remembered per worker (about 200 bytes each), and the longest word worth remembering.
_REMEMBERED = 1_000_000
_LONGEST = 64

_encoders: dict[str, ByteLevelEncoder | WordEncoder] = {}


# What special tokens begin with. Texts that may hold one are left to the library.
_SPECIAL = "<|"


def _whole(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the other bytes take the letters from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class _Memory(dict):
    """Words with their ids as little-endian bytes; ``find`` is asked for new ones.

    When half of the memory is full it is set aside, and only words that occur again are taken
    back from there, so words seen once make room for those that recur.
    """

    def __init__(self, find):
        self.find, self.aside = find, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.aside.get(word) or self.find(word)
        if len(word) <= _LONGEST:
            if len(self) >= _REMEMBERED // 2:
                self.aside = dict(self)
                self.clear()
            self[word] = ids
        return ids


class ByteLevelEncoder:
    """Byte-level pair encoding that keeps white space in its ids."""

    def __init__(self, tokenizer: Tokenizer, vocabulary: dict[str, int]):
        self.tokenizer = tokenizer
        byte = {letter: b for b, letter in enumerate(_byte_letters())}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items() if token[:2] != "<|"}
        self.pairs = tiktoken.Encoding("file", pat_str=_BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})
        self.pieces = _Memory(lambda piece: array("I", self.pairs.encode_ordinary(piece)).tobytes())
        # Words of plainly spaced texts, looked up without the space before them.
        self.spaced = _Memory(lambda word: self.pieces.find(" " + word))

    def encode(self, text: str) -> np.ndarray:
        if _SPECIAL in text:
            return _whole(self.tokenizer, text)
        plain = not any(map(text.__contains__, _RARE)) and " \n" not in text and "\n " not in text
        if plain and text[-1:] != " " and text[:1] != " " and "  " not in text:
            first, *rest = text.split(" ")
            found = [self.pieces[first], *map(self.spaced.__getitem__, rest)]
        else:
            found = map(self.pieces.__getitem__, _SPACED.findall(text))
        return np.frombuffer(b"".join(found), dtype="<u4")


class WordEncoder:
    """Pair encoding of normalised words; white space leaves no ids."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.letters = dict(enumerate(_byte_letters()))
        self.words = _Memory(self._word)

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return array("I", [token.id for token in self.tokenizer.model.tokenize(word.lower())]).tobytes()
        stem = word.rstrip(".,")
        if stem.isalpha() and max(stem) < "\u0250" and "\u0130" not in stem:
            # Letters of one word, then punctuation: two units, each paired on its own.
            if len(stem) < len(word):
                return self.words[stem] + self.words[word[len(stem) :]]
            if stem.lower() != stem:
                return self.words[stem.lower()]
            spelled = stem.encode().decode("latin-1").translate(self.letters)
            return array("I", [token.id for token in self.tokenizer.model.tokenize(spelled)]).tobytes()
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if _SPECIAL in text:
            return _whole(self.tokenizer, text)
        words = _WORDS.findall(text) if any(map(text.__contains__, _SEPARATORS)) else text.split()
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype="<u4")


    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Equal words of all texts are looked up once."""
        split = pc.utf8_split_whitespace(texts)
        bounds, found = split.offsets.to_numpy(), split.flatten().dictionary_encode()
        ids = [self.words[word] if word else b"" for word in found.dictionary.to_numpy(zero_copy_only=False).tolist()]
        length = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        starts = pa.array(np.concatenate([[0], np.cumsum(length)]).astype(np.int32))
        lists = pa.ListArray.from_arrays(starts, pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
        ends = np.concatenate([[0], np.cumsum(length[found.indices.to_numpy()])])
        return ends[bounds - bounds[0]], lists.take(found.indices).flatten().to_numpy()


def encoder(path: str) -> ByteLevelEncoder | WordEncoder:
    """The worker's encoder for the tokenizer file at ``path`` (a path on every worker).

    ``encode(text)`` gives the ids that the ``tokenizers`` library gives for the file with
    ``add_special_tokens=False``; text that spells a special token has that token's id.
    """
    if path not in _encoders:
        tokenizer = Tokenizer.from_file(path)
        if tokenizer.normalizer is None:
            with open(path, encoding="utf-8") as file:
                _encoders[path] = ByteLevelEncoder(tokenizer, json.load(file)["model"]["vocab"])
        else:
            _encoders[path] = WordEncoder(tokenizer)
    return _encoders[path]


def encode_texts(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``texts``, one after the other, and where each text's ids begin (one bound
    more than texts). Ids are those of :func:`encoder`; null counts as empty."""
    encode, texts = encoder(path), pc.fill_null(texts, "")
    if isinstance(encode, WordEncoder) and not pc.any(pc.match_substring_regex(texts, f"<\\||[{_SEPARATORS}]")).as_py():
        return encode.encode_all(texts)
    ids = [encode.encode(text.as_py()) for text in texts]
    return np.cumsum([0, *map(len, ids)]), np.concatenate([np.zeros(0, "<i4"), *ids]).astype("<i4")


def token_count(text: str, path: str) -> Column:
    """How many ids the texts of column ``text`` have by the tokenizer file at ``path``; null
    counts as empty."""

    def count(texts: pa.Array) -> pa.Array:
        encode = encoder(path).encode
        return pa.array([len(encode(t.as_py() or "")) for t in texts], pa.int64())

    return F.arrow_udf(count, "long")(F.col(text))
