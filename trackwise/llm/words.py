"""Words, word hashes and feature ids of whole batches of texts, computed on their bytes.

Tasks receive texts as Arrow batches. Splitting and hashing them one Python string at a time
would dominate every job that looks at words, so these functions work on the UTF-8 buffer of
a batch with numpy: a word is a run of non-separator bytes, and its 64-bit hash is a
multilinear hash of its bytes (random multipliers per byte value and per position, so equal
words agree and different words collide with a chance near 2**-60).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes handled at a time, so that the working arrays of one slice stay small.
SLICE_BYTES = 1 << 19

_TABLE = np.random.default_rng(20240918).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SHINGLE = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _separators(*spans: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    for lo, hi in spans:
        out[lo : hi + 1] = True
    return out


# Words between blanks, and words of letters, digits and non-ASCII characters (after lower-casing).
BLANKS = _separators((0x20, 0x20), (0x09, 0x0D))
PUNCTUATION = _separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts in order: ``doc`` is a word's text, ``first`` each text's first
    word, ``start`` a word's first byte in ``text``, the bytes of all texts as they were hashed,
    and ``bounds`` each text's first byte there."""

    doc: np.ndarray
    first: np.ndarray
    length: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    running: np.ndarray
    text: np.ndarray
    bounds: np.ndarray

    def prefix(self, size: int) -> np.ndarray:
        """Hash of each word's first ``size`` bytes (of the whole word if it is shorter)."""
        n = np.minimum(self.length, size)
        return mix(self.running[self.start + n] - self.running[self.start] + np.uint64(size << 40))

    def ending(self) -> np.ndarray:
        """Hash of each word's last three bytes (fewer in a shorter word)."""
        last = self.start + self.length - 1
        value = self.text[last].astype(np.uint64)
        for back in (1, 2):
            value |= np.where(self.length > back, self.text[np.maximum(last - back, 0)], 0).astype(np.uint64) << np.uint64(8 * back)
        return mix(value + np.uint64(1 << 50))


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    column = column.fill_null(b"") if column.null_count else column
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row spans of about ``size`` bytes of text each; a longer text is a span of its own."""
    offsets, _ = _buffers(column)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, last
        row = last


def words(column: pa.Array, separators: np.ndarray = BLANKS, lower: bool = True) -> Words:
    """Words of every text of an Arrow string column, by default lower-cased (A-Z only); null
    counts as empty."""
    offsets, data = _buffers(column)
    base, end = int(offsets[0]), int(offsets[-1])
    text = _LOWER[data[base:end]] if lower else data[base:end]
    offsets = offsets - base
    inside = np.zeros(len(text) + 2, dtype=bool)
    inside[1:-1] = ~separators[text]
    # A text starts a new word even if the text before it ended inside one.
    opens = inside[1:-1] & ~inside[:-2]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[firsts] = inside[1:-1][firsts]
    closes = inside[1:-1] & ~inside[2:]
    lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    closes[lasts] = inside[1:-1][lasts]
    start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    length = stop - start
    running = np.zeros(len(text) + 1, dtype=np.uint64)
    if len(start):
        lead = int(start[0])
        position = np.arange(lead, len(text)) - np.repeat(start, np.diff(np.append(start, len(text))))
        multipliers = mix(np.arange(1, int(position.max()) + 2, dtype=np.uint64)) | np.uint64(1)
        value = _TABLE[text[lead:]] * multipliers[position]
        value[~inside[1 + lead : -1]] = 0
        np.cumsum(value, out=running[lead + 1 :])
    hashes = mix(running[stop] - running[start] + length.astype(np.uint64))
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(column)), np.diff(first))
    return Words(doc, first, length, hashes, start, running, text, offsets)


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words: ``(bounds, hashes)``, text ``i`` holding
    ``hashes[bounds[i]:bounds[i + 1]]``, repeats included.

    A text of fewer words has its whole word sequence as its one element; a text without
    words has none.
    """
    n = np.diff(w.first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(bounds[-1]) + np.repeat(w.first[:-1] - bounds[:-1], count)
    padded = np.concatenate([w.hashes, np.zeros(size, np.uint64)])
    values = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        values += padded[at + k] * _SHINGLE[k]
    for i in np.flatnonzero((n > 0) & (n < size)):
        own = w.hashes[w.first[i] : w.first[i + 1]]
        values[bounds[i]] = (own * _SHINGLE[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return bounds, mix(values)


def distinct_each(bounds: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats, with the new bounds."""
    values = values.copy()
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[lo:hi].sort()
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = values[1:] != values[:-1]
    keep[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.concatenate([[0], np.cumsum(keep)])[bounds], values[keep]
