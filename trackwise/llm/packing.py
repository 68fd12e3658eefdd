"""Packing of tokenised documents into training sequences of a fixed length.

A document longer than a sequence is first cut into full windows; what remains of every
document is placed by best-fit decreasing: longest piece first, each into the open window
whose free space fits it tightest. A segment tree over the free space finds that window in
a dozen steps. Every task packs the documents it reads, so nothing is shuffled, and padding
is left over only in a task's last few windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.llm.tokens import encoder

# Tokens of unplaced pieces (4 bytes each), and pieces, that a task holds before it packs them.
HELD_TOKENS = 1 << 24
HELD_PIECES = 1 << 18

PIECES = "start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Windows with free space, found by the least free space that is enough."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, space: int, change: int) -> None:
        node = space + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, window: int, space: int) -> None:
        if space:
            self.windows[space].append(window)
            self._add(space, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """A window with the least free space of at least ``length``, and that space."""
        node = length + self.leaves
        if not self.count[node]:
            # Up to the first right-hand neighbour that holds a window, then down its left side.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._add(space, -1)
        return self.windows[space].pop(), space


def best_fit(lengths: list[int], size: int) -> tuple[list[tuple[int, int]], int]:
    """``(window, offset)`` of every piece, and the number of windows used. Equal lengths are
    placed in their order."""
    spots: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    windows, used = OpenWindows(size), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = windows.take(lengths[i])
        if found is None:
            found, used = (used, size), used + 1
        window, space = found
        spots[i] = (window, size - space)
        windows.put(window, space - lengths[i])
    return spots, used


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, end_id: int = 1
) -> DataFrame:
    """One row per piece of a document: ``id_col, start, length, tokens, doc_tokens, sequence_id,
    offset``.

    ``tokenizer`` is the path of a tokenizer file that every worker can open. A document's ids
    are those of its text (null counts as empty) and then ``end_id``. ``start`` counts the
    document's ids before the piece, ``tokens`` holds the piece's ids as little-endian unsigned
    32-bit integers, and ``offset`` is its place in sequence ``sequence_id``, which its pieces
    fill from 0 without a gap up to ``size`` ids at most. Every id lies in exactly one piece.
    Rows with repeated or null ids are documents like any other; an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = np.array([end_id], dtype="<u4")
        sequence = TaskContext.get().partitionId() << 32
        held: list[tuple] = []
        waiting = 0

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces))
            types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
            ids = pa.concat_arrays(columns[0]) if len(pieces) else None
            return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns[1:], types)], [id_col, *names])

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            spots, used = best_fit([piece[2] for piece in held], size)
            for lo in range(0, len(held), 4096):
                part = zip(held[lo : lo + 4096], spots[lo : lo + 4096])
                yield rows([(*piece, sequence + window, offset) for piece, (window, offset) in part])
            sequence += used
            held.clear()

        for batch in batches:
            # A slice keeps its whole batch in memory, texts included; a copy of the ids does not.
            own_ids = batch.column(0).take(pa.array(range(len(batch)), pa.int32()))
            for i, text in enumerate(batch.column(1)):
                ids = np.concatenate([encode(text.as_py() or ""), end])
                doc, full = own_ids.slice(i, 1), []
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    if len(piece) == size:
                        full.append((doc, start, size, piece.tobytes(), len(ids), sequence, 0))
                        sequence += 1
                    else:
                        held.append((doc, start, len(piece), piece.tobytes(), len(ids)))
                        waiting += len(piece)
                if full:
                    yield rows(full)
                if waiting >= HELD_TOKENS or len(held) >= HELD_PIECES:
                    yield from placed()
                    waiting = 0
        if held:
            yield from placed()

    texts = docs.select(F.col(id_col), F.col(text_col))
    return texts.mapInArrow(pack, f"`{id_col}` {texts.schema[0].dataType.simpleString()}, {PIECES}")
