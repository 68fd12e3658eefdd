"""Sieves of 64-bit hashes: bits of one fixed size that tell of most absent hashes that they are.

A sieve takes 16 MB however many hashes it holds, so it may be sent to every executor. When
it fills up it lets more through, which costs time and never a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27


def build_sieve(hashes: DataFrame) -> np.ndarray:
    """The sieve of the one column of ``hashes``."""
    slot = F.shiftrightunsigned(hashes.columns[0], 64 - BITS) + 1
    bits = hashes.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    sieve = np.zeros((1 << BITS) // 8, dtype=np.uint8)
    for row in bits.toLocalIterator():
        sieve[(row["at"] - 1) * 4096 : row["at"] * 4096] = np.frombuffer(row["bits"], dtype=np.uint8)
    return sieve


def passes(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash (unsigned) may be in the sieve."""
    slot = hashes >> np.uint64(64 - BITS)
    return (sieve[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
