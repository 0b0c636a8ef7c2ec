"""A Bloom filter sized by its keys, to leave rows out before a join shuffles their texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FUNCTIONS = 7
PER_KEY = 8 * FUNCTIONS  # bits for each key: an eighth are set, so one in two million others passes
#: The filter takes between 128 KB and 32 MB.  With over five million keys more rows pass
#: than need to; none is ever lost.
LEAST, MOST = 20, 28


def sieve(keys: DataFrame) -> np.ndarray:
    """The filter for the numbers in column ``key``."""
    bits = min(MOST, max(LEAST, (PER_KEY * keys.count()).bit_length()))
    slot = "(key & 4294967295L) + {} * (shiftrightunsigned(key, 32) | 1L) & {}"
    slots = keys.select(F.explode(F.array(*[F.expr(slot.format(f"{i}L", f"{(1 << bits) - 1}L")) for i in range(FUNCTIONS)])).alias("slot"))
    words = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
    marked = words.toArrow()
    out = np.zeros(1 << bits - 6, np.int64)
    out[marked["word"].to_numpy()] = marked["bits"].to_numpy()
    return out.view(np.uint8)


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter; those that are always pass."""
    keys, low = keys.view(np.uint64), np.uint64(8 * len(bits) - 1)
    first, step = keys & np.uint64(0xFFFFFFFF), keys >> np.uint64(32) | np.uint64(1)
    left = np.arange(len(keys))
    for i in range(FUNCTIONS):
        slot = first[left] + np.uint64(i) * step[left] & low
        left = left[bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0]
    found = np.zeros(len(keys), bool)
    found[left] = True
    return found
