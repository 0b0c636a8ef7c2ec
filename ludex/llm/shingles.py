"""Word shingles as hash numbers, and MinHash values of them."""

from __future__ import annotations

import re
from collections.abc import Callable
from hashlib import blake2b

import numpy as np

from ludex.llm.pretokens import Memo

WORDS = 5  # words in a shingle

words = re.compile(r"\w+").findall
number_of = Memo(lambda word: int.from_bytes(blake2b(word.encode("utf-8", "replace"), digest_size=8).digest(), "little"), 100_000)


def remembered(found: list[str]) -> np.ndarray:
    """A number for each word."""
    return np.fromiter(map(number_of.__getitem__, found), np.uint64, len(found))


def shingles(text: str | None, size: int = WORDS, numbers: Callable[[list[str]], np.ndarray] = remembered) -> np.ndarray:
    """A hash for each run of ``size`` words, in order; case and punctuation don't matter.

    A shorter text has one hash, that of all its words; a text without words has none.
    ``numbers`` gives the words' own hashes.
    """
    found = words((text or "").lower())
    if not found:
        return np.empty(0, np.uint64)
    size = min(size, len(found))
    own = numbers(found)
    count = len(found) - size + 1
    out = own[:count].copy()
    for i in range(1, size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
        out += own[i : count + i]
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ out >> np.uint64(29)


def permutations(count: int) -> np.ndarray:
    """Odd factors, one for each MinHash function; the same in every process."""
    return np.random.default_rng(5).integers(0, 1 << 63, count, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)


def minima(hashes: np.ndarray, factors: np.ndarray, block: int) -> np.ndarray:
    """MinHash values of each ``block`` shingles in turn: a row for each function."""
    step = max(1, (1 << 18) // len(factors) // block) * block  # bounds memory for very long texts
    parts = [
        np.minimum.reduceat((hashes[i : i + step] * factors) >> np.uint64(32), np.arange(0, min(step, len(hashes) - i), block), axis=1)
        for i in range(0, len(hashes), step)
    ]
    return np.concatenate(parts, axis=1)


def signature(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The MinHash values of a whole text with at least one shingle."""
    return minima(hashes, factors, min(len(hashes), 1024)).min(1)
