"""Splitting text into the units that byte-level BPE encodes one by one."""

from __future__ import annotations

import re

import regex

#: The split pattern that the byte-level vocabularies were trained with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as the pattern above sees it (Python's own ``\s`` has four more characters).
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

pieces = regex.compile(PATTERN).findall

#: Runs between white space. Each holds whole pieces and never part of one, so what is
#: known of a run seen before can be used again without splitting it.
runs = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+").findall


class Memo(dict):
    """A dictionary that computes missing values and starts afresh when full.

    The bound limits a task's memory only; results don't depend on it.
    """

    def __init__(self, compute, most: int = 300_000):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value
