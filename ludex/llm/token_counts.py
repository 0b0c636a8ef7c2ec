"""Exact token counts at every prefix of a text, without encoding any prefix.

Byte-level BPE has a property that makes this a dynamic program: two neighbouring tokens
stand in the encoding of a text exactly if they are the encoding of their own two strings
joined.  So the last token of each prefix follows from the last tokens of shorter
prefixes, and the count at a prefix is the count before its last token plus one.  With the
counts stored, truncation points and budgets are array lookups.
"""

from __future__ import annotations

import functools
import json
import os
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.pretokens import SPACE, Memo, pieces, runs

VOCABULARY = "byte_bpe_50k.json"
NEVER = 1 << 62


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file.

    Bytes that print as themselves in Latin-1 keep their letter; the others take the
    letters from U+0100 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Counts tokens of text prefixes by the vocabulary file of a byte-level BPE tokenizer."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank = {(raw(a), raw(b)): i for i, (a, b) in enumerate(merges)}
        self.parts = {a + b: (a, b, i) for (a, b), i in self.rank.items()}
        self.strings = [*(bytes([b]) for b in range(256)), *self.parts]
        self.ids = {token: i for i, token in enumerate(self.strings)}
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.fits = Memo(self._fits)
        self.in_piece = Memo(lambda piece: self._counts(piece.encode("utf-8", "replace"))[-1])
        self.in_run = Memo(lambda run: sum(map(self.in_piece.__getitem__, pieces(run))))

    def _fits(self, pair: int) -> bool:
        """Whether two tokens, given as one number, stay apart when BPE encodes their joined strings.

        Undoes merges beside the border, the latest first.  The two parts that meet there
        at any time must not merge before one of them is merged with its other neighbour.
        """
        a, b = self.strings[pair >> 32], self.strings[pair & 0xFFFFFFFF]
        a_until = b_until = NEVER
        while True:
            joined = self.rank.get((a, b), NEVER)
            if joined < a_until and joined <= b_until and joined < NEVER:
                return False
            a_made, b_made = (self.parts[x][2] if x in self.parts else -1 for x in (a, b))
            if a_made < 0 and b_made < 0:
                return True
            if a_made >= b_made:
                a, a_until = self.parts[a][1], a_made
            else:
                b, b_until = self.parts[b][0], b_made

    def _counts(self, data: bytes) -> list[int]:
        """Tokens of data[:i] for each i from 0 on; data is one piece."""
        id_of, fits = self.ids.get, self.fits
        last, counts = [0], [0]
        for end in range(1, len(data) + 1):
            start = end - 1
            while (token := id_of(data[start:end])) is None or start and not fits[last[start] << 32 | token]:
                start -= 1  # exactly one start gives the last token of this prefix
            last.append(token)
            counts.append(counts[start] + 1)
        return counts

    def total(self, text: str | None) -> int:
        """Tokens of the whole text; special tokens' strings count as one token each."""
        if not text:
            return 0
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) // 2 + sum(sum(map(self.in_run.__getitem__, runs(p))) for p in parts[::2])
        return sum(map(self.in_run.__getitem__, runs(text)))

    def every_prefix(self, text: str | None) -> list[int]:
        """Tokens of text[:i] for each i from 0 to the text's length."""
        out, parts = [0], self.special.split(text or "") if self.special else [text or ""]
        for k in range(0, len(parts), 2):
            # Until it is complete, a special token's string is ordinary text after the part before it.
            special = parts[k + 1] if k + 1 < len(parts) else ""
            out += self._plain(parts[k] + special[:-1], out[-1])
            if special:
                out.append(out[-len(special)] + 1)
        return out

    def _plain(self, text: str, before: int) -> list[int]:
        out, at = [], before
        for blank, word in re.findall(f"([{SPACE}]+)|([^{SPACE}]+)", text):
            if blank:
                # A prefix that ends in white space has all of that white space in one piece.
                out += [at + n for n in self._by_letter(blank)]
                held = blank
                continue
            lead = ""
            if out and held:
                lead = " " if held[-1] == " " else ""
                at += sum(map(self.in_piece.__getitem__, pieces(held + "x")[:-1])) if held != " " else 0
            for piece in pieces(lead + word):
                counts = [self.in_piece["'"], 2 * self.in_piece["'"]][: len(piece) - 1] + [1] if self._short(piece) else self._by_letter(piece)
                out += [at + n for n in counts[len(lead) :]]
                at, lead = at + counts[-1], ""
            held = ""
        return out

    @staticmethod
    def _short(piece: str) -> bool:
        """Whether the piece is a shortened word like 're, whose beginnings are two pieces."""
        return len(piece) > 1 and piece[0] == "'" and piece[1].isalpha()

    def _by_letter(self, piece: str) -> list[int]:
        counts, at, out = self._counts(piece.encode("utf-8", "replace")), 0, []
        for letter in piece:
            at += len(letter.encode("utf-8", "replace"))
            out.append(counts[at])
        return out


@functools.lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """The counter for a vocabulary file, loaded once in each Python process."""
    return PrefixCounter(path)


def token_total(text: Column, path: str | None = None) -> Column:
    """Number of tokens of a whole text: the count at its longest prefix (null: 0)."""
    path = path or vocabulary_path(VOCABULARY)

    @F.pandas_udf("long")
    def total(texts: pd.Series) -> pd.Series:
        return texts.map(counter(path).total).astype("int64")

    return total(F.coalesce(text, F.lit("")))


def prefix_counts(text: Column, path: str | None = None) -> Column:
    """array<int>: at index i the number of tokens of the text's first i characters (null: [0])."""
    path = path or vocabulary_path(VOCABULARY)

    @F.pandas_udf("array<int>")
    def every(texts: pd.Series) -> pd.Series:
        return texts.map(counter(path).every_prefix)

    return every(F.coalesce(text, F.lit("")))


def tokens_before(counts: Column, length: Column) -> Column:
    """Tokens of the first ``length`` characters, from stored prefix counts; null beyond the text."""
    return F.get(counts, length)


def longest_within(counts: Column, budget: int) -> Column:
    """Length of the longest prefix of at most ``budget`` tokens, from stored prefix counts."""
    return F.array_max(F.transform(counts, lambda n, i: F.when(n <= budget, i)))


def count_tokens(docs: DataFrame, limit: int, path: str | None = None) -> DataFrame:
    """One row per document: doc_id, UTF-8 bytes, tokens, and whether they exceed ``limit``.

    Null texts count as empty.  Repeated rows stay repeated; other columns are left out.
    """
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_total(F.col("text"), path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
