"""Finds short test items inside long documents.

MinHash compares sets of like size only, so items are partitioned by size and documents
are cut into overlapping windows that suit each partition.  A window that holds an item
shares one of its MinHash values almost surely.  What is found so is then verified: the
share of an item's five-word shingles that the whole document holds.

Items of fewer than five words are looked for as they are: as a run of words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm import shingles as runs_of_words
from ludex.llm.shingles import WORDS, minima, permutations, signature, words
from ludex.llm.sieve import passes, sieve
from ludex.llm.tables import stored

SIMILARITY = 0.8
VALUES = 32  # MinHash values of an item or window
SHORT = 60  # size class of items of no words; those of one to four words have the next ones
TOGETHER = 256  # candidate items that are verified against a document at once


def word_hashes(found: list[str]) -> np.ndarray:
    """A hash for each word.  Most words of a crawl are rare, so hashing all at once beats remembering them."""
    return pd.util.hash_array(np.array(found, object), categorize=False)


shingles = functools.partial(runs_of_words.shingles, numbers=word_hashes)


def mixed(values: np.ndarray, size_class: int) -> np.ndarray:
    """One key for each MinHash value, telling functions (rows) and size classes apart."""
    which = (np.arange(len(values), dtype=np.uint64) + np.uint64(VALUES * size_class + 1))[:, None]
    keys = (values + (which << np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ keys >> np.uint64(32)


def run_keys(text: str | None, count: int) -> np.ndarray:
    """One key for each run of ``count`` words."""
    return mixed((shingles(text, count) >> np.uint64(32))[None], SHORT + count)[0]


def item_keys(items: DataFrame) -> DataFrame:
    """item, size class and keys of each item that holds a word."""
    factors = permutations(VALUES)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch.item, batch.text):
                count = len(words(text))
                if count >= WORDS:
                    own = np.unique(shingles(text))
                    size_class = len(own).bit_length()
                    found = mixed(signature(own, factors)[:, None], size_class)[:, 0]
                elif count:
                    size_class, found = SHORT + count, run_keys(text, count)
                else:
                    continue
                yield pd.DataFrame({"item": item, "size_class": size_class, "key": found.view(np.int64)})

    return items.select("item", "text").mapInPandas(keys, "item long, size_class int, key long")


def window_keys(own: np.ndarray, classes: list[int], factors: np.ndarray) -> Iterator[np.ndarray]:
    """Keys of a document's windows for each size class, from small to large.

    Every run of 2**size_class shingles lies in one window: two blocks of that length.
    """
    blocks, size = None, 0
    for size_class in classes:
        if blocks is None:
            blocks = minima(own, factors, 1 << size_class)
        else:
            blocks = np.minimum.reduceat(blocks, np.arange(0, blocks.shape[1], 1 << size_class - size), axis=1)
        size = size_class
        pairs = np.minimum(blocks[:, 1:], blocks[:, :-1]) if blocks.shape[1] > 1 else blocks
        yield mixed(pairs, size_class).ravel()


def find_leaks(docs: DataFrame, items: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """A row for each document and test item it contains: doc_id, item_id, containment.

    Items without any word are not looked for.  Null texts contain nothing.  Repeated
    documents each get their rows, repeated rows of an item count once.
    """
    items = items.where("text is not null").select("item_id", "text").distinct()
    items = stored(items.withColumn("item", F.xxhash64("item_id", "text")), "test_items")
    keys = stored(item_keys(items), "test_item_keys")
    classes = sorted(r[0] for r in keys.select("size_class").distinct().collect())  # at most one for each power of two
    bits, factors = sieve(keys), permutations(VALUES)

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch.text:
                own, held = shingles(text), []
                windows = window_keys(own, [c for c in classes if c < SHORT], factors) if len(own) else ()
                for key in chain(windows, (run_keys(text, c - SHORT) for c in classes if c > SHORT)):
                    held.append(key[passes(bits, key)].view(np.int64))
                found.append(np.unique(np.concatenate(held)) if held else [])
            batch["keys"] = found
            yield batch[batch["keys"].map(len) > 0]

    texts = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("doc"))
    found = stored(texts.mapInPandas(hits, "doc_id long, text string, doc long, keys array<long>"), "leak_hits")
    pairs = found.select("doc", F.explode("keys").alias("key")).distinct().join(keys, "key").select("doc", "item").distinct()
    pairs = stored(pairs, "leak_candidates")
    # A document that quotes a whole benchmark is verified in parts.
    parts = pairs.groupBy("doc").agg(F.ceil(F.count("*") / TOGETHER).alias("parts"))
    asked = pairs.join(parts, "doc").join(items, "item").groupBy("doc", F.pmod("item", "parts"))
    asked = asked.agg(F.collect_list(F.struct("item_id", F.col("text").alias("item_text"))).alias("items")).select("doc", "items")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text, candidates in zip(batch.doc, batch.text, batch["items"]):
                own, rows = functools.cache(lambda count: shingles(text, count)), []
                for item in candidates:
                    sought = np.unique(shingles(item["item_text"]))
                    rows.append((doc, item["item_id"], np.isin(sought, own(min(WORDS, len(words(item["item_text"]))))).mean()))
                yield pd.DataFrame(rows, columns=["doc", "item_id", "containment"]).astype({"item_id": "Int64"})

    distinct = found.groupBy("doc").agg(F.first("text").alias("text"))
    verified = distinct.join(asked, "doc").mapInPandas(verify, "doc long, item_id long, containment double")
    verified = verified.where(F.col("containment") >= least).groupBy("doc", "item_id").agg(F.max("containment").alias("containment"))
    return found.select("doc_id", "doc").join(stored(verified, "leaks"), "doc").select("doc_id", "item_id", "containment")


def without_leaks(docs: DataFrame, items: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The documents that contain no test item; rows and columns stay as they are."""
    leaks = stored(find_leaks(docs, items, least).select("doc_id").distinct(), "leaked")
    return docs.join(leaks, docs.doc_id.eqNullSafe(leaks.doc_id), "left_anti")
