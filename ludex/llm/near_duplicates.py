"""Jaccard join of documents on five-word shingles with a MinHash LSH forest.

Each tree orders the documents by a long MinHash signature of its own, like a sorted
prefix trie.  A document's candidates are its neighbour in that order and the first
document on each prefix that it shares, from the whole signature down to the length at
which all trees together reach the target recall.  No document stops at a longer prefix
because it has candidates already: it may have links beyond them.  Candidates whose
sketches agree are linked, and within each linked group every pair of texts is then
verified on its exact shingle sets.

Equal texts are one node from the start.  Groups can be large, so pairs are counted where
they are verified and never written out: a document gets its number of links and its class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.components import components
from ludex.llm.shingles import permutations, shingles, signature
from ludex.llm.sieve import passes, sieve
from ludex.llm.tables import stored

SIMILARITY = 0.8
RECALL = 0.999
TREES = 20
DEPTH = 8  # MinHash values in a tree's signature
SKETCH = 2  # 64-bit numbers that hold one bit of each MinHash value
SLACK = 0.2  # by which a sketch may understate the similarity: over three standard errors
BLOCK = 1_000  # texts that are compared with each other at once


def prefix_length(similarity: float, recall: float = RECALL) -> int:
    """The longest prefix on which some tree matches similar pairs with the wanted recall."""
    fits = [d for d in range(1, DEPTH + 1) if 1 - (1 - similarity**d) ** TREES >= recall]
    return max(fits, default=1)


def longer_prefixes(length: int) -> list[int]:
    """For each prefix longer than ``length``, the lowest bit of ``rest`` that belongs to it."""
    more = DEPTH - length
    return [63 // more * i for i in reversed(range(more))]


def text_node(text: Column) -> Column:
    """The number that stands for a text in the graph; null is an empty text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def signatures(texts: DataFrame, length: int) -> DataFrame:
    """A row for each text and tree: node, tree, prefix, rest of the signature, sketch."""
    factors = permutations(TREES * DEPTH)
    weights = permutations(length).ravel()
    lowest = longer_prefixes(length)
    mask = np.uint64((1 << 63 // max(1, len(lowest))) - 1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, rows = [], []
            for node, text in zip(batch.node, batch.text):
                own = shingles(text)
                if len(own):
                    nodes.append(node)
                    rows.append(signature(own, factors))
            if not rows:
                continue
            values = np.stack(rows)
            trees = values.reshape(len(rows), TREES, DEPTH)
            prefix = (trees[:, :, :length] * weights).sum(2, dtype=np.uint64).view(np.int64)
            rest = np.zeros(prefix.shape, np.uint64)
            for i, low in enumerate(lowest, length):
                rest |= (trees[:, :, i] & mask) << np.uint64(low)
            rest = rest.view(np.int64)
            bits = np.packbits((values[:, : 64 * SKETCH] & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
            yield pd.DataFrame({"node": nodes, "prefixes": [*prefix], "rests": [*rest], "sketch": [*bits]})

    signed = texts.mapInPandas(sign, "node long, prefixes array<long>, rests array<long>, sketch array<long>")
    signed = signed.dropDuplicates(["node"])
    tree = F.posexplode(F.arrays_zip("prefixes", "rests")).alias("tree", "label")
    return signed.select("node", "sketch", tree).select("node", "sketch", "tree", F.col("label.prefixes").alias("prefix"), F.col("label.rests").alias("rest"))


def candidate_links(signed: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between texts whose sketches agree: neighbours on a shared prefix, and
    each text with the first one on every prefix that it shares."""
    order = Window.partitionBy("tree", "prefix").orderBy("rest", "node")
    one = F.struct("node", "sketch")
    pairs = signed.withColumns({"last": F.lag(one).over(order), "before": F.lag("rest").over(order), "top": F.first(one).over(order)})
    tops = ["top"]
    for low in longer_prefixes(prefix_length(least)):
        opens = F.col("before").isNull() | (F.shiftright("rest", low) != F.shiftright("before", low))
        tops.append(F.last(F.when(opens, one), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    pairs = pairs.select("node", "sketch", "last", F.array_distinct(F.array("last", *tops)).alias("others"))
    pairs = pairs.where("last is not null").select("node", "sketch", F.explode("others").alias("other")).where("other.node != node")
    differ = sum(F.bit_count(F.get("sketch", F.lit(i)).bitwiseXOR(F.get("other.sketch", F.lit(i)))) for i in range(SKETCH))
    # A bit differs for half of the MinHash values that differ.
    alike = 1 - 2 * differ / (64 * SKETCH)
    return pairs.where(alike >= least - SLACK).select(F.col("node").alias("a"), F.col("other.node").alias("b")).distinct()


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many numbers each sorted set on the left shares with each on the right."""
    held, times = np.unique(np.concatenate(left if left is right else left + right), return_counts=True)
    held = held[times > 1]
    out = np.zeros((len(left), len(right)), np.float32)
    width = (1 << 23) // max(len(left), len(right))
    for i in range(0, len(held), width):  # bounds memory for long texts
        part = held[i : i + width]
        sides = []
        for sets in (left,) if left is right else (left, right):
            rows = np.zeros((len(sets), len(part)), np.float32)
            for row, own in zip(rows, sets):
                at = np.minimum(np.searchsorted(part, own), len(part) - 1)
                row[at[part[at] == own]] = 1
            sides.append(rows)
        out += sides[0] @ sides[-1].T
    return out


def verify_group(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """For one pair of blocks: each linked text's number of links, and the smallest text
    that it reaches over them."""
    group = group.drop_duplicates("node")
    low, high = group.low.iloc[0], group.high.iloc[0]
    sides = [group[group.block == b] for b in ([low] if low == high else [low, high])]
    sets = [[np.unique(shingles(text)) for text in side.text] for side in sides]
    if not all(sets):
        return pd.DataFrame({"node": [], "links": [], "reached": []})
    sizes = [np.array([*map(len, own)]) for own in sets]
    shared = shared_counts(sets[0], sets[-1])
    alike = shared >= least * (sizes[0][:, None] + sizes[-1] - shared) - 1e-6
    if low == high:
        np.fill_diagonal(alike, False)
    none = np.iinfo(np.int64).max
    nodes = [side.node.to_numpy() for side in sides]
    reached, before = [*nodes], None
    while before is None or any((a != b).any() for a, b in zip(reached, before)):
        before = [*reached]
        reached[0] = np.minimum(reached[0], np.where(alike, reached[-1], none).min(1))
        reached[-1] = np.minimum(reached[-1], np.where(alike, reached[0][:, None], none).min(0))
    out = [pd.DataFrame({"node": n, "links": alike.sum(1 - i), "reached": r}) for i, (n, r) in enumerate(zip(nodes, reached))]
    return pd.concat(out).query("links > 0")


def verified_links(docs: DataFrame, nodes: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """node, links and reached (the smallest text linked to it) within each group of texts.

    Groups beyond ``BLOCK`` texts are cut into blocks, and each pair of blocks is compared
    on its own.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    groups = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    groups = stored(groups.join(nodes.select("node", "first_doc"), "node"), "text_groups")
    # Of all texts, only one copy of those in a group needs to move.
    bits = sieve(groups.select(F.xxhash64("node", "first_doc").alias("key")))

    @F.pandas_udf("boolean")
    def wanted(keys: pd.Series) -> pd.Series:
        return pd.Series(passes(bits, keys.to_numpy()))

    one_copy = F.col("doc_id").eqNullSafe(F.col("first_doc"))
    texts = docs.where(wanted(F.xxhash64("node", "doc_id"))).join(groups, "node").where(one_copy).drop("doc_id", "first_doc")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    texts = texts.withColumn("other", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    compared = texts.groupBy("component", "low", "high").applyInPandas(lambda g: verify_group(g, least), "node long, links long, reached long")
    return stored(compared, "verified_links")


def classified(docs: DataFrame, least: float) -> DataFrame:
    """doc_id, node, class_id, links and copies of each document."""
    docs = docs.select("doc_id", text_node(F.col("text")).alias("node"), "text")
    nodes = stored(docs.groupBy("node").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies")), "distinct_texts")
    signed = signatures(docs.select("node", "text"), prefix_length(least))
    groups = components(candidate_links(signed, least))
    links = verified_links(docs, nodes, groups, least)
    classes = components(links.select(F.col("node").alias("a"), F.col("reached").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.join(counts, "node", "left").join(classes, "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    first = nodes.groupBy("component").agg(F.min("first_doc").alias("class_id"))
    nodes = nodes.join(first, "component").select("node", "class_id", F.coalesce("links", F.lit(0)).alias("links"), "copies")
    return docs.select("doc_id", "node").join(stored(nodes, "text_classes"), "node")


def similar_documents(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """A row for each document: doc_id, class_id, links, copies.

    ``links`` counts the other texts of similarity ``least`` or more, ``copies`` the
    documents with the very same text.  ``class_id`` is the smallest doc_id that can be
    reached over links and equal texts.  A text of fewer than five words is linked to those
    with the same words; a null text equals an empty one.  Repeated rows stay repeated.
    """
    return classified(docs, least).select("doc_id", "class_id", "links", "copies")


def one_of_each(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The documents with one of each class left: the one with the smallest doc_id.

    Documents alone in their class pass as they are; only the others' texts are shuffled.
    """
    grouped = stored(classified(docs, least).where("links > 0 or copies > 1"), "grouped_documents")
    bits = sieve(grouped.select(F.xxhash64("node", "doc_id").alias("key")))

    @F.pandas_udf("boolean")
    def may_be_grouped(keys: pd.Series) -> pd.Series:
        return pd.Series(passes(bits, keys.to_numpy()))

    node = text_node(F.col("text"))
    maybe = may_be_grouped(F.xxhash64(node, "doc_id"))
    places = grouped.select(F.col("node").alias("of_node"), F.col("doc_id").alias("of_doc"), "class_id").distinct()
    same = (node == F.col("of_node")) & F.col("doc_id").eqNullSafe(F.col("of_doc"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rest = docs.where(maybe).select(row, "doc_id", "text").join(places, same, "left")
    alone = rest.where("of_node is null").select("row.*")
    first = rest.where("of_node is not null and doc_id <=> class_id").dropDuplicates(["of_node", "of_doc"]).select("row.*")
    return docs.where(~maybe).union(alone).union(first)
