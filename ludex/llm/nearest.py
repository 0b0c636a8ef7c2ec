"""Nearest neighbours by cosine with a hash-prefix forest.

Each tree gives a vector a long string of bits, the sides of random hyperplanes on which it
lies, and keeps the strings in a sorted array.  A query descends to its longest matching
prefixes, then all trees shorten them together, a bit at a time, until enough candidates
share one; those are scored exactly.

Rows are dealt into blocks of bounded size, each with a forest of its own, and every query
visits every block.  No sample is fitted: every row is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.tables import stored

TREES = 16
BITS = 24
#: Rows on shared prefixes at which the trees stop, over all trees, as a share of a block.
#: Vectors without any clusters need so many; see the measured recall in the tests.
SHARE = 0.8
BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096


class Forest:
    """Sorted arrays of hash strings over the distinct rows of a matrix."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], TREES * BITS))
        self.planes = planes.astype(np.float32)
        codes = self.codes(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, 1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        sides = (vectors.astype(np.float32) @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return (sides @ (1 << np.arange(BITS)[::-1])).T.astype(np.int64)

    def candidates(self, queries: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """For each query the rows on the longest prefixes that together hold ``enough``."""
        codes = self.codes(queries)
        low = np.zeros((TREES, len(queries)), np.int64)
        high, open_ = low.copy(), np.ones(len(queries), bool)
        for cut in range(BITS + 1):
            prefix = codes[:, open_] >> cut << cut
            for tree in range(TREES):
                low[tree, open_] = np.searchsorted(self.sorted[tree], prefix[tree])
                high[tree, open_] = np.searchsorted(self.sorted[tree], prefix[tree] + (1 << cut))
            open_ = (high - low).sum(0) < enough
            if not open_.any():
                break
        for q in range(len(queries)):
            found = np.zeros(self.order.shape[1], bool)
            for tree in range(TREES):
                found[self.order[tree, low[tree, q] : high[tree, q]]] = True
            yield np.flatnonzero(found)


def search_block(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of one block for each query, by exact cosine in double precision."""
    rows = rows.sort_values("vec_id", kind="stable")
    ids, vectors = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(np.float64)
    # Equal vectors count once in the forest, else many copies would crowd out all others.
    _, first, which = np.unique([v.tobytes() for v in vectors], return_index=True, return_inverse=True)
    vectors, by_vector = vectors[first], np.argsort(which, kind="stable")
    starts = np.searchsorted(which[by_vector], np.arange(len(first) + 1))
    lengths = np.sqrt((vectors * vectors).sum(1))
    asked = np.stack(queries.embedding).astype(np.float64)
    out = []
    found = Forest(vectors).candidates(asked, int(SHARE * len(first)) + TREES * (k + 1))
    for query_id, q, near in zip(queries.query_id, asked, found):
        scores = vectors[near] @ q / (lengths[near] * np.sqrt((q * q).sum()))
        if len(scores) > k + 1:  # one more, as the query's own vector may be among them
            worst = np.partition(scores, len(scores) - k - 1)[len(scores) - k - 1]
            near, scores = near[scores >= worst], scores[scores >= worst]
        best = [(-s, i) for v, s in zip(near, scores) for i in ids[by_vector[starts[v] : min(starts[v + 1], starts[v] + k + 1)]] if i != query_id]
        out += [(query_id, i, -s) for s, i in sorted(best)[:k]]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k nearest rows of ``vectors`` for each row of ``queries``, except itself.

    Both have vec_id and embedding.  Rows with a null id, and vectors that are null, empty
    or zero or hold null or non-finite components, take no part; a query meets only
    vectors of its own length.  Repeated rows count once; ties go to the smaller vec_id.
    """
    usable = (
        "vec_id is not null and exists(embedding, x -> x != 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    clean = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable).distinct().withColumn("length", F.size("embedding"))
    rows, asked = stored(clean(vectors), "vectors"), stored(clean(queries), "queries")
    blocks, chunks = (max(1, -(-df.count() // most)) for df, most in ((rows, BLOCK_ROWS), (asked, QUERY_ROWS)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    asked = asked.withColumnRenamed("vec_id", "query_id").withColumn("chunk", F.pmod(F.xxhash64("query_id"), F.lit(chunks)).cast("int"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if block.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(block, queries, k)

    keys = ["length", "block", "chunk"]
    found = rows.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
