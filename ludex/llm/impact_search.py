"""Exact search for the largest inner products, score at a time over an impact-ordered index.

Vectors are whole numbers.  Within a block of rows, each dimension has its rows in segments
of about equal value, its impact.  A query takes all segments in the order of what they can
add to a score, so the running totals soon show which rows can't reach the best ones any
more: what is still to come adds at most the next segment's amount for each dimension.
Once few rows are left, only these are scored exactly.  Nothing is approximate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.tables import stored
from ludex.operators.ranking import top_n_per_group

LEVELS = 16  # segments that a dimension has on each side of zero
BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096
ROUNDS = 16  # times that a query looks which rows are still possible
FEW = 0.05  # share of a block's rows that are scored exactly without looking further

INDEX = "length int, block long, ids array<long>, vectors array<long>, members array<int>, dimension array<int>, stop array<int>, lowest array<long>, highest array<long>"
USABLE = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"


def whole_vectors(vectors: DataFrame, factor: int) -> DataFrame:
    """vec_id and ``vector``, each component times ``factor`` rounded down; repeats once.

    Leaves out rows without an id and vectors that are null, empty or hold null or
    non-finite components.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * factor))
    return vectors.where(USABLE).select("vec_id", whole.alias("vector")).distinct()


def index_block(rows: pd.DataFrame) -> pd.DataFrame:
    """One row that holds a block's vectors and their segments, from high to low values."""
    rows = rows.sort_values("vec_id", kind="stable")
    vectors = np.stack(rows.vector)
    step = max(1, -(-int(np.abs(vectors).max()) // LEVELS))
    order = np.argsort(-vectors, axis=0, kind="stable").T
    sorted_ = np.take_along_axis(vectors.T, order, 1)
    level = sorted_ // step
    opens = np.ones(order.shape, bool)
    opens[:, 1:] = level[:, 1:] != level[:, :-1]
    starts = np.flatnonzero(opens)
    stops = np.append(starts[1:], order.size)
    return pd.DataFrame(
        {
            "length": [rows.length.iloc[0]],
            "block": [rows.block.iloc[0]],
            "ids": [rows.vec_id.to_numpy()],
            "vectors": [vectors.ravel()],
            "members": [order.ravel().astype(np.int32)],
            "dimension": [(starts // order.shape[1]).astype(np.int32)],
            "stop": [stops.astype(np.int32)],
            "lowest": [sorted_.ravel()[stops - 1]],
            "highest": [sorted_.ravel()[starts]],
        }
    )


def build_index(vectors: DataFrame, most: int) -> DataFrame:
    """The index of ``whole_vectors`` for searches of up to ``most`` results: a row for each block.

    Of equal vectors the ``most`` smallest ids are enough, as all others come after them in
    every result.  So many copies of one vector neither crowd a task nor slow a search.
    """
    rows = stored(top_n_per_group(vectors, ["vector"], most, [F.col("vec_id")]).drop("rank"), "whole_vectors")
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    rows = rows.withColumns({"length": F.size("vector"), "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks))})
    return stored(rows.groupBy("length", "block").applyInPandas(index_block, INDEX), "impact_index")


class Block:
    """A block of the index, ready for queries."""

    def __init__(self, row: pd.Series):
        self.ids, self.members = row.ids, row.members
        self.vectors = row.vectors.reshape(len(row.ids), -1)
        self.dimension, self.lowest, self.highest = row.dimension, row.lowest, row.highest
        self.segments = np.split(row.members, row.stop[:-1])
        self.sizes = np.diff(row.stop, prepend=0)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the rows with the k highest inner products, and of all that tie."""
        count, weight = len(self.ids), query[self.dimension]
        # The most that each segment adds to a member's score, from high to low.
        adds = weight * np.where(weight > 0, self.highest, self.lowest)
        order = np.flatnonzero(weight)
        order = order[np.argsort(-adds[order], kind="stable")]
        dimensions = np.count_nonzero(query)
        total, seen = np.zeros(count), np.zeros(count, np.int64)
        possible, least = np.ones(count, bool), None
        done = np.cumsum(self.sizes[order])
        cuts = np.searchsorted(done, np.arange(1, ROUNDS + 1) * (count * dimensions / ROUNDS)) + 1
        start = 0
        for cut in np.unique(np.minimum(cuts, len(order))) if count > k and len(order) else ():
            now = order[start:cut]
            rows = np.concatenate([self.segments[s] for s in now])
            total += np.bincount(rows, np.repeat(adds[now], self.sizes[now]), count)
            seen += np.bincount(rows, minlength=count)
            start = cut
            # The exact scores of the best rows so far: a place among the k takes at least the worst.
            best = np.argpartition(-total, k - 1)[:k]
            worst = (self.vectors[best] @ query).min()
            least = worst if least is None else max(least, worst)
            ahead = adds[order[cut]] if cut < len(order) else 0
            possible = total + (dimensions - seen) * ahead >= least
            if np.count_nonzero(possible) <= max(k, FEW * count):
                break
        near = np.flatnonzero(possible)
        scores = self.vectors[near] @ query
        if len(near) > k:
            enough = scores >= np.partition(scores, len(near) - k)[len(near) - k]
            near, scores = near[enough], scores[enough]
        return self.ids[near], scores


def search_block(block: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of one block for each query; ties go to the smaller id."""
    out = []
    if len(queries):
        for row in block.itertuples():
            held = Block(row)
            for asker, query in zip(queries.asker, queries.vector):
                ids, scores = held.search(query, k)
                first = np.lexsort((ids, -scores))[:k]
                out.append(pd.DataFrame({"asker": asker, "vec_id": ids[first], "score": scores[first]}))
    return pd.concat(out) if out else pd.DataFrame({"asker": [], "vec_id": [], "score": []})


def highest_products(vectors: DataFrame, queries: DataFrame, k: int, factor: int) -> DataFrame:
    """For each query the k other rows with the highest inner product: query_id, rank, vec_id, score.

    ``vectors`` and ``queries`` have vec_id and embedding; components count as whole numbers
    of 1/``factor``, rounded down, and products are exact while they stay below 2**53.  Rows
    that ``whole_vectors`` leaves out take no part; zero vectors do.  A query meets only
    vectors of its own length.  Ties go to the smaller vec_id; repeated rows count once.
    """
    index = build_index(whole_vectors(vectors, factor), k + 1)
    asked = stored(whole_vectors(queries, factor), "queries")
    # Equal queries are searched once, under the smallest id, for one result more: each leaves itself out.
    askers = stored(asked.groupBy("vector").agg(F.min("vec_id").alias("asker")), "askers")
    blocks, chunks = index.agg(F.max("block")).first()[0], max(1, -(-askers.count() // QUERY_ROWS))
    spread = index.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    askers_at = askers.withColumns({"length": F.size("vector"), "chunk": F.pmod(F.xxhash64("asker"), F.lit(chunks)).cast("int")})
    askers_at = askers_at.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks or 0).cast("long"))))
    keys = ["length", "block", "chunk"]
    found = spread.groupBy(keys).cogroup(askers_at.groupBy(keys)).applyInPandas(
        lambda block, queries: search_block(block, queries, k + 1), "asker long, vec_id long, score long"
    )
    order = [F.desc("score"), F.col("vec_id")]
    found = stored(top_n_per_group(found.groupBy("asker", "vec_id").agg(F.max("score").alias("score")), ["asker"], k + 1, order).drop("rank"), "products")
    own = asked.join(askers, "vector").select(F.col("vec_id").alias("query_id"), "asker")
    others = own.join(found, "asker").where("vec_id != query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return top_n_per_group(others, ["query_id"], k, order).select("query_id", "rank", "vec_id", "score")
