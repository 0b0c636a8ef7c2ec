"""The impact-ordered search against scoring all rows."""

import math

import numpy as np
import pytest

from ludex.llm import impact_search
from ludex.llm.impact_search import highest_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def expected(rows, asked, k):
    whole = {(i, tuple(math.floor(256 * float(np.float32(x))) for x in v)) for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = {}
    for query, own in whole:
        if query in asked:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in whole if i != query and len(v) == len(own))
            out[query] = [(i, -s) for s, i in scores[:k]]
    return out


@pytest.mark.parametrize("block_rows", [16_384, 40])
def test_equals_scoring_all_rows(spark, monkeypatch, block_rows):
    monkeypatch.setattr(impact_search, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(impact_search, "QUERY_ROWS", 7)
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(300, 12)).round(1).tolist()
    vectors[50:120] = [vectors[50]] * 70  # many copies of one vector
    vectors[7] = [0.0] * 12
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    rows += [(400, None, "x"), (401, [1.0, None] * 6, "x"), (402, [math.nan] * 12, "x"), (403, [math.inf] * 12, "x"), (None, vectors[1], "x")]
    rows += [(404, [1.0, 2.0], "x"), (406, [2.0, 1.0], "x"), (408, [], "x"), rows[10], rows[10]]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in sorted(highest_products(docs, docs.where("vec_id % 2 = 0 or vec_id = 7"), 5, 256).collect()):
        assert r.rank == len(got.setdefault(r.query_id, [])) + 1
        got[r.query_id].append((r.vec_id, r.score))
    assert got == expected(rows, {*range(0, 500, 2), 7}, 5)


def test_few_and_no_rows(spark):
    docs = spark.createDataFrame([(50, [1.0], ""), (51, [2.0], "")], SCHEMA)
    assert [tuple(r) for r in highest_products(docs, docs.where("vec_id = 50"), 5, 256).collect()] == [(50, 1, 51, 131072)]
    assert highest_products(docs.limit(0), docs.limit(0), 5, 256).collect() == []


def test_most_rows_are_ruled_out_by_proof():
    # Vectors without clusters are the hardest case; still few rows need their exact score.
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(5_000, 32))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(int)
    import pandas as pd

    block = impact_search.Block(next(impact_search.index_block(pd.DataFrame({"vec_id": range(5_000), "vector": [*vectors], "length": 32, "block": 0})).itertuples()))
    scored = []
    exact = block.vectors

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ other

    block.vectors = exact.view(Counted)
    for query in vectors[:20]:
        ids, scores = block.search(query, 6)
        assert sorted(np.asarray(scores))[-6:] == sorted(exact @ query)[-6:]
    assert sum(scored) < 20 * 5_000 * 0.1
