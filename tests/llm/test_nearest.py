import os

import numpy as np

from ludex.llm import nearest
from tests.conftest import data_dir


def brute(rows, queries, k):
    out = {}
    for q, v in queries:
        v = np.array(v, float)
        scored = [(-float(np.dot(v, w) / np.sqrt(np.dot(v, v) * np.dot(w, w))), i) for i, w in ((i, np.array(w, float)) for i, w in rows) if i != q]
        out[q] = [(i, -s) for s, i in sorted(scored)[:k]]
    return out


def test_small_tables_are_exact(spark):
    pick = np.random.default_rng(1)
    good = [(i, pick.normal(size=8).tolist()) for i in range(60)]
    good += [(100 + i, good[3][1]) for i in range(30)]  # copies of one vector
    bad = [(200, None), (250, [0.0] * 8), (300, [None] + [1.0] * 7), (350, [float("nan")] * 8), (400, [float("inf")] * 8), (450, []), (None, [1.0] * 8)]
    df = spark.createDataFrame(good + bad + good[:2], "vec_id long, embedding array<double>")
    got = nearest.nearest(df, df.where("vec_id % 50 = 0"), 5).collect()
    expected = brute(good, [g for g in good if g[0] % 50 == 0], 5)
    assert {r.query_id for r in got} == set(expected)
    for row in got:
        vec_id, score = expected[row.query_id][row["rank"] - 1]
        assert abs(row.score - score) < 1e-12
        assert row.vec_id == vec_id
    assert nearest.nearest(df.limit(0), df, 5).collect() == []
    assert len(nearest.nearest(df.where("vec_id < 3"), df.where("vec_id = 0"), 5).collect()) == 2


def test_recall_over_many_vectors(spark):
    df = spark.read.parquet(os.path.join(data_dir("sf0.1"), "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    vectors = np.array([v for _, v in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    got = {}
    for row in nearest.nearest(df, df.where("vec_id % 50 = 0"), 5).collect():
        got.setdefault(row.query_id, set()).add(row.vec_id)
    hits = 0
    for at, (i, _) in enumerate(rows):
        if i % 50 == 0:
            scores = vectors @ vectors[at]
            scores[at] = -2
            hits += len(got[i] & {rows[j][0] for j in np.argsort(-scores)[:5]})
    assert hits / (5 * len(got)) >= 0.9
