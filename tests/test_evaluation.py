"""Hidden items and both ways to find them again, against plain Python."""

import random
from datetime import date

import numpy as np
import pandas as pd

from ludex.operators.numbering import numbered
from ludex.plans import playtime_taste
from ludex.plans.evaluation import evaluate_recommendations
from ludex.plans.playtime_taste import best_items, best_unplayed, most_played_hits, play_pairs

SCORED = "user_id string, item_id bigint, sentiment_analysis int, posted date"


def made_up_reviews():
    pick = random.Random(12)
    rows = [(f"u{u}", item, pick.choice([0, 1, 2, 2]), date(2015, pick.randint(1, 3), 1)) for u in range(40) for item in pick.sample(range(12), pick.randint(1, 6))]
    return rows + rows[:15]


def test_no_user_to_test(spark):
    lone = spark.createDataFrame([("a", 1, 2, date(2015, 1, 1)), ("b", 1, 2, date(2015, 1, 1))], SCORED)
    assert sorted(tuple(r) for r in evaluate_recommendations(lone).collect()) == [("neighbours", 0, 0, None), ("popular", 0, 0, None)]


def test_hidden_plays_and_most_played(spark):
    pick = random.Random(13)
    owned = {f"u{u}": sorted(pick.sample(range(20), pick.randint(1, 9))) for u in range(50)}
    library = spark.createDataFrame([(u, i, m) for u, items in owned.items() for i in items for m in (5, 9)], "user_id string, item_id bigint, playtime_forever bigint")
    pairs = play_pairs(library)
    hidden = {u: items[(len(items) + 1) // 2 - 1] for u, items in owned.items() if len(items) > 1}
    assert {r.user_id: r.item_id for r in pairs.where("hidden").collect()} == hidden
    rest = {u: [i for i in items if hidden.get(u) != i] for u, items in owned.items()}
    ranking = sorted(range(20), key=lambda i: (-sum(i in items for items in rest.values()), i))
    assert most_played_hits(pairs) == sum(i in [j for j in ranking if j not in rest[u]][:5] for u, i in hidden.items())
    numbers = sorted(r.user for r in numbered(library.repartition(7), "user_id", "user").collect())
    assert numbers == list(range(50))


def test_best_unplayed_items_by_given_factors(spark, monkeypatch):
    monkeypatch.setattr("ludex.plans.playtime_taste.ITEMS_AT_ONCE", 8)  # several passes over the users
    draw = np.random.default_rng(4)
    users, items = draw.normal(size=(30, 3)).astype(np.float32), draw.normal(size=(20, 3)).astype(np.float32)

    class Model:
        userFactors, itemFactors = (spark.createDataFrame(pd.DataFrame({"id": range(len(f)), "features": f.tolist()}), "id int, features array<float>") for f in (users, items))

    played = {u: set(range(20)) - {3, 7} if u == 5 else {u % 20, (3 * u + 1) % 20} for u in range(30)}
    got = {}
    for r in sorted(best_unplayed(Model, spark.createDataFrame([(u, i) for u, own in played.items() for i in own], "user int, item int")).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.user, []).append(r.item)
    scores = users @ items.T
    assert got == {u: sorted(set(range(20)) - played[u], key=lambda i: -scores[u, i])[:5] for u in range(30)}


def test_best_items_equal_brute_force(monkeypatch):
    monkeypatch.setattr(playtime_taste, "LONGEST_FIRST", 16)
    pick = np.random.default_rng(2)
    for n_items in (3, 40, 500):
        ids = np.sort(pick.choice(2_000, n_items, replace=False))
        factors = (pick.normal(size=(n_items, 8)) * pick.pareto(1.5, (n_items, 1))).astype(np.float32)
        users = pick.normal(size=(30, 8)).astype(np.float32)
        own = [pick.choice(np.append(ids, 2_001), min(n_items, i), replace=False) for i in range(30)]
        best, scores = best_items(users, own, ids, factors, 5)
        for user, played, items, found in zip(users, own, best, scores):
            expected = sorted(((s, i) for s, i in zip(factors @ user, ids) if i not in played), reverse=True)[:5]
            got = sorted(((s, i) for s, i in zip(found, items) if s > -np.inf), reverse=True)
            assert [i for _, i in got] == [i for _, i in expected]
            assert np.allclose([s for s, _ in got], [s for s, _ in expected], atol=1e-5)


def test_items_out_of_reach_are_not_scored(monkeypatch):
    monkeypatch.setattr(playtime_taste, "LONGEST_FIRST", 10)
    factors = np.zeros((1_000, 8), np.float32)
    factors[:, 0] = np.linspace(0.01, 1, 1_000)

    class Counted(np.ndarray):
        scored = 0

        def __matmul__(self, other):
            Counted.scored += other.shape[1]
            return np.asarray(self) @ np.asarray(other)

    users = np.eye(1, 8, dtype=np.float32).view(Counted)
    best, _ = best_items(users, [np.array([], np.int64)], np.arange(1_000), factors, 5)
    assert sorted(best[0]) == [995, 996, 997, 998, 999]
    assert Counted.scored == 10
