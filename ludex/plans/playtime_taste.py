"""Recommendations for every library user from what they play, by a factor model.

What a user plays is implicit feedback: more playtime makes a like more certain, and no
playtime says little.  Alternating least squares learns a few taste factors for each user
and item; an item's score for a user is the product of the two.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.operators.numbering import numbered
from ludex.operators.ranking import top_n, top_n_per_group
from ludex.session import written

FACTORS = 8
ROUNDS = 6
CERTAINTY = 2.0  # weight of an hour's play against none; grows with the logarithm of hours
REGULARISATION = 0.1
SEED = 11
RECOMMENDATIONS = 5
ITEMS_AT_ONCE = 65_536  # whose factors a task holds; more items take another pass over the users
USERS_AT_ONCE = 128
LONGEST_FIRST = 1_024  # items that are scored together, those with the longest factors first

SCORED = "user int, item int, score double"


def play_pairs(library: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id) with the user's minutes and whether the pair is ``hidden``.

    Of users with two items or more, the middle one by item id is hidden, to test with.
    """
    pairs = library.where("item_id is not null").groupBy("user_id", "item_id").agg(F.max("playtime_forever").alias("minutes"))
    of_user = Window.partitionBy("user_id")
    place, n = F.row_number().over(of_user.orderBy("item_id")), F.count(F.lit(1)).over(of_user)
    return pairs.withColumn("hidden", (n >= 2) & (place == F.floor((n + 1) / 2)))


def train_taste(pairs: DataFrame, users: DataFrame, items: DataFrame) -> ALSModel:
    """The factor model of (user_id, item_id, minutes) pairs, with numbered users and items."""
    known = pairs.join(users, "user_id").join(items, "item_id").select("user", "item", F.log1p(F.col("minutes") / 60).cast("float").alias("weight"))
    als = ALS(
        userCol="user", itemCol="item", ratingCol="weight", implicitPrefs=True,
        rank=FACTORS, maxIter=ROUNDS, alpha=CERTAINTY, regParam=REGULARISATION, seed=SEED,
    )
    return als.fit(known)


def best_items(users: np.ndarray, own: list[np.ndarray], ids: np.ndarray, factors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each user's ``n`` best items that are not its ``own``, with their scores (-inf: no item).

    ``ids`` is sorted.  No score exceeds the product of both factors' lengths, so a user is done
    once its ``n``-th best score is beyond what the items still to come can reach.
    """
    lengths = np.linalg.norm(factors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, factors, reach, place = ids[order], factors[order], lengths[order], np.argsort(order)
    at = [np.searchsorted(ids, o, sorter=place) for o in own]
    at = [place[np.minimum(a, len(ids) - 1)] for a in at]
    at = [a[ids[a] == o] for a, o in zip(at, own)]
    row, at = np.repeat(np.arange(len(own)), [len(a) for a in at]), np.concatenate(at)
    best, scores = np.zeros((len(users), n), np.int64), np.full((len(users), n), -np.inf, np.float32)
    most, left = np.linalg.norm(users, axis=1) * (1 + 1e-5), np.arange(len(users))
    for start in range(0, len(ids), LONGEST_FIRST):
        left = left[most[left] * reach[start] >= scores[left].min(1)]
        if not len(left):
            break
        end = min(start + LONGEST_FIRST, len(ids))
        found = np.full((len(users), end - start), -np.inf, np.float32)
        found[left] = users[left] @ factors[start:end].T
        played = (at >= start) & (at < end)
        found[row[played], at[played] - start] = -np.inf
        both = np.hstack([scores[left], found[left]])
        names = np.hstack([best[left], np.broadcast_to(ids[start:end], (len(left), end - start))])
        top = np.argpartition(-both, n - 1, axis=1)[:, :n]
        scores[left], best[left] = np.take_along_axis(both, top, 1), np.take_along_axis(names, top, 1)
    return best, scores


def best_unplayed(model: ALSModel, played: DataFrame, n: int = RECOMMENDATIONS) -> DataFrame:
    """The ``n`` best items for each user that are not among its ``played`` (user, item) rows.

    Users are scored in blocks, see :func:`best_items`.  A task holds the factors of at
    most ``ITEMS_AT_ONCE`` items; there is one pass over the users for each such part.
    """
    users = model.userFactors.withColumnRenamed("id", "user").join(played.groupBy("user").agg(F.collect_set("item").alias("own")), "user")
    users = written(users, "taste_users")

    def scored(low: int) -> DataFrame:
        part = model.itemFactors.where(F.col("id").between(low, low + ITEMS_AT_ONCE - 1)).orderBy("id").toPandas()
        ids, factors = part["id"].to_numpy(), np.stack(part["features"]).astype(np.float32)

        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), USERS_AT_ONCE):
                    block = batch.iloc[start : start + USERS_AT_ONCE]
                    best, scores = best_items(np.stack(block.features).astype(np.float32), list(block.own), ids, factors, n)
                    found = pd.DataFrame({"user": np.repeat(block.user.to_numpy(), n), "item": best.ravel(), "score": scores.ravel()})
                    yield found[found.score > -np.inf]

        return users.mapInPandas(score, SCORED)

    last = model.itemFactors.agg(F.max("id")).first()[0]
    parts = [scored(low) for low in range(0, last + 1, ITEMS_AT_ONCE)]
    best = parts[0]
    for part in parts[1:]:
        best = best.unionByName(part)
    return top_n_per_group(best, ["user"], n, [F.desc("score"), F.col("item")])


def most_played_hits(pairs: DataFrame, n: int = RECOMMENDATIONS) -> int:
    """How many hidden items are among the ``n`` items with most users that their user lacks."""
    rest = pairs.where("not hidden")
    most_owned = rest.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    popular = top_n(rest.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")), n + most_owned, [F.desc("n"), F.col("item_id")]).select("item_id", F.col("rank").alias("place"))
    asked = pairs.where("hidden").join(popular, "item_id").select("user_id", F.col("place").alias("asked"))
    owned = rest.join(popular, "item_id").join(asked, "user_id").where("place < asked").groupBy("user_id").agg(F.count(F.lit(1)).alias("skipped"))
    return asked.join(owned, "user_id", "left").where(F.col("asked") - F.coalesce("skipped", F.lit(0)) <= n).count()


def recommend_from_playtime(library: DataFrame, out: str) -> DataFrame:
    """Five items for every library user: user_id, rank, item_id, score.

    Writes under ``out``: the factor model (``model``), the numbers of its users and items
    (``users``, ``items``), and a ``report`` of the share of hidden items found, beside that
    of recommending the items with the most users.
    """
    spark = library.sparkSession
    pairs = written(play_pairs(library), "play_pairs")
    rest = pairs.where("not hidden")
    if rest.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, item_id bigint, score double")
    tables = {}
    for name, column in (("users", "user_id"), ("items", "item_id")):
        path = os.path.join(out, name)
        numbered(rest, column, name[:-1]).write.mode("overwrite").parquet(path)
        tables[name] = spark.read.parquet(path)
    users, items = tables["users"], tables["items"]
    model = train_taste(rest, users, items)
    model.write().overwrite().save(os.path.join(out, "model"))
    played = rest.join(users, "user_id").join(items, "item_id").select("user", "item")
    best = best_unplayed(model, played).join(users, "user").join(items, "item")
    best = written(best.select("user_id", F.col("rank").cast("int").alias("rank"), "item_id", "score"), "playtime_recommendations")
    hidden = pairs.where("hidden")
    n = hidden.count()
    found = {"taste": best.join(hidden, ["user_id", "item_id"]).count(), "most_played": most_played_hits(pairs)}
    report = [(method, n, hits, hits / n if n else None) for method, hits in found.items()]
    spark.createDataFrame(report, "method string, n_hidden bigint, n_found bigint, share double").coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "report"))
    return best
