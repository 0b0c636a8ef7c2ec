"""How often the review recommender finds an item again that was hidden from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.ranking import top_n, top_n_per_group
from ludex.plans.recommender import RECOMMENDATIONS, nearest_users, recommend_for_user
from ludex.session import written


def hidden_cells(cells: DataFrame) -> DataFrame:
    """One liked item of each user with two cells or more: the last reviewed, then the largest id."""
    several = cells.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("user_id")
    liked = cells.where("score > 0").join(several, "user_id", "left_semi")
    return top_n_per_group(liked, ["user_id"], 1, [F.desc("latest"), F.desc("item_id")]).select("user_id", "item_id")


def most_liked_hits(rest: DataFrame, hidden: DataFrame, n: int = RECOMMENDATIONS) -> DataFrame:
    """The hidden cells that lie among the ``n`` most liked items which their user has not liked.

    An item is among them if fewer than ``n`` others come before it, not counting those the
    user likes; so only the head of the ranking matters, as long as the longest list of likes.
    """
    liked = rest.where("score > 0")
    most = liked.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    counts = liked.groupBy("item_id").agg(F.count(F.lit(1)).alias("likes"))
    head = top_n(counts, n + most, [F.desc("likes"), F.col("item_id")]).select("item_id", F.col("rank").alias("place"))
    asked = hidden.join(head, "item_id")
    passed = liked.join(head, "item_id").select("user_id", F.col("place").alias("own"))
    passed = passed.join(asked, "user_id").where("own < place").groupBy("user_id").agg(F.count(F.lit(1)).alias("passed"))
    return asked.join(passed, "user_id", "left").where(F.col("place") - F.coalesce("passed", F.lit(0)) <= n)


def evaluate_recommendations(scored: DataFrame) -> DataFrame:
    """Hits among five recommendations for each method: method, n_users, n_hits, hit_rate.

    All hidden items are taken out at once; 'neighbours' and 'popular' see only the rest.
    """
    cells = scored.groupBy("user_id", "item_id").agg(F.avg("sentiment_analysis").cast("double").alias("score"), F.max("posted").alias("latest"))
    cells = written(cells, "dated_scores")
    hidden = written(hidden_cells(cells), "hidden_cells")
    rest = written(cells.join(hidden, ["user_id", "item_id"], "left_anti").select("user_id", "item_id", "score"), "remaining_scores")
    found = recommend_for_user(rest, written(nearest_users(rest), "nearest_users")).join(hidden, ["user_id", "item_id"])
    n = hidden.count()
    hits = {"neighbours": found.count(), "popular": most_liked_hits(rest, hidden).count()}
    rows = [(method, n, k, k / n if n else None) for method, k in hits.items()]
    return scored.sparkSession.createDataFrame(rows, "method string, n_users bigint, n_hits bigint, hit_rate double")
