"""Groups of players with similar taste, by how their playtime spreads over genres.

A player's profile is the share of each genre in the playtime.  K-means divides the profiles
into groups; the groups' centres are saved, and later players join the nearest one.
"""

from __future__ import annotations

import os

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.session import written

SEGMENTS = 8
STARTS = (1, 2, 3)  # seeds; the division with the smallest squared distances is taken
ROUNDS = 100
TOLERANCE = 1e-5  # how far centres may still move when a division counts as settled
PLACED = "user_id string, segment int, distance double"


def genre_profiles(library: DataFrame, genres: DataFrame, known: list[str] | None = None) -> DataFrame:
    """(user_id, profile) of every user with an item that has a genre.

    ``profile`` maps each of the ``known`` genres (default: all of the catalogue) to its share
    of the user's playtime, 0 if not played.  An item counts once, with its largest playtime,
    and in full for each of its genres.
    """
    item_genres = genres.where("item_id is not null").select("item_id", "genre").distinct()
    if known is None:
        known = sorted(row.genre for row in item_genres.select("genre").distinct().collect())
    minutes = library.groupBy("user_id", "item_id").agg(F.max("playtime_forever").alias("minutes"))
    played = minutes.join(item_genres, "item_id").groupBy("user_id", "genre").agg(F.sum("minutes").alias("minutes"))
    by_genre = F.map_from_entries(F.collect_list(F.struct("genre", "minutes")))
    users = played.groupBy("user_id").agg(by_genre.alias("minutes"), F.sum("minutes").alias("total"))
    names = F.array(*[F.lit(genre) for genre in known]).cast("array<string>")
    shares = F.transform(names, lambda genre: F.coalesce(F.try_element_at("minutes", genre) / F.col("total"), F.lit(0.0)))
    return users.select("user_id", F.map_from_arrays(names, shares).alias("profile"))


def distance(shares: Column, centre: Column) -> Column:
    """Euclidean distance of two arrays of equal length."""
    squares = F.zip_with(shares, centre, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))


def place_players(profiles: DataFrame, centres: DataFrame) -> DataFrame:
    """The nearest saved segment of each profile and the distance to its centre.

    ``profiles`` must know the same genres as the centres.
    """
    near = [
        F.struct(distance(F.map_values("profile"), F.array(*map(F.lit, row.profile.values()))).alias("distance"), F.lit(row.segment).alias("segment"))
        for row in centres.orderBy("segment").collect()
    ]
    nearest = profiles.withColumn("nearest", F.array_min(F.array(*near)))
    return nearest.select("user_id", F.col("nearest.segment").alias("segment"), F.col("nearest.distance").alias("distance"))


def segment_players(profiles: DataFrame, out: str, segments: int = SEGMENTS) -> DataFrame:
    """(user_id, segment, distance to the segment's centre) of every profile.

    A centre is the mean profile of its users.  ``centres`` under ``out`` keeps them for
    :func:`place_players`, as (segment, players, profile).
    """
    spark = profiles.sparkSession
    profiles = written(profiles, "genre_profiles")
    if profiles.isEmpty():
        return spark.createDataFrame([], PLACED)
    vectors = profiles.select("user_id", "profile", array_to_vector(F.map_values("profile")).alias("features"))
    models = [KMeans(k=segments, seed=seed, maxIter=ROUNDS, tol=TOLERANCE).fit(vectors) for seed in STARTS]
    best = min(models, key=lambda model: model.summary.trainingCost)
    placed = best.transform(vectors).select("user_id", "profile", (F.col("prediction") + 1).alias("segment"))
    placed = written(placed, "placed_players")

    means = placed.select("segment", "user_id", F.posexplode(F.map_values("profile")).alias("place", "share"))
    means = means.groupBy("segment", "place").agg(F.avg("share").alias("share"), F.count(F.lit(1)).alias("players"))
    centre = F.transform(F.array_sort(F.collect_list(F.struct("place", "share"))), lambda pair: pair["share"])
    names = F.array(*map(F.lit, profiles.first().profile))
    centres = means.groupBy("segment").agg(F.max("players").alias("players"), F.map_from_arrays(names, centre).alias("profile"))
    path = os.path.join(out, "centres")
    centres.coalesce(1).write.mode("overwrite").parquet(path)

    # One row for each segment.
    centres = F.broadcast(spark.read.parquet(path).select("segment", F.map_values("profile").alias("centre")))
    return placed.join(centres, "segment").select("user_id", "segment", distance(F.map_values("profile"), F.col("centre")).alias("distance"))
