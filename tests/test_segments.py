"""Player segments against numpy, and placing players later."""

import os

import numpy as np

from ludex import jobs
from ludex.plans.segments import genre_profiles, place_players, segment_players
from ludex.session import new_output_dir, written
from tests.conftest import data_dir

LIBRARY = "user_id string, item_id bigint, playtime_forever bigint"
GENRES = "item_id bigint, genre string"


def test_profiles_are_shares_of_playtime(spark):
    library = spark.createDataFrame([("a", 1, 30), ("a", 1, 10), ("a", 2, 60), ("b", 2, 5), ("c", 9, 5), ("d", None, 5)], LIBRARY)
    genres = spark.createDataFrame([(1, "Action"), (1, "Action"), (1, "Indie"), (2, "Indie"), (3, "Racing"), (None, "Indie")], GENRES)
    found = {row.user_id: row.profile for row in genre_profiles(library, genres).collect()}
    assert found == {"a": {"Action": 0.25, "Indie": 0.75, "Racing": 0.0}, "b": {"Action": 0.0, "Indie": 1.0, "Racing": 0.0}}


def test_few_and_no_players(spark):
    genres = spark.createDataFrame([(1, "Action"), (2, "Indie")], GENRES)
    library = spark.createDataFrame([(f"u{n}", 1 + n % 2, 5) for n in range(6)], LIBRARY)
    placed = segment_players(genre_profiles(library, genres), new_output_dir(spark, "segments_test")).collect()
    assert {row.distance for row in placed} == {0.0}
    assert len({(int(row.user_id[1:]) % 2, row.segment) for row in placed}) == 2
    assert segment_players(genre_profiles(library.limit(0), genres), new_output_dir(spark, "segments_test")).isEmpty()
    assert segment_players(genre_profiles(library, genres.limit(0)), new_output_dir(spark, "segments_test")).isEmpty()


def test_segments_are_settled_and_closer_than_largest_genres(spark):
    root, out = data_dir("sf0.01"), new_output_dir(spark, "segments_test")
    profiles = written(genre_profiles(jobs.library(spark, root), jobs.genres(spark, root)), "profiles_test")
    placed = {row.user_id: row for row in segment_players(profiles, out).collect()}
    rows = profiles.collect()
    assert len(rows) == len(placed) >= 1000
    shares = np.array([list(row.profile.values()) for row in rows])
    segment = np.array([placed[row.user_id].segment for row in rows])
    assert set(segment) == set(range(1, 9))

    means = np.array([shares[segment == s].mean(axis=0) for s in range(1, 9)])
    distances = np.linalg.norm(shares[:, None] - means, axis=2)
    own = distances[np.arange(len(rows)), segment - 1]
    assert np.allclose(own, [placed[row.user_id].distance for row in rows], atol=1e-9)
    assert (distances.min(axis=1) < own - 1e-9).mean() <= 0.01

    largest = shares.argmax(axis=1)  # genres are in order, so ties go to the smaller one
    common = sorted(set(largest), key=lambda genre: -(largest == genre).sum())[:7]
    groups = [shares[largest == genre] for genre in common] + [shares[~np.isin(largest, common)]]
    assert (own**2).sum() <= sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups if len(group))

    later = {row.user_id: row.segment for row in place_players(profiles, spark.read.parquet(os.path.join(out, "centres"))).collect()}
    assert np.mean([later[user] == row.segment for user, row in placed.items()]) >= 0.99
