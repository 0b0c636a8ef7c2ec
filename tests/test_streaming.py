"""Stream jobs: restart without loss or repeats, late older fetches ignored."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from ludex.operators.latest import latest_rows
from ludex.plans.cleaning import library_latest_snapshot
from ludex.session import new_output_dir, path_exists
from ludex.streaming import jobs as stream_jobs
from ludex.tables import USER_REVIEWS_SCHEMA
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def land_in_parts(df, folder, parts):
    """Write ``df`` in ``parts`` separate landings, returning the landing folder."""
    landing = os.path.join(folder, "landing")
    keyed = df.withColumn("__p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    return landing, [keyed.where(F.col("__p") == p).drop("__p") for p in range(parts)]


def test_library_latest_ignores_late_older_fetches(spark):
    lib = spark.read.parquet(os.path.join(data_dir("sf0.001"), "user_library.parquet"))
    folder = new_output_dir(spark, "test_stream_library")
    landing, _ = land_in_parts(lib, folder, 1)
    out, checkpoint = os.path.join(folder, "out"), os.path.join(folder, "checkpoint")
    # Newest fetches land first, older ones late.
    newest = latest_rows(lib, "user_id", "crawled_at")
    newest.write.mode("append").parquet(landing)
    stream_jobs.stream_library_latest(spark, landing, out, checkpoint)
    lib.exceptAll(newest).write.mode("append").parquet(landing)
    stream_jobs.stream_library_latest(spark, landing, out, checkpoint)
    got = stream_jobs.read_library_snapshot(spark, out).collect()
    expected = library_latest_snapshot(lib).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in expected])


def test_library_latest_with_compaction_after_every_batch(spark):
    lib = spark.read.parquet(os.path.join(data_dir("sf0.001"), "user_library.parquet"))
    folder = new_output_dir(spark, "test_stream_library_compact")
    landing = os.path.join(folder, "landing")
    lib.repartition(4, F.xxhash64(*lib.columns)).write.parquet(landing)
    out, checkpoint = os.path.join(folder, "out"), os.path.join(folder, "checkpoint")
    stream_jobs.stream_library_latest(spark, landing, out, checkpoint, max_files=1, compact_every=1)
    assert path_exists(spark, os.path.join(out, "snapshot", "_compacted"))
    got = stream_jobs.read_library_snapshot(spark, out).collect()
    expected = library_latest_snapshot(lib).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in expected])


def test_scored_reviews_follow_the_newest_fetch(spark):
    # Made-up reviews: ann's older fetch lands late, her two newest ones tie with one text each
    # and one in common; bob's newest fetch is empty.
    def review(item, text):
        return ("", "Posted May 1, 2015.", "", item, "", True, text)

    first = [
        ("ann", "", [review("1", "good"), review("1", "good good")], datetime(2017, 2, 1)),
        ("ann", "", [review("1", "good"), review("1", "bad"), review("x", "bad")], datetime(2017, 2, 1)),
        ("bob", "", [review("1", "bad")], datetime(2017, 1, 1)),
    ]
    late = [("ann", "", [review("1", "bad bad")], datetime(2016, 1, 1)), ("bob", "", None, datetime(2017, 3, 1))]
    lexicon = spark.createDataFrame([("good", 3.0, "valence"), ("bad", -3.0, "valence")], "token string, valence double, kind string")
    catalog = spark.createDataFrame([(1, "Studio")], "item_id bigint, developer string")
    folder = new_output_dir(spark, "test_stream_scores")
    landing, out, checkpoint = (os.path.join(folder, name) for name in ("landing", "out", "checkpoint"))
    counts = []
    for rows in (first, late):
        spark.createDataFrame(rows, USER_REVIEWS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream_jobs.stream_developer_sentiment(spark, landing, lexicon, out, checkpoint)
        counts += [tuple(r) for r in stream_jobs.read_developer_sentiment(spark, out, catalog).collect()]
    assert counts == [("studio", 2, 2), ("studio", 1, 2)]


def test_readers_before_anything_landed(spark):
    folder = new_output_dir(spark, "test_stream_empty")
    assert stream_jobs.read_streamed_reviews(spark, folder).count() == 0
    assert stream_jobs.read_library_snapshot(spark, folder).count() == 0
