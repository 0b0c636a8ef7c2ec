"""Jobs without reference SQL, checked by their defining properties at sf0.01."""

import bisect
import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ludex import jobs
from ludex.plans.batch import REVIEWS_SCHEMA, merge_reviews
from ludex.session import new_output_dir
from ludex.streaming import jobs as stream_jobs
from ludex.tables import REVIEW_STRUCT, read_raw
from tests.compare import assert_same_rows
from tests.conftest import data_dir

@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_approx_distinct_within_five_percent(spark, root):
    est = {r.item_id: r.n_users_est for r in jobs.approx_distinct_reviewers_per_item(spark, root).collect()}
    exact = {
        r.item_id: r.n
        for r in jobs.reviews(spark, root).groupBy("item_id").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[i] - exact[i]) <= 0.05 * exact[i] for i in exact)


def test_approx_quantiles_rank_condition(spark, root):
    values = sorted(r[0] for r in jobs.library(spark, root).select("playtime_forever").collect())
    n = len(values)
    for r in jobs.approx_playtime_quantiles(spark, root).collect():
        first = bisect.bisect_left(values, r.value) + 1
        last = bisect.bisect_right(values, r.value)
        assert first <= last, "value must occur"
        target = r.p * n
        assert first - 0.01 * n <= target <= last + 0.01 * n


def test_serving_sample_is_whole_table_below_cap(spark, root):
    sample = jobs.library_serving_sample(spark, root)
    assert_same_rows([tuple(r) for r in sample.collect()], [tuple(r) for r in jobs.library(spark, root).collect()])


def test_merge_replaces_only_reviewed_items_of_the_newest_lines(spark):
    # Made-up reviews.
    day = date(2015, 5, 1)
    old = [("ann", day, 1, True, "old", 2015), ("ann", day, 2, True, "stays", 2015), ("bob", day, 1, True, "stays", 2015)]

    def line(user, text, landed):
        return (user, [("", "Posted May 1, 2015.", "", "1", "", None, text)], datetime(2017, 5, landed))

    lines = [line("ann", "newest", 2), line("ann", "newest", 2), line("ann", "late", 1), line("cat", "new", 1)]
    merged = merge_reviews(
        spark.createDataFrame(old, REVIEWS_SCHEMA),
        spark.createDataFrame(lines, f"user_id string, reviews array<{REVIEW_STRUCT}>, landed_at timestamp_ntz"),
    )
    expected = [*old[1:], ("ann", day, 1, False, "newest", 2015), ("cat", day, 1, False, "new", 2015)]
    assert_same_rows([tuple(r) for r in merged.collect()], expected)


def test_refresh_reports_rows_of_each_table(spark, root):
    counts = dict(tuple(r) for r in jobs.refresh_served_tables(spark, root).collect())
    assert counts["reviews"] == jobs.reviews(spark, root).count()
    assert counts["reviews_sa"] == counts["reviews"]
    assert counts["items"] == counts["items_mini"] == jobs.library(spark, root).count()
    assert counts["catalog"] == jobs.catalog(spark, root).count()
    assert counts["catalog_genre"] == jobs.genres(spark, root).count()


def test_streamed_developer_sentiment_equals_batch(spark, root):
    raw = read_raw(spark, root, "user_reviews")
    folder = new_output_dir(spark, "test_stream_sentiment")
    landing = os.path.join(folder, "landing")
    raw.repartition(4, F.xxhash64(*raw.columns)).write.parquet(landing)
    catalog, lexicon = jobs.catalog(spark, root), read_raw(spark, root, "sentiment_lexicon")
    out = os.path.join(folder, "out")
    stream_jobs.stream_developer_sentiment(spark, landing, lexicon, out, os.path.join(folder, "cp"), max_files=1)
    got = stream_jobs.read_developer_sentiment(spark, out, catalog).collect()
    expected = jobs.developer_sentiment(spark, root).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in expected])
