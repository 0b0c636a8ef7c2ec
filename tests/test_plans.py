"""Physical-plan properties: no all-pairs joins, filters reach the scans, columns pruned."""

import re

import pytest

from ludex import jobs
from ludex.plans import api
from tests.conftest import data_dir

LAZY_JOBS = [
    "developer_year_summary", "user_profile", "genre_top_player", "genre_top_player_years",
    "top_developers_by_year", "developer_sentiment", "top_recommended_items", "most_active_reviewers",
    "review_word_frequencies", "user_item_scores", "describe_numeric", "table_profile", "null_profile",
    "user_profile_lookup", "developer_sentiment_lookup", "genre_yearly_hours_all_users",
    "top_items_developers_by_year", "price_histogram", "library_size_histogram_auto",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_all_pairs_joins(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_user_lookup_key_reaches_both_scans(spark):
    text = formatted(jobs.user_profile_lookup(spark, data_dir("sf0.01"), user_id="someone"))
    scans = [block for block in text.split("Scan parquet")[1:] if "user_library" in block or "user_reviews" in block]
    assert scans
    assert all("EqualTo(user_id,someone)" in block.split("ReadSchema")[0] for block in scans)


def test_catalogue_scans_read_only_needed_columns(spark):
    text = formatted(jobs.genre_counts(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    catalog = [s for s in schemas if "genres" in s or "app_name" in s]
    assert catalog
    for unused in ("tags", "specs", "url", "publisher", "title", "early_access"):
        assert all(f"{unused}:" not in s for s in catalog)


def test_scoring_adds_no_explode_or_shuffle(spark):
    root = data_dir("sf0.01")
    clean = plan_of(jobs.reviews(spark, root))
    scored = plan_of(jobs.scored(spark, root))

    def review_exchanges(plan):
        # Lines under a scalar subquery (the lexicon's bucket aggregation) start with ':'
        # in the tree; they are not shuffles of reviews.
        return [
            line for line in plan.splitlines()
            if "Exchange hashpartitioning" in line and not line.lstrip().startswith(":")
        ]

    assert len(review_exchanges(scored)) == len(review_exchanges(clean))
    assert scored.count("Generate") == clean.count("Generate")


def without_broadcast(spark, make) -> str:
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return plan_of(make())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_library_items_are_not_shuffled_again(spark):
    plan = without_broadcast(spark, lambda: jobs.library(spark, data_dir("sf0.01")))
    assert "Exchange" in plan
    assert "Exchange" not in plan.split("Generate explode")[0]


def test_review_texts_are_not_shuffled_again(spark):
    plan = without_broadcast(spark, lambda: jobs.reviews(spark, data_dir("sf0.01")))
    assert "Exchange" in plan
    assert "Exchange" not in plan.split("Generate explode")[0]


def test_items_never_played_are_not_shuffled(spark):
    plan = without_broadcast(spark, lambda: jobs.library(spark, data_dir("sf0.01")))
    fetches = plan.split("Generate explode")[1].split("Exchange")[1]
    assert "filter(items" in fetches and "playtime_forever" in fetches


def test_playtime_is_summed_by_genre_before_it_is_shuffled(spark):
    # Made-up library: two players with 50 items each, all of one genre.
    items = [(u, f"item {i}", 10) for u in ("a", "b") for i in range(50)]
    library = spark.createDataFrame(items, "user_id string, item_name string, playtime_forever bigint")
    genres = spark.createDataFrame([(f"item {i}", "Action", 2015) for i in range(50)], "item_name string, genre string, year int")
    hours = api.genre_user_hours(library, genres)
    assert plan_of(hours).count("Exchange hashpartitioning") == 1
    assert sorted(tuple(r) for r in hours.collect()) == [("Action", "a", 500), ("Action", "b", 500)]
