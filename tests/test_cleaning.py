"""Cleaning jobs on hand-made rows with repeats, nulls and late fetches."""

import datetime

from ludex.plans import cleaning
from ludex.plans.sentiment import score_reviews
from ludex.tables import CATALOG_RAW_SCHEMA, USER_LIBRARY_SCHEMA, USER_REVIEWS_SCHEMA

T1 = datetime.datetime(2016, 10, 1)
T2 = datetime.datetime(2016, 12, 1)


def review(posted, item, recommend, text):
    return ("", posted, "", item, "No ratings yet", recommend, text)


def test_clean_reviews_latest_fetch_and_drops(spark):
    rows = [
        ("u1", "url", [review("Posted May 1, 2014.", "10", True, "old text")], T1),
        ("u1", "url", [review("Posted May 2, 2014.", "10", None, "good"), review("Posted May 2, 2014.", "10", None, "good"),
                       review("Posted May 3.", "11", True, "no year"), review("Posted May 4, 2014.", "", True, "bad id"),
                       review("Posted May 5, 2014.", "12", True, None)], T2),
        ("u2", "url", None, T1),
        ("u3", "url", [], T1),
    ]
    raw = spark.createDataFrame(rows, USER_REVIEWS_SCHEMA)
    got = [tuple(r) for r in cleaning.clean_reviews(raw).collect()]
    assert got == [("u1", datetime.date(2014, 5, 2), 10, False, "good", 2014)]
    report = dict(cleaning.review_drop_counts(cleaning.latest_review_elements(raw), kept=len(got)))
    assert report == {"posted_unparsed": 1, "item_id_invalid": 1, "review_null": 1, "repeat": 1, "kept": 1}


def test_clean_library_keeps_latest_snapshot_ties(spark):
    items_a = [("1", "Game", 10, 0), ("2", "Idle", 0, 0), ("x", "Bad id", 5, 1)]
    items_b = [("1", "Game", 10, 0), ("3", "Other", None, 0)]
    rows = [
        ("u1", 3, "p", "url", items_a, T2),
        ("u1", 2, "p", "url", items_b, T2),
        ("u1", 9, "p", "url", [("9", "Old", 99, 0)], T1),
        ("u2", 0, "p", "url", None, T1),
    ]
    raw = spark.createDataFrame(rows, USER_LIBRARY_SCHEMA)
    got = sorted((tuple(r) for r in cleaning.clean_library(raw).collect()), key=repr)
    assert got == sorted([("u1", 2, 1, "Game", 10), ("u1", 3, None, "Bad id", 5), ("u1", 3, 1, "Game", 10)], key=repr)
    snap = cleaning.library_latest_snapshot(raw.unionByName(raw))
    assert snap.count() == 3


def test_clean_catalog_median_and_keep_first(spark):
    def row(i, name, dev, date, price, genres, line):
        return (i, name, name, "pub", dev, date, price, genres, [], [], "u", "r", False, line)

    rows = [
        row("1", "A", "Acme", "2015-01-02", "10.00", ["Action"], 1),
        row("1", "A", "acme ", "2015-01-02", "12.00", ["Action", "RPG"], 2),
        row("2", "B", "  ", "Soon..", "Free To Play", [], 3),
        row("3", "C", None, "2014-02-30", "0", ["Indie", None], 4),
        row("4", "D", "Zed", "2016-05-05", "20", ["Indie"], 5),
        row(None, "E", "Zed", "2016-05-05", "1", ["Indie"], 6),
        row("x9", "F", "Zed", "2016-05-05", "1", ["Indie"], 7),
        row("5", "G", "Zed", None, "1", ["Indie"], 8),
    ]
    raw = spark.createDataFrame(rows, CATALOG_RAW_SCHEMA)
    got = {r.item_id: r for r in cleaning.clean_catalog(raw).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1].developer == "Acme" and got[1].price == 10.0 and got[1].year == 2015
    # Median of 10, 12, 0, 20 and 1 (repeats and the non-numeric id included) is 10.
    assert got[2].price == 10.0 and got[2].developer is None and got[2].year is None
    assert got[3].year is None
    genres = cleaning.catalog_genre(cleaning.clean_catalog(raw))
    assert sorted(r.genre for r in genres.collect()) == ["Action", "Indie", "Indie"]


def test_scoring_with_negation_and_booster(spark):
    lexicon = spark.createDataFrame(
        [("good", 1.9, "valence"), ("bad", -2.5, "valence"), ("not", -0.74, "negation"), ("very", 0.293, "booster")],
        "token string, valence double, kind string",
    )
    rows = [("u", datetime.date(2015, 1, 1), i, True, text, 2015) for i, text in enumerate(
        ["good", "not good", "very bad", "", "nothing here", "not very good at all"])]
    clean = spark.createDataFrame(rows, "user_id string, posted date, item_id bigint, recommend boolean, review string, year_posted int")
    plain = [r.sentiment_analysis for r in score_reviews(clean, lexicon).orderBy("item_id").collect()]
    adjusted = [r.sentiment_analysis for r in score_reviews(clean, lexicon, adjust=True).orderBy("item_id").collect()]
    assert plain == [2, 2, 0, 1, 1, 2]
    assert adjusted == [2, 0, 0, 1, 1, 0]


def test_lookups_return_one_row_for_unknown_keys(spark):
    from ludex import jobs
    from tests.conftest import data_dir

    root = data_dir("sf0.01")
    assert [tuple(r) for r in jobs.user_profile_lookup(spark, root, user_id="nobody_here").collect()] == [
        ("nobody_here", 0.0, 0.0, 0)
    ]
    assert [tuple(r) for r in jobs.developer_sentiment_lookup(spark, root, name="No Such Studio").collect()] == [
        ("No Such Studio", 0, 0)
    ]
    profile = {r.user_id: r for r in jobs.user_profile(spark, root).collect()}
    some = sorted(profile)[0]
    got_profile = jobs.user_profile_lookup(spark, root, user_id=some).first()
    assert got_profile.user_id == some and got_profile.n_items == profile[some].n_items
    assert abs(got_profile.spend - profile[some].spend) < 1e-6
    assert abs(got_profile.recommend_pct - profile[some].recommend_pct) < 1e-9
    sentiment = {r.developer: r for r in jobs.developer_sentiment(spark, root).collect()}
    dev = sorted(sentiment)[0]
    got = jobs.developer_sentiment_lookup(spark, root, name=dev.upper()).first()
    assert (got.developer, got.negative, got.positive) == (dev.upper(), sentiment[dev].negative, sentiment[dev].positive)


def test_caller_supplied_scorer(spark):
    from ludex.plans.sentiment import score_reviews_with

    rows = [("u", datetime.date(2015, 1, 1), i, True, text, 2015) for i, text in enumerate(["yes", "no", "", "meh"])]
    clean = spark.createDataFrame(rows, "user_id string, posted date, item_id bigint, recommend boolean, review string, year_posted int")
    # A made-up scorer for the test: +1 for "yes", -1 for "no", else 0.
    got = score_reviews_with(clean, lambda s: s.map({"yes": 1.0, "no": -1.0}).fillna(0.0)).orderBy("item_id")
    assert [r.sentiment_analysis for r in got.collect()] == [2, 0, 1, 1]


def test_common_columns(spark):
    from ludex.operators.profiling import common_columns

    a = spark.createDataFrame([(1, 2, 3)], "x int, y int, z int")
    b = spark.createDataFrame([(1, 2)], "z int, x int")
    assert common_columns(a, b) == ["x", "z"]
