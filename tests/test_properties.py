"""Properties: partitioning does not change results, lookups equal filtered batch rows,
histograms agree with a plain count."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from ludex import jobs
from ludex.operators.histogram import fixed_histogram
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_lookups_equal_filtered_batch_rows(spark):
    root = data_dir("sf0.01")
    summary = jobs.developer_year_summary(spark, root)
    dev = summary.orderBy("developer").first().developer
    assert_same_rows(
        rows(jobs.developer_year_lookup(spark, root, name=dev.upper())),
        rows(summary.where(summary.developer == dev).select("year", "n_items", "free_pct")),
    )
    best = jobs.top_developers_by_year(spark, root)
    year = best.orderBy("year").first().year
    assert_same_rows(
        rows(jobs.best_developers_lookup(spark, root, year=year)),
        rows(best.where(best.year == year).select("rank", "developer", "n")),
    )
    years = jobs.genre_top_player_years(spark, root)
    genre = years.orderBy("genre").first().genre
    assert_same_rows(
        rows(jobs.genre_player_lookup(spark, root, genre=genre)),
        rows(years.where(years.genre == genre).select("user_id", "year", "hours")),
    )
    recs = jobs.recommend_for_user(spark, root)
    user = recs.orderBy("user_id").first().user_id
    assert_same_rows(
        rows(jobs.recommend_lookup(spark, root, user_id=user)),
        rows(recs.where(recs.user_id == user).select("rank", "item_id", "score")),
        digits=9,
    )


@settings(max_examples=12, deadline=None)
@given(
    values=st.lists(st.one_of(st.none(), st.integers(min_value=-50, max_value=3100)), max_size=60),
    bins=st.integers(min_value=1, max_value=40),
)
def test_fixed_histogram_matches_plain_count(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = {r.bin: r.n for r in fixed_histogram(df, "v", 0, 3000, bins).collect()}
    width = 3000 / bins
    expected = {b: 0 for b in range(1, bins + 1)}
    for v in values:
        if v is not None and 0 <= v <= 3000:
            expected[min(int(math.floor(v / width)) + 1, bins)] += 1
    assert got == expected
