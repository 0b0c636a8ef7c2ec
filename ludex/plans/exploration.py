"""Exploration tables: value counts, top-k reports, histograms, profiles, word counts.

These are the tables behind the exploratory charts; drawing is left to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.text import word_tokens
from ludex.operators.histogram import auto_histogram, binned_density, fixed_histogram
from ludex.operators.profiling import column_profile, describe_numeric, nested_null_profile, union_all
from ludex.operators.ranking import top_n


def _ranked(df: DataFrame, n: int, order: list, columns: list) -> DataFrame:
    return top_n(df, n, order).select(F.col("rank").cast("int").alias("rank"), *columns)


def top_items_with_names(scored: DataFrame, catalog: DataFrame, condition, count_name: str, n: int = 10) -> DataFrame:
    """The ``n`` catalogue items with the most reviews meeting ``condition``, with names."""
    # A conditional count rather than a filter: a filter on the sentiment class would be
    # pushed below the review de-duplication and score every raw element there.
    counts = scored.groupBy("item_id").agg(F.count_if(condition).alias(count_name)).where(F.col(count_name) > 0)
    named = counts.join(catalog.select("item_id", "item_name"), "item_id")
    order = [F.col(count_name).desc(), F.col("item_id"), F.col("item_name")]
    return _ranked(named, n, order, ["item_id", "item_name", count_name])


def top_recommended_items(scored: DataFrame, catalog: DataFrame) -> DataFrame:
    """The ten catalogue items with the most recommending reviews, with names."""
    return top_items_with_names(scored, catalog, F.col("recommend"), "recommend_count")


def top_negative_items(scored: DataFrame, catalog: DataFrame) -> DataFrame:
    """The ten catalogue items with the most negative reviews, with names."""
    return top_items_with_names(scored, catalog, F.col("sentiment_analysis") == 0, "negative_count")


def top_positive_items(scored: DataFrame, catalog: DataFrame) -> DataFrame:
    """The ten catalogue items with the most positive reviews, with names."""
    return top_items_with_names(scored, catalog, F.col("sentiment_analysis") == 2, "positive_count")


def most_active_reviewers(reviews: DataFrame, n: int = 10) -> DataFrame:
    """The ten users with the most clean reviews."""
    counts = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    return _ranked(counts, n, [F.col("n_reviews").desc(), F.col("user_id")], ["user_id", "n_reviews"])


def most_recommended_items(reviews: DataFrame, n: int = 10) -> DataFrame:
    """The ten item ids with the most recommending reviews, catalogue or not."""
    counts = reviews.where(F.col("recommend")).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_recommend"))
    return _ranked(counts, n, [F.col("n_recommend").desc(), F.col("item_id")], ["item_id", "n_recommend"])


def genre_counts(genres: DataFrame) -> DataFrame:
    """Catalogue items per genre."""
    return genres.groupBy("genre").agg(F.count(F.lit(1)).alias("n_items"))


def developer_counts(catalog: DataFrame, n: int = 10) -> DataFrame:
    """The ten developers with the most catalogue items."""
    counts = catalog.where(F.col("developer").isNotNull()).groupBy("developer").agg(F.count(F.lit(1)).alias("n_items"))
    return _ranked(counts, n, [F.col("n_items").desc(), F.col("developer")], ["developer", "n_items"])


def recommend_counts(reviews: DataFrame) -> DataFrame:
    """Clean reviews that recommend and that do not."""
    return reviews.groupBy("recommend").agg(F.count(F.lit(1)).alias("n"))


def sentiment_counts(scored: DataFrame) -> DataFrame:
    """Scored reviews per sentiment class."""
    return scored.groupBy(F.col("sentiment_analysis").cast("int").alias("sentiment_analysis")).agg(
        F.count(F.lit(1)).alias("n")
    )


def top_played_rows(library: DataFrame, n: int = 10) -> DataFrame:
    """The ten clean library rows with the most playtime."""
    order = [
        F.col("playtime_forever").desc(),
        F.col("user_id"),
        F.col("item_id").asc_nulls_last(),
        F.col("item_name"),
    ]
    return _ranked(library, n, order, ["user_id", "items_count", "item_id", "item_name", "playtime_forever"])


# ---------------------------------------------------------------- distributions

def library_size_histogram(library: DataFrame) -> DataFrame:
    """Reported library sizes in 30 bins over [0, 3000]."""
    return fixed_histogram(library, "items_count", 0, 3000, 30)


def playtime_histogram(library: DataFrame) -> DataFrame:
    """Playtime per owned item in 30 bins over [0, 1500]."""
    return fixed_histogram(library, "playtime_forever", 0, 1500, 30)


def recent_playtime_histogram(recent_items: DataFrame) -> DataFrame:
    """Two-week playtime of latest-snapshot items with playtime > 0, repeats once."""
    return fixed_histogram(recent_items.distinct(), "playtime_2weeks", 0, 100, 100)


def price_histogram(catalog: DataFrame) -> DataFrame:
    """Catalogue prices in 30 bins over [0, 120]."""
    return fixed_histogram(catalog, "price", 0, 120, 30)


def price_histogram_low(catalog: DataFrame) -> DataFrame:
    """Catalogue prices in 20 bins over [0, 60]."""
    return fixed_histogram(catalog, "price", 0, 60, 20)


def library_size_histogram_auto(library: DataFrame) -> DataFrame:
    """Reported library sizes in 30 bins over the data's own range."""
    return auto_histogram(library, "items_count", 30)


def library_size_density(library: DataFrame) -> DataFrame:
    """Smoothed density curve of reported library sizes."""
    return binned_density(library, "items_count")


# ---------------------------------------------------------------- profiles

def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, row count and non-null count of every top-level column of the raw tables."""
    return union_all([column_profile(df, name) for name, df in tables.items()])


def null_profile(user_reviews: DataFrame, user_library: DataFrame) -> DataFrame:
    """Null counts of every field inside the nested review and library arrays."""
    return nested_null_profile(user_reviews, "reviews", "user_reviews").unionByName(
        nested_null_profile(user_library, "items", "user_library")
    )


def numeric_description(library: DataFrame, scored: DataFrame) -> DataFrame:
    """Descriptive statistics of the clean library and scored review columns."""
    return describe_numeric(library, ["items_count", "item_id", "playtime_forever"], "items").unionByName(
        describe_numeric(scored, ["item_id", "year_posted", "sentiment_analysis"], "reviews_sa")
    )


# ---------------------------------------------------------------- words

def word_frequencies(texts: DataFrame, column: str, stop_words: DataFrame) -> DataFrame:
    """Occurrences of every word over all rows of ``column``, stop words removed.

    Counting happens before the stop-word anti-join, so the join sees one row per
    distinct word.
    """
    counts = (
        texts.select(F.explode(word_tokens(F.col(column))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stops = stop_words.select("word").distinct()
    return counts.join(stops, "word", "left_anti")


# ---------------------------------------------------------------- approximate statistics

def approx_distinct_reviewers_per_item(reviews: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Distinct reviewers per item from a HyperLogLog sketch of ``2**log_buckets`` buckets,
    which is near exact for items of few reviewers."""
    sketch = F.hll_sketch_agg("user_id", log_buckets)
    return reviews.groupBy("item_id").agg(F.hll_sketch_estimate(sketch).cast("double").alias("n_users_est"))


QUANTILE_POINTS = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_playtime_quantiles(library: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles of playtime; rank error at most rows / ``accuracy``."""
    points = F.array(*[F.lit(p) for p in QUANTILE_POINTS])
    q = library.agg(F.percentile_approx("playtime_forever", points, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        points[F.col("i")].cast("double").alias("p"), F.col("value").cast("bigint").alias("value")
    )


def price_by_year(catalog: DataFrame) -> DataFrame:
    """Per release year: items, share of free items (%) and exact price quartiles.

    Prices include imputed ones; quartiles interpolate linearly between order
    statistics.  Years that are unknown are left out.
    """
    return catalog.where(F.col("year").isNotNull()).groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_items"),
        (F.lit(100.0) * F.count_if(F.col("price") == 0) / F.count(F.lit(1))).alias("free_pct"),
        F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
    ).select(
        "year",
        "n_items",
        "free_pct",
        F.col("q")[0].alias("price_q25"),
        F.col("q")[1].alias("price_median"),
        F.col("q")[2].alias("price_q75"),
    )
