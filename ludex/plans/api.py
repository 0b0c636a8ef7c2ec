"""The served questions, each in an all-keys batch form plus a one-key lookup.

Every batch query returns one row per key (developer, user, genre, year); the lookups
filter their inputs to the key first so Parquet statistics and partition pruning do
the cutting, then run the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators.ranking import top_n_per_group
from ludex.session import written

HUNDRED = 100.0


# ---------------------------------------------------------------- developer / year

def developer_year_summary(catalog: DataFrame) -> DataFrame:
    """Per case-folded developer and release year: item count and share of free items (%).

    Free means price = 0 after cleaning; imputed prices are never free.  The share is
    rounded to one decimal, ties to even.
    """
    return (
        catalog.where(F.col("developer").isNotNull() & F.col("year").isNotNull())
        .groupBy(F.lower("developer").alias("developer"), F.col("year").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.bround(F.lit(HUNDRED) * F.count_if(F.col("price") == 0) / F.count(F.lit(1)), 1).alias("free_pct"),
        )
    )


def developer_year_lookup(catalog: DataFrame, name: str) -> DataFrame:
    """Summary rows of one developer name, any letter case; unknown names give no rows."""
    one = catalog.where(F.lower("developer") == F.lower(F.lit(name)))
    return developer_year_summary(one).select("year", "n_items", "free_pct")


# ---------------------------------------------------------------- user profile

def _library_stats(library: DataFrame, catalog: DataFrame) -> DataFrame:
    owned = library.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("rows"))
    # An id with two catalogue rows contributes both prices.
    item_price = catalog.where(F.col("price").isNotNull()).groupBy("item_id").agg(F.sum("price").alias("item_price"))
    return (
        owned.join(item_price, "item_id", "left")
        .groupBy("user_id")
        .agg(
            F.coalesce(F.sum("item_price"), F.lit(0.0)).alias("spend"),
            F.count("item_id").alias("n_items"),
            F.sum("rows").alias("n_rows"),
        )
    )


def _review_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("user_id").agg(
        F.count_if(F.col("recommend")).alias("__rec"), F.count(F.lit(1)).alias("__reviews")
    )


def user_profile(library: DataFrame, scored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per user of the library or the reviews: spend on owned items, % recommending, items owned."""
    lib = _library_stats(library, catalog)
    rev = _review_counts(scored)
    return lib.join(rev, "user_id", "full").select(
        "user_id",
        F.coalesce(F.col("spend"), F.lit(0.0)).cast("double").alias("spend"),
        F.coalesce(F.lit(HUNDRED) * F.col("__rec") / F.col("__reviews"), F.lit(0.0)).cast("double").alias("recommend_pct"),
        F.coalesce(F.col("n_items"), F.lit(0)).cast("bigint").alias("n_items"),
    )


def user_profile_library_rows(library: DataFrame, scored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Variant profile: recommendation rate as a rounded mean, item count as library rows."""
    lib = _library_stats(library, catalog)
    rev = _review_counts(scored)
    return (
        lib.join(rev, "user_id", "full")
        .select(
            "user_id",
            F.coalesce(F.col("spend"), F.lit(0.0)).cast("double").alias("spend"),
            F.coalesce(F.bround(F.lit(HUNDRED) * (F.col("__rec") / F.col("__reviews")), 1), F.lit(0.0))
            .cast("double")
            .alias("recommend_pct"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        )
    )


def user_profile_lookup(spark: SparkSession, library: DataFrame, scored: DataFrame, catalog: DataFrame, user_id: str) -> DataFrame:
    """Exactly one profile row for ``user_id``; an unknown id gives zeros."""
    key = F.col("user_id") == F.lit(user_id)
    found = user_profile(library.where(key), scored.where(key), catalog)
    # The zero row joins the found row (if any) by union; every measure is >= 0.
    zero = spark.range(1).select(
        F.lit(user_id).alias("user_id"),
        F.lit(0.0).alias("spend"),
        F.lit(0.0).alias("recommend_pct"),
        F.lit(0).cast("bigint").alias("n_items"),
    )
    return found.unionByName(zero).groupBy("user_id").agg(
        F.max("spend").alias("spend"), F.max("recommend_pct").alias("recommend_pct"), F.max("n_items").alias("n_items")
    )


# ---------------------------------------------------------------- genre players

def _playtime_by_name(library: DataFrame) -> DataFrame:
    """Per user and exact item name, total playtime over distinct library rows."""
    return (
        library.where(F.col("item_name").isNotNull())
        .groupBy("user_id", "item_name")
        .agg(F.sum("playtime_forever").alias("minutes"))
    )


def _genre_name_counts(genres: DataFrame, with_year: bool) -> DataFrame:
    """How many distinct catalogue-genre rows each (genre, name[, year]) has.

    A library row matching k distinct genre rows of a genre counts k times, so the
    name-level multiplicity stands in for the row-level join.
    """
    keys = ["genre", "item_name"] + (["year"] if with_year else [])
    return (
        genres.where(F.col("item_name").isNotNull())
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("k"))
    )


def genre_user_hours(library: DataFrame, genres: DataFrame) -> DataFrame:
    """Hours per (genre, user) over exact item-name matches.

    Each name's genres are one row of a small table.  Where it can go to every task, a user's
    rows are summed where they lie, and only the sums are shuffled.
    """
    counts = _genre_name_counts(genres, with_year=False)
    listed = written(counts.groupBy("item_name").agg(F.collect_list(F.struct("genre", "k")).alias("listed")), "genres_by_name")
    return (
        library.join(listed, "item_name")
        .select("user_id", "playtime_forever", F.inline("listed"))
        .groupBy("genre", "user_id")
        .agg(F.sum(F.col("playtime_forever") * F.col("k")).cast("bigint").alias("hours"))
    )


def genre_top_player(library: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre, the user with the most playtime on the genre's items (ties: smallest id)."""
    ranked = top_n_per_group(
        genre_user_hours(library, genres), ["genre"], 1, [F.col("hours").desc(), F.col("user_id")]
    )
    return ranked.select("genre", "user_id", "hours")


def genre_top_player_years(library: DataFrame, genres: DataFrame) -> DataFrame:
    """For each genre's top player, the player's hours in that genre per release year."""
    # Known first, the few top players pick their rows out of the library without a shuffle.
    top = written(genre_top_player(library, genres).select("genre", "user_id"), "top_players")
    mine = _playtime_by_name(library.join(top.select("user_id").distinct(), "user_id", "left_semi"))
    counts = _genre_name_counts(genres, with_year=True).where(F.col("year").isNotNull())
    return (
        mine.join(top, "user_id")
        .join(counts, ["genre", "item_name"])
        .groupBy("genre", "user_id", F.col("year").cast("int").alias("year"))
        .agg(F.sum(F.col("minutes") * F.col("k")).cast("bigint").alias("hours"))
    )


def genre_player_lookup(library: DataFrame, genres: DataFrame, genre: str) -> DataFrame:
    """The top player's hours per release year for one genre (exact, case-sensitive)."""
    one = genres.where(F.col("genre") == F.lit(genre))
    return genre_top_player_years(library, one).select("user_id", "year", "hours")


def list_genres(genres: DataFrame) -> DataFrame:
    """Genre values the genre queries accept (exact text, case-sensitive)."""
    return genres.select("genre").distinct()


def genre_yearly_hours_all_users(library: DataFrame, genres: DataFrame, catalog: DataFrame) -> DataFrame:
    """Variant genre query matched on item id: top user per genre, and yearly hours of all users."""
    genre_items = genres.select("genre", "item_id").where(F.col("item_id").isNotNull()).distinct()
    per_item = library.where(F.col("item_id").isNotNull()).groupBy("user_id", "item_id").agg(
        F.sum("playtime_forever").alias("minutes")
    )
    user_hours = per_item.join(genre_items, "item_id").groupBy("genre", "user_id").agg(F.sum("minutes").alias("h"))
    top = top_n_per_group(user_hours, ["genre"], 1, [F.col("h").desc(), F.col("user_id")]).select(
        "genre", F.col("user_id").alias("top_user")
    )
    item_minutes = per_item.groupBy("item_id").agg(F.sum("minutes").alias("minutes"))
    item_years = catalog.where(F.col("year").isNotNull()).select("item_id", "year")
    yearly = (
        item_minutes.join(genre_items, "item_id")
        .join(item_years, "item_id")
        .groupBy("genre", F.col("year").cast("int").alias("year"))
        .agg(F.sum("minutes").cast("bigint").alias("hours"))
    )
    return yearly.join(top, "genre").select("genre", "top_user", "year", "hours")


# ---------------------------------------------------------------- best developers

def top_developers_by_year(scored: DataFrame, catalog: DataFrame, min_sentiment: int = 1) -> DataFrame:
    """Per year, the three developers whose items released that year got the most
    recommending reviews with sentiment >= ``min_sentiment`` posted that same year."""
    # Conditional counts instead of filters keep the sentiment scoring after the review
    # de-duplication (a filter on it would be pushed below).
    per_item_year = (
        scored.where(F.col("year_posted").isNotNull())
        .groupBy("item_id", F.col("year_posted").alias("year"))
        .agg(F.count_if(F.col("recommend") & (F.col("sentiment_analysis") >= min_sentiment)).alias("c"))
        .where(F.col("c") > 0)
    )
    items = catalog.where(F.col("developer").isNotNull() & F.col("year").isNotNull()).select("item_id", "year", "developer")
    counts = (
        per_item_year.join(items, ["item_id", "year"])
        .groupBy(F.col("year").cast("int").alias("year"), "developer")
        .agg(F.sum("c").cast("bigint").alias("n"))
    )
    ranked = top_n_per_group(counts, ["year"], 3, [F.col("n").desc(), F.col("developer")])
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "developer", "n")


def best_developers_lookup(scored: DataFrame, catalog: DataFrame, year: int) -> DataFrame:
    """The three best developers of one year (no rows for a year without matches)."""
    one = top_developers_by_year(
        scored.where(F.col("year_posted") == year), catalog.where(F.col("year") == year)
    )
    return one.select("rank", "developer", "n")


def top_items_developers_by_year(scored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Variant: per release year, the three most recommended items and their developers."""
    counts = (
        scored.groupBy("item_id")
        .agg(F.count_if(F.col("recommend") & (F.col("sentiment_analysis") > 0)).alias("n"))
        .where(F.col("n") > 0)
    )
    year_items = catalog.where(F.col("year").isNotNull()).select("year", "item_id").distinct()
    ranked = top_n_per_group(
        year_items.join(counts, "item_id"), ["year"], 3, [F.col("n").desc(), F.col("item_id")]
    )
    rows = catalog.where(F.col("year").isNotNull()).select("item_id", "year", "developer")
    return ranked.join(rows, ["item_id", "year"]).select(
        F.col("year").cast("int").alias("year"),
        F.col("rank").cast("int").alias("rank"),
        "item_id",
        F.col("n").cast("bigint").alias("n"),
        "developer",
    )


# ---------------------------------------------------------------- developer sentiment

def _item_sentiment(scored: DataFrame, negative_class: int, positive_class: int) -> DataFrame:
    """Per item: counts of the two classes (pre-aggregated before any catalogue join)."""
    return scored.groupBy("item_id").agg(
        F.count_if(F.col("sentiment_analysis") == negative_class).alias("neg"),
        F.count_if(F.col("sentiment_analysis") == positive_class).alias("pos"),
    )


def developer_sentiment(scored: DataFrame, catalog: DataFrame, fold_case: bool = True) -> DataFrame:
    """Per developer: negative (class 0) and positive (class 2) reviews on its items.

    Every (review, catalogue row) match counts, so a review of an id listed twice
    for one developer counts twice.  Developers without reviews get zeros.
    """
    dev = F.lower("developer") if fold_case else F.col("developer")
    rows = catalog.where(F.col("developer").isNotNull()).select("item_id", dev.alias("developer"))
    per_item = _item_sentiment(scored, 0, 2)
    return (
        rows.join(per_item, "item_id", "left")
        .groupBy("developer")
        .agg(
            F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negative"),
            F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positive"),
        )
    )


def developer_sentiment_lookup(spark: SparkSession, scored: DataFrame, catalog: DataFrame, name: str) -> DataFrame:
    """Exactly one row for ``name`` (any letter case); an unknown developer gives zeros."""
    one = catalog.where(F.lower("developer") == F.lower(F.lit(name)))
    found = developer_sentiment(scored, one).select(
        F.lit(name).alias("developer"), "negative", "positive"
    )
    zero = spark.range(1).select(
        F.lit(name).alias("developer"), F.lit(0).cast("bigint").alias("negative"), F.lit(0).cast("bigint").alias("positive")
    )
    return found.unionByName(zero).groupBy("developer").agg(
        F.max("negative").alias("negative"), F.max("positive").alias("positive")
    )


def developer_sentiment_neutral_negative(scored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Variant: per exact developer text, each review of its distinct items counted once;
    positive = class 2, negative = class 1 (neutral)."""
    items = catalog.where(F.col("developer").isNotNull()).select("developer", "item_id").distinct()
    per_item = _item_sentiment(scored, 1, 2)
    return (
        items.join(per_item, "item_id", "left")
        .groupBy("developer")
        .agg(
            F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positive"),
            F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negative"),
        )
    )
