"""Reports across the served tables: unmatched rows, review lengths, items, missing words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.text import lexicon_tokens
from ludex.operators.quantiles import exact_quantiles, value_counts
from ludex.plans.sentiment import score_reviews
from ludex.session import written

LINKS = ("library_item_id", "library_item_name", "review_item_id", "review_user_id")
LENGTH_SHARES = {"q25": 0.25, "median": 0.5, "q75": 0.75, "q90": 0.9, "q99": 0.99}


def table_link_report(library: DataFrame, reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows that find no partner where the answers join them: one row for each link.

    Returns link, n_rows, n_unmatched_rows and n_unmatched_values.  Every table is read
    once: a row sends its values to all links it takes part in, and one count by link and
    value tells which values both sides hold.
    """

    def sent(table: DataFrame, asks: dict[str, str], offers: dict[str, str]) -> DataFrame:
        def entries(columns: dict[str, str], rows: int) -> list[Column]:
            return [F.struct(F.lit(link).alias("link"), F.col(c).cast("string").alias("value"), F.lit(rows).alias("rows")) for link, c in columns.items()]

        both = table.select(F.explode(F.array(*entries(asks, 1), *entries(offers, 0))).alias("e")).select("e.*")
        return both.where("rows = 1 or value is not null")

    names, items = {"library_item_name": "item_name"}, {"library_item_id": "item_id"}
    parts = [
        sent(library, items | names, {"review_user_id": "user_id"}),
        sent(reviews, {"review_item_id": "item_id", "review_user_id": "user_id"}, {}),
        sent(catalog, {}, items | names | {"review_item_id": "item_id"}),
    ]
    values = reduce(DataFrame.union, parts).groupBy("link", "value").agg(F.sum("rows").alias("rows"), (F.min("rows") == 0).alias("found"))
    lost = (F.col("rows") > 0) & ~F.col("found")
    counts = values.groupBy("link").agg(
        F.sum("rows").alias("n_rows"),
        F.sum(F.when(lost, F.col("rows"))).alias("n_unmatched_rows"),
        F.count_if(lost & F.col("value").isNotNull()).alias("n_unmatched_values"),
    )
    links = library.sparkSession.createDataFrame([(link,) for link in LINKS], "link string")
    return links.join(counts, "link", "left").select("link", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns[1:]])


def review_length_profile(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Distribution of review lengths in words for each sentiment class, quantiles exact."""
    counted = reviews.withColumn("words", F.size(lexicon_tokens(F.col("review"))).cast("bigint"))
    counts = written(value_counts(score_reviews(counted, lexicon, keep=("words",)), "sentiment_analysis", "words"), "value_counts")
    stats = counts.groupBy("sentiment_analysis").agg(
        F.sum("n").alias("n_reviews"),
        (F.sum(F.col("words") * F.col("n")) / F.sum("n")).alias("mean_words"),
        F.min("words").alias("min_words"),
        F.max("words").alias("max_words"),
    )
    quantiles = exact_quantiles(counts, "sentiment_analysis", "words", LENGTH_SHARES)
    return stats.join(quantiles, "sentiment_analysis").select(
        "sentiment_analysis", "n_reviews", "mean_words", "min_words", *LENGTH_SHARES, "max_words"
    )


def item_overview(catalog: DataFrame, library: DataFrame, scored: DataFrame) -> DataFrame:
    """Everything known about each item on one row: players, playtime, reviews, mood.

    Plays and reviews meet in one aggregate by user and item, which tells who reviewed an
    item without playing it, and are then summed up by item.
    """
    none = F.lit(None)
    plays = library.select("user_id", "item_id", F.col("playtime_forever").alias("minutes"), *[none.cast(k).alias(c) for c, k in (("recommend", "boolean"), ("mood", "int"))])
    reviewed = scored.select("user_id", "item_id", none.cast("bigint").alias("minutes"), "recommend", F.col("sentiment_analysis").alias("mood"))
    pairs = plays.unionByName(reviewed).where("item_id is not null").groupBy("user_id", "item_id").agg(
        F.max("minutes").alias("minutes"),
        F.count("mood").alias("n_reviews"),
        F.count_if(F.col("recommend")).alias("n_recommended"),
        F.count_if(F.col("mood") == 0).alias("n_negative"),
        F.count_if(F.col("mood") == 2).alias("n_positive"),
    )
    pairs = written(pairs, "user_items")
    sums = {"n_reviews": F.sum("n_reviews"), "n_recommended": F.sum("n_recommended"), "n_negative": F.sum("n_negative"), "n_positive": F.sum("n_positive")}
    items = pairs.groupBy("item_id").agg(
        F.count("minutes").alias("n_players"),
        F.sum("minutes").alias("minutes"),
        *[total.alias(name) for name, total in sums.items()],
        F.sum(F.when(F.col("minutes").isNull(), F.col("n_reviews"))).alias("n_unplayed"),
    )
    medians = exact_quantiles(value_counts(pairs, "item_id", "minutes"), "item_id", "minutes", {"median_minutes": 0.5})
    names = catalog.where("item_id is not null").groupBy("item_id").agg(F.min("item_name").alias("item_name"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return names.join(items, "item_id", "full").join(medians, "item_id", "left").select(
        "item_id", "item_name", zero("n_players"), zero("minutes"), "median_minutes", *map(zero, sums), zero("n_unplayed")
    )


def lexicon_candidates(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Words that the sentiment lexicon lacks: token, n_recommended, n_other, score.

    The score is above 0.5 for words that go with recommending an item.  A review counts
    once for each of its words.
    """
    reviews = written(reviews.select("recommend", F.array_distinct(lexicon_tokens(F.col("review"))).alias("tokens")), "review_tokens")
    totals = reviews.agg(F.count_if("recommend").alias("yes"), F.count_if(~F.col("recommend")).alias("no"))
    words = reviews.select("recommend", F.explode("tokens").alias("token"))
    counts = words.groupBy("token").agg(F.count_if("recommend").alias("n_recommended"), F.count_if(~F.col("recommend")).alias("n_other"))
    missing = counts.join(lexicon.select("token"), "token", "left_anti")
    yes = (F.col("n_recommended") + 1) / (totals.select("yes").scalar() + 2)
    no = (F.col("n_other") + 1) / (totals.select("no").scalar() + 2)
    return missing.select("token", "n_recommended", "n_other", (yes / (yes + no)).alias("score"))
