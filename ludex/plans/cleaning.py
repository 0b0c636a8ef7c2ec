"""Cleaning of the crawled dumps into the typed tables every other job reads.

* reviews: latest fetch per user, one row per review, parsed date, de-duplicated
* library: latest snapshot per user, one row per owned item with playtime > 0
* catalogue: typed prices (median-imputed), blank developers as null, release year,
  keep-first de-duplication; and its one-row-per-genre expansion
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.parsing import (
    blank_to_null,
    digits_to_bigint,
    iso_date_year,
    parse_posted_date,
    plain_decimal,
)
from ludex.operators.latest import latest_rows
from ludex.tables import CLEAN_REVIEWS_COLUMNS

REVIEW_KEYS = [name for name, _ in CLEAN_REVIEWS_COLUMNS]
# Reasons a parsed review element is dropped, in the order they are checked.
DROP_REASONS = ["posted_unparsed", "item_id_invalid", "review_null", "repeat", "kept"]


def latest_review_elements(user_reviews: DataFrame) -> DataFrame:
    """Review elements of each user's latest fetch, with its time, parsed but not yet filtered."""
    latest = latest_rows(user_reviews.select("user_id", "reviews", "crawled_at"), "user_id", "crawled_at")
    return parse_review_elements(latest.select("user_id", "crawled_at", F.explode("reviews").alias("r")), keep=("crawled_at",))


def parse_review_elements(elements: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed review columns from ``(user_id, r)`` rows where ``r`` is the raw review struct.

    Columns named in ``keep`` stay as they are.
    """
    posted = parse_posted_date(F.col("r.posted"))
    return elements.select(
        "user_id",
        posted.alias("posted"),
        digits_to_bigint(F.col("r.item_id")).alias("item_id"),
        F.coalesce(F.col("r.recommend"), F.lit(False)).alias("recommend"),
        F.col("r.review").alias("review"),
        F.year(posted).cast("int").alias("year_posted"),
        *keep,
    )


def drop_reason() -> F.Column:
    """First reason a parsed review element is dropped, null when it is kept."""
    return (
        F.when(F.col("posted").isNull(), F.lit("posted_unparsed"))
        .when(F.col("item_id").isNull(), F.lit("item_id_invalid"))
        .when(F.col("review").isNull(), F.lit("review_null"))
    )


def clean_review_rows(elements: DataFrame, fetched: str) -> DataFrame:
    """Parsed elements minus rows with a null date, item id or text, then minus repeats.

    ``fetched`` is the time of each user's latest fetch.  As for the library, repeats are
    found where the fetches already are, so the texts are not shuffled again.
    """
    return elements.where(drop_reason().isNull()).select(*REVIEW_KEYS, fetched).distinct().drop(fetched)


def clean_reviews(user_reviews: DataFrame) -> DataFrame:
    """One typed, de-duplicated row per review of each user's latest fetch.

    Rows whose date, item id or text is null are dropped, then exact repeats.
    """
    return clean_review_rows(latest_review_elements(user_reviews), "crawled_at")


def review_drop_counts(elements: DataFrame, kept: int) -> list[tuple[str, int]]:
    """Elements lost in review cleaning by first applicable reason, given how many it kept."""
    reason = drop_reason()
    counts = [F.count_if(reason == r).alias(r) for r in DROP_REASONS[:3]]
    found = elements.agg(*counts, F.count_if(reason.isNull()).alias("valid")).first()
    return [*((r, found[r]) for r in DROP_REASONS[:3]), ("repeat", found["valid"] - kept), ("kept", kept)]


def latest_library_elements(user_library: DataFrame, keep_recent: bool = False, keep_fetch: bool = False) -> DataFrame:
    """Owned items of each user's latest snapshot with playtime > 0, typed, not yet de-duplicated.

    Items never played, and fields not asked for, go before the fetches are shuffled.
    """
    fields = ["item_id", "item_name", "playtime_forever"] + ["playtime_2weeks"] * keep_recent
    played = F.filter("items", lambda i: i["playtime_forever"] > 0)
    played = F.transform(played, lambda i: F.struct(*[i[field].alias(field) for field in fields]))
    latest = latest_rows(user_library.select("user_id", "items_count", played.alias("items"), "crawled_at"), "user_id", "crawled_at")
    items = latest.select("user_id", "items_count", "crawled_at", F.explode("items").alias("i"))
    cols = [
        "user_id",
        "items_count",
        digits_to_bigint(F.col("i.item_id")).alias("item_id"),
        F.col("i.item_name").alias("item_name"),
        F.col("i.playtime_forever").alias("playtime_forever"),
    ]
    if keep_fetch:
        cols.append("crawled_at")
    if keep_recent:
        cols.append(F.col("i.playtime_2weeks").alias("playtime_2weeks"))
    return items.select(*cols)


def clean_library(user_library: DataFrame) -> DataFrame:
    """One row per owned item (playtime > 0) of each user's latest snapshot, repeats once.

    A user's latest fetches share one time.  With it, repeats are found where the fetches
    already are, so the items are not shuffled again.
    """
    return latest_library_elements(user_library, keep_fetch=True).distinct().drop("crawled_at")


def library_latest_snapshot(user_library: DataFrame) -> DataFrame:
    """Each user's newest library fetch, all columns unchanged; exact repeats once."""
    return latest_rows(user_library, "user_id", "crawled_at").distinct()


def clean_catalog(catalog_raw: DataFrame) -> DataFrame:
    """Typed, completed and de-duplicated catalogue.

    Rows lacking id, release date, genres or name are dropped.  Prices that are not plain
    decimals take the exact median of the remaining prices.  Then non-numeric ids go.
    Among rows equal in (name, release date, id) the first dump line wins.
    """
    base = catalog_raw.where(
        F.col("id").isNotNull()
        & F.col("release_date").isNotNull()
        & F.col("genres").isNotNull()
        & F.col("app_name").isNotNull()
    ).select(
        digits_to_bigint(F.col("id")).alias("item_id"),
        F.col("app_name").alias("item_name"),
        blank_to_null(F.col("developer")).alias("developer"),
        "release_date",
        plain_decimal(F.col("price")).alias("price"),
        "genres",
        iso_date_year(F.col("release_date")).cast("int").alias("year"),
        "line_no",
    )
    median_price = base.agg(F.median("price")).scalar()
    base = base.where(F.col("item_id").isNotNull())
    first = Window.partitionBy("item_name", "release_date", "item_id").orderBy("line_no")
    return (
        base.withColumn("price", F.coalesce(F.col("price"), median_price).cast("double"))
        .withColumn("__first", F.row_number().over(first))
        .where(F.col("__first") == 1)
        .select("item_id", "item_name", "developer", "release_date", "price", "genres", "year")
    )


def catalog_genre(catalog: DataFrame) -> DataFrame:
    """One row per item and listed genre; null/empty lists and null genres give none."""
    return catalog.select(
        "item_id", "item_name", "developer", "release_date", "price", "year", F.explode("genres").alias("genre")
    ).where(F.col("genre").isNotNull())
