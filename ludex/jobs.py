"""Job entry points: each takes a session and the folder holding the raw tables.

Jobs that produce a served table write it under a fresh folder of the shared
``spark.checkpoint.dir`` and return the table read back from what was written.  The
other jobs return lazy DataFrames.  Lookup jobs take the looked-up key as a keyword
argument; the default is an example key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.plans import activity, answers, api, erasure, evaluation, exploration, playtime_taste, recommender, reports, segments, text_model
from ludex.plans.batch import (
    export_served_csv as _export_served_csv,
    write_clean_reviews as _write_clean_reviews,
    library_serving_sample as _serving_sample,
    merge_reviews,
    read_table,
    refresh_served_tables as _refresh,
    write_counted,
)
from ludex.plans.cleaning import (
    catalog_genre as _catalog_genre,
    clean_catalog as _clean_catalog,
    clean_library as _clean_library,
    clean_reviews as _clean_reviews,
    latest_library_elements,
    library_latest_snapshot as _latest_snapshot,
)
from ludex.plans.sentiment import score_reviews
from ludex.session import new_output_dir, path_exists
from ludex.sources.dump_files import read_dump_lines
from ludex.sources.literal_lines import parse_review_lines
from ludex.tables import (
    CATALOG_GENRE_COLUMNS,
    CLEAN_CATALOG_COLUMNS,
    CLEAN_LIBRARY_COLUMNS,
    CLEAN_REVIEWS_COLUMNS,
    ITEM_STRUCT,
    RAW_TABLES,
    REVIEW_STRUCT,
    SCORED_REVIEWS_COLUMNS,
    read_raw,
)

# Example keys for the lookups (any key may be passed instead).
EXAMPLE_USER = "70000000000000042"
EXAMPLE_GENRE = "Action"
EXAMPLE_YEAR = 2015
EXAMPLE_REVIEWER = "70000000000000042"
EXAMPLE_ERASED = 10  # users with the most rows


REVIEW_NESTED_SCHEMA = (
    f"source_file string, line_no bigint, landed_at timestamp_ntz, user_id string, user_url string, "
    f"reviews array<{REVIEW_STRUCT}>"
)
LIBRARY_NESTED_SCHEMA = (
    f"user_id string, items_count bigint, platform_id string, user_url string, items array<{ITEM_STRUCT}>"
)


# ---------------------------------------------------------------- derived inputs

def reviews(spark: SparkSession, root: str) -> DataFrame:
    """Clean reviews (lazy): latest fetch per user, parsed dates, drops and repeats removed."""
    return _clean_reviews(read_raw(spark, root, "user_reviews"))


def library(spark: SparkSession, root: str) -> DataFrame:
    """Clean library (lazy): latest snapshot per user, one row per owned item with playtime."""
    return _clean_library(read_raw(spark, root, "user_library"))


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """Clean catalogue (lazy): typed and median-imputed prices, release year, keep-first."""
    return _clean_catalog(read_raw(spark, root, "catalog_raw"))


def genres(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue expanded to one row per listed genre (lazy)."""
    return _catalog_genre(catalog(spark, root))


def scored(spark: SparkSession, root: str, adjust: bool = False) -> DataFrame:
    """Clean reviews with the review text replaced by its sentiment class (lazy)."""
    return score_reviews(reviews(spark, root), read_raw(spark, root, "sentiment_lexicon"), adjust=adjust)


def scored_of(spark: SparkSession, root: str, reviews: DataFrame, items: DataFrame) -> DataFrame:
    """The reviews of the given catalogue items, scored; no other review is."""
    theirs = reviews.join(items.select("item_id").distinct(), "item_id", "left_semi")
    return score_reviews(theirs, read_raw(spark, root, "sentiment_lexicon"))


def scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean sentiment per (user, item): the recommender's sparse score matrix (lazy)."""
    return recommender.user_item_scores(scored(spark, root))


# ---------------------------------------------------------------- cleaning (writes tables)

def write_clean_reviews(spark: SparkSession, root: str, out: str) -> None:
    """Clean reviews (partitioned by year posted) and the drop report beside them."""
    _write_clean_reviews(
        spark, read_raw(spark, root, "user_reviews"), os.path.join(out, "reviews"), os.path.join(out, "reviews_quality")
    )


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean review table (by year posted) with its drop report; return it."""
    out = new_output_dir(spark, "clean_reviews")
    write_clean_reviews(spark, root, out)
    return read_table(spark, os.path.join(out, "reviews"), CLEAN_REVIEWS_COLUMNS)


def review_date_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Review elements lost in cleaning, counted by first reason, written next to the clean reviews."""
    out = new_output_dir(spark, "clean_reviews")
    write_clean_reviews(spark, root, out)
    return spark.read.parquet(os.path.join(out, "reviews_quality")).select("reason", "n")


def clean_library(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean library table and return it."""
    out = os.path.join(new_output_dir(spark, "clean_library"), "items")
    write_counted(library(spark, root), out)
    return read_table(spark, out, CLEAN_LIBRARY_COLUMNS)


def clean_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean catalogue (partitioned by release year) and return it."""
    out = os.path.join(new_output_dir(spark, "clean_catalog"), "catalog")
    write_counted(catalog(spark, root), out, "year")
    return read_table(spark, out, CLEAN_CATALOG_COLUMNS)


def catalog_genre(spark: SparkSession, root: str) -> DataFrame:
    """Write the one-row-per-genre catalogue and return it."""
    out = os.path.join(new_output_dir(spark, "catalog_genre"), "catalog_genre")
    write_counted(genres(spark, root), out)
    return read_table(spark, out, CATALOG_GENRE_COLUMNS)


def score_review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Write the scored review table the API serves and return it."""
    out = os.path.join(new_output_dir(spark, "score_review_sentiment"), "reviews_sa")
    write_counted(scored(spark, root), out)
    return read_table(spark, out, SCORED_REVIEWS_COLUMNS)


def sentiment_negation_adjusted(spark: SparkSession, root: str) -> DataFrame:
    """Scored reviews where boosters and negations before a word change its weight."""
    return scored(spark, root, adjust=True)


def library_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write each user's newest library fetch (nested, unchanged) and return it."""
    raw = read_raw(spark, root, "user_library")
    out = os.path.join(new_output_dir(spark, "library_latest_snapshot"), "snapshot")
    write_counted(_latest_snapshot(raw), out)
    return spark.read.parquet(out).select(*raw.columns)


def library_serving_sample(spark: SparkSession, root: str) -> DataFrame:
    """Write the seeded sample of at most 650,000 clean library rows the API serves."""
    out = os.path.join(new_output_dir(spark, "library_serving_sample"), "items_mini")
    write_counted(_serving_sample(materialise(spark, library(spark, root), "items")), out)
    return read_table(spark, out, CLEAN_LIBRARY_COLUMNS)


def refresh_served_tables(spark: SparkSession, root: str) -> DataFrame:
    """Nightly batch: write every served table and CSV copy; rows written per table."""
    return _refresh(
        spark,
        read_raw(spark, root, "user_reviews"),
        read_raw(spark, root, "user_library"),
        read_raw(spark, root, "catalog_raw"),
        read_raw(spark, root, "sentiment_lexicon"),
        new_output_dir(spark, "served"),
    )


def export_served_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the four API tables as CSV folders with headers; rows written per table."""
    tables = new_output_dir(spark, "served")
    write_counted(scored(spark, root), os.path.join(tables, "reviews_sa"))
    write_counted(_serving_sample(materialise(spark, library(spark, root), "items")), os.path.join(tables, "items_mini"))
    write_counted(catalog(spark, root), os.path.join(tables, "catalog"), "year")
    cat = read_table(spark, os.path.join(tables, "catalog"), CLEAN_CATALOG_COLUMNS)
    write_counted(_catalog_genre(cat), os.path.join(tables, "catalog_genre"))
    return _export_served_csv(spark, tables, os.path.join(tables, "csv"))


# ---------------------------------------------------------------- review dump ingest and merge

def write_split(df: DataFrame, out: str) -> None:
    """Write parsed lines once, split by ``outcome`` (valid / rejected) into partitions."""
    df.write.mode("overwrite").partitionBy("outcome").parquet(out)


def write_review_dump(spark: SparkSession, lines: DataFrame, out: str) -> str:
    """Parse dump lines once and write, in the same pass, the nested review table
    (``outcome=valid``) and the quarantine of rejected lines with file, line number,
    raw bytes and reason (``outcome=rejected``).  Returns the nested table's folder."""
    parsed = parse_review_lines(lines)
    valid = F.col("reason").isNull()
    split = parsed.select(
        "source_file",
        "line_no",
        "landed_at",
        "user_id",
        "user_url",
        "reviews",
        F.when(~valid, F.col("raw")).alias("raw"),
        "reason",
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    write_split(split, os.path.join(out, "review_lines_parsed"))
    return os.path.join(out, "review_lines_parsed", "outcome=valid")


def read_review_dump(spark: SparkSession, nested: str) -> DataFrame:
    """The nested review table written by an ingest (empty if no line was valid)."""
    if not path_exists(spark, nested):
        return spark.createDataFrame([], REVIEW_NESTED_SCHEMA)
    return spark.read.parquet(nested).select("source_file", "line_no", "landed_at", "user_id", "user_url", "reviews")


def ingest_review_dump(spark: SparkSession, root: str) -> DataFrame:
    """Parse raw review dump lines into nested profiles; bad lines go to quarantine."""
    out = new_output_dir(spark, "ingest_review_dump")
    return read_review_dump(spark, write_review_dump(spark, read_raw(spark, root, "review_lines"), out))


def upsert_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Merge the later review crawl into the clean reviews, newer replacing older per (user, item)."""
    out = new_output_dir(spark, "upsert_reviews")
    nested = read_review_dump(spark, write_review_dump(spark, read_raw(spark, root, "review_lines"), out))
    old = reviews(spark, root)
    merged = os.path.join(out, "reviews")
    write_counted(merge_reviews(old, nested), merged, "year_posted")
    return read_table(spark, merged, CLEAN_REVIEWS_COLUMNS)


def refresh_api_answers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the later review crawl, score it and write every answer the API gives under ``out``.

    Returns keys and rows of each answer table; ``plans.answers.look_up`` reads them.
    """
    folder = new_output_dir(spark, "api_answers")
    owned, catalogue = materialise(spark, library(spark, root), "items"), materialise(spark, catalog(spark, root), "catalog")
    lines, lexicon = read_raw(spark, root, "review_lines"), read_raw(spark, root, "sentiment_lexicon")
    return _write_answers(spark, reviews(spark, root), lines, lexicon, owned, catalogue, folder, out or os.path.join(folder, "answers"))


def _write_answers(
    spark: SparkSession, clean: DataFrame, lines: DataFrame, lexicon: DataFrame, owned: DataFrame, catalogue: DataFrame, folder: str, out: str
) -> DataFrame:
    """Merge dump ``lines`` into clean reviews and write the answers; steps on the way go under ``folder``."""
    nested = read_review_dump(spark, write_review_dump(spark, lines, folder))
    merged, sentiment = os.path.join(folder, "reviews"), os.path.join(folder, "reviews_sa")
    write_counted(merge_reviews(clean, nested), merged, "year_posted")
    write_counted(score_reviews(read_table(spark, merged, CLEAN_REVIEWS_COLUMNS), lexicon), sentiment)
    tables = answers.answers(read_table(spark, sentiment, SCORED_REVIEWS_COLUMNS), owned, catalogue, _catalog_genre(catalogue))
    return answers.write_answers(tables, out)


def erase_users(spark: SparkSession, root: str, user_ids: list[str] | None = None, out: str | None = None) -> DataFrame:
    """Write all tables under ``out`` without the given users; rows removed and kept in each.

    ``raw`` holds the dumps, ``served`` the served tables with their CSV copies, and
    ``answers`` the API's answers.  Fails if any of them still names one of the users.
    The default is an example: the ten users with the most raw rows.
    """
    before = {name: read_raw(spark, root, name) for name in ("user_library", "user_reviews", "review_lines")}
    if user_ids is None:
        user_ids = erasure.busiest_users(*before.values(), EXAMPLE_ERASED)
    catalog_raw, lexicon = read_raw(spark, root, "catalog_raw"), read_raw(spark, root, "sentiment_lexicon")
    out = out or new_output_dir(spark, "erase_users")
    served, merged, answered = (os.path.join(out, name) for name in ("served", "merged", "answers"))

    left = erasure.write_raw_without(spark, before, user_ids, os.path.join(out, "raw"))
    _refresh(spark, left["user_reviews"], left["user_library"], catalog_raw, lexicon, served)
    clean = read_table(spark, os.path.join(served, "reviews"), CLEAN_REVIEWS_COLUMNS)
    owned = read_table(spark, os.path.join(served, "items"), CLEAN_LIBRARY_COLUMNS)
    catalogue = read_table(spark, os.path.join(served, "catalog"), CLEAN_CATALOG_COLUMNS)
    _write_answers(spark, clean, left["review_lines"], lexicon, owned, catalogue, merged, answered)

    parsed = os.path.join(merged, "review_lines_parsed")
    erasure.check_erased(erasure.written_tables(spark, left, parsed, served, answers.newest_version(spark, answered)), user_ids)
    return erasure.erasure_report(spark, before, left, served, user_ids)


def ingest_review_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse a folder of MacRoman review dump files into the nested review table.

    Rejected lines go to the quarantine with file, line number, raw bytes and reason.
    """
    lines = read_dump_lines(spark, path).withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    out = new_output_dir(spark, "ingest_review_files")
    return read_review_dump(spark, write_review_dump(spark, lines, out)).drop("landed_at")


# ---------------------------------------------------------------- served questions

def developer_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per developer (any letter case) and release year: items and share of free items."""
    return api.developer_year_summary(catalog(spark, root))


def most_listed_developer(catalog: DataFrame) -> str:
    """The developer with the most catalogue items: the lookups' default key."""
    known = catalog.where(F.col("developer").isNotNull()).groupBy("developer").count()
    first = known.orderBy(F.desc("count"), "developer").first()
    return first["developer"] if first else ""


def developer_year_lookup(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Release years and free share of one developer name (default: the most listed one)."""
    items = catalog(spark, root)
    return api.developer_year_lookup(items, name or most_listed_developer(items))


def user_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per user: spend on owned items, share of recommending reviews, distinct items owned."""
    return api.user_profile(library(spark, root), scored(spark, root), catalog(spark, root))


def user_profile_library_rows(spark: SparkSession, root: str) -> DataFrame:
    """Variant profile: rounded recommendation share and library row count."""
    return api.user_profile_library_rows(library(spark, root), scored(spark, root), catalog(spark, root))


def user_profile_lookup(spark: SparkSession, root: str, user_id: str = EXAMPLE_USER) -> DataFrame:
    """The profile of one user id; an unknown id gives one row of zeros."""
    return api.user_profile_lookup(spark, library(spark, root), scored(spark, root), catalog(spark, root), user_id)


def genre_top_player(spark: SparkSession, root: str) -> DataFrame:
    """Per genre, the user with the most playtime on its items (matched by name)."""
    return api.genre_top_player(library(spark, root), genres(spark, root))


def genre_top_player_years(spark: SparkSession, root: str) -> DataFrame:
    """Each genre's top player's hours in that genre per release year."""
    return api.genre_top_player_years(library(spark, root), genres(spark, root))


def genre_player_lookup(spark: SparkSession, root: str, genre: str = EXAMPLE_GENRE) -> DataFrame:
    """Top player's hours per release year for one genre (exact text)."""
    return api.genre_player_lookup(library(spark, root), genres(spark, root), genre)


def list_genres(spark: SparkSession, root: str) -> DataFrame:
    """The genre values the genre queries accept."""
    return api.list_genres(genres(spark, root))


def genre_yearly_hours_all_users(spark: SparkSession, root: str) -> DataFrame:
    """Variant genre query: top user by item id and yearly hours of all users."""
    cat = catalog(spark, root)
    return api.genre_yearly_hours_all_users(library(spark, root), _catalog_genre(cat), cat)


def top_developers_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the three developers with the most recommending reviews of that year's items."""
    return api.top_developers_by_year(scored(spark, root), catalog(spark, root))


def best_developers_lookup(spark: SparkSession, root: str, year: int = EXAMPLE_YEAR) -> DataFrame:
    """The three best developers of one year."""
    items = catalog(spark, root).where(F.col("year") == year)
    posted = reviews(spark, root).where(F.col("year_posted") == year)
    return api.best_developers_lookup(scored_of(spark, root, posted, items), items, year)


def top_items_developers_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Variant: per release year, the three most recommended items and their developers."""
    return api.top_items_developers_by_year(scored(spark, root), catalog(spark, root))


def developer_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per developer (any letter case): negative and positive reviews on its items."""
    return api.developer_sentiment(scored(spark, root), catalog(spark, root))


def developer_sentiment_exact_case(spark: SparkSession, root: str) -> DataFrame:
    """Developer sentiment with names matched in exact letter case."""
    return api.developer_sentiment(scored(spark, root), catalog(spark, root), fold_case=False)


def developer_sentiment_lookup(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Negative and positive review counts of one developer name (zeros if unknown;
    default: the most listed developer)."""
    items = catalog(spark, root)
    name = name or most_listed_developer(items)
    items = items.where(F.lower("developer") == F.lower(F.lit(name)))
    return api.developer_sentiment_lookup(spark, scored_of(spark, root, reviews(spark, root), items), items, name)


def developer_sentiment_neutral_negative(spark: SparkSession, root: str) -> DataFrame:
    """Variant: neutral reviews counted as negative, per exact developer."""
    return api.developer_sentiment_neutral_negative(scored(spark, root), catalog(spark, root))


# ---------------------------------------------------------------- exploration

def top_recommended_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten catalogue items with the most recommending reviews, with names."""
    return exploration.top_recommended_items(scored(spark, root), catalog(spark, root))


def top_negative_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten catalogue items with the most negative reviews, with names."""
    return exploration.top_negative_items(scored(spark, root), catalog(spark, root))


def top_positive_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten catalogue items with the most positive reviews, with names."""
    return exploration.top_positive_items(scored(spark, root), catalog(spark, root))


def most_active_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """The ten users with the most clean reviews."""
    return exploration.most_active_reviewers(reviews(spark, root))


def most_recommended_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten item ids with the most recommending reviews, catalogue or not."""
    return exploration.most_recommended_items(reviews(spark, root))


def genre_counts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue items per genre."""
    return exploration.genre_counts(genres(spark, root))


def developer_counts(spark: SparkSession, root: str) -> DataFrame:
    """The ten developers with the most catalogue items."""
    return exploration.developer_counts(catalog(spark, root))


def recommend_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean reviews that recommend and that do not."""
    return exploration.recommend_counts(reviews(spark, root))


def sentiment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Scored reviews per sentiment class."""
    return exploration.sentiment_counts(scored(spark, root))


def top_played_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ten clean library rows with the most playtime."""
    return exploration.top_played_rows(library(spark, root))


def library_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Reported library sizes in 30 bins over [0, 3000]."""
    return exploration.library_size_histogram(library(spark, root))


def playtime_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Playtime per owned item in 30 bins over [0, 1500]."""
    return exploration.playtime_histogram(library(spark, root))


def recent_playtime_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Two-week playtime per owned item in 100 bins over [0, 100]."""
    recent = latest_library_elements(read_raw(spark, root, "user_library"), keep_recent=True)
    return exploration.recent_playtime_histogram(recent)


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue prices in 30 bins over [0, 120]."""
    return exploration.price_histogram(catalog(spark, root))


def price_histogram_low(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue prices in 20 bins over [0, 60]."""
    return exploration.price_histogram_low(catalog(spark, root))


def price_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per release year: items, free share and exact price quartiles."""
    return exploration.price_by_year(catalog(spark, root))


def library_size_histogram_auto(spark: SparkSession, root: str) -> DataFrame:
    """Reported library sizes in 30 bins over the data's own range."""
    return exploration.library_size_histogram_auto(library(spark, root))


def library_size_density(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed density curve of reported library sizes."""
    return exploration.library_size_density(library(spark, root))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, row count and non-null count of every top-level column of the raw tables."""
    return exploration.table_profile({name: read_raw(spark, root, name) for name in RAW_TABLES})


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of every field inside the nested review and library arrays."""
    return exploration.null_profile(read_raw(spark, root, "user_reviews"), read_raw(spark, root, "user_library"))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the numeric served columns."""
    return exploration.numeric_description(library(spark, root), scored(spark, root))


def review_word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over all clean review texts, stop words removed."""
    return exploration.word_frequencies(reviews(spark, root), "review", read_raw(spark, root, "stop_words"))


def item_name_word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over the item names of all clean library rows."""
    return exploration.word_frequencies(library(spark, root), "item_name", read_raw(spark, root, "stop_words"))


def approx_distinct_reviewers_per_item(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reviewers per item (HyperLogLog)."""
    return exploration.approx_distinct_reviewers_per_item(reviews(spark, root))


def approx_playtime_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate playtime quantiles over the clean library."""
    return exploration.approx_playtime_quantiles(library(spark, root))


# ---------------------------------------------------------------- reports

def monthly_item_activity(spark: SparkSession, root: str) -> DataFrame:
    """Minutes gained and players per item and month, from successive profile fetches."""
    return activity.monthly_item_activity(read_raw(spark, root, "user_library"))


def table_link_report(spark: SparkSession, root: str) -> DataFrame:
    """Library and review rows without a partner in the tables the answers join them to."""
    return reports.table_link_report(library(spark, root), reviews(spark, root), catalog(spark, root))


def review_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Review lengths in words for each sentiment class, with exact quantiles."""
    return reports.review_length_profile(reviews(spark, root), read_raw(spark, root, "sentiment_lexicon"))


def item_overview(spark: SparkSession, root: str) -> DataFrame:
    """Players, playtime, reviews and their mood on one row for each item."""
    return reports.item_overview(catalog(spark, root), library(spark, root), scored(spark, root))


def lexicon_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Words the lexicon lacks, with how strongly each goes with recommending an item."""
    return reports.lexicon_candidates(reviews(spark, root), read_raw(spark, root, "sentiment_lexicon"))


# ---------------------------------------------------------------- recommendation

def materialise(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back, cutting its lineage.

    Used for tables the recommender reads several times (scores, neighbours):
    each later use scans the written Parquet instead of re-running cleaning and
    scoring, and a lost executor recomputes nothing before this point.
    """
    path = os.path.join(new_output_dir(spark, name), name)
    write_counted(df, path)
    return spark.read.parquet(path)


def _scores_table(spark: SparkSession, root: str) -> DataFrame:
    return materialise(spark, scores(spark, root), "user_item_scores")


def _neighbours(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    s = _scores_table(spark, root)
    return s, materialise(spark, recommender.nearest_users(s), "nearest_users")


def user_item_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean sentiment per (user, item) in long form."""
    return scores(spark, root)


def user_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of reviewing users with positive cosine similarity."""
    return recommender.user_similarity(_scores_table(spark, root))


def nearest_users(spark: SparkSession, root: str) -> DataFrame:
    """Each reviewing user's five most similar other users."""
    return _neighbours(spark, root)[1]


def recommend_for_user(spark: SparkSession, root: str) -> DataFrame:
    """Five items per user, liked by the nearest users and not yet liked by the user."""
    s, near = _neighbours(spark, root)
    return recommender.recommend_for_user(s, near)


def recommend_lookup(spark: SparkSession, root: str, user_id: str = EXAMPLE_REVIEWER) -> DataFrame:
    """Up to five recommended items for one user."""
    s = _scores_table(spark, root)
    near = recommender.nearest_users(s, recommender.similarity_to(s, user_id))
    return recommender.recommend_lookup(s, near, user_id)


def evaluate_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """How often a hidden liked item is recommended again, beside the most liked items."""
    return evaluation.evaluate_recommendations(scored(spark, root))


def approx_user_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Approximate nearest users from MinHash bands over liked items."""
    return recommender.approx_user_similarity(_scores_table(spark, root))


def similar_items(spark: SparkSession, root: str) -> DataFrame:
    """Each reviewed item's five most similar items by user scores."""
    return recommender.similar_items(_scores_table(spark, root))


def recommend_from_playtime(spark: SparkSession, root: str) -> DataFrame:
    """Five items for every library user from a factor model of playtimes, which is saved."""
    return playtime_taste.recommend_from_playtime(library(spark, root), new_output_dir(spark, "playtime_taste"))


def segment_players(spark: SparkSession, root: str) -> DataFrame:
    """All players in eight groups of similar taste in genres; the groups' centres are saved."""
    out = new_output_dir(spark, "player_segments")
    return segments.segment_players(segments.genre_profiles(library(spark, root), genres(spark, root)), out)


def predict_recommendation_from_text(spark: SparkSession, root: str) -> DataFrame:
    """The newest year's reviews with the chance that they recommend, learnt from earlier texts."""
    clean = materialise(spark, reviews(spark, root), "reviews")
    return text_model.predict_newest_year(clean, os.path.join(new_output_dir(spark, "recommendation_model"), "model"))


# ---------------------------------------------------------------- dump files

def ingest_library_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse UTF-8 library dump text under ``path``; in one pass write the nested table
    (``outcome=valid``) and the quarantine with line text and reason (``outcome=rejected``)."""
    from ludex.sources.literal_lines import parse_library_lines

    out = os.path.join(new_output_dir(spark, "ingest_library_dump"), "library_lines_parsed")
    parsed = parse_library_lines(spark, path)
    valid = F.col("reason").isNull()
    write_split(
        parsed.select(
            "user_id",
            "items_count",
            "platform_id",
            "user_url",
            "items",
            F.when(~valid, F.col("line")).alias("line"),
            "reason",
            F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("outcome"),
        ),
        out,
    )
    valid_dir = os.path.join(out, "outcome=valid")
    if not path_exists(spark, valid_dir):
        return spark.createDataFrame([], LIBRARY_NESTED_SCHEMA)
    return spark.read.parquet(valid_dir).select("user_id", "items_count", "platform_id", "user_url", "items")


def read_catalog_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON-lines catalogue dump under ``path``; write the raw table and the quarantine."""
    from ludex.sources.served import read_catalog_json

    out = new_output_dir(spark, "read_catalog_json")
    rows, quarantine = read_catalog_json(spark, path)
    write_counted(rows, os.path.join(out, "catalog_raw"))
    write_counted(quarantine, os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "catalog_raw"))


def read_served_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Load the scored-review CSV folder at ``path`` with its declared schema."""
    from ludex.sources.served import read_served_csv

    return materialise(spark, read_served_csv(spark, path, SCORED_REVIEWS_COLUMNS), "served_csv")


def write_scored_csv(spark: SparkSession, root: str, path: str) -> None:
    """Write the scored reviews as the served CSV folder at ``path``."""
    from ludex.sources.served import write_csv

    write_csv(scored(spark, root), path)
