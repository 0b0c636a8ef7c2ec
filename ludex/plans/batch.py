"""Batch jobs that write tables: the nightly refresh, CSV export and review merge.

Each stage writes Parquet and the next stage reads what was written, so lineage is cut
at every table and a lost executor only recomputes the stage it was running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ludex.operators.latest import latest_rows
from ludex.operators.sampling import seeded_sample
from ludex.plans.cleaning import (
    catalog_genre,
    clean_catalog,
    clean_library,
    clean_review_rows,
    latest_review_elements,
    parse_review_elements,
    review_drop_counts,
)
from ludex.plans.sentiment import score_reviews
from ludex.sources.served import write_csv
from ludex.tables import (
    CATALOG_GENRE_COLUMNS,
    CLEAN_CATALOG_COLUMNS,
    CLEAN_LIBRARY_COLUMNS,
    CLEAN_REVIEWS_COLUMNS,
    SCORED_REVIEWS_COLUMNS,
    conform,
)

SERVING_ROWS = 650_000
SERVING_SEED = 42
REVIEWS_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in CLEAN_REVIEWS_COLUMNS)


def write_counted(df: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Overwrite ``path`` with ``df`` as Parquet and return the rows written.

    The count is an observed metric of the write itself, not a second pass.
    """
    seen = Observation()
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return int(seen.get["rows"])


def read_table(spark: SparkSession, path: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Read a written table back in its declared column order and types."""
    return conform(spark.read.parquet(path), columns)


def write_clean_reviews(spark: SparkSession, user_reviews: DataFrame, reviews_path: str, report_path: str) -> int:
    """Write clean reviews (partitioned by year posted) and a report of what was dropped.

    The report is an aggregate of its own, so a repeated task can't count a row twice.
    """
    elements = latest_review_elements(user_reviews)
    clean_review_rows(elements, "crawled_at").write.mode("overwrite").partitionBy("year_posted").parquet(reviews_path)
    kept = spark.read.schema(REVIEWS_SCHEMA).parquet(reviews_path).count()
    counts = review_drop_counts(elements, kept)
    spark.createDataFrame(counts, "reason string, n bigint").coalesce(1).write.mode("overwrite").parquet(report_path)
    return kept


def library_serving_sample(library: DataFrame, rows: int = SERVING_ROWS, seed: int = SERVING_SEED) -> DataFrame:
    """At most ``rows`` clean library rows in a seeded random order."""
    return seeded_sample(library, rows, seed)


def refresh_served_tables(
    spark: SparkSession,
    user_reviews: DataFrame,
    user_library: DataFrame,
    catalog_raw: DataFrame,
    lexicon: DataFrame,
    out: str,
) -> DataFrame:
    """Raw dumps to every served table under ``out``, replacing earlier versions.

    Writes reviews (+ quality report), items, catalog, catalog_genre, reviews_sa,
    items_mini and CSV copies of the four tables the API loads.  Returns
    ``(table_name, n_rows)`` for the six Parquet tables.
    """
    counts: dict[str, int] = {}
    path = {name: os.path.join(out, name) for name in ("reviews", "items", "catalog", "catalog_genre", "reviews_sa", "items_mini")}

    counts["reviews"] = write_clean_reviews(spark, user_reviews, path["reviews"], os.path.join(out, "reviews_quality"))

    counts["items"] = write_counted(clean_library(user_library), path["items"])
    counts["catalog"] = write_counted(clean_catalog(catalog_raw), path["catalog"], "year")

    catalog = read_table(spark, path["catalog"], CLEAN_CATALOG_COLUMNS)
    counts["catalog_genre"] = write_counted(catalog_genre(catalog), path["catalog_genre"])
    reviews = read_table(spark, path["reviews"], CLEAN_REVIEWS_COLUMNS)
    counts["reviews_sa"] = write_counted(score_reviews(reviews, lexicon), path["reviews_sa"])
    items = read_table(spark, path["items"], CLEAN_LIBRARY_COLUMNS)
    counts["items_mini"] = write_counted(library_serving_sample(items), path["items_mini"])

    export_served_csv(spark, out, os.path.join(out, "csv"))
    return spark.createDataFrame(sorted(counts.items()), "table_name string, n_rows bigint")


SERVED_CSV = {
    "reviews_sa": ("reviews_sa", SCORED_REVIEWS_COLUMNS),
    "items_mini": ("items_mini", CLEAN_LIBRARY_COLUMNS),
    "catalog": ("catalog", CLEAN_CATALOG_COLUMNS),
    "catalog_genre": ("catalog_genre", CATALOG_GENRE_COLUMNS),
}


def export_served_csv(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """CSV folders (header, JSON arrays) of the four tables the API loads, with row counts."""
    counts = []
    for name, (folder, columns) in SERVED_CSV.items():
        table = read_table(spark, os.path.join(tables_dir, folder), columns)
        seen = Observation()
        write_csv(table.observe(seen, F.count(F.lit(1)).alias("rows")), os.path.join(out, name))
        counts.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def merge_reviews(old: DataFrame, new_profiles: DataFrame) -> DataFrame:
    """Merge a later review crawl into clean reviews.

    ``new_profiles`` are valid dump lines ``(user_id, reviews, landed_at, ...)``; per
    user only the lines that landed last count.  Their reviews are cleaned by the
    clean-review rules, and for every (user_id, item_id) they hold, all old rows of
    that pair are replaced.  Independent of line order; merging twice is a no-op.
    """
    latest = latest_rows(new_profiles.select("user_id", "reviews", "landed_at"), "user_id", "landed_at")
    elements = latest.select("user_id", "landed_at", F.explode("reviews").alias("r"))
    fresh = clean_review_rows(parse_review_elements(elements, keep=("landed_at",)), "landed_at")
    kept = old.join(fresh.select("user_id", "item_id").distinct(), ["user_id", "item_id"], "left_anti").select(old.columns)
    # Both sides are distinct and share no (user, item).
    return kept.unionByName(fresh)
