"""Raw input tables and the column lists of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "catalog_raw",
    "user_library",
    "user_reviews",
    "review_lines",
    "sentiment_lexicon",
    "stop_words",
)

ITEM_STRUCT = (
    "struct<item_id:string,item_name:string,playtime_forever:bigint,playtime_2weeks:bigint>"
)
REVIEW_STRUCT = (
    "struct<funny:string,posted:string,last_edited:string,item_id:string,"
    "helpful:string,recommend:boolean,review:string>"
)

CATALOG_RAW_SCHEMA = (
    "id string, app_name string, title string, publisher string, developer string, "
    "release_date string, price string, genres array<string>, tags array<string>, "
    "specs array<string>, url string, reviews_url string, early_access boolean, line_no bigint"
)
USER_LIBRARY_SCHEMA = (
    f"user_id string, items_count bigint, platform_id string, user_url string, "
    f"items array<{ITEM_STRUCT}>, crawled_at timestamp_ntz"
)
USER_REVIEWS_SCHEMA = (
    f"user_id string, user_url string, reviews array<{REVIEW_STRUCT}>, crawled_at timestamp_ntz"
)
REVIEW_LINES_SCHEMA = "source_file string, line_no bigint, raw binary, landed_at timestamp_ntz"

# Column types of the tables the jobs write.
CLEAN_REVIEWS_COLUMNS = [
    ("user_id", "string"),
    ("posted", "date"),
    ("item_id", "bigint"),
    ("recommend", "boolean"),
    ("review", "string"),
    ("year_posted", "int"),
]
SCORED_REVIEWS_COLUMNS = [
    ("user_id", "string"),
    ("posted", "date"),
    ("item_id", "bigint"),
    ("recommend", "boolean"),
    ("year_posted", "int"),
    ("sentiment_analysis", "int"),
]
CLEAN_LIBRARY_COLUMNS = [
    ("user_id", "string"),
    ("items_count", "bigint"),
    ("item_id", "bigint"),
    ("item_name", "string"),
    ("playtime_forever", "bigint"),
]
CLEAN_CATALOG_COLUMNS = [
    ("item_id", "bigint"),
    ("item_name", "string"),
    ("developer", "string"),
    ("release_date", "string"),
    ("price", "double"),
    ("genres", "array<string>"),
    ("year", "int"),
]
CATALOG_GENRE_COLUMNS = [
    ("item_id", "bigint"),
    ("item_name", "string"),
    ("developer", "string"),
    ("release_date", "string"),
    ("price", "double"),
    ("year", "int"),
    ("genre", "string"),
]


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` in order, cast to their declared types."""
    return df.select(*[df[name].cast(kind).alias(name) for name, kind in columns])
