"""One entry for each training-data job: ``(spark, root)`` to its result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import (
    byte_bpe,
    decontaminate,
    filter_audit,
    impact_search,
    near_duplicates,
    nearest,
    quality,
    sharding,
    token_counts,
    url_filter,
    warc,
    whitening,
)
from ludex.llm.tables import read_table

TOKEN_LIMIT = 512
ENCODER_ROOM = 256 << 20  # bytes in each Python worker, which does nothing else
SHARDS = 40
NEIGHBOURS = 5
INNER_PRODUCT_STEPS = 256  # whole numbers between 0 and 1
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and bytes of every document, and whether it exceeds the model's context."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), TOKEN_LIMIT)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all crawled pages to WARC archives and reads the records back."""
    return warc.archive_round_trip(read_table(spark, root, "pages"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality probability and verdict for every document."""
    docs, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    judged = quality.judge_quality(docs, labels, F.col("source"), F.col("lang"))
    return judged.select("doc_id", "quality_score", "keep")


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict for every crawled URL."""
    judged = url_filter.judge_urls(read_table(spark, root, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def find_test_items(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    docs, items = (read_table(spark, root, name) for name in ("documents", "benchmark"))
    return decontaminate.find_leaks(docs, items)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """A place in one of 40 shards of near-equal bytes for every document."""
    placed = sharding.assign_shards(read_table(spark, root, "documents"), SHARDS)
    grown = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", grown)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors for each vector whose id is divisible by 50."""
    vectors = read_table(spark, root, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"), NEIGHBOURS)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, as digests that prove the exact round trip."""
    return byte_bpe.encode_round_trip(read_table(spark, root, "documents"), room=ENCODER_ROOM)


def join_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of similar texts that each document belongs to, and its number of links."""
    return near_duplicates.similar_documents(read_table(spark, root, "documents"))


def whiten_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of every vector, with the quality of the fit."""
    return whitening.whiten(read_table(spark, root, "embeddings"))


def highest_vector_products(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products for each vector whose id is divisible by 50."""
    vectors = read_table(spark, root, "embeddings")
    return impact_search.highest_products(vectors, vectors.where("vec_id % 50 = 0"), NEIGHBOURS, INNER_PRODUCT_STEPS)


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source at every step of every order."""
    return filter_audit.audit_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
