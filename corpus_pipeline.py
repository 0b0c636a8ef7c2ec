"""From crawled documents to token ids: filter, de-duplicate, decontaminate, encode.

Each stage takes (spark, docs, root) and returns a table, which is written as Parquet and
read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import byte_bpe, decontaminate, near_duplicates, quality
from ludex.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    judged = quality.judge_quality(docs, read_table(spark, root, "labels"), F.col("source"), F.col("lang"))
    return judged.where("keep").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each class of similar texts."""
    return near_duplicates.one_of_each(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return byte_bpe.encode(docs).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_test_items),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
