"""Streaming ingest of review dump lines, latest library snapshots and developer sentiment."""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators.latest import latest_rows
from ludex.plans.api import developer_sentiment
from ludex.plans.cleaning import drop_reason, parse_review_elements
from ludex.plans.sentiment import score_reviews
from ludex.session import path_exists
from ludex.sources.literal_lines import parse_review_lines

from ludex.tables import REVIEW_LINES_SCHEMA, REVIEW_STRUCT, USER_LIBRARY_SCHEMA, USER_REVIEWS_SCHEMA


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process everything that has landed, in micro-batches, then stop."""
    (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def _file_stream(spark: SparkSession, landing: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


# ---------------------------------------------------------------- review dump lines

def stream_review_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files: int | None = None) -> None:
    """Parse review dump lines as their files land.

    Each micro-batch is parsed once and written in one pass to
    ``out/review_lines_parsed/batch_id=<n>``, split into ``outcome=valid`` (the nested
    review table) and ``outcome=rejected`` (quarantine with file, line number, raw
    bytes and reason).  The batch folder is written with overwrite: a batch replayed
    after a crash replaces its earlier partial output, so nothing is lost or doubled.
    """
    parsed_dir = os.path.join(out, "review_lines_parsed")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_review_lines(batch)
        valid = F.col("reason").isNull()
        parsed.select(
            "source_file",
            "line_no",
            "landed_at",
            "user_id",
            "user_url",
            "reviews",
            F.when(~valid, F.col("raw")).alias("raw"),
            "reason",
            F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("outcome"),
        ).write.mode("overwrite").partitionBy("outcome").parquet(f"{parsed_dir}/batch_id={batch_id}")

    _run(_file_stream(spark, landing, REVIEW_LINES_SCHEMA, max_files), handle, checkpoint, "review_ingest")


REVIEW_NESTED_SCHEMA = (
    f"source_file string, line_no bigint, landed_at timestamp_ntz, user_id string, user_url string, "
    f"reviews array<{REVIEW_STRUCT}>"
)


def read_streamed_reviews(spark: SparkSession, out: str) -> DataFrame:
    """Nested review profiles written so far by the review ingest stream."""
    parsed_dir = os.path.join(out, "review_lines_parsed")
    if not path_exists(spark, parsed_dir):
        return spark.createDataFrame([], REVIEW_NESTED_SCHEMA)
    cols = ["source_file", "line_no", "landed_at", "user_id", "user_url", "reviews"]
    return (
        spark.read.schema(REVIEW_NESTED_SCHEMA + ", raw binary, reason string, batch_id bigint, outcome string")
        .parquet(parsed_dir)
        .where(F.col("outcome") == "valid")
        .select(*cols)
    )


def read_streamed_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Lines the review ingest stream rejected so far, with raw bytes and reason."""
    parsed_dir = os.path.join(out, "review_lines_parsed")
    schema = REVIEW_NESTED_SCHEMA + ", raw binary, reason string, batch_id bigint, outcome string"
    if not path_exists(spark, parsed_dir):
        return spark.createDataFrame([], schema).select("source_file", "line_no", "raw", "reason")
    return (
        spark.read.schema(schema).parquet(parsed_dir).where(F.col("outcome") == "rejected")
        .select("source_file", "line_no", "raw", "reason")
    )


# ---------------------------------------------------------------- newest fetch per key

# Batch folders are folded into a compacted base every this many micro-batches.
COMPACT_EVERY = 20


def _append_batches(
    out: str, key: str, ts: str, schema: str, every: int, prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows
):
    """Write the newest rows of each key in a micro-batch, as ``prepare`` turns them out, to a
    ``batch_id`` folder; every ``every`` batches fold everything so far into a compacted base as well."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = prepare(latest_rows(batch, key, ts))
        newest.distinct().write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        if every and batch_id % every == every - 1:
            compact(batch.sparkSession, out, key, ts, schema, upto=batch_id)

    return handle


COMPACTED = "_compacted"
UPTO = re.compile(r"^upto=(\d+)$")


def _latest_compaction(spark: SparkSession, out: str) -> int | None:
    """Newest complete compacted base of ``out`` (its last folded batch id)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{out}/{COMPACTED}")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = []
    for status in fs.listStatus(root):
        m = UPTO.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(m.group(1)))
    return max(done) if done else None


def current_rows(spark: SparkSession, out: str, key: str, ts: str, schema: str) -> DataFrame:
    """Each key's newest rows: the compacted base plus batch folders after it."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema)
    upto = _latest_compaction(spark, out)
    deltas = spark.read.schema(schema + ", batch_id bigint").parquet(out)
    if upto is not None:
        base = spark.read.schema(schema).parquet(f"{out}/{COMPACTED}/upto={upto}")
        rows = base.unionByName(deltas.where(F.col("batch_id") > upto).drop("batch_id"))
    else:
        rows = deltas.drop("batch_id")
    return latest_rows(rows, key, ts).distinct()


def compact(spark: SparkSession, out: str, key: str, ts: str, schema: str, upto: int) -> None:
    """Fold batch folders up to ``upto`` (and any earlier base) into a new base."""
    prev = _latest_compaction(spark, out)
    deltas = spark.read.schema(schema + ", batch_id bigint").parquet(out).where(F.col("batch_id") <= upto)
    if prev is not None:
        deltas = deltas.where(F.col("batch_id") > prev)
        rows = spark.read.schema(schema).parquet(f"{out}/{COMPACTED}/upto={prev}").unionByName(deltas.drop("batch_id"))
    else:
        rows = deltas.drop("batch_id")
    latest_rows(rows, key, ts).distinct().write.mode("overwrite").parquet(f"{out}/{COMPACTED}/upto={upto}")


# ---------------------------------------------------------------- latest library snapshot

def stream_library_latest(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Keep each user's newest library fetch while crawl rows land in any order.

    Each micro-batch is reduced to its users' newest fetches by an aggregate and a
    semi-join, and written to its own ``batch_id`` folder of the snapshot table,
    overwriting on replay.  Readers take, per user, the rows of the newest fetch time across the
    folders (:func:`read_library_snapshot`), so a batch writes only the users it
    changed and a late older fetch changes nothing.
    """
    stream = _file_stream(spark, landing, USER_LIBRARY_SCHEMA, max_files)
    handler = _append_batches(os.path.join(out, "snapshot"), "user_id", "crawled_at", USER_LIBRARY_SCHEMA, compact_every)
    _run(stream, handler, checkpoint, "library_latest")


def read_library_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """Current library snapshot: each user's newest fetch across the stream's output."""
    return current_rows(spark, os.path.join(out, "snapshot"), "user_id", "crawled_at", USER_LIBRARY_SCHEMA)


# ---------------------------------------------------------------- developer sentiment

SCORED_STATE_SCHEMA = (
    "user_id string, posted date, item_id bigint, recommend boolean, year_posted int, sentiment_analysis int, "
    "crawled_at timestamp_ntz, text_hash bigint"
)


def scored_fetches(fetches: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The scored reviews of review pages, with the fetch time and a hash in place of the text.

    The hash tells reviews apart that differ in their text only.  A fetch without a valid
    review keeps an empty row, so it still replaces older fetches.
    """
    elements = fetches.select("user_id", "crawled_at", F.explode_outer("reviews").alias("r"))
    parsed = parse_review_elements(elements, keep=("crawled_at",))
    valid = drop_reason().isNull()
    emptied = ("posted", "item_id", "recommend", "review", "year_posted")
    parsed = parsed.withColumns({c: F.when(valid, F.col(c)) for c in emptied}).withColumn("text_hash", F.xxhash64("review"))
    return score_reviews(parsed, lexicon, keep=("crawled_at", "text_hash"))


def stream_developer_sentiment(
    spark: SparkSession,
    landing: str,
    lexicon: DataFrame,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Score reviews as their pages land, for per-developer counts that are always current.

    As for library snapshots, each micro-batch is reduced to its users' newest fetches.
    Their reviews are scored once and stored without their texts; the counts are read
    from the newest fetch per user (:func:`read_developer_sentiment`).
    """
    stream = _file_stream(spark, landing, USER_REVIEWS_SCHEMA, max_files)
    handler = _append_batches(
        os.path.join(out, "scored_reviews"),
        "user_id",
        "crawled_at",
        SCORED_STATE_SCHEMA,
        compact_every,
        lambda fetches: scored_fetches(fetches, lexicon),
    )
    _run(stream, handler, checkpoint, "developer_sentiment")


def read_developer_sentiment(spark: SparkSession, out: str, catalog: DataFrame) -> DataFrame:
    """Current per-developer review counts from the scored reviews of the stream."""
    current = current_rows(spark, os.path.join(out, "scored_reviews"), "user_id", "crawled_at", SCORED_STATE_SCHEMA)
    return developer_sentiment(current.where(F.col("item_id").isNotNull()), catalog)
