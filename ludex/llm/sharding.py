"""Shards of near-equal size by sampled splitters.

A size-weighted sample of keys gives quantile borders; records are dealt into the ranges
between them.  A key too large for a range (one may hold a third of all rows) gets a range
of its own, whose records are subdivided by id; other ranges that came out too large are
subdivided by key.  Running sums inside each range, on top of the ranges' totals, then
place every record, so shards differ by no more than about the largest record's size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.tables import stored

SAMPLE = 20_000  # keys drawn, about
RANGES_PER_SHARD = 8
OVERHEAD = 16  # bytes that a record takes besides its text


def split_points(keys: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Borders of ``ranges`` key ranges of about equal bytes, from a size-weighted sample.

    Each record is drawn once for each of its bytes that a regular grid over all bytes
    would hit, by a random number that its id fixes; a repeated task draws the same.
    """
    step = max(1.0, total / SAMPLE)
    luck = F.pmod(F.xxhash64("key", "doc_id", F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    hits = F.floor(F.col("size") / step + luck)
    drawn = keys.select("key", hits.alias("hits")).where("hits > 0").toPandas().sort_values("key")
    at = np.linspace(0, drawn.hits.sum(), ranges + 1)[1:-1]
    return np.unique(drawn.key.to_numpy()[np.searchsorted(drawn.hits.cumsum(), at)]) if len(drawn) else np.array([], np.int64)


def large_keys(keys: DataFrame, limit: int) -> np.ndarray:
    """The keys whose records take more than ``limit`` bytes: at most all bytes / ``limit``."""
    large = keys.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > limit)
    return np.array([r.key for r in large.select("key").collect()], np.int64)


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard (from 0) and slot (gapless from 0 in each shard).

    Sizes count the text's UTF-8 bytes (null: none) plus ``OVERHEAD``.  Records are ordered
    by a hash of their text; equal texts share a shard unless they take more bytes together
    than the largest record.  Repeated rows get places of their own; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    keys = docs.select(
        "doc_id",
        (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    keys = stored(keys, "shard_keys")
    total, largest = (n or 0 for n in keys.agg(F.sum("size"), F.max("size")).first())
    ranges = shards * RANGES_PER_SHARD
    fair = max(1, total // ranges)
    large = large_keys(keys, fair)
    after = large[large < np.iinfo(np.int64).max] + 1
    borders = np.unique(np.concatenate([split_points(keys, total, ranges), large, after]))

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, key.to_numpy(), "right").astype("int32"))

    keys = keys.withColumn("range", range_of("key"))
    pieces = keys.groupBy("range").agg(
        F.greatest(F.lit(1), F.ceil(F.sum("size") / (2 * fair))).alias("pieces"),
        (F.min("key") == F.max("key")).alias("one_key"),
    )
    keys = keys.join(F.broadcast(pieces), "range")  # at most one row for each range
    dealt_by = F.when(F.col("one_key"), F.xxhash64("doc_id")).otherwise(F.xxhash64("key"))
    keys = keys.withColumn("piece", F.pmod(dealt_by, F.col("pieces")))
    keys = stored(keys, "shard_ranges")

    # A few rows for each range: their order and running totals fit one task.
    order = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = keys.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = starts.select(
        "range", "piece",
        F.coalesce(F.sum("bytes").over(order), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(order), F.lit(0)).alias("rows_before"),
    )
    inside = Window.partitionBy("range", "piece").orderBy("key", "doc_id", "size")
    up_to_text = Window.partitionBy("range", "piece").orderBy("key").rangeBetween(Window.unboundedPreceding, 0)
    placed = keys.join(F.broadcast(starts), ["range", "piece"]).select(
        "doc_id", "size", "text_crc32",
        (F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))).alias("end"),
        (F.col("bytes_before") + F.sum("size").over(up_to_text)).alias("text_end"),
        F.sum("size").over(Window.partitionBy("range", "piece", "key")).alias("text_bytes"),
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"),
    )
    # Equal texts go by their common middle, which moves a border by half the largest record at most.
    together = F.col("text_bytes") <= largest
    middle = F.when(together, F.col("text_end") - F.col("text_bytes") / 2).otherwise(F.col("end") - F.col("size") / 2)
    placed = placed.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(1, total))).cast("int"))
    placed = stored(placed, "shard_places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    placed = placed.join(F.broadcast(first), "shard")  # one row for each shard
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
