"""Exact quantiles of groups of any size, from value counts and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1_024  # ranges that a group's values are counted in before single values are looked at


def value_counts(rows: DataFrame, group: str, value: str) -> DataFrame:
    """How often each non-null value occurs in each group: ``group``, ``value``, ``n``."""
    return rows.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(counts: DataFrame, group: str, value: str, shares: dict[str, float]) -> DataFrame:
    """Quantiles with linear interpolation at ``(count - 1) * share``, a column for each.

    ``counts`` comes from :func:`value_counts`.  A group's value range is cut into buckets:
    running totals over the buckets say where each starts, and running totals within a
    bucket place its values.  So no task needs all values of a group.
    """
    sizes = counts.groupBy(group).agg(F.sum("n").alias("size"), F.min(value).alias("low"), F.max(value).alias("high"))
    width = (F.col("high").cast("double") - F.col("low")) / BUCKETS
    placed = counts.join(sizes, group)
    bucket = F.when(width > 0, F.floor((F.col(value).cast("double") - F.col("low")) / width)).otherwise(F.lit(0))
    placed = placed.withColumn("bucket", bucket.cast("int"))
    starts = placed.groupBy(group, "bucket").agg(F.sum("n").alias("held"))
    over_buckets = Window.partitionBy(group).orderBy("bucket")
    starts = starts.select(group, "bucket", (F.sum("held").over(over_buckets) - F.col("held")).alias("start"))
    within = Window.partitionBy(group, "bucket").orderBy(value)
    ended = placed.join(starts, [group, "bucket"]).withColumn("stop", F.col("start") + F.sum("n").over(within))

    def at(place):
        held = (place >= F.col("stop") - F.col("n")) & (place < F.col("stop"))
        return F.max(F.when(held, F.col(value))).cast("double")

    def quantile(share: float):
        place = (F.col("size") - 1) * F.lit(share)
        below = F.max(place - F.floor(place))
        low, high = at(F.floor(place)), at(F.ceil(place))
        return low + (high - low) * below

    return ended.groupBy(group).agg(*[quantile(share).alias(name) for name, share in shares.items()])
