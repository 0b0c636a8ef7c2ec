"""Gapless whole numbers for distinct values, as factor models ask for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.session import written

ROW_BITS = 33  # of Spark's own row ids that count rows within a partition


def numbered(rows: DataFrame, column: str, number: str) -> DataFrame:
    """Each distinct value of ``column`` with a ``number`` from 0 up, without gaps.

    Rows are counted within their partitions at once; only the partitions' sizes, a row for
    each, are then added up in order.
    """
    placed = written(rows.select(column).distinct().withColumn("place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("place", ROW_BITS)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("held"))
    starts = sizes.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("start"))
    within = F.col("place").bitwiseAND((1 << ROW_BITS) - 1)
    return placed.withColumn("part", part).join(starts, "part").select(column, (F.col("start") + within).cast("int").alias(number))
