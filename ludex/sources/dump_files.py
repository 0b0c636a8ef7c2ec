"""Lines of undecoded dump files, with file name and line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.session import written


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files under ``path``: source_file, line_no from 1, raw bytes.

    A line ends at a line feed, a carriage return, or a carriage return and line feed; bytes
    are kept as they are.  Large files are read in several pieces: lines are counted within
    each piece, and the pieces' sizes are then added up in file order.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").cast("binary").alias("raw"),
    )
    lines = written(lines, "dump_lines")
    pieces = lines.groupBy("source_file", "piece").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("held"))
    before = F.sum("held").over(Window.partitionBy("source_file").orderBy("piece")) - F.col("held")
    pieces = pieces.select("source_file", "piece", (before - F.col("first") + 1).alias("shift"))
    return lines.join(pieces, ["source_file", "piece"]).select("source_file", (F.col("place") + F.col("shift")).alias("line_no"), "raw")
