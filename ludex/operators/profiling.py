"""Table profiles: column types and non-null counts, nested-field nulls, numeric summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.quantiles import exact_quantiles, value_counts
from ludex.session import written

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per top-level column: Spark type, row count and non-null count (one pass)."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"__nn{i}") for i, c in enumerate(df.columns)],
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"__nn{i}").alias("n_non_null"),
        )
        for i, c in enumerate(df.columns)
    ]
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.col("__rows").cast("bigint").alias("n_rows"),
        F.explode(F.array(*entries)).alias("e"),
    ).select(
        "table_name",
        "e.column_name",
        "e.data_type",
        "n_rows",
        F.col("e.n_non_null").cast("bigint").alias("n_non_null"),
    )


def _field_is_null(field: str):
    return lambda e: e[field].isNull()


def nested_null_profile(df: DataFrame, array_col: str, table_name: str) -> DataFrame:
    """Null counts of every field of the structs inside ``array_col``.

    Counted without exploding: per row, the array size and the number of elements whose
    field is null, summed in one aggregate.  Null arrays add no elements.
    """
    fields = df.schema[array_col].dataType.elementType.fieldNames()
    arr = F.col(array_col)
    sums = df.agg(
        F.sum(F.coalesce(F.size(arr), F.lit(0)).cast("bigint")).alias("__n"),
        *[
            F.sum(F.coalesce(F.size(F.filter(arr, _field_is_null(f))), F.lit(0)).cast("bigint")).alias(f"__null{i}")
            for i, f in enumerate(fields)
        ],
    )
    entries = [
        F.struct(F.lit(f).alias("field"), F.col(f"__null{i}").alias("n_null")) for i, f in enumerate(fields)
    ]
    return sums.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("__n"), F.lit(0)).alias("n_elements"),
        F.explode(F.array(*entries)).alias("e"),
    ).select(
        "table_name",
        "e.field",
        F.col("n_elements").cast("bigint").alias("n_elements"),
        F.coalesce(F.col("e.n_null"), F.lit(0)).cast("bigint").alias("n_null"),
    )


def describe_numeric(df: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear interpolation) and max per column.

    The columns are unpivoted to (column_name, value) and counted by value; everything
    follows from these counts, so no task needs all values of a column.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in columns])
        ).alias("kv")
    ).select(F.col("kv.k").alias("column_name"), F.col("kv.v").alias("v"))
    counts = written(value_counts(long, "column_name", "v"), "value_counts")
    means = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    # Squares of distances from the mean: sums of large squares would cancel out.
    spread = counts.join(means, "column_name").groupBy("column_name").agg(F.sum(F.col("n") * F.pow(F.col("v") - F.col("mean"), 2)).alias("squares"))
    quantiles = exact_quantiles(counts, "column_name", "v", QUARTILES)
    stats = means.join(spread, "column_name").join(quantiles, "column_name")
    stats = stats.withColumn("std", F.when(F.col("count") > 1, F.sqrt(F.col("squares") / (F.col("count") - 1))))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(F.broadcast(stats), "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.col("mean").cast("double").alias("mean"),
        F.col("std").cast("double").alias("std"),
        F.col("min").cast("double").alias("min"),
        *QUARTILES,
        F.col("max").cast("double").alias("max"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union of frames by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def common_columns(a: DataFrame, b: DataFrame) -> list[str]:
    """Column names present in both frames, in ``a``'s order (metadata only, no job)."""
    other = set(b.columns)
    return [c for c in a.columns if c in other]
