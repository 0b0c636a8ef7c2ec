"""Equal-width histograms (fixed or data range) and a binned kernel density curve."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _bin_of(v: Column, lo: Column, width: Column, n: int) -> Column:
    """Bin 1..n holding ``lo + (b-1)*w <= v < lo + b*w``; the top edge goes to bin n."""
    raw = F.floor((v - lo) / width).cast("int") + 1
    # Guard against floating error in the division: recheck against the bin edges.
    fixed = (
        F.when(v < lo + (raw - 1) * width, raw - 1)
        .when(v >= lo + raw * width, raw + 1)
        .otherwise(raw)
    )
    return F.least(F.greatest(fixed, F.lit(1)), F.lit(n))


def _with_all_bins(spark: SparkSession, counts: DataFrame, n: int, lo: Column, width: Column) -> DataFrame:
    bins = spark.range(1, n + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        bins.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (lo + (F.col("bin") - 1) * width).cast("double").alias("lower"),
            (lo + F.col("bin") * width).cast("double").alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
        .orderBy("bin")
    )


def fixed_histogram(values: DataFrame, column: str, lo: float, hi: float, n: int) -> DataFrame:
    """Counts of ``column`` in ``n`` equal bins over ``[lo, hi]``; all bins, empty ones 0.

    Nulls and values outside the range are left out; the last bin is closed.
    """
    spark = values.sparkSession
    width = F.lit((hi - lo) / n)
    v = F.col(column).cast("double")
    counts = (
        values.select(v.alias("v"))
        .where(F.col("v").between(lo, hi))
        .groupBy(_bin_of(F.col("v"), F.lit(float(lo)), width, n).alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _with_all_bins(spark, counts, n, F.lit(float(lo)), width)


def auto_histogram(values: DataFrame, column: str, n: int = 30) -> DataFrame:
    """Like :func:`fixed_histogram` over the data's own ``[min, max]``.

    When min equals max every value falls in bin 1 and all edges equal that value.
    """
    spark = values.sparkSession
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    lo = v.agg(F.min("v")).scalar()
    hi = v.agg(F.max("v")).scalar()
    width = (hi - lo) / F.lit(float(n))
    safe_width = F.when(width > 0, width).otherwise(F.lit(1.0))
    bin_col = F.when(width > 0, _bin_of(F.col("v"), lo, safe_width, n)).otherwise(F.lit(1))
    counts = v.groupBy(bin_col.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return _with_all_bins(spark, counts, n, lo, width)


def binned_density(values: DataFrame, column: str, grid_points: int = 200, fine_bins: int = 1024) -> DataFrame:
    """Gaussian kernel density of ``column`` on a grid over its range.

    The values are first counted into ``fine_bins`` equal bins (one distributed
    aggregate); the curve is then the kernel sum over those bounded bin centres, with
    Scott's bandwidth ``1.06 * std * n^(-1/5)``.  The density integrates to about 1.
    """
    spark = values.sparkSession
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = v.agg(
        F.struct(
            F.min("v").alias("lo"),
            F.max("v").alias("hi"),
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("v").alias("sd"),
        )
    ).scalar()
    lo, hi, total, sd = stats["lo"], stats["hi"], stats["n"], stats["sd"]
    span = F.greatest(hi - lo, F.lit(1e-9))
    fine_w = span / F.lit(float(fine_bins))
    centres = (
        v.groupBy(F.least(F.floor((F.col("v") - lo) / fine_w), F.lit(fine_bins - 1)).alias("k"))
        .agg(F.count(F.lit(1)).alias("c"))
        .select((lo + (F.col("k") + 0.5) * fine_w).alias("x"), "c")
        .agg(F.collect_list(F.struct("x", "c")).alias("bins"))
        .scalar()
    )
    bandwidth = F.greatest(F.coalesce(sd, F.lit(0.0)) * F.lit(1.06) * F.pow(total, F.lit(-0.2)), fine_w)
    # Scalars become columns first: subqueries may not sit inside higher-order functions.
    grid = spark.range(grid_points).select(
        (lo + F.col("id") * span / F.lit(float(max(grid_points - 1, 1)))).alias("x"),
        centres.alias("bins"),
        bandwidth.alias("bw"),
        total.alias("total"),
    )
    norm = F.lit(1.0 / math.sqrt(2.0 * math.pi))
    kernel_sum = F.aggregate(
        F.col("bins"),
        F.lit(0.0),
        lambda acc, b: acc + b["c"] * F.exp(-0.5 * F.pow((F.col("x") - b["x"]) / F.col("bw"), 2)),
    )
    return grid.select(
        F.col("x"), (kernel_sum * norm / (F.col("total") * F.col("bw"))).alias("density")
    )
