"""Global and per-group top-n with a total order and a 1-based rank column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with ranks 1..n.

    ``orderBy().limit()`` plans as a distributed take-ordered; the rank window then runs
    over at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, group: list[str], n: int, order: list[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of every group by ``order``; Spark plans a group limit."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def first_rows(df: DataFrame, n: int, by: list[str]) -> DataFrame:
    """The first ``n`` rows in the order of ``by`` (e.g. a dump line number); repeatable,
    unlike a bare ``limit``."""
    return df.orderBy(*by).limit(n)


def last_rows(df: DataFrame, n: int, by: list[str]) -> DataFrame:
    """The last ``n`` rows in the order of ``by``, returned in that order."""
    tail = df.orderBy(*[F.col(c).desc() for c in by]).limit(n)
    return tail.orderBy(*by)
