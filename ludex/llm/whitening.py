"""Whitening: vectors turned and scaled so that their components are uncorrelated.

The covariance is summed up by all tasks, exactly, as vectors are whole numbers; only this
small matrix reaches the driver.  Its eigenvectors are found in single precision, which is
fast, and then corrected by the matrix-multiplication iteration of Ogita and Aishima in
higher precision, which doubles the number of right digits each time.  Where eigenvalues
lie so close together that the correction can't tell their vectors apart, the small problem
within their common space is solved by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.tables import stored

FACTOR = 64
OFFSET = 1_000_000
COMPONENTS = 16
STEPS = 12  # corrections at most; three or four are usual
CLOSE = 1e-9  # gap between eigenvalues, against the largest, below which rounding would skew the correction
USABLE = "size(embedding) > 0 and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"
OUTPUT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, from high to low, and their unit vectors as columns."""
    a = matrix.astype(np.longdouble)
    size = float(np.abs(matrix).max()) or 1.0
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one, norm = np.eye(len(a), dtype=np.longdouble), lambda m: np.linalg.norm(m.astype(np.float64), 2)
    for _ in range(STEPS):
        x, near = apart_within(a, x, norm)
        # Symmetric to the last digit, or else rounding over small gaps would skew the vectors.
        off, turned = (m / 2 + m.T / 2 for m in (one - x.T @ x, x.T @ a @ x))
        values = np.diag(turned) / (1 - np.diag(off))
        gaps = values[None] - values[:, None]
        apart = np.abs(gaps) > near
        change = np.where(apart, (turned + values[None] * off) / np.where(apart, gaps, 1), off / 2)
        x = x + x @ change
        if np.abs(change).max() < 1e-16:
            break
    values = np.diag(x.T @ a @ x) / np.diag(x.T @ x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(0))
    x = x * np.sign(x[np.abs(x).argmax(0), np.arange(len(a))])
    return (values[order] * size).astype(np.float64), x.astype(np.float64)


def apart_within(a: np.ndarray, x: np.ndarray, norm: Callable[[np.ndarray], float]) -> tuple[np.ndarray, float]:
    """The vectors with each cluster's own small problem solved, and the gap that makes a cluster.

    With a cluster's common part taken off, what tells its eigenvalues apart is no longer small.
    """
    turned = x.T @ a @ x
    values = np.diag(turned)
    near = max(CLOSE * norm(a), 2 * (norm(turned - np.diag(values)) + norm(a) * norm(np.eye(len(a)) - x.T @ x)))
    order = np.argsort(-values)
    x, values = x[:, order], values[order]
    for group in np.split(np.arange(len(a)), np.flatnonzero(values[:-1] - values[1:] > near) + 1):
        if len(group) > 1:
            own = x[:, group]
            inner = own.T @ (a @ own - own * values[group].mean())
            inner = ((inner + inner.T) / 2 / (np.abs(inner).max() or 1)).astype(np.float64)
            x[:, group] = own @ np.linalg.eigh(inner)[1][:, ::-1]
    return x, near


def matrix_of(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all tasks of an array that ``of`` makes from the vectors of each batch."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(matrix_of(batch.column("x"))) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size, dtype=np.int32), "amount": total.ravel()})

    parts = rows.select("x").mapInArrow(each, f"place int, amount {kind}")
    return parts.groupBy("place").agg(F.sum("amount").alias("amount")).orderBy("place").toArrow()["amount"].to_numpy()


@dataclass
class Whitening:
    """What turns a vector x into uncorrelated components: (x - sums / n) @ turn."""

    n: int
    sums: np.ndarray
    turn: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, in whole numbers."""
        return self.n * x - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.n @ self.turn


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fits the whitening of distinct whole-number vectors ``x``, all of one length.

    Directions in which the vectors don't differ at all have no components.  None without
    vectors.
    """
    n = vectors.count()
    if not n:
        return None
    sums = summed(vectors, lambda x: x.sum(0), "long")
    centre = np.rint(sums / n).astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        x = (x - centre).astype(np.float64)
        return x.T @ x

    # Whole numbers around their mean stay exact in doubles; so does the step to the true mean.
    size, rest = len(sums), [int(s) for s in sums - n * centre]
    moments = summed(vectors, products, "double").reshape(size, size)
    covariance = np.array([[(n * int(moments[i, j]) - rest[i] * rest[j]) / n**2 for j in range(size)] for i in range(size)])
    values, turn = eigenvectors(covariance)
    held = np.flatnonzero(values > size * np.finfo(float).eps * max(values[0], 0))[:components]
    return Whitening(n, sums, turn[:, held] / np.sqrt(values[held]), values[held] / np.trace(covariance))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""

    def products(x: np.ndarray) -> np.ndarray:
        x = fitted.apply(x)
        return x.T @ x

    size = fitted.turn.shape[1]
    covariance = summed(vectors, products, "double").reshape(size, size) / fitted.n
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every vector, a row for each, and how good the fit is.

    Components c of ``embedding`` count as floor(64 * c) + 1,000,000.  The fit takes each
    distinct vector once.  Left out are vectors that are null, empty or hold null or
    non-finite components, and those not as long as most are.  Repeated rows stay repeated.
    ``deviation`` is the exact squared distance from the mean times n squared, and null
    beyond 64 bits.  Vectors that are all equal have no components, so no rows.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(c * FACTOR) + OFFSET)
    rows = stored(vectors.where(USABLE).select("vec_id", whole.alias("x")), "whole_vectors")
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("x") == (lengths["length"] if lengths else 0))
    distinct = stored(rows.select("x").distinct(), "distinct_vectors")
    fitted = fit_whitening(distinct, components)
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {OUTPUT}"
    if fitted is None or not fitted.turn.size:
        return rows.sparkSession.createDataFrame([], schema)
    error, count = identity_error(distinct, fitted), fitted.turn.shape[1]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, size = matrix_of(batch.column("x")), batch.num_rows * count
            centred = fitted.centred(x)
            long = np.repeat((centred.astype(np.float64) ** 2).sum(1) > 9.2e18, count)
            columns = {
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(batch.num_rows), count))),
                "component": np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows),
                "n": np.full(size, fitted.n),
                "deviation": pa.array(np.repeat((centred * centred).sum(1), count), mask=long),
                "whitened": fitted.apply(x).ravel(),
                "explained": np.tile(fitted.explained, batch.num_rows),
                "identity_error": np.full(size, error),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(each, schema)
