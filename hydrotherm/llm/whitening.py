"""Whitened embeddings: principal components without correlation, each with variance one.

The covariance of all distinct vectors is summed over tasks. Its components come from
spectral divide and conquer: the polar factor of the shifted covariance is +1 on the
components above the shift and -1 below, which gives a projector onto each side; both
sides are split again until single components are left. The polar factor is computed by
dynamically weighted Halley iterations on QR factors (QDWH). The components are small
and broadcast, and every row is projected where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import arrow_column, stored

SCALE, SHIFT = 64, 1_000_000
# Entries beyond this count as this, so that grid positions and their sums fit a long.
LARGEST = float(1 << 40)
EPS = float(np.finfo(float).eps)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix, by QDWH."""
    size = len(matrix)
    x, low = matrix / np.linalg.norm(matrix), EPS
    for _ in range(20):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        after = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        after, before, x = (after + after.T) / 2, x, None
        x, low = after, min(1.0, low * (a + b * square) / (1 + c * square))
        if 1 - low < 10 * EPS and np.linalg.norm(x - before) < np.cbrt(EPS):
            break
    return x


def _halves(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the components above and below a shift near the mean eigenvalue; None when all are equal."""
    size = len(matrix)
    mean = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - mean * np.eye(size))
    if spread <= 4 * size * EPS * abs(mean) or spread == 0:
        return None
    start = np.random.default_rng(size).standard_normal((size, size))
    # A shift that hits an eigenvalue gives no clean projector; another one nearby does.
    for offset in (0, 0.01, -0.01, 0.03, -0.03, 0.07, -0.07):
        projector = (polar_factor(matrix - (mean + offset * spread / np.sqrt(size)) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size and np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
            basis, _ = np.linalg.qr(projector @ start[:, :rank], mode="complete")
            upper, _ = np.linalg.qr(projector @ basis[:, :rank])
            lower, _ = np.linalg.qr(basis[:, rank:] - upper @ (upper.T @ basis[:, rank:]))
            return upper, lower
    raise ArithmeticError("no shift separates the components")


def components_of(matrix: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """Eigenvalues and unit eigenvectors of a symmetric matrix, largest first; parts are only split when they are reached."""
    waiting = [np.eye(len(matrix))]
    while waiting:
        basis = waiting.pop()
        part = basis.T @ matrix @ basis
        halves = _halves((part + part.T) / 2) if len(part) > 1 else None
        if halves:
            waiting += [basis @ halves[1], basis @ halves[0]]
        else:
            yield from ((float(v @ matrix @ v), v) for v in basis.T)


def grid_positions(vector: Column) -> Column:
    """Entries of a vector on a grid of 1/64, as longs."""
    place = lambda c: F.floor(F.greatest(F.least(c.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))).cast("long") + SHIFT
    return F.transform(vector, place)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def summed(vectors: DataFrame, work: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of `work` over all rows of a table with one vector column; each task sends its own sum once."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = work(_matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    rows = vectors.mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    return rows.sort_values("cell")["value"].to_numpy()


def _projector(n: int, sums: np.ndarray, weights: np.ndarray):
    """Whitened coordinates and exact squared distance from the mean, n times over."""

    def project(column: pa.Array) -> pa.Array:
        if not len(column):
            apart, white, within = np.zeros(0, np.int64), np.zeros((0, 1)), np.zeros(0, bool)
        else:
            apart = n * _matrix(column) - sums
            white = apart / n @ weights
            within = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            apart = (apart * apart).sum(1)
        held = pa.FixedSizeListArray.from_arrays(pa.array(white.ravel()), white.shape[1]).cast(pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([pa.array(apart, mask=~within), held], ["deviation", "white"])

    return project


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = 16) -> DataFrame:
    """Whitened coordinates of every usable row on up to `count` components, one output row for each.

    Rows drop whose vector is null, empty or holds a null or non-finite entry, and
    those of another length than most. The mean and covariance are over distinct
    vectors, so repeated rows change nothing. deviation is the row's squared
    distance from the mean times n squared, exact, and null beyond a long.
    explained is a component's share of the variance, identity_error the largest
    departure of the whitened covariance from the identity. Components without
    variance are left out; fewer than two distinct vectors have none and give no rows.
    """
    spark = rows.sparkSession
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    usable = rows.select(F.col(key).alias("k"), F.col(vector).alias("v")).where((F.size("v") > 0) & F.forall("v", finite))
    placed = usable.select("k", grid_positions(F.col("v")).alias("x"))
    lengths = placed.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    placed = placed.where(F.size("x") == (lengths["size"] if lengths else 0))
    fitted = stored(placed.select("x").distinct(), "distinct-vectors")
    n = fitted.count()
    weights, explained, error, sums = np.zeros((1, 1)), [], 0.0, np.zeros(1, np.int64)
    if n > 1:
        sums = summed(fitted, lambda x: x.sum(0), "long").astype(np.int64)
        centred = lambda x: (n * x - sums) / n
        covariance = summed(fitted, lambda x: centred(x).T @ centred(x), "double").reshape(len(sums), -1) / n
        covariance = (covariance + covariance.T) / 2
        total = np.trace(covariance)
        found = [(e, v) for e, v in islice(components_of(covariance), count) if e > 100 * len(sums) * EPS * total]
        explained = [e / total for e, _ in found]
        if found:
            weights = np.stack([v / np.sqrt(e) for e, v in found], 1)
            white = lambda x: centred(x) @ weights
            identity = summed(fitted, lambda x: white(x).T @ white(x), "double").reshape(len(found), -1) / n
            error = float(np.abs(identity - np.eye(len(found))).max())
    shared = spark.sparkContext.broadcast((n, sums, weights))
    project = arrow_column(lambda: _projector(*shared.value), "deviation long, white array<double>")
    if not explained:
        placed = placed.where(F.lit(False))
    projected = placed.select("k", project(F.col("x")).alias("p")).select("k", "p.deviation", F.posexplode("p.white").alias("at", "whitened"))
    return projected.select(
        F.col("k").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of every embedding on its 16 leading components."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"))
