"""Whitening of embeddings: uncorrelated components of variance one.

Embeddings are first put on a grid of whole numbers.  Equal grid vectors are
grouped, so the covariance is a product of matrices over distinct vectors,
weighted by how often each occurs, and each distinct vector is whitened once.
The result is then joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm.vectors import matrix, summed_over_tasks, usable_vectors
from wxframe.llm.workers import map_arrow
from wxframe.session import scratch_path

COMPONENTS = 32
STEPS_IN_UNIT = 64
SHIFT = 1_000_000
#: Larger entries are no embeddings; their sums might not fit 64 bits.
LARGEST_ENTRY = 1 << 24
#: Components with a smaller share of the variance are rounding errors.
LEAST_SHARE = 1e-12


class Whitening(NamedTuple):
    """What the fit found; all of it is as large as the dimension at most squared."""
    n: int
    sums: np.ndarray        # exact sum of each dimension
    directions: np.ndarray  # one column for each component, divided by its deviation
    explained: np.ndarray   # share of the variance


def grid_vectors(rows: DataFrame) -> tuple[DataFrame, int]:
    """``(vec_id, x)`` with whole numbers, and the dimension.

    Rows without a usable vector, or with entries beyond ``LARGEST_ENTRY``, are
    left out.
    """
    found, dimension = usable_vectors(rows)
    small = F.forall("vector", lambda c: F.abs(c) < LARGEST_ENTRY)
    step = lambda c: F.floor(c.cast("double") * STEPS_IN_UNIT) + F.lit(SHIFT)
    return found.where(small).select("vec_id", F.transform("vector", step).alias("x")), dimension


def _centred(x: np.ndarray, sums: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Whole distances from the floored mean, and what is left of the sums there."""
    floor = sums // n
    return x - floor, sums - n * floor


def fit_whitening(distinct: DataFrame, dimension: int, components: int = COMPONENTS,
                  weighted: bool = True) -> Whitening | None:
    """Fit on distinct vectors ``x`` that occur ``count`` times; None without any.

    With ``weighted`` off, each distinct vector counts once.  Vectors are centred
    before they are multiplied, in whole numbers, so nothing cancels out.
    """
    weights = lambda batch: (batch.column("count").to_numpy() if weighted
                             else np.ones(batch.num_rows, np.int64))

    def first_sums(batch: pa.RecordBatch) -> np.ndarray:
        w = weights(batch)
        return np.append((matrix(batch.column("x"), dimension) - SHIFT).T @ w, w.sum())

    if not dimension:
        return None
    *sums, n = (int(s) for s in summed_over_tasks(distinct, first_sums, dimension + 1))
    if not n:
        return None
    sums = np.array(sums, np.int64) + n * SHIFT

    def products(batch: pa.RecordBatch) -> np.ndarray:
        d = _centred(matrix(batch.column("x"), dimension), sums, n)[0].astype(float)
        return (d * weights(batch)[:, None]).T @ d

    second = summed_over_tasks(distinct, products, dimension**2).reshape(dimension, dimension)
    rest = _centred(sums, sums, n)[1] / n  # the mean's distance from its floor, below one
    values, vectors = np.linalg.eigh(second / n - np.outer(rest, rest))
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = np.flatnonzero(values > max(values.sum(), 0) * LEAST_SHARE)[:components]
    return Whitening(n, sums, vectors[:, kept] / np.sqrt(values[kept]), values[kept] / values.sum())


def _deviation(x: np.ndarray, fit: Whitening) -> pa.Array:
    """Exact sum of squares of n * x - sums; null where 64 bits can't hold it."""
    d, rest = _centred(x, fit.sums, fit.n)
    size = fit.n * (float(np.abs(d).max(initial=0)) + 1)
    if size**2 * x.shape[1] < 2**63:
        return pa.array(((fit.n * d - rest)**2).sum(axis=1))
    found = []
    for line, rough in zip(d, ((fit.n * d.astype(float) - rest)**2).sum(axis=1)):
        exact = (sum((fit.n * int(a) - int(b))**2 for a, b in zip(line, rest))
                 if rough < 2**64 else 2**64)
        found.append(exact if exact < 2**63 else None)
    return pa.array(found, pa.int64())


def whiten(distinct: DataFrame, fit: Whitening) -> DataFrame:
    """``distinct`` as ``x, count`` with ``whitened``, one number for each
    component, and ``deviation``, the squared distance from the mean times n squared."""
    dimension = len(fit.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), dimension)
            d, rest = _centred(x, fit.sums, fit.n)
            whitened = (d - rest / fit.n) @ fit.directions
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("count"),
                 pa.array(list(whitened), pa.list_(pa.float64())), _deviation(x, fit)],
                ["x", "count", "whitened", "deviation"])

    return map_arrow(distinct.select("x", "count"), project,
                     "x array<long>, count long, whitened array<double>, deviation long")


def identity_error(whitened: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    size = fit.directions.shape[1]

    def products(batch: pa.RecordBatch) -> np.ndarray:
        w = matrix(batch.column("whitened"), size)
        weights = batch.column("count").to_numpy()[:, None]
        return np.concatenate([((w * weights).T @ w).ravel(), (w * weights).sum(axis=0)])

    if not size:
        return 0.0
    sums = summed_over_tasks(whitened, products, size**2 + size) / fit.n
    mean = sums[size**2:]
    return float(np.abs(sums[:size**2].reshape(size, size) - np.outer(mean, mean) - np.eye(size)).max())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of all embeddings, one row for each vector and component.

    Components without variance are left out: of one vector only, nothing is
    returned, nor of an empty table.
    """
    vectors, dimension = grid_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    folder = scratch_path(spark, "whitening")
    vectors.groupBy("x").count().write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    fit = fit_whitening(distinct, dimension)
    if fit is None:
        fit = Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
        distinct = distinct.where(F.lit(False))
    whiten(distinct, fit).write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    error = identity_error(whitened, fit)
    # A vector of many rows is one row on the right, so adaptive execution can
    # split its rows over tasks.
    joined = vectors.join(whitened, "x").select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*[F.lit(float(e)) for e in fit.explained]) if len(fit.explained) \
        else F.array().cast("array<double>")
    return joined.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"),
        "deviation", "whitened", F.get(explained, "place").alias("explained"),
        F.lit(error).alias("identity_error"))
