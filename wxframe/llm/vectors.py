"""Embedding vectors: which rows can be used, and their numbers as arrays."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.llm.workers import map_arrow


def usable_vectors(rows: DataFrame, id_column: str = "vec_id",
                   column: str = "embedding") -> tuple[DataFrame, int]:
    """``(vec_id, vector)`` of all rows with a usable vector, and their dimension.

    A vector is usable if it is neither null nor empty and all its entries are
    finite numbers.  Where lengths differ, the most frequent one counts and rows
    of other lengths are left out; without usable vectors the dimension is 0.
    """
    vector = F.col(f"`{column}`")
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < F.lit(math.inf), F.lit(False)))
    found = rows.select(F.col(f"`{id_column}`").alias("vec_id"), vector.alias("vector")).where(
        (F.size(vector) > 0) & finite)
    lengths = found.groupBy(F.size("vector").alias("n")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("n")).first()
    dimension = most.n if most else 0
    return found.where(F.size("vector") == dimension), dimension


def matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """A column of lists, all of length ``dimension``, with one line for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dimension)


def summed_over_tasks(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray],
                      size: int) -> np.ndarray:
    """The sum of ``part``, an array of ``size`` numbers, over all batches of ``rows``.

    Each task adds up its own batches and Spark adds up the tasks, so ``size``
    numbers reach the driver.  Sums of whole numbers below 2**53 are exact.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += part(batch).ravel()
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "total"])

    result = np.zeros(size)
    for row in map_arrow(rows, add, "place long, total double").groupBy("place").sum("total").collect():
        result[row[0]] = row[1]
    return result
