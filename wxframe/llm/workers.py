"""Run Arrow functions of this package in Spark's Python workers."""

from __future__ import annotations

import ctypes
import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

import wxframe

_shipped: set[str] = set()
ArrowFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Give the system back what this process has freed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def releasing(function: ArrowFunction) -> ArrowFunction:
    """``function``, without memory that stays taken after its task.

    Workers wait for more tasks, and what they hold meanwhile is missing elsewhere.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            release_memory()
    return run


def map_arrow(df: DataFrame, function: ArrowFunction, schema: str) -> DataFrame:
    """``df.mapInArrow``, with this package importable wherever the tasks run.

    The package is sent to the workers once for each application.
    """
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        source = os.path.dirname(os.path.abspath(wxframe.__file__))
        if os.path.isdir(source):  # else it was itself shipped as an archive
            archive = os.path.join(tempfile.mkdtemp(prefix="wxframe-package-"), "wxframe_package")
            context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(source), "wxframe"))
        _shipped.add(context.applicationId)
    return df.mapInArrow(releasing(function), schema)
