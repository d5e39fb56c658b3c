"""File sinks.

Yearly results go to one headerless CSV file per year under a ``year=<y>``
folder; small results go to one file; tables go to Parquet partitioned by
year.  Writers fail when the target exists unless told to overwrite, so a
rerun never mixes old and new output silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text is written as it is, outer white space included.
CSV_OPTIONS = {"header": "false", "emptyValue": "", "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_yearly_csv(df: DataFrame, path: str, order_by: Sequence[str] = (),
                     mode: str = "errorifexists") -> None:
    """One headerless comma-separated file per year, in ``year=<y>/`` folders.

    Rows are hash-partitioned by year so each year lands in exactly one
    task and therefore one file, and sorted within it by ``order_by``.
    Meant for results (a few rows per year), not for raw data.
    """
    (df.repartition("year")
       .sortWithinPartitions("year", *order_by)
       .write.mode(mode)
       .partitionBy("year")
       .options(**CSV_OPTIONS)
       .csv(path))


def write_single_csv(df: DataFrame, path: str, order_by: Sequence[str] = (),
                     mode: str = "errorifexists") -> None:
    """A small result as one headerless comma-separated file."""
    out = df.coalesce(1)
    if order_by:
        out = df.orderBy(*order_by).coalesce(1)
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_text_lines(df: DataFrame, column: str, path: str,
                     mode: str = "errorifexists") -> None:
    """One plain text line per row from a string column."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_key_totals(totals: DataFrame, path: str,
                     mode: str = "errorifexists") -> None:
    """``key<TAB>total`` lines ordered by key across the output files.

    The global sort range-partitions by key, so the part files are in key
    order and each one is sorted; no single task sees all keys.
    """
    lines = totals.orderBy("key").select(
        F.concat_ws("\t", F.col("key"), F.col("total").cast("string")).alias("value"))
    lines.write.mode(mode).text(path)


def write_partitioned_table(df: DataFrame, path: str,
                            partition_by: str | Sequence[str] = "year",
                            mode: str = "errorifexists",
                            cluster_by: Sequence[str] = ()) -> None:
    """A Parquet table partitioned by ``partition_by`` (one column or several).

    With ``mode='overwrite'`` and dynamic partition overwrite, only
    partitions present in ``df`` are replaced.  The rebalance hint lets
    adaptive execution split a large partition value over several tasks and
    merge small ones, so file sizes stay even without one task per year.
    ``cluster_by`` sorts rows inside each file so that Parquet row-group
    statistics let later scans skip row groups (by element, for example).
    """
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    out = df.hint("rebalance", *parts)
    if cluster_by:
        out = out.sortWithinPartitions(*parts, *cluster_by)
    (out.write.mode(mode)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*parts)
       .parquet(path))
