"""Yearly observation files: one headerless '<year>.csv' per year.

The year of a line comes from its file name, never from the date field,
so a late reading stays in the file (and year) it was delivered in.  A file
may be delivered more than once; its current version is the delivery with
the latest ``delivered_at``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.schema import DEFAULT_YEARS

# File names look like '2007.csv'; group 1 is the year.
YEAR_FILE_RE = r"\A([0-9]{4})\.csv\z"

# A '<year>.csv' component of a path, whether the file itself or a folder of
# part files; group 1 is that component.
YEAR_PATH_RE = r"(?:\A|/)([0-9]{4}\.csv)(?:/|\z)"


def year_file_name(year: int) -> str:
    return f"{year}.csv"


def year_of_file(file_name="file_name"):
    """The integer year in a '<year>.csv' file name, NULL for other names."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, YEAR_FILE_RE, 1).try_cast("int")


def current_deliveries(lines: DataFrame,
                       years: Iterable[int] | None = DEFAULT_YEARS) -> DataFrame:
    """Rows of the current version of each requested yearly file, plus ``year``.

    ``lines`` has ``file_name``, ``delivered_at`` and ``line``.  The latest
    delivery of each file is found with a small aggregate (one row per file)
    and joined back on (file_name, delivered_at).  It is broadcast, so the line
    table is never shuffled.  Without ``years``, every yearly file counts.
    """
    if years is not None:
        names = [year_file_name(y) for y in years]
        lines = lines.where(F.col("file_name").isin(names))
    else:
        lines = lines.where(year_of_file().isNotNull())
    latest = lines.groupBy("file_name").agg(
        F.max("delivered_at").alias("delivered_at"))
    latest = F.broadcast(latest)  # four-digit names: 10,000 rows at most
    # Every kept name is '<yyyy>.csv', so the year is its first four characters.
    return (lines.join(latest, ["file_name", "delivered_at"], "left_semi")
                 .withColumn("year", F.substring("file_name", 1, 4).cast("int")))


def latest_delivery_micros(lines: DataFrame,
                           years: Iterable[int] | None = None) -> dict[int, int]:
    """Latest ``delivered_at`` (microseconds since the epoch) of each requested
    yearly file that was delivered at all; without ``years``, of every one.

    One small aggregate: at most one row per requested year reaches the
    driver.  Microseconds keep the value independent of the session time zone.
    """
    wanted = (year_of_file().isNotNull() if years is None
              else F.col("file_name").isin([year_file_name(y) for y in years]))
    rows = (lines.where(wanted)
            .groupBy("file_name")
            .agg(F.max(F.unix_micros("delivered_at")).alias("micros"))
            .collect())
    return {int(r.file_name.split(".")[0]): r.micros for r in rows}


def lines_of_deliveries(lines: DataFrame, deliveries: dict[int, int]) -> DataFrame:
    """Lines of the given deliveries (year -> delivered_at in microseconds),
    plus ``year``.

    The deliveries become one literal predicate, (file_name, delivered_at)
    pairs, which reaches the scan: row groups and file-name partitions of
    other deliveries are skipped instead of joined away.
    """
    if not deliveries:
        return lines.where(F.lit(False)).withColumn("year", year_of_file())
    cond = None
    for year, micros in sorted(deliveries.items()):
        one = ((F.col("file_name") == year_file_name(year))
               & (F.col("delivered_at") == F.timestamp_micros(F.lit(micros))))
        cond = one if cond is None else cond | one
    # The plain file-name list lets a table partitioned by file name prune
    # partitions; the pairs then pick the delivery.  Every kept name is
    # exactly '<yyyy>.csv', so the year is its first four characters.
    names = [year_file_name(y) for y in sorted(deliveries)]
    return (lines.where(F.col("file_name").isin(names) & cond)
                 .withColumn("year", F.substring("file_name", 1, 4).cast("int")))


def year_lines(lines: DataFrame,
               years: Iterable[int] | None = DEFAULT_YEARS) -> DataFrame:
    """Raw lines of the current yearly files tagged with the file's year."""
    return current_deliveries(lines, years).select("year", "line")


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read any text input (file, folder or glob) as one ``line`` per row."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def scan_year_files(spark: SparkSession, root: str,
                    years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Read ``<root>/<year>.csv`` text inputs as (file_name, year, line).

    Each ``<year>.csv`` may be one file or a folder of part files (how a
    large year is usually stored); either way it is read in parallel splits.
    Only the requested paths are listed; a missing requested input fails the
    read.  The year is taken from the ``<year>.csv`` component of each
    line's own path.
    """
    paths = [f"{root.rstrip('/')}/{year_file_name(y)}" for y in years]
    name = F.regexp_extract(F.col("_metadata.file_path"), YEAR_PATH_RE, 1)
    return spark.read.text(paths).select(
        name.alias("file_name"),
        year_of_file(name).alias("year"),
        F.col("value").alias("line"),
    )


def year_file_delivery_micros(spark: SparkSession, root: str,
                              years: Iterable[int] = DEFAULT_YEARS) -> dict[int, int]:
    """When each ``<root>/<year>.csv`` input was last written (microseconds
    since the epoch): the newest modification time among its files.

    Only file metadata is listed -- the binary-file reader leaves contents
    unread when they are not selected -- and one row per year reaches the
    driver.
    """
    paths = [f"{root.rstrip('/')}/{year_file_name(y)}" for y in years]
    name = F.regexp_extract(F.col("path"), YEAR_PATH_RE, 1)
    rows = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(paths)
            .select(name.alias("file_name"), "modificationTime")
            .groupBy("file_name")
            .agg(F.max(F.unix_micros("modificationTime")).alias("micros"))
            .collect())
    return {int(r.file_name.split(".")[0]): r.micros for r in rows}


def delivered_year_files(spark: SparkSession, root: str,
                         years: Iterable[int] = DEFAULT_YEARS,
                         stamps: dict[int, int] | None = None) -> DataFrame:
    """Yearly text inputs as deliveries: (file_name, delivered_at, line).

    Each ``<year>.csv`` counts as one delivery stamped with its newest file
    modification time, so reading unchanged files again gives the same
    delivery (and re-applying it changes nothing), while a rewritten file is
    a newer delivery.  ``stamps`` are these times, where the caller has them
    from ``year_file_delivery_micros``.
    """
    years = list(years)
    stamps = stamps or year_file_delivery_micros(spark, root, years)
    stamp = None
    for year, micros in sorted(stamps.items()):
        when = F.col("file_name") == year_file_name(year)
        value = F.timestamp_micros(F.lit(micros))
        stamp = F.when(when, value) if stamp is None else stamp.when(when, value)
    lines = scan_year_files(spark, root, years)
    return lines.select("file_name", stamp.alias("delivered_at"), "line")


# ---------------------------------------------------------------- SQL forms
# The same queries as SQL over an ``obs_lines`` view, used to cross-check the readers.

ALL_CURRENT_LINES_SQL = f"""
SELECT l.file_name, l.delivered_at, l.line,
       CAST(substr(l.file_name, 1, 4) AS INTEGER) AS year
FROM obs_lines l
JOIN (SELECT file_name, max(delivered_at) AS delivered_at
      FROM obs_lines GROUP BY file_name) c
  ON l.file_name = c.file_name AND l.delivered_at = c.delivered_at
WHERE regexp_matches(l.file_name, '{YEAR_FILE_RE}')
"""

CURRENT_LINES_SQL = f"""
SELECT * FROM ({ALL_CURRENT_LINES_SQL})
WHERE year BETWEEN {DEFAULT_YEARS[0]} AND {DEFAULT_YEARS[-1]}
"""

YEAR_LINES_SQL = f"SELECT year, line FROM ({CURRENT_LINES_SQL})"
