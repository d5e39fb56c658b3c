"""Loading yearly files into the typed, year-partitioned observation table.

``ingest_observation_files`` loads the current version of each yearly file
once.  ``apply_deliveries`` keeps a load current as files are delivered
again: each newer delivery of a file replaces that year's partitions and
nothing else, and re-applying a delivery changes nothing.

A load is one Parquet output partitioned by ``kind`` and ``year``:
``kind=observation`` holds the typed rows and ``kind=quarantine`` the lines
that do not parse, so each line is read and parsed once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.schema import DEFAULT_YEARS, OBS_COLUMNS
from wxframe.sinks.files import write_partitioned_table
from wxframe.sources.parsing import (
    OBSERVATION_KIND,
    QUARANTINE_KIND,
    parse_measurement_rows,
    parse_observations,
    tag_observation_lines,
)
from wxframe.sources.yearly_files import (
    latest_delivery_micros,
    lines_of_deliveries,
    year_file_name,
)

QUARANTINE_COLUMNS = ["file_name", "delivered_at", "line", "reason", "year"]

# Rows are stored sorted by element, station and date inside each year, so
# the element filter of every temperature report skips the row groups of
# other elements (most of the table) using Parquet statistics.
OBS_CLUSTER_COLUMNS = ("element", "station_id", "dt")


def current_versions(lines: DataFrame, years: Iterable[int],
                     known: dict[int, int] | None = None) -> dict[int, int]:
    """Latest delivery of each requested yearly file; fails when a requested
    file has no delivery at all.  ``known`` saves looking for them in ``lines``."""
    years = list(years)
    latest = latest_delivery_micros(lines, years) if known is None else known
    missing = [year_file_name(y) for y in years if y not in latest]
    if missing:
        raise FileNotFoundError(f"yearly files not delivered: {', '.join(missing)}")
    return {y: latest[y] for y in years}


def observations_path(out_root: str) -> str:
    """The typed, year-partitioned observation table written by a load."""
    return f"{out_root.rstrip('/')}/kind={OBSERVATION_KIND}"


def quarantine_path(out_root: str) -> str:
    """The year-partitioned lines a load could not parse."""
    return f"{out_root.rstrip('/')}/kind={QUARANTINE_KIND}"


def ingest_observation_files(lines: DataFrame, out_root: str,
                             years: Iterable[int] = DEFAULT_YEARS,
                             strict: bool = False,
                             mode: str = "errorifexists",
                             versions: dict[int, int] | None = None) -> None:
    """Load the current yearly files into a Parquet table partitioned by year.

    ``lines`` has (file_name, delivered_at, line).  One pass over the lines
    writes ``observations_path(out_root)`` -- the typed rows, each with the
    file and delivery it came from -- and ``quarantine_path(out_root)`` --
    the lines that do not parse, with their file, delivery time and reason.
    ``strict=True`` fails on the first line that does not parse instead.
    A requested year with no delivery at all fails before anything is read.
    ``versions`` are the files' latest deliveries, where the caller knows them.
    """
    current = lines_of_deliveries(lines, current_versions(lines, years, versions))
    if strict:
        tagged = (parse_observations(current, strict=True, keep=("file_name", "delivered_at"))
                  .withColumn("line", F.lit(None).cast("string"))
                  .withColumn("reason", F.lit(None).cast("string"))
                  .withColumn("kind", F.lit(OBSERVATION_KIND)))
    else:
        tagged = tag_observation_lines(current)
    write_partitioned_table(tagged, out_root, partition_by=("kind", "year"), mode=mode,
                            cluster_by=OBS_CLUSTER_COLUMNS)


def load_measurement_rows(lines: DataFrame, out_path: str, strict: bool = False) -> None:
    """Write the first four fields of each line as a table of (station, date,
    measurement, value).

    Lines that don't load are left out; with ``strict`` the first one fails the job.
    """
    parse_measurement_rows(lines, strict=strict).write.parquet(out_path)


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    """The quarantined lines of a load: (file_name, delivered_at, line, reason, year)."""
    return spark.read.parquet(quarantine_path(out_root)).select(*QUARANTINE_COLUMNS)


def _stored_deliveries(spark: SparkSession, out_root: str,
                       years: list[int]) -> dict[tuple[str, int], int]:
    """delivered_at (microseconds) of what each (kind, year) partition holds.

    Reads only the requested year partitions and only their delivered_at
    column, which holds one repeated value per partition.
    """
    if not years:
        return {}
    try:
        table = spark.read.parquet(out_root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    rows = (table.where(F.col("year").isin(years))
                 .groupBy("kind", "year")
                 .agg(F.max(F.unix_micros("delivered_at")).alias("micros"))
                 .collect())
    return {(r.kind, r.year): r.micros for r in rows if r.micros is not None}


def apply_deliveries(spark: SparkSession, deliveries: DataFrame, out_root: str,
                     years: Iterable[int] | None = None,
                     versions: dict[int, int] | None = None) -> list[int]:
    """Apply deliveries of yearly files to the load at ``out_root``.

    ``deliveries`` holds one or more deliveries (file_name, delivered_at,
    line).  For each file only its latest delivery counts, and only when it
    is newer than what the load holds for that year.  That year's
    observations and quarantine are then replaced by the delivery's lines,
    parsed once, with ``delivered_at`` kept on every row; other years are
    untouched, and applying the same delivery twice is a no-op.  Without
    ``years``, every yearly file counts.  ``versions`` are the files' latest
    deliveries, where the caller knows them.  Returns the years that were replaced.
    """
    root = out_root.rstrip("/")
    offered = latest_delivery_micros(deliveries, years) if versions is None else versions
    stored = _stored_deliveries(spark, root, sorted(offered))
    # The oldest of a year's partitions counts: a run that was interrupted may
    # have left one that the delivery did not write.
    held = {}
    for (_, year), micros in stored.items():
        held[year] = min(micros, held.get(year, micros))
    newer = sorted(y for y, at in offered.items() if y not in held or at > held[y])
    if not newer:
        return []
    tagged = tag_observation_lines(lines_of_deliveries(deliveries, {y: offered[y] for y in newer}))
    write_partitioned_table(tagged, root, partition_by=("kind", "year"), mode="overwrite",
                            cluster_by=OBS_CLUSTER_COLUMNS)
    # Dynamic overwrite replaces only the partitions the delivery wrote: a
    # year whose new delivery has no parsing (or no failing) line still
    # holds the previous delivery's rows there, so empty those partitions.
    written = _stored_deliveries(spark, root, newer)
    empty = spark.createDataFrame([], tagged.drop("kind", "year").schema)
    for year in newer:
        for kind in (OBSERVATION_KIND, QUARANTINE_KIND):
            if written.get((kind, year)) != offered[year] and (kind, year) in written:
                empty.write.mode("overwrite").parquet(f"{root}/kind={kind}/year={year}")
    return newer


def read_observation_table(spark: SparkSession, table_path: str,
                           with_delivery: bool = False) -> DataFrame:
    """Read a table written by these jobs with columns in the usual order."""
    df = spark.read.parquet(table_path)
    cols = OBS_COLUMNS + (["delivered_at"] if with_delivery else [])
    return df.select(*cols)

