"""All nine yearly reports from one load of the yearly files.

The yearly files are parsed once into a Parquet table (which also cuts the
lineage of every report), then each report is computed over all years in
one query and written as one headerless CSV file per year.  ``run_report``
runs a single one straight from the lines.

The two record reports, the hottest and the coldest day of each year, also end
with the all-time record among them.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wxframe.functions.predicates import VALID_SQL
from wxframe.operators import aggregates, rankings
from wxframe.plans.ingest import (
    current_versions,
    ingest_observation_files,
    observations_path,
    read_observation_table,
)
from wxframe.schema import DEFAULT_YEARS, TMAX, TMIN
from wxframe.sinks.files import write_single_csv, write_yearly_csv
from wxframe.sources.parsing import PARSED_CURRENT_OBSERVATIONS_SQL, parse_observations
from wxframe.sources.yearly_files import lines_of_deliveries

# The nine yearly reports and the order of rows inside each year's file.
REPORT_ORDER = {
    "yearly_mean_temps": ["element"],
    "yearly_coldest_tmin": [],
    "yearly_hottest_tmax": [],
    "coldest_stations_by_year": ["rank"],
    "hottest_stations_by_year": ["rank"],
    "hottest_day_by_year": [],
    "coldest_day_by_year": [],
    "station_tmax_median_by_year": ["station_id"],
    "yearly_distinct_tmax": ["value"],
}

# The record reports, and whether the all-time record is the highest value.
RECORD_REPORTS = {"hottest_day_by_year": True, "coldest_day_by_year": False}


def yearly_report_frames(obs: DataFrame) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """The nine yearly reports over ``obs``, plus the shared aggregates they
    read (to persist while the reports are written).

    The mean and extreme reports are projections of one yearly aggregate,
    and both station rankings of one per-station aggregate, so the table is
    scanned five times for nine reports; the shared aggregates hold one row
    per year and element, or per station, year and element.
    """
    yearly = aggregates.yearly_temperature_stats(obs)
    scores = aggregates.station_min_by_year(obs)
    frames = {
        "yearly_mean_temps": yearly.select("year", "element", "avg_value"),
        "yearly_coldest_tmin": yearly.where(F.col("element") == TMIN)
                                     .select("year", F.col("min_value").alias("value")),
        "yearly_hottest_tmax": yearly.where(F.col("element") == TMAX)
                                     .select("year", F.col("max_value").alias("value")),
        "coldest_stations_by_year": rankings.rank_stations(
            scores.where(F.col("element") == TMIN).drop("element")),
        "hottest_stations_by_year": rankings.rank_stations(
            scores.where(F.col("element") == TMAX).drop("element"), highest=True),
        "hottest_day_by_year": rankings.hottest_day_by_year(obs),
        "coldest_day_by_year": rankings.coldest_day_by_year(obs),
        "station_tmax_median_by_year": aggregates.station_tmax_median_by_year(obs),
        "yearly_distinct_tmax": aggregates.yearly_distinct_tmax(obs),
    }
    return frames, [yearly, scores]


def write_report(rows: DataFrame, root: str, report: str) -> DataFrame:
    """Write a report's yearly files, and its all-time record if it has one.

    Returns the rows read back from the files, with ``scope`` in front: 'year',
    and 'final' for the all-time record.  On ties the earliest year keeps it.
    """
    spark = rows.sparkSession
    write_yearly_csv(rows, f"{root}/{report}", REPORT_ORDER[report])
    # A CSV file doesn't tell empty text from null; reports have no null text.
    texts = {f.name for f in rows.schema if f.dataType.simpleString() == "string"}
    own = [F.coalesce(c, F.lit("")).alias(c) if c in texts else F.col(c) for c in rows.columns]
    stored = [f for f in rows.schema if f.name != "year"] + [rows.schema["year"]]
    read = (spark.read.schema(StructType(stored)).csv(f"{root}/{report}")
            .select(F.lit("year").alias("scope"), *own))
    if report not in RECORD_REPORTS:
        return read
    value = F.desc("value") if RECORD_REPORTS[report] else F.asc("value")
    record = read.orderBy(value, "year").limit(1)
    write_single_csv(record.drop("scope"), f"{root}/{report}_all_time")
    return read.unionAll(record.withColumn("scope", F.lit("final")))


def run_report(spark: SparkSession, lines: DataFrame, out_root: str,
               report: str = "hottest_day_by_year", years: Iterable[int] = DEFAULT_YEARS,
               versions: dict[int, int] | None = None) -> DataFrame:
    """Run one of the nine yearly reports on the current yearly files.

    Writes ``<out_root>/<report>/year=<y>/``, and ``<out_root>/<report>_all_time/``
    for a record report; returns the rows as ``write_report`` does.  ``versions``
    are the files' latest deliveries, where the caller knows them.
    """
    if report not in REPORT_ORDER:
        raise ValueError(f"unknown report {report!r}; there are {', '.join(REPORT_ORDER)}")
    current = lines_of_deliveries(lines, current_versions(lines, years, versions))
    frames, _ = yearly_report_frames(parse_observations(current))
    return write_report(frames[report], out_root.rstrip("/"), report)


def run_yearly_reports(spark: SparkSession, lines: DataFrame, out_root: str,
                       years: Iterable[int] = DEFAULT_YEARS,
                       concurrent_jobs: int = 3,
                       versions: dict[int, int] | None = None) -> DataFrame:
    """Ingest ``lines`` once and write every yearly report under ``out_root``.

    Layout: ``<out_root>/load/kind=observation`` (the typed table),
    ``<out_root>/load/kind=quarantine`` and
    ``<out_root>/<report>/year=<y>/part-*.csv``, with the all-time record of a
    record report in ``<out_root>/<report>_all_time/``.  The reports are independent
    Spark jobs over the same table; up to ``concurrent_jobs`` are submitted
    at once so their small final stages share the cluster instead of running
    one after another.  Returns what was written, read back from the files:
    (report, year, n_rows, path).
    """
    root = out_root.rstrip("/")
    ingest_observation_files(lines, f"{root}/load", years, versions=versions)
    obs = read_observation_table(spark, observations_path(f"{root}/load"))
    frames, shared = yearly_report_frames(obs)
    for df in shared:
        df.persist(StorageLevel.MEMORY_AND_DISK)
        df.count()   # fill the cache once, before concurrent readers
    try:
        def write(name):
            write_report(frames[name], root, name)

        with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
            list(pool.map(write, REPORT_ORDER))
    finally:
        for df in shared:
            df.unpersist()
    return list_written(spark, root, list(REPORT_ORDER))


def list_written(spark: SparkSession, root: str, reports: list[str]) -> DataFrame:
    """(report, year, n_rows, path) of the yearly files under ``root``, read
    back in one pass over all of them."""
    paths = [f"{root}/{name}" for name in reports]
    files = (spark.read.option("recursiveFileLookup", "true").text(paths)
             .select(F.col("_metadata.file_path").alias("file_path")))
    folder = F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1)
    return (files.groupBy(folder.alias("path")).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.regexp_extract("path", r"/([^/]+)/year=[0-9]+$", 1).alias("report"),
                    F.regexp_extract("path", r"year=([0-9]+)$", 1).cast("int").alias("year"),
                    F.col("n_rows").cast("long").alias("n_rows"),
                    "path"))


# The hottest-day report with its all-time record, over an ``obs_lines`` view.
HOTTEST_DAY_REPORT_SQL = f"""
WITH days AS (
  SELECT year, station_id, dt, value FROM ({PARSED_CURRENT_OBSERVATIONS_SQL})
  WHERE element = 'TMAX' AND {VALID_SQL}
  QUALIFY row_number() OVER (PARTITION BY year ORDER BY value DESC, dt, station_id) = 1)
SELECT 'year' AS scope, * FROM days
UNION ALL
SELECT 'final', * FROM (SELECT * FROM days ORDER BY value DESC, year LIMIT 1)
"""
