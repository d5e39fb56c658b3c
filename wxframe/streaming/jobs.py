"""Streaming jobs over arriving files, and runnable forms of each.

The ``start_*`` functions start a query over a source folder and return it;
the functions of (spark, data_dir) run one to the end over the stored
table (read as a stream), in a fresh checkpoint folder, and return the
final result read back from the sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxframe.functions.predicates import is_valid
from wxframe.operators.filters import valid_temperatures
from wxframe.operators.tally import sum_by_key
from wxframe.plans.ingest import QUARANTINE_COLUMNS
from wxframe.schema import (
    OBS_COLUMNS,
    OBS_LINES_SCHEMA,
    OBS_SCHEMA,
    TALLY_LINES_SCHEMA,
    TMAX,
    TMIN,
)
from wxframe.session import scratch_path
from wxframe.sources.parsing import (
    OBSERVATION_KIND,
    QUARANTINE_KIND,
    parse_key_counts,
    tag_observation_lines,
)
from wxframe.sources.yearly_files import year_of_file
from wxframe.streaming.common import (
    BATCH_COLUMN,
    latest_updates,
    read_stream,
    run_to_end,
    start_update_stream,
    stored_table,
)

# A backlog of arriving files is taken in micro-batches of at most this many
# files, so the first batch after a long stop stays the size of any other.
DEFAULT_FILES_PER_TRIGGER = 1000

# ------------------------------------------------------------ running key totals


def running_key_totals(lines: DataFrame) -> DataFrame:
    """Running total per key of a stream of key<TAB>count lines."""
    return sum_by_key(parse_key_counts(lines))


def start_key_totals(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
                     available_now: bool = True) -> StreamingQuery:
    lines = read_stream(spark, source, TALLY_LINES_SCHEMA, max_files_per_trigger)
    return start_update_stream(running_key_totals(lines), out_path, checkpoint,
                               ["key"], available_now)


def read_key_totals(spark: SparkSession, out_path: str) -> DataFrame:
    return latest_updates(spark, out_path, ["key"], ["total"], "key string, total bigint")


# ------------------------------------------------------------ running yearly means


def running_yearly_means(obs: DataFrame) -> DataFrame:
    """Mean valid TMAX and TMIN per year over a stream of observation rows."""
    return (valid_temperatures(obs).groupBy("year", "element")
            .agg(F.avg("value").alias("avg_value")))


def start_yearly_means(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
                       available_now: bool = True) -> StreamingQuery:
    obs = read_stream(spark, source, OBS_SCHEMA, max_files_per_trigger)
    return start_update_stream(running_yearly_means(obs), out_path, checkpoint,
                               ["year", "element"], available_now)


def read_yearly_means(spark: SparkSession, out_path: str) -> DataFrame:
    return latest_updates(spark, out_path, ["year", "element"], ["avg_value"],
                          "year int, element string, avg_value double")


# ------------------------------------------------------------ all-time records


def running_records(obs: DataFrame) -> DataFrame:
    """Current all-time TMAX and TMIN records of a stream, from a record of 0.

    Only TMAX readings above 0 and TMIN readings below 0 can set a record,
    so the rest is filtered out at the source.  The record is the minimum
    of a sort key -- (-value, year, dt, station_id) for TMAX and
    (value, year, dt, station_id) for TMIN -- so ties go to the earliest
    year, date and station whatever the arrival order.  The aggregate is
    partial per partition; only two keys reach the state store.
    """
    temps = obs.where(is_valid() & (((F.col("element") == TMAX) & (F.col("value") > 0))
                                    | ((F.col("element") == TMIN) & (F.col("value") < 0))))
    signed = F.when(F.col("element") == TMAX, -F.col("value")).otherwise(F.col("value"))
    key = F.struct(signed.alias("k"), "year", "dt", "station_id", "value")
    return (temps.groupBy("element").agg(F.min(key).alias("_r"))
            .select("element", "_r.year", "_r.station_id", "_r.dt", "_r.value"))


def start_record_tracker(spark: SparkSession, source: str, out_path: str,
                         checkpoint: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
                         available_now: bool = True,
                         announce: Callable[[list], None] | None = None) -> StreamingQuery:
    """``announce`` gets the rows of new records once each batch is written."""
    obs = read_stream(spark, source, OBS_SCHEMA, max_files_per_trigger)
    return start_update_stream(running_records(obs), out_path, checkpoint, ["element"], available_now,
                               announce=announce)


def read_records(spark: SparkSession, out_path: str) -> DataFrame:
    return latest_updates(spark, out_path, ["element"], ["year", "station_id", "dt", "value"],
                          "element string, year int, station_id string, dt string, value bigint")


def record_changes(spark: SparkSession, out_path: str) -> DataFrame:
    """Every new record in the order it was set: (batch_id, element, year,
    station_id, dt, value).  One row per element and batch that changed it."""
    history = spark.read.parquet(out_path)
    w = Window.partitionBy("element").orderBy(BATCH_COLUMN)
    record = F.struct("year", "station_id", "dt", "value")
    return (history.withColumn("_prev", F.lag(record).over(w))
            .where(F.col("_prev").isNull() | (F.col("_prev") != record))
            .select(BATCH_COLUMN, "element", "year", "station_id", "dt", "value"))


# ------------------------------------------------------------ observation ingest


def _with_file_year(lines: DataFrame) -> DataFrame:
    return lines.withColumn("year", year_of_file())


def start_obs_ingest(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
                     available_now: bool = True) -> StreamingQuery:
    """Append arriving yearly-file lines to a year-partitioned Parquet table.

    Every delivery is kept (rows carry ``delivered_at``).  Each line is
    parsed once and written either as an observation or, when it does not
    parse, as a quarantined line with its reason, partitioned by kind and
    year under ``out_path``.  The file sink's commit log makes each line
    land exactly once across stops and restarts; read the results with
    ``read_ingested`` and ``read_ingest_quarantine``, which go through it.
    """
    lines = _with_file_year(read_stream(spark, source, OBS_LINES_SCHEMA,
                                        max_files_per_trigger))
    writer = (tag_observation_lines(lines).writeStream
              .format("parquet").outputMode("append")
              .partitionBy("kind", "year")
              .option("path", out_path)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _committed(spark: SparkSession, out_path: str, kind: str) -> DataFrame:
    # Reading the sink's root folder goes through its commit log, so files
    # of an unfinished batch are never seen; the kind filter prunes folders.
    return spark.read.parquet(out_path).where(F.col("kind") == kind)


def read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    """Observation rows committed by the ingest stream, with ``delivered_at``."""
    return _committed(spark, out_path, OBSERVATION_KIND).select(*OBS_COLUMNS, "delivered_at")


def read_ingest_quarantine(spark: SparkSession, out_path: str) -> DataFrame:
    """Lines the ingest stream could not parse, with their reason."""
    return _committed(spark, out_path, QUARANTINE_KIND).select(*QUARANTINE_COLUMNS)


# ------------------------------------------------------------ runnable forms


def streaming_key_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running key totals over the stored key-count lines, read as a stream."""
    out = scratch_path(spark, "stream-key-totals")
    run_to_end(start_key_totals(spark, stored_table(data_dir, "tally_lines"), f"{out}/updates", f"{out}/checkpoint"))
    return read_key_totals(spark, f"{out}/updates")


def streaming_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means kept current over the stored observations, read as a stream."""
    out = scratch_path(spark, "stream-yearly-means")
    run_to_end(start_yearly_means(spark, stored_table(data_dir, "daily_obs"), f"{out}/updates", f"{out}/checkpoint"))
    return read_yearly_means(spark, f"{out}/updates")


def streaming_record_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time records kept current over the stored observations."""
    out = scratch_path(spark, "stream-records")
    run_to_end(start_record_tracker(spark, stored_table(data_dir, "daily_obs"), f"{out}/updates",
                                    f"{out}/checkpoint"))
    return read_records(spark, f"{out}/updates")


def streaming_obs_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery of the stored yearly-file lines appended as a stream."""
    out = scratch_path(spark, "stream-ingest")
    run_to_end(start_obs_ingest(spark, stored_table(data_dir, "obs_lines"), f"{out}/rows", f"{out}/checkpoint"))
    return read_ingested(spark, f"{out}/rows")
