"""Announces new all-time records while yearly files are being delivered.

Deliveries count in the order of their delivery times, whatever order they
arrive in.  The state is the best valid TMAX and TMIN of each delivery, two small
rows, from which all records follow.  Every micro-batch writes the state and its
new announcements to folders of its own.  A batch that runs again after a failure
reads the same earlier state and replaces its own folders, so restarts neither
lose nor repeat an announcement.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxframe.functions.predicates import VALID_TEMPERATURE_SQL
from wxframe.operators.filters import valid_temperatures
from wxframe.schema import OBS_LINES_SCHEMA, TMAX
from wxframe.session import scratch_path
from wxframe.sources.parsing import parse_observations, parsed_lines_sql
from wxframe.sources.yearly_files import year_of_file
from wxframe.streaming.common import BATCH_COLUMN, read_stream, run_to_end, stored_table

DELIVERY = ["delivered_at", "file_name", "element"]
BEST_SCHEMA = ("delivered_at timestamp, file_name string, element string, station_id string, "
               "dt string, value bigint")
ALERT_SCHEMA = f"{BEST_SCHEMA}, previous_value bigint"


def best_of_deliveries(obs: DataFrame) -> DataFrame:
    """The highest valid TMAX and lowest valid TMIN of each delivery.

    Ties go to the smallest date, then station.  Merging two results of this
    function with itself gives that of both inputs together.
    """
    signed = F.when(F.col("element") == TMAX, -F.col("value")).otherwise(F.col("value"))
    best = F.min(F.struct(signed.alias("signed"), "dt", "station_id", "value")).alias("best")
    return (obs.groupBy(*DELIVERY).agg(best)
            .select(*DELIVERY, "best.station_id", "best.dt", "best.value"))


def record_alerts(best: DataFrame) -> DataFrame:
    """The deliveries that set a record, with the one they beat, from a record of 0.

    ``best`` has one row per delivery and element, so the windows are small.
    """
    earlier = (Window.partitionBy("element").orderBy("delivered_at", "file_name")
               .rowsBetween(Window.unboundedPreceding, -1))
    heat = F.col("element") == TMAX
    previous = F.when(heat, F.greatest(F.max("value").over(earlier), F.lit(0))).otherwise(
        F.least(F.min("value").over(earlier), F.lit(0)))
    beats = F.when(heat, F.col("value") > F.col("previous_value")).otherwise(
        F.col("value") < F.col("previous_value"))
    return best.withColumn("previous_value", previous.cast("long")).where(beats)


def _batch_folder(out_path: str, kind: str, batch_id: int) -> str:
    return f"{out_path}/{kind}/{BATCH_COLUMN}={batch_id}"


def start_record_alerts(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = 1000, available_now: bool = True,
                        announce: Callable[[list], None] | None = None) -> StreamingQuery:
    """Watch ``source`` for files of (file_name, delivered_at, line).

    ``announce`` gets the rows of each batch's new records once they are stored.
    An older delivery that arrives late may take a record back from a newer one;
    ``current_alerts`` then no longer lists it.
    """
    out_path = out_path.rstrip("/")

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        obs = parse_observations(batch.withColumn("year", year_of_file()),
                                 keep=("file_name", "delivered_at"))
        before = session.createDataFrame([], BEST_SCHEMA) if batch_id == 0 else \
            session.read.schema(BEST_SCHEMA).parquet(_batch_folder(out_path, "state", batch_id - 1))
        new = best_of_deliveries(valid_temperatures(obs))
        state = _batch_folder(out_path, "state", batch_id)
        best_of_deliveries(before.unionByName(new)).coalesce(1).write.mode("overwrite").parquet(state)
        # A delivery's best only ever improves, so a record that was once
        # announced and then lost can't come back and be announced again.
        known = record_alerts(before).select(*DELIVERY, "value")
        alerts = record_alerts(session.read.schema(BEST_SCHEMA).parquet(state)).join(
            known, [*DELIVERY, "value"], "left_anti").select(*_columns(ALERT_SCHEMA))
        folder = _batch_folder(out_path, "alerts", batch_id)
        alerts.coalesce(1).write.mode("overwrite").parquet(folder)
        if announce:
            rows = session.read.schema(ALERT_SCHEMA).parquet(folder).orderBy(*DELIVERY).collect()
            if rows:  # two for each delivery in the batch at most
                announce(rows)

    writer = (read_stream(spark, source, OBS_LINES_SCHEMA, max_files_per_trigger)
              .writeStream.foreachBatch(update).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _columns(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(", ")]


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def current_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """All records as the deliveries so far set them, in ``ALERT_SCHEMA``."""
    states = _read_or_empty(spark, f"{out_path}/state", f"{BEST_SCHEMA}, {BATCH_COLUMN} long")
    last = states.agg(F.max(BATCH_COLUMN)).first()[0]
    return record_alerts(states.where(F.col(BATCH_COLUMN) == F.lit(last)).drop(BATCH_COLUMN)).select(
        *_columns(ALERT_SCHEMA))


def announced_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """Every announcement that was made, with the ``batch_id`` that made it."""
    return _read_or_empty(spark, f"{out_path}/alerts", f"{ALERT_SCHEMA}, {BATCH_COLUMN} long")


def streaming_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time records set by the stored deliveries, read as a stream."""
    out = scratch_path(spark, "record-alerts")
    run_to_end(start_record_alerts(spark, stored_table(data_dir, "obs_lines"), out, f"{out}/checkpoint"))
    return current_alerts(spark, out)


RECORD_ALERTS_SQL = f"""
WITH best AS (
  SELECT delivered_at, file_name, element, station_id, dt, value,
         CASE element WHEN 'TMAX' THEN value ELSE -value END AS height
  FROM ({parsed_lines_sql("SELECT * FROM obs_lines")})
  WHERE n_fields >= 7 AND value IS NOT NULL AND {VALID_TEMPERATURE_SQL}
  QUALIFY row_number() OVER (PARTITION BY delivered_at, file_name, element
                             ORDER BY height DESC, dt, station_id) = 1),
walked AS (
  SELECT *, greatest(0, max(height) OVER (
           PARTITION BY element ORDER BY delivered_at, file_name
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS bar FROM best)
SELECT delivered_at, file_name, element, station_id, dt, value,
       CASE element WHEN 'TMAX' THEN bar ELSE -bar END AS previous_value
FROM walked WHERE height > bar
"""
