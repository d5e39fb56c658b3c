"""Tables by station, built from the raw yearly files.

``build_station_days`` makes the cleaned table that analysts start from.
``build_station_histories`` rearranges every reading by station, so that one
station's record can be read without searching every year.  Both set aside the
lines that they can't use, with file name and reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.functions.predicates import VALID_SQL, is_valid
from wxframe.functions.text import (
    INTEGER_RE,
    WHITESPACE_CHARS,
    calendar_date,
    field,
    split_fields,
    strict_long,
)
from wxframe.operators.climate import DATE_SQL
from wxframe.schema import OBS_COLUMNS
from wxframe.sinks.files import write_partitioned_table
from wxframe.sources.parsing import (
    BAD_DATE,
    BAD_VALUE,
    OBS_MIN_FIELDS,
    TOO_FEW_FIELDS,
    observation_errors,
    parse_observations,
    parsed_lines_sql,
)
from wxframe.sources.yearly_files import ALL_CURRENT_LINES_SQL, current_deliveries

BYTE_ORDER_MARK = "\ufeff"
SET_ASIDE_COLUMNS = ["file_name", "delivered_at", "line", "reason"]

# Station histories are divided into this many groups of stations.  Looking one
# up reads its group only, and there the row groups that hold it.
STATION_GROUPS = 256


# ---------------------------------------------------------------- one value a day

def _repaired(lines: DataFrame) -> DataFrame:
    """Lines with their fields stripped, codes in upper case, and why they can't be read."""
    outer = F.lit(WHITESPACE_CHARS + BYTE_ORDER_MARK)
    parts = F.transform(split_fields("line"), lambda f: F.trim(f, outer))
    day, value = calendar_date(field("_f", 1)), strict_long(field("_f", 3))
    return (lines.withColumn("_f", parts)
            .withColumn("day", day).withColumn("value", value)
            .withColumn("reason", F.when(F.size("_f") < OBS_MIN_FIELDS, TOO_FEW_FIELDS)
                        .when(F.col("day").isNull(), BAD_DATE)
                        .when(F.col("value").isNull(), BAD_VALUE)))


def station_days(lines: DataFrame) -> DataFrame:
    """One valid value per station, day and element: (station_id, day, element,
    value, n_values).

    ``n_values`` counts the distinct valid values; where they disagree, the one
    from the latest yearly file is taken, the smallest of several.  Fields are
    stripped of white space and byte-order marks, and station and element codes
    put in upper case.  ``lines`` are those of the files' current deliveries.
    """
    keys = ["station_id", "day", "element"]
    valid = (_repaired(lines).where(F.col("reason").isNull())
             .select(F.upper(field("_f", 0)).alias("station_id"), "day",
                     F.upper(field("_f", 2)).alias("element"), "value",
                     field("_f", 5).alias("q_flag"), field("_f", 6).alias("s_flag"), "year")
             .where(is_valid()))
    values = valid.groupBy(*keys, "value").agg(F.max("year").alias("year"))
    best = F.max_by("value", F.struct("year", -F.col("value")))
    return values.groupBy(*keys).agg(best.alias("value"), F.count(F.lit(1)).alias("n_values"))


def build_station_days(lines: DataFrame, out_root: str) -> None:
    """Write ``<out_root>/station_days``, by year of the day, and the unreadable
    lines to ``<out_root>/set_aside``."""
    current = current_deliveries(lines, years=None)
    write_partitioned_table(station_days(current).withColumn("year", F.year("day")),
                            f"{out_root}/station_days", cluster_by=("element", "station_id", "day"))
    (_repaired(current).where(F.col("reason").isNotNull()).select(*SET_ASIDE_COLUMNS)
     .write.parquet(f"{out_root}/set_aside"))


# ---------------------------------------------------------------- histories

def _station_group(station_id) -> Column:
    return F.pmod(F.xxhash64(station_id), F.lit(STATION_GROUPS)).cast("int")


def build_station_histories(lines: DataFrame, out_root: str) -> None:
    """Write every reading of the current yearly files to ``<out_root>/histories``,
    by station, and the lines that are none to ``<out_root>/set_aside``.

    Stations are spread over groups by a hash of their code; in a group, rows are
    in order of station, date and element.  Adaptive execution writes a group with
    a large station as several files.
    """
    current = current_deliveries(lines, years=None)
    write_partitioned_table(
        parse_observations(current).withColumn("station_group", _station_group("station_id")),
        f"{out_root}/histories", partition_by="station_group", cluster_by=("station_id", "dt", "element"))
    (observation_errors(current).select(*SET_ASIDE_COLUMNS).write.parquet(f"{out_root}/set_aside"))


def station_history(spark: SparkSession, out_root: str, station_id: str) -> DataFrame:
    """All readings of one station, in order of date and element.

    Reads the station's group only, and of that the parts that may hold it.
    """
    group = spark.range(1).select(_station_group(F.lit(station_id))).first()[0]
    return (spark.read.parquet(f"{out_root}/histories")
            .where((F.col("station_group") == group) & (F.col("station_id") == station_id))
            .select(*OBS_COLUMNS).orderBy("dt", "element"))


def list_histories(spark: SparkSession, out_root: str) -> DataFrame:
    """What the histories hold: (station_id, n_readings, n_files, first_dt, last_dt)."""
    by_year = (spark.read.parquet(f"{out_root}/histories").groupBy("station_id", "year")
               .agg(F.count(F.lit(1)).alias("n"), F.min("dt").alias("first"), F.max("dt").alias("last")))
    return by_year.groupBy("station_id").agg(
        F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("n_files"),
        F.min("first").alias("first_dt"), F.max("last").alias("last_dt"))


# ---------------------------------------------------------------- SQL forms

STATION_DAYS_SQL = f"""
WITH stripped AS (
  SELECT year, list_transform(string_split(line, ','),
                              lambda x: trim(x, '{WHITESPACE_CHARS + BYTE_ORDER_MARK}')) AS f
  FROM ({ALL_CURRENT_LINES_SQL})),
readable AS (
  SELECT upper(f[1]) AS station_id, {DATE_SQL} AS day, upper(f[3]) AS element,
         TRY_CAST(regexp_extract(f[4], '{INTEGER_RE}', 1) AS BIGINT) AS value,
         f[6] AS q_flag, f[7] AS s_flag, year
  FROM (SELECT *, f[2] AS dt FROM stripped WHERE len(f) >= 7))
SELECT station_id, day, element, arg_max(value, (year, -value)) AS value,
       count(DISTINCT value) AS n_values
FROM readable WHERE day IS NOT NULL AND value IS NOT NULL AND {VALID_SQL}
GROUP BY station_id, day, element
"""

STATION_HISTORIES_SQL = f"""
SELECT station_id, count(*) AS n_readings, count(DISTINCT year) AS n_files,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM ({parsed_lines_sql(ALL_CURRENT_LINES_SQL)})
WHERE n_fields >= 7 AND value IS NOT NULL GROUP BY station_id
"""
