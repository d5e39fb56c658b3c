"""The published yearly means, kept for every delivery of the yearly files.

A file that is delivered again may change what was published.  The table holds
the mean valid TMAX and TMIN of each delivery, so every figure that was ever
current can be found again, next to the one that replaced it.

Each delivery is a partition of its own and is computed once: a later run only
reads the lines of deliveries that the table doesn't hold.  A run that stops
half-way leaves whole partitions or none; the next one does the rest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxframe.functions.predicates import VALID_TEMPERATURE_SQL
from wxframe.operators.aggregates import yearly_mean_temps
from wxframe.sources.parsing import parse_observations, parsed_lines_sql
from wxframe.sources.yearly_files import year_of_file

DELIVERY = ["file_name", "delivery"]
STORED_SCHEMA = "element string, avg_value double, file_name string, delivery long"


def _stored(spark: SparkSession, table_path: str) -> DataFrame:
    try:
        return spark.read.schema(STORED_SCHEMA).parquet(table_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORED_SCHEMA)


def new_deliveries(lines: DataFrame, table_path: str) -> DataFrame:
    """(file_name, delivery) of the yearly files' deliveries that the table lacks.

    ``delivery`` is the delivery time in microseconds.  Only the two columns that
    name a delivery are read, not the lines.
    """
    offered = (lines.where(year_of_file().isNotNull())
               .select("file_name", F.unix_micros("delivered_at").alias("delivery")).distinct())
    held = _stored(lines.sparkSession, table_path).select(*DELIVERY).distinct()
    return offered.join(held, DELIVERY, "left_anti")


def update_published_means(lines: DataFrame, table_path: str) -> list[tuple[str, int]]:
    """Add the means of all new deliveries in ``lines`` to the table.

    ``lines`` has (file_name, delivered_at, line).  Returns the deliveries that
    were added, one small row each; without any, nothing is read or written.
    """
    spark = lines.sparkSession
    added = sorted(tuple(r) for r in new_deliveries(lines, table_path).collect())
    if not added:
        return []
    new = spark.createDataFrame(added, "file_name string, delivery long")
    # One row for each delivery: small enough to be sent to all tasks, so the
    # lines aren't shuffled.
    own = (lines.withColumn("delivery", F.unix_micros("delivered_at"))
           .join(F.broadcast(new), DELIVERY, "left_semi"))
    obs = parse_observations(own.withColumn("year", year_of_file()), keep=tuple(DELIVERY))
    means = yearly_mean_temps(obs, by=DELIVERY)
    # A delivery without valid readings gets a row too, or it would stay new.
    marks = new.select(F.lit(None).cast("string").alias("element"),
                       F.lit(None).cast("double").alias("avg_value"), *DELIVERY)
    (means.select(*marks.columns).unionAll(marks).repartition(*DELIVERY)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*DELIVERY).parquet(table_path))
    return added


def published_means(spark: SparkSession, table_path: str) -> DataFrame:
    """Every figure in the table with the one it replaced.

    (year, delivered_at, element, avg_value, previous_avg, is_current);
    ``previous_avg`` is that of the file's latest earlier delivery with a figure
    for the element.  ``is_current`` marks the file's latest delivery.
    """
    stored = _stored(spark, table_path)
    latest = F.max("delivery").over(Window.partitionBy("file_name"))
    earlier = Window.partitionBy("file_name", "element").orderBy("delivery")
    return (stored.withColumn("is_current", F.col("delivery") == latest)
            .where(F.col("element").isNotNull())
            .select(year_of_file().alias("year"), F.timestamp_micros("delivery").alias("delivered_at"),
                    "element", "avg_value", F.lag("avg_value").over(earlier).alias("previous_avg"),
                    "is_current"))


PUBLISHED_MEANS_SQL = f"""
WITH means AS (
  SELECT file_name, delivered_at, element, avg(value) AS avg_value
  FROM ({parsed_lines_sql("SELECT * FROM obs_lines")})
  WHERE n_fields >= 7 AND value IS NOT NULL AND {VALID_TEMPERATURE_SQL}
  GROUP BY ALL)
SELECT CAST(substr(file_name, 1, 4) AS INTEGER) AS year, delivered_at, element, avg_value,
       (SELECT max_by(e.avg_value, e.delivered_at) FROM means e
        WHERE e.file_name = m.file_name AND e.element = m.element
          AND e.delivered_at < m.delivered_at) AS previous_avg,
       delivered_at = (SELECT max(l.delivered_at) FROM obs_lines l
                       WHERE l.file_name = m.file_name) AS is_current
FROM means m
"""
