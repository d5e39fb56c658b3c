"""Percentiles of temperatures from small stored summaries.

A summary counts the readings of one month and element by value.  Temperatures
take some hundreds of values, so it stays small however many readings a month has,
and summaries add up: the percentiles of any span of months come from its months'
counts, and are exact.

The table holds one partition for each load.  Loading the same readings again
under the same name replaces them; earlier loads are never read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxframe.operators.climate import DATED_TEMPERATURES_SQL
from wxframe.operators.filters import dated_temperatures

PERCENTS = (5, 25, 50, 75, 95)


def summarise_months(obs: DataFrame) -> DataFrame:
    """How often each value occurs: (element, month, value, n); month is 'yyyy-MM'."""
    return (dated_temperatures(obs)
            .groupBy("element", F.date_format("day", "yyyy-MM").alias("month"), "value")
            .agg(F.count(F.lit(1)).alias("n")))


def add_to_summaries(obs: DataFrame, table_path: str, load: str) -> None:
    """Add the readings ``obs`` to the table, under the name ``load``."""
    (summarise_months(obs).coalesce(1)  # a few hundred rows for each month
     .withColumn("load", F.lit(load))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load").parquet(table_path))


def percentiles(summaries: DataFrame, spans: Mapping[str, tuple[str, str]] | None = None,
                percents: Sequence[int] = PERCENTS) -> DataFrame:
    """(element, period, percent, n_readings, value) for each span of months.

    ``spans`` maps a period's name to its first and last month, as 'yyyy-MM'.
    Without it, the periods are each calendar year and 'all'.  Of n sorted values,
    percent p is the one at position ceil(n * p / 100).
    """
    if spans is None:
        periods = F.array(F.substring("month", 1, 4), F.lit("all"))
    else:
        within = [F.when(F.col("month").between(first, last), F.lit(name))
                  for name, (first, last) in spans.items()]
        periods = F.array_compact(F.array(*within))
    counts = (summaries.select("element", F.explode(periods).alias("period"), "value", "n")
              .groupBy("element", "period", "value").agg(F.sum("n").alias("n")))
    group = Window.partitionBy("element", "period")
    ranked = (counts.withColumn("upto", F.sum("n").over(group.orderBy("value")))
              .withColumn("total", F.sum("n").over(group)))
    place = lambda p: F.ceil(F.col("total") * p / 100)
    answers = ranked.groupBy("element", "period").agg(
        F.max("total").alias("n_readings"),
        F.array(*[F.struct(F.lit(p).alias("percent"),
                           F.min(F.when(F.col("upto") >= place(p), F.col("value"))).alias("value"))
                  for p in percents]).alias("answers"))
    return (answers.select("element", "period", "n_readings", F.inline("answers"))
            .select("element", "period", "percent", "n_readings", "value"))


def read_summaries(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema("element string, month string, value long, n long, load string").parquet(
        table_path)


TEMPERATURE_PERCENTILES_SQL = f"""
WITH rows AS (
  SELECT element, value, unnest([strftime(day, '%Y'), 'all']) AS period
  FROM ({DATED_TEMPERATURES_SQL}))
SELECT element, period, percent, n_readings,
       sorted[CAST(ceil(n_readings * percent / 100) AS BIGINT)] AS value
FROM (SELECT element, period, count(*) AS n_readings, list_sort(list(value)) AS sorted
      FROM rows GROUP BY ALL),
     (SELECT unnest([5, 25, 50, 75, 95]) AS percent)
"""
