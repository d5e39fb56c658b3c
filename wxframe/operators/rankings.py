"""Rankings, per-year extremes and all-time records.

Ties are broken deterministically: by year, then date text, then station
code, ascending (binary string order), so results do not depend on how the
data is partitioned.  Top-k per year uses ``row_number`` over a window,
which Spark plans with a partial group limit before the shuffle, so only k
rows per year and map task cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.predicates import VALID_SQL, VALID_TEMPERATURE_SQL
from wxframe.operators.aggregates import station_extremes
from wxframe.operators.filters import valid_element, valid_temperatures
from wxframe.schema import TMAX, TMIN

RANKED_COLUMNS = ["year", "rank", "station_id", "station_temp"]
DAY_COLUMNS = ["year", "station_id", "dt", "value"]


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
          k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each partition in the given order, numbered 1..k."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def rank_stations(scores: DataFrame, k: int = 5, highest: bool = False) -> DataFrame:
    """The k best-scoring stations per year from (year, station_id,
    station_temp) scores: lowest first, or highest first with ``highest``;
    ties by station code.  Returns (year, rank, station_id, station_temp)."""
    temp = F.col("station_temp").desc() if highest else F.col("station_temp").asc()
    ranked = top_k(scores, ["year"], [temp, F.col("station_id").asc()], k)
    return ranked.select(*RANKED_COLUMNS)


def coldest_stations_by_year(obs: DataFrame, k: int = 5) -> DataFrame:
    """Per year, the k stations whose lowest valid TMIN is lowest."""
    return rank_stations(station_extremes(obs, TMIN, "min"), k)


def hottest_stations_by_year(obs: DataFrame, k: int = 5, stat: str = "min") -> DataFrame:
    """Per year, the k hottest stations.

    By default a station scores with its LOWEST valid TMAX of the year, so
    the ranking favours stations that stay hot all year; ``stat='max'``
    ranks by the peak reading.
    """
    return rank_stations(station_extremes(obs, TMAX, stat), k, highest=True)


def hottest_stations_by_peak(obs: DataFrame, k: int = 5) -> DataFrame:
    """Per year, the k stations with the highest peak valid TMAX."""
    return hottest_stations_by_year(obs, k, stat="max")


def _extreme_day_by_year(obs: DataFrame, element: str, highest: bool) -> DataFrame:
    value = F.col("value").desc() if highest else F.col("value").asc()
    best = top_k(valid_element(obs, element), ["year"],
                 [value, F.col("dt").asc(), F.col("station_id").asc()], 1)
    return best.select(*DAY_COLUMNS)


def hottest_day_by_year(obs: DataFrame) -> DataFrame:
    """Station and day of each year's highest valid TMAX."""
    return _extreme_day_by_year(obs, TMAX, highest=True)


def coldest_day_by_year(obs: DataFrame) -> DataFrame:
    """Station and day of each year's lowest valid TMIN."""
    return _extreme_day_by_year(obs, TMIN, highest=False)


def _extreme_day_ever(obs: DataFrame, element: str, highest: bool) -> DataFrame:
    value = F.col("value").desc() if highest else F.col("value").asc()
    return (valid_element(obs, element)
            .orderBy(value, "year", "dt", "station_id")
            .limit(1)
            .select(*DAY_COLUMNS))


def hottest_day_ever(obs: DataFrame) -> DataFrame:
    """The single station-day with the highest valid TMAX over all years.

    Ties go to the earliest year, then date, then station.
    """
    return _extreme_day_ever(obs, TMAX, highest=True)


def coldest_day_ever(obs: DataFrame) -> DataFrame:
    """The single station-day with the lowest valid TMIN over all years."""
    return _extreme_day_ever(obs, TMIN, highest=False)


def _record_progression(obs: DataFrame, element: str, highest: bool,
                        seed: int | None) -> DataFrame:
    yearly = _extreme_day_by_year(obs, element, highest)
    # One row per year: an unpartitioned window over it is small by design.
    earlier = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    if highest:
        prev = F.max("value").over(earlier)
        bar = prev if seed is None else F.greatest(prev, F.lit(seed))
        beats = F.col("value") > bar
    else:
        prev = F.min("value").over(earlier)
        bar = prev if seed is None else F.least(prev, F.lit(seed))
        beats = F.col("value") < bar
    # greatest/least skip NULLs; with no seed the first year always counts.
    beats = F.coalesce(beats, F.lit(True))
    return (yearly.withColumn("_beats", beats)
                  .where(F.col("_beats"))
                  .select(*DAY_COLUMNS))


def heat_record_progression(obs: DataFrame, seed: int | None = 0) -> DataFrame:
    """Years whose hottest valid TMAX beat the seed and every earlier year.

    Walking forward from a record of ``seed`` (0 by default), a year is kept
    when its hottest reading is strictly above the running record, so a tie
    keeps the earlier year.  The last row is the all-time record.
    """
    return _record_progression(obs, TMAX, highest=True, seed=seed)


def cold_record_progression(obs: DataFrame, seed: int | None = 0) -> DataFrame:
    """Years whose coldest valid TMIN is strictly below the seed and every
    earlier year's coldest reading."""
    return _record_progression(obs, TMIN, highest=False, seed=seed)


def record_holders(obs: DataFrame) -> DataFrame:
    """Every distinct station-day tied for the all-time highest valid TMAX or
    lowest valid TMIN: (element, year, station_id, dt, value).

    The two record values come from one global aggregate (at most two rows,
    one per element), which is broadcast to pick the matching readings.
    """
    temps = valid_temperatures(obs)
    records = (temps.groupBy("element")
               .agg(F.max("value").alias("_max"), F.min("value").alias("_min"))
               .select("element",
                       F.when(F.col("element") == TMAX, F.col("_max"))
                        .otherwise(F.col("_min")).alias("value")))
    return (temps.join(F.broadcast(records), ["element", "value"], "left_semi")
                 .select("element", "year", "station_id", "dt", "value")
                 .distinct())


# ---------------------------------------------------------------- SQL forms
# The same queries as SQL over a ``daily_obs`` view, used to cross-check the operators.

def _station_ranking_sql(element: str, score: str, direction: str) -> str:
    return f"""
WITH scores AS (
  SELECT year, station_id, {score}(value) AS station_temp
  FROM daily_obs WHERE {VALID_SQL} AND element = '{element}'
  GROUP BY year, station_id),
ranked AS (
  SELECT year,
         CAST(row_number() OVER (PARTITION BY year
              ORDER BY station_temp {direction}, station_id) AS INTEGER) AS rank,
         station_id, station_temp
  FROM scores)
SELECT year, rank, station_id, station_temp FROM ranked WHERE rank <= 5
"""


def _day_by_year_sql(element: str, direction: str) -> str:
    return f"""
SELECT year, station_id, dt, value FROM (
  SELECT year, station_id, dt, value,
         row_number() OVER (PARTITION BY year
                            ORDER BY value {direction}, dt, station_id) AS rn
  FROM daily_obs WHERE {VALID_SQL} AND element = '{element}')
WHERE rn = 1
"""


def _day_ever_sql(element: str, direction: str) -> str:
    return f"""
SELECT year, station_id, dt, value
FROM daily_obs WHERE {VALID_SQL} AND element = '{element}'
ORDER BY value {direction}, year, dt, station_id
LIMIT 1
"""


def _progression_sql(element: str, direction: str, running: str, beats: str) -> str:
    return f"""
WITH yearly AS ({_day_by_year_sql(element, direction)}),
walked AS (
  SELECT *, {running}(value) OVER (ORDER BY year
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM yearly)
SELECT year, station_id, dt, value FROM walked
WHERE value {beats} 0 AND (prev IS NULL OR value {beats} prev)
"""


COLDEST_STATIONS_BY_YEAR_SQL = _station_ranking_sql("TMIN", "min", "ASC")
HOTTEST_STATIONS_BY_YEAR_SQL = _station_ranking_sql("TMAX", "min", "DESC")
HOTTEST_STATIONS_BY_PEAK_SQL = _station_ranking_sql("TMAX", "max", "DESC")
HOTTEST_DAY_BY_YEAR_SQL = _day_by_year_sql("TMAX", "DESC")
COLDEST_DAY_BY_YEAR_SQL = _day_by_year_sql("TMIN", "ASC")
HOTTEST_DAY_EVER_SQL = _day_ever_sql("TMAX", "DESC")
COLDEST_DAY_EVER_SQL = _day_ever_sql("TMIN", "ASC")
HEAT_RECORD_PROGRESSION_SQL = _progression_sql("TMAX", "DESC", "max", ">")
COLD_RECORD_PROGRESSION_SQL = _progression_sql("TMIN", "ASC", "min", "<")

RECORD_HOLDERS_SQL = f"""
WITH temps AS (SELECT * FROM daily_obs WHERE {VALID_TEMPERATURE_SQL}),
records AS (
  SELECT 'TMAX' AS element, max(value) AS value FROM temps WHERE element = 'TMAX'
  UNION ALL
  SELECT 'TMIN' AS element, min(value) AS value FROM temps WHERE element = 'TMIN')
SELECT DISTINCT t.element, t.year, t.station_id, t.dt, t.value
FROM temps t JOIN records r ON t.element = r.element AND t.value = r.value
"""

# The all-time records as a tracker starting from a record of 0 reports them:
# the hottest TMAX only when above 0, the coldest TMIN only when below 0.
RECORD_TRACKER_SQL = f"""
SELECT 'TMAX' AS element, year, station_id, dt, value
FROM ({HOTTEST_DAY_EVER_SQL}) WHERE value > 0
UNION ALL
SELECT 'TMIN' AS element, year, station_id, dt, value
FROM ({COLDEST_DAY_EVER_SQL}) WHERE value < 0
"""
