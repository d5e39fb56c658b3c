"""What is usual at a station, and what departs from it.

All jobs here date a reading by its own date, in either way of writing it, and
leave out rows without a real one.  Rows are first counted or summed by station
and month, or day, so a station with a large share of the rows is reduced inside
each map task; what follows works on groups that the calendar or the range of
temperatures keeps small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.predicates import VALID_TEMPERATURE_SQL
from wxframe.operators.filters import dated_temperatures
from wxframe.schema import TMAX, TMIN


def hot_spells(obs: DataFrame, threshold: int = 300, min_days: int = 3) -> DataFrame:
    """Unbroken runs of hot days at one station.

    A day is hot when the station's highest valid TMAX of that date reaches
    ``threshold`` (tenths of a degree); a day without a reading is not hot.
    Runs of at least ``min_days`` days are returned, across month and year ends:
    (station_id, first_day, last_day, n_days, peak_value).
    """
    # Colder readings can't make a day hot, so they are dropped at the scan.
    hot = obs.where((F.col("element") == TMAX) & (F.col("value") >= threshold))
    days = (dated_temperatures(hot).groupBy("station_id", "day")
            .agg(F.max("value").alias("high")))
    # Within a run, the date less the day's number in order stays the same.
    order = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    return (days.withColumn("run", F.date_sub("day", order))
            .groupBy("station_id", "run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count(F.lit(1)).alias("n_days"), F.max("high").alias("peak_value"))
            .where(F.col("n_days") >= min_days)
            .drop("run"))


def climate_outliers(obs: DataFrame, factor: int = 8, min_rows: int = 30) -> DataFrame:
    """Valid temperatures far from what their station reports in that month.

    Per station, element and calendar month, ``typical_value`` is the lower
    median of all rows and ``spread`` the lower median of their distances from
    it.  Rows further away than ``factor`` spreads are returned, repeats kept,
    where the group has ``min_rows`` rows and a spread above 0.

    Both medians come from counts per value.  Only the values found to be
    outliers, few by nature, are joined with the rows.
    """
    keys = ["station_id", "element", "month"]
    rows = dated_temperatures(obs).withColumn("month", F.month("day"))
    counts = rows.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    upto = Window.partitionBy(*keys).orderBy("value")
    typical = (counts.withColumn("total", F.sum("n").over(group))
               .where(F.col("total") >= min_rows)
               .withColumn("upto", F.sum("n").over(upto))
               .withColumn("typical_value", F.min(F.when(
                   F.col("upto") >= F.ceil(F.col("total") / 2), F.col("value"))).over(group))
               .withColumn("distance", F.abs(F.col("value") - F.col("typical_value"))))
    near = Window.partitionBy(*keys).orderBy("distance")  # equal distances count together
    outliers = (typical.withColumn("within", F.sum("n").over(near))
                .withColumn("spread", F.min(F.when(
                    F.col("within") >= F.ceil(F.col("total") / 2), F.col("distance"))).over(group))
                .where((F.col("spread") > 0) & (F.col("distance") > factor * F.col("spread")))
                .select(*keys, "value", "typical_value", "spread"))
    return (rows.join(outliers, [*keys, "value"])
            .select("station_id", "dt", "element", "value", "year", "typical_value", "spread"))


def yearly_temperature_anomalies(obs: DataFrame) -> DataFrame:
    """How warm each year was against its stations' own normals.

    The normal of a station, element and calendar month is the mean of its rows
    over all years; a row's anomaly is its distance from that.  Returns the mean
    anomaly per year of the table and element: (year, element, n_readings,
    anomaly).  Part years and changing stations don't shift it, as each reading
    is only compared with its like.

    Sums per station, month and year are enough for this: the anomalies of a
    sum's rows add up to the sum less its count times the normal.
    """
    month = Window.partitionBy("station_id", "element", "month")  # one row for each year
    sums = (dated_temperatures(obs)
            .groupBy("station_id", "element", F.month("day").alias("month"), "year")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total")))
    normal = F.sum("total").over(month) / F.sum("n").over(month)
    return (sums.withColumn("difference", F.col("total") - F.col("n") * normal)
            .groupBy("year", "element")
            .agg(F.sum("n").alias("n_readings"),
                 (F.sum("difference") / F.sum("n")).alias("anomaly")))


def station_almanac(obs: DataFrame) -> DataFrame:
    """Usual and record temperatures of each station for every calendar day.

    Highs come from TMAX and lows from TMIN; 29 February is a day of its own.  On
    ties the earliest year keeps the record.  Columns of an element without a
    reading are null.
    """
    value, element = F.col("value"), F.col("element")
    year = F.year("day")
    record = lambda wanted, signed: F.min(F.when(
        element == wanted, F.struct(signed.alias("signed"), year.alias("year"))))
    return (dated_temperatures(obs)
            .groupBy("station_id", F.month("day").alias("month"), F.dayofmonth("day").alias("day"))
            .agg(F.avg(F.when(element == TMAX, value)).alias("mean_high"),
                 record(TMAX, -value).alias("high"),
                 F.avg(F.when(element == TMIN, value)).alias("mean_low"),
                 record(TMIN, value).alias("low"))
            .select("station_id", "month", "day",
                    "mean_high", (-F.col("high.signed")).alias("record_high"),
                    F.col("high.year").alias("record_high_year"),
                    "mean_low", F.col("low.signed").alias("record_low"),
                    F.col("low.year").alias("record_low_year")))


# ---------------------------------------------------------------- SQL forms

DATE_SQL = (r"CASE WHEN regexp_matches(dt, '\A([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})\z') "
            "THEN TRY_CAST(substr(replace(dt, '-', ''), 1, 4) || '-' || substr(replace(dt, '-', ''), 5, 2) "
            "|| '-' || substr(replace(dt, '-', ''), 7, 2) AS DATE) END")

DATED_TEMPERATURES_SQL = f"""
SELECT * FROM (SELECT *, {DATE_SQL} AS day FROM daily_obs WHERE {VALID_TEMPERATURE_SQL})
WHERE day IS NOT NULL
"""

HOT_SPELLS_SQL = f"""
WITH highs AS (
  SELECT station_id, day, max(value) AS high FROM ({DATED_TEMPERATURES_SQL})
  WHERE element = 'TMAX' GROUP BY ALL HAVING max(value) >= 300),
starts AS (
  SELECT *, day - lag(day) OVER (PARTITION BY station_id ORDER BY day) IS DISTINCT FROM 1 AS begins
  FROM highs),
runs AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY station_id ORDER BY day) AS run FROM starts)
SELECT station_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
       max(high) AS peak_value
FROM runs GROUP BY station_id, run HAVING count(*) >= 3
"""

CLIMATE_OUTLIERS_SQL = f"""
WITH dated AS (SELECT *, month(day) AS month FROM ({DATED_TEMPERATURES_SQL})),
typical AS (
  SELECT station_id, element, month, count(*) AS n,
         list_sort(list(value))[CAST(ceil(count(*) / 2) AS BIGINT)] AS typical_value
  FROM dated GROUP BY ALL HAVING count(*) >= 30),
spreads AS (
  SELECT station_id, element, month, typical_value,
         list_sort(list(abs(value - typical_value)))[CAST(ceil(count(*) / 2) AS BIGINT)] AS spread
  FROM dated JOIN typical USING (station_id, element, month) GROUP BY ALL)
SELECT station_id, dt, element, value, year, typical_value, spread
FROM dated JOIN spreads USING (station_id, element, month)
WHERE spread > 0 AND abs(value - typical_value) > 8 * spread
"""

YEARLY_TEMPERATURE_ANOMALIES_SQL = f"""
WITH dated AS (SELECT *, month(day) AS month FROM ({DATED_TEMPERATURES_SQL})),
normals AS (
  SELECT station_id, element, month, avg(value) AS normal FROM dated GROUP BY ALL)
SELECT year, element, count(*) AS n_readings, avg(value - normal) AS anomaly
FROM dated JOIN normals USING (station_id, element, month) GROUP BY year, element
"""

STATION_ALMANAC_SQL = f"""
WITH dated AS (
  SELECT station_id, element, value, month(day) AS month, day(day) AS day, year(day) AS y
  FROM ({DATED_TEMPERATURES_SQL})),
days AS (SELECT DISTINCT station_id, month, day FROM dated),
highs AS (
  SELECT station_id, month, day, avg(value) AS mean_high, max(value) AS record_high
  FROM dated WHERE element = 'TMAX' GROUP BY ALL),
lows AS (
  SELECT station_id, month, day, avg(value) AS mean_low, min(value) AS record_low
  FROM dated WHERE element = 'TMIN' GROUP BY ALL)
SELECT station_id, month::INT AS month, day::INT AS day, mean_high, record_high,
       (SELECT min(y) FROM dated d WHERE d.element = 'TMAX' AND d.station_id = days.station_id
        AND d.month = days.month AND d.day = days.day AND d.value = record_high)::INT AS record_high_year,
       mean_low, record_low,
       (SELECT min(y) FROM dated d WHERE d.element = 'TMIN' AND d.station_id = days.station_id
        AND d.month = days.month AND d.day = days.day AND d.value = record_low)::INT AS record_low_year
FROM days LEFT JOIN highs USING (station_id, month, day) LEFT JOIN lows USING (station_id, month, day)
"""
