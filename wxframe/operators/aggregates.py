"""Yearly and per-station aggregates of valid temperature readings.

Every aggregate here has a partial (map-side) step, so a station or year
holding a large share of the rows is reduced inside each map task before
anything is shuffled.  The medians and coverage gaps add a second step over
per-group value counts or reading days, which the value range and the
calendar keep small however many rows a group has.  Means are plain
arithmetic means with every valid reading weighted the same, repeats
included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.predicates import (
    VALID_SQL,
    VALID_TEMPERATURE_SQL,
    is_temperature,
    is_valid,
)
from wxframe.functions.text import (
    DECIMAL_RE,
    EIGHT_DIGITS_RE,
    decimal_number,
    eight_digit_date,
)
from wxframe.operators.filters import valid_element, valid_temperatures
from wxframe.schema import TMAX, TMIN


def _when_element(element: str, c="value"):
    return F.when(F.col("element") == element, F.col(c))


def yearly_temperature_stats(obs: DataFrame) -> DataFrame:
    """Count, mean, lowest and highest valid reading per year and element
    (TMAX, TMIN) in one aggregate: (year, element, n_valid, avg_value,
    min_value, max_value).  The yearly mean and extreme reports are
    projections of it."""
    return (valid_temperatures(obs)
            .groupBy("year", "element")
            .agg(F.count(F.lit(1)).alias("n_valid"),
                 F.avg("value").alias("avg_value"),
                 F.min("value").alias("min_value"),
                 F.max("value").alias("max_value")))


def yearly_mean_temps(obs: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """Mean valid TMAX and TMIN per year: (year, element, avg_value).

    ``by`` names other columns to group by, such as those of a file's delivery.
    """
    return (valid_temperatures(obs)
            .groupBy(*by, "element")
            .agg(F.avg("value").alias("avg_value")))


def yearly_coldest_tmin(obs: DataFrame) -> DataFrame:
    """Lowest valid TMIN of each year: (year, value)."""
    return (valid_element(obs, TMIN).groupBy("year")
            .agg(F.min("value").alias("value")))


def yearly_hottest_tmax(obs: DataFrame) -> DataFrame:
    """Highest valid TMAX of each year: (year, value)."""
    return (valid_element(obs, TMAX).groupBy("year")
            .agg(F.max("value").alias("value")))


def station_extremes(obs: DataFrame, element: str, stat: str = "min") -> DataFrame:
    """Each station's lowest (or highest) valid reading of an element per year.

    Returns (year, station_id, station_temp); this is the score the station
    rankings sort on.
    """
    if stat not in ("min", "max"):
        raise ValueError(f"stat must be 'min' or 'max', not {stat!r}")
    agg = F.min if stat == "min" else F.max
    return (valid_element(obs, element)
            .groupBy("year", "station_id")
            .agg(agg("value").alias("station_temp")))


def station_min_by_year(obs: DataFrame) -> DataFrame:
    """Lowest valid TMAX and TMIN of each station and year."""
    return (valid_temperatures(obs)
            .groupBy("year", "element", "station_id")
            .agg(F.min("value").alias("station_temp")))


def lower_median_by_group(df: DataFrame, keys: list[str], value: str = "value",
                          out: str = "median_value") -> DataFrame:
    """Exact lower median of ``value`` per group: the value at 1-based
    position ceil(n/2) of the group's sorted values.

    Computed in two steps that both stay bounded when one group is huge:
    first a partially aggregated count per (group, value), which spreads a
    hot group over many reducers by value; then a running count over each
    group's distinct values, whose number is bounded by the value range
    rather than by the number of rows.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    # Both windows share one ordering, so Spark sorts each group once.
    w_sorted = Window.partitionBy(*keys).orderBy(value)
    w_group = w_sorted.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w_run = w_sorted.rowsBetween(Window.unboundedPreceding, 0)
    ranked = (counts
              .withColumn("_total", F.sum("_n").over(w_group))
              .withColumn("_upto", F.sum("_n").over(w_run)))
    target = F.ceil(F.col("_total") / 2)
    hit = (F.col("_upto") >= target) & (F.col("_upto") - F.col("_n") < target)
    return ranked.where(hit).select(*keys, F.col(value).alias(out))


def station_median_by_year(obs: DataFrame, element: str,
                           method: str = "exact",
                           accuracy: int = 10000) -> DataFrame:
    """Median valid reading of an element per station and year.

    ``method='exact'`` gives the lower median (never an average of two
    values).  ``method='approx'`` uses Spark's mergeable quantile sketch,
    whose answer lies within n/accuracy ranks of the lower median.
    Returns (year, station_id, median_value).
    """
    rows = valid_element(obs, element)
    if method == "approx":
        return (rows.groupBy("year", "station_id")
                .agg(F.percentile_approx("value", 0.5, accuracy)
                     .cast("long").alias("median_value")))
    if method != "exact":
        raise ValueError(f"unknown median method: {method!r}")
    return lower_median_by_group(rows, ["year", "station_id"])


def station_tmax_median_by_year(obs: DataFrame, method: str = "exact") -> DataFrame:
    """Lower median of each station's valid TMAX readings per year."""
    return station_median_by_year(obs, TMAX, method)


def station_tmin_median_by_year(obs: DataFrame, method: str = "exact") -> DataFrame:
    """Lower median of each station's valid TMIN readings per year."""
    return station_median_by_year(obs, TMIN, method)


def yearly_distinct_tmax(obs: DataFrame) -> DataFrame:
    """Each year's distinct valid TMAX values, ascending: (year, value).

    This is what grouping valid TMAX rows by their own value returns; the
    ordering is part of the result, so callers writing it keep it.
    """
    return (valid_element(obs, TMAX).select("year", "value").distinct()
            .orderBy("year", "value"))


def distinct_readings(obs: DataFrame, elements=(TMAX, TMIN)) -> DataFrame:
    """Valid readings of ``elements`` with repeats removed on
    (year, element, station_id, dt, value): rows differing only in flags or
    observation time collapse, differing values for one day both stay."""
    return (obs.where(is_valid() & F.col("element").isin(*elements))
            .select("year", "element", "station_id", "dt", "value")
            .distinct())


def distinct_temperature_readings(obs: DataFrame) -> DataFrame:
    """Valid TMAX/TMIN readings with repeats removed on
    (year, element, station_id, dt, value)."""
    return distinct_readings(obs, (TMAX, TMIN))


def station_year_summary(obs: DataFrame) -> DataFrame:
    """Count, min, max and mean of valid readings per station, year and element."""
    return (valid_temperatures(obs)
            .groupBy("year", "station_id", "element")
            .agg(F.count(F.lit(1)).alias("n_valid"),
                 F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"),
                 F.avg("value").alias("avg_value")))


def station_all_time_extremes(obs: DataFrame) -> DataFrame:
    """Each station's highest valid TMAX and lowest valid TMIN over all years."""
    return (valid_temperatures(obs)
            .groupBy("station_id")
            .agg(F.max(_when_element(TMAX)).alias("max_tmax"),
                 F.min(_when_element(TMIN)).alias("min_tmin")))


def stations_per_year(obs: DataFrame) -> DataFrame:
    """Number of distinct stations with valid readings per year and element."""
    return (valid_temperatures(obs)
            .groupBy("year", "element")
            .agg(F.count_distinct("station_id").alias("n_stations")))


def station_day_coverage(obs: DataFrame) -> DataFrame:
    """Distinct days with a valid reading per station, year and element."""
    return (valid_temperatures(obs)
            .groupBy("year", "station_id", "element")
            .agg(F.count_distinct("dt").alias("n_days")))


def daily_temperature_range(obs: DataFrame) -> DataFrame:
    """Mean daily range (highest TMAX minus lowest TMIN) per year.

    Only station-days (year, station_id, dt) with both a valid TMAX and a
    valid TMIN count; ``n_days`` is how many there are.
    """
    days = (valid_temperatures(obs)
            .groupBy("year", "station_id", "dt")
            .agg(F.max(_when_element(TMAX)).alias("tmax"),
                 F.min(_when_element(TMIN)).alias("tmin"))
            .where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull()))
    return (days.groupBy("year")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.avg(F.col("tmax") - F.col("tmin")).alias("avg_range")))


def monthly_mean_temps(obs: DataFrame) -> DataFrame:
    """Mean valid TMAX and TMIN per calendar month of the reading's own date.

    Only eight-digit dates are used; a late reading counts in its own month.
    """
    return (valid_temperatures(obs)
            .where(eight_digit_date("dt"))
            .groupBy(F.substring("dt", 1, 4).cast("int").alias("obs_year"),
                     F.substring("dt", 5, 2).cast("int").alias("month"),
                     "element")
            .agg(F.avg("value").alias("avg_value")))


def yearly_summary(obs: DataFrame) -> DataFrame:
    """One overview row per year of the table.

    Row count over every row, then valid TMAX/TMIN counts, means, the
    extremes and the number of stations with a valid temperature reading.
    """
    vt = is_valid() & is_temperature()
    tmax = F.when(vt & (F.col("element") == TMAX), F.col("value"))
    tmin = F.when(vt & (F.col("element") == TMIN), F.col("value"))
    return (obs.groupBy("year")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(tmax).alias("n_tmax"),
                 F.count(tmin).alias("n_tmin"),
                 F.avg(tmax).alias("avg_tmax"),
                 F.avg(tmin).alias("avg_tmin"),
                 F.max(tmax).alias("max_tmax"),
                 F.min(tmin).alias("min_tmin"),
                 F.count_distinct(F.when(vt, F.col("station_id"))).alias("n_stations")))


def measurement_means(measurements: DataFrame) -> DataFrame:
    """The example job's means over four-column readings.

    Keeps measurements exactly 'TMIN' or 'TMAX', reads the text value as a
    decimal number (non-numbers are left out) and drops only readings equal
    to 9999; -9999 and flags are not checked.  (measurement, avg_value).
    """
    number = decimal_number("value")
    return (measurements
            .where(F.col("measurement").isin(TMIN, TMAX))
            .select("measurement", number.alias("number"))
            .where(F.col("number").isNotNull() & (F.col("number") != 9999))
            .groupBy("measurement")
            .agg(F.avg("number").alias("avg_value")))


# ---------------------------------------------------------------- SQL forms
# The same queries as SQL over ``daily_obs`` / ``measurements`` views, used to
# cross-check the operators.  quantile_disc(x, 0.5) is the lower median.

YEARLY_MEAN_TEMPS_SQL = f"""
SELECT year, element, avg(value) AS avg_value
FROM daily_obs WHERE {VALID_TEMPERATURE_SQL} GROUP BY year, element
"""

YEARLY_COLDEST_TMIN_SQL = f"""
SELECT year, min(value) AS value
FROM daily_obs WHERE {VALID_SQL} AND element = 'TMIN' GROUP BY year
"""

YEARLY_HOTTEST_TMAX_SQL = f"""
SELECT year, max(value) AS value
FROM daily_obs WHERE {VALID_SQL} AND element = 'TMAX' GROUP BY year
"""

STATION_MIN_BY_YEAR_SQL = f"""
SELECT year, element, station_id, min(value) AS station_temp
FROM daily_obs WHERE {VALID_TEMPERATURE_SQL} GROUP BY year, element, station_id
"""

STATION_TMAX_MEDIAN_BY_YEAR_SQL = f"""
SELECT year, station_id, CAST(quantile_disc(value, 0.5) AS BIGINT) AS median_value
FROM daily_obs WHERE {VALID_SQL} AND element = 'TMAX' GROUP BY year, station_id
"""

STATION_TMIN_MEDIAN_BY_YEAR_SQL = f"""
SELECT year, station_id, CAST(quantile_disc(value, 0.5) AS BIGINT) AS median_value
FROM daily_obs WHERE {VALID_SQL} AND element = 'TMIN' GROUP BY year, station_id
"""

YEARLY_DISTINCT_TMAX_SQL = f"""
SELECT DISTINCT year, value
FROM daily_obs WHERE {VALID_SQL} AND element = 'TMAX'
"""

DISTINCT_TEMPERATURE_READINGS_SQL = f"""
SELECT DISTINCT year, element, station_id, dt, value
FROM daily_obs WHERE {VALID_TEMPERATURE_SQL}
"""

STATION_YEAR_SUMMARY_SQL = f"""
SELECT year, station_id, element, count(*) AS n_valid, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS avg_value
FROM daily_obs WHERE {VALID_TEMPERATURE_SQL} GROUP BY year, station_id, element
"""

STATION_ALL_TIME_EXTREMES_SQL = f"""
SELECT station_id,
       max(value) FILTER (WHERE element = 'TMAX') AS max_tmax,
       min(value) FILTER (WHERE element = 'TMIN') AS min_tmin
FROM daily_obs WHERE {VALID_TEMPERATURE_SQL} GROUP BY station_id
"""

STATIONS_PER_YEAR_SQL = f"""
SELECT year, element, count(DISTINCT station_id) AS n_stations
FROM daily_obs WHERE {VALID_TEMPERATURE_SQL} GROUP BY year, element
"""

STATION_DAY_COVERAGE_SQL = f"""
SELECT year, station_id, element, count(DISTINCT dt) AS n_days
FROM daily_obs WHERE {VALID_TEMPERATURE_SQL} GROUP BY year, station_id, element
"""

DAILY_TEMPERATURE_RANGE_SQL = f"""
WITH days AS (
  SELECT year, station_id, dt,
         max(value) FILTER (WHERE element = 'TMAX') AS tmax,
         min(value) FILTER (WHERE element = 'TMIN') AS tmin
  FROM daily_obs WHERE {VALID_TEMPERATURE_SQL} GROUP BY year, station_id, dt)
SELECT year, count(*) AS n_days, avg(tmax - tmin) AS avg_range
FROM days WHERE tmax IS NOT NULL AND tmin IS NOT NULL GROUP BY year
"""

MONTHLY_MEAN_TEMPS_SQL = f"""
SELECT CAST(substr(dt, 1, 4) AS INTEGER) AS obs_year,
       CAST(substr(dt, 5, 2) AS INTEGER) AS month, element, avg(value) AS avg_value
FROM daily_obs
WHERE {VALID_TEMPERATURE_SQL} AND regexp_matches(dt, '{EIGHT_DIGITS_RE}')
GROUP BY 1, 2, 3
"""

YEARLY_SUMMARY_SQL = f"""
SELECT year, count(*) AS n_rows,
       count(*) FILTER (WHERE {VALID_SQL} AND element = 'TMAX') AS n_tmax,
       count(*) FILTER (WHERE {VALID_SQL} AND element = 'TMIN') AS n_tmin,
       avg(value) FILTER (WHERE {VALID_SQL} AND element = 'TMAX') AS avg_tmax,
       avg(value) FILTER (WHERE {VALID_SQL} AND element = 'TMIN') AS avg_tmin,
       max(value) FILTER (WHERE {VALID_SQL} AND element = 'TMAX') AS max_tmax,
       min(value) FILTER (WHERE {VALID_SQL} AND element = 'TMIN') AS min_tmin,
       count(DISTINCT station_id) FILTER (WHERE {VALID_TEMPERATURE_SQL}) AS n_stations
FROM daily_obs GROUP BY year
"""

MEASUREMENT_MEANS_SQL = f"""
SELECT measurement, avg(number) AS avg_value FROM (
  SELECT measurement, TRY_CAST(regexp_extract(value, '{DECIMAL_RE}', 1) AS DOUBLE) AS number
  FROM measurements WHERE measurement IN ('TMIN', 'TMAX'))
WHERE number IS NOT NULL AND number <> 9999
GROUP BY measurement
"""


def station_coverage_gaps(obs: DataFrame) -> DataFrame:
    """Gaps in each station's valid temperature record, per year and element.

    For every (year, station_id, element) with valid readings on real
    calendar dates written as eight digits: the first and last reading day, the number of distinct days, the
    number of gaps (runs of calendar days without a reading between two
    reading days) and the longest gap in days.  Yearly extremes and means of
    a station resting on a record full of holes can then be told apart.

    One shuffle: each map task reduces a group's readings to its set of
    distinct reading days before anything moves.  A set holds at most the
    days of the calendar span a station-year covers (a few hundred), however
    many readings a busy station sends, so merging stays small; the gaps are
    then read off the sorted days with array functions.
    """
    keys = ["year", "station_id", "element"]
    day = F.try_to_date(F.col("dt"), "yyyyMMdd")
    days = (valid_temperatures(obs)
            .where(eight_digit_date("dt"))
            .withColumn("_day", day)
            .where(F.col("_day").isNotNull())
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_set("_day")).alias("_d")))
    d = F.col("_d")
    steps = F.transform(F.sequence(F.lit(2), F.greatest(F.size(d), F.lit(2))),
                        lambda i: F.date_diff(F.try_element_at(d, i),
                                              F.try_element_at(d, i - 1)) - 1)
    gaps = F.when(F.size(d) > 1, steps).otherwise(F.array().cast("array<int>"))
    return days.select(
        *keys,
        F.date_format(F.element_at(d, 1), "yyyyMMdd").alias("first_dt"),
        F.date_format(F.element_at(d, -1), "yyyyMMdd").alias("last_dt"),
        F.size(d).cast("long").alias("n_days"),
        F.size(F.filter(gaps, lambda g: g > 0)).cast("long").alias("n_gaps"),
        F.coalesce(F.array_max(gaps), F.lit(0)).cast("long").alias("longest_gap"))


STATION_COVERAGE_GAPS_SQL = f"""
WITH days AS (
  SELECT DISTINCT year, station_id, element, CAST(try_strptime(dt, '%Y%m%d') AS DATE) AS day
  FROM daily_obs
  WHERE {VALID_TEMPERATURE_SQL} AND regexp_matches(dt, '{EIGHT_DIGITS_RE}')
    AND try_strptime(dt, '%Y%m%d') IS NOT NULL),
gaps AS (
  SELECT *, date_diff('day', lag(day) OVER (PARTITION BY year, station_id, element
                                            ORDER BY day), day) - 1 AS gap
  FROM days)
SELECT year, station_id, element,
       strftime(min(day), '%Y%m%d') AS first_dt, strftime(max(day), '%Y%m%d') AS last_dt,
       count(*) AS n_days, count(*) FILTER (WHERE gap > 0) AS n_gaps,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM gaps GROUP BY year, station_id, element
"""


def late_reading_impact(obs: DataFrame) -> DataFrame:
    """Yearly means dated by file year against dated by the reading's own date.

    A late reading arrives in the file of the year after its date.  For each
    year and temperature element this gives the count and mean of valid
    readings by file year (how every yearly report counts them) and by
    reading year (first four digits of an eight-digit ``dt``; other dates
    stay in their file's year), plus how many readings leave the year
    (``n_late_out``) and arrive from another file (``n_late_in``).

    One scan: every reading is emitted once per dating basis and both are
    aggregated together.
    """
    reading_year = F.when(eight_digit_date("dt"), F.substring("dt", 1, 4).cast("int")) \
        .otherwise(F.col("year"))
    rows = valid_temperatures(obs).select("year", "element", "value",
                                          reading_year.alias("reading_year"))
    moved = F.col("reading_year") != F.col("year")
    bases = F.array(
        F.struct(F.col("year").alias("y"), F.lit(True).alias("by_file"), moved.alias("moved")),
        F.struct(F.col("reading_year").alias("y"), F.lit(False).alias("by_file"),
                 moved.alias("moved")))
    tagged = rows.select("element", "value", F.inline(bases))
    by_file, by_reading = F.col("by_file"), ~F.col("by_file")
    return (tagged.groupBy(F.col("y").alias("year"), "element")
            .agg(F.count(F.when(by_file, F.lit(1))).alias("n_by_file_year"),
                 F.avg(F.when(by_file, F.col("value"))).alias("avg_by_file_year"),
                 F.count(F.when(by_reading, F.lit(1))).alias("n_by_reading_year"),
                 F.avg(F.when(by_reading, F.col("value"))).alias("avg_by_reading_year"),
                 F.count(F.when(by_file & F.col("moved"), F.lit(1))).alias("n_late_out"),
                 F.count(F.when(by_reading & F.col("moved"), F.lit(1))).alias("n_late_in")))


LATE_READING_IMPACT_SQL = f"""
WITH rows AS (
  SELECT year, element, value,
         CASE WHEN regexp_matches(dt, '{EIGHT_DIGITS_RE}')
              THEN CAST(substr(dt, 1, 4) AS INTEGER) ELSE year END AS reading_year
  FROM daily_obs WHERE {VALID_TEMPERATURE_SQL}),
by_file AS (
  SELECT year, element, count(*) AS n, avg(value) AS a,
         count(*) FILTER (WHERE reading_year <> year) AS late
  FROM rows GROUP BY year, element),
by_reading AS (
  SELECT reading_year AS year, element, count(*) AS n, avg(value) AS a,
         count(*) FILTER (WHERE reading_year <> year) AS late
  FROM rows GROUP BY reading_year, element)
SELECT coalesce(f.year, r.year) AS year, coalesce(f.element, r.element) AS element,
       coalesce(f.n, 0) AS n_by_file_year, f.a AS avg_by_file_year,
       coalesce(r.n, 0) AS n_by_reading_year, r.a AS avg_by_reading_year,
       coalesce(f.late, 0) AS n_late_out, coalesce(r.late, 0) AS n_late_in
FROM by_file f FULL OUTER JOIN by_reading r ON f.year = r.year AND f.element = r.element
"""
