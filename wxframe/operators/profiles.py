"""Data-quality profiles of the observation table.

These count rows by year, element, flag or cleaning rule, find repeated
deliveries, disagreeing or self-contradicting readings, physically
impossible valid readings and non-canonical codes.  Aggregations with few
groups have a partial step before the shuffle; those with nearly a group for
each row are dealt out first.  None materialises a group; the
impossible-reading check is a plain filter.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.predicates import (
    VALID_SQL,
    has_source,
    is_missing,
    is_valid,
    quality_accepted,
)
from wxframe.functions.text import OUTER_WHITESPACE_RE, strip_whitespace
from wxframe.operators.filters import valid_readings, valid_temperatures
from wxframe.schema import (
    OBS_COLUMNS,
    RULE_FAILED_QUALITY,
    RULE_MISSING_VALUE,
    RULE_NO_SOURCE,
)

ROWS_IN_PART = 1 << 19


def _blank_as_empty(c: str):
    return F.coalesce(F.col(c), F.lit(""))


def valid_counts_by_year(obs: DataFrame) -> DataFrame:
    """All rows and valid rows per year and element code (as stored)."""
    return (obs.groupBy("year", "element")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(is_valid(), F.lit(1))).alias("n_valid")))


def rejection_counts_by_year(obs: DataFrame) -> DataFrame:
    """Rows failing each cleaning rule per year and element.

    The three rule counts are summed in one pass and unpivoted afterwards,
    so only one small row per (year, element) is shuffled.  A row failing two
    rules counts under both; rules that reject nothing give no row.
    """
    counts = (obs.groupBy("year", "element")
              .agg(F.count(F.when(is_missing(), F.lit(1))).alias(RULE_MISSING_VALUE),
                   F.count(F.when(~has_source(), F.lit(1))).alias(RULE_NO_SOURCE),
                   F.count(F.when(~quality_accepted(), F.lit(1))).alias(RULE_FAILED_QUALITY)))
    long = counts.unpivot(["year", "element"],
                          [RULE_MISSING_VALUE, RULE_NO_SOURCE, RULE_FAILED_QUALITY],
                          "reason", "n_rows")
    return long.where(F.col("n_rows") > 0)


def quality_flag_counts(obs: DataFrame) -> DataFrame:
    """Rows per year and quality flag; NULL and '' are both reported as ''."""
    q = _blank_as_empty("q_flag").alias("q_flag")
    return (obs.groupBy("year", q)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("year", "q_flag", quality_accepted().alias("accepted"), "n_rows"))


def source_flag_counts(obs: DataFrame) -> DataFrame:
    """Rows per year and source flag; NULL and '' are both reported as ''."""
    s = _blank_as_empty("s_flag").alias("s_flag")
    return (obs.groupBy("year", s)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("year", "s_flag", has_source().alias("sourced"), "n_rows"))


def small_parts(obs: DataFrame) -> int:
    """How many parts to deal rows into before grouping them by keys that are nearly all new.

    Grouped where they are read, such rows would all stay in the memory of the
    task that reads the file.
    """
    return max(1, math.ceil(obs.count() / ROWS_IN_PART))


def duplicate_readings(obs: DataFrame) -> DataFrame:
    """Rows that occur more than once (all nine columns equal, NULL equal to
    NULL, '' distinct from NULL), with the number of copies."""
    return (obs.repartition(small_parts(obs), *OBS_COLUMNS).groupBy(*OBS_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def conflicting_readings(obs: DataFrame) -> DataFrame:
    """(station_id, dt, element) triples whose valid readings disagree.

    Readings are dealt out by triple, then reduced to distinct values and
    counted without a further shuffle.
    """
    keys = ["station_id", "dt", "element"]
    parts = small_parts(obs)
    values = valid_readings(obs).select(*keys, "value").repartition(parts, *keys).distinct()
    return (values.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_values"),
                 F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"))
            .where(F.col("n_values") >= 2))


# ---------------------------------------------------------------- SQL forms
# The same queries as SQL over a ``daily_obs`` view, used to cross-check the operators.

VALID_COUNTS_BY_YEAR_SQL = f"""
SELECT year, element, count(*) AS n_rows,
       count(*) FILTER (WHERE {VALID_SQL}) AS n_valid
FROM daily_obs GROUP BY year, element
"""

REJECTION_COUNTS_BY_YEAR_SQL = """
SELECT year, element, 'missing_value' AS reason, count(*) AS n_rows
FROM daily_obs WHERE value IN (9999, -9999) GROUP BY year, element
UNION ALL
SELECT year, element, 'no_source', count(*)
FROM daily_obs WHERE coalesce(s_flag, '') = '' GROUP BY year, element
UNION ALL
SELECT year, element, 'failed_quality', count(*)
FROM daily_obs WHERE coalesce(q_flag, '') NOT IN ('', 'Z', 'W') GROUP BY year, element
"""

QUALITY_FLAG_COUNTS_SQL = """
SELECT year, coalesce(q_flag, '') AS q_flag,
       coalesce(q_flag, '') IN ('', 'Z', 'W') AS accepted, count(*) AS n_rows
FROM daily_obs GROUP BY 1, 2, 3
"""

SOURCE_FLAG_COUNTS_SQL = """
SELECT year, coalesce(s_flag, '') AS s_flag,
       coalesce(s_flag, '') <> '' AS sourced, count(*) AS n_rows
FROM daily_obs GROUP BY 1, 2, 3
"""

DUPLICATE_READINGS_SQL = """
SELECT station_id, dt, element, value, m_flag, q_flag, s_flag, obs_time, year,
       count(*) AS copies
FROM daily_obs
GROUP BY station_id, dt, element, value, m_flag, q_flag, s_flag, obs_time, year
HAVING count(*) >= 2
"""

CONFLICTING_READINGS_SQL = f"""
SELECT station_id, dt, element, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM daily_obs WHERE {VALID_SQL}
GROUP BY station_id, dt, element
HAVING count(DISTINCT value) >= 2
"""


# Physical limits for temperatures in tenths of a degree Celsius, just beyond
# the lowest (-89.2 C) and highest (56.7 C) air temperatures ever measured.
LOWEST_PLAUSIBLE_TEMPERATURE = -900
HIGHEST_PLAUSIBLE_TEMPERATURE = 600


def suspect_readings(obs: DataFrame, lowest: int = LOWEST_PLAUSIBLE_TEMPERATURE,
                     highest: int = HIGHEST_PLAUSIBLE_TEMPERATURE) -> DataFrame:
    """Valid TMAX and TMIN readings outside physical limits.

    Such a reading passed every cleaning rule, typically a failed check
    whose quality flag was lost.  Returns the reading's columns plus
    ``reason``: 'below_limit' or 'above_limit'.  A map-only filter.
    """
    v = F.col("value")
    return (valid_temperatures(obs)
            .where((v < lowest) | (v > highest))
            .select(*OBS_COLUMNS,
                    F.when(v < lowest, F.lit("below_limit"))
                     .otherwise(F.lit("above_limit")).alias("reason")))


def code_variants(obs: DataFrame) -> DataFrame:
    """Station and element codes stored in a non-canonical form.

    A code is canonical when it equals itself with outer white space removed
    and upper-cased.  For every stored code that is not, gives the column,
    the code, its canonical form, how many rows carry it and how many rows
    carry the canonical form itself -- the rows every report silently
    leaves out or counts as a separate station.
    """
    codes = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("code"))
                               for c in ("station_id", "element")]))
    form = Window.partitionBy("column", "canonical")
    itself = F.col("code") == F.col("canonical")
    return (obs.select(codes).where(F.col("code").isNotNull())
            .groupBy("column", "code").agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("canonical", F.upper(strip_whitespace("code")))
            .withColumn("canonical_rows", F.coalesce(
                F.sum(F.when(itself, F.col("n_rows"))).over(form), F.lit(0)))
            .where(~itself)
            .select("column", "code", "canonical", "n_rows", "canonical_rows"))


def inverted_station_days(obs: DataFrame) -> DataFrame:
    """Station-days whose valid readings contradict each other: some valid
    TMIN is above some valid TMAX of the same (year, station_id, dt).

    Returns (year, station_id, dt, min_tmax, max_tmin) with min_tmax below
    max_tmin.  One partially aggregated pass per station-day, like the daily
    range, so a busy station's many readings per day are reduced map-side.
    """
    t = F.col("element")
    return (valid_temperatures(obs)
            .groupBy("year", "station_id", "dt")
            .agg(F.min(F.when(t == "TMAX", F.col("value"))).alias("min_tmax"),
                 F.max(F.when(t == "TMIN", F.col("value"))).alias("max_tmin"))
            .where(F.col("min_tmax") < F.col("max_tmin")))


INVERTED_STATION_DAYS_SQL = f"""
SELECT * FROM (
  SELECT year, station_id, dt,
         min(value) FILTER (WHERE element = 'TMAX') AS min_tmax,
         max(value) FILTER (WHERE element = 'TMIN') AS max_tmin
  FROM daily_obs WHERE {VALID_SQL} AND element IN ('TMAX', 'TMIN')
  GROUP BY year, station_id, dt)
WHERE min_tmax < max_tmin
"""


SUSPECT_READINGS_SQL = f"""
SELECT *, CASE WHEN value < {LOWEST_PLAUSIBLE_TEMPERATURE} THEN 'below_limit'
               ELSE 'above_limit' END AS reason
FROM daily_obs
WHERE {VALID_SQL} AND element IN ('TMAX', 'TMIN')
  AND (value < {LOWEST_PLAUSIBLE_TEMPERATURE} OR value > {HIGHEST_PLAUSIBLE_TEMPERATURE})
"""


def _code_variants_sql(column: str) -> str:
    return f"""
SELECT '{column}' AS "column", c.code, c.canonical, c.n_rows,
       coalesce(k.n_rows, 0) AS canonical_rows
FROM (SELECT {column} AS code,
             upper(regexp_replace({column}, '{OUTER_WHITESPACE_RE}', '', 'g')) AS canonical,
             count(*) AS n_rows
      FROM daily_obs GROUP BY {column}) c
LEFT JOIN (SELECT {column} AS code, count(*) AS n_rows FROM daily_obs GROUP BY {column}) k
  ON k.code = c.canonical
WHERE c.code IS NOT NULL AND c.code <> c.canonical
"""


CODE_VARIANTS_SQL = (_code_variants_sql("station_id") + "UNION ALL"
                     + _code_variants_sql("element"))
