"""Row filters of the observation table: the cleaning rules and their views.

All filters keep input rows unchanged (repeats stay repeated, NULLs stay
NULL) and are simple predicates, so Spark pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.functions.predicates import (
    has_source,
    is_missing,
    is_temperature,
    is_valid,
    quality_accepted,
    rule_reasons,
)
from wxframe.functions.predicates import VALID_SQL
from wxframe.functions.text import EIGHT_DIGITS_RE, calendar_date, eight_digit_date
from wxframe.schema import OBS_COLUMNS, TEMPERATURE_ELEMENTS


def filter_elements(obs: DataFrame,
                    elements: Iterable[str] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Rows whose element is one of ``elements`` (exact, case-sensitive)."""
    return obs.where(F.col("element").isin(*elements))


def temperature_readings(obs: DataFrame) -> DataFrame:
    """Rows whose element is exactly TMAX or TMIN."""
    return obs.where(is_temperature())


def non_missing_readings(obs: DataFrame) -> DataFrame:
    """Rows whose value is not a missing-value sentinel (no range check)."""
    return obs.where(~is_missing())


def sourced_readings(obs: DataFrame) -> DataFrame:
    """Rows that name a data source (non-blank source flag)."""
    return obs.where(has_source())


def quality_accepted_readings(obs: DataFrame) -> DataFrame:
    """Rows whose quality flag is blank, Z or W."""
    return obs.where(quality_accepted())


def valid_readings(obs: DataFrame) -> DataFrame:
    """Rows passing all three cleaning rules, any element."""
    return obs.where(is_valid())


def valid_temperatures(obs: DataFrame) -> DataFrame:
    """Valid TMAX and TMIN rows: the input of every temperature report."""
    return obs.where(is_valid() & is_temperature())


def dated_temperatures(obs: DataFrame) -> DataFrame:
    """Valid TMAX and TMIN rows with a real date, as the column ``day``."""
    return (valid_temperatures(obs).withColumn("day", calendar_date("dt"))
            .where(F.col("day").isNotNull()))


def valid_element(obs: DataFrame, element: str) -> DataFrame:
    """Valid rows of one element."""
    return obs.where(is_valid() & (F.col("element") == element))


def rejected_readings(obs: DataFrame) -> DataFrame:
    """Quarantine: rows failing at least one cleaning rule, with every rule failed."""
    return (obs.select(*OBS_COLUMNS, rule_reasons().alias("reasons"))
               .where(~is_valid()))


def out_of_year_readings(obs: DataFrame) -> DataFrame:
    """Rows whose date is malformed or falls outside the year of their file.

    ``dt_year`` is the first four digits of an eight-digit ``dt``, else NULL.
    """
    dt_year = F.when(eight_digit_date("dt"), F.substring("dt", 1, 4).cast("int"))
    return (obs.select(*OBS_COLUMNS, dt_year.alias("dt_year"))
               .where(F.col("dt_year").isNull()
                      | (F.col("dt_year") != F.col("year"))
                      | F.col("year").isNull()))


def preview_rows(obs: DataFrame, n: int = 20,
                 order_by: Sequence[str] = ()) -> DataFrame:
    """``n`` rows of a table, as a quick look at its contents.

    Without ``order_by`` any ``n`` rows are taken (the scan stops early);
    with it, the first ``n`` in that order (a per-task top-n, then a merge).
    """
    if order_by:
        return obs.orderBy(*order_by).limit(n)
    return obs.limit(n)


# ---------------------------------------------------------------- SQL forms
# The same queries as SQL over a ``daily_obs`` view, used to cross-check the operators.

VALID_READINGS_SQL = f"SELECT * FROM daily_obs WHERE {VALID_SQL}"

TEMPERATURE_READINGS_SQL = "SELECT * FROM daily_obs WHERE element IN ('TMAX', 'TMIN')"

NON_MISSING_READINGS_SQL = "SELECT * FROM daily_obs WHERE value NOT IN (9999, -9999)"

SOURCED_READINGS_SQL = "SELECT * FROM daily_obs WHERE coalesce(s_flag, '') <> ''"

QUALITY_ACCEPTED_READINGS_SQL = (
    "SELECT * FROM daily_obs WHERE coalesce(q_flag, '') IN ('', 'Z', 'W')")

REJECTED_READINGS_SQL = f"""
SELECT *, list_filter([
         CASE WHEN value IN (9999, -9999) THEN 'missing_value' END,
         CASE WHEN coalesce(s_flag, '') = '' THEN 'no_source' END,
         CASE WHEN coalesce(q_flag, '') NOT IN ('', 'Z', 'W') THEN 'failed_quality' END],
       lambda x: x IS NOT NULL) AS reasons
FROM daily_obs
WHERE NOT ({VALID_SQL})
"""

OUT_OF_YEAR_READINGS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN regexp_matches(dt, '{EIGHT_DIGITS_RE}')
                 THEN CAST(substr(dt, 1, 4) AS INTEGER) END AS dt_year
  FROM daily_obs)
WHERE dt_year IS NULL OR dt_year <> year
"""
