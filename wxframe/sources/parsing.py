"""Parsers from raw text lines to typed rows, with a quarantine side.

Each parser returns the rows that parse; a matching ``*_errors`` function
returns the rows that do not, with a reason, so nothing is lost silently.
``strict=True`` instead fails the job on the first line that does not parse,
for inputs that must be clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.functions.text import (
    INTEGER_RE,
    field,
    split_fields,
    strict_long,
    strip_whitespace,
)
from wxframe.sources.yearly_files import ALL_CURRENT_LINES_SQL, CURRENT_LINES_SQL, YEAR_FILE_RE

# Quarantine reasons.
TOO_FEW_FIELDS = "too_few_fields"
BAD_VALUE = "bad_value"
NO_TAB = "no_tab"
BAD_COUNT = "bad_count"
BAD_DATE = "bad_date"

OBS_MIN_FIELDS = 7
MEASUREMENT_MIN_FIELDS = 4


def _keep_or_fail(df: DataFrame, ok: Column, strict: bool, what: str) -> DataFrame:
    """Keep the rows where ``ok`` holds; in strict mode fail on the first
    other row instead.

    The check is a filter, not part of a column, so it runs whatever columns
    the caller later selects (a count included).
    """
    if not strict:
        return df.where(ok)
    message = F.concat(F.lit(f"{what}: "), F.coalesce(F.col("line"), F.lit("<null>")))
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))


# ---------------------------------------------------------------- observations

def _with_obs_parse(df: DataFrame) -> DataFrame:
    fields = split_fields("line")
    return (df.withColumn("_f", fields)
              .withColumn("_value", strict_long(field("_f", 3)))
              .withColumn("_reason",
                          F.when(F.size("_f") < OBS_MIN_FIELDS, F.lit(TOO_FEW_FIELDS))
                           .when(F.col("_value").isNull(), F.lit(BAD_VALUE))))


def parse_observations(df: DataFrame, strict: bool = False,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed observation rows from yearly-file lines.

    ``df`` has ``line`` and ``year``.  A line is split on every comma with no
    quoting, trimming or case change; it parses when it has at least seven
    fields and the fourth is an integer.  Fields 1-3 and 5-8 are kept as
    exact text, ``obs_time`` is '' when the eighth field is absent, and
    further fields are ignored.  ``keep`` names extra input columns to carry
    (``delivered_at``, for example).
    """
    parsed = _keep_or_fail(_with_obs_parse(df), F.col("_reason").isNull(), strict,
                           "line does not parse as an observation")
    return parsed.select(
        field("_f", 0).alias("station_id"),
        field("_f", 1).alias("dt"),
        field("_f", 2).alias("element"),
        F.col("_value").alias("value"),
        field("_f", 4).alias("m_flag"),
        field("_f", 5).alias("q_flag"),
        field("_f", 6).alias("s_flag"),
        F.coalesce(field("_f", 7), F.lit("")).alias("obs_time"),
        F.col("year").cast("int").alias("year"),
        *keep,
    )


# Kinds of rows in a one-pass load: a typed observation or a quarantined line.
OBSERVATION_KIND = "observation"
QUARANTINE_KIND = "quarantine"


def tag_observation_lines(df: DataFrame) -> DataFrame:
    """Every line exactly once, either as a typed observation row or as a
    quarantined line, in one pass.

    ``df`` has ``line``, ``year``, ``file_name`` and ``delivered_at``.
    Columns: the observation columns (NULL for a quarantined line),
    ``file_name`` and ``delivered_at`` (the row's delivery, for both kinds),
    ``line`` and ``reason`` (NULL for an observation) and ``kind``:
    'observation' or 'quarantine'.  Writing it partitioned by kind stores
    the table and its quarantine without reading the lines twice.
    """
    parsed = _with_obs_parse(df)
    ok = F.col("_reason").isNull()

    def when_ok(c):
        return F.when(ok, c)

    return parsed.select(
        when_ok(field("_f", 0)).alias("station_id"),
        when_ok(field("_f", 1)).alias("dt"),
        when_ok(field("_f", 2)).alias("element"),
        when_ok(F.col("_value")).alias("value"),
        when_ok(field("_f", 4)).alias("m_flag"),
        when_ok(field("_f", 5)).alias("q_flag"),
        when_ok(field("_f", 6)).alias("s_flag"),
        when_ok(F.coalesce(field("_f", 7), F.lit(""))).alias("obs_time"),
        F.col("year").cast("int").alias("year"),
        "file_name",
        "delivered_at",
        F.when(~ok, F.col("line")).alias("line"),
        F.col("_reason").alias("reason"),
        F.when(ok, F.lit(OBSERVATION_KIND)).otherwise(F.lit(QUARANTINE_KIND)).alias("kind"),
    )


def observation_errors(df: DataFrame) -> DataFrame:
    """Lines that do not parse as observations: input columns plus ``reason``."""
    return (_with_obs_parse(df).where(F.col("_reason").isNotNull())
            .select(*df.columns, F.col("_reason").alias("reason")))


# ---------------------------------------------------------------- measurements

def _with_measurement_parse(df: DataFrame) -> DataFrame:
    return (df.withColumn("_f", split_fields("line"))
              .withColumn("_date", strict_long(field("_f", 1)))
              .withColumn("_reason",
                          F.when(F.size("_f") < MEASUREMENT_MIN_FIELDS, F.lit(TOO_FEW_FIELDS))
                           .when(F.col("_date").isNull(), F.lit(BAD_DATE))))


def parse_measurement_rows(df: DataFrame, strict: bool = False) -> DataFrame:
    """The example job's load step: (station, date, measurement, value).

    A line loads when it has at least four comma-separated fields and the
    second is an integer date.  Station, measurement and value stay exact
    text; the value is not interpreted here.
    """
    parsed = _keep_or_fail(_with_measurement_parse(df), F.col("_reason").isNull(), strict,
                           "line does not load as a measurement")
    return parsed.select(
        field("_f", 0).alias("station"),
        F.col("_date").alias("date"),
        field("_f", 2).alias("measurement"),
        field("_f", 3).alias("value"),
    )


def measurement_errors(df: DataFrame) -> DataFrame:
    """Lines the measurement loader drops, with ``reason``."""
    return (_with_measurement_parse(df).where(F.col("_reason").isNotNull())
            .select(*df.columns, F.col("_reason").alias("reason")))


# ---------------------------------------------------------------- key counts

def _with_key_count_parse(df: DataFrame) -> DataFrame:
    parts = F.split(strip_whitespace("line"), "\t", 2)
    return (df.withColumn("_p", parts)
              .withColumn("_count", strict_long(F.get("_p", 1)))
              .withColumn("_reason",
                          F.when(F.size("_p") < 2, F.lit(NO_TAB))
                           .when(F.col("_count").isNull(), F.lit(BAD_COUNT))))


def parse_key_counts(df: DataFrame) -> DataFrame:
    """(key, count) from ``key<TAB>count`` lines, dropping malformed lines.

    The line is stripped of outer Unicode white space and split at the first
    tab.  The key is the exact, case-sensitive text before it; the rest must
    be a signed 64-bit integer (outer white space allowed).
    """
    return (_with_key_count_parse(df).where(F.col("_reason").isNull())
            .select(F.get("_p", 0).alias("key"), F.col("_count").alias("count")))


def key_count_errors(df: DataFrame) -> DataFrame:
    """Key-count lines that are dropped, as (line, reason)."""
    return (_with_key_count_parse(df).where(F.col("_reason").isNotNull())
            .select("line", F.col("_reason").alias("reason")))


# ---------------------------------------------------------------- SQL forms
# The same queries as SQL over an ``obs_lines`` view, used to cross-check the parsers.

def parsed_lines_sql(source: str) -> str:
    """The lines of ``source`` with their fields; those that parse have seven and a value."""
    return f"""
SELECT *, f[1] AS station_id, f[2] AS dt, f[3] AS element,
       TRY_CAST(regexp_extract(f[4], '{INTEGER_RE}', 1) AS BIGINT) AS value,
       f[5] AS m_flag, f[6] AS q_flag, f[7] AS s_flag, coalesce(f[8], '') AS obs_time,
       len(f) AS n_fields
FROM (SELECT *, string_split(line, ',') AS f FROM ({source}))
"""


OBS_COLUMNS_SQL = "station_id, dt, element, value, m_flag, q_flag, s_flag, obs_time, year"

MALFORMED_OBS_LINES_SQL = f"""
SELECT file_name, delivered_at, line,
       CASE WHEN n_fields < 7 THEN 'too_few_fields' ELSE 'bad_value' END AS reason
FROM ({parsed_lines_sql("SELECT * FROM obs_lines")})
WHERE n_fields < 7 OR value IS NULL
"""

PARSED_CURRENT_OBSERVATIONS_SQL = f"""
SELECT {OBS_COLUMNS_SQL}
FROM ({parsed_lines_sql(CURRENT_LINES_SQL)})
WHERE n_fields >= 7 AND value IS NOT NULL
"""

PARSED_CURRENT_OBSERVATIONS_WITH_DELIVERY_SQL = f"""
SELECT {OBS_COLUMNS_SQL}, delivered_at
FROM ({parsed_lines_sql(ALL_CURRENT_LINES_SQL)})
WHERE n_fields >= 7 AND value IS NOT NULL
"""

PARSED_ALL_DELIVERIES_SQL = f"""
SELECT {OBS_COLUMNS_SQL}, delivered_at
FROM ({parsed_lines_sql(
    "SELECT *, CAST(regexp_extract(file_name, '" + YEAR_FILE_RE + "', 1) AS INTEGER) AS year "
    "FROM obs_lines")})
WHERE n_fields >= 7 AND value IS NOT NULL
"""

MEASUREMENT_ROWS_SQL = f"""
SELECT station, date, measurement, value FROM (
  SELECT f[1] AS station,
         TRY_CAST(regexp_extract(f[2], '{INTEGER_RE}', 1) AS BIGINT) AS date,
         f[3] AS measurement, f[4] AS value, len(f) AS n_fields
  FROM (SELECT string_split(line, ',') AS f FROM ({ALL_CURRENT_LINES_SQL})))
WHERE n_fields >= 4 AND date IS NOT NULL
"""
