"""The map job over raw record lines: normalise, profile, check and rewrite.

A record is normalised by stripping outer Unicode white space, upper-casing
(full Unicode case mapping) and splitting on every comma.  A complete record
has exactly eight fields: station, date, element, value, measurement flag,
quality flag, source flag and observation time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.functions.text import (
    OUTER_WHITESPACE_RE,
    comma_count,
    split_fields,
    strip_whitespace,
)

RECORD_FIELDS = 8


def normalized_fields(line: str = "line") -> Column:
    return split_fields(F.upper(strip_whitespace(line)))


def normalized_records(lines: DataFrame) -> DataFrame:
    """(line, fields): each line with its normalised fields."""
    return lines.select("line", normalized_fields().alias("fields"))


def field_count_profile(lines: DataFrame) -> DataFrame:
    """Histogram of field counts: (n_fields, n_lines).

    Stripping and upper-casing never add or remove a comma, so the count is
    one more than the number of commas in the raw line -- no array is built.
    """
    return (lines.groupBy((comma_count("line") + 1).cast("int").alias("n_fields"))
            .agg(F.count(F.lit(1)).alias("n_lines")))


def complete_records(lines: DataFrame, n_fields: int = RECORD_FIELDS) -> DataFrame:
    """Lines with exactly ``n_fields`` normalised fields: (line, fields).

    Normalising never changes the number of commas, so lines are selected
    on the raw comma count first and only the kept ones are normalised.
    """
    return normalized_records(lines.where(comma_count("line") == n_fields - 1))


def record_fields(lines: DataFrame) -> DataFrame:
    """Every field of every complete record as its own row: (line, pos, field)."""
    return (complete_records(lines)
            .select("line", F.posexplode("fields").alias("pos", "field"))
            .withColumn("pos", F.col("pos").cast("int")))


def date_keyed_records(lines: DataFrame) -> DataFrame:
    """Complete records rewritten as 'date,station,element,value,' (record).

    No flag, value or sentinel check is made.
    """
    f = F.col("fields")
    record = F.concat(F.concat_ws(",", f[1], f[0], f[2], f[3]), F.lit(","))
    return complete_records(lines).select(record.alias("record"))


# ---------------------------------------------------------------- SQL forms
# The same queries as SQL over an ``obs_lines`` view, used to cross-check the operators.

NORMALIZED_FIELDS_SQL = (
    f"string_split(upper(regexp_replace(line, '{OUTER_WHITESPACE_RE}', '', 'g')), ',')")

NORMALIZED_RECORDS_SQL = f"SELECT line, {NORMALIZED_FIELDS_SQL} AS fields FROM obs_lines"

FIELD_COUNT_PROFILE_SQL = f"""
SELECT CAST(len({NORMALIZED_FIELDS_SQL}) AS INTEGER) AS n_fields, count(*) AS n_lines
FROM obs_lines GROUP BY 1
"""

COMPLETE_RECORDS_SQL = f"""
SELECT line, fields FROM ({NORMALIZED_RECORDS_SQL}) WHERE len(fields) = 8
"""

RECORD_FIELDS_SQL = f"""
SELECT line, CAST(generate_subscripts(fields, 1) - 1 AS INTEGER) AS pos,
       unnest(fields) AS field
FROM ({COMPLETE_RECORDS_SQL})
"""

DATE_KEYED_RECORDS_SQL = f"""
SELECT fields[2] || ',' || fields[1] || ',' || fields[3] || ',' || fields[4] || ','
       AS record
FROM ({COMPLETE_RECORDS_SQL})
"""
