"""The three cleaning rules of the observation table as column predicates.

A reading is valid when its value is not a missing-value sentinel, it names
a data source, and its quality flag is blank (passed every check), Z or W.
Blank means either '' or NULL: files store '' and other loaders store NULL,
and both must mean the same thing.  Flag and element codes compare exactly.

Each predicate is written so that it never evaluates to NULL and so that
Spark can push it into a Parquet scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxframe.schema import (
    ACCEPTED_QUALITY_FLAGS,
    MISSING_SENTINELS,
    RULE_FAILED_QUALITY,
    RULE_MISSING_VALUE,
    RULE_NO_SOURCE,
    TEMPERATURE_ELEMENTS,
)


def is_missing(value: str = "value") -> Column:
    """The value is a missing-value sentinel (or absent)."""
    v = F.col(value)
    return v.isNull() | v.isin(*MISSING_SENTINELS)


def has_source(s_flag: str = "s_flag") -> Column:
    """The source flag is not blank."""
    s = F.col(s_flag)
    return s.isNotNull() & (s != "")


def quality_accepted(q_flag: str = "q_flag") -> Column:
    """The quality flag is blank, Z or W (case-sensitive)."""
    q = F.col(q_flag)
    return q.isNull() | q.isin(*ACCEPTED_QUALITY_FLAGS)


def is_valid() -> Column:
    """All three cleaning rules pass."""
    return ~is_missing() & has_source() & quality_accepted()


def is_temperature(element: str = "element") -> Column:
    """The element is exactly TMAX or TMIN."""
    return F.col(element).isin(*TEMPERATURE_ELEMENTS)


def rule_reasons() -> Column:
    """Array of the rules a row fails, in rule order; empty when it is valid."""
    return F.array_compact(F.array(
        F.when(is_missing(), F.lit(RULE_MISSING_VALUE)),
        F.when(~has_source(), F.lit(RULE_NO_SOURCE)),
        F.when(~quality_accepted(), F.lit(RULE_FAILED_QUALITY)),
    ))


# The same rules as SQL text, for queries written in SQL over ``daily_obs``.
VALID_SQL = (
    "value NOT IN (9999, -9999) AND coalesce(s_flag, '') <> '' "
    "AND coalesce(q_flag, '') IN ('', 'Z', 'W')"
)
VALID_TEMPERATURE_SQL = f"{VALID_SQL} AND element IN ('TMAX', 'TMIN')"
