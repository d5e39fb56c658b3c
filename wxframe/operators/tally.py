"""The reduce job: sum signed integer counts per key over key<TAB>count lines.

Input order does not matter -- the sum is a hash aggregate with map-side
combining, so a key holding a large share of the lines is summed inside
each map task first.  Malformed lines are dropped and can be listed with
``bad_tally_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.functions.text import INTEGER_RE, OUTER_WHITESPACE_RE
from wxframe.sources.parsing import key_count_errors, parse_key_counts


def sum_by_key(key_counts: DataFrame) -> DataFrame:
    """(key, total) from (key, count) rows; keys are exact, case-sensitive.

    Sums are decimal on the way, so partial sums beyond 64 bits do no harm; a
    final total beyond 64 bits is null.
    """
    total = F.sum(F.col("count").cast("decimal(38,0)")).try_cast("bigint")
    return key_counts.groupBy("key").agg(total.alias("total"))


def key_count_totals(lines: DataFrame) -> DataFrame:
    """Parse key-count lines and sum per key."""
    return sum_by_key(parse_key_counts(lines))


def bad_tally_lines(lines: DataFrame) -> DataFrame:
    """Quarantine of dropped key-count lines: (line, reason)."""
    return key_count_errors(lines)


# ---------------------------------------------------------------- SQL forms
# The same queries as SQL over a ``tally_lines`` view, used to cross-check the operators.

KEY_COUNT_PARTS_SQL = f"""
SELECT line,
       CASE WHEN strpos(t, chr(9)) > 0 THEN substr(t, 1, strpos(t, chr(9)) - 1) END AS key,
       CASE WHEN strpos(t, chr(9)) > 0
            THEN TRY_CAST(regexp_extract(substr(t, strpos(t, chr(9)) + 1),
                                         '{INTEGER_RE}', 1) AS BIGINT) END AS count
FROM (SELECT line, regexp_replace(line, '{OUTER_WHITESPACE_RE}', '', 'g') AS t
      FROM tally_lines)
"""

KEY_COUNT_TOTALS_SQL = f"""
SELECT key, CAST(sum(count) AS BIGINT) AS total
FROM ({KEY_COUNT_PARTS_SQL}) WHERE key IS NOT NULL AND count IS NOT NULL
GROUP BY key
"""

BAD_TALLY_LINES_SQL = f"""
SELECT line, CASE WHEN key IS NULL THEN 'no_tab' ELSE 'bad_count' END AS reason
FROM ({KEY_COUNT_PARTS_SQL}) WHERE key IS NULL OR count IS NULL
"""
