"""SQL over the observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OBSERVATIONS_VIEW = "observations"

# The yearly average report written in SQL: mean valid TMAX and TMIN per year.
YEARLY_AVERAGE_SQL = """
SELECT year, element, avg(value) AS avg_value
FROM observations
WHERE element IN ('TMIN', 'TMAX')
  AND value NOT IN (9999, -9999)
  AND coalesce(s_flag, '') <> ''
  AND coalesce(q_flag, '') IN ('', 'Z', 'W')
GROUP BY year, element
"""


def query_observations(spark: SparkSession, obs: DataFrame, sql: str,
                       view: str = OBSERVATIONS_VIEW) -> DataFrame:
    """Name ``obs`` as a temporary view and run caller-supplied SQL over it."""
    obs.createOrReplaceTempView(view)
    return spark.sql(sql)
