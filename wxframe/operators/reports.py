"""Published report layouts: yearly means side by side and station rankings
across columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.functions.predicates import VALID_TEMPERATURE_SQL
from wxframe.operators.filters import valid_temperatures
from wxframe.operators.aggregates import station_min_by_year
from wxframe.operators.rankings import (
    COLDEST_STATIONS_BY_YEAR_SQL,
    HOTTEST_STATIONS_BY_YEAR_SQL,
    top_k,
)
from wxframe.schema import TMAX, TMIN

RANK_COLUMNS = ["one", "two", "three", "four", "five"]


def yearly_mean_report(obs: DataFrame) -> DataFrame:
    """One row per year with the mean valid TMAX and TMIN side by side.

    A pivot with fixed columns, written as conditional averages so no extra
    job is needed to discover the pivot values.
    """
    return (valid_temperatures(obs)
            .groupBy("year")
            .agg(F.avg(F.when(F.col("element") == TMAX, F.col("value"))).alias("tmax"),
                 F.avg(F.when(F.col("element") == TMIN, F.col("value"))).alias("tmin")))


def ranking_across_columns(ranked: DataFrame, label) -> DataFrame:
    """Turn (year, rank, station_id, ...) rows into one row per year (and
    ranking) with the station at ranks 1..5 in columns one..five, NULL where
    fewer stations exist.  ``label`` is the ranking's name, a string or a
    column of ``ranked``."""
    label = F.lit(label) if isinstance(label, str) else label
    cols = [F.max(F.when(F.col("rank") == i + 1, F.col("station_id"))).alias(name)
            for i, name in enumerate(RANK_COLUMNS)]
    return (ranked.groupBy("year", label.alias("ranking")).agg(*cols)
            .select("year", "ranking", *RANK_COLUMNS))


def station_ranking_report(obs: DataFrame) -> DataFrame:
    """Per year, the five coldest and the five hottest stations across columns.

    'coldest' ranks by lowest valid TMIN ascending; 'hottest' by each
    station's lowest valid TMAX descending (stations that stay hot all year).
    Both score stations by their lowest valid reading, so one aggregate and
    one window over (year, element) serve both: TMAX scores are ordered
    through their bitwise complement, which reverses the order of 64-bit
    integers without overflow.
    """
    scores = station_min_by_year(obs)
    is_tmin = F.col("element") == TMIN
    order = F.when(is_tmin, F.col("station_temp")).otherwise(F.bitwise_not("station_temp"))
    ranked = top_k(scores, ["year", "element"], [order.asc(), F.col("station_id").asc()],
                   len(RANK_COLUMNS))
    label = F.when(is_tmin, F.lit("coldest")).otherwise(F.lit("hottest"))
    return ranking_across_columns(ranked, label)


# ---------------------------------------------------------------- SQL forms
# The same queries as SQL over a ``daily_obs`` view, used to cross-check the operators.

YEARLY_MEAN_REPORT_SQL = f"""
SELECT year, avg(value) FILTER (WHERE element = 'TMAX') AS tmax,
       avg(value) FILTER (WHERE element = 'TMIN') AS tmin
FROM daily_obs WHERE {VALID_TEMPERATURE_SQL} GROUP BY year
"""


def _across_columns_sql(ranking_sql: str, label: str) -> str:
    return f"""
SELECT year, '{label}' AS ranking,
       max(station_id) FILTER (WHERE rank = 1) AS one,
       max(station_id) FILTER (WHERE rank = 2) AS two,
       max(station_id) FILTER (WHERE rank = 3) AS three,
       max(station_id) FILTER (WHERE rank = 4) AS four,
       max(station_id) FILTER (WHERE rank = 5) AS five
FROM ({ranking_sql}) GROUP BY year
"""


STATION_RANKING_REPORT_SQL = (
    _across_columns_sql(COLDEST_STATIONS_BY_YEAR_SQL, "coldest")
    + "UNION ALL"
    + _across_columns_sql(HOTTEST_STATIONS_BY_YEAR_SQL, "hottest"))
