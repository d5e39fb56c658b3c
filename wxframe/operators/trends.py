"""Long-term changes at single stations: slow trends and sudden breaks.

Both work on monthly means, so a station's series has one number for each month
of its record, however many readings it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.operators.climate import DATED_TEMPERATURES_SQL
from wxframe.operators.filters import dated_temperatures

BREAK_SCHEMA = "station_id string, element string, first_month date, shift double, score double"


def monthly_means(obs: DataFrame) -> DataFrame:
    """Mean valid TMAX and TMIN per station and month of the reading's own date:
    (station_id, element, year, month, mean)."""
    return (dated_temperatures(obs)
            .groupBy("station_id", "element", F.year("day").alias("year"), F.month("day").alias("month"))
            .agg(F.avg("value").alias("mean")))


def station_trends(obs: DataFrame) -> DataFrame:
    """How fast each station warms or cools, and whether that stands out from chance.

    Every two years with means for the same calendar month make a pair.  ``trend``
    is the median slope of the pairs, in tenths of a degree per decade, so single
    odd months don't move it.  ``score`` is the number of rising pairs less that of
    falling ones, and ``z`` puts it in standard deviations of what chance gives.
    Returns (station_id, element, n_pairs, trend, score, z) for stations with a pair.
    """
    # Sorted by year, so each pair is formed once, from its earlier year.
    months = (monthly_means(obs).groupBy("station_id", "element", "month")
              .agg(F.sort_array(F.collect_list(F.struct("year", "mean"))).alias("years")))
    later = lambda first: F.filter("years", lambda y: y["year"] > first["year"])
    slope = lambda a, b: (b["mean"] - a["mean"]) / (b["year"] - a["year"])
    slopes = F.flatten(F.transform("years", lambda a: F.transform(later(a), lambda b: slope(a, b))))
    n = F.size("years").cast("long")
    stations = (months.select("station_id", "element", slopes.alias("slopes"),
                              (n * (n - 1) * (2 * n + 5) / 18).alias("variance"))
                .groupBy("station_id", "element")
                .agg(F.sort_array(F.flatten(F.collect_list("slopes"))).alias("slopes"),
                     F.sum("variance").alias("variance")))
    n_pairs = F.size("slopes")
    middle = lambda k: F.element_at("slopes", F.floor(k).cast("int"))
    count = lambda good: F.size(F.filter("slopes", good)).cast("long")
    return (stations.where(n_pairs > 0)
            .select("station_id", "element", n_pairs.cast("long").alias("n_pairs"),
                    (10 * (middle((n_pairs + 1) / 2) + middle(n_pairs / 2 + 1)) / 2).alias("trend"),
                    (count(lambda s: s > 0) - count(lambda s: s < 0)).alias("score"), "variance")
            .select("station_id", "element", "n_pairs", "trend", "score",
                    ((F.col("score") - F.signum("score")) / F.sqrt("variance")).alias("z")))


def find_breaks(series: np.ndarray, min_months: int = 12, min_score: float = 10.0) -> list[tuple[int, float, float]]:
    """Places where a series jumps to another level: (first number of the new
    level, shift, score), in order.

    The best cut of a stretch is the one after which both sides together vary
    least around their own means.  Its score is the share of the variation that
    goes, times the stretch's length.  Both sides are then searched likewise.
    """
    found, open_parts = [], [(0, len(series))]
    while open_parts:
        first, last = open_parts.pop()
        n = last - first
        if n < 2 * min_months:
            continue
        part = series[first:last] - series[first:last].mean()
        whole = float(part @ part)
        sizes = np.arange(min_months, n - min_months + 1)
        # With the mean at 0, cutting takes away what the two means explain.
        sums = np.cumsum(part)[sizes - 1]
        gain = sums**2 * n / (sizes * (n - sizes))
        # Cuts that differ by rounding only are ties; the earliest counts.
        best = int(np.flatnonzero(gain >= gain.max() * (1 - 1e-12))[0])
        score = n * float(gain[best]) / whole if whole > 1e-9 * n else 0.0
        if score > min_score:
            cut = int(sizes[best])
            found.append((first + cut, float(part[cut:].mean() - part[:cut].mean()), score))
            open_parts += [(first, first + cut), (first + cut, last)]
    return sorted(found)


def station_breaks(obs: DataFrame, min_months: int = 12, min_score: float = 10.0) -> DataFrame:
    """Months in which a station's temperatures jump to another level and stay there.

    The series of a station and element holds its monthly means less their average
    for the calendar month, so the seasons are gone.  Returns one row per break:
    (station_id, element, first_month, shift, score).
    """
    month = F.make_date("year", "month", F.lit(1)).alias("month")
    series = (monthly_means(obs).groupBy("station_id", "element")
              .agg(F.sort_array(F.collect_list(F.struct(month, "mean"))).alias("series"))
              .select("station_id", "element", F.col("series.month").alias("months"),
                      F.col("series.mean").alias("means")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for station, element, months, means in batch.itertuples(index=False):
                calendar = np.array([m.month - 1 for m in months])
                usual = np.bincount(calendar, means, 12) / np.maximum(np.bincount(calendar, minlength=12), 1)
                rows += [(station, element, months[k], shift, score)
                         for k, shift, score in find_breaks(means - usual[calendar], min_months, min_score)]
            yield pd.DataFrame(rows, columns=["station_id", "element", "first_month", "shift", "score"])

    return series.mapInPandas(search, BREAK_SCHEMA)


STATION_TRENDS_SQL = f"""
WITH means AS (
  SELECT station_id, element, year(day) AS y, month(day) AS m, avg(value) AS mean
  FROM ({DATED_TEMPERATURES_SQL}) GROUP BY ALL),
pairs AS (
  SELECT station_id, element, b.mean - a.mean AS rise, (b.mean - a.mean) / (b.y - a.y) AS slope
  FROM means a JOIN means b USING (station_id, element, m) WHERE a.y < b.y),
variances AS (
  SELECT station_id, element, sum(n * (n - 1) * (2 * n + 5) / 18) AS variance
  FROM (SELECT station_id, element, m, count(*) AS n FROM means GROUP BY ALL) GROUP BY ALL),
stations AS (
  SELECT station_id, element, count(*) AS n_pairs, 10 * median(slope) AS trend,
         CAST(sum(sign(rise)) AS BIGINT) AS score
  FROM pairs GROUP BY ALL)
SELECT station_id, element, n_pairs, trend, score, (score - sign(score)) / sqrt(variance) AS z
FROM stations JOIN variances USING (station_id, element)
"""
