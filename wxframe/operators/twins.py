"""Stations that are listed under two codes, found by the readings they share.

Twins count double in means and rankings.  Two stations are twins when at least
half of all their readings, each a date, element and value, are the same.

Comparing all pairs of stations is out of the question, and so is pairing the
stations of every reading, as many report the same temperature on one day.
Instead, all readings are put in many random orders, and a station's signature is
the first of its readings in each.  Only stations whose signatures partly agree are
compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.operators.filters import dated_temperatures

READING = ["station_id", "day", "element", "value"]
ORDERS = 96
ORDERS_IN_KEY = 2
#: Twins share the first reading of half of the orders on average; fewer than this
#: many of 96 happens once in a hundred million times.
LEAST_EQUAL = 20


def candidate_pairs(readings: DataFrame) -> DataFrame:
    """Pairs (station_id, twin_id) that may share half of their readings.

    Under a random order of all readings, two stations have the same first one
    with a probability equal to the share of readings that they have in common.
    Keys join two orders each, and stations meet that agree in a key: at a share of
    one half, all 48 keys miss a pair once in a million times.
    """
    first = [F.min(F.xxhash64(F.lit(k), "day", "element", "value")) for k in range(ORDERS)]
    signatures = readings.groupBy("station_id").agg(F.array(*first).alias("first"))
    keys = F.array(*[F.struct(F.lit(k).alias("part"), F.xxhash64(F.slice("first", k + 1, ORDERS_IN_KEY))
                              .alias("key")) for k in range(0, ORDERS, ORDERS_IN_KEY)])
    signed = signatures.select("station_id", F.inline(keys))
    twin = lambda df: df.withColumnRenamed("station_id", "twin_id")
    met = (signed.join(twin(signed), ["part", "key"]).where(F.col("station_id") < F.col("twin_id"))
           .select("station_id", "twin_id").distinct())
    equal = F.size(F.filter(F.arrays_zip("first", "twin_first"), lambda x: x["first"] == x["twin_first"]))
    return (met.join(signatures, "station_id")
            .join(twin(signatures).withColumnRenamed("first", "twin_first"), "twin_id")
            .where(equal >= LEAST_EQUAL).select("station_id", "twin_id"))


def twin_stations(obs: DataFrame, min_shared: int = 20, min_share: float = 0.5) -> DataFrame:
    """(station_id, twin_id, n_shared, share) of the stations that are twins.

    ``share`` is the part of the distinct readings of both that they have in
    common.  The smaller code comes first.
    """
    readings = dated_temperatures(obs).select(*READING).distinct()
    sizes = readings.groupBy("station_id").agg(F.count(F.lit(1)).alias("size"))
    pairs = candidate_pairs(readings)
    own = pairs.join(readings, "station_id")
    other = readings.withColumnRenamed("station_id", "twin_id")
    shared = (own.join(other, ["twin_id", "day", "element", "value"])
              .groupBy("station_id", "twin_id").agg(F.count(F.lit(1)).alias("n_shared")))
    both = (shared.join(sizes, "station_id")
            .join(sizes.select(F.col("station_id").alias("twin_id"), F.col("size").alias("twin_size")), "twin_id"))
    share = F.col("n_shared") / (F.col("size") + F.col("twin_size") - F.col("n_shared"))
    return (both.select("station_id", "twin_id", "n_shared", share.alias("share"))
            .where((F.col("n_shared") >= min_shared) & (F.col("share") >= min_share)))


#: The same by comparing all pairs; ``rows`` is a query for dated valid temperatures.
TWIN_STATIONS_SQL_FORM = """
WITH readings AS (SELECT DISTINCT station_id, day, element, value FROM ({rows})),
sizes AS (SELECT station_id, count(*) AS size FROM readings GROUP BY station_id),
shared AS (
  SELECT a.station_id, b.station_id AS twin_id, count(*) AS n_shared
  FROM readings a JOIN readings b USING (day, element, value)
  WHERE a.station_id < b.station_id GROUP BY ALL HAVING count(*) >= 20)
SELECT s.station_id, twin_id, n_shared, n_shared / (x.size + y.size - n_shared) AS share
FROM shared s JOIN sizes x ON x.station_id = s.station_id JOIN sizes y ON y.station_id = twin_id
WHERE 2 * n_shared >= x.size + y.size - n_shared
"""
