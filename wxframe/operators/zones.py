"""Climate zones: stations grouped by their yearly course of temperatures."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.operators.filters import dated_temperatures
from wxframe.schema import TEMPERATURE_ELEMENTS

STARTS = 4


def station_profiles(obs: DataFrame) -> DataFrame:
    """(station_id, profile) of the stations with readings of both elements in
    every calendar month: 24 means over all years, TMAX first."""
    means = [F.avg(F.when((F.col("element") == element) & (F.month("day") == month), F.col("value")))
             for element in TEMPERATURE_ELEMENTS for month in range(1, 13)]
    profiles = dated_temperatures(obs).groupBy("station_id").agg(F.array(*means).alias("profile"))
    return profiles.where(~F.exists("profile", lambda mean: mean.isNull()))


def climate_zones(obs: DataFrame, zones: int = 5, starts: int = STARTS) -> DataFrame:
    """(station_id, zone): stations of one zone, 1 to ``zones``, have similar profiles.

    Zones are clusters around their average profile.  Clustering begins from
    several starts, and the closest grouping is kept.  With no more stations than
    zones, each has its own.
    """
    profiles = station_profiles(obs).withColumn("features", array_to_vector("profile")).persist()
    try:
        if profiles.count() <= zones:
            number = F.row_number().over(Window.orderBy("station_id"))  # a handful of rows
            return profiles.sparkSession.createDataFrame(
                profiles.select("station_id", number).collect(), "station_id string, zone int")
        models = [KMeans(k=zones, maxIter=200, tol=1e-6, seed=seed, predictionCol="cluster").fit(profiles)
                  for seed in range(starts)]
    finally:
        profiles.unpersist()
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(profiles).select("station_id", (F.col("cluster") + 1).alias("zone"))
