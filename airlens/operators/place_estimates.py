"""Daily pollution at every place of the gazetteer, from the monitors around it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions import haversine_km, integer_id
from airlens.operators.catalogs import station_positions
from airlens.operators.geocode import place_cells, search_cells

RADIUS_KM = 10.0
#: A monitor nearer than this counts as being this far away.
NEAREST_KM = 0.1


def place_pollution_estimates(places: DataFrame, stations: DataFrame, daily_average: DataFrame,
                              radius_km: float = RADIUS_KM) -> DataFrame:
    """``(place_id, ds, station_category_id, estimated_value, measurements)``.

    The estimate is the mean of the series means within ``radius_km``, weighted by one over the squared
    distance.  A station that is listed twice counts once per category and position.
    ``daily_average`` has ``(ds, timeseriesdata_id, average_value)``.

    Positions meet once, before the dates come in, and all measurements at one position are
    added up before they are spread over the places around it.
    """
    entries = station_positions(stations).where(F.col("lon").isNotNull() & F.col("lat").isNotNull()) \
        .select(F.col("properties.id").alias("station_id"), "lon", "lat", F.explode("properties.timeseries").alias("timeseries_id", "facets"))
    series = entries.select("station_id", "timeseries_id", "lon", "lat", integer_id("timeseries_id").alias("timeseriesdata_id"),
                            F.try_element_at("facets", F.lit("category"))["id"].alias("station_category_id")).distinct()
    measured = series.join(daily_average.where(F.col("average_value").isNotNull()), "timeseriesdata_id") \
        .groupBy("lon", "lat", "ds", "station_category_id").agg(
            F.sum("average_value").alias("total"), F.count(F.lit(1)).alias("n"),
            F.min("average_value").alias("least"), F.max("average_value").alias("greatest"))

    spots = places.select(F.col("lon").alias("place_lon"), F.col("lat").alias("place_lat")).distinct()
    distance = haversine_km("lon", "lat", "place_lon", "place_lat")
    near = search_cells(series.select("lon", "lat").distinct(), radius_km) \
        .join(place_cells(spots.select("*", F.col("place_lon").alias("_x"), F.col("place_lat").alias("_y"))
                          .withColumnsRenamed({"_x": "lon", "_y": "lat"})).drop("lon", "lat"), ["_band", "_col"]) \
        .withColumn("km", distance).where(F.col("km") <= radius_km) \
        .select("lon", "lat", "place_lon", "place_lat", F.pow(F.greatest("km", F.lit(NEAREST_KM)), F.lit(-2.0)).alias("weight"))

    mean = F.sum(F.col("weight") * F.col("total")) / F.sum(F.col("weight") * F.col("n"))
    # Rounding must not lift an estimate over the values it is made of.
    estimates = near.join(measured, ["lon", "lat"]).groupBy("place_lon", "place_lat", "ds", "station_category_id").agg(
        F.least(F.greatest(mean, F.min("least")), F.max("greatest")).alias("estimated_value"), F.sum("n").alias("measurements"))
    # Places that share a position share the estimate.
    return places.select("place_id", F.col("lon").alias("place_lon"), F.col("lat").alias("place_lat")) \
        .join(estimates, ["place_lon", "place_lat"]) \
        .select("place_id", "ds", "station_category_id", "estimated_value", "measurements")
