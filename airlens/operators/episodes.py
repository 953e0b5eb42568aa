"""Pollution episodes: days over the limit that are joined in space and time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions import EARTH_RADIUS_KM, haversine_km
from airlens.operators.colocation import station_points
from airlens.operators.components import connected_components
from airlens.operators.geocode import place_cells, search_cells

EPISODE_KM = 25.0


def _cell_deg(radius_km: float) -> float:
    """Side of grid cells, in degrees, whose points are all within ``radius_km`` of each other."""
    side = math.degrees(radius_km / EARTH_RADIUS_KM) / math.sqrt(2) * 0.999
    return 360 / math.ceil(360 / side)


def pollution_episodes(report: DataFrame, stations: DataFrame, limits: dict[str, float],
                       radius_km: float = EPISODE_KM) -> DataFrame:
    """One row for every episode, with its first and last date, extent and peak.

    ``report`` has a daily ``average_value`` for stations and categories.  Days over a category's limit belong
    together if their stations are at most ``radius_km`` apart and their dates are the same or follow
    each other; episodes are the connected components.  Stations without a position are left
    out.

    Stations in one grid cell are near each other and so are one node a day, however many they are.  Pairs of
    stations are compared for neighbouring cells only, and what is kept of them is whether the cells are linked.
    """
    limit = F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(float(v)))])
    over = report.where(F.col("station_category_id").isin(list(limits))) \
        .where(F.col("average_value") > limit[F.col("station_category_id")]) \
        .groupBy("station_id", "station_category_id", "ds").agg(F.max("average_value").alias("value"))
    keys, cell = ["station_category_id", "day", "_band", "_col"], _cell_deg(radius_km)
    # Kept, since the links and the report both read it.
    placed = place_cells(over.join(station_points(stations), "station_id"), cell) \
        .withColumn("day", F.unix_date(F.col("ds").cast("date"))).withColumn("node", F.struct(*keys)).checkpoint()

    spots = placed.select("node", *keys, "lon", "lat").distinct()
    nodes = placed.select("node", *keys).distinct()
    next_day = nodes.withColumn("day", F.col("day") + 1).withColumnRenamed("node", "a").join(nodes, keys).select("a", F.col("node").alias("b"))
    reached = search_cells(spots.withColumnRenamed("node", "a"), radius_km, cell_deg=cell) \
        .where((F.col("_band") != F.col("a._band")) | (F.col("_col") != F.col("a._col"))) \
        .withColumn("day", F.explode(F.array(F.col("day"), F.col("day") + 1)))
    others = spots.select(F.col("node").alias("b"), *keys, F.col("lon").alias("lon2"), F.col("lat").alias("lat2"))
    near = reached.join(others, keys).where(haversine_km("lon", "lat", "lon2", "lat2") <= radius_km).select("a", "b")
    links = next_day.unionByName(near).distinct().checkpoint()
    labels = connected_components(links)

    # Long episodes have few stations, but many days: those of a station are added up first.
    of_station = placed.join(labels, "node", "left").withColumn("episode", F.coalesce("label", "node")) \
        .groupBy("episode", "station_id").agg(
            F.min(F.struct("ds", "station_id")).alias("first"), F.max("ds").alias("last_ds"),
            F.count(F.lit(1)).alias("days"), F.max("value").alias("peak"))
    return of_station.groupBy("episode").agg(
        F.min("first").alias("first"), F.max("last_ds").alias("last_ds"), F.count(F.lit(1)).alias("stations"),
        F.sum("days").alias("station_days"), F.max("peak").alias("peak_value")).select(
        "episode.station_category_id", F.col("first.ds").alias("first_ds"), F.col("first.station_id").alias("first_station_id"),
        "last_ds", "stations", "station_days", "peak_value")
