"""Geocoding against a gazetteer of places, as Spark joins.

Reverse geocoding finds the nearest place within a radius of a position.
Both sides are keyed by grid cells of 0.1 degree; a position is expanded to
every cell its search circle can touch (wider in longitude towards the
poles, wrapping at the antimeridian), so the candidate search is an equi-join
that shuffles by cell instead of comparing every position with every place.
Forward geocoding looks a city name up by name and country.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions import EARTH_RADIUS_KM, haversine_km

ADDRESS_PARTS = ("postal_code", "county", "city", "state", "region", "country")

# Search radius of the reverse geocoder, in km.
SEARCH_RADIUS_KM = 10.0

CELL_DEG = 0.1
LON_CELLS = int(round(360 / CELL_DEG))


def _band(lat, cell_deg: float = CELL_DEG):
    return F.floor((lat + F.lit(90.0)) / F.lit(cell_deg)).cast("int")


def _column(lon, cell_deg: float = CELL_DEG):
    cells = int(round(360 / cell_deg))
    return F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(cell_deg)).cast("int"), F.lit(cells))


def place_cells(places: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """Each place with the grid cell holding it."""
    return places.withColumn("_band", _band(F.col("lat").cast("double"), cell_deg)) \
        .withColumn("_col", _column(F.col("lon").cast("double"), cell_deg))


def search_cells(points: DataFrame, radius_km: float, lon: str = "lon", lat: str = "lat",
                 cell_deg: float = CELL_DEG) -> DataFrame:
    """Each point once per grid cell its search circle can reach.

    Latitude reach is the radius as an angle.  Longitude reach follows from the
    haversine formula at the largest absolute latitude inside the reach:
    |dlon| <= 2 asin(sin(r / 2R) / cos(phi_max)); when that bound reaches the
    whole circle, every longitude cell is used.
    """
    lon_cells = int(round(360 / cell_deg))
    ang = radius_km / EARTH_RADIUS_KM
    dlat = math.degrees(ang) * 1.000001 + 1e-9
    la = F.col(lat).cast("double")
    lo = F.col(lon).cast("double")
    phi_max = F.least(F.lit(90.0), F.greatest(F.abs(la - dlat), F.abs(la + dlat)))
    cos_max = F.cos(F.radians(phi_max))
    ratio = F.lit(math.sin(ang / 2)) / cos_max
    dlon = F.when(ratio < 1.0, F.degrees(F.asin(ratio)) * 2 * 1.000001 + 1e-9)
    first_col = F.floor((lo - dlon + 180.0) / cell_deg).cast("int")
    last_col = F.floor((lo + dlon + 180.0) / cell_deg).cast("int")
    whole = dlon.isNull() | (last_col - first_col + 1 >= lon_cells)
    cols = F.when(whole, F.sequence(F.lit(0), F.lit(lon_cells - 1))).otherwise(
        F.transform(F.sequence(first_col, last_col), lambda c: F.pmod(c, F.lit(lon_cells)))
    )
    bands = F.sequence(_band(la - dlat, cell_deg), _band(la + dlat, cell_deg))
    return (
        points.withColumn("_band", F.explode(bands))
        .withColumn("_col", F.explode(cols))
    )


def reverse_geocode(positions: DataFrame, places: DataFrame,
                    radius_km: float = SEARCH_RADIUS_KM) -> DataFrame:
    """Address of each distinct (lon, lat): the nearest place within ``radius_km``.

    Distance is great-circle on a sphere, in double; equal distances go to the
    least place_id.  Positions without a place in range get NULL for the
    place id and all six address parts.
    """
    pos = positions.select("lon", "lat").where(
        F.col("lon").isNotNull() & F.col("lat").isNotNull()
        & ~F.isnan("lon") & ~F.isnan("lat")
    ).distinct()
    cand = search_cells(pos, radius_km)
    pl = place_cells(places).select(
        "_band", "_col", "place_id",
        F.col("lon").alias("_plon"), F.col("lat").alias("_plat"), *ADDRESS_PARTS,
    )
    dist = haversine_km("lon", "lat", "_plon", "_plat")
    near = (
        cand.join(pl, on=["_band", "_col"], how="inner")
        .withColumn("_dist", dist)
        .where(F.col("_dist") <= radius_km)
        .groupBy("lon", "lat")
        .agg(F.min(F.struct("_dist", "place_id", *ADDRESS_PARTS)).alias("_best"))
        .select("lon", "lat", "_best.place_id", *[f"_best.{p}" for p in ADDRESS_PARTS])
    )
    return pos.join(near, on=["lon", "lat"], how="left")


def _name_key(c):
    return F.lower(F.trim(c))


def forward_geocode(pairs: DataFrame, places: DataFrame) -> DataFrame:
    """Position of each distinct (station_native_city, station_geopy_country).

    A place matches when its country equals the country and its name equals
    the city, both trimmed and lower-cased; the least place_id wins.  The
    gazetteer is reduced to one row per (name, country) before the join.
    """
    p = pairs.where(
        F.col("station_native_city").isNotNull() & F.col("station_geopy_country").isNotNull()
    ).select("station_native_city", "station_geopy_country").distinct()
    by_name = (
        places.select(
            _name_key(F.col("name")).alias("_key"), F.col("country").alias("_country"),
            "place_id", "lon", "lat",
        )
        .groupBy("_key", "_country")
        .agg(F.min(F.struct("place_id", "lon", "lat")).alias("_p"))
    )
    keyed = p.withColumn(
        "_key", F.when(_name_key(F.col("station_native_city")) != "", _name_key(F.col("station_native_city")))
    )
    joined = keyed.join(
        by_name,
        (keyed["_key"] == by_name["_key"]) & (keyed["station_geopy_country"] == by_name["_country"]),
        "left",
    )
    return joined.select(
        "station_native_city", "station_geopy_country",
        F.col("_p.place_id").alias("place_id"),
        F.col("_p.lon").cast("float").alias("lon"),
        F.col("_p.lat").cast("float").alias("lat"),
    )
