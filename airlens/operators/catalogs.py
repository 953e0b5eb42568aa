"""Category, series and station catalogs: flattening and cleaning.

The catalogs carry no date; a clean table stamps them with the run date ``ds``
it is produced for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.functions import (
    city_from_label,
    coordinate_item,
    decimal_text_to_float,
    integer_id,
)
from airlens.schemas import CLEAN_STATION_COLUMNS, FACETS


def _facet_name(facet: str) -> str:
    # The 'service' facet is published under the plural column name.
    return "services" if facet == "service" else facet


def facet_columns(facets: Column, prefix: str) -> list[Column]:
    """id and label of every facet of a series entry; a missing facet gives NULLs."""
    cols = []
    for facet in FACETS:
        entry = F.try_element_at(facets, F.lit(facet))
        name = _facet_name(facet)
        cols.append(entry["id"].alias(f"{prefix}_{name}_id"))
        cols.append(entry["label"].alias(f"{prefix}_{name}_label"))
    return cols


def run_date_column(df: DataFrame, ds: str | None) -> Column:
    """The run date to stamp: ``ds`` when given, else the input's own ``ds`` column
    (catalogs landed per run date), else NULL."""
    if ds is not None:
        return F.lit(ds).cast("string")
    if "ds" in df.columns:
        return F.col("ds").cast("string")
    return F.lit(None).cast("string")


def clean_categories(categories: DataFrame, ds: str | None) -> DataFrame:
    """Category catalog renamed and stamped with the run date, values unchanged."""
    return categories.select(
        F.col("id").alias("category_id"), F.col("label"), run_date_column(categories, ds).alias("ds")
    )


def flatten_series(series: DataFrame) -> DataFrame:
    """Series catalog flattened to nine columns, values exactly as landed."""
    coords = F.col("station.geometry.coordinates")
    return series.select(
        F.col("id").alias("timeseries_id"),
        F.col("label").alias("timeseries_label"),
        F.col("uom").alias("timeseries_uom"),
        F.col("station.properties.id").alias("timeseries_station_id"),
        F.col("station.properties.label").alias("timeseries_station_label"),
        F.col("station.type").alias("timeseries_station_type"),
        F.get(coords, 0).alias("station_coordinates_x"),
        F.get(coords, 1).alias("station_coordinates_y"),
        F.col("station.geometry.type").alias("station_coordinates_type"),
    )


def series_coordinates(series: DataFrame) -> DataFrame:
    """Series id and its station's text coordinates read leniently as floats."""
    coords = F.col("station.geometry.coordinates")
    return series.select(
        F.col("id").alias("timeseries_id_text"),
        integer_id("id").alias("timeseries_id"),
        *[decimal_text_to_float(F.get(coords, i)).alias(n) for i, n in enumerate("xyz")],
    )


def clean_series(series: DataFrame, ds: str | None) -> DataFrame:
    """Series catalog flattened and typed into eleven columns for run date ``ds``."""
    coords = F.col("station.geometry.coordinates")
    return series.select(
        integer_id("id").alias("timeseries_id"),
        F.col("label").alias("timeseries_label"),
        F.col("uom").alias("timeseries_uom"),
        F.col("station.properties.id").alias("timeseries_station_id"),
        F.col("station.properties.label").alias("timeseries_station_label"),
        F.col("station.type").alias("timeseries_station_type"),
        *[decimal_text_to_float(F.get(coords, i)).alias(f"timeseries_station_coordinates_{n}")
          for i, n in enumerate("xyz")],
        F.col("station.geometry.type").alias("timeseries_station_coordinates_type"),
        run_date_column(series, ds).alias("ds"),
    )


def city_labels(stations: DataFrame) -> DataFrame:
    """Station id, label and the city taken out of the label."""
    return stations.select(
        F.col("properties.id").alias("station_id"),
        F.col("properties.label").alias("station_label"),
        city_from_label("properties.label").alias("station_native_city"),
    )


def flatten_stations(stations: DataFrame) -> DataFrame:
    """One row per (station, series) entry with facet columns; no geocoding or date.

    NULL and empty series maps give no rows; coordinates are kept as landed.
    """
    coords = F.col("geometry.coordinates")
    exploded = stations.select(
        F.col("properties.id").alias("station_id"),
        F.col("properties.label").alias("station_label"),
        F.col("type").alias("station_type"),
        F.get(coords, 0).alias("coordinates_x"),
        F.get(coords, 1).alias("coordinates_y"),
        F.col("geometry.type").alias("coordinates_type"),
        F.explode("properties.timeseries").alias("timeseries_id", "facets"),
    )
    return exploded.select(
        "station_id", "station_label", "station_type", "timeseries_id",
        *facet_columns(F.col("facets"), "timeseries"),
        "coordinates_x", "coordinates_y", "coordinates_type",
    )


def station_positions(stations: DataFrame) -> DataFrame:
    """Catalog rows with typed position columns ``lon``, ``lat``, ``z`` (NaN as NULL)."""
    coords = F.col("geometry.coordinates")
    return stations.select(
        "*",
        coordinate_item(coords, 0).alias("lon"),
        coordinate_item(coords, 1).alias("lat"),
        coordinate_item(coords, 2).alias("z"),
    )


def clean_stations(stations: DataFrame, places: DataFrame, ds: str | None) -> DataFrame:
    """Geocoded station catalog: one 30-column row per (station, series) entry.

    Geocoding runs once per distinct position and once per distinct
    (city, country) pair, against the ``places`` gazetteer, before the series
    maps are exploded; it never adds or drops a station row.  With
    ``ds=None`` the input's own ``ds`` column is kept (catalogs landed per run
    date), or the run date is left NULL for callers that stamp many dates.
    """
    from airlens.operators.geocode import forward_geocode, reverse_geocode

    base = station_positions(stations).select(
        F.col("properties.id").alias("station_id"),
        F.col("properties.label").alias("station_label"),
        city_from_label("properties.label").alias("station_native_city"),
        F.col("geometry.type").alias("station_coordinates_type"),
        F.col("type").alias("station_type"),
        "lon", "lat", "z",
        F.col("properties.timeseries").alias("series"),
        run_date_column(stations, ds).alias("_ds"),
    )
    positions = base.select("lon", "lat").where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    address = reverse_geocode(positions, places).select(
        "lon", "lat",
        *[F.col(p).alias(f"station_geopy_{p}")
          for p in ("postal_code", "county", "city", "state", "region", "country")],
    )
    located = base.join(address, on=["lon", "lat"], how="left")
    pairs = located.select("station_native_city", "station_geopy_country")
    city_pos = forward_geocode(pairs, places).select(
        "station_native_city", "station_geopy_country",
        F.col("lon").alias("station_native_city_lon"),
        F.col("lat").alias("station_native_city_lat"),
    )
    enriched = located.join(
        city_pos, on=["station_native_city", "station_geopy_country"], how="left"
    )
    exploded = enriched.select(
        "*", F.explode("series").alias("timeseries_id", "facets")
    )
    out = exploded.select(
        "*",
        *facet_columns(F.col("facets"), "station"),
        F.col("lon").alias("station_coordinates_lon"),
        F.col("lat").alias("station_coordinates_lat"),
        F.col("z").alias("station_coordinates_z"),
        F.col("_ds").alias("ds"),
    )
    return out.select(*CLEAN_STATION_COLUMNS)
