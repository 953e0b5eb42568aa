"""Readers of the landed tables kept as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATEGORIES = "pollutant_categories"
PLACES = "places"
STATIONS = "station_catalog"
SERIES = "series_catalog"
READINGS = "raw_readings"
RESPONSES = "readings_responses"
STATION_SNAPSHOTS = "station_snapshots"
SERIES_SNAPSHOTS = "series_snapshots"

ALL_TABLES = (CATEGORIES, PLACES, STATIONS, SERIES, READINGS, RESPONSES, STATION_SNAPSHOTS, SERIES_SNAPSHOTS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATEGORIES)


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLACES)


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATIONS)


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SERIES)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READINGS)


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RESPONSES)


def station_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATION_SNAPSHOTS)


def series_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SERIES_SNAPSHOTS)
