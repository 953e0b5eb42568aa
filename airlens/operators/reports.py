"""The three daily reports and their parts.

Report 1 (``stations_average_value``) is every station series row of the
catalog snapshot, once per run date, with that series' mean reading of the
day.  Report 2 averages those means per label city and pollutant; report 3
counts stations per geocoded county, city and state.

The station catalog has no date, so its rows are the same for every run
date.  Work that depends on the stations only (deduplication, counting) is
done once on the snapshot and then stamped with every run date, instead of
repeating it per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions import integer_id
from airlens.operators.common import explode_days
from airlens.schemas import STATION_AVERAGE_COLUMNS


def join_station_series(station_days: DataFrame, daily_average: DataFrame) -> DataFrame:
    """Left join of station rows to series means on (ds, integer series id).

    A station series without a mean gets NULL; means of series no station
    lists are not reported.  Both sides grow with series x days, so this is a
    shuffle join on (ds, id); the means already arrive hash-partitioned on
    those keys from their aggregation.
    """
    left = station_days.withColumn("_sid", integer_id("timeseries_id"))
    right = daily_average.select(
        "ds", F.col("timeseriesdata_id").alias("_sid"), "average_value"
    ).where(F.col("_sid").isNotNull())
    return left.join(right, on=["ds", "_sid"], how="left").select(*STATION_AVERAGE_COLUMNS)


def stamp_station_series(stations: DataFrame, daily_average: DataFrame, snapshot: tuple[str, ...] = ()) -> DataFrame:
    """Station rows once for each run date in their array ``_days``, with the series' mean of that date.

    Rows meet their series' means, one for each date, before they are stamped with the dates, so these
    wide rows are shuffled once and not once for every date.  ``snapshot`` names columns that tell catalogs
    apart; a mean has those of the catalog that its date is reported with.
    """
    mean = F.struct("ds", "average_value")
    means = daily_average.where(F.col("timeseriesdata_id").isNotNull()) \
        .groupBy(*snapshot, F.col("timeseriesdata_id").alias("_sid")).agg(F.collect_list(mean).alias("_known"))
    known = F.coalesce("_known", F.array().cast("array<struct<ds:string,average_value:double>>"))
    missing = F.transform(F.array_except("_days", known["ds"]), lambda d: F.struct(d.alias("ds"), F.lit(None).cast("double").alias("average_value")))
    return stations.withColumn("_sid", integer_id("timeseries_id")).join(means, [*snapshot, "_sid"], "left") \
        .select("*", F.inline(F.concat(known, missing))).select(*STATION_AVERAGE_COLUMNS)


def stations_average_value(clean_stations: DataFrame, daily_average: DataFrame,
                           days: list[str]) -> DataFrame:
    """Report 1: every station series row per run date with its daily mean."""
    every = F.array(*[F.lit(d) for d in days]).cast("array<string>")
    return stamp_station_series(clean_stations.drop("ds").withColumn("_days", every), daily_average.where(F.col("ds").isin(days)))


def pollution_per_city_and_category(report: DataFrame) -> DataFrame:
    """Report 2: unweighted mean of the series means per label city, category and day."""
    return report.groupBy("station_native_city", "station_category_id", "ds").agg(
        F.avg("average_value").alias("city_average_value")
    )


def pollution_per_geocoded_city(report: DataFrame) -> DataFrame:
    """Report 2 grouped by the geocoded county, city and state instead of the label city."""
    return report.groupBy(
        "station_geopy_county", "station_geopy_city", "station_geopy_state",
        "station_category_id", "ds",
    ).agg(F.avg("average_value").alias("city_average_value"))


def distinct_station_snapshot(clean_stations: DataFrame) -> DataFrame:
    """One row per station id with the address of one of its rows."""
    return clean_stations.groupBy("station_id").agg(
        F.min(F.struct("station_geopy_county", "station_geopy_city", "station_geopy_state")).alias("_a")
    ).select("station_id", "_a.*")


def distinct_stations(clean_stations: DataFrame, days: list[str]) -> DataFrame:
    """One row per (ds, station id) with its geocoded county, city and state."""
    return explode_days(distinct_station_snapshot(clean_stations), days).select(
        "ds", "station_id", "station_geopy_county", "station_geopy_city", "station_geopy_state"
    )


def stations_per_city(clean_stations: DataFrame, days: list[str]) -> DataFrame:
    """Report 3: distinct stations per geocoded (county, city, state) and run date.

    Counted once on the snapshot, then stamped with every run date.
    """
    counts = distinct_station_snapshot(clean_stations).groupBy(
        "station_geopy_county", "station_geopy_city", "station_geopy_state"
    ).agg(F.count("station_id").alias("number_of_stations"))
    return explode_days(counts, days).select(
        "station_geopy_county", "station_geopy_city", "station_geopy_state", "ds", "number_of_stations"
    )


def distinct_stations_by_day(report: DataFrame) -> DataFrame:
    """One row per (ds, station id) of report rows, with one row's address."""
    return report.groupBy("ds", "station_id").agg(
        F.min(F.struct("station_geopy_county", "station_geopy_city", "station_geopy_state")).alias("_a")
    ).select("ds", "station_id", "_a.*")


def count_stations_per_city(distinct: DataFrame) -> DataFrame:
    """Report 3 from per-day distinct stations, for inputs that differ per day."""
    return distinct.groupBy(
        "station_geopy_county", "station_geopy_city", "station_geopy_state", "ds"
    ).agg(F.countDistinct("station_id").alias("number_of_stations"))


def sort_cities_by_pollution(city_pollution: DataFrame) -> DataFrame:
    """All of report 2, highest mean first, NULL means last."""
    return city_pollution.orderBy(
        F.desc_nulls_last("city_average_value"),
        F.asc("ds"), F.asc("station_category_id"), F.asc("station_native_city"),
    )


def sort_cities_by_station_count(per_city: DataFrame) -> DataFrame:
    """All of report 3, highest station count first."""
    return per_city.orderBy(
        F.desc("number_of_stations"), F.asc("ds"),
        F.asc("station_geopy_state"), F.asc("station_geopy_county"), F.asc("station_geopy_city"),
    )
