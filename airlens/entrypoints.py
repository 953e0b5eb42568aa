"""Runnable queries over a folder of landed tables.

Each function takes a ``SparkSession`` and the folder holding the landed
tables (``pollutant_categories``, ``places``, ``station_catalog``,
``series_catalog``, ``raw_readings`` as Parquet) and returns a DataFrame.
They wire the operators together the way the daily jobs do, over every run
date present in the readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators import (
    catalogs,
    colocation,
    episodes,
    forecasts,
    geocode,
    hourly,
    insights,
    place_estimates,
    quality,
    readings,
    reports,
    sensors,
    series_versions,
)
from airlens.plans import dated_catalogs, jobs, responses, updates
from airlens.plans.workspace import new_lake, shared_folder
from airlens.schemas import CITY_POLLUTION, CLEAN_READINGS
from airlens.sinks.files import replace_days
from airlens.sources import tables
from airlens.sources.files import read_clean_day as read_day_partition
from airlens.sources.files import read_days


def _run_date(spark: SparkSession, data_dir: str, ds: str | None) -> str | None:
    return ds if ds is not None else readings.latest_run_date(tables.readings(spark, data_dir))


def station_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean station rows without a run date (the catalog snapshot)."""
    return catalogs.clean_stations(tables.stations(spark, data_dir), tables.places(spark, data_dir), None)


def run_days(spark: SparkSession, data_dir: str) -> list[str]:
    return readings.run_dates(tables.readings(spark, data_dir))


# -- readings ---------------------------------------------------------------

def clean_readings(spark: SparkSession, data_dir: str, landing: str = "latest") -> DataFrame:
    return readings.clean_readings(tables.readings(spark, data_dir), landing)


def series_daily_average(spark: SparkSession, data_dir: str, landing: str = "latest") -> DataFrame:
    return readings.series_daily_average(clean_readings(spark, data_dir, landing))


def filter_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.filter_day_window(tables.readings(spark, data_dir))


def latest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.latest_landing(tables.readings(spark, data_dir))


def flatten_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.flatten_readings(tables.readings(spark, data_dir))


def reading_time_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.reading_time_texts(tables.readings(spark, data_dir))


# -- catalogs ---------------------------------------------------------------

def clean_categories(spark: SparkSession, data_dir: str, ds: str | None = None) -> DataFrame:
    return catalogs.clean_categories(tables.categories(spark, data_dir), _run_date(spark, data_dir, ds))


def clean_series(spark: SparkSession, data_dir: str, ds: str | None = None) -> DataFrame:
    return catalogs.clean_series(tables.series(spark, data_dir), _run_date(spark, data_dir, ds))


def clean_stations(spark: SparkSession, data_dir: str, ds: str | None = None) -> DataFrame:
    return catalogs.clean_stations(
        tables.stations(spark, data_dir), tables.places(spark, data_dir), _run_date(spark, data_dir, ds)
    )


def flatten_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.flatten_series(tables.series(spark, data_dir))


def flatten_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.flatten_stations(tables.stations(spark, data_dir))


def series_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.series_coordinates(tables.series(spark, data_dir))


def city_from_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.city_labels(tables.stations(spark, data_dir))


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    pos = catalogs.station_positions(tables.stations(spark, data_dir)).select("lon", "lat")
    return geocode.reverse_geocode(pos, tables.places(spark, data_dir))


def forward_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = station_snapshot(spark, data_dir).select("station_native_city", "station_geopy_country")
    return geocode.forward_geocode(pairs, tables.places(spark, data_dir))


# -- reports ----------------------------------------------------------------

def stations_average_value(spark: SparkSession, data_dir: str, landing: str = "latest") -> DataFrame:
    return reports.stations_average_value(
        station_snapshot(spark, data_dir), series_daily_average(spark, data_dir, landing),
        run_days(spark, data_dir),
    )


def pollution_per_city_and_category(spark: SparkSession, data_dir: str, landing: str = "latest") -> DataFrame:
    return reports.pollution_per_city_and_category(stations_average_value(spark, data_dir, landing))


def pollution_per_geocoded_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pollution_per_geocoded_city(stations_average_value(spark, data_dir))


def distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_stations(station_snapshot(spark, data_dir), run_days(spark, data_dir))


def stations_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stations_per_city(station_snapshot(spark, data_dir), run_days(spark, data_dir))


def sort_cities_by_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sort_cities_by_pollution(pollution_per_city_and_category(spark, data_dir))


def sort_cities_by_station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sort_cities_by_station_count(stations_per_city(spark, data_dir))


# -- analytics --------------------------------------------------------------

# Daily-mean limits per category id used by the exceedance report by default.
DEFAULT_LIMITS = {"101": 50.0, "104": 25.0}

# Daily means per category id that make a day part of a pollution episode.
EPISODE_LIMITS = {"101": 45.0, "104": 15.0}

# Hourly means per category id at which the air-quality index rises by one.
INDEX_LIMITS = {"101": [20.0, 40.0, 50.0, 100.0], "102": [40.0, 90.0, 120.0, 230.0],
                "103": [50.0, 100.0, 130.0, 240.0], "104": [10.0, 20.0, 25.0, 50.0]}


def labelled_city_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.labelled_city_pollution(
        pollution_per_city_and_category(spark, data_dir), tables.categories(spark, data_dir)
    )


def top_cities_per_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_cities_per_pollutant(pollution_per_city_and_category(spark, data_dir))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.daily_coverage(
        station_snapshot(spark, data_dir), clean_readings(spark, data_dir), run_days(spark, data_dir)
    )


def hourly_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.hourly_category_profile(clean_readings(spark, data_dir), station_snapshot(spark, data_dir))


def series_daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.series_daily_statistics(clean_readings(spark, data_dir))


def local_day_series_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.local_day_series_average(clean_readings(spark, data_dir))


def rolling_week_series_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.rolling_week_series_average(series_daily_average(spark, data_dir))


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = readings.highest_points(tables.readings(spark, data_dir))
    return insights.daily_peak_hour(readings.clean_readings(raw))


def category_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.category_day_summary(stations_average_value(spark, data_dir))


def station_city_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.station_city_disagreement(station_snapshot(spark, data_dir))


def threshold_exceedance_days(spark: SparkSession, data_dir: str,
                              limits: dict[str, float] | None = None) -> DataFrame:
    return insights.threshold_exceedance_days(
        stations_average_value(spark, data_dir), DEFAULT_LIMITS if limits is None else limits
    )


def stations_per_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.stations_per_state_rollup(station_snapshot(spark, data_dir), run_days(spark, data_dir))


def city_pollution_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.city_pollution_day_change(pollution_per_city_and_category(spark, data_dir))


def series_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.series_activity_span(clean_readings(spark, data_dir))


def approx_series_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.approx_series_per_city(stations_average_value(spark, data_dir))


def approx_category_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.approx_category_percentiles(clean_readings(spark, data_dir), station_snapshot(spark, data_dir))


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_folder(spark)
    return colocation.colocated_station_groups(tables.stations(spark, data_dir))


# -- data quality -----------------------------------------------------------

def readings_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.readings_quality_by_day(tables.readings(spark, data_dir))


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates every run date's latest landing, writing accepted points to the
    clean readings table and rejects to the quarantine; returns the quarantine."""
    raw = tables.readings(spark, data_dir)
    return jobs.validate(spark, raw, new_lake(spark, "quarantine"), readings.run_dates(raw))


def station_catalog_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.station_catalog_issues(tables.stations(spark, data_dir))


def series_without_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.series_without_readings(stations_average_value(spark, data_dir))


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_readings(clean_readings(spark, data_dir), station_snapshot(spark, data_dir))


def series_station_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.series_station_mismatch(tables.series(spark, data_dir), tables.stations(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_deliveries(tables.readings(spark, data_dir))


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_landings(tables.readings(spark, data_dir))


def unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_categories(tables.stations(spark, data_dir), tables.categories(spark, data_dir))


def series_uom_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.series_uom_conflicts(tables.series(spark, data_dir), tables.stations(spark, data_dir))


# -- files, jobs and the warehouse -----------------------------------------
#
# These write into a fresh folder under the session's shared folder
# (``spark.checkpoint.dir``) and return what they read back.

def _latest_day(spark: SparkSession, data_dir: str) -> str:
    return readings.latest_run_date(tables.readings(spark, data_dir))


def read_clean_day(spark: SparkSession, data_dir: str, ds: str | None = None) -> DataFrame:
    """Writes clean readings for every run date partitioned by ds, then reads one day."""
    lake = new_lake(spark, "clean-day")
    replace_days(clean_readings(spark, data_dir), lake.clean("timeseriesdata"), run_days(spark, data_dir))
    day = ds or _latest_day(spark, data_dir)
    return read_day_partition(spark, lake.clean("timeseriesdata"), CLEAN_READINGS, day).select(
        *CLEAN_READINGS.fieldNames()
    )


def land_raw_json(spark: SparkSession, data_dir: str, ds: str | None = None) -> DataFrame:
    """Lands a run date's resources as JSON lines; returns the readings folder read back."""
    day = ds or _latest_day(spark, data_dir)
    return jobs.land_day(spark, jobs.Landed.from_folder(spark, data_dir), f"{new_lake(spark, 'land').root}/raw", day) \
        .select("timeseriesdata_id", "values")


def ingest_day(spark: SparkSession, data_dir: str, ds: str | None = None) -> DataFrame:
    day = ds or _latest_day(spark, data_dir)
    return jobs.ingest(spark, jobs.Landed.from_folder(spark, data_dir), new_lake(spark, "ingest"), [day])


def clean_day(spark: SparkSession, data_dir: str, ds: str | None = None) -> DataFrame:
    day = ds or _latest_day(spark, data_dir)
    landed, lake = jobs.Landed.from_folder(spark, data_dir), new_lake(spark, "clean")
    jobs.ingest(spark, landed, lake, [day])
    return jobs.clean(spark, lake, landed.places, [day])


def aggregate_day(spark: SparkSession, data_dir: str, ds: str | None = None) -> DataFrame:
    day = ds or _latest_day(spark, data_dir)
    landed, lake = jobs.Landed.from_folder(spark, data_dir), new_lake(spark, "aggregate")
    jobs.ingest(spark, landed, lake, [day])
    jobs.clean(spark, lake, landed.places, [day])
    return jobs.aggregate(spark, lake, [day])


def daily_run(spark: SparkSession, data_dir: str, ds: str | None = None) -> DataFrame:
    day = ds or _latest_day(spark, data_dir)
    return jobs.daily_run(spark, jobs.Landed.from_folder(spark, data_dir), new_lake(spark, "daily"), day)


def backfill_range(spark: SparkSession, data_dir: str, first: str | None = None,
                   last: str | None = None) -> DataFrame:
    """Every landed run date, or every calendar date of the given range, in one run."""
    days = run_days(spark, data_dir)
    if first or last:
        days = jobs.date_range(first or days[0], last or days[-1])
    return jobs.backfill(spark, jobs.Landed.from_folder(spark, data_dir), new_lake(spark, "backfill"), days)


def rerun_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes every date from its first landing, then reruns the relanded dates."""
    landed, lake = jobs.Landed.from_folder(spark, data_dir), new_lake(spark, "rerun")
    jobs.run(spark, landed, lake, run_days(spark, data_dir), landing="first")
    jobs.rerun_relanded(spark, landed, lake)
    return jobs.read_published(spark, lake, "stations_average_value")


def _published(spark: SparkSession, data_dir: str, name: str, report: DataFrame) -> DataFrame:
    return jobs.publish(new_lake(spark, "publish"), name, report, run_days(spark, data_dir)).select(*report.columns)


def published_station_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes report 1 of every run date to files and the warehouse; returns the files' rows."""
    return _published(spark, data_dir, "stations_average_value", stations_average_value(spark, data_dir))


def published_city_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes report 2 of every run date to files and the warehouse; returns the files' rows."""
    return _published(spark, data_dir, "pollution_per_city_and_category",
                      pollution_per_city_and_category(spark, data_dir))


def published_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes report 3 of every run date to files and the warehouse; returns the files' rows."""
    return _published(spark, data_dir, "stations_per_city", stations_per_city(spark, data_dir))


def publish_stations_per_city(spark: SparkSession, data_dir: str, ds: str | None = None) -> DataFrame:
    """Publishes report 3 of a run date to files and the warehouse; returns the warehouse rows."""
    day = ds or _latest_day(spark, data_dir)
    lake = new_lake(spark, "publish")
    report = stations_per_city(spark, data_dir).where(F.col("ds") == day)
    jobs.publish(lake, "stations_per_city", report, [day])
    return jobs.read_warehouse(spark, lake, "stations_per_city").where(F.col("ds") == day)


def warehouse_replace_day(spark: SparkSession, data_dir: str, days: list[str] | None = None) -> DataFrame:
    """Loads report 2 from first landings, then replaces relanded dates with their latest landing."""
    lake = new_lake(spark, "warehouse")
    all_days = run_days(spark, data_dir)
    name = "pollution_per_city_and_category"
    lake.warehouse.replace_days(pollution_per_city_and_category(spark, data_dir, "first"), name, all_days)
    todo = days if days is not None else jobs.relanded_dates(tables.readings(spark, data_dir))
    if todo:
        fresh = pollution_per_city_and_category(spark, data_dir).where(F.col("ds").isin(todo))
        lake.warehouse.replace_days(fresh, name, todo)
    return jobs.read_warehouse(spark, lake, name)


def write_clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes clean readings from first landings, rewrites relanded dates, reads all back."""
    lake = new_lake(spark, "clean-tables")
    table = lake.clean("timeseriesdata")
    replace_days(clean_readings(spark, data_dir, "first"), table, run_days(spark, data_dir))
    again = jobs.relanded_dates(tables.readings(spark, data_dir))
    if again:
        replace_days(clean_readings(spark, data_dir).where(F.col("ds").isin(again)), table, again)
    return read_days(spark, table, CLEAN_READINGS).select(*CLEAN_READINGS.fieldNames())


def write_reports_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes report 1 partitioned by ds and category; reads it back."""
    lake = new_lake(spark, "by-category")
    jobs.publish_by_category(lake, stations_average_value(spark, data_dir), run_days(spark, data_dir))
    return jobs.read_by_category(spark, lake)


def keyed_response_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.keyed_response_to_rows(tables.responses(spark, data_dir))


def station_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.station_label_changes(tables.stations(spark, data_dir))


def series_hours_over_limit(spark: SparkSession, data_dir: str,
                            limits: dict[str, float] | None = None) -> DataFrame:
    raw = tables.readings(spark, data_dir)
    return insights.series_hours_over_limit(
        readings.clean_readings(raw), catalogs.flatten_stations(tables.stations(spark, data_dir)),
        readings.run_dates(raw), DEFAULT_LIMITS if limits is None else limits)


def category_unit_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.category_unit_mix_by_day(
        readings.clean_readings(tables.readings(spark, data_dir)),
        catalogs.flatten_stations(tables.stations(spark, data_dir)),
        catalogs.flatten_series(tables.series(spark, data_dir)))


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands every readings response; returns per run date what was asked for, answered and lost."""
    return responses.ingest_responses(tables.responses(spark, data_dir), new_lake(spark, "responses"))


# -- history ------------------------------------------------------------------

def dated_catalog_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the reports of all run dates with the station catalogs of their time; returns report 2."""
    return dated_catalogs.dated_reports(
        tables.station_snapshots(spark, data_dir), tables.places(spark, data_dir), tables.readings(spark, data_dir),
        new_lake(spark, "dated")).select("station_native_city", "station_category_id", "ds", "city_average_value")


def stuck_series(spark: SparkSession, data_dir: str, least_hours: float = sensors.RUN_HOURS) -> DataFrame:
    return sensors.stuck_series(clean_readings(spark, data_dir), least_hours)


def place_pollution_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_estimates.place_pollution_estimates(
        tables.places(spark, data_dir), tables.stations(spark, data_dir), series_daily_average(spark, data_dir))


def series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_versions.series_history(tables.series_snapshots(spark, data_dir))


def daily_max_8h_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensors.daily_max_8h_mean(clean_readings(spark, data_dir), run_days(spark, data_dir))


def forecast_next_day(spark: SparkSession, data_dir: str, ds: str | None = None) -> DataFrame:
    """Hourly values of every series on run date ``ds`` (default: the newest), from earlier run dates only."""
    ds, clean = _run_date(spark, data_dir, ds), clean_readings(spark, data_dir)
    return forecasts.forecast_day(clean, ds or "1970-01-01")  # without readings there is nothing to forecast


# -- stations hour by hour --------------------------------------------------------

def _station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.station_hours(clean_readings(spark, data_dir), catalogs.flatten_stations(tables.stations(spark, data_dir)))


def station_air_quality_index(spark: SparkSession, data_dir: str,
                              limits: dict[str, list[float]] | None = None) -> DataFrame:
    return hourly.station_air_quality_index(_station_hours(spark, data_dir), INDEX_LIMITS if limits is None else limits)


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    stations = tables.stations(spark, data_dir)
    return hourly.neighbour_outliers(
        _station_hours(spark, data_dir), hourly.nearest_stations(stations, catalogs.flatten_stations(stations)))


def pollution_episodes(spark: SparkSession, data_dir: str, limits: dict[str, float] | None = None) -> DataFrame:
    return episodes.pollution_episodes(
        stations_average_value(spark, data_dir), tables.stations(spark, data_dir), EPISODE_LIMITS if limits is None else limits)


# -- published states -----------------------------------------------------------

def update_changed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes all reports from first landings, then updates the dates that changed since; returns the changes."""
    lake, raw, stations = new_lake(spark, "updates"), tables.readings(spark, data_dir), station_snapshot(spark, data_dir)
    first = readings.choose_landing(raw, "first")
    updates.publish_reports(lake, stations, first, readings.run_dates(raw))
    return updates.update_reports(lake, stations, first, raw)


def expire_warehouse_versions(spark: SparkSession, data_dir: str, present: dt.datetime | None = None,
                              age: dt.timedelta = dt.timedelta(days=14)) -> DataFrame:
    """Publishes every landing's city pollution as a version, expires old ones and returns the rows of all others."""
    raw, name = tables.readings(spark, data_dir), "pollution_per_city_and_category"
    warehouse, stations = new_lake(spark, "expiry").warehouse, station_snapshot(spark, data_dir)
    landed: dict[str, list[dt.datetime]] = {}
    for r in readings.landings(raw).orderBy("landed_at").collect():  # one row for each run
        landed.setdefault(r["ds"], []).append(r["landed_at"])
    for turn in range(max(map(len, landed.values()), default=0)):
        published = {ds: times[turn] for ds, times in landed.items() if len(times) > turn}
        chosen = spark.createDataFrame(list(published.items()), "ds string, landed_at timestamp")
        means = readings.series_daily_average(readings.clean_readings(readings.select_landing(raw, chosen), "all"))
        report = reports.pollution_per_city_and_category(reports.stations_average_value(stations, means, sorted(published)))
        warehouse.replace_days(report, name, list(published), published=published)
    if landed:
        warehouse.expire(spark, name, present or max(t for times in landed.values() for t in times), age)
        warehouse.free(spark, name)
    return warehouse.history(spark, name, CITY_POLLUTION).select(
        "station_native_city", "station_category_id", "ds", "published_at", "superseded_at", "city_average_value")
