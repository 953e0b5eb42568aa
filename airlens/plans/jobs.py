"""The daily jobs as Spark jobs over any set of run dates.

``ingest`` lands the resources for run dates in the raw zone, ``clean``
turns raw landings into the four clean tables, ``aggregate`` publishes the
three reports to Parquet folders and warehouse tables.  Each step replaces
exactly the run dates it is given in every zone it writes, so rerunning a
date, restarting after a failure, or backfilling many dates in one job all
end in the same state as separate daily runs.  A step records the dates it has
completed; the next one refuses a date without that record before it writes anything.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens import schemas
from airlens.operators import catalogs, readings, reports
from airlens.operators.common import explode_days
from airlens.operators.quality import validate_readings
from airlens.plans.workspace import Lake
from airlens.sinks.files import JSON_OPTIONS, count_days, replace_days
from airlens.sinks.warehouse import Warehouse
from airlens.sources import tables
from airlens.sources.files import read_days, read_json_lines

RAW_RESOURCES = ("categories", "stations", "timeseries", "timeseriesdata")
CLEAN_TABLES = {
    "categories": schemas.CLEAN_CATEGORIES,
    "stations": schemas.CLEAN_STATIONS,
    "timeseries": schemas.CLEAN_SERIES,
    "timeseriesdata": schemas.CLEAN_READINGS,
}
REPORT_SCHEMAS = {
    "stations_average_value": schemas.STATION_AVERAGE,
    "pollution_per_city_and_category": schemas.CITY_POLLUTION,
    "stations_per_city": schemas.STATIONS_PER_CITY,
}
RAW_SCHEMAS = {
    "categories": schemas.CATEGORY,
    "stations": schemas.STATION_FEATURE,
    "timeseries": schemas.SERIES,
    "timeseriesdata": schemas.READINGS_BATCH,
}


COMPLETED = "ds string, batches bigint"


class LostBatches(RuntimeError):
    """The raw zone does not hold the readings batches that the source delivered."""


class StepMissing(RuntimeError):
    """An earlier step has not completed a run date yet."""


@dataclass(frozen=True)
class Landed:
    """The resources as delivered by the sensor network, plus the gazetteer."""

    categories: DataFrame
    stations: DataFrame
    series: DataFrame
    readings: DataFrame
    places: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Landed":
        return cls(
            tables.categories(spark, data_dir), tables.stations(spark, data_dir),
            tables.series(spark, data_dir), tables.readings(spark, data_dir),
            tables.places(spark, data_dir),
        )


def validate_run_date(ds: str) -> str:
    """``ds`` if it is a calendar date written yyyy-MM-dd, else ValueError."""
    if not isinstance(ds, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", ds):
        raise ValueError(f"run date must be yyyy-MM-dd, got {ds!r}")
    dt.date.fromisoformat(ds)
    return ds


def date_range(first: str, last: str) -> list[str]:
    """Every calendar date from ``first`` to ``last``, inclusive."""
    a, b = dt.date.fromisoformat(validate_run_date(first)), dt.date.fromisoformat(validate_run_date(last))
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def _summary(spark: SparkSession, name_col: str, counts: dict[str, dict[str, int]]) -> DataFrame:
    rows = [(name, d, n) for name, per_day in counts.items() for d, n in per_day.items()]
    return spark.createDataFrame(rows, f"{name_col} string, ds string, rows_written bigint")


def _complete(spark: SparkSession, lake: Lake, step: str, batches: dict[str, int]) -> None:
    rows = spark.createDataFrame(sorted(batches.items()), COMPLETED)
    replace_days(rows.coalesce(1), lake.completed(step), list(batches))


def _completed(spark: SparkSession, lake: Lake, step: str, days: list[str]) -> dict[str, int]:
    """Readings batches per date in ``days``, which ``step`` must have completed."""
    schema = T.StructType([T.StructField("batches", T.LongType()), T.StructField("ds", T.StringType())])
    found = {r["ds"]: r["batches"] for r in read_days(spark, lake.completed(step), schema, days).collect()}
    missing = [d for d in days if d not in found]
    if missing:
        raise StepMissing(f"{step} has not completed {missing}")
    return found


def _check_batches(spark: SparkSession, lake: Lake, expected: dict[str, int]) -> None:
    days = sorted(expected)
    held = count_days(read_raw(spark, lake, "timeseriesdata", days), days)
    if held != expected:
        wrong = {d: (expected[d], held[d]) for d in days if held[d] != expected[d]}
        raise LostBatches(f"readings batches per date, delivered and in the raw zone: {wrong}")


# -- ingest -----------------------------------------------------------------

def landed_readings(raw: DataFrame, days: list[str], landing: str = "latest") -> DataFrame:
    """The readings batches to land for ``days``: one landing per date, points
    restricted to the request window (NULL arrays stay NULL)."""
    chosen = readings.choose_landing(raw.where(F.col("ds").isin(days)), landing)
    return readings.filter_day_window(chosen).select("ds", "timeseriesdata_id", "values")


def _catalogs(landed: Landed) -> dict[str, DataFrame]:
    return {
        "categories": landed.categories.select("id", "label"),
        "stations": landed.stations.select("properties", "geometry", "type"),
        "timeseries": landed.series.select("id", "label", "uom", "station"),
    }


def land_day(spark: SparkSession, landed: Landed, raw: str, day: str, landing: str = "latest") -> DataFrame:
    """Land one run date's resources as JSON lines under ``raw/<day>/<resource>``.

    Each folder is replaced as a whole.  Returns the readings folder read back.
    """
    folder = f"{raw.rstrip('/')}/{validate_run_date(day)}"
    batches = landed_readings(landed.readings, [day], landing).drop("ds")
    for resource, df in {**_catalogs(landed), "timeseriesdata": batches}.items():
        df.write.mode("overwrite").options(**JSON_OPTIONS).json(f"{folder}/{resource}")
    return read_json_lines(spark, f"{folder}/timeseriesdata", schemas.READINGS_BATCH)


def ingest(spark: SparkSession, landed: Landed, lake: Lake, days: list[str],
           landing: str = "latest") -> DataFrame:
    """Land catalogs and readings for ``days`` as JSON lines in the raw zone.

    Dates are validated before anything is written.  The catalogs carry no
    date, so each date gets the current catalog.  After landing, the
    readings are read back and counted per date; a difference from the source fails the run.
    Returns the landed readings ``(ds, timeseriesdata_id, values)``.
    """
    days = sorted({validate_run_date(d) for d in days})
    for resource, df in _catalogs(landed).items():
        replace_days(explode_days(df, days), lake.raw(resource), days, fmt="json")
    chosen = readings.choose_landing(landed.readings.where(F.col("ds").isin(days)), landing)
    expected = count_days(chosen, days)
    replace_days(landed_readings(landed.readings, days, landing), lake.raw("timeseriesdata"), days, fmt="json")
    _check_batches(spark, lake, expected)
    _complete(spark, lake, "ingest", expected)
    back = read_days(spark, lake.raw("timeseriesdata"), schemas.READINGS_BATCH, days, fmt="json")
    return back.select("ds", "timeseriesdata_id", "values")


# -- clean ------------------------------------------------------------------

def read_raw(spark: SparkSession, lake: Lake, resource: str, days: list[str]) -> DataFrame:
    return read_days(spark, lake.raw(resource), RAW_SCHEMAS[resource], days, fmt="json")


def clean(spark: SparkSession, lake: Lake, places: DataFrame, days: list[str]) -> DataFrame:
    """Turn the raw landings of ``days`` into the four clean tables.

    Raw resources are read with declared schemas.  Each table's dates are
    replaced as a whole, and a date whose new output is empty is cleared.
    Fails before writing if a date was never ingested or its raw readings are incomplete.
    Returns ``(table_name, ds, rows_written)``.
    """
    days = sorted({validate_run_date(d) for d in days})
    landed = _completed(spark, lake, "ingest", days)
    _check_batches(spark, lake, landed)
    outputs = {
        "categories": catalogs.clean_categories(read_raw(spark, lake, "categories", days), None),
        "stations": catalogs.clean_stations(read_raw(spark, lake, "stations", days), places, None),
        "timeseries": catalogs.clean_series(read_raw(spark, lake, "timeseries", days), None),
        "timeseriesdata": readings.clean_readings(
            read_raw(spark, lake, "timeseriesdata", days), landing="all"
        ),
    }
    counts = {}
    for name, df in outputs.items():
        replace_days(df, lake.clean(name), days)
        counts[name] = count_days(read_clean(spark, lake, name, days), days)
    _complete(spark, lake, "clean", landed)
    return _summary(spark, "table_name", counts)


def read_clean(spark: SparkSession, lake: Lake, table: str, days: list[str] | None = None) -> DataFrame:
    return read_days(spark, lake.clean(table), CLEAN_TABLES[table], days)


# -- aggregate --------------------------------------------------------------

def publish(lake: Lake, name: str, df: DataFrame, days: list[str], rebalance: bool = True) -> DataFrame:
    """Write a report's dates to its Parquet folder and load the warehouse from there.

    The report is evaluated once.  ``rebalance`` is as in ``replace_days``.  Returns the published rows of ``days``.
    """
    replace_days(df, lake.derived(name), days, rebalance=rebalance)
    published = read_published(df.sparkSession, lake, name, days)
    # The files are laid out by date already.
    lake.warehouse.replace_days(published, name, days, rebalance=False)
    return published


def _by_category(lake: Lake) -> Warehouse:
    return Warehouse(lake.derived("by_category"))


def publish_by_category(lake: Lake, df: DataFrame, days: list[str]) -> None:
    """Write report 1 in folders by date and category, replacing all categories of ``days`` at once.

    A folder name cannot tell an empty category id from a missing one, so the files
    hold the exact id too.
    """
    exact = df.withColumn("exact_category_id", F.col("station_category_id"))
    _by_category(lake).replace_days(exact, "stations_average_value", days, ("station_category_id",))


def read_by_category(spark: SparkSession, lake: Lake) -> DataFrame:
    schema = T.StructType([*schemas.STATION_AVERAGE.fields, T.StructField("exact_category_id", T.StringType())])
    return _by_category(lake).read(spark, "stations_average_value", schema) \
        .withColumn("station_category_id", F.col("exact_category_id")).drop("exact_category_id")


def aggregate(spark: SparkSession, lake: Lake, days: list[str]) -> DataFrame:
    """Publish the three reports of ``days`` from the clean zone.

    Report 1 is the base of the other two, which read its published files.
    Fails before writing if a date was never cleaned.  Returns ``(report_name, ds, rows_written)``.
    """
    days = sorted({validate_run_date(d) for d in days})
    _completed(spark, lake, "clean", days)
    stations = read_clean(spark, lake, "stations", days)
    points = read_clean(spark, lake, "timeseriesdata", days)
    means = reports.join_station_series(stations, readings.series_daily_average(points))
    base = publish(lake, "stations_average_value", means, days)
    published = {
        "stations_average_value": base,
        "pollution_per_city_and_category": publish(
            lake, "pollution_per_city_and_category", reports.pollution_per_city_and_category(base), days),
        "stations_per_city": publish(
            lake, "stations_per_city", reports.count_stations_per_city(reports.distinct_stations_by_day(base)), days),
    }
    counts = {name: count_days(df, days) for name, df in published.items()}
    return _summary(spark, "report_name", counts)


def read_published(spark: SparkSession, lake: Lake, name: str, days: list[str] | None = None) -> DataFrame:
    return read_days(spark, lake.derived(name), REPORT_SCHEMAS[name], days)


def read_warehouse(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    return lake.warehouse.read(spark, name, REPORT_SCHEMAS[name])


# -- runs -------------------------------------------------------------------

def run(spark: SparkSession, landed: Landed, lake: Lake, days: list[str], landing: str = "latest") -> None:
    """Ingest, clean and aggregate ``days`` in order; a failed step stops the run."""
    ingest(spark, landed, lake, days, landing)
    clean(spark, lake, landed.places, days)
    aggregate(spark, lake, days)


def daily_run(spark: SparkSession, landed: Landed, lake: Lake, ds: str) -> DataFrame:
    """One run date end to end; returns its published report 1 rows."""
    run(spark, landed, lake, [validate_run_date(ds)])
    return read_published(spark, lake, "stations_average_value", [ds])


def backfill(spark: SparkSession, landed: Landed, lake: Lake, days: list[str]) -> DataFrame:
    """All of ``days`` in one run; returns their report 2 rows."""
    run(spark, landed, lake, days)
    return read_published(spark, lake, "pollution_per_city_and_category", days)


def relanded_dates(raw: DataFrame) -> list[str]:
    """Run dates landed more than once (bounded by the number of dates)."""
    return sorted(
        r["ds"] for r in raw.groupBy("ds").agg(F.countDistinct("landed_at").alias("n"))
        .where(F.col("n") > 1).collect()
    )


def rerun_relanded(spark: SparkSession, landed: Landed, lake: Lake) -> list[str]:
    """Rerun every date that was landed again later, with its latest landing."""
    days = relanded_dates(landed.readings)
    if days:
        run(spark, landed, lake, days)
    return days


# -- validation -------------------------------------------------------------

def validate(spark: SparkSession, raw: DataFrame, lake: Lake, days: list[str]) -> DataFrame:
    """Write accepted points to the clean readings table and rejects to a quarantine.

    Every landed point of the dates' latest landings ends in exactly one of
    the two tables.  Returns the quarantine rows of ``days``.
    """
    accepted, quarantine = validate_readings(raw.where(F.col("ds").isin(days)))
    replace_days(accepted, lake.clean("timeseriesdata"), days)
    replace_days(quarantine, lake.clean("quarantine"), days)
    return read_days(spark, lake.clean("quarantine"), schemas.QUARANTINE, days)
