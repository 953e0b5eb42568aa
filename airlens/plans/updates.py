"""Reports brought up to date from what changed in the raw readings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators import readings, reports
from airlens.plans import jobs
from airlens.plans.workspace import Lake

#: Relative difference up to which two means are the same.
TOLERANCE = 1e-7


def day_states(raw: DataFrame) -> DataFrame:
    """``(ds, batches, h1, h2)``: a fingerprint of each run date's latest landing that ignores the order of its rows.

    Hashes skip NULLs, so these are marked.  Sums of two independent hashes stand for all rows, repeated ones too.
    """
    points = F.transform("values", lambda p: F.struct(p["timestamp"].isNull(), p["timestamp"], p["value"].isNull(), p["value"] + F.lit(0.0)))
    size = F.coalesce(F.array_size("values"), F.lit(-1))
    total = lambda h: F.sum(h.cast("decimal(20,0)"))
    return readings.latest_landing(raw).groupBy("ds").agg(
        F.count(F.lit(1)).alias("batches"), total(F.xxhash64("timeseriesdata_id", size, points)).alias("h1"),
        total(F.xxhash64(points, F.lit("second"), size, "timeseriesdata_id")).alias("h2"))


def changed_dates(old: DataFrame, new: DataFrame) -> list[str]:
    """Run dates whose latest landing differs between two states of the raw readings."""
    one_only = day_states(old).exceptAll(day_states(new)).union(day_states(new).exceptAll(day_states(old)))
    return readings.run_dates(one_only)


def publish_reports(lake: Lake, stations: DataFrame, raw: DataFrame, days: list[str]) -> None:
    """Publish the three reports of ``days`` from ``raw`` and the clean station snapshot; other dates stay."""
    some = raw.where(F.col("ds").isin(days))
    means = readings.series_daily_average(readings.clean_readings(some))
    base = jobs.publish(lake, "stations_average_value", reports.stations_average_value(stations, means, days), days)
    jobs.publish(lake, "pollution_per_city_and_category", reports.pollution_per_city_and_category(base), days)
    jobs.publish(lake, "stations_per_city", reports.stations_per_city(stations, days), days)


def update_reports(lake: Lake, stations: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Bring reports that were published from ``old`` to the state of ``new``, rewriting changed dates only.

    Returns the changed rows of the city pollution report, with ``old_value`` and ``new_value``.
    """
    spark, name, keys = new.sparkSession, "pollution_per_city_and_category", ["station_native_city", "station_category_id", "ds"]
    days = changed_dates(old, new)
    # A warehouse table read now keeps to the versions that are current now.
    state = lambda: jobs.read_warehouse(spark, lake, name).where(F.col("ds").isin(days))
    before = state()
    if days:
        publish_reports(lake, stations, new, days)
    a, b = before.alias("a"), state().alias("b")
    same_group = F.lit(True)
    for key in keys:
        same_group &= F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}"))
    was, now = F.col("a.city_average_value"), F.col("b.city_average_value")
    changed = (was.isNull() != now.isNull()) | F.coalesce(F.abs(was - now) > TOLERANCE * F.greatest(F.abs(was), F.abs(now)), F.lit(False))
    return a.join(b, same_group, "full").where(changed).select(
        *[F.coalesce(f"a.{key}", f"b.{key}").alias(key) for key in keys], was.alias("old_value"), now.alias("new_value"))
