"""Physical plans: no Python evaluation, no cartesian products, pushed filters."""

from __future__ import annotations

import re

import pytest

from airlens import entrypoints as q
from airlens.sinks.files import open_partitions

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
          "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "clean_readings", "clean_stations", "clean_series", "stations_average_value",
    "pollution_per_city_and_category", "stations_per_city", "daily_coverage",
    "hourly_category_profile", "readings_quality_by_day", "duplicate_deliveries",
    "reverse_geocode", "forward_geocode", "top_cities_per_pollutant",
])
def test_no_python_or_cartesian_operators(spark, small_dir, name):
    plan = _plan(getattr(q, name)(spark, small_dir))
    assert not [b for b in BANNED if b in plan], plan


def test_landing_filter_is_a_broadcast_semi_join(spark, small_dir):
    plan = _plan(q.clean_readings(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_readings_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(q.series_daily_average(spark, small_dir))
    assert "ReadSchema: struct<ds:string,landed_at:timestamp,timeseriesdata_id:string,values:" in plan


def test_geocoding_keeps_every_station_series_row(spark, odd_dir):
    assert q.clean_stations(spark, odd_dir).count() == q.flatten_stations(spark, odd_dir).count()


@pytest.mark.parametrize("name", ["daily_coverage", "series_hours_over_limit"])
def test_hours_are_counted_per_series_and_day(spark, small_dir, name):
    keys = re.findall(r"keys=\[(ds#.*?)\]", _plan(getattr(q, name)(spark, small_dir)))
    assert keys and all(k.count("#") == 2 for k in keys), keys


@pytest.mark.parametrize("name", ["forecast_next_day", "station_air_quality_index", "neighbour_outliers", "daily_max_8h_mean"])
def test_hours_of_a_day_share_a_row(spark, small_dir, name):
    keys = re.findall(r"keys=\[(.*?)\]", _plan(getattr(q, name)(spark, small_dir)))
    assert keys and not [k for k in keys if "hour" in k or "_groupingexpression" in k], keys


def test_dates_are_written_without_sorting(spark, scratch_dir):
    spark.sql(f"CREATE TABLE dated_rows (x bigint, ds string) USING parquet PARTITIONED BY (ds) LOCATION '{scratch_dir}/t'")
    plan = lambda: spark.sql("EXPLAIN INSERT INTO dated_rows SELECT id, string(id % 3) FROM range(9)").first()[0]
    assert "Sort" in plan()
    with open_partitions(spark):
        assert "Sort" not in plan()
    assert "Sort" in plan()
    spark.sql("DROP TABLE dated_rows")
