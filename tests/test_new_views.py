"""Response parsing, label changes, hours over a limit, unit mix and duplicate checks on small rows."""

from __future__ import annotations

import json
import math

from airlens import entrypoints as q
from airlens.operators import insights, quality, readings
from airlens.sources import tables


def test_responses_match_a_json_parser(spark, small_dir):
    expected = []
    for row in tables.responses(spark, small_dir).collect():
        try:
            body = json.loads(row["body"] or "")
        except ValueError:
            continue
        for key, member in body.items():
            points = member["values"] and [(p["timestamp"], p["value"] and float(p["value"])) for p in member["values"]]
            expected.append(repr((row["ds"], key, points)))
    found = [repr((r["ds"], r["timeseriesdata_id"], r["values"] and [tuple(p) for p in r["values"]]))
             for r in q.keyed_response_to_rows(spark, small_dir).collect()]
    assert sorted(found) == sorted(expected) and expected


def test_label_pairs(spark):
    rows = [(1, "b"), (1, "a"), (1, None), (1, "a"), (2, "x"), (2, "x"), (None, "y"), (None, "z")]
    stations = spark.createDataFrame([((i, x),) for i, x in rows], "properties struct<id:bigint,label:string>")
    found = {tuple(r) for r in quality.station_label_changes(stations).collect()}
    assert found == {(1, None, "a"), (1, None, "b"), (1, "a", "b")}


def test_hours_and_units(spark):
    clean = spark.createDataFrame(
        [("d1", 7, 60.0, 10), ("d1", 7, 10.0, 20), ("d1", 7, 40.0, 3700), ("d1", 7, None, 7300), ("d1", 8, 9.0, 0)],
        "ds string, timeseriesdata_id int, value double, epoch_seconds bigint")
    stations = spark.createDataFrame([(1, "007", "101"), (1, "007", "101"), (1, "9", "101"), (2, "8", "5")],
                                     "station_id bigint, timeseries_id string, timeseries_category_id string")
    hours = insights.series_hours_over_limit(clean, stations, ["d1", "d2"], {"101": 50.0})
    assert {tuple(r) for r in hours.collect()} == {
        ("d1", 1, "007", "101", 1, 2), ("d2", 1, "007", "101", 0, 0), ("d1", 1, "9", "101", 0, 0), ("d2", 1, "9", "101", 0, 0)}
    series = spark.createDataFrame([("7", "a"), ("07", "b")], "timeseries_id string, timeseries_uom string")
    mix = insights.category_unit_mix_by_day(clean, stations, series)
    assert {tuple(r) for r in mix.collect()} == {("d1", "101", "a", 3, 0.5), ("d1", "101", "b", 3, 0.5), ("d1", "5", None, 1, 1.0)}


def test_daily_peak_needs_few_points(spark):
    end, nan = 1_709_251_200_000, math.nan  # 00:00 UTC of 2024-03-01
    batches = [[(end - 5, 2.0), (end - 9, 2.0), (end - 7, 1.0), (end - 1, None), (end - 2, nan), (end + 1, 9.0)], [(end, 2.0)], [(end - 3, nan)], [], None]
    raw = spark.createDataFrame([("2024-03-01", "7", b) for b in batches],
                                "ds string, timeseriesdata_id string, `values` array<struct<timestamp:bigint,value:double>>")
    few = readings.highest_points(raw)
    assert readings.clean_readings(few, "all").count() == 3
    peaks = [tuple(r) for r in insights.daily_peak_hour(readings.clean_readings(few, "all")).collect()]
    assert peaks == [tuple(r) for r in insights.daily_peak_hour(readings.clean_readings(raw, "all")).collect()]
    assert [p[:4] for p in peaks] == [("2024-03-01", 7, 2.0, end - 9)]


def test_duplicates_tell_null_from_empty_and_nan(spark):
    nan = math.nan
    batches = [None, [], [(1, None)], [(1, nan)], [(2, 0.0)], [(2, -0.0)], [(3, 1.0)], [(3, None)]]
    raw = spark.createDataFrame([("2024-03-01", "7", b) for b in batches],
                                "ds string, timeseriesdata_id string, `values` array<struct<timestamp:bigint,value:double>>") \
        .selectExpr("ds", "timestamp_seconds(5) landed_at", "timeseriesdata_id", "`values`")
    row = quality.duplicate_deliveries(raw).first()
    assert (row["duplicate_rows"], row["duplicate_points"], row["conflicting_points"]) == (1, 3, 2)
    assert readings.run_dates(raw) == ["2024-03-01"]


def test_points_are_checked_without_a_row_for_each(spark):
    nan = math.nan
    first, last = [(1, 1.0), (2, nan), (3, None), (3, 2.0)], [(1, 1.0), (1, 5.0), (2, nan), (3, 2.0), (4, None)]
    raw = spark.createDataFrame([(1, first), (2, last[:2]), (2, last[2:])], "at long, `values` array<struct<timestamp:bigint,value:double>>") \
        .selectExpr("'2024-03-01' ds", "timestamp_seconds(at) landed_at", "'7' timeseriesdata_id", "`values`")
    late, repeated = quality.late_landings(raw), quality.duplicate_deliveries(raw)
    row = late.first()
    assert (row["rows_first"], row["rows_last"], row["points_added"], row["values_revised"]) == (1, 2, 1, 1)
    row = repeated.first()
    assert (row["duplicate_rows"], row["duplicate_points"], row["conflicting_points"]) == (0, 1, 1)
    for found in (late, repeated):
        assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()


def test_sorted_reports_are_in_order(spark, small_dir):
    from airlens import entrypoints as q

    means = [r["city_average_value"] for r in q.sort_cities_by_pollution(spark, small_dir).collect()]
    known = [m for m in means if m is not None]
    assert len(known) > 1 and known == sorted(known, reverse=True)
    ordered = q.sort_cities_by_station_count(spark, small_dir)
    counts = [r["number_of_stations"] for r in ordered.collect()]
    assert len(counts) > 1 and counts == sorted(counts, reverse=True)
