"""Response landing, dated catalogs, frozen sensors, running means, place estimates and series versions on small rows."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from airlens.operators import place_estimates, readings, series_versions
from airlens.operators.reports import stamp_station_series
from airlens.schemas import READINGS_BATCH, STATION_AVERAGE_COLUMNS
from airlens.sources import tables

HOUR = 3_600_000
CLEAN = "timeseriesdata_id int, epoch_milliseconds bigint, value float"


def test_only_whole_objects_are_answers(spark):
    good = '{"7": {"values": [{"timestamp": 1, "value": "NaN"}]}, "8": {"values": null}}'
    tails = [" trailing", "{}", good, "]", "}", ",", ", {}", ',"x":1}', "]]", '],{"a":null}]']
    bodies = {0: good, 1: "{}", 2: f"\n {good} \n", 3: None, 4: "", 5: good[:-1], 6: "<html>", 7: "[]", 8: f"[{good}]", 9: "null", 10: "5"}
    bodies |= {100 + n: good + tail for n, tail in enumerate(tails)}
    rows = spark.createDataFrame([(n, "d", b) for n, b in bodies.items()], "n int, ds string, body string")
    found = {r["n"]: r["s"] for r in rows.select("n", readings.response_series(rows["body"]).alias("s")).collect()}
    assert {n for n, s in found.items() if s is not None} == {0, 1, 2}
    assert [r["timeseriesdata_id"] for r in found[0]] == ["7", "8"] and found[1] == []
    assert readings.keyed_response_to_rows(rows).count() == 4


def test_estimates_lie_within_what_was_measured(spark, small_dir):
    places = spark.createDataFrame([(1, 4.0, 50.0), (2, 4.0, 50.0), (3, 4.05, 50.0), (4, 9.0, 9.0)], "place_id bigint, lon double, lat double")
    station = lambda i, lon: ((i, None, {f"{i}": {"category": (None, None)}}), ([lon, 50.0], "Point"), "Feature")
    stations = spark.createDataFrame([station(1, 4.0), station(1, 4.0), station(2, 4.03), station(3, None)], tables.stations(spark, small_dir).schema)
    means = spark.createDataFrame([("d", i, 0.1) for i in (1, 2, 3)], "ds string, timeseriesdata_id int, average_value double")
    found = place_estimates.place_pollution_estimates(places, stations, means).collect()
    assert sorted(tuple(r) for r in found) == [(i, "d", None, 0.1, 2) for i in (1, 2, 3)]


def test_versions_end_when_a_series_drops_out(spark, small_dir):
    entry = lambda ds, i, uom: (ds, i, "label", uom, ((5, None), None, "Feature"))
    rows = [entry("1", "a", "x"), entry("2", "a", "x"), entry("2", "a", "x"), entry("4", "a", "x"),
            entry("1", "b", None), entry("2", "b", None), entry("3", "b", "y"), entry("4", "b", "y"), entry("3", "0a", "x")]
    snapshots = spark.createDataFrame(rows, tables.series_snapshots(spark, small_dir).select("snapshot_ds", "id", "label", "uom", "station").schema)
    found = series_versions.series_history(snapshots)
    assert {(r["series_id"], r["uom"], r["valid_from"], r["valid_to"]) for r in found.collect()} == {
        ("a", "x", "1", "3"), ("a", "x", "4", None), ("b", None, "1", "3"), ("b", "y", "3", None), ("0a", "x", "3", "4")}
    assert {r["series_id"] for r in series_versions.at_date(found, "3").collect()} == {"b", "0a"}


def test_station_rows_take_the_means_of_their_own_catalog(spark):
    # Made-up catalogs for the test: a series that moves between them, and one that reports nothing.
    columns = [c for c in STATION_AVERAGE_COLUMNS if c not in ("ds", "average_value")]
    values = lambda label, series: [{"station_label": label, "timeseries_id": series}.get(c) for c in columns]
    rows = [("s1", ["2024-03-01", "2024-03-02"], *values("old", "7")), ("s2", ["2024-03-03"], *values("new", "7")),
            ("s2", ["2024-03-03"], *values("silent", "8"))]
    stations = spark.createDataFrame(rows, "snapshot_ds string, _days array<string>, " + ", ".join(f"{c} string" for c in columns))
    means = spark.createDataFrame([("s1", "2024-03-01", 7, 1.0), ("s2", "2024-03-03", 7, 3.0)],
                                  "snapshot_ds string, ds string, timeseriesdata_id int, average_value double")
    got = stamp_station_series(stations, means, ("snapshot_ds",))
    assert sorted(tuple(r) for r in got.select("ds", "station_label", F.coalesce("average_value", F.lit(-1.0))).collect()) == [
        ("2024-03-01", "old", 1.0), ("2024-03-02", "old", -1.0), ("2024-03-03", "new", 3.0), ("2024-03-03", "silent", -1.0)]
