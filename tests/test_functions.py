"""Column functions and small operators on rows built here, odd cases included.

All labels, ids, positions and readings here are made up for the tests.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from airlens.functions import (
    city_from_label,
    decimal_text_to_float,
    in_request_window,
    integer_id,
    local_text,
    utc_text,
)
from airlens.operators import geocode, readings, reports
from airlens.schemas import LANDED_READINGS


def test_city_from_label(spark):
    labels = ["A1 - Oak", "A2 - Elm (north)", "A3 - Ash-on-Sea", "A5 - Yew - Dock", "A4 (x) - Fir",
              "X - ", "A  -  B", "A – B", "plain", None, "T\t-\tTab", "L -\nLine"]
    want = ["Oak", "Elm", "Ash-on-Sea", "Yew", "x)", "", " B", None, None, None, "Tab", "Line"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = [r[0] for r in df.select(city_from_label("label")).collect()]
    assert got == want


def test_integer_id(spark):
    texts = [" 007 ", "42", "x12", "1.5", "99999999999", "", None, "-3", "0012a"]
    want = [7, 42, None, None, None, None, None, -3, None]
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    assert [r[0] for r in df.select(integer_id("t")).collect()] == want


def test_decimal_text_to_float(spark):
    texts = ["3.5", " -2e1 ", "NaN", "x1", None, "1.5f", ".25", "7."]
    want = [3.5, -20.0, None, None, None, None, 0.25, 7.0]
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    assert [r[0] for r in df.select(decimal_text_to_float("t")).collect()] == want


def test_request_window_ends(spark):
    end = 1709251200000  # 2024-03-01 00:00 UTC
    hour = 3_600_000
    df = spark.createDataFrame(
        [("2024-03-01", end - 24 * hour), ("2024-03-01", end - 23 * hour), ("2024-03-01", end),
         ("2024-03-01", end + hour), ("2024-03-01", end - 23 * hour - 1)], "ds string, ms long")
    assert [r[0] for r in df.select(in_request_window("ms", "ds")).collect()] == [False, True, True, False, False]


def test_time_texts_do_not_depend_on_session_zone(spark):
    jan, jul = 1704070800000, 1719795600000  # 01:00 UTC on 2024-01-01 and 2024-07-01
    dst_start = 1711846800000  # 2024-03-31 01:00 UTC, summer time starts
    df = spark.createDataFrame([(jan,), (jul,), (dst_start - 1000,), (dst_start,)], "ms long")
    want_utc = ["2024-01-01 01:00:00", "2024-07-01 01:00:00", "2024-03-31 00:59:59", "2024-03-31 01:00:00"]
    want_cet = ["2024-01-01 02:00:00", "2024-07-01 03:00:00", "2024-03-31 01:59:59", "2024-03-31 03:00:00"]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = df.select(utc_text("ms"), local_text("ms")).collect()
            assert [r[0] for r in rows] == want_utc
            assert [r[1] for r in rows] == want_cet
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _raw(spark, rows):
    return spark.createDataFrame(rows, LANDED_READINGS)


def test_nan_becomes_null_and_means_ignore_it(spark):
    import datetime as dt
    end = 1709251200000
    landed = dt.datetime(2024, 3, 1, 3)
    pts = [(end - 3_600_000, 2.0), (end - 7_200_000, float("nan")), (end - 10_800_000, None), (end, 4.0)]
    raw = _raw(spark, [("2024-03-01", landed, "7", [{"timestamp": t, "value": v} for t, v in pts])])
    clean = readings.clean_readings(raw)
    assert clean.count() == 4
    assert clean.where(F.col("value").isNull()).count() == 2
    mean = readings.series_daily_average(clean).collect()
    assert len(mean) == 1 and mean[0]["average_value"] == 3.0 and mean[0]["timeseriesdata_id"] == 7


def test_latest_landing_replaces_whole_day(spark):
    import datetime as dt
    end = 1709251200000
    first, second = dt.datetime(2024, 3, 1, 3), dt.datetime(2024, 3, 5, 3)
    rows = [
        ("2024-03-01", first, "1", [{"timestamp": end, "value": 1.0}]),
        ("2024-03-01", first, "2", [{"timestamp": end, "value": 5.0}]),
        ("2024-03-01", second, "1", [{"timestamp": end, "value": 3.0}]),
        ("2024-03-01", second, "1", [{"timestamp": end, "value": 3.0}]),
    ]
    latest = readings.latest_landing(_raw(spark, rows))
    assert sorted(r["timeseriesdata_id"] for r in latest.collect()) == ["1", "1"]


def test_city_mean_is_unweighted_mean_of_series_means(spark):
    report = spark.createDataFrame(
        [("Oak", "5", "2024-03-01", 10.0), ("Oak", "5", "2024-03-01", 30.0), ("Oak", "5", "2024-03-01", None),
         (None, "5", "2024-03-01", 4.0), ("Elm", None, "2024-03-01", None)],
        "station_native_city string, station_category_id string, ds string, average_value double")
    got = {(r[0], r[1]): r[3] for r in reports.pollution_per_city_and_category(report).collect()}
    assert got == {("Oak", "5"): 20.0, (None, "5"): 4.0, ("Elm", None): None}


def _brute_nearest(points, places, radius):
    out = {}
    for lon, lat in points:
        best = None
        for pid, plon, plat in places:
            p1, p2 = math.radians(lat), math.radians(plat)
            a = math.sin(math.radians(plat - lat) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
                math.radians(plon - lon) / 2) ** 2
            d = 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))
            if d <= radius and (best is None or (d, pid) < best):
                best = (d, pid)
        out[(lon, lat)] = best[1] if best else None
    return out


def test_grid_reverse_geocode_equals_brute_force(spark):
    rnd = random.Random(7)
    places, pid = [], 1
    for _ in range(400):
        zone = rnd.choice(["equator", "antimeridian", "pole", "south_pole", "europe"])
        if zone == "antimeridian":
            lon, lat = rnd.choice([179.95, -179.95]) + rnd.uniform(-0.05, 0.05), rnd.uniform(-1, 1)
        elif zone == "pole":
            lon, lat = rnd.uniform(-180, 180), rnd.uniform(89.8, 90.0)
        elif zone == "south_pole":
            lon, lat = rnd.uniform(-180, 180), rnd.uniform(-90.0, -89.85)
        elif zone == "equator":
            lon, lat = rnd.uniform(-0.3, 0.3), rnd.uniform(-0.3, 0.3)
        else:
            lon, lat = rnd.uniform(4.0, 4.3), rnd.uniform(50.0, 50.3)
        lon = ((lon + 180) % 360) - 180
        places.append((pid, lon, lat))
        pid += 1
    places.append((pid, places[0][1], places[0][2]))  # a second place at the same spot
    points = []
    for _, plon, plat in rnd.sample(places, 150):
        lon = ((plon + rnd.uniform(-0.15, 0.15) + 180) % 360) - 180
        lat = max(-90.0, min(90.0, plat + rnd.uniform(-0.12, 0.12)))
        points.append((lon, lat))
    pts = spark.createDataFrame(points, "lon float, lat float")
    points = [(r[0], r[1]) for r in pts.collect()]
    pl = spark.createDataFrame(
        [(p, lo, la, None, None, None, None, None, "C") for p, lo, la in places],
        "place_id long, lon double, lat double, postal_code string, county string, city string, "
        "state string, region string, country string")
    got = {(r["lon"], r["lat"]): r["place_id"] for r in geocode.reverse_geocode(pts, pl).collect()}
    want = _brute_nearest(set(points), places, 10.0)
    assert got == want
    assert any(v is not None for v in want.values()) and any(v is None for v in want.values())


def test_results_do_not_depend_on_ansi_mode(spark, odd_dir):
    from airlens import entrypoints as q

    def rows(name):
        return sorted(map(repr, getattr(q, name)(spark, odd_dir).collect()))

    names = ["clean_readings", "clean_series", "city_from_label", "stations_average_value", "series_station_mismatch"]
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = {n: rows(n) for n in names}
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = {n: rows(n) for n in names}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    for n in names:
        assert strict[n] == lenient[n], n


def test_forward_geocode_rules(spark):
    # Places and pairs made up for the test.
    places = spark.createDataFrame(
        [(7, "Oakford", "Ardenia", 4.0, 50.0), (3, " oakford ", "Ardenia", 5.0, 51.0),
         (1, "Oakford", "Lowlandia", 6.0, 52.0), (9, "Élan", "Ardenia", 7.0, 53.0)],
        "place_id long, name string, country string, lon double, lat double")
    pairs = spark.createDataFrame(
        [("OAKFORD", "Ardenia"), ("Oakford", "ardenia"), ("", "Ardenia"), ("  ", "Ardenia"),
         ("élan", "Ardenia"), (None, "Ardenia"), ("Oakford", None), ("OAKFORD", "Ardenia")],
        "station_native_city string, station_geopy_country string")
    got = {(r[0], r[1]): r[2] for r in geocode.forward_geocode(pairs, places).collect()}
    assert got == {("OAKFORD", "Ardenia"): 3, ("Oakford", "ardenia"): None, ("", "Ardenia"): None,
                   ("  ", "Ardenia"): None, ("élan", "Ardenia"): 9}
