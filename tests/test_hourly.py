"""Forecasts against the day that they are for, and episodes against a plain search."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from airlens import entrypoints
from airlens.operators import episodes, forecasts
from airlens.sources import tables

HOUR = 3600


def test_forecast_is_better_than_the_day_before(spark, small_dir):
    ds = entrypoints.run_days(spark, small_dir)[-1]
    found = entrypoints.forecast_next_day(spark, small_dir)
    clean = entrypoints.clean_readings(spark, small_dir).where("value <> -999 AND timeseriesdata_id IS NOT NULL")
    hour = F.date_trunc("hour", F.timestamp_seconds("epoch_seconds"))
    values = clean.groupBy("timeseriesdata_id", hour.alias("hour")).agg(F.avg("value").alias("value"))
    before = values.select("timeseriesdata_id", (F.col("hour") + F.expr("INTERVAL 24 HOURS")).alias("hour"), F.col("value").alias("before"))
    errors = found.join(values, ["timeseriesdata_id", "hour"]).join(before, ["timeseriesdata_id", "hour"]) \
        .groupBy("timeseriesdata_id").agg(F.avg(F.abs(F.col("predicted_value") - F.col("value"))).alias("own"),
                                          F.avg(F.abs(F.col("before") - F.col("value"))).alias("other"),
                                          F.count(F.lit(1)).alias("n")).where("n >= 12").collect()
    assert len(errors) > 10 and sum(r["own"] < r["other"] for r in errors) >= 0.85 * len(errors)
    rows = found.collect()
    assert len(rows) == 24 * clean.where(F.col("ds") < ds).select("timeseriesdata_id").distinct().count()
    assert all(math.isfinite(r["predicted_value"]) for r in rows)


def test_forecast_fills_hours_and_ignores_the_day_itself(spark):
    day = 19_800 * 24 * HOUR  # 2024-03-18
    rows = [(1, day - 30 * HOUR, 4.0, "2024-03-17"), (1, day - 31 * HOUR, -999.0, "2024-03-17"), (1, day - 32 * HOUR, None, "2024-03-17"),
            (1, day - HOUR, 90.0, "2024-03-18"), (2, day, 5.0, "2024-03-18"), (3, 0, 7.0, "1970-01-01"), (3, HOUR, float("inf"), "1970-01-01")]
    clean = spark.createDataFrame(rows, "timeseriesdata_id int, epoch_seconds bigint, value float, ds string")
    found = forecasts.forecast_day(clean, "2024-03-18").collect()
    assert sorted((r["timeseriesdata_id"], r["predicted_value"]) for r in found) == [(1, 4.0)] * 24 + [(3, 7.0)] * 24


def test_episodes_match_a_plain_search(spark, small_dir):
    rng = random.Random(5)
    spots = {i: (4.0 + rng.randrange(60) * 0.15, 50.0) for i in range(1, 25)}
    station = lambda i, at: ((i, None, {}), (at, "Point"), "Feature")
    stations = spark.createDataFrame([station(i, list(p)) for i, p in spots.items()] * 2 + [station(99, None)], tables.stations(spark, small_dir).schema)
    values = {(i, c, d): rng.choice([1.0, 2.0, 3.0, 4.0, 9.5]) for i in [*spots, 99] for c in ("a", "b", "z") for d in range(1, 13)}
    name = {d: str(dt.date(2024, 2, 20) + dt.timedelta(d)) for d in range(1, 13)}
    report = [(i, c, name[d], v) for (i, c, d), v in values.items()]
    report += report[:50] + [(1, None, "2024-03-01", 99.0), (1, "a", "2024-03-09", None)]
    found = episodes.pollution_episodes(
        spark.createDataFrame(report, "station_id bigint, station_category_id string, ds string, average_value double"), stations, {"a": 9.0, "b": 3.0})

    left = {k for k, v in values.items() if k[0] != 99 and v > {"a": 9.0, "b": 3.0, "z": math.inf}[k[1]]}
    expected = []
    km = lambda a, b: 111.19 * abs(spots[a][0] - spots[b][0]) * math.cos(math.radians(50))
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            one = todo.pop()
            group.add(one)
            near = {k for k in left if k[1] == one[1] and abs(k[2] - one[2]) <= 1 and km(k[0], one[0]) <= 25}
            left -= near
            todo += near
        first = min((d, i) for i, _, d in group)
        expected.append((min(c for _, c, _ in group), name[first[0]], first[1], name[max(d for _, _, d in group)],
                         len({i for i, _, _ in group}), len(group), max(values[k] for k in group)))
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected) and len(expected) > 5


def test_stations_close_together_are_not_linked_in_pairs(spark, monkeypatch):
    sizes, components = [], episodes.connected_components

    def counted(links):
        sizes.append(links.count())
        return components(links)

    monkeypatch.setattr(episodes, "connected_components", counted)
    spots = spark.range(60).selectExpr(
        "named_struct('id', id) AS properties", "named_struct('coordinates', array(float(4.001 + id / 100000), float(50.001))) AS geometry")
    report = spark.range(60).selectExpr("id AS station_id", "'a' AS station_category_id", "explode(array('2024-03-01', '2024-03-02', '2024-03-03')) AS ds", "9.0D AS average_value")
    found = episodes.pollution_episodes(report, spots, {"a": 1.0}).collect()
    assert [(r["first_ds"], r["last_ds"], r["stations"], r["station_days"]) for r in found] == [("2024-03-01", "2024-03-03", 60, 180)]
    assert sizes == [2]
