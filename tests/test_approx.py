"""Approximate aggregates stay within their error bounds of the exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airlens import entrypoints as q
from airlens.operators.insights import series_categories


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_series_estimate_within_ten_percent(spark, folder, request):
    d = request.getfixturevalue(folder)
    report = q.stations_average_value(spark, d)
    exact = report.groupBy("station_native_city", "ds").agg(
        F.countDistinct(F.when(F.col("average_value").isNotNull(), F.col("timeseries_id"))).alias("n"))
    got = q.approx_series_per_city(spark, d)
    cond = exact["station_native_city"].eqNullSafe(got["station_native_city"]) & (exact["ds"] == got["ds"])
    rows = exact.join(got, cond, how="full").select("n", "approx_series").collect()
    assert len(rows) == exact.count() == got.count()
    for r in rows:
        assert abs(r["approx_series"] - r["n"]) <= 0.1 * r["n"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_percentiles_within_rank_tolerance(spark, folder, request):
    d = request.getfixturevalue(folder)
    clean = q.clean_readings(spark, d).where(F.col("value").isNotNull() & F.col("timeseriesdata_id").isNotNull())
    joined = clean.join(series_categories(q.station_snapshot(spark, d)), on="timeseriesdata_id")
    groups = defaultdict(list)
    for r in joined.select("ds", "station_category_id", "value").collect():
        groups[(r[0], r[1])].append(r[2])
    got = {(r["ds"], r["station_category_id"]): r for r in q.approx_category_percentiles(spark, d).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row["readings"] == n
        for qq, col in ((0.5, "p50"), (0.9, "p90"), (0.98, "p98")):
            target = math.ceil(qq * n)
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{col} {v} is not a value of group {key}"
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9
