"""Wide catalog rows are not shuffled for every run date."""

from __future__ import annotations

from airlens.operators import reports
from airlens.schemas import CLEAN_STATIONS


def test_station_rows_meet_their_means_before_they_are_stamped(spark):
    row = {name: None for name in CLEAN_STATIONS.fieldNames()}
    stations = spark.createDataFrame([row | {"station_id": 1, "timeseries_id": " 07 "}] * 2 + [row | {"station_id": 2, "timeseries_id": "x"}], CLEAN_STATIONS)
    means = spark.createDataFrame([("d1", 7, 1.5), ("d3", 7, 2.5), ("d1", None, 9.0)], "ds string, timeseriesdata_id long, average_value double")
    report = reports.stations_average_value(stations, means, ["d1", "d2"])
    found = sorted(((r["station_id"], r["ds"], r["average_value"]) for r in report.collect()), key=str)
    assert found == [(1, "d1", 1.5)] * 2 + [(1, "d2", None)] * 2 + [(2, "d1", None), (2, "d2", None)]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join")
