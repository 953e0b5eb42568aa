"""A long-lived session sees readings that another process lands later."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from airlens import entrypoints as q

POINT = pa.struct([("timestamp", pa.int64()), ("value", pa.float64())])


def _land(path: str, ds: str, landed: int, value: float) -> None:
    """Made-up readings, written without the session's knowledge."""
    at = int(dt.datetime.fromisoformat(f"{ds}T00:00:00+00:00").timestamp() * 1000)
    pq.write_table(pa.table({
        "ds": [ds], "landed_at": pa.array([landed], pa.timestamp("us", tz="UTC")), "timeseriesdata_id": ["7"],
        "values": pa.array([[{"timestamp": at, "value": value}]], pa.list_(POINT)),
    }), path)


def test_new_dates_and_relandings_appear(spark, scratch_dir):
    import os
    folder = f"{scratch_dir}/raw_readings.parquet"
    os.makedirs(folder)
    means = lambda: {r["ds"]: r["average_value"] for r in q.series_daily_average(spark, scratch_dir).collect()}
    _land(f"{folder}/a.parquet", "2024-03-01", 1_000_001, 1.0)
    assert means() == {"2024-03-01": 1.0}
    _land(f"{folder}/b.parquet", "2024-03-01", 2_000_003, 9.0)
    _land(f"{folder}/c.parquet", "2024-03-02", 2_000_003, 4.0)
    assert means() == {"2024-03-01": 9.0, "2024-03-02": 4.0}
