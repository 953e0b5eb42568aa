"""Versions of warehouse tables, dates that changed, and documents of the API, on small rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.plans import updates
from airlens.schemas import CATEGORY
from airlens.sinks.warehouse import Warehouse

SCHEMA = T.StructType([T.StructField("v", T.LongType()), T.StructField("ds", T.StringType())])


def test_expired_versions_go_but_running_reads_keep_their_rows(spark, scratch_dir):
    table, day = Warehouse(scratch_dir), lambda n: dt.datetime(2024, 3, n)
    for n in (1, 2, 20):
        rows = spark.createDataFrame([(n, "d1")] + [(n, "d2")] * (n == 1), SCHEMA)
        table.replace_days(rows, "T", ["d1", "d2"] if n == 1 else ["d1"], published={"d1": day(n), "d2": day(n)})
    rows_of = lambda df: sorted((r["ds"], r["v"]) for r in df.collect())
    before = table.history(spark, "T", SCHEMA)
    assert table.expire(spark, "T", day(25), dt.timedelta(days=14)) == 1
    assert table.expire(spark, "T", day(25), dt.timedelta(days=14)) == 0
    left = [("d1", 2), ("d1", 20), ("d2", 1)]
    assert rows_of(table.history(spark, "T", SCHEMA)) == left
    assert rows_of(before) == [("d1", 1), *left]

    table.stage(spark.createDataFrame([(9, "d1")], SCHEMA), "T", ["d1"])  # a load that failed before its commit
    others = Warehouse(scratch_dir).free(spark, "T")  # another run leaves what it has not written
    assert len(others) == 2 and table.freeable(spark, "T") == others
    assert table.free(spark, "T") == [] and table.freeable(spark, "T") == []
    assert rows_of(table.history(spark, "T", SCHEMA)) == left
    assert rows_of(table.read(spark, "T", SCHEMA)) == [("d1", 20), ("d2", 1)]


def test_warehouse_reads_only_current_versions(spark, scratch_dir):
    table = Warehouse(scratch_dir)
    for n in range(3):
        table.replace_days(spark.createDataFrame([(n, "d1")], SCHEMA), "T", ["d1"])
    plan = table.read(spark, "T", SCHEMA)._jdf.queryExecution().executedPlan().toString()
    assert "version" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert len(table.read(spark, "T", SCHEMA).inputFiles()) >= 1 and table.read(spark, "T", SCHEMA).collect()[0]["v"] == 2


def test_changed_dates_ignore_order_but_not_repeats(spark):
    fields = "ds string, timeseriesdata_id string, `values` array<struct<timestamp:bigint,value:double>>"
    raw = lambda rows: spark.createDataFrame(rows, fields).withColumn("landed_at", F.timestamp_seconds(F.lit(5)))
    one, two = ("7", [(1, 2.0), (2, None)]), ("8", [(1, 0.0)])
    old = raw([("a", *one), ("a", *two), ("b", *one), ("c", "7", None), ("d", *two), ("f", "7", [(1, None)])])
    new = raw([("a", *two), ("a", *one), ("b", *one), ("b", *one), ("c", "7", []), ("d", "8", [(1, -0.0)]), ("e", *one), ("f", "7", [(None, 1.0)])])
    assert updates.changed_dates(old, new) == ["b", "c", "e", "f"]
