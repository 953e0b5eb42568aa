"""Jobs and sinks: round trips, reruns, empty days and the warehouse."""

from __future__ import annotations

import pathlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens import entrypoints as q
from airlens.plans import jobs
from airlens.plans.workspace import Lake
from airlens.schemas import CLEAN_READINGS
from airlens.sinks.files import replace_days
from airlens.sinks.warehouse import LoadRejected
from airlens.sources.files import read_clean_day, read_days
from airlens.sources import tables
from tests.compare import assert_same_rows


def same(df, expected_df):
    assert_same_rows(df, expected_df.columns, [tuple(r) for r in expected_df.collect()])


def test_rewriting_relanded_dates_equals_clean_readings(spark, small_dir):
    same(q.write_clean_tables(spark, small_dir), q.clean_readings(spark, small_dir))


def test_rerun_equals_fresh_run(spark, small_dir):
    same(q.rerun_day(spark, small_dir), q.stations_average_value(spark, small_dir))


def test_backfill_equals_report(spark, small_dir):
    same(q.backfill_range(spark, small_dir), q.pollution_per_city_and_category(spark, small_dir))


def test_warehouse_replacement_equals_report(spark, small_dir):
    same(q.warehouse_replace_day(spark, small_dir), q.pollution_per_city_and_category(spark, small_dir))


def test_daily_run_publishes_the_day(spark, small_dir):
    day = q.run_days(spark, small_dir)[-1]
    same(q.daily_run(spark, small_dir, day),
         q.stations_average_value(spark, small_dir).where(F.col("ds") == day))


def test_reports_by_category_round_trip(spark, odd_dir):
    same(q.write_reports_by_category(spark, odd_dir), q.stations_average_value(spark, odd_dir))


def test_publish_matches_files_and_report(spark, small_dir):
    day = q.run_days(spark, small_dir)[0]
    got = q.publish_stations_per_city(spark, small_dir, day)
    same(got, q.stations_per_city(spark, small_dir).where(F.col("ds") == day))


def test_landing_twice_leaves_one_copy_and_other_dates(spark, small_dir, scratch_dir):
    landed = jobs.Landed.from_folder(spark, small_dir)
    lake = Lake(scratch_dir)
    d1, d2 = q.run_days(spark, small_dir)[:2]
    jobs.ingest(spark, landed, lake, [d1])
    first = jobs.ingest(spark, landed, lake, [d2])
    first_rows = [tuple(r) for r in first.collect()]
    again = jobs.ingest(spark, landed, lake, [d2])
    assert_same_rows(again, first.columns, first_rows)
    raw = read_days(spark, lake.raw("timeseriesdata"), jobs.RAW_SCHEMAS["timeseriesdata"], fmt="json")
    assert sorted(r["ds"] for r in raw.select("ds").distinct().collect()) == [d1, d2]
    same(again, jobs.landed_readings(tables.readings(spark, small_dir), [d2]))


def test_invalid_run_date_fails_before_writing(spark, small_dir, scratch_dir):
    landed = jobs.Landed.from_folder(spark, small_dir)
    with pytest.raises(ValueError):
        jobs.ingest(spark, landed, Lake(scratch_dir), ["2024-02-30"])
    with pytest.raises(ValueError):
        jobs.ingest(spark, landed, Lake(scratch_dir), ["20240301"])
    import os
    assert not os.path.exists(os.path.join(scratch_dir, "raw"))


def test_clean_and_aggregate_rerun_is_idempotent(spark, small_dir, scratch_dir):
    landed = jobs.Landed.from_folder(spark, small_dir)
    lake = Lake(scratch_dir)
    d1, d2 = q.run_days(spark, small_dir)[:2]
    jobs.run(spark, landed, lake, [d1, d2])
    before = jobs.read_warehouse(spark, lake, "stations_per_city").collect()
    summary = jobs.aggregate(spark, lake, [d2]).collect()
    after = jobs.read_warehouse(spark, lake, "stations_per_city").collect()
    assert sorted(map(repr, before)) == sorted(map(repr, after))
    counts = {r["report_name"]: r["rows_written"] for r in summary}
    assert counts["stations_per_city"] == sum(1 for r in after if r["ds"] == d2)
    cleaned = {r["table_name"]: r["rows_written"] for r in jobs.clean(spark, lake, landed.places, [d1]).collect()}
    assert cleaned["timeseriesdata"] == q.clean_readings(spark, small_dir).where(F.col("ds") == d1).count()


def test_empty_rerun_clears_the_day_only(spark, small_dir, scratch_dir):
    table = f"{scratch_dir}/clean"
    data = q.clean_readings(spark, small_dir)
    d1, d2 = q.run_days(spark, small_dir)[:2]
    replace_days(data, table, [d1, d2])
    replace_days(data.where(F.lit(False)), table, [d2])
    back = read_days(spark, table, CLEAN_READINGS)
    assert back.where(F.col("ds") == d2).count() == 0
    assert back.where(F.col("ds") == d1).count() == data.where(F.col("ds") == d1).count()


def test_warehouse_rejects_rows_of_other_dates(spark, small_dir, scratch_dir):
    lake = Lake(scratch_dir)
    report = q.pollution_per_city_and_category(spark, small_dir)
    d1, d2 = q.run_days(spark, small_dir)[:2]
    lake.warehouse.replace_days(report.where(F.col("ds") == d1), "pollution_per_city_and_category", [d1])
    with pytest.raises(LoadRejected):
        lake.warehouse.replace_days(report.where(F.col("ds").isin(d1, d2)), "pollution_per_city_and_category", [d2])
    back = jobs.read_warehouse(spark, lake, "pollution_per_city_and_category")
    assert {r["ds"] for r in back.select("ds").distinct().collect()} == {d1}


def test_reading_one_day_prunes_partitions(spark, small_dir, scratch_dir):
    table = f"{scratch_dir}/readings"
    days = q.run_days(spark, small_dir)
    replace_days(q.clean_readings(spark, small_dir), table, days)
    df = read_clean_day(spark, table, CLEAN_READINGS, days[3])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ds" in plan and days[3] in plan
    assert dict(df.dtypes)["ds"] == "string"
    assert read_clean_day(spark, table, CLEAN_READINGS, "1999-01-01").count() == 0


def test_category_rerun_removes_vanished_categories(spark, small_dir, scratch_dir):
    lake = Lake(scratch_dir)
    report = q.stations_average_value(spark, small_dir)
    d1, d2 = q.run_days(spark, small_dir)[:2]
    empty = F.when(F.col("station_category_id") == "101", "").otherwise(F.col("station_category_id"))
    report = report.where(F.col("ds").isin(d1, d2)).withColumn("station_category_id", empty)
    jobs.publish_by_category(lake, report, [d1, d2])
    same(jobs.read_by_category(spark, lake), report)
    dropped = report.select("station_category_id").where("station_category_id <> ''").first()[0]
    rerun = report.where((F.col("ds") == d1) & ~F.col("station_category_id").eqNullSafe(F.lit(dropped)))
    jobs.publish_by_category(lake, rerun, [d1])
    same(jobs.read_by_category(spark, lake), rerun.unionByName(report.where(F.col("ds") == d2)))


def test_readers_see_old_rows_until_a_load_commits(spark, scratch_dir):
    table = Lake(scratch_dir).warehouse
    schema = T.StructType([T.StructField("ds", T.StringType()), T.StructField("n", T.LongType())])
    rows = lambda *values: spark.createDataFrame(list(values), schema)
    held = lambda: sorted(tuple(r) for r in table.read(spark, "counts", schema).collect())
    table.replace_days(rows(("2024-03-01", 1), ("2024-03-02", 2)), "counts", ["2024-03-01", "2024-03-02"])
    version = table.stage(rows(("2024-03-01", 10)), "counts", ["2024-03-01", "2024-03-02"])
    assert held() == [("2024-03-01", 1), ("2024-03-02", 2)]
    table.commit(spark, "counts", ["2024-03-01", "2024-03-02"], version)
    assert held() == [("2024-03-01", 10)]
    failing = rows(("2024-03-01", 3)).withColumn("n", F.raise_error(F.lit("made-up failure")).cast("long"))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace_days(failing, "counts", ["2024-03-01"])
    assert held() == [("2024-03-01", 10)]


def test_steps_refuse_dates_the_step_before_has_not_completed(spark, small_dir, scratch_dir):
    landed, lake = jobs.Landed.from_folder(spark, small_dir), Lake(scratch_dir)
    day, other = q.run_days(spark, small_dir)[:2]
    jobs.ingest(spark, landed, lake, [day])
    with pytest.raises(jobs.StepMissing):
        jobs.aggregate(spark, lake, [day])
    jobs.clean(spark, lake, landed.places, [day])
    before = jobs.read_clean(spark, lake, "timeseriesdata").count()
    with pytest.raises(jobs.StepMissing):
        jobs.clean(spark, lake, landed.places, [day, other])
    for file in pathlib.Path(lake.raw("timeseriesdata")).rglob("part-*"):
        file.write_text("")  # the raw readings of the day are lost
        file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(jobs.LostBatches):
        jobs.clean(spark, lake, landed.places, [day])
    assert before > 0 and jobs.read_clean(spark, lake, "timeseriesdata").count() == before


def test_landing_a_day_writes_four_folders_once(spark, small_dir, scratch_dir):
    landed = jobs.Landed.from_folder(spark, small_dir)
    day = q.run_days(spark, small_dir)[0]
    first = jobs.land_day(spark, landed, scratch_dir, day).count()
    assert jobs.land_day(spark, landed, scratch_dir, day).count() == first > 0
    assert sorted(p.name for p in pathlib.Path(scratch_dir, day).iterdir()) == sorted(jobs.RAW_RESOURCES)


def test_published_reports_equal_the_reports(spark, small_dir):
    same(q.published_station_counts(spark, small_dir), q.stations_per_city(spark, small_dir))


def test_date_without_readings_runs_and_publishes_empty_means(spark, small_dir, scratch_dir):
    landed = jobs.Landed.from_folder(spark, small_dir)
    lake = Lake(scratch_dir)
    day = "2030-01-01"
    assert jobs.ingest(spark, landed, lake, [day]).count() == 0
    cleaned = {r["table_name"]: r["rows_written"] for r in jobs.clean(spark, lake, landed.places, [day]).collect()}
    assert cleaned["timeseriesdata"] == 0 and cleaned["stations"] > 0
    jobs.aggregate(spark, lake, [day])
    report = jobs.read_published(spark, lake, "stations_average_value", [day])
    assert report.count() == cleaned["stations"]
    assert report.where(F.col("average_value").isNotNull()).count() == 0


def test_validation_routes_every_point_once(spark, odd_dir, scratch_dir):
    from airlens.functions import integer_id
    from airlens.operators.readings import latest_landing, points

    raw = tables.readings(spark, odd_dir)
    days = q.run_days(spark, odd_dir)
    lake = Lake(scratch_dir)
    quarantine = jobs.validate(spark, raw, lake, days)
    accepted = jobs.read_clean(spark, lake, "timeseriesdata", days)
    good_rows = latest_landing(raw).where(integer_id("timeseriesdata_id").isNotNull())
    landed_points = points(good_rows).count()
    point_rejects = quarantine.where(F.col("epoch_milliseconds").isNotNull()).count()
    assert accepted.count() + point_rejects == landed_points
    assert accepted.where(F.col("value").isNull() | (F.col("value") == -999)).count() == 0
