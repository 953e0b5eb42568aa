"""Readings: landing selection, the request window, flattening and cleaning.

A landed readings row is one delivered batch: ``(ds, landed_at,
timeseriesdata_id, values)``.  A run date ``ds`` may be landed more than once;
the latest landing replaces the earlier ones.  A run date's readings are the
points of its latest landing timed inside the 23 hours ending at the run
date's 00:00 UTC, both ends included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.functions import (
    CET_ZONE,
    epoch_seconds,
    in_request_window,
    integer_id,
    local_text,
    nan_to_null,
    utc_text,
    window_bounds_ms,
)
from airlens.operators.common import join_per_date


def run_dates(raw: DataFrame) -> list[str]:
    """Distinct run dates of a readings table, ascending.

    The list has one entry per calendar day of the history, so collecting it
    is bounded by the date span, not by the data volume.  Nothing is cached:
    the next query sees the dates that have landed since.
    """
    return sorted(r[0] for r in raw.select("ds").distinct().collect() if r[0] is not None)


def latest_run_date(raw: DataFrame) -> str | None:
    """Greatest run date of a readings table."""
    days = run_dates(raw)
    return days[-1] if days else None


def landings(raw: DataFrame) -> DataFrame:
    """One row per landing run: ``(ds, landed_at)``."""
    return raw.select("ds", "landed_at").distinct()


def latest_landings(raw: DataFrame) -> DataFrame:
    """The most recent landing of every run date: ``(ds, landed_at)``."""
    return raw.groupBy("ds").agg(F.max("landed_at").alias("landed_at"))


def first_landings(raw: DataFrame) -> DataFrame:
    """The earliest landing of every run date: ``(ds, landed_at)``."""
    return raw.groupBy("ds").agg(F.min("landed_at").alias("landed_at"))


def select_landing(raw: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``raw`` that belong to the landings in ``chosen`` (ds, landed_at).

    ``chosen`` has one row per run date; it becomes part of the plan, and ``raw``
    is filtered where it lies, without a shuffle.
    """
    return join_per_date(raw, chosen, on=["ds", "landed_at"], how="left_semi")


def latest_landing(raw: DataFrame) -> DataFrame:
    """Rows of every run date's most recent landing, all columns, repeats kept."""
    return select_landing(raw, latest_landings(raw))


def filter_day_window(raw: DataFrame) -> DataFrame:
    """Keep each batch's points inside its run date's request window.

    One output row per input row, points in their order; ``dropped_points``
    counts removed points (0 for a NULL array, which stays NULL).
    """
    lo, hi = window_bounds_ms(F.col("ds"))
    kept = F.filter(F.col("values"), lambda p: p["timestamp"].between(lo, hi))
    dropped = F.when(F.col("values").isNull(), F.lit(0)).otherwise(F.size(F.col("values")) - F.size(kept))
    return raw.select(
        "ds", "landed_at", "timeseriesdata_id",
        kept.alias("values"),
        dropped.cast("int").alias("dropped_points"),
    )


def highest_points(raw: DataFrame) -> DataFrame:
    """Each batch with only the points that can be its series' highest reading of the run date.

    These are the points in the request window that have the batch's greatest value, as the
    clean readings hold it.
    """
    lo, hi = window_bounds_ms(F.col("ds"))
    value = lambda p: p["value"].cast("float")
    usable = F.filter("values", lambda p: p["timestamp"].between(lo, hi) & ~F.isnan(p["value"]))
    # Bound to a lambda variable, so that the greatest value is found once.
    highest = F.transform(F.array(F.array_max(F.transform(usable, value))), lambda top: F.filter("values", lambda p: value(p) == top))
    return raw.withColumn("values", F.get(highest, 0))


def points(raw: DataFrame) -> DataFrame:
    """One row per point: the batch columns plus ``timestamp`` and ``value``.

    Empty and NULL arrays give no rows; repeated batches repeat their points.
    """
    keep = [c for c in raw.columns if c != "values"]
    return raw.select(*keep, F.inline("values"))


def window_points(raw: DataFrame) -> DataFrame:
    """Points of the given batches that lie in their run date's request window."""
    return points(raw).where(in_request_window("timestamp", "ds"))


def flatten_readings(raw: DataFrame) -> DataFrame:
    """(series id text, epoch ms, value) per point of every batch, values as landed."""
    return raw.select(
        F.col("timeseriesdata_id").alias("timeseries_data_id"), F.inline("values")
    ).select(
        "timeseries_data_id",
        F.col("timestamp").alias("timeseries_data_timestamp"),
        F.col("value").alias("timeseries_data_value"),
    )


def clean_points(pts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed clean-readings columns over window points (``ds``, id text, timestamp, value).

    ``keep`` names input columns carried along after the seven clean columns.
    """
    return pts.select(
        integer_id("timeseriesdata_id").alias("timeseriesdata_id"),
        F.col("timestamp").alias("epoch_milliseconds"),
        nan_to_null("value").cast("float").alias("value"),
        epoch_seconds("timestamp").alias("epoch_seconds"),
        utc_text("timestamp").alias("timestamp"),
        F.lit(CET_ZONE).alias("timezone"),
        F.col("ds"),
        *keep,
    )


def choose_landing(raw: DataFrame, landing: str = "latest") -> DataFrame:
    """Rows of one landing per run date: ``latest`` (the default), ``first``,
    or ``all`` for input that already holds one landing per date."""
    if landing == "latest":
        return latest_landing(raw)
    if landing == "first":
        return select_landing(raw, first_landings(raw))
    if landing == "all":
        return raw
    raise ValueError(f"unknown landing choice {landing!r}")


def clean_readings(raw: DataFrame, landing: str = "latest") -> DataFrame:
    """One typed row per point of every run date's readings (see ``choose_landing``)."""
    return clean_points(window_points(choose_landing(raw, landing)))


def series_daily_average(clean: DataFrame) -> DataFrame:
    """Mean value per (ds, series id); NULL values are ignored, NULL when none.

    The aggregation is partial on the map side, so a series that delivers
    many small batches is combined before the shuffle.
    """
    return clean.groupBy("ds", "timeseriesdata_id").agg(F.avg("value").alias("average_value"))


def reading_time_texts(raw: DataFrame) -> DataFrame:
    """Epoch seconds, UTC text and Central European text of every window point."""
    pts = window_points(latest_landing(raw))
    return pts.select(
        "timeseriesdata_id", "ds",
        F.col("timestamp").alias("epoch_milliseconds"),
        epoch_seconds("timestamp").alias("epoch_seconds"),
        utc_text("timestamp").alias("utc_text"),
        local_text("timestamp").alias("local_text"),
        F.lit(CET_ZONE).alias("timezone"),
    )


def response_series(body) -> Column:
    """The series in a readings response, as an array of ``(timeseriesdata_id, values)``.

    ``body`` is a JSON object keyed by series id, each with an array ``values``.  NULL unless
    it is one complete object: the parser stops at the end of what it was asked for, so the
    body is read as the first of two array items.  Text after the object then
    breaks the array, adds items to it or keeps the second one from being read.
    """
    mark = F.md5(body)
    items = F.from_json(
        F.concat(F.lit("["), body, F.lit(',{"'), mark, F.lit('":null}]')),
        "array<map<string, struct<`values`: array<struct<timestamp: bigint, value: double>>>>>")
    # Bound to a lambda variable, so that the text is parsed once.
    whole = F.filter(F.array(items), lambda x: (F.size(x) == 2) & F.get(x, 0).isNotNull()
                     & F.coalesce(F.map_contains_key(F.get(x, 1), mark), F.lit(False)))
    series = F.transform(whole, lambda x: F.transform(F.map_entries(F.get(x, 0)), lambda e: F.struct(
        e["key"].alias("timeseriesdata_id"), e["value"]["values"].alias("values"))))
    return F.get(series, 0)


def keyed_response_to_rows(responses: DataFrame) -> DataFrame:
    """One row per series of every readings response: ``(ds, timeseriesdata_id, values)``.

    Members beside ``values`` are dropped.  Empty and NULL arrays keep their row; a body
    that is NULL or not one complete JSON object has none.
    """
    return responses.select("ds", F.inline(response_series(F.col("body")))) \
        .select("ds", "timeseriesdata_id", "values")
