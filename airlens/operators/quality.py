"""Data-quality checks on the landed catalogs and readings.

Each check is a plain aggregation or join, so it runs over the whole history
in one plan.  Per-batch counts use array functions on the landed arrays and
are summed afterwards; nothing collects a series' points into one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.functions import (
    HOUR_MS,
    city_from_label,
    epoch_seconds,
    integer_id,
    utc_text,
    window_bounds_ms,
)
from airlens.operators.catalogs import flatten_series, flatten_stations
from airlens.operators.common import join_per_date
from airlens.operators.readings import choose_landing, latest_landing, points
from airlens.schemas import FACETS

SENTINEL = -999.0
ALL_HOURS_MASK = (1 << 24) - 1


def _in_window(p: Column, lo: Column, hi: Column) -> Column:
    return p["timestamp"].between(lo, hi)


def readings_quality_by_day(raw: DataFrame) -> DataFrame:
    """Batches, points, window, NULL, NaN, sentinel and hour coverage per (ds, series text).

    Every batch is summarised with array functions, then the summaries are
    summed per series and day.  Hours are a 24-bit mask (bit i for the i-th
    hour of the window) merged with ``bit_or``, so distinct hours need no
    second pass and a series with many small batches combines map-side.
    """
    lo, hi = window_bounds_ms(F.col("ds"))
    vals = F.coalesce(F.col("values"), F.array().cast("array<struct<timestamp:bigint,value:double>>"))
    inw = F.filter(vals, lambda p: _in_window(p, lo, hi))
    first_hour = F.floor(lo / HOUR_MS)
    mask = F.aggregate(
        inw, F.lit(0).cast("long"),
        lambda acc, p: acc.bitwiseOR(
            F.pow(F.lit(2.0), F.floor(p["timestamp"] / HOUR_MS) - first_hour).cast("long")
        ),
    )
    per_batch = latest_landing(raw).select(
        "ds", "timeseriesdata_id",
        F.size(vals).alias("points"),
        F.size(inw).alias("in_window"),
        F.size(F.filter(inw, lambda p: p["value"].isNull())).alias("null_values"),
        F.size(F.filter(inw, lambda p: F.isnan(p["value"]))).alias("nan_values"),
        F.size(F.filter(inw, lambda p: p["value"] == SENTINEL)).alias("sentinel_values"),
        mask.alias("hours"),
    )
    agg = per_batch.groupBy("ds", "timeseriesdata_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("points").cast("long").alias("points"),
        F.sum("in_window").cast("long").alias("in_window"),
        F.sum("null_values").cast("long").alias("null_values"),
        F.sum("nan_values").cast("long").alias("nan_values"),
        F.sum("sentinel_values").cast("long").alias("sentinel_values"),
        F.bit_or("hours").alias("_mask"),
    )
    distinct_hours = F.bit_count(F.col("_mask")).cast("long")
    return agg.select(
        "ds", "timeseriesdata_id", "batches", "points", "in_window", "null_values",
        "nan_values", "sentinel_values",
        distinct_hours.alias("distinct_hours"),
        (F.lit(24) - distinct_hours).cast("long").alias("missing_hours"),
    )


def validate_readings(raw: DataFrame, landing: str = "latest",
                      keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split the latest landings into accepted clean points and a quarantine.

    Returns ``(accepted, quarantine)``.  A whole batch is rejected for a bad
    series id, a NULL array or an empty array; otherwise each point is
    rejected when outside the request window, NULL or NaN, or the sentinel
    -999.  Every landed point ends in exactly one of the two outputs.
    ``landing`` picks the landing per run date as in ``choose_landing``;
    ``keep`` names input columns carried to both outputs.
    """
    latest = choose_landing(raw, landing).withColumn("_sid", integer_id("timeseriesdata_id"))
    row_reason = (
        F.when(F.col("_sid").isNull(), "bad_id")
        .when(F.col("values").isNull(), "null_batch")
        .when(F.size("values") == 0, "empty_batch")
    )
    flagged = latest.withColumn("_row_reason", row_reason)
    bad_rows = flagged.where(F.col("_row_reason").isNotNull()).select(
        "ds", "timeseriesdata_id", F.col("_row_reason").alias("reason"),
        F.lit(None).cast("long").alias("epoch_milliseconds"), F.lit(None).cast("double").alias("value"),
        *keep,
    )
    lo, hi = window_bounds_ms(F.col("ds"))
    pts = points(flagged.where(F.col("_row_reason").isNull()))
    point_reason = (
        F.when(F.col("timestamp").isNull() | ~F.col("timestamp").between(lo, hi), "outside_window")
        .when(F.col("value").isNull() | F.isnan("value"), "missing_value")
        .when(F.col("value") == SENTINEL, "sentinel")
    )
    judged = pts.withColumn("reason", point_reason)
    bad_points = judged.where(F.col("reason").isNotNull()).select(
        "ds", "timeseriesdata_id", "reason",
        F.col("timestamp").alias("epoch_milliseconds"), "value", *keep,
    )
    accepted = judged.where(F.col("reason").isNull()).select(
        F.col("_sid").alias("timeseriesdata_id"),
        F.col("timestamp").alias("epoch_milliseconds"),
        F.col("value").cast("float").alias("value"),
        epoch_seconds("timestamp").alias("epoch_seconds"),
        utc_text("timestamp").alias("timestamp"),
        F.lit("CET").alias("timezone"),
        "ds", *keep,
    )
    return accepted, bad_rows.unionByName(bad_points)


def quarantine_readings(raw: DataFrame) -> DataFrame:
    """Rejected batches and points of the latest landings, with a reason."""
    return validate_readings(raw)[1]


def station_catalog_issues(stations: DataFrame) -> DataFrame:
    """One row per (catalog row, issue) for rows that lose data or geocode badly."""
    coords = F.col("geometry.coordinates")
    lon, lat = F.get(coords, 0), F.get(coords, 1)
    series = F.col("properties.timeseries")
    no_position = (
        F.col("geometry").isNull() | coords.isNull() | (F.size(coords) < 2)
        | lon.isNull() | lat.isNull() | F.isnan(lon) | F.isnan(lat)
    )
    city = city_from_label("properties.label")
    def lacks_a_facet(m: Column) -> Column:
        has_all = F.lit(True)
        for f in FACETS:
            has_all = has_all & F.coalesce(F.map_contains_key(m, f), F.lit(False))
        return ~has_all

    lacks_facet = F.exists(F.map_values(series), lacks_a_facet)
    repeated = stations.groupBy(F.col("properties.id").alias("_id")).agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") > 1).select("_id")
    flagged = stations.join(repeated, stations["properties.id"] == repeated["_id"], "left")
    issues = F.array(
        F.when(series.isNull() | (F.size(series) == 0), F.lit("no_series")),
        F.when(no_position, F.lit("no_position")),
        F.when((lon == 0) & (lat == 0), F.lit("zero_position")),
        F.when(city.isNull() | (city == ""), F.lit("no_city")),
        F.when(F.col("_id").isNotNull(), F.lit("id_repeated")),
        F.when(F.coalesce(lacks_facet, F.lit(False)), F.lit("missing_facet")),
    )
    return flagged.select(
        F.col("properties.id").alias("station_id"),
        F.col("properties.label").alias("station_label"),
        F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"),
    )


def series_without_readings(report: DataFrame) -> DataFrame:
    """Station series with no usable mean on a run date."""
    return report.where(F.col("average_value").isNull()).select(
        "ds", "station_id", "timeseries_id", "station_category_id"
    ).distinct()


def orphan_readings(clean: DataFrame, clean_stations: DataFrame) -> DataFrame:
    """Readings per (ds, series) whose series no station lists."""
    counts = clean.groupBy("ds", "timeseriesdata_id").agg(F.count(F.lit(1)).alias("points"))
    listed = clean_stations.select(integer_id("timeseries_id").alias("timeseriesdata_id")) \
        .where(F.col("timeseriesdata_id").isNotNull()).distinct()
    return counts.join(listed, on="timeseriesdata_id", how="left_anti").select(
        "ds", "timeseriesdata_id", "points"
    )


def series_station_mismatch(series: DataFrame, stations: DataFrame) -> DataFrame:
    """Each series' embedded station against the catalog stations listing the series."""
    s = series.select(
        integer_id("id").alias("timeseries_id"),
        F.col("station.properties.id").alias("series_station_id"),
    ).where(F.col("timeseries_id").isNotNull()).distinct()
    listed = flatten_stations(stations).select(
        integer_id("timeseries_id").alias("timeseries_id"), "station_id"
    ).where(F.col("timeseries_id").isNotNull() & F.col("station_id").isNotNull()).distinct()
    ids = listed.groupBy("timeseries_id").agg(
        F.array_sort(F.collect_list("station_id")).alias("catalog_station_ids")
    )
    joined = s.join(ids, on="timeseries_id", how="left").withColumn(
        "catalog_station_ids",
        F.coalesce(F.col("catalog_station_ids"), F.array().cast("array<bigint>")),
    )
    ids_col = F.col("catalog_station_ids")
    status = (
        F.when(F.size(ids_col) == 0, "missing")
        .when((F.size(ids_col) == 1) & (ids_col[0] == F.col("series_station_id")), "agree")
        .otherwise("disagree")
    )
    return joined.select("timeseries_id", "series_station_id", "catalog_station_ids", status.alias("status"))


def _series_batches(batches: DataFrame) -> DataFrame:
    """``(ds, timeseriesdata_id, all)``: each series' batches of a run date as an array of ``(role, values)``.

    Batches are shuffled as they are, so a task holds arrays of points and no entry for each point.
    """
    return batches.where(F.size("values") > 0).select("ds", "timeseriesdata_id", "role", "values") \
        .repartition("ds", "timeseriesdata_id").groupBy("ds", "timeseriesdata_id") \
        .agg(F.collect_list(F.struct("role", "values")).alias("all"))


def _in_order(batches: str) -> Column:
    """All points of an array of batches by timestamp, role and value; NULL comes first and NaN last."""
    return F.sort_array(F.flatten(F.transform(batches, lambda b: F.transform(b["values"], lambda p: F.struct(
        p["timestamp"].alias("timestamp"), b["role"].alias("role"), p["value"].alias("value"))))))


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Repeated batches over all landings and repeated points within the latest landing."""
    # Rows are compared through a 128-bit fingerprint (two independent 64-bit
    # hashes), so the shuffle carries a few bytes per distinct row instead of
    # whole batches.  Hashes skip NULLs, so NULL fields are marked; -0.0 is folded
    # into 0.0 first, as equality does.
    pts = F.transform("values", lambda p: F.struct(
        p["timestamp"].isNull(), p["timestamp"], p["value"].isNull(), p["value"] + F.lit(0.0)))
    size = F.coalesce(F.size("values"), F.lit(-1))
    h1 = F.xxhash64("ds", "landed_at", "timeseriesdata_id", size, pts)
    h2 = F.xxhash64(pts, F.lit("second"), size, "timeseriesdata_id", "landed_at", "ds")
    rows = raw.groupBy("ds", F.col("values").isNull().alias("_null"), h1.alias("_h1"), h2.alias("_h2")) \
        .agg(F.count(F.lit(1)).alias("_n")) \
        .groupBy("ds").agg(F.sum(F.col("_n") - 1).cast("long").alias("duplicate_rows"))
    before = lambda i: F.get("points", i - 1)
    # Values are in order, so they conflict where one differs from the value before it; NaN equals NaN.
    conflicts = F.filter("points", lambda p, i: (i > 0) & before(i)["timestamp"].eqNullSafe(p["timestamp"])
                         & ~before(i)["value"].eqNullSafe(p["value"]))
    times = lambda some: F.size(F.array_distinct(some["timestamp"]))
    series = _series_batches(latest_landing(raw).withColumn("role", F.lit(1))) \
        .withColumn("found", F.flatten("all.values")).withColumn("repeated", F.size("found") - times(F.col("found")))
    # Only series with a repeated time are put in order.
    pts = series.withColumn("points", F.when(F.col("repeated") > 0, _in_order("all"))) \
        .select("ds", "repeated", F.when(F.col("repeated") > 0, times(conflicts)).otherwise(0).alias("conflicts")) \
        .groupBy("ds").agg(F.sum("repeated").cast("long").alias("duplicate_points"),
                           F.sum("conflicts").cast("long").alias("conflicting_points"))
    out = rows.join(pts, on="ds", how="left")
    return out.select(
        "ds", "duplicate_rows",
        F.coalesce("duplicate_points", F.lit(0).cast("long")).alias("duplicate_points"),
        F.coalesce("conflicting_points", F.lit(0).cast("long")).alias("conflicting_points"),
    )


def late_landings(raw: DataFrame) -> DataFrame:
    """Run dates landed more than once and how the last landing changed their points."""
    per_ds = raw.groupBy("ds").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.countDistinct("landed_at").alias("landings"),
        F.count(F.lit(1)).alias("_rows"),
    ).where(F.col("landings") >= 2)
    ends = per_ds.select("ds", "first_landed_at", "last_landed_at")
    tagged = join_per_date(raw, ends, on="ds", how="inner").withColumn(
        "_role",
        F.when(F.col("landed_at") == F.col("first_landed_at"), 1)
        .when(F.col("landed_at") == F.col("last_landed_at"), 2),
    ).where(F.col("_role").isNotNull())
    row_counts = tagged.groupBy("ds").agg(
        F.count(F.when(F.col("_role") == 1, True)).alias("rows_first"),
        F.count(F.when(F.col("_role") == 2, True)).alias("rows_last"),
    )
    after, before = (lambda i: F.get("points", i + 1)), (lambda i: F.get("keys", i - 1))
    # The last of a landing's points at a time has the greatest value.
    keys = F.filter("points", lambda p, i: after(i).isNull() | ~after(i)["timestamp"].eqNullSafe(p["timestamp"])
                    | (after(i)["role"] != p["role"]))
    in_first = lambda p, i: (i > 0) & before(i)["timestamp"].eqNullSafe(p["timestamp"])
    added = F.filter("keys", lambda p, i: (p["role"] == 2) & ~in_first(p, i))
    revised = F.filter("keys", lambda p, i: (p["role"] == 2) & in_first(p, i) & ~before(i)["value"].eqNullSafe(p["value"]))
    changes = _series_batches(tagged.withColumnRenamed("_role", "role")) \
        .select("ds", _in_order("all").alias("points")).select("ds", keys.alias("keys")) \
        .select("ds", F.size(added).alias("added"), F.size(revised).alias("revised")) \
        .groupBy("ds").agg(F.sum("added").alias("points_added"), F.sum("revised").alias("values_revised"))
    out = per_ds.join(row_counts, on="ds", how="left").join(changes, on="ds", how="left")
    return out.select(
        "ds", "first_landed_at", "last_landed_at", "landings",
        F.col("rows_first").cast("long"), F.col("rows_last").cast("long"),
        F.coalesce("points_added", F.lit(0)).cast("long").alias("points_added"),
        F.coalesce("values_revised", F.lit(0)).cast("long").alias("values_revised"),
    )


def unknown_categories(stations: DataFrame, categories: DataFrame) -> DataFrame:
    """Station series whose category is missing or not in the category catalog."""
    flat = flatten_stations(stations).select(
        "station_id", "timeseries_id",
        F.col("timeseries_category_id").alias("category_id"),
        F.col("timeseries_category_label").alias("category_label"),
    )
    known = categories.select(F.col("id").alias("category_id")).where(F.col("category_id").isNotNull()).distinct()
    return flat.join(known, on="category_id", how="left_anti").select(
        "station_id", "timeseries_id", "category_id", "category_label"
    ).distinct()


def series_uom_conflicts(series: DataFrame, stations: DataFrame) -> DataFrame:
    """Categories whose series report in more than one unit of measure."""
    s = flatten_series(series).select(
        integer_id("timeseries_id").alias("_sid"), "timeseries_uom"
    ).where(F.col("_sid").isNotNull())
    cats = flatten_stations(stations).select(
        integer_id("timeseries_id").alias("_sid"), F.col("timeseries_category_id").alias("category_id")
    ).where(F.col("_sid").isNotNull()).distinct()
    joined = s.join(cats, on="_sid", how="inner")
    units = joined.groupBy("category_id").agg(
        F.array_sort(F.collect_set("timeseries_uom")).alias("units"),
        F.countDistinct("_sid").alias("series"),
    )
    return units.where(F.size("units") >= 2).select("category_id", "units", "series")


def station_label_changes(stations: DataFrame) -> DataFrame:
    """Every pair of different labels among the catalog rows of a station, NULL first."""
    label = F.col("properties.label")
    labels = stations.where(F.col("properties.id").isNotNull()).groupBy(F.col("properties.id").alias("station_id")) \
        .agg(F.sort_array(F.collect_set(F.struct(label.alias("label")))).alias("labels"))
    return labels.select("station_id", F.posexplode("labels").alias("_at", "first"), "labels") \
        .select("station_id", F.col("first.label").alias("first_label"),
                F.explode(F.slice("labels", F.col("_at") + 2, F.size("labels"))).alias("second")) \
        .select("station_id", "first_label", F.col("second.label").alias("second_label"))
