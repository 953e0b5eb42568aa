"""Analytic views over the readings and the reports.

Readings are aggregated per series before they meet any station or category
mapping, so a series that delivers a large share of all points (a push
monitor) is combined map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions import HOUR_MS, hour_bit, integer_id, local_ntz
from airlens.operators.common import explode_days

HOURS_PER_DAY = 24


def _day_number(ds: str | Column) -> Column:
    c = F.col(ds) if isinstance(ds, str) else ds
    return F.unix_date(F.to_date(c))


def series_categories(clean_stations: DataFrame) -> DataFrame:
    """Distinct (integer series id, category id) pairs listed by the stations."""
    return clean_stations.select(
        integer_id("timeseries_id").alias("timeseriesdata_id"), "station_category_id"
    ).where(F.col("timeseriesdata_id").isNotNull()).distinct()


def labelled_city_pollution(city_pollution: DataFrame, categories: DataFrame) -> DataFrame:
    """Report 2 with the category label attached (NULL when no id matches)."""
    labels = categories.groupBy("id").agg(F.min("label").alias("category_label"))
    joined = city_pollution.join(
        labels, city_pollution["station_category_id"] == labels["id"], "left"
    )
    return joined.select(
        "station_native_city", "station_category_id", "ds", "city_average_value", "category_label"
    )


def top_cities_per_pollutant(city_pollution: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` label cities with the highest mean per run date and pollutant.

    Ties go to the city first in code-point order.  The rank filter lets Spark
    keep only the leading rows of each group before the window shuffle.
    """
    w = Window.partitionBy("ds", "station_category_id").orderBy(
        F.desc("city_average_value"), F.asc("station_native_city")
    )
    ranked = city_pollution.where(
        F.col("station_native_city").isNotNull()
        & F.col("station_category_id").isNotNull()
        & F.col("city_average_value").isNotNull()
    ).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "ds", "station_category_id", F.col("rank").cast("int"), "station_native_city", "city_average_value"
    )


def hourly_value_counts(clean: DataFrame) -> DataFrame:
    """Distinct whole UTC hours with a value per (ds, series id).

    Hours are the bits of one number, so that a series and day is all that is held while
    readings are added up.
    """
    on_hour = (F.col("epoch_milliseconds") % HOUR_MS == 0) & F.col("value").isNotNull()
    return clean.where(on_hour).groupBy("ds", "timeseriesdata_id").agg(
        F.bit_count(F.bit_or(hour_bit(F.floor(F.col("epoch_milliseconds") / HOUR_MS)))).alias("hours_with_value")
    )


def daily_coverage(clean_stations: DataFrame, clean: DataFrame, days: list[str]) -> DataFrame:
    """Share of the 24 hourly readings received per station series and run date."""
    keys = explode_days(
        clean_stations.select("station_id", "timeseries_id").distinct(), days
    ).withColumn("_sid", integer_id("timeseries_id"))
    hours = hourly_value_counts(clean).withColumnRenamed("timeseriesdata_id", "_sid")
    joined = keys.join(hours, on=["ds", "_sid"], how="left")
    h = F.coalesce(F.col("hours_with_value"), F.lit(0)).cast("long")
    return joined.select(
        "ds", "station_id", "timeseries_id",
        h.alias("hours_with_value"), (h / F.lit(float(HOURS_PER_DAY))).alias("coverage"),
    )


def _partial_means(df: DataFrame, keys: list) -> DataFrame:
    """Sum and count of non-NULL values per key: the mergeable part of a mean."""
    return df.groupBy(*keys).agg(
        F.sum(F.col("value").cast("double")).alias("_sum"), F.count("value").alias("_n")
    )


def hourly_category_profile(clean: DataFrame, clean_stations: DataFrame) -> DataFrame:
    """Mean reading per pollutant and Central European hour of day over all days."""
    per_series = _partial_means(
        clean.where(F.col("timeseriesdata_id").isNotNull()).withColumn(
            "local_hour", F.hour(local_ntz("epoch_milliseconds")).cast("int")
        ),
        ["timeseriesdata_id", "local_hour"],
    )
    joined = per_series.join(series_categories(clean_stations), on="timeseriesdata_id", how="inner")
    out = joined.groupBy("station_category_id", "local_hour").agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("readings")
    )
    return out.select(
        "station_category_id", "local_hour",
        F.when(F.col("readings") > 0, F.col("_sum") / F.col("readings")).alias("mean_value"),
        F.col("readings").cast("long"),
    )


def series_daily_statistics(clean: DataFrame) -> DataFrame:
    """Count, least, greatest and mean of the values per (ds, series id), next to report 1's mean.

    NULL values are ignored; groups of only NULL values have count 0 and
    NULL statistics.  One pass with map-side partial aggregation.
    """
    return clean.groupBy("ds", "timeseriesdata_id").agg(
        F.count("value").alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("average_value"),
    )


def local_day_series_average(clean: DataFrame) -> DataFrame:
    """Series means over Central European calendar days."""
    return clean.groupBy(
        "timeseriesdata_id", F.to_date(local_ntz("epoch_milliseconds")).alias("local_date")
    ).agg(F.avg("value").alias("average_value"), F.count("value").alias("readings"))


def rolling_week_series_average(daily_average: DataFrame, days: int = 7) -> DataFrame:
    """Mean of a series' daily means over the run dates ``ds - 6`` to ``ds``."""
    w = (
        Window.partitionBy("timeseriesdata_id")
        .orderBy(_day_number("ds"))
        .rangeBetween(-(days - 1), 0)
    )
    base = daily_average.where(F.col("timeseriesdata_id").isNotNull())
    return base.select(
        "ds", "timeseriesdata_id",
        F.avg("average_value").over(w).alias("rolling_average"),
        F.count("average_value").over(w).cast("int").alias("days_used"),
    )


def daily_peak_hour(clean: DataFrame) -> DataFrame:
    """Highest reading per run date and series, with the earliest time it occurred."""
    best = F.max(F.struct(
        F.col("value"), (-F.col("epoch_milliseconds")).alias("neg_ms"), F.col("timestamp")
    )).alias("_b")
    agg = clean.where(
        F.col("timeseriesdata_id").isNotNull() & F.col("value").isNotNull()
    ).groupBy("ds", "timeseriesdata_id").agg(best)
    return agg.select(
        "ds", "timeseriesdata_id",
        F.col("_b.value").alias("peak_value"),
        (-F.col("_b.neg_ms")).alias("peak_epoch_milliseconds"),
        F.col("_b.timestamp").alias("peak_timestamp"),
    )


def category_day_summary(report: DataFrame) -> DataFrame:
    """Stations, series and the spread of series means per run date and pollutant."""
    has = F.col("average_value").isNotNull()
    return report.groupBy("ds", "station_category_id").agg(
        F.countDistinct("station_id").alias("stations"),
        F.countDistinct("timeseries_id").alias("series"),
        F.countDistinct(F.when(has, F.col("timeseries_id"))).alias("series_with_data"),
        F.min("average_value").alias("min_average"),
        F.max("average_value").alias("max_average"),
        F.avg("average_value").alias("mean_average"),
    )


def _missing_city(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def station_city_disagreement(clean_stations: DataFrame) -> DataFrame:
    """Label city against geocoded city per station."""
    label, geo = F.col("station_native_city"), F.col("station_geopy_city")
    status = (
        F.when(_missing_city(label) & _missing_city(geo), "neither")
        .when(_missing_city(label), "no_label_city")
        .when(_missing_city(geo), "no_geocoded_city")
        .when(F.lower(F.trim(label)) == F.lower(F.trim(geo)), "same")
        .otherwise("different")
    )
    return clean_stations.select("station_id", "station_native_city", "station_geopy_city").distinct() \
        .withColumn("status", status)


def threshold_exceedance_days(report: DataFrame, limits: dict[str, float]) -> DataFrame:
    """Days whose mean exceeds the category's limit, per station series."""
    limit_map = F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(float(v)))])
    limited = report.where(F.col("station_category_id").isin(list(limits))).withColumn(
        "_limit", F.element_at(limit_map, F.col("station_category_id"))
    )
    return limited.groupBy("station_id", "timeseries_id", "station_category_id").agg(
        F.countDistinct(F.when(F.col("average_value") > F.col("_limit"), F.col("ds"))).alias("days_over"),
        F.countDistinct(F.when(F.col("average_value").isNotNull(), F.col("ds"))).alias("days_with_data"),
    )


def stations_per_state_rollup(clean_stations: DataFrame, days: list[str]) -> DataFrame:
    """Station counts at country, state and city level with subtotals, per run date."""
    one = clean_stations.groupBy("station_id").agg(
        F.min(F.struct("station_geopy_country", "station_geopy_state", "station_geopy_city")).alias("_a")
    ).select("station_id", "_a.*")
    rolled = one.rollup("station_geopy_country", "station_geopy_state", "station_geopy_city").agg(
        F.countDistinct("station_id").alias("number_of_stations"), F.grouping_id().alias("_g")
    ).where(F.col("_g") < 7)
    level = F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "state").otherwise("country")
    return explode_days(rolled.withColumn("level", level), days).select(
        "ds", "level", "station_geopy_country", "station_geopy_state", "station_geopy_city",
        "number_of_stations",
    )


def city_pollution_day_change(city_pollution: DataFrame) -> DataFrame:
    """Each city and category mean next to the previous run date's mean."""
    w = (
        Window.partitionBy("station_native_city", "station_category_id")
        .orderBy(_day_number("ds"))
        .rangeBetween(-1, -1)
    )
    prev = F.max("city_average_value").over(w)
    return city_pollution.select(
        "station_native_city", "station_category_id", "ds", "city_average_value",
        prev.alias("previous_average"),
    ).withColumn("change", F.col("city_average_value") - F.col("previous_average"))


def series_activity_span(clean: DataFrame) -> DataFrame:
    """First and last reading time, active days and readings per series."""
    return clean.groupBy("timeseriesdata_id").agg(
        F.min("epoch_milliseconds").alias("first_epoch_milliseconds"),
        F.max("epoch_milliseconds").alias("last_epoch_milliseconds"),
        F.countDistinct(F.when(F.col("value").isNotNull(), F.col("ds"))).alias("active_days"),
        F.count("value").alias("readings"),
    )


def approx_series_per_city(report: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct reporting series per label city and run date (HyperLogLog++)."""
    return report.groupBy("station_native_city", "ds").agg(
        F.approx_count_distinct(
            F.when(F.col("average_value").isNotNull(), F.col("timeseries_id")), rsd
        ).alias("approx_series")
    )


def approx_category_percentiles(clean: DataFrame, clean_stations: DataFrame,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 98th percentile of readings per pollutant and day."""
    vals = clean.where(F.col("value").isNotNull() & F.col("timeseriesdata_id").isNotNull())
    joined = vals.join(series_categories(clean_stations), on="timeseriesdata_id", how="inner")
    agg = joined.groupBy("ds", "station_category_id").agg(
        F.count("value").alias("readings"),
        F.percentile_approx("value", [0.5, 0.9, 0.98], accuracy).alias("_p"),
    )
    return agg.select(
        "ds", "station_category_id", "readings",
        F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p98"),
    )


def series_hours_over_limit(clean: DataFrame, flat_stations: DataFrame, days: list[str],
                            limits: dict[str, float]) -> DataFrame:
    """Hours per run date and station series with a reading over its category's limit.

    Each series and run date becomes one row before it meets the stations: the hours with a
    reading, and those over each limit, are the bits of one number each.
    """
    steps = sorted({float(v) for v in limits.values()})
    series = flat_stations.where(F.col("timeseries_category_id").isin(list(limits))).select(
        "station_id", "timeseries_id", F.col("timeseries_category_id").alias("station_category_id"),
        integer_id("timeseries_id").alias("_sid")).distinct()
    bit = hour_bit(F.floor(F.col("epoch_seconds") / 3600))
    hours = clean.where(F.col("value").isNotNull()).groupBy("ds", F.col("timeseriesdata_id").alias("_sid")).agg(
        F.bit_or(bit).alias("_known"),
        *[F.bit_or(F.when(F.col("value") > limit, bit)).alias(f"_over{n}") for n, limit in enumerate(steps)])
    over = F.coalesce(F.lit(None).cast("long"), *[F.when(F.col("station_category_id") == k, F.col(f"_over{steps.index(float(v))}")) for k, v in limits.items()])
    keys = ["ds", "station_id", "timeseries_id", "station_category_id"]
    counts = series.join(hours, "_sid").select(
        *keys, F.bit_count(over).cast("long").alias("hours_over"), F.bit_count("_known").cast("long").alias("hours_with_data"))
    on = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in keys]
    return explode_days(series.drop("_sid"), days).alias("a").join(counts.alias("b"), on, "left").select(
        *[f"a.{c}" for c in keys], F.coalesce("hours_over", F.lit(0)).alias("hours_over"),
        F.coalesce("hours_with_data", F.lit(0)).alias("hours_with_data"))


def category_unit_mix_by_day(clean: DataFrame, flat_stations: DataFrame, flat_series: DataFrame) -> DataFrame:
    """Readings per run date, category and unit, with the unit's share of the category's day.

    Readings are counted per series before any join.
    """
    counts = clean.where(F.col("value").isNotNull() & F.col("timeseriesdata_id").isNotNull()) \
        .groupBy("ds", F.col("timeseriesdata_id").alias("_sid")).agg(F.count(F.lit(1)).alias("_n"))
    categories = flat_stations.select(integer_id("timeseries_id").alias("_sid"),
                                      F.col("timeseries_category_id").alias("category_id")).distinct()
    units = flat_series.select(integer_id("timeseries_id").alias("_sid"), F.col("timeseries_uom").alias("uom")).distinct()
    mixed = counts.join(categories, "_sid").join(units, "_sid", "left") \
        .groupBy("ds", "category_id", "uom").agg(F.sum("_n").alias("readings"))
    return mixed.withColumn("unit_share", F.col("readings") / F.sum("readings").over(
        Window.partitionBy("ds", "category_id")))
