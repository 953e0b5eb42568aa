"""Forecasts of hourly values from a series' own history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators.day_hours import HOURS, hour_at, hour_sums
from airlens.operators.hourly import measured

#: After so many days a value counts half as much.
HALF_LIFE_DAYS = 7.0


def forecast_day(clean: DataFrame, ds: str, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """``(timeseriesdata_id, hour, predicted_value)`` for the 24 hours up to 00:00 UTC of run date ``ds``.

    The forecast is the mean of what the series measured at that hour of the day, in which recent days weigh more.
    An hour of the day that it never measured takes the weighted mean of all hours.  Only run dates before
    ``ds`` are learned from.  Every series with a reading there has all 24 rows.

    All steps are sums, so no task gathers the history of a series.
    """
    last = (dt.date.fromisoformat(ds) - dt.date(1970, 1, 1)).days * 24
    # Beyond a thousand half-lives the weight would be zero.
    weight = lambda h: F.when(F.col(f"n{h}") > 0, F.pow(F.lit(0.5), F.least(
        F.greatest(F.lit(last) - hour_at(h), F.lit(0)) / (24 * half_life_days), F.lit(1000.0))))
    days = hour_sums(measured(clean).where((F.col("ds") < ds) & (F.abs("value") < float("inf"))),
                     ["ds", "timeseriesdata_id"], F.floor(F.col("epoch_seconds") / 3600))
    sums = days.groupBy("timeseriesdata_id").agg(
        *[F.sum(weight(h)).alias(f"weight{h}") for h in HOURS],
        *[F.sum(weight(h) * F.col(f"total{h}") / F.col(f"n{h}")).alias(f"total{h}") for h in HOURS])
    whole = lambda part: sum((F.coalesce(f"{part}{h}", F.lit(0.0)) for h in HOURS), F.lit(0.0))
    profile = sums.select("timeseriesdata_id", (whole("total") / whole("weight")).alias("mean"),
                          F.array(*[F.col(f"total{h}") / F.col(f"weight{h}") for h in HOURS]).alias("profile"))
    return profile.select("timeseriesdata_id", "mean", "profile", F.explode(F.sequence(F.lit(last - 23), F.lit(last))).alias("_hour")).select(
        "timeseriesdata_id", F.timestamp_seconds(F.col("_hour") * 3600).alias("hour"),
        F.coalesce(F.get("profile", F.pmod("_hour", F.lit(24))), "mean").alias("predicted_value"))
