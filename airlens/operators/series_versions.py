"""A dated history of the series catalog, from its snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.operators.common import join_per_date


def series_history(snapshots: DataFrame) -> DataFrame:
    """One row per series and version: ``(series_id, series_label, uom, station_id, station_label, valid_from, valid_to)``.

    A version is a run of consecutive snapshots that list the series with the same values.
    ``valid_to`` is the first snapshot after it, NULL while the version is current.  Ids and texts
    compare exactly; a series that drops out and comes back has two versions.
    """
    dates = sorted(r[0] for r in snapshots.select("snapshot_ds").distinct().collect())  # one row per catalog delivery
    calendar = snapshots.sparkSession.createDataFrame(
        [(d, n, following) for n, (d, following) in enumerate(zip(dates, [*dates[1:], None]))],
        "snapshot_ds string, n int, following string")
    values = {"series_label": "label", "uom": "uom", "station_id": "station.properties.id", "station_label": "station.properties.label"}
    # Rows of a snapshot that share an id are copies.
    listed = snapshots.groupBy(F.col("id").alias("series_id"), "snapshot_ds") \
        .agg(F.min(F.struct(*[F.col(c).alias(name) for name, c in values.items()])).alias("v"))
    in_time = Window.partitionBy("series_id").orderBy("n")
    goes_on = (F.lag("n").over(in_time) == F.col("n") - 1) & F.lag("v").over(in_time).eqNullSafe(F.col("v"))
    return join_per_date(listed, calendar, on="snapshot_ds") \
        .withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int")) \
        .withColumn("version", F.sum("new").over(in_time)) \
        .groupBy("series_id", "version").agg(
            F.first("v").alias("v"), F.min("snapshot_ds").alias("valid_from"), F.max_by("following", "n").alias("valid_to")) \
        .select("series_id", "v.*", "valid_from", "valid_to")


def at_date(history: DataFrame, ds: str) -> DataFrame:
    """The versions in ``history`` that were valid on ``ds``."""
    return history.where((F.col("valid_from") <= ds) & (F.col("valid_to").isNull() | (F.col("valid_to") > ds)))
