"""Running totals along a global order, without gathering the rows in one task.

The slim key columns are range-partitioned and checkpointed once, so that every
later read sees the same partitions even after executors are lost.  Totals per
partition form a table of one row per partition (and group), whose running sum
gives each partition its start; the rest is a window inside each partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_before(rows: DataFrame, order: Sequence[Column], value: str, name: str,
                 group: str | None = None) -> DataFrame:
    """``rows`` with the sum of ``value`` over all earlier rows in column ``name``.

    ``order`` is a total order; ``group``, if given, must be the first column
    of it and restarts the total.  NULL groups form a group of their own.  Rows
    that tie in the whole order are equal to the caller, and any of them may come
    first.  Pass slim rows: they are written to the checkpoint folder.
    """
    part, inner, start = "_part", "_inner", "_start"
    laid = rows.repartitionByRange(*order).withColumn(part, F.spark_partition_id()).checkpoint()
    keys = [part] + ([group] if group else [])
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = (Window.partitionBy(group) if group else Window.partitionBy()).orderBy(part) \
        .rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    starts = laid.groupBy(*keys).agg(F.sum(value).alias("_sum")) \
        .select(*keys, F.coalesce(F.sum("_sum").over(across), zero).alias(start))
    if group:
        starts = starts.withColumnRenamed(group, "_group")
    same = F.col(part) == F.col("_part2")
    if group:
        same = same & F.col(group).eqNullSafe(F.col("_group"))
    return laid.withColumn(inner, F.coalesce(F.sum(value).over(within), zero)) \
        .join(starts.withColumnRenamed(part, "_part2"), same) \
        .withColumn(name, F.col(inner) + F.col(start)) \
        .drop(part, inner, start, "_part2", "_group")
