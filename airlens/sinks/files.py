"""Day-partitioned file tables: ``<table>/ds=<date>/...``.

A run replaces exactly the run dates it produced.  Dates with rows are
replaced through Spark's dynamic partition overwrite, in one job for any
number of dates; requested dates whose new output is empty are then
overwritten with an empty partition, so no stale rows of an earlier run
survive.  Which dates had rows is observed while the rows are written
(``DataFrame.observe``), so the output is computed once and never cached.

JSON lines are written compressed: a catalog repeats its labels in every row and is
landed again for every date.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Compressed files are read by one task each, so their length is bounded.
JSON_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 50_000}


def day_path(table: str, ds: str) -> str:
    return f"{table.rstrip('/')}/ds={ds}"


@dataclass(frozen=True)
class Written:
    """What a replacement wrote: the dates that received rows and the row total."""

    days_with_rows: frozenset[str]
    rows: int


@contextmanager
def open_partitions(spark: SparkSession, most: int = 100) -> Iterator[None]:
    """Writes inside the block keep up to ``most`` partitions open in each task.

    Spark otherwise sorts a task's rows by partition before it writes the first one, which
    spills to disk once they outgrow the memory.  Rows of further partitions are still sorted.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(most))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def _rebalanced(df: DataFrame, cols: tuple[str, ...], rebalance: bool) -> DataFrame:
    # Rows that come out of a shuffle are spread over every date, so each task
    # would write a file per date; rebalancing by the partition columns lets
    # adaptive execution group them into files of a sensible size, splitting
    # large partitions and merging small ones.
    return df.hint("rebalance", *cols) if rebalance else df


def replace_days(df: DataFrame, table: str, days: list[str], fmt: str = "parquet",
                 partition_by: tuple[str, ...] = (), rebalance: bool = False) -> Written:
    """Replace the partitions of ``days`` in ``table`` with ``df``'s rows of those days.

    ``df`` carries a string ``ds`` column; its rows of other dates are not
    written.  Further partition columns in ``partition_by`` split each date.
    ``rebalance`` suits outputs whose rows are spread over all dates (the
    result of a shuffle); input already clustered by date is written as is.
    """
    days = sorted(set(days))
    out = df.where(F.col("ds").isin(days)) if days else df.where(F.lit(False))
    out = _rebalanced(out, ("ds", *partition_by), rebalance)
    seen = Observation(f"written-{uuid.uuid4().hex}")
    observed = out.observe(seen, F.collect_set("ds").alias("days"), F.count(F.lit(1)).alias("rows"))
    with open_partitions(df.sparkSession):
        (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .options(**(JSON_OPTIONS if fmt == "json" else {})).partitionBy("ds", *partition_by).format(fmt).save(table))
    metrics = seen.get
    present = frozenset(metrics.get("days") or [])
    empty = [d for d in days if d not in present]
    for d in sorted(existing_days(df.sparkSession, table, empty, fmt)) if empty else []:
        (out.where(F.lit(False)).drop("ds").write.mode("overwrite")
         .partitionBy(*partition_by).format(fmt).save(day_path(table, d)))
    return Written(present, int(metrics.get("rows") or 0))


def existing_days(spark: SparkSession, table: str, days: list[str], fmt: str = "parquet") -> set[str]:
    """The dates among ``days`` that ``table`` already holds a folder for.

    Only partition values are read (folder names and file footers); a table
    that does not exist yet holds none.
    """
    try:
        held = spark.read.schema(T.StructType([T.StructField("ds", T.StringType())])).format(fmt).load(table)
        return {r["ds"] for r in held.where(F.col("ds").isin(days)).select("ds").distinct().collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def count_days(df: DataFrame, days: list[str]) -> dict[str, int]:
    """Rows per date of a day-partitioned table read back (0 for absent dates).

    On Parquet this reads only footers: no column data is needed.
    """
    counts = {r["ds"]: r["n"] for r in df.where(F.col("ds").isin(days)).groupBy("ds")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    return {d: counts.get(d, 0) for d in sorted(set(days))}
