"""Readers of JSON landings and of day-partitioned clean tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None,
                    mode: str = "PERMISSIVE") -> DataFrame:
    """JSON Lines, one record per line.

    With a declared ``schema`` no inference pass is made.  In the default
    permissive mode a malformed line becomes a row of NULLs.
    """
    reader = spark.read.option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Whole-file JSON arrays spread over many lines, one row per element."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def with_ds(schema: T.StructType) -> T.StructType:
    """``schema`` with a trailing string ``ds`` column, unless it has one."""
    if "ds" in schema.fieldNames():
        return schema
    return T.StructType(schema.fields + [T.StructField("ds", T.StringType())])


def read_days(spark: SparkSession, table: str, schema: T.StructType, days: list[str] | None = None,
              fmt: str = "parquet") -> DataFrame:
    """A day-partitioned table, optionally only some days.

    The schema declares ``ds`` as a string, so partition values are not
    re-typed as dates, and the day filter prunes partitions: only the
    folders of ``days`` are listed and read.
    """
    full = with_ds(schema)
    try:
        df = spark.read.schema(full).format(fmt).load(table).select(*full.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # A table no run has written to yet holds no rows.
        return spark.createDataFrame([], full)
    if days is not None:
        df = df.where(F.col("ds").isin(list(days)))
    return df


def read_clean_day(spark: SparkSession, table: str, schema: T.StructType, day: str) -> DataFrame:
    """One day of a clean table, scanning only that day's partition."""
    return read_days(spark, table, schema, [day])
