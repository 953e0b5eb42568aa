"""Tables that accumulate history and switch all replaced run dates at once.

A load writes its rows under a fresh version folder and then appends one small
file that names the version of every replaced date.  Readers take each date's newest
version, so they see all old or all new rows, and a load that fails, or holds
rows of dates it does not replace, changes nothing.  One load per table runs at a time.

Older versions stay readable as the table's history until they expire.  Expiry only marks them, so a read
that began before still gets all its rows; their storage is freed in a later step.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.operators.common import join_per_date
from airlens.sources.files import read_days

COMMITS = T.StructType([
    T.StructField("ds", T.StringType()),
    T.StructField("load", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])
EXPIRED = T.StructType([T.StructField("ds", T.StringType()), T.StructField("version", T.StringType())])


class LoadRejected(ValueError):
    """A load holds rows of a run date that is not being replaced."""


class Warehouse:
    """Day-replaceable tables under one root folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._staged: set[str] = set()  # versions written through this object, whose files it may remove

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name.upper()}"

    def _commits(self, spark: SparkSession, name: str) -> DataFrame:
        return read_days(spark, f"{self.table_path(name)}/commits", COMMITS)

    def stage(self, df: DataFrame, name: str, days: list[str], folders: tuple[str, ...] = (),
              rebalance: bool = True) -> str:
        """Write ``df`` as a new version that no reader sees yet; returns the version.

        ``folders`` names columns that split each date into further folders.  Rows that are read from
        files by date need no ``rebalance``, which shuffles them.
        """
        version = f"v{uuid.uuid4().hex}"
        self._staged.add(version)
        stray = F.count_if(F.col("ds").isNull() | ~F.col("ds").isin(days))
        seen = Observation(f"load-{version}")
        rows = df.observe(seen, stray.alias("stray"))
        (rows.hint("rebalance", "ds", *folders) if rebalance else rows) \
            .write.partitionBy("ds", *folders).parquet(f"{self.table_path(name)}/rows/version={version}")
        if seen.get.get("stray"):
            raise LoadRejected(f"load for {name.upper()} holds rows outside the dates {days}")
        return version

    def commit(self, spark: SparkSession, name: str, days: list[str], version: str,
               published: dict[str, dt.datetime] | None = None) -> None:
        """Make ``version`` the current one of all ``days``, by adding a single file.

        ``published`` gives each date's time of publication, which is now by default.
        """
        load = (self._commits(spark, name).agg(F.max("load")).first()[0] or 0) + 1
        now = dt.datetime.now()
        spark.createDataFrame([(d, load, version, (published or {}).get(d, now)) for d in days], COMMITS).coalesce(1) \
            .write.mode("append").parquet(f"{self.table_path(name)}/commits")

    def replace_days(self, df: DataFrame, name: str, days: list[str], folders: tuple[str, ...] = (),
                     published: dict[str, dt.datetime] | None = None, rebalance: bool = True) -> None:
        """Replace the rows of ``days`` in table ``name`` by those of ``df``, all at once."""
        days = sorted(set(days))
        self.commit(df.sparkSession, name, days, self.stage(df, name, days, folders, rebalance), published)

    def _rows(self, spark: SparkSession, name: str, schema: T.StructType, chosen: DataFrame) -> DataFrame:
        """Rows of the ``(ds, version)`` in ``chosen``, a row for each date and load, with its further columns."""
        full = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
        rows = read_days(spark, f"{self.table_path(name)}/rows", full)
        wanted = chosen.agg(F.collect_set("ds"), F.collect_set("version")).first()
        # These filters reach the scan, so that folders of other versions are not read.
        return join_per_date(rows.where(F.col("ds").isin(wanted[0]) & F.col("version").isin(wanted[1])), chosen, on=["ds", "version"])

    def read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        """The newest rows of every date; ``schema`` declares ``ds`` as a string."""
        newest = self._commits(spark, name).groupBy("ds").agg(F.max_by("version", "load").alias("version"))
        return self._rows(spark, name, schema, newest).select(*schema.fieldNames())

    # -- history ----------------------------------------------------------------

    def versions(self, spark: SparkSession, name: str) -> DataFrame:
        """``(ds, version, published_at, superseded_at)`` of all versions that have not expired."""
        later = Window.partitionBy("ds").orderBy("load")
        known = self._commits(spark, name).withColumn("superseded_at", F.lead("published_at").over(later)).drop("load")
        return known.join(read_days(spark, f"{self.table_path(name)}/expired", EXPIRED), ["ds", "version"], "left_anti") \
            .select("ds", "version", "published_at", "superseded_at")

    def history(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        """Rows of all versions that have not expired, with ``published_at`` and ``superseded_at``."""
        return self._rows(spark, name, schema, self.versions(spark, name)).select(*schema.fieldNames(), "published_at", "superseded_at")

    def expire(self, spark: SparkSession, name: str, present: dt.datetime, age: dt.timedelta) -> int:
        """Drop versions from the history that were superseded more than ``age`` before ``present``; returns their number."""
        old = self.versions(spark, name).where(F.col("superseded_at") < F.lit(present - age)).select("ds", "version").collect()
        if old:
            spark.createDataFrame(old, EXPIRED).coalesce(1).write.mode("append").parquet(f"{self.table_path(name)}/expired")
        return len(old)

    def freeable(self, spark: SparkSession, name: str) -> list[str]:
        """Folders that hold expired versions, or loads that failed; call it while no load runs."""
        rows = f"{self.table_path(name)}/rows"
        held = read_days(spark, rows, EXPIRED).select("ds", "version").distinct()
        live = self.versions(spark, name).select("ds", "version")
        return sorted(f"{rows}/version={r['version']}/ds={r['ds']}" for r in held.join(live, ["ds", "version"], "left_anti").collect())

    def free(self, spark: SparkSession, name: str) -> list[str]:
        """Remove the storage of expired versions and failed loads that this object has written.

        Call it once no read that began before the expiry is left.  Returns the folders that others have
        written, for whoever keeps that storage to remove.
        """
        mine = lambda folder: folder.split("/version=")[1].split("/")[0] in self._staged
        folders = self.freeable(spark, name)
        for folder in filter(mine, folders):
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        return [folder for folder in folders if not mine(folder)]
