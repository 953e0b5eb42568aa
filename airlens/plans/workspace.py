"""Where jobs write: a lake root with raw, clean and derived zones and a warehouse.

Every zone table is laid out as ``<zone>/<table>/ds=<date>``, so a job that
handles one date and a backfill of many dates write the same folders, and
reads of a date prune to its folder.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from airlens.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class Lake:
    root: str

    def raw(self, resource: str) -> str:
        return f"{self.root.rstrip('/')}/raw/{resource}"

    def clean(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/clean/{table}"

    def derived(self, report: str) -> str:
        return f"{self.root.rstrip('/')}/derived/{report.lower()}"

    def completed(self, step: str) -> str:
        """Where a job records the run dates it has completed."""
        return f"{self.root.rstrip('/')}/completed/{step}"

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(f"{self.root.rstrip('/')}/warehouse")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, ``spark.checkpoint.dir``.

    Only a local session without the setting gets a fresh temporary folder
    (and it is set as the checkpoint folder); a cluster must name one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="airlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_lake(spark: SparkSession, label: str = "lake") -> Lake:
    """A lake under a fresh, uniquely named folder in the shared folder."""
    return Lake(f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}")
