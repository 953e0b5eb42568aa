"""Raw landings are compressed JSON lines."""

from __future__ import annotations

import pathlib

from airlens.plans import jobs
from airlens.plans.workspace import Lake


def test_raw_landings_are_compressed(spark, small_dir, tmp_path):
    landed, lake = jobs.Landed.from_folder(spark, small_dir), Lake(str(tmp_path))
    day = "2024-03-02"
    jobs.ingest(spark, landed, lake, [day])
    files = [p for p in pathlib.Path(lake.root).glob(f"raw/*/ds={day}/part-*")]
    assert files and all(p.name.endswith(".json.gz") for p in files)
    assert jobs.read_raw(spark, lake, "stations", [day]).count() == landed.stations.count()
