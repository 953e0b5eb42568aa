"""The SimHash search keeps tables of fingerprints away from the driver."""

from __future__ import annotations

from airlens.llm import simhash


def test_near_copies_are_joined_without_broadcasts(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, "quite another text"), (4, None)], "doc_id long, text string")
    found = simhash.near_duplicates(docs)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {1: 1, 2: 1, 3: 3, 4: 4}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
