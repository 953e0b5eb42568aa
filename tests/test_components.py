"""Connected components keep tables of nodes away from the driver."""

from __future__ import annotations

from airlens.operators.components import connected_components


def test_components_are_joined_without_broadcasts(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40) if i % 10 != 9], "a long, b long")
    found = connected_components(edges)
    assert {r["node"]: r["label"] for r in found.collect()} == {i: i - i % 10 for i in range(40)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
