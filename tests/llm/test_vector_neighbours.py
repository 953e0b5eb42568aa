"""Linked vectors against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from airlens.llm import vector_neighbours

SCHEMA = "vec_id bigint, embedding array<float>, label int, node int, v string"


def brute_force(ids: list[int], vectors: np.ndarray) -> dict[int, tuple[int, int, bool]]:
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    linked, out = unit @ unit.T >= 0.9, {}
    left = set(range(len(ids)))
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            i = todo.pop()
            group.add(i)
            new = left & set(np.flatnonzero(linked[i]).tolist())
            left -= new
            todo += new
        least = min(ids[i] for i in group)
        out |= {ids[i]: (int(linked[i].sum()) - 1, least, ids[i] == least) for i in group}
    return out


def made_up(seed: int, noise: float) -> np.ndarray:
    """Random vectors with pairs at all cosines around the limit, a chain, and a group with a third of the rows."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(500, 32))
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    other = rng.normal(size=unit.shape)
    other -= (other * unit).sum(axis=1, keepdims=True) * unit
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    angle = rng.uniform(0, 0.9, (500, 1))
    chain = np.cos(np.arange(12) * 0.4)[:, None] * unit[0] + np.sin(np.arange(12) * 0.4)[:, None] * other[0]
    hot = unit[1] + rng.normal(size=(500, 32)) * noise
    return np.concatenate((unit, 3 * (np.cos(angle) * unit + np.sin(angle) * other), chain, hot, hot[:40])).astype(np.float32)


@pytest.mark.parametrize("noise", [0.03, 0.07])
def test_links_match_brute_force(spark, monkeypatch, noise):
    """With small blocks, groups and shards are cut in many places; the wide group is not tight enough to be one node."""
    monkeypatch.setattr(vector_neighbours, "BLOCK", 200)
    vectors = made_up(4, noise)
    ids = np.random.default_rng(1).permutation(len(vectors)).tolist()
    rows = [(i, v.tolist(), 1, 2, "x") for i, v in zip(ids, vectors)]
    expected = brute_force(ids, vectors)
    found = {r[0]: tuple(r)[1:] for r in vector_neighbours.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == expected.keys()
    assert all(found[i][0] <= n for i, (n, _, _) in expected.items())  # never a link too many
    assert sum(n for n, _, _ in found.values()) >= 0.98 * sum(n for n, _, _ in expected.values())
    assert sum(found[i][1] == c for i, (_, c, _) in expected.items()) >= 0.97 * len(ids)


def test_odd_and_empty_tables(spark):
    assert vector_neighbours.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [None, [], [0.0, 0.0], [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [1.0, 2.0, 3.0]]
    rows = [(i + 10, v, None, None, None) for i, v in enumerate(odd)]
    rows += [(1, [1.0, 0.0], 1, 1, "x")] * 2 + [(None, [2.0, 0.1], 1, 1, "x"), (5, [0.0, 1.0], 1, 1, "x"), (6, [0.4, 1.0], 1, 1, "x")]
    found = [tuple(r) for r in vector_neighbours.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()]
    expected = [(i + 10, 0, i + 10, True) for i in range(len(odd))] + [(1, 2, 1, True)] * 2 + [(None, 2, 1, False), (5, 1, 5, True), (6, 1, 5, False)]
    assert sorted(found, key=str) == sorted(expected, key=str)
