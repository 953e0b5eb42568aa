"""Vector codes against a plain loop over exact integers."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import pytest

from airlens.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, c0 int"


def brute_force(rows, parts: int = 8, entries: int = 16, rounds: int = 6) -> dict[int, tuple]:
    kept = {k: [math.floor(4096 * x) for x in v] for k, v, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    labels = {k: label for k, _, label, *_ in rows}
    size = len(next(iter(kept.values()))) // parts
    part = lambda v, p: v[p * size:(p + 1) * size]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda v, book: min((apart(v, e), n) for n, e in enumerate(book))
    books = [[part(kept[k], p) for k in sorted(kept)[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = defaultdict(list)
            for v in kept.values():
                own[near(part(v, p), book)[1]].append(part(v, p))
            books[p] = [[sum(x) // len(own[n]) for x in zip(*own[n])] if own[n] else e for n, e in enumerate(book)]
    best = {k: [near(part(v, p), books[p]) for p in range(parts)] for k, v in kept.items()}
    error, total = {k: sum(d for d, _ in b) for k, b in best.items()}, defaultdict(int)
    for k, e in error.items():
        total[labels[k]] += e
    text = ",".join(str(x) for book in books for e in book for x in e)
    return {k: ("".join(f"{n:02x}" for _, n in b), error[k], total[labels[k]], hashlib.sha256(text.encode()).hexdigest())
            for k, b in best.items()}


@pytest.mark.parametrize("count,seed", [(5, 1), (300, 2)])
def test_codes_match_a_plain_loop(spark, monkeypatch, count, seed):
    monkeypatch.setattr(vector_codes, "OWNED", 3)  # several salts for each entry
    rng = random.Random(seed)
    vector = lambda: [rng.choice([-1, 1]) + rng.gauss(0, 0.2) for _ in range(16)]
    vectors = [vector() for _ in range(count)]
    # A third of the rows are copies of one vector.
    rows = [(i * 3 + 1, vectors[0] if i % 3 == 1 else v, rng.choice([1, 2, None]), "x", 0) for i, v in enumerate(vectors)]
    rows += [(-5, None, 1, "x", 0), (-4, [None] * 16, 1, "x", 0), (-3, [math.nan] * 16, 1, "x", 0), (-2, [math.inf] * 16, 1, "x", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    stored = [(r["vec_id"], r["embedding"], r["label"]) for r in table.collect()]  # as single floats
    found = {r[0]: tuple(r)[1:] for r in vector_codes.compress(table).collect()}
    assert found == brute_force(stored)


def test_odd_and_empty_tables(spark):
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA)).count() == 0
    row = (1, [0.5] * 8, None, None, None)
    rows = spark.createDataFrame([row, row, (None, [0.25] * 8, 1, None, None), (2, [], 1, None, None), (3, [1e30] * 8, 1, None, None)], SCHEMA)
    found = vector_codes.compress(rows).collect()
    assert sorted(r["vec_id"] or 0 for r in found) == [0, 1, 1, 3] and {r["error"] for r in found} == {0}
