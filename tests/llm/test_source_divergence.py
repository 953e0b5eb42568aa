"""Distances between sources against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from airlens.llm import source_divergence
from tests.llm.rows import SCHEMA, documents, no_rows, odd_rows

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least: int, top: int) -> set[tuple]:
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = Counter(TERM.findall((text or "").translate(LOWER)))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(terms.keys())
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        groups = {s: {t: c[t] for t in kept} for (x, s), c in counts.items() if x == lang}
        share = lambda own: {t: 1 + 10**9 * (n + 5) // (sum(own.values()) + 5 * len(kept)) for t, n in own.items()}
        p = {s: share(own) for s, own in groups.items()}
        q = share({t: sum(own[t] for own in groups.values()) for t in kept})
        ranked = lambda found: enumerate(sorted(found, key=lambda x: (-x[1], x[0].encode())), 1)
        for s, own in groups.items():
            out |= {(lang, s, "pair", o, v, n) for n, (o, v) in ranked(
                [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in groups if o != s])}
            out |= {(lang, s, "term", t, v, n) for n, (t, v) in ranked(
                [(t, p[s][t] - q[t]) for t in kept if own[t] and p[s][t] > q[t]]) if n <= top}
    return out


@pytest.mark.parametrize("cells", [1 << 20, 40])
def test_distances_match_brute_force(spark, monkeypatch, cells):
    """With few cells in a block, every language has many blocks."""
    monkeypatch.setattr(source_divergence, "CELLS", cells)
    rng = random.Random(5)
    _, texts = documents(spark, 120)
    rows = [(rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "Ü", None, ""]), t) for t in texts.values()]
    rows += [("fr", "a", "only one"), ("fr", "b", None), ("it", "a", "ABC abc ÄÖ_äö"), *[("en", "late", "zz Zz")] * 7]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    found = [tuple(r) for r in source_divergence.audit(docs, least_documents=6, top=9).collect()]
    expected = brute_force(rows, 6, 9)
    assert len(found) == len(set(found)) and set(found) == expected
    assert {"pair", "term"} == {r[2] for r in expected}


def test_trees_share_equal_parts_and_price_exactly():
    rng = np.random.default_rng(1)
    counts = rng.choice([0, 0, 0, 1, 7, 10**12], (6, 300))
    totals = counts.sum(axis=1) + 5 * 300
    a, b = np.triu_indices(6, 1)
    exact = lambda row, n: 1 + 10**9 * (int(n) + 5) // int(totals[row])
    expected = [sum(abs(exact(i, x) - exact(j, y)) for x, y in zip(counts[i], counts[j])) for i, j in zip(a, b)]
    assert source_divergence.tree_distances(counts, totals, a, b).tolist() == expected
    _, levels, leaves = source_divergence.shared_trees(np.zeros((4, 256), np.int64))
    assert [len(x) for x in levels] == [1] * 8 and leaves.tolist() == [0]


def test_odd_and_empty_tables(spark):
    rows = [tuple(r[c] for c in ("lang", "source", "text")) for r in odd_rows(spark).collect()]
    found = {tuple(r) for r in source_divergence.audit(odd_rows(spark), least_documents=2).collect()}
    assert found == brute_force(rows, 2, 50)
    assert source_divergence.audit(no_rows(spark)).count() == 0
    assert "key string" in SCHEMA  # extra columns with names of their own are there
