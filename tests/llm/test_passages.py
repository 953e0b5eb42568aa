"""Near-duplicate passages planted in made-up prose, and compact windows against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from airlens.llm import passages
from tests.llm.rows import no_rows, odd_rows


def test_windows_cover_every_passage_once():
    hashes = np.random.default_rng(4).integers(0, 1000, 120).astype(np.uint64)
    found = passages.compact_windows(hashes, 10)
    for start in range(120):
        for end in range(start + 10, 121):
            at = start + int(hashes[start:end].argmin())
            assert sum(a <= start <= at == c < end <= b for a, c, b in found) == 1


def test_planted_passages_are_found(spark):
    rng = random.Random(8)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts: dict[int, str] = {k: " ".join(prose(rng.randint(5, 400))) for k in range(60)}
    stem, expected = prose(70), {}
    for k in range(60, 80):
        own = list(stem)
        if k % 2:  # one changed word keeps the similarity over 0.8
            own[rng.choice([5, 35, 60])] = f"new{k}"
        before = prose(rng.randint(0, 100))
        texts[k] = " ".join(before + own + prose(rng.randint(0, 100)))
        expected[k] = (len(before), len(before) + 69)
    short = prose(30)
    texts |= {k: " ".join(prose(60) + short + prose(60)) for k in (80, 81)}
    texts |= {82: texts[3], 83: None, 84: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in passages.near_passages(docs).collect()}
    copied = {3, 82} if len(texts[3].split()) >= 50 else set()
    assert found.keys() == expected.keys() | copied
    for k, (first, last) in expected.items():
        assert len(found[k]["passages"]) == 1 and found[k]["like"] in expected.keys() - {k}
        span = found[k]["passages"][0]
        # Ends may reach over by the few words that the similarity tolerates.
        assert abs(span["first"] - first) <= 12 and abs(span["last"] - last) <= 12


def _brute_force(x: np.ndarray, at: int, y: np.ndarray, other: int, least: int) -> tuple[int, int] | None:
    near = []
    for before in range(least):
        i, j = at - before, other - before
        if min(i, j) >= 0 and i + least <= len(x) and j + least <= len(y):
            one, two = set(x[i:i + least].tolist()), set(y[j:j + least].tolist())
            if len(one & two) >= 0.8 * len(one | two):
                near.append(before)
    return (-max(near), least - min(near)) if near else None


def _check_classes(members, least, reach):
    """Classes and offsets of one group equal those from ``reach`` of every pair."""
    spans, linked = {}, {i: {i} for i in range(len(members))}
    for i in range(len(members)):
        for j in range(i):
            if near := reach(*members[i], *members[j]):
                for k in (i, j):
                    low, high = spans.get(k, near)
                    spans[k] = min(low, near[0]), max(high, near[1])
                linked[i] |= linked[j]
                for k in linked[i]:
                    linked[k] = linked[i]
    found = list(zip(*(x.tolist() for x in passages.compare_groups(members, [0, len(members)], least))))
    assert {i: (low, high) for i, _, low, high in found} == spans
    classes: dict[int, set[int]] = {}
    for i, name, _, _ in found:
        classes.setdefault(name, set()).add(i)
    assert {frozenset(c) for c in classes.values()} == {frozenset(c) for c in linked.values() if len(c) > 1}
    return spans, classes


@pytest.mark.parametrize("count", [24, 60, 150])
def test_every_near_copy_is_found(count):
    """Copies with a word or two changed, added or left out are near some of the others, in two unlike families."""
    rng = np.random.default_rng(count)
    stems, members = rng.integers(1, 1 << 60, (2, 60)), []
    stems[1, 25:35] = stems[0, 25:35]
    shared = passages.shingles(stems[0])[28]
    for n in range(count):
        own = stems[int(n % 5 == 4)].copy()
        for _ in range(n % 4):
            at = int(rng.integers(4, 56))
            new = rng.integers(1, 9, 1)
            own = np.concatenate((own[:at], new[:n % 3 > 0], own[at + (n % 3 < 2):]))
        hashes = passages.shingles(own)
        for at in np.flatnonzero(hashes == shared)[:1].tolist():
            members.append((hashes[max(0, at - 45):at + 46], min(at, 45)))
    spans, classes = _check_classes(members, 46, lambda *pair: _brute_force(*pair, 46))
    assert 0 < len(spans) < len(members) and len(classes) > 1


@pytest.mark.parametrize("count", [20, 50])
def test_repeated_shingles_count_once(count):
    """Passages whose words repeat are compared as sets, as a plain loop over all starts does."""
    rng = np.random.default_rng(count)
    base, members = rng.integers(1, 1 << 60, 30).astype(np.uint64), []
    stem = base[rng.integers(0, 30, 25)]
    for _ in range(count):
        own = np.concatenate((stem[:12], base[:1], stem[12:]))
        change = rng.integers(0, 26, 4)
        own[change[change != 12]] = base[rng.integers(0, 30, int((change != 12).sum()))]
        members.append((own[3:24], 9))

    def reach(x, at, y, other):
        near = []
        for before in range(12):
            i = at - before
            if i >= 0 and i + 12 <= len(x):
                one, two = x[i:i + 12], y[i:i + 12]
                in_place, both = int((one == two).sum()), len(set(one.tolist()) & set(two.tolist()))
                if in_place >= 0.8 * (24 - in_place) or both >= 0.8 * len(set(one.tolist()) | set(two.tolist())):
                    near.append(before)
        return (-max(near), 12 - min(near)) if near else None

    spans, _ = _check_classes(members, 12, reach)
    assert 0 < len(spans)


def test_shortest_passage_with_a_changed_word():
    """Only one start compares the two passages in line."""
    stem = np.random.default_rng(1).integers(1, 1 << 60, 50)
    changed = stem.copy()
    changed[20] += 1
    one, two = passages.shingles(stem), passages.shingles(changed)
    for at in np.flatnonzero(one == two).tolist():
        found = passages.compare_groups([(one, at), (two, at)], [0, 2])
        assert [x.tolist() for x in found] == [[0, 1], [0, 0], [-at, -at], [46 - at, 46 - at]]


def test_links_of_different_passages_stay(spark):
    """Each two of the first three texts share a passage that the third does not have."""
    prose = lambda name: " ".join(f"{name}{i}" for i in range(70))
    texts = [(1, "a", "b"), (2, "a", "c"), (3, "b", "c"), (4, "d", "e"), (5, "f", "e")]
    docs = spark.createDataFrame([(k, f"{prose(x)} {prose(f'own{k}x')} {prose(y)}") for k, x, y in texts], "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in passages.near_passages(docs).collect()}
    groups = {k: {g["group"] for g in r["groups"]} for k, r in found.items()}
    assert {(a, b) for a in groups for b in groups if a < b and groups[a] & groups[b]} == {(1, 2), (1, 3), (2, 3), (4, 5)}
    assert all(r["n_links"] == len(groups[k]) for k, r in found.items())


def test_splitting_common_shingles_loses_no_link(spark):
    rng = random.Random(3)
    prose = lambda n: [f"w{rng.randrange(9000)}" for _ in range(n)]
    phrase, stem, rows = prose(30), prose(60), []
    for k in range(40):
        own = list(stem)
        own[rng.randrange(60)] = f"new{k}"
        rows.append((k, " ".join(prose(50) + (own if k % 4 == 0 else phrase) + prose(50))))
    rows += [(40, rows[1][1]), (41, rows[4][1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    links = []
    for most in (20_000, 8):
        groups = {r["doc_id"]: {g["group"] for g in r["groups"]} for r in passages.near_passages(docs, most=most).collect()}
        links.append({(a, b) for a in groups for b in groups if a < b and groups[a] & groups[b]})
    assert links[0] == links[1] and {(1, 40), (4, 41)} < links[0]


@pytest.mark.parametrize("rows", [odd_rows, no_rows])
def test_odd_and_empty_tables(spark, rows):
    assert passages.near_passages(rows(spark)).count() == 0
