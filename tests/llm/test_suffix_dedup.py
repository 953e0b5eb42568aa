"""Removal of repeated byte strings against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from airlens.llm import suffix_dedup
from tests.llm.rows import no_rows, odd_rows


def test_deep_shallow_order_sorts():
    rng = random.Random(2)
    stem = bytes(rng.choices(b"ab", k=90))
    texts = [stem[:rng.randint(0, 90)] + bytes(rng.choices(b"ab\x00\xff", k=rng.randint(0, 12))) for _ in range(800)]
    for start, shallow in ((0, 0), (0, 32), (40, 16), (0, 500)):
        order = suffix_dedup.deep_shallow_order(texts, start, shallow)
        assert sorted(order) == list(range(len(texts)))
        assert [texts[i] for i in order] == sorted(texts)


def _expected(texts: dict, length: int) -> dict:
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(d[i:i + length] for d in data.values() for i in range(len(d) - length + 1))
    out = {}
    for k, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(c for c, g in zip(d, gone) if not g)
        out[k] = (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_a_common_phrase_is_split():
    """Texts that share a phrase only are parted, and equal stretches stay together."""
    rng = random.Random(6)
    own = lambda n: bytes(rng.choices(b"abcdefgh", k=n))
    phrase, parts = own(300), Counter()
    for _ in range(200):
        data = own(300) + phrase + own(300)
        parts.update(part for part, _, _ in suffix_dedup.split_segment(data, 400, 100, 400, 400, 100))
    assert max(parts.values()) == 1
    stretch = own(400)
    one, other = own(300) + stretch + own(300), own(300) + stretch + own(300)
    for at in range(300, 601):
        found = [{part for part, high, low in suffix_dedup.split_segment(data, at, at - 300, at, 400, 100) if low <= at - 300 <= high}
                 for data in (one, other)]
        assert found[0] == found[1] and len(found[0]) == 1


@pytest.mark.parametrize("length,gram,most", [(40, 10, 20_000), (400, 100, 20_000), (400, 100, 1)])
def test_repeats_match_brute_force(spark, length, gram, most):
    rng = random.Random(length)
    word = lambda: "".join(rng.choices("abcdefghé", k=5))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(length // 6 + d) for d in (0, 1, 3, 40)]
    texts: dict = {0: None, 1: "", 2: "ab" * length, 3: "x" * (length - 1), 4: "x" * length, 5: prose(300)}
    texts[6], texts[7] = texts[5], texts[5][3:700] + "!" + texts[5][700:]
    for k in range(8, 50):
        own = prose(rng.randint(1, 200))
        for _ in range(rng.randint(0, 3)):
            some = rng.choice(passages)
            at, low = rng.randint(0, len(own)), rng.choice([0, 0, 1, 2, 7])
            own = own[:at] + some[low:len(some) - rng.choice([0, 0, 1, 5])] + own[at:]
        texts[k] = own
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = suffix_dedup.without_repeats(docs, length=length, gram=gram, most=most).collect()
    got = {r["doc_id"]: (r["n_bytes"], r["n_bytes"] - len(r["kept"]), r["n_spans"],
                         hashlib.sha256(r["kept"]).hexdigest()) for r in found}
    assert got == _expected(texts, length)


@pytest.mark.parametrize("rows", [odd_rows, no_rows])
def test_odd_and_empty_tables(spark, rows):
    docs = rows(spark)
    assert suffix_dedup.removal_report(docs).count() == docs.count()
    kept = suffix_dedup.drop_repeats(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count()
