"""Near-duplicate passages inside otherwise different texts, by compact windows.

A text is a sequence of hashed five-word shingles.  For one min-hash function, all
passages whose least shingle is at one place form a node of the Cartesian tree over the hashes:
they start and end within the node's stretch.  So a few windows stand for the signatures of
all passages of the least length or more.

1. Windows of all texts with the same signature meet in a join key; keys of a single
   window drop out, and equal surroundings count as copies of one.
2. One of each different surroundings is cut out and compared around the shared shingle:
   two passages are near copies if their shingles have a Jaccard similarity of 0.8 or more.
   Near copies, and near copies of those, form a group.
3. The intervals found with any of the hash functions are merged for every document, which
   also keeps the group that each of its passages is in.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.words import words_of
from airlens.plans.workspace import shared_folder

SHINGLE_WORDS = 5
#: Least length of a passage, in shingles: 50 words.
PASSAGE = 46
SIMILARITY = 0.8
#: A pair at the least similarity is missed by all functions once in 5 ** 3, if it has a single window.
FUNCTIONS = 3
#: Most surroundings of one shingle that a task takes, at up to 8 KB each while they are compared.
BATCH = 50_000
#: A task compares so many surroundings at a time, and all of the last shingle's.
COMPARED = 4_000
#: Groups of up to so many surroundings are compared pair by pair, larger ones by their rare shingles.
SMALL = 24
#: In larger groups, so many members are tried for each before all that may have a near copy.
TYPICAL = 16


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words, from the words' hashes; none for a shorter text."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = _mixed(out + words[k:k + count].view(np.uint64) + np.uint64(k + 1))
    return out


def compact_windows(hashes: np.ndarray, least: int = PASSAGE) -> list[tuple[int, int, int]]:
    """(start, place of the minimum, end) of the Cartesian tree's nodes of at least ``least`` elements."""
    out, stack = [], [(0, len(hashes))]
    while stack:
        start, end = stack.pop()
        if end - start >= least:
            at = start + int(hashes[start:end].argmin())
            out.append((start, at, end))
            stack += [(start, at), (at + 1, end)]
    return out


def _laid_out(members: list[tuple[np.ndarray, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of each member by their distance from the shared one, and where its text starts and ends.

    Places outside of the text hold values that no other member has.
    """
    wide = 2 * least - 1
    rows = _mixed(np.arange(1 << 40, (1 << 40) + len(members) * wide, dtype=np.uint64)).reshape(-1, wide)
    edges = np.zeros((len(members), 2), np.int64)
    for n, (own, at) in enumerate(members):
        first = least - 1 - at
        rows[n, first:first + len(own)] = own
        edges[n] = first, first + len(own)
    return rows, edges


def _own_starts(rows: np.ndarray, repeats: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """For each shingle the least start whose passage has it first at this place, and how many different ones each passage has."""
    column, reach = np.arange(rows.shape[1]), least - 1
    low = np.tile(np.maximum(column - reach, 0).astype(np.int32), (len(rows), 1))
    distinct = np.full((len(rows), least), least, np.int32)
    some = np.flatnonzero(repeats)
    if len(some):
        order = np.argsort(rows[some], axis=1, kind="stable")
        values = np.take_along_axis(rows[some], order, axis=1)
        n, at = np.nonzero(values[:, 1:] == values[:, :-1])
        place = some[n], order[n, at + 1]
        low[place] = np.maximum(low[place], order[n, at] + 1)
        distinct[some] = _covered(np.repeat(np.arange(len(some)), len(column)), low[some].ravel(),
                                  np.tile(np.minimum(column, reach) + 1, len(some)), len(some), least)
    return low, distinct


def _covered(row: np.ndarray, low: np.ndarray, high: np.ndarray, count: int, least: int) -> np.ndarray:
    """How many of a row's intervals of starts, from ``low`` to before ``high``, have each start."""
    some, size = low < high, count * (least + 1)
    base = row[some] * (least + 1)
    steps = np.bincount(base + low[some], minlength=size) - np.bincount(base + high[some], minlength=size)
    return np.cumsum(steps.reshape(-1, least + 1), axis=1)[:, :least]


class Surroundings(NamedTuple):
    """Surroundings of a batch, made ready for comparing many pairs of them."""

    least: int
    keys: np.ndarray  #: each shingle's number in the batch, its place, and a bit for the side of a pair
    bits: int  #: how many bits of a key hold the place and the side
    edges: np.ndarray
    repeats: np.ndarray
    low: np.ndarray
    distinct: np.ndarray


def _surroundings(numbers: np.ndarray, edges: np.ndarray, repeats: np.ndarray, least: int) -> Surroundings:
    bits = (2 * least).bit_length() + 1
    numbers = numbers.astype(np.uint32 if int(numbers.max(initial=0)) < 1 << 32 - bits else np.uint64)
    place = np.arange(numbers.shape[1], dtype=numbers.dtype) << 1
    return Surroundings(least, numbers << bits | place, bits, edges, repeats, *_own_starts(numbers, repeats, least))


def _compared(all_: Surroundings, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """(a, b, first and last offset) of the pairs that have near-equal passages around the shared shingle.

    Passages with every start are compared.  Two are near copies if enough of their shingles
    are equal place by place.  If the first and the last start are, the pair needs no more.  Else the
    shingles of both are put in one order, where each start counts a shingle where its passages have
    it first.  The starts that it loses to the other side's shingle before it are those whose
    passages both have it, also where shingles repeat.
    """
    least, reach, found = all_.least, all_.least - 1, []
    starts, places = np.arange(least), (1 << all_.bits) - 1
    for k in range(0, len(a), 1024):
        i, j = a[k:k + 1024], b[k:k + 1024]
        x, y = all_.keys[i], all_.keys[j]
        first = np.maximum(all_.edges[i, 0], all_.edges[j, 0])
        last = np.minimum(all_.edges[i, 1], all_.edges[j, 1]) - least
        same = np.zeros((len(i), 2 * least), np.int16)
        np.cumsum(x == y, axis=1, out=same[:, 1:])
        common = same[:, least:] - same[:, :-least]
        near, each = common >= similarity * (2 * least - common), np.arange(len(i))
        some = np.flatnonzero((first <= last) & ~(near[each, np.minimum(first, reach)] & near[each, np.maximum(last, 0)]))
        if len(some):
            keys = np.concatenate((x[some], y[some] | 1), axis=1)
            keys.sort(axis=1)
            change = keys[:, 1:] ^ keys[:, :-1]
            pair, at = np.nonzero((change <= places) & (change & 1 == 1))
            before, after = (keys[pair, at] & places).astype(np.int64), (keys[pair, at + 1] & places).astype(np.int64)
            member = np.where(after & 1 == 1, j[some][pair], i[some][pair])
            both = _covered(pair, all_.low[member, after >> 1], np.minimum(before >> 1, reach) + 1, len(some), least)
            near[some] |= both >= similarity * (all_.distinct[i[some]] + all_.distinct[j[some]] - both)
        near &= (starts >= first[:, None]) & (starts <= last[:, None])
        hit = np.flatnonzero(near.any(axis=1))
        found.append(np.stack((i[hit], j[hit], near[hit].argmax(axis=1) - reach,
                               least - near[hit, ::-1].argmax(axis=1)), axis=1).astype(np.int32))
    return np.concatenate(found) if found else np.zeros((0, 4), np.int32)


def _spare(least: int, similarity: float, any_repeats: np.ndarray | bool) -> np.ndarray:
    """How many shingles of a passage its near copies may lack.

    A passage with repeats has fewer different shingles, so more of the other's may be missing.
    """
    return (least * (1 - similarity) / np.where(any_repeats, 1, 1 + similarity) + 1e-9).astype(np.int64)


def rare_shingles(ranks: np.ndarray, valid: np.ndarray, repeats: np.ndarray, spare: int) -> tuple[np.ndarray, np.ndarray]:
    """(member, rank) of the first shingles of all its ``valid`` passages, in an order that all members share.

    Near-equal passages differ in up to ``spare`` shingles, so the first one that they share is among the
    first few of both.  Ranked by count, phrases that many texts have, but that are shorter than a
    passage, come last and bring no candidates.
    """
    least, first = valid.shape[1], spare + 1
    owners, values = [np.zeros(0, np.int64)], [np.zeros(0, ranks.dtype)]
    for k in range(0, len(ranks), 500):
        part, whole = ranks[k:k + 500], np.flatnonzero(repeats[k:k + 500])
        owner, start = np.nonzero(valid[k:k + 500] & ~repeats[k:k + 500, None])
        windows = np.lib.stride_tricks.sliding_window_view(part, least, axis=1)[owner, start]
        owners += [np.repeat(owner, first) + k, np.repeat(whole, part.shape[1]) + k]
        values += [np.partition(windows, spare, axis=1)[:, :first].ravel(), part[whole].ravel()]
    found = np.unique(np.stack((np.concatenate(owners), np.concatenate(values)), axis=1), axis=0)
    return found[:, 0], found[:, 1]


class _Places:
    """Where the shingles of a large group are, the rarest first."""

    def __init__(self, held: np.ndarray, numbers: np.ndarray, valid: np.ndarray, repeats: np.ndarray, spare: int):
        self.ranks, self.repeats, self.spare = held.astype(np.int64) << 32 | numbers, repeats, spare
        order = np.argsort(self.ranks, axis=None, kind="stable")
        self.ordered, self.members = self.ranks.ravel()[order], order // numbers.shape[1]
        # One member stands for all that have the same passage at a start.
        least, places = valid.shape[1], np.arange(numbers.shape[1], dtype=np.uint64) << np.uint64(40)
        sums = np.zeros((len(numbers), 2 * least), np.uint64)
        np.cumsum(_mixed(numbers.astype(np.uint64) + places + np.uint64(1)), axis=1, out=sums[:, 1:])
        owner, start = np.nonzero(valid)
        _, first = np.unique(_mixed((sums[:, least:] - sums[:, :-least])[owner, start] + start.astype(np.uint64)), return_index=True)
        self.stands = np.zeros(valid.shape, bool)
        self.stands[owner[first], start[first]] = True

    def candidates(self, wanted: np.ndarray, most: int | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a member with ``wanted`` passages and one that may have a near copy, some at a time.

        Without ``most`` these are all that may have one, else only about so many for each member, those that
        share its rarest shingles.
        """
        asked = np.flatnonzero(wanted.any(axis=1))
        owner, value = rare_shingles(self.ranks[asked], wanted[asked], self.repeats[asked], self.spare)
        owner, value = owner[value >> 32 > 1], value[value >> 32 > 1]
        low, high = np.searchsorted(self.ordered, value), np.searchsorted(self.ordered, value, "right")
        bounds = np.searchsorted(owner, np.arange(len(asked) + 1))
        a, b, pairs = [], [], 0
        for n, i in enumerate(asked.tolist()):
            met = np.zeros(len(self.ranks), bool)
            left = most
            for k in range(bounds[n], bounds[n + 1]):
                met[self.members[low[k]:high[k] if left is None else min(high[k], low[k] + left)]] = True
                if left is not None and (left := left - int(high[k] - low[k])) <= 0:
                    break
            if most is None:
                met &= self.stands[:, wanted[i]].any(axis=1)
            met[i] = False
            others = np.flatnonzero(met)
            a.append(np.full(len(others), i))
            b.append(others)
            pairs += len(others)
            if pairs > 1 << 16:
                yield np.concatenate(a), np.concatenate(b)
                a, b, pairs = [], [], 0
        if pairs:
            yield np.concatenate(a), np.concatenate(b)


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` with the least member of each class, after the classes of every ``a`` and its ``b`` are joined."""
    label = label.copy()
    while len(a):
        one, two = label[a], label[b]
        low = np.minimum(one, two)
        np.minimum.at(label, one, low)
        np.minimum.at(label, two, low)
        while (label[label] != label).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


class _Classes:
    """Classes of surroundings, and the first and last start whose passages have a near copy."""

    def __init__(self, ready: Surroundings, valid: np.ndarray, group: np.ndarray, similarity: float):
        self.ready, self.valid, self.group, self.similarity = ready, valid, group, similarity
        count, self.least = valid.shape
        self.label, self.first, self.last = np.arange(count), np.full(count, self.least), np.full(count, -1)

    def add(self, a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
        for own in (a, b):
            np.minimum.at(self.first, own, first)
            np.maximum.at(self.last, own, last)
        self.label = _joined(self.label, a, b)

    def compare(self, a: np.ndarray, b: np.ndarray) -> None:
        a, b, low, high = _compared(self.ready, a, b, self.similarity).T
        self.add(a, b, low + self.least - 1, high - 1)

    def add_equal(self, numbers: np.ndarray) -> None:
        """Join those whose passages at the same start have the same shingles; no pair is compared."""
        hashes, sums = _mixed(numbers.astype(np.uint64) + np.uint64(1)), np.zeros((len(numbers), 2 * self.least), np.uint64)
        np.cumsum(hashes, axis=1, out=sums[:, 1:])
        sums = sums[:, self.least:] - sums[:, :-self.least]
        some = np.flatnonzero(self.ready.repeats)  # a shingle counts at the starts whose passages have it first there
        low, high = self.ready.low[some], np.minimum(np.arange(numbers.shape[1]), self.least - 1) + 1
        row, place = np.nonzero(low < high)
        steps = np.zeros((len(some), self.least + 1), np.uint64)
        np.add.at(steps, (row, low[row, place]), hashes[some[row], place])
        np.subtract.at(steps, (row, high[place]), hashes[some[row], place])
        sums[some] = np.cumsum(steps, axis=1)[:, :-1]
        keys = _mixed(sums + np.arange(self.least, dtype=np.uint64))
        owner, start = np.nonzero(self.valid)
        keys = keys[owner, start]
        order = np.argsort(keys, kind="stable")
        owner, start, keys = owner[order], start[order], keys[order]
        new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        head = np.repeat(new, np.diff(np.append(new, len(keys))))
        rest = np.flatnonzero(head != np.arange(len(keys)))
        self.add(owner[rest], owner[head[rest]], start[rest], start[rest])

    def unsettled(self) -> np.ndarray:
        """For each member the starts of passages that another comparison may tell more about.

        In a group's largest class these are the passages before the first and after the last one known to have a
        near copy, in other classes all: every other link is inside of the largest class or has an end that is left.
        """
        size = np.bincount(self.label, minlength=len(self.label))[self.label]
        order = np.lexsort((self.label, size, self.group))
        largest = order[np.flatnonzero(np.append(np.diff(self.group[order]), 1))]  # the last of each group
        main = np.zeros(int(self.group.max(initial=0)) + 1, np.int64)
        main[self.group[largest]] = self.label[largest]
        starts, apart = np.arange(self.least), self.label != main[self.group]
        return self.valid & (apart[:, None] | (starts < self.first[:, None]) | (starts > self.last[:, None]))


def compare_groups(members: list[tuple[np.ndarray, int]], cuts: list[int], least: int = PASSAGE,
                   similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(member, class, first and last offset) of all that have a near copy.

    ``members`` are surroundings, those of one shingle from one of ``cuts`` to the next.  A class
    holds those that near copies connect, and is named by its least member.  The offsets span all
    passages of a member that have a near copy.

    Passages with more shingles of their own than near copies may differ in are never compared,
    equal ones need no comparison, and a typical member settles most of the rest.
    """
    rows, edges = _laid_out(members, least)
    group = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    # Numbered for each group, so that a number's count is that of its group.
    _, numbers, counts = np.unique(rows ^ _mixed(group.astype(np.uint64) + np.uint64(1))[:, None],
                                   return_inverse=True, return_counts=True)
    numbers = numbers.reshape(rows.shape)
    held = counts[numbers]
    ordered = np.sort(np.where(held > 1, numbers, -1 - np.arange(rows.shape[1])), axis=1)
    repeats = (ordered[:, 1:] == ordered[:, :-1]).any(axis=1)
    spare = _spare(least, similarity, np.bincount(group, repeats, minlength=len(cuts) - 1) > 0)
    alone = np.zeros((len(rows), 2 * least), np.int32)
    np.cumsum(held == 1, axis=1, out=alone[:, 1:])
    starts = np.arange(least)
    valid = (starts >= edges[:, :1]) & (starts + least <= edges[:, 1:]) & (alone[:, least:] - alone[:, :-least] <= spare[group][:, None])

    some = np.flatnonzero(valid.any(axis=1))
    if not len(some):
        return some, some, some, some
    numbers, held, repeats, valid, group = numbers[some], held[some], repeats[some], valid[some], group[some]
    found = _Classes(_surroundings(numbers, edges[some], repeats, least), valid, group, similarity)
    found.add_equal(numbers)
    bounds = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    sizes = np.diff(bounds)
    large = np.repeat(sizes > SMALL, sizes)
    typical = np.lexsort((held.sum(axis=1), group))[bounds[1:] - 1]
    pivot = np.repeat(typical, sizes)
    asked = np.flatnonzero(found.unsettled().any(axis=1) & large & (pivot != np.arange(len(some))))
    found.compare(asked, pivot[asked])

    # The most common passage of each start settles what the typical member cannot, where it differs itself.
    common = np.zeros((len(some), 2 * least))
    np.cumsum(held, axis=1, out=common[:, 1:])
    common = np.where(valid, common[:, least:] - common[:, :-least], -1)
    left, pairs = found.unsettled(), [np.zeros(0, np.int64)]
    for low, high in zip(bounds[:-1][sizes > SMALL].tolist(), bounds[1:][sizes > SMALL].tolist()):
        i, start = np.nonzero(left[low:high])
        pairs.append(np.unique((i + low) * len(some) + common[low:high].argmax(axis=0)[start] + low))
    one, other = np.divmod(np.concatenate(pairs), max(1, len(some)))
    found.compare(one[one != other], other[one != other])

    places: dict[int, _Places] = {}
    for most in (TYPICAL, None):
        left = found.unsettled()
        for low, high in zip(bounds[:-1][sizes > SMALL].tolist(), bounds[1:][sizes > SMALL].tolist()):
            own = slice(low, high)
            if left[own].any():
                if low not in places:
                    places[low] = _Places(held[own], numbers[own], valid[own], repeats[own], int(spare[group[low]]))
                for i, j in places[low].candidates(left[own], most):
                    found.compare(i + low, j + low)
    left, a, b = found.unsettled().any(axis=1), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low, high in zip(bounds[:-1][sizes <= SMALL].tolist(), bounds[1:][sizes <= SMALL].tolist()):
        if left[low:high].any():
            i, j = np.tril_indices(high - low, -1)
            wanted = left[i + low] | left[j + low]
            a.append(i[wanted] + low)
            b.append(j[wanted] + low)
    found.compare(np.concatenate(a), np.concatenate(b))
    linked = np.flatnonzero(found.last >= 0)
    return some[linked], some[found.label[linked]], found.first[linked] - least + 1, found.last[linked] + 1


def _split(unique: DataFrame, large: DataFrame, least: int, similarity: float, most: int) -> DataFrame:
    """``unique`` with a column ``part``; surroundings of the signatures in ``large`` are in a part for each rare shingle.

    Shingles in over ``most`` surroundings of a signature come last in the order that tells which are rare.
    """

    def values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [np.unique(np.frombuffer(x, np.int64)) for x in batch["own"]]
            if own:
                yield pd.DataFrame({"signature": np.repeat(batch["signature"].to_numpy(), list(map(len, own))), "value": np.concatenate(own)})

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for signature, some in batch.groupby("signature"):
                rows, edges = _laid_out([(np.frombuffer(x, np.uint64), at) for x, at in zip(some["own"], some["at"])], least)
                ordered, starts = np.sort(rows, axis=1), np.arange(least)
                valid = (starts >= edges[:, :1]) & (starts + least <= edges[:, 1:])
                ranks = (rows >> np.uint64(2)).view(np.int64)
                common = some["common"].iloc[0]
                for n, value in enumerate(common if common is not None else ()):
                    ranks[rows.view(np.int64) == value["value"]] = (1 << 62) + n
                owner, rank = rare_shingles(ranks, valid, (ordered[:, 1:] == ordered[:, :-1]).any(axis=1), int(_spare(least, similarity, True)))
                yield pd.DataFrame({"signature": signature, "around": some["around"].to_numpy()[owner], "part": rank})

    many = unique.join(large, "signature", "left_semi")
    common = many.select("signature", "own").mapInPandas(values, "signature bigint, value bigint") \
        .groupBy("signature", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most) \
        .groupBy("signature").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("common"))
    dealt = many.join(common, "signature", "left").select("signature", "around", "at", "own", "common") \
        .mapInPandas(parts, "signature bigint, around bigint, part bigint")
    met = dealt.groupBy("signature", "part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Surroundings that have copies also get a part of their own, for those that meet no other.
    kept = dealt.join(met, ["signature", "part"], "left_semi").select("signature", "around", "part") \
        .unionByName(many.where("n > 1").select("signature", "around", F.col("around").alias("part")))
    return unique.join(large, "signature", "left_anti").withColumn("part", F.lit(0).cast("bigint")) \
        .unionByName(many.join(kept, ["signature", "around"]))


def near_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = PASSAGE,
                  similarity: float = SIMILARITY, most: int = BATCH) -> DataFrame:
    """``(key, like, n_passages, n_words, passages, n_links, groups)`` for every key with a near-duplicate passage.

    ``passages`` lists the first and last word of each merged passage, ``n_words`` adds them
    up, and ``like`` is another key of one of its groups.  ``groups`` has every single
    passage with the id of its group: keys that have near copies of one passage share a group, as do those
    that a chain of near copies around one shingle connects.  ``n_links`` adds up the other keys of all groups.  Texts without such a
    passage, NULL texts and those under ``least + 4`` words have no row.  Rows that repeat a key
    count as one document with the passages of all.  A shingle with over ``most`` different
    surroundings is dealt to several tasks.
    """
    spark, reach = docs.sparkSession, least - 1
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("k"), F.col(text).alias("t"), F.xxhash64(text).alias("h"))
    hashed = lambda df, *more: df.select(words_of(F.col("t")).alias("w"), *more) \
        .select(F.transform("w", lambda w: F.xxhash64(w)).alias("w"), *more)
    fields = "signature bigint, around bigint, at bigint, k bigint, h bigint"
    linked = "signature bigint, around bigint, group bigint, low bigint, high bigint"

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                found, owner = [], []
                some = batch.iloc[low:low + 1000]
                for row, words in enumerate(some["w"]):
                    own = shingles(np.asarray(words, np.int64))
                    places = sorted({at for n in range(FUNCTIONS)
                                     for _, at, _ in compact_windows(_mixed(own + np.uint64(n * 7919)), least)})
                    if places:
                        at = np.array(places)
                        sums = np.concatenate(([0], np.cumsum(_mixed(own)))).astype(np.uint64)
                        first, last = np.maximum(at - reach, 0), np.minimum(at + reach + 1, len(own))
                        # Sums of hashes before and after the shingle tell surroundings apart.
                        around = _mixed(sums[last] - sums[at]) ^ (sums[at] - sums[first])
                        found.append(np.stack((own[at].view(np.int64), around.view(np.int64), at)))
                        owner += [row] * len(at)
                if found:
                    columns = np.concatenate(found, axis=1)
                    yield pd.DataFrame(dict(zip(["signature", "around", "at"], columns))).assign(
                        k=some["k"].astype("Int64").array[owner], h=some["h"].array[owner])

    # Written where every executor can read it.  Most signatures occur once and go before anything else is shuffled.
    path = f"{shared_folder(spark).rstrip('/')}/windows-{uuid.uuid4().hex}"
    hashed(rows, "k", "h").mapInPandas(windows, fields).write.parquet(f"{path}/all")
    found = spark.read.schema(fields).parquet(f"{path}/all")
    again = found.groupBy("signature").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("signature")
    found.join(again, "signature", "left_semi").write.parquet(f"{path}/again")
    places = spark.read.schema(fields).parquet(f"{path}/again")

    kinds = places.groupBy("signature", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("k", "h", "at")).alias("one"))
    wanted = kinds.select("signature", "around", "n", "one.*") \
        .groupBy("k", "h").agg(F.collect_list(F.struct("signature", "around", "at", "n")).alias("wanted"))

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                out = []
                for words, asked in zip(batch["w"][low:low + 1000], batch["wanted"][low:low + 1000]):
                    own = shingles(np.asarray(words, np.int64))
                    out += [(x["signature"], x["around"], x["n"], min(x["at"], reach),
                             own[max(0, x["at"] - reach):x["at"] + reach + 1].tobytes()) for x in asked]
                yield pd.DataFrame(out, columns=["signature", "around", "n", "at", "own"])

    def edges(part: pd.DataFrame) -> list[int]:
        keys = part[["signature", "part"]].to_numpy()
        return (np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def result(part: pd.DataFrame) -> pd.DataFrame:
            # Rows that repeat a document cut out the same surroundings.
            part = part.drop_duplicates(["signature", "part", "around"], ignore_index=True)
            signature, around = part["signature"].to_numpy(), part["around"].to_numpy()
            cuts = [0, *edges(part), len(part)]
            members = [(np.frombuffer(x, np.uint64), at) for x, at in zip(part["own"], part["at"])]
            own, names, low, high = compare_groups(members, cuts, least, similarity)
            # Copies of one surrounding are near copies as far as it reaches.
            lengths, at = np.array([len(x) for x, _ in members]), part["at"].to_numpy()
            copied = np.flatnonzero((part["n"].to_numpy() > 1) & (lengths >= least))
            name = np.arange(len(part))
            name[own] = names
            own, low, high = (np.concatenate(x) for x in ((own, copied), (low, -at[copied]), (high, lengths[copied] - at[copied])))
            return pd.DataFrame({"signature": signature[own], "around": around[own], "group": around[name[own]], "low": low, "high": high})

        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            whole = [0, *edges(held)][-1] if len(held) else 0
            if whole >= COMPARED:
                yield result(held[:whole])
                held = held[whole:]
        if len(held):
            yield result(held)

    unique = hashed(rows.join(wanted, ["k", "h"]), "wanted") \
        .mapInPandas(surroundings, "signature bigint, around bigint, n bigint, at bigint, own binary")
    large = kinds.groupBy("signature").agg(F.count(F.lit(1)).alias("kinds")).where(F.col("kinds") > most).select("signature")
    dealt = unique.withColumn("part", F.lit(0).cast("bigint")) if large.isEmpty() else _split(unique, large, least, similarity, most)
    cut_out = dealt.repartition("signature", "part").sortWithinPartitions("signature", "part", "around")
    # Written, as the groups and their sizes both come from it.
    cut_out.mapInPandas(compared, linked).write.parquet(f"{path}/links")
    links = spark.read.schema(linked).parquet(f"{path}/links") \
        .groupBy("signature", "around", "group").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    span = F.struct((F.col("at") + F.col("low")).alias("first"), (F.col("at") + F.col("high") + SHINGLE_WORDS - 2).alias("last"))
    found = places.join(links, ["signature", "around"]) \
        .groupBy(F.xxhash64("signature", "group").alias("group"), "k").agg(F.collect_set(span).alias("spans"))
    # Of the least and the greatest key of a group, every member has one that is not itself.
    sizes = found.groupBy("group").agg(F.min("k").alias("k1"), F.max("k").alias("k2"), F.count(F.lit(1)).alias("n"))
    joined = found.join(sizes, "group").where("n > 1") \
        .withColumn("like", F.when(F.col("k") == F.col("k1"), F.col("k2")).otherwise(F.col("k1"))) \
        .withColumn("own", F.transform("spans", lambda s: F.struct(F.col("group"), s["first"].alias("first"), s["last"].alias("last"))))
    ordered = joined.groupBy("k").agg(F.min("like").alias("like"), F.sum(F.col("n") - 1).alias("n_links"),
                                      F.flatten(F.collect_list("own")).alias("groups")) \
        .withColumn("spans", F.sort_array(F.array_distinct(F.transform("groups", lambda g: F.struct(g["first"], g["last"])))))

    @F.pandas_udf("array<struct<first:bigint,last:bigint>>")
    def merged(spans: pd.Series) -> pd.Series:
        def merge(own: np.ndarray) -> list[dict]:
            out: list[dict] = []
            for span in own:
                if out and span["first"] <= out[-1]["last"] + 1:
                    out[-1]["last"] = max(out[-1]["last"], span["last"])
                else:
                    out.append(dict(span))
            return out
        return spans.map(merge)

    size = F.aggregate("passages", F.lit(0).cast("bigint"), lambda n, p: n + p["last"] - p["first"] + 1)
    return ordered.withColumn("passages", merged("spans")).select(
        F.col("k").alias(key), "like", F.size("passages").cast("long").alias("n_passages"), size.alias("n_words"), "passages",
        "n_links", "groups")
