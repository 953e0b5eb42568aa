"""Remove long byte strings that occur more than once, by sorting suffixes.

Sorting the suffix at every byte of a corpus would move hundreds of times its size.
Here suffixes start at anchors only: of all short grams in a stretch of ``length``
bytes, the one with the least hash.  Equal stretches have the same anchor at the same
place, so a repeated stretch shows up as two anchors with equal surroundings.

1. Every anchor becomes a slim row with a hash of its gram and one of its whole segment
   (all the stretches that share the anchor).  Equal segments are copies and need no sorting.
2. Only where different segments share a gram, one of each is cut out of its text.
   The suffixes to the right of the anchors, and the reversed ones to the left, are sorted by
   deep-shallow sorting: multikey quicksort to a shallow depth, then blind tries.
3. Common prefixes of neighbours in the two orders tell which stretches occur twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.plans.workspace import shared_folder

LENGTH = 400
GRAM = 100
#: Bytes that multikey quicksort compares before blind tries take over, in steps of ``_STEP``.
SHALLOW = 32
_STEP = 8
#: Segments that are handled together.  A gram with more different segments is split.
BATCH = 20_000
#: Starts of stretches that stay together when a gram is split.
_BLOCK = 50

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of ``base``; kept for the texts that follow."""
    if len(_known_powers.get(base, ())) < count:
        out = np.full(max(count, 1 << 16), base, np.uint64)
        out[0] = 1
        _known_powers[base] = np.multiply.accumulate(out)
    return _known_powers[base][:count]


def anchors(data: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """(gram hash, segment hash, anchor, first start, last start) of every anchor in ``data``."""
    n = len(data)
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=sums[1:])
    back = _powers(_INVERSE, n)
    grams = _mixed((sums[gram:] - sums[:-gram]) * back[:n - gram + 1])
    # The least hash in each window, leftmost on ties: running minima from both ends of blocks.
    wide, count = length - gram + 1, n - length + 1
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-(len(ranked) + wide) // wide) * wide, np.iinfo(np.uint64).max)
    padded[:len(ranked)] = ranked
    blocks = padded.reshape(-1, wide)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(to_end[:count], onward[wide - 1:wide - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    last = np.concatenate((first[1:], [count])) - 1
    at = at[first]
    place = ((at - first) * length * 4 + last - first).astype(np.uint64)
    segment = _mixed((sums[last + length] - sums[first]) * back[first] + _mixed(place + np.uint64(1)))
    return grams[at].view(np.int64), segment.view(np.int64), at, first, last


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    a, b = a[:n], b[:n]
    return n if a == b else n - ((int.from_bytes(a, "big") ^ int.from_bytes(b, "big")).bit_length() + 7) // 8


def _blind_trie_order(items: list[int], texts: list[bytes]) -> list[int]:
    """Order of texts with long common prefixes.

    A node keeps only the depth at which its texts differ and a branch for each byte
    there (-1 for the end).  A text walks down blindly to any leaf, one comparison with that
    leaf gives the depth at which it leaves the trie, and it is hung in there.
    """
    byte = lambda text, depth: text[depth] if depth < len(text) else -1
    root: tuple | list = [items[0]]  # a list is a leaf with equal texts, a tuple a node
    for item in items[1:]:
        text, node = texts[item], root
        while isinstance(node, tuple):
            node = node[1].get(byte(text, node[0])) or next(iter(node[1].values()))
        other = texts[node[0]]
        depth = common_prefix(text, other)
        if depth == len(text) == len(other):
            node.append(item)
            continue
        above, node = None, root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][byte(text, node[0])]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][byte(text, depth)] = [item]
            continue
        fork = (depth, {byte(other, depth): node, byte(text, depth): [item]})
        if above is None:
            root = fork
        else:
            above[1][byte(text, above[0])] = fork
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [node[1][c] for c in sorted(node[1], reverse=True)]
        else:
            out += node
    return out


def deep_shallow_order(texts: list[bytes], start: int = 0, shallow: int = SHALLOW) -> list[int]:
    """Positions of ``texts`` in sorted order.

    Multikey quicksort looks at the first ``start`` bytes at once and then a few at a
    time; whatever is still equal at the shallow depth goes to a blind trie.
    """
    out: list[int] = []
    stack = [(list(range(len(texts))), 0)]
    while stack:
        items, depth = stack.pop()
        if len(items) < 2:
            out += items
        elif depth >= start + shallow:
            out += _blind_trie_order(items, texts)
        else:
            end = start if depth < start else depth + _STEP
            parts = [texts[i][depth:end] for i in items]
            pivot = parts[len(parts) // 2]
            if len(pivot) < end - depth and all(p == pivot for p in parts):
                out += items  # all end here
                continue
            low, same, high = [], [], []
            for i, part in zip(items, parts):
                (same if part == pivot else low if part < pivot else high).append(i)
            stack += [(high, depth), (same, end), (low, depth)]
    return out


def repeated_starts(groups: list[list[tuple[bytes, bytes]]], first: np.ndarray, last: np.ndarray,
                    length: int, gram: int) -> np.ndarray:
    """For every segment, which of its stretches also occur in another segment of its group.

    A segment is (reversed bytes before the anchor, bytes from the anchor on).  Column ``d``
    of the result stands for the stretch that starts ``d`` bytes before the anchor; ``first`` and
    ``last`` are the largest and least ``d`` that a segment has.
    """
    count = sum(map(len, groups))
    ranks, shared = np.zeros((2, count), np.int64), np.full((2, count), -1, np.int64)
    base = 0
    for group in groups:
        for side, start in ((0, 0), (1, gram)):
            texts = [segment[side] for segment in group]
            order = deep_shallow_order(texts, start)
            ranks[side, base + np.array(order)] = np.arange(base, base + len(order))
            shared[side, base + 1:base + len(order)] = [common_prefix(texts[a], texts[b]) for a, b in zip(order, order[1:])]
        base += len(group)
    found = np.zeros((count, length - gram + 1), bool)
    for d in range(length - gram + 1):
        own = np.flatnonzero((last <= d) & (d <= first))
        left = np.cumsum(shared[0] < d)[ranks[0, own]]
        right = np.cumsum(shared[1] < length - d)[ranks[1, own]]
        both = left * (count + 1) + right
        order = np.argsort(both, kind="stable")
        equal = both[order[1:]] == both[order[:-1]]
        found[own[order[1:][equal]], d] = True
        found[own[order[:-1][equal]], d] = True
    return found


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def _cut(data: bytes, starts: list, length: int) -> tuple[bytes, int]:
    """``data`` without the stretches that start in the given ranges, and the number of removed runs."""
    kept, at, runs = [], 0, 0
    end = -1
    for low, high in sorted(starts):
        if low > end:
            runs += 1
            kept.append(data[at:low])
        end = max(end, high + length)
        at = end
    kept.append(data[at:])
    return b"".join(kept), runs


def split_segment(data: bytes, at: int, first: int, last: int, length: int, gram: int) -> Iterator[tuple[int, int, int]]:
    """(part, largest and least distance before the anchor) for blocks of the segment's stretches.

    All stretches of a block have the bytes around the anchor in common that the part is a hash of.  So
    equal stretches are in equal parts, and a phrase shorter than these bytes does not bring texts together.
    """
    for low in range(0, length - gram + 1, _BLOCK):
        high = min(low + _BLOCK - 1, length - gram)
        if low <= at - first and at - last <= high:
            core = low.to_bytes(4, "big") + data[at - low:at + length - high]
            part = int.from_bytes(blake2b(core, digest_size=8).digest(), "big", signed=True)
            yield part, min(at - first, high), max(at - last, low)


def _with_cut(docs: DataFrame, key: str, text: str, length: int, gram: int, most: int = BATCH) -> DataFrame:
    """``docs`` with the bytes of the text (``_text``) and what is left of them (``_cut``)."""
    spark = docs.sparkSession
    rows = docs.withColumn("_hash", F.xxhash64(text))
    data = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("_text")
    slim = rows.select(key, text, "_hash")  # Spark shuffles it once for both joins if docs has no other columns
    as_bytes = F.encode(text, "UTF-8").alias("_text")
    fields = "key bigint, segment bigint, at int, first int, last int"

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["key", "segment", "at", "first", "last"]
        for batch in batches:
            for low in range(0, len(batch), 1000):
                some = batch.iloc[low:low + 1000]
                found = [anchors(data, length, gram) for data in some["_text"]]
                owner = np.repeat(np.arange(len(some)), [len(f[0]) for f in found])
                columns = {name: np.concatenate(parts) for name, parts in zip(names, zip(*found))}
                yield pd.DataFrame(columns).assign(k=some["k"].astype("Int64").array[owner], h=some["h"].array[owner])

    # Written where every executor can read it.  Most grams occur once and go before anything else is shuffled.
    path = f"{shared_folder(spark).rstrip('/')}/anchors-{uuid.uuid4().hex}"
    stored = spark.read.schema(f"{fields}, k bigint, h bigint")
    slim.where(F.octet_length(text) >= length).select(F.col(key).alias("k"), F.col("_hash").alias("h"), as_bytes) \
        .mapInPandas(marked, f"{fields}, k bigint, h bigint").write.parquet(f"{path}/all")
    found = stored.parquet(f"{path}/all")
    again = found.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    found.join(again, "key", "left_semi").write.parquet(f"{path}/again")
    places = stored.parquet(f"{path}/again")

    one = F.min(F.struct("k", "h", "at", "first", "last")).alias("one")
    segments = places.groupBy("key", "segment").agg(F.count(F.lit(1)).alias("n"), one)
    mixed = segments.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1") \
        .select("key", (F.col("kinds") > most).alias("split"))
    wanted = segments.join(mixed, "key").select("key", "segment", "split", "one.*") \
        .groupBy("k", "h").agg(F.collect_list(F.struct("key", "segment", "split", "at", "first", "last")).alias("wanted"))

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                out = []
                for data, own in zip(batch["_text"][low:low + 1000], batch["wanted"][low:low + 1000]):
                    for w in own:
                        at = w["at"]
                        parts = split_segment(data, at, w["first"], w["last"], length, gram) if w["split"] \
                            else [(0, at - w["first"], at - w["last"])]
                        out += [(w["key"], part, w["segment"], first, last, data[at - first:at][::-1], data[at:at - last + length])
                                for part, first, last in parts]
                yield pd.DataFrame(out, columns=["key", "part", "segment", "first", "last", "before", "onward"])

    def edges(part: pd.DataFrame) -> list[int]:
        keys = part[["key", "part"]].to_numpy()
        return (np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def result(part: pd.DataFrame) -> pd.DataFrame:
            pairs = list(zip(part["before"], part["onward"]))
            cuts = [0, *edges(part), len(part)]
            flags = repeated_starts([pairs[a:b] for a, b in zip(cuts, cuts[1:])], part["first"].to_numpy(),
                                    part["last"].to_numpy(), length, gram)
            out = [(key, segment, -high, -low) for key, segment, own in zip(part["key"], part["segment"], flags)
                   for low, high in (_runs(own) if own.any() else ())]
            return pd.DataFrame(out, columns=["key", "segment", "low", "high"])

        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            whole = [0, *edges(held)][-1] if len(held) else 0
            if whole >= BATCH:
                yield result(held[:whole])
                held = held[whole:]
        if len(held):
            yield result(held.reset_index(drop=True))

    cut_out = slim.join(wanted, F.col(key).eqNullSafe(F.col("k")) & (F.col("_hash") == F.col("h"))) \
        .select(as_bytes, "wanted") \
        .mapInPandas(pieces, "key bigint, part bigint, segment bigint, first bigint, last bigint, before binary, onward binary") \
        .repartition("key", "part").sortWithinPartitions("key", "part", "segment")
    partly = cut_out.mapInPandas(compared, "key bigint, segment bigint, low bigint, high bigint")
    copied = segments.where("n > 1").select("key", "segment", (F.col("one.first") - F.col("one.at")).alias("low"),
                                            (F.col("one.last") - F.col("one.at")).alias("high"))
    starts = places.join(copied.unionByName(partly), ["key", "segment"]) \
        .groupBy(F.col("k").alias("_k"), F.col("h").alias("_h")) \
        .agg(F.collect_set(F.struct((F.col("at") + F.col("low")).alias("a"), (F.col("at") + F.col("high")).alias("b")))
             .alias("_starts"))

    @F.pandas_udf("kept binary, n_spans bigint")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        found = [_cut(data, [(r["a"], r["b"]) for r in own] if own is not None else [], length)
                 for data, own in zip(texts, ranges)]
        return pd.DataFrame(found, columns=["kept", "n_spans"])

    return rows.join(starts, F.col(key).eqNullSafe(F.col("_k")) & (F.col("_hash") == F.col("_h")), "left") \
        .withColumn("_text", data).withColumn("_cut", cut("_text", "_starts")) \
        .drop("_hash", "_k", "_h", "_starts")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    length: int = LENGTH, gram: int = GRAM, most: int = BATCH) -> DataFrame:
    """``(key, n_bytes, n_spans, kept)`` for every row of ``docs``.

    Every byte inside a string of ``length`` bytes that also starts elsewhere, in any
    row or the same one, is removed.  ``kept`` has the remaining UTF-8 bytes and ``n_spans``
    counts the removed runs.  A NULL text is empty.  Rows that repeat a text are each
    other's copies.  A gram with over ``most`` different surroundings is dealt to several tasks.
    """
    return _with_cut(docs.select(key, text), key, text, length, gram, most).select(
        key, F.octet_length("_text").cast("long").alias("n_bytes"), "_cut.n_spans", "_cut.kept")


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated strings cut out of the text; columns unchanged.

    Characters that lose some of their bytes go as a whole.  A text of which nothing is
    left is empty; a NULL text stays NULL.
    """

    @F.pandas_udf("string")
    def decoded(kept: pd.Series) -> pd.Series:
        return kept.map(lambda data: data.decode("utf-8", "ignore"))

    return _with_cut(docs, key, text, LENGTH, GRAM) \
        .withColumn(text, F.when(F.col(text).isNotNull(), decoded("_cut.kept"))).select(*docs.columns)


def removal_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_bytes, n_removed, n_spans, kept_sha256)`` for every row of ``docs``."""
    return without_repeats(docs, key, text).select(
        key, "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
