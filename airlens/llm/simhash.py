"""SimHash near-duplicates: fingerprints, and links within a few bits by multi-index hashing.

A fingerprint takes, bit by bit, the majority of the 64-bit hashes of a text's
word shingles.  To find all pairs of fingerprints within ``max_bits`` bits, the
64 bits are cut into segments with a search radius each, such that two
fingerprints within the limit must come within the radius in some segment.
Every fingerprint is listed under its own segment values, and looks up the
small Hamming ball around each of them; complete distances are then verified
in the join itself.

Texts with equal fingerprints are one entry, so exact copies never meet in
pairs.  Large groups of near copies would still give a quadratic number of
links, of which only the connection matters.  So neighbours in sorted order are
linked first, and the full search reports only links between groups that are not
connected yet.

Tables of fingerprints are joined by shuffles only, so none is gathered on the driver.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.operators.components import connected_components

#: Shingle length in words and largest distance in bits that make two texts near copies.
SHINGLE_WORDS = 4
MAX_BITS = 4

_SEED = 42


def text_fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text; zero for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > size:
        starts, ends = starts[: 1 - size or None], ends[size - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], _SEED) for i, j in zip(starts.tolist(), ends.tolist())),
                         np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):  # keeps very long texts in bounded memory
        some = hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a (signed) 64-bit integer."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((text_fingerprint(t, size) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return simhash(text)


def segments(max_bits: int) -> list[tuple[int, int, int]]:
    """(first bit, width, radius) of each segment; radii plus one add up to over ``max_bits``.

    With radius one where needed and zero in the rest, a pair that exceeds every
    radius differs in more than ``max_bits`` bits, so no pair is missed.
    """
    parts = max_bits // 2 + 1
    exact = 2 * parts - (max_bits + 1)
    edges = [round(64 * i / parts) for i in range(parts + 1)]
    return [(lo, hi - lo, 0 if i < exact else 1) for i, (lo, hi) in enumerate(zip(edges, edges[1:]))]


def _segment(value: Column, first: int, width: int) -> Column:
    return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1).cast("long")) \
        if width < 64 else value


def _masks(width: int, radius: int) -> list[int]:
    """Every change of at most ``radius`` bits of a segment."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def _entries(prints: DataFrame, max_bits: int, ball: bool) -> DataFrame:
    keys = []
    for n, (first, width, radius) in enumerate(segments(max_bits)):
        own = _segment(F.col("value"), first, width)
        keys += [F.struct(F.lit(n).alias("n"), own.bitwiseXOR(F.lit(m).cast("long")).alias("key"))
                 for m in (_masks(width, radius) if ball else [0])]
    return prints.withColumn("e", F.explode(F.array(*keys))).select("*", "e.n", "e.key").drop("e")


def _sorted_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links of each fingerprint to the next in order among those that share a segment value."""
    after = F.lead("value").over(Window.partitionBy("n", "key").orderBy("value"))
    return _entries(prints, max_bits, ball=False).withColumn("b", after) \
        .where(F.bit_count(F.col("value").bitwiseXOR(F.col("b"))) <= max_bits) \
        .select(F.col("value").alias("a"), "b").distinct()


def near_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(value, label)``: the group of every distinct fingerprint in column ``value``.

    Two fingerprints are in one group if a chain of links of at most ``max_bits``
    bits joins them.  ``label`` is the group's least fingerprint.
    """
    prints = prints.select("value").where(F.col("value").isNotNull()).distinct()
    first = connected_components(_sorted_links(prints, max_bits))
    known = prints.join(first.withColumnRenamed("node", "value").hint("merge"), "value", "left") \
        .select("value", F.coalesce("label", "value").alias("part")).checkpoint()
    probe = _entries(known, max_bits, ball=True).select("n", "key", F.col("value").alias("v1"), F.col("part").alias("a"))
    table = _entries(known, max_bits, ball=False).select("n", "key", F.col("value").alias("v2"), F.col("part").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("v1").bitwiseXOR(F.col("v2"))) <= max_bits)
    links = probe.join(table.hint("merge"), (probe["n"] == table["n"]) & (probe["key"] == table["key"]) & near).select("a", "b")
    joined = connected_components(links.distinct())
    return known.join(joined.withColumnRenamed("node", "part").hint("merge"), "part", "left") \
        .select("value", F.coalesce("label", "part").alias("label"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the least key reachable over links of at most ``max_bits``
    bits.  NULL and blank texts have fingerprint zero and are linked like any
    other.  Repeated rows stay; a NULL key is never a component's least key
    unless all its keys are NULL.
    """
    marks = docs.select(F.col(key).alias("k"), fingerprint(F.col(text), size).alias("value")).checkpoint()
    least = marks.groupBy("value").agg(F.min("k").alias("k"))
    groups = near_groups(least, max_bits)
    tops = least.join(groups.hint("merge"), "value")
    ids = tops.groupBy("label").agg(F.min("k").alias("component_id"))
    labelled = tops.select("value", "label").join(ids.hint("merge"), "label").select("value", "component_id")
    return marks.join(labelled.hint("merge"), "value").select(
        F.col("k").alias(key), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Exactly one row of ``docs`` for every group of near copies; columns are those of ``docs``.

    It is a row with the group's least key, or with a NULL key if the group has no other.
    Rows may repeat keys and texts, so the row is known by the hashes of both.
    """
    marks = docs.select(F.col(key).alias("k"), F.xxhash64(text).alias("h"), fingerprint(F.col(text)).alias("value")) \
        .groupBy("value").agg(F.min(F.struct(F.col("k").isNull().alias("no_key"), "k", "h")).alias("one")).checkpoint()
    kept = marks.join(near_groups(marks).hint("merge"), "value").groupBy("label").agg(F.min("one").alias("one")) \
        .select(F.xxhash64("one.k").alias("_key"), F.col("one.h").alias("_text"))
    return docs.withColumns({"_key": F.xxhash64(key), "_text": F.xxhash64(text)}) \
        .join(kept.hint("merge"), ["_key", "_text"], "left_semi").dropDuplicates(["_key", "_text"]).select(*docs.columns)
