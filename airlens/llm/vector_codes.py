"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The codebooks are fitted by Lloyd's algorithm with resident members.  Parts lie in tables
partitioned by (position, entry, salt), so an entry's owners have its members; the salt splits
entries that many vectors are nearest to.  In each round a part is compared with the entries where it
lies.  Only parts that change their entry are shuffled, to the owners of the new one, and
the sums of both entries are updated by what has left and what has come.

Tables are written once per round, to the shared folder, and hold what came to an entry in it.  Whether
a part is still there follows from the codebooks since then, so nothing is written twice.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.plans.workspace import shared_folder

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components become integers by this factor, rounded down, and stay within 2 ** 27, so that distances fit 64 bits.
SCALE, MOST = 4096.0, 1 << 27
#: Members of an entry, on average, for each of its salts.
OWNED = 1 << 20


def is_usable(vector: Column) -> Column:
    """Whether a vector is not NULL and has finite components only."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad)


def _integers(vector: Column) -> Column:
    scaled = lambda x: F.floor(F.greatest(F.lit(-float(MOST)), F.least(F.lit(float(MOST)), x.cast("double") * SCALE))).cast("int")
    return F.transform(vector, scaled)


def nearest(members: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest of ``entries`` for each row of ``members``, the least on ties, and its squared distance."""
    best, at = np.full(len(members), np.iinfo(np.int64).max), np.zeros(len(members), np.int64)
    for n, entry in enumerate(entries):
        gap = members - entry
        apart = np.einsum("ij,ij->i", gap, gap)
        closer = apart < best
        best[closer], at[closer] = apart[closer], n
    return at, best


def fit(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
        rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of the usable vectors in ``rows``, as integers by (part, entry, component).

    They start as the parts of the vectors with the least keys; with fewer vectors they have fewer
    entries.  Vectors of another length than the first are left out.  An entry without members stays.
    """
    spark, good = rows.sparkSession, rows.where(is_usable(F.col(vector))).select(F.col(key).alias("k"), _integers(F.col(vector)).alias("v"))
    start = np.array([r["v"] for r in (lambda s: [r for r in s if len(r["v"]) == len(s[0]["v"])])(
        good.orderBy("k", "v").limit(entries).collect())], np.int64)
    if not start.size:
        return np.zeros((parts, 0, 0), np.int64)
    size = start.shape[1] // parts
    if size * parts != start.shape[1]:
        raise ValueError(f"vectors of {start.shape[1]} components have no {parts} equal parts")
    books = [start.reshape(-1, parts, size).transpose(1, 0, 2)]
    names = [f"c{n}" for n in range(size)]
    fields = "position int, entry int, was int, salt int, " + ", ".join(f"{c} int" for c in names)
    path = f"{shared_folder(spark).rstrip('/')}/code-members-{uuid.uuid4().hex}"
    whole = good.where(F.size("v") == start.shape[1])
    salts = int(whole.count() // (OWNED * entries)) + 1

    def moved(first: int):
        """Parts that leave their entry by the latest codebook, having stayed there by those from ``first`` on."""
        since = books[first:]

        def changed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                position, entry = batch["position"].to_numpy(), batch["entry"].to_numpy().copy()
                members, stays, new = batch[names].to_numpy(np.int64), np.ones(len(batch), bool), np.zeros(len(batch), np.int32)
                for p in np.unique(position):
                    for book in since:
                        own = np.flatnonzero((position == p) & stays)
                        new[own], _ = nearest(members[own], book[p])
                        if book is not since[-1]:
                            stays[own] = new[own] == entry[own]
                leaves = stays & (new != entry)
                yield batch[leaves].assign(was=entry[leaves], entry=new[leaves])
        return changed

    at = lambda n: F.get("part", F.lit(n)).alias(f"c{n}")
    pieces = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice("v", p * size + 1, F.lit(size)))
    # Before the first round no part has an entry yet, so all of them move.
    unassigned = whole.select(F.pmod(F.xxhash64("k"), F.lit(salts)).cast("int").alias("salt"), F.posexplode(pieces).alias("position", "part")) \
        .select("position", F.lit(-1).alias("entry"), F.lit(-1).alias("was"), "salt", *map(at, range(size)))
    sums, counts = np.zeros((parts, len(start), size), np.int64), np.zeros((parts, len(start)), np.int64)
    resident: list[DataFrame] = []
    for step in range(rounds):
        moving = [table.mapInPandas(moved(n), fields) for n, table in enumerate(resident, 1)] or [unassigned.mapInPandas(moved(0), fields)]
        reduce(DataFrame.unionByName, moving).repartition("position", "entry", "salt").write.parquet(f"{path}/{step}")
        resident.append(spark.read.schema(fields).parquet(f"{path}/{step}"))
        change = resident[-1].groupBy("position", "entry", "was").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in names]).collect()  # a row for two entries at most
        for r in change:
            total = np.array([r[c] for c in names], np.int64)
            sums[r["position"], r["entry"]] += total
            counts[r["position"], r["entry"]] += r["n"]
            if r["was"] >= 0:
                sums[r["position"], r["was"]] -= total
                counts[r["position"], r["was"]] -= r["n"]
        books.append(np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books[-1]))
    return books[-1]


def encode(rows: DataFrame, codebooks: np.ndarray, vector: str = "embedding") -> DataFrame:
    """Usable ``rows`` with ``code`` (two hex digits a part) and ``error``, the squared distance to the entries."""
    parts, entries, size = codebooks.shape

    @F.pandas_udf("code string, error bigint")
    def coded(vectors: pd.Series) -> pd.DataFrame:
        members = np.array(vectors.tolist(), np.int64).reshape(len(vectors), parts, size)
        found = [nearest(members[:, p], codebooks[p]) for p in range(parts)]
        digits = np.stack([at for at, _ in found], axis=1).astype(np.uint8)
        return pd.DataFrame({"code": [row.tobytes().hex() for row in digits], "error": sum(apart for _, apart in found)})

    fitting = rows.where(is_usable(F.col(vector)) & (F.size(vector) == (parts * size if entries else -2)))
    return fitting.withColumn("_coded", coded(_integers(F.col(vector)))) \
        .withColumns({"code": F.col("_coded.code"), "error": F.col("_coded.error")}).drop("_coded")


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``(key, code, error, label_error, codebooks_sha256)`` for every usable vector.

    ``label_error`` adds up the errors of all vectors with the same label; NULL labels are one group.
    """
    books = fit(rows, key, vector)
    path = f"{shared_folder(rows.sparkSession).rstrip('/')}/codes-{uuid.uuid4().hex}"
    found = encode(rows.select(key, F.col(label).alias("_label"), vector), books, vector).select(key, "_label", "code", "error")
    found.write.parquet(path)
    found = rows.sparkSession.read.schema(found.schema).parquet(path)
    sums = found.groupBy(F.col("_label").alias("_of")).agg(F.sum("error").alias("label_error"))
    return found.join(sums, F.col("_label").eqNullSafe(F.col("_of"))) \
        .select(key, "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
