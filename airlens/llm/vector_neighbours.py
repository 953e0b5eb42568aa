"""Near-duplicate vectors by range search in a robust-pruned graph.

1. Vectors are dealt into cells around sampled ones, in blocks of bounded size.  Tight groups in a block
   become one node with a centre and a radius: no two of its members can be further apart than the
   link angle, so they are linked without a comparison.  Every other vector is a node of its own.
2. Nodes are dealt to the shards of their nearest samples, several for each, so that shards overlap.  Each
   shard builds a graph and prunes it robustly: a neighbour goes if another one that is kept
   leads to it.  The adjacency lists of a node from all its shards are united.
3. In each shard every node is searched for, greedily from the medoid and from the node itself, and the search
   spreads over all nodes within range.
4. The angle between two centres tells whether all their members are linked, or none; only in between are members
   compared.  Cosines are computed in double precision.
5. Recall is audited against brute force for some vectors; if it is too low, the search is repeated with more overlap.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.vector_codes import is_usable
from airlens.operators.components import connected_components
from airlens.plans.workspace import shared_folder

SIMILARITY = 0.9
#: Vectors in one block, and nodes in one shard before they overlap.
BLOCK = 2048
#: Most vectors that are sampled as centres of cells and shards.
MOST_CELLS = 4096
OVERLAP = 3
CANDIDATES, DEGREE, SPREAD = 48, 16, 1.2
#: The search also goes on through nodes this much less similar than the range asks for.
SLACK = 0.05
#: Vectors that are compared with all others to measure recall, and the least recall.
AUDITED, LEAST_RECALL = 256, 0.95
#: Kept from every angle that decides without a comparison, against rounding.
MARGIN = 1e-6


def units(data: Iterable[bytes], kind: str) -> np.ndarray:
    """Rows of unit length in double precision."""
    data = list(data)
    rows = np.frombuffer(b"".join(data), kind).reshape(len(data), -1).astype(np.float64) if data else np.zeros((0, 1))
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def tight_groups(rows: np.ndarray, widest: float, kind: str) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(members, centre, radius) of groups around a centre no further than ``widest`` from each member; all others are alone."""
    near = rows @ rows.T >= math.cos(widest)
    free, others = np.ones(len(rows), bool), near.sum(axis=1) - 1
    while len(rows) and (first := int(np.where(free, others, 0).argmax())) >= 0 and free[first] and others[first] > 0:
        own = np.flatnonzero(near[first] & free)
        centre = units([rows[own].mean(axis=0).astype(kind).tobytes()], kind)[0]
        within = np.flatnonzero(free & (rows @ centre >= math.cos(widest)))
        if len(within) < len(own):
            centre, within = rows[first].astype(kind).astype(np.float64), own
        angles = _angle(rows[within] @ units([centre.astype(kind).tobytes()], kind)[0])
        yield within, centre.astype(kind), float(angles.max()) + MARGIN
        free[within] = False
        others = others - near[:, within].sum(axis=1)
    for one in np.flatnonzero(free):
        yield np.array([one]), rows[one].astype(kind), 0.0


def pruned_graph(rows: np.ndarray) -> list[np.ndarray]:
    """Neighbours of every row: near ones that no other neighbour leads to, and rows that have it as a neighbour."""
    count, found = min(CANDIDATES, len(rows) - 1), []
    for low in range(0, len(rows) if count > 0 else 0, 256):
        own = np.arange(low, min(low + 256, len(rows)))
        alike = rows[own] @ rows.T
        alike[np.arange(len(own)), own] = -2
        near = np.argpartition(-alike, count - 1, axis=1)[:, :count]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(alike, near, axis=1), axis=1, kind="stable"), axis=1)
        apart, left = 1 - np.take_along_axis(alike, near, axis=1), np.ones(near.shape, bool)
        between = 1 - np.einsum("ncd,nkd->nck", rows[near], rows[near], optimize=True)
        for _ in range(DEGREE):
            some = np.flatnonzero(left.any(axis=1))
            best = left[some].argmax(axis=1)
            found.append(np.stack((own[some], near[some, best]), axis=1))
            left[some] &= SPREAD * between[some, best] > apart[some]
            left[some, best] = False
    edges = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
    edges = np.unique(np.concatenate((edges, edges[:, ::-1])), axis=0)
    alike = np.einsum("ij,ij->i", rows[edges[:, 0]], rows[edges[:, 1]])
    edges = edges[np.lexsort((-alike, edges[:, 0]))]
    return [part[:2 * DEGREE] for part in np.split(edges[:, 1], np.searchsorted(edges[:, 0], np.arange(1, len(rows))))]


def within_range(rows: np.ndarray, reach: np.ndarray, near: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, other, cosine) of all pairs that the search finds with a cosine of ``reach[row]`` or more."""
    count, most = len(rows), max(map(len, near), default=0)
    if count < 2 or not most:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    table = np.full((count, most), -1, np.int64)
    for n, own in enumerate(near):
        table[n, :len(own)] = own
    alike = lambda a, b: np.concatenate([np.einsum("ij,ij->i", rows[a[k:k + 65536]], rows[b[k:k + 65536]]) for k in range(0, len(a), 65536)])
    medoid = int((rows @ rows.mean(axis=0)).argmax())
    moving, at = np.arange(count), np.full(count, medoid)
    best = rows @ rows[medoid]
    while len(moving):  # each step comes closer, so it ends
        options = table[at[moving]]
        score = np.where(options >= 0, alike(np.repeat(moving, most), options.ravel()).reshape(options.shape), -2)
        top = score.argmax(axis=1)
        closer = score[np.arange(len(moving)), top] > best[moving] + 1e-12
        moving, top = moving[closer], top[closer]
        at[moving], best[moving] = options[closer, top], score[closer, top]

    seen = np.unique(np.concatenate((np.arange(count) * count + at, np.arange(count) * (count + 1))))
    fresh, found, cosines = seen, [], []
    while len(fresh):
        row, other = np.divmod(fresh, count)
        cosine = alike(row, other)
        hit = cosine >= reach[row]
        found.append(fresh[hit])
        cosines.append(cosine[hit])
        on = cosine >= reach[row] - SLACK
        row, options = row[on], table[other[on]]
        fresh = np.setdiff1d((row[:, None] * count + options)[options >= 0], seen)
        seen = np.union1d(seen, fresh)
    row, other = np.divmod(np.concatenate(found), count)
    return row[row != other], other[row != other], np.concatenate(cosines)[row != other]


def _dealt(rows: DataFrame, cells: np.ndarray, kind: str, each: int, name: str, column: str = "v") -> DataFrame:
    """``rows`` once for each of the ``each`` nearest ``cells``, whose number is in column ``name``."""
    each = min(each, len(cells))
    fields = [f"{c} {t}" for c, t in rows.dtypes]

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 2048):
                part = batch.iloc[low:low + 2048]
                top = np.argpartition(-(units(part[column], kind) @ cells.T), each - 1, axis=1)[:, :each]
                yield part.iloc[np.repeat(np.arange(len(part)), each)].assign(**{name: top.ravel()})

    return rows.mapInPandas(near, ", ".join([*fields, f"{name} int"]))


def _sampled(rows: DataFrame, column: str, kind: str, count: int) -> np.ndarray:
    """Unit vectors of at most ``MOST_CELLS`` rows, about one for each ``BLOCK``."""
    cells = min(MOST_CELLS, -(-count // BLOCK))
    return units([r[0] for r in rows.select(column).orderBy(F.xxhash64(column)).limit(cells).collect()], kind)


def _nodes(vectors: DataFrame, kind: str, widest: float) -> DataFrame:
    """One row per tight group or single vector: ``(ids, v, radius, members)``; ``members`` has a group's vectors."""
    count = vectors.count()
    placed = _dealt(vectors, _sampled(vectors, "v", kind, count), kind, 1, "cell")
    sizes = {r["cell"]: r["n"] for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    blocks = F.create_map(*[F.lit(x) for cell, n in sizes.items() for x in (cell, -(-n // BLOCK))])
    salted = placed.withColumn("salt", F.pmod(F.xxhash64("id", "v"), F.element_at(blocks, F.col("cell"))))

    def grouped(part: pd.DataFrame) -> pd.DataFrame:
        ids, out = part["id"].astype("Int64").to_numpy(object, na_value=None), []
        data = part["v"].tolist()
        # A block that many equal rows share can be larger than the others.
        for low in range(0, len(part), 2 * BLOCK):
            for own, centre, radius in tight_groups(units(data[low:low + 2 * BLOCK], kind), widest, kind):
                own = own + low
                alone = len(own) == 1
                out.append((list(ids[own]), data[own[0]] if alone else centre.tobytes(), radius, None if alone else b"".join(data[i] for i in own)))
        return pd.DataFrame(out, columns=["ids", "v", "radius", "members"])

    return salted.groupBy("cell", "salt").applyInPandas(grouped, "ids array<bigint>, v binary, radius double, members binary")


def _found_pairs(nodes: DataFrame, kind: str, similarity: float, overlap: int) -> DataFrame:
    """``(a, b, cosine)``: pairs of nodes whose members may be linked, each once, ``a`` less than ``b``."""
    slim = nodes.select("node", "v", "radius")
    dealt = _dealt(slim, _sampled(slim, "v", kind, slim.count()), kind, overlap, "shard")
    link = math.acos(similarity)

    def built(part: pd.DataFrame) -> pd.DataFrame:
        names = part["node"].to_numpy()
        return pd.DataFrame({"node": names, "near": [names[own].tolist() for own in pruned_graph(units(part["v"], kind))]})

    lists = dealt.groupBy("shard").applyInPandas(built, "node bigint, near array<bigint>") \
        .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def searched(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("node")
        names, radii = part["node"].to_numpy(), part["radius"].to_numpy()
        near = []
        for own in part["near"]:
            place = np.searchsorted(names, own)
            here = place < len(names)
            near.append(place[here][names[place[here]] == np.asarray(own)[here]])
        reach = np.cos(np.minimum(link + radii + radii.max() + MARGIN, math.pi))
        a, b, cosine = within_range(units(part["v"], kind), reach, near)
        close = _angle(cosine) <= link + radii[a] + radii[b] + MARGIN
        a, b, cosine = a[close], b[close], cosine[close]
        return pd.DataFrame({"a": names[np.minimum(a, b)], "b": names[np.maximum(a, b)], "cosine": cosine}).drop_duplicates(["a", "b"])

    return dealt.join(lists, "node").groupBy("shard").applyInPandas(searched, "a bigint, b bigint, cosine double") \
        .groupBy("a", "b").agg(F.max("cosine").alias("cosine"))


def _counted(nodes: DataFrame, pairs: DataFrame, kind: str, similarity: float) -> tuple[DataFrame, DataFrame]:
    """``(node, at, more)`` with the links of a node's members beyond the node, and ``(a, b)`` of linked nodes.

    ``at`` is a member's place in its node, or NULL for what all its members have.
    """
    link = math.acos(similarity)
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("radius").alias(f"{name}_radius"), F.size("ids").alias(f"{name}_size"))
    apart = F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), "cosine")))
    alone = (F.col("a_size") == 1) & (F.col("b_size") == 1)
    sized = pairs.join(side("a"), "a").join(side("b"), "b").withColumn(
        "all", F.when(alone, F.col("cosine") >= similarity).otherwise(apart + F.col("a_radius") + F.col("b_radius") + MARGIN <= link))
    whole = sized.where("all")
    open_pairs = sized.where(~F.col("all") & ~alone).select("a", "b")
    packed = lambda name: nodes.select(F.col("node").alias(name), F.coalesce("members", "v").alias(f"{name}_v"))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = np.dtype(kind).itemsize
        for batch in batches:
            for a, b, x, y, wide in zip(batch["a"], batch["b"], batch["a_v"], batch["b_v"], batch["wide"]):
                cut = lambda data: units([data[k:k + wide * size] for k in range(0, len(data), wide * size)], kind)
                linked = cut(x) @ cut(y).T >= similarity
                for own, other, n in ((a, b, linked.sum(axis=1)), (b, a, linked.sum(axis=0))):
                    at = np.flatnonzero(n)
                    yield pd.DataFrame({"node": own, "other": other, "at": at, "more": n[at]})

    wide = nodes.agg(F.max(F.when(F.col("members").isNull(), F.length("v")))).first()[0] or nodes.agg(F.max(F.length("v"))).first()[0]
    one_by_one = open_pairs.join(packed("a"), "a").join(packed("b"), "b").withColumn("wide", F.lit(int(wide or 0) // np.dtype(kind).itemsize)) \
        .mapInPandas(compared, "node bigint, other bigint, at int, more bigint")
    path = f"{shared_folder(nodes.sparkSession).rstrip('/')}/member-links-{uuid.uuid4().hex}"
    one_by_one.write.parquet(path)
    members = nodes.sparkSession.read.schema("node bigint, other bigint, at int, more bigint").parquet(path)
    more = whole.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b_size").alias("more")),
                                         F.struct(F.col("b").alias("node"), F.col("a_size").alias("more"))))) \
        .groupBy("node").agg(F.sum("more").alias("more")).select("node", F.lit(None).cast("int").alias("at"), "more") \
        .unionByName(members.groupBy("node", "at").agg(F.sum("more").alias("more")))
    return more, whole.select("a", "b").unionByName(members.select(F.col("node").alias("a"), F.col("other").alias("b")).distinct())


def recall(vectors: DataFrame, links: DataFrame, kind: str, similarity: float, audited: int = AUDITED) -> float:
    """Share of the links of ``audited`` vectors that ``links`` (``id, n_links``) has, against all vectors."""
    asked = vectors.orderBy(F.xxhash64("v", F.lit(1))).limit(audited).collect()
    if not asked:
        return 1.0
    queries = units([r["v"] for r in asked], kind)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(queries), np.int64)
        for batch in batches:
            for low in range(0, len(batch), 4096):
                total += (queries @ units(batch["v"].iloc[low:low + 4096], kind).T >= similarity).sum(axis=1)
        yield pd.DataFrame({"q": np.arange(len(queries)), "n": total})

    truth = {r["q"]: r["n"] - 1 for r in vectors.mapInPandas(counted, "q int, n bigint").groupBy("q").agg(F.sum("n").alias("n")).collect()}
    found = {r["id"]: r["n"] for r in links.where(F.col("id").isin([r["id"] for r in asked if r["id"] is not None]))
             .groupBy("id").agg(F.max("n_links").alias("n")).collect()}
    known = [(min(found.get(r["id"], 0), truth[n]), truth[n]) for n, r in enumerate(asked) if r["id"] is not None]
    return sum(k for k, _ in known) / max(1, sum(n for _, n in known)) if any(n for _, n in known) else 1.0


def near_duplicates(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", similarity: float = SIMILARITY,
                    overlap: int = OVERLAP) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row: its links and the least key of its group.

    Vectors with a cosine of ``similarity`` or more are linked.  A vector that is NULL, empty or zero, has NULL
    or non-finite components, or another length than that of the least key, has no links.  Rows that
    repeat a key are vectors of their own.  A row without a key is linked too, but is never ``kept``.
    """
    spark = rows.sparkSession
    kind = "<f8" if dict(rows.dtypes)[vector] == "array<double>" else "<f4"
    path = f"{shared_folder(spark).rstrip('/')}/vector-links-{uuid.uuid4().hex}"

    def as_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "v": [np.asarray(x, kind).tobytes() for x in batch["v"]]})

    named = rows.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("v"))
    filled = is_usable(F.col("v")) & F.exists("v", lambda x: x != 0)
    wide = named.where(filled).agg(F.min_by(F.size("v"), F.struct("id", "v"))).first()[0]
    fits = F.coalesce(filled & (F.size("v") == (wide or -2)), F.lit(False))
    named.where(fits).mapInPandas(as_bytes, "id bigint, v binary").write.parquet(f"{path}/vectors")
    vectors = spark.read.schema("id bigint, v binary").parquet(f"{path}/vectors")
    _nodes(vectors, kind, math.acos(similarity) / 2 - 2 * MARGIN).withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{path}/nodes")
    nodes = spark.read.schema("ids array<bigint>, v binary, radius double, members binary, node bigint").parquet(f"{path}/nodes")

    def linked(overlap: int) -> DataFrame:
        _found_pairs(nodes, kind, similarity, overlap).write.parquet(f"{path}/pairs-{overlap}")
        pairs = spark.read.schema("a bigint, b bigint, cosine double").parquet(f"{path}/pairs-{overlap}")
        more, edges = _counted(nodes, pairs, kind, similarity)
        labels = connected_components(edges)
        own = nodes.select("node", F.size("ids").alias("size"), F.array_min("ids").alias("least"), F.posexplode("ids").alias("at", "id"))
        grouped = nodes.select("node", F.array_min("ids").alias("least")).join(labels, "node", "left")
        groups = grouped.where(F.col("label").isNotNull()).groupBy("label").agg(F.min("least").alias("of_group"))
        named_groups = labels.join(groups, "label").select("node", "of_group")
        of_all = more.where(F.col("at").isNull()).select("node", F.col("more").alias("of_all"))
        of_one = more.where(F.col("at").isNotNull()).select("node", "at", F.col("more").alias("of_one"))
        found = own.join(of_all, "node", "left").join(of_one, ["node", "at"], "left").join(named_groups, "node", "left") \
            .select("id", (F.col("size") - 1 + F.coalesce("of_all", F.lit(0)) + F.coalesce("of_one", F.lit(0))).cast("bigint").alias("n_links"),
                    F.coalesce("of_group", "least").alias("component_id"))
        found.write.parquet(f"{path}/links-{overlap}")
        return spark.read.schema("id bigint, n_links bigint, component_id bigint").parquet(f"{path}/links-{overlap}")

    found = linked(overlap)
    while overlap < min(MOST_CELLS, vectors.count() / BLOCK) and recall(vectors, found, kind, similarity) < LEAST_RECALL:
        overlap *= 2
        found = linked(overlap)
    alone = named.where(~fits)
    return found.unionByName(alone.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))) \
        .select(F.col("id").alias(key), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
