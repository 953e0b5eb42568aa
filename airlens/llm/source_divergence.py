"""How far sources of one language differ in the words they use, by hash-consed segment trees.

1. Terms are counted per (language, source) where the texts are read.  A language keeps the
   terms in enough of its documents, dealt into blocks by hash; a term's id is its block and
   its place there, the most frequent first, so that rare terms with equal counts are neighbours.
2. In each block every source has a segment tree over the term ids, whose leaves are counts.
   Equal subtrees share a node, within a tree and between sources.
3. Two trees are walked together from their roots.  Equal pairs of nodes are merged and carried
   with their number, so each is priced once, down to pairs of counts.

All arithmetic is in integers.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.plans.workspace import shared_folder

#: A language keeps terms that are in at least so many of its documents.
LEAST_DOCUMENTS = 30
#: Added to every count.
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
#: Counts that one block holds over all sources, and terms at most.
CELLS, MOST_TERMS = 1 << 20, 2048
#: Pairs of sources that are walked at once.
PAIRS = 2048
#: Distinct terms that a task holds before it passes their counts on.
HELD = 250_000

# Bytes of a term as they are counted: A to Z in lower case, all from 0x80 on as they are, others apart.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def count_terms(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``(lang, source, term, n, of_lang)``: occurrences in a source and in its language, of every kept term.

    Terms are runs of letters and of characters beyond ASCII.  NULL counts as an empty text, language or source.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple, tuple[Counter, Counter]] = {}
        held = 0

        def rows() -> Iterator[pd.DataFrame]:
            for (of_lang, of_source), (n, documents) in found.items():
                yield pd.DataFrame({"lang": of_lang, "source": of_source, "term": list(n), "n": list(n.values()),
                                    "documents": list(map(documents.__getitem__, n))})

        for batch in batches:
            for key_lang, key_source, body in zip(batch["lang"], batch["source"], batch["text"]):
                terms = Counter(body.translate(_LETTERS).split())
                n, documents = found.setdefault((key_lang, key_source), (Counter(), Counter()))
                held -= len(n)
                n.update(terms)
                documents.update(terms.keys())
                held += len(n)
                if held > HELD:
                    yield from rows()
                    found, held = {}, 0
        yield from rows()

    blank = lambda c: F.coalesce(F.col(c), F.lit(""))
    of_term = Window.partitionBy("lang", "term")
    # One shuffle by language and term serves all three steps; the rows come partly added up.
    return docs.select(blank(lang).alias("lang"), blank(source).alias("source"), blank(text).cast("binary").alias("text")) \
        .mapInPandas(counted, "lang string, source string, term binary, n bigint, documents bigint") \
        .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")) \
        .withColumns({"of_lang": F.sum("n").over(of_term), "documents": F.sum("documents").over(of_term)}) \
        .where(F.col("documents") >= least_documents) \
        .select("lang", "source", F.col("term").cast("string").alias("term"), "n", "of_lang")


def probabilities(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * counts / totals), digit by digit so that no product leaves 64 bits."""
    whole, rest = np.divmod(counts, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return whole + 1


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Segment trees of the rows of ``counts``, with equal subtrees as one node.

    Returns each row's root, the two children of every node for each level from the root down,
    and the count of every leaf node.  Places added to fill up a tree hold -1.
    """
    width = 1 << max(0, counts.shape[1] - 1).bit_length()
    filled = np.full((len(counts), width), -1, np.int64)
    filled[:, :counts.shape[1]] = counts
    leaves, nodes = np.unique(filled, return_inverse=True)
    nodes, levels = nodes.reshape(filled.shape).astype(np.int64), []
    while nodes.shape[1] > 1:
        many = int(nodes.max()) + 1
        kinds, same = np.unique(nodes[:, 0::2] * many + nodes[:, 1::2], return_inverse=True)
        levels.append(np.stack(np.divmod(kinds, many), axis=1))
        nodes = same.reshape(len(counts), -1).astype(np.int64)
    return nodes[:, 0], levels[::-1], leaves


def tree_distances(counts: np.ndarray, totals: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum over all terms of the difference in probability, for the pairs of rows ``a`` and ``b`` of ``counts``."""
    if not counts.shape[1]:
        return np.zeros(len(a), np.int64)
    roots, levels, leaves = shared_trees(counts)
    out = np.zeros(len(a), np.int64)
    for low in range(0, len(a), PAIRS):
        i, j = a[low:low + PAIRS], b[low:low + PAIRS]
        pair, x, y, times = np.arange(len(i)), roots[i], roots[j], np.ones(len(i), np.int64)
        for children in levels:
            pair, times = np.tile(pair, 2), np.tile(times, 2)
            x, y = children[x].T.ravel(), children[y].T.ravel()
            order = np.lexsort((y, x, pair))
            pair, x, y, times = pair[order], x[order], y[order], times[order]
            first = np.flatnonzero(np.concatenate(([True], (pair[1:] != pair[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1]))))
            pair, x, y, times = pair[first], x[first], y[first], np.add.reduceat(times, first)
        real = leaves[x] >= 0
        pair, x, y, times = pair[real], leaves[x[real]], leaves[y[real]], times[real]
        price = np.abs(probabilities(x + SMOOTHING, totals[i[pair]]) - probabilities(y + SMOOTHING, totals[j[pair]]))
        np.add.at(out, low + pair, price * times)
    return out


def audit(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
          least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Part ``pair`` ranks the other sources of the language by their distance, part ``term`` the ``top``
    terms that a source uses more than its language does.  A language without kept terms has distance
    0 everywhere.  Repeated rows count as documents of their own.
    """
    spark, group = docs.sparkSession, ["lang", "source"]
    path = f"{shared_folder(spark).rstrip('/')}/term-counts-{uuid.uuid4().hex}"
    count_terms(docs, text, lang, source, least_documents).write.parquet(path)  # read several times below
    used = spark.read.schema("lang string, source string, term string, n bigint, of_lang bigint").parquet(path)
    groups = docs.select(F.coalesce(lang, F.lit("")).alias("lang"), F.coalesce(source, F.lit("")).alias("source")).distinct()

    terms = used.groupBy("lang", "term").agg(F.first("of_lang").alias("of_lang"))
    sizes = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources")) \
        .join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("of_lang").alias("lang_total")), "lang", "left") \
        .fillna(0, ["terms", "lang_total"]) \
        .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / F.greatest(
            F.lit(1), F.least(F.lit(MOST_TERMS), F.floor(F.lit(CELLS) / F.col("sources")))))))
    totals = groups.join(used.groupBy(*group).agg(F.sum("n").alias("total")), group, "left").fillna(0, ["total"]) \
        .join(sizes, "lang").withColumn("total", F.col("total") + SMOOTHING * F.col("terms"))

    # Dealt anew after the join, as a language's terms would else stay in one task.
    ids = terms.join(sizes, "lang").withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks"))).repartition("lang", "block") \
        .withColumn("id", F.row_number().over(Window.partitionBy("lang", "block").orderBy(F.desc("of_lang"), "term")) - 1)
    cells = used.join(ids.select("lang", "term", "block", "id"), ["lang", "term"]).select(*group, "block", "id", "n")
    # Every block also has a row for each source with its total, so that sources without its terms are there.
    heads = totals.select(*group, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"),
                          F.lit(-1).alias("id"), F.col("total").alias("n"))

    def distances(rows: pd.DataFrame) -> pd.DataFrame:
        head, cell = rows[rows["id"] < 0].sort_values("source"), rows[rows["id"] >= 0]
        names = head["source"].to_numpy()
        table = np.zeros((len(names), int(cell["id"].max()) + 1 if len(cell) else 0), np.int64)
        table[np.searchsorted(names, cell["source"].to_numpy()), cell["id"].to_numpy()] = cell["n"]
        a, b = np.triu_indices(len(names), 1)
        value = tree_distances(table, head["n"].to_numpy(), a, b)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[a], "item": names[b], "value": value})

    apart = cells.unionByName(heads).groupBy("lang", "block").applyInPandas(distances, "lang string, source string, item string, value bigint") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.inline(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    by_value = Window.partitionBy(*group).orderBy(F.desc("value"), "item")
    pairs = apart.select("lang", both, "value").withColumn("rank", F.row_number().over(by_value)).withColumn("part", F.lit("pair"))

    share = lambda n, total: F.expr(f"(CAST({SCALE} AS DECIMAL(10,0)) * CAST({n} + {SMOOTHING} AS DECIMAL(20,0))) DIV {total}")
    used_more = used.join(totals, group) \
        .withColumn("value", share("n", "total") - share("of_lang", f"(lang_total + {SMOOTHING} * terms)")).where("value > 0") \
        .select(*group, F.col("term").alias("item"), "value") \
        .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top).withColumn("part", F.lit("term"))
    columns = [*group, "part", "item", "value", "rank"]
    return pairs.select(*columns).unionByName(used_more.select(*columns))
