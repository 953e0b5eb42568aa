"""Mix sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, the source's
target over its size.  Documents are laid out by size within their source, their
expected copies are added up from a random offset, and a document is emitted
once for every whole number that its stretch crosses.  Sampling along the sizes
keeps the words taken close to the target, whatever the offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.ordering import total_before
from airlens.llm.words import words_of

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2.0
SEED = 17


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row per source.

    Sources in code point order, NULL last, take the weights in turn and share
    ``share`` times all sizes by weight.  A target stops at ``most`` times its
    source's size and the excess is shared by the others' weights.  That is a
    water level: with the sources in order of the level at which they fill up,
    each is full if the level still left for it and all later ones reaches it.  The
    level left sinks after the first that is not full, so the greatest one holds.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("w", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = weighed.withColumn("cap", most * F.col("source_size")) \
        .withColumn("full_at", F.col("cap") / F.col("w")) \
        .withColumn("left", share * F.sum("source_size").over(everything)
                    - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        .withColumn("level", F.col("left") / F.sum("w").over(onward)) \
        .withColumn("level", F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(everything))
    return levels.select("source", "source_size",
                         F.least("cap", F.coalesce(F.col("level") * F.col("w"), F.col("cap"))).alias("target"))


def _offset(source: Column, seed: int) -> Column:
    """A random offset in [0, 1) for each source, the same in every run."""
    return F.pmod(F.xxhash64(source, F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))


def planned_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                   weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES,
                   seed: int = SEED) -> DataFrame:
    """``(key, source, size, source_size, target, copies)`` for every row of ``docs``.

    ``size`` is the number of words, 0 for a NULL text.  Rows that repeat a key
    count as documents of their own.
    """
    sizes = docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                        F.size(words_of(F.col(text))).cast("long").alias("size"), F.lit(1).alias("one"))
    order = [F.col("source").asc_nulls_last(), F.col("size").asc(), F.col("key").asc_nulls_last()]
    placed = total_before(sizes, order, "one", "place", group="source")
    totals = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most).withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    reached = _offset(F.col("source"), seed) + F.col("place") * rate
    copies = F.floor(reached + rate) - F.floor(reached)
    return placed.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
        F.least(copies, F.ceil(rate)).cast("long").alias("copies"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **plan) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; columns unchanged.

    Rows that repeat a key are told apart by their order only, so each of them
    is emitted as often as the greatest number of copies planned for the key.
    """
    copies = planned_copies(docs, key, text, source, **plan).where(F.col("copies") > 0) \
        .groupBy(F.col(key).alias("_of")).agg(F.max("copies").cast("int").alias("_copies"))
    return docs.join(copies, docs[key].eqNullSafe(F.col("_of"))) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_of", "_copies", "_copy")
