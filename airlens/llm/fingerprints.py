"""Order MinHash fingerprints of texts, whose likeness follows edit distance.

A plain MinHash sees a text as a set and misses words that moved.  Here the k-mers
(runs of words, numbered by occurrence) are dealt into slots by hash.  Each slot
selects its few minimal k-mers, puts them back into text order and hashes them
as one tuple.  Two texts agree in a slot only if the same k-mers occur in the same order.

All steps are array functions on the row that holds the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.words import words_of

#: Words in a k-mer; k-mers in a tuple; and the power of two of the number of slots.
KMER_WORDS = 3
TUPLE = 2
SLOT_BITS = 6


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the fingerprint of column ``text`` as an array of integers.

    An entry holds the slot in its upper bits and the tuple's hash in the rest.
    Slots without a k-mer have none; the last k-mers of a text run short, so only a
    text without words (or NULL) has an empty fingerprint.  The steps are columns of their
    own, since an expression inside a lambda function is evaluated for every element.
    """
    slot = lambda h: F.shiftright(h, 64 - SLOT_BITS)
    kmer = F.transform("_h", lambda h, i: F.struct(
        F.xxhash64(h, *[F.get("_h", i + k) for k in range(1, KMER_WORDS)]).alias("h"), i.alias("at")))
    # Sorted by hash, the occurrences of one k-mer are a run in text order.  The first keeps its hash, and the
    # others get one of the k-mer and their number, so each occurrence is dealt for itself.
    same = lambda i, j: F.get("_kmers", i)["h"].eqNullSafe(F.get("_kmers", j)["h"])
    place = lambda test: F.array_compact(F.transform("_kmers", lambda x, i: F.when(test(i), i)))
    starts = place(lambda i: ~same(i, i - 1) & same(i, i + 1))
    ends = place(lambda i: same(i, i - 1) & ~same(i, i + 1))
    again = F.flatten(F.zip_with(starts, ends, lambda a, b: F.transform(F.sequence(a + 1, b), lambda i: F.struct(
        F.xxhash64(F.get("_kmers", i)["h"], i - a).alias("h"), F.get("_kmers", i)["at"].alias("at")))))
    numbered = F.concat(F.filter("_kmers", lambda x, i: ~same(i, i - 1)), again)
    # Sorted again, a slot is one stretch.
    minimal = F.filter("_sorted", lambda x, i: ~slot(x["h"]).eqNullSafe(slot(F.get("_sorted", i - TUPLE)["h"])))
    # The last selected k-mer of a slot speaks for the slot, together with the one before it.
    def entry(x: Column, i: Column) -> Column:
        before, after = F.get("_min", i - 1), F.get("_min", i + 1)
        pair = slot(before["h"]).eqNullSafe(slot(x["h"]))
        ordered = F.when(~pair, F.xxhash64(x["h"])).when(before["at"] < x["at"], F.xxhash64(before["h"], x["h"])) \
            .otherwise(F.xxhash64(x["h"], before["h"]))
        mark = (slot(x["h"]) + (1 << SLOT_BITS - 1)) * (1 << 32 - SLOT_BITS) \
            + F.shiftrightunsigned(ordered, 32 + SLOT_BITS)
        return F.when(~slot(x["h"]).eqNullSafe(slot(after["h"])), mark)
    return rows.withColumn("_w", words_of(F.col(text))) \
        .withColumn("_h", F.transform("_w", lambda w: F.xxhash64(w))) \
        .withColumn("_kmers", F.sort_array(kmer)).withColumn("_sorted", F.sort_array(numbered)) \
        .withColumn("_min", minimal) \
        .withColumn(name, F.array_compact(F.transform("_min", entry))) \
        .drop("_w", "_h", "_kmers", "_sorted", "_min")


def likeness(one: str, other: str) -> Column:
    """Share of slots with equal tuples among those that either text fills; 1 if both are empty."""
    slot = lambda x: F.shiftright(x, 32 - SLOT_BITS)
    filled = F.size(F.array_union(F.transform(one, slot), F.transform(other, slot)))
    return F.coalesce(F.try_divide(F.size(F.array_intersect(one, other)), filled), F.lit(1.0))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal text, eight digits for each slot."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>`` of the next row by descending ``key``; the last row's next is the first.

    NULL keys come last, and rows that repeat a key follow in the order of ``columns``.  Rows are
    dealt into blocks of neighbouring keys, so each moves once.  Only the first row of
    each block is also sent to the block before it.
    """
    blocks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.select(F.col(key).cast("double").alias("k"))
                      .approxQuantile("k", [i / blocks for i in range(1, blocks)], 0.2 / blocks)))
    block = F.when(F.col(key).isNull(), len(cuts) + 1).otherwise(
        F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda c: c > F.col(key))))
    order = [F.col(key).desc_nulls_last(), *columns]
    held = F.struct(*columns)
    tops = rows.select(block.alias("_b"), key).groupBy("_b").agg(F.max(key).alias("_top"))
    firsts = rows.withColumn("_b", block).join(F.broadcast(tops.withColumnRenamed("_b", "_tb")),
                                               (F.col("_b") == F.col("_tb")) & F.col(key).eqNullSafe(F.col("_top"))) \
        .groupBy("_b").agg(F.min(held).alias("_first"))
    around = Window.partitionBy().orderBy("_b")
    start = F.first("_first").over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    following = firsts.select(F.col("_b").alias("_of"), F.coalesce(F.lead("_first").over(around), start).alias("_far"))
    near = F.lead(held).over(Window.partitionBy("_b").orderBy(*order))
    return rows.withColumn("_b", block).withColumn("_near", near) \
        .join(following, (F.col("_b") == F.col("_of")) & F.col("_near").isNull(), "left") \
        .withColumn("_near", F.coalesce("_near", "_far")) \
        .withColumns({f"next_{c}": F.col("_near")[c] for c in columns}).drop("_b", "_near", "_of", "_far")


def edited_likeness(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited one, with their likeness.

    The edit replaces the last third of a text by the start of the next document's, by
    descending key.  Returns ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of a text to its edited form
    (``near_edited``) and to the next document (``near_next``).  NULL texts are empty.
    """
    own = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    paired = with_next(with_fingerprint(own, "t", "fp"), "key", ["t", "fp"])
    n = F.char_length("t")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring(F.col("t"), F.lit(1), n - cut), F.substring(F.col("next_t"), F.lit(1), cut))
    done = with_fingerprint(paired.withColumn("edited", edited), "edited", "edited_fp")
    return done.select(
        F.col("key").alias(key), n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text("fp").alias("fingerprint"), as_text("edited_fp").alias("edited_fingerprint"),
        likeness("fp", "edited_fp").alias("near_edited"), likeness("fp", "next_fp").alias("near_next"))
