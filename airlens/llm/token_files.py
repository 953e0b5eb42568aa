"""Token ids of documents in word-aligned binary blocks (Simple-8b), and back.

A 64-bit word starts with a 4-bit selector that says how many ids of what width
fill its other 60 bits.  Ids that need more than 60 bits escape into a raw word
that follows selector 15.  A block holds whole documents in order, with the
length of each and the offset of its first word, so one document or the whole
block is decoded by array operations, without reading what lies before.

Blocks are rows of a Parquet table, which Spark writes and commits; a task that
is run again never leaves half a file behind.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.ordering import total_before

#: Ids per word for selectors 1 to 14; each id gets 60 // count bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
_ESCAPE = 15

#: A block is closed once it has this many ids.
BLOCK_IDS = 1 << 18

#: A private character that stands between words while they are encoded.
_MARK = "\ue000"

BLOCK_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>, offsets array<bigint>, words binary"


def pack_documents(ids: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The words that hold ``ids`` (unsigned 64-bit integers), and where each document's words begin.

    ``lengths`` are those of the documents, one or more ids each.  A word is as full as its widest id
    allows and holds ids of one document only.
    """
    n, ends = len(ids), np.cumsum(lengths, dtype=np.int64)
    ids = ids.astype(np.uint64)
    room = np.repeat(ends, lengths) - np.arange(n)  # ids up to the end of the document
    step = np.zeros(n, np.int64)  # the selector to use if a word starts here
    widest = int(ids.max(initial=0)).bit_length()
    starts = np.arange(n)
    for selector in range(len(COUNTS), 0, -1):  # what fits in fewer bits fits in more
        count = COUNTS[selector - 1]
        width = 60 // count
        starts = starts[room[starts] >= count]
        for k in range(count if widest > width else 0):
            starts = starts[ids[starts + k] >> np.uint64(width) == 0]
        step[starts] = selector
    step[step == 0] = _ESCAPE
    jump = np.array([0, *COUNTS, 1])[step].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += jump[at]
    starts = np.array(starts, np.int64)
    chosen = step[starts]
    escaped = chosen == _ESCAPE
    place = np.arange(len(starts)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(starts) + int(escaped.sum()), np.uint64)
    words[place] = chosen.astype(np.uint64) << np.uint64(60)
    words[place[escaped] + 1] = ids[starts[escaped]]
    for selector, count in enumerate(COUNTS, 1):
        own = chosen == selector
        for k in range(count if own.any() else 0):
            words[place[own]] |= ids[starts[own] + k] << np.uint64(k * (60 // count))
    return words, place[np.searchsorted(starts, ends - np.asarray(lengths, np.int64))]


def pack(ids: np.ndarray) -> np.ndarray:
    """The words that hold ``ids``."""
    return pack_documents(ids, [len(ids)])[0] if len(ids) else np.zeros(0, np.uint64)


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids that :func:`pack` put into ``words``."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(selectors == _ESCAPE).tolist():
        if not raw[at]:  # a raw word may itself look like an escape
            raw[at + 1] = True
    sizes = np.where(raw, 0, np.array([0, *COUNTS, 1])[selectors])
    first = np.concatenate(([0], np.cumsum(sizes)))
    ids = np.empty(int(first[-1]), np.uint64)
    for selector, count in enumerate(COUNTS, 1):
        own = np.flatnonzero((selectors == selector) & ~raw)
        width = 60 // count
        for k in range(count if len(own) else 0):
            ids[first[own] + k] = (words[own] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    escapes = np.flatnonzero((selectors == _ESCAPE) & ~raw)
    ids[first[escapes]] = words[escapes + 1]
    return ids


class WordTokenizer:
    """Encodes texts with a tokenizer whose tokens never cross a space, one distinct word at a time.

    A word's ids are kept for the texts that follow, up to ``most`` words.
    """

    def __init__(self, file: str, most: int = 1 << 20):
        from tokenizers import Tokenizer

        self._encoder, self._known, self._most = Tokenizer.from_file(file), {}, most

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [text.split(" ") for text in texts]
        if len(self._known) > self._most:
            self._known = {}
        known = self._known
        new = list({word for words in split for word in words if word not in known})
        for low in range(0, len(new), 4096):
            self._learn(new[low:low + 4096])
        return [np.frombuffer(b"".join([known[word] for word in words]), np.uint32) for words in split]

    def _learn(self, words: list[str]) -> None:
        """Encode many words as one text, which is cut again at a mark that stands between them."""
        ids = lambda text: np.array(self._encoder.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        marked = [word for word in words if _MARK in word]
        self._known.update((word, ids(word).tobytes()) for word in marked)
        plain = [word for word in words if _MARK not in word]
        found, mark = ids("".join(f"{word} {_MARK} " for word in plain)), ids(_MARK)
        count = len(found) - len(mark) + 1
        ends = np.flatnonzero(np.all([found[k:k + count] == m for k, m in enumerate(mark)], axis=0)) if plain else []
        data, at = found.tobytes(), 0
        for word, end in zip(plain, ends, strict=True):
            self._known[word] = data[4 * at:4 * int(end)]
            at = int(end) + len(mark)


@lru_cache(1)
def _tokenizer(file: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, which so keeps the words it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(file)


def write_ids(docs: DataFrame, path: str, file: str, end_id: int, key: str = "doc_id", text: str = "text",
              block_ids: int = BLOCK_IDS) -> None:
    """Encode every text, append ``end_id`` and write the blocks to ``path`` in ascending key order.

    ``file`` is a tokenizers JSON file that every executor can read.  A NULL text is
    empty and gets only the end id.  NULL keys come first; rows that repeat a key
    follow each other, in the order of their texts.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, keys, parts, held = _tokenizer(file), [], [], 0
        end = np.array([end_id], np.uint32)

        def block() -> pd.DataFrame:
            lengths = list(map(len, parts))
            words, offsets = pack_documents(np.concatenate(parts), lengths)
            return pd.DataFrame({"doc_ids": [keys], "lengths": [lengths], "offsets": [offsets.tolist()], "words": [words.tobytes()]})

        for batch in batches:
            rows = list(zip(batch["k"], batch["t"]))
            for low in range(0, len(rows), 256):
                some = rows[low:low + 256]
                for (k, _), ids in zip(some, tokenizer.encode([t or "" for _, t in some])):
                    keys.append(None if pd.isna(k) else int(k))
                    parts.append(np.concatenate((ids, end)))
                    held += len(ids) + 1
                    if held >= block_ids:
                        yield block()
                        keys, parts, held = [], [], 0
        if parts:
            yield block()

    docs.select(F.col(key).alias("k"), F.col(text).alias("t")).repartitionByRange("k").sortWithinPartitions("k", "t") \
        .mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the blocks under ``path``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum
    of its ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, lengths, data in zip(batch["doc_ids"], batch["lengths"], batch["words"]):
                ids = unpack(np.frombuffer(data, np.uint64)).astype("<u4")
                ends = np.cumsum(np.array(lengths, np.int64))
                sums = [zlib.crc32(ids[end - n:end].tobytes()) for n, end in zip(lengths, ends)]
                yield pd.DataFrame({"doc_id": pd.array(list(keys), "Int64"), "n_tokens": lengths, "ids_crc32": sums})

    found = spark.read.schema(BLOCK_SCHEMA).parquet(path) \
        .mapInPandas(documents, "doc_id bigint, n_tokens bigint, ids_crc32 bigint")
    order = [F.col("doc_id").asc_nulls_first(), F.col("n_tokens").asc(), F.col("ids_crc32").asc()]
    return total_before(found, order, "n_tokens", "start").select("doc_id", "start", "n_tokens", "ids_crc32")


def read_document(spark: SparkSession, path: str, key: int) -> list[int]:
    """The ids of one document, decoded from its offset on; without such a document an error."""
    found = spark.read.schema(BLOCK_SCHEMA).parquet(path).where(F.array_contains("doc_ids", key)) \
        .withColumn("at", F.array_position("doc_ids", key).cast("int")) \
        .select(F.element_at("offsets", F.col("at")).alias("first"), F.get("offsets", F.col("at")).alias("next"),
                F.element_at("lengths", F.col("at")).alias("n"), "words").limit(1).collect()
    if not found:
        raise KeyError(key)
    words = np.frombuffer(found[0]["words"], np.uint64)[found[0]["first"]:found[0]["next"]]
    return unpack(words)[:found[0]["n"]].tolist()
