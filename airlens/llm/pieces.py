"""SentencePiece encoding and decoding of text columns, for both kinds of models.

A likelihood model asks for the best path through a lattice of pieces:

1. Texts are cut into words, and each distinct word is kept once.
2. Its substrings up to the longest piece's length are exploded and equi-joined to the piece
   table.  The matches are the lattice's edges.  A character that is no piece gets an
   edge of its own and becomes the pieces of its UTF-8 bytes.
3. Edges are grouped by word, and ``aggregate`` folds them over the end positions to the
   best path.
4. The paths go back to the texts.  Words that make up more than one in ``MOST_FREQUENT`` of all
   words are broadcast, since there can be no more than that many of them.  All others are
   joined to the texts that have them.

A byte-pair model has ranks of merges instead.  Its pieces are what the merges leave, in order of rank, which
is seldom the path with the best sum of any scores.  So the merges are made where each text is read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.plans.workspace import shared_folder

#: A word has the space or line break before it; strings without either are cut every 64 characters.
WORD = r"[ \n][^ \n]{0,63}|[^ \n]{1,64}"
#: Bound on the number of words that are broadcast.
MOST_FREQUENT = 1 << 20
#: Log-likelihood of a character that is no piece; below any path of ordinary pieces.
_UNKNOWN = -100.0
#: Characters that are merged at once; longer texts are cut at spaces that no piece crosses.
LONGEST = 1 << 18


class PieceTable:
    """Pieces of a SentencePiece model with a log-likelihood each; spaces are written as such.

    ``merging`` is the model itself if its scores are ranks of merges.
    """

    def __init__(self, pieces: list[str], scores: list[float], merging: bytes | None = None):
        self.merging = merging
        self.bytes = [0] * 256
        self.scores: dict[str, tuple[int, float]] = {}
        self.values: dict[int, bytes] = {}
        for i, (piece, score) in enumerate(zip(pieces, scores)):
            if len(piece) == 6 and piece.startswith("<0x"):
                self.bytes[int(piece[3:5], 16)] = i
                self.values[i] = bytes([int(piece[3:5], 16)])
            elif i > 2:  # after the marks for unknown, start and end
                text = piece.replace("▁", " ")
                self.scores[text] = (i, score)
                self.values[i] = text.encode()

    @classmethod
    def load(cls, model_file: str) -> PieceTable:
        """Read a model file of the sentencepiece library."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        scores = [model.get_score(i) for i in ids]
        # Ranks count the pieces from the first merge on; runs of spaces have none.
        own, none = [i for i in ids if i > 2 and not model.is_byte(i)], min(scores)
        by_rank = all(scores[i] in (own[0] - i, none) for i in own)
        return cls([model.id_to_piece(i) for i in ids], scores, model.serialized_model_proto() if by_rank else None)

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(p, i, s) for p, (i, s) in self.scores.items()], "piece string, id int, score double")

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``ids`` encode."""
        return b"".join(map(self.values.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _utf8(point: Column) -> Column:
    """The bytes of a code point as an array of integers."""
    tail = lambda bits: F.shiftright(point, bits).bitwiseAND(63) + 0x80
    return F.when(point < 0x80, F.array(point)) \
        .when(point < 0x800, F.array(F.shiftright(point, 6) + 0xC0, tail(0))) \
        .when(point < 0x10000, F.array(F.shiftright(point, 12) + 0xE0, tail(6), tail(0))) \
        .otherwise(F.array(F.shiftright(point, 18) + 0xF0, tail(12), tail(6), tail(0)))


def best_paths(words: DataFrame, table: PieceTable) -> DataFrame:
    """``(word, n, ids)``: the ids of the best path through each of the distinct ``(word, n)``."""
    longest = max(map(len, table.scores))
    spans = words.withColumn("length", F.char_length("word")) \
        .withColumn("end", F.explode(F.sequence(F.lit(1), "length"))) \
        .withColumn("size", F.explode(F.sequence(F.lit(1), F.least("end", F.lit(longest))))) \
        .withColumn("part", F.substring("word", F.col("end") - F.col("size") + 1, F.col("size")))
    # The piece table is as small as the model file.
    edges = spans.join(F.broadcast(table.rows(words.sparkSession)), F.col("part") == F.col("piece"), "left") \
        .where(F.col("id").isNotNull() | (F.col("size") == 1)) \
        .select("word", "n", F.struct("end", "size", F.coalesce("score", F.lit(_UNKNOWN)).alias("score"),
                                      F.coalesce("id", -F.ascii("part") - 1).alias("id")).alias("edge"))
    lattices = edges.groupBy("word").agg(F.first("n").alias("n"), F.collect_list("edge").alias("edges"))

    def step(best: Column, end: Column) -> Column:
        into = F.filter("edges", lambda e: e["end"] == end)
        top = F.array_max(F.transform(into, lambda e: F.struct(
            (F.get(best, end - e["size"])["score"] + e["score"]).alias("score"), e["size"].alias("size"), e["id"].alias("id"))))
        return F.concat(best, F.transform(F.array(top), lambda t: F.struct(
            t["score"].alias("score"), F.concat(F.get(best, end - t["size"])["path"], F.array(t["id"])).alias("path"))))

    start = F.array(F.struct(F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("path")))
    path = F.aggregate(F.sequence(F.lit(1), F.char_length("word")), start, step, lambda best: F.element_at(best, -1)["path"])
    byte_ids = F.array(*map(F.lit, table.bytes))
    spelled = F.flatten(F.transform("path", lambda i: F.when(i >= 0, F.array(i)).otherwise(
        F.transform(_utf8(-i - 1), lambda b: F.get(byte_ids, b)))))
    return lattices.select("word", "n", path.alias("path")) \
        .select("word", "n", F.when(F.exists("path", lambda i: i < 0), spelled).otherwise(F.col("path")).alias("ids"))


def merged(docs: DataFrame, table: PieceTable, text: str, name: str, longest: int = LONGEST) -> DataFrame:
    """``docs`` with the pieces that a byte-pair model's merges leave of ``text`` in column ``name``."""
    model = docs.sparkSession.sparkContext.broadcast(table.merging)  # as small as the model file
    as_bytes, cut = table.bytes, re.compile(r"(?<=[^ ]) (?=[^ ])")
    if any(" " in piece.lstrip(" ") for piece in table.scores):
        raise ValueError("the model has pieces that cross the end of a word")

    def parts(body: str) -> Iterator[str]:
        start = 0
        while len(body) - start > longest and (space := cut.search(body, start + longest)):
            yield body[start:space.start()]  # the model puts a space before each part
            start = space.end()
        yield body[start:]

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        from sentencepiece import SentencePieceProcessor

        encoder = SentencePieceProcessor(model_proto=model.value)

        def whole(body: str) -> list[int]:
            # The model's own sign for a space is a character like any other; one that no text has stands in for it.
            other = next((c for c in map(chr, range(0xE000, 0xF900)) if c not in body), None) if "▁" in body else None
            found = [i for part in parts(body.replace("▁", other) if other else body) for i in encoder.encode(part)]
            if other:
                sign, stand_in = ([as_bytes[b] for b in c.encode()] for c in ("▁", other))
                for at in range(len(found) - 2):
                    if found[at:at + 3] == stand_in:
                        found[at:at + 3] = sign
            return found

        # Arrays are a tenth of the size of lists, of which a batch of long texts would hold many.
        return texts.map(lambda body: np.array(whole(body) if body else [], np.int32))

    return docs.withColumn(name, ids(F.col(text)))


def encode(docs: DataFrame, model_file: str, text: str = "text", name: str = "piece_ids") -> DataFrame:
    """``docs`` with the ids of the pieces of ``text`` in column ``name`` (array of integers).

    The text gets a space in front, as the model expects.  A NULL or empty text has no
    pieces.  A column called ``name`` is replaced.
    """
    spark, table = docs.sparkSession, PieceTable.load(model_file)
    return merged(docs, table, text, name) if table.merging else best_pieces(docs, table, text, name)


def best_pieces(docs: DataFrame, table: PieceTable, text: str = "text", name: str = "piece_ids") -> DataFrame:
    """``docs`` with the ids of the best path of ``text`` through the lattice in column ``name``."""
    spark = docs.sparkSession
    found = F.regexp_extract_all(F.concat(F.lit(" "), F.col(text)), F.lit(WORD), F.lit(0))
    filled = docs.where(F.length(text) > 0)
    counts = filled.select(F.explode(found).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    path = f"{shared_folder(spark).rstrip('/')}/word-pieces-{uuid.uuid4().hex}"
    best_paths(counts, table).write.parquet(path)
    words = spark.read.schema("word string, n bigint, ids array<int>").parquet(path)

    least = (words.agg(F.sum("n")).first()[0] or 0) // MOST_FREQUENT
    frequent = words.where(F.col("n") > least)
    known = spark.sparkContext.broadcast(
        {r["word"]: np.array(r["ids"], np.int32).tobytes() for r in frequent.select("word", "ids").toLocalIterator()})

    # Texts are told apart by a hash; should two share one, each gets the other's words too, which does no harm.
    rows = docs.withColumn("_row", F.xxhash64(text))
    rare = filled.select(F.xxhash64(text).alias("_of"), F.explode(F.array_distinct(found)).alias("word")) \
        .join(F.broadcast(frequent.select("word")), "word", "left_anti") \
        .join(words.where(F.col("n") <= least).select("word", "ids"), "word") \
        .groupBy("_of").agg(F.collect_set(F.struct("word", "ids")).alias("_rare"))  # a set, as copies repeat words

    @F.pandas_udf("array<int>")
    def joined(texts: pd.Series, others: pd.Series, paths: pd.Series) -> pd.Series:
        cut, common, out = re.compile(WORD).findall, known.value, []
        for t, own, ids in zip(texts, others, paths):
            more = {} if own is None else {w: np.asarray(i, np.int32).tobytes() for w, i in zip(own, ids)}
            parts = [common[w] if w in common else more[w] for w in cut(" " + t)] if t else []
            out.append(np.frombuffer(b"".join(parts), np.int32))
        return pd.Series(out)

    return rows.join(rare, F.col("_row") == F.col("_of"), "left") \
        .withColumn(name, joined(text, "_rare.word", "_rare.ids")).drop("_row", "_of", "_rare")


def decode(rows: DataFrame, model_file: str, ids: str = "piece_ids", name: str = "decoded") -> DataFrame:
    """``rows`` with the text that the piece ids in column ``ids`` encode; NULL is empty."""
    table = rows.sparkSession.sparkContext.broadcast(PieceTable.load(model_file))

    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        return column.map(lambda x: table.value.decode(np.asarray(x, np.int64).tolist()) if x is not None else "")

    return rows.withColumn(name, texts(F.col(ids)))
