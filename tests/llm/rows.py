"""Small made-up tables for the tests of the text operators, with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, value string, label string, key string"


def documents(spark: SparkSession, count: int = 60, seed: int = 3) -> tuple[DataFrame, dict[int, str | None]]:
    """Random prose with copies, near copies, repeated words and lines, and texts that are empty, blank or NULL.

    The last three columns have names that operators might use for their own.
    """
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeföü", k=rng.randint(2, 7))) for _ in range(300)]
    prose = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\n", "\t ", ". "]) for _ in range(n))
    texts: list[str | None] = [None, "", " \n\t", "one", "ÀB  c", "x # y|z\n\n x # y|z\n", "w " * 500, "a b c d e f g h i " * 4]
    while len(texts) < count:
        text = prose(rng.choice([3, 30, 120, 400]))
        texts += [text, text, text[: len(text) // 2] + "Zz" + text[len(text) // 2:]][: rng.choice([1, 1, 2, 3])]
    texts = texts[:count]
    order = rng.sample(range(count), count)
    rows = [(i * 7, texts[k], "en", rng.choice(["a", "a", "a", "b", "é", None]), None, "v", "l", "k")
            for i, k in enumerate(order)]
    return spark.createDataFrame(rows, SCHEMA), {r[0]: r[1] for r in rows}


def odd_rows(spark: SparkSession) -> DataFrame:
    """Rows with NULL in every column, repeated rows and repeated keys."""
    row = (1, "some words that stand here twice", "en", "a", 5, "v", "l", "k")
    return spark.createDataFrame([row, row, (1, "another text", None, None, None, None, None, None),
                                  (None,) * 8, (None,) * 8, (2, None, "en", "a", 0, "v", "l", "k")], SCHEMA)


def no_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
