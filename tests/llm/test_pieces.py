"""Piece encoding: ids against the library, exact round trips, and best paths against brute force."""

from __future__ import annotations

import os
from functools import lru_cache

import pytest

from airlens.llm import pieces
from tests.llm.rows import documents, no_rows, odd_rows

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
#: Runs of spaces, long strings, unknown characters and the model's own sign for a space.
MORE = {-1: "a\x00b \x1f ☃ 𝔘 \r\n\n x", -2: "  two  spaces  ", -3: "ab" * 5000, -4: "\n", -5: "a▁b " + "x☃" * 70, -6: " ", -7: "▁" * 5}


def with_more(spark):
    docs, texts = documents(spark, 150)
    return docs.select("doc_id", "text").union(spark.createDataFrame(list(MORE.items()), "doc_id bigint, text string")), texts | MORE


@pytest.mark.parametrize("longest", [40, pieces.LONGEST])
def test_ids_are_those_of_the_library(spark, longest):
    from sentencepiece import SentencePieceProcessor

    docs, texts = with_more(spark)
    model = SentencePieceProcessor(model_file=MODEL)
    found = {r["doc_id"]: r["ids"] for r in pieces.merged(docs, pieces.PieceTable.load(MODEL), "text", "ids", longest).collect()}
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        if "▁" not in (text or ""):
            assert found[key] == model.encode(text or "")


def test_texts_come_back(spark):
    docs, texts = with_more(spark)
    found = pieces.decode(pieces.encode(docs, MODEL), MODEL).collect()
    assert {r["doc_id"]: r["decoded"] for r in found} == {k: t or "" for k, t in texts.items()}


def test_paths_are_best(spark):
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "aba": -6.0, "ba": -3.5, "abab": -6.4, "c": -1.0, "bc": -3.6}
    names = ["<unk>", "<s>", "</s>", *scores]
    table = pieces.PieceTable(names, [0, 0, 0, *scores.values()])

    @lru_cache(None)
    def best(word: str) -> float:
        return max((scores[word[:k]] + best(word[k:]) for k in range(1, 5) if word[:k] in scores), default=0.0)

    words = ["abab", "ababc", "aaabbc", "cabbac", "b", "abababab"]
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n bigint")
    found = {r["word"]: [names[i] for i in r["ids"]] for r in pieces.best_paths(rows, table).collect()}
    assert set(found) == set(words)
    for word, parts in found.items():
        assert "".join(parts) == word
        assert sum(scores[p] for p in parts) == pytest.approx(best(word))


@pytest.mark.parametrize("most", [50, 1 << 20])
def test_lattice_paths_go_back_to_their_texts(spark, monkeypatch, most):
    """Frequent words are broadcast, rare ones are joined."""
    docs, texts = documents(spark, 150)
    monkeypatch.setattr(pieces, "MOST_FREQUENT", most)
    found = pieces.decode(pieces.best_pieces(docs, pieces.PieceTable.load(MODEL)), MODEL).collect()
    assert {r["doc_id"]: r["decoded"] for r in found} == {k: t or "" for k, t in texts.items()}


@pytest.mark.parametrize("rows", [odd_rows, no_rows])
def test_odd_and_empty_tables(spark, rows):
    docs = rows(spark)
    assert pieces.encode(docs, MODEL).count() == docs.count()
