"""Token-id blocks, web archives and URL verdicts: exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlens.llm import token_files, url_filter, web_archive
from tests.llm.rows import documents, no_rows, odd_rows

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("top", [1, 2, 50_000, 2 ** 32, 2 ** 63])
@pytest.mark.parametrize("count", [0, 1, 59, 4000])
def test_packed_ids_come_back(count, top):
    ids = np.random.default_rng(count).integers(0, top, count, dtype=np.uint64)
    assert (token_files.unpack(token_files.pack(ids)) == ids).all()


def test_wide_ids_escape():
    rng = np.random.default_rng(1)
    ids = np.where(rng.random(3000) < 0.3, np.uint64(2 ** 64 - 1), rng.integers(0, 9, 3000, dtype=np.uint64))
    assert (token_files.unpack(token_files.pack(ids)) == ids).all()


def test_one_document_is_read_through_its_offset(spark, scratch_dir):
    docs, texts = documents(spark)
    token_files.write_ids(docs, f"{scratch_dir}/ids", TOKENIZER, 2, block_ids=500)
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(TOKENIZER)
    for key in list(texts)[::9]:
        expected = encoder.encode(texts[key] or "", add_special_tokens=False).ids + [2]
        assert token_files.read_document(spark, f"{scratch_dir}/ids", key) == expected
    with pytest.raises(KeyError):
        token_files.read_document(spark, f"{scratch_dir}/ids", -1)


def test_token_files_match_the_tokenizer(spark, scratch_dir):
    from tokenizers import Tokenizer
    docs, texts = documents(spark, 150)
    token_files.write_ids(docs, f"{scratch_dir}/ids", TOKENIZER, 2)
    found = {r["doc_id"]: tuple(r)[1:] for r in token_files.read_ids(spark, f"{scratch_dir}/ids").collect()}
    encoder, start, expected = Tokenizer.from_file(TOKENIZER), 0, {}
    for key in sorted(texts):
        ids = encoder.encode(texts[key] or "", add_special_tokens=False).ids + [2]
        expected[key] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert found == expected


@pytest.mark.parametrize("rows", [odd_rows, no_rows])
def test_odd_and_empty_tables(spark, scratch_dir, rows):
    docs = rows(spark)
    token_files.write_ids(docs, f"{scratch_dir}/ids", TOKENIZER, 2)
    assert token_files.read_ids(spark, f"{scratch_dir}/ids").count() == docs.count()
    pages = docs.selectExpr("doc_id page_id", "lang url", "text html", "key path")
    assert web_archive.archive_pages(pages, f"{scratch_dir}/warc").count() == docs.count()
    assert url_filter.judge_urls(pages).count() == docs.count()


def test_archives_come_back(spark, scratch_dir):
    shared, other = "<p>ä</p>" * 200, "x" * 1000
    html = {1: shared, 2: None, 3: other, 5: shared, 6: "short", 7: "short", 9: shared, 11: other + "y"}
    pages = spark.createDataFrame([(k, f"http://h/{k}", v) for k, v in html.items()], "page_id bigint, url string, html string")
    folder = f"{scratch_dir}/warc"
    found = {r["page_id"]: tuple(r)[1:] for r in web_archive.archive_pages(pages, folder).collect()}
    for key, text in html.items():
        data = (text or "").encode()
        revisit = text == shared and key != 9
        assert found[key] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                              9 if revisit else None)
    record = web_archive.open_record(spark, folder, 9)
    assert record["block"] == shared.encode() and record["WARC-Target-URI"] == "http://h/9"


def test_frames_are_independent_and_standard():
    import zstandard
    parts = [b"a" * 1000, b"bc" * 700, b""]
    packed = [zstandard.ZstdCompressor().compress(p) for p in parts]
    data = b"".join(packed) + web_archive.seek_table([(len(c), len(p)) for c, p in zip(packed, parts)])
    assert list(web_archive.read_frames(data)) == parts
    assert zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read() == b"".join(parts)


def test_url_parts_and_rules(spark):
    cases = {
        "HTTP://A.Example.NET/en/x?y#z": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "x://q.example.com/de/1://b": ("q.example.com", "/de/1://b", "example.com/de/", "block"),
        "https://example.org/fr/?a": ("example.org", "/fr/", "org/fr/", "allow"),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "no scheme": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id int, url string")
    for row in url_filter.judge_urls(pages).collect():
        host, path, rule, verdict = list(cases.values())[row["page_id"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")


def test_character_models_judge_unseen_urls(spark):
    """Made-up hosts: accepted ones talk about rivers, rejected ones about pills."""
    good, bad = ["river", "lake", "water", "stream"], ["pills", "cheap", "casino", "bonus"]
    name = lambda words, i: f"{words[i % 4]}-{words[i // 4 % 4]}{i % 7}"
    rows = [(i, f"http://{name(good, i)}.ok/a" if i % 2 else f"http://{name(bad, i)}.no/a") for i in range(400)]
    rows += [(1000 + i, f"http://www.{name(good if i % 2 else bad, i + 3)}.xyz/a") for i in range(100)]
    pages = spark.createDataFrame(rows, "page_id int, url string")
    rules = (("ok/", "allow"), ("no/", "block"))
    held_out = url_filter.judge_urls(pages, rules).where("page_id >= 1000").collect()
    right = sum(r["verdict"] == ("allow" if r["page_id"] % 2 else "block") for r in held_out)
    assert right >= 95


def test_url_models_and_threshold_use_every_decided_url(spark, monkeypatch):
    seen, frequent = [], url_filter._frequent

    def watched(counts):
        seen.append(counts.where("context = ''").agg(F.sum("n")).first()[0])
        return frequent(counts)

    monkeypatch.setattr(url_filter, "_frequent", watched)
    url = F.concat(F.lit("http://a.org/fr/"), F.lpad(F.col("id").cast("string"), 6, "0"))
    url_filter.judge_urls(spark.range(60_000).select(F.col("id").alias("page_id"), url.alias("url")))
    assert seen[0] > 45_000 * len("a.org/fr/000000")

    # Cuts between 1 and 2 or between 3 and 4 leave one block above or one allow below.
    scores = [("block", 1.0), ("block", 1.0), ("allow", 2.0), ("block", 3.0), ("allow", 4.0), ("allow", 5.0), ("allow", 5.0)]
    assert url_filter._threshold(spark.createDataFrame(scores, "verdict string, score double")) == 3.5
    assert url_filter._threshold(spark.createDataFrame(scores[:2], "verdict string, score double")) == 0.0
