"""Training-data queries: each applies one operator to a whole table in ``folder``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm import fingerprints as prints
from airlens.llm import (
    mixing,
    passages,
    pieces,
    simhash,
    source_divergence,
    suffix_dedup,
    token_files,
    url_filter,
    vector_codes,
    vector_neighbours,
    web_archive,
)
from airlens.plans.workspace import shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _new_folder(spark: SparkSession, label: str) -> str:
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order MinHash of every document and of an edited copy, with their likeness."""
    return prints.edited_likeness(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL, by rule or by character models."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, and its source's target."""
    return mixing.planned_copies(_table(spark, folder, "documents")) \
        .withColumn("taken", F.col("copies") * F.col("size")) \
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to packed files; return what reading them back gives."""
    path = _new_folder(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_ids(_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    return token_files.read_ids(spark, path)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives; return what reading them back gives."""
    return web_archive.archive_pages(_table(spark, folder, "pages"), _new_folder(spark, "archives"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings that occur elsewhere are cut out."""
    return suffix_dedup.removal_report(_table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its exact text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode(_table(spark, folder, "documents").select("doc_id", "text"), model)
    return pieces.decode(encoded, model).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def near_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share a passage of 50 words or more with another, nearly or exactly."""
    return passages.near_passages(_table(spark, folder, "documents"))


def source_distances(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of every language differ in their words, and the words that set each apart."""
    return source_divergence.audit(_table(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code under codebooks fitted to all of them, and what the codes lose."""
    return vector_codes.compress(_table(spark, folder, "embeddings"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of near duplicates and the group that they form."""
    return vector_neighbours.near_duplicates(_table(spark, folder, "embeddings"))
