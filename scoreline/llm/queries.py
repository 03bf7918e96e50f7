"""The operators applied to a folder of tables.

Each function takes (spark, tables_dir) and reads ``documents``, ``pages``,
``embeddings`` or ``labels`` there. Tokenizer files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm import (bpe, collocations, impact_search, language_id, near_dedup, packing, token_archive, toxicity,
                           url_reputation, warc)
from scoreline.session import new_run_dir
from scoreline.sources.tables import table_path

ARCHIVE_DATE = "2026-01-01T00:00:00Z"
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(id_col: str, folds: int) -> Column:
    """The part of the rows, 0 to ``folds`` - 1, that an id belongs to."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = toxicity.learn(docs, labels.filter(fold("doc_id", 5) != 0))
    return toxicity.add_toxicity(docs, model, into="score", keep=["doc_id"]).select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the web archives written from all pages hold for each of them."""
    folder = new_run_dir(spark, "web-archive")
    warc.write_archives(warc.plan_records(table(spark, tables_dir, "pages")), folder, ARCHIVE_DATE)
    return warc.read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 ids."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer("byte_bpe_50k.json")
    decoded = bpe.decode_documents(bpe.encode_documents(table(spark, tables_dir, "documents"), path), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    model = language_id.learn(docs.filter(fold("doc_id", 4) != 2))
    return language_id.add_language(docs, model, keep=["doc_id"]).select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def archived_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids lie in the compressed token archive, with their checksum."""
    folder = new_run_dir(spark, "token-archive")
    docs = table(spark, tables_dir, "documents")
    token_archive.write_tokens(docs, folder, tokenizer("word_bpe_49k.json"), end_id=2)
    return token_archive.read_tokens(spark, folder, docs.schema["doc_id"].dataType).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document, by its pairs of adjacent words."""
    found = near_dedup.near_duplicate_groups(table(spark, tables_dir, "documents"), size=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors of largest inner product for every hundredth vector."""
    vectors = table(spark, tables_dir, "embeddings")
    return impact_search.top_products(vectors.filter("vec_id % 100 = 0"), vectors)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is blocked, by rule or by its host's reputation."""
    return url_reputation.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, tables_dir, "documents"))
