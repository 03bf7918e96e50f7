"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "a clean text", None), (None, "été", None), (3, "12 !?", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.text for r in corpus_pipeline.drop_unreadable(spark, docs, "").collect()} == {"a clean text", "été"}


def test_columns_of_any_name_stay(spark, tmp_path):
    rows = [(i, f"invented text number {i} of many", "en", "t", "l", "s") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _TOXICITY string, _language string, _score string")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_unreadable, corpus_pipeline.drop_near_duplicates):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows


def test_whole_pipeline_on_a_small_table(spark, tmp_path):
    """Made-up documents: toxic, without letters, copies with a changed word, null, and clean."""
    rng = random.Random(9)
    words = ["".join(rng.choices(["ta", "ri", "mon", "el", "os", "ki", "du"], k=rng.randint(2, 4))) for _ in range(400)]
    text = lambda n=80: " ".join(rng.choices(words, k=n))
    rows = [(i, text() + (" nasty" if i % 4 == 0 else ""), "en" if i % 2 else None, "x") for i in range(200)]  # an invented insult
    base = rows[1][1].split(" ")
    rows += [(300 + i, " ".join([*base[:-1], f"end{i}"]), "en", "x") for i in range(30)]
    rows += [(400, "12 345 !?", "en", "x"), (401, None, "en", "x"), (402, text(3000), None, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, _toxicity string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {i for i in range(200) if i % 4} | {402}
    tokens = {p.doc_id: p.doc_tokens for p in pieces}
    for doc, n in tokens.items():
        assert sum(p.length for p in pieces if p.doc_id == doc) == n
    filled = {}
    for p in pieces:
        filled[p.sequence_id] = filled.get(p.sequence_id, 0) + p.length
    assert max(filled.values()) <= 1024
