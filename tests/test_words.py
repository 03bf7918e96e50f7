"""Tokens, word counts and frequent-word estimates."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex

from scoreline.operators import sketches, text

PY_WORD = regex.compile(r"[\p{L}\p{N}_']+")


def corpus(spark, rows):
    data = [(i + 1, "book.txt", i + 1, t) for i, t in enumerate(rows)]
    return spark.createDataFrame(data, "line_id long, file_name string, line_no int, text string")


@pytest.mark.parametrize(
    "line, tokens",
    [
        ("Don't 'tis '", ["don't", "'tis", "'"]),
        ("Straße x² ΟΔΟΣ ½", ["straße", "x²", "οδος", "½"]),
        ("a_b a-b", ["a_b", "a", "b"]),
        ("it’s", ["it", "s"]),
        ("café café", ["cafe", "café"]),
        ("İstanbul", ["i̇stanbul"]),
        ("tab\there nbsp​zw  two", ["tab", "here", "nbsp", "zw", "two"]),
        ("😀 — !", []),
        ("", []),
    ],
)
def test_tokens(spark, line, tokens):
    got = text.tokenize_lines(corpus(spark, [line])).orderBy("position").collect()
    assert [r.word for r in got] == tokens
    assert [r.position for r in got] == list(range(len(tokens)))


def test_word_counts_match_python(spark, tables_small):
    path = os.path.join(tables_small, "corpus_lines.parquet")
    lines = pq.read_table(path, columns=["text"]).column("text").to_pylist()
    expected = Counter(tok.lower() for line in lines if line for tok in PY_WORD.findall(line))
    got = {r.word: r["count"] for r in text.word_counts(spark.read.parquet(path)).collect()}
    assert got == dict(expected)
    assert sum(got.values()) == text.tokenize_lines(spark.read.parquet(path)).count()


def _check_frequent(got: dict, truth: Counter, support: float, error: float) -> None:
    n = sum(truth.values())
    for item, count in truth.items():
        if count >= support * n:
            assert item in got, item
    for item, est in got.items():
        true = truth[item]
        assert true >= (support - error) * n, item
        assert true - error * n <= est <= true, item


def test_frequent_words_bounds(spark, tables_small):
    path = os.path.join(tables_small, "corpus_lines.parquet")
    words = text.tokenize_lines(spark.read.parquet(path)).select("word")
    truth = Counter(r.word for r in words.collect())
    got = {r.word: r.est_count for r in sketches.frequent_items(words, "word", 0.001, 0.0001).collect()}
    _check_frequent(got, truth, 0.001, 0.0001)


def test_frequent_items_under_pressure(spark):
    # Many distinct items and few counters force the summaries to prune.
    items = [f"w{i % 997}" for i in range(20000)] + ["hot"] * 3000 + ["warm"] * 900
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(4)
    truth = Counter(items)
    got = {r.item: r.est for r in sketches.frequent_items(df, "item", 0.05, 0.01, "est").collect()}
    _check_frequent(got, truth, 0.05, 0.01)
    assert "hot" in got
