"""Collocations against a direct count on small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from scoreline.llm import collocations as co


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, total = {}, Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = [p for p in f if 2 <= len(p) and f[p] >= least]
        inner = {p[i : i + k] for p in frequent for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p] >= f[p[i : i + k]]}
        scored = []
        for p in set(frequent) - inner:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("slice_bytes", "range_bytes", "top"), [(4 << 20, 8 << 20, 2000), (500, 700, 30)])
def test_collocations_equal_a_direct_count(spark, monkeypatch, slice_bytes, range_bytes, top):
    monkeypatch.setattr(co, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(co, "RANGE_BYTES", range_bytes)
    rng = random.Random(top)
    words = ["a", "B", "ça", "the", "New", "York", "x²", " ", "日本", "é", "zz"]
    rows = []
    for i in range(150):
        text = ""
        for _ in range(rng.randint(0, 30)):
            text += rng.choice([*words, "new york city hall", "a b a b a", "The end of"]) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\r", ",", ""])
        rows.append((i, text, rng.choice(["en", "en", "fr", None, ""]), "x"))
    rows += [(200, None, "en", "x"), (201, "", "de", "x"), (202, "one", "it", "x"), (203, "hot pair " * 3000, "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string").repartition(3)
    found = sorted(tuple(r) for r in co.collocations(docs, least=8, top=top).collect())
    assert found == expected(rows, 8, top)


def test_collocations_of_an_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
