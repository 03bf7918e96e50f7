"""Toxicity, languages, fingerprints and near duplicates on small made-up documents."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scoreline.llm import fingerprints, language_id, near_dedup, toxicity

SYLLABLES = {"en": ["th", "ing", "er", "on", "wh", "ly"], "de": ["sch", "ung", "ein", "ch", "ver", "keit"],
             "fr": ["eau", "ou", "ai", "que", "ment", "oi"], "es": ["ción", "ado", "os", "que", "ez", "ar"]}


def prose(rng: random.Random, lang: str, words: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)]


def test_disguised_words_are_restored():
    rng = random.Random(1)
    text = " ".join(prose(rng, "en", 3000) + ["nasty", "rotten"] * 40)  # invented insults
    costs = toxicity.costs_of(toxicity.trigram_counts(pa.array([text]))).tolist()
    for written in ("n4sty", "n.a.s.t.y", "n a s t y", "na$ty", "nasssty", "n@5ty", "n*sty", "naasty", "nnaassttyy"):
        assert toxicity.restore(written, costs) == "nasty"
    assert toxicity.restore("r0773n", costs) == "rotten"


def test_toxic_documents_are_found(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        words = prose(rng, "en", 60)
        if i % 4 == 0:
            words[rng.randrange(60)] = "nasty" if i < 240 else rng.choice(["n4sty", "n a s t y", "NA$TY!!"])
        rows.append((i, " ".join(words), int(i % 4 == 0), 0.0))
    rows += [(None, "nasty", 1, 0.0), (900, None, None, 0.0), (901, "", 0, 0.0), (902, "nasty " + "a " * 50000, None, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, toxicity double")
    model = toxicity.learn(docs, docs.filter("doc_id < 240"))
    scores = {r.doc_id: r.toxicity for r in toxicity.add_toxicity(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    wrong = [i for i in range(240, 300) if (scores[i] >= 0.5) != (i % 4 == 0)]
    assert not wrong and scores[902] >= 0.5 and max(scores[900], scores[901]) < 0.5
    none = toxicity.learn(docs.limit(0), docs.limit(0))
    assert toxicity.add_toxicity(docs, none).filter("toxicity > 0").count() == 0


def test_only_copies_are_left_out_of_the_toxic_words(spark):
    rng = random.Random(5)
    common, rows = prose(rng, "en", 30), []
    for i in range(120):  # texts that have most words in common and are no copies
        words = common + prose(rng, "en", 5) + ["nasty"] * (i % 4 == 0)  # an invented insult
        rows.append((i, " ".join(rng.sample(words, len(words))), int(i % 4 == 0)))
    rows += [(1000 + i, "borrowed " + rows[0][1], 1) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    one, many = (toxicity.learn(d, d) for d in (docs.coalesce(1), docs.repartition(7)))
    assert one.features == many.features and one.values.tolist() == many.values.tolist()
    assert one.score(pa.array(["nasty"]))[0] >= 0.5 > one.score(pa.array(["borrowed"]))[0]


def test_doubled_letters_and_short_words(spark):
    rng = random.Random(6)
    rows = []
    for i in range(300):
        words = prose(rng, "en", 60) + ["thing"]
        if i % 4 == 0:
            words[rng.randrange(60)] = rng.choice(["nasty", "thingg", "zog"])  # invented insults
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.learn(docs, docs).score(pa.array(["nasty", "naasty", "nnaassttyy", "thingg", "zog", "thing"]))
    assert min(scores[:5]) >= 0.5 > scores[5]


@pytest.mark.parametrize("joint", ["\t", "\u00a0", ",", "-", "/", ";", "...", ".", " - "])
def test_joined_words_are_scored_one_by_one(joint):
    costs = toxicity.costs_of(toxicity.trigram_counts(pa.array(["you nasty thing " * 50])))
    model = toxicity.ToxicityModel(costs, ["nasty$"], np.array([0.9]))  # an invented insult
    scores = model.score(pa.array([f"you{joint}nasty{joint}thing", f"you{joint}n4sty", f"my{joint}thing", "nastything"]))
    assert scores.tolist() == [0.9, 0.9, 0, 0]


def test_languages_of_held_out_documents(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(prose(rng, lang, 30)), lang, "x") for i, lang in enumerate(list(SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows + [(None, None, "en", "x"), (500, "", None, "x"), (501, "12 !?", "en", "x")],
                                 "doc_id long, text string, lang string, score string")
    model = language_id.learn(docs.filter("doc_id < 160"))
    found = language_id.add_language(docs, model).collect()
    held = [r for r in found if r.doc_id is not None and 160 <= r.doc_id < 240]
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in found if r.doc_id in (None, 500, 501)} == {"und"}
    assert {r.lang_pred for r in language_id.add_language(docs, language_id.learn(docs.limit(0))).collect()} == {"und"}


def weights(text: str) -> dict[str, float]:
    return {w: 1 + math.log(n) for w, n in Counter(text.replace("\n", " ").split(" ")).items()}


def test_fingerprints_estimate_generalised_jaccard():
    rng = random.Random(4)
    base = prose(rng, "en", 400)
    texts = [" ".join(base[:keep] + prose(rng, "de", 400 - keep)) for keep in range(0, 401, 20)]
    prints = fingerprints.fingerprint_texts(pa.array(texts), samples=512)
    own = weights(texts[-1])
    for text, likeness in zip(texts, fingerprints.agreement(prints, prints[-1:])):
        other = weights(text)
        words = own.keys() | other.keys()
        true = sum(min(own.get(w, 0), other.get(w, 0)) for w in words) / sum(max(own.get(w, 0), other.get(w, 0)) for w in words)
        assert abs(true - likeness) < 5 * math.sqrt(0.25 / 512)


@pytest.mark.parametrize("buckets", [1, 4, 50])
def test_next_text_follows_the_ids(spark, buckets):
    rows = [(i * 7 % 101, f"text {i}") for i in range(101)] + [(200, None)]
    found = fingerprints.with_next_text(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), buckets=buckets)
    ordered = [t or "" for _, t in sorted(rows, key=lambda r: r[0])]
    assert [(r.text, r.next_text) for r in sorted(found.collect())] == list(zip(ordered, ordered[1:] + ordered[:1]))
    assert fingerprints.with_next_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def brute_force(rows: list[tuple], size: int) -> dict:
    """Components by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ") if w]
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


@pytest.mark.parametrize(("size", "long"), [(2, 40), (5, 40), (2, 4)])
def test_near_duplicate_groups_equal_all_pairs(spark, monkeypatch, size, long):
    monkeypatch.setattr(near_dedup, "LONG", long)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 2000)
    rng = random.Random(size)
    rows, passage = [], prose(rng, "en", 60)
    for base in range(12):
        words = prose(rng, "en", rng.choice([3, 5, 12, 40, 200, 500]))
        for _ in range(rng.choice([1, 2, 5, 30])):  # chains of edits: copies drift apart
            for _ in range(rng.choice([0, 1, 1, 2, 6])):
                words = list(words)
                words[rng.randrange(len(words))] = prose(rng, "de", 1)[0]
            rows.append(" ".join(words))
    rows += [" ".join(prose(rng, "en", 50) + passage) for _ in range(40)]  # a common passage isn't a copy
    rows += ["", None, " \n ", "One", "one", "one two", "ONE\nTWO", "\x00 a"]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, n int").repartition(4)
    found = near_dedup.near_duplicate_groups(docs, size=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, size)


def test_near_duplicates_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_dedup.near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c")]
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (1, 1), (1, 1), (2, 1)]


def test_shingles_stay_within_their_text():
    assert len(set(near_dedup.shingle_sets(pa.array(["a\x00", "a\x01", "a"]), 2)[0])) == 3
    values, counts = near_dedup.shingle_sets(pa.array(["a b", "c", "", "a b c"]), 2)
    assert counts.tolist() == [1, 1, 0, 2]
    assert values[0] in values[2:] and np.unique(values).size == 3


def test_common_words_bring_no_documents_together(spark):
    rng = random.Random(7)
    vocabulary = prose(rng, "en", 30)
    rows = [(i, " ".join(rng.choices(vocabulary, k=60))) for i in range(600)]  # nearly every pair of words is in many texts
    rows += [(i + 600, f"{text} {vocabulary[0]}") for i, text in rows[:20]]
    sets = near_dedup.sketch_documents(spark.createDataFrame(rows, "doc_id long, text string"), 2, 0.8, "doc_id", "text")
    met = {r.doc for r in near_dedup.key_lists(sets).select("doc").distinct().collect()}
    assert {*range(20), *range(600, 620)} <= met and len(met) < 60
