"""Encoding, packing and the token archive against the tokenizer library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreline.llm import ans, bpe, packing, token_archive
from scoreline.llm.tokenize import TextTokenizer

SCHEMA = "doc_id long, text string, ids string, start int"  # two columns named like results
# Made-up texts with white space, signs and characters that are easily cut wrongly.
PARTS = ["a", "B", "s", "t", "re", "ll", "'", " ", "  ", "\n", "\t", "1", "23", ".", "!", "é", "É", "ß", "\u00a0",
         "\u2028", "\u0301", "中", "😀", "Σ", "İ", "½", "\x85", "\x1c", "<|endoftext|>", "ᄀ", "ᅡ", "\u0378", "’", "_"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(n: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(n)] + ["ab" * 3000, "x " * 50 + "\n" * 40]


def documents(spark):
    texts = [None, "", "one two", "one two", "The quick brown fox. " * 700, "don't  stop", "<|endoftext|> x", "né" * 600]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, "one two", "x", 1), (None, "z", "x", 1)], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_equals_the_library(name):
    own, texts = TextTokenizer(path(name)), odd_texts(4000)
    ids, counts = own.encode(pa.array(texts))
    expected = own.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [e.ids for e in expected]


def test_segment_trees_merge_like_the_library_and_decode_back():
    own, texts = bpe.ByteBpe(path("byte_bpe_50k.json")), odd_texts(4000)
    ids, counts = own.encode(pa.array(texts))
    expected = TextTokenizer(path("byte_bpe_50k.json")).tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [e.ids for e in expected]
    assert own.decode(ids, counts).to_pylist() == texts
    assert own.decode(np.array([own.byte_ids[0xFF]]), np.array([1])).to_pylist() == ["\ufffd"]


def test_documents_decode_to_their_text(spark):
    encoded = bpe.encode_documents(documents(spark), path("byte_bpe_50k.json"))
    rows = bpe.decode_documents(encoded, path("byte_bpe_50k.json")).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.text) for r in rows) == sorted(
        (r.doc_id is None, r.doc_id, r.text or "") for r in documents(spark).collect())
    assert bpe.encode_documents(documents(spark).limit(0), path("byte_bpe_50k.json")).count() == 0


@given(st.lists(st.integers(1, 12), max_size=30), st.integers(1, 12))
@settings(max_examples=200, deadline=None)
def test_best_fill_is_the_best_subset_sum(lengths, capacity):
    sums = {0}
    for length in lengths:
        sums |= {s + length for s in sums if s + length <= capacity}
    counts = np.bincount(lengths, minlength=13)
    chosen = packing.best_fill(counts, capacity)
    assert sum(k * n for k, n in chosen.items()) == max(sums)
    assert all(n <= counts[k] for k, n in chosen.items())


def test_sequences_hold_every_id_once(spark):
    rows = packing.pack_documents(documents(spark), path("byte_bpe_50k.json"), capacity=256).collect()
    used = {}
    for r in rows:
        assert 1 <= r.length <= 256 and len(r.ids) == 4 * r.length
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in used.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 256
    tokenizer = TextTokenizer(path("byte_bpe_50k.json")).tokenizer
    for doc in documents(spark).filter("doc_id != 3").collect():
        ids = np.frombuffer(b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.start)), np.uint32)
        assert ids.tolist() == tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [0]
    assert packing.pack_documents(documents(spark).limit(0), path("byte_bpe_50k.json")).count() == 0


def test_little_padding_over_many_lengths():
    lengths = np.random.default_rng(3).integers(1, 1025, 4000)
    sequence, offset = packing.pack_lengths(lengths, 1024)
    filled = np.bincount(sequence, weights=lengths)
    assert filled.max() <= 1024 and filled.mean() > 0.99 * 1024


@given(st.lists(st.integers(0, 60000), max_size=3000), st.integers(1, 1500))
@settings(max_examples=40, deadline=None)
def test_ans_round_trip(ids, block):
    ids = np.array(ids, np.uint32)
    assert ans.decode_segment(ans.encode_segment(ids, block)).tolist() == ids.tolist()


def test_ans_finds_damage():
    data = bytearray(ans.encode_segment(np.arange(5000, dtype=np.uint32) % 7))
    data[-3] ^= 1
    with pytest.raises(ValueError):
        ans.decode_segment(bytes(data))


def test_token_archive_keeps_document_order(spark, tmp_path):
    docs, name = documents(spark).repartition(3), path("word_bpe_49k.json")
    token_archive.write_tokens(docs, str(tmp_path / "a"), name, end_id=2)
    rows = sorted(token_archive.read_tokens(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    tokenizer, start = TextTokenizer(name).tokenizer, 0
    expected = sorted(documents(spark).collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    for row, doc in zip(rows, expected, strict=True):
        ids = np.array(tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [2], np.uint32)
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(ids))
        assert zlib.crc32(row.token_ids) == zlib.crc32(ids.tobytes())
        start += len(ids)
    token_archive.write_tokens(docs.limit(0), str(tmp_path / "b"), name, end_id=2)
    assert token_archive.read_tokens(spark, str(tmp_path / "b")).count() == 0
