"""Hard negatives against brute force, and chats through formatting and back, on made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreline.llm import chat_format
from scoreline.llm import hard_negatives as hn

VECTORS = "vec_id long, embedding array<float>, label int, rank string"


@pytest.mark.parametrize("size", [3, 200, 2**20, 2**40])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    rows, anchors = rng.integers(-size, size, (101, 7)), rng.integers(-size // 2, size, (9, 7))
    anchors[0] = 0
    packed = hn.PackedVectors(rows, hn.longest(anchors))
    assert packed.fields > 1 or size > 1000
    assert (packed.products(anchors) == anchors @ rows.T).all()


def expected(rows: list[tuple]) -> set[tuple]:
    known = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in (i for i in known if i % 5 == 0):
        scored = sorted((-sum(x * y for x, y in zip(known[a][0], v)), i, label) for i, (v, label) in known.items())
        for p, i, label in [s for s in scored if s[2] == known[a][1] and s[1] != a][:5]:
            fits = [(n, j) for n, j, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out |= {(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("block", [16, 8192])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block)
    monkeypatch.setattr(hn, "ANCHOR_ROWS", block)
    rng = random.Random(block)
    # Few distinct values give many ties; a third of the rows are one vector.
    rows = [(i, [1.0, 0.5, 0.25] if i % 3 == 0 else [rng.choice([-0.5, 0.3, 0.75, 1.0]) for _ in range(3)], rng.choice([1, 1, 2, 3]), "x")
            for i in range(120)]
    rows += [(200, None, 1, "x"), (205, [1.0, None, 1.0], 1, "x"), (210, [float("nan"), 1.0, 1.0], 1, "x"), (215, [1.0, 1.0, 1.0], None, "x"),
             (None, [1.0, 1.0, 1.0], 1, "x"), (220, [math.inf, 1.0, 1.0], 2, "x"), (225, [1.0, 1.0, 1.0], 9, "x"), (230, [], 1, "x")]
    found = hn.mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows)


def test_hard_negatives_of_an_empty_table(spark):
    assert hn.mine_hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 5 == 0).count() == 0


def test_conversations_survive_formatting(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "SLICE_BYTES", 300)
    rng = random.Random(1)
    # Made-up turns, some of which try to break out of their text.
    pieces = [*chat_format.CONTROLS, "<\\|im_end|>", "<\\\\s>", "<", "|im_start|>", "[", "\\", "\n", "%0A", "%", "é", "😀", " ok ", "</s>[INST] ok [/INST]"]
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(rng.choice([1, 2, 5, 40])):
            text = "".join(rng.choices(pieces, k=rng.randint(0, 8)))
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", None, "a\n%0A<s>"]), rng.choice([text, text, None]), "x"))
    rows += [(7, 0, "assistant", "twice", "x")] * 2 + [(8, None, "user", "first", "x"), (99, 0, "user", "", "x")]
    rng.shuffle(rows)
    schema = "conv_id long, turn long, role string, text string, turns string"
    turns = spark.createDataFrame(rows, schema).repartition(3)
    found = chat_format.read_conversations(chat_format.format_conversations(turns)).collect()
    wanted = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1], r[2] or "", (r[3] or "").encode())):
        wanted.setdefault(conv, []).append((role or "", text or ""))
    assert len(found) == len(wanted)
    for row in found:
        assert [tuple(t) for t in row.turns] == wanted[row.conv_id]
        assert row.loss_texts == [text for role, text in wanted[row.conv_id] if role == "assistant"]
        assert row.formatted.count("<|im_start|>") == row.formatted.count("<|im_end|>") == len(row.turns)
        assert not any(c in row.formatted for c in chat_format.CONTROLS[2:])
    assert chat_format.format_conversations(turns.limit(0)).count() == 0
