"""Hard negatives for training embeddings: rows of other labels that score nearly as high
as an anchor's positives.

Inner products are exact and computed for several candidates at once. The components of
neighbouring candidates are made non-negative by a bias and laid into separate bit fields
of one wide number (the 53 bits that a double holds exactly); multiplying it by a component
of the anchor multiplies all of them, and the fields of the sum are the scores.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.llm.impact_search import matrix, whole_numbers
from scoreline.session import ship_package

WORD_BITS = 53  # whole numbers up to here are exact in a double
BLOCK_ROWS = 8192  # candidates that a task packs
ANCHOR_ROWS = 16384  # anchors that meet them there
SLICE_ROWS = 256  # anchors whose scores are in memory at a time


class PackedVectors:
    """Vectors of whole numbers, a row each, laid out for products with anchors whose
    length is at most ``anchor_length``: a column for several neighbouring vectors, each
    in a bit field of its own."""

    def __init__(self, vectors: np.ndarray, anchor_length: float):
        self.vectors = vectors
        self.bias = -min(0, int(vectors.min(initial=0)))
        # No sum of a field goes beyond this, in either direction.
        self.reach = math.ceil(longest(vectors + self.bias) * max(1.0, anchor_length) * (1 + 1e-9)) + 1
        self.width = (2 * self.reach).bit_length()
        self.fields = WORD_BITS // self.width
        if self.fields:
            padded = np.pad(vectors + self.bias, ((0, -len(vectors) % self.fields), (0, 0)))
            shifts = np.int64(1) << self.width * np.arange(self.fields)
            self.words = np.einsum("wfd,f->dw", padded.reshape(-1, self.fields, padded.shape[1]), shifts).astype(float)

    def products(self, anchors: np.ndarray) -> np.ndarray:
        """Inner product of each anchor (row) with each vector (column)."""
        if not self.fields:  # numbers too large for a double
            return anchors @ self.vectors.T
        sums = (anchors.astype(float) @ self.words).astype(np.int64)
        sums += sum(self.reach << self.width * k for k in range(self.fields))  # no field borrows from the next
        out = np.stack([sums >> self.width * k & (1 << self.width) - 1 for k in range(self.fields)], axis=2)
        out = out.reshape(len(anchors), -1)[:, : len(self.vectors)]
        return out - (self.reach + self.bias * anchors.sum(1, keepdims=True))


def longest(vectors: np.ndarray) -> float:
    """Length of the longest row."""
    return float(np.sqrt((vectors.astype(float) ** 2).sum(1).max(initial=0)))


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest ``allowed`` scores of each row, ties to the first."""
    n = scores.shape[1]
    low = int(scores.min(initial=0))
    if (int(scores.max(initial=0)) - low + 1) * n >= 2**62:
        scores, low = np.unique(scores, return_inverse=True)[1].reshape(scores.shape), 0
    keys = np.where(allowed, (scores - low) * n + np.arange(n - 1, -1, -1), -1)
    top = np.partition(keys, n - k, axis=1)[:, n - k :] if n > k else keys
    row, at = np.nonzero(top >= 0)
    return row, n - 1 - top[row, at] % n


def meet(vectors: DataFrame, anchors: DataFrame, compare, schema: str) -> DataFrame:
    """``compare(block, anchors)`` for every block of vectors and every group of anchors,
    each pair in a task of bounded size. Both have an ``id``."""
    n_blocks, n_groups = -(-vectors.count() // BLOCK_ROWS) or 1, -(-anchors.count() // ANCHOR_ROWS) or 1
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    vectors = vectors.withColumn("b", deal(n_blocks)).withColumn("g", every(n_groups))
    anchors = anchors.withColumn("g", deal(n_groups)).withColumn("b", every(n_blocks))

    def run(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and asked.num_rows:
            block = block.sort_by("id")  # ties go to the first
            rows, own = matrix(block["v"]), matrix(asked["v"])
            dims = min(rows.shape[1], own.shape[1])  # what is missing at the end counts as zero
            packed, own = PackedVectors(rows[:, :dims], longest(own)), own[:, :dims]
            for start in range(0, asked.num_rows, SLICE_ROWS):
                part = slice(start, start + SLICE_ROWS)
                found.append(compare(block, asked.slice(start, SLICE_ROWS), packed.products(own[part])))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * len(schema.split(","))
        return pa.table(dict(zip([c.split()[0] for c in schema.split(", ")], columns)))

    return vectors.groupBy("b", "g").cogroup(anchors.groupBy("b", "g")).applyInArrow(run, schema)


def first(rows: DataFrame, by: list[str], score: str, row_id: str, k: int) -> DataFrame:
    """The ``k`` rows of highest ``score`` of each group, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), row_id))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95),
                        scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each row that the condition ``is_anchor`` holds for, its ``positives`` closest
    others of the same label, and for each of these the ``negatives`` closest rows of other
    labels whose score is between the shares ``band`` (percent) of the positive's:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product over components ``floor(scale * x)``, within 64 bits; ties
    go to the smaller id. Rows with a null id or label, or whose vector is null or holds
    null or a number that isn't finite, take no part; rows with the anchor's id are never
    its positives. A positive without a row in its band gives none.
    """
    ship_package(vectors.sparkSession)
    rows, anchors = (df.select(df[id_col].cast("long").alias("id"), df[label_col].cast("string").alias("label"),
                               whole_numbers(df[vector_col], scale).alias("v")).dropna()
                     for df in (vectors, vectors.filter(is_anchor)))

    def labels(block: pa.Table, asked: pa.Table) -> np.ndarray:
        codes = np.unique(np.concatenate([asked["label"].to_numpy(), block["label"].to_numpy()]), return_inverse=True)[1]
        return codes[: len(asked), None] == codes[len(asked) :]

    def closest(block: pa.Table, asked: pa.Table, scores: np.ndarray) -> tuple[np.ndarray, ...]:
        ids, own = block["id"].to_numpy(), asked["id"].to_numpy()
        row, at = best(scores, labels(block, asked) & (own[:, None] != ids), positives)
        return own[row], ids[at], scores[row, at]

    def near_misses(block: pa.Table, asked: pa.Table, scores: np.ndarray) -> tuple[np.ndarray, ...]:
        ids, own, found = block["id"].to_numpy(), asked["id"].to_numpy(), []
        other = ~labels(block, asked)
        wanted = asked["positives"].to_pylist()
        for k in range(positives):
            have = np.flatnonzero([len(w) > k for w in wanted])
            if not len(have):
                break
            positive, score = (np.array([wanted[i][k][c] for i in have], np.int64) for c in ("id", "score"))
            low, high = -(-score * band[0] // 100), score * band[1] // 100
            row, at = best(scores[have], other[have] & (scores[have] <= high[:, None]), negatives)
            value = scores[have[row], at]
            row, at, value = row[value >= low[row]], at[value >= low[row]], value[value >= low[row]]
            found.append((own[have[row]], positive[row], ids[at], score[row], value))
        return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 5

    pairs = first(meet(rows, anchors, closest, "anchor_id long, id long, score long"), ["anchor_id"], "score", "id", positives)
    pairs = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    mined = meet(rows, anchors.join(pairs, "id"), near_misses,
                 "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first(mined, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
