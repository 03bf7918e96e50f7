"""Exact top-k inner products over an impact-ordered index, score at a time.

Vectors are dealt into blocks. In a block, the components of each dimension are cut
into posting segments of similar impact. A query takes the segments in descending
order of what they can add, and stops when the vectors that may still reach its best k
are few; only a proof rules a vector out. Those that are left are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.session import ship_package

BLOCK_ROWS = 16384
QUERY_ROWS = 1024
LEVELS = 16  # segments of a dimension
CHECK_EVERY = 64  # segments between two looks for a proof
FEW = 64  # vectors left that are cheaper to score than to rule out


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, or null for a vector that is null or
    holds null or a number that isn't finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column; shorter ones are filled up with zeros."""
    rows = column.combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = rows.flatten().to_numpy()
    return out


class ImpactIndex:
    """Posting segments of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        n, dims = vectors.shape
        self.order = np.argsort(vectors, axis=0, kind="stable").T.copy()  # postings of a dimension by impact
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)
        self.cuts = np.linspace(0, n, min(LEVELS, n) + 1).astype(int)
        self.low, self.high = self.values[:, self.cuts[:-1]], self.values[:, self.cuts[1:] - 1]

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors, ties to the smaller id, without id ``own``."""
        query = np.pad(query, (0, max(0, self.vectors.shape[1] - len(query))))[: self.vectors.shape[1]]
        least = np.minimum(query * self.values[:, 0], query * self.values[:, -1])
        gain = np.maximum(query[:, None] * self.low, query[:, None] * self.high) - least[:, None]
        score = np.zeros(len(self.ids), np.int64)  # above the least that any vector can have
        others = self.ids != own
        left = np.flatnonzero(others)
        ahead = np.sort(gain, axis=1)[:, ::-1]
        done = np.zeros(len(query), int)
        for step, at in enumerate(np.argsort(-gain, axis=None, kind="stable")):
            d, s = divmod(int(at), gain.shape[1])
            span = slice(self.cuts[s], self.cuts[s + 1])
            score[self.order[d, span]] += query[d] * self.values[d, span] - least[d]
            done[d] += 1
            if step % CHECK_EVERY == CHECK_EVERY - 1 and len(left) > k:
                open_ = done < gain.shape[1]
                rest = ahead[open_, done[open_]].sum()  # the most that unread segments can add
                reached = score[left]
                left = left[reached + rest >= np.partition(reached, -k)[-k]]
                if len(left) <= max(FEW, k):
                    break
        exact = self.vectors[left] @ query
        best = np.lexsort((self.ids[left], -exact))[:k]
        return self.ids[left[best]], exact[best]


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id``,
    ``rank`` from 1, ``id_col`` and ``score``, over components ``floor(scale * x)``.

    Rows with the query's own id are left out; ties go to the smaller id; a query with
    fewer others gets them all. Vectors with null or non-finite components take no part.
    Each block of queries meets each block of vectors once, in a task of bounded size.
    """
    ship_package(vectors.sparkSession)
    rows, asked = (df.select(df[id_col].alias("id"), whole_numbers(df[vector_col], scale).alias("v")).filter("v IS NOT NULL AND id IS NOT NULL")
                   for df in (vectors, queries))
    n_blocks, n_asked = -(-rows.count() // BLOCK_ROWS) or 1, -(-asked.count() // QUERY_ROWS) or 1
    deal = lambda n: F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.select("id", "v", deal(n_blocks).alias("b"), every(n_asked).alias("q"))
    asked = asked.select("id", "v", deal(n_asked).alias("q"), every(n_blocks).alias("b"))
    schema = "query_id long, id long, score long"

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and asked.num_rows:
            index = ImpactIndex(block["id"].to_numpy(), matrix(block["v"]))
            for own, query in zip(asked["id"].to_pylist(), matrix(asked["v"])):
                ids, scores = index.search(query, own, k)
                found.append((np.full(len(ids), own), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    best = rows.groupBy("b", "q").cogroup(asked.groupBy("b", "q")).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
