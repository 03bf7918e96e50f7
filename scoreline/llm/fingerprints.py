"""Document fingerprints by consistent weighted sampling.

A text is a set of words with weights ``1 + ln(count)``. For each sample, a word draws
r, c ~ Gamma(2, 1) and b ~ Uniform(0, 1) from its hash; its weight S gives
``t = floor(ln S / r + b)`` and ``ln a = ln c - r (t - b + 1)``. The smallest a of a text
names one (word, t), and two texts have the same one with a probability equal to
their generalised Jaccard similarity, sum of smaller over sum of larger weights.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.llm.textbatch import Words, binary_runs, hash_strings, map_text, texts_of

SAMPLES = 128
TOGETHER = 8  # samples computed at once
WORDS = 1 << 13  # distinct words computed at once
SLICE_BYTES = 4 << 20  # of the first text column


def uniforms(words: np.ndarray, sample: np.ndarray, salt: int) -> np.ndarray:
    """A uniform number in (0, 1) for every sample (row) and word hash (column)."""
    low, high = words.astype(np.uint32), (words >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    x = high * (sample * np.uint32(5) + np.uint32(salt))[:, None]
    x += low
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x >>= np.uint32(9)
    out = x.astype(np.float32)
    out += np.float32(0.5)
    out *= np.float32(2**-23)
    return out


def draws(words: np.ndarray, sample: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """r, ln c and b of every sample (row) and word (column)."""
    u = [uniforms(words, sample, salt) for salt in range(5)]
    return -np.log(u[0] * u[1]), np.log(-np.log(u[2] * u[3])), u[4]


def fingerprint_texts(texts: pa.Array, samples: int = SAMPLES) -> np.ndarray:
    """16 bits per sample for each text."""
    words = Words(pc.replace_substring(texts, "\n", " "))
    n_words = len(words.distinct)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    pairs, counts = np.unique(doc * n_words + words.codes, return_counts=True)
    doc, word = np.divmod(pairs, max(n_words, 1))
    hashes = hash_strings(words.distinct)
    many = np.flatnonzero(counts > 1)
    own, log_weight = word[many], np.log1p(np.log(counts[many])).astype(np.float32)
    starts = np.searchsorted(doc, np.arange(len(texts)))
    out = np.empty((samples, len(texts)), np.uint16)
    for k in range(0, samples, TOGETHER):
        sample = np.arange(k, min(k + TOGETHER, samples), dtype=np.uint32)
        drawn = [draws(hashes[i : i + WORDS], sample) for i in range(0, n_words, WORDS)]
        for i, (r, ln_c, b) in enumerate(zip(*(np.concatenate(x, axis=1) for x in zip(*drawn)))):
            ln_a = (ln_c - r * (0 - b + 1))[word]
            r, ln_c, b = r[own], ln_c[own], b[own]
            ln_a[many] = ln_c - r * (np.floor(log_weight / r + b) - b + 1)
            least = np.minimum.reduceat(ln_a, starts).view(np.uint32)
            out[k + i] = least * np.uint32(0x9E3779B1) >> np.uint32(16)
    return np.ascontiguousarray(out.T)


def agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated similarity of fingerprints, row by row: the share of equal samples."""
    return (left == right).mean(axis=1)


def add_fingerprints(df: DataFrame, columns: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """``df`` with a fingerprint (binary, two bytes a sample) of each text column.

    ``columns`` maps text columns to the names of their fingerprints; a column that
    has such a name is replaced. Equal texts have equal fingerprints, whatever column
    or row they stand in; null counts as an empty text, and empty texts are alike only
    among themselves. Texts that meet in a batch are computed once.
    """
    def step(part: pa.RecordBatch) -> list[pa.Array]:
        texts = pa.concat_arrays([texts_of(part, c) for c in columns]).dictionary_encode()
        prints = fingerprint_texts(texts.dictionary, samples)[texts.indices.to_numpy()]
        return [binary_runs(x.ravel(), np.full(len(x), samples)) for x in np.split(prints, len(columns))]

    added = [T.StructField(name, T.BinaryType()) for name in columns.values()]
    return map_text(df, next(iter(columns)), df.columns, added, step, SLICE_BYTES)


def add_likeness(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """``df`` with the estimated similarity, 0 to 1, of pairs of fingerprint columns;
    ``pairs`` maps the name of each result to the two columns."""
    def step(part: pa.RecordBatch) -> list[pa.Array]:
        prints = {c: np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint16).reshape(part.num_rows, -1)
                  for c in {c for pair in pairs.values() for c in pair}}
        return [pa.array(agreement(prints[a], prints[b])) for a, b in pairs.values()]

    return map_text(df, next(iter(pairs.values()))[0], df.columns, [T.StructField(n, T.DoubleType()) for n in pairs], step)


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", into: str = "next_text",
                   buckets: int | None = None) -> DataFrame:
    """``id_col`` and ``text_col`` of every row with the text of the next row in
    ascending order of ``id_col`` (equal ids by text, null ids first); the last row
    gets the text of the first.

    Rows are dealt into ranges of ids. The first row of each range is also sent to
    the range before it, so no task sees more than its own range.
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    rows = docs.select(docs[id_col], F.coalesce(docs[text_col], F.lit("")).alias(text_col)).withColumn("_key", key)
    shares = [i / buckets for i in range(buckets)]
    found = rows.agg(F.min("_key"), F.percentile_approx("_key", shares, 100 * buckets)).first()
    bounds = sorted({found[0], *(found[1] or [])} - {None})
    if not bounds:
        return rows.select(id_col, text_col, F.col(text_col).alias(into))
    wide = math.isqrt(len(bounds)) + 1  # look among every wide-th bound first, then between two of them
    array = lambda values: F.lit(values).cast("array<long>")
    below = lambda values: F.size(F.filter(values, lambda b: b <= F.col("_key"))) - 1
    range_of = F.col("_coarse") * wide + below(F.slice(array(bounds), F.col("_coarse") * wide + 1, F.lit(wide)))
    dealt = rows.withColumn("_coarse", below(array(bounds[::wide]))).withColumn("_range", range_of)
    guard = F.pmod(F.col("_range") - 1, F.lit(len(bounds)))
    copies = F.when(F.element_at(array(bounds), F.col("_range") + 1) == F.col("_key"),
                    F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("g")),
                            F.struct(guard.alias("r"), F.lit(True).alias("g")))
                    ).otherwise(F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("g"))))
    order = Window.partitionBy("_to.r").orderBy("_to.g", "_key", text_col)
    return (dealt.withColumn("_to", F.explode(copies)).withColumn(into, F.lead(text_col).over(order))
            .filter(~F.col("_to.g")).select(id_col, text_col, into))
