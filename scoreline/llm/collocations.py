"""Phrases whose words occur together far more often than their parts suggest.

Every word starts a path: its language, itself and the words after it. The sorted distinct
paths of a shard, weighted by how often they occur, form an acyclic automaton whose states
are the paths' beginnings; the weights of the paths through a state add up to the count of
its phrase, and the first state counts all words of the language. Shards cut their automata
at common bounds, so that each range of beginnings is united, weights added, in a task of
bounded size, however frequent a single word or phrase is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.llm.textbatch import slices, text_bytes, texts_of
from scoreline.session import new_run_dir, ship_package

WORDS = 5  # of the longest phrase
DEPTH = WORDS + 1  # labels of a path; after its end they are ""
SLICE_BYTES = 4 << 20  # text that a shard's automaton covers
RANGE_BYTES = 8 << 20  # text whose paths are united in one task, roughly
SAMPLES = 32  # paths looked at for each bound between ranges
GAPS, BREAKS = b" \t", b".,;:!?\n\v\f\r"
FRAGMENT = "range int, size int, data binary"


def byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """ASCII capitals to small letters; 1 for bytes between words, 2 for those between pieces."""
    lower, kind = np.arange(256, dtype=np.uint8), np.zeros(256, np.uint8)
    lower[ord("A") : ord("Z") + 1] += 32
    kind[list(GAPS)], kind[list(BREAKS)] = 1, 2
    return lower, kind


def sorted_codes(*strings: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """The distinct strings in byte order, "" first, and the place of each string there."""
    merged = pa.concat_arrays([pa.array([""]), *strings]).dictionary_encode()
    order = pc.sort_indices(merged.dictionary).to_numpy()
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    places = rank[merged.indices.to_numpy()][1:]
    return merged.dictionary.take(pa.array(order)), np.split(places, np.cumsum([len(s) for s in strings])[:-1])


def text_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words in order, the text of each, and a number that changes between pieces."""
    lower, kinds = byte_tables()
    raw, ends = text_bytes(texts)
    kind = kinds[raw]
    inside = kind == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = ends[:-1][ends[:-1] < len(raw)]
    begins[first] = inside[first]  # words don't go on in the next text
    at = np.flatnonzero(begins)
    offsets = np.append(np.cumsum(inside, dtype=np.int32)[at] - 1, inside.sum()).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(lower[raw[inside]])])
    text = np.searchsorted(ends[1:], at, side="right")
    return words.dictionary_encode(), text, np.cumsum(kind == 2, dtype=np.int32)[at] + text


def text_paths(texts: pa.Array, langs: pa.Array, more: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The labels in use (with ``more``), the path from each word of the texts as places
    among them, and the places of ``more``."""
    words, text, piece = text_words(texts)
    names = langs.dictionary_encode()
    labels, (word, lang, others) = sorted_codes(words.dictionary, names.dictionary, more)
    word, lang = word[words.indices.to_numpy()], lang[names.indices.to_numpy()]
    paths = np.zeros((len(word), DEPTH), np.int32)
    paths[:, 0] = lang[text]
    for k in range(min(WORDS, len(word))):
        paths[: len(word) - k, k + 1] = np.where(piece[k:] == piece[: len(word) - k], word[k:], 0)
    return labels, paths, others


def path_order(paths: np.ndarray, labels: int) -> np.ndarray:
    """The order that sorts the paths; equal ones keep theirs."""
    bits = max(1, int(labels).bit_length())
    keys = []
    for start in range(0, DEPTH, 63 // bits):
        key = np.zeros(len(paths), np.int64)
        for column in paths[:, start : start + 63 // bits].T:
            key = key << bits | column
        keys.append(key)
    return np.lexsort(keys[::-1])


@dataclass
class CountAutomaton:
    """Distinct paths in order with their weights."""

    labels: pa.Array
    paths: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(cls, labels: pa.Array, paths: np.ndarray, weights: np.ndarray) -> CountAutomaton:
        """From sorted paths; the weights of equal ones are added."""
        first = np.flatnonzero(changes(paths)[:, -1])
        return cls(labels, paths[first], np.add.reduceat(weights, first) if len(first) else weights)

    def to_bytes(self) -> bytes:
        """Depth first: for each path the number of labels it shares with the one before, the
        others, and its weight; the labels' texts before them."""
        used, paths = np.unique(self.paths, return_inverse=True)
        paths = paths.reshape(self.paths.shape)
        new = changes(paths)
        names, ends = text_bytes(self.labels.take(pa.array(used)))
        kind = np.uint16 if len(used) < 2**16 else np.uint32
        parts = [np.diff(ends).astype(np.uint32), names, (DEPTH - new.sum(1)).astype(np.uint8), self.weights.astype(np.uint32), paths[new].astype(kind)]
        return np.array([len(used), len(names), len(paths)], np.int64).tobytes() + b"".join(part.tobytes() for part in parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        (used, size, n), at = np.frombuffer(data, np.int64, 3).tolist(), 24

        def read(kind: type, count: int) -> np.ndarray:
            nonlocal at
            at += count * np.dtype(kind).itemsize
            return np.frombuffer(data, kind, count, at - count * np.dtype(kind).itemsize)

        ends = np.append(0, np.cumsum(read(np.uint32, used))).astype(np.int32)
        labels = pa.Array.from_buffers(pa.string(), used, [None, pa.py_buffer(ends), pa.py_buffer(read(np.uint8, size))])
        new = np.arange(DEPTH) >= read(np.uint8, n)[:, None]
        weights = read(np.uint32, n).astype(np.int64)
        paths = np.zeros(new.shape, np.int32)
        paths[new] = read(np.uint16 if used < 2**16 else np.uint32, int(new.sum()))
        row = np.maximum.accumulate(np.where(new, np.arange(n, dtype=np.int32)[:, None], 0), axis=0)
        return cls(labels, np.take_along_axis(paths, row, axis=0), weights)

    @classmethod
    def union(cls, parts: list[CountAutomaton]) -> CountAutomaton:
        labels, codes = sorted_codes(*(p.labels for p in parts))
        paths = np.concatenate([code[p.paths] for code, p in zip(codes, parts)])
        order = path_order(paths, len(labels))
        return cls.build(labels, paths[order], np.concatenate([p.weights for p in parts])[order])

    def phrases(self, least: int) -> pa.Table:
        """Language, number of words, phrase and count of each state that counts ``least``
        or more, or that may have further paths in the ranges beside this one."""
        new, tables = changes(self.paths), []
        for words in range(DEPTH):
            first = np.flatnonzero(new[:, words])
            count = np.add.reduceat(self.weights, first)
            wanted = count >= least
            wanted[[0, -1]] = True
            if words:
                wanted &= self.paths[first, words] != 0
            rows = self.paths[first[wanted]]
            lang, *parts = (self.labels.take(pa.array(rows[:, k])) for k in range(words + 1))
            phrase = pc.binary_join_element_wise(*parts, " ") if parts else pa.array([""] * len(rows), pa.string())
            tables.append(pa.table({"lang": lang, "words": pa.array(np.full(len(rows), words, np.int32)), "phrase": phrase,
                                    "n": pa.array(count[wanted])}))
        return pa.concat_tables(tables)


def changes(paths: np.ndarray) -> np.ndarray:
    """Where each path has left the one before it."""
    new = np.ones(paths.shape, bool)
    new[1:] = np.logical_or.accumulate(paths[1:] != paths[:-1], axis=1)
    return new


def phrase_counts(docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, words, phrase, n``: how often each phrase of up to ``WORDS`` words occurs, for
    all that occur ``least`` times or more; with 0 words, the number of all words."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(docs[text_col], F.lit("")).alias("text"), F.coalesce(docs[lang_col], F.lit("und")).alias("lang"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = -(-size // RANGE_BYTES) or 1
    step = max(1, size // (6 * SAMPLES * ranges))
    none = pa.array([], pa.string())

    def look(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                labels, paths, _ = text_paths(texts_of(part, "text"), texts_of(part, "lang"), none)
                seen = paths[step // 2 :: step]
                flat = labels.take(pa.array(seen.ravel()))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(np.arange(0, seen.size + 1, DEPTH, np.int32)), flat)], names=["path"])

    bounds = []
    if ranges > 1:  # about SAMPLES short rows for each range
        seen = sorted(r["path"] for r in rows.mapInArrow(look, "path array<string>").collect())
        bounds = [b for a, b in zip([None, *seen[::SAMPLES]], seen[::SAMPLES]) if a != b]
    shared = docs.sparkSession.sparkContext.broadcast([label for bound in bounds for label in bound])

    def shard(batches):
        bounds = pa.array(shared.value, pa.string())
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                labels, paths, bound = text_paths(texts_of(part, "text"), texts_of(part, "lang"), bounds)
                cuts = len(bound) // DEPTH
                paths = np.concatenate([bound.reshape(-1, DEPTH).astype(np.int32), paths])
                order = path_order(paths, len(labels))
                at = np.flatnonzero(order < cuts)  # a bound comes before the paths equal to it
                found = []
                for k, (start, stop) in enumerate(zip([0, *(at + 1)], [*at, len(order)])):
                    if start < stop:
                        own = paths[order[start:stop]]
                        data = CountAutomaton.build(labels, own, np.ones(len(own), np.int64)).to_bytes()
                        found.append((k, len(data), pa.compress(data, "zstd", asbytes=True)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int32(), pa.binary()))],
                                                     names=["range", "size", "data"])

    def unite(fragments: pa.Table) -> pa.Table:
        parts = zip(fragments["data"], fragments["size"].to_pylist())
        return CountAutomaton.union([CountAutomaton.from_bytes(pa.decompress(data.as_buffer(), size, "zstd", asbytes=True))
                                     for data, size in parts]).phrases(least)

    counts = rows.mapInArrow(shard, FRAGMENT).groupBy("range").applyInArrow(unite, "lang string, words int, phrase string, n long")
    return counts.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to five words of each language: ``lang, rank, phrase, a, l,
    r, n, score``.

    Words end at spaces and tabs, phrases also at ``.,;:!?`` and line ends; ASCII capitals
    count as small letters. A phrase that occurs ``a`` times, ``least`` or more, is cut where
    its parts, which occur ``l`` and ``r`` times, explain it best; its score is
    ``1000 * a * n / (l * r)`` rounded down, with ``n`` words in the language. Phrases that
    occur only within a longer one are left out. Equal scores go by ``a``, then by the
    phrase. Null texts are empty, documents without a language are ``und``.
    """
    folder = new_run_dir(docs.sparkSession, "phrase-counts")
    phrase_counts(docs, least, text_col, lang_col).write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)
    known = counts.filter("words > 0")
    candidates = counts.filter("words > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    part = lambda start, size: F.array_join(F.slice("w", start, size), " ")
    size = F.size("w")
    # A longer phrase as frequent as one within it has one of just a word more between them.
    inner = candidates.filter(size > 2).select("lang", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase"), "a")
    cuts = candidates.join(inner, ["lang", "phrase", "a"], "left_anti").withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    cuts = cuts.join(counts.filter("words = 0").select("lang", "n"), "lang")
    score = F.expr("1000 * cast(a AS decimal(17,0)) * cast(n AS decimal(16,0)) div (cast(l AS decimal(18,0)) * cast(r AS decimal(18,0)))")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
