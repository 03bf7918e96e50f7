"""Pack documents into fixed-size training sequences with minimum bin slack.

A document's ids are cut into full sequences and one remainder. The remainders of
a slice of documents form a multiset of lengths; a subset-sum over bitsets finds,
for the longest one left, the lengths that fill its sequence closest to capacity,
and the same choice is repeated while those lengths last. Each slice packs on its
own, so nothing is shuffled and at most one sequence per slice stays part-filled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from scoreline.llm.textbatch import binary_runs, slices, starts_of, texts_of
from scoreline.llm.tokenize import append_id, text_tokenizer
from scoreline.session import ship_package


def best_fill(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum is closest to, and at
    most, ``capacity``; ``counts[l]`` is the number of items of length l."""
    reach, steps, full = 1, [], 1 << capacity
    mask = (full << 1) - 1
    for length in np.flatnonzero(counts[: capacity + 1])[::-1].tolist():
        if length == 0 or reach & full:
            break
        steps.append((length, reach))
        left, take = min(int(counts[length]), capacity // length), 1
        while left:
            take = min(take, left)
            reach |= (reach << length * take) & mask
            left -= take
            take *= 2
    at, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        n = 0
        while not before >> at & 1:
            at -= length
            n += 1
        if n:
            chosen[length] = n
    return chosen


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each item; every length is 1 to ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=capacity + 1)
    free = starts_of(counts)  # next unused item of each length, in ``order``
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made, longest = 0, capacity
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            return sequence, offset
        counts[longest] -= 1
        chosen = best_fill(counts, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(int(counts[length]) // n for length, n in chosen.items())
        at = 0
        for length, n in chosen.items():
            items = order[free[length] : free[length] + n * times].reshape(times, n)
            sequence[items] = made + np.arange(times)[:, None]
            offset[items] = at + length * np.arange(n)
            at += length * n
            free[length] += n * times
            counts[length] -= n * times
        made += times


def cut(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of the pieces of documents of ``counts`` ids."""
    pieces = -(-counts // capacity)
    doc = np.repeat(np.arange(len(counts)), pieces)
    start = (np.arange(len(doc)) - np.repeat(starts_of(pieces), pieces)) * capacity
    return doc, start, np.minimum(capacity, counts[doc] - start)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, packed into sequences of ``capacity`` ids.

    Returns the document's id, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (ids of the
    document with ``end_id``), ``sequence_id`` and ``offset`` in the sequence. Null
    and empty texts hold ``end_id`` alone; repeated rows and null ids are packed
    like any others; other columns are ignored; no documents give no rows.
    """
    ship_package(docs.sparkSession)
    schema = T.StructType([docs.schema[id_col], *(T.StructField(n, t) for n, t in (
        ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()), ("doc_tokens", T.LongType()),
        ("sequence_id", T.LongType()), ("offset", T.LongType())))])

    def run(batches):
        base = TaskContext.get().partitionId() << 36  # sequence ids are unique over all tasks
        for batch in batches:
            for part in slices(batch, text_col):
                ids, counts = append_id(*text_tokenizer(tokenizer_path).encode(texts_of(part, text_col)), end_id)
                doc, start, length = cut(counts, capacity)
                sequence, offset = pack_lengths(length, capacity)
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col).take(pa.array(doc)), pa.array(start), pa.array(length),
                     binary_runs(ids, length), pa.array(counts[doc]), pa.array(base + sequence), pa.array(offset)],
                    names=schema.names)
                base += int(sequence.max()) + 1

    return docs.select(docs[id_col], docs[text_col]).mapInArrow(run, schema)
