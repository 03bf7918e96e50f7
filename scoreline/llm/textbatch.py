"""Arrow helpers shared by the text operators.

Python steps run through ``mapInArrow``. A step reads one record batch, cuts it
into slices of bounded text volume, works on the distinct words of a slice, and
spreads the results back over the rows with array arithmetic, so its memory does
not depend on the size of a partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from scoreline.session import ship_package

SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of ``batch`` holding at most ``max_bytes`` of text
    each (a single longer text is a slice of its own)."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def texts_of(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The text column with nulls as empty texts, as 32-bit-offset strings."""
    return pc.fill_null(batch.column(column), "").cast(pa.string())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins, with the end of the last."""
    _, ends, data = texts.buffers()
    if not data or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def map_text(df: DataFrame, text_col: str, keep: list[str], added: list[T.StructField],
             step: Callable[[pa.RecordBatch], list[pa.Array]], slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Columns ``keep`` of ``df`` followed by the columns ``step`` computes from
    each slice of rows. A kept column named like an added one is replaced."""
    names = {field.name for field in added}
    keep = [c for c in keep if c not in names]
    fields = [df.schema[c] for c in keep]
    columns = list(dict.fromkeys([*keep, text_col]))
    ship_package(df.sparkSession)

    def run(batches):
        for batch in batches:
            for part in slices(batch, text_col, slice_bytes):
                arrays = [part.column(c) for c in keep] + list(step(part))
                yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *(f.name for f in added)])

    return df.select(*[df[c] for c in columns]).mapInArrow(run, T.StructType([*fields, *added]))


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Where each run begins when runs of these lengths are laid end to end."""
    out = np.zeros(len(lengths), np.int64)
    np.cumsum(lengths[:-1], out=out[1:])
    return out


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Runs ``values[starts[i]:starts[i] + lengths[i]]`` for i in ``order``, end to end."""
    size = lengths[order]
    shift = starts[order] - starts_of(size) if len(order) else np.zeros(0, np.int64)
    index = np.repeat(shift, size)
    index += np.arange(len(index))
    return values[index]


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``offsets``; empty ranges give 0."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def binary_runs(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary column whose rows are consecutive runs of ``lengths`` items of ``data``."""
    ends = np.concatenate([[0], np.cumsum(lengths)]) * data.itemsize
    kind, width = (pa.binary(), np.int32) if ends[-1] < 2**31 else (pa.large_binary(), np.int64)
    buffers = [None, pa.py_buffer(ends.astype(width)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(kind, len(lengths), buffers)


class Words:
    """The distinct space-separated words of some texts and where each occurs.

    ``distinct`` holds the words, ``codes`` the word of every occurrence in text
    order, ``offsets`` the range of occurrences of each text.
    """

    def __init__(self, texts: pa.Array, pattern: str | None = None):
        lists = pc.split_pattern(texts, " ") if pattern is None else pc.split_pattern_regex(texts, pattern)
        offsets = lists.offsets.to_numpy()
        encoded = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.offsets = (offsets - offsets[0]).astype(np.int64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits of the result."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def hash_ranges(raw: np.ndarray, begins: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes, the same on every machine.

    It is a polynomial in an odd base over the bytes; differences of one running sum
    give all ranges at once, and the base's inverse moves each to its start.
    """
    base = 0x9E3779B97F4A7C15
    powers = np.full((2, len(raw) + 1), [[base], [pow(base, -1, 1 << 64)]], np.uint64)
    powers[:, 0] = 1
    np.multiply.accumulate(powers, axis=1, out=powers)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * powers[0, :-1], out=total[1:])
    return mix64((total[stops] - total[begins]) * powers[1, begins] + (stops - begins).astype(np.uint64))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    raw, ends = text_bytes(strings)
    return hash_ranges(raw, ends[:-1], ends[1:])
