"""Byte-pair encoding with segment trees over the ranks of adjacent pairs.

Each piece of text has a tree whose leaves hold ``rank * leaves + position`` of the
pair that begins there, so the root is the leftmost pair of lowest rank. A merge
changes three leaves and their ancestors; encoding ends when no pair is left. The
distinct pieces of a batch are merged in step, as one forest held in arrays.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from scoreline.llm.textbatch import binary_runs, gather_runs, map_text, starts_of, sum_runs, texts_of
from scoreline.llm.tokenize import byte_chars, encode_pieces, marked, packed

NONE = np.int32(2**31 - 1)
IN_STEP = 64  # bytes; longer pieces are merged one at a time
ROWS = 1 << 15  # pieces merged together


class PairRanks:
    """Hash table from pairs of ids to the rank of their merge, for whole arrays."""

    def __init__(self, pairs: np.ndarray, bits: int = 19):
        self.mask = (1 << bits) - 1
        self.left, self.right = np.full(1 << bits, -2, np.int32), np.full(1 << bits, -2, np.int32)
        self.rank = np.full(1 << bits, NONE, np.int32)
        left_ids, right_ids = pairs[:, 0], pairs[:, 1]
        slot, todo = self._slot(left_ids, right_ids), np.arange(len(pairs))
        while len(todo):  # the first of those that want a free slot gets it, the others try the next
            free = np.flatnonzero(self.left[slot[todo]] == -2)
            _, one = np.unique(slot[todo[free]], return_index=True)
            put = todo[free[one]]
            self.left[slot[put]], self.right[slot[put]], self.rank[slot[put]] = left_ids[put], right_ids[put], put
            todo = np.setdiff1d(todo, put)
            slot[todo] = (slot[todo] + 1) & self.mask

    def _slot(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left.astype(np.uint32) * np.uint32(0x9E3779B1) ^ right.astype(np.uint32) * np.uint32(0x85EBCA77)
        return ((mixed ^ mixed >> np.uint32(15)) & np.uint32(self.mask)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        slot = self._slot(left, right)
        seen = self.left[slot]
        same = (seen == left) & (self.right[slot] == right)
        out = np.where(same, self.rank[slot], NONE)
        open_ = np.flatnonzero(~same & (seen != -2))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.mask
            at = slot[open_]
            same = (self.left[at] == left[open_]) & (self.right[at] == right[open_])
            out[open_[same]] = self.rank[at[same]]
            open_ = open_[~same & (self.left[at] != -2)]
        return out


class ByteBpe:
    """Encoder and decoder for a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        vocab = config["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in config["model"]["merges"]]
        self.cutter = Tokenizer.from_file(path).pre_tokenizer
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        chars = byte_chars()
        self.byte_ids = np.array([vocab[c] for c in chars], np.int32)
        pairs = np.array([(vocab[a], vocab[b]) for a, b in merges], np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.ranks = PairRanks(pairs)
        self.rank_of = {(a, b): r for r, (a, b) in enumerate(pairs.tolist())}
        self.byte_of = {c: b for b, c in enumerate(chars)}
        tokens = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            tokens[i] = self.raw(token)
        for token, i in self.special.items():
            tokens[i] = token.encode("utf-8")
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.token_starts = starts_of(self.token_sizes)

    def raw(self, chars: str) -> bytes:
        if all(c in self.byte_of for c in chars):
            return bytes(self.byte_of[c] for c in chars)
        return chars.encode("utf-8")

    def merge_forest(self, ids: np.ndarray) -> np.ndarray:
        """Merge every row of ``ids`` (-1 after the end of a row; a power of two
        wide). Places taken up by a merge become -1."""
        rows, width = ids.shape
        bits, line = width.bit_length() - 1, width + 1
        sym = np.full((rows, line), -1, np.int32)
        sym[:, :width] = ids
        after = np.tile(np.arange(1, line + 1, dtype=np.int32), (rows, 1)).ravel()
        before = np.tile(np.arange(-1, width, dtype=np.int32), (rows, 1)).ravel()
        tree = np.full((rows, 2 * width), NONE, np.int32)
        tree[:, width:] = self.keys(sym[:, :width].ravel(), sym[:, 1:].ravel(), np.tile(np.arange(width), rows), bits
                                    ).reshape(rows, width)
        half = width // 2
        while half:
            tree[:, half : 2 * half] = np.minimum(tree[:, 2 * half : 4 * half : 2], tree[:, 2 * half + 1 : 4 * half : 2])
            half //= 2
        sym, tree, live = sym.ravel(), tree.ravel(), np.arange(rows)
        while True:
            root = tree[live * 2 * width + 1]
            more = root != NONE
            live, root = live[more], root[more]
            if not len(live):
                return sym.reshape(rows, line)[:, :width]
            at, made = root & (width - 1), self.merged[root >> bits]
            row, top = live * line, live * 2 * width
            gone = after[row + at]
            follows, leads = after[row + gone], before[row + at]
            sym[row + at], sym[row + gone] = made, -1
            after[row + at], before[row + follows] = follows, at
            own = self.keys(made, sym[row + follows], at, bits)
            alone = leads < 0
            leads = np.where(alone, at, leads)
            tree[top + width + gone], tree[top + width + at] = NONE, own
            tree[top + width + leads] = np.where(alone, own, self.keys(sym[row + leads], made, leads, bits))
            nodes = [width + gone, width + at, width + leads]
            for _ in range(bits):
                for k in range(3):
                    nodes[k] = nodes[k] >> 1
                    child = top + 2 * nodes[k]
                    tree[top + nodes[k]] = np.minimum(tree[child], tree[child + 1])

    def keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, bits: int) -> np.ndarray:
        rank = self.ranks.find(left, right)
        return np.where(rank == NONE, NONE, (rank << bits) + at).astype(np.int32)

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for a single piece of any length."""
        size = len(ids)
        width = 1 << (size - 1).bit_length()
        none = width << 32

        def key(i: int, j: int) -> int:
            rank = self.rank_of.get((ids[i], ids[j])) if 0 <= i and j < size else None
            return none if rank is None else rank * width + i

        after, before = list(range(1, size + 1)), list(range(-1, size))
        tree = [none] * width + [key(i, i + 1) for i in range(size)] + [none] * (width - size)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != none:
            rank, at = divmod(tree[1], width)
            gone, leads = after[at], before[at]
            follows = after[gone]
            ids[at], ids[gone] = int(self.merged[rank]), -1
            after[at], before[follows] = follows, at
            for leaf, value in ((gone, none), (at, key(at, follows)), (leads, key(leads, at))):
                if leaf < 0:
                    continue
                node = width + leaf
                tree[node] = value
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [i for i in ids if i >= 0]

    def encode_distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces end to end, and how many each has."""
        _, ends, data = pieces.buffers()
        ends = np.frombuffer(ends, np.int32)[pieces.offset : pieces.offset + len(pieces) + 1].astype(np.int64)
        first = self.byte_ids[np.frombuffer(data, np.uint8)] if data else np.zeros(0, np.int32)
        sizes, counts, done = np.diff(ends), np.zeros(len(pieces), np.int64), []
        width, low = 4, -1
        while low < IN_STEP:
            group = np.flatnonzero((sizes > low) & (sizes <= width))
            for k in range(0, len(group), ROWS):
                rows = group[k : k + ROWS]
                place = ends[rows][:, None] + np.arange(width)
                inside = np.arange(width) < sizes[rows][:, None]
                merged = self.merge_forest(np.where(inside, first[np.where(inside, place, 0)], -1))
                kept = merged >= 0
                counts[rows] = kept.sum(1)
                done.append((rows, merged[kept]))
            low, width = width, width * 2
        for i in np.flatnonzero(sizes > IN_STEP):
            ids = self.merge_long(first[ends[i] : ends[i + 1]].tolist())
            counts[i] = len(ids)
            done.append((np.array([i]), np.array(ids, np.int32)))
        order = np.concatenate([rows for rows, _ in done]) if done else np.zeros(0, np.int64)
        starts = np.zeros(len(pieces), np.int64)
        starts[order] = starts_of(counts[order])
        flat = np.concatenate([ids for _, ids in done]) if done else np.zeros(0, np.int32)
        return gather_runs(flat, starts, counts, np.arange(len(pieces))).astype(np.uint32), counts

    def encode_whole(self, text: str) -> bytes:
        """Ids of a text that holds special tokens or characters of unknown class."""
        out: list[int] = []
        for part in re.split("(" + "|".join(map(re.escape, self.special)) + ")", text) if self.special else [text]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                for chars, _ in self.cutter.pre_tokenize_str(part):
                    out += self.merge_long(self.byte_ids[list(self.raw(chars))].tolist())
        return packed(out)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end and the number of ids of each text."""
        return encode_pieces(texts, True, marked(texts, list(self.special)), self.encode_distinct, self.encode_whole)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Texts of consecutive runs of ids; bytes that aren't UTF-8 become U+FFFD."""
        ends = np.concatenate([[0], np.cumsum(counts)])
        data = gather_runs(self.token_bytes, self.token_starts, self.token_sizes, ids)
        raw = binary_runs(data, sum_runs(self.token_sizes[ids], ends))
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([b.decode("utf-8", "replace") for b in raw.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per file and Python worker."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of every text: ``id_col``, ``token_ids`` (little-endian unsigned
    32-bit) and ``n_tokens``. Null and empty texts have no ids. Special tokens written
    in a text count as such. One row per input row, repeated ones included."""
    def step(part: pa.RecordBatch) -> list[pa.Array]:
        ids, counts = byte_bpe(tokenizer_path).encode(texts_of(part, text_col))
        return [binary_runs(ids, counts), pa.array(counts)]

    return map_text(docs, text_col, [id_col],
                    [T.StructField("token_ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())], step)


def decode_documents(encoded: DataFrame, tokenizer_path: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """The columns of ``encoded`` with the text of its ids; null ids give an empty text."""
    def step(part: pa.RecordBatch) -> list[pa.Array]:
        column = part.column(ids_col).fill_null(b"").cast(pa.binary())
        sizes = pc.binary_length(column).to_numpy().astype(np.int64) // 4
        _, ends, data = column.buffers()
        start = np.frombuffer(ends, np.int32)[column.offset]
        ids = np.frombuffer(data, np.uint32, int(sizes.sum()), int(start)) if data and sizes.sum() else np.zeros(0, np.uint32)
        return [byte_bpe(tokenizer_path).decode(ids, sizes)]

    return map_text(encoded, ids_col, encoded.columns, [T.StructField(text_col, T.StringType())], step)
