"""Token ids of whole texts from a tokenizer file, piece by piece.

BPE merges only within the pieces that a text is cut into, so a batch's distinct
pieces are encoded once and their ids are spread over all texts.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreline.llm.segment import BLANKS, Pieces
from scoreline.llm.textbatch import gather_runs, starts_of, sum_runs

CACHE_PIECES = 200_000


def byte_chars() -> list[str]:
    """The printable character standing for each byte in byte-level vocabularies:
    printable bytes stand for themselves, the others follow from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in own else next(rest)) for b in range(256)]


def packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def joined(ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Packed ids laid end to end, and how many each has."""
    return np.frombuffer(b"".join(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids)) // 4


class PieceCache:
    """Ids of recent pieces. Two generations bound its size: a full one becomes the
    old one, and is dropped when the next is full."""

    def __init__(self, limit: int = CACHE_PIECES):
        self.limit, self.new, self.old = limit, {}, {}

    def find(self, pieces: list[str]) -> list[bytes | None]:
        new, old = self.new.get, self.old.get
        return [new(p) or old(p) for p in pieces]

    def add(self, pieces: list[str], ids: list[bytes]) -> None:
        if len(self.new) + len(pieces) > self.limit:
            self.old, self.new = self.new, {}
        self.new.update(zip(pieces[: self.limit], ids[: self.limit]))


def encode_pieces(texts: pa.Array, spaced: bool, whole: np.ndarray, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
                  encode_whole: Callable[[str], bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All ids end to end (unsigned 32-bit) and the number of ids of each text.

    ``encode`` gives the ids of distinct pieces end to end and the number of ids of
    each; ``encode_whole`` the packed ids of one text. Texts marked in ``whole``,
    and those with characters of unknown class, go to ``encode_whole`` uncut.
    """
    cut = Pieces(pc.if_else(pa.array(whole), "", texts) if whole.any() else texts, spaced)
    found = cut.pieces.dictionary_encode()
    flat, lengths = encode(found.dictionary)
    codes, offsets = found.indices.to_numpy(), cut.offsets
    rows = np.flatnonzero(whole | cut.unsure)
    if len(rows):
        counts = np.diff(offsets)
        keep = np.repeat(~cut.unsure, counts)
        counts[cut.unsure] = 0
        codes = np.insert(codes[keep], starts_of(counts)[rows], len(lengths) + np.arange(len(rows)))
        counts[rows] = 1
        offsets = np.concatenate([[0], np.cumsum(counts)])
        more, sizes = joined([encode_whole(texts[int(i)].as_py()) for i in rows])
        flat, lengths = np.concatenate([flat, more]), np.concatenate([lengths, sizes])
    return gather_runs(flat, starts_of(lengths), lengths, codes), sum_runs(lengths[codes], offsets)


class TextTokenizer:
    """Encodes texts exactly as the tokenizer of ``path`` does with
    ``add_special_tokens=False``. It knows the two kinds of BPE files in common use:
    byte-level without a normaliser, and lower-casing with word ends."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.special = [t["content"] for t in config["added_tokens"]]
        self.spaced = config["normalizer"] is None
        self.table = dict(enumerate(byte_chars()))
        self.blanks = {" ", *map(chr, BLANKS)}
        self.cache = PieceCache()

    def piece_ids(self, piece: str) -> bytes:
        if not self.spaced:
            if piece[0] in self.blanks:
                return b""
            piece = piece.lower() if piece.isascii() else "".join(map(str.lower, piece))
        chars = piece.encode("utf-8").decode("latin-1").translate(self.table)
        return packed([t.id for t in self.model.tokenize(chars)])

    def encode_distinct(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces = distinct.to_pylist()
        ids = self.cache.find(pieces)
        missing = [i for i, x in enumerate(ids) if x is None]
        for i in missing:
            ids[i] = self.piece_ids(pieces[i])
        self.cache.add([pieces[i] for i in missing], [ids[i] for i in missing])
        return joined(ids)

    def encode_whole(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end and the number of ids of each text."""
        whole = marked(texts, self.special)
        if not self.spaced:  # normalising may join or split characters
            whole |= marked(texts, ["İ"])
            whole |= np.fromiter((not unicodedata.is_normalized("NFC", t) for t in texts.to_pylist()), bool, len(texts))
        return encode_pieces(texts, self.spaced, whole, self.encode_distinct, self.encode_whole)


def marked(texts: pa.Array, marks: list[str]) -> np.ndarray:
    """Which texts hold any of ``marks``."""
    found = np.zeros(len(texts), bool)
    for mark in marks:
        found |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
    return found


@lru_cache(maxsize=4)
def text_tokenizer(path: str) -> TextTokenizer:
    """One tokenizer per file and Python worker."""
    return TextTokenizer(path)


def append_id(ids: np.ndarray, counts: np.ndarray, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Put the id ``last`` after each text's ids."""
    return np.insert(ids, np.cumsum(counts), last).astype(np.uint32, copy=False), counts + 1
