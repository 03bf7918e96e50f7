"""Cut whole texts into the pieces that BPE merges within, with array arithmetic.

Both rules below tile a text: each piece ends where the next begins, so a batch of
texts becomes one string array of pieces that shares the texts' memory.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE, BLANK, LETTER, NUMBER, SIGN, UNASSIGNED = range(1, 7)
# Code points with the Unicode property White_Space, besides the space itself.
BLANKS = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def char_classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((UNASSIGNED if (c := unicodedata.category(chr(i))) == "Cn" else kinds.get(c[0], SIGN)
                         for i in range(0x110000)), np.uint8, 0x110000)
    table[BLANKS] = BLANK
    table[ord(" ")] = SPACE
    return table


def code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code points of the UTF-8 characters that begin at the positions ``at``."""
    lead = data[at].astype(np.int32)
    points = lead.copy()
    wide = np.flatnonzero(lead >= 0xC0)
    if len(wide):
        place, first = at[wide], lead[wide]
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        value = first & (0x7F >> size)
        for k in range(1, 4):
            more = size > k
            value[more] = value[more] << 6 | data[place[more] + k] & 0x3F
        points[wide] = value
    return points


class Pieces:
    """Pieces of all ``texts`` in order, the number of pieces of each text, and
    which texts hold unassigned characters (their pieces can't be relied on).

    With ``spaced``, a single space belongs to the piece after it and digits form
    runs (byte-level BPE); otherwise white space stands alone, each digit is a piece
    and contractions are found in either case (BPE with word ends).
    """

    def __init__(self, texts: pa.Array, spaced: bool):
        _, ends, buffer = texts.buffers()
        ends = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1]
        base = int(ends[0])
        data = np.frombuffer(buffer, np.uint8)[base : ends[-1]] if buffer and len(texts) else np.zeros(0, np.uint8)
        ends = ends - base
        at = np.flatnonzero((data & 0xC0) != 0x80)
        points = code_points(data, at)
        kind = char_classes()[points]
        begins = np.zeros(len(data) + 1, bool)
        begins[ends[:-1]] = True
        first = begins[at]
        group = np.where(kind == SPACE, BLANK, kind)
        start = first.copy()
        start[1:] |= group[1:] != group[:-1]
        if spaced:
            after = np.flatnonzero((group[1:] != BLANK) & (group[:-1] == BLANK) & ~first[1:]) + 1
            start[after - 1] = True
            start[after] = kind[after - 1] != SPACE
        else:
            start |= kind == NUMBER
        self._contract(points if spaced else np.where((points >= 65) & (points <= 90), points + 32, points), start, first)
        bounds = np.append(at[start], len(data)).astype(np.int32)
        self.pieces = pa.Array.from_buffers(pa.string(), len(bounds) - 1,
                                            [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        self.offsets = np.searchsorted(bounds[:-1], ends).astype(np.int64)
        odd = np.zeros(len(texts), bool)
        odd[np.searchsorted(ends, at[kind == UNASSIGNED], side="right") - 1] = True
        self.unsure = odd

    @staticmethod
    def _contract(points: np.ndarray, start: np.ndarray, first: np.ndarray) -> None:
        """'s 't 'm 'd 're 've 'll after a letter or digit are pieces of their own."""
        marks = np.flatnonzero((points == ord("'")) & start)
        padded = np.append(points, [0, 0])
        fresh = np.append(first, [True, True])
        one, two = padded[marks + 1], padded[marks + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & ~fresh[marks + 1]
        pair = np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])
        long = pair & ~fresh[marks + 1] & ~fresh[marks + 2]
        for found, size in ((marks[short], 1), (marks[long], 2)):
            start[found + 1] = False
            after = found + 1 + size
            start[after[after < len(start)]] = True
