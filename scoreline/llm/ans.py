"""Static range asymmetric numeral system (rANS) for arrays of token ids.

A segment shares one frequency table among its blocks. A block deals its ids to
interleaved lanes; it stores every lane's final state, from which it is decoded
without the blocks before it, and a checksum of its ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import zstandard

SCALE_BITS = 20  # frequencies add up to 2**20
LOW = np.uint64(1 << 31)  # lane states lie in [2**31, 2**63)
LANES = 1024
BLOCK_IDS = 1 << 18
HEADER = struct.Struct("<4sIIII")  # magic, ids, blocks, packed table bytes, symbols
BLOCK = struct.Struct("<IIII")  # ids, lanes, words, checksum


def quantise(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 in proportion to ``counts``, with sum 2**SCALE_BITS."""
    if len(counts) > 1 << SCALE_BITS:
        raise ValueError(f"more than {1 << SCALE_BITS} distinct ids in a segment")
    spare = (1 << SCALE_BITS) - len(counts)
    freq = 1 + counts * spare // counts.sum()
    freq[np.argmax(counts)] += (1 << SCALE_BITS) - freq.sum()
    return freq


def encode_segment(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """Header, frequency table and blocks of ``ids``."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    symbols = np.flatnonzero(counts)
    freq = quantise(counts[symbols]) if len(symbols) else counts
    table = zstandard.compress(np.concatenate([np.diff(symbols, prepend=0), freq]).astype("<u4").tobytes())
    dense = np.zeros((2, len(counts)), np.uint64)
    dense[0, symbols], dense[1, symbols] = freq, np.cumsum(freq) - freq
    blocks = [encode_block(ids[k : k + block_ids], dense[0], dense[1]) for k in range(0, len(ids), block_ids)]
    return HEADER.pack(b"RANS", len(ids), len(blocks), len(table), len(symbols)) + table + b"".join(blocks)


def encode_block(ids: np.ndarray, freq: np.ndarray, start: np.ndarray) -> bytes:
    lanes = min(LANES, len(ids))
    steps = -(-len(ids) // lanes)
    grid = np.full(steps * lanes, ids[0], np.int64)  # the last row is filled up with an id that the table has
    grid[: len(ids)] = ids
    grid = grid.reshape(steps, lanes)
    state, words = np.full(lanes, LOW), []
    for row in grid[::-1]:
        f = freq[row]
        full = state >= f << np.uint64(63 - SCALE_BITS)
        words.append(state[full].astype("<u4"))
        state = np.where(full, state >> np.uint64(32), state)
        whole = state // f
        state = (whole << np.uint64(SCALE_BITS)) + (state - whole * f) + start[row]
    words = np.concatenate(words[::-1])
    check = zlib.crc32(ids.astype("<u4").tobytes())
    return BLOCK.pack(len(ids), lanes, len(words), check) + state.astype("<u8").tobytes() + words.tobytes()


def decode_segment(data: bytes) -> np.ndarray:
    """The ids of a segment; raises ValueError if it is damaged."""
    magic, total, blocks, table_bytes, n = HEADER.unpack_from(data)
    if magic != b"RANS":
        raise ValueError("not a token segment")
    at = HEADER.size + table_bytes
    table = np.frombuffer(zstandard.decompress(data[HEADER.size : at]), "<u4").astype(np.int64)
    symbols, freq = np.cumsum(table[:n]), table[n:]
    slots = np.repeat(np.arange(n, dtype=np.int32), freq)
    tables = symbols.astype(np.uint32), freq.astype(np.uint64), (np.cumsum(freq) - freq).astype(np.uint64), slots
    out = []
    for _ in range(blocks):
        ids, at = decode_block(data, at, *tables)
        out.append(ids)
    ids = np.concatenate(out) if out else np.zeros(0, np.uint32)
    if len(ids) != total:
        raise ValueError("token segment has the wrong length")
    return ids


def decode_block(data: bytes, at: int, symbols: np.ndarray, freq: np.ndarray, start: np.ndarray,
                 slots: np.ndarray) -> tuple[np.ndarray, int]:
    """Ids of the block at byte ``at``, and where it ends."""
    count, lanes, n_words, check = BLOCK.unpack_from(data, at)
    at += BLOCK.size
    state = np.frombuffer(data, "<u8", lanes, at).copy()
    words = np.frombuffer(data, "<u4", n_words, at + 8 * lanes).astype(np.uint64)
    steps, used, mask = -(-count // lanes), 0, np.uint64((1 << SCALE_BITS) - 1)
    out = np.empty((steps, lanes), np.int32)
    for row in out:
        slot = state & mask
        row[:] = found = slots[slot.astype(np.int64)]
        state = freq[found] * (state >> np.uint64(SCALE_BITS)) + slot - start[found]
        empty = np.flatnonzero(state < LOW)
        state[empty] = state[empty] << np.uint64(32) | words[used : used + len(empty)]
        used += len(empty)
    ids = symbols[out.ravel()[:count]]
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("token block fails its checksum")
    return ids, at + 8 * lanes + 4 * n_words
