"""Compact storage of token ids: a static range asymmetric numeral system.

A segment holds one frequency table and many independent blocks that share it. Within a
block, neighbouring ids go to different coders ("lanes"), so that one numpy operation moves
every lane of every block by one id. Each block starts with a checkpoint, the state of its
lanes and the place of its data, and ends with a checksum; any block can therefore be
decoded by itself and in parallel with others.
"""

from __future__ import annotations

import zlib

import numpy as np

LANES, BLOCK = 128, 1 << 15
SCALE = 20
LOW = np.uint64(1 << 31)
WORD, MASK = np.uint64(32), np.uint64((1 << SCALE) - 1)
HEAD = 4


def _table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids in use and their frequencies, scaled to add up to 2**SCALE, none below 1."""
    symbols, counts = np.unique(ids, return_counts=True)
    room = (1 << SCALE) - len(symbols)
    scaled = 1 + counts * room // len(ids)
    scaled[counts.argmax()] += (1 << SCALE) - scaled.sum()
    return symbols.astype("<u4"), scaled.astype("<u4")


def _places(symbols: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The place of each id among the symbols; a table is faster than a search, where the ids are small."""
    if symbols[-1] >= 1 << 22:
        return np.searchsorted(symbols, ids)
    table = np.zeros(int(symbols[-1]) + 1, np.int32)
    table[symbols] = np.arange(len(symbols))
    return table[ids]


def encode(ids: np.ndarray) -> bytes:
    """One segment with all ``ids`` (unsigned, fewer than 2**SCALE different ones)."""
    if not len(ids):
        return np.zeros(HEAD, "<u4").tobytes()
    symbols, freq = _table(ids)
    blocks, steps = -(-len(ids) // BLOCK), BLOCK // LANES
    if blocks == 1:
        steps = -(-len(ids) // LANES)
    codes = np.zeros(blocks * steps * LANES, np.int64)
    codes[:len(ids)] = _places(symbols, ids)
    codes = codes.reshape(blocks, steps, LANES)
    f = freq.astype(np.uint64)
    start = np.cumsum(f) - f
    full = f << np.uint64(63 - SCALE)
    state = np.full((blocks, LANES), LOW)
    moved = np.zeros((blocks, steps, LANES), bool)
    words = np.zeros((blocks, steps, LANES), "<u4")
    for t in range(steps - 1, -1, -1):
        code = codes[:, t]
        out = state >= full[code]
        moved[:, t], words[:, t] = out, state & np.uint64(0xFFFFFFFF)
        state = np.where(out, state >> WORD, state)
        times, rest = np.divmod(state, f[code])
        state = (times << np.uint64(SCALE)) + rest + start[code]
    sums = [zlib.crc32(ids[b * BLOCK:(b + 1) * BLOCK].astype("<u4")) for b in range(blocks)]
    parts = [np.array([len(ids), len(symbols), blocks, steps]), symbols, freq,
             moved.sum(axis=(1, 2)), np.array(sums)]
    return b"".join([*[p.astype("<u4").tobytes() for p in parts], state.astype("<u8").tobytes(),
                     words[moved].tobytes()])


def decode(data: bytes, only: slice = slice(None)) -> np.ndarray:
    """The ids of a segment, or of the blocks ``only``. A damaged block is an error."""
    view, at = memoryview(data), 0

    def take(n: int, kind: str = "<u4") -> np.ndarray:
        nonlocal at
        part = np.frombuffer(view, kind, n, at)
        at += part.nbytes
        return part

    n, n_symbols, blocks, steps = map(int, take(HEAD))
    if not n:
        return np.zeros(0, np.uint32)
    symbols, freq, sizes, sums = take(n_symbols), take(n_symbols).astype(np.uint64), take(blocks), take(blocks)
    state = take(blocks * LANES, "<u8").reshape(blocks, LANES)[only]
    words = np.append(take(int(sizes.sum(dtype=np.int64))), np.uint32(0)).astype(np.uint64)
    chosen = np.arange(blocks)[only]
    place = (np.cumsum(sizes, dtype=np.int64) - sizes)[only]
    start = np.cumsum(freq) - freq
    code_of = np.repeat(np.arange(n_symbols), freq.astype(np.int64))
    out = np.empty((len(chosen), steps, LANES), np.uint32)
    for t in range(steps):
        slot = state & MASK
        code = code_of[slot]
        out[:, t] = symbols[code]
        state = freq[code] * (state >> np.uint64(SCALE)) + slot - start[code]
        short = state < LOW
        nth = np.cumsum(short, axis=1)
        word = words[np.where(short, place[:, None] + nth - 1, len(words) - 1)]
        state = np.where(short, (state << WORD) | word, state)
        place = place + nth[:, -1]
    ids = [block.ravel()[:min(BLOCK, n - b * BLOCK)] for b, block in zip(chosen, out)]
    for b, block in zip(chosen, ids):
        if zlib.crc32(np.ascontiguousarray(block, "<u4")) != sums[b]:
            raise ValueError(f"block {b} of a token segment is damaged")
    return np.concatenate(ids) if ids else np.zeros(0, np.uint32)
