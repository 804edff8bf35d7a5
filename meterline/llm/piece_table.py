"""Token ids of whole text columns, put together from the ids of short pieces.

Texts are cut only where a byte-level tokenizer always starts a new token, so the ids of a
text are those of its pieces. The pieces are found and looked up for many texts at once, as
64-bit hashes in a table of fixed size; only pieces that the table lacks are encoded. Since
hashes can coincide, the ids are turned back into bytes and compared with the texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterline.llm.bpe import Strings
from meterline.llm.words import WHITE, byte_hashes, slices, text_bytes

_CODES = np.arange(256)
_WHITE = np.isin(_CODES, WHITE)
_BREAK = _WHITE & (_CODES != 0x20)
_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_MARK = (_CODES > 0x20) & (_CODES < 0x7F) & ~_ALNUM
# First bytes of characters that can't be white space. Beyond ASCII all white space starts with C2, E1, E2 or E3.
_SOLID = _ALNUM | _MARK | (_CODES > 0xC2) & ~np.isin(_CODES, [0xE1, 0xE2, 0xE3])


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of consecutive texts start in their bytes; a text starts at each offset."""
    cut = np.zeros(len(data), bool)
    solid, white, alnum, mark = _SOLID[data], _WHITE[data], _ALNUM[data], _MARK[data]
    followed = np.append(solid[1:], False)
    followed[offsets[1:][offsets[1:] > 0] - 1] = False
    # The last white space before a character belongs to it or stands alone; a run of them is one token without it.
    cut[1:] = white[1:] & (solid[:-1] | followed[1:])
    cut[1:] |= solid[1:] & _BREAK[data[:-1]]
    cut[1:] |= mark[1:] & alnum[:-1]
    # An apostrophe can belong to the letters after it.
    cut[1:] |= alnum[1:] & mark[:-1] & (data[:-1] != ord("'"))
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


def _spread(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start:start + size]`` of every span, one after the other."""
    return values[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


class PieceTable:
    """Encodes text columns with ``encode``, which gives the ids of each of a list of strings.

    ``tokens`` are the bytes of every id, and ``kind`` is the type that ids are stored in.
    ``special`` strings have ids of their own and may stand anywhere, so texts with one are
    encoded whole. A new piece takes the place of another with the same last bits of its hash.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes], special: list[str],
                 kind: str, bits: int = 21, longest: int = 8):
        self.encode, self.special, self.kind = encode, special, kind
        self.tokens = Strings(tokens)
        self.last = np.uint64((1 << bits) - 1)
        self.hashes = np.zeros(1 << bits, np.uint64)
        self.sizes = np.zeros(1 << bits, np.uint8)
        self.ids = np.zeros((1 << bits, longest), kind)

    def column(self, texts: pa.Array) -> list[bytes]:
        """The packed ids of each text; null is empty."""
        # Small parts stay in the processor's cache.
        parts = slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", 1 << 19)
        return [ids for part in parts for ids in self._part(part.column("text"))]

    def _part(self, texts: pa.Array) -> list[bytes]:
        whole = np.zeros(len(texts), bool)
        for s in self.special:
            whole |= pc.match_substring(texts, s).fill_null(False).to_numpy(zero_copy_only=False)
        data, offsets = text_bytes(pc.if_else(pa.array(whole), "", texts) if whole.any() else texts)
        packed = self._joined(data, offsets)
        if packed is None:
            whole[:], packed = True, [b""] * len(texts)
        at = np.flatnonzero(whole)
        for k, ids in zip(at, self.encode([t or "" for t in texts.take(pa.array(at)).to_pylist()]) if len(at) else ()):
            packed[k] = np.array(ids, self.kind).tobytes()
        return packed

    def _joined(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes] | None:
        """Packed ids of all texts from their pieces, or None if different pieces have the same hash."""
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        hashes = byte_hashes(data, starts, ends)
        places = (hashes & self.last).astype(np.int64)
        known = (self.hashes[places] == hashes) & (self.sizes[places] > 0)
        sizes = self.sizes[places].astype(np.int64)
        rows = self.ids[places[known]]
        new = np.flatnonzero(~known)
        _, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
        learnt, learnt_sizes = self._learn(data, starts[new[first]], ends[new[first]], hashes[new[first]])
        sizes[new] = learnt_sizes[which]
        ids, from_table = np.empty(sizes.sum(), self.kind), np.repeat(known, sizes)
        ids[from_table] = rows[np.arange(rows.shape[1]) < sizes[known][:, None]]
        ids[~from_table] = _spread(learnt, (np.cumsum(learnt_sizes) - learnt_sizes)[which], sizes[new])
        id_ends = np.concatenate(([0], np.cumsum(sizes)))
        byte_ends = np.concatenate(([0], np.cumsum(self.tokens.sizes[ids])))[id_ends[1:]]
        if not np.array_equal(byte_ends, ends) or self.tokens.join(ids) != data.tobytes():
            return None
        of_text = id_ends[np.searchsorted(starts, offsets)].tolist()
        return [ids[a:b].tobytes() for a, b in zip(of_text, of_text[1:])]

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode new pieces and remember those with few ids: all ids one after the other, and how many each has."""
        text = data.tobytes()
        found = self.encode([text[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]) if len(starts) else []
        sizes = np.array([len(x) for x in found], np.int64)
        ids = np.array([i for x in found for i in x], self.kind)
        short = np.flatnonzero((sizes > 0) & (sizes <= self.ids.shape[1]))
        # One piece for each place, so that hash, size and ids belong together.
        places, kept = np.unique((hashes[short] & self.last).astype(np.int64), return_index=True)
        kept = short[kept]
        rows = np.zeros((len(kept), self.ids.shape[1]), self.kind)
        rows[np.arange(rows.shape[1]) < sizes[kept][:, None]] = _spread(ids, (np.cumsum(sizes) - sizes)[kept], sizes[kept])
        self.hashes[places], self.sizes[places], self.ids[places] = hashes[kept], sizes[kept], rows
        return ids, sizes
