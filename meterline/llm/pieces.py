"""Token ids of whole texts, put together from the ids of their space-separated pieces.

Byte-level tokenizers never merge across a space that stands between two other characters.
A text can therefore be cut there, and each different piece needs encoding only once. The
ids of pieces are remembered up to a limit; rarer pieces are encoded each time.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa

# A space next to other white space on its left, with white space or nothing on its right:
# there the run of white space is one token and the text can't be cut.
UNCUTTABLE = re.compile(r"\s (?:\s|\Z)")


class PieceEncoder:
    """Encodes texts with ``encode``, which gives the ids of any string by itself.

    ``special`` strings have ids of their own and may stand anywhere, so texts with one,
    and those that can't be cut at every space, go to ``encode`` whole. ``encode_word`` gives
    the ids of a space and letters after it, which is one word to the tokenizer.
    """

    def __init__(self, encode: Callable[[str], list[int]], encode_word: Callable[[str], list[int]],
                 special: list[str], limit: int = 700_000):
        self.encode, self.special = encode, special
        self.pieces = _Pieces(encode, encode_word, limit)

    def packed(self, text: str) -> bytes:
        """The ids as consecutive unsigned 32-bit integers."""
        if any(s in text for s in self.special) or UNCUTTABLE.search(text):
            return array("I", self.encode(text)).tobytes()
        first, *rest = text.split(" ")
        start = array("I", self.encode(first)).tobytes() if first else b""
        return start + b"".join(map(self.pieces.__getitem__, rest))

    def column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text starts; null is empty."""
        packed = [self.packed(t) if t else b"" for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, packed)]) // 4
        return np.frombuffer(b"".join(packed), np.uint32), ends


class _Pieces(dict):
    def __init__(self, encode: Callable[[str], list[int]], encode_word: Callable[[str], list[int]], limit: int):
        super().__init__()
        self.encode, self.encode_word, self.limit = encode, encode_word, limit

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha():
            ids = array("I", self.encode_word(" " + piece)).tobytes()
        elif len(piece) > 1 and piece[-1] in ".,;" and piece[-2].isalpha():
            # Punctuation after a letter starts a token of its own.
            ids = self[piece[:-1]] + array("I", self.encode(piece[-1])).tobytes()
        else:
            ids = array("I", self.encode(" " + piece)).tobytes()
        if len(self) < self.limit:
            self[piece] = ids
        return ids
