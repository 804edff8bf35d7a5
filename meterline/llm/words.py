"""Words of whole texts as 64-bit hashes, computed for an Arrow column at a time.

Cutting millions of texts into Python strings costs more than any operator that follows.
These helpers read the UTF-8 bytes of an Arrow text column where they lie and return one
hash per word, with the byte span of every word, all as numpy arrays.

A hash is the polynomial sum of random byte values over an odd base, modulo 2**64, then
mixed. Prefix sums give the hash of any span from two entries, so a word and a window of
fifty words cost the same. Memory stays bounded: sums run over ``BLOCK`` entries at a
time, and only a word longer than that needs more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK = 1 << 19
BASE = 0x9E3779B97F4A7C15 | 3


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a key."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = {True: _powers(BASE, BLOCK + 1), False: _powers(pow(BASE, -1, 1 << 64), BLOCK + 1)}


def powers(n: int, up: bool) -> np.ndarray:
    """The first ``n`` powers of the base (``up``) or of its inverse."""
    if n > BLOCK + 1:
        return _powers(BASE if up else pow(BASE, -1, 1 << 64), n)
    return _POWERS[up][:n]


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values), True), out=sums[1:])
    return (sums[ends] - sums[starts]) * powers(len(values) + 1, False)[starts]


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    inside: np.ndarray
    fold: bool

    def values(self) -> np.ndarray:
        out = BYTE_VALUES.copy()
        if self.fold:
            out[65:91] = out[97:123]
        return out


def _all_but(separators) -> np.ndarray:
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return inside


# White space as in [\x20\x09-\x0D]; words are everything between.
WHITE = (0x20, *range(0x09, 0x0E))
SPACED = WordRule(_all_but(WHITE), fold=False)
SPACED_FOLDED = WordRule(_all_but(WHITE), fold=True)
# Digits, letters and everything beyond ASCII.
ALNUM_FOLDED = WordRule(
    _all_but([b for b in range(128) if not chr(b).isalnum()]), fold=True)
# Letters and everything beyond ASCII.
LETTERS_FOLDED = WordRule(
    _all_but([b for b in range(128) if not chr(b).isalpha()]), fold=True)


@dataclass(frozen=True)
class Words:
    """Words of consecutive texts. Text ``t`` has the words ``first[t]:first[t + 1]``;
    ``starts`` and ``ends`` are their places in ``data``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts in them; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of text; a longer text comes alone."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + max_bytes, "right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def words_of(column: pa.Array, rule: WordRule) -> Words:
    """Every word of every text of ``column``."""
    data, offsets = text_bytes(column)
    inside = rule.inside[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(byte_hashes(data, starts, ends, rule.values()), starts, ends, np.searchsorted(starts, offsets), data)


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Hash of each of the ascending spans of ``data`` that don't overlap."""
    hashes, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, "right")))
        low = starts[i]
        hashes[i:j] = span_sums(values[data[low:ends[j - 1]]], starts[i:j] - low, ends[i:j] - low)
        i = j
    return mix(hashes)


def window_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` entries from each place on; the last ``k - 1`` places have none."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, step = np.empty(n, np.uint64), max(BLOCK - k, k)
    for i in range(0, n, step):
        part = hashes[i:i + step + k - 1]
        at = np.arange(len(part) - k + 1)
        out[i:i + step] = span_sums(part, at, at + k)
    return mix(out + np.uint64(k))


def window_starts(first: np.ndarray, k: int) -> np.ndarray:
    """Places from which ``k`` words of the same text follow, ascending."""
    n = np.maximum(np.diff(first) - k + 1, 0)
    return np.repeat(first[:-1] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in any of the spans."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, ends, 1)
    return np.cumsum(change[:-1]) > 0


def add_columns(docs: DataFrame, fields: str, compute: Callable[[pa.Array], list[pa.Array]],
                keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add ``fields`` to the rows of ``docs``, computed from whole texts on the executors.

    ``compute`` gets a text column and returns one array for each field. ``keep`` names the
    columns that go along (all by default); a column named like a new field is replaced.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    rows = docs.select(*dict.fromkeys([*kept, text]))
    schema = StructType([*[rows.schema[c] for c in kept], *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], *compute(batch.column(text))], [*kept, *new.names])

    return rows.mapInArrow(run, schema)
