"""Benchmark text in training documents, found with suffix arrays over the documents.

Benchmark items become the test text. Each task cuts its documents into shards and sorts a
shard's suffixes by their words. Every suffix of every item is then looked up by binary
search, which gives all places where its first words stand verbatim. Consecutive places
join into the longest verbatim match of an item.

Only suffixes that could match are sorted: those from which enough word pairs follow that
also occur in the benchmark. Documents stay where they are, so nothing is shuffled, and the
benchmark goes to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.words import ALNUM_FOLDED, add_columns, covered, words_of
from meterline.sources.tables import read_table

WINDOW = 13
BLOCK_CHARS = 20_000_000
FOUND = ("n_words long, hits array<struct<start:long,end:long>>, items array<string>, "
         "longest_match long")


class TestText:
    """The words of some benchmark items, ready for lookups."""

    def __init__(self, ids: list[str], texts: list[str], window: int):
        words = words_of(pa.array(texts, pa.string()), ALNUM_FOLDED)
        self.vocabulary, codes = np.unique(words.hashes, return_inverse=True)
        self.codes = codes.astype(np.int64) + 1
        self.window, self.ids = window, np.array(ids, object)
        item, size = words.text_of_word(), words.counts()
        joined = item[1:] == item[:-1] if len(item) else np.zeros(0, bool)
        self.pairs = np.unique(self.pair_codes(self.codes)[joined])
        # A lookup for each suffix that holds a whole window; a short item is one window.
        depth = np.minimum(size, window)
        place = np.arange(len(item)) - words.first[:-1][item]
        whole = np.flatnonzero(place + depth[item] <= size[item])
        self.item, self.place, self.depth = item[whole], place[whole], depth[item[whole]]
        self.shortest = int(self.depth.min()) if len(whole) else 0
        self.low, self.high = self.keys(self.codes, whole, self.depth)

    def pair_codes(self, codes: np.ndarray) -> np.ndarray:
        return codes[:-1] * (len(self.vocabulary) + 1) + codes[1:]

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Word codes from 1; 0 for words that the benchmark lacks."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def keys(self, codes: np.ndarray, starts: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first ``depth`` words from each start as sortable bytes: the smallest and the
        largest suffix that begin with them."""
        steps = np.arange(self.window)
        inside = steps < depth[:, None]
        table = codes[np.minimum(starts[:, None] + steps, len(codes) - 1)]
        as_bytes = lambda fill: np.ascontiguousarray(np.where(inside, table, fill).astype(">u4")).view(
            f"S{4 * self.window}").ravel()
        return as_bytes(0), as_bytes(2 ** 32 - 1)

    def matches(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in the shard, lookup) of every occurrence of every window."""
        none = np.zeros(0, np.int64)
        if not self.shortest or not len(hashes):
            return none, none
        codes = self.encode(hashes)
        follows = np.zeros(len(codes), bool)
        both = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
        if len(self.pairs):
            pairs = codes[both] * (len(self.vocabulary) + 1) + codes[both + 1]
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            follows[both] = self.pairs[at] == pairs
        follows[first[1:-1][first[1:-1] > 0] - 1] = False
        breaks = np.flatnonzero(~follows)
        reach = breaks[np.searchsorted(breaks, np.arange(len(codes)))] - np.arange(len(codes)) + 1
        suffixes = np.flatnonzero((reach >= self.shortest) & (codes > 0))
        if not len(suffixes):
            return none, none
        keys, _ = self.keys(codes, suffixes, np.minimum(reach[suffixes], self.window))
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        low = np.searchsorted(keys, self.low, "left")
        n = np.searchsorted(keys, self.high, "right") - low
        lookup = np.repeat(np.arange(len(low)), n)
        rank = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return suffixes[low[lookup] + rank], lookup

    def find(self, column: pa.Array) -> list[pa.Array]:
        """For each text: words, merged matched spans, ids of the items, longest match."""
        words = words_of(column, ALNUM_FOLDED)
        place, lookup = self.matches(words.hashes, words.first)
        end = place + self.depth[lookup]
        hit = covered(len(words.hashes), place, end)
        starts, ends = _runs(hit, words.first)
        text_of = lambda at: np.searchsorted(words.first, at, "right") - 1
        span_text, match_text = text_of(starts), text_of(place)
        base = words.first[span_text]
        spans = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], ["start", "end"])
        pairs = np.unique(match_text * len(self.ids) + self.item[lookup]) if len(place) else place
        owner = pairs // max(len(self.ids), 1)
        return [pa.array(words.counts().astype(np.int64)), _lists(spans, span_text, len(column)),
                _lists(pa.array(self.ids[pairs % max(len(self.ids), 1)], pa.string()), owner, len(column)),
                pa.array(self._longest(place, end, lookup, match_text, len(column)))]

    def _longest(self, place, end, lookup, text, n) -> np.ndarray:
        """Words of the longest verbatim match: windows that follow each other in both texts."""
        out = np.zeros(n, np.int64)
        if len(place):
            shift = place - self.place[lookup]
            order = np.lexsort((place, shift, self.item[lookup], text))
            place, end, text = place[order], end[order], text[order]
            same = (np.diff(place) == 1) & (np.diff(shift[order]) == 0) & (np.diff(self.item[lookup][order]) == 0) \
                & (np.diff(text) == 0)
            begins = np.flatnonzero(np.concatenate(([True], ~same)))
            last = np.concatenate((begins[1:], [len(place)])) - 1
            np.maximum.at(out, text[begins], end[last] - place[begins])
        return out


def _runs(hit: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of consecutive hits that don't cross from one text into the next."""
    change = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    cuts = first[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(hit))])
    cuts = cuts[hit[cuts] & hit[cuts - 1]] if len(cuts) else cuts
    return np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))


def _lists(values: pa.Array, owner: np.ndarray, n: int) -> pa.Array:
    """Lists for ``n`` rows from values in the order of their owners."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)), values)


def find_benchmark_text(docs: DataFrame, items: DataFrame, keep: list[str] | None = None,
                        window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add what each document shares with the benchmark ``items`` (item_id, text).

    New columns: ``n_words``; ``hits``, merged word spans covered by a window of ``window``
    item words that occurs in the text; ``items``, the ids of those items as text, sorted;
    ``longest_match`` in words. An item with fewer words is one window; null and empty
    texts have no words and match nothing. An item without an id counts for ``hits`` and
    ``longest_match``, but can't be listed in ``items``. ``keep`` names the columns that go along.

    Items go to the tasks in blocks of about ``block_chars`` characters; with more than one
    block the documents pass through one search after the other.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where(
        "text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    kept = docs.columns if keep is None else keep
    found = docs
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        test = docs.sparkSession.sparkContext.broadcast(
            TestText([r["item_id"] for r in rows], [r["text"] for r in rows], window))
        search = lambda column, test=test: test.value.find(column)
        if blocks == 1:
            found = add_columns(found, FOUND, search, kept)
        else:
            earlier = [] if block == 0 else ["_hits", "_items", "_longest"]
            found = add_columns(found, FOUND, search, list(dict.fromkeys([*kept, "text", *earlier])))
            found = found.withColumns({
                "_hits": F.concat("hits", "_hits") if block else F.col("hits"),
                "_items": F.concat("items", "_items") if block else F.col("items"),
                "_longest": F.greatest("longest_match", "_longest") if block else F.col("longest_match")})
    if blocks > 1:
        found = found.withColumns({"hits": _merged(F.array_sort("_hits")), "items": F.col("_items"),
                                   "longest_match": F.col("_longest")})
    names = [c for c in kept if c not in ("n_words", "hits", "items", "longest_match")]
    return found.select(*names, "n_words", "hits", F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items"),
                        "longest_match")


def _merged(spans):
    """Sorted spans with those that touch joined."""
    def step(done, span):
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (span["start"] <= last["end"]),
                      F.array_append(F.slice(done, F.lit(1), F.size(done) - 1), joined)
                      ).otherwise(F.array_append(done, span))
    return F.aggregate(spans, F.array().cast("array<struct<start:bigint,end:bigint>>"), step)


def contaminated(least_percent: int = 5):
    """Whether matched words make up at least ``least_percent`` of a document."""
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (n_hit > 0) & (100 * n_hit >= least_percent * F.col("n_words"))


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = find_benchmark_text(read_table(spark, base_dir, "documents"),
                                read_table(spark, base_dir, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"), "longest_match")
