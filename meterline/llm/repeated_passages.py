"""Long passages that stand in an earlier document too, found by doubling their length.

A passage counts as repeated if ``window`` consecutive words of it also occur in a document
with a smaller id. Comparing all windows of a corpus would move many times its size, so
they are searched level by level. Every window holds a run of a quarter of its length that
has the smallest hash; equal windows pick the same one. Only runs that occur in several
documents are extended to half a window, on either side; only those whose extension is
repeated as well lead to whole windows, which decide what is removed.

Documents with the same words are one text throughout, whose owner is the smallest id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.words import SPACED, covered, mix, slices, window_hashes, window_starts, words_of
from meterline.session import run_folder
from meterline.sources.tables import read_table

WINDOW = 50


def _text_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each text's words in their order."""
    return np.array([mix(np.cumsum(hashes[a:b], dtype=np.uint64)).sum(dtype=np.uint64) + np.uint64(b - a)
                     for a, b in zip(first, first[1:])], np.uint64).view(np.int64)


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _smallest_runs(runs: np.ndarray, reach: int) -> np.ndarray:
    """For each place the first smallest of the ``reach`` hashes from there on."""
    at, width = np.arange(len(runs)), 1

    def smaller(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(runs[b] < runs[a], b, a)

    while 2 * width <= reach:
        at, width = smaller(at[:-width], at[width:]), 2 * width
    rest = reach - width
    return smaller(at[:-rest], at[rest:]) if rest else at


class _Runs:
    """The windows of some texts and the run that stands for each of them."""

    def __init__(self, column: pa.Array, window: int):
        words = words_of(column, SPACED)
        self.hashes, self.first = words.hashes, words.first
        self.length = -(-window // 4)
        self.starts = window_starts(self.first, window)
        self.runs = window_hashes(self.hashes, self.length)
        self.picked = (_smallest_runs(self.runs, window - self.length + 1)[self.starts]
                       if len(self.starts) else self.starts)


def _scanned(window: int):
    """For every text its digest; for the seeds, see :func:`_seeds`."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"), SPACED)
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(_text_keys(words.hashes, words.first)),
                pa.array(words.counts().astype(np.int64)),
                pa.array([_digest((t or "").encode().split()) for t in texts])],
                ["doc_id", "key", "n_words", "whole_sha256"])
    return scan


def _seeds(window: int):
    """The runs that stand for windows: hash, the longer runs on both sides, text, place."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, "text"):
            own = _Runs(batch.column("text"), window)
            keys = _text_keys(own.hashes, own.first)
            fresh = np.array([k not in seen and not seen.add(k) for k in keys.tolist()], bool)
            if len(seen) > 1_000_000:
                seen.clear()
            at = np.unique(own.picked)
            text = np.searchsorted(own.first, at, "right") - 1
            at, text = at[fresh[text]], text[fresh[text]]
            longer, n = window_hashes(own.hashes, 2 * own.length), own.length

            def side(starts: np.ndarray) -> pa.Array:
                inside = (starts >= own.first[text]) & (starts + 2 * n <= own.first[text + 1])
                values = longer[np.where(inside, starts, 0)] if len(longer) else np.zeros(len(starts), np.uint64)
                return pa.array(values.view(np.int64), mask=~inside)

            yield pa.RecordBatch.from_arrays(
                [pa.array(own.runs[at].view(np.int64)), side(at - n), side(at), pa.array(keys[text]),
                 pa.array((at - own.first[text]).astype(np.int64))], ["run", "before", "after", "key", "place"])
    return scan


def _windows(window: int):
    """Hash and place of every window whose run is among the text's ``places``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            own = _Runs(batch.column("text"), window)
            fits = _text_keys(own.hashes, own.first) == batch.column("key").to_numpy()
            wanted = np.zeros(len(own.hashes) + 1, bool)
            for k in np.flatnonzero(fits):
                wanted[own.first[k] + batch.column("places")[k].values.to_numpy()] = True
            starts = own.starts[wanted[own.picked]]
            text = np.searchsorted(own.first, starts, "right") - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(window_hashes(own.hashes, window)[starts].view(np.int64)),
                pa.array(batch.column("key").to_numpy()[text]), pa.array(batch.column("owner").to_numpy()[text]),
                pa.array((starts - own.first[text]).astype(np.int64))], ["window", "key", "owner", "place"])
    return scan


def _cut(window: int):
    """Each text without the words of the windows at ``places``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text, key, places in zip(*(batch.column(c) for c in ("text", "key", "places"))):
                words, places = (text.as_py() or "").encode().split(), places.values.to_numpy()
                if key.as_py() != _text_keys(*(lambda w: (w.hashes, w.first))(words_of(pa.array([text.as_py()], pa.string()), SPACED)))[0]:
                    continue
                gone = covered(len(words), places, places + window)
                rows.append((key.as_py(), int(gone.sum()), b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode()))
            yield pa.RecordBatch.from_pydict(
                {"key": [r[0] for r in rows], "n_cut": [r[1] for r in rows], "kept": [r[2] for r in rows]},
                schema=pa.schema([("key", pa.int64()), ("n_cut", pa.int64()), ("kept", pa.string())]))
    return cut


def _repeated(rows: DataFrame, run: str) -> DataFrame:
    """The values of ``run`` that occur in more than one text."""
    return (rows.where(F.col(run).isNotNull()).groupBy(F.col(run).alias("repeated"))
            .agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high").select("repeated"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find the words of each document that an earlier document already has in a passage.

    ``docs`` has doc_id and text; words are what stands between white space. Returns a row
    for each row: doc_id, n_words, n_removed, ``whole_sha256`` (the text's words joined by
    one space) and ``kept``, what is left of a text that lost some of its words and null
    for one that lost none or all. All windows are judged on the texts as given. Null and
    empty texts have no words; a repeated doc_id doesn't count as earlier than itself.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeated-passages")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = stored(docs.mapInArrow(_scanned(window), "doc_id long, key long, n_words long, whole_sha256 string"), "texts")
    owners = texts.where(F.col("n_words") >= window).groupBy("key").agg(F.min("doc_id").alias("owner"))

    seeds = stored(docs.mapInArrow(_seeds(window), "run long, before long, after long, key long, place long"), "seeds")
    # Spark splits the rows of a very common run only in a join that no grouping feeds.
    common = stored(_repeated(seeds, "run"), "common")
    quarter = stored(seeds.join(common, F.col("run") == F.col("repeated"), "left_semi")
                     .select("before", "after", "key", "place"), "quarter")
    half = [quarter.join(_repeated(quarter, side), F.col(side) == F.col("repeated"), "left_semi").select("key", "place")
            for side in ("before", "after")]
    places = half[0].union(half[1]).groupBy("key").agg(F.collect_set("place").alias("places"))

    chosen = places.join(owners, "key")
    partly = stored(docs.join(chosen, F.col("doc_id") == F.col("owner")), "partly")
    whole = stored(partly.mapInArrow(_windows(window), "window long, key long, owner long, place long"), "windows")
    first = whole.groupBy("window").agg(F.min("owner").alias("earliest"), F.max("owner").alias("latest")).where(
        "earliest < latest").select("window", "earliest")
    gone = (whole.join(first, "window").where("earliest < owner")
            .groupBy("key").agg(F.collect_set("place").alias("places")))
    cut = partly.drop("places").join(gone, "key").mapInArrow(
        _cut(window), "key long, n_cut long, kept string").dropDuplicates(["key"])

    again = F.col("doc_id") > F.col("owner")
    return (texts.join(owners, "key", "left").join(cut, "key", "left").select(
        "doc_id", "n_words",
        F.when(again, F.col("n_words")).otherwise(F.coalesce("n_cut", F.lit(0))).alias("n_removed"),
        "whole_sha256", F.when(~again, F.col("kept")).alias("kept")))


def repeated_passage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Removed words of every document and a digest of what is left."""
    found = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    left = F.when(F.col("n_removed") == 0, F.col("whole_sha256")).otherwise(
        F.sha2(F.when(F.col("n_removed") == F.col("n_words"), "").otherwise(F.col("kept")).cast("binary"), 256))
    return found.select("doc_id", "n_words", "n_removed", left.alias("kept_sha256"))
