"""Documents whose 64-bit fingerprints differ in a few bits.

A fingerprint's bits follow the majority of its text's shingle hashes, so similar texts have
similar ones. The 64 bits form a ring of five segments. If two fingerprints differ in at most
four bits, then some segment begins a chain of all five along which the differences so far
never exceed their share: none in the first segment, one in the first two, and so on. Only
fingerprints equal in one segment therefore meet, and each further segment rules out most of
those before the whole is compared.

Equal fingerprints count once. Where many meet, a search over those not yet reached finds one
link for each instead of one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.components import components
from meterline.llm.words import slices
from meterline.session import run_folder
from meterline.sources.tables import read_table

SHINGLE = 4
SEED = 42
MOST_BITS = 4
# First bit of every segment, and the end of the last.
EDGES = (0, 13, 26, 39, 52, 64)
SEGMENTS = len(EDGES) - 1
# Fingerprints compared at once; more with an equal segment are split into such blocks.
BLOCK = 50_000


def fingerprint(text: str | None) -> int:
    """Each bit is 1 if it is set in over half of the hashes of the text's runs of four words
    (A-Z lowered, joined by spaces). Fewer words are one run; no words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, run = b" ".join(words), min(SHINGLE, len(words))
    ends = list(accumulate(len(word) + 1 for word in words))
    starts, n, counts = [0, *ends], len(words) - run + 1, np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        spans = zip(starts[i:min(i + (1 << 16), n)], ends[i + run - 1:])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        prints = np.array([fingerprint(text) for text in batch.column("text").to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])


def chain(segment: int) -> list[tuple[np.uint64, int]]:
    """(bits, most differences in them) of the chains that begin at ``segment``."""
    bits, steps = 0, []
    for length in range(1, SEGMENTS + 1):
        at = (segment + length - 1) % SEGMENTS
        bits |= (1 << EDGES[at + 1]) - (1 << EDGES[at])
        steps.append((np.uint64(bits), length * MOST_BITS // SEGMENTS))
    return steps


def near(one: np.uint64, prints: np.ndarray, steps: list[tuple[np.uint64, int]]) -> np.ndarray:
    """Places in ``prints`` of those whose differences from ``one`` stay within every step."""
    differ = prints ^ one
    places = np.flatnonzero(np.bitwise_count(differ & steps[0][0]) <= steps[0][1])
    for bits, most in steps[1:]:
        places = places[np.bitwise_count(differ[places] & bits) <= most]
    return places


def spanning_links(prints: np.ndarray, segment: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that hold together whatever near fingerprints hold together, at most one for
    each. ``prints`` are equal in ``segment``."""
    steps, found = chain(segment)[1:], []
    while len(prints) > 1:
        reached, prints = [prints[:1]], prints[1:]
        while reached and len(prints):
            ones = reached.pop()
            for one in ones:
                places = near(one, prints, steps)
                if len(places):
                    fresh = prints[places]
                    found.append((np.full(len(fresh), one), fresh))
                    reached.append(fresh)
                    prints = np.delete(prints, places)
    return found


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each bucket, from rows in the order of buckets."""
    def links(bucket: int, parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = spanning_links(np.concatenate(parts).view(np.uint64), bucket % SEGMENTS)
        if found:
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    last, parts = None, []
    for batch in batches:
        buckets, prints = (batch.column(c).to_numpy() for c in ("bucket", "print"))
        cuts = np.flatnonzero(np.diff(buckets)) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(buckets)]):
            if end > begin:
                if buckets[begin] != last and parts:
                    yield from links(last, parts)
                    parts = []
                last = int(buckets[begin])
                parts.append(prints[begin:end])
    if parts:
        yield from links(last, parts)


def similar_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) between different fingerprints (column print) at most four bits apart, enough
    of them to connect whatever is connected."""
    segments = F.array(*[
        F.struct(F.lit(i).alias("segment"),
                 F.shiftrightunsigned("print", EDGES[i]).bitwiseAND((1 << EDGES[i + 1] - EDGES[i]) - 1).alias("value"))
        for i in range(SEGMENTS)])
    rows = prints.select("print").distinct().select("print", F.inline(segments))
    # At most 5 * 2**13 rows, whatever the number of fingerprints.
    large = (rows.groupBy("segment", "value").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1"))
    rows = rows.join(F.broadcast(large), ["segment", "value"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.pmod(F.xxhash64("print"), F.col("blocks"))
    pair = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: (
        F.least(other, block) * F.col("blocks") + F.greatest(other, block))))
    return (rows.select("print", "segment", "value", pair.alias("pair"))
            .select(((F.col("pair") * (1 << 13) + F.col("value")) * SEGMENTS + F.col("segment")).alias("bucket"), "print")
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_linked, "a long, b long"))


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents with similar fingerprints among ``docs`` (doc_id, text).

    Returns one row per row of ``docs``: doc_id, print (the fingerprint as a signed number) and
    component_id, the smallest doc_id to which links between fingerprints at most four bits
    apart lead. Texts without words, null ones included, have fingerprint 0 and are linked like
    any other. Rows that repeat a doc_id are each judged by their own text; a null doc_id is
    never the smallest, unless its group has no other. Other columns are left out.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "fingerprints")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(_fingerprints, "doc_id long, print long").write.parquet(f"{folder}/prints"))
    prints = spark.read.parquet(f"{folder}/prints")
    similar_fingerprints(prints).write.parquet(f"{folder}/links")
    linked = components(spark.read.parquet(f"{folder}/links"))
    one = prints.groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    known = one.join(linked, one["print"] == linked["node"], "left").select(
        "print", "doc_id", F.coalesce("component", "print").alias("component"))
    least = known.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return prints.join(known.join(least, "component").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id")


def fingerprint_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal digits, and group of every stored document."""
    groups = fingerprint_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
