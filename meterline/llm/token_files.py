"""Token ids of a corpus as compact files in document order, and reading them back.

Texts are encoded with the tokenizers library, sorted by document and stored as segments of
about a million ids (see ``rans``). A row of the files holds one segment with the keys and
lengths of its documents, so readers can skip to a document and decode segments in
parallel. Files are written by Spark's Parquet writer: a task that is lost and run again
leaves no half-written or doubled segment.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterline.llm import rans
from meterline.llm.bpe import byte_letters, read_vocabulary
from meterline.llm.piece_table import PieceTable
from meterline.llm.words import add_columns
from meterline.operators.broadcast import broadcast_if_small
from meterline.session import run_folder
from meterline.sources.tables import read_table

SEGMENT = 1 << 20
END_ID = 2


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> PieceTable:
    """Kept between the tasks of a worker process, with the pieces it has met."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = [t["content"] for t in json.loads(vocabulary).get("added_tokens", [])]
    letters, ids = byte_letters(), tokenizer.get_vocab()
    tokens = [b""] * (max(ids.values()) + 1)
    byte_of = {c: b for b, c in enumerate(letters)}
    for token, i in ids.items():
        if token not in special:
            tokens[i] = bytes(byte_of[c] for c in token)
    return PieceTable(_merge_many(tokenizer, letters), tokens, special, _pack(vocabulary))


def _merge_many(tokenizer: Tokenizer, letters: list[str]) -> Callable[[list[str]], list[list[int]]]:
    """A function that gives the ids of each of many strings.

    Strings that are one word are merged in a single call. The byte FF stands between them: no text
    has it, so no token joins it to others. That call needs no search for words.
    """
    merges = Tokenizer(tokenizer.model)
    table, gap = dict(enumerate(letters)), tokenizer.token_to_id(letters[0xFF])
    alone = sum(letters[0xFF] in token for token in tokenizer.get_vocab()) == 1
    # Some vocabularies put a space before the first word.
    plain = alone and tokenizer.encode("a", add_special_tokens=False).tokens == ["a"]

    def encode(texts: list[str]) -> list[list[int]]:
        is_word = [plain and t[t[:1] == " ":].isalpha() for t in texts]
        words = [t for t, w in zip(texts, is_word) if w]
        found: list[list[int]] = []
        for k in range(0, len(words), 1000):
            joined = b"\xff".join(map(str.encode, words[k:k + 1000])).decode("latin-1").translate(table)
            ids = merges.encode_batch_fast([joined], add_special_tokens=False)[0].ids
            ends = [*np.flatnonzero(np.array(ids) == gap).tolist(), len(ids)]
            found += [ids[a + 1:b] for a, b in zip([-1, *ends], ends)]
        others = tokenizer.encode_batch_fast([t for t, w in zip(texts, is_word) if not w], add_special_tokens=False)
        of_words, of_others = iter(found), (e.ids for e in others)
        return [next(of_words if w else of_others) for w in is_word]

    return encode


def _pack(vocabulary: str) -> str:
    """Two bytes hold an id where the vocabulary is small enough, else four."""
    return "<u2" if Tokenizer.from_str(vocabulary).get_vocab_size() <= 1 << 16 else "<u4"


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID,
                      segment: int = SEGMENT) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text), each followed by ``end_id``.

    Documents are in ascending order of doc_id (null first); repeated ids stay together,
    in the order of their tokens. A null or empty text has only the end id. Segments end
    with a document, so one with more ids than ``segment`` makes a longer segment.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = _pack(vocabulary)

    def encode(column: pa.Array) -> list[pa.Array]:
        end = np.array([end_id], kind).tobytes()
        return [pa.array([ids + end for ids in _encoder(shared.value).column(column)], pa.binary())]

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, keys, packed, size = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pa.RecordBatch:
            width = np.dtype(kind).itemsize
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([size], pa.int64()),
                pa.array([keys], pa.list_(pa.int64())),
                pa.array([[len(x) // width for x in packed]], pa.list_(pa.int64())),
                pa.array([rans.encode(np.frombuffer(b"".join(packed), kind))], pa.binary())],
                ["part", "segment", "n_ids", "doc_ids", "lengths", "data"])

        for batch in batches:
            for key, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                keys.append(key)
                packed.append(ids)
                size += len(ids) // np.dtype(kind).itemsize
                if size >= segment:
                    yield row()
                    number, keys, packed, size = number + 1, [], [], 0
        if keys:
            yield row()

    # Texts are dealt out before they are encoded: finding the ranges reads the rows once more.
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    (add_columns(ordered, "ids binary", encode, ["doc_id"]).sortWithinPartitions("doc_id", "ids")
     .mapInArrow(segments, "part int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, data binary")
     .write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids before it), token_ids as packed
    unsigned 32-bit integers."""
    files = spark.read.parquet(folder)
    sizes = files.select("part", "segment", "n_ids")
    # Places of the files among each other: one row for each file, so a single window is enough.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    within = Window.partitionBy("part").orderBy("segment")
    starts = (sizes.withColumn("segment_start", F.sum("n_ids").over(within) - F.col("n_ids"))
              .join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("segment_start")).alias("first")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                part, number, keys, lengths, data = (batch.column(c)[k] for c in ("part", "segment", "doc_ids", "lengths", "data"))
                ids = rans.decode(data.as_py())
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                n = len(ends)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part.as_py()] * n, pa.int32()), pa.array([number.as_py()] * n, pa.int32()), keys.values,
                    pa.array(ends - lengths),
                    pa.array([ids[b - m:b].astype("<u4").tobytes() for b, m in zip(ends, lengths)], pa.binary())],
                    ["part", "segment", "doc_id", "offset", "token_ids"])

    docs = files.select("part", "segment", "doc_ids", "lengths", "data").mapInArrow(
        decode, "part int, segment int, doc_id long, offset long, token_ids binary")
    return docs.join(broadcast_if_small(starts, 1_000_000), ["part", "segment"]).select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "token_ids")


def token_file_report(spark: SparkSession, base_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Write the corpus' token files, read them back and describe each document's ids."""
    folder = run_folder(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), folder, read_vocabulary(vocabulary_file))
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
