"""Byte-pair encoding and decoding of whole texts, exact for a byte-level vocabulary file.

The words that are frequent in the corpus are counted on the executors and compiled, with
their token ids, into an automaton (see ``lexicon``) that every task maps into memory. Words
outside it are merged pair by pair, by the vocabulary's own ranking. Decoding joins the
bytes of the ids. The lexicon only saves time: ids are the same with any or none.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.lexicon import Lexicon, build
from meterline.llm.pieces import PieceEncoder
from meterline.llm.words import add_columns, slices
from meterline.session import run_folder
from meterline.sources.tables import read_table

# Tokens before merging: contractions, then runs of letters, numbers or other characters
# with the space before them, then white space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Above every merge, and the part of a merge that holds the new id.
NEVER, LOW = 1 << 62, (1 << 32) - 1


@cache
def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabulary files:
    the byte's own where it is printable, else the next from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Tokens, merge ranks and special tokens of a vocabulary file's JSON text."""

    def __init__(self, text: str):
        file = json.loads(text)
        model = file["model"]
        self.ids: dict[str, int] = model["vocab"]
        # What two neighbouring ids become, with the rank of their merge above it, so that
        # the smallest value is the next merge. A pair is one number as well: both hash fast.
        self.joined: dict[int, int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.joined[self.ids[left] << 32 | self.ids[right]] = rank << 32 | self.ids[left + right]
        self.special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        letters = byte_letters()
        self.byte_ids = [self.ids[c] for c in letters]
        byte_of = {c: b for b, c in enumerate(letters)}
        tokens = [b""] * (max([*self.ids.values(), *self.special.values()]) + 1)
        for token, i in self.ids.items():
            tokens[i] = bytes(byte_of[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.tokens = Strings(tokens)
        self.numbers = Strings([b"%d," % i for i in range(len(tokens))])
        self.find = regex.compile(PATTERN).findall
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: the best-ranked neighbours are joined until none can be."""
        ids = [self.byte_ids[b] for b in word]
        if len(ids) > 64:
            return self._merge_long(ids)
        joined = self.joined.get
        options = [joined(a << 32 | b, NEVER) for a, b in zip(ids, ids[1:])]
        while options and (best := min(options)) < NEVER:
            i = options.index(best)
            ids[i] = new = best & LOW
            del ids[i + 1], options[i]
            if i:
                options[i - 1] = joined(ids[i - 1] << 32 | new, NEVER)
            if i < len(options):
                options[i] = joined(new << 32 | ids[i + 1], NEVER)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of pairs, for words where trying all pairs anew is slow."""
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        option = lambda i: self.joined.get(ids[i] << 32 | ids[after[i]], NEVER) if after[i] >= 0 else NEVER
        queue = [(best, i) for i in range(len(ids)) if (best := option(i)) < NEVER]
        heapq.heapify(queue)
        while queue:
            best, i = heapq.heappop(queue)
            if ids[i] >= 0 and option(i) == best:
                j = after[i]
                ids[i], ids[j], after[i] = best & LOW, -1, after[j]
                if after[i] >= 0:
                    before[after[i]] = i
                for k in (before[i], i):
                    if k >= 0 and (best := option(k)) < NEVER:
                        heapq.heappush(queue, (best, k))
        return [i for i in ids if i >= 0]

    def encode(self, text: str, lexicon: Lexicon | None = None) -> list[int]:
        """Ids of a text; its words are looked up in ``lexicon`` and else merged."""
        if self.find_special and self.find_special.search(text):
            return [i for part in self.find_special.split(text)
                    for i in ([self.special[part]] if part in self.special else self.encode(part, lexicon) if part else [])]
        out: list[int] = []
        for word in self.find(text):
            out += self.encode_word(word, lexicon)
        return out

    def encode_word(self, word: str, lexicon: Lexicon | None = None) -> list[int]:
        """Ids of a single word with the space before it."""
        data = word.encode()
        return (lexicon.get(data) if lexicon else None) or self.merge(data)


class Strings:
    """A list of byte strings that can be joined by number, many at a time."""

    def __init__(self, strings: list[bytes]):
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.sizes = np.array([len(s) for s in strings], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def join(self, ids: np.ndarray, step: int = 1 << 17) -> bytes:
        out = []
        for k in range(0, len(ids), step):
            part = ids[k:k + step]
            sizes = self.sizes[part]
            shift = self.starts[part] - (np.cumsum(sizes) - sizes)
            out.append(self.data[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes())
        return b"".join(out)

    def join_each(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The same for consecutive lists of ids that begin and end at ``ends``."""
        data = self.join(ids)
        places = np.concatenate(([0], np.cumsum(self.sizes[ids])))[ends].tolist()
        return [data[a:b] for a, b in zip(places, places[1:])]


@lru_cache(maxsize=1)
def _coder(vocabulary: str, lexicon: str | None) -> tuple[Vocabulary, PieceEncoder]:
    """Kept between the tasks of a worker process, with the pieces it has met."""
    own = Vocabulary(vocabulary)
    words = Lexicon(SparkFiles.get(lexicon)) if lexicon else None
    return own, PieceEncoder(lambda text: own.encode(text, words), lambda word: own.encode_word(word, words),
                             list(own.special), limit=400_000)


def read_vocabulary(path: str | None = None) -> str:
    """Text of a vocabulary file, by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def frequent_words(docs: DataFrame, most: int) -> list[str]:
    """The most frequent words of all texts, each with the space before it, ``most`` at the most.

    Every occurrence counts. Words that occur about equally often are taken together or not
    at all, and those that occur once never, so only the words taken reach the driver. A task
    hands its counts on in parts and never holds more than a bounded number of them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: Counter[str] = Counter()
        find = regex.compile(PATTERN).findall

        def settled() -> pa.RecordBatch:
            words: Counter[str] = Counter()
            for piece, n in pieces.items():
                for word in find(" " + piece):
                    words[word] += n
            pieces.clear()
            return pa.RecordBatch.from_pydict({"word": list(words), "n": list(words.values())},
                                              schema=pa.schema([("word", pa.string()), ("n", pa.int64())]))

        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                pieces.update(text.split(" ") if text else ())
            if len(pieces) > 300_000:
                yield settled()
        yield settled()

    folder = run_folder(docs.sparkSession, "word-counts")
    (docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
     .where("n > 1").write.parquet(folder))
    counts = docs.sparkSession.read.parquet(folder)
    # Counts in classes of three leading digits: a few thousand rows, however large the corpus.
    scale = F.pow(F.lit(10.0), F.greatest(F.length(F.col("n").cast("string")) - 3, F.lit(0))).cast("long")
    classes = counts.groupBy((F.floor(F.col("n") / scale) * scale).alias("least")).count().collect()
    least, taken = None, 0
    for row in sorted(classes, reverse=True):
        taken += row["count"]
        if taken > most:
            break
        least = row["least"]
    words = [] if least is None else counts.where(F.col("n") >= least).collect()
    return [r["word"] for r in sorted(words, key=lambda r: (-r["n"], r["word"]))]


def share_lexicon(docs: DataFrame, vocabulary: str, most: int = 100_000) -> str:
    """Compile the corpus' frequent words and hand the file to all executors; its name."""
    own, spark = Vocabulary(vocabulary), docs.sparkSession
    data = build({w.encode(): own.merge(w.encode()) for w in frequent_words(docs, most)})
    folder = run_folder(spark, "lexicon")
    name = f"{folder.rsplit('/', 1)[1]}.bin"
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    file = target.getFileSystem(conf).create(target)
    file.write(bytearray(data))
    file.close()
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def encode_texts(docs: DataFrame, vocabulary: str, lexicon: str | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` (array of int) to the rows of ``docs``; null texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(column: pa.Array) -> list[pa.Array]:
        ids, ends = _coder(shared.value, lexicon)[1].column(column)
        return [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))]

    return add_columns(docs, "token_ids array<int>", encode, keep)


def decode_ids(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``, to the rows of ``docs``; null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decode(ids):
        tokens = _coder(shared.value, None)[0].tokens
        return ids.map(lambda x: None if x is None else tokens.join(np.asarray(x, np.int64)).decode("utf-8", "replace"))

    return docs.withColumn("decoded", decode("token_ids"))


def encoding_report(spark: SparkSession, base_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document."""
    docs = read_table(spark, base_dir, "documents")
    vocabulary = read_vocabulary(vocabulary_file)
    lexicon = share_lexicon(docs, vocabulary)
    shared = spark.sparkContext.broadcast(vocabulary)
    digest = lambda data: hashlib.sha256(data).hexdigest()

    def both_ways(column: pa.Array) -> list[pa.Array]:
        own, encoder = _coder(shared.value, lexicon)
        ids, ends = encoder.column(column)
        numbers, texts = own.numbers.join_each(ids, ends), own.tokens.join_each(ids, ends)
        return [pa.array(np.diff(ends).astype(np.int64)), pa.array([digest(x[:-1]) for x in numbers], pa.string()),
                pa.array([digest(x.decode("utf-8", "replace").encode()) for x in texts], pa.string())]

    return add_columns(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", both_ways, ["doc_id"])
