"""Language of whole texts, by known words first and character n-grams for the rest.

The model holds log frequencies per language for words and for n-grams of one to five
characters' bytes. A known word is scored by its own frequencies. An unseen word is scored
by the longest of its n-grams that the model knows, and by shorter ones only where no
longer one is known. The language with the largest sum wins.

Counting and scoring run on the executors over Arrow batches. The model is fitted on a
bounded sample of labelled texts and keeps a bounded number of entries, so it is small
enough to send to every task; unseen words are what the n-grams are for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.words import BYTE_VALUES, LETTERS_FOLDED, add_columns, slices, window_hashes, words_of
from meterline.operators.topk import top_k_per_group
from meterline.sources.tables import read_table

UNKNOWN = "und"
LONGEST = 5
# However many languages there are, so many texts of each are used if it has them.
LEAST_TEXTS = 100


def _grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n`` consecutive bytes within the given words, and the word of each."""
    per_word = np.maximum(ends - starts - n + 1, 0)
    word = np.repeat(np.arange(len(starts)), per_word)
    first = np.cumsum(per_word) - per_word
    at = starts[word] + np.arange(len(word)) - first[word]
    return window_hashes(BYTE_VALUES[data], n)[at], word


class LanguageModel:
    """Log frequencies by language. ``tables[0]`` is for words, ``tables[n]`` for n-grams;
    each is (sorted hashes, scores with a row for each hash and a column per language)."""

    def __init__(self, languages: list[str], tables: list[tuple[np.ndarray, np.ndarray]]):
        self.languages, self.tables = languages, tables

    def _known(self, table: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, _ = self.tables[table]
        if not len(keys):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return keys[at] == hashes, at

    def score(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Sum of log frequencies of each text's words, by language; the number of words."""
        words = words_of(column, LETTERS_FOLDED)
        text = words.text_of_word()
        total = np.zeros((len(column), len(self.languages)))
        known, at = self._known(0, words.hashes)
        self._add(total, text[known], self.tables[0][1][at[known]])
        left = np.flatnonzero(~known)
        for n in range(LONGEST, 0, -1):
            if not len(left):
                break
            grams, word = _grams(words.data, words.starts[left], words.ends[left], n)
            known, at = self._known(n, grams)
            self._add(total, text[left[word[known]]], self.tables[n][1][at[known]])
            seen = np.zeros(len(left), bool)
            seen[word[known]] = True
            left = left[~seen]
        return total, words.counts()

    def _add(self, total: np.ndarray, text: np.ndarray, scores: np.ndarray) -> None:
        for k in range(total.shape[1]):
            total[:, k] += np.bincount(text, scores[:, k], len(total))


def _counted(languages: list[str]):
    """Counts of words and n-grams by language, as (kind, hash, language, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            labels = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            words = words_of(pc.utf8_lower(batch.column("text")), LETTERS_FOLDED)
            of_word = labels[words.text_of_word()]
            parts = [(0, words.hashes, of_word)]
            for n in range(1, LONGEST + 1):
                grams, word = _grams(words.data, words.starts, words.ends, n)
                parts.append((n, grams, of_word[word]))
            for kind, hashes, lang in parts:
                for k in np.unique(lang):
                    keys, counts = np.unique(hashes[lang == k], return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "kind": np.full(len(keys), kind, np.int32), "hash": keys.view(np.int64),
                        "lang": np.full(len(keys), k, np.int32), "n": counts})
    return count


def _even_share(sizes: list[int], most: int) -> float:
    """The limit per group at which groups of these sizes hold ``most`` members together."""
    for k, size in enumerate(sorted(sizes)):
        share = most / (len(sizes) - k)
        if size > share:
            return share
        most -= size
    return max(sizes)


def fit_languages(labelled: DataFrame, max_texts: int = 3000, max_entries: int = 60_000) -> LanguageModel:
    """Fit a model on ``labelled`` (text, lang), where null languages are left out.

    About ``max_texts`` different texts are used, each of them whole. They are shared out
    evenly: a rare language gives all its texts, a common one a part drawn by a hash of the
    text, but ``LEAST_TEXTS`` at least. Of the words and of each length of n-gram the
    ``max_entries`` most frequent are kept, where every language counts the same. These
    bounds keep the model's size independent of the corpus.
    """
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    per_lang = {r["lang"]: r for r in labelled.groupBy("lang").agg(
        F.approx_count_distinct(place).alias("texts"), F.min(place).alias("least")).collect()}
    languages = sorted(per_lang)
    if not languages:
        return LanguageModel([], [])
    share = max(LEAST_TEXTS, _even_share([r["texts"] for r in per_lang.values()], max_texts))
    # The text with the least hash is always drawn, so that no language is without one.
    limits = {k: max(r["least"], int(min(1.0, share / r["texts"]) * (1 << 40))) for k, r in per_lang.items()}
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    chosen = labelled.where(place <= F.element_at(limit, F.col("lang"))).distinct()
    counts = (chosen.mapInArrow(_counted(languages), "kind int, hash long, lang int, n long")
              .groupBy("kind", "hash").agg(*[
                  F.sum(F.when(F.col("lang") == k, F.col("n")).otherwise(0)).alias(f"n{k}")
                  for k in range(len(languages))])).persist()
    sums = {r["kind"]: r for r in counts.groupBy("kind").agg(*[
        F.sum(f"n{k}").alias(f"n{k}") for k in range(len(languages))]).collect()}
    part = lambda k: F.col(f"n{k}") / F.element_at(F.create_map(*[
        F.lit(x) for kind, r in sums.items() for x in (kind, float(max(r[f"n{k}"], 1)))]), F.col("kind"))
    weight: Column = sum((part(k) for k in range(len(languages))), F.lit(0.0)) if sums else F.lit(0.0)
    kept = top_k_per_group(counts, ["kind"], [weight.desc(), F.col("hash")], max_entries,
                           salt_col="hash", salt_buckets=32)
    rows, tables = kept.toPandas(), []
    counts.unpersist()
    for kind in range(LONGEST + 1):
        of_kind = rows[rows["kind"] == kind].sort_values("hash", key=lambda x: x.to_numpy().view(np.uint64))
        n = of_kind[[f"n{k}" for k in range(len(languages))]].to_numpy(float)
        tables.append((of_kind["hash"].to_numpy(np.int64).view(np.uint64),
                       np.log((n + 0.5) / (n.sum(axis=0) + 0.5 * len(n) + 1e-9))))
    return LanguageModel(languages, tables)


def detect_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the rows of ``docs`` (or to its columns ``keep``).

    ``score`` is the probability that the model gives the language for an average stretch
    of ten words. A text that is null or holds no letter is ``und`` with score 0, as is
    every text under a model without languages. Ties go to the first language by name.
    Rows are judged one by one, so repeated rows give equal rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def detect(column: pa.Array) -> list[pa.Array]:
        model, column = shared.value, column.fill_null("")
        lettered = pc.match_substring_regex(column, r"\p{L}").to_numpy(False)
        best, score = np.full(len(column), len(model.languages)), np.zeros(len(column))
        if model.languages:
            total, n_words = model.score(pc.utf8_lower(column))
            best = np.where(lettered, total.argmax(axis=1), best)
            gap = (total - total.max(axis=1, keepdims=True)) * (10 / np.maximum(n_words, 10))[:, None]
            score = np.where(lettered, 1 / np.exp(gap).sum(axis=1), 0.0)
        names = np.array([*model.languages, UNKNOWN], object)
        return [pa.array(names[best], pa.string()), pa.array(score)]

    return add_columns(docs, "lang_pred string, score double", detect, keep)


def held_out(key: str, parts: int, part: int) -> Column:
    """Rows kept from fitting: one part of a fixed split by the key's checksum."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, by a model fitted on two thirds of them."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_languages(docs.where(~held_out("doc_id", 3, 1)))
    return detect_languages(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")
