"""Toxic texts and the sentences that make them so, learned from labels of whole texts.

Labels say whether a text is toxic but not where. Each sentence gets a probability from its
words; a text is clean only if all its sentences are, so its score is their noisy-or. The
weights are fitted through that formula to the labels of texts, after which the sentence
probabilities locate what offends.

A word counts as itself and by its first letters, which catches inflected forms. The model
is fitted on a bounded sample of labelled texts and keeps the features that separate them
best; scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.languages import held_out
from meterline.llm.words import LETTERS_FOLDED, add_columns, slices, window_hashes, words_of
from meterline.session import run_folder
from meterline.sources.tables import read_table

STEMS = (4, 5, 6)
ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


class Sentences:
    """The features of some texts with the sentence and the text that each stands in."""

    def __init__(self, column: pa.Array):
        words = words_of(column, LETTERS_FOLDED)
        ends = np.flatnonzero(ENDS[words.data])
        text = words.text_of_word()
        # Sentences are numbered by their first words, so none is empty or spans two texts.
        part = np.searchsorted(ends, words.starts)
        new = np.ones(len(text), bool)
        new[1:] = (part[1:] != part[:-1]) | (text[1:] != text[:-1])
        sentence = np.cumsum(new) - 1
        features, owners = [words.hashes], [sentence]
        letters = LETTERS_FOLDED.values()[words.data]
        for n in STEMS:
            long = np.flatnonzero(words.ends - words.starts >= n)
            features.append(window_hashes(letters, n)[words.starts[long]] if len(long) else words.hashes[:0])
            owners.append(sentence[long])
        self.features, self.sentence = np.concatenate(features), np.concatenate(owners)
        self.text, self.words = text[new], words
        self.begins = words.starts[new]


class ToxicityModel:
    """Feature weights and a common offset."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, offset: float):
        self.features, self.weights, self.offset = features, weights, offset

    def place(self, features: np.ndarray) -> np.ndarray:
        """Number of each known feature; -1 for others."""
        if not len(self.features):
            return np.full(len(features), -1)
        at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
        return np.where(self.features[at] == features, at, -1)

    def sentence_scores(self, own: Sentences) -> np.ndarray:
        place = self.place(own.features)
        known = place >= 0
        total = np.bincount(own.sentence[known], self.weights[place[known]], len(own.text))
        return 1 / (1 + np.exp(-np.clip(total + self.offset, -30, 30)))


def noisy_or(scores: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Probability that at least one of a text's sentences is toxic."""
    return -np.expm1(np.bincount(text, np.log1p(-np.minimum(scores, 1 - 1e-12)), n))


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and in how many other texts each feature stands."""
    for batch in slices(batches, "text"):
        own = Sentences(batch.column("text"))
        toxic = batch.column("toxic").to_numpy()
        pairs = np.unique(np.stack([own.features, own.text[own.sentence].astype(np.uint64)], axis=1), axis=0)
        features, at = np.unique(pairs[:, 0], return_inverse=True)
        with_it = np.bincount(at, toxic[pairs[:, 1].astype(int)], len(features)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({
            "feature": features.view(np.int64), "toxic": with_it,
            "clean": np.bincount(at, minlength=len(features)) - with_it})


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = 10_000, max_features: int = 4_000,
                 rounds: int = 300) -> ToxicityModel:
    """Fit a model on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    About ``max_texts`` labelled texts are used, drawn evenly by a hash of the id, each of
    them whole, and the ``max_features`` features that tell them apart best.
    """
    spark = docs.sparkSession
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_texts / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    folder = run_folder(spark, "toxicity-sample")
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").write.parquet(folder)
    sample = spark.read.parquet(folder)
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not n.get(0) or not n.get(1):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -30.0 if n.get(0) or not n else 30.0)

    # How far the share of toxic texts with a feature is from that without it (chi-squared).
    rare = n[1] / (n[0] + n[1])
    both = F.col("toxic") + F.col("clean")
    strength = F.pow(F.col("toxic") - both * rare, F.lit(2.0)) / (both * rare * (1 - rare))
    best = (sample.mapInArrow(_feature_counts, "feature long, toxic long, clean long").groupBy("feature")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(both >= 3)
            .orderBy(strength.desc(), "feature").limit(max_features).select("feature").toPandas())
    model = ToxicityModel(np.sort(best["feature"].to_numpy(np.int64).view(np.uint64)), np.zeros(len(best)), -5.0)
    shared = spark.sparkContext.broadcast(model)

    def reduce(column: pa.Array) -> list[pa.Array]:
        own, model = Sentences(column), shared.value
        place = model.place(own.features)
        order = np.argsort(own.sentence, kind="stable")
        order = order[place[order] >= 0]
        first = np.searchsorted(own.text, np.arange(len(column) + 1))
        ends = np.searchsorted(own.sentence[order], first).astype(np.int32)
        lists = lambda x: pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32)))
        inside = own.sentence[order]
        return [lists(place[order]), lists(inside - first[own.text[inside]]), pa.array(np.diff(first).astype(np.int32))]

    rows = add_columns(sample, "features array<int>, sentences array<int>, n int", reduce, ["toxic"]).toArrow()
    return _fitted(model, rows, rounds)


def _fitted(model: ToxicityModel, rows: pa.Table, rounds: int) -> ToxicityModel:
    """Maximum likelihood by gradient steps (Adam) on all sampled texts at once."""
    toxic, count = rows["toxic"].to_numpy().astype(bool), rows["n"].to_numpy().astype(np.int64)
    base = np.cumsum(count) - count
    feature = np.concatenate([c.flatten().to_numpy() for c in rows["features"].chunks])
    sizes = pc.list_value_length(rows["features"]).to_numpy()
    sentence = np.concatenate([c.flatten().to_numpy() for c in rows["sentences"].chunks]) + np.repeat(base, sizes)
    text = np.repeat(np.arange(len(count)), count)
    weights = np.append(model.weights, model.offset)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        total = np.bincount(sentence, weights[feature], len(text)) + weights[-1]
        score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        whole = np.clip(noisy_or(score, text, len(count)), 1e-9, 1 - 1e-9)
        slope = np.where(toxic, -(1 - whole) / whole, 1.0)[text] * score
        gradient = np.append(np.bincount(feature, slope[sentence], len(weights) - 1), slope.sum()) / len(count)
        gradient[:-1] += 1e-5 * weights[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        weights = weights - 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(model.features, weights[:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None,
                   least: float = 0.3) -> DataFrame:
    """Add ``score`` and ``offending`` to the rows of ``docs`` (or to its columns ``keep``).

    ``offending`` holds the sentences whose own probability is at least ``least``, as
    (text, score), in their order. A text without words scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> list[pa.Array]:
        own = Sentences(column)
        scores = shared.value.sentence_scores(own)
        bad = np.flatnonzero(scores >= least)
        last = np.append(own.begins[1:], len(own.words.data))
        final = np.flatnonzero(np.append(own.text[1:] != own.text[:-1], True)) if len(own.text) else bad
        ends_of_text = own.words.ends[own.words.first[1:] - 1] if len(own.words.ends) else last[:0]
        last[final] = ends_of_text[own.text[final]]
        spans = pa.StructArray.from_arrays([
            pa.array([own.words.data[own.begins[k]:last[k]].tobytes().decode("utf-8", "replace").strip() for k in bad], pa.string()),
            pa.array(scores[bad])], ["text", "score"])
        owner = np.searchsorted(own.text[bad], np.arange(len(column) + 1)).astype(np.int32)
        return [pa.array(noisy_or(scores, own.text, len(column))), pa.ListArray.from_arrays(pa.array(owner), spans)]

    return add_columns(docs, "score double, offending array<struct<text:string,score:double>>", score, keep)


def toxicity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labels of three quarters."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(~held_out("doc_id", 4, 2))
    scored = score_toxicity(docs, fit_toxicity(docs, labels), keep=["doc_id"])
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "offending")
