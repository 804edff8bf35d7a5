"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, base_dir) and returns a DataFrame. ``run`` writes a stage's
result as Parquet before the next one reads it, so that a lost executor or a stopped job
never repeats more than one stage. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import bpe, decontamination, languages, near_duplicates, secrets
from meterline.session import run_folder
from meterline.sources.tables import read_table

# A text in which no language is at least this likely isn't prose of any of them.
LEAST_LANGUAGE_SCORE = 0.5


def _with_plain_names(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but doc_id and text under names that no operator uses, and
    the columns that bring the old names back. A column called ``score`` or ``secrets``
    thus comes through a stage unchanged."""
    plain = [c if c in ("doc_id", "text") else f"own_{k}" for k, c in enumerate(docs.columns)]
    return docs.toDF(*plain), [F.col(new).alias(old) for new, old in zip(plain, docs.columns)]


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the labelled languages."""
    rows, own = _with_plain_names(docs)
    judged = languages.detect_languages(rows, languages.fit_languages(docs))
    return judged.where((F.col("lang_pred") != languages.UNKNOWN)
                        & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(*own)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id. Rows that
    share an id are one document; a null id is never a duplicate."""
    rows, own = _with_plain_names(docs)
    groups = near_duplicates.near_duplicates(rows.select("doc_id", "text"))
    copies = groups.where("component_id != doc_id").select("doc_id").distinct()
    return rows.join(copies, "doc_id", "left_anti").select(*own)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    rows, own = _with_plain_names(docs)
    found = decontamination.find_benchmark_text(rows, read_table(spark, base_dir, "benchmark"))
    return found.where(~decontamination.contaminated()).select(*own)


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put a mask in place of every secret; all documents stay. ``n_chars``, the length of
    the text, follows it."""
    rows, own = _with_plain_names(docs)
    masked = secrets.mask_secrets(rows).select(*own)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, in place of its text and an earlier ``token_ids``."""
    vocabulary = bpe.read_vocabulary()
    rows, own = _with_plain_names(docs.drop("n_chars", "token_ids"))
    kept = {name: column for name, column in zip(rows.columns, own) if name != "text"}
    coded = bpe.encode_texts(rows, vocabulary, bpe.share_lexicon(docs, vocabulary), keep=list(kept))
    return coded.select(*kept.values(), "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents stored under ``base_dir``."""
    docs, folder = read_table(spark, base_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
