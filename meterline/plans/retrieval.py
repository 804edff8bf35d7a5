"""Retrieval of guide pages (or documents) for questions, and prompt assembly.

Texts are compared as term-count vectors: tokens are lower-cased maximal runs of
letters and digits, and a text's vector counts each distinct token. The score of a
page for a question is the cosine of their vectors.

Scoring is a sparse matrix product. The texts of the index are packed into blocks, each an
inverted index of its own: for every term the texts that hold it, and how often. Questions
are packed in the same way, and every block of questions meets every block of texts. The
products are summed inside the task, which passes on only the best k texts of each question,
so what is moved grows with the index and the number of questions, not with the number of
pairs that share a term.

The index is laid out by page: texts are hash-partitioned by id once, and counting,
norms and packing all reuse that partitioning. The questions' blocks are broadcast when their
term table is small enough (checked by counting it). Beyond that size the blocks of both
sides are paired without a broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from pyspark.sql.pandas.types import to_arrow_schema

from meterline.functions.tokens import tokens
from meterline.operators.broadcast import broadcast_if_small
from meterline.operators.topk import top_k_per_group
from meterline.session import run_folder
from meterline.sources.tables import read_table

TOP_K = 3
# Question-term rows up to this count are broadcast to the tasks holding the index.
MAX_BROADCAST_QUERY_TERMS = 1_000_000
# Texts whose terms one task counts.
COUNTED_TEXTS = 4096
# Most texts, and about as many term counts, of one block.
BLOCK_TEXTS, BLOCK_TERMS = 4096, 1_000_000


def term_counts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, term, tf, norm): one row per text and distinct token, with the token's
    count and the Euclidean norm of the text's count vector. Texts that are NULL or
    have no token give no rows. Texts are partitioned by id first, so counting needs
    no further shuffle and the norm is a window over one text's distinct tokens (as
    many rows as the text has words at most), evaluated where the counts already are;
    each text is tokenised once. A task counts about ``COUNTED_TEXTS`` texts, however many
    there are, as their terms take far more memory than the texts."""
    parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / COUNTED_TEXTS))
    local = df.select(id_col, text_col).repartition(parts, id_col)
    exploded = local.select(F.col(id_col), F.explode(tokens(F.col(text_col))).alias("term"))
    tf = exploded.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))
    norm = F.sqrt(F.sum(F.col("tf") * F.col("tf")).over(Window.partitionBy(id_col)))
    return tf.withColumn("norm", norm)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts (id, norm, terms), each with its texts in the order of their ids, and for
    each of its terms the numbers of the texts that hold it and the counts there."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("terms")).to_numpy()
        block = np.maximum(np.arange(len(sizes)) // BLOCK_TEXTS, (np.cumsum(sizes) - sizes) // BLOCK_TERMS)
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
        for first, end in zip(cuts, cuts[1:]):
            part = batch.slice(first, end - first)
            part = part.take(pc.sort_indices(part.column("id"), null_placement="at_start"))
            entries = part.column("terms").flatten()
            words = entries.field("term").dictionary_encode()
            term = words.indices.to_numpy()
            order = np.argsort(term, kind="stable")
            text = np.repeat(np.arange(len(part), dtype=np.int32), pc.list_value_length(part.column("terms")).to_numpy())
            columns = {"ids": part.column("id"), "norms": part.column("norm"), "terms": words.dictionary,
                       "ends": pa.array(np.cumsum(np.bincount(term, minlength=len(words.dictionary)))),
                       "texts": pa.array(text[order]), "counts": pa.array(entries.field("tf").to_numpy()[order])}
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in columns.values()], list(columns))


def _blocks(counts: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """A term-count table packed into blocks, with ``prefix`` before the names of the columns."""
    kind = counts.schema[id_col].dataType.simpleString()
    texts = counts.groupBy(F.col(id_col).alias("id")).agg(
        F.first("norm").alias("norm"), F.collect_list(F.struct("term", F.col("tf").cast("long").alias("tf"))).alias("terms"))
    packed = texts.mapInArrow(_packed, f"ids array<{kind}>, norms array<double>, terms array<string>, "
                                       "ends array<long>, texts array<int>, counts array<long>")
    return packed.select(*(F.col(name).alias(prefix + name) for name in packed.columns))


def _best_of_blocks(k: int, schema: pa.Schema):
    """The ``k`` best texts of a block for every question of another, from rows with both."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                cell = {name: batch.column(name)[row].values for name in batch.schema.names}
                flat = {name: x.to_numpy() for name, x in cell.items() if name[2:] in ("norms", "ends", "texts", "counts")}
                # The questions' terms that the block has, question by question.
                place = pc.index_in(cell["q_terms"], value_set=cell["d_terms"]).fill_null(-1).to_numpy()
                place = np.repeat(place, np.diff(flat["q_ends"], prepend=0))
                held = np.flatnonzero(place >= 0)
                held = held[np.argsort(flat["q_texts"][held], kind="stable")]
                starts = np.concatenate(([0], flat["d_ends"]))
                texts, counts = flat["d_texts"], flat["d_counts"].astype(np.float64)
                asked, firsts = np.unique(flat["q_texts"][held], return_index=True)
                begin, end = starts[place[held]].tolist(), starts[place[held] + 1].tolist()
                times = flat["q_counts"][held].tolist()
                found = []
                for question, first, last in zip(asked.tolist(), firsts.tolist(), [*firsts[1:].tolist(), len(held)]):
                    score = np.zeros(len(flat["d_norms"]))
                    for i in range(first, last):
                        score[texts[begin[i]:end[i]]] += times[i] * counts[begin[i]:end[i]]
                    score /= flat["q_norms"][question] * flat["d_norms"]
                    for _ in range(min(k, len(score))):
                        # Of equal scores the first is taken, which has the smallest id.
                        top = int(score.argmax())
                        if score[top] <= 0:
                            break
                        found.append((question, top, score[top]))
                        score[top] = 0
                question, text, score = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [cell["q_ids"].take(pa.array(question, pa.int64())), cell["d_ids"].take(pa.array(text, pa.int64())),
                     pa.array(score, pa.float64())], schema=schema)
    return best


def cosine_top_k(queries: DataFrame, query_id: str, index: DataFrame, doc_id: str,
                 k: int = TOP_K) -> DataFrame:
    """(query_id, rank, doc_id, score): the ``k`` best documents per query by cosine of
    term counts, ties to the smaller document id; zero scores never appear.

    ``queries`` and ``index`` are term-count tables as made by :func:`term_counts`.
    """
    spark = queries.sparkSession
    asked = queries.count()
    known = index.join(broadcast_if_small(queries.select("term").distinct(), MAX_BROADCAST_QUERY_TERMS), "term", "left_semi")
    # Blocks are few and take long, so they are dealt by number, not by size.
    texts = _blocks(known, doc_id, "d_").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    questions = _blocks(queries, query_id, "q_").repartition(math.ceil(max(asked, 1) / MAX_BROADCAST_QUERY_TERMS))
    if asked <= MAX_BROADCAST_QUERY_TERMS:
        questions = F.broadcast(questions)
    schema = T.StructType([T.StructField(query_id, queries.schema[query_id].dataType),
                           T.StructField(doc_id, index.schema[doc_id].dataType), T.StructField("score", T.DoubleType())])
    scored = texts.crossJoin(questions).mapInArrow(_best_of_blocks(k, to_arrow_schema(schema)), schema)
    top = top_k_per_group(scored, [query_id], [F.desc("score"), F.asc(doc_id)], k)
    return top.select(query_id, F.col("rank").cast("int").alias("rank"), doc_id, "score")


# ---------------------------------------------------------------- guide pages and prompts


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "guide_pages")


def _prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "chat_prompts")


def build_page_index(pages: DataFrame) -> DataFrame:
    """The retrieval index of guide pages: (doc_id, term, tf, norm)."""
    return term_counts(pages, "doc_id", "body")


def document_index_rebuild(spark: SparkSession, base_dir: str, index_path: str | None = None) -> DataFrame:
    """Replace the stored retrieval index at ``index_path`` with the term counts of
    every guide page (an overwrite removes the old index before the new one is
    written) and return the stored index."""
    index_path = index_path or f"{run_folder(spark, 'page-index')}/page_index"
    index = build_page_index(_pages(spark, base_dir))
    index.write.mode("overwrite").parquet(index_path)
    return spark.read.schema(index.schema).parquet(index_path)


def page_index(spark: SparkSession, base_dir: str, index_path: str | None = None) -> DataFrame:
    """The index stored at ``index_path`` by :func:`document_index_rebuild`, or without a path
    one built from the guide pages as they are now."""
    return spark.read.parquet(index_path) if index_path else build_page_index(_pages(spark, base_dir))


def retrieve_for_prompts(prompts: DataFrame, index: DataFrame, k: int = TOP_K) -> DataFrame:
    """(prompt_id, rank, doc_id, score) for every prompt with a token in its question."""
    questions = term_counts(prompts, "prompt_id", "question")
    return cosine_top_k(questions, "prompt_id", index, "doc_id", k)


def retrieve_top_k(spark: SparkSession, base_dir: str, k: int = TOP_K,
                   index_path: str | None = None) -> DataFrame:
    """For each chat prompt, the ``k`` guide pages closest to its question, found in the
    stored index if a path is given."""
    return retrieve_for_prompts(_prompts(spark, base_dir), page_index(spark, base_dir, index_path), k)


def prompt_text(system_message, context_bodies, question):
    """The model input: the system message (if any), the retrieved page bodies in rank
    order, then the question, separated by blank lines."""
    parts = F.concat(F.array(system_message), context_bodies, F.array(question))
    return F.array_join(parts, "\n\n")


def prompt_assemble(spark: SparkSession, base_dir: str, k: int = TOP_K,
                    index_path: str | None = None) -> DataFrame:
    """One model input per chat prompt built from its system message, the bodies of the
    retrieved pages in rank order and its question (prompts with nothing retrieved get
    an empty context). Each prompt gathers at most ``k`` pages. ``index_path`` names a stored
    index to search."""
    pages = _pages(spark, base_dir)
    prompts = _prompts(spark, base_dir)
    top = retrieve_for_prompts(prompts, page_index(spark, base_dir, index_path), k)
    with_body = top.join(pages.select("doc_id", "body"), "doc_id")
    context = (with_body.groupBy("prompt_id")
               .agg(F.array_sort(F.collect_list(F.struct("rank", "doc_id", "body"))).alias("_ctx")))
    joined = prompts.join(context, "prompt_id", "left")
    ctx = F.coalesce(F.col("_ctx"), F.array().cast(context.schema["_ctx"].dataType))
    return joined.select(
        "prompt_id", "system_message",
        F.transform(ctx, lambda c: c["doc_id"]).alias("context_doc_ids"),
        "question",
        prompt_text(F.col("system_message"), F.transform(ctx, lambda c: c["body"]),
                    F.col("question")).alias("prompt"))


def prompt_without_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model input of each chat prompt from its system message and question alone
    (a NULL system message contributes nothing)."""
    prompts = _prompts(spark, base_dir)
    return prompts.select("prompt_id", "system_message", "question",
                          prompt_text(F.col("system_message"), F.array().cast("array<string>"),
                                      F.col("question")).alias("prompt"))


# ---------------------------------------------------------------- documents and benchmark


def benchmark_retrieval(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """For every benchmark question, the ``k`` documents closest to it."""
    docs = read_table(spark, base_dir, "documents")
    items = read_table(spark, base_dir, "benchmark")
    index = term_counts(docs, "doc_id", "text")
    questions = term_counts(items, "item_id", "text")
    return cosine_top_k(questions, "item_id", index, "doc_id", k)


# ---------------------------------------------------------------- answers


def extractive_answers(assembled: DataFrame, pages: DataFrame) -> DataFrame:
    """(prompt_id, answer): for each prompt, the sentence of its retrieved pages that
    shares the most distinct tokens with the question (ties to the better-ranked page,
    then the earlier sentence); NULL when nothing was retrieved. Sentences end at '.',
    '!', '?' or a line break. Each prompt has at most k pages, so its candidate
    sentences are bounded by k page lengths."""
    ctx = assembled.select("prompt_id", "question",
                           F.posexplode("context_doc_ids").alias("_pos", "doc_id"))
    sentences = (ctx.join(pages.select("doc_id", "body"), "doc_id")
                 .select("prompt_id", "question", "_pos",
                         F.posexplode(F.split(F.col("body"), r"(?<=[.!?])\s+|\n+")).alias("_sno", "sentence"))
                 .where(F.length(F.trim("sentence")) > 0))
    overlap = F.size(F.array_intersect(F.array_distinct(tokens(F.col("sentence"))),
                                       F.array_distinct(tokens(F.col("question")))))
    scored = sentences.withColumn("_overlap", overlap)
    best = top_k_per_group(scored, ["prompt_id"],
                           [F.desc("_overlap"), F.asc("_pos"), F.asc("_sno")], 1)
    return best.select("prompt_id", F.trim("sentence").alias("answer"))


def model_answers(assembled: DataFrame, model: Callable) -> DataFrame:
    """(prompt_id, answer) from a caller's chat model: ``model`` takes a pandas Series
    of assembled prompts and returns their answers. It runs in Arrow batches on the
    executors through a pandas UDF."""
    @pandas_udf("string")
    def answer(prompts: pd.Series) -> pd.Series:
        return pd.Series(list(model(prompts)), dtype="object")

    return assembled.select("prompt_id", answer(F.col("prompt")).alias("answer"))


def answer_with_retrieval(spark: SparkSession, base_dir: str, model: Callable | None = None,
                          k: int = TOP_K, index_path: str | None = None) -> DataFrame:
    """Answer every chat prompt from its system message and retrieved guide pages:
    prompt_id, context_doc_ids, prompt (the model input) and answer. With a caller's
    model the answer is the model's reply to the assembled prompt; without one it is
    the retrieved sentence that best covers the question's words. The assembled prompts are
    stored first, so retrieval runs once however often they are read."""
    prompts, stored = prompt_assemble(spark, base_dir, k, index_path), f"{run_folder(spark, 'answers')}/prompts"
    prompts.write.parquet(stored)
    assembled = spark.read.schema(prompts.schema).parquet(stored)
    if model is None:
        answers = extractive_answers(assembled, _pages(spark, base_dir))
    else:
        answers = model_answers(assembled, model)
    return (assembled.join(answers, "prompt_id", "left")
            .select("prompt_id", "context_doc_ids", "prompt", "answer"))


# ---------------------------------------------------------------- dense embeddings

HASHED_DIM = 256


def hashed_embedding(df: DataFrame, id_col: str, text_col: str, dim: int = HASHED_DIM) -> DataFrame:
    """(id, embedding): feature-hashed term counts (signed hashing trick), L2-normalised,
    as a dense float array of length ``dim``. Computed with native expressions: tokens
    are hashed into buckets, summed per (text, bucket), and laid out into an array."""
    exploded = df.select(F.col(id_col), F.explode(tokens(F.col(text_col))).alias("t"))
    h = F.xxhash64("t")
    bucketed = (exploded.select(id_col, F.pmod(h, F.lit(dim)).cast("int").alias("b"),
                                F.when(F.pmod(F.floor(h / dim), F.lit(2)) == 0, 1.0)
                                .otherwise(-1.0).alias("s"))
                .groupBy(id_col, "b").agg(F.sum("s").alias("v")))
    vec = (bucketed.groupBy(id_col)
           .agg(F.map_from_entries(F.collect_list(F.struct("b", "v"))).alias("_m")))
    dense = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                        lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)))
    out = vec.select(id_col, dense.alias("_d"))
    norm = F.sqrt(F.aggregate("_d", F.lit(0.0), lambda acc, x: acc + x * x))
    return out.select(id_col, F.transform("_d", lambda x: (x / F.when(norm > 0, norm).otherwise(1.0))
                                          .cast("float")).alias("embedding"))


def model_embedding(df: DataFrame, id_col: str, text_col: str,
                    model: Callable, dim: int) -> DataFrame:
    """(id, embedding) from a caller's model: ``model`` takes a pandas Series of texts
    and returns a sequence of vectors of length ``dim``. It runs in Arrow batches on
    the executors through a pandas UDF."""
    @pandas_udf("array<float>")
    def embed(texts: pd.Series) -> pd.Series:
        vectors = model(texts.fillna(""))
        return pd.Series([list(map(float, v)) for v in vectors])

    return df.select(F.col(id_col), embed(F.col(text_col)).alias("embedding"))


def document_embed_model(spark: SparkSession, base_dir: str, model: Callable | None = None,
                         dim: int = HASHED_DIM) -> DataFrame:
    """Guide pages and chat questions mapped to dense vectors by the same model:
    (kind 'page' or 'question', id, embedding). Without a model the vectors are
    feature-hashed term counts."""
    pages = _pages(spark, base_dir).select(F.col("doc_id").alias("id"), F.col("body").alias("text"))
    questions = _prompts(spark, base_dir).select(F.col("prompt_id").alias("id"),
                                                 F.col("question").alias("text"))
    if model is None:
        p = hashed_embedding(pages, "id", "text", dim)
        q = hashed_embedding(questions, "id", "text", dim)
    else:
        p = model_embedding(pages, "id", "text", model, dim)
        q = model_embedding(questions, "id", "text", model, dim)
    return (p.select(F.lit("page").alias("kind"), "id", "embedding")
            .unionByName(q.select(F.lit("question").alias("kind"), "id", "embedding")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TOKENS_SQL = "regexp_extract_all(lower({t}), '[\\p{{L}}\\p{{N}}]+')"


def _tf_sql(name: str, table: str, id_col: str, text_col: str) -> str:
    tok = _TOKENS_SQL.format(t=text_col)
    return f"""
{name}_t AS (SELECT {id_col} AS id, unnest({tok}) AS term FROM {table} WHERE {text_col} IS NOT NULL),
{name}_tf AS (SELECT id, term, COUNT(*) AS tf FROM {name}_t GROUP BY 1, 2),
{name} AS (SELECT t.id, t.term, t.tf, n.norm FROM {name}_tf t
           JOIN (SELECT id, sqrt(SUM(tf * tf)) AS norm FROM {name}_tf GROUP BY 1) n USING (id))"""


def _top_k_sql(q: str, d: str, qid: str) -> str:
    return f"""
s AS (SELECT q.id AS qid, d.id AS did, SUM(q.tf * d.tf) / (MIN(q.norm) * MIN(d.norm)) AS score
      FROM {q} q JOIN {d} d USING (term) GROUP BY 1, 2)
SELECT qid AS {qid}, CAST(r AS INTEGER) AS rank, did AS doc_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY qid ORDER BY score DESC, did) AS r FROM s WHERE score > 0)
WHERE r <= 3"""


DOCUMENT_INDEX_REBUILD_SQL = f"""
WITH {_tf_sql('idx', 'guide_pages', 'doc_id', 'body').strip()}
SELECT id AS doc_id, term, tf, norm FROM idx
"""

RETRIEVE_TOP_K_SQL = f"""
WITH {_tf_sql('d', 'guide_pages', 'doc_id', 'body').strip()},
{_tf_sql('q', 'chat_prompts', 'prompt_id', 'question').strip()},
{_top_k_sql('q', 'd', 'prompt_id').strip()}
"""

BENCHMARK_RETRIEVAL_SQL = f"""
WITH {_tf_sql('d', 'documents', 'doc_id', 'text').strip()},
{_tf_sql('q', 'benchmark', 'item_id', 'text').strip()},
{_top_k_sql('q', 'd', 'item_id').strip()}
"""

PROMPT_WITHOUT_CONTEXT_SQL = """
SELECT prompt_id, system_message, question,
       concat_ws(chr(10) || chr(10), system_message, question) AS prompt
FROM chat_prompts
"""

PROMPT_ASSEMBLE_SQL = f"""
WITH {_tf_sql('d', 'guide_pages', 'doc_id', 'body').strip()},
{_tf_sql('q', 'chat_prompts', 'prompt_id', 'question').strip()},
s AS (SELECT q.id AS qid, d.id AS did, SUM(q.tf * d.tf) / (MIN(q.norm) * MIN(d.norm)) AS score
      FROM q JOIN d USING (term) GROUP BY 1, 2),
top AS (SELECT qid AS prompt_id, r AS rank, did AS doc_id FROM (
          SELECT *, row_number() OVER (PARTITION BY qid ORDER BY score DESC, did) AS r
          FROM s WHERE score > 0) WHERE r <= 3),
ctx AS (SELECT t.prompt_id, list(t.doc_id ORDER BY t.rank) AS ids,
               string_agg(g.body, chr(10) || chr(10) ORDER BY t.rank) AS bodies
        FROM top t JOIN guide_pages g ON t.doc_id = g.doc_id GROUP BY t.prompt_id)
SELECT p.prompt_id, p.system_message, COALESCE(c.ids, CAST([] AS BIGINT[])) AS context_doc_ids,
       p.question, concat_ws(chr(10) || chr(10), p.system_message, c.bodies, p.question) AS prompt
FROM chat_prompts p LEFT JOIN ctx c ON p.prompt_id = c.prompt_id
"""
