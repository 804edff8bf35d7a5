"""A stored index of vectors, and exact search in it by cosine similarity.

The index holds vectors scaled to unit length, packed as matrices of a few thousand rows. The
questions are packed alike and broadcast, many at a time. A task then scores a whole block of
questions against a block of the index by one matrix product and keeps the best found so far,
so only a few rows for each question and task are ever moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.topk import top_k_per_group
from meterline.session import run_folder
from meterline.sources.tables import read_table

TOP_K = 3
# Vectors in one matrix of the index, and questions in one matrix.
INDEX_ROWS, QUESTION_ROWS = 4096, 256
# Question vectors (of 64 to a few thousand numbers each) up to this count are broadcast at once.
MAX_QUESTIONS = 10_000
# Products of equal vectors may differ by rounding; those this close to the k-th best are scored anew.
ROUNDING = 1e-9

PACKED = "dim int, ids array<long>, groups array<long>, vectors binary"
FOUND = "question_id long, id long, group long, score double"


def pack_vectors(vectors: DataFrame, id_col: str, vec_col: str, group_col: str | None = None,
                 rows: int = INDEX_ROWS) -> DataFrame:
    """Usable vectors scaled to unit length and packed by length, at most ``rows`` to a matrix.

    A vector is usable if it has an id, isn't null or empty, has only finite numbers and isn't all
    zeros. ``group_col`` names a second number to keep with each vector; a null is kept as 0.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            for dim in set(lists.value_lengths().to_pylist()) - {None, 0}:
                same = batch.filter(pc.equal(lists.value_lengths(), dim))
                values = same.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
                largest = np.abs(values).max(axis=1, keepdims=True)
                usable = np.isfinite(largest[:, 0]) & (largest[:, 0] > 0)
                same, values = same.filter(pa.array(usable)), values[usable] / largest[usable]
                values /= np.sqrt(np.square(values).sum(axis=1, keepdims=True))
                for i in range(0, len(values), rows):
                    part = same.slice(i, rows)
                    yield pa.RecordBatch.from_pydict({
                        "dim": pa.array([dim], pa.int32()), "ids": [part.column("id").to_pylist()],
                        "groups": [part.column("group").to_pylist()], "vectors": [values[i:i + rows].tobytes()]})

    group = F.coalesce(F.col(group_col).cast("long"), F.lit(0)) if group_col else F.lit(0)
    return (vectors.select(F.col(id_col).cast("long").alias("id"), group.cast("long").alias("group"),
                           F.col(vec_col).cast("array<double>").alias("vector"))
            .where("id IS NOT NULL").mapInArrow(pack, PACKED))


def _first_k(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best rows of every question: highest score, then smallest id."""
    found = found[np.lexsort((found["id"], -found["score"], found["question"]))]
    begins = np.searchsorted(found["question"], found["question"])
    return found[np.arange(len(found)) - begins < k]


def best_in_block(asked: np.ndarray, stored: np.ndarray, ids: np.ndarray, groups: np.ndarray, k: int,
                  asked_ids: np.ndarray | None = None) -> np.ndarray:
    """The ``k`` rows of ``stored`` nearest to each row of ``asked``, as (question, id, group,
    score). With ``asked_ids``, a row with the question's own id is left out."""
    scores = asked @ stored.T
    if asked_ids is not None:
        scores[asked_ids[:, None] == ids] = -np.inf
    enough = min(k, len(ids))
    bound = np.partition(scores, len(ids) - enough, axis=1)[:, len(ids) - enough] - ROUNDING
    questions, places = np.nonzero((scores >= bound[:, None]) & np.isfinite(scores))
    found = np.empty(len(questions), [("question", int), ("id", int), ("group", int), ("score", float)])
    found["question"], found["id"], found["group"] = questions, ids[places], groups[places]
    for i in range(0, len(questions), 1 << 16):
        part = slice(i, i + (1 << 16))
        found["score"][part] = (asked[questions[part]] * stored[places[part]]).sum(axis=1)
    return _first_k(found, k)


def _searched(k: int, skip_own: bool):
    def matrix(row: dict, side: str) -> np.ndarray:
        return np.frombuffer(row[side]).reshape(-1, row["dim"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The best rows so far for each block of questions.
        best: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                asked = tuple(row["asked"])
                found = best_in_block(matrix(row, "questions"), matrix(row, "vectors"), np.array(row["ids"]),
                                      np.array(row["groups"]), k, np.array(asked) if skip_own else None)
                best[asked] = _first_k(np.concatenate([best[asked], found]), k) if asked in best else found
        for asked, found in best.items():
            yield pa.RecordBatch.from_pydict({"question_id": np.array(asked)[found["question"]], "id": found["id"],
                                              "group": found["group"], "score": found["score"]})
    return search


def search_packed(index: DataFrame, questions: DataFrame, id_col: str, vec_col: str, k: int = TOP_K,
                  skip_own: bool = False) -> DataFrame:
    """(question_id, rank, id, group, score): for each usable question vector, the ``k`` vectors of
    a packed ``index`` with the highest cosine, ties to the smaller id. Only vectors of equal
    length compare. ``skip_own`` leaves out the vector with the question's own id."""
    n = questions.count()
    # Hashing fills the parts unevenly; half of the bound leaves room for that.
    parts = 1 if n <= MAX_QUESTIONS else -(-2 * n // MAX_QUESTIONS)

    def best(part: int) -> DataFrame:
        some = questions.where(F.pmod(F.xxhash64(id_col), F.lit(parts)) == part).coalesce(1)
        asked = pack_vectors(some, id_col, vec_col, rows=QUESTION_ROWS).select(
            "dim", F.col("ids").alias("asked"), F.col("vectors").alias("questions"))
        return index.join(F.broadcast(asked), "dim").mapInArrow(_searched(k, skip_own), FOUND)

    found = reduce(DataFrame.unionByName, map(best, range(parts)))
    top = top_k_per_group(found, ["question_id"], [F.desc("score"), F.asc("id")], k, salt_col="id", salt_buckets=64)
    return top.select("question_id", F.col("rank").cast("int").alias("rank"), "id", "group", "score")


def vector_index_rebuild(spark: SparkSession, base_dir: str, index_path: str | None = None) -> DataFrame:
    """Replace the index stored at ``index_path`` with all usable page vectors and return it."""
    index_path = index_path or f"{run_folder(spark, 'vector-index')}/vector_index"
    vectors = read_table(spark, base_dir, "page_vectors")
    pack_vectors(vectors, "passage_id", "embedding", "doc_id").write.mode("overwrite").parquet(index_path)
    return spark.read.schema(PACKED).parquet(index_path)


def stored_vector_search(spark: SparkSession, base_dir: str, index_path: str | None = None, k: int = TOP_K) -> DataFrame:
    """The ``k`` passages nearest to each question vector, with the page they are from.

    Searches the index stored at ``index_path`` as it is. Without a path the index is built first.
    """
    index = spark.read.schema(PACKED).parquet(index_path) if index_path else vector_index_rebuild(spark, base_dir)
    found = search_packed(index, read_table(spark, base_dir, "question_vectors"), "prompt_id", "embedding", k)
    return found.select(F.col("question_id").alias("prompt_id"), "rank", F.col("id").alias("passage_id"),
                        F.col("group").alias("doc_id"), "score")


def nearest_to_questions(vectors: DataFrame, questions: DataFrame, id_col: str, vec_col: str,
                         k: int = TOP_K) -> DataFrame:
    """(question_id, rank, neighbor_id, score): the k ``vectors`` nearest to each of the ``questions``.
    A question is never its own neighbour; another row with equal values is."""
    found = search_packed(pack_vectors(vectors, id_col, vec_col), questions, id_col, vec_col, k, skip_own=True)
    return found.select("question_id", "rank", F.col("id").alias("neighbor_id"), "score")


def vector_neighbors(spark: SparkSession, base_dir: str, question_ids: tuple[int, ...] = (0,),
                     k: int = TOP_K) -> DataFrame:
    """The k stored vectors nearest to each of the stored vectors ``question_ids``."""
    vectors = read_table(spark, base_dir, "embeddings")
    questions = vectors.where(F.col("vec_id").isin(list(question_ids)))
    return nearest_to_questions(vectors, questions, "vec_id", "embedding", k)


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _unit_vectors_sql(table: str, columns: str) -> str:
    return f"""(SELECT {columns}, list_transform(e, lambda x: x / n) AS u FROM (
  SELECT *, sqrt(list_sum(list_transform(e, lambda x: x * x))) AS n FROM (
    SELECT *, CAST(embedding AS DOUBLE[]) AS e FROM {table}
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0)) WHERE n > 0)"""


_SCORE = "list_sum(list_transform(list_zip(q.u, c.u), lambda p: p[1] * p[2]))"

STORED_VECTOR_SEARCH_SQL = f"""
SELECT prompt_id, CAST(r AS INTEGER) AS rank, passage_id, doc_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY prompt_id ORDER BY round(score, 12) DESC, passage_id) AS r FROM (
    SELECT prompt_id, passage_id, doc_id, {_SCORE} AS score
    FROM {_unit_vectors_sql('question_vectors', 'prompt_id')} q
    JOIN {_unit_vectors_sql('page_vectors', 'passage_id, doc_id')} c ON len(q.u) = len(c.u)))
WHERE r <= 3
"""

VECTOR_NEIGHBORS_SQL = f"""
SELECT question_id, CAST(r AS INTEGER) AS rank, neighbor_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY round(score, 12) DESC, neighbor_id) AS r FROM (
    SELECT q.vec_id AS question_id, c.vec_id AS neighbor_id, {_SCORE} AS score
    FROM {_unit_vectors_sql('embeddings', 'vec_id')} q
    JOIN {_unit_vectors_sql('embeddings', 'vec_id')} c ON len(q.u) = len(c.u) AND q.vec_id <> c.vec_id
    WHERE q.vec_id IN (0)))
WHERE r <= 3
"""
