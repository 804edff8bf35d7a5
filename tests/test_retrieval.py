"""Term-count retrieval against a plain-Python cosine over made-up texts."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from meterline.operators.topk import top_k_per_group
from meterline.plans import retrieval, vectors
from tests.helpers import rows_of, write_table

# Made-up guide pages and questions, with an exact copy, a NULL body, a body without
# tokens, mixed case, punctuation and non-ASCII letters.
PAGES = [
    (1, "u1", "Backfill", None, "How to run a BACKFILL: trigger, schedule; backfill!"),
    (2, "u2", "Copy", None, "How to run a BACKFILL: trigger, schedule; backfill!"),
    (3, "u3", None, None, None),
    (4, "u4", "Empty", None, "--- ... !!!"),
    (5, "u5", "Zürich", None, "Zürich flows über alles; schedule the flow"),
    (6, "u6", "Other", None, "unrelated words only here"),
]
PROMPTS = [
    (10, None, None, "  how do I BACKFILL a flow?\n"),
    (11, None, "Be brief.", "über ZÜRICH schedule"),
    (12, None, None, "???"),
    (13, None, "sys", "nothing matches qqq"),
]


def _tokens(text):
    return re.findall(r"[^\W_]+", text.lower()) if text else []


def brute_top_k(docs, queries, k=3):
    out = {}
    dv = {d: Counter(_tokens(t)) for d, t in docs}
    for q, text in queries:
        qv = Counter(_tokens(text))
        if not qv:
            continue
        scores = []
        for d, v in dv.items():
            if not v:
                continue
            dot = sum(c * v.get(t, 0) for t, c in qv.items())
            if dot == 0:
                continue
            s = dot / (math.sqrt(sum(c * c for c in qv.values())) * math.sqrt(sum(c * c for c in v.values())))
            scores.append((-s, d, s))
        scores.sort()
        if scores:
            out[q] = [(d, round(s, 9)) for _, d, s in scores[:k]]
    return out


def _write(spark, base):
    write_table(spark, base, "guide_pages", [(d, u, t, None, b) for d, u, t, _, b in PAGES],
                "doc_id bigint, url string, title string, fetched_at timestamp_ntz, body string")
    write_table(spark, base, "chat_prompts", PROMPTS,
                "prompt_id bigint, asked_at timestamp_ntz, system_message string, question string")


def test_retrieve_top_k_matches_brute_force(spark, workdir):
    base = f"{workdir}/tables"
    _write(spark, base)
    got = {}
    for r in retrieval.retrieve_top_k(spark, base).orderBy("prompt_id", "rank").collect():
        got.setdefault(r.prompt_id, []).append((r.doc_id, round(r.score, 9)))
    want = brute_top_k([(d, b) for d, _, _, _, b in PAGES], [(p, q) for p, _, _, q in PROMPTS])
    assert got == want
    assert got[10][0][0] == 1 and got[10][1][0] == 2


def test_retrieval_from_a_stored_index(spark, workdir):
    base = f"{workdir}/tables"
    _write(spark, base)
    path = f"{workdir}/stored_index"
    retrieval.document_index_rebuild(spark, base, path)
    for job in (retrieval.retrieve_top_k, retrieval.prompt_assemble, retrieval.answer_with_retrieval):
        assert sorted(job(spark, base, index_path=path).collect(), key=str) == sorted(job(spark, base).collect(), key=str)


def test_prompt_assembly(spark, workdir):
    base = f"{workdir}/tables"
    _write(spark, base)
    rows = {r.prompt_id: r for r in retrieval.prompt_assemble(spark, base).collect()}
    assert set(rows) == {10, 11, 12, 13}
    assert rows[12].context_doc_ids == [] and rows[12].prompt == "???"
    r11 = rows[11]
    assert r11.prompt.startswith("Be brief.") and r11.prompt.endswith(r11.question)
    assert PAGES[4][4] in r11.prompt
    plain = {r.prompt_id: r.prompt for r in retrieval.prompt_without_context(spark, base).collect()}
    assert plain[10] == PROMPTS[0][3] and plain[13] == "sys\n\n" + PROMPTS[3][3]


def test_index_norms(spark, workdir):
    base = f"{workdir}/tables"
    _write(spark, base)
    index = retrieval.document_index_rebuild(spark, base, f"{workdir}/index")
    rows = {(r.doc_id, r.term): (r.tf, r.norm) for r in index.collect()}
    assert rows[(1, "backfill")][0] == 2
    assert {d for d, _ in rows} == {1, 2, 5, 6}
    again = retrieval.document_index_rebuild(spark, base, f"{workdir}/index")
    assert again.count() == len(rows)


def test_hashed_embeddings_are_unit_length(spark, workdir):
    base = f"{workdir}/tables"
    _write(spark, base)
    out = retrieval.document_embed_model(spark, base).collect()
    assert {(r.kind, r.id) for r in out} >= {("page", 1), ("question", 10)}
    for r in out:
        assert len(r.embedding) == retrieval.HASHED_DIM
        assert abs(math.sqrt(sum(x * x for x in r.embedding)) - 1.0) < 1e-5


def test_caller_model_embeddings(spark, workdir):
    base = f"{workdir}/tables"
    _write(spark, base)

    def lengths(texts):
        return [[float(len(t)), 1.0] for t in texts]

    out = {(r.kind, r.id): r.embedding
           for r in retrieval.document_embed_model(spark, base, model=lengths, dim=2).collect()}
    assert out[("question", 12)] == [3.0, 1.0]


def test_salted_top_k_equals_plain_top_k(spark):
    df = spark.range(20000).select((F.col("id") % 3).alias("g"), F.col("id").alias("x"),
                                   ((F.col("id") * 7919) % 1000).alias("v"))
    order = [F.desc("v"), F.asc("x")]
    plain = top_k_per_group(df, ["g"], order, 5).collect()
    salted = top_k_per_group(df, ["g"], order, 5, salt_col="x", salt_buckets=16).collect()
    assert sorted(plain) == sorted(salted)


def test_answers_extract_the_best_sentence(spark, workdir):
    base = f"{workdir}/tables"
    _write(spark, base)
    rows = {r.prompt_id: r for r in retrieval.answer_with_retrieval(spark, base).collect()}
    assert rows[12].answer is None and rows[12].context_doc_ids == []
    assert rows[11].answer == "Zürich flows über alles; schedule the flow"
    assert rows[10].answer == "How to run a BACKFILL: trigger, schedule; backfill!"


def test_answers_from_a_caller_model(spark, workdir):
    base = f"{workdir}/tables"
    _write(spark, base)

    def echo_length(prompts):
        return [str(len(p)) for p in prompts]

    rows = {r.prompt_id: r for r in retrieval.answer_with_retrieval(spark, base, model=echo_length).collect()}
    assert rows[12].answer == "3"
    assert rows[11].answer == str(len(rows[11].prompt))


def test_many_question_vectors_are_answered_in_blocks(spark, monkeypatch):
    rows = [(i, [float(i % 7 + 1), float(i % 5), 1.0]) for i in range(24)]
    table = spark.createDataFrame(rows, "id bigint, v array<double>")
    whole = rows_of(vectors.nearest_to_questions(table, table, "id", "v", 2).collect())
    monkeypatch.setattr(vectors, "MAX_QUESTIONS", 16)
    assert rows_of(vectors.nearest_to_questions(table, table, "id", "v", 2).collect()) == whole
    assert len(whole) == 48


def _ranked_rows(spark, base, monkeypatch, job, group):
    """The job's rows, and how many scored pairs it ranked for each column in ``group``."""
    ranked = []

    def counted(df, group_cols, *args, **kwargs):
        if group_cols == [group]:
            ranked.append(df.count())
        return top_k_per_group(df, group_cols, *args, **kwargs)

    monkeypatch.setattr(retrieval, "top_k_per_group", counted)
    return job(spark, base).collect(), ranked[0]


def _many_pages(spark, base):
    # Made-up pages and questions that all share a word, so every pair has a score.
    pages = [(i, f"flow {'flow ' * (i % 5)}word{i % 40} Word{i % 7}") for i in range(600)]
    asked = [(i, f"flow word{i} word{i % 3}") for i in range(50)]
    write_table(spark, base, "guide_pages", [(d, None, None, None, t) for d, t in pages],
                "doc_id bigint, url string, title string, fetched_at timestamp_ntz, body string")
    write_table(spark, base, "chat_prompts", [(p, None, None, t) for p, t in asked],
                "prompt_id bigint, asked_at timestamp_ntz, system_message string, question string")
    return brute_top_k(pages, asked)


def test_answers_rank_few_pages_of_each_question(spark, workdir, monkeypatch):
    base = f"{workdir}/tables"
    want = _many_pages(spark, base)
    rows, ranked = _ranked_rows(spark, base, monkeypatch, retrieval.answer_with_retrieval, "prompt_id")
    assert {r.prompt_id: r.context_doc_ids for r in rows} == {q: [d for d, _ in best] for q, best in want.items()}
    assert ranked <= 50 * 3 * 8  # at most three pages from each of the eight partitions


def test_retrieval_ranks_few_pages_of_each_question(spark, workdir, monkeypatch):
    base = f"{workdir}/tables"
    want = _many_pages(spark, base)
    rows, ranked = _ranked_rows(spark, base, monkeypatch, retrieval.retrieve_top_k, "prompt_id")
    assert {(r.prompt_id, r.rank): (r.doc_id, round(r.score, 9)) for r in rows} == {
        (q, i): hit for q, best in want.items() for i, hit in enumerate(best, 1)}
    assert ranked <= 50 * 3 * 8


def test_prompts_rank_few_pages_of_each_question(spark, workdir, monkeypatch):
    base = f"{workdir}/tables"
    want = _many_pages(spark, base)
    rows, ranked = _ranked_rows(spark, base, monkeypatch, retrieval.prompt_assemble, "prompt_id")
    assert {r.prompt_id: r.context_doc_ids for r in rows} == {q: [d for d, _ in best] for q, best in want.items()}
    assert ranked <= 50 * 3 * 8


def test_benchmark_questions_rank_few_documents_each(spark, workdir, monkeypatch):
    base = f"{workdir}/tables"
    # Made-up documents and questions that all share a word.
    docs = [(i, f"flow word{i % 40} word{i % 7}") for i in range(600)]
    items = [(i, f"flow word{i} word{i % 3}") for i in range(50)]
    write_table(spark, base, "documents", docs, "doc_id bigint, text string")
    write_table(spark, base, "benchmark", items, "item_id bigint, text string")
    rows, ranked = _ranked_rows(spark, base, monkeypatch, retrieval.benchmark_retrieval, "item_id")
    assert {(r.item_id, r.rank): (r.doc_id, round(r.score, 9)) for r in rows} == {
        (q, i): hit for q, best in brute_top_k(docs, items).items() for i, hit in enumerate(best, 1)}
    assert ranked <= 50 * 3 * 8


def test_many_texts_are_counted_by_many_tasks(spark):
    texts = spark.range(100_000).select("id", F.lit("some words").alias("text"))
    counts = retrieval.term_counts(texts, "id", "text")
    assert counts.groupBy(F.spark_partition_id()).count().count() > 20
