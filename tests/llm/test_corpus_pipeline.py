"""Stages of the corpus pipeline on a small table with columns named like their own."""

import random

import corpus_pipeline

NAMES = ["score", "lang_pred", "items", "hits", "n_words", "secrets", "component_id", "key", "_text", "Set", "with.dot"]


def test_stages_decide_and_leave_other_columns_alone(spark, workdir):
    rng = random.Random(3)
    prose = lambda letters, n=60: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    texts = {k: (prose("abcde"), "aa") if k % 2 else (prose("vwxyz"), "vv") for k in range(1, 21)}
    item = prose("abcde", 15)
    # The key is made up for this test.
    texts |= {30: (texts[1][0], "aa"), 31: (item, "aa"), 32: (texts[2][0] + " password=hunter2hunter2", None),
              33: (prose("vwxyz") + " password=hunter2hunter2", "vv"), 34: (None, "aa"), 35: ("12 34", "vv")}
    own = {k: [f"{name} {k}" for name in NAMES] for k in texts}
    spark.createDataFrame(
        [(k, text, lang, len(text or ""), *own[k]) for k, (text, lang) in texts.items()],
        "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"`{n}` string" for n in NAMES),
    ).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")

    docs, lost = spark.read.parquet(f"{workdir}/documents.parquet"), {}
    columns, before = docs.columns, set(texts)
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, workdir).write.parquet(f"{workdir}/{name}")
        docs = spark.read.parquet(f"{workdir}/{name}")
        rows = {r["doc_id"]: r for r in docs.collect()}
        lost[name], before = before - set(rows), set(rows)
        assert {k: [r[n] for n in NAMES] for k, r in rows.items()} == {k: own[k] for k in rows}
        if name != "tokens":
            assert docs.columns == columns
        if name == "secrets":
            assert rows[33]["text"].endswith(" [secret]") and rows[33]["n_chars"] == len(rows[33]["text"])
            assert rows[3]["text"] == texts[3][0]
    assert lost == {"language": {34, 35}, "near_duplicates": {30, 32}, "benchmark": {31}, "secrets": set(), "tokens": set()}
    assert all(r["token_ids"] for r in rows.values())
