"""What each text filter removes, and how much of it the others would have removed anyway.

Whether a filter is worth its place depends on the filters that run before it. So every order
of the filters is counted, each step by step. The texts are read once: a document becomes a
mask with one bit for each filter that it fails, and documents are counted by mask. A recursive
query then grows every order letter by letter over those few masks. Its size depends on the
number of filters alone, not on the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.session import run_folder
from meterline.sources.tables import read_table

# A too few words, B repetitive, C mostly capitals, D markup or code characters, E a copy.
LETTERS = "ABCDE"
COPY = "E"

# Each level appends one unused letter to every order and says what that step does to each mask:
# whether documents with it are kept, removed, or fail a filter that came too late for them.
ORDERS_SQL = """
WITH RECURSIVE steps AS (
  SELECT '' AS prefix, 0 AS step, '' AS letter, 0 AS applied, mask,
         true AS kept, false AS removed, false AS redundant, false AS alone
  FROM {masks}
  UNION ALL
  SELECT concat(s.prefix, f.letter), s.step + 1, f.letter, s.applied | f.bit, s.mask,
         s.mask & (s.applied | f.bit) = 0,
         s.mask & f.bit != 0 AND s.mask & s.applied = 0,
         s.mask & f.bit != 0 AND s.mask & s.applied != 0,
         s.mask = f.bit
  FROM steps s JOIN {unused} f ON s.applied = f.applied
),
counted AS (
  SELECT part, prefix, step, letter,
         sum(if(kept, docs, 0)) AS kept, sum(if(removed, docs, 0)) AS removed,
         sum(if(redundant, docs, 0)) AS redundant, sum(if(alone, docs, 0)) AS unique_fails,
         sum(if(removed, good, 0)) AS good_lost, sum(if(removed, toxic, 0)) AS toxic_lost
  FROM steps JOIN {cells} USING (mask) WHERE step > 0
  GROUP BY part, prefix, step, letter
),
orders AS (
  SELECT filter_order, left(filter_order, length) AS prefix
  FROM (SELECT DISTINCT prefix AS filter_order FROM steps WHERE step = {n})
  LATERAL VIEW explode(sequence(1, {n})) AS length
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter) AS shapley
FROM counted JOIN orders USING (prefix)
"""


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """Which of the filters on the text alone it fails, given its words."""
    n = F.size(words)
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": n < 100, "B": 100 * F.size(F.array_distinct(words)) < 80 * n,
            "C": 100 * capitals > 10 * F.length(text), "D": text.rlike("[#$%&*|]")}


def bit(letter: str) -> int:
    return 1 << LETTERS.index(letter)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by language and failed filters: part, mask, docs, good, toxic.

    Copies are found by the hash of the text. All rows of a text are counted by it first, each
    task its own, so a text that a third of all documents share is no more than a few rows.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality").eqNullSafe(1)).alias("good"), F.max(F.col("toxic").eqNullSafe(1)).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
        F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "").alias("words"))
    failed = text_failures(F.col("text"), F.col("words"))
    masked = split.select(
        "doc_id", "part", F.when(F.col("doc_id").isNotNull(), F.unhex(F.sha2("text", 256))).alias("copy"),
        sum((F.when(fails, bit(letter)).otherwise(0) for letter, fails in failed.items()), F.lit(0)).alias("mask"))
    kind = ["copy", "part", "mask", "good", "toxic"]
    by_text = (masked.join(marks, "doc_id", "left").groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
               .groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first")))
    by_text = by_text.withColumn("least", F.min("first.doc_id").over(Window.partitionBy("copy")))
    original = (F.when(F.col("copy").isNull(), F.col("n"))
                .when(F.col("first.doc_id") == F.col("least"), F.col("first.n")).otherwise(0))
    cells = by_text.select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("mask").alias("mask"), original.alias("docs")),
        F.struct((F.col("mask") + bit(COPY)).alias("mask"), (F.col("n") - original).alias("docs")))))
    return cells.where("docs > 0").groupBy("part", "mask").agg(
        F.sum("docs").alias("docs"), F.sum(F.when(F.col("good"), F.col("docs")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("docs")).otherwise(0)).alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every step of every order of the five filters, for each language of ``docs``.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id, quality and toxic. Other columns
    are left out. Returns part (the language), filter_order, step, and counts of documents:
    kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley (what the step's
    filter removes, summed over all orders). Null texts are empty and null languages are ''. A
    document is a copy if the same text stands under a smaller doc_id, so rows that repeat an id
    are each counted but are no copies of each other, and a null id is neither copy nor
    original. Documents without labels are neither good nor toxic; of repeated labels any mark
    counts. Without documents there are no rows.
    """
    spark = docs.sparkSession
    folder = f"{run_folder(spark, 'filter-audit')}/cells"
    failure_counts(docs, labels).write.parquet(folder)
    cells = spark.read.parquet(folder)
    unused = spark.createDataFrame([(applied, letter, bit(letter)) for applied in range(1 << len(LETTERS))
                                    for letter in LETTERS if not applied & bit(letter)], "applied int, letter string, bit int")
    return spark.sql(ORDERS_SQL, cells=cells, masks=cells.select("mask").distinct(), unused=unused, n=len(LETTERS))


def filter_audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each filter removes from the stored documents, in every order."""
    return audit_filters(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
