"""Readers for files as they arrive: CSV extracts (plain or gzip), the quoted zone
lookup CSV, JSON documents and text documents.

``read_csv_lines`` turns extract files into the (source_file, line_no, line) rows that
the CSV jobs parse, so every reading rule in :mod:`meterline.sources.csv_lines` applies
to real files too. Line numbers are computed without gathering a file into one task:
each task numbers the lines of its own split and stores them, a small table of per-split
line counts gives every split its offset inside its file, and the offsets are added back.
Both come from the stored lines, so the files are read once and it doesn't matter how a
second read would split them. A gzip file cannot be split and is read by one task, as any
gzip reader must.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.operators.broadcast import broadcast_if_small
from meterline.session import run_folder
from meterline.sources.zones import clean_zones

# Per-split line counts are one row per split; far more splits than this are joined
# back without broadcast.
MAX_BROADCAST_SPLITS = 1_000_000


def without_return(line: Column) -> Column:
    """A line cut at LF, without the CR of a CRLF."""
    return F.regexp_replace(line, r"\r$", "")


def text_lines(files: DataFrame) -> DataFrame:
    """The lines of whole text files (source_file, content) as :func:`read_csv_lines` gives them.

    A file is cut by one task. Its lines are then spread, so that one very large file doesn't
    leave all further work on them to that task."""
    text = F.regexp_replace(F.col("content"), r"\n\z", "")
    cut = files.select("source_file", F.posexplode(F.split(text, "\n", -1)).alias("line_no", "line"))
    return cut.select("source_file", F.col("line_no").cast("long"), without_return(F.col("line")).alias("line")).hint("rebalance")


def read_csv_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of the given text files (plain or .gz) as (source_file, line_no,
    line), line_no counting from 0 within each file. Lines end at LF or CRLF, which is removed.
    The lines are stored in a folder of their own for this."""
    read = (spark.read.text(paths, lineSep="\n")
           .select(F.col("_metadata.file_path").alias("source_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_mid"), without_return(F.col("value")).alias("line")))
    stored = f"{run_folder(spark, 'file-lines')}/lines"
    read.write.parquet(stored)
    raw = spark.read.schema(read.schema).parquet(stored)
    splits = (raw.groupBy("source_file", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_start")))
    before = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("source_file", "_block", "_start",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (raw.join(broadcast_if_small(offsets, MAX_BROADCAST_SPLITS), ["source_file", "_block"])
            .select("source_file", (F.col("_offset") + F.col("_mid") - F.col("_start")).alias("line_no"),
                    "line"))


def read_zone_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """The quoted zone lookup CSV with inferred types; 'NA' and 'N/A' read as NULL."""
    zones = spark.read.csv(path, header=True, inferSchema=True)
    return clean_zones(zones.withColumn("LocationID", F.col("LocationID").cast("bigint")))


def read_json_documents(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Each JSON document file (single or multi-line) as one row: source_url (the file)
    and body (its whole text), ready for the product-feed and registry jobs."""
    return (spark.read.text(paths, wholetext=True)
            .select(F.col("_metadata.file_path").alias("source_url"), F.col("value").alias("body")))


def read_text_documents(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Each text document (Markdown, plain text) as one row: url (the file) and body,
    the whole text."""
    return (spark.read.text(paths, wholetext=True)
            .select(F.col("_metadata.file_path").alias("url"), F.col("value").alias("body")))


# Ends each document of a packed file. The control character "record separator" occurs in no valid
# JSON text, and hardly in others.
SEPARATOR = "\x1e"


def read_packed_documents(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Documents of files that hold many each, as (name, body).

    A document has its name in the first line, then its text, and ends with a record separator.
    Such files are split between tasks like any others, and a cluster lists few of them where
    one file for each document would be millions."""
    record, end = F.col("value"), F.instr("value", "\n")
    return spark.read.text(paths, lineSep=SEPARATOR).select(
        F.when(end > 0, F.substring(record, F.lit(1), end - 1)).otherwise(record).alias("name"),
        F.when(end > 0, F.substring(record, end + 1, F.length(record))).otherwise("").alias("body"))


def write_packed_documents(documents: DataFrame, path: str) -> None:
    """Write (name, body) to files for :func:`read_packed_documents`. Names must not hold a line
    break, nor either of them a record separator; such documents stop the write."""
    broken = F.col("name").contains("\n") | F.concat("name", "body").contains(SEPARATOR)
    record = F.when(broken, F.raise_error(F.lit("document cannot be packed"))).otherwise(F.concat("name", F.lit("\n"), "body"))
    documents.select(record.alias("value")).write.text(path, lineSep=SEPARATOR)
