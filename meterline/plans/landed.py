"""Loading extract files as they land, whatever their layout, and comparing republished months.

A month may land several times, with columns in another order or numbers written in another
way. Files are typed by header name first, so the fingerprint of a trip is the same in all of
them, and a file that lands again adds only its new trips.

A journal names the files merged so far and the batch that holds their trips. Trips are written
first, each batch to a folder of its own, and count only once the journal names it. A load that
stops on the way therefore leaves nothing that is read, and the next one starts over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.keys import hex_key_of
from meterline.operators.merge import earliest_file_rows, insert_only_new
from meterline.plans.csv_reports import typed_or_quarantined
from meterline.plans.loads import create_table_if_absent
from meterline.session import run_folder
from meterline.sources.csv_lines import TYPED_COLUMNS, service_of
from meterline.sources.files import read_csv_lines, text_lines
from meterline.sources.tables import read_table
from meterline.sources.trips import COLUMN_TYPES, SERVICES, file_month, file_name

JOURNAL = "batch string, source_file string, landed_at timestamp_ntz"
TRIP_COLUMNS = ["unique_row_id", "source_file", "line_no", "service", *TYPED_COLUMNS]
TRIPS = ("unique_row_id string, source_file string, line_no bigint, service string, "
         + ", ".join(f"{c} {COLUMN_TYPES[c]}" for c in TYPED_COLUMNS) + ", batch string")


def typed_files(spark: SparkSession, paths: str | list[str], warehouse: str | None = None,
                name: Column | None = None) -> DataFrame:
    """Good lines of the extract files at ``paths`` (plain, or gzip if named .gz), typed by header
    name; bad ones go to ``<warehouse>/csv_quarantine`` with file, line number and reason.

    The service is read from the file's name. ``name`` gives that name from the path in
    ``source_file`` where the files themselves are named otherwise."""
    lines = read_csv_lines(spark, paths)
    if name is not None:
        lines = lines.withColumn("source_file", name)
    return typed_or_quarantined(lines, warehouse or run_folder(spark, "typed-files"), closed_quotes=True)


def loaded_trips(spark: SparkSession, warehouse: str, service: str) -> DataFrame:
    """The trips of ``service`` from all batches that the journal names."""
    batches = spark.read.schema(JOURNAL).parquet(f"{warehouse}/landed_journal").select("batch").distinct()
    trips = spark.read.schema(TRIPS).parquet(f"{warehouse}/{service}_landed_trips")
    return trips.join(F.broadcast(batches), "batch", "left_semi").drop("batch")


def load_files(files: DataFrame, warehouse: str) -> str | None:
    """Merge the ``files`` (source_file, landed_at, content) that the journal lacks, in the order of
    landing, into ``<warehouse>/<service>_landed_trips``. Returns the new batch, if any.

    A line is inserted when no earlier file put its key into the service's table, which is found
    for all files at once: per key, the lines of the first file holding it. Bad lines go to
    ``<warehouse>/landed_lines/<batch>/csv_quarantine``.
    """
    spark = files.sparkSession
    create_table_if_absent(spark, f"{warehouse}/landed_journal", JOURNAL)
    for service in SERVICES:
        create_table_if_absent(spark, f"{warehouse}/{service}_landed_trips", TRIPS, ("batch",))
    merged = spark.read.schema(JOURNAL).parquet(f"{warehouse}/landed_journal").select("source_file").distinct()
    pending = files.join(merged, "source_file", "left_anti")
    if pending.isEmpty():
        return None
    batch = uuid.uuid4().hex[:12]
    staging = f"{warehouse}/landed_lines/{batch}"
    # Written down before the trips, so that a file which lands meanwhile is left to the next load.
    pending.select(F.lit(batch).alias("batch"), "source_file", "landed_at").write.parquet(f"{staging}/files")
    taken = spark.read.schema(JOURNAL).parquet(f"{staging}/files")
    names = taken.select("source_file")
    typed = typed_or_quarantined(text_lines(files.join(names, "source_file", "left_semi")), staging, closed_quotes=True)
    landed = F.struct("landed_at", "source_file")
    keyed = (typed.withColumn("unique_row_id", hex_key_of())
             .join(taken.select("source_file", "landed_at"), "source_file").withColumn("_landed", landed))
    keyed.write.parquet(f"{staging}/keyed")
    keyed = spark.read.schema(keyed.schema).parquet(f"{staging}/keyed")
    for service in SERVICES:
        first = earliest_file_rows(keyed.where(F.col("service") == service), "unique_row_id", "_landed")
        new = insert_only_new(first, loaded_trips(spark, warehouse, service), "unique_row_id")
        (new.select(*TRIP_COLUMNS).sortWithinPartitions("pickup_datetime")
         .write.mode("append").parquet(f"{warehouse}/{service}_landed_trips/batch={batch}"))
    taken.coalesce(1).write.mode("append").parquet(f"{warehouse}/landed_journal")
    return batch


def load_landed_extracts(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load every landed extract of both services that isn't loaded yet, and return all trips loaded
    so far: each line with the seven-field key, its file and its line number."""
    warehouse = warehouse or run_folder(spark, "landed")
    load_files(read_table(spark, base_dir, "landed_files"), warehouse)
    return loaded_trips(spark, warehouse, "yellow").unionByName(loaded_trips(spark, warehouse, "green"))


def republished_month_changes(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """For every extract of a month that had landed before, the records that it holds more or less
    often than the extract just before it.

    Each file's lines are counted by record, with all typed columns equal. A count stands for its
    own file and, negated in part, for the next one, so both sides meet in one grouping and files
    are never joined with each other.
    """
    warehouse = warehouse or run_folder(spark, "republished")
    files = read_table(spark, base_dir, "landed_files")
    month = Window.partitionBy("_service", "_month").orderBy("landed_at", "source_file")
    editions = (files.select("source_file", "landed_at", service_of(F.col("source_file")).alias("_service"),
                             file_month(file_name(F.col("source_file"))).alias("_month"))
                .withColumns({"previous_file": F.lag("source_file").over(month), "next_file": F.lead("source_file").over(month)})
                .select("source_file", "previous_file", "next_file"))
    typed = typed_or_quarantined(text_lines(files), warehouse, closed_quotes=True)
    record = ["service", *TYPED_COLUMNS]
    counted = typed.groupBy("source_file", *record).agg(F.count("*").alias("n")).join(editions, "source_file")
    sides = counted.select(*record, F.inline(F.array(
        F.struct(F.col("source_file").alias("source_file"), F.col("previous_file").alias("previous_file"),
                 F.lit(0).cast("long").alias("before"), F.col("n").alias("now")),
        F.struct(F.col("next_file").alias("source_file"), F.col("source_file").alias("previous_file"),
                 F.col("n").alias("before"), F.lit(0).cast("long").alias("now")))))
    return (sides.where("source_file IS NOT NULL AND previous_file IS NOT NULL").groupBy("source_file", "previous_file", *record)
            .agg(F.sum("before").alias("copies_before"), F.sum("now").alias("copies_now")).where("copies_before != copies_now")
            .select("source_file", "previous_file", "copies_before", "copies_now", *record))
