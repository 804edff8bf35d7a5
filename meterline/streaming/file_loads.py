"""Streaming loads of files as they land.

``incremental_file_load`` merges each newly landed trip file into the target with the
seven-field insert-only merge. ``streaming_csv_ingest`` parses raw CSV line files as
they land, appending good rows and quarantining bad lines.

Both read a landing folder with the file source (each file is taken once; the set of
files already taken is kept in the checkpoint) and write through ``foreachBatch``.
Each batch is written into a folder of its own in overwrite mode, so that a replay after
a stop at any point, even in the middle of a write, replaces whatever the batch had left.
The merge does not count the keys in that folder as known.

Jobs run with ``trigger(availableNow=True)``: they take every file present, stop, and
pick up new files on the next run. No watermark is used; a late row is merged however
old its pickup is.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.keys import row_key_hex
from meterline.operators.merge import new_rows_in_order
from meterline.plans.loads import create_table_if_absent, pruned_target, service_columns
from meterline.sources import csv_lines
from meterline.sources.trips import dropoff_col, file_month, pickup_col, without_gz


def _keyed_batch(rows: DataFrame, service: str) -> DataFrame:
    c = F.col
    key = row_key_hex(c("VendorID"), c(pickup_col(service)), c(dropoff_col(service)),
                      c("PULocationID"), c("DOLocationID"), c("fare_amount"), c("trip_distance"))
    return rows.select(key.alias("unique_row_id"), without_gz(c("source_file")).alias("filename"),
                       *service_columns(service), file_month(c("source_file")).alias("_fm"))


def read_batches(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """A merge target with all its batch folders, and with rows that other loads put beside
    them."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(target)


def incremental_file_load(spark: SparkSession, landing: str, target: str, checkpoint: str,
                          service: str = "yellow", max_files_per_batch: int = 16) -> DataFrame:
    """Merge every trip file that landed in ``landing`` since the last run into
    ``target`` and return the target.

    Files must land in month order. Within a batch holding several files the rows of
    the earliest file per key win, which is what loading those files one by one gives;
    across batches the target already holds earlier months. The batches lie in folders
    below ``target``, named by the checkpoint and the batch; ``read_batches`` reads them all.
    """
    schema = spark.read.parquet(landing).schema
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_batch).parquet(landing))
    probe = _keyed_batch(spark.createDataFrame([], schema), service).drop("_fm")
    create_table_if_absent(spark, target, probe.schema)
    run = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        keyed = _keyed_batch(batch, service)
        folder = f"batch-{run}-{batch_id}"
        others = (read_batches(session, target, probe.schema)
                  .where(~F.col("_metadata.file_path").contains(f"/{folder}/")))
        known = pruned_target(session, batch, others, service, by_partition=False)
        # As bytes a key takes half the room of its text.
        key = F.unhex("unique_row_id").alias("_key")
        with new_rows_in_order(keyed.select("*", key), known.select(key), "_key", "_fm") as new:
            (new.drop("_key", "_fm").sortWithinPartitions(pickup_col(service))
             .write.mode("overwrite").parquet(f"{target}/{folder}"))

    query = (stream.writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_batches(spark, target, probe.schema)


def streaming_csv_ingest(spark: SparkSession, landing: str, target: str, quarantine: str,
                         checkpoint: str, max_files_per_batch: int = 16) -> DataFrame:
    """Parse the raw CSV line files (``source_file``, ``line_no``, ``line``; one landed
    file holds whole extracts, header included) that landed since the last run: good
    rows go to ``target``, bad lines with their reason to ``quarantine``. Returns the
    target table: exactly the header-typed rows of every landed extract."""
    schema = spark.read.parquet(landing).schema
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_batch).parquet(landing))
    empty = csv_lines.checked_by_header(spark.createDataFrame([], schema))
    good_cols = ["source_file", "line_no", "service", *csv_lines.TYPED_COLUMNS]
    good_schema = empty.select(*good_cols).schema

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # The batch is parsed once and kept for its two writes.
        checked = csv_lines.checked_by_header(batch).persist()
        try:
            (checked.where(F.col("_bad_reason").isNull()).select(*good_cols)
             .write.mode("overwrite").parquet(f"{target}/batch={batch_id}"))
            (checked.where(F.col("_bad_reason").isNotNull())
             .select("source_file", "line_no", F.col("_bad_column").alias("column_name"),
                     F.col("_bad_reason").alias("reason"))
             .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
        finally:
            checked.unpersist()

    query = (stream.writeStream.foreachBatch(ingest)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(good_schema).parquet(target).select(*good_cols)
