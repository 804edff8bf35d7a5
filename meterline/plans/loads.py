"""Loading monthly trip files into tables.

Two load styles exist. The relational load fingerprints each row on seven fields
(hex text), stages the month, and appends to the target only the rows whose key the
target lacks. The warehouse load lands the raw month as plain CSV, writes a per-month
snapshot keyed on five fields (16 bytes), and appends unseen rows to a target
partitioned by pickup day. Both are insert-only: a rerun of a month inserts nothing,
a key already loaded is never updated, and repeats of a new key inside one file are
all inserted. A monthly load that stopped while it was writing can be run again: it adds
the rows that the first attempt had not written.

Tables are Parquet folders under a warehouse folder given by the caller. One writer per
target at a time is assumed, as with any plain file table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.keys import hex_key_of, row_key_binary, row_key_hex
from meterline.operators.broadcast import broadcast_if_small
from meterline.operators.merge import earliest_file_rows, insert_only_new, missing_rows
from meterline.operators.parallelism import spread
from meterline.sources.tables import read_table
from meterline.sources.trips import (
    LAYOUTS, dropoff_col, file_month, monthly_file_name, pickup_col, read_trips, to_common,
    without_gz,
)
from meterline.plans.oracle_views import FILE_MONTH_SQL, binary_key_sql, hex_key_sql
from meterline.session import run_folder
from meterline.sources.zones import clean_zones

# ---------------------------------------------------------------- table helpers


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet table; false when it is missing or has no data
    files. Any other trouble with reading it is raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def create_table_if_absent(spark: SparkSession, path: str, schema: T.StructType | str,
                           partition_by: tuple[str, ...] = ()) -> None:
    """Create an empty Parquet table at ``path`` unless one is already there. Only ever adds
    a file, so nothing stored at ``path`` can be lost."""
    if not table_exists(spark, path):
        (spark.createDataFrame([], schema).write.mode("append")
         .partitionBy(*partition_by).parquet(path))


def append_rows(rows: DataFrame, path: str, schema: T.StructType, partition_by: tuple[str, ...] = ()) -> None:
    """Append ``rows`` to a table, with the descriptions of its columns in every file."""
    described = [F.col(f.name).alias(f.name, metadata=f.metadata) for f in schema]
    rows.select(*described).write.mode("append").partitionBy(*partition_by).parquet(path)


def read_target(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


_PICKUP, _DROPOFF = "when the meter was switched on", "when the meter was switched off"

# What each column of a trip target holds.
COLUMN_COMMENTS = {
    "unique_row_id": "fingerprint of the fields that identify a trip",
    "filename": "monthly file that the row was loaded from",
    "pickup_date": "calendar day of the pickup; the table is partitioned by it",
    "VendorID": "code of the provider that sent the record",
    "tpep_pickup_datetime": _PICKUP, "lpep_pickup_datetime": _PICKUP,
    "tpep_dropoff_datetime": _DROPOFF, "lpep_dropoff_datetime": _DROPOFF,
    "passenger_count": "passengers, as entered by the taxi's operator",
    "trip_distance": "miles driven by the meter",
    "RatecodeID": "code of the rate in force at the end of the trip",
    "store_and_fwd_flag": "Y if the record was held in the vehicle before it was sent",
    "PULocationID": "zone of the pickup",
    "DOLocationID": "zone of the dropoff",
    "payment_type": "code of how the passenger paid",
    "fare_amount": "fare by time and distance",
    "extra": "surcharges for rush hours and nights",
    "mta_tax": "transit tax",
    "tip_amount": "tips paid by card",
    "tolls_amount": "tolls paid on the way",
    "ehail_fee": "fee for booking by app",
    "improvement_surcharge": "flat surcharge on each trip",
    "total_amount": "what passengers were charged, without cash tips",
    "trip_type": "code for street hail or dispatch",
    "congestion_surcharge": "surcharge for trips through the congestion zone",
}


def service_columns(service: str) -> list[str]:
    return list(LAYOUTS[service])


def keyed_rows(rows: DataFrame, service: str, key: str = "hex") -> DataFrame:
    """Rows of one service in their own layout, prefixed with ``unique_row_id`` (the
    seven-field hex key, or with ``key='binary'`` the five-field 16-byte key) and
    ``filename`` (the source file without '.gz'), with ``source_file`` kept last."""
    c = F.col
    pickup, dropoff = c(pickup_col(service)), c(dropoff_col(service))
    if key == "hex":
        key_col = row_key_hex(c("VendorID"), pickup, dropoff, c("PULocationID"),
                              c("DOLocationID"), c("fare_amount"), c("trip_distance"))
    else:
        key_col = row_key_binary(c("VendorID"), pickup, dropoff, c("PULocationID"),
                                 c("DOLocationID"))
    return rows.select(key_col.alias("unique_row_id"),
                       without_gz(c("source_file")).alias("filename"),
                       *service_columns(service), "source_file")


def target_schema(rows: DataFrame, service: str, key: str = "hex",
                  with_pickup_date: bool = False) -> T.StructType:
    """The columns of a trip target, each with its description as ``comment`` metadata."""
    out = keyed_rows(rows, service, key).drop("source_file")
    if with_pickup_date:
        out = out.withColumn("pickup_date", F.to_date(pickup_col(service)))
    return T.StructType([T.StructField(f.name, f.dataType, True,
                                       {"comment": COLUMN_COMMENTS[f.name]}) for f in out.schema])


# ---------------------------------------------------------------- scans of monthly files


def monthly_file_scan(spark: SparkSession, base_dir: str, service: str = "yellow",
                      year: int = 2024, month: int = 11) -> DataFrame:
    """Every row of the monthly file of ``service`` for ``year``-``month`` in the common
    layout, whatever the pickup time. The file filter reaches the Parquet scan."""
    name = monthly_file_name(service, year, month)
    rows = read_trips(spark, base_dir, service).where(F.col("source_file") == name)
    return to_common(rows, service).drop("service")


def month_rows(spark: SparkSession, base_dir: str, service: str, year: int, month: int) -> DataFrame:
    """The rows of one monthly file, in the service's layout."""
    name = monthly_file_name(service, year, month)
    return read_trips(spark, base_dir, service).where(F.col("source_file") == name)


def months_present(spark: SparkSession, base_dir: str, service: str) -> list[tuple[int, int]]:
    """(year, month) of every monthly file of a service, ascending. One row per file
    reaches the driver."""
    months = (read_trips(spark, base_dir, service).select(file_month(F.col("source_file")).alias("m"))
              .where(F.col("m").isNotNull()).distinct().orderBy("m").collect())
    return [(r.m.year, r.m.month) for r in months]


def latest_month(spark: SparkSession, base_dir: str, service: str) -> tuple[int, int]:
    row = (read_trips(spark, base_dir, service)
           .agg(F.max(file_month(F.col("source_file"))).alias("m")).first())
    return row.m.year, row.m.month


# ---------------------------------------------------------------- relational load


def new_month_rows(spark: SparkSession, staged: DataFrame, target: DataFrame, service: str,
                   year: int, month: int, by_partition: bool) -> DataFrame:
    """The staged rows of one monthly file that a target still lacks: those whose key no
    other file brought, less those that an earlier load of the same file wrote."""
    same_file = F.col("filename").eqNullSafe(without_gz(F.lit(monthly_file_name(service, year, month))))
    known = pruned_target(spark, staged, target.where(~same_file), service, by_partition)
    new, loaded = insert_only_new(staged, known, "unique_row_id"), target.where(same_file)
    # The comparison with an earlier load shuffles whole rows, so a first load goes without.
    return new if loaded.isEmpty() else missing_rows(new, loaded, "unique_row_id")


def load_month_relational(spark: SparkSession, base_dir: str, warehouse: str,
                          service: str = "yellow", year: int = 2024, month: int = 11) -> dict:
    """Merge one monthly file into ``<warehouse>/<service>_tripdata``.

    Steps: create the target if absent (keeping its rows); reload the staging table
    ``<warehouse>/<service>_tripdata_staging`` with the month's keyed rows; append the
    staged rows whose seven-field key the target lacks. Returns the rows read and
    inserted. A second run of the same month inserts nothing.
    """
    rows = month_rows(spark, base_dir, service, year, month)
    target = f"{warehouse}/{service}_tripdata"
    staging = f"{warehouse}/{service}_tripdata_staging"
    schema = target_schema(rows, service, "hex")
    create_table_if_absent(spark, target, schema)
    read_obs = Observation(f"read_{service}_{year}_{month}_{uuid.uuid4().hex[:8]}")
    (keyed_rows(spread(rows), service, "hex").drop("source_file")
     .observe(read_obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(staging))
    staged = read_target(spark, staging, schema)
    new = new_month_rows(spark, staged, read_target(spark, target, schema), service, year, month,
                         by_partition=False)
    seen = Observation(f"merge_{service}_{year}_{month}_{uuid.uuid4().hex[:8]}")
    append_rows(new.observe(seen, F.count(F.lit(1)).alias("inserted"))
                .sortWithinPartitions(pickup_col(service)), target, schema)
    return {"file": monthly_file_name(service, year, month),
            "rows_read": read_obs.get["rows"], "rows_inserted": seen.get["inserted"]}


def loaded_month(spark: SparkSession, warehouse: str, service: str, year: int, month: int,
                 schema: T.StructType, table: str) -> DataFrame:
    """Rows of ``table`` that came from one monthly file."""
    name = without_gz(F.lit(monthly_file_name(service, year, month)))
    return read_target(spark, f"{warehouse}/{table}", schema).where(F.col("filename") == name)


def monthly_loads_in_order(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                           service: str = "yellow") -> DataFrame:
    """Build the service's trip table by merging every monthly file one at a time in
    month order, starting from an empty target. Each merge is a separate job that
    appends to the table, so the table after month m is exactly what the loads up to m
    leave; per-month counts go to ``<warehouse>/<service>_load_log``.
    """
    warehouse = warehouse or run_folder(spark, "monthly-loads")
    schema = target_schema(read_trips(spark, base_dir, service), service, "hex")
    create_table_if_absent(spark, f"{warehouse}/{service}_tripdata", schema)
    counts = [load_month_relational(spark, base_dir, warehouse, service, y, m)
              for y, m in months_present(spark, base_dir, service)]
    log_schema = "file string, rows_read bigint, rows_inserted bigint"
    spark.createDataFrame([(c["file"], c["rows_read"], c["rows_inserted"]) for c in counts],
                          log_schema).write.mode("overwrite").parquet(f"{warehouse}/{service}_load_log")
    return read_target(spark, f"{warehouse}/{service}_tripdata", schema)


def new_range_rows(spark: SparkSession, rows: DataFrame, target: DataFrame, service: str,
                   by_partition: bool) -> DataFrame:
    """The ``rows`` of a range of files that a target still lacks: those whose key no other file
    brought, less those that an earlier backfill of the same files wrote before it stopped."""
    if target.isEmpty():
        return rows
    known = pruned_target(spark, rows, target, service, by_partition)
    held = known.select(F.col("unique_row_id").alias("_key"), F.col("filename").alias("_file")).distinct()
    new = rows.join(held, (F.col("unique_row_id") == F.col("_key")) & (F.col("filename") != F.col("_file")), "left_anti")
    files = rows.select("filename").distinct()
    return missing_rows(new, known.join(files, "filename", "left_semi"), "unique_row_id")


def backfill_months(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                    service: str = "yellow", first: str | None = None,
                    last: str | None = None) -> DataFrame:
    """Load the months ``first``..``last`` ('YYYY-MM', inclusive; default every month)
    in one pass, with the result of loading them one by one in month order.

    The range's rows are fingerprinted once into a staging table
    ``<warehouse>/<service>_backfill_staging`` (which also cuts the lineage of the
    merge). For each key the rows of the earliest file in the range that holds it are
    kept (a per-key minimum joined back on the key), and of those only rows the target
    lacks are appended: rerunning a range adds nothing, or what a stopped run had not written
    yet. Returns the target table.
    """
    warehouse = warehouse or run_folder(spark, "backfill")
    trips = read_trips(spark, base_dir, service)
    fm = file_month(F.col("source_file"))
    if first:
        trips = trips.where(fm >= F.to_date(F.lit(first + "-01")))
    if last:
        trips = trips.where(fm <= F.to_date(F.lit(last + "-01")))
    target = f"{warehouse}/{service}_tripdata"
    schema = target_schema(trips, service, "hex")
    create_table_if_absent(spark, target, schema)
    keyed = keyed_rows(spread(trips), service, "hex").withColumn("_fm", file_month(F.col("source_file")))
    staging = f"{warehouse}/{service}_backfill_staging"
    keyed.write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(keyed.schema).parquet(staging)
    first_rows = earliest_file_rows(staged, "unique_row_id", "_fm").drop("_fm", "source_file")
    new = new_range_rows(spark, first_rows, read_target(spark, target, schema), service, by_partition=False)
    append_rows(new.sortWithinPartitions(pickup_col(service)), target, schema)
    return read_target(spark, target, schema)


def load_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read, inserted and skipped per monthly file when each service's files are
    merged in month order into an empty table.

    Computed in one pass: a row is inserted exactly when its file is the earliest file
    of the service holding its key. Rows are counted per (file, key) first, so the
    per-key window sees at most one row per file.
    """
    frames = []
    for service in ("yellow", "green"):
        rows = to_common(read_trips(spark, base_dir, service), service,
                         ["source_file", "VendorID", "pickup_datetime", "dropoff_datetime",
                          "PULocationID", "DOLocationID", "fare_amount", "trip_distance"])
        per_key = (spread(rows).select("service", "source_file", F.unhex(hex_key_of()).alias("_k"))
                   .groupBy("service", "source_file", "_k").agg(F.count(F.lit(1)).alias("_n"))
                   .withColumn("_fm", file_month(F.col("source_file"))))
        frames.append(per_key)
    per_key = frames[0].unionByName(frames[1])
    first = F.min("_fm").over(Window.partitionBy("service", "_k"))
    per_key = per_key.withColumn("_first", first)
    out = (per_key.groupBy("service", "source_file")
           .agg(F.sum("_n").alias("rows_read"),
                F.coalesce(F.sum(F.when(F.col("_fm") == F.col("_first"), F.col("_n"))),
                           F.lit(0)).alias("rows_inserted")))
    return out.withColumn("rows_skipped", F.col("rows_read") - F.col("rows_inserted"))


# ---------------------------------------------------------------- warehouse load


def monthly_snapshot(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                     service: str = "yellow", year: int = 2024, month: int = 11) -> DataFrame:
    """Replace the per-month snapshot table ``<warehouse>/<service>_tripdata_<yyyy>_<MM>``
    with the month's rows keyed on five fields (repeats kept) and return it."""
    warehouse = warehouse or run_folder(spark, "snapshot")
    rows = month_rows(spark, base_dir, service, year, month)
    path = f"{warehouse}/{service}_tripdata_{year:04d}_{month:02d}"
    keyed_rows(spread(rows), service, "binary").drop("source_file").write.mode("overwrite").parquet(path)
    return read_target(spark, path, target_schema(rows, service, "binary"))


def land_raw_month(rows: DataFrame, path: str, service: str) -> None:
    """Keep the month's raw rows as plain CSV with a header (one folder per month)."""
    (rows.select(*service_columns(service)).write.mode("overwrite")
     .option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))


def load_month_warehouse(spark: SparkSession, base_dir: str, warehouse: str,
                         service: str = "yellow", year: int = 2024, month: int = 11) -> dict:
    """Land, snapshot and merge one monthly file into ``<warehouse>/<service>_tripdata_wh``.

    Steps: land the raw month as plain CSV; replace the month's snapshot table of rows
    keyed on five fields; create the target if absent, partitioned by ``pickup_date``;
    append the snapshot rows whose key the target lacks. Rows are rebalanced by day
    before the write, so each day's rows go to few files and a very large day is split
    across writers by adaptive execution.
    """
    rows = month_rows(spark, base_dir, service, year, month)
    land_raw_month(rows, f"{warehouse}/landing/{service}_tripdata_{year:04d}-{month:02d}.csv", service)
    snapshot = monthly_snapshot(spark, base_dir, warehouse, service, year, month)
    target = f"{warehouse}/{service}_tripdata_wh"
    schema = target_schema(rows, service, "binary", with_pickup_date=True)
    create_table_if_absent(spark, target, schema, ("pickup_date",))
    staged = snapshot.withColumn("pickup_date", F.to_date(pickup_col(service)))
    new = new_month_rows(spark, staged, read_target(spark, target, schema), service, year, month,
                         by_partition=True)
    seen = Observation(f"wh_{service}_{year}_{month}_{uuid.uuid4().hex[:8]}")
    append_rows(new.hint("rebalance", "pickup_date").observe(seen, F.count(F.lit(1)).alias("inserted")),
                target, schema, ("pickup_date",))
    return {"file": monthly_file_name(service, year, month), "rows_inserted": seen.get["inserted"]}


def day_runs(days: list) -> list[tuple]:
    """Sorted dates collapsed into half-open runs [first, last + 1 day) of consecutive
    days."""
    runs = []
    for d in sorted(days):
        if runs and runs[-1][1] == d:
            runs[-1] = (runs[-1][0], d + dt.timedelta(days=1))
        else:
            runs.append((d, d + dt.timedelta(days=1)))
    return runs


# Pickup-time ranges in one filter; each is a term of a single expression.
MAX_RANGES = 64


def _wall(d) -> F.Column:
    return F.lit(d.strftime("%Y-%m-%d 00:00:00")).cast("timestamp_ntz")


def pruned_target(spark: SparkSession, batch: DataFrame, target: DataFrame, service: str,
                  by_partition: bool = True) -> DataFrame:
    """The part of a target that can hold a batch row's fingerprint.

    A batch row with a pickup and a dropoff shares its key only with rows of the same
    pickup text (the key text has fixed-width timestamps; only a missing timestamp lets
    the concatenation shift), so only target rows picked up on the batch's pickup days can
    match. A row without a pickup has the key text of one picked up when it ended and without
    a dropoff, so its dropoff day counts as well; and if the batch lacks any timestamp, rows
    that lack one are kept. With ``by_partition`` the target is partitioned by
    ``pickup_date`` and other partitions are pruned; otherwise the days become pickup-time
    ranges pushed to the Parquet scan (the loads write each append sorted by pickup, so row
    groups cover narrow time ranges). Many scattered days are joined into at most
    ``MAX_RANGES`` ranges, which may cover days between them. The batch's distinct pickup
    days (bounded by the calendar, not by the rows) are all that reaches the driver.
    """
    pickup, dropoff = F.col(pickup_col(service)), F.col(dropoff_col(service))
    summary = batch.agg(F.count_if(pickup.isNull() | dropoff.isNull()).alias("missing"),
                        F.collect_set(F.to_date(F.coalesce(pickup, dropoff))).alias("days")).first()
    days = summary.days
    if by_partition:
        wanted = F.col("pickup_date").isin(days) if days else F.lit(False)
    else:
        wanted, runs = F.lit(False), day_runs(days) if days else []
        step = max(1, -(-len(runs) // MAX_RANGES))
        for k in range(0, len(runs), step):
            lo, hi = runs[k][0], runs[min(k + step, len(runs)) - 1][1]
            wanted = wanted | ((pickup >= _wall(lo)) & (pickup < _wall(hi)))
    if summary.missing > 0:
        wanted = wanted | (F.col("pickup_date").isNull() if by_partition else pickup.isNull() | dropoff.isNull())
    return target.where(wanted)


def trips_by_pickup_day(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                        service: str = "yellow") -> DataFrame:
    """Rewrite a trip table partitioned by ``pickup_date`` (the calendar date of the
    pickup; NULL pickups go to the default partition) and return it."""
    warehouse = warehouse or run_folder(spark, "by-day")
    rows = read_trips(spark, base_dir, service)
    out = rows.withColumn("pickup_date", F.to_date(pickup_col(service)))
    path = f"{warehouse}/{service}_trips_by_day"
    (out.hint("rebalance", "pickup_date").write.mode("overwrite")
     .partitionBy("pickup_date").parquet(path))
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)


# ---------------------------------------------------------------- zone and green loads


def zone_lookup_load(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the zone table with the lookup, null tokens read as NULL, and return it."""
    warehouse = warehouse or run_folder(spark, "zones")
    path = f"{warehouse}/zones"
    zones = clean_zones(read_table(spark, base_dir, "taxi_zones"))
    zones.write.mode("overwrite").parquet(path)
    return spark.read.schema(zones.schema).parquet(path)


# Per-partition offsets are one row per input partition; beyond this they are joined
# without broadcast.
MAX_BROADCAST_PARTITIONS = 1_000_000


def with_consecutive_index(df: DataFrame, name: str = "index", staging: str | None = None) -> DataFrame:
    """Number the rows 0..n-1 without gaps or repeats, without a global sort.

    Each task numbers its own rows; a second, tiny aggregation gives every partition
    its row count, and the running total of those counts (one row per partition) is
    the offset added to the local numbers. The numbered rows are read twice (for the
    counts and for the result), so they must come out the same both times: a scan of
    stored files does; anything else should be given a ``staging`` folder, where the
    locally numbered rows are written once and read back.
    """
    local = df.withColumns({"_pid": F.spark_partition_id(),
                            "_mid": F.monotonically_increasing_id()})
    if staging is not None:
        local.write.mode("overwrite").parquet(staging)
        local = local.sparkSession.read.schema(local.schema).parquet(staging)
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_start"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_start",
                           F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (local.join(broadcast_if_small(offsets, MAX_BROADCAST_PARTITIONS), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_start"))
            .drop("_pid", "_mid", "_start", "_offset"))


def ingest_green_parquet_with_zones(spark: SparkSession, base_dir: str,
                                    warehouse: str | None = None, month: str = "2024-11",
                                    batch_size: int = 100_000) -> DataFrame:
    """Replace the zone table, then replace the green trip table with the rows of the
    green file of ``month`` ('YYYY-MM'), numbered 0..n-1 in ``index``.

    Files are written with at most ``batch_size`` rows each; rows per batch and in
    total go to ``<warehouse>/green_load_report``. Returns the trip table.
    """
    warehouse = warehouse or run_folder(spark, "green-ingest")
    zone_lookup_load(spark, base_dir, warehouse)
    year, mon = int(month[:4]), int(month[5:7])
    rows = month_rows(spark, base_dir, "green", year, mon)
    indexed = with_consecutive_index(rows, staging=f"{warehouse}/green_numbering")
    path = f"{warehouse}/green_taxi_data"
    indexed.write.mode("overwrite").option("maxRecordsPerFile", batch_size).parquet(path)
    table = spark.read.schema(indexed.schema).parquet(path)
    report = (table.groupBy(F.floor(F.col("index") / batch_size).alias("batch"))
              .agg(F.count(F.lit(1)).alias("rows")))
    total = table.agg(F.lit(None).cast("bigint").alias("batch"), F.count(F.lit(1)).alias("rows"))
    report.unionByName(total).write.mode("overwrite").parquet(f"{warehouse}/green_load_report")
    return table


def backfill_warehouse(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                       service: str = "yellow", first: str | None = None,
                       last: str | None = None) -> DataFrame:
    """Warehouse-style backfill of the months ``first``..``last`` ('YYYY-MM',
    inclusive) into the day-partitioned target, with the result of loading them one by
    one: per five-field key, the rows of the earliest file in the range; keys already
    in the target are skipped. A stopped run can be repeated. Returns the target table."""
    warehouse = warehouse or run_folder(spark, "backfill-wh")
    trips = read_trips(spark, base_dir, service)
    fm = file_month(F.col("source_file"))
    if first:
        trips = trips.where(fm >= F.to_date(F.lit(first + "-01")))
    if last:
        trips = trips.where(fm <= F.to_date(F.lit(last + "-01")))
    target = f"{warehouse}/{service}_tripdata_wh"
    schema = target_schema(trips, service, "binary", with_pickup_date=True)
    create_table_if_absent(spark, target, schema, ("pickup_date",))
    keyed = keyed_rows(spread(trips), service, "binary").withColumn("_fm", file_month(F.col("source_file")))
    staging = f"{warehouse}/{service}_backfill_wh_staging"
    keyed.write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(keyed.schema).parquet(staging)
    first_rows = (earliest_file_rows(staged, "unique_row_id", "_fm").drop("_fm", "source_file")
                  .withColumn("pickup_date", F.to_date(pickup_col(service))))
    new = new_range_rows(spark, first_rows, read_target(spark, target, schema), service, by_partition=True)
    append_rows(new.hint("rebalance", "pickup_date"), target, schema, ("pickup_date",))
    return read_target(spark, target, schema)


def warehouse_data_dictionary(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load both services' months into the day-partitioned warehouse tables, then list their columns:
    table_name, position (from 1), column_name, description and filled, the number of rows with a
    value. Descriptions are read from the stored tables, which keep them with their columns."""
    warehouse = warehouse or run_folder(spark, "dictionary")
    parts = []
    for service in LAYOUTS:
        backfill_warehouse(spark, base_dir, warehouse, service)
        stored = spark.read.parquet(f"{warehouse}/{service}_tripdata_wh").drop("pickup_date")
        about = [(f"{service}_tripdata", i, f.name, f.metadata.get("comment")) for i, f in enumerate(stored.schema, 1)]
        columns = spark.createDataFrame(about, "table_name string, position int, column_name string, description string")
        filled = stored.agg(*[F.count(c).alias(c) for c in stored.columns]).unpivot([], stored.columns, "column_name", "filled")
        parts.append(columns.join(F.broadcast(filled), "column_name").select(*columns.columns, "filled"))
    return parts[0].unionByName(parts[1])


def earlier_month(year: int, month: int) -> str:
    """'YYYY-MM' of the month before ``year``-``month``."""
    return f"{year - (month == 1):04d}-{(month - 2) % 12 + 1:02d}"


# ---------------------------------------------------------------- reference SQL (DuckDB)

_YELLOW_COLS = ", ".join(LAYOUTS["yellow"])


# Every yellow file loaded in month order with the seven-field merge: per key, the rows of
# the earliest file holding it.
BACKFILL_MONTHS_SQL = f"""
WITH k AS (SELECT {hex_key_sql('tpep_')} AS unique_row_id, regexp_replace(source_file, '\\.gz$', '') AS filename,
                  {_YELLOW_COLS}, {FILE_MONTH_SQL} AS fm FROM yellow_trips),
f AS (SELECT *, MIN(fm) OVER (PARTITION BY unique_row_id) AS first_fm FROM k)
SELECT unique_row_id, filename, {_YELLOW_COLS} FROM f WHERE fm = first_fm
"""

MONTHLY_LOADS_IN_ORDER_SQL = BACKFILL_MONTHS_SQL

LOAD_ROW_COUNTS_SQL = f"""
WITH k AS (
  SELECT 'yellow' AS service, source_file, {hex_key_sql('tpep_')} AS k FROM yellow_trips
  UNION ALL
  SELECT 'green', source_file, {hex_key_sql('lpep_')} FROM green_trips),
c AS (SELECT service, source_file, k, COUNT(*) AS n, {FILE_MONTH_SQL} AS fm FROM k GROUP BY 1, 2, 3),
f AS (SELECT *, MIN(fm) OVER (PARTITION BY service, k) AS first_fm FROM c)
SELECT service, source_file, CAST(SUM(n) AS BIGINT) AS rows_read,
       CAST(COALESCE(SUM(n) FILTER (WHERE fm = first_fm), 0) AS BIGINT) AS rows_inserted,
       CAST(SUM(n) - COALESCE(SUM(n) FILTER (WHERE fm = first_fm), 0) AS BIGINT) AS rows_skipped
FROM f GROUP BY 1, 2
"""

# Every yellow file loaded in month order with the five-field merge, with the pickup day.
BACKFILL_WAREHOUSE_SQL = f"""
WITH k AS (SELECT {binary_key_sql('tpep_')} AS unique_row_id, regexp_replace(source_file, '\\.gz$', '') AS filename,
                  {_YELLOW_COLS}, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, {FILE_MONTH_SQL} AS fm
           FROM yellow_trips),
f AS (SELECT *, MIN(fm) OVER (PARTITION BY unique_row_id) AS first_fm FROM k)
SELECT unique_row_id, filename, {_YELLOW_COLS}, pickup_date FROM f WHERE fm = first_fm
"""

MONTHLY_FILE_SCAN_SQL = """
SELECT source_file, VendorID, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, CAST(NULL AS DOUBLE) AS ehail_fee, improvement_surcharge,
       total_amount, CAST(NULL AS BIGINT) AS trip_type, congestion_surcharge
FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-11.csv.gz'
"""

MONTHLY_SNAPSHOT_SQL = f"""
SELECT {binary_key_sql('tpep_')} AS unique_row_id, regexp_replace(source_file, '\\.gz$', '') AS filename,
       {_YELLOW_COLS}
FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-11.csv.gz'
"""

TRIPS_BY_PICKUP_DAY_SQL = "SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_trips"



def _filled_sql(service: str, prefix: str) -> str:
    columns = ["unique_row_id", "filename", *LAYOUTS[service]]
    counts = ", ".join(f"({i}, '{c}', count({c}))" for i, c in enumerate(columns, 1))
    return f"""
SELECT '{service}_tripdata' AS table_name, CAST(c[1] AS INTEGER) AS position, c[2] AS column_name, c[3] AS filled FROM (
  SELECT unnest([{counts}]) AS c FROM (
    SELECT *, MIN(fm) OVER (PARTITION BY unique_row_id) AS first_fm FROM (
      SELECT *, {binary_key_sql(prefix)} AS unique_row_id, source_file AS filename, {FILE_MONTH_SQL} AS fm FROM {service}_trips))
  WHERE fm = first_fm)"""


# How often each column of the loaded warehouse tables is filled; the descriptions are left out.
WAREHOUSE_DATA_DICTIONARY_SQL = _filled_sql("yellow", "tpep_") + " UNION ALL " + _filled_sql("green", "lpep_")

ZONE_LOOKUP_LOAD_SQL = """
SELECT LocationID,
       CASE WHEN Borough IN ('NA', 'N/A') THEN NULL ELSE Borough END AS Borough,
       CASE WHEN Zone IN ('NA', 'N/A') THEN NULL ELSE Zone END AS Zone,
       CASE WHEN service_zone IN ('NA', 'N/A') THEN NULL ELSE service_zone END AS service_zone
FROM taxi_zones
"""
