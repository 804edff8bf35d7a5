"""Insert-only merges and loads over small hand-written trip tables."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from meterline.operators import merge
from meterline.operators.merge import earliest_file_rows, insert_only_new, new_rows_in_order
from meterline.plans import loads
from meterline.sources.trips import YELLOW_COLUMNS

YELLOW_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, source_file string")


def trip(file_month, day, vendor=1, pu=10, do=20, fare=10.0, dist=1.0, extra=0.0):
    y, m = file_month
    p = dt.datetime(2024, 1, day, 8, 0, 0)
    return (vendor, p, p + dt.timedelta(minutes=9), 1, dist, 1, "N", pu, do, 1, fare, extra,
            0.5, 0.0, 0.0, 1.0, fare + 1.5, 2.5, f"yellow_tripdata_{y:04d}-{m:02d}.csv.gz")


def write_yellow(spark, base, rows):
    spark.createDataFrame(rows, YELLOW_SCHEMA).write.mode("overwrite").parquet(f"{base}/yellow_trips.parquet")


def test_insert_only_new_keeps_new_repeats_and_skips_known(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    batch = spark.createDataFrame([("a", 9), ("b", 2), ("b", 3)], "k string, v int")
    first = insert_only_new(batch, target, "k")
    target2 = target.unionByName(first)
    second = insert_only_new(batch, target2, "k")
    assert sorted(target2.unionByName(second).collect()) == [("a", 1), ("b", 2), ("b", 3)]


def test_earliest_file_rows_keeps_all_rows_of_first_file(spark):
    rows = spark.createDataFrame([("b", 1, "jan-1"), ("b", 1, "jan-2"), ("b", 2, "feb"),
                                  ("c", 2, "feb"), ("c", 3, "mar")], "k string, m int, tag string")
    got = sorted(r.tag for r in earliest_file_rows(rows, "k", "m").collect())
    assert got == ["feb", "jan-1", "jan-2"]


@pytest.mark.parametrize("most", [merge.MAX_BROADCAST_KEYS, 0])
def test_new_rows_in_order_stay_where_they_are_read(spark, monkeypatch, most):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", most)
    rows = [(f"k{n % 40}", n % 3, n) for n in range(100)] + [("hot", m, m) for m in (2, 1, 1, 3)] + [("k1", None, -1)]
    batch = (spark.createDataFrame(rows, "k string, m int, tag int").repartition(5)
             .withColumn("part", F.spark_partition_id()).localCheckpoint())
    target = spark.createDataFrame([("k3",), ("k3",), ("k39",), ("other",)], "k string")
    with new_rows_in_order(batch, target, "k", "m") as new:
        got = new.withColumn("now", F.spark_partition_id()).collect()
    want = insert_only_new(earliest_file_rows(batch, "k", "m"), target, "k").collect()
    assert sorted(r.tag for r in got) == sorted(r.tag for r in want) and 0 < len(got) < 100
    assert most == 0 or all(r.part == r.now for r in got)


def test_earliest_file_rows_with_a_hot_key(spark):
    hot = spark.range(30000).select(F.lit("hot").alias("k"), (F.col("id") % 3).cast("int").alias("m"))
    cold = spark.range(1000).select(F.col("id").cast("string").alias("k"), F.lit(5).alias("m"))
    got = earliest_file_rows(hot.unionByName(cold), "k", "m")
    assert got.count() == 10000 + 1000


def test_backfill_equals_month_by_month_and_rerun_adds_nothing(spark, workdir):
    base = f"{workdir}/tables"
    rows = [trip((2024, 1), 3), trip((2024, 1), 3), trip((2024, 1), 4),
            trip((2024, 2), 3), trip((2024, 2), 5), trip((2024, 2), 5, fare=-10.0),
            trip((2024, 3), 4), trip((2024, 3), 6, vendor=None, pu=None)]
    write_yellow(spark, base, rows)
    backfilled = loads.backfill_months(spark, base, f"{workdir}/wh1")
    in_order = loads.monthly_loads_in_order(spark, base, f"{workdir}/wh2")
    cols = ["unique_row_id", "filename", *YELLOW_COLUMNS]
    a = sorted(backfilled.select(cols).collect())
    b = sorted(in_order.select(cols).collect())
    assert a == b
    # January: key A twice and key B; February: two new keys (a charge and its refund);
    # March: one new key (its repeat of key B is skipped).
    assert len(a) == 2 + 1 + 2 + 1
    again = loads.backfill_months(spark, base, f"{workdir}/wh1")
    assert again.count() == len(a)


def test_monthly_load_rerun_inserts_nothing(spark, workdir):
    base = f"{workdir}/tables"
    write_yellow(spark, base, [trip((2024, 1), 3), trip((2024, 2), 3), trip((2024, 2), 7),
                               trip((2024, 2), 7)])
    wh = f"{workdir}/wh"
    first = loads.load_month_relational(spark, base, wh, "yellow", 2024, 1)
    second = loads.load_month_relational(spark, base, wh, "yellow", 2024, 2)
    third = loads.load_month_relational(spark, base, wh, "yellow", 2024, 2)
    assert (first["rows_inserted"], second["rows_inserted"], third["rows_inserted"]) == (1, 2, 0)
    assert second["rows_read"] == 3


def test_warehouse_load_partitions_by_day_and_matches_on_five_fields(spark, workdir):
    base = f"{workdir}/tables"
    write_yellow(spark, base, [trip((2024, 1), 3), trip((2024, 2), 3, fare=-10.0),
                               trip((2024, 2), 9)])
    wh = f"{workdir}/wh"
    loads.load_month_warehouse(spark, base, wh, "yellow", 2024, 1)
    out = loads.load_month_warehouse(spark, base, wh, "yellow", 2024, 2)
    assert out["rows_inserted"] == 1
    table = spark.read.parquet(f"{wh}/yellow_tripdata_wh")
    assert sorted(str(r.pickup_date) for r in table.select("pickup_date").collect()) == ["2024-01-03", "2024-01-09"]
    landed = spark.read.option("header", True).csv(f"{wh}/landing/yellow_tripdata_2024-02.csv")
    assert landed.count() == 2


@pytest.mark.parametrize("load, name, partitions", [
    (loads.load_month_relational, "yellow_tripdata", []),
    (loads.load_month_warehouse, "yellow_tripdata_wh", ["pickup_date"])])
def test_load_that_stopped_while_writing_can_be_run_again(spark, workdir, load, name, partitions):
    base = f"{workdir}/tables"
    write_yellow(spark, base, [trip((2024, 1), 3), trip((2024, 2), 3), trip((2024, 2), 7, extra=1.0),
                               trip((2024, 2), 7), trip((2024, 2), 7), trip((2024, 2), 9)])
    for month in (1, 2):
        load(spark, base, f"{workdir}/whole", "yellow", 2024, month)
    whole = spark.read.parquet(f"{workdir}/whole/{name}")
    rows = sorted(whole.collect(), key=str)
    assert len(rows) == 5
    # Of the second month one of three rows with the same key arrived, and no other row.
    arrived = [r for r in rows if r.filename.endswith("01.csv")] + [r for r in rows if r.extra == 1.0]
    (spark.createDataFrame(arrived, whole.schema).write.partitionBy(*partitions)
     .parquet(f"{workdir}/stopped/{name}"))
    again = [load(spark, base, f"{workdir}/stopped", "yellow", 2024, 2)["rows_inserted"] for _ in range(2)]
    assert again == [3, 0]
    assert sorted(spark.read.parquet(f"{workdir}/stopped/{name}").collect(), key=str) == rows


def test_consecutive_index_has_no_gaps(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 3).alias("x"))
    idx = sorted(r["index"] for r in loads.with_consecutive_index(df).collect())
    assert idx == list(range(1000))


def test_pruned_target_matches_full_scan(spark, workdir):
    base = f"{workdir}/tables"
    months = [trip((2024, 1), d, fare=10.0 + d) for d in range(1, 29)]
    late = [trip((2024, 2), 5, fare=15.0), trip((2024, 2), 27, fare=1.0), trip((2024, 2), 28, fare=38.0)]
    write_yellow(spark, base, months + late)
    wh = f"{workdir}/wh"
    loads.load_month_relational(spark, base, wh, "yellow", 2024, 1)
    out = loads.load_month_relational(spark, base, wh, "yellow", 2024, 2)
    # Days 5 and 28 repeat January keys; day 27 with another fare is a new key.
    assert out["rows_inserted"] == 1
    table = spark.read.parquet(f"{wh}/yellow_tripdata")
    batch = spark.read.parquet(f"{wh}/yellow_tripdata_staging")
    pruned = loads.pruned_target(spark, batch, table, "yellow", by_partition=False)
    assert 0 < pruned.count() < table.count()
    from tests.test_plans import plan_text
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan_text(pruned)


def test_batch_size_does_not_change_the_load(spark, sf001, workdir):
    small = loads.ingest_green_parquet_with_zones(spark, sf001, f"{workdir}/a", "2024-03", batch_size=7)
    large = loads.ingest_green_parquet_with_zones(spark, sf001, f"{workdir}/b", "2024-03", batch_size=100000)
    cols = [c for c in small.columns if c != "index"]
    from tests.helpers import rows_of
    assert rows_of(small.select(cols).collect()) == rows_of(large.select(cols).collect())
    assert sorted(r["index"] for r in small.collect()) == list(range(small.count()))
    report = spark.read.parquet(f"{workdir}/a/green_load_report")
    per_batch = [r.rows for r in report.where("batch IS NOT NULL").collect()]
    assert max(per_batch) <= 7 and sum(per_batch) == small.count()


def test_warehouse_target_is_pruned_by_partition(spark, workdir):
    base = f"{workdir}/tables"
    write_yellow(spark, base, [trip((2024, 1), d) for d in range(1, 20)] + [trip((2024, 2), 3, fare=-10.0)])
    wh = f"{workdir}/wh"
    loads.load_month_warehouse(spark, base, wh, "yellow", 2024, 1)
    batch = loads.monthly_snapshot(spark, base, wh, "yellow", 2024, 2)
    schema = loads.target_schema(spark.read.parquet(f"{base}/yellow_trips.parquet"), "yellow", "binary",
                                 with_pickup_date=True)
    target = loads.read_target(spark, f"{wh}/yellow_tripdata_wh", schema)
    pruned = loads.pruned_target(spark, batch, target, "yellow")
    from tests.test_plans import plan_text
    assert "PartitionFilters: [isnotnull(pickup_date" in plan_text(pruned)
    assert pruned.count() == 1


def test_empty_trip_table_loads_nothing(spark, workdir):
    base = f"{workdir}/tables"
    write_yellow(spark, base, [])
    assert loads.monthly_loads_in_order(spark, base, f"{workdir}/wh1").count() == 0
    assert loads.backfill_months(spark, base, f"{workdir}/wh2").count() == 0


def test_green_backfill_matches_sql(spark, sf001, workdir):
    from meterline.plans.oracle_views import FILE_MONTH_SQL, hex_key_sql
    from meterline.sources.trips import GREEN_COLUMNS
    from tests.helpers import assert_matches_sql

    cols = ", ".join(GREEN_COLUMNS)
    sql = f"""
    WITH k AS (SELECT {hex_key_sql('lpep_')} AS unique_row_id,
                      regexp_replace(source_file, '\\.gz$', '') AS filename, {cols},
                      {FILE_MONTH_SQL} AS fm FROM green_trips),
    f AS (SELECT *, MIN(fm) OVER (PARTITION BY unique_row_id) AS first_fm FROM k)
    SELECT unique_row_id, filename, {cols} FROM f WHERE fm = first_fm
    """
    got = loads.backfill_months(spark, sf001, f"{workdir}/wh", service="green")
    assert_matches_sql(got, sf001, sql)


def test_green_warehouse_month_matches_sql(spark, sf001, workdir):
    from meterline.plans.oracle_views import FILE_MONTH_SQL, binary_key_sql
    from tests.helpers import duckdb_query

    wh = f"{workdir}/wh"
    loads.backfill_warehouse(spark, sf001, wh, "green", last="2024-01")
    out = loads.load_month_warehouse(spark, sf001, wh, "green", 2024, 2)
    sql = f"""
    WITH k AS (SELECT {binary_key_sql('lpep_')} AS k, {FILE_MONTH_SQL} AS fm FROM green_trips)
    SELECT COUNT(*) FROM k WHERE fm = '2024-02'
      AND k NOT IN (SELECT k FROM k WHERE fm < '2024-02')
    """
    (expected,), = duckdb_query(sf001, sql)[1]
    assert out["rows_inserted"] == expected
    again = loads.load_month_warehouse(spark, sf001, wh, "green", 2024, 2)
    assert again["rows_inserted"] == 0


def test_pruning_holds_for_many_scattered_days_and_missing_timestamps(spark):
    schema = "id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
    at = lambda n: dt.datetime(2005, 1, 1, 9) + dt.timedelta(days=n)
    batch = spark.createDataFrame([(n, at(2 * n), at(2 * n)) for n in range(5000)] + [(-1, None, at(0))], schema)
    rows = [(1, at(0), at(0)), (2, at(9998), at(9998)), (3, None, at(5)), (4, at(-400), None), (5, at(-400), at(-400))]
    kept = loads.pruned_target(spark, batch, spark.createDataFrame(rows, schema), "yellow", by_partition=False)
    assert sorted(r.id for r in kept.collect()) == [1, 2, 3, 4]


def test_a_target_that_cannot_be_read_is_left_alone(spark, workdir):
    folder = Path(workdir, "table")
    folder.mkdir()
    (folder / "part-0.parquet").write_text("deliberately not Parquet, made up for this test")
    with pytest.raises(Exception, match="part-0.parquet"):
        loads.create_table_if_absent(spark, str(folder), StructType([StructField("a", LongType())]))
    assert [p.name for p in folder.iterdir()] == ["part-0.parquet"]


def test_new_targets_describe_their_columns(spark, workdir, sf001):
    rows = spark.read.parquet(f"{sf001}/green_trips.parquet")
    schema = loads.target_schema(rows, "green", "binary", with_pickup_date=True)
    loads.create_table_if_absent(spark, f"{workdir}/table", schema)
    stored = spark.read.parquet(f"{workdir}/table").schema
    assert all(f.metadata["comment"] for f in stored) and stored.names == schema.names
