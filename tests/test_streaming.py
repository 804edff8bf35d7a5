"""Streaming jobs: a stop and restart in the middle gives the batch answer."""

from pathlib import Path

from pyspark.sql import functions as F

from meterline.plans import loads, trip_reports
from meterline.sources import csv_lines
from meterline.streaming import file_loads, running_totals
from tests.helpers import rows_of
from tests.test_csv_lines import HAND
from tests.test_loads import trip, write_yellow

ROWS = [trip((2024, 1), 3), trip((2024, 1), 3), trip((2024, 1), 4),
        trip((2024, 2), 3), trip((2024, 2), 5), trip((2024, 2), 5, fare=-10.0),
        trip((2024, 3), 4), trip((2024, 3), 6, vendor=None, pu=None), trip((2024, 3), 6)]


def _land(spark, table, landing, names):
    (table.where(F.col("source_file").isin(names)).repartition("source_file")
     .write.mode("append").partitionBy("source_file").parquet(landing))


def test_incremental_load_survives_restart(spark, workdir):
    base = f"{workdir}/tables"
    write_yellow(spark, base, ROWS)
    table = spark.read.parquet(f"{base}/yellow_trips.parquet")
    landing, target, ckpt = f"{workdir}/landing", f"{workdir}/target", f"{workdir}/ckpt"
    _land(spark, table, landing, ["yellow_tripdata_2024-01.csv.gz"])
    file_loads.incremental_file_load(spark, landing, target, ckpt, max_files_per_batch=1)
    _land(spark, table, landing, ["yellow_tripdata_2024-02.csv.gz"])
    _land(spark, table, landing, ["yellow_tripdata_2024-03.csv.gz"])
    streamed = file_loads.incremental_file_load(spark, landing, target, ckpt)
    again = file_loads.incremental_file_load(spark, landing, target, ckpt)
    batch = loads.backfill_months(spark, base, f"{workdir}/wh")
    assert rows_of(again.collect()) == rows_of(batch.collect())
    assert streamed.count() == batch.count() == 7


def test_a_batch_cut_off_while_writing_is_replayed_in_full(spark, workdir):
    base = f"{workdir}/tables"
    # Eight rows of one new key, which may be spread over several files.
    write_yellow(spark, base, [trip((2024, 1), 3), *[trip((2024, 2), 5)] * 8, trip((2024, 2), 3)])
    table = spark.read.parquet(f"{base}/yellow_trips.parquet")
    landing, target, ckpt = f"{workdir}/landing", f"{workdir}/target", f"{workdir}/ckpt"
    for month in ("01", "02"):
        _land(spark, table, landing, [f"yellow_tripdata_2024-{month}.csv.gz"])
        whole = rows_of(file_loads.incremental_file_load(spark, landing, target, ckpt).collect())
    # As if the job had stopped before the batch was complete and its commit recorded.
    commit = max((p for p in Path(ckpt, "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    (written,) = Path(target).glob(f"batch-*-{commit.name}")
    files = sorted(written.glob("*.parquet"))
    assert files
    for path in (files[-1], written / "_SUCCESS", commit, commit.with_name(f".{commit.name}.crc")):
        path.unlink(missing_ok=True)
    again = file_loads.incremental_file_load(spark, landing, target, ckpt)
    assert rows_of(again.collect()) == whole and len(whole) == 9


def test_streaming_csv_ingest_equals_typed_scan(spark, workdir):
    lines = spark.createDataFrame(HAND, "source_file string, line_no bigint, line string")
    landing = f"{workdir}/landing"
    files = sorted({f for f, _, _ in HAND})
    _land(spark, lines, landing, files[:1])
    args = (f"{workdir}/trips", f"{workdir}/quarantine", f"{workdir}/ckpt")
    file_loads.streaming_csv_ingest(spark, landing, *args)
    _land(spark, lines, landing, files[1:])
    got = file_loads.streaming_csv_ingest(spark, landing, *args)
    assert rows_of(got.collect()) == rows_of(csv_lines.typed_scan(lines).collect())
    assert spark.read.parquet(args[1]).count() == csv_lines.bad_lines(lines).count()


def test_running_daily_counts_equal_batch(spark, workdir, sf001):
    landing = {}
    for service in ("yellow", "green"):
        table = spark.read.parquet(f"{sf001}/{service}_trips.parquet")
        names = sorted(r.source_file for r in table.select("source_file").distinct().collect())
        landing[service] = f"{workdir}/landing/{service}"
        _land(spark, table, landing[service], names[: len(names) // 2])
    results, ckpt = f"{workdir}/results", f"{workdir}/ckpt"
    running_totals.streaming_daily_counts(spark, landing, results, ckpt)
    for service in ("yellow", "green"):
        table = spark.read.parquet(f"{sf001}/{service}_trips.parquet")
        names = sorted(r.source_file for r in table.select("source_file").distinct().collect())
        _land(spark, table, landing[service], names[len(names) // 2:])
    got = running_totals.streaming_daily_counts(spark, landing, results, ckpt)
    want = trip_reports.daily_trip_summary(spark, sf001).select("service", "pickup_date", "trips", "total_amount")
    assert rows_of(got.select(*want.columns).collect()) == rows_of(want.collect())
