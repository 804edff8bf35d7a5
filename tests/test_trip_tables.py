"""Settled trips, running totals, the data dictionary, repeated backfills and the vector index."""

import datetime as dt
import math

import pytest

from meterline.plans import loads, reconcile, settled, under_way, vectors
from meterline.sources.trips import COLUMN_TYPES, COMMON_COLUMNS, GREEN_COLUMNS, YELLOW_COLUMNS
from tests.helpers import assert_matches_sql, rows_of, write_table

AT = dt.datetime(2024, 3, 1, 9)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", [
    (settled, "settled_trips"), (under_way, "peak_trips_under_way"), (under_way, "cabs_needed_by_zone"),
    (vectors, "stored_vector_search"), (reconcile, "load_differences"), (loads, "warehouse_data_dictionary")])
def test_matches_reference_sql(spark, data_root, sample, module, name):
    base = f"{data_root}/{sample}"
    found = getattr(module, name)(spark, base)
    if name == "warehouse_data_dictionary":
        assert all(r.description for r in found.collect())
        found = found.drop("description")
    assert_matches_sql(found, base, getattr(module, name.upper() + "_SQL"))


def trip(file, fare, total, **other):
    """A made-up yellow record in the common layout."""
    values = {"source_file": f"yellow_tripdata_{file}.csv.gz", "VendorID": 1, "pickup_datetime": AT,
              "dropoff_datetime": AT, "fare_amount": fare, "total_amount": total, "extra": 0.0} | other
    return ("yellow", *[values.get(c) for c in COMMON_COLUMNS])


def test_one_refund_cancels_several_records(spark):
    rows = [trip("2024-03", 9.0, 9.0, passenger_count=1), trip("2024-04", 9.0, 9.0, passenger_count=2),
            trip("2024-04", -9.0, -9.0), trip("2024-05", -9.0, -9.0), trip("2024-05", -9.0, -9.0),
            trip("2024-03", 8.0, 9.0), trip("2024-04", -8.0, 9.0),  # only one amount negated
            trip("2024-03", 7.0, 7.0, PULocationID=4), trip("2024-04", -7.0, -7.0),  # another zone
            trip("2024-03", 6.0, None), trip("2024-04", -6.0, -0.0),  # a missing amount faces a zero
            trip("2024-03", 0.0, 0.0), trip("2024-03", 0.0, None),  # nothing charged
            trip("2024-03", 0.0, -5.0), trip("2024-03", -0.0, 5.0)]
    schema = "service string, source_file string, " + ", ".join(f"{c} {COLUMN_TYPES[c]}" for c in COMMON_COLUMNS[1:])
    judged = settled.judge_records(spark.createDataFrame(rows, schema)).collect()
    assert sum(r.copies for r in judged) == len(rows)
    assert sorted((r.fare_amount, r.source_file[16:23], r.copies) for r in judged if r.fate == "repeated") == [(-9.0, "2024-05", 2)]
    assert sorted((r.fare_amount, r.total_amount) for r in judged if r.fate == "cancelled") == [
        (-9.0, -9.0), (0.0, -5.0), (0.0, 5.0), (9.0, 9.0), (9.0, 9.0)]


def test_set_aside_rows_are_stored(spark, data_root, workdir):
    base = f"{data_root}/odd"
    kept = settled.settled_trips(spark, base, workdir).count()
    aside = settled.set_aside_trips(spark, workdir).collect()
    stored = sum(spark.read.parquet(f"{base}/{s}_trips.parquet").count() for s in ("yellow", "green"))
    assert kept + sum(r.copies for r in aside) == stored
    assert {r.fate for r in aside} == {"repeated", "cancelled"}


def test_trips_of_earlier_days_count_at_midnight(spark, data_root, workdir):
    def day(d, hour):
        return dt.datetime(2024, 3, d, hour)
    rows = [(day(1, 22), day(3, 1)), (day(1, 23), day(2, 0)), (day(1, 23), day(2, 5)), (day(2, 6), day(2, 7)),
            (day(3, 1), day(3, 2)), (day(3, 4), day(3, 4)), (day(5, 1), None)]
    write_table(spark, workdir, "yellow_trips", rows, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    write_table(spark, workdir, "green_trips", [], "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz")
    found = under_way.peak_trips_under_way(spark, workdir).collect()
    assert sorted((r.pickup_date.day, r.peak_trips, r.peak_at) for r in found) == [
        (1, 3, day(1, 23)), (2, 2, day(2, 0)), (3, 1, day(3, 0))]


def test_no_task_orders_a_whole_service(spark, data_root):
    plan = under_way.peak_trips_under_way(spark, f"{data_root}/sf0.01")._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # Moments are ordered hour by hour; only the totals of hours are ordered for a service.
    assert len(windows) == 2 and sum("_hour" in line.split("], [")[1] for line in windows) >= 1


def test_search_uses_the_stored_index(spark, workdir):
    good, opposite = [1.0] + [0.5] * 7, [-1.0] + [-0.5] * 7
    page = [(1, 10, good), (2, 10, [2 * x for x in good]), (3, 11, opposite), (4, 11, [math.nan] + good[1:]),
            (5, 12, [math.inf] + good[1:]), (6, 12, None), (7, 12, []), (8, 12, [0.0] * 8), (9, 12, good[:4]), (10, 13, [None] + good[1:])]
    schema = "passage_id bigint, doc_id bigint, embedding array<float>"
    write_table(spark, workdir, "page_vectors", page, schema)
    write_table(spark, workdir, "question_vectors", [(1, good), (2, good[:4]), (3, [math.nan] * 8), (4, None), (5, good[:3])],
                "prompt_id bigint, embedding array<float>")
    vectors.vector_index_rebuild(spark, workdir, f"{workdir}/index")
    write_table(spark, workdir, "page_vectors", [], schema)
    found = vectors.stored_vector_search(spark, workdir, f"{workdir}/index").collect()
    assert sorted((r.prompt_id, r["rank"], r.passage_id, r.doc_id, round(r.score, 9)) for r in found) == [
        (1, 1, 1, 10, 1.0), (1, 2, 2, 10, 1.0), (1, 3, 3, 11, -1.0), (2, 1, 9, 12, 1.0)]


def test_many_copies_are_ranked_by_id(spark):
    rows = [(i, [float(x) for x in range(1, 12)]) for i in range(9000)] + [(9001, [1.0] * 11)]
    table = spark.createDataFrame(rows, "id bigint, v array<double>").repartition(5)
    found = vectors.nearest_to_questions(table, table.where("id IN (0, 9001)"), "id", "v").collect()
    assert sorted((r.question_id, r["rank"], r.neighbor_id) for r in found) == [
        (0, 1, 1), (0, 2, 2), (0, 3, 3), (9001, 1, 0), (9001, 2, 1), (9001, 3, 2)]


def test_dictionary_is_the_same_after_a_second_run(spark, data_root, workdir):
    first = rows_of(loads.warehouse_data_dictionary(spark, f"{data_root}/odd", workdir).collect())
    assert rows_of(loads.warehouse_data_dictionary(spark, f"{data_root}/odd", workdir).collect()) == first
    assert len(first) == 2 + len(YELLOW_COLUMNS) + 2 + len(GREEN_COLUMNS)


@pytest.mark.parametrize("backfill,table", [(loads.backfill_months, "yellow_tripdata"), (loads.backfill_warehouse, "yellow_tripdata_wh")])
def test_backfill_completes_a_stopped_one(spark, data_root, workdir, backfill, table):
    base = f"{data_root}/odd"
    whole = backfill(spark, base, f"{workdir}/whole")
    # A run that stopped in the middle of its commit left some of the rows, and only one of those repeated.
    some = whole.dropDuplicates().sample(0.6, seed=3)
    by = ("pickup_date",) if "pickup_date" in whole.columns else ()
    some.write.partitionBy(*by).parquet(f"{workdir}/part/{table}")
    again = backfill(spark, base, f"{workdir}/part")
    assert rows_of(again.collect()) == rows_of(whole.collect())


def test_merge_into_day_partitions_skips_others(spark, workdir):
    schema = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, pickup_date date, n int"
    days = [dt.datetime(2024, 1, d, 8) for d in range(1, 9)]
    rows = [(d, d, d.date(), 0) for d in days] + [(None, days[3], None, 1), (days[5], None, days[5].date(), 2)]
    spark.createDataFrame(rows, schema).write.partitionBy("pickup_date").parquet(f"{workdir}/t")
    target = spark.read.schema(schema).parquet(f"{workdir}/t")
    # The row without a pickup could share its key with one picked up when it ended.
    batch = spark.createDataFrame([(days[0], days[1], days[0].date(), 3), (None, days[5], None, 4)], schema)
    kept = loads.pruned_target(spark, batch, target, "yellow")
    assert sorted(str(r.pickup_date) for r in kept.collect()) == ["2024-01-01", "2024-01-06", "2024-01-06", "None"]
    scan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(pickup_date" in scan or "PartitionFilters: [(cast(pickup_date" in scan
