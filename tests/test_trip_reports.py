"""Trip reports on small hand-written tables: NULL ordering, ties, zone names, bounds."""

import datetime as dt

from meterline.plans import trip_reports
from tests.helpers import write_table
from tests.test_loads import YELLOW_SCHEMA

GREEN_SCHEMA = (
    "VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID bigint, PULocationID bigint, DOLocationID bigint, "
    "passenger_count bigint, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type bigint, trip_type bigint, congestion_surcharge double, "
    "source_file string")
ZONES = [(1, "Eastbank", "Alder", "Boro Zone"), (2, "Eastbank", "Birch", "Boro Zone"),
         (3, "Westmoor", "Birch", "Boro Zone"), (4, "Unknown", "NA", "N/A"),
         (5, "N/A", "Cedar", "Airport")]


def green(pickup, pu=1, do=2, dist=1.0, tip=0.0, total=10.0, file="green_tripdata_2024-11.csv.gz"):
    dropoff = pickup + dt.timedelta(minutes=10) if pickup else None
    return (2, pickup, dropoff, "N", 1, pu, do, 1, dist, 8.0, 0.0, 0.5,
            tip, 0.0, None, 1.0, total, 1, 1, 0.0, file)


def _base(spark, workdir, rows):
    base = f"{workdir}/tables"
    write_table(spark, base, "green_trips", rows, GREEN_SCHEMA)
    write_table(spark, base, "yellow_trips", [], YELLOW_SCHEMA)
    write_table(spark, base, "taxi_zones", ZONES,
                "LocationID bigint, Borough string, Zone string, service_zone string")
    return base


D = dt.datetime(2024, 11, 18, 9, 0, 0)


def test_top_pickup_zone_groups_by_name_and_puts_null_sums_first(spark, workdir):
    rows = [green(D, pu=2, total=5.0), green(D, pu=3, total=7.0), green(D, pu=1, total=11.0),
            green(D, pu=99, total=500.0), green(D - dt.timedelta(days=1), pu=1, total=900.0)]
    base = _base(spark, workdir, rows)
    (row,) = trip_reports.top_pickup_zone(spark, base, "2024-11-18").collect()
    assert (row.pickup_zone, row.total_amount) == ("Birch", 12.0)
    rows.append(green(D, pu=4, total=None))
    base = _base(spark, workdir, rows)
    (row,) = trip_reports.top_pickup_zone(spark, base, "2024-11-18").collect()
    assert (row.pickup_zone, row.total_amount) == (None, None)


def test_top_tip_dropoff_zone_ties_go_to_the_smaller_name(spark, workdir):
    rows = [green(D, pu=1, do=2, tip=3.0), green(D, pu=1, do=1, tip=3.0),
            green(D, pu=2, do=5, tip=9.0), green(D, pu=1, do=99, tip=20.0)]
    base = _base(spark, workdir, rows)
    (row,) = trip_reports.top_tip_dropoff_zone(spark, base, "Alder", "2024-11").collect()
    assert (row.dropoff_zone, row.max_tip) == ("Alder", 3.0)
    rows.append(green(D, pu=1, do=5, tip=None))
    base = _base(spark, workdir, rows)
    (row,) = trip_reports.top_tip_dropoff_zone(spark, base, "Alder", "2024-11").collect()
    assert (row.dropoff_zone, row.max_tip) == ("Cedar", None)


def test_top_distance_day_sums_per_day(spark, workdir):
    day1, day2 = dt.datetime(2024, 5, 1, 8), dt.datetime(2024, 5, 2, 8)
    rows = [green(day1, dist=50.0), green(day2, dist=30.0), green(day2, dist=30.0),
            green(day1, dist=160.0), green(day1, dist=None), green(None, dist=90.0)]
    base = _base(spark, workdir, rows)
    (row,) = trip_reports.top_distance_day(spark, base).collect()
    assert (str(row.pickup_date), row.total_distance) == ("2024-05-02", 60.0)


def test_short_trip_bounds(spark, workdir):
    start, end = dt.datetime(2024, 11, 1), dt.datetime(2024, 12, 1)
    rows = [green(start, dist=1.0), green(end, dist=0.5), green(start, dist=1.01),
            green(end - dt.timedelta(seconds=1), dist=0.2), green(start, dist=None),
            green(start, dist=1.0, file="green_tripdata_2024-12.csv.gz")]
    base = _base(spark, workdir, rows)
    (row,) = trip_reports.short_trip_count(spark, base).collect()
    assert row.trip_count == 3


def test_year_count_uses_pickup_year_and_earliest_file(spark, workdir):
    t2019 = dt.datetime(2019, 12, 31, 23, 0)
    t2020 = dt.datetime(2020, 1, 5, 8, 0)
    rows = [green(t2019, file="green_tripdata_2020-01.csv.gz"),
            green(t2020, file="green_tripdata_2020-01.csv.gz"),
            green(t2020, file="green_tripdata_2020-01.csv.gz"),
            green(t2020, file="green_tripdata_2020-02.csv.gz"),
            green(t2020, total=-10.0, file="green_tripdata_2020-02.csv.gz")]
    base = _base(spark, workdir, rows)
    (row,) = trip_reports.green_year_count(spark, base, 2020).collect()
    assert row.key_count == 2
    yearly = {(r.service, r.year): r.rows for r in trip_reports.yearly_counts_loaded(spark, base).collect()
              if r.service == "green"}
    assert yearly == {("green", 2019): 1, ("green", 2020): 2}
