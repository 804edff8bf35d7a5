"""The hourly forecast: whole grid, right counts, and no worse than the plain average."""

import datetime as dt
import random

import pytest

from meterline.plans import forecast
from tests.helpers import duckdb_query, rows_of, write_table

TRIPS = """
WITH t AS (SELECT 'yellow' AS service, PULocationID AS zone, tpep_pickup_datetime AS pickup, source_file FROM yellow_trips
           UNION ALL SELECT 'green', PULocationID, lpep_pickup_datetime, source_file FROM green_trips),
m AS (SELECT max(strptime(regexp_extract(source_file, '(\\d{4}-\\d{2})\\.csv', 1) || '-01', '%Y-%m-%d')) AS m FROM t),
learning AS (SELECT * FROM t, m WHERE zone IS NOT NULL AND pickup < m
             AND regexp_extract(source_file, '(\\d{4}-\\d{2})\\.csv', 1) < strftime(m, '%Y-%m')),
zones AS (SELECT service, zone, count(*) FILTER (WHERE pickup >= m - INTERVAL 28 DAY) / 672 AS plain, any_value(m) AS m
          FROM learning GROUP BY service, zone),
grid AS (SELECT service, zone, plain, unnest(generate_series(m, m + INTERVAL 1 MONTH - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour
         FROM zones)
SELECT g.service, g.zone, g.hour, count(t.pickup) AS trips, any_value(plain) AS plain
FROM grid g LEFT JOIN t ON t.service = g.service AND t.zone = g.zone AND date_trunc('hour', t.pickup) = g.hour
GROUP BY ALL
"""


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1", "odd"])
def test_forecast_is_no_worse_than_the_average(spark, data_root, sample):
    base = f"{data_root}/{sample}"
    want = duckdb_query(base, TRIPS)[1]
    found = {tuple(r[:3]): r for r in forecast.hourly_demand_forecast(spark, base).collect()}
    assert rows_of(r[:4] for r in found.values()) == rows_of(r[:4] for r in want)
    assert all(r.forecast >= 0 for r in found.values())
    for service in ("yellow", "green"):
        errors = [((found[tuple(key)].forecast - trips) ** 2, (plain - trips) ** 2)
                  for *key, trips, plain in want if key[0] == service]
        assert sum(e for e, _ in errors) <= 1.01 * sum(p for _, p in errors)


def made_up_trips(rng, days, busy):
    """Made-up trips of two zones before and in March, of which most begin in the ``busy`` hours."""
    for day in range(days):
        for _ in range(80):
            at = dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=rng.choice(busy), minutes=rng.randrange(60))
            yield f"yellow_tripdata_{at:%Y-%m}.csv.gz", at, rng.choice([7, 7, 7, 9])


def test_forecast_follows_busy_hours_and_learns_from_earlier_rows_alone(spark, data_root, workdir):
    columns = "source_file string, tpep_pickup_datetime timestamp_ntz, PULocationID bigint"
    rows = list(made_up_trips(random.Random(1), 75, [8, 8, 8, 17, 17, *range(24)]))
    spark.read.parquet(f"{data_root}/odd/green_trips.parquet").limit(0).write.parquet(f"{workdir}/green_trips.parquet")
    write_table(spark, workdir, "yellow_trips", rows, columns)
    first = {tuple(r[:3]): r for r in forecast.hourly_demand_forecast(spark, workdir).collect()}
    assert len(first) == 2 * 31 * 24
    morning, night = (first["yellow", 7, dt.datetime(2024, 3, 5, hour)].forecast for hour in (8, 3))
    assert morning > 3 * night
    # Rows of the newest month, late ones of its file included, change counts but no forecast.
    write_table(spark, workdir, "yellow_trips", [r for r in rows if r[1] < dt.datetime(2024, 3, 1)]
                + [("yellow_tripdata_2024-03.csv.gz", dt.datetime(2024, 2, 20, 3), 7)] * 500
                + [("yellow_tripdata_2024-02.csv.gz", dt.datetime(2024, 3, 2, 3), 8)] * 5, columns)
    second = {tuple(r[:3]): r for r in forecast.hourly_demand_forecast(spark, workdir).collect()}
    assert {k: round(r.forecast, 9) for k, r in first.items()} == {k: round(r.forecast, 9) for k, r in second.items()}
    assert sum(r.trips for r in second.values()) == 0


def test_no_trips_give_no_forecast(spark, workdir):
    for service, prefix in (("yellow", "tpep"), ("green", "lpep")):
        write_table(spark, workdir, f"{service}_trips", [], f"source_file string, {prefix}_pickup_datetime timestamp_ntz, PULocationID bigint")
    assert forecast.hourly_demand_forecast(spark, workdir).collect() == []
