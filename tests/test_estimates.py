"""Estimates against exact answers computed by DuckDB over the same tables."""

import bisect
from collections import defaultdict

import pytest

from meterline.plans import trip_reports
from tests.helpers import duckdb_query

EXACT_DISTINCT_SQL = f"""
WITH k AS (
  SELECT 'yellow' AS service, CAST(tpep_pickup_datetime AS DATE) AS d, {trip_reports.hex_key_sql('tpep_')} AS k
  FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL
  UNION ALL
  SELECT 'green', CAST(lpep_pickup_datetime AS DATE), {trip_reports.hex_key_sql('lpep_')}
  FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL)
SELECT service, d, COUNT(DISTINCT k) FROM k GROUP BY 1, 2
"""

FARES_SQL = """
SELECT 'yellow', PULocationID, fare_amount FROM yellow_trips WHERE PULocationID IS NOT NULL
UNION ALL
SELECT 'green', PULocationID, fare_amount FROM green_trips WHERE PULocationID IS NOT NULL
"""


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_distinct_trip_estimate_error(spark, data_root, sample):
    base = f"{data_root}/{sample}"
    _, exact = duckdb_query(base, EXACT_DISTINCT_SQL)
    want = {(s, d): n for s, d, n in exact}
    got = {(r.service, r.pickup_date): r.distinct_trips
           for r in trip_reports.approx_distinct_trips_per_day(spark, base).collect()}
    assert set(got) == set(want)
    errors = [abs(got[k] - want[k]) / want[k] for k in want]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_fare_quantiles_are_near_rank(spark, data_root, sample):
    base = f"{data_root}/{sample}"
    _, rows = duckdb_query(base, FARES_SQL)
    groups = defaultdict(list)
    for s, z, f in rows:
        groups[(s, z)].append(f)
    got = {(r.service, r.PULocationID): r for r in trip_reports.approx_fare_quantiles_by_zone(spark, base).collect()}
    assert set(got) == set(groups)
    for key, fares in groups.items():
        r = got[key]
        assert r.trips == len(fares)
        values = sorted(f for f in fares if f is not None)
        if not values:
            continue
        n = len(values)
        for q, est in ((0.5, r.fare_p50), (0.95, r.fare_p95)):
            lo, hi = bisect.bisect_left(values, est), bisect.bisect_right(values, est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (key, q, est)
