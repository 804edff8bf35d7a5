"""Profiles of month ranges against exact answers, within the stated errors."""

import pytest

from meterline.plans import month_profiles
from meterline.sources.trips import LAYOUTS, TIME_PREFIX
from tests.helpers import duckdb_query, write_table


def check(found, base, months="true"):
    """Compare with the values themselves, sorted."""
    found = {(r.table_name, r.column_name): r for r in found.collect()}
    assert set(found) == {(f"{service}_trips", c) for service, layout in LAYOUTS.items() for c in layout}
    for (table, column), got in found.items():
        values = [v for v, in duckdb_query(base, f"SELECT {column} FROM {table} WHERE {months}")[1]]
        present = [v for v in values if v is not None]
        assert (got.row_count, got.non_null) == (len(values), len(present))
        assert abs(got.distinct_values - len(set(present))) <= 0.05 * len(set(present))
        numbers = sorted(v for v in present if isinstance(v, (int, float)) and v == v)
        assert (got.median is None) == (got.p95 is None) == (not numbers)
        for rank, value in ((0.5, got.median), (0.95, got.p95)) if numbers else ():
            below, up_to = (sum(v < value for v in numbers), sum(v <= value for v in numbers))
            assert value in numbers and below - 0.02 * len(numbers) <= rank * len(numbers) <= up_to + 0.02 * len(numbers)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_ranges_come_from_the_stored_summaries(spark, data_root, workdir, sample):
    base, path = f"{data_root}/{sample}", f"{workdir}/summaries"
    stored = month_profiles.summarise_months(spark, base, path)
    assert stored.count() == stored.select("table_name", "source_file", "column_name").distinct().count()
    # No tables lie here, so the answers can't come from trips.
    check(month_profiles.month_range_profile(spark, workdir, summaries_path=path), base)
    check(month_profiles.month_range_profile(spark, workdir, "2024-02", "2024-04", path), base,
          "regexp_extract(source_file, '(\\d{4}-\\d{2})\\.csv', 1) BETWEEN '2024-02' AND '2024-04'")
    nothing = month_profiles.month_range_profile(spark, workdir, "1999-01", "1999-12", path).collect()
    assert {tuple(r[2:]) for r in nothing} == {(0, 0, 0, None, None)}


def test_repeated_rows_and_odd_numbers(spark, data_root, workdir):
    for service, layout in LAYOUTS.items():
        trips = spark.read.parquet(f"{data_root}/odd/{service}_trips.parquet").limit(0)
        write_table(spark, workdir, f"{service}_trips", [
            (*[{"fare_amount": fare, TIME_PREFIX[service] + "pickup_datetime": None}.get(c) for c in layout], f"{service}_tripdata_2024-0{m}.csv.gz")
            for m in (1, 2) for fare in (0.0, -0.0, float("nan"), 5.0, 5.0, None)], trips.select(*layout, "source_file").schema)
    found = {r.column_name: r for r in month_profiles.month_range_profile(spark, workdir).where("table_name = 'yellow_trips'").collect()}
    assert tuple(found["fare_amount"][2:5]) == (12, 10, 3) and found["fare_amount"].p95 == 5.0
    assert tuple(found["extra"][2:]) == (12, 0, 0, None, None)
