"""Each report against its DuckDB reference SQL over the stored tables, on the regular
sample and on the odd sample (NULLs, repeated rows and keys)."""

import pytest

from meterline.plans import csv_reports, loads, products, registry, retrieval, trip_reports, vectors
from tests.helpers import assert_matches_sql

CASES = [
    (trip_reports, "short_trip_count"), (trip_reports, "top_distance_day"),
    (trip_reports, "top_pickup_zone"), (trip_reports, "top_tip_dropoff_zone"),
    (trip_reports, "green_year_count"), (trip_reports, "yellow_year_count"),
    (trip_reports, "yearly_counts_loaded"), (trip_reports, "top_pickup_zone_each_day"),
    (trip_reports, "top_distance_day_each_month"), (trip_reports, "top_dropoffs_per_zone"),
    (trip_reports, "daily_trip_summary"), (trip_reports, "zone_revenue_by_day"),
    (trip_reports, "borough_daily_revenue"), (trip_reports, "airport_pickups_daily"),
    (trip_reports, "hourly_pickups_by_zone"), (trip_reports, "trip_zone_enrichment"),
    (trip_reports, "zone_pair_monthly"), (trip_reports, "max_tip_by_zone_month"),
    (trip_reports, "tip_share_by_payment_type"), (trip_reports, "trip_duration_by_zone"),
    (trip_reports, "monthly_revenue_yoy"), (trip_reports, "rolling_7day_trips"),
    (trip_reports, "service_month_counts"), (trip_reports, "late_row_report"),
    (trip_reports, "trip_quality_report"), (trip_reports, "approx_top_pickup_zones"),
    (trip_reports, "row_key_hex"), (trip_reports, "row_key_binary"),
    (trip_reports, "duplicate_key_report"), (trip_reports, "refund_pairs"),
    (loads, "monthly_file_scan"), (loads, "monthly_snapshot"), (loads, "backfill_months"),
    (loads, "backfill_warehouse"),
    (loads, "load_row_counts"), (loads, "zone_lookup_load"),
    (csv_reports, "file_preview"), (csv_reports, "raw_landing"),
    (csv_reports, "csv_typed_scan"), (csv_reports, "csv_bad_line_report"),
    (csv_reports, "ingest_yellow_csv"), (csv_reports, "csv_strict_scan"),
    (csv_reports, "csv_external_table"),
    (products, "brand_avg_price"), (products, "products_json_export"),
    (products, "feed_parse_report"), (products, "product_records_flat"),
    (products, "product_price_history"), (trip_reports, "table_profile"),
    (registry, "image_pull_counts"), (registry, "latest_pull_count"),
    (registry, "daily_pull_growth"), (registry, "registry_poll_health"),
    (retrieval, "document_index_rebuild"), (retrieval, "retrieve_top_k"),
    (retrieval, "benchmark_retrieval"), (retrieval, "prompt_assemble"),
    (retrieval, "prompt_without_context"), (vectors, "vector_neighbors"),
]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_report_matches_reference_sql(spark, data_root, sample, module, name):
    base = f"{data_root}/{sample}"
    df = getattr(module, name)(spark, base)
    assert_matches_sql(df, base, getattr(module, name.upper() + "_SQL"))
