"""Shared SQL text for the reference queries that check the reports.

The reference queries are written for DuckDB over the same Parquet tables, registered as
views under their table names. ``TRIPS_CTE`` maps both trip tables onto the common layout
exactly as :func:`meterline.sources.trips.all_trips` does.
"""

TRIPS_CTE = """
trips AS (
  SELECT 'yellow' AS service, source_file, VendorID,
         tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID,
         DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         CAST(NULL AS DOUBLE) AS ehail_fee, improvement_surcharge, total_amount,
         CAST(NULL AS BIGINT) AS trip_type, congestion_surcharge
  FROM yellow_trips
  UNION ALL
  SELECT 'green' AS service, source_file, VendorID,
         lpep_pickup_datetime, lpep_dropoff_datetime,
         passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID,
         DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         ehail_fee, improvement_surcharge, total_amount, trip_type, congestion_surcharge
  FROM green_trips
)"""

ZONES_CTE = """
zones AS (
  SELECT LocationID,
         CASE WHEN Borough IN ('NA', 'N/A') THEN NULL ELSE Borough END AS Borough,
         CASE WHEN Zone IN ('NA', 'N/A') THEN NULL ELSE Zone END AS Zone,
         CASE WHEN service_zone IN ('NA', 'N/A') THEN NULL ELSE service_zone END AS service_zone
  FROM taxi_zones
)"""


def money(expr: str) -> str:
    """Exact sum rounded half up to cents, as a double."""
    return f"CAST(ROUND(SUM(CAST({expr} AS DECIMAL(28,10))), 2) AS DOUBLE)"


# Month named in a monthly file name, as 'YYYY-MM' text.
FILE_MONTH_SQL = "regexp_extract(source_file, '(\\d{4}-\\d{2})\\.csv', 1)"


def hex_key_sql(prefix: str) -> str:
    """The seven-field hex fingerprint over a trip table whose timestamps carry
    ``prefix`` ('tpep_' or 'lpep_')."""
    def d(c: str) -> str:
        return f"regexp_replace(CAST({c} AS VARCHAR), '\\.0$', '')"
    return (f"md5(coalesce(CAST(VendorID AS VARCHAR), '') || coalesce(CAST({prefix}pickup_datetime AS VARCHAR), '') || "
            f"coalesce(CAST({prefix}dropoff_datetime AS VARCHAR), '') || coalesce(CAST(PULocationID AS VARCHAR), '') || "
            f"coalesce(CAST(DOLocationID AS VARCHAR), '') || coalesce({d('fare_amount')}, '') || "
            f"coalesce({d('trip_distance')}, ''))")


def binary_key_sql(prefix: str) -> str:
    """The five-field 16-byte fingerprint over a trip table."""
    return (f"unhex(md5(coalesce(CAST(VendorID AS VARCHAR), '') || "
            f"coalesce(CAST({prefix}pickup_datetime AS VARCHAR) || '+00', '') || "
            f"coalesce(CAST({prefix}dropoff_datetime AS VARCHAR) || '+00', '') || "
            f"coalesce(CAST(PULocationID AS VARCHAR), '') || coalesce(CAST(DOLocationID AS VARCHAR), '')))")
