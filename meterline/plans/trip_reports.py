"""Questions asked of the trip tables: counts, top days and zones, daily and monthly
summaries, zone and borough breakdowns, data-quality reports.

Every report reads only the columns it needs (the union of the two services is pruned
column by column down to the Parquet scans), filters on stored columns so that ranges
reach the scan as pushed filters, joins the zone lookup by broadcast after a size
check, and aggregates with partial (map-side) aggregation before any shuffle. Sums of
money and distance are exact decimals rounded half up to cents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.keys import binary_key_of, hex_key_of
from meterline.functions.money import cents, exact_sum, money_sum
from meterline.operators.broadcast import broadcast_if_small
from meterline.operators.parallelism import spread
from meterline.operators.topk import first_per_group, top_k_per_group
from meterline.plans.oracle_views import (
    TRIPS_CTE, ZONES_CTE, binary_key_sql, hex_key_sql, money,
)
from meterline.sources.tables import read_table
from meterline.sources.trips import (
    all_trips, file_month, month_start, read_trips, to_common,
)
from meterline.sources.zones import MAX_BROADCAST_ZONES, attach_zones, read_zones

# Default parameters of the single-answer questions: a month, a day, a zone and a year
# inside the span of the trip extracts.
DEFAULT_MONTH = "2024-11"
DEFAULT_DAY = "2024-11-18"
DEFAULT_PICKUP_ZONE = "Fallow Hill South"
DEFAULT_YEAR = 2024
DISTANCE_LIMIT = 160.0
SHORT_TRIP_MILES = 1.0


def _month_bounds(month: str) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime.strptime(month + "-01", "%Y-%m-%d")
    end = dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
    return start, end


def wall_clock(t: dt.datetime) -> F.Column:
    """A timestamp_ntz literal for a wall-clock time. Built from text, so neither the
    Python process zone nor the session zone shifts it."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _green(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return to_common(read_trips(spark, base_dir, "green"), "green", columns)


def pickup_date() -> F.Column:
    return F.to_date("pickup_datetime")


# ---------------------------------------------------------------- single answers


def short_trip_count(spark: SparkSession, base_dir: str, start: str | None = None,
                     end: str | None = None, max_distance: float = SHORT_TRIP_MILES) -> DataFrame:
    """Green trips picked up in [start, end) with a distance of at most ``max_distance``.

    ``start`` and ``end`` are 'YYYY-MM-DD'; the default is one calendar month. The month
    is the pickup's, whatever file the row came in.
    """
    s, e = _month_bounds(DEFAULT_MONTH)
    if start:
        s = dt.datetime.fromisoformat(start)
        e = _month_bounds(s.strftime("%Y-%m"))[1] if end is None else e
    if end:
        e = dt.datetime.fromisoformat(end)
    trips = _green(spark, base_dir, ["pickup_datetime", "trip_distance"])
    return (trips.where((F.col("pickup_datetime") >= wall_clock(s))
                        & (F.col("pickup_datetime") < wall_clock(e))
                        & (F.col("trip_distance") <= max_distance))
            .agg(F.count(F.lit(1)).alias("trip_count")))


SHORT_TRIP_COUNT_SQL = """
SELECT COUNT(*) AS trip_count FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND lpep_pickup_datetime < TIMESTAMP '2024-12-01'
  AND trip_distance <= 1
"""


def top_distance_day(spark: SparkSession, base_dir: str,
                     limit: float = DISTANCE_LIMIT) -> DataFrame:
    """The pickup day with the largest summed distance of green trips under ``limit``
    miles (ties to the earlier day)."""
    trips = _green(spark, base_dir, ["pickup_datetime", "trip_distance"])
    daily = (trips.where(F.col("pickup_datetime").isNotNull() & (F.col("trip_distance") < limit))
             .groupBy(pickup_date().alias("pickup_date"))
             .agg(exact_sum(F.col("trip_distance")).alias("_sum")))
    return (daily.orderBy(F.desc("_sum"), F.asc("pickup_date")).limit(1)
            .select("pickup_date", cents(F.col("_sum")).alias("total_distance")))


TOP_DISTANCE_DAY_SQL = f"""
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, {money('trip_distance')} AS total_distance
FROM green_trips
WHERE lpep_pickup_datetime IS NOT NULL AND trip_distance < 160
GROUP BY 1
ORDER BY SUM(CAST(trip_distance AS DECIMAL(28,10))) DESC, 1 ASC
LIMIT 1
"""


def top_pickup_zone(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The pickup zone name with the largest total amount of green trips on ``day``.

    Zones group by name, not id; a NULL sum sorts first, ties go to the smaller name
    with a NULL name first. The day filter is a half-open timestamp range so it reaches
    the Parquet scan.
    """
    d = dt.datetime.fromisoformat(day)
    trips = _green(spark, base_dir, ["pickup_datetime", "PULocationID", "total_amount"])
    trips = trips.where((F.col("pickup_datetime") >= wall_clock(d))
                        & (F.col("pickup_datetime") < wall_clock(d + dt.timedelta(days=1))))
    by_zone = (attach_zones(trips, read_zones(spark, base_dir))
               .groupBy("pickup_zone").agg(exact_sum(F.col("total_amount")).alias("_sum")))
    return (by_zone.orderBy(F.desc_nulls_first("_sum"), F.asc_nulls_first("pickup_zone")).limit(1)
            .select("pickup_zone", cents(F.col("_sum")).alias("total_amount")))


TOP_PICKUP_ZONE_SQL = f"""
WITH {ZONES_CTE.strip()}
SELECT z.Zone AS pickup_zone, {money('g.total_amount')} AS total_amount
FROM green_trips g JOIN zones z ON g.PULocationID = z.LocationID
WHERE CAST(g.lpep_pickup_datetime AS DATE) = DATE '2024-11-18'
GROUP BY z.Zone
ORDER BY SUM(CAST(g.total_amount AS DECIMAL(28,10))) DESC NULLS FIRST, z.Zone ASC NULLS FIRST
LIMIT 1
"""


def top_tip_dropoff_zone(spark: SparkSession, base_dir: str,
                         pickup_zone: str = DEFAULT_PICKUP_ZONE,
                         month: str = DEFAULT_MONTH) -> DataFrame:
    """For green trips from ``pickup_zone`` (exact name) picked up in ``month``
    ('YYYY-MM'), the dropoff zone name with the largest single tip."""
    s, e = _month_bounds(month)
    trips = _green(spark, base_dir, ["pickup_datetime", "PULocationID", "DOLocationID", "tip_amount"])
    trips = trips.where((F.col("pickup_datetime") >= wall_clock(s))
                        & (F.col("pickup_datetime") < wall_clock(e)))
    joined = attach_zones(trips, read_zones(spark, base_dir), pickup=True, dropoff=True)
    by_zone = (joined.where(F.col("pickup_zone") == pickup_zone)
               .groupBy("dropoff_zone").agg(F.max("tip_amount").alias("max_tip")))
    return (by_zone.orderBy(F.desc_nulls_first("max_tip"), F.asc_nulls_first("dropoff_zone"))
            .limit(1).select("dropoff_zone", "max_tip"))


TOP_TIP_DROPOFF_ZONE_SQL = f"""
WITH {ZONES_CTE.strip()}
SELECT zd.Zone AS dropoff_zone, MAX(g.tip_amount) AS max_tip
FROM green_trips g
JOIN zones zp ON g.PULocationID = zp.LocationID
JOIN zones zd ON g.DOLocationID = zd.LocationID
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND g.lpep_pickup_datetime < TIMESTAMP '2024-12-01'
  AND zp.Zone = 'Fallow Hill South'
GROUP BY zd.Zone
ORDER BY MAX(g.tip_amount) DESC NULLS FIRST, zd.Zone ASC NULLS FIRST
LIMIT 1
"""


# ---------------------------------------------------------------- loaded-table counts


def _loaded_counts(spark: SparkSession, base_dir: str, service: str,
                   year: int | None = None) -> DataFrame:
    """Row counts of the warehouse-loaded table of one service, which keeps for each
    five-field key all rows of the earliest monthly file holding it.

    Rows are counted per (key, file month, pickup year) first: a partial aggregation, so
    a key repeated in a large share of the rows collapses to a few rows on every task
    before the shuffle. The earliest month per key is then a window over those few
    rows per key, and the counts of the earliest month are kept. No join and no second
    pass over the trips is needed.

    With ``year`` the input is first narrowed to rows that can share a key with a row
    picked up in that year: rows picked up in the year, plus rows with a NULL pickup or
    dropoff (only those can collide, through the separator-free concatenation, with a
    key whose pickup differs). The narrowing is a pushed Parquet filter.
    """
    trips = to_common(read_trips(spark, base_dir, service), service,
                      ["source_file", "VendorID", "pickup_datetime", "dropoff_datetime",
                       "PULocationID", "DOLocationID"])
    if year is not None:
        lo = wall_clock(dt.datetime(year, 1, 1))
        hi = wall_clock(dt.datetime(year + 1, 1, 1))
        p = F.col("pickup_datetime")
        trips = trips.where(((p >= lo) & (p < hi)) | p.isNull()
                            | F.col("dropoff_datetime").isNull())
    keyed = spread(trips).select(binary_key_of().alias("_k"),
                                 file_month(F.col("source_file")).alias("_fm"),
                                 F.year("pickup_datetime").alias("year"))
    counts = keyed.groupBy("_k", "_fm", "year").agg(F.count(F.lit(1)).alias("rows"))
    first = F.min("_fm").over(Window.partitionBy("_k"))
    return (counts.withColumn("_first", first).where(F.col("_fm") == F.col("_first"))
            .select("year", "rows"))


def green_year_count(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Fingerprinted green rows of the warehouse-loaded table picked up in ``year``
    (the key is never NULL, so this is the loaded row count)."""
    loaded = _loaded_counts(spark, base_dir, "green", year)
    return (loaded.where(F.col("year") == year)
            .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("key_count")))


def yellow_year_count(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows of the warehouse-loaded yellow table picked up in ``year``."""
    loaded = _loaded_counts(spark, base_dir, "yellow", year)
    return (loaded.where(F.col("year") == year)
            .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("count_of_rows")))


def yearly_counts_loaded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded rows per service and pickup year, for every year at once."""
    frames = []
    for service in ("yellow", "green"):
        loaded = _loaded_counts(spark, base_dir, service)
        frames.append(loaded.where(F.col("year").isNotNull())
                      .groupBy("year").agg(F.sum("rows").cast("bigint").alias("rows"))
                      .select(F.lit(service).alias("service"), "year", "rows"))
    return frames[0].unionByName(frames[1])


def _loaded_sql(table: str, prefix: str) -> str:
    key = (f"md5(concat(coalesce(CAST(VendorID AS VARCHAR), ''), "
           f"coalesce(CAST({prefix}pickup_datetime AS VARCHAR) || '+00', ''), "
           f"coalesce(CAST({prefix}dropoff_datetime AS VARCHAR) || '+00', ''), "
           f"coalesce(CAST(PULocationID AS VARCHAR), ''), coalesce(CAST(DOLocationID AS VARCHAR), '')))")
    return f"""(
  SELECT k, m, {prefix}pickup_datetime AS pickup_datetime FROM (
    SELECT {key} AS k, regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})\\.csv', 1) AS m,
           {prefix}pickup_datetime,
           MIN(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})\\.csv', 1)) OVER (PARTITION BY {key}) AS first_m
    FROM {table}) WHERE m = first_m)"""


GREEN_YEAR_COUNT_SQL = f"""
SELECT CAST(COUNT(k) AS BIGINT) AS key_count FROM {_loaded_sql('green_trips', 'lpep_')} t
WHERE pickup_datetime >= TIMESTAMP '2024-01-01' AND pickup_datetime < TIMESTAMP '2025-01-01'
"""

YELLOW_YEAR_COUNT_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS count_of_rows FROM {_loaded_sql('yellow_trips', 'tpep_')} t
WHERE pickup_datetime >= TIMESTAMP '2024-01-01' AND pickup_datetime < TIMESTAMP '2025-01-01'
"""

YEARLY_COUNTS_LOADED_SQL = f"""
SELECT 'yellow' AS service, CAST(year(pickup_datetime) AS INTEGER) AS year, COUNT(*) AS rows
FROM {_loaded_sql('yellow_trips', 'tpep_')} t WHERE pickup_datetime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'green', CAST(year(pickup_datetime) AS INTEGER), COUNT(*)
FROM {_loaded_sql('green_trips', 'lpep_')} t WHERE pickup_datetime IS NOT NULL GROUP BY 2
"""


# ---------------------------------------------------------------- per-group winners


def top_pickup_zone_each_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every pickup day, the pickup zone name with the largest green total amount
    (NULL sums first, ties to the smaller name, NULL name first).

    The ranking window runs after the (day, zone) aggregation, so each window partition
    holds at most one row per zone name.
    """
    trips = _green(spark, base_dir, ["pickup_datetime", "PULocationID", "total_amount"])
    trips = trips.where(F.col("pickup_datetime").isNotNull())
    daily = (attach_zones(trips, read_zones(spark, base_dir))
             .groupBy(pickup_date().alias("pickup_date"), "pickup_zone")
             .agg(exact_sum(F.col("total_amount")).alias("_sum")))
    best = first_per_group(daily, ["pickup_date"],
                           [F.desc_nulls_first("_sum"), F.asc_nulls_first("pickup_zone")])
    return best.select("pickup_date", "pickup_zone", cents(F.col("_sum")).alias("total_amount"))


TOP_PICKUP_ZONE_EACH_DAY_SQL = f"""
WITH {ZONES_CTE.strip()},
daily AS (
  SELECT CAST(g.lpep_pickup_datetime AS DATE) AS pickup_date, z.Zone AS pickup_zone,
         SUM(CAST(g.total_amount AS DECIMAL(28,10))) AS s
  FROM green_trips g JOIN zones z ON g.PULocationID = z.LocationID
  WHERE g.lpep_pickup_datetime IS NOT NULL
  GROUP BY 1, 2)
SELECT pickup_date, pickup_zone, CAST(ROUND(s, 2) AS DOUBLE) AS total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_date
                               ORDER BY s DESC NULLS FIRST, pickup_zone ASC NULLS FIRST) AS r
  FROM daily) WHERE r = 1
"""


def top_distance_day_each_month(spark: SparkSession, base_dir: str,
                                limit: float = DISTANCE_LIMIT) -> DataFrame:
    """Per service and pickup month, the day with the largest summed distance of trips
    under ``limit`` miles (ties to the earlier day)."""
    trips = all_trips(spark, base_dir, ["pickup_datetime", "trip_distance"])
    daily = (trips.where(F.col("pickup_datetime").isNotNull() & (F.col("trip_distance") < limit))
             .groupBy("service", pickup_date().alias("pickup_date"))
             .agg(exact_sum(F.col("trip_distance")).alias("_sum"))
             .withColumn("pickup_month", F.trunc("pickup_date", "month")))
    best = first_per_group(daily, ["service", "pickup_month"],
                           [F.desc("_sum"), F.asc("pickup_date")])
    return best.select("service", "pickup_month", "pickup_date",
                       cents(F.col("_sum")).alias("total_distance"))


TOP_DISTANCE_DAY_EACH_MONTH_SQL = f"""
WITH {TRIPS_CTE.strip()},
daily AS (
  SELECT service, CAST(pickup_datetime AS DATE) AS pickup_date,
         SUM(CAST(trip_distance AS DECIMAL(28,10))) AS s
  FROM trips WHERE pickup_datetime IS NOT NULL AND trip_distance < 160 GROUP BY 1, 2)
SELECT service, CAST(date_trunc('month', pickup_date) AS DATE) AS pickup_month, pickup_date,
       CAST(ROUND(s, 2) AS DOUBLE) AS total_distance
FROM (SELECT *, row_number() OVER (PARTITION BY service, date_trunc('month', pickup_date)
                                   ORDER BY s DESC, pickup_date ASC) AS r FROM daily)
WHERE r = 1
"""


def top_dropoffs_per_zone(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per service and pickup zone id, its ``k`` most frequent dropoff zone ids (ties to
    the smaller id). Counting comes first, so the ranking sees one row per id pair."""
    trips = all_trips(spark, base_dir, ["PULocationID", "DOLocationID"])
    pairs = (trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
             .groupBy("service", "PULocationID", "DOLocationID")
             .agg(F.count(F.lit(1)).alias("trips")))
    top = top_k_per_group(pairs, ["service", "PULocationID"],
                          [F.desc("trips"), F.asc("DOLocationID")], k)
    return top.select("service", "PULocationID", "rank", "DOLocationID", "trips")


TOP_DROPOFFS_PER_ZONE_SQL = f"""
WITH {TRIPS_CTE.strip()},
pairs AS (SELECT service, PULocationID, DOLocationID, COUNT(*) AS trips FROM trips
          WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2, 3)
SELECT service, PULocationID, CAST(r AS INTEGER) AS rank, DOLocationID, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY service, PULocationID
                               ORDER BY trips DESC, DOLocationID ASC) AS r FROM pairs)
WHERE r <= 5
"""


# ---------------------------------------------------------------- daily and monthly summaries


def daily_trip_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips, distance, fares, tips and total amount per service and pickup day (NULL
    pickups form a NULL day)."""
    trips = all_trips(spark, base_dir, ["pickup_datetime", "trip_distance", "fare_amount",
                                        "tip_amount", "total_amount"])
    return (trips.groupBy("service", pickup_date().alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 money_sum(F.col("trip_distance")).alias("total_distance"),
                 money_sum(F.col("fare_amount")).alias("total_fare"),
                 money_sum(F.col("tip_amount")).alias("total_tip"),
                 money_sum(F.col("total_amount")).alias("total_amount")))


DAILY_TRIP_SUMMARY_SQL = f"""
WITH {TRIPS_CTE.strip()}
SELECT service, CAST(pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trips,
       {money('trip_distance')} AS total_distance, {money('fare_amount')} AS total_fare,
       {money('tip_amount')} AS total_tip, {money('total_amount')} AS total_amount
FROM trips GROUP BY 1, 2
"""


def zone_revenue_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips and total amount per service, pickup day and pickup zone name."""
    trips = all_trips(spark, base_dir, ["pickup_datetime", "PULocationID", "total_amount"])
    trips = trips.where(F.col("pickup_datetime").isNotNull())
    return (attach_zones(trips, read_zones(spark, base_dir))
            .groupBy("service", pickup_date().alias("pickup_date"), "pickup_zone")
            .agg(F.count(F.lit(1)).alias("trips"),
                 money_sum(F.col("total_amount")).alias("total_amount")))


ZONE_REVENUE_BY_DAY_SQL = f"""
WITH {TRIPS_CTE.strip()}, {ZONES_CTE.strip()}
SELECT t.service, CAST(t.pickup_datetime AS DATE) AS pickup_date, z.Zone AS pickup_zone,
       COUNT(*) AS trips, {money('t.total_amount')} AS total_amount
FROM trips t JOIN zones z ON t.PULocationID = z.LocationID
WHERE t.pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
"""


def borough_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips and total amount per service, pickup day and pickup borough."""
    trips = all_trips(spark, base_dir, ["pickup_datetime", "PULocationID", "total_amount"])
    trips = trips.where(F.col("pickup_datetime").isNotNull())
    return (attach_zones(trips, read_zones(spark, base_dir))
            .groupBy("service", pickup_date().alias("pickup_date"),
                     F.col("pickup_borough").alias("borough"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 money_sum(F.col("total_amount")).alias("total_amount")))


BOROUGH_DAILY_REVENUE_SQL = f"""
WITH {TRIPS_CTE.strip()}, {ZONES_CTE.strip()}
SELECT t.service, CAST(t.pickup_datetime AS DATE) AS pickup_date, z.Borough AS borough,
       COUNT(*) AS trips, {money('t.total_amount')} AS total_amount
FROM trips t JOIN zones z ON t.PULocationID = z.LocationID
WHERE t.pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
"""


def airport_pickups_daily(spark: SparkSession, base_dir: str,
                          service_zone: str = "Airport") -> DataFrame:
    """Daily trips and total amount per service and airport pickup zone (zones whose
    service zone is exactly ``service_zone``)."""
    airports = (read_table(spark, base_dir, "taxi_zones")
                .where(F.col("service_zone") == service_zone)
                .select(F.col("LocationID").alias("PULocationID"), F.col("Zone").alias("zone")))
    trips = all_trips(spark, base_dir, ["pickup_datetime", "PULocationID", "total_amount"])
    trips = trips.where(F.col("pickup_datetime").isNotNull())
    joined = trips.join(broadcast_if_small(airports, MAX_BROADCAST_ZONES), "PULocationID")
    return (joined.groupBy("service", pickup_date().alias("pickup_date"),
                           F.col("PULocationID").alias("LocationID"), "zone")
            .agg(F.count(F.lit(1)).alias("trips"),
                 money_sum(F.col("total_amount")).alias("total_amount")))


AIRPORT_PICKUPS_DAILY_SQL = f"""
WITH {TRIPS_CTE.strip()}
SELECT t.service, CAST(t.pickup_datetime AS DATE) AS pickup_date, z.LocationID, z.Zone AS zone,
       COUNT(*) AS trips, {money('t.total_amount')} AS total_amount
FROM trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE z.service_zone = 'Airport' AND t.pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def hourly_pickups_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per service, pickup zone id and hour of day, with each hour's share of the
    zone's trips. The share window runs over the aggregated rows (at most 24 per zone)."""
    trips = all_trips(spark, base_dir, ["pickup_datetime", "PULocationID"])
    hourly = (trips.where(F.col("pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull())
              .groupBy("service", "PULocationID", F.hour("pickup_datetime").alias("hour"))
              .agg(F.count(F.lit(1)).alias("trips")))
    zone_total = F.sum("trips").over(Window.partitionBy("service", "PULocationID"))
    return hourly.withColumn("share", F.col("trips") / zone_total)


HOURLY_PICKUPS_BY_ZONE_SQL = f"""
WITH {TRIPS_CTE.strip()},
h AS (SELECT service, PULocationID, CAST(hour(pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS trips
      FROM trips WHERE pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL GROUP BY 1, 2, 3)
SELECT service, PULocationID, hour, trips,
       trips / SUM(trips) OVER (PARTITION BY service, PULocationID) AS share
FROM h
"""


def trip_zone_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trip with pickup and dropoff borough and zone names; trips whose zone id is
    unknown at either end are dropped."""
    trips = all_trips(spark, base_dir, ["source_file", "pickup_datetime", "PULocationID",
                                        "DOLocationID", "trip_distance", "total_amount"])
    joined = attach_zones(trips, read_zones(spark, base_dir), pickup=True, dropoff=True)
    return joined.select("service", "source_file", "pickup_datetime", "PULocationID",
                         "pickup_borough", "pickup_zone", "DOLocationID", "dropoff_borough",
                         "dropoff_zone", "trip_distance", "total_amount")


TRIP_ZONE_ENRICHMENT_SQL = f"""
WITH {TRIPS_CTE.strip()}, {ZONES_CTE.strip()}
SELECT t.service, t.source_file, t.pickup_datetime, t.PULocationID, zp.Borough AS pickup_borough,
       zp.Zone AS pickup_zone, t.DOLocationID, zd.Borough AS dropoff_borough,
       zd.Zone AS dropoff_zone, t.trip_distance, t.total_amount
FROM trips t JOIN zones zp ON t.PULocationID = zp.LocationID
JOIN zones zd ON t.DOLocationID = zd.LocationID
"""


def zone_pair_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips, distance and total amount per service, pickup month and zone-name pair."""
    trips = all_trips(spark, base_dir, ["pickup_datetime", "PULocationID", "DOLocationID",
                                        "trip_distance", "total_amount"])
    trips = trips.where(F.col("pickup_datetime").isNotNull())
    joined = attach_zones(trips, read_zones(spark, base_dir), pickup=True, dropoff=True)
    return (joined.groupBy("service", month_start(F.col("pickup_datetime")).alias("pickup_month"),
                           "pickup_zone", "dropoff_zone")
            .agg(F.count(F.lit(1)).alias("trips"),
                 money_sum(F.col("trip_distance")).alias("total_distance"),
                 money_sum(F.col("total_amount")).alias("total_amount")))


ZONE_PAIR_MONTHLY_SQL = f"""
WITH {TRIPS_CTE.strip()}, {ZONES_CTE.strip()}
SELECT t.service, CAST(date_trunc('month', t.pickup_datetime) AS DATE) AS pickup_month,
       zp.Zone AS pickup_zone, zd.Zone AS dropoff_zone, COUNT(*) AS trips,
       {money('t.trip_distance')} AS total_distance, {money('t.total_amount')} AS total_amount
FROM trips t JOIN zones zp ON t.PULocationID = zp.LocationID
JOIN zones zd ON t.DOLocationID = zd.LocationID
WHERE t.pickup_datetime IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def max_tip_by_zone_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest single tip per service, pickup month and zone-name pair."""
    trips = all_trips(spark, base_dir, ["pickup_datetime", "PULocationID", "DOLocationID",
                                        "tip_amount"])
    trips = trips.where(F.col("pickup_datetime").isNotNull())
    joined = attach_zones(trips, read_zones(spark, base_dir), pickup=True, dropoff=True)
    return (joined.groupBy("service", month_start(F.col("pickup_datetime")).alias("pickup_month"),
                           "pickup_zone", "dropoff_zone")
            .agg(F.max("tip_amount").alias("max_tip")))


MAX_TIP_BY_ZONE_MONTH_SQL = f"""
WITH {TRIPS_CTE.strip()}, {ZONES_CTE.strip()}
SELECT t.service, CAST(date_trunc('month', t.pickup_datetime) AS DATE) AS pickup_month,
       zp.Zone AS pickup_zone, zd.Zone AS dropoff_zone, MAX(t.tip_amount) AS max_tip
FROM trips t JOIN zones zp ON t.PULocationID = zp.LocationID
JOIN zones zd ON t.DOLocationID = zd.LocationID
WHERE t.pickup_datetime IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def tip_share_by_payment_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tips, fares and tip share of fares per service, pickup month and payment type."""
    trips = all_trips(spark, base_dir, ["pickup_datetime", "payment_type", "tip_amount",
                                        "fare_amount"])
    agg = (trips.where(F.col("pickup_datetime").isNotNull())
           .groupBy("service", month_start(F.col("pickup_datetime")).alias("pickup_month"),
                    "payment_type")
           .agg(F.count(F.lit(1)).alias("trips"),
                money_sum(F.col("tip_amount")).alias("total_tip"),
                money_sum(F.col("fare_amount")).alias("total_fare")))
    share = F.when(F.col("total_fare") != 0, F.col("total_tip") / F.col("total_fare"))
    return agg.withColumn("tip_share", share)


TIP_SHARE_BY_PAYMENT_TYPE_SQL = f"""
WITH {TRIPS_CTE.strip()},
a AS (SELECT service, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
             payment_type, COUNT(*) AS trips, {money('tip_amount')} AS total_tip,
             {money('fare_amount')} AS total_fare
      FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CASE WHEN total_fare <> 0 THEN total_tip / total_fare END AS tip_share FROM a
"""


def trip_duration_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips, mean and longest duration in minutes per service and pickup zone id.

    Durations are summed as whole microseconds (exact integers), so the mean does not
    depend on the order rows are added in.
    """
    trips = all_trips(spark, base_dir, ["pickup_datetime", "dropoff_datetime", "PULocationID"])
    micros = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    timed = (trips.select("service", "PULocationID", micros.alias("_us"))
             .where(F.col("_us").isNotNull() & (F.col("_us") >= 0)))
    return (timed.groupBy("service", "PULocationID")
            .agg(F.count(F.lit(1)).alias("trips"),
                 (F.sum("_us") / F.count(F.lit(1)) / F.lit(60_000_000.0)).alias("avg_minutes"),
                 (F.max("_us") / F.lit(60_000_000.0)).alias("max_minutes")))


TRIP_DURATION_BY_ZONE_SQL = f"""
WITH {TRIPS_CTE.strip()},
d AS (SELECT service, PULocationID, date_diff('microsecond', pickup_datetime, dropoff_datetime) AS us
      FROM trips)
SELECT service, PULocationID, COUNT(*) AS trips,
       CAST(SUM(us) AS DOUBLE) / COUNT(*) / 60000000.0 AS avg_minutes,
       MAX(us) / 60000000.0 AS max_minutes
FROM d WHERE us IS NOT NULL AND us >= 0 GROUP BY 1, 2
"""


def monthly_revenue_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly trips and total amount per service, next to the same month a year
    earlier. The year-earlier lookup joins the monthly aggregate to itself (one row per
    service and month on each side)."""
    trips = all_trips(spark, base_dir, ["pickup_datetime", "total_amount"])
    monthly = (trips.where(F.col("pickup_datetime").isNotNull())
               .groupBy("service", month_start(F.col("pickup_datetime")).alias("pickup_month"))
               .agg(F.count(F.lit(1)).alias("trips"),
                    money_sum(F.col("total_amount")).alias("total_amount")))
    prev = monthly.select("service", F.add_months("pickup_month", 12).alias("pickup_month"),
                          F.col("trips").alias("trips_prev_year"),
                          F.col("total_amount").alias("total_amount_prev_year"))
    out = monthly.join(prev, ["service", "pickup_month"], "left")
    return out.select("service", "pickup_month", "trips", "total_amount", "trips_prev_year",
                      "total_amount_prev_year",
                      (F.col("trips") - F.col("trips_prev_year")).alias("trips_change"))


MONTHLY_REVENUE_YOY_SQL = f"""
WITH {TRIPS_CTE.strip()},
m AS (SELECT service, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
             COUNT(*) AS trips, {money('total_amount')} AS total_amount
      FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2)
SELECT a.service, a.pickup_month, a.trips, a.total_amount, b.trips AS trips_prev_year,
       b.total_amount AS total_amount_prev_year, a.trips - b.trips AS trips_change
FROM m a LEFT JOIN m b ON a.service = b.service
 AND b.pickup_month = CAST(a.pickup_month - INTERVAL 1 YEAR AS DATE)
"""


def rolling_7day_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily trips per service over every calendar day from the first to the last pickup
    day (days without trips count 0), with the trailing seven-day total.

    The calendar is generated per service from its first and last day; its size is set
    by the date span, not by the number of trips.
    """
    trips = all_trips(spark, base_dir, ["pickup_datetime"])
    daily = (trips.where(F.col("pickup_datetime").isNotNull())
             .groupBy("service", pickup_date().alias("pickup_date"))
             .agg(F.count(F.lit(1)).alias("trips")))
    span = daily.groupBy("service").agg(F.min("pickup_date").alias("lo"),
                                         F.max("pickup_date").alias("hi"))
    calendar = span.select("service", F.explode(F.sequence("lo", "hi")).alias("pickup_date"))
    filled = (calendar.join(daily, ["service", "pickup_date"], "left")
              .select("service", "pickup_date", F.coalesce("trips", F.lit(0)).alias("trips")))
    w = (Window.partitionBy("service").orderBy(F.unix_date("pickup_date"))
         .rangeBetween(-6, 0))
    return filled.withColumn("trips_7d", F.sum("trips").over(w))


ROLLING_7DAY_TRIPS_SQL = f"""
WITH {TRIPS_CTE.strip()},
d AS (SELECT service, CAST(pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trips
      FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2),
span AS (SELECT service, MIN(pickup_date) AS lo, MAX(pickup_date) AS hi FROM d GROUP BY 1),
cal AS (SELECT service, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS pickup_date FROM span),
f AS (SELECT c.service, c.pickup_date, COALESCE(d.trips, 0) AS trips
      FROM cal c LEFT JOIN d ON c.service = d.service AND c.pickup_date = d.pickup_date)
SELECT service, pickup_date, trips,
       CAST(SUM(trips) OVER (PARTITION BY service ORDER BY pickup_date
                             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_7d
FROM f
"""


# ---------------------------------------------------------------- file-level reports


def service_month_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per service and month counted two ways: by the month in the file name and by
    the pickup month. One scan: each row contributes one count to its file month and
    one to its pickup month, then a single aggregation sums both."""
    trips = all_trips(spark, base_dir, ["source_file", "pickup_datetime"])
    tagged = trips.select("service", F.explode(F.array(
        F.struct(file_month(F.col("source_file")).alias("month"),
                 F.lit(1).alias("f"), F.lit(0).alias("p")),
        F.struct(month_start(F.col("pickup_datetime")).alias("month"),
                 F.lit(0).alias("f"), F.lit(1).alias("p")),
    )).alias("t"))
    return (tagged.where(F.col("t.month").isNotNull())
            .groupBy("service", F.col("t.month").alias("month"))
            .agg(F.sum(F.col("t.f").cast("bigint")).alias("by_file"),
                 F.sum(F.col("t.p").cast("bigint")).alias("by_pickup")))


SERVICE_MONTH_COUNTS_SQL = f"""
WITH {TRIPS_CTE.strip()},
u AS (SELECT service, CAST(strptime(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})\\.csv', 1) || '-01', '%Y-%m-%d') AS DATE) AS month, 1 AS f, 0 AS p FROM trips
      UNION ALL
      SELECT service, CAST(date_trunc('month', pickup_datetime) AS DATE), 0, 1 FROM trips WHERE pickup_datetime IS NOT NULL)
SELECT service, month, CAST(SUM(f) AS BIGINT) AS by_file, CAST(SUM(p) AS BIGINT) AS by_pickup
FROM u GROUP BY 1, 2
"""


def late_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose pickup month differs from their file's month (or whose pickup is
    NULL), per service, file and pickup month, with how many months behind they are."""
    trips = all_trips(spark, base_dir, ["source_file", "pickup_datetime"])
    tagged = trips.select("service", "source_file",
                          file_month(F.col("source_file")).alias("_fm"),
                          month_start(F.col("pickup_datetime")).alias("pickup_month"))
    late = tagged.where(F.col("pickup_month").isNull() | (F.col("pickup_month") != F.col("_fm")))
    behind = F.months_between(F.col("_fm"), F.col("pickup_month")).cast("int")
    return (late.groupBy("service", "source_file", "pickup_month", behind.alias("months_behind"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("service", "source_file", "pickup_month", "rows", "months_behind"))


LATE_ROW_REPORT_SQL = f"""
WITH {TRIPS_CTE.strip()},
t AS (SELECT service, source_file,
             CAST(strptime(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})\\.csv', 1) || '-01', '%Y-%m-%d') AS DATE) AS fm,
             CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month FROM trips)
SELECT service, source_file, pickup_month, COUNT(*) AS rows,
       CAST((year(fm) - year(pickup_month)) * 12 + month(fm) - month(pickup_month) AS INTEGER) AS months_behind
FROM t WHERE pickup_month IS NULL OR pickup_month <> fm
GROUP BY 1, 2, 3, 5
"""


def trip_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of suspicious rows per service and file, one column per check. A row may
    count in several checks; NULLs count only where a check names them."""
    trips = all_trips(spark, base_dir, ["source_file", "pickup_datetime", "dropoff_datetime",
                                        "trip_distance", "total_amount", "PULocationID",
                                        "DOLocationID", "passenger_count"])
    ids = read_table(spark, base_dir, "taxi_zones").select("LocationID").distinct()
    pu = broadcast_if_small(ids.select(F.col("LocationID").alias("PULocationID"),
                                       F.lit(True).alias("_pu_known")), MAX_BROADCAST_ZONES)
    do = broadcast_if_small(ids.select(F.col("LocationID").alias("DOLocationID"),
                                       F.lit(True).alias("_do_known")), MAX_BROADCAST_ZONES)
    flagged = trips.join(pu, "PULocationID", "left").join(do, "DOLocationID", "left")
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    dist = F.col("trip_distance")
    return (flagged.groupBy("service", "source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(p.isNull() | d.isNull()).alias("null_pickup"),
                 F.count_if(d < p).alias("dropoff_before_pickup"),
                 F.count_if(dist == 0).alias("zero_distance"),
                 F.count_if(dist >= DISTANCE_LIMIT).alias("long_distance"),
                 F.count_if(F.col("total_amount") < 0).alias("negative_total"),
                 F.count_if(F.col("_pu_known").isNull() | F.col("_do_known").isNull()).alias("no_zone"),
                 F.count_if(F.col("passenger_count").isNull()).alias("unknown_meter")))


TRIP_QUALITY_REPORT_SQL = f"""
WITH {TRIPS_CTE.strip()}
SELECT service, source_file, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE pickup_datetime IS NULL OR dropoff_datetime IS NULL) AS null_pickup,
  COUNT(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS dropoff_before_pickup,
  COUNT(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
  COUNT(*) FILTER (WHERE trip_distance >= 160) AS long_distance,
  COUNT(*) FILTER (WHERE total_amount < 0) AS negative_total,
  COUNT(*) FILTER (WHERE PULocationID IS NULL OR DOLocationID IS NULL
                   OR PULocationID NOT IN (SELECT LocationID FROM taxi_zones)
                   OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones)) AS no_zone,
  COUNT(*) FILTER (WHERE passenger_count IS NULL) AS unknown_meter
FROM trips GROUP BY 1, 2
"""


def table_profile(spark: SparkSession, base_dir: str,
                  tables: tuple[str, ...] = ("yellow_trips", "green_trips")) -> DataFrame:
    """Per table and stored column: position, type, row count and non-NULL count.

    One aggregation per table computes every count in a single scan; the result is
    turned into one row per column.
    """
    frames = []
    for name in tables:
        df = read_table(spark, base_dir, name)
        fields = df.schema.fields
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
        rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                                  F.lit(f.dataType.simpleString()).alias("data_type"),
                                  F.col(f"_c{i}").alias("non_null"))
                         for i, f in enumerate(fields)])
        frames.append(counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
                                    F.explode(rows).alias("c"))
                      .select("table_name", "c.position", "c.column_name", "c.data_type",
                              "row_count", "c.non_null"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# ---------------------------------------------------------------- estimates


def approx_distinct_trips_per_day(spark: SparkSession, base_dir: str,
                                  relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct seven-field keys per service and pickup day (HyperLogLog++,
    relative standard error ``relative_error``; repeats never raise the estimate)."""
    trips = all_trips(spark, base_dir, ["VendorID", "pickup_datetime", "dropoff_datetime",
                                        "PULocationID", "DOLocationID", "fare_amount",
                                        "trip_distance"])
    return (spread(trips).where(F.col("pickup_datetime").isNotNull())
            .groupBy("service", pickup_date().alias("pickup_date"))
            .agg(F.approx_count_distinct(hex_key_of(), relative_error).alias("distinct_trips")))


def approx_fare_quantiles_by_zone(spark: SparkSession, base_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Exact trip count and estimated median and 95th percentile fare per service and
    pickup zone id. The estimates are values of the group whose rank is within
    1/``accuracy`` of the group size of the exact rank."""
    trips = all_trips(spark, base_dir, ["PULocationID", "fare_amount"])
    q = F.percentile_approx("fare_amount", [0.5, 0.95], accuracy)
    return (trips.where(F.col("PULocationID").isNotNull())
            .groupBy("service", "PULocationID")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select("service", "PULocationID", "trips",
                    F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p95")))


def approx_top_pickup_zones(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Pickup zone ids holding at least ``share`` of their service's trips, with their
    counts and rank. Counting per id is a partial aggregation whose output is one row
    per id, so the counts are exact at the cost of an estimate."""
    trips = all_trips(spark, base_dir, ["PULocationID"])
    counts = (trips.where(F.col("PULocationID").isNotNull())
              .groupBy("service", "PULocationID").agg(F.count(F.lit(1)).alias("trips")))
    total = F.sum("trips").over(Window.partitionBy("service"))
    heavy = counts.withColumn("_total", total).where(F.col("trips") >= F.col("_total") * share)
    w = Window.partitionBy("service").orderBy(F.desc("trips"), F.asc("PULocationID"))
    return heavy.select("service", "PULocationID", "trips", F.row_number().over(w).alias("rank"))


APPROX_TOP_PICKUP_ZONES_SQL = f"""
WITH {TRIPS_CTE.strip()},
c AS (SELECT service, PULocationID, COUNT(*) AS trips FROM trips WHERE PULocationID IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, SUM(trips) OVER (PARTITION BY service) AS total FROM c)
SELECT service, PULocationID, trips,
       CAST(row_number() OVER (PARTITION BY service ORDER BY trips DESC, PULocationID) AS INTEGER) AS rank
FROM t WHERE trips >= total * 0.01
"""


# ---------------------------------------------------------------- fingerprints and repeats


def row_key_hex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trip row with its seven-field hex fingerprint."""
    trips = all_trips(spark, base_dir, ["source_file", "VendorID", "pickup_datetime",
                                        "dropoff_datetime", "PULocationID", "DOLocationID",
                                        "fare_amount", "trip_distance"])
    return spread(trips).withColumn("unique_row_id", hex_key_of())


ROW_KEY_HEX_SQL = f"""
SELECT 'yellow' AS service, source_file, VendorID, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, PULocationID, DOLocationID, fare_amount,
       trip_distance, {hex_key_sql('tpep_')} AS unique_row_id
FROM yellow_trips
UNION ALL
SELECT 'green', source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID,
       DOLocationID, fare_amount, trip_distance, {hex_key_sql('lpep_')}
FROM green_trips
"""


def row_key_binary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trip row with its five-field 16-byte fingerprint."""
    trips = all_trips(spark, base_dir, ["source_file", "VendorID", "pickup_datetime",
                                        "dropoff_datetime", "PULocationID", "DOLocationID"])
    return spread(trips).withColumn("unique_row_id", binary_key_of())


def duplicate_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per service and file: rows, distinct seven-field keys, rows whose key repeats in
    the file, and rows whose key already occurred in an earlier file (by month).

    Rows are first counted per (file, key), so a key repeated millions of times becomes
    one row per file before the per-key window that finds its first month.
    """
    trips = all_trips(spark, base_dir, ["source_file", "VendorID", "pickup_datetime",
                                        "dropoff_datetime", "PULocationID", "DOLocationID",
                                        "fare_amount", "trip_distance"])
    per_key = (spread(trips).select("service", "source_file", F.unhex(hex_key_of()).alias("_k"))
               .groupBy("service", "source_file", "_k").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_fm", file_month(F.col("source_file"))))
    first = F.min("_fm").over(Window.partitionBy("service", "_k"))
    per_key = per_key.withColumn("_first", first)
    return (per_key.groupBy("service", "source_file")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
                 F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("rows_repeated_in_file"),
                 F.coalesce(F.sum(F.when(F.col("_fm") > F.col("_first"), F.col("_n"))), F.lit(0)).alias("rows_seen_earlier")))


DUPLICATE_KEY_REPORT_SQL = f"""
WITH k AS (
  SELECT 'yellow' AS service, source_file, {hex_key_sql('tpep_')} AS k FROM yellow_trips
  UNION ALL
  SELECT 'green', source_file, {hex_key_sql('lpep_')} FROM green_trips),
c AS (SELECT service, source_file, k, COUNT(*) AS n,
             regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})\\.csv', 1) AS fm FROM k GROUP BY 1, 2, 3),
f AS (SELECT *, MIN(fm) OVER (PARTITION BY service, k) AS first_fm FROM c)
SELECT service, source_file, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_keys,
       CAST(COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_repeated_in_file,
       CAST(COALESCE(SUM(n) FILTER (WHERE fm > first_fm), 0) AS BIGINT) AS rows_seen_earlier
FROM f GROUP BY 1, 2
"""


def refund_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips recorded with a positive fare and refunded with a negative one, matched on
    the five key fields (NULLs equal): the earliest file of each, the largest charge and
    the smallest refund. One aggregation with partial (map-side) combining."""
    trips = all_trips(spark, base_dir, ["source_file", "VendorID", "pickup_datetime",
                                        "dropoff_datetime", "PULocationID", "DOLocationID",
                                        "fare_amount"])
    fare = F.col("fare_amount")
    by_file = F.struct(file_month(F.col("source_file")).alias("m"), F.col("source_file").alias("f"))
    groups = (trips.groupBy("service", "VendorID", "pickup_datetime", "dropoff_datetime",
                            "PULocationID", "DOLocationID")
              .agg(F.min(F.when(fare > 0, by_file)).alias("_charge"),
                   F.min(F.when(fare < 0, by_file)).alias("_refund"),
                   F.max(F.when(fare > 0, fare)).alias("fare"),
                   F.min(F.when(fare < 0, fare)).alias("refund_fare")))
    return (groups.where(F.col("_charge").isNotNull() & F.col("_refund").isNotNull())
            .select("service", "VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID",
                    "DOLocationID", F.col("_charge.f").alias("charge_file"),
                    F.col("_refund.f").alias("refund_file"), "fare", "refund_fare"))


REFUND_PAIRS_SQL = f"""
WITH {TRIPS_CTE.strip()},
t AS (SELECT *, regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})\\.csv', 1) AS fm FROM trips)
SELECT service, VendorID, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
       arg_min(source_file, fm || source_file) FILTER (WHERE fare_amount > 0) AS charge_file,
       arg_min(source_file, fm || source_file) FILTER (WHERE fare_amount < 0) AS refund_file,
       MAX(fare_amount) FILTER (WHERE fare_amount > 0) AS fare,
       MIN(fare_amount) FILTER (WHERE fare_amount < 0) AS refund_fare
FROM t GROUP BY 1, 2, 3, 4, 5, 6
HAVING COUNT(*) FILTER (WHERE fare_amount > 0) > 0 AND COUNT(*) FILTER (WHERE fare_amount < 0) > 0
"""


ROW_KEY_BINARY_SQL = f"""
SELECT 'yellow' AS service, source_file, VendorID, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, PULocationID, DOLocationID,
       {binary_key_sql('tpep_')} AS unique_row_id
FROM yellow_trips
UNION ALL
SELECT 'green', source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID,
       DOLocationID, {binary_key_sql('lpep_')}
FROM green_trips
"""


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = [f"SELECT '{table}' AS table_name, CAST({i + 1} AS INTEGER) AS position, '{name}' AS column_name, "
             f"'{kind}' AS data_type, (SELECT COUNT(*) FROM {table}) AS row_count, "
             f"(SELECT COUNT({name}) FROM {table}) AS non_null"
             for i, (name, kind) in enumerate(columns)]
    return "\nUNION ALL\n".join(parts)


def _stored_columns(service: str) -> list[tuple[str, str]]:
    from meterline.sources.trips import COLUMN_TYPES, LAYOUTS
    out = []
    for name in LAYOUTS[service]:
        common = name[5:] if name[:5] in ("tpep_", "lpep_") else name
        out.append((name, COLUMN_TYPES[common]))
    return out + [("source_file", "string")]


TABLE_PROFILE_SQL = (_profile_sql("yellow_trips", _stored_columns("yellow")) + "\nUNION ALL\n"
                     + _profile_sql("green_trips", _stored_columns("green")))
