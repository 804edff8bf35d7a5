"""Trip tables of the two services and the common layout the reports share.

Yellow and green extracts carry the same measures in different column orders, with
``tpep_`` (yellow) or ``lpep_`` (green) timestamp names; green adds ``ehail_fee`` and
``trip_type``. Every file is named ``<service>_tripdata_<yyyy>-<MM>.csv.gz``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources.tables import read_table

SERVICES = ("yellow", "green")

# Column order of the monthly yellow extract (18 columns).
YELLOW_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]

# Column order of the monthly green extract (20 columns).
GREEN_COLUMNS = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge",
]

LAYOUTS = {"yellow": YELLOW_COLUMNS, "green": GREEN_COLUMNS}
TIME_PREFIX = {"yellow": "tpep_", "green": "lpep_"}

# Spark type of every trip column as stored in the trip tables.
COLUMN_TYPES = {
    "VendorID": "bigint", "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz", "passenger_count": "bigint",
    "trip_distance": "double", "RatecodeID": "bigint", "store_and_fwd_flag": "string",
    "PULocationID": "bigint", "DOLocationID": "bigint", "payment_type": "bigint",
    "fare_amount": "double", "extra": "double", "mta_tax": "double", "tip_amount": "double",
    "tolls_amount": "double", "ehail_fee": "double", "improvement_surcharge": "double",
    "total_amount": "double", "trip_type": "bigint", "congestion_surcharge": "double",
}

# Both services mapped onto one column list, pickup and dropoff under neutral names.
COMMON_COLUMNS = [
    "source_file", "VendorID", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount", "trip_type",
    "congestion_surcharge",
]


def trip_table_name(service: str) -> str:
    return f"{service}_trips"


def read_trips(spark: SparkSession, base_dir: str, service: str) -> DataFrame:
    """The stored trip table of one service, in its own layout."""
    if service not in LAYOUTS:
        raise ValueError(f"unknown service {service!r}")
    return read_table(spark, base_dir, trip_table_name(service))


def pickup_col(service: str) -> str:
    return f"{TIME_PREFIX[service]}pickup_datetime"


def dropoff_col(service: str) -> str:
    return f"{TIME_PREFIX[service]}dropoff_datetime"


def to_common(df: DataFrame, service: str, columns: list[str] | None = None) -> DataFrame:
    """Map one service's rows onto the common layout, with a ``service`` column first.

    Columns the service lacks (``ehail_fee``, ``trip_type`` for yellow) become typed NULLs.
    ``columns`` limits the output to a subset of the common layout; the scan then reads
    only what is asked for.
    """
    wanted = columns or COMMON_COLUMNS
    present = set(df.columns)
    exprs = [F.lit(service).alias("service")]
    for name in wanted:
        if name in ("pickup_datetime", "dropoff_datetime"):
            source = TIME_PREFIX[service] + name
        else:
            source = name
        if source in present:
            exprs.append(F.col(source).alias(name))
        else:
            exprs.append(F.lit(None).cast(COLUMN_TYPES[name]).alias(name))
    return df.select(*exprs)


def all_trips(spark: SparkSession, base_dir: str, columns: list[str] | None = None,
              services: tuple[str, ...] = SERVICES) -> DataFrame:
    """Rows of both trip tables in the common layout, tagged with their service."""
    frames = [to_common(read_trips(spark, base_dir, s), s, columns) for s in services]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def file_month(source_file: Column) -> Column:
    """First day of the month named in a monthly file name (``..._YYYY-MM.csv[.gz]``)."""
    ym = F.regexp_extract(source_file, r"(\d{4}-\d{2})\.csv(\.gz)?$", 1)
    return F.try_to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd")


def file_name(source_file: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(source_file, r"([^/]*)$", 1)


def without_gz(source_file: Column) -> Column:
    """A file name with a final ``.gz`` removed, as stored by the loads."""
    return F.regexp_replace(source_file, r"\.gz$", "")


def monthly_file_name(service: str, year: int, month: int) -> str:
    return f"{service}_tripdata_{year:04d}-{month:02d}.csv.gz"


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")
