"""The table for analysis: each trip once, without repeated records and refunded trips.

A refund repeats a trip's record with all amounts negated. Records that could cancel each
other are found by grouping instead of by joining pairs: all amounts are multiplied by the
sign of the first one that isn't zero, which makes a charge and its refund equal. A group in
which both signs occur cancels itself, however many records it has on either side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.plans.oracle_views import FILE_MONTH_SQL, TRIPS_CTE
from meterline.session import run_folder
from meterline.sources.trips import COMMON_COLUMNS, all_trips, file_month

MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                 "improvement_surcharge", "total_amount", "congestion_surcharge"]
TRIP_FIELDS = ["service", "VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"]
# What makes up a record: everything but the file it came in.
RECORD = ["service", *[c for c in COMMON_COLUMNS if c != "source_file"]]

SETTLED, REPEATED, CANCELLED = "settled", "repeated", "cancelled"


def charge_sign() -> Column:
    """1 or -1, the sign of a record's first amount that isn't zero; 0 without such an amount."""
    signs = [F.when((F.col(c) != 0) & ~F.isnan(c), F.signum(c)) for c in MONEY_COLUMNS]
    return F.coalesce(*signs, F.lit(0.0))


def judge_records(trips: DataFrame) -> DataFrame:
    """What becomes of the rows of ``trips`` (common layout with service).

    Returns the rows with ``fate`` and ``copies``, equal ones of a file counted together: the
    earliest copy of a record is settled, or cancelled if the record has a counterpart; all
    others are repeated. Repeats are counted before anything is grouped by trip, so a record
    that fills a large part of the table is one row per file by then.
    """
    counted = trips.groupBy(*RECORD, "source_file").agg(F.count("*").alias("_n"))
    sign = charge_sign()
    # Adding zero turns a negative zero, which multiplying leaves behind, into a plain one.
    amounts = {f"_abs_{c}": F.col(c) * F.col("_sign") + 0.0 for c in MONEY_COLUMNS}
    signed = counted.withColumn("_sign", sign).withColumns(amounts)
    trip = [*TRIP_FIELDS, *amounts]
    signs = Window.partitionBy(*trip)
    month = file_month(F.col("source_file"))
    # Both windows are dealt by trip, so rows move once for the two.
    files = Window.partitionBy(*trip, *RECORD[1:]).orderBy(month.asc_nulls_last(), "source_file")
    cancelled = (F.min("_sign").over(signs) < 0) & (F.max("_sign").over(signs) > 0)
    judged = signed.withColumns({"_cancelled": cancelled, "_place": F.row_number().over(files)})
    first = F.col("_place") == 1
    fates = F.array(
        F.struct(F.when(F.col("_cancelled"), CANCELLED).otherwise(SETTLED).alias("fate"),
                 F.when(first, 1).otherwise(0).cast("long").alias("copies")),
        F.struct(F.lit(REPEATED).alias("fate"), (F.col("_n") - F.when(first, 1).otherwise(0)).alias("copies")))
    return judged.select("service", *COMMON_COLUMNS, F.inline(fates)).where("copies > 0")


def settled_trips(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each trip of both services once: one row per record that no other record cancels.

    Rows that differ in nothing but their file are one record, kept with its earliest file. Two
    records cancel each other if they agree on vendor, times and zones and every amount of one
    is the other's negated. Everything goes to ``<warehouse>/judged_trips``, partitioned by
    ``fate``; :func:`set_aside_trips` reads what isn't returned here.
    """
    path = f"{warehouse or run_folder(spark, 'settled')}/judged_trips"
    judged = judge_records(all_trips(spark, base_dir))
    judged.write.mode("overwrite").partitionBy("fate").parquet(path)
    return (spark.read.schema(judged.schema).parquet(path).where(F.col("fate") == SETTLED)
            .select("service", *COMMON_COLUMNS))


def set_aside_trips(spark: SparkSession, warehouse: str) -> DataFrame:
    """Repeated rows and cancelled records of the last :func:`settled_trips` into ``warehouse``,
    with their ``fate`` and the number of equal ``copies`` in their file."""
    return spark.read.parquet(f"{warehouse}/judged_trips").where(F.col("fate") != SETTLED)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_VALUES = ", ".join(RECORD)
_SAME_TRIP = " AND ".join(f"o.{c} IS NOT DISTINCT FROM r.{c}" for c in TRIP_FIELDS)
_NEGATED = " AND ".join(f"o.{c} IS NOT DISTINCT FROM -r.{c}" for c in MONEY_COLUMNS)
_CHARGED = reduce("{} OR {}".format, (f"coalesce(r.{c}, 0) <> 0" for c in MONEY_COLUMNS))

SETTLED_TRIPS_SQL = f"""
WITH {TRIPS_CTE},
r AS (SELECT {_VALUES}, arg_min(source_file, ({FILE_MONTH_SQL}, source_file)) AS source_file FROM trips GROUP BY ALL)
SELECT service, {', '.join(f'r.{c}' for c in COMMON_COLUMNS)} FROM r
WHERE NOT (({_CHARGED}) AND EXISTS (SELECT 1 FROM r o WHERE {_SAME_TRIP} AND {_NEGATED}))
"""
