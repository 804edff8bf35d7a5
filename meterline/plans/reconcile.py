"""Reconciling the relational and the warehouse load: which rows only one of them stores.

The two loads recognise known trips by different keys. A refund has the same five fields as its
trip but another fare, so the relational load inserts it and the warehouse load doesn't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.keys import binary_key_of, hex_key_of
from meterline.operators.parallelism import spread
from meterline.plans.oracle_views import FILE_MONTH_SQL, binary_key_sql, hex_key_sql
from meterline.sources.trips import all_trips, file_month

VALUES = ["VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance",
          "fare_amount", "total_amount"]


def load_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row that exactly one of the two tables stores when each service's files are loaded in
    month order: ``stored_in`` names the table, ``blocked_by`` the earliest file holding the key
    that kept the row out of the other.

    Keys are compared once for each file that holds them. Only those that the loads treat
    differently are joined back to their rows.
    """
    rows = spread(all_trips(spark, base_dir, ["source_file", *VALUES])).withColumns(
        {"_hex": F.unhex(hex_key_of()), "_binary": binary_key_of()})
    keys = ["service", "source_file", "_hex", "_binary"]
    file = F.struct(file_month(F.col("source_file")).alias("month"), "source_file")
    held = rows.select(*keys).distinct().withColumns({
        "_relational": F.min(file).over(Window.partitionBy("service", "_hex"))["source_file"],
        "_warehouse": F.min(file).over(Window.partitionBy("service", "_binary"))["source_file"]})
    relational, warehouse = (F.col(c) == F.col("source_file") for c in ("_relational", "_warehouse"))
    differ = held.where(relational != warehouse).select(
        *keys, F.when(relational, "relational").otherwise("warehouse").alias("stored_in"),
        F.when(relational, F.col("_warehouse")).otherwise(F.col("_relational")).alias("blocked_by"))
    return rows.join(differ, keys).select("stored_in", "service", "source_file", "blocked_by", *VALUES)


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _keyed_sql(service: str, prefix: str) -> str:
    values = ", ".join(f"{prefix}{c} AS {c}" if c.endswith("_datetime") else c for c in VALUES)
    return (f"SELECT '{service}' AS service, source_file, {values}, {FILE_MONTH_SQL} AS fm, "
            f"{hex_key_sql(prefix)} AS k7, {binary_key_sql(prefix)} AS k5 FROM {service}_trips")


LOAD_DIFFERENCES_SQL = f"""
WITH k AS ({_keyed_sql('yellow', 'tpep_')} UNION ALL {_keyed_sql('green', 'lpep_')}),
f AS (SELECT *, first_value(source_file) OVER (PARTITION BY service, k7 ORDER BY fm) AS f7,
             first_value(source_file) OVER (PARTITION BY service, k5 ORDER BY fm) AS f5 FROM k)
SELECT CASE WHEN f7 = source_file THEN 'relational' ELSE 'warehouse' END AS stored_in, service, source_file,
       CASE WHEN f7 = source_file THEN f5 ELSE f7 END AS blocked_by, {', '.join(VALUES)}
FROM f WHERE (f7 = source_file) <> (f5 = source_file)
"""
