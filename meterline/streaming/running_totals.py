"""Running aggregates over trip rows that arrive as a stream of files.

The aggregation state (one row per key: a count and an exact decimal sum) lives in the
streaming state store and is checkpointed with the source progress, so a restart
neither loses nor double-counts rows. No watermark is set: a late row updates its own
day or month however late it arrives; the state is bounded by the number of keys
(calendar days or months times zones), not by the number of rows. After each batch the
complete result replaces the results table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.money import cents, exact_sum
from meterline.sources.trips import month_start, to_common
from meterline.sources.zones import attach_zones


def _trip_stream(spark: SparkSession, landing: dict[str, str], columns: list[str]) -> DataFrame:
    """Both services' landed trip files as one stream in the common layout."""
    frames = []
    for service, folder in landing.items():
        schema = spark.read.parquet(folder).schema
        rows = spark.readStream.schema(schema).parquet(folder)
        frames.append(to_common(rows, service, columns))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _run_complete(agg: DataFrame, results: str, checkpoint: str) -> None:
    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(results)

    query = (agg.writeStream.outputMode("complete").foreachBatch(replace)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def streaming_daily_counts(spark: SparkSession, landing: dict[str, str], results: str,
                           checkpoint: str) -> DataFrame:
    """Running trips and total amount per service and pickup day (NULL pickups form a
    NULL day) over the files landed so far; returns the results table."""
    rows = _trip_stream(spark, landing, ["pickup_datetime", "total_amount"])
    agg = (rows.groupBy("service", F.to_date("pickup_datetime").alias("pickup_date"))
           .agg(F.count(F.lit(1)).alias("trips"),
                exact_sum(F.col("total_amount")).alias("_sum")))
    out = agg.select("service", "pickup_date", "trips", cents(F.col("_sum")).alias("total_amount"))
    _run_complete(out, results, checkpoint)
    return spark.read.parquet(results)


def streaming_zone_revenue(spark: SparkSession, landing: dict[str, str], zones: DataFrame,
                           results: str, checkpoint: str) -> DataFrame:
    """Running trips and total amount per service, pickup month and pickup zone name
    (stream-static join with the zone lookup); returns the results table."""
    rows = _trip_stream(spark, landing, ["pickup_datetime", "PULocationID", "total_amount"])
    rows = rows.where(F.col("pickup_datetime").isNotNull())
    joined = attach_zones(rows, zones)
    agg = (joined.groupBy("service", month_start(F.col("pickup_datetime")).alias("pickup_month"),
                          "pickup_zone")
           .agg(F.count(F.lit(1)).alias("trips"), exact_sum(F.col("total_amount")).alias("_sum")))
    out = agg.select("service", "pickup_month", "pickup_zone", "trips",
                     cents(F.col("_sum")).alias("total_amount"))
    _run_complete(out, results, checkpoint)
    return spark.read.parquet(results)
