"""Forecast of hourly pickups by zone for the newest month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.broadcast import broadcast_if_small
from meterline.sources.trips import all_trips, file_month

# A period of whole weeks, so that every hour of the week occurs equally often in it.
WEEKS = 4
DAYS, HOURS = 7 * WEEKS, 7 * 24 * WEEKS
MAX_BROADCAST_HOURS = 1_000
SCHEMA = "service string, PULocationID bigint, hour_start timestamp_ntz, trips bigint, forecast double"


def hour_start(moment: Column) -> Column:
    """When the hour of a ``timestamp_ntz`` begins; no session zone takes part."""
    return F.to_date(moment).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(moment))


def hour_of_week(moment: Column) -> Column:
    return F.weekday(moment) * 24 + F.hour(moment)


def week_shape(counts: DataFrame, trips: str) -> DataFrame:
    """(service, hour, swing): by how much an hour of the week is busier than a service's average
    hour, as a share of it. All zones share their service's shape, as one alone has few trips."""
    by_hour = counts.groupBy("service", "hour").agg(F.sum(trips).alias("_n"))
    total = by_hour.groupBy("service").agg(F.sum("_n").alias("_all")).where("_all > 0")
    return by_hour.join(F.broadcast(total), "service").select(
        "service", "hour", (F.col("_n") * (7 * 24) / F.col("_all") - 1).alias("swing"))


def fit_forecast(learning: DataFrame, month: Column) -> tuple[DataFrame, DataFrame]:
    """(levels, swings) from ``learning`` rows (service, PULocationID, pickup_datetime) before
    ``month``: a zone's trips an hour, and how far each hour of the week departs from that.

    The level is the zone's average over the last four weeks. How much of the weekly shape to
    believe is fitted on those weeks as well: the four weeks before them are used to forecast
    them, and the shape gets the weight that makes the squared error smallest, at least 0 and at
    most 1. Where hours don't differ, or differ by chance, little is left of it.
    """
    moment = F.col("pickup_datetime")
    late = moment >= month - F.make_dt_interval(days=F.lit(DAYS))
    early = ~late & (moment >= month - F.make_dt_interval(days=F.lit(2 * DAYS)))
    counts = (learning.groupBy("service", "PULocationID", hour_of_week(moment).alias("hour"))
              .agg(F.count_if(late).alias("late"), F.count_if(early).alias("early")))
    levels = counts.groupBy("service", "PULocationID").agg(
        (F.sum("late") / HOURS).alias("level"), (F.sum("early") / HOURS).alias("before"))
    # Swings add up to nothing over a week, which leaves these two sums of the least squares.
    swings = week_shape(counts, "early")
    seen = (counts.join(levels, ["service", "PULocationID"]).join(broadcast_if_small(swings, MAX_BROADCAST_HOURS), ["service", "hour"])
            .groupBy("service").agg(F.sum(F.col("before") * F.col("late") * F.col("swing")).alias("seen")))
    spread = swings.groupBy("service").agg((WEEKS * F.sum(F.col("swing") ** 2)).alias("spread")).join(
        levels.groupBy("service").agg(F.sum(F.col("before") ** 2).alias("size")), "service")
    weight = seen.join(spread, "service").select("service", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(
        F.try_divide("seen", F.col("spread") * F.col("size")), F.lit(0.0)))).alias("weight"))
    believed = week_shape(counts, "late").join(F.broadcast(weight), "service").select(
        "service", "hour", (F.col("swing") * F.col("weight")).alias("swing"))
    return levels.select("service", "PULocationID", "level"), believed


def hourly_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips and forecast for every zone and hour of the newest month named by a file.

    Only rows of earlier files with a zone and a pickup before that month shape the forecast,
    and only their zones are listed. ``trips`` counts the pickups of any file, for comparison.
    Hours without trips are listed too.
    """
    trips = all_trips(spark, base_dir, ["source_file", "pickup_datetime", "PULocationID"]).where("PULocationID IS NOT NULL")
    files = all_trips(spark, base_dir, ["source_file"]).select(file_month(F.col("source_file")).alias("month"))
    newest = files.agg(F.max("month").alias("month")).first().month
    if newest is None:
        return spark.createDataFrame([], SCHEMA)
    month = F.lit(newest).cast("timestamp_ntz")
    following = F.add_months(F.lit(newest), 1).cast("timestamp_ntz")
    moment = F.col("pickup_datetime")
    levels, swings = fit_forecast(trips.where((file_month(F.col("source_file")) < F.lit(newest)) & (moment < month)), month)
    counted = (trips.where((moment >= month) & (moment < following))
               .groupBy("service", "PULocationID", hour_start(moment).alias("hour_start")).agg(F.count("*").alias("trips")))
    hour = F.make_dt_interval(hours=F.lit(1))
    grid = levels.select("*", F.explode(F.sequence(month, following - hour, hour)).alias("hour_start"))
    return (grid.withColumn("hour", hour_of_week(F.col("hour_start")))
            .join(broadcast_if_small(swings, MAX_BROADCAST_HOURS), ["service", "hour"], "left")
            .join(counted, ["service", "PULocationID", "hour_start"], "left")
            .select("service", "PULocationID", "hour_start", F.coalesce("trips", F.lit(0)).alias("trips"),
                    (F.col("level") * (1 + F.coalesce("swing", F.lit(0.0)))).alias("forecast")))
