"""Running totals over time: trips under way at once, and cabs that a zone needs.

A running total needs its moments in order, but not in one task. Changes are added up by
moment, the totals of whole hours (or days) are carried forward on their own, and each hour
then runs its own total from what was carried into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.plans.oracle_views import TRIPS_CTE
from meterline.sources.trips import all_trips

TIMES = ["pickup_datetime", "dropoff_datetime"]


def running_total(changes: DataFrame, group: str, moment: str, change: str, name: str = "total") -> DataFrame:
    """Add ``name``, the sum of ``change`` over all moments of the ``group`` up to the row's own.

    ``changes`` has one row for each group and moment. An hour of a group is summed by one task;
    from hour to hour only one number for each is carried, so that no task sees a whole group.
    """
    hour = [group, "_day", "_hour"]
    timed = changes.withColumns({"_day": F.to_date(moment), "_hour": F.hour(moment)})
    earlier = Window.partitionBy(group).orderBy("_day", "_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (timed.groupBy(*hour).agg(F.sum(change).alias("_sum"))
               .select(*hour, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried")))
    within = Window.partitionBy(*hour).orderBy(moment).rowsBetween(Window.unboundedPreceding, 0)
    return (timed.withColumn("_within", F.sum(change).over(within)).join(carried, hour)
            .withColumn(name, F.col("_carried") + F.col("_within")).drop("_day", "_hour", "_within", "_carried"))


def peak_trips_under_way(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each service and day on which a trip begins, the most trips under way at any moment of
    that day, and the earliest such moment.

    A trip is under way from its pickup up to, but not at, its dropoff, however many days later.
    Trips without a time or with a dropoff not after the pickup are left out. Midnight is a
    moment of every such day, as trips may already be under way then.
    """
    trips = all_trips(spark, base_dir, TIMES).where("dropoff_datetime > pickup_datetime")
    changes = trips.selectExpr("service", """stack(3,
        pickup_datetime, 1, true,
        cast(to_date(pickup_datetime) AS timestamp_ntz), 0, true,
        dropoff_datetime, -1, false) AS (moment, change, begins)""")
    moments = changes.groupBy("service", "moment").agg(F.sum("change").alias("change"), F.max("begins").alias("begins"))
    peak = F.min(F.struct((-F.col("trips")).alias("less"), "moment"))
    return (running_total(moments, "service", "moment", "change", "trips")
            .groupBy("service", F.to_date("moment").alias("pickup_date"))
            .agg(peak.alias("peak"), F.max("begins").alias("begins")).where("begins")
            .select("service", "pickup_date", (-F.col("peak.less")).alias("peak_trips"),
                    F.col("peak.moment").alias("peak_at")))


def cabs_needed_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each service, day and zone, the fewest cabs that must wait there as the day begins so that
    every pickup finds one, and how many then stand there as it ends.

    A pickup takes a cab from its zone and a dropoff leaves one, free at once. Each end counts on
    its own day; ends without a zone and trips without a sound pair of times are left out.
    """
    trips = all_trips(spark, base_dir, [*TIMES, "PULocationID", "DOLocationID"]).where("dropoff_datetime > pickup_datetime")
    ends = trips.selectExpr("service", """stack(2,
        PULocationID, pickup_datetime, -1,
        DOLocationID, dropoff_datetime, 1) AS (LocationID, moment, change)""").where("LocationID IS NOT NULL")
    zone = ["service", "day", "LocationID"]
    moments = ends.groupBy("service", F.to_date("moment").alias("day"), "LocationID", "moment").agg(F.sum("change").alias("change"))
    # By now a zone's day has at most one row for each of its seconds.
    so_far = Window.partitionBy(*zone).orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    lowest = moments.withColumn("cabs", F.sum("change").over(so_far)).groupBy(*zone).agg(
        F.greatest(F.lit(0), -F.min("cabs")).alias("cabs_needed"), F.sum("change").alias("gained"))
    return lowest.select(*zone, "cabs_needed", (F.col("cabs_needed") + F.col("gained")).alias("cabs_left"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SOUND_CTE = f"""{TRIPS_CTE},
sound AS (SELECT * FROM trips WHERE dropoff_datetime > pickup_datetime)"""

# Counts the trips under way at each pickup and midnight one by one, without a running total.
PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH {_SOUND_CTE},
moments AS (SELECT service, pickup_datetime AS t FROM sound
       UNION SELECT service, CAST(CAST(pickup_datetime AS DATE) AS TIMESTAMP) FROM sound),
begun AS (SELECT service, t, count(pickup_datetime) AS n FROM moments LEFT JOIN sound USING (service)
          WHERE pickup_datetime <= t AND dropoff_datetime > t GROUP BY ALL),
ranked AS (SELECT moments.service, CAST(moments.t AS DATE) AS pickup_date, coalesce(n, 0) AS n, moments.t,
                  row_number() OVER (PARTITION BY moments.service, CAST(moments.t AS DATE) ORDER BY coalesce(n, 0) DESC, moments.t) AS r
           FROM moments LEFT JOIN begun ON moments.service = begun.service AND moments.t = begun.t)
SELECT service, pickup_date, n AS peak_trips, t AS peak_at FROM ranked WHERE r = 1
"""

CABS_NEEDED_BY_ZONE_SQL = f"""
WITH {_SOUND_CTE},
ends AS (SELECT service, PULocationID AS LocationID, pickup_datetime AS t, -1 AS change FROM sound
         UNION ALL SELECT service, DOLocationID, dropoff_datetime, 1 FROM sound),
cabs AS (SELECT service, CAST(t AS DATE) AS day, LocationID, change,
                sum(change) OVER (PARTITION BY service, LocationID, CAST(t AS DATE) ORDER BY t
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS now
         FROM ends WHERE LocationID IS NOT NULL)
SELECT service, day, LocationID, CAST(greatest(0, -min(now)) AS BIGINT) AS cabs_needed,
       CAST(greatest(0, -min(now)) + sum(change) AS BIGINT) AS cabs_left
FROM cabs GROUP BY ALL
"""
