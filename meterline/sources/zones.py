"""Zone lookup: location id to borough, zone name and service zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.broadcast import broadcast_if_small
from meterline.sources.tables import read_table

# Text values that the lookup file uses for "no value"; they read as NULL.
NULL_TOKENS = ("NA", "N/A")

# The lookup has one row per taxi zone (a few hundred); anything far larger is not a
# lookup table and is joined with a shuffle instead of being broadcast.
MAX_BROADCAST_ZONES = 100_000


def null_tokens_to_null(c: Column) -> Column:
    """NULL where the text is exactly one of the null tokens (case-sensitive, untrimmed)."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def clean_zones(zones: DataFrame) -> DataFrame:
    """Zones with the null tokens in Borough, Zone and service_zone read as NULL."""
    return zones.select(
        "LocationID",
        null_tokens_to_null(F.col("Borough")).alias("Borough"),
        null_tokens_to_null(F.col("Zone")).alias("Zone"),
        null_tokens_to_null(F.col("service_zone")).alias("service_zone"),
    )


def read_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_zones(read_table(spark, base_dir, "taxi_zones"))


def zone_side(zones: DataFrame, prefix: str, id_col: str) -> DataFrame:
    """Zones renamed for one end of a trip (``prefix`` = 'pickup' or 'dropoff'),
    broadcast when the lookup is a lookup-sized table."""
    side = zones.select(
        F.col("LocationID").alias(id_col),
        F.col("Borough").alias(f"{prefix}_borough"),
        F.col("Zone").alias(f"{prefix}_zone"),
        F.col("service_zone").alias(f"{prefix}_service_zone"),
    )
    return broadcast_if_small(side, MAX_BROADCAST_ZONES)


def attach_zones(trips: DataFrame, zones: DataFrame, pickup: bool = True,
                 dropoff: bool = False) -> DataFrame:
    """Inner-join trips to zones at the pickup and/or dropoff end; trips whose id has no
    zone (unknown ids, 0, NULL) are dropped."""
    out = trips
    if pickup:
        out = out.join(zone_side(zones, "pickup", "PULocationID"), "PULocationID", "inner")
    if dropoff:
        out = out.join(zone_side(zones, "dropoff", "DOLocationID"), "DOLocationID", "inner")
    return out
