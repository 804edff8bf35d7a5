"""Row fingerprints used by the monthly loads to recognise rows already loaded.

Two keys exist. The relational load hashes seven fields (vendor, pickup, dropoff,
pickup zone, dropoff zone, fare, distance) into lower-case hex MD5 text; the warehouse
load hashes the first five into the 16 MD5 bytes and writes timestamps with a '+00'
zone suffix. Fields are concatenated without a separator and NULL counts as '', so
zone pairs (1, 23) and (12, 3) share a key, and a refund that only negates the money
is a new row under the seven-field key but a known row under the five-field key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.functions.text import double_text, integer_text, timestamp_text


def _concat_or_empty(parts: list[Column]) -> Column:
    return F.concat(*[F.coalesce(p, F.lit("")) for p in parts])


def row_key_hex_text(vendor: Column, pickup: Column, dropoff: Column, pu: Column,
                     do: Column, fare: Column, distance: Column) -> Column:
    """The text hashed by the seven-field key."""
    return _concat_or_empty([
        integer_text(vendor), timestamp_text(pickup), timestamp_text(dropoff),
        integer_text(pu), integer_text(do), double_text(fare), double_text(distance),
    ])


def row_key_hex(vendor: Column, pickup: Column, dropoff: Column, pu: Column,
                do: Column, fare: Column, distance: Column) -> Column:
    """Seven-field key: lower-case hex MD5 of the UTF-8 text."""
    return F.md5(row_key_hex_text(vendor, pickup, dropoff, pu, do, fare, distance))


def row_key_binary_text(vendor: Column, pickup: Column, dropoff: Column, pu: Column,
                        do: Column) -> Column:
    """The text hashed by the five-field key; timestamps carry a '+00' suffix."""
    return _concat_or_empty([
        integer_text(vendor), F.concat(timestamp_text(pickup), F.lit("+00")),
        F.concat(timestamp_text(dropoff), F.lit("+00")), integer_text(pu), integer_text(do),
    ])


def row_key_binary(vendor: Column, pickup: Column, dropoff: Column, pu: Column,
                   do: Column) -> Column:
    """Five-field key: the 16 bytes of the MD5 of the UTF-8 text."""
    return F.unhex(F.md5(row_key_binary_text(vendor, pickup, dropoff, pu, do)))


def hex_key_of(prefix: str = "") -> Column:
    """Seven-field key over common-layout columns (``pickup_datetime`` ...)."""
    names = ["VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID",
             "DOLocationID", "fare_amount", "trip_distance"]
    return row_key_hex(*[F.col(prefix + n) for n in names])


def binary_key_of(prefix: str = "") -> Column:
    """Five-field key over common-layout columns."""
    names = ["VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID",
             "DOLocationID"]
    return row_key_binary(*[F.col(prefix + n) for n in names])
