"""Row fingerprints against hashlib over hand-written rows."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from meterline.functions.keys import row_key_binary, row_key_hex
from meterline.functions.text import double_text

SCHEMA = ("v bigint, p timestamp_ntz, d timestamp_ntz, pu bigint, do bigint, "
          "fare double, dist double")
T1 = dt.datetime(2024, 1, 5, 7, 3, 9)
T2 = dt.datetime(2024, 1, 5, 7, 30, 0)


def _hex(*parts):
    return hashlib.md5("".join(parts).encode("utf-8")).hexdigest()


def _keys(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    c = F.col
    return df.select(
        row_key_hex(c("v"), c("p"), c("d"), c("pu"), c("do"), c("fare"), c("dist")).alias("h"),
        row_key_binary(c("v"), c("p"), c("d"), c("pu"), c("do")).alias("b")).collect()


def test_hex_key_text_rules(spark):
    rows = [
        (1, T1, T2, 132, 48, 7.0, 1.5),
        (2, T1, T2, 1, 23, 100.0, 0.0),
        (None, None, T2, 12, 3, None, 12.5),
        (1, T1, T2, 132, 48, -7.0, 1.5),
        (1, T1, T2, 132, 48, 10000000.0, 0.0001),
    ]
    got = [r.h for r in _keys(spark, rows)]
    want = [
        _hex("1", "2024-01-05 07:03:09", "2024-01-05 07:30:00", "132", "48", "7", "1.5"),
        _hex("2", "2024-01-05 07:03:09", "2024-01-05 07:30:00", "1", "23", "100", "0"),
        _hex("", "", "2024-01-05 07:30:00", "12", "3", "", "12.5"),
        _hex("1", "2024-01-05 07:03:09", "2024-01-05 07:30:00", "132", "48", "-7", "1.5"),
        _hex("1", "2024-01-05 07:03:09", "2024-01-05 07:30:00", "132", "48", "10000000", "0.0001"),
    ]
    assert got == want


def test_refund_is_new_under_hex_and_known_under_binary(spark):
    charge, refund = _keys(spark, [(1, T1, T2, 132, 48, 7.0, 1.5), (1, T1, T2, 132, 48, -7.0, 1.5)])
    assert charge.h != refund.h
    assert charge.b == refund.b


def test_zone_concatenation_collides(spark):
    a, b = _keys(spark, [(1, T1, T2, 1, 23, 5.0, 1.0), (1, T1, T2, 12, 3, 5.0, 1.0)])
    assert a.h == b.h and a.b == b.b


def test_binary_key_bytes(spark):
    (row,) = _keys(spark, [(2, T1, None, 7, None, 1.0, 1.0)])
    text = "2" + "2024-01-05 07:03:09+00" + "" + "7" + ""
    assert bytes(row.b) == hashlib.md5(text.encode()).digest()


def test_double_text_shortest_plain(spark):
    values = [7.0, -12.5, 0.1, 1e7, 123456789.12, 1e-4, 0.001, 2.5e-7, 0.0, 1e21]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(double_text(F.col("x")).alias("t")).collect()]
    assert got == ["7", "-12.5", "0.1", "10000000", "123456789.12", "0.0001", "0.001",
                   "0.00000025", "0", "1000000000000000000000"]
