"""Rendering of values as text, the way the fingerprints and exports need them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _strip_fraction_zeros(s: Column) -> Column:
    """'12.500000000' -> '12.5', '7.000000000' -> '7'."""
    return F.regexp_replace(F.regexp_replace(s, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def double_text(c: Column) -> Column:
    """A double as the shortest decimal that reads back exactly, without exponent and
    without a trailing '.0' (7.0 -> '7', -12.50 -> '-12.5', 1.0E7 -> '10000000').

    Spark's own rendering is already the shortest round-trip form; it switches to an
    exponent below 1e-3 and from 1e7 up. Those values are re-rendered through a decimal
    of matching scale, which keeps the same digits. NaN and infinities keep Spark's text.
    """
    s = c.cast("string")
    a = F.abs(c)
    small = _strip_fraction_zeros(c.try_cast("decimal(38,37)").cast("string"))
    large = _strip_fraction_zeros(c.try_cast("decimal(38,9)").cast("string"))
    trimmed = F.when(s.endswith(".0"), F.left(s, F.length(s) - 2)).otherwise(s)
    return (F.when(~s.contains("E"), trimmed)
            .when(a < 1, small)
            .otherwise(F.coalesce(large, s)))


def integer_text(c: Column) -> Column:
    """An integer in plain decimal."""
    return c.cast("string")


def timestamp_text(c: Column) -> Column:
    """A timestamp without zone as 'YYYY-MM-DD HH:MM:SS' (fractional seconds, if any,
    follow). The rendering of ``timestamp_ntz`` does not depend on the session zone."""
    return c.cast("timestamp_ntz").cast("string")
