"""Exact sums of money and distance.

Amounts are stored as doubles. Summing doubles depends on the order rows arrive in,
which differs between runs and partitionings, so sums are taken over a decimal with
ten fractional digits (each value converted from its shortest decimal form) and
rounded half up to cents at the end. The result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(28,10)"


def exact(c: Column) -> Column:
    return c.cast(EXACT_TYPE)


def exact_sum(c: Column) -> Column:
    """Sum as an exact decimal; NULLs ignored, NULL when every value is NULL."""
    return F.sum(exact(c))


def cents(c: Column) -> Column:
    """Round an exact value half up to two decimals and return it as a double."""
    return F.round(c, 2).cast("double")


def money_sum(c: Column) -> Column:
    """Sum rounded to cents (NULL when every value is NULL)."""
    return cents(exact_sum(c))
