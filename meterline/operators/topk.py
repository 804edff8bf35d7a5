"""Top-k rows per group without funnelling a whole group through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_col: str | None = None,
                    salt_buckets: int = 0) -> DataFrame:
    """Keep the ``k`` first rows of each group under ``order`` and number them 1..k.

    ``order`` must be a total order within a group (end it with a unique tie-breaker).
    With ``salt_buckets`` > 0 the ranking runs in two rounds: first within
    (group, hash(salt_col) mod buckets), which keeps at most k rows per bucket, then over
    those survivors. A group holding a large share of all rows is then ranked by many
    tasks instead of one, and the answer is the same, since the global top k of a group
    is contained in the union of its buckets' top k.
    """
    if salt_buckets and salt_col:
        bucket = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
        salted = df.withColumn("_bucket", bucket)
        w1 = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
        df = (salted.withColumn("_r1", F.row_number().over(w1))
              .where(F.col("_r1") <= k).drop("_r1", "_bucket"))
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def first_per_group(df: DataFrame, group_cols: list[str], order: list[Column]) -> DataFrame:
    """The first row of each group under ``order`` (a total order within the group)."""
    return top_k_per_group(df, group_cols, order, 1, rank_col="_first").drop("_first")
