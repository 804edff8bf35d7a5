"""Spreading rows over the cluster before CPU-heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the default parallelism when the input arrives in fewer
    splits than that (a table stored as one large Parquet row group is read by one
    task). Used before per-row hashing, parsing and JSON work. Inputs that already have
    enough splits, as any large table does, are returned unchanged, without a shuffle.
    For a plain scan only the physical plan is inspected; no job runs."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
