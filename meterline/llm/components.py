"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b; two longs) the smallest node connected with it, as
    (node, component). Null, repeated and self links do no harm.

    Links are redirected to the smallest neighbour, in turn for the larger and the smaller
    neighbours of a node, until every node is linked with its component's smallest alone.
    That takes a number of rounds that grows with the logarithm of the graph. Each round is
    checkpointed, so a lost executor costs one round at most.
    """
    now = links.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    nodes = now.select("u").union(now.select(F.col("v"))).distinct()
    now, before = now.where("u > v"), None
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        now = larger.join(least, "u").select(
            F.when(F.col("v") == F.col("least"), F.col("u")).otherwise(F.col("v")).alias("u"),
            F.col("least").alias("v")).distinct().checkpoint()
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if state == before:
            break
        before = state
    return nodes.join(now, "u", "left").select(F.col("u").alias("node"), F.coalesce("v", "u").alias("component"))
