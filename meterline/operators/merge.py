"""Insert-only merge and the earliest-file rule for keyed monthly loads.

A monthly load inserts the batch rows whose key the target does not hold yet. It never
updates a row and never removes repeats: two batch rows with the same new key are both
inserted, and a key already in the target is skipped. Loading files one at a time in
month order therefore leaves, for each key, exactly the rows of the earliest file that
holds it; ``earliest_file_rows`` computes that end state in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.broadcast import broadcast_if_small

# Up to so many keys with rows to leave out are sent to every task.
MAX_BROADCAST_KEYS = 2_000_000


def insert_only_new(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is absent from ``target``.

    The target's keys are de-duplicated before the anti join (a partial aggregation on
    each task), so a key repeated many times in the target costs one shuffled row; a
    key repeated many times in the batch sits on the streamed side, where adaptive
    execution can split its partition.
    """
    known = target.select(key).distinct()
    return batch.join(known, key, "left_anti")


def missing_rows(batch: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """The rows of ``batch`` that ``loaded``, what an earlier load of the same file left, lacks.

    A load that stopped in the middle of its commit may have left some of a key's rows. Keys
    with fewer rows in ``loaded`` than in ``batch`` get the others; all other keys count as
    loaded, whatever their other columns say. Rows are counted by key on each task first.
    """
    want = batch.groupBy(key).agg(F.count(F.lit(1)).alias("_want"))
    have = loaded.groupBy(key).agg(F.count(F.lit(1)).alias("_have"))
    short = (want.join(have, key, "left")
             .where(F.col("_want") > F.coalesce("_have", F.lit(0))).select(key))
    return batch.join(short, key, "left_semi").exceptAll(loaded.select(*batch.columns))


def earliest_file_rows(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """For each ``key``, all rows whose ``order_col`` (the file's month) is the smallest
    among the rows holding that key.

    Equal to loading the files one by one in ``order_col`` order with
    :func:`insert_only_new`. The minimum per key is a partial (map-side) aggregation
    whose output is already partitioned by key, so only the rows themselves are
    shuffled once, by key, for the join; a key held by a large share of the rows is a
    skewed partition of the row side, which adaptive execution splits. The output stays
    partitioned by key, so a following merge on the same key needs no new shuffle.
    """
    first = rows.groupBy(key).agg(F.min(order_col).alias("_first_order"))
    return (rows.join(first, key)
            .where(F.col(order_col) == F.col("_first_order"))
            .drop("_first_order"))


@contextmanager
def new_rows_in_order(batch: DataFrame, target: DataFrame, key: str, order_col: str) -> Iterator[DataFrame]:
    """The rows that loading the batch's files one by one in ``order_col`` order adds to ``target``.

    The same rows as :func:`earliest_file_rows` followed by :func:`insert_only_new`, for
    batches of which most rows are new. Only keys are shuffled, to find those that the target
    or several files hold. As long as they are few, the rows themselves stay where they are
    read. The keys found are kept until the context ends.
    """
    batch = batch.where(F.col(order_col).isNotNull())
    held = batch.select(key, F.col(order_col).alias("_order")).unionByName(
        target.select(key), allowMissingColumns=True)
    repeated = (held.groupBy(key)
                .agg(F.min("_order").alias("_first"), F.max("_order").alias("_last"),
                     F.max(F.col("_order").isNull()).alias("_known"))
                .where("_known or _first < _last")
                .select(F.col(key).alias("_repeated"), "_first", "_known").persist())
    try:
        yield batch.join(broadcast_if_small(repeated, MAX_BROADCAST_KEYS),
                         (F.col(key) == F.col("_repeated")) & (F.col("_known") | (F.col(order_col) > F.col("_first"))),
                         "left_anti")
    finally:
        repeated.unpersist()
