"""Broadcast joins behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    Every task counts its own rows, so none are moved for the check. Above the bound the frame is returned
    unmarked, so the join falls back to a shuffle join (which adaptive execution may
    still turn into a broadcast once it has measured the real size).
    """
    return F.broadcast(df) if df.count() <= max_rows else df
