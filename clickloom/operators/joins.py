"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be sent whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def small_enough(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, reading at most
    ``max_rows + 1``.  Meant for base tables: on a derived DataFrame the
    check would run its whole lineage once more."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most
    ``max_rows`` rows; otherwise return it unmarked so Spark plans a shuffle
    join (and AQE may still switch to broadcast from runtime sizes).

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for a
    small side and never scans a large one to the end.
    """
    return F.broadcast(df) if small_enough(df, max_rows) else df
