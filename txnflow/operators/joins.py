"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is ever broadcast to every task.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The size is checked with a count (one small job); a larger side is left
    to a shuffle join, where adaptive execution may still broadcast it if
    its runtime size is under Spark's own threshold.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
