"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that may be copied to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it really holds at most ``max_rows`` rows.

    The row count is taken from the data (one cheap aggregate job), not from a
    size estimate. Beyond the limit the frame is returned unmarked and Spark
    plans a shuffle join instead, so a side that grows never overwhelms
    executor memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
