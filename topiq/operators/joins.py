"""Joins with a small side: broadcast only what is measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast.  Sides joined this way are
# narrow (a topic catalog, one saved position per consumer partition), so
# this many rows stay within a few tens of megabytes on every executor.
BROADCAST_MAX_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it holds at most ``max_rows`` rows.

    The side is counted up to ``max_rows + 1`` rows before the join is
    planned.  A larger side gets no hint, so the join shuffles both sides
    on the join keys (and adaptive execution may still broadcast it if
    its measured size turns out to be small).  The sides passed here are
    configuration or one row per consumer partition, so the count is a
    small job of its own.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
