"""Micro-batch identity for archived messages.

A live stream cuts micro-batches by arrival time.  Replaying an archive,
a message belongs to the batch that starts at its timestamp truncated to a
multiple of N seconds since the epoch; a late producer stamp lands in an
earlier batch.  Batch identity is then an ordinary column, and per-batch
work becomes grouping by that column: thousands of batches run as one
distributed job instead of thousands of tiny ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def batch_start(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-wide batch holding timestamp ``ts``."""
    if seconds <= 0:
        raise ValueError("batch width must be positive")
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


# Batches are numbered in time slices of this width, one task per slice.
# A slice holds at most one batch start per batch width, so at most
# 86,400 starts even with one-second batches.
NUMBERING_SLICE_SECONDS = 86_400


def batch_numbers(df: DataFrame, batch_col: str = "batch_start", id_col: str = "batch_id",
                  slice_seconds: int = NUMBERING_SLICE_SECONDS) -> DataFrame:
    """``(batch_col, id_col)``: batches that hold rows, numbered 0, 1, ... in time order.

    Only the distinct batch starts are ranked, never the rows themselves,
    and not in one task: starts are ranked within fixed time slices (one
    task each), and each slice adds the number of starts in the slices
    before it, taken from a table of one row per slice.  Rows without a
    batch start get no number.
    """
    starts = df.select(batch_col).where(F.col(batch_col).isNotNull()).distinct()
    slice_id = F.floor(F.unix_micros(F.col(batch_col)) / F.lit(slice_seconds * 1_000_000)).cast("bigint")
    in_slice = Window.partitionBy("_slice")
    ranked = (starts.withColumn("_slice", slice_id)
                    .withColumn("_rank", F.row_number().over(in_slice.orderBy(batch_col)))
                    .withColumn("_size", F.count("*").over(in_slice)))
    # One row per slice (bounded by the time span over the slice width),
    # so the running total and its broadcast stay small.
    sizes = ranked.select("_slice", "_size").distinct()
    before = sizes.select("_slice", (F.sum("_size").over(Window.orderBy("_slice")) - F.col("_size")).alias("_before"))
    return (ranked.join(F.broadcast(before), "_slice")
                  .select(batch_col, (F.col("_before") + F.col("_rank") - 1).cast("bigint").alias(id_col)))
