"""Previews: the first rows of a table, or of every micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def preview(df: DataFrame, order: Sequence[str], n: int = 20) -> DataFrame:
    """The ``n`` first rows in ``order`` -- repeatable, unlike ``show()`` on
    an unordered table.  Planned as a top-k: each task keeps ``n`` rows."""
    return df.orderBy(*order).limit(n)


def preview_per_batch(df: DataFrame, batch_col: str, order: Sequence[str], n: int = 10) -> DataFrame:
    """The ``n`` first rows of every batch in ``order``.

    A window partitioned by batch; Spark plans ``row_number() <= n`` as a
    per-task group limit before the shuffle, so a batch's preview never
    gathers the whole batch."""
    w = Window.partitionBy(batch_col).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
