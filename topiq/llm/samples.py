"""Bounded samples of labelled rows, to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_label(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of every label, or all where there are fewer; rows with a null label are left out.

    A row is chosen by a hash of its key, so the same rows are chosen again.
    One row per label comes to the driver.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    limits = [F.when(F.col(label) == F.lit(name), F.lit(most / n)) for name, n in counts]
    return rows.where(F.coalesce(*limits, F.lit(0.0)) >= F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)) if limits else rows
