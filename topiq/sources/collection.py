"""In-memory collections as distributed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def scan_collection(spark: SparkSession, values: Sequence[str], partitions: int = 10,
                    column: str = "value") -> DataFrame:
    """A driver-side list of strings as a one-column table spread over
    ``partitions`` partitions.  Meant for small, hand-made inputs; large
    data belongs in files or topics."""
    df = spark.createDataFrame([(v,) for v in values], f"{column} string")
    return df.repartition(partitions)
