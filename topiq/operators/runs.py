"""Outputs that become visible together, when the run that writes them ends.

A job that writes several tables keeps them below one root folder, each run in
a folder ``run=N`` of its own.  A run counts once ``finish_run`` has listed it,
which is the last thing it writes.  Readers go by that list, so they never see
a run that stopped half-way; the next run takes the same number and replaces
what it left.  One run of a root writes at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.sources.tables import read_if_exists

FINISHED = "finished"


def next_run(spark: SparkSession, root: str, listing: str = FINISHED) -> int:
    """The number of the first run that isn't in ``listing``, counted from 0."""
    done = read_if_exists(spark, f"{root}/{listing}")
    last = None if done is None else done.agg(F.max("number")).first()[0]
    return 0 if last is None else last + 1


def finish_run(spark: SparkSession, root: str, run: int, listing: str = FINISHED) -> None:
    """List ``run``: from now on readers see what it wrote."""
    one = spark.range(run, run + 1, numPartitions=1).select(F.col("id").alias("number"))
    one.write.mode("overwrite").parquet(f"{root}/{listing}/run={run}")


def newest(spark: SparkSession, root: str, table: str) -> DataFrame:
    """``table`` as the last finished run wrote it, for runs that replace a table."""
    return spark.read.parquet(f"{root}/{table}/run={next_run(spark, root) - 1}")


def all_finished(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """What all finished runs wrote to ``table``, for runs that add to it; None before the first."""
    runs = next_run(spark, root)
    return spark.read.parquet(f"{root}/{table}").where(F.col("run") < runs).drop("run") if runs else None
