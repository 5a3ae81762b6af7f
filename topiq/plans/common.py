"""Shared plumbing for jobs: inputs, output folders, write-then-read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.functions.batches import batch_start
from topiq.session import child_session, job_dir
from topiq.sources.archive import distinct_messages, payload, read_messages, topic_messages
from topiq.sources.tables import read_if_exists, read_table


def output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    return job_dir(spark, job, tables_dir)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path``; with ``partition_by``, only the partitions
    present in ``df`` are replaced, so a rerun of one batch rewrites that
    batch's folder and nothing else."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_json_lines(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """JSON lines, null fields omitted, one folder per partition value.

    All of ``path`` is replaced, so nothing stays of a batch that keeps no
    row when it is repeated."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).json(path)


# Per-batch outputs are stored in segments of this many consecutive batch
# ids, one folder per segment that a rerun replaces.  A folder per 30-second
# batch would bury a small stream in tiny files; a segment still bounds
# what a retry rewrites.
SEGMENT_BATCHES = 1000


def segment_of(batch_id: Column) -> Column:
    return F.floor(batch_id / F.lit(SEGMENT_BATCHES)).cast("bigint")


def write_segments(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write rows carrying ``batch_id`` by segment (see ``SEGMENT_BATCHES``)."""
    write_parquet(df.withColumn("segment", segment_of(F.col("batch_id"))), path, [*partition_by, "segment"])


def read_json_folders(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON lines under many partition folders (one per batch, say).

    Partition discovery lists folders with a Spark job of up to one task
    per folder; capping that job at the cluster's parallelism keeps ten
    thousand tiny folders from turning into ten thousand tasks.  The cap
    is set on a child session, leaving the caller's settings alone."""
    session = child_session(spark)
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                     str(spark.sparkContext.defaultParallelism))
    return session.read.schema(schema).json(path)


def topic_payloads(spark: SparkSession, tables_dir: str, topic: str,
                   extra: Sequence[str] = ("partition", "offset"), batch_seconds: int | None = None) -> DataFrame:
    """One row per distinct message of ``topic`` with a non-null payload:
    ``(*extra, payload[, batch_start])``.  Payload text is projected
    before the deduplication shuffle so no raw bytes are moved twice."""
    msgs = topic_messages(read_messages(spark, tables_dir), topic)
    cols = [payload().alias("payload")]
    if batch_seconds:
        cols.append(batch_start(F.col("timestamp"), batch_seconds).alias("batch_start"))
    extra_cols = [c for c in extra if c not in ("topic", "partition", "offset")]
    slim = distinct_messages(msgs.where(F.col("value").isNotNull()), [*extra_cols, *cols])
    keep = [*extra, "payload"] + (["batch_start"] if batch_seconds else [])
    return slim.select(*dict.fromkeys(keep))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_catalog")


def positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "consumer_positions")


def specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pipeline_specs")


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")
