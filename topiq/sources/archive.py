"""Archived topic messages in the broker's envelope schema.

An archive row is one delivered message: ``key binary, value binary,
topic string, partition int, offset bigint, timestamp timestamp,
timestampType int`` -- the schema of Spark's Kafka source, so every
operator downstream runs unchanged on a live topic or on an archive.

A broker may deliver a message more than once.  Redelivered copies share
``(topic, partition, offset)`` and are identical, so deduplicating on
those three columns keeps exactly one row per message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.functions.text import utf8_text
from topiq.sources.tables import read_table

ENVELOPE_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
MESSAGE_ID = ("topic", "partition", "offset")


def read_messages(spark: SparkSession, tables_dir: str, table: str = "messages") -> DataFrame:
    """The archived messages of every topic."""
    return read_table(spark, tables_dir, table)


def topic_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic; the filter reaches the Parquet scan."""
    return messages.where(F.col("topic") == F.lit(topic))


def distinct_messages(messages: DataFrame, columns: Sequence[str | Column] | None = None) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    ``columns`` lists what the caller needs besides the message id.  They
    are projected *before* the shuffle, so a job that needs only payload
    sizes does not move payload bytes across the network.  Copies are
    identical in every column, so deduplicating on the whole projected row
    equals deduplicating on the id; it is planned as a hash aggregation
    with map-side combining, where ``dropDuplicates`` on a subset would
    sort the whole archive to pick a first row per id.
    """
    if columns is not None:
        ids = [F.col(c) for c in MESSAGE_ID]
        extra = [F.col(c) if isinstance(c, str) else c for c in columns]
        messages = messages.select(*ids, *extra)
    return messages.distinct()


def arrivals(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Messages of ``topic`` as they landed: each once per archive segment that delivered it, with the segment as ``batch``."""
    landed = topic_messages(read_table(spark, tables_dir, "deliveries"), topic).select(*MESSAGE_ID, F.col("segment").alias("batch")).distinct()
    return landed.join(distinct_messages(topic_messages(read_messages(spark, tables_dir), topic), ["value"]), list(MESSAGE_ID))


def payload(col: str = "value") -> Column:
    """The payload as text: UTF-8, each invalid byte sequence as U+FFFD."""
    return utf8_text(F.col(col))


def payload_bytes(col: str = "value") -> Column:
    """Payload length in bytes; a null payload counts 0."""
    return F.coalesce(F.octet_length(F.col(col)), F.lit(0)).cast("bigint")
