"""Jobs over the message archive: payloads, copies, volume and health."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiq.functions.batches import batch_start
from topiq.functions.json import strict_json_shape
from topiq.operators import health
from topiq.operators.joins import small_side
from topiq.operators.udf import flat_map_rows, map_rows
from topiq.plans.common import catalog, output_dir, write_parquet
from topiq.sources.archive import MESSAGE_ID, distinct_messages, payload, read_messages, topic_messages

BATCH_SECONDS = 30


def payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message once, keys dropped, payload read as UTF-8 text."""
    msgs = read_messages(spark, tables_dir)
    return distinct_messages(msgs, [payload().alias("value_text")])


def dedupe_message_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive without redelivered copies, one row per message,
    and return it.  The table is overwritten, so a rerun adds nothing."""
    path = f"{output_dir(spark, 'dedupe_message_archive', tables_dir)}/messages"
    write_parquet(distinct_messages(read_messages(spark, tables_dir)), path)
    return spark.read.parquet(path)


def redelivered_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the archive holds more than once, with their copy count."""
    return health.redelivered_copies(read_messages(spark, tables_dir))


def key_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and payload bytes per key, to expose hot keys."""
    return health.key_volume(read_messages(spark, tables_dir))


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: volume, share of topic, share of the top key."""
    return health.partition_skew(read_messages(spark, tables_dir))


def payload_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 payload sizes per topic, exact count and max."""
    return health.payload_size_quantiles(read_messages(spark, tables_dir))


def distinct_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct keys per topic and UTC day."""
    return health.distinct_keys_per_day(read_messages(spark, tables_dir))


def topic_volume_per_batch(spark: SparkSession, tables_dir: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Messages, null payloads and payload bytes per topic and micro-batch."""
    msgs = read_messages(spark, tables_dir).withColumn("batch_start", batch_start(F.col("timestamp"), seconds))
    return health.volume_per_batch(msgs)


def unregistered_topic_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages on topics or partitions the catalog does not declare.

    The offending messages are written to the job's quarantine table; the
    counts per topic partition are computed from that table, so the
    archive is scanned once."""
    classified = health.classify_registration(read_messages(spark, tables_dir), catalog(spark, tables_dir))
    path = f"{output_dir(spark, 'unregistered_topic_partitions', tables_dir)}/quarantine"
    write_parquet(distinct_messages(classified.where(F.col("reason").isNotNull())), path)
    return health.unregistered_counts(spark.read.parquet(path))


def json_messages(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    """Distinct messages of the catalog's JSON topics with their strict
    JSON shape (kind and top-level keys)."""
    topics = health.json_topics(catalog(spark, tables_dir)).select("topic")
    msgs = read_messages(spark, tables_dir).join(small_side(topics), "topic", "left_semi")
    slim = distinct_messages(msgs, [*extra, payload().alias("payload")])
    return slim.withColumn("shape", strict_json_shape(F.col("payload")))


def malformed_payloads_per_batch(spark: SparkSession, tables_dir: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Null, blank and malformed payloads per JSON topic and micro-batch."""
    shaped = json_messages(spark, tables_dir, [batch_start(F.col("timestamp"), seconds).alias("batch_start")])
    return health.malformed_per_batch(shaped)


def json_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys present in JSON topic payloads against declared fields."""
    return health.schema_drift(json_messages(spark, tables_dir), catalog(spark, tables_dir))


def payload_inferred_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per JSON topic, the columns, types and nullability a JSON reader
    infers from all archived payloads (blank payloads ignored), to compare
    with the declared fields."""
    shaped = json_messages(spark, tables_dir).where(F.col("payload").isNotNull())
    return health.inferred_schema(shaped, ["topic"])


def messages_containing_text(spark: SparkSession, tables_dir: str, needle: str = "sol",
                             topic: str = "text_lines") -> DataFrame:
    """Messages of ``topic`` whose payload contains ``needle`` (case-sensitive)."""
    msgs = topic_messages(read_messages(spark, tables_dir), topic).where(F.col("value").isNotNull())
    slim = distinct_messages(msgs, [payload().alias("value")])
    return slim.where(F.col("value").contains(needle)).select("partition", "offset", "value")


def read_topic_from_latest(spark: SparkSession, tables_dir: str, start: str = "2026-03-06T00:00:00Z",
                           topic: str = "text_lines") -> DataFrame:
    """Replay ``topic`` for a consumer that subscribed at the latest offsets
    at instant ``start`` (ISO 8601 with its zone): only messages appended
    from then on."""
    msgs = topic_messages(read_messages(spark, tables_dir), topic)
    since = F.lit(start).cast("timestamp")
    return distinct_messages(msgs.where(F.col("timestamp") >= since), []).select("partition", "offset")


def _shout(text: str | None) -> str | None:
    return None if text is None else text.upper()


def user_row_function(spark: SparkSession, tables_dir: str,
                      fn: Callable[..., object] = _shout, return_type: T.DataType | str = "string") -> DataFrame:
    """Apply a caller's one-in, one-out function to every message payload
    (by default: upper-case the text), with a declared output type."""
    slim = distinct_messages(read_messages(spark, tables_dir), [payload().alias("payload")])
    return map_rows(slim, fn, return_type, ["payload"], keep=list(MESSAGE_ID))


def _payload_fields(row: dict):
    text = row["payload"]
    if text is None:
        return
    for i, part in enumerate(text.split(",")):
        yield (row["topic"], row["partition"], row["offset"], i, part)


def user_flat_map_function(spark: SparkSession, tables_dir: str,
                           fn: Callable[[dict], object] = _payload_fields,
                           schema: str = "topic string, partition int, offset bigint, position int, part string"
                           ) -> DataFrame:
    """Apply a caller's one-in, many-out function to every message (by
    default: one row per comma-separated field of the payload)."""
    slim = distinct_messages(read_messages(spark, tables_dir), [payload().alias("payload")])
    return flat_map_rows(slim, fn, schema)


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the tables registered as views under their own
# names; the tests compare each job with its statement.

DISTINCT_MESSAGES_CTE = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages)
"""

DEDUPED_ARCHIVE_SQL = DISTINCT_MESSAGES_CTE + "SELECT * FROM m"

REDELIVERED_COPIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS n_copies FROM messages GROUP BY ALL HAVING count(*) > 1
"""

KEY_VOLUME_SQL = DISTINCT_MESSAGES_CTE + """
SELECT decode(key) AS key, count(*) AS n_messages,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS n_bytes
FROM m GROUP BY key
"""

PARTITION_SKEW_SQL = DISTINCT_MESSAGES_CTE + """
, per_key AS (SELECT topic, "partition", key, count(*) AS n FROM m GROUP BY ALL),
per_partition AS (
  SELECT topic, "partition", CAST(sum(n) AS BIGINT) AS n_messages,
         coalesce(max(n) FILTER (WHERE key IS NOT NULL), 0) AS top_n
  FROM per_key GROUP BY ALL)
SELECT topic, "partition", n_messages,
       n_messages / sum(n_messages) OVER (PARTITION BY topic) AS topic_share,
       top_n / n_messages AS top_key_share
FROM per_partition
"""

TOPIC_VOLUME_PER_BATCH_SQL = DISTINCT_MESSAGES_CTE + """
SELECT to_timestamp((epoch_us("timestamp") - epoch_us("timestamp") % 30000000) / 1000000) AS batch_start,
       topic, count(*) AS n_messages, count(*) FILTER (WHERE value IS NULL) AS n_null_values,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS n_bytes
FROM m GROUP BY ALL
"""

UNREGISTERED_TOPIC_PARTITIONS_SQL = DISTINCT_MESSAGES_CTE + """
, checked AS (
  SELECT m.topic, m."partition", CASE
    WHEN c.partitions IS NULL THEN 'unknown_topic'
    WHEN m."partition" < 0 OR m."partition" >= c.partitions THEN 'unknown_partition' END AS reason
  FROM m LEFT JOIN topic_catalog c USING (topic))
SELECT topic, "partition", count(*) AS n_messages, reason FROM checked WHERE reason IS NOT NULL GROUP BY ALL
"""

READ_TOPIC_FROM_LATEST_SQL = """
SELECT DISTINCT "partition", "offset" FROM messages
WHERE topic = 'text_lines' AND "timestamp" >= TIMESTAMPTZ '2026-03-06 00:00:00+00'
"""
