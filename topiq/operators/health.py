"""Archive health: copies, volume, skew, sizes and catalog conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiq.operators.joins import small_side
from topiq.sources.archive import MESSAGE_ID, distinct_messages, payload_bytes
from topiq.functions.json import inferred_type
from topiq.functions.text import utf8_text


def redelivered_copies(messages: DataFrame) -> DataFrame:
    """Messages held more than once, with their number of copies."""
    return (messages.groupBy(*MESSAGE_ID).agg(F.count("*").alias("n_copies"))
                    .where(F.col("n_copies") > 1))


def key_volume(messages: DataFrame) -> DataFrame:
    """Messages and payload bytes per key (compared as bytes; keyless
    messages form one group).  Only ids, key and payload size cross the
    deduplication shuffle; the per-key counts then combine map-side, so a
    hot key costs one partial row per task."""
    slim = distinct_messages(messages, ["key", payload_bytes().alias("n_bytes")])
    return (slim.groupBy("key").agg(F.count("*").alias("n_messages"), F.sum("n_bytes").alias("n_bytes"))
                .select(utf8_text(F.col("key")).alias("key"), "n_messages", "n_bytes"))


def partition_skew(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, share of the topic, and the share of
    its most frequent non-null key."""
    slim = distinct_messages(messages, ["key"])
    per_key = slim.groupBy("topic", "partition", "key").agg(F.count("*").alias("n"))
    per_part = per_key.groupBy("topic", "partition").agg(
        F.sum("n").alias("n_messages"),
        F.coalesce(F.max(F.when(F.col("key").isNotNull(), F.col("n"))), F.lit(0)).alias("top_n"))
    per_topic = per_part.groupBy("topic").agg(F.sum("n_messages").alias("topic_n"))
    return (per_part.join(per_topic, "topic")
                    .select("topic", "partition", F.col("n_messages").cast("bigint").alias("n_messages"),
                            (F.col("n_messages") / F.col("topic_n")).alias("topic_share"),
                            (F.col("top_n") / F.col("n_messages")).alias("top_key_share")))


def payload_size_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile payload sizes per topic.

    ``percentile_approx`` keeps a bounded summary per group whose rank
    error is at most 1/accuracy; count and maximum are exact.
    """
    slim = distinct_messages(messages.where(F.col("value").isNotNull()),
                             [payload_bytes().alias("size")])
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (slim.groupBy("topic").agg(F.count("*").alias("n_messages"), q.alias("q"),
                                      F.max("size").alias("max_bytes"))
                .select("topic", "n_messages",
                        *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
                        F.col("max_bytes").cast("bigint")))


def distinct_keys_per_day(messages: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct keys per topic and UTC day (HyperLogLog++).

    Copies carry the same key, so they cannot change a distinct count and
    need no deduplication pass."""
    keyed = messages.where(F.col("key").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    return (keyed.groupBy("topic", day.alias("day"))
                 .agg(F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys")))


def volume_per_batch(messages: DataFrame, batch_col: str = "batch_start") -> DataFrame:
    """Per batch and topic: messages, null payloads and payload bytes."""
    slim = distinct_messages(messages, [batch_col, F.col("value").isNull().alias("is_null"),
                                        payload_bytes().alias("n_bytes")])
    return (slim.groupBy(batch_col, "topic")
                .agg(F.count("*").alias("n_messages"),
                     F.count_if("is_null").cast("bigint").alias("n_null_values"),
                     F.sum("n_bytes").cast("bigint").alias("n_bytes")))


def classify_registration(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Messages with ``reason``: null when the catalog declares their topic
    and partition, else ``unknown_topic`` or ``unknown_partition``.  The
    catalog is configuration, one row per topic, and is broadcast after a size check."""
    known = catalog.select("topic", "partitions")
    reason = (F.when(F.col("partitions").isNull(), "unknown_topic")
               .when((F.col("partition") < 0) | (F.col("partition") >= F.col("partitions")), "unknown_partition"))
    return messages.join(small_side(known), "topic", "left").withColumn("reason", reason).drop("partitions")


def unregistered_counts(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reason").isNotNull())
                      .groupBy("topic", "partition", "reason").agg(F.count("*").alias("n_messages"))
                      .select("topic", "partition", "n_messages", "reason"))


def json_topics(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("payload_format") == "json").select("topic", "fields")


def malformed_per_batch(shaped: DataFrame, batch_col: str = "batch_start") -> DataFrame:
    """Per batch and topic: messages, null, blank and malformed payloads.
    ``shaped`` holds one row per message with ``shape`` from
    ``strict_json_shape``."""
    kind = F.col("shape.kind")
    return (shaped.groupBy(batch_col, "topic")
                  .agg(F.count("*").alias("n_messages"),
                       F.count_if(kind == "null").cast("bigint").alias("n_null"),
                       F.count_if(kind == "blank").cast("bigint").alias("n_blank"),
                       F.count_if(kind.isin("malformed", "other")).cast("bigint").alias("n_malformed")))


def schema_drift(shaped: DataFrame, catalog: DataFrame) -> DataFrame:
    """Top-level keys seen per topic against the declared fields.

    ``n_messages`` counts well-formed payloads holding the key; declared
    fields never seen appear with 0."""
    seen = (shaped.where(F.col("shape.kind").isin("object", "objects"))
                  .select("topic", F.explode("shape.keys").alias("field"))
                  .groupBy("topic", "field").agg(F.count("*").alias("n_messages")))
    declared = (json_topics(catalog)
                .select("topic", F.explode(F.split(F.trim(F.col("fields")), " +")).alias("field"))
                .where(F.col("field") != "").distinct().withColumn("declared", F.lit(True)))
    return (seen.join(declared, ["topic", "field"], "full")
                .select("topic", "field", F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"),
                        F.coalesce("declared", F.lit(False)).alias("declared")))



def inferred_schema(shaped: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group, the columns a JSON reader infers from payloads with
    a ``strict_json_shape``: one row per top-level key of the objects (or
    of arrays' objects), typed from the kinds of its values, plus
    ``_corrupt_record`` where some non-blank payload is not an object or
    an array of objects.  Every column is nullable."""
    # One pass over the shaped rows: an object contributes its (key, value
    # kind) pairs, a payload of another shape one corrupt-record marker.
    kind = F.col("shape.kind")
    fields = F.transform("shape.fields", lambda f: F.struct(f["key"].alias("key"), f["kind"].alias("kind"),
                                                            F.lit(False).alias("corrupt")))
    marker = F.array(F.struct(F.lit("_corrupt_record").alias("key"), F.lit("string").alias("kind"),
                              F.lit(True).alias("corrupt")))
    entries = F.when(kind.isin("object", "objects"), fields).when(kind.isin("malformed", "other"), marker)
    per_key = (shaped.select(*by, F.explode(entries).alias("e"))
                     .groupBy(*by, F.col("e.key").alias("column_name"), F.col("e.corrupt").alias("corrupt"))
                     .agg(F.collect_set("e.kind").alias("kinds")))
    data_type = F.when(F.col("corrupt"), F.lit("string")).otherwise(inferred_type(F.col("kinds")))
    return per_key.select(*by, "column_name", data_type.alias("data_type"), F.lit(True).alias("nullable"))
