"""Offsets: what was consumed, where consumers stand, and what is missing.

Consumer positions follow Kafka's convention: a saved ``next_offset`` is
the first offset not yet processed, the exclusive end of what was read.
Offset ranges count distinct offsets rather than subtracting ends, since
compacted topics leave gaps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiq.operators.joins import small_side

PARTITION_ID = ("topic", "partition")

# Width of the offset buckets that spread one topic partition's offsets
# over many tasks when ordering them (see ``offset_gaps``).
GAP_BUCKET = 1 << 20


def offset_ranges(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` group (a micro-batch) and topic partition: smallest offset,
    largest offset + 1 (exclusive) and the number of distinct offsets.

    Copies of a message change none of the three, so no deduplication pass
    is needed; partitions without messages have no row.
    """
    return (messages.groupBy(*by, *PARTITION_ID)
                    .agg(F.min("offset").alias("from_offset"),
                         (F.max("offset") + 1).alias("until_offset"),
                         F.count_distinct("offset").alias("n_messages")))


def log_positions(messages: DataFrame) -> DataFrame:
    """``(topic, partition, first_offset, next_offset)`` of an archive:
    where each partition starts and the position just past its end."""
    return (messages.groupBy(*PARTITION_ID)
                    .agg(F.min("offset").alias("first_offset"),
                         (F.max("offset") + 1).alias("next_offset")))


def catalog_partitions(catalog: DataFrame) -> DataFrame:
    """Every ``(topic, partition)`` a topic catalog declares (0 .. partitions-1)."""
    return catalog.select("topic", F.explode(F.sequence(F.lit(0), F.col("partitions") - 1)).alias("partition"))


def registered_positions(positions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Saved positions whose topic is in the catalog and whose partition exists."""
    known = catalog.select("topic", "partitions")
    return (positions.join(known, "topic")
                     .where((F.col("partition") >= 0) & (F.col("partition") < F.col("partitions")))
                     .drop("partitions"))


def latest_positions(positions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each consumer's latest save per registered topic partition: the one
    with the latest ``saved_at``, ties going to the larger ``next_offset``.

    ``max_by`` over a struct keeps this a plain aggregation (partial
    aggregation before the shuffle), not a window sort per partition.
    """
    keyed = registered_positions(positions, catalog)
    best = F.max(F.struct("saved_at", "next_offset"))
    return (keyed.groupBy("consumer", *PARTITION_ID).agg(best.alias("_b"))
                 .select("consumer", *PARTITION_ID,
                         F.col("_b.next_offset").alias("next_offset"),
                         F.col("_b.saved_at").alias("saved_at")))


def resume_from(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after each consumer's start offset (inclusive).

    ``starts`` is ``(consumer, topic, partition, next_offset)``, one row per
    consumer partition; a partition without a start yields nothing, as a
    consumer that starts at the latest offset would.  ``starts`` is bounded
    by consumers times partitions, so the join broadcasts it once its size is checked.
    """
    s = starts.select("consumer", *PARTITION_ID, F.col("next_offset").alias("_start"))
    return (messages.join(small_side(s), list(PARTITION_ID))
                    .where(F.col("offset") >= F.col("_start")).drop("_start"))


def place_in_log(messages: DataFrame, places: DataFrame, bucket: int = GAP_BUCKET) -> DataFrame:
    """What an archive holds below each of ``places``, which are ``(topic, partition, offset)``.

    Every distinct place gets one row with ``n_before`` and ``latest_before``:
    the number of distinct archived offsets below it and the latest timestamp
    among them (producer stamps can run out of offset order).  ``n_total``,
    ``latest`` and ``log_end`` (null without messages) are those of the whole partition.

    Each message is read once, however many places there are: messages and
    places are sorted together in offset buckets, messages between two places
    are added up, and running totals go over these sums alone.
    """
    logged = messages.select(*PARTITION_ID, "offset", "timestamp", F.lit(True).alias("message"))
    marks = places.select(*PARTITION_ID, "offset").distinct().withColumn("message", F.lit(False))
    keys = [*PARTITION_ID, "bucket"]
    both = (logged.unionByName(marks, allowMissingColumns=True)
                  .withColumn("bucket", F.floor(F.col("offset") / F.lit(bucket))))
    # A place sorts before the message at its offset, and copies of a message follow each other.
    w = Window.partitionBy(*keys).orderBy("offset", "message")
    copy = F.lag(F.when(F.col("message"), F.col("offset"))).over(w).eqNullSafe(F.col("offset"))
    passed = F.max(F.when(~F.col("message"), F.col("offset"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    sums = (both.withColumn("place", passed).withColumn("new", F.col("message") & ~copy)
                .groupBy(*keys, "place").agg(F.count_if("new").alias("n"), F.max("timestamp").alias("until"),
                                             F.max(F.when(F.col("message"), F.col("offset"))).alias("last")))
    before = Window.partitionBy(*PARTITION_ID).orderBy("bucket", "place").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*PARTITION_ID)
    return (sums.select(*PARTITION_ID, F.col("place").alias("offset"),
                        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
                        F.max("until").over(before).alias("latest_before"),
                        F.sum("n").over(whole).alias("n_total"), F.max("until").over(whole).alias("latest"),
                        (F.max("last").over(whole) + 1).alias("log_end"))
                .where(F.col("offset").isNotNull()))


def _placed(latest: DataFrame, messages: DataFrame) -> DataFrame:
    """Saved positions with what the archive holds below each of them."""
    at = place_in_log(messages, latest.withColumn("offset", F.col("next_offset")))
    return latest.join(at.withColumnRenamed("offset", "next_offset"), [*PARTITION_ID, "next_offset"])


def consumer_lag(latest: DataFrame, messages: DataFrame) -> DataFrame:
    """Per latest position: log end offset, offset lag and pending messages.

    Pending messages count distinct archived offsets at or past the
    position, so gaps are not counted as messages.
    """
    return _placed(latest, messages).select(
        "consumer", *PARTITION_ID, "next_offset", F.col("log_end").alias("log_end_offset"),
        (F.col("log_end") - F.col("next_offset")).alias("lag"), (F.col("n_total") - F.col("n_before")).alias("pending_messages"))


def consumer_time_lag(latest: DataFrame, messages: DataFrame) -> DataFrame:
    """Per latest position: how far the consumer trails the log in time.

    ``consumed_until`` is the latest timestamp among archived messages
    below the position (those already read), ``log_latest_at`` the latest
    timestamp in the partition, and ``time_lag_seconds`` their difference:
    0 once everything is read, null when nothing was read yet or the
    partition has no messages.
    """
    lag = (F.unix_micros("latest") - F.unix_micros("latest_before")) / F.lit(1_000_000.0)
    return _placed(latest, messages).select(
        "consumer", *PARTITION_ID, "next_offset", F.col("latest_before").alias("consumed_until"),
        F.col("latest").alias("log_latest_at"), lag.alias("time_lag_seconds"))


def times_read(saves: DataFrame, messages: DataFrame) -> DataFrame:
    """How many archived messages each consumer has read never, once or several times.

    Between two saves, ordered by ``saved_at`` and then ``next_offset``, a
    consumer read the offsets from the first to the second, or nothing if the
    second isn't larger.  Every read adds one where it begins and takes one off
    where it ends; between two such places all messages were read equally often,
    and ``place_in_log`` tells how many there are.
    """
    who = ["consumer", *PARTITION_ID]
    saved = saves.select(*who, "saved_at", "next_offset").distinct()
    following = F.lead("next_offset").over(Window.partitionBy(*who).orderBy("saved_at", "next_offset"))
    reads = saved.withColumn("until", following).where(F.col("until") > F.col("next_offset"))

    def edges(rows: DataFrame, offset: str | F.Column, change: int) -> DataFrame:
        return rows.select(*who, (F.col(offset) if isinstance(offset, str) else offset).alias("offset"), F.lit(change).alias("change"))

    # The place at offset 0 stands for what lies below the first read.
    steps = (edges(reads, "next_offset", 1).union(edges(reads, "until", -1)).union(edges(saved.select(*who).distinct(), F.lit(0).cast("bigint"), 0))
             .groupBy(*who, "offset").agg(F.sum("change").alias("change")))
    by_offset = Window.partitionBy(*who).orderBy("offset")
    parts = steps.join(place_in_log(messages, steps), [*PARTITION_ID, "offset"]).select(
        *who, F.sum("change").over(by_offset).alias("times_read"),
        (F.coalesce(F.lead("n_before").over(by_offset), F.col("n_total")) - F.col("n_before")).alias("n"))
    return parts.where(F.col("n") > 0).groupBy(*who, "times_read").agg(F.sum("n").alias("n_messages"))


def rewound_positions(latest: DataFrame, messages: DataFrame, instant: dt.datetime) -> DataFrame:
    """The positions from which consumers read again everything stamped at or after ``instant``.

    ``rewound_offset`` is the smallest such offset of the partition, but never
    beyond ``next_offset``: a rewind skips nothing.  ``n_again`` counts the
    archived messages between the two; some may be older than the instant.
    """
    since = messages.where(F.col("timestamp") >= F.lit(instant)).groupBy(*PARTITION_ID).agg(F.min("offset").alias("first"))
    moved = latest.join(since, list(PARTITION_ID), "left").select(
        "consumer", *PARTITION_ID, "next_offset", F.least("next_offset", "first").alias("rewound_offset"))
    places = moved.select(*PARTITION_ID, F.explode(F.array("next_offset", "rewound_offset")).alias("offset"))
    at = place_in_log(messages, places).select(*PARTITION_ID, "offset", "n_before")
    for column, count in [("next_offset", "n_read"), ("rewound_offset", "n_kept")]:
        moved = moved.join(at.withColumnsRenamed({"offset": column, "n_before": count}), [*PARTITION_ID, column])
    return moved.select("consumer", *PARTITION_ID, "next_offset", "rewound_offset", (F.col("n_read") - F.col("n_kept")).alias("n_again"))


def dense_offsets(rows: DataFrame, order: Sequence[str], partitions: int, ends: DataFrame | None = None,
                  slice_rows: int = 1_000_000) -> DataFrame:
    """``rows`` with a ``partition`` and an ``offset`` each, without gaps in any partition.

    ``order`` names columns that together tell rows apart; the same rows always
    get the same places.  ``ends`` gives ``(partition, next_offset)`` of what a
    partition holds already.  Rows are numbered in hashed slices of about
    ``slice_rows``, and each slice starts where the one before it ends, so
    that no task numbers a whole partition.
    """
    slices = max(1, -(-rows.count() // (slice_rows * partitions)))
    place = F.pmod(F.xxhash64(*order), F.lit(partitions * slices))
    placed = rows.withColumn("partition", F.pmod(place, F.lit(partitions)).cast("int")).withColumn("slice", F.floor(place / partitions))
    sizes = placed.groupBy("partition", "slice").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("partition").orderBy("slice")) - F.col("n")
    starts = sizes.select("partition", "slice", before.alias("start"))
    if ends is not None:
        starts = starts.join(ends.select("partition", "next_offset"), "partition", "left").select(
            "partition", "slice", (F.col("start") + F.coalesce("next_offset", F.lit(0))).alias("start"))
    number = F.row_number().over(Window.partitionBy("partition", "slice").orderBy(*order)) - 1
    return (placed.withColumn("number", number).join(starts, ["partition", "slice"])
                  .withColumn("offset", (F.col("start") + F.col("number")).cast("bigint")).drop("slice", "number", "start"))


def position_resets(positions: DataFrame) -> DataFrame:
    """Saves whose ``next_offset`` is below that of the save just before
    (same consumer and partition, ordered by ``saved_at``, then offset)."""
    saves = positions.select("consumer", *PARTITION_ID, "saved_at", "next_offset").distinct()
    w = Window.partitionBy("consumer", *PARTITION_ID).orderBy("saved_at", "next_offset")
    return (saves.withColumn("previous_offset", F.lag("next_offset").over(w))
                 .where(F.col("next_offset") < F.col("previous_offset"))
                 .select("consumer", *PARTITION_ID, "saved_at", "previous_offset", "next_offset"))


def checked_positions(positions: DataFrame, catalog: DataFrame, messages: DataFrame) -> DataFrame:
    """Every distinct save with the first ``reason`` why a restart must not use
    it: ``unknown_topic``, ``unknown_partition``, ``beyond_log_end`` or null."""
    saves = positions.select("consumer", *PARTITION_ID, "next_offset", "saved_at").distinct()
    ends = log_positions(messages).select(*PARTITION_ID, F.col("next_offset").alias("_end"))
    known = catalog.select("topic", "partitions")
    reason = (F.when(F.col("partitions").isNull(), "unknown_topic")
               .when((F.col("partition") < 0) | (F.col("partition") >= F.col("partitions")), "unknown_partition")
               .when(F.col("_end").isNotNull() & (F.col("next_offset") > F.col("_end")), "beyond_log_end"))
    return (saves.join(small_side(known), "topic", "left").join(ends, list(PARTITION_ID), "left")
                 .select("consumer", *PARTITION_ID, "next_offset", "saved_at", reason.alias("reason")))


def invalid_positions(positions: DataFrame, catalog: DataFrame, messages: DataFrame) -> DataFrame:
    """Saves a restart must not use, each with its reason."""
    return checked_positions(positions, catalog, messages).where(F.col("reason").isNotNull())


def idle_partitions(catalog: DataFrame, messages: DataFrame) -> DataFrame:
    """Catalog topic partitions with no archived message."""
    present = messages.select(*PARTITION_ID).distinct()
    return catalog_partitions(catalog).join(present, list(PARTITION_ID), "left_anti")


def offset_gaps(messages: DataFrame, bucket: int = GAP_BUCKET) -> DataFrame:
    """Runs of missing offsets between consecutive archived offsets.

    Ordering a whole topic partition in one task does not scale when one
    partition holds a third of the log, so offsets are ordered within
    fixed-width buckets (many tasks), and each bucket's first offset is
    paired with the last offset of the previous non-empty bucket through a
    small per-bucket table.
    """
    ids = (messages.select(*PARTITION_ID, "offset").distinct()
                   .withColumn("_bucket", F.floor(F.col("offset") / F.lit(bucket))))
    keys = [*PARTITION_ID, "_bucket"]
    inner_w = Window.partitionBy(*keys).orderBy("offset")
    inner = ids.select(*PARTITION_ID, F.lag("offset").over(inner_w).alias("a"), F.col("offset").alias("b"))
    edges = ids.groupBy(*keys).agg(F.min("offset").alias("b"), F.max("offset").alias("_last"))
    edge_w = Window.partitionBy(*PARTITION_ID).orderBy("_bucket")
    across = edges.select(*PARTITION_ID, F.lag("_last").over(edge_w).alias("a"), "b")
    pairs = inner.where(F.col("a").isNotNull()).unionByName(across.where(F.col("a").isNotNull()))
    return (pairs.where(F.col("b") > F.col("a") + 1)
                 .select(*PARTITION_ID, (F.col("a") + 1).alias("gap_from"), F.col("b").alias("gap_until"),
                         (F.col("b") - F.col("a") - 1).alias("n_missing")))
