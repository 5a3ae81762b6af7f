"""State topics: the current value of every key, and the value at a moment.

A compacted topic is a table written as messages: the newest message of a
key holds its value, and a null value deletes the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_per_key(messages: DataFrame) -> DataFrame:
    """The newest message of each partition and key, by offset:
    ``(partition, key, offset, value)``.

    Deletions are kept, with a null value; messages without a key are ignored.
    Copies of a message change nothing.  The maximum is combined before the
    shuffle, so a hot key sends one row per task.
    """
    newest = F.max_by(F.struct("offset", "value"), F.col("offset"))
    return (messages.where(F.col("key").isNotNull())
                    .groupBy("partition", "key").agg(newest.alias("newest"))
                    .select("partition", "key", "newest.*"))


def with_state_at(events: DataFrame, states: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Every event with the state its key had at its timestamp.

    ``events`` is ``(partition, offset, key, timestamp)``, ``states`` the same
    with ``value``; both hold each message once.  An event gets the state of
    its key with the latest timestamp at or before its own; ties go to the
    larger offset, then the larger partition.  Added are ``state_offset`` and
    ``state``: both null without such a state or without a key, ``state`` alone
    after a deletion.

    Events and states are merged in time order, key by key and in time slices,
    so that a hot key is spread over many tasks.  Where a slice has no state
    before an event, the last state of the slices before it counts: those come
    from a table of one row per key and slice with states.
    """
    slice_of = F.floor(F.unix_micros("timestamp") / F.lit(slice_seconds * 1_000_000)).alias("slice")
    keyed = events.where(F.col("key").isNotNull())
    # Only ids travel with the merge; the payloads are joined at the end.
    state_id = F.struct("timestamp", F.col("offset").alias("state_offset"), F.col("partition").alias("state_partition"))
    stated = states.where(F.col("key").isNotNull()).select("key", slice_of, state_id.alias("found"))

    # The state in force when a slice begins, for every slice with events or states.
    last = stated.groupBy("key", "slice").agg(F.max("found").alias("last"))
    slices = keyed.select("key", slice_of).distinct().join(last, ["key", "slice"], "full")
    before = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("key", "slice", F.max("last").over(before).alias("found")).where("found is not null")

    nothing = F.lit(None)
    merged = (keyed.select("key", slice_of, "timestamp", "partition", "offset", nothing.cast(stated.schema["found"].dataType).alias("found"))
              .unionByName(stated.select("key", "slice", "found.timestamp", "found"), allowMissingColumns=True)
              .unionByName(carried.select("key", "slice", nothing.cast("timestamp").alias("timestamp"), "found"), allowMissingColumns=True))
    # A range frame takes in all states of the event's own instant.
    so_far = Window.partitionBy("key", "slice").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = merged.select("partition", "offset", F.max("found").over(so_far).alias("found")).where("offset is not null")
    placed = placed.select("partition", "offset", "found.state_partition", "found.state_offset")

    values = states.select(F.col("partition").alias("state_partition"), F.col("offset").alias("state_offset"), F.col("value").alias("state"))
    return (events.join(placed, ["partition", "offset"], "left")
                  .join(values, ["state_partition", "state_offset"], "left")
                  .select(*events.columns, "state_offset", "state"))


def compacted(messages: DataFrame) -> DataFrame:
    """Messages that compaction keeps: the newest of each topic, partition and key.

    A deletion that is the newest of its key stays, so that readers who are
    behind still see it; messages without a key go.  Columns are unchanged.
    """
    newest = F.max_by(F.struct(*messages.columns), F.col("offset"))
    return (messages.where(F.col("key").isNotNull())
                    .groupBy("topic", "partition", "key").agg(newest.alias("newest")).select("newest.*"))
