"""Jobs over consumer positions and offset ranges."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.functions.batches import batch_start
from topiq.operators import offsets
from topiq.plans.common import catalog, output_dir, positions, write_parquet
from topiq.sources.archive import read_messages

BATCH_SECONDS = 30


def batch_offset_ranges(spark: SparkSession, tables_dir: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Offsets consumed per micro-batch and topic partition: smallest,
    exclusive end, and distinct count.  Payloads are never read."""
    msgs = (read_messages(spark, tables_dir).select("topic", "partition", "offset", "timestamp")
            .withColumn("batch_start", batch_start(F.col("timestamp"), seconds)))
    return offsets.offset_ranges(msgs, by=["batch_start"])


def latest_saved_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each consumer's latest saved position per registered topic partition.
    A partition with no save has no row: its consumer falls back to its
    default start."""
    return offsets.latest_positions(positions(spark, tables_dir), catalog(spark, tables_dir))


def resume_from_saved_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every consumer reads on restart: each partition's messages from
    its latest saved position on, once per message."""
    latest = offsets.latest_positions(positions(spark, tables_dir), catalog(spark, tables_dir))
    ids = read_messages(spark, tables_dir).select("topic", "partition", "offset").distinct()
    return offsets.resume_from(ids, latest).select("consumer", "topic", "partition", "offset")


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer partition: saved position, log end, lag and pending messages."""
    latest = offsets.latest_positions(positions(spark, tables_dir), catalog(spark, tables_dir))
    return offsets.consumer_lag(latest, read_messages(spark, tables_dir))


def consumer_time_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer partition: the latest time read, the latest time in the
    log, and the gap between them in seconds."""
    latest = offsets.latest_positions(positions(spark, tables_dir), catalog(spark, tables_dir))
    return offsets.consumer_time_lag(latest, read_messages(spark, tables_dir))


def consumer_read_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer partition, how many archived messages were read never,
    once or several times by the history of valid saves."""
    msgs = read_messages(spark, tables_dir)
    saves = offsets.checked_positions(positions(spark, tables_dir), catalog(spark, tables_dir), msgs)
    return offsets.times_read(saves.where(F.col("reason").isNull()), msgs)


#: Instant to which consumers are rewound unless the caller names another.
REWIND_TO = dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc)


def consumer_rewind(spark: SparkSession, tables_dir: str, instant: dt.datetime = REWIND_TO) -> DataFrame:
    """Rewind every consumer to ``instant``, so that it reads again whatever is
    stamped since then, and tell how many messages that are.

    A new folder of the job gets a ``consumer_positions.parquet`` with the
    whole history of saves and the new positions as the latest ones."""
    history = positions(spark, tables_dir)
    latest = offsets.latest_positions(history, catalog(spark, tables_dir))
    path = f"{output_dir(spark, 'consumer_rewind', tables_dir)}/{uuid.uuid4().hex}"
    write_parquet(offsets.rewound_positions(latest, read_messages(spark, tables_dir), instant), f"{path}/rewound")
    rewound = spark.read.parquet(f"{path}/rewound")
    after = F.greatest(F.current_timestamp(), F.col("saved_at") + F.expr("INTERVAL 1 MICROSECOND"))
    saves = rewound.join(latest, ["consumer", "topic", "partition", "next_offset"]).select(
        "consumer", "topic", "partition", F.col("rewound_offset").alias("next_offset"), after.alias("saved_at"))
    write_parquet(history.unionByName(saves), f"{path}/consumer_positions.parquet")
    return rewound


def position_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved positions that moved backwards from the previous save."""
    return offsets.position_resets(positions(spark, tables_dir))


def invalid_saved_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved positions a restart must not use, with the reason; written to
    the job's quarantine table and returned from it."""
    bad = offsets.invalid_positions(positions(spark, tables_dir), catalog(spark, tables_dir),
                                    read_messages(spark, tables_dir))
    path = f"{output_dir(spark, 'invalid_saved_positions', tables_dir)}/quarantine"
    write_parquet(bad, path)
    return spark.read.parquet(path)


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing offsets inside each topic partition."""
    return offsets.offset_gaps(read_messages(spark, tables_dir))


def idle_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog topic partitions without any archived message."""
    return offsets.idle_partitions(catalog(spark, tables_dir), read_messages(spark, tables_dir))


def offset_position_snapshot(spark: SparkSession, tables_dir: str, topics: Sequence[str] | None = None,
                             consumer: str = "offset-recorder") -> DataFrame:
    """Record each partition's first offset and the position after its last
    archived message, without reading payloads.

    The positions are also saved as consumer ``consumer`` in the
    consumer-positions layout, as the starting point of later consumers.
    ``topics`` restricts the snapshot; an empty list is refused.
    """
    if topics is not None and len(topics) == 0:
        raise ValueError("no topics to snapshot")
    msgs = read_messages(spark, tables_dir).select("topic", "partition", "offset")
    if topics is not None:
        msgs = msgs.where(F.col("topic").isin(list(topics)))
    path = output_dir(spark, "offset_position_snapshot", tables_dir)
    write_parquet(offsets.log_positions(msgs), f"{path}/snapshot")
    snap = spark.read.parquet(f"{path}/snapshot")
    saves = snap.select(F.lit(consumer).alias("consumer"), "topic", "partition", "next_offset",
                        F.current_timestamp().alias("saved_at"))
    write_parquet(saves, f"{path}/positions/consumer={consumer}")
    return snap


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the tables registered as views under their own
# names; the tests compare each job with its statement.

BATCH_START_30S = 'to_timestamp((epoch_us("timestamp") - epoch_us("timestamp") % 30000000) / 1000000)'

BATCH_OFFSET_RANGES_SQL = f"""
SELECT {BATCH_START_30S} AS batch_start, topic, "partition",
       min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS n_messages
FROM messages GROUP BY ALL
"""

LATEST_POSITIONS_CTE = """
WITH registered AS (
  SELECT p.* FROM consumer_positions p JOIN topic_catalog c
    ON p.topic = c.topic AND p."partition" >= 0 AND p."partition" < c.partitions),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY consumer, topic, "partition"
                               ORDER BY saved_at DESC, next_offset DESC) AS rn
  FROM registered),
latest AS (SELECT consumer, topic, "partition", next_offset, saved_at FROM ranked WHERE rn = 1)
"""

LATEST_SAVED_POSITIONS_SQL = LATEST_POSITIONS_CTE + "SELECT * FROM latest"

RESUME_FROM_SAVED_POSITIONS_SQL = LATEST_POSITIONS_CTE + """
, ids AS (SELECT DISTINCT topic, "partition", "offset" FROM messages)
SELECT l.consumer, l.topic, l."partition", i."offset"
FROM latest l JOIN ids i ON i.topic = l.topic AND i."partition" = l."partition" AND i."offset" >= l.next_offset
"""

CONSUMER_LAG_SQL = LATEST_POSITIONS_CTE + """
, ids AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM ids GROUP BY ALL),
pending AS (
  SELECT l.consumer, l.topic, l."partition", count(*) AS n FROM latest l JOIN ids i
    ON i.topic = l.topic AND i."partition" = l."partition" AND i."offset" >= l.next_offset GROUP BY ALL)
SELECT l.consumer, l.topic, l."partition", l.next_offset, e.log_end_offset,
       e.log_end_offset - l.next_offset AS lag, coalesce(p.n, 0) AS pending_messages
FROM latest l LEFT JOIN ends e USING (topic, "partition")
     LEFT JOIN pending p USING (consumer, topic, "partition")
"""

CONSUMER_TIME_LAG_SQL = LATEST_POSITIONS_CTE + """
, per AS (
  SELECT l.consumer, l.topic, l."partition",
         max(CASE WHEN m."offset" < l.next_offset THEN m."timestamp" END) AS consumed_until,
         max(m."timestamp") AS log_latest_at
  FROM latest l JOIN messages m ON m.topic = l.topic AND m."partition" = l."partition" GROUP BY ALL)
SELECT l.consumer, l.topic, l."partition", l.next_offset, p.consumed_until, p.log_latest_at,
       (epoch_us(p.log_latest_at) - epoch_us(p.consumed_until)) / 1e6 AS time_lag_seconds
FROM latest l LEFT JOIN per p USING (consumer, topic, "partition")
"""

POSITION_RESETS_SQL = """
WITH saves AS (SELECT DISTINCT consumer, topic, "partition", saved_at, next_offset FROM consumer_positions),
ordered AS (
  SELECT *, lag(next_offset) OVER (PARTITION BY consumer, topic, "partition"
                                   ORDER BY saved_at, next_offset) AS previous_offset
  FROM saves)
SELECT consumer, topic, "partition", saved_at, previous_offset, next_offset
FROM ordered WHERE next_offset < previous_offset
"""

INVALID_SAVED_POSITIONS_SQL = """
WITH saves AS (SELECT DISTINCT consumer, topic, "partition", next_offset, saved_at FROM consumer_positions),
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM messages GROUP BY ALL),
checked AS (
  SELECT s.*, CASE
    WHEN c.partitions IS NULL THEN 'unknown_topic'
    WHEN s."partition" < 0 OR s."partition" >= c.partitions THEN 'unknown_partition'
    WHEN e.log_end IS NOT NULL AND s.next_offset > e.log_end THEN 'beyond_log_end' END AS reason
  FROM saves s LEFT JOIN topic_catalog c USING (topic) LEFT JOIN ends e USING (topic, "partition"))
SELECT consumer, topic, "partition", next_offset, saved_at, reason FROM checked WHERE reason IS NOT NULL
"""

CONSUMER_READ_AUDIT_SQL = """
WITH ids AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM ids GROUP BY ALL),
saves AS (
  SELECT DISTINCT p.consumer, p.topic, p."partition", p.next_offset, p.saved_at
  FROM consumer_positions p JOIN topic_catalog c ON c.topic = p.topic AND p."partition" >= 0 AND p."partition" < c.partitions
       LEFT JOIN ends e ON e.topic = p.topic AND e."partition" = p."partition"
  WHERE e.log_end IS NULL OR p.next_offset <= e.log_end),
reads AS (
  SELECT *, lead(next_offset) OVER (PARTITION BY consumer, topic, "partition" ORDER BY saved_at, next_offset) AS until_offset
  FROM saves),
per_message AS (
  SELECT r.consumer, i.topic, i."partition", i."offset",
         count(*) FILTER (i."offset" >= r.next_offset AND i."offset" < r.until_offset) AS times_read
  FROM reads r JOIN ids i ON i.topic = r.topic AND i."partition" = r."partition" GROUP BY ALL)
SELECT consumer, topic, "partition", times_read, count(*) AS n_messages FROM per_message GROUP BY ALL
"""

CONSUMER_REWIND_SQL = LATEST_POSITIONS_CTE + """
, ids AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM messages),
since AS (SELECT topic, "partition", min("offset") AS first FROM ids
          WHERE "timestamp" >= TIMESTAMPTZ '2026-03-06 00:00:00+00' GROUP BY ALL),
moved AS (SELECT consumer, topic, "partition", next_offset, least(next_offset, coalesce(first, next_offset)) AS rewound_offset
          FROM latest LEFT JOIN since USING (topic, "partition"))
SELECT m.consumer, m.topic, m."partition", m.next_offset, m.rewound_offset, count(i."offset") AS n_again
FROM moved m LEFT JOIN ids i ON i.topic = m.topic AND i."partition" = m."partition"
     AND i."offset" >= m.rewound_offset AND i."offset" < m.next_offset
GROUP BY ALL
"""

OFFSET_GAPS_SQL = """
WITH ids AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
pairs AS (
  SELECT topic, "partition", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS a,
         "offset" AS b
  FROM ids)
SELECT topic, "partition", a + 1 AS gap_from, b AS gap_until, b - a - 1 AS n_missing
FROM pairs WHERE b > a + 1
"""

IDLE_PARTITIONS_SQL = """
WITH declared AS (
  SELECT topic, CAST(unnest(range(0, partitions)) AS INTEGER) AS "partition" FROM topic_catalog)
SELECT d.topic, d."partition" FROM declared d
WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.topic = d.topic AND m."partition" = d."partition")
"""

OFFSET_POSITION_SNAPSHOT_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS next_offset
FROM messages GROUP BY ALL
"""
