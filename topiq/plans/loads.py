"""Jobs that load or clean whole tables in numbered runs.

Each takes the ``root`` folder of earlier runs and goes on from there; without
one it begins anew in a folder of its own.  What a run writes becomes visible
when it ends (``topiq.operators.runs``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from topiq.functions.json import strict_json_shape
from topiq.functions.text import field, is_blank_line, split_fields, strip_space
from topiq.operators.decode import decode_delimited, decode_json_checked, field_schema
from topiq.operators.offsets import dense_offsets, log_positions
from topiq.operators.runs import all_finished, finish_run, newest, next_run
from topiq.operators.state import compacted
from topiq.plans.common import catalog, output_dir, write_parquet
from topiq.plans.people import LINE_ID, PEOPLE_PREFIX, landed_lines
from topiq.plans.pipelines import ROW_FIELDS, csv_batches
from topiq.sources.archive import distinct_messages, payload, read_messages, topic_messages


def _root(spark: SparkSession, job: str, tables_dir: str) -> str:
    return f"{output_dir(spark, job, tables_dir)}/{uuid.uuid4().hex}"


# ------------------------------------------------------------ archive clean-up

#: The time from which retention is counted back unless the caller names another.
CLEANUP_TIME = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)


def archive_cleanup(spark: SparkSession, tables_dir: str, now: dt.datetime = CLEANUP_TIME, root: str | None = None) -> DataFrame:
    """The message archive without copies, without messages past their topic's
    retention, and without what newer messages replace in compacted topics.

    Both rules are judged on the whole archive: a message that is too old still
    replaces older ones.  Topics that the catalog doesn't list keep everything.
    The cleaned archive is written beside the old one, which stays whole."""
    root = root or _root(spark, "archive_cleanup", tables_dir)
    rules = catalog(spark, tables_dir)
    # One name per compacted topic, so that the condition reaches the scan.
    names = [r.topic for r in rules.where("compacted").select("topic").collect()]
    msgs = read_messages(spark, tables_dir)
    in_compacted = F.col("topic").isin(names)
    rest = distinct_messages(msgs.where(~in_compacted)).unionByName(compacted(msgs.where(in_compacted)))
    limits = rules.select("topic", "retention_hours")
    oldest = F.lit(now) - F.make_dt_interval(hours=F.col("retention_hours"))
    kept = rest.join(limits, "topic", "left").where(F.col("retention_hours").isNull() | (F.col("timestamp") >= oldest))
    run = next_run(spark, root)
    write_parquet(kept.select(*msgs.columns), f"{root}/messages/run={run}")
    finish_run(spark, root, run)
    return newest(spark, root, "messages")


# ------------------------------------------------------------ one table per topic

def _decoded(messages: DataFrame, topic: Row) -> DataFrame:
    """Payloads of one catalog topic in its declared fields, with the flag ``decoded``."""
    place = ["partition", "offset", "day"]
    if topic.payload_format == "json":
        return decode_json_checked(messages, topic.fields, keep=place)
    if topic.payload_format == "delimited":
        names = field_schema(topic.fields).names
        rows = decode_delimited(messages, names, keep=[*place, "payload"])
        return rows.select(*place, "payload", (F.col("n_fields") >= len(names)).alias("decoded"), *names)
    return messages.select(*place, "payload", F.lit(True).alias("decoded"), F.col("payload").alias(field_schema(topic.fields).names[0]))


def load_catalog_tables(spark: SparkSession, tables_dir: str, root: str) -> int:
    """Load every catalog topic into a table of its declared fields; returns the number of the run.

    Rows go to ``rows/<topic>``, payloads that don't decode to
    ``quarantine/<topic>``, both with their partition and offset; ``loaded``
    counts them per topic and day.  Each run replaces all tables."""
    run = next_run(spark, root)
    msgs = read_messages(spark, tables_dir).withColumn("day", F.date_from_unix_date(
        F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int")))  # the UTC date, whatever the session's time zone
    outcomes = []
    for topic in catalog(spark, tables_dir).select("topic", "payload_format", "fields").collect():
        own = distinct_messages(topic_messages(msgs, topic.topic).where("value is not null"), ["day", payload().alias("payload")])
        rows = _decoded(own, topic)
        staged = f"{root}/decoded/{topic.topic}/run={run}"
        write_parquet(rows, staged)
        rows = spark.read.schema(rows.schema).parquet(staged)
        write_parquet(rows.where("decoded").drop("payload", "decoded", "day"), f"{root}/rows/{topic.topic}/run={run}")
        write_parquet(rows.where("not decoded").select("partition", "offset", "payload"), f"{root}/quarantine/{topic.topic}/run={run}")
        outcomes.append(rows.groupBy("day").agg(F.count_if("decoded").alias("n_rows"), F.count_if(~F.col("decoded")).alias("n_quarantined"))
                            .select(F.lit(topic.topic).alias("topic"), "*"))
    days = msgs.select("topic", "partition", "offset", "day").distinct().groupBy("topic", "day").agg(F.count("*").alias("n_messages"))
    if outcomes:
        counts = (days.join(catalog(spark, tables_dir).select("topic"), "topic", "left_semi")
                      .join(reduce(DataFrame.union, outcomes), ["topic", "day"], "left").fillna(0, ["n_rows", "n_quarantined"]))
    else:
        counts = days.where("false").selectExpr("*", "0L as n_rows", "0L as n_quarantined")
    write_parquet(counts, f"{root}/loaded/run={run}")
    finish_run(spark, root, run)
    return run


def catalog_tables_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load every catalog topic into its own table; per topic and UTC day, the
    messages, the rows loaded and the payloads quarantined."""
    root = root or _root(spark, "catalog_tables_load", tables_dir)
    load_catalog_tables(spark, tables_dir, root)
    return newest(spark, root, "loaded").select("topic", "day", "n_messages", "n_rows", "n_quarantined")


# ------------------------------------------------------------ landed files as a topic

PEOPLE_TOPIC, PEOPLE_PARTITIONS = "landed_people", 8


def publish_landed_people(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Add the people files that no earlier run took to the topic ``landed_people``.

    The lines of a run are stored and listed before any gets an offset, so a run
    that is repeated gives every line the same place, whatever landed meanwhile."""
    run = next_run(spark, root)
    if next_run(spark, root, "taken") == run:
        lines = landed_lines(spark, tables_dir, PEOPLE_PREFIX)
        earlier = all_finished(spark, root, "lines")
        if earlier is not None:
            lines = lines.join(earlier.select("file_name").distinct(), "file_name", "left_anti")
        parts = split_fields(F.col("line"))
        as_object = F.to_json(F.struct(field(parts, 0).alias("name"), strip_space(field(parts, 1)).alias("age")))
        text = lines.where(F.col("file_name").endswith(".txt")).select(*LINE_ID, "line", F.when(F.size(parts) >= 2, as_object).alias("value"))
        shaped = lines.where(F.col("file_name").endswith(".json")).withColumn("shape", strict_json_shape("line"))
        objects = shaped.select(*LINE_ID, "line", F.when(F.col("shape.kind") == "object", F.col("line")).alias("value"))
        write_parquet(text.union(objects), f"{root}/lines/run={run}")
        finish_run(spark, root, run, "taken")
    taken = spark.read.parquet(f"{root}/lines/run={run}")
    published = all_finished(spark, root, "messages")
    ends = None if published is None else log_positions(published)
    rows = dense_offsets(taken.where("value is not null").select(*LINE_ID, "value"), LINE_ID, PEOPLE_PARTITIONS, ends)
    write_parquet(rows.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit(PEOPLE_TOPIC).alias("topic"),
                              "partition", "offset", F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestampType"), *LINE_ID),
                  f"{root}/messages/run={run}")
    write_parquet(taken.where(F.col("value").isNull() & ~is_blank_line(F.col("line"))).select(*LINE_ID, "line"), f"{root}/quarantine/run={run}")
    finish_run(spark, root, run)


def landed_people_topic(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """All landed people, JSON and text lines alike, as keyless messages of one
    topic with dense offsets, which stream jobs read like any other; lines that
    are neither an object nor two fields are quarantined unless blank."""
    root = root or _root(spark, "landed_people_topic", tables_dir)
    publish_landed_people(spark, tables_dir, root)
    return all_finished(spark, root, "messages").select(*LINE_ID, "partition", "offset", payload().alias("value"))


# ------------------------------------------------------------ replay of a quarantine

def csv_quarantine_replay(spark: SparkSession, tables_dir: str, root: str | None = None, seconds: int = 15) -> DataFrame:
    """Sound csv_rows messages that were quarantined only because another line
    failed their batch, decoded one by one and delivered once.

    Run 0 delivers the batches that hold no short line and quarantines the
    others.  Every later run delivers what is sound in the quarantine and leaves
    the rest there, so a second replay delivers nothing."""
    root = root or _root(spark, "csv_quarantine_replay", tables_dir)
    place = ["partition", "offset"]
    run = next_run(spark, root)
    if run == 0:
        write_parquet(csv_batches(spark, tables_dir, seconds), f"{root}/decoded")
        rows = spark.read.parquet(f"{root}/decoded")
        failed = rows.where("short").select("batch_start").distinct()
        write_parquet(rows.join(failed, "batch_start", "left_anti").select(*place, "c1", "c2", "c3"), f"{root}/delivered/run=0")
        write_parquet(rows.join(failed, "batch_start", "left_semi").select(*place, "payload"), f"{root}/quarantine/run=0")
        finish_run(spark, root, 0)
        run = 1
    held = decode_delimited(newest(spark, root, "quarantine"), ROW_FIELDS, keep=[*place, "payload"])
    write_parquet(held.where("n_fields >= 3").select(*place, "c1", "c2", "c3"), f"{root}/delivered/run={run}")
    write_parquet(held.where("n_fields < 3").select(*place, "payload"), f"{root}/quarantine/run={run}")
    finish_run(spark, root, run)
    return newest(spark, root, "delivered")


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the tables registered as views under their own
# names; the tests compare each job with its statement.

ARCHIVE_CLEANUP_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages),
newer AS (SELECT topic, "partition", key, max("offset") AS newest FROM m WHERE key IS NOT NULL GROUP BY ALL)
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp", m."timestampType"
FROM m LEFT JOIN topic_catalog c ON c.topic = m.topic
       LEFT JOIN newer n ON n.topic = m.topic AND n."partition" = m."partition" AND n.key = m.key
WHERE (c.retention_hours IS NULL OR m."timestamp" >= TIMESTAMPTZ '2026-03-09 00:00:00+00' - to_hours(c.retention_hours))
  AND (coalesce(c.compacted, false) = false OR n.newest = m."offset")
"""

# Which messages the quarantine gives back; their fields are those of strict decoding.
RECOVERED_LINES_SQL = """
WITH m AS (
  SELECT DISTINCT "partition", "offset", epoch_us("timestamp") // 15000000 AS batch, len(string_split(value::VARCHAR, ',')) AS n_fields
  FROM messages WHERE topic = 'csv_rows' AND value IS NOT NULL)
SELECT "partition", "offset" FROM m WHERE n_fields >= 3 AND batch IN (SELECT batch FROM m WHERE n_fields < 3)
"""
