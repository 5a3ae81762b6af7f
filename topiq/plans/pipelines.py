"""Topic-to-topic pipelines replayed over the message archive.

A live pipeline cuts micro-batches by arrival time.  Replaying the
archive, a message's batch is its timestamp truncated to the batch width
(``topiq.functions.batches``), and a replay runs all its batches as one
distributed job.  A retry replaces what the failed attempt wrote, and the
consumer's offset log is written after the sink.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.functions.batches import batch_numbers, batch_start
from topiq.operators.decode import decode_delimited, decode_delimited_typed, decode_json, decode_json_checked
from topiq.operators.encode import encoded, encode_rows
from topiq.operators.offsets import latest_positions, log_positions, offset_ranges
from topiq.operators.preview import preview_per_batch
from topiq.plans.common import (catalog, output_dir, positions, read_if_exists, read_json_folders, topic_payloads, write_json_lines,
                                write_parquet, write_segments)
from topiq.session import legacy_cast_session
from topiq.sources.archive import distinct_messages, payload, read_messages, topic_messages

PROFILES_TOPIC = "user_profiles"
PROFILE_FIELDS = "name age"
PROFILES_VIEW = "user_info"
# Adults by the lenient string-to-number comparison of a legacy cast:
# ' 19' and '18.5' pass, 'abc' and '1e2' do not.
ADULTS_SQL = "SELECT * FROM user_info WHERE age >= 18"
ADULTS_CONSUMER = "adult-filter"
ADULTS_OUT_TOPIC = "adult_profiles"
BATCH_SECONDS = 30
PREVIEW_ROWS = 10


# ------------------------------------------------------------ batch numbering

def topic_batches(spark: SparkSession, tables_dir: str, topic: str, seconds: int, path: str) -> DataFrame:
    """Number the ``seconds``-wide batches holding messages of ``topic`` and
    keep the (small) numbering as a table, so every output of the replay
    joins the same ids.  The distinct batch starts are written first, so
    the numbering reads that small table instead of scanning the archive
    once per pass."""
    msgs = topic_messages(read_messages(spark, tables_dir), topic).select(
        batch_start(F.col("timestamp"), seconds).alias("batch_start"))
    write_parquet(msgs.distinct(), f"{path}_starts")
    write_parquet(batch_numbers(spark.read.parquet(f"{path}_starts")), path)
    return spark.read.parquet(path)


def decoded_profiles(spark: SparkSession, tables_dir: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Distinct user_profiles messages decoded to ``name, age`` with their
    partition, offset and batch start."""
    p = topic_payloads(spark, tables_dir, PROFILES_TOPIC, batch_seconds=seconds)
    return decode_json(p, PROFILE_FIELDS, keep=["partition", "offset", "batch_start"])


def adult_rows(spark: SparkSession, tables_dir: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Decoded profiles passing ``ADULTS_SQL`` under legacy casts.  Runs in
    a child session with ANSI mode off; the caller's session is untouched."""
    legacy = legacy_cast_session(spark)
    return adults_of(decoded_profiles(legacy, tables_dir, seconds))


def adults_of(decoded: DataFrame) -> DataFrame:
    """``ADULTS_SQL`` over decoded profiles, registered as view ``user_info``
    in the session the rows come from -- a legacy cast session
    (``legacy_cast_session``), so ``age >= 18`` compares the lenient way."""
    decoded.createOrReplaceTempView(PROFILES_VIEW)
    return decoded.sparkSession.sql(ADULTS_SQL)


# ------------------------------------------------------------ adult profiles

def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition by ``key`` over the cluster's parallelism before a
    write partitioned by ``key``: each folder then gets one file, and the
    many small folders are written by all cores rather than the one task
    adaptive execution would coalesce a small input into."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def publish_adult_profiles(spark: SparkSession, tables_dir: str, root: str, seconds: int = BATCH_SECONDS,
                           max_batches: int | None = None) -> bool:
    """One run of the adult-profiles pipeline, with its state and output in ``root``.

    The run reads what consumer ``adult-filter`` hasn't read by the offset log
    in ``root``, at most the first ``max_batches`` batches of it, and returns
    whether there was anything to read.  It stores these messages once and
    makes from them, in order: the ten-payload preview of every batch; the
    adults, as JSON-array messages of topic ``adult_profiles``; then the
    offset ranges of the batches, which commit the run.

    Every run has a number and folders of its own.  One that stopped before
    its commit is repeated under its number and replaces what it left.  The
    log knows batches by their start, so a message that arrives late for a
    batch already read is found by its offset and is neither lost nor repeated.
    """
    # The run works in a child session with ANSI casts off, where the
    # configured SQL compares ages the lenient way.
    legacy = legacy_cast_session(spark)
    msgs = topic_messages(read_messages(legacy, tables_dir), PROFILES_TOPIC).withColumn(
        "batch_start", batch_start(F.col("timestamp"), seconds))
    log = read_if_exists(legacy, f"{root}/offsets")
    last_run = None if log is None else log.agg(F.max("run")).first()[0]
    run = 0 if last_run is None else last_run + 1
    if last_run is not None:
        place = ["topic", "partition", "batch_start"]
        done = log.groupBy(*place).agg(F.max("until_offset").alias("next_offset"))
        msgs = msgs.join(done, place, "left").where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
    if max_batches is not None:
        starts = msgs.select("batch_start").distinct().orderBy("batch_start").limit(max_batches)
        last = starts.agg(F.max(F.unix_micros("batch_start"))).first()[0]
        if last is not None:
            msgs = msgs.where(F.col("timestamp") < F.timestamp_micros(F.lit(last + seconds * 1_000_000)))

    write_parquet(distinct_messages(msgs, ["batch_start", payload().alias("payload")]), f"{root}/input/run={run}")
    batches = legacy.read.parquet(f"{root}/input/run={run}")
    preview = preview_per_batch(batches, "batch_start", ["partition", "offset"], PREVIEW_ROWS)
    write_parquet(preview.select("batch_start", "partition", "offset", F.col("payload").alias("value")),
                  f"{root}/preview/run={run}")
    adults = adults_of(decode_json(batches, PROFILE_FIELDS, keep=["batch_start"]))
    write_parquet(adults.select("batch_start", encoded(adults, ["name", "age"], "array").alias("value")),
                  f"{root}/topic={ADULTS_OUT_TOPIC}/run={run}")
    ranges = offset_ranges(batches, by=["batch_start"])
    write_parquet(ranges.select(F.lit(ADULTS_CONSUMER).alias("consumer"), "batch_start", "topic", "partition",
                                "from_offset", "until_offset", "n_messages"), f"{root}/offsets/run={run}")
    return not batches.isEmpty()


def first_start(spark: SparkSession, tables_dir: str) -> str:
    """A folder for the adult-profiles pipeline in which nothing was read yet."""
    return f"{output_dir(spark, 'adult_profiles', tables_dir)}/start-{uuid.uuid4().hex}"


def adult_profiles_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Adults from user_profiles published as ``[name, age]`` JSON arrays
    to topic ``adult_profiles``; returns the published payloads.

    With the ``root`` of earlier runs it goes on from their saved positions;
    without one it reads the topic from its start."""
    root = root or first_start(spark, tables_dir)
    publish_adult_profiles(spark, tables_dir, root)
    return spark.read.parquet(f"{root}/topic={ADULTS_OUT_TOPIC}").select("value")


def offset_commit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offset table consumer ``adult-filter`` writes after each batch's
    sink succeeded: per batch and partition, the offsets consumed."""
    root = first_start(spark, tables_dir)
    publish_adult_profiles(spark, tables_dir, root)
    log = spark.read.parquet(f"{root}/offsets")
    return log.join(batch_numbers(log), "batch_start").select(
        "consumer", "batch_id", "topic", "partition", "from_offset", "until_offset", "n_messages")


def adult_profiles_restart(spark: SparkSession, tables_dir: str, batches_per_run: int = 1000) -> DataFrame:
    """The adult-profiles pipeline stopped after every ``batches_per_run``
    batches and restarted from its offset log until the input is used up.

    The output of all runs together equals that of one uninterrupted run."""
    root = first_start(spark, tables_dir)
    while publish_adult_profiles(spark, tables_dir, root, max_batches=batches_per_run):
        pass
    return spark.read.parquet(f"{root}/topic={ADULTS_OUT_TOPIC}").select("value")


def publish_unprocessed_profiles(spark: SparkSession, tables_dir: str, root: str, seconds: int = BATCH_SECONDS) -> int:
    """Publish the adults among the messages that consumer ``adult-filter`` hasn't processed yet, then save its new positions.

    The first start takes the consumer's latest position per partition from the
    positions table, later ones what the start before saved in ``root``. A
    partition without a position begins at its end. Returns the number of this
    start, counted from 0. One that stopped before it saved is repeated.
    """
    legacy = legacy_cast_session(spark)
    saved = read_if_exists(legacy, f"{root}/positions")
    last = None if saved is None else saved.agg(F.max("start")).first()[0]
    start = 0 if last is None else last + 1
    if last is None:
        held = latest_positions(positions(legacy, tables_dir), catalog(legacy, tables_dir)).where(
            (F.col("consumer") == ADULTS_CONSUMER) & (F.col("topic") == PROFILES_TOPIC))
    else:
        held = saved.where(F.col("start") == last)
    held = {r.partition: r.next_offset for r in held.select("partition", "next_offset").collect()}  # a row per partition
    msgs = topic_messages(read_messages(legacy, tables_dir), PROFILES_TOPIC)
    # Written out for every partition, the positions reach the scan, which skips files and row groups that lie below.
    unread = reduce(or_, [(F.col("partition") == p) & (F.col("offset") >= at) for p, at in held.items()], F.lit(False))
    fresh = distinct_messages(msgs.where(unread), [batch_start(F.col("timestamp"), seconds).alias("batch_start"), payload().alias("payload")])
    write_parquet(fresh, f"{root}/input/start={start}")
    adults = adults_of(decode_json(legacy.read.parquet(f"{root}/input/start={start}"), PROFILE_FIELDS, keep=["batch_start", "partition", "offset"]))
    write_parquet(adults.select("batch_start", "partition", "offset", encoded(adults, ["name", "age"], "array").alias("value")),
                  f"{root}/topic={ADULTS_OUT_TOPIC}/start={start}")
    known = legacy.createDataFrame(list(held.items()), "partition int, next_offset bigint")
    ends = log_positions(msgs).select("partition", F.col("next_offset").alias("log_end"))
    write_parquet(known.join(ends, "partition", "full").select("partition", F.greatest("next_offset", "log_end").alias("next_offset")), f"{root}/positions/start={start}")
    return start


def adult_profiles_resume(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """What the restarted adult filter publishes, with the partition and offset that each message comes from.

    With the ``root`` of an earlier start it goes on from the positions saved there."""
    root = root or f"{output_dir(spark, 'adult_profiles_resume', tables_dir)}/{uuid.uuid4().hex}"
    start = publish_unprocessed_profiles(spark, tables_dir, root)
    return spark.read.parquet(f"{root}/topic={ADULTS_OUT_TOPIC}/start={start}").select("partition", "offset", "value")


def batch_json_file_sink(spark: SparkSession, tables_dir: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Adult profiles written as JSON lines, one ``batch_id=N`` folder per
    batch (a rerun replaces the folder), then read back."""
    path = output_dir(spark, "batch_json_file_sink", tables_dir)
    ids = topic_batches(spark, tables_dir, PROFILES_TOPIC, seconds, f"{path}/batches")
    adults = adult_rows(spark, tables_dir, seconds).join(ids, "batch_start").select("batch_id", "name", "age")
    write_json_lines(spread(adults, "batch_id"), f"{path}/files", ["batch_id"])
    return (read_json_folders(spark, f"{path}/files", "name string, age string, batch_id bigint")
            .select("batch_id", "name", "age"))


def fan_out_batch_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user_profiles batch, the sizes of its three outputs: the
    ten-message preview, the offset ranges and the adult results."""
    root = first_start(spark, tables_dir)
    publish_adult_profiles(spark, tables_dir, root)

    def per_batch(path: str, name: str) -> DataFrame:
        return spark.read.parquet(path).groupBy("batch_start").agg(F.count("*").alias(name))

    out = per_batch(f"{root}/offsets", "n_ranges")
    for path, name in [(f"{root}/preview", "n_preview"), (f"{root}/topic={ADULTS_OUT_TOPIC}", "n_results")]:
        out = out.join(per_batch(path, name), "batch_start", "left")
    return out.select("batch_start", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                       for c in ("n_preview", "n_ranges", "n_results")])


def adults_count_per_batch(spark: SparkSession, tables_dir: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Adults per user_profiles batch (0 for batches without any); each
    batch's count is written as JSON lines under its own folder."""
    msgs = topic_messages(read_messages(spark, tables_dir), PROFILES_TOPIC)
    batches = msgs.select(batch_start(F.col("timestamp"), seconds).alias("batch_start")).distinct()
    counts = adult_rows(spark, tables_dir, seconds).groupBy("batch_start").agg(F.count("*").alias("n"))
    result = (batches.join(counts, "batch_start", "left")
                     .select("batch_start", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_adults")))
    path = output_dir(spark, "adults_count_per_batch", tables_dir)
    write_parquet(result, f"{path}/result")
    result = spark.read.parquet(f"{path}/result")
    # One JSON-lines folder per batch, named by its start, one file each.
    folders = result.select(F.date_format("batch_start", "yyyyMMdd'T'HHmmss").alias("batch"),
                            "batch_start", "n_adults")
    write_json_lines(spread(folders, "batch"), f"{path}/counts", ["batch"])
    return result


# ------------------------------------------------------------ other pipelines

def encode_rows_json_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded user_profiles rows as JSON objects without null fields."""
    return encode_rows(decoded_profiles(spark, tables_dir).select("name", "age"), "object")


ROW_FIELDS = "c1 c2 c3"


def object_roundtrip_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two chained jobs: the first publishes decoded row_events rows as JSON
    objects to a topic, the second decodes that topic with the same fields.
    Object encoding round-trips, so the second job's rows equal the first's."""
    rows = decode_json(topic_payloads(spark, tables_dir, "row_events"), ROW_FIELDS)
    path = f"{output_dir(spark, 'object_roundtrip_chain', tables_dir)}/topic=row_objects"
    write_parquet(encode_rows(rows, "object").select(F.col("value").cast("binary").alias("value")), path)
    published = spark.read.parquet(path).select(payload().alias("payload"))
    return decode_json(published, ROW_FIELDS)


def three_column_json_stream(spark: SparkSession, tables_dir: str, seconds: int = 15) -> DataFrame:
    """row_events decoded to ``c1, c2, c3``, every row kept, published as
    ASCII-escaped JSON arrays per 15-second batch; returns the payloads.

    The first decoded rows of every batch are kept in the job's preview table."""
    path = output_dir(spark, "three_column_json_stream", tables_dir)
    ids = topic_batches(spark, tables_dir, "row_events", seconds, f"{path}/batches")
    p = topic_payloads(spark, tables_dir, "row_events", batch_seconds=seconds)
    write_parquet(decode_json(p, ROW_FIELDS, keep=["batch_start", "partition", "offset"]), f"{path}/decoded")
    rows = spark.read.parquet(f"{path}/decoded").join(ids, "batch_start")
    write_parquet(preview_per_batch(rows, "batch_id", ["partition", "offset"], PREVIEW_ROWS), f"{path}/preview")
    out = rows.select("batch_id", encoded(rows, ["c1", "c2", "c3"], "array", ascii_escape=True).alias("value"))
    write_segments(out, f"{path}/topic=row_events_copy")
    return spark.read.parquet(f"{path}/topic=row_events_copy").select("value")


def pair_state_quoted_stream(spark: SparkSession, tables_dir: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """pair_state decoded to ``c1, c2`` and published per 30-second batch to
    ``pairs_out``, each row as a JSON string holding a JSON object;
    tombstones give nothing.  Returns the published payloads."""
    path = output_dir(spark, "pair_state_quoted_stream", tables_dir)
    ids = topic_batches(spark, tables_dir, "pair_state", seconds, f"{path}/batches")
    p = topic_payloads(spark, tables_dir, "pair_state", batch_seconds=seconds)
    rows = decode_json(p, "c1 c2", keep=["batch_start"]).join(ids, "batch_start")
    out = rows.select("batch_id", encoded(rows, ["c1", "c2"], "quoted").alias("value"))
    write_segments(out, f"{path}/topic=pairs_out")
    return spark.read.parquet(f"{path}/topic=pairs_out").select("value")


CSV_TOPIC = "csv_rows"


def csv_batches(spark: SparkSession, tables_dir: str, seconds: int) -> DataFrame:
    """csv_rows payloads with their batch and whether they are short."""
    p = topic_payloads(spark, tables_dir, CSV_TOPIC, batch_seconds=seconds)
    return decode_delimited(p, ROW_FIELDS, keep=["batch_start", "partition", "offset", "payload"]) \
        .withColumn("short", F.col("n_fields") < 3)


def csv_rows_per_batch(spark: SparkSession, tables_dir: str, seconds: int = 15) -> DataFrame:
    """Strictly decoded csv_rows counted per 15-second batch; a batch with a
    short payload fails (n_rows null) and the replay goes on.  The error
    of every failed batch is written to the job's error table, the first
    decoded rows of every other batch to its preview table."""
    path = output_dir(spark, "csv_rows_per_batch", tables_dir)
    write_parquet(csv_batches(spark, tables_dir, seconds).drop("payload"), f"{path}/decoded")
    rows = spark.read.parquet(f"{path}/decoded")
    per_batch = rows.groupBy("batch_start").agg(
        F.count("*").alias("n_messages"), F.max("short").alias("failed"),
        F.count_if("short").alias("n_short"))
    write_parquet(per_batch, f"{path}/batches")
    per_batch = spark.read.parquet(f"{path}/batches")
    write_parquet(per_batch.where("failed").select(
        "batch_start", F.format_string("%d payload(s) with fewer than 3 fields", "n_short").alias("error")),
        f"{path}/errors")
    decoded = rows.join(per_batch.where(~F.col("failed")), "batch_start", "left_semi")
    write_parquet(preview_per_batch(decoded.select("batch_start", "partition", "offset", "c1", "c2", "c3"), "batch_start",
                                    ["partition", "offset"], PREVIEW_ROWS), f"{path}/preview")
    return per_batch.select("batch_start", "n_messages", "failed",
                            F.when(~F.col("failed"), F.col("n_messages")).alias("n_rows"))


def failed_batch_quarantine(spark: SparkSession, tables_dir: str, seconds: int = 15) -> DataFrame:
    """The messages of csv_rows batches that failed strict decoding, kept in
    a quarantine table with their batch; other batches go on."""
    rows = csv_batches(spark, tables_dir, seconds)
    failed = rows.groupBy("batch_start").agg(F.max("short").alias("failed"),
                                             F.count_if("short").alias("n_short")).where("failed")
    path = output_dir(spark, "failed_batch_quarantine", tables_dir)
    write_parquet(failed.select("batch_start", F.format_string(
        "%d payload(s) with fewer than 3 fields", "n_short").alias("error")), f"{path}/errors")
    quarantined = rows.join(spark.read.parquet(f"{path}/errors").select("batch_start"), "batch_start", "left_semi")
    write_parquet(quarantined.select("batch_start", "partition", "offset", F.col("payload").alias("value")),
                  f"{path}/quarantine")
    return spark.read.parquet(f"{path}/quarantine")


def strict_delimited_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """csv_rows payloads with at least three comma fields as ``c1, c2, c3``;
    shorter payloads go to the quarantine table with their offsets."""
    rows = decode_delimited(topic_payloads(spark, tables_dir, CSV_TOPIC), ROW_FIELDS,
                            keep=["partition", "offset", "payload"])
    path = output_dir(spark, "strict_delimited_quarantine", tables_dir)
    outcome = F.when(F.col("n_fields") >= 3, "ok").otherwise("quarantine")
    write_parquet(rows.withColumn("outcome", outcome), f"{path}/decoded", ["outcome"])
    return spark.read.parquet(f"{path}/decoded/outcome=ok").select("partition", "offset", "c1", "c2", "c3")


def typed_delimited_rows(spark: SparkSession, tables_dir: str,
                         schema: str = "c1 string, c2 double, c3 string") -> DataFrame:
    """csv_rows payloads decoded to typed columns; payloads that do not fit
    (too few fields, a number that does not read) are quarantined."""
    rows = decode_delimited_typed(topic_payloads(spark, tables_dir, CSV_TOPIC), schema,
                                  keep=["partition", "offset"])
    path = output_dir(spark, "typed_delimited_rows", tables_dir)
    outcome = F.when(F.col("fits"), "ok").otherwise("quarantine")
    write_parquet(rows.withColumn("outcome", outcome).drop("fits"), f"{path}/decoded", ["outcome"])
    return spark.read.parquet(f"{path}/decoded/outcome=ok").select("partition", "offset", "c1", "c2", "c3")


def profiles_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded user_profiles rows of payloads that are a JSON object or an
    array of objects; payloads that are anything else go to quarantine
    instead of giving an all-null row."""
    p = topic_payloads(spark, tables_dir, PROFILES_TOPIC)
    rows = decode_json_checked(p, PROFILE_FIELDS, keep=["partition", "offset"])
    path = output_dir(spark, "profiles_with_quarantine", tables_dir)
    outcome = F.when(F.col("decoded"), "ok").otherwise("quarantine")
    write_parquet(rows.withColumn("outcome", outcome).drop("decoded"), f"{path}/decoded", ["outcome"])
    return spark.read.parquet(f"{path}/decoded/outcome=ok").select("partition", "offset", "name", "age")


def message_preview_per_batch(spark: SparkSession, tables_dir: str, seconds: int = 1, n: int = 10) -> DataFrame:
    """The first ``n`` messages (by partition, then offset) of every
    one-second user_profiles batch, key and payload as text."""
    msgs = topic_messages(read_messages(spark, tables_dir), PROFILES_TOPIC)
    slim = distinct_messages(msgs, [batch_start(F.col("timestamp"), seconds).alias("batch_start"),
                                    payload("key").alias("key"), payload().alias("value")])
    return preview_per_batch(slim, "batch_start", ["partition", "offset"], n) \
        .select("batch_start", "partition", "offset", "key", "value")


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statement over the tables registered as views under their own
# names; the tests compare the job with it.

OFFSET_COMMIT_LOG_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", epoch_us("timestamp") // 30000000 AS b
  FROM messages WHERE topic = 'user_profiles'),
ids AS (SELECT b, dense_rank() OVER (ORDER BY b) - 1 AS batch_id FROM (SELECT DISTINCT b FROM m))
SELECT 'adult-filter' AS consumer, CAST(batch_id AS BIGINT) AS batch_id, topic, "partition",
       min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(DISTINCT "offset") AS n_messages
FROM m JOIN ids USING (b) GROUP BY ALL
"""
