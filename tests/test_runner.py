"""The Structured Streaming runner on a replayed archive of several files:
per-batch SQL, offsets written after the sink, quarantine, restarts."""

import datetime as dt
import io
import json
import os
import sys
import time

import pyarrow as pa
import pyarrow.parquet as pq

import pytest
from topiq.sources.archive import ENVELOPE_DDL


def write_archive(spark, folder, batches):
    """Write each batch of (topic, partition, offset, payload[, stamp]) as
    its own messages file, in order, so a file stream reads one per trigger."""
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    stamp = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    for i, rows in enumerate(batches):
        cols = list(zip(*[(None, None if p is None else p.encode(), t, part, off, (ts or [stamp])[0], 0)
                          for t, part, off, p, *ts in rows]))
        pq.write_table(pa.table(cols, schema=schema), f"{folder}/messages-{i:03d}.parquet")
        time.sleep(0.05)


# Made-up messages: a repeated delivery, a non-numeric age and a payload
# of another topic, on purpose.
BATCHES = [
    [("user_profiles", 0, 0, '{"name":"a","age":"18"}'), ("user_profiles", 0, 1, '{"name":"b","age":"17.9"}'),
     ("user_profiles", 1, 0, '{"name":"c","age":" 19"}')],
    [("user_profiles", 0, 2, '{"name":"d","age":"abc"}'), ("user_profiles", 0, 2, '{"name":"d","age":"abc"}'),
     ("user_profiles", 0, 4, '[{"name":"e","age":"30"},{"name":"f","age":"2"}]')],
    [("user_profiles", 1, 1, '{"name":"中","age":"18.5"}'), ("other", 0, 0, '{"name":"z","age":"99"}')],
]


def write_table_of_parts(spark, folder, topic, payloads):
    """Write ``messages`` as a folder of files that Spark names."""
    rows = [(None, p.encode(), topic, 0, k, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), 0) for k, p in enumerate(payloads)]
    spark.createDataFrame(rows, ENVELOPE_DDL).repartition(2).write.parquet(f"{folder}/messages.parquet")


def profile(offset, name, second):
    """A made-up profile message, stamped ``second`` seconds into a day."""
    at = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)
    return ("user_profiles", 0, offset, json.dumps({"name": name, "age": "30"}), at)


def test_runs_of_the_profiles_pipeline_go_on_where_the_log_ends(spark, fresh_dir):
    from topiq.plans.pipelines import adult_profiles_stream, publish_adult_profiles

    first, later, root = (f"{fresh_dir}/{x}" for x in ("first", "later", "root"))
    known = [profile(0, "a", 0), profile(1, "b", 40), profile(2, "c", 5), profile(3, "c", 100)]
    late = [profile(4, "late", 1), profile(5, "new", 200)]
    write_archive(spark, f"{first}/messages.parquet", [known])
    write_archive(spark, f"{later}/messages.parquet", [known, late])

    def names():
        published = spark.read.parquet(f"{root}/topic=adult_profiles")
        return sorted((r.run, json.loads(r.value)[0]) for r in published.collect())

    assert publish_adult_profiles(spark, first, root, max_batches=2)
    assert names() == [(0, "a"), (0, "b"), (0, "c")]
    assert publish_adult_profiles(spark, later, root, max_batches=1)  # the first batch again, for its late message
    assert names()[3:] == [(1, "late")]
    # A run that published but stopped before its commit is repeated under its number.
    spark.createDataFrame([("[\"lost\", \"30\"]",)], "value string").write.parquet(f"{root}/topic=adult_profiles/run=2")
    assert adult_profiles_stream(spark, later, root).count() == 6
    assert names()[4:] == [(2, "c"), (2, "new")]
    assert not publish_adult_profiles(spark, later, root)
    assert len(names()) == 6


def test_restarted_profiles_job_equals_an_uninterrupted_one(spark, fresh_dir):
    from topiq.plans.pipelines import adult_profiles_restart, adult_profiles_stream

    write_archive(spark, f"{fresh_dir}/messages.parquet", [[profile(n, f"p{n}", 7 * n) for n in range(20)]])
    whole, parts = (sorted(r.value for r in job.collect()) for job in (
        adult_profiles_stream(spark, fresh_dir), adult_profiles_restart(spark, fresh_dir, batches_per_run=2)))
    assert parts == whole and len(whole) == 20
