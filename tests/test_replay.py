"""Specifications replayed batch by batch, late copies, live word counts and restarts, against plain statements.

All messages here are made up for the tests.
"""

import datetime as dt
import json
import os
import random
import re
from collections import Counter

import pytest

from expected import is_adult
from helpers import duck_rows, tables
from test_runner import  write_archive
from topiq.operators.decode import decode_json
from topiq.plans import people, pipelines

START = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def line(offset, text, second=0, topic="csv_rows", partition=0):
    return (topic, partition, offset, text, START + dt.timedelta(seconds=second))


def deliver(spark, folder, rows):
    """``rows (segment, topic, partition, offset)`` as the deliveries table."""
    spark.createDataFrame(rows, "segment bigint, topic string, partition int, offset bigint").write.mode("overwrite").parquet(f"{folder}/deliveries.parquet")


OLDS = ["sum(count(*)) over ()", "(select count(*) from old)"]  # planned for all batches at once, and run one by one


def expected_reads(deliveries):
    """``(segment, partition): (read, skipped, position)`` by going through the deliveries."""
    position, made = {}, {}
    for segment in sorted({d[0] for d in deliveries}):
        for partition in sorted({p for s, p, _ in deliveries if s == segment}):
            offsets = {o for s, p, o in deliveries if (s, p) == (segment, partition)}
            read = {o for o in offsets if o >= position.get(partition, 0)}
            position[partition] = max([position.get(partition, 0), *(o + 1 for o in read)])
            made[segment, partition] = (len(read), len(offsets) - len(read), position[partition])
    return made


def test_resumed_profiles_are_those_above_the_saved_positions(spark, fresh_dir):
    folder = tables("odd")
    everything = Counter((r.partition, r.offset, r.age, r.name) for r in pipelines.adult_rows(spark, folder).collect())
    starts = duck_rows("""
        SELECT p.partition, arg_max(next_offset, (saved_at, next_offset)) FROM consumer_positions p JOIN topic_catalog c USING (topic)
        WHERE consumer = 'adult-filter' AND topic = 'user_profiles' AND p.partition >= 0 AND p.partition < c.partitions GROUP BY ALL""", folder, ["consumer_positions", "topic_catalog"])
    starts = dict(starts.keys())
    got = Counter((r.partition, r.offset, *json.loads(r.value)[::-1]) for r in pipelines.adult_profiles_resume(spark, folder, fresh_dir).collect())
    assert got == Counter({k: n for k, n in everything.items() if k[0] in starts and k[1] >= starts[k[0]]})
    assert pipelines.adult_profiles_resume(spark, folder, fresh_dir).count() == 0


def test_saved_positions_reach_the_scan(spark, fresh_dir):
    rows = [line(k, json.dumps({"name": f"n{k}", "age": "30"}), k, "user_profiles") for k in range(4)]
    write_archive(spark, f"{fresh_dir}/messages.parquet", [rows[:2]])
    spark.createDataFrame([("adult-filter", "user_profiles", 0, 1, START)], "consumer string, topic string, partition int, next_offset bigint, saved_at timestamp").write.parquet(f"{fresh_dir}/consumer_positions.parquet")
    spark.createDataFrame([("user_profiles", 1)], "topic string, partitions int").write.parquet(f"{fresh_dir}/topic_catalog.parquet")
    names = lambda: sorted(json.loads(r.value)[0] for r in pipelines.adult_profiles_resume(spark, fresh_dir, f"{fresh_dir}/job").collect())
    assert names() == ["n1"]
    os.rename(f"{fresh_dir}/messages.parquet/messages-000.parquet", f"{fresh_dir}/messages.parquet/first.parquet")
    write_archive(spark, f"{fresh_dir}/messages.parquet", [rows[1:]])
    assert names() == ["n2", "n3"] and names() == []


def test_only_whole_objects_are_people(spark, fresh_dir):
    person = '{"name":"a","age":1}'
    lines = [person, f" {person}\t", f"{person} x", f"{person},{person}", f"{person}]", f"{person}],[0", "[1]", "7", f"{person}{person}"]
    rows = [("landing/people/a.json", k, text) for k, text in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(f"{fresh_dir}/landed_lines.parquet")
    got = {r.line_no: (r.name, r.age) for r in people.people_json_scan(spark, fresh_dir).collect()}
    assert got == {k: ("a", 1.0) if k <= 2 else (None, None) for k in range(1, len(lines) + 1)}


def test_number_fields_take_no_strings(spark):
    payloads = ['{"c2": 5}', '{"c2": "5"}', '{"c2": "Infinity"}', '{"c2": "NaN"}', '{"c2": "-INF"}', '{"c2": NaN}', '{"c2": 1e3}']
    rows = decode_json(spark.createDataFrame([(p,) for p in payloads], "payload string"), "c1 STRING, c2 DOUBLE").collect()
    assert [r.c2 for r in rows] == [5.0, None, None, None, None, None, 1000.0]
