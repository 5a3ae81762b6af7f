"""Jobs that write in numbered runs: results, repeated runs, runs that stopped half-way."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

import expected as ref
from helpers import diff, duck_rows, rows_of, tables
from topiq.operators import offsets
from topiq.operators.runs import all_finished, finish_run, newest, next_run
from topiq.plans import loads, pipelines, positions, states
from topiq.plans.common import write_parquet

SCALES = ["sf0.01", "odd"]


def test_archive_cleanup_matches_sql_and_changes_nothing_twice(spark, fresh_dir):
    for scale in SCALES:
        folder = tables(scale)
        got = loads.archive_cleanup(spark, folder)
        want = duck_rows(loads.ARCHIVE_CLEANUP_SQL, folder, ["messages", "topic_catalog"])
        assert rows_of(got) == want, diff(rows_of(got), want)
    write_parquet(got, f"{fresh_dir}/messages.parquet")
    write_parquet(spark.read.parquet(f"{folder}/topic_catalog.parquet"), f"{fresh_dir}/topic_catalog.parquet")
    assert rows_of(loads.archive_cleanup(spark, fresh_dir)) == want
    assert rows_of(states.pair_state_current(spark, fresh_dir)) == rows_of(states.pair_state_current(spark, folder))


@pytest.mark.parametrize("scale", SCALES)
def test_catalog_tables_hold_what_single_topic_jobs_decode(spark, fresh_dir, scale):
    folder = tables(scale)
    got = {(r.topic, r.day): r for r in loads.catalog_tables_load(spark, folder, fresh_dir).collect()}
    days, values = Counter(), Counter()
    for m in ref.distinct_messages(folder):
        day = (m["topic"], m["timestamp"].astimezone(dt.timezone.utc).date() if m["timestamp"].tzinfo else m["timestamp"].date())
        days[day] += 1
        values[day] += m["value"] is not None
    known = {t["topic"]: t["payload_format"] for t in ref.load(folder, "topic_catalog")}
    assert {k: r.n_messages for k, r in got.items()} == {k: n for k, n in days.items() if k[0] in known}
    assert all(r.n_rows + r.n_quarantined == values[k] for k, r in got.items() if known[k[0]] != "json")
    for topic, job in [("user_profiles", pipelines.profiles_with_quarantine), ("csv_rows", pipelines.strict_delimited_quarantine)]:
        want = rows_of(job(spark, folder))
        assert rows_of(newest(spark, fresh_dir, f"rows/{topic}")) == want
        assert sum(r.n_rows for k, r in got.items() if k[0] == topic) == want.total()


def test_readers_see_a_run_only_when_it_has_ended(spark, fresh_dir):
    one, two = spark.range(1), spark.range(2)
    write_parquet(one, f"{fresh_dir}/t/run=0")
    assert all_finished(spark, fresh_dir, "t") is None
    finish_run(spark, fresh_dir, 0)
    write_parquet(two, f"{fresh_dir}/t/run=1")  # stops here
    assert next_run(spark, fresh_dir) == 1
    assert newest(spark, fresh_dir, "t").count() == all_finished(spark, fresh_dir, "t").count() == 1
    write_parquet(two, f"{fresh_dir}/t/run=1")
    finish_run(spark, fresh_dir, 1)
    assert (newest(spark, fresh_dir, "t").count(), all_finished(spark, fresh_dir, "t").count()) == (2, 3)


def published(rows):
    """Rows by file and line, after checking that offsets of every partition run from 0 without gaps."""
    taken = defaultdict(list)
    for r in rows:
        taken[r.partition].append(r.offset)
    assert all(sorted(found) == list(range(len(found))) for found in taken.values())
    assert set(taken) <= set(range(8))
    return {(r.file_name, r.line_no): (r.partition, r.offset, json.loads(r.value)) for r in rows}


@pytest.mark.parametrize("scale", SCALES)
def test_landed_people_are_published_with_dense_offsets(spark, fresh_dir, scale):
    folder = tables(scale)
    want = {}
    for row in ref.load(folder, "landed_lines"):
        name, line = row["file_name"], row["line"].removeprefix("﻿")
        if not name.startswith("landing/people/"):
            continue
        if name.endswith(".txt") and "," in line:
            want[name, row["line_no"]] = {"name": line.split(",")[0], "age": line.split(",")[1].strip()}
        elif name.endswith(".json"):
            try:
                found = json.loads(line)
            except ValueError:
                continue
            if isinstance(found, dict):
                want[name, row["line_no"]] = found
    got = published(loads.landed_people_topic(spark, folder, fresh_dir).collect())
    assert {k: v[2] for k, v in got.items()} == want
    assert published(loads.landed_people_topic(spark, folder, fresh_dir).collect()) == got  # nothing new, nothing twice


def test_new_files_follow_and_a_repeated_run_keeps_places(spark, fresh_dir):
    def land(folder, files):
        rows = [(f"landing/people/{f}", n, f'{{"name": "{f} {n}"}}') for f in files for n in range(1, 40)]
        write_parquet(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"), f"{fresh_dir}/{folder}/landed_lines.parquet")
        return f"{fresh_dir}/{folder}"

    root = f"{fresh_dir}/topic"
    first = published(loads.landed_people_topic(spark, land("a", ["a.json"]), root).collect())
    second = published(loads.landed_people_topic(spark, land("b", ["a.json", "b.json"]), root).collect())
    assert len(second) == 78 and first.items() <= second.items()
    # A run that stored its lines and stopped is repeated with these lines, though another file has landed.
    other = f"{fresh_dir}/other"
    write_parquet(spark.createDataFrame([("landing/people/c.json", 1, "{}", "{}")], "file_name string, line_no bigint, line string, value string"), f"{other}/lines/run=0")
    finish_run(spark, other, 0, "taken")
    assert list(published(loads.landed_people_topic(spark, f"{fresh_dir}/b", other).collect())) == [("landing/people/c.json", 1)]
    assert len(published(loads.landed_people_topic(spark, f"{fresh_dir}/b", other).collect())) == 79


@pytest.mark.parametrize("scale", SCALES)
def test_quarantined_lines_are_recovered_once(spark, fresh_dir, scale):
    folder = tables(scale)
    got = rows_of(loads.csv_quarantine_replay(spark, folder, fresh_dir))
    assert Counter(r[:2] for r in got.elements()) == duck_rows(loads.RECOVERED_LINES_SQL, folder, ["messages"])
    delivered = rows_of(all_finished(spark, fresh_dir, "delivered"))
    assert delivered == rows_of(pipelines.strict_delimited_quarantine(spark, folder))
    assert loads.csv_quarantine_replay(spark, folder, fresh_dir).isEmpty()
    assert rows_of(all_finished(spark, fresh_dir, "delivered")) == delivered


def test_places_in_the_log_across_buckets(spark):
    start = dt.datetime(2026, 3, 2)
    held = [0, 1, 1, 4, 9, 10, 25]  # one copy
    msgs = spark.createDataFrame([("t", 0, o, start + dt.timedelta(seconds=-o)) for o in held], "topic string, partition int, offset bigint, timestamp timestamp")
    asked = [0, 1, 5, 10, 26, 90]
    places = spark.createDataFrame([("t", 0, o) for o in asked + [5]] + [("empty", 3, 7)], "topic string, partition int, offset bigint")
    for bucket in (1, 4, 1000):
        got = {(r.topic, r.offset): (r.n_before, r.n_total, r.log_end) for r in offsets.place_in_log(msgs, places, bucket).collect()}
        assert got == {("t", o): (len({h for h in held if h < o}), 6, 26) for o in asked} | {("empty", 7): (0, 0, None)}


def test_dense_offsets_in_several_slices(spark):
    rows = spark.range(1000)
    ends = spark.createDataFrame([(1, 50)], "partition int, next_offset bigint")
    got = offsets.dense_offsets(rows, ["id"], 3, ends, slice_rows=40).collect()
    for part, first in enumerate([0, 50, 0]):
        found = sorted(r.offset for r in got if r.partition == part)
        assert found == list(range(first, first + len(found)))
    assert len(got) == 1000


def test_a_second_rewind_changes_nothing(spark, fresh_dir):
    folder = tables("odd")
    rewound = positions.consumer_rewind(spark, folder)
    saved = spark.read.parquet(rewound.inputFiles()[0].rsplit("/rewound/", 1)[0] + "/consumer_positions.parquet")
    assert saved.count() == rewound.count() + spark.read.parquet(f"{folder}/consumer_positions.parquet").count()
    for name in ("messages", "topic_catalog"):
        write_parquet(spark.read.parquet(f"{folder}/{name}.parquet"), f"{fresh_dir}/{name}.parquet")
    write_parquet(saved, f"{fresh_dir}/consumer_positions.parquet")
    again = positions.consumer_rewind(spark, fresh_dir).collect()
    assert len(again) == rewound.count() and all(r.next_offset == r.rewound_offset and r.n_again == 0 for r in again)
