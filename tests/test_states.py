"""Jobs on a state topic against plain statements, and odd cases on rows made up for the test."""

import datetime as dt
from collections import Counter

import pytest

import expected as ref
from helpers import diff, duck_rows, rows_of, tables
from topiq.operators.state import newest_per_key, with_state_at
from topiq.plans import states

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_events_get_the_state_of_their_moment(spark, scale):
    folder = tables(scale)
    want = duck_rows(states.ROW_EVENTS_WITH_PAIR_STATE_SQL, folder, ["messages"])
    want = Counter({(*r[:4], ref.text(r[4])): n for r, n in want.items()})
    got = rows_of(states.row_events_with_pair_state(spark, folder))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_current_state_of_every_key(spark, scale):
    folder = tables(scale)
    newest = {}
    for m in sorted(ref.distinct_messages(folder, "pair_state"), key=lambda m: m["offset"]):
        if m["key"] is not None:
            newest[m["partition"], m["key"]] = m
    want, left_open = Counter(), set()
    for (partition, key), m in newest.items():
        if m["value"] is None:
            continue
        try:
            rows = ref.json_rows(ref.text(m["value"]), ["c1", "c2"])
        except ref.LeftOpen:
            left_open.add((partition, ref.text(key)))
            continue
        want[partition, ref.text(key), m["offset"], *(rows[0] if len(rows) == 1 else (None, None))] += 1
    got = rows_of(states.pair_state_current(spark, folder))
    got = Counter({r: n for r, n in got.items() if r[:2] not in left_open})
    assert got == want, diff(got, want)


def at(minute):
    return dt.datetime(2026, 3, 2, 0, 0) + dt.timedelta(minutes=minute)


ROWS = "partition int, offset bigint, key binary, timestamp timestamp"


def test_ties_deletions_and_earlier_slices(spark):
    state_rows = [(0, 1, b"a", at(0), "first"), (0, 2, b"a", at(0), "tie, larger offset"), (0, 3, b"a", at(200), None),
                  (1, 9, b"b", at(5), "b"), (0, 9, b"b", at(5), "smaller partition"), (0, 4, None, at(0), "no key")]
    event_rows = [(0, 0, b"a", at(0)), (0, 1, b"a", at(190)), (0, 2, b"a", at(900)), (0, 3, b"b", at(4)), (0, 4, b"b", at(6)),
                  (0, 5, None, at(6)), (0, 6, b"A", at(6))]
    states_of = spark.createDataFrame(state_rows, ROWS + ", value string")
    got = with_state_at(spark.createDataFrame(event_rows, ROWS), states_of).orderBy("offset").collect()
    assert [(r.state_offset, r.state) for r in got] == [(2, "tie, larger offset")] * 2 + [(3, None), (None, None), (9, "b"), (None, None), (None, None)]
    newest = {(r.partition, bytes(r.key)): (r.offset, r.value) for r in newest_per_key(states_of).collect()}
    assert newest == {(0, b"a"): (3, None), (1, b"b"): (9, "b"), (0, b"b"): (9, "smaller partition")}
