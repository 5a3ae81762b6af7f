"""Operators on small hand-made rows, odd ones included."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from topiq.functions.batches import batch_numbers, batch_start
from topiq.functions.json import strict_json_shape
from topiq.functions.numbers import decimal_or_null, integer_value, is_integer_text
from topiq.functions.text import strip_space, utf8_text
from topiq.operators import health, offsets
from topiq.operators.decode import decode_delimited, decode_delimited_typed, decode_json, split_strict
from topiq.operators.encode import encode_rows
from topiq.operators.joins import small_side
from topiq.operators.udf import flat_map_rows, map_rows
from topiq.session import legacy_cast_session


def texts(spark, values, col="payload"):
    return spark.createDataFrame([(v,) for v in values], f"{col} string")


def test_decode_json_cases(spark):
    # Made-up payloads, malformed ones on purpose.
    cases = {
        '{"name":"a","age":18}': [("a", "18")],
        '{"name":"b"}': [("b", None)],
        '{"name":"c","age":{"x": 1},"z":1}': [("c", '{"x":1}')],
        '{"Name":"f","age":1.50}': [(None, "1.5")],
        '{"name":"中","age":true}': [("中", "true")],
        '{"name":"g","age":1e2}': [("g", "100.0")],
        "{'name':'h'}": [("h", None)],
        '[{"name":"d","age":"1"},{"name":"e","age":"2"}]': [("d", "1"), ("e", "2")],
        "": [], "   ": [], "[]": [],
        "{}": [(None, None)], "null": [(None, None)], "bad": [(None, None)],
        '["a","18"]': [(None, None)], '{"name":"i","age":': [(None, None)],
    }
    for payload, want in cases.items():
        got = [tuple(r) for r in decode_json(texts(spark, [payload]), "name age").collect()]
        assert got == want, payload


def test_null_payload_gives_no_row(spark):
    df = spark.createDataFrame([(None,)], "payload string")
    assert decode_json(df, "name age").count() == 0


def test_delimited_strict_and_lenient(spark):
    df = texts(spark, ["a,b,c", "a,b,c,d", "a,,c", "a,b", "a", '"a,b",c', ""])
    rows, short = split_strict(df, "c1 c2 c3")
    assert Counter(map(tuple, rows.collect())) == Counter(
        [("a", "b", "c"), ("a", "b", "c"), ("a", "", "c"), ('"a', 'b"', "c")])
    assert sorted(r.payload for r in short.collect()) == ["", "a", "a,b"]
    lenient = [tuple(r)[1:] for r in decode_delimited(df, ["col1", "col2"]).collect()]
    assert lenient == [("a", "b"), ("a", "b"), ("a", ""), ("a", "b"), ("a", None), ('"a', 'b"'), ("", None)]


def test_typed_delimited(spark):
    df = texts(spark, ["x, 1.5 ,z", "x,abc,z", "x,-2e3,z", "x,,z", "x,7"])
    got = [(r.fits, r.c2) for r in decode_delimited_typed(df, "c1 string, c2 double, c3 string").collect()]
    assert got == [(True, 1.5), (False, None), (True, -2000.0), (False, None), (False, 7.0)]


def test_encodings(spark):
    df = spark.createDataFrame([("中", None)], "name string, age string")
    arr = encode_rows(df, "array").first().value
    assert json.loads(arr) == ["中", None]
    esc = encode_rows(df, "array", ascii_escape=True).first().value
    assert esc.isascii() and json.loads(esc) == ["中", None]
    assert json.loads(encode_rows(df, "object").first().value) == {"name": "中"}
    quoted = encode_rows(df, "quoted", ascii_escape=True).first().value
    assert quoted.isascii() and json.loads(json.loads(quoted)) == {"name": "中"}


def test_mixed_types_encode_as_typed_array(spark):
    df = spark.createDataFrame([("a", 3)], "w string, n bigint")
    assert json.loads(encode_rows(df, "array").first().value) == ["a", 3]


def test_legacy_string_comparison(spark):
    legacy = legacy_cast_session(spark)
    ages = ["18", " 19", "+20", "18.5", "20.", "17", "17.9", "-18.5", ".5", "abc", "", "1e2", "3000000000", None]
    legacy.createDataFrame([(a,) for a in ages], "age string").createOrReplaceTempView("u")
    kept = {r.age for r in legacy.sql("SELECT age FROM u WHERE age >= 18").collect()}
    assert kept == {"18", " 19", "+20", "18.5", "20."}


def test_strict_json_shape(spark):
    # Made-up payloads, malformed ones on purpose.
    cases = {
        '{"a":1}': "object", '[{"a":1},{"b":2}]': "objects", "[]": "objects", '{"a":1,"a":2}': "object",
        "{'a':1}": "malformed", '{"a":1} x': "malformed", '﻿{"a":1}': "malformed", '{"a":NaN}': "malformed",
        "5": "other", '["a"]': "other", "": "blank", " \t": "blank",
    }
    df = texts(spark, list(cases)).select("payload", strict_json_shape("payload").alias("s"))
    for r in df.collect():
        assert r.s.kind == cases[r.payload], r.payload


def test_utf8_and_numbers(spark):
    # Made-up bytes: invalid UTF-8 on purpose.
    df = spark.createDataFrame([(b"a\xffb\xe2\x82",)], "b binary")
    assert df.select(utf8_text(F.col("b"))).first()[0] == b"a\xffb\xe2\x82".decode("utf-8", "replace")
    vals = texts(spark, [" 17 ", "١٧", "+5", "1_0", "x", "\t19\r"], "t")
    got = [(r[0], r[1]) for r in vals.select(is_integer_text(F.col("t")), integer_value(F.col("t"))).collect()]
    assert [g[0] for g in got] == [True, True, True, False, False, True]
    assert [None if g[1] is None else int(g[1]) for g in got] == [17, 17, 5, None, None, 19]
    assert [r[0] for r in texts(spark, [" 1.5", "2e1", "abc", "1."], "t")
            .select(decimal_or_null(F.col("t"))).collect()] == [1.5, 20.0, None, None]
    assert texts(spark, ["　a\t\r"], "t").select(strip_space(F.col("t"))).first()[0] == "a"


def test_batches(spark):
    df = spark.createDataFrame([("2026-03-02 00:00:29",), ("2026-03-02 00:00:30",), ("2026-03-02 00:01:31",)],
                               "s string").select(F.col("s").cast("timestamp").alias("timestamp"))
    starts = df.select(batch_start(F.col("timestamp"), 30).alias("batch_start"))
    ids = sorted((str(r.batch_start), r.batch_id) for r in batch_numbers(starts).collect())
    assert ids == [("2026-03-02 00:00:00", 0), ("2026-03-02 00:00:30", 1), ("2026-03-02 00:01:30", 2)]


def messages(spark, rows):
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint")


def test_offset_gaps_across_buckets(spark):
    offs = [0, 1, 2, 5, 6, 10, 11, 20]
    df = messages(spark, [("t", 0, o) for o in offs] + [("t", 0, 5)])
    want = {(3, 5, 2), (7, 10, 3), (12, 20, 8)}
    for bucket in (4, 1 << 20):
        got = {(r.gap_from, r.gap_until, r.n_missing) for r in offsets.offset_gaps(df, bucket).collect()}
        assert got == want


def test_offset_ranges_count_distinct(spark):
    df = messages(spark, [("t", 0, 0), ("t", 0, 1), ("t", 0, 1), ("t", 0, 5)])
    r = offsets.offset_ranges(df).first()
    assert (r.from_offset, r.until_offset, r.n_messages) == (0, 6, 3)


def test_latest_positions_and_resets(spark):
    pos = spark.createDataFrame(
        [("c", "t", 0, 10, "2026-03-02 00:00:00"), ("c", "t", 0, 12, "2026-03-02 00:00:00"),
         ("c", "t", 0, 3, "2026-03-02 01:00:00"), ("c", "t", 9, 3, "2026-03-02 01:00:00"),
         ("c", "x", 0, 3, "2026-03-02 01:00:00")],
        "consumer string, topic string, partition int, next_offset bigint, saved_at string"
    ).withColumn("saved_at", F.col("saved_at").cast("timestamp"))
    cat = spark.createDataFrame([("t", 2)], "topic string, partitions int")
    latest = [(r.partition, r.next_offset) for r in offsets.latest_positions(pos, cat).collect()]
    assert latest == [(0, 3)]
    resets = [(r.previous_offset, r.next_offset) for r in offsets.position_resets(pos).collect()]
    assert resets == [(12, 3)]


def test_consumer_time_lag(spark):
    # Partition 0: offset 6 carries an early producer stamp, and offset 5
    # is stored twice.  Partition 1 has no messages.
    msgs = spark.createDataFrame(
        [("t", 0, 4, "2026-03-02 00:00:10"), ("t", 0, 5, "2026-03-02 00:00:40"),
         ("t", 0, 5, "2026-03-02 00:00:40"), ("t", 0, 6, "2026-03-02 00:00:20"),
         ("t", 0, 7, "2026-03-02 00:01:00")],
        "topic string, partition int, offset bigint, timestamp string"
    ).withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    latest = spark.createDataFrame(
        [("read_some", "t", 0, 7), ("read_none", "t", 0, 4), ("read_all", "t", 0, 99), ("idle", "t", 1, 0)],
        "consumer string, topic string, partition int, next_offset bigint")
    got = {r.consumer: (r.consumed_until and r.consumed_until.strftime("%M:%S"), r.time_lag_seconds)
           for r in offsets.consumer_time_lag(latest, msgs).collect()}
    assert got == {"read_some": ("00:40", 20.0), "read_none": (None, None),
                   "read_all": ("01:00", 0.0), "idle": (None, None)}


def test_hot_key_volume(spark):
    # Made-up keys: one key on most rows, plus a keyless message and a copy.
    rows = [(b"hot", b"xx", "t", 0, i) for i in range(50)] + [(None, None, "t", 1, 0), (b"k", b"y", "t", 1, 1),
                                                              (b"k", b"y", "t", 1, 1)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")
    got = {r.key: (r.n_messages, r.n_bytes) for r in health.key_volume(df).collect()}
    assert got == {"hot": (50, 100), None: (1, 0), "k": (1, 1)}


def test_user_functions(spark):
    df = texts(spark, ["a,b", None])
    up = map_rows(df, lambda s: None if s is None else s.upper(), "string", ["payload"])
    assert sorted(r.result or "" for r in up.collect()) == ["", "A,B"]
    split = flat_map_rows(df, lambda r: [(p,) for p in (r["payload"] or "").split(",") if p], "part string")
    assert sorted(r.part for r in split.collect()) == ["a", "b"]


def test_small_side_broadcasts_only_what_is_counted_small(spark):
    big = spark.range(5000).select(F.col("id").alias("k"))
    side = spark.range(10).select(F.col("id").alias("k"), F.lit("x").alias("v"))

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    hinted = big.join(small_side(side, max_rows=10), "k")
    assert "BroadcastHashJoin" in plan(hinted)
    assert hinted.count() == 10
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        unhinted = big.join(small_side(side, max_rows=9), "k")
        assert "BroadcastHashJoin" not in plan(unhinted)
        assert unhinted.count() == 10
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_batch_numbers_across_slices(spark):
    # Starts in three one-hour slices, one slice without any start between them.
    stamps = ["2026-03-02 00:00:00", "2026-03-02 00:30:00", "2026-03-02 00:59:30",
              "2026-03-02 02:00:00", "2026-03-02 02:00:30", "2026-03-02 03:15:00"]
    df = spark.createDataFrame([(s,) for s in stamps + stamps[:2]], "s string").select(
        F.col("s").cast("timestamp").alias("batch_start"))
    got = sorted((str(r.batch_start), r.batch_id) for r in batch_numbers(df, slice_seconds=3600).collect())
    assert got == [(s, i) for i, s in enumerate(stamps)]


def test_child_sessions_start_from_runtime_settings(spark):
    from topiq.session import ROCKSDB_STATE_STORE, STATE_STORE_CONF, stateful_session

    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        legacy, stateful = legacy_cast_session(spark), stateful_session(spark)
        assert legacy.conf.get("spark.sql.shuffle.partitions") == "11"
        assert stateful.conf.get("spark.sql.shuffle.partitions") == "11"
        assert legacy.conf.get("spark.sql.ansi.enabled") == "false"
        assert stateful.conf.get(STATE_STORE_CONF) == ROCKSDB_STATE_STORE
        assert spark.conf.get("spark.sql.ansi.enabled") != "false"
    finally:
        spark.conf.unset("spark.sql.shuffle.partitions")


def test_scan_text_and_json_files(spark, fresh_dir):
    from topiq.operators.decode import describe_schema
    from topiq.sources.files import scan_json, scan_text

    # Made-up files: a blank line, a missing key and a null age on purpose.
    with open(f"{fresh_dir}/lines.txt", "w") as f:
        f.write("hello world\n\nhello\n")
    with open(f"{fresh_dir}/people.json", "w") as f:
        f.write('{"name":"Michael"}\n{"name":"Andy","age":30}\n{"name":"Justin","age":null}\n')
    assert [r.value for r in scan_text(spark, f"{fresh_dir}/lines.txt").collect()] == ["hello world", "", "hello"]
    people = scan_json(spark, f"{fresh_dir}/people.json")
    assert sorted((r.name, r.age) for r in people.collect()) == [("Andy", 30), ("Justin", None), ("Michael", None)]
    assert sorted(tuple(r) for r in describe_schema(spark, people.schema).collect()) == [
        ("age", "bigint", True), ("name", "string", True)]
    typed = scan_json(spark, f"{fresh_dir}/people.json", "name string, age string")
    assert sorted((r.name, r.age) for r in typed.collect()) == [("Andy", "30"), ("Justin", None), ("Michael", None)]


def test_decode_json_matches_reference_on_generated_payloads(spark):
    import random

    import expected as ref

    rng = random.Random(7)

    def value(depth=0):
        kind = rng.choice(["str", "str", "int", "float", "bool", "null", "nested" if depth < 2 else "str"])
        if kind == "str":
            return "".join(rng.choice("aZ 9'\"\\/é中\t") for _ in range(rng.randint(0, 6)))
        if kind == "int":
            return rng.choice([0, -1, 18, 17, 2**31, -(2**40), rng.randint(-10**6, 10**6)])
        if kind == "float":
            return round(rng.uniform(-1e4, 1e4), rng.randint(0, 4))
        if kind == "bool":
            return rng.random() < 0.5
        if kind == "null":
            return None
        return rng.choice([{"k": value(depth + 1)}, [value(depth + 1), value(depth + 1)]])

    def obj():
        keys = rng.sample(["name", "age", "Name", "nick", "x"], rng.randint(0, 4))
        return {k: value() for k in keys}

    payloads = []
    for _ in range(400):
        shape = rng.random()
        doc = obj() if shape < 0.7 else [obj() for _ in range(rng.randint(0, 3))] if shape < 0.9 else value()
        payloads.append(json.dumps(doc, ensure_ascii=rng.random() < 0.5))
    # Made-up payloads; a few are cut short on purpose to be malformed.
    payloads += [p[: len(p) // 2] for p in payloads[:20] if len(p) > 4]
    want = Counter()
    for p in payloads:
        try:
            want.update(ref.json_rows(p, ["name", "age"]))
        except ref.LeftOpen:
            continue
    open_ = [p for p in payloads if _left_open(ref, p)]
    df = texts(spark, [p for p in payloads if p not in open_])
    got = Counter(tuple(r) for r in decode_json(df, "name age").collect())
    assert got == want, (got - want, want - got)


def _left_open(ref, payload):
    try:
        ref.json_rows(payload, ["name", "age"])
        return False
    except ref.LeftOpen:
        return True


@pytest.mark.parametrize("sep", [",", "|"])
def test_delimited_matches_python_split_on_generated_lines(spark, sep):
    import random

    rng = random.Random(11)
    # Made-up lines with separators, quotes, padding, tabs, carriage
    # returns and regular-expression characters.
    alphabet = "ab ,|\t\"'\r中é.*+?$^()[]{}\\"
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    names = ["c1", "c2", "c3"]
    want = Counter()
    for t in lines:
        parts = t.split(sep)
        want[(len(parts), *[parts[i] if i < len(parts) else None for i in range(3)])] += 1
    got = Counter(tuple(r) for r in decode_delimited(texts(spark, lines), names, sep=sep).collect())
    assert got == want, (got - want, want - got)
