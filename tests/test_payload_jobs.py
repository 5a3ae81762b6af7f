"""Payload jobs against plain-Python statements of their definitions."""

import datetime as dt
import json
from collections import Counter

import pytest

import expected as ref
from helpers import diff, rows_of, tables
from topiq.plans import archive, people, pipelines, words

SCALES = ["sf0.01", "odd"]


def ts(us: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)


def parsed(values) -> Counter:
    return Counter(json.dumps(json.loads(v), sort_keys=True) for v in values)


@pytest.mark.parametrize("scale", SCALES)
def test_payload_text(spark, scale):
    folder = tables(scale)
    want = Counter((m["topic"], m["partition"], m["offset"], ref.text(m["value"]))
                   for m in ref.distinct_messages(folder))
    assert rows_of(archive.payload_text(spark, folder)) == want


def adult_values(folder):
    rows, _ = ref.decoded(folder, "user_profiles", ["name", "age"])
    return [json.dumps([n, a]) for _, rs in rows for n, a in rs if ref.is_adult(a)]


@pytest.mark.parametrize("scale", SCALES)
def test_adults_count_per_batch_sums_to_stream(spark, scale):
    folder = tables(scale)
    counts = pipelines.adults_count_per_batch(spark, folder).collect()
    batches = {ref.batch_start_us(m["timestamp"], 30) for m in ref.distinct_messages(folder, "user_profiles")}
    assert {r.batch_start for r in counts} == {ts(b) for b in batches}
    assert sum(r.n_adults for r in counts) == pipelines.adult_profiles_stream(spark, folder).count()


@pytest.mark.parametrize("scale", SCALES)
def test_encode_rows_json_object(spark, scale):
    folder = tables(scale)
    rows, n_open = ref.decoded(folder, "user_profiles", ["name", "age"])
    want = parsed(json.dumps({k: v for k, v in zip(["name", "age"], r) if v is not None})
                  for _, rs in rows for r in rs)
    got = parsed(r.value for r in pipelines.encode_rows_json_object(spark, folder).collect())
    assert not (want - got), diff(got, want)
    assert sum((got - want).values()) <= n_open


@pytest.mark.parametrize("scale", SCALES)
def test_three_column_stream_is_ascii(spark, scale):
    folder = tables(scale)
    rows, n_open = ref.decoded(folder, "row_events", ["c1", "c2", "c3"])
    values = [r.value for r in pipelines.three_column_json_stream(spark, folder).collect()]
    assert all(v.isascii() for v in values)
    want = parsed(json.dumps(list(r)) for _, rs in rows for r in rs)
    got = parsed(values)
    assert not (want - got), diff(got, want)
    assert sum((got - want).values()) <= n_open


@pytest.mark.parametrize("scale", SCALES)
def test_object_roundtrip_equals_decoded_rows(spark, scale):
    folder = tables(scale)
    rows, n_open = ref.decoded(folder, "row_events", ["c1", "c2", "c3"])
    want = Counter(r for _, rs in rows for r in rs)
    got = rows_of(pipelines.object_roundtrip_chain(spark, folder))
    assert not (want - got), diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_pair_state_quoted(spark, scale):
    folder = tables(scale)
    rows, n_open = ref.decoded(folder, "pair_state", ["c1", "c2"])
    want = Counter(json.dumps({k: v for k, v in zip(["c1", "c2"], r) if v is not None}, sort_keys=True)
                   for _, rs in rows for r in rs)
    got = Counter()
    for r in pipelines.pair_state_quoted_stream(spark, folder).collect():
        inner = json.loads(r.value)
        assert isinstance(inner, str)
        got[json.dumps(json.loads(inner), sort_keys=True)] += 1
    assert not (want - got), diff(got, want)
    assert sum((got - want).values()) <= n_open


@pytest.mark.parametrize("scale", SCALES)
def test_profiles_with_quarantine(spark, scale):
    folder = tables(scale)
    rows, n_open = ref.decoded(folder, "user_profiles", ["name", "age"])
    want = Counter()
    for m, rs in rows:
        t = ref.text(m["value"])
        try:
            doc = ref._lenient(t)
        except ValueError:
            continue
        if isinstance(doc, dict) or (isinstance(doc, list) and all(isinstance(e, dict) for e in doc)):
            want.update((m["partition"], m["offset"], *r) for r in rs)
    got = rows_of(pipelines.profiles_with_quarantine(spark, folder))
    assert not (want - got), diff(got, want)
    assert sum((got - want).values()) <= 2 * n_open


@pytest.mark.parametrize("scale", SCALES)
def test_strict_and_typed_delimited(spark, scale):
    folder = tables(scale)
    strict, typed = Counter(), Counter()
    for m, t in ref.csv_payloads(folder):
        f = t.split(",")
        if len(f) >= 3:
            strict[(m["partition"], m["offset"], f[0], f[1], f[2])] += 1
            if ref.re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", f[1].strip()):
                typed[(m["partition"], m["offset"], f[0], float(f[1].strip()), f[2])] += 1
    got = rows_of(pipelines.strict_delimited_quarantine(spark, folder))
    assert got == strict, diff(got, strict)
    got = rows_of(pipelines.typed_delimited_rows(spark, folder))
    assert got == typed, diff(got, typed)


@pytest.mark.parametrize("scale", SCALES)
def test_csv_batches_and_quarantine(spark, scale):
    folder = tables(scale)
    groups = {}
    for m, t in ref.csv_payloads(folder):
        groups.setdefault(ref.batch_start_us(m["timestamp"], 15), []).append((m, t))
    want, quarantined = Counter(), Counter()
    for b, items in groups.items():
        failed = any(len(t.split(",")) < 3 for _, t in items)
        want[(ts(b), len(items), failed, None if failed else len(items))] += 1
        if failed:
            quarantined.update((ts(b), m["partition"], m["offset"], t) for m, t in items)
    got = rows_of(pipelines.csv_rows_per_batch(spark, folder))
    assert got == want, diff(got, want)
    got = rows_of(pipelines.failed_batch_quarantine(spark, folder))
    assert got == quarantined, diff(got, quarantined)


@pytest.mark.parametrize("scale", SCALES)
def test_update_stream_last_rows_equal_totals(spark, scale):
    folder = tables(scale)
    total = ref.word_counts(t for _, t in ref.text_lines(folder))
    last = {}
    for r in words.word_count_update_stream(spark, folder).collect():
        if r.word not in last or r.batch_start > last[r.word][0]:
            last[r.word] = (r.batch_start, r["count"])
    assert {w: c for w, (_, c) in last.items()} == dict(total)


@pytest.mark.parametrize("scale", SCALES)
def test_sketches_within_bounds(spark, scale):
    folder = tables(scale)
    total = ref.word_counts(t for _, t in ref.text_lines(folder))
    n = sum(total.values())
    est = words.distinct_words_approx(spark, folder).first().distinct_words
    assert abs(est - len(total)) <= 0.03 * len(total)
    freq = {r.word: r.est_count for r in words.frequent_words_approx(spark, folder).collect()}
    for w, c in total.items():
        if c >= 0.01 * n:
            assert w in freq and abs(freq[w] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert w not in freq


@pytest.mark.parametrize("scale", SCALES)
def test_messages_containing_text(spark, scale):
    folder = tables(scale)
    want = Counter((m["partition"], m["offset"], t) for m, t in ref.text_lines(folder) if "sol" in t)
    got = rows_of(archive.messages_containing_text(spark, folder))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_malformed_per_batch_and_drift(spark, scale):
    folder = tables(scale)
    cat = {c["topic"]: c for c in ref.load(folder, "topic_catalog")}
    want = Counter()
    groups = {}
    for m in ref.distinct_messages(folder):
        if m["topic"] in cat and cat[m["topic"]]["payload_format"] == "json":
            groups.setdefault((ref.batch_start_us(m["timestamp"], 30), m["topic"]), []).append(
                ref.strict_kind(ref.text(m["value"])))
    for (b, topic), kinds in groups.items():
        k = Counter(kinds)
        want[(ts(b), topic, len(kinds), k["null"], k["blank"], k["malformed"])] += 1
    got = rows_of(archive.malformed_payloads_per_batch(spark, folder))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_collection_word_count_equals_running(spark, scale):
    folder = tables(scale)
    lines = [t for _, t in ref.text_lines(folder)]
    got = rows_of(words.collection_word_count(spark, lines, partitions=10, show=None))
    assert got == Counter(ref.word_counts(lines).items())


@pytest.mark.parametrize("scale", SCALES)
def test_callback_sink_records_every_row(spark, scale):
    folder = tables(scale)
    assert rows_of(words.per_row_callback_sink(spark, folder)) == rows_of(words.file_word_count(spark, folder))


@pytest.mark.parametrize("scale", SCALES)
def test_message_preview_per_batch(spark, scale):
    folder = tables(scale)
    groups = {}
    for m in ref.distinct_messages(folder, "user_profiles"):
        groups.setdefault(ref.batch_start_us(m["timestamp"], 1), []).append(m)
    want = Counter()
    for b, ms in groups.items():
        for m in sorted(ms, key=lambda m: (m["partition"], m["offset"]))[:10]:
            want[(ts(b), m["partition"], m["offset"], ref.text(m["key"]), ref.text(m["value"]))] += 1
    got = rows_of(pipelines.message_preview_per_batch(spark, folder))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_people_text_jobs(spark, scale):
    folder = tables(scale)
    lines = {}
    for r in ref.load(folder, "landed_lines"):
        if r["file_name"].startswith("landing/people/") and r["file_name"].endswith(".txt"):
            lines.setdefault((r["file_name"], r["line_no"]), r["line"].removeprefix("﻿"))
    labels, cols = Counter(), Counter()
    for (f, n), line in lines.items():
        parts = line.split(",")
        if len(parts) < 2:
            continue
        cols[(f, n, parts[0], parts[1].strip())] += 1
        a = parts[1].strip()
        if ref.re.fullmatch(r"[+-]?\d+", a) and "_" not in a:
            if 13 <= int(a) <= 19:
                labels[(f, n, "Name: " + parts[0])] += 1
    got = rows_of(people.teenager_labels(spark, folder))
    assert got == labels, diff(got, labels)
    got = rows_of(people.people_text_columns(spark, folder))
    assert got == cols, diff(got, cols)


def typed_rows(folder):
    """row_events rows with c2 declared double: a JSON number keeps its
    value, anything else is null; c1 keeps strings as text."""
    out, n_open = [], 0
    for m in ref.distinct_messages(folder, "row_events"):
        if m["value"] is None:
            continue
        t = ref.text(m["value"])
        try:
            ref.json_rows(t, ["c1"])
            doc = ref._lenient(t) if t.strip(ref.WS) else None
        except (ref.LeftOpen, ValueError):
            n_open += 1 if t.strip(ref.WS) else 0
            continue
        objs = [doc] if isinstance(doc, dict) else doc if isinstance(doc, list) else []
        for o in objs:
            if not isinstance(o, dict):
                continue
            c2 = o.get("c2")
            if isinstance(c2, (int, float)) and not isinstance(c2, bool) and c2 > 100:
                out.append((ref._as_text(o.get("c1")), float(c2)))
    return Counter(out), n_open


@pytest.mark.parametrize("scale", SCALES)
def test_schema_drift_and_inferred_schema(spark, scale):
    folder = tables(scale)
    cat = {c["topic"]: c for c in ref.load(folder, "topic_catalog") if c["payload_format"] == "json"}
    seen, kinds, corrupt = Counter(), {}, set()
    for m in ref.distinct_messages(folder):
        if m["topic"] not in cat or m["value"] is None:
            continue
        t = ref.text(m["value"])
        if ref.strict_kind(t) == "blank":
            continue
        if ref.strict_kind(t) != "ok":
            corrupt.add(m["topic"])
            continue
        pairs = ref.top_level_pairs(t)
        for k in {k for k, _ in pairs}:
            seen[(m["topic"], k)] += 1
        for k, kind in pairs:
            kinds.setdefault((m["topic"], k), set()).add(kind)
    want = Counter()
    for topic, c in cat.items():
        declared = set(c["fields"].split())
        for (t, k), n in seen.items():
            if t == topic:
                want[(t, k, n, k in declared)] += 1
        for f in declared:
            if (topic, f) not in seen:
                want[(topic, f, 0, True)] += 1
    got = rows_of(archive.json_schema_drift(spark, folder))
    assert got == want, diff(got, want)

    schema = Counter((t, k, ref.inferred_type(ks), True) for (t, k), ks in kinds.items())
    schema.update((t, "_corrupt_record", "string", True) for t in corrupt)
    got = rows_of(archive.payload_inferred_schema(spark, folder))
    assert got == schema, diff(got, schema)


def test_snapshot_rejects_empty_topic_list(spark):
    from topiq.plans import positions

    with pytest.raises(ValueError):
        positions.offset_position_snapshot(spark, tables("sf0.001"), topics=[])
    snap = positions.offset_position_snapshot(spark, tables("sf0.001"), topics=["user_profiles"]).collect()
    assert {r.topic for r in snap} == {"user_profiles"}


def test_dedupe_rerun_adds_no_rows(spark):
    first = archive.dedupe_message_archive(spark, tables("sf0.001")).count()
    assert archive.dedupe_message_archive(spark, tables("sf0.001")).count() == first


@pytest.mark.parametrize("scale", SCALES)
def test_fan_out_batch_outputs(spark, scale):
    folder = tables(scale)
    batches = {}
    for m in ref.distinct_messages(folder, "user_profiles"):
        batches.setdefault(ref.batch_start_us(m["timestamp"], 30), []).append(m)
    rows, n_open = ref.decoded(folder, "user_profiles", ["name", "age"])
    adults = Counter()
    for m, rs in rows:
        adults[ref.batch_start_us(m["timestamp"], 30)] += sum(ref.is_adult(a) for _, a in rs)
    got = {r.batch_start: r for r in pipelines.fan_out_batch_outputs(spark, folder).collect()}
    assert set(got) == {ts(b) for b in batches}
    for b, ms in batches.items():
        r = got[ts(b)]
        assert (r.n_preview, r.n_ranges) == (min(10, len(ms)), len({m["partition"] for m in ms}))
        assert r.n_results >= adults[b]
    # Payloads whose decoding is left open may add rows; none may be missing.
    assert sum(r.n_results for r in got.values()) - sum(adults.values()) <= n_open


@pytest.mark.parametrize("scale", SCALES)
def test_people_inferred_schema(spark, scale):
    lines = {}
    for r in ref.load(tables(scale), "landed_lines"):
        if r["file_name"].startswith("landing/people/") and r["file_name"].endswith(".json"):
            lines[(r["file_name"], r["line_no"])] = r["line"].removeprefix("\ufeff")
    kinds, corrupt = {}, False
    for t in lines.values():
        kind = ref.strict_kind(t)
        if kind == "blank":
            continue
        if kind != "ok":
            corrupt = True
            continue
        for k, v in ref.top_level_pairs(t):
            kinds.setdefault(k, set()).add(v)
    want = Counter((k, ref.inferred_type(ks), True) for k, ks in kinds.items())
    if corrupt:
        want[("_corrupt_record", "string", True)] += 1
    got = rows_of(people.people_inferred_schema(spark, tables(scale)))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_payload_size_quantiles_within_rank_error(spark, scale):
    sizes = {}
    for m in ref.distinct_messages(tables(scale)):
        if m["value"] is not None:
            sizes.setdefault(m["topic"], []).append(len(m["value"]))
    got = {r.topic: r for r in archive.payload_size_quantiles(spark, tables(scale)).collect()}
    assert set(got) == set(sizes)
    for topic, values in sizes.items():
        values.sort()
        n, r = len(values), got[topic]
        assert (r.n_messages, r.max_bytes) == (n, values[-1])
        for q, est in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            below = sum(v < est for v in values)
            at_most = sum(v <= est for v in values)
            # Some rank the estimate holds lies within 1% of the target rank.
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n, (topic, q, est)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_keys_within_three_percent(spark, scale):
    exact = {}
    for m in ref.distinct_messages(tables(scale)):
        if m["key"] is not None:
            exact.setdefault((m["topic"], m["timestamp"].date()), set()).add(bytes(m["key"]))
    got = {(r.topic, r.day): r.distinct_keys for r in archive.distinct_keys_approx(spark, tables(scale)).collect()}
    assert set(got) == set(exact)
    for k, keys in exact.items():
        assert abs(got[k] - len(keys)) <= 0.03 * len(keys), (k, got[k], len(keys))


def test_user_functions_over_the_archive(spark):
    folder = tables("odd")
    msgs = ref.distinct_messages(folder)
    want = Counter((m["topic"], m["partition"], m["offset"],
                    None if m["value"] is None else ref.text(m["value"]).upper()) for m in msgs)
    assert rows_of(archive.user_row_function(spark, folder)) == want
    want = Counter((m["topic"], m["partition"], m["offset"], i, part) for m in msgs if m["value"] is not None
                   for i, part in enumerate(ref.text(m["value"]).split(",")))
    assert rows_of(archive.user_flat_map_function(spark, folder)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_batch_json_file_sink(spark, scale):
    folder = tables(scale)
    starts = sorted({ref.batch_start_us(m["timestamp"], 30) for m in ref.distinct_messages(folder, "user_profiles")})
    ids = {b: i for i, b in enumerate(starts)}
    rows, n_open = ref.decoded(folder, "user_profiles", ["name", "age"])
    want = Counter((ids[ref.batch_start_us(m["timestamp"], 30)], n, a)
                   for m, rs in rows for n, a in rs if ref.is_adult(a))
    got = rows_of(pipelines.batch_json_file_sink(spark, folder))
    # Payloads whose decoding is left open may add rows; none may be missing.
    assert not (want - got), diff(got, want)
    assert sum((got - want).values()) <= n_open
