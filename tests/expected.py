"""Plain-Python statements of what the payload jobs return, written from
their definitions, to check the Spark jobs row by row on the test tables.
They load whole tables into memory and are meant for small test data."""

from __future__ import annotations

import ast
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

WS = " \t\r\n"


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct_messages(folder: str, topic: str | None = None) -> list[dict]:
    seen = {}
    for m in load(folder, "messages"):
        if topic is not None and m["topic"] != topic:
            continue
        seen.setdefault((m["topic"], m["partition"], m["offset"]), m)
    return list(seen.values())


def text(b) -> str | None:
    return None if b is None else bytes(b).decode("utf-8", "replace")


def batch_start_us(ts, seconds: int) -> int:
    us = round(ts.timestamp() * 1_000_000)
    return us - us % (seconds * 1_000_000)


# ------------------------------------------------------------------ JSON rows

class LeftOpen(Exception):
    """A payload whose decoding the definition leaves open."""


def _lenient(t: str):
    try:
        return json.loads(t)
    except ValueError:
        pass
    if "'" in t:
        try:
            v = ast.literal_eval(t)
            if isinstance(v, (dict, list)):
                return v
        except (ValueError, SyntaxError):
            pass
    raise ValueError


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _dup_keys(t: str) -> bool:
    dup = []

    def hook(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            dup.append(True)
        return dict(pairs)
    try:
        json.loads(t, object_pairs_hook=hook)
    except ValueError:
        return False
    return bool(dup)


def json_rows(t: str, fields: list[str]) -> list[tuple]:
    """Rows a payload decodes to; raises LeftOpen for the open cases."""
    if t.strip(WS) == "":
        return []
    if t.startswith("﻿") or _dup_keys(t):
        raise LeftOpen
    try:
        doc = _lenient(t)
    except ValueError:
        try:
            json.JSONDecoder().raw_decode(t.lstrip(WS))
            raise LeftOpen  # valid JSON followed by trailing text
        except ValueError:
            return [tuple(None for _ in fields)]
    if isinstance(doc, dict):
        return [tuple(_as_text(doc.get(f)) for f in fields)]
    if isinstance(doc, list):
        if all(isinstance(e, dict) for e in doc):
            return [tuple(_as_text(e.get(f)) for f in fields) for e in doc]
        if any(isinstance(e, dict) for e in doc):
            raise LeftOpen
    return [tuple(None for _ in fields)]


def decoded(folder: str, topic: str, fields: list[str]):
    """(message, rows) pairs; messages whose decoding is left open are skipped
    and counted."""
    out, open_ = [], 0
    for m in distinct_messages(folder, topic):
        if m["value"] is None:
            continue
        try:
            out.append((m, json_rows(text(m["value"]), fields)))
        except LeftOpen:
            open_ += 1
    return out, open_


def is_adult(age: str | None) -> bool:
    if age is None:
        return False
    s = age.strip()
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", s):
        return False
    v = int(s.split(".")[0])  # truncation toward zero
    return -2**31 <= v < 2**31 and v >= 18


def words(line: str) -> list[str]:
    return line.split(" ")


def word_counts(lines) -> Counter:
    c = Counter()
    for line in lines:
        c.update(words(line))
    return c


def text_lines(folder: str):
    return [(m, text(m["value"])) for m in distinct_messages(folder, "text_lines") if m["value"] is not None]


def csv_payloads(folder: str):
    return [(m, text(m["value"])) for m in distinct_messages(folder, "csv_rows") if m["value"] is not None]


def strict_kind(t: str | None) -> str:
    if t is None:
        return "null"
    if t.strip(WS) == "":
        return "blank"
    try:
        doc = json.loads(t, object_pairs_hook=lambda p: dict(p),
                         parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "malformed"
    if isinstance(doc, dict) or (isinstance(doc, list) and all(isinstance(e, dict) for e in doc)):
        return "ok"
    return "malformed"


def value_kind(v) -> str:
    return ("null" if v is None else "boolean" if isinstance(v, bool) else "integer" if isinstance(v, int)
            else "fraction" if isinstance(v, float) else "string" if isinstance(v, str)
            else "object" if isinstance(v, tuple) else "array")


def top_level_pairs(t: str) -> list[tuple[str, str]]:
    """(key, value kind) of every top-level pair of a strict-JSON object or
    of the objects of an array; repeated keys all count."""
    doc = json.loads(t, object_pairs_hook=lambda p: ("obj", p))
    objects = [doc] if isinstance(doc, tuple) else doc if isinstance(doc, list) else []
    return [(k, value_kind(v)) for o in objects for k, v in o[1]]


def inferred_type(kinds: set[str]) -> str:
    kinds = kinds - {"null"}
    if not kinds:
        return "string"
    for name, allowed in [("bigint", {"integer"}), ("double", {"integer", "fraction"}),
                          ("boolean", {"boolean"}), ("struct", {"object"}), ("array", {"array"})]:
        if kinds <= allowed:
            return name
    return "string"


def per_batch(items, seconds: int, key):
    groups = defaultdict(list)
    for m, v in items:
        groups[batch_start_us(m["timestamp"], seconds)].append(v)
    return groups
