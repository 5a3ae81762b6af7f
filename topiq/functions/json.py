"""JSON codecs as column expressions.

Decoding follows the behaviour of a JSON reader over a batch of messages:
an object gives one row, a top-level array gives one row per object
element (none when empty), anything else gives one all-null row.  Field
names match exactly; missing fields are null and extra fields ignored;
single quotes are accepted; a non-string value declared as a string keeps
its JSON text (``1.50`` reads as ``"1.5"``).  Blank payloads are dropped by
the callers before parsing.

Encoding offers three wire formats: a positional JSON array (``["Andy",
"30"]``), a JSON object without null fields, and that object quoted once
more as a JSON string.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ESCAPE = {"writeNonAsciiCharacterAsCodePoint": "true"}


def json_rows(text: Column, schema: T.StructType) -> Column:
    """``array<struct>`` of the rows a payload decodes to (see module doc)."""
    parsed = F.from_json(text, T.ArrayType(schema), number_options(schema))
    all_null = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return F.coalesce(parsed, F.array(all_null))


def number_options(schema: T.StructType) -> dict[str, str]:
    """Reader options under which a float field takes JSON numbers only, not the strings "NaN" and "Infinity"."""
    floats = any(isinstance(f.dataType, (T.FloatType, T.DoubleType)) for f in schema.fields)
    return {"allowNonNumericNumbers": "false"} if floats else {}


def _options(ascii_escape: bool) -> dict[str, str]:
    return dict(_ESCAPE) if ascii_escape else {}


def encode_array(cols: Sequence[Column], types: Sequence[T.DataType] | None = None,
                 ascii_escape: bool = False) -> Column:
    """Each row as a positional JSON array; nulls are kept.

    Columns of mixed types go through VARIANT so numbers stay numbers and
    strings stay strings.
    """
    cols = list(cols)
    if types is not None and len({t.simpleString() for t in types}) > 1:
        cols = [c.cast("variant") for c in cols]
    return F.to_json(F.array(*cols), _options(ascii_escape))


def encode_object(cols: Sequence[Column], ascii_escape: bool = False) -> Column:
    """Each row as a JSON object; null fields are omitted (``{}`` when all are)."""
    return F.to_json(F.struct(*cols), _options(ascii_escape))


def encode_quoted(cols: Sequence[Column], ascii_escape: bool = False) -> Column:
    """The JSON object of ``encode_object`` serialized again as a JSON string."""
    wrapped = F.to_json(F.array(encode_object(cols, ascii_escape)), _options(ascii_escape))
    return F.regexp_extract(wrapped, r"(?s)^\[(.*)\]$", 1)


# ---------------------------------------------------------------- strict JSON

SHAPE_TYPE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("keys", T.ArrayType(T.StringType())),
    T.StructField("fields", T.ArrayType(T.StructType([T.StructField("key", T.StringType()),
                                                      T.StructField("kind", T.StringType())]))),
])


class _Pairs(list):
    """Key/value pairs of one JSON object, in order, repeats kept."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _load(text: str):
    # Only the kind of a number counts, so integers of any length are fine.
    return json.loads(text, object_pairs_hook=_Pairs, parse_constant=_reject_constant, parse_int=lambda _: 0)


_JSON_PART = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{}]', re.S)


def _shallow(text: str) -> str:
    """``text`` with every array and object below the third level checked by
    itself and emptied, so that nesting of any depth can be parsed."""
    open_parts: list[list[str]] = [[]]
    at = 0
    for found in _JSON_PART.finditer(text):
        mark = found[0]
        open_parts[-1].append(text[at:found.start()])
        at = found.end()
        if mark in "[{":
            open_parts.append([mark])
        elif mark in "]}":
            if len(open_parts) == 1:
                raise ValueError("not JSON: closes more than it opens")
            part = "".join(open_parts.pop()) + mark
            if len(open_parts) > 2:
                _load(part)
                part = "[]" if mark == "]" else "{}"
            open_parts[-1].append(part)
        else:
            open_parts[-1].append(mark)
    if len(open_parts) > 1:
        raise ValueError("not JSON: opens more than it closes")
    return "".join(open_parts[0]) + text[at:]


def _value_kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "fraction"
    if isinstance(value, str):
        return "string"
    if isinstance(value, _Pairs):
        return "object"
    return "array"


def _shape(text: str | None) -> tuple[str, list[str] | None, list[dict] | None]:
    if text is None:
        return "null", None, None
    if text.strip(" \t\r\n") == "":
        return "blank", None, None
    try:
        try:
            doc = _load(text)
        except RecursionError:
            doc = _load(_shallow(text))
    except ValueError:
        return "malformed", None, None
    if isinstance(doc, _Pairs):
        objects, kind = [doc], "object"
    elif isinstance(doc, list) and all(isinstance(e, _Pairs) for e in doc):
        objects, kind = doc, "objects"
    else:
        return "other", None, None
    pairs = [(k, _value_kind(v)) for obj in objects for k, v in obj]
    keys = list(dict.fromkeys(k for k, _ in pairs))
    fields = [{"key": k, "kind": t} for k, t in dict.fromkeys(pairs)]
    return kind, keys, fields


@F.pandas_udf(SHAPE_TYPE)
def _strict_json_shape(text: pd.Series) -> pd.DataFrame:
    """Classify payloads under strict JSON (RFC 8259: double quotes only,
    no NaN, no trailing text, no byte-order mark; repeated keys allowed).

    ``kind`` is ``null``, ``blank``, ``object``, ``objects`` (an array of
    objects, empty included), ``other`` (valid JSON of another shape) or
    ``malformed``.  ``keys`` lists the distinct top-level keys of the
    object or of the array's objects; ``fields`` the distinct pairs of key
    and value kind (``null``, ``boolean``, ``integer``, ``fraction``,
    ``string``, ``object``, ``array``).  Spark's own parsers are lenient
    (single quotes, trailing text) or reject repeated keys, hence this
    Arrow-batched helper.
    """
    shapes = [_shape(t) for t in text]
    return pd.DataFrame({"kind": [s[0] for s in shapes], "keys": [s[1] for s in shapes],
                         "fields": [s[2] for s in shapes]})


# The helper is deterministic, but declared otherwise so that Spark runs it
# exactly where it is placed.  As a deterministic expression, a filter on
# its result over deduplicated payloads is pushed below the deduplication
# shuffle, and the Python helper then runs on every stored copy before the
# shuffle and again on each distinct payload after it.
strict_json_shape = _strict_json_shape.asNondeterministic()
strict_json_shape.__doc__ = _strict_json_shape.__doc__


def inferred_type(kinds: Column) -> Column:
    """The column type a JSON reader infers from the set of value kinds seen
    for a key: all integers bigint; numbers with some fraction double; all
    booleans boolean; nested values struct or array; strings, mixed kinds
    or only nulls string."""
    seen = F.array_remove(kinds, F.lit("null"))

    def only(*ks: str) -> Column:
        return F.size(F.array_except(seen, F.array(*[F.lit(k) for k in ks]))) == 0

    return (F.when(F.size(seen) == 0, "string")
             .when(only("integer"), "bigint")
             .when(only("integer", "fraction"), "double")
             .when(only("boolean"), "boolean")
             .when(only("object"), "struct")
             .when(only("array"), "array")
             .otherwise("string"))
