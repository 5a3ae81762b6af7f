"""Decoding payloads into declared columns.

Each decoder takes a DataFrame with a text ``payload`` column and returns
the decoded rows, carrying along whatever identity columns the caller
asks to keep (``partition``, ``offset``, a batch key...).  They are plain
column expressions, so they run inside whole-stage code generation and
work the same on a micro-batch, a whole stream or an archive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiq.functions.json import json_rows, number_options
from topiq.functions.numbers import DECIMAL_PATTERN
from topiq.functions.text import field, is_blank, split_fields, strip_space

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def field_schema(fields: str | T.StructType) -> T.StructType:
    """Declared payload fields as a schema.

    ``"name age"`` names nullable string columns; a typed list such as
    ``"c1 STRING, c2 DOUBLE"`` (recognised by its comma or colon) is read
    as DDL.
    """
    if isinstance(fields, T.StructType):
        return fields
    text = fields.strip()
    if not text:
        raise ValueError("no fields declared")
    if "," in text or ":" in text:
        return T.StructType.fromDDL(text)
    return T.StructType([T.StructField(n, T.StringType(), True) for n in text.split()])


def decode_json(df: DataFrame, fields: str | T.StructType, keep: Sequence[str] = (),
                payload_col: str = "payload") -> DataFrame:
    """JSON payloads to declared columns, one row per decoded object.

    Null and blank payloads give no row; see ``topiq.functions.json`` for
    the rules on arrays, malformed text and value conversion.
    """
    schema = field_schema(fields)
    text = F.col(payload_col)
    return (df.where(text.isNotNull() & ~is_blank(text))
              .select(*keep, F.inline(json_rows(text, schema))))


def decode_json_checked(df: DataFrame, fields: str | T.StructType, keep: Sequence[str] = (),
                        payload_col: str = "payload") -> DataFrame:
    """``decode_json`` plus a flag ``decoded``: true for rows read from an
    object or from an array's objects, false for the all-null stand-in of
    a payload that is anything else (a scalar, an array of non-objects,
    malformed text), so a caller can quarantine those payloads."""
    schema = field_schema(fields)
    text = F.col(payload_col)
    parsed = F.from_json(text, T.ArrayType(schema), number_options(schema))
    all_null = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return (df.where(text.isNotNull() & ~is_blank(text))
              .select(*keep, payload_col, parsed.isNotNull().alias("decoded"),
                      F.inline(F.coalesce(parsed, F.array(all_null)))))


def decode_delimited(df: DataFrame, fields: str | Sequence[str], keep: Sequence[str] = (),
                     payload_col: str = "payload", sep: str = ",") -> DataFrame:
    """Split payloads on every ``sep`` (no quoting, no trimming, empty
    fields kept) into the named string columns.  A field that does not
    exist is null; ``n_fields`` tells how many the payload had, so a
    strict caller can reject short payloads."""
    names = fields.split() if isinstance(fields, str) else list(fields)
    parts = split_fields(F.col(payload_col), sep)
    return (df.withColumn("_parts", parts)
              .select(*keep, F.size("_parts").alias("n_fields"),
                      *[field(F.col("_parts"), i).alias(n) for i, n in enumerate(names)]))


def split_strict(df: DataFrame, fields: str | Sequence[str], keep: Sequence[str] = (),
                 payload_col: str = "payload", sep: str = ","):
    """Strict delimited decoding: ``(rows, short)``.

    ``rows`` holds payloads with at least as many fields as declared (extra
    fields ignored); ``short`` holds the others with their payload, for a
    quarantine.  The size test is a filter, never a projection, so it
    cannot be pruned away by a count.
    """
    names = fields.split() if isinstance(fields, str) else list(fields)
    decoded = decode_delimited(df, names, keep=[*keep, payload_col], payload_col=payload_col, sep=sep)
    ok = F.col("n_fields") >= len(names)
    rows = decoded.where(ok).select(*keep, *names)
    short = decoded.where(~ok).select(*keep, payload_col, "n_fields")
    return rows, short


def decode_delimited_typed(df: DataFrame, schema: str | T.StructType, keep: Sequence[str] = (),
                           payload_col: str = "payload", sep: str = ",") -> DataFrame:
    """Delimited payloads to typed columns, with a ``fits`` flag.

    String fields are taken as written.  A numeric field fits when, trimmed
    of white space, it is a decimal number (``DECIMAL_PATTERN``); it is
    then cast to its declared type.  A payload fits when it has every
    field and every numeric field fits.
    """
    st = field_schema(schema)
    parts = F.col("_parts")
    cols, checks = [], [F.size(parts) >= len(st.fields)]
    for i, f in enumerate(st.fields):
        raw = field(parts, i)
        if isinstance(f.dataType, NUMERIC):
            trimmed = strip_space(raw)
            good = F.coalesce(F.regexp_like(trimmed, F.lit(DECIMAL_PATTERN)), F.lit(False))
            checks.append(good)
            cols.append(F.when(good, trimmed.try_cast(f.dataType)).alias(f.name))
        else:
            cols.append(raw.cast(f.dataType).alias(f.name))
    fits = checks[0]
    for c in checks[1:]:
        fits = fits & c
    return (df.withColumn("_parts", split_fields(F.col(payload_col), sep))
              .select(*keep, payload_col, fits.alias("fits"), *cols))


def describe_schema(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A schema as rows ``(column_name, data_type, nullable)``."""
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string, nullable boolean")
