"""Encoding result rows as message payloads (``value`` column)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiq.functions.json import encode_array, encode_object, encode_quoted

FORMATS = ("array", "object", "quoted")


def encoded(df: DataFrame, columns: Sequence[str] | None = None, fmt: str = "array",
            ascii_escape: bool = False) -> Column:
    """The payload column for ``columns`` of ``df`` (all by default) in wire
    format ``fmt``:

    * ``array``: the row as a positional JSON array, nulls kept;
    * ``object``: a JSON object, null fields omitted;
    * ``quoted``: that object serialized again as a JSON string.

    ``ascii_escape`` writes every non-ASCII character as ``\\uXXXX``.
    """
    names = list(columns) if columns is not None else df.columns
    cols = [df[f"`{c}`"] for c in names]
    if fmt == "array":
        types = [df.schema[c].dataType for c in names]
        return encode_array(cols, types, ascii_escape)
    if fmt == "object":
        return encode_object(cols, ascii_escape)
    if fmt == "quoted":
        return encode_quoted(cols, ascii_escape)
    raise ValueError(f"unknown encoding {fmt!r}; expected one of {FORMATS}")


def encode_rows(df: DataFrame, fmt: str = "array", ascii_escape: bool = False) -> DataFrame:
    """Every row as one ``value`` string in wire format ``fmt``."""
    return df.select(encoded(df, None, fmt, ascii_escape).alias("value"))
