"""Hooks for callers' own per-row logic, on the Arrow path.

Built-in column functions cover the library's own work; these two run a
caller's Python function when nothing built-in expresses it.  Both move
rows to Python in Arrow batches, never one pickled row at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def map_rows(df: DataFrame, fn: Callable[..., object], return_type: T.DataType | str,
             columns: Sequence[str], name: str = "result", keep: Sequence[str] = ()) -> DataFrame:
    """One row in, one value out: ``fn(*values)`` over ``columns`` as a new
    column ``name`` of ``return_type``, next to the ``keep`` columns."""
    udf = F.udf(fn, return_type, useArrow=True)
    return df.select(*keep, udf(*[F.col(c) for c in columns]).alias(name))


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[dict | tuple]],
                  schema: T.StructType | str) -> DataFrame:
    """One row in, any number of rows out, of a declared ``schema``.

    ``fn`` receives each row as a dict and yields output rows as dicts or
    tuples in schema order.  Values keep their types: an integer column
    with nulls gives integers and None.
    """
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = [f.name for f in out_schema.fields]

    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [r if isinstance(r, dict) else dict(zip(names, r)) for rec in batch.to_pylist() for r in fn(rec)]
            yield pa.RecordBatch.from_pylist(out, arrow_schema)

    return df.mapInArrow(run, out_schema)
