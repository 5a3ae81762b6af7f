"""Benchmark passages inside training documents.

Each benchmark item is cut into windows of ten consecutive words, and every
document is searched for all windows at once (``multi_pattern``). Texts are
compared as lower-cased words, so punctuation and line breaks don't hide a
passage.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiq.llm.multi_pattern import MultiPattern
from topiq.llm.words import WORD_BYTES
from topiq.llm.work import saved

WINDOW_WORDS = 10
#: Bytes of benchmark text whose windows are searched for together; they and
#: their tables reach every executor. More text is searched for in turns.
BLOCK_BYTES = 16 << 20
#: Bytes of document text searched at once.
_SLICE = 4 << 20


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``(<key>, n_words, n_hit, items, spans)``, one row per row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a window. ``items``
    holds the ids, as sorted strings, of the items whose windows occur,
    ``spans`` the hit stretches as numbers of their first and last word. An
    item shorter than ``window`` words, but not empty, is a single window.
    Items without words never occur, null texts have no words, and an item
    with a null id hits words without being listed. Rows are returned as often
    as they come. Other columns aren't read.
    """
    kind = docs.schema[key].dataType.simpleString()
    items = benchmark.select(F.col(item_key).cast("string").alias("item"), F.col(item_text).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = max(1, -(-total // BLOCK_BYTES))
    found = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.lit(0).cast("bigint").alias("n_words"),
                        F.array().cast("array<string>").alias("items"), F.array().cast("array<struct<first:bigint,last:bigint>>").alias("spans"))
    schema = f"id {kind}, text string, n_words bigint, items array<string>, spans array<struct<first:bigint,last:bigint>>"
    for turn in range(turns):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(turns)) == turn)
        tables = docs.sparkSession.sparkContext.broadcast(search_tables(item_windows(part.toLocalIterator(), window)))
        found = found.mapInArrow(_searcher(tables, more=turn < turns - 1), schema)
        if turn < turns - 1:
            found = saved(found, "searched")  # one search, and its tables, at a time
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(F.col("id").alias(key), "n_words", n_hit.alias("n_hit"), "items", "spans")


def item_windows(items, window: int) -> dict[bytes, list[str]]:
    """Every window, its words between single spaces, with the ids of the items that it comes from."""
    made = defaultdict(set)
    for item, text in items:
        words = text.encode().translate(WORD_BYTES).split()
        for at in range(max(len(words) - window, 0) + 1 if words else 0):
            made[b" " + b" ".join(words[at : at + window]) + b" "].add(item)
    return {k: sorted(x for x in v if x is not None) for k, v in made.items()}


class Owners:
    """The items of each window, in flat arrays."""

    def __init__(self, owners: Collection[list[str]]) -> None:
        self.names = sorted({x for items in owners for x in items})
        number = {x: k for k, x in enumerate(self.names)}
        self.items = np.array([number[x] for items in owners for x in items], np.int32)
        self.starts = np.concatenate([[0], np.cumsum([len(items) for items in owners])]).astype(np.int64)

    def __getitem__(self, window: int) -> list[str]:
        return [self.names[k] for k in self.items[self.starts[window] : self.starts[window + 1]]]


def search_tables(windows: dict[bytes, list[str]]) -> tuple[MultiPattern, np.ndarray, Owners]:
    """What every task needs to search for ``windows``: the patterns, their numbers of words, and their items."""
    return MultiPattern(windows), np.array([p.count(b" ") - 1 for p in windows], np.int64), Owners(windows.values())


def _searcher(tables, more: bool = False):
    """Searches texts with broadcast tables and adds to what earlier turns found; ``more`` hands the texts on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = tables.value
        for batch in batches:
            n_words, items, spans = [], [], []
            for rows in _slices(batch.column(1)):
                _search(rows, *search, n_words, items, spans)
            old_items, old_spans = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            items = [sorted({*new, *old}) if old else new for new, old in zip(items, old_items, strict=True)]
            spans = [_joined(new + [(s["first"], s["last"]) for s in old]) for new, old in zip(spans, old_spans, strict=True)]
            columns = [batch.column(0), batch.column(1) if more else pa.nulls(len(items), pa.string()), pa.array(n_words, pa.int64()), pa.array(items, pa.list_(pa.string())),
                       pa.array([[{"first": a, "last": b} for a, b in s] for s in spans], pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text", "n_words", "items", "spans"])

    return run


def _slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts' words between single spaces, some megabytes at a time."""
    rows, size = [], 0
    for text in texts:
        rows.append(b" " + b" ".join((text.as_py() or "").encode().translate(WORD_BYTES).split()) + b" ")
        size += len(rows[-1])
        if size > _SLICE:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def _search(rows: list[bytes], patterns: MultiPattern, sizes: np.ndarray, owners: Owners, n_words: list, items: list, spans: list) -> None:
    """Search some texts joined by line feeds, which no window holds, and add what each has."""
    data = b"\n".join(rows)
    begins = np.concatenate([[0], np.cumsum([len(r) + 1 for r in rows])])
    at, pattern = patterns.find(data)
    n_words += [max(r.count(b" ") - 1, 0) if len(r) > 2 else 0 for r in rows]
    row = np.searchsorted(begins, at, side="right") - 1
    found = defaultdict(list)
    order = np.lexsort((at, row))
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    first = np.searchsorted(spaces, at) - np.searchsorted(spaces, begins[row])
    for r, f, p in zip(row[order].tolist(), first[order].tolist(), pattern[order].tolist(), strict=True):
        found[r].append((f, p))
    for r in range(len(rows)):
        hits = found.get(r, ())
        items.append(sorted({x for _, p in hits for x in owners[p]}))
        spans.append([(f, f + int(sizes[p]) - 1) for f, p in hits])


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching stretches as one."""
    made: list[list[int]] = []
    for first, last in sorted(spans):
        if made and first <= made[-1][1] + 1:
            made[-1][1] = max(made[-1][1], last)
        else:
            made.append([first, last])
    return [(a, b) for a, b in made]
