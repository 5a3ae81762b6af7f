"""What each quality filter removes, alone and behind the others, in every order they can be applied.

1. Every whole text becomes five bits, one per filter that it fails, and a
   digest by which copies are recognised. Texts aren't moved.
2. Documents are counted by part, bits and labels: at most 128 counts a part.
3. A part's counts form a tensor with two places (pass, fail) along the axis
   of each filter. Applying filters in some order asks, at every step, for the
   documents that pass the filters before it and fail this one, whatever they
   do with the rest: a contraction that picks pass, fail or both on each axis.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Filters by letter: too short, repetitive, shouting, markup signs, copy of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS = 200
#: Per cent of a text's words that must differ, and of its characters that may be A-Z.
LEAST_DISTINCT, MOST_CAPITALS = 50, 3
MARKUP = re.compile(rb"[#$%&*|]")

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)
_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley)``.

    One row per part, order of the filters and step. A null part counts as the
    empty string, a null text as empty. A copy is a row whose text some row with
    a smaller key has too, so rows that share a key don't make each other
    copies, and rows without a key are never copies. ``labels (<key>, quality,
    toxic)`` may miss documents; of several labels for one, each that is 1
    counts. Other columns aren't read; an empty table gives no rows.
    """
    return contractions(filter_counts(docs, labels, key, text, part))


def filter_counts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``(part, fails, good, toxic, n)``: documents by the filters they fail, the first filter in the lowest bit."""
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text"))
    judged = rows.mapInArrow(_judge, f"id {kind}, part string, fails int, digest binary")
    marks = labels.groupBy(F.col(key).alias("id")).agg(*(F.max(F.coalesce(F.col(name) == 1, F.lit(False))).alias(mark) for name, mark in (("quality", "good"), ("toxic", "toxic"))))
    known = judged.join(marks, "id", "left").select("id", "part", "fails", "digest", *(F.coalesce(mark, F.lit(False)).alias(mark) for mark in ("good", "toxic")))
    # Copies are brought together before a text's rows meet, so a text that fills a third of the table is a few rows by then.
    alike = ["digest", "part", "fails", "good", "toxic"]
    same = known.groupBy("id", *alike).agg(F.count("*").alias("n")).groupBy(*alike).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("keyless"), F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("first"))
    smallest = F.min("first.id").over(Window.partitionBy("digest"))
    unique = F.col("keyless") + F.when(F.col("first.id") == smallest, F.col("first.n")).otherwise(0)
    cells = same.select("part", "fails", "good", "toxic", "n", unique.alias("unique")).select(
        "part", "good", "toxic", F.explode(F.array(F.struct("fails", F.col("unique").alias("n")), F.struct((F.col("fails") + 16).alias("fails"), (F.col("n") - F.col("unique")).alias("n")))).alias("cell"))
    return cells.groupBy("part", "cell.fails", "good", "toxic").agg(F.sum("cell.n").alias("n"))


def contractions(counts: DataFrame) -> DataFrame:
    """The audit's rows from ``(part, fails, good, toxic, n)``."""
    numbers = ", ".join(f"{name} bigint" for name in _COUNTS)
    return counts.groupBy("part").applyInPandas(_contract, f"part string, filter_order string, step int, {numbers}")


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first four filters of each text as bits, and 128 bits of SHA-256 of the text."""
    for batch in batches:
        fails, digests = [], []
        for text in batch.column(2):
            chars = text.as_py() or ""
            raw = chars.encode()
            words = raw.split()  # bytes are split at the six ASCII white-space characters only
            tests = (len(words) < LEAST_WORDS, 100 * len(set(words)) < LEAST_DISTINCT * len(words),
                     100 * (len(raw) - len(raw.translate(None, _CAPITALS))) > MOST_CAPITALS * len(chars), MARKUP.search(raw) is not None)
            fails.append(sum(failed << k for k, failed in enumerate(tests)))
            digests.append(hashlib.sha256(raw).digest()[:16])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(fails, pa.int32()), pa.array(digests, pa.binary())], ["id", "part", "fails", "digest"])


def _contract(cells: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part."""
    tensors = np.zeros((3, 32), np.int64)  # all documents, good ones, toxic ones
    for row, wanted in enumerate((np.ones(len(cells), bool), cells["good"], cells["toxic"])):
        np.add.at(tensors[row], cells["fails"][wanted], cells["n"][wanted])
    tensors = tensors.reshape(3, 2, 2, 2, 2, 2).transpose(0, 5, 4, 3, 2, 1)  # the lowest bit varies fastest

    orders = [(order, step) for order in permutations(range(5)) for step in range(5)]
    removed = _pick(tensors, [[_PASS if f in order[:step] else _FAIL if f == order[step] else _ALL for f in range(5)] for order, step in orders])
    kept = _pick(tensors, [[_PASS if f in order[: step + 1] else _ALL for f in range(5)] for order, step in orders])[0]
    failing = _pick(tensors, [[_FAIL if f == k else _ALL for f in range(5)] for k in range(5)])[0]
    alone = _pick(tensors, [[_FAIL if f == k else _PASS for f in range(5)] for k in range(5)])[0]

    here = np.array([order[step] for order, step in orders])
    over_orders = np.zeros(5, np.int64)
    np.add.at(over_orders, here, removed[0])
    columns = [kept, removed[0], failing[here] - removed[0], alone[here], removed[1], removed[2], over_orders[here]]
    names = ["".join(FILTERS[f] for f in order) for order, _ in orders]
    return pd.DataFrame({"part": cells["part"].iloc[0], "filter_order": names, "step": np.array([step + 1 for _, step in orders], np.int32), **dict(zip(_COUNTS, columns, strict=True))})


def _pick(tensors: np.ndarray, choices: list) -> np.ndarray:
    """The sums of each tensor that every choice of places along the five axes leaves."""
    return np.einsum("xabcde,sa,sb,sc,sd,se->xs", tensors, *np.array(choices).transpose(1, 0, 2), optimize=True)
