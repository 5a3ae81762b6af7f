"""The documents that match each item of a query set best, by the terms they share.

1. Every whole text is read once. What stays of it is its number of terms and
   how often it has each term of the query set.
2. From these come the counts over all documents that weigh a term.
3. For every item, some thousand documents at a time are grouped by their
   presence mask: one bit per term of the item, set by bitmap operations. No
   document of a mask can score more than its terms do where each does best.
   Masks are evaluated from the highest such bound down, until the bound is
   below the last place that is still to be had.
4. Best documents of all tasks are ranked together.

Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiq.llm.words import text_bytes, word_hashes
from topiq.llm.work import saved

TOP = 50
#: Per cent of a document's length that counts against it.
LENGTH_PERCENT = 50
#: Terms of items that are searched for together; their tables reach every executor. More are searched for in turns.
BLOCK_TERMS = 1 << 20

_SLICE = 16 << 20
#: Parts in which an item's candidates are ranked before all of them meet.
_PARTS = 256


@dataclass(frozen=True)
class Queries:
    """Items as numbers of terms: those of item ``k`` are ``terms[first[k]:first[k + 1]]``."""

    names: pa.Array
    terms: np.ndarray
    first: np.ndarray
    weights: np.ndarray  #: of each term
    documents: int  #: with at least one term
    length: int  #: terms of all documents


def best_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", top: int = TOP) -> DataFrame:
    """``(<item_key>, rank, <key>, score)``: the ``top`` documents of each item with a score above 0, best first.

    Equal scores go by ascending key, a null key first. Rows of ``items`` that
    share a key, null included, are one item with the terms of all. An item
    without terms has no documents, a null text has no terms. Repeated documents
    are ranked one by one. Other columns aren't read.
    """
    kind, item_kind = docs.schema[key].dataType.simpleString(), items.schema[item_key].dataType.simpleString()
    wanted = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).mapInArrow(_item_terms, f"item {item_kind}, term bigint")
    wanted = saved(wanted.distinct(), "item-terms")
    turns = max(1, -(-wanted.count() // BLOCK_TERMS))
    found = None
    for turn in range(turns):
        part = wanted.where(F.pmod(F.xxhash64("item"), F.lit(turns)) == turn).orderBy("item", "term").toArrow()
        candidates = _search(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), part, kind, item_kind, top)
        found = candidates if found is None else found.union(candidates)
    part = F.pmod(F.xxhash64("id"), F.lit(_PARTS))
    for group in (["item", part], ["item"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "id"))
        found = found.withColumn("rank", place).where(F.col("rank") <= top)
    return found.select(F.col("item").alias(item_key), "rank", F.col("id").alias(key), "score")


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, first = word_hashes(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), np.diff(first)))), pa.array(terms.view(np.int64))], ["item", "term"])


def _search(docs: DataFrame, wanted: pa.Table, kind: str, item_kind: str, top: int) -> DataFrame:
    """``(item, id, score)``: all documents that may be among the best of the items ``wanted (item, term)``, and some more."""
    spark = docs.sparkSession
    hashes = wanted["term"].to_numpy()
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    postings = saved(docs.mapInArrow(_counter(spark.sparkContext.broadcast(vocabulary)), f"id {kind}, length bigint, terms array<int>, times array<bigint>"), "postings")
    documents, length = postings.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    counted = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders[counted["term"].to_numpy()] = counted["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

    names = wanted["item"].combine_chunks()
    same = pc.equal(names[1:], names[:-1]).fill_null(False).to_numpy(zero_copy_only=False) | (names[1:].is_null().to_numpy(zero_copy_only=False) & names[:-1].is_null().to_numpy(zero_copy_only=False))
    first = np.flatnonzero(np.concatenate([[True], ~same])[: len(names)])
    queries = Queries(names.take(pa.array(first)), terms, np.append(first, len(names)), weights, documents, length)
    return postings.where(F.size("terms") > 0).mapInArrow(_finder(spark.sparkContext.broadcast(queries), top), f"item {item_kind}, id {kind}, score bigint")


def _counter(vocabulary):
    """Counts terms of a broadcast, ascending vocabulary in texts; texts without any term are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = vocabulary.value
        for batch in batches:
            _, starts = text_bytes(batch.column(1))
            begin = 0
            while begin < len(batch):
                end = max(begin + 1, int(np.searchsorted(starts, starts[begin] + _SLICE, side="right")) - 1)
                words, first = word_hashes(batch.column(1)[begin:end])
                length = np.diff(first)
                words = words.view(np.int64)
                term = np.minimum(np.searchsorted(wanted, words), max(len(wanted) - 1, 0))
                known = wanted[term] == words if len(wanted) else np.zeros(len(words), bool)
                entries, times = np.unique((np.repeat(np.arange(len(length)), length)[known] << 32) + term[known], return_counts=True)
                ends = np.searchsorted(entries, np.arange(len(length) + 1) << 32).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in ((entries & 0xFFFFFFFF).astype(np.int32), times.astype(np.int64))]
                made = pa.RecordBatch.from_arrays([batch.column(0)[begin:end], pa.array(length), *lists], ["id", "length", "terms", "times"])
                yield made.filter(pa.array(length > 0))
                begin = end

    return run


def _finder(shared, top: int):
    """Picks the best documents of each broadcast item among those of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        reached = np.zeros((len(queries.names), top), np.int64)  # the best scores so far, ascending
        for batch in batches:
            items, rows, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            block = Block(batch, queries)
            for item in range(len(queries.names)):
                row, score = block.best(queries.terms[queries.first[item] : queries.first[item + 1]], int(reached[item, 0]), top)
                if len(row):
                    reached[item] = np.sort(np.concatenate([reached[item], score]))[-top:]
                    items.append(np.full(len(row), item))
                    rows.append(row)
                    scores.append(score)
            items, rows, scores = (np.concatenate(x) for x in (items, rows, scores))
            yield pa.RecordBatch.from_arrays([queries.names.take(pa.array(items)), batch.column(0).take(pa.array(rows)), pa.array(scores)], ["item", "id", "score"])

    return run


class Block:
    """Some documents with what each of their terms adds to a score."""

    def __init__(self, batch: pa.RecordBatch, queries: Queries):
        length, lists, times = batch.column(1).to_numpy(), batch.column(2), batch.column(3)
        self.first = lists.offsets.to_numpy().astype(np.int64)
        self.first -= self.first[0]
        self.term, times = lists.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy()
        row = np.repeat(np.arange(len(batch)), np.diff(self.first))
        measure = 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * queries.documents // queries.length
        self.adds = queries.weights[self.term] * (1_000_000_000 * times // (1000 * times + 20 * measure[row]))
        order = np.argsort(self.term, kind="stable")
        self.holder = row[order]  # documents by term
        self.terms, self.begin = np.unique(self.term[order], return_index=True)
        self.most = np.maximum.reduceat(self.adds[order], self.begin) if len(order) else self.adds
        self.begin = np.append(self.begin, len(order))
        self.asked = np.zeros(len(queries.weights), bool)
        self.place = np.argsort(pc.sort_indices(batch.column(0), null_placement="at_start").to_numpy())

    def best(self, terms: np.ndarray, floor: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` best documents with a score above 0 and of ``floor`` at least, and their scores."""
        present = np.flatnonzero(np.isin(self.terms, terms, assume_unique=True))
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if self.most[present].sum() < max(floor, 1):
            return rows, scores
        documents, masks, bound = self._masks(present)
        self.asked[terms] = True
        begin, floor = 0, max(floor, 1)
        while begin < len(bound) and bound[begin] >= floor:
            size = np.cumsum([len(documents[k]) for k in masks[begin : begin + top]])
            end = min(begin + 1 + int(np.searchsorted(size, top)), begin + int(np.searchsorted(-bound[begin:], -floor, side="right")))
            row = np.concatenate([documents[k] for k in masks[begin:end]])
            rows, scores = np.concatenate([rows, row]), np.concatenate([scores, self._score(row)])
            kept = np.flatnonzero(scores >= floor)
            kept = kept[np.lexsort((self.place[rows[kept]], -scores[kept]))][:top]
            rows, scores = rows[kept], scores[kept]
            if len(rows) == top:
                floor = int(scores[-1])
            begin = end
        self.asked[terms] = False
        return rows, scores

    def _masks(self, present: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Documents by presence mask; the masks from the highest bound down, and these bounds."""
        size = self.begin[present + 1] - self.begin[present]
        bits = np.zeros((-(-len(present) // 64) * 64, len(self.place)), bool)
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        bits[np.repeat(np.arange(len(present)), size), self.holder[np.repeat(self.begin[present], size) + within]] = True
        words = np.packbits(bits, axis=0).T.copy().view(np.uint64)  # 64 terms a number
        mask = np.unique(words[:, 0], return_inverse=True)[1]
        for k in range(1, words.shape[1]):
            mask = np.unique(mask * len(mask) + np.unique(words[:, k], return_inverse=True)[1], return_inverse=True)[1]
        order = np.argsort(mask, kind="stable")
        begins = np.flatnonzero(np.diff(mask[order], prepend=-1))
        bound = self.most[present] @ bits[: len(present), order[begins]]
        return np.split(order, begins[1:]), np.argsort(-bound, kind="stable"), np.sort(bound)[::-1]

    def _score(self, rows: np.ndarray) -> np.ndarray:
        size = self.first[rows + 1] - self.first[rows]
        at = np.repeat(self.first[rows] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.add.reduceat(np.where(self.asked[self.term[at]], self.adds[at], 0), np.cumsum(size) - size)
