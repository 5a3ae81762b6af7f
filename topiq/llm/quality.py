"""Document quality on an ordered scale: cumulative-link regression on hashed text.

A rated document has a grade from 0 upward. All grades share one weight per
text feature, and ordered thresholds cut the resulting score into grades, so
the chance of reaching grade ``k`` is ``sigmoid(score - threshold[k])``.
Features are hashed: which words and beginnings of words occur, how often pairs
of neighbouring character kinds occur, and how often a word follows itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiq.llm.samples import sample_by_label
from topiq.llm.words import WORD_BYTES, mix, text_bytes, word_hashes

#: Cells that words and their beginnings are hashed to. Pairs of character kinds have cells of their own after them.
WORD_CELLS = 1 << 20
#: Rated documents of each grade that a model is fitted on.
TRAIN_DOCS = 3_000
#: Bytes of a word's beginning, which inflected forms share.
_BEGINNINGS = (4, 5)
#: A word counts if the top grade has it more or less often than the others do, by this likelihood ratio (G).
_LEAST_EVIDENCE = 14.0
#: Letters by case, digits, white space and characters beyond ASCII are kinds; any other character is a kind of its own.
_KINDS = np.array([1 if chr(b).islower() and b < 128 else 2 if chr(b).isupper() and b < 128 else 3 if chr(b).isdigit() and b < 128 else 4 if b <= 32 else 5 if b >= 128
                   else 6 + b % 58 for b in range(256)], np.uint16)
_KIND_CELLS = 64 * 64
_CELLS = WORD_CELLS + _KIND_CELLS + 1
#: Strength of frequencies (0 to 1) beside words (there or not).
_FREQUENCY_SCALE = 8.0
_SLICE_BYTES = 1 << 20


@dataclass
class QualityModel:
    """Weights by cell, and the threshold of every grade above 0."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """The chance of reaching each grade above 0, one row per text."""
        score = np.concatenate([self._scores(texts[begin:end]) for begin, end in _pieces(texts)]) if len(texts) else np.zeros(0)
        return _sigmoid(score[:, None] - self.thresholds)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        """What ``_features`` times the weights gives, without building features that have no weight."""
        hashes, owner, repeats, kinds, starts = _read(texts)
        cells = (hashes >> np.uint64(44)).astype(np.int64)
        telling = np.flatnonzero(self.weights[cells])
        there = np.unique(owner[telling] * WORD_CELLS + cells[telling])
        score = np.bincount(there // WORD_CELLS, self.weights[there % WORD_CELLS], len(texts))
        by_pair = np.concatenate([[0], np.cumsum(self.weights[WORD_CELLS:][_pairs(kinds)], dtype=np.float64)])
        ends = np.maximum(starts[1:] - 1, starts[:-1])
        last = len(by_pair) - 1
        frequency = (by_pair[np.minimum(ends, last)] - by_pair[np.minimum(starts[:-1], last)]) / np.maximum(ends - starts[:-1], 1)
        return score + _FREQUENCY_SCALE * (frequency + self.weights[-1] * repeats)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``_SLICE_BYTES`` together."""
    starts = text_bytes(texts)[1]
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(starts, starts[begin] + _SLICE_BYTES, side="right")) - 1)
        yield begin, end
        begin = end


def _read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and beginnings, the text of each, every text's share of repeated words, all bytes' kinds, and where texts begin."""
    words, first = word_hashes(texts)
    of_word = np.repeat(np.arange(len(texts)), np.diff(first))
    again = np.flatnonzero(words[1:] == words[:-1])
    again = again[of_word[again + 1] == of_word[again]]
    repeats = np.bincount(of_word[again], minlength=len(texts)) / np.maximum(np.diff(first), 1)
    raw, starts = text_bytes(texts)
    begun, of_begun = _beginnings(raw, starts)
    return np.concatenate([words, begun]), np.concatenate([of_word, of_begun]), repeats, _KINDS[raw], starts


def _pairs(kinds: np.ndarray) -> np.ndarray:
    """A number for each two neighbouring kinds."""
    return (kinds[:-1] << np.uint16(6)) | kinds[1:]


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell, value and text of every feature."""
    n = len(texts)
    hashes, owner, repeats, kinds, starts = _read(texts)
    there = np.unique(owner * WORD_CELLS + (hashes >> np.uint64(44)).astype(np.int64))
    of_byte = np.repeat(np.arange(n), np.diff(starts))
    pairs = np.bincount((of_byte[:-1] * _KIND_CELLS + _pairs(kinds))[of_byte[1:] == of_byte[:-1]], minlength=n * _KIND_CELLS)
    used = np.flatnonzero(pairs)
    frequency = pairs[used] / np.maximum(np.diff(starts) - 1, 1)[used // _KIND_CELLS]
    cells = np.concatenate([there % WORD_CELLS, WORD_CELLS + used % _KIND_CELLS, np.full(n, _CELLS - 1)])
    values = np.concatenate([np.ones(len(there)), _FREQUENCY_SCALE * frequency, _FREQUENCY_SCALE * repeats])
    return cells, values, np.concatenate([there // WORD_CELLS, used // _KIND_CELLS, np.arange(n)])


def _beginnings(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first bytes of words that are longer, and the text of each."""
    letters = np.frombuffer(raw.tobytes().translate(WORD_BYTES) + b" " * 8, np.uint8)
    inside = letters != ord(" ")
    opens = inside[:-8].copy()
    opens[1:] &= ~inside[:-9]
    at = np.flatnonzero(opens)
    whole = np.ndarray((len(raw) + 1,), "<u8", letters, strides=(1,))[at]
    made, owner = [], []
    for size in _BEGINNINGS:
        longer = np.all([inside[at + k] for k in range(1, size + 1)], axis=0)
        made.append(mix((whole[longer] & np.uint64((1 << 8 * size) - 1)) * np.uint64(3) + np.uint64(size)))
        owner.append(np.searchsorted(starts, at[longer], side="right") - 1)
    return np.concatenate(made), np.concatenate(owner)


def train_quality_model(texts: Sequence[str], grades: Sequence[int], steps: int = 300, penalty: float = 3e-4) -> QualityModel:
    """Fit weights and thresholds by maximum likelihood with Adam; grades run from 0 to the largest given."""
    rows = pa.array(texts, pa.string())
    parts = [(cells, values, owner + begin) for begin, end in _pieces(rows) for cells, values, owner in [_features(rows[begin:end])]]
    cells, values, owner = (np.concatenate(x) for x in zip(*parts, strict=True))
    grade = np.asarray(grades)
    top = int(grade.max())
    telling = _evidence(cells, grade[owner] == top, np.count_nonzero(grade == top), len(grade)) >= _LEAST_EVIDENCE
    telling[WORD_CELLS:] = True
    keep = telling[cells]
    used, cells = np.unique(cells[keep], return_inverse=True)
    values, owner = values[keep], owner[keep]
    # Thresholds are a first one and positive steps, which keeps them in order.
    state = np.concatenate([np.zeros(len(used)), [-1.0], np.zeros(max(top - 1, 0))])
    first, second = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weights, cut = state[: len(used)], _thresholds(state[len(used) :])
        score = np.bincount(owner, weights[cells] * values, len(grade))
        error, of_cut = _grade_gradient(score, cut, grade, top)
        to_weights = np.bincount(cells, error[owner] * values, len(used)) / len(grade) + penalty * weights
        to_first = of_cut.sum() / len(grade)
        to_steps = [of_cut[k:].sum() / len(grade) * np.exp(state[len(used) + k]) for k in range(1, top)]
        gradient = np.concatenate([to_weights, [to_first], to_steps])
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        state -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    made = np.zeros(_CELLS, np.float32)
    made[used] = state[: len(used)]
    return QualityModel(made, _thresholds(state[len(used) :]) if top else np.zeros(0))


def _evidence(cells: np.ndarray, is_top: np.ndarray, tops: int, rows: int) -> np.ndarray:
    """How much more likely each cell's documents are if their share differs between the top grade and the rest."""
    have = np.bincount(cells, minlength=_CELLS)
    have_top = np.bincount(cells[is_top], minlength=_CELLS)
    made = np.zeros(_CELLS)
    for seen, share in ((have_top, tops / rows), (have - have_top, 1 - tops / rows)):
        for part, whole in ((seen, have), (rows * share - seen, rows - have)):
            expected = np.maximum(whole * share, 1e-9)
            made += 2 * part * np.log(np.maximum(part, 1e-9) / expected)
    return made


def _thresholds(free: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))


def _grade_gradient(score: np.ndarray, cut: np.ndarray, grade: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Derivative of the negative log-likelihood by each score, and by each threshold."""
    tails = np.concatenate([np.ones((len(score), 1)), _sigmoid(score[:, None] - cut), np.zeros((len(score), 1))], axis=1)
    slope = tails * (1 - tails)
    rows = np.arange(len(score))
    chance = np.maximum(tails[rows, grade] - tails[rows, grade + 1], 1e-12)
    upper, lower = slope[rows, grade] / chance, slope[rows, grade + 1] / chance
    by_cut = np.bincount(grade, upper, top + 2) - np.bincount(grade + 1, lower, top + 2)
    return -(upper - lower), by_cut[1 : top + 1]


def fit_quality(docs: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text", grade: str = "grade", most: int = TRAIN_DOCS) -> QualityModel | None:
    """A model fitted on about ``most`` rated documents of every grade; None if no document is rated.

    ``ratings`` has ``key`` and ``grade``, a whole number from 0; ratings with
    nulls don't count.
    """
    rated = ratings.select(F.col(key).alias("id"), F.col(grade).alias("grade")).where("id is not null and grade is not null").distinct()
    chosen = sample_by_label(rated, "grade", "id", most)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("text is not null").join(F.broadcast(chosen), "id").select("id", "text", "grade").collect()
    rows = sorted(rows)
    return train_quality_model([r[1] for r in rows], [r[2] for r in rows]) if rows else None


def grade_documents(docs: DataFrame, model: QualityModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(<key>, expected_grade, top_chance)``, one row per row of ``docs``.

    ``top_chance`` is the chance of the highest grade. Both are 0 for a text
    that is null or has no characters but white space, and null without a
    model. Only the text is read.
    """
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected = top = pa.nulls(len(batch), pa.float64())
            if shared.value is not None:
                tails = shared.value.tails(batch.column(1))
                blank = np.array([not (x.as_py() or "").strip() for x in batch.column(1)], bool)
                tails[blank] = 0
                expected = pa.array(tails.sum(axis=1))
                top = pa.array(tails[:, -1] if tails.shape[1] else np.where(blank, 0.0, 1.0))
            yield pa.RecordBatch.from_arrays([batch.column(0), expected, top], ["id", "expected_grade", "top_chance"])

    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id {kind}, expected_grade double, top_chance double").withColumnRenamed("id", key)
