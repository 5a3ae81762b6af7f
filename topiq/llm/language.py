"""Language identification with a small convolutional network over bytes.

Bytes are embedded, filters of several widths slide over them, each filter
keeps its strongest response in a window, and a softmax turns these responses
into languages. The network is trained in numpy on windows of labelled texts.
A text is cut into windows of fixed length, all of which are classified, and
their probabilities are averaged by length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiq.llm.samples import sample_by_label
from topiq.llm.words import text_bytes

WINDOW_BYTES = 256
WIDTHS, FILTERS, EMBEDDING = (2, 3, 4), 8, 8
#: Labelled documents of each language that a network is trained on.
TRAIN_DOCS = 500
UNDETERMINED = "und"
_SPAN = max(WIDTHS)
_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
#: Windows classified at once: their responses stay in the processor's cache.
_BATCH = 32
_TRAIN_BATCH = 64


@dataclass
class LanguageModel:
    """A trained network: ``kernel`` holds the filters of all widths, padded to the widest."""

    languages: list[str]
    embedding: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @cached_property
    def pairs(self) -> list[np.ndarray]:
        """What each pair of bytes adds to every filter, for each two places of a stretch."""
        parts = [self.embedding @ self.kernel[k * EMBEDDING : (k + 1) * EMBEDDING] for k in range(_SPAN)]
        return [(parts[k][:, None] + parts[k + 1][None]).reshape(1 << 16, -1) for k in range(0, _SPAN, 2)]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Of every language, for each window of bytes."""
        made = np.zeros((len(windows), len(self.languages)), np.float32)
        places = windows.shape[1] - _SPAN + 1
        for k in range(0, len(windows), _BATCH):
            part = windows[k : k + _BATCH].astype(np.int64)
            pair = (part[:, :-1] << 8) | part[:, 1:]
            responses = sum(np.take(table, pair[:, 2 * n : 2 * n + places], axis=0) for n, table in enumerate(self.pairs))
            made[k : k + _BATCH] = _softmax(np.maximum(responses.max(axis=1) + self.bias, 0) @ self.weights + self.offset)
        return made

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strongest response of each filter in each window, where it was, and the stretches looked at."""
        embedded = self.embedding[windows]
        places = windows.shape[1] - _SPAN + 1
        seen = np.concatenate([embedded[:, k : k + places] for k in range(_SPAN)], axis=2)
        responses = (seen.reshape(-1, _SPAN * EMBEDDING) @ self.kernel).reshape(len(windows), places, -1)
        return np.maximum(responses.max(axis=1) + self.bias, 0), responses, seen


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, the text of each window, and its bytes; the last one of a text is filled up with zeros."""
    raw, starts = text_bytes(texts)
    size = np.diff(starts)
    count = -(-size // WINDOW_BYTES)
    owner = np.repeat(np.arange(len(texts)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    length = np.minimum(size[owner] - number * WINDOW_BYTES, WINDOW_BYTES)
    at = (starts[owner] + number * WINDOW_BYTES)[:, None] + np.arange(WINDOW_BYTES)
    padded = np.concatenate([raw, np.zeros(WINDOW_BYTES, np.uint8)])
    return np.where(np.arange(WINDOW_BYTES) < length[:, None], padded[at], 0).astype(np.uint8), owner, length


def train_language_model(texts: Sequence[str], languages: Sequence[str], epochs: int = 8, seed: int = 5, most_windows: int = 4) -> LanguageModel:
    """Fit a network with Adam on the cross-entropy, on ``most_windows`` windows of each text, drawn from all of it."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    windows, owner, length = cut_windows(pa.array(texts, pa.string()))
    order = rng.permutation(len(owner))
    rank = np.zeros(len(owner), int)
    seen: dict[int, int] = {}
    for k in order.tolist():
        rank[k] = seen[owner[k]] = seen.get(owner[k], 0) + 1
    chosen = np.flatnonzero(rank <= most_windows)
    windows, truth = windows[chosen], np.array([names.index(x) for x in languages], int)[owner[chosen]]
    weight = (len(truth) / np.maximum(np.bincount(truth, minlength=len(names)), 1) / len(names)).astype(np.float32)
    kernel = rng.normal(0, 0.2, (_SPAN * EMBEDDING, FILTERS * len(WIDTHS))).astype(np.float32)
    open_part = np.zeros_like(kernel)
    for k, width in enumerate(WIDTHS):
        open_part[: width * EMBEDDING, k * FILTERS : (k + 1) * FILTERS] = 1
    model = LanguageModel(names, rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32), kernel * open_part, np.zeros(kernel.shape[1], np.float32),
                          rng.normal(0, 0.2, (kernel.shape[1], len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    parts = ("embedding", "kernel", "bias", "weights", "offset")
    moments = {p: (np.zeros_like(getattr(model, p)), np.zeros_like(getattr(model, p))) for p in parts}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(truth))
        for begin in range(0, len(order), _TRAIN_BATCH):
            rows = order[begin : begin + _TRAIN_BATCH]
            gradients = _gradients(model, windows[rows], truth[rows], weight)
            gradients["kernel"] *= open_part
            step += 1
            for p, g in gradients.items():
                first, second = moments[p]
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                getattr(model, p)[...] -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return model


def _gradients(model: LanguageModel, windows: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    n, rows = len(windows), np.arange(len(windows))
    hidden, responses, seen = model._responses(windows)
    error = _softmax(hidden @ model.weights + model.offset)
    error[rows, truth] -= 1
    error *= weight[truth][:, None] / n
    back = (error @ model.weights.T) * (hidden > 0)
    place = responses.argmax(axis=1)
    strongest = seen[rows[:, None], place]  # window, filter, stretch
    to_embedding = np.zeros_like(model.embedding)
    through = (back[:, :, None] * model.kernel.T[None]).reshape(n, -1, _SPAN, EMBEDDING)
    np.add.at(to_embedding, windows[rows[:, None, None], place[:, :, None] + np.arange(_SPAN)], through)
    return {"embedding": to_embedding, "kernel": np.einsum("nf,nfs->sf", back, strongest), "bias": back.sum(axis=0),
            "weights": hidden.T @ error, "offset": error.sum(axis=0)}


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", most: int = TRAIN_DOCS) -> LanguageModel | None:
    """A network trained on about ``most`` documents of every labelled language; None without labelled texts."""
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(language).alias("language")).where("text <> ''")
    rows = sorted(sample_by_label(rows, "language", "id", most).collect(), key=lambda r: (str(r[0]), r[1], r[2]))
    return train_language_model([r[1] for r in rows], [r[2] for r in rows]) if rows else None


def identify_languages(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(<key>, lang_pred, score)``, one row per row of ``docs``.

    ``score`` is the mean probability of the predicted language over the whole
    text. A null text, one without any letter, or no model gives ``und`` and 0.
    Only the text is read.
    """
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named, score = predict(shared.value, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(named, pa.string()), pa.array(score, pa.float64())], ["id", "lang_pred", "score"])

    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", key)


def predict(model: LanguageModel | None, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The language of every text, and its mean probability."""
    if model is None:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    total = np.zeros((len(texts), len(model.languages)))
    letters = np.zeros(len(texts), bool)
    for begin, end in _pieces(texts):
        windows, owner, length = cut_windows(texts[begin:end])
        np.add.at(total, owner + begin, model.probabilities(windows) * length[:, None])
        letters[begin + owner[_ASCII_LETTER[windows].any(axis=1)]] = True
    for k in np.flatnonzero(~letters).tolist():
        letters[k] = any(map(str.isalpha, texts[k].as_py() or ""))
    share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
    best = share.argmax(axis=1)
    named = [model.languages[b] if has else UNDETERMINED for b, has in zip(best.tolist(), letters.tolist(), strict=True)]
    return named, np.where(letters, np.clip(share.max(axis=1), 0, 1), 0.0)


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about a megabyte together."""
    starts = text_bytes(texts)[1]
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(starts, starts[begin] + (1 << 20), side="right")) - 1)
        yield begin, end
        begin = end
