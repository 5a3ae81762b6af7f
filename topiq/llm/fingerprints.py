"""Compact fingerprints of whole texts: one-permutation MinHash of word shingles.

Every shingle is hashed once. The high bits of the hash choose a bin, and each
bin keeps its smallest hash. An empty bin takes over the value of another one;
which it asks, and in what order, is random but the same for all texts. Of
each bin four bits are stored. Different values agree in them once in sixteen
times, which ``likeness`` takes off again.
"""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import pyarrow as pa

from topiq.llm.words import mix, shingles

BINS = 512
BITS = 4
_SLICE = 1 << 17
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


@cache
def _donors() -> tuple[np.ndarray, np.ndarray]:
    """The order in which each bin asks others for a value, and the place of each bin in that order."""
    draws = mix(np.arange(BINS * BINS, dtype=np.uint64) + np.uint64(1)).reshape(BINS, BINS)
    order = np.argsort(draws, axis=1)
    return order, np.argsort(order, axis=1).astype(np.int16)


def bin_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The stored bits of every text's bins, one row per text, and whether the text has any words."""
    found, first = shingles(texts)
    made = np.zeros((len(texts), BINS), np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(first, first[begin] + _SLICE, side="right")) - 1)
        least = np.full((end - begin) * BINS, _EMPTY)
        row = np.repeat(np.arange(end - begin), np.diff(first[begin : end + 1]))
        hashes = found[first[begin] : first[end]]
        np.minimum.at(least, row * BINS + (hashes >> np.uint64(64 - 9)).astype(np.int64), hashes)
        # The bin's number takes part, so a value that fills many bins agrees by chance in each anew.
        bits = mix(_densified(least.reshape(-1, BINS)) + np.arange(BINS, dtype=np.uint64))
        made[begin:end] = (bits & np.uint64((1 << BITS) - 1)).astype(np.uint8)
        begin = end
    return made, np.diff(first) > 0


def _densified(least: np.ndarray) -> np.ndarray:
    """Fill the empty bins of every row that has a filled one."""
    order, place = _donors()
    filled = least != _EMPTY
    made = least.copy()
    count = filled.sum(axis=1)
    for k in np.flatnonzero((count > 0) & (count < BINS // 16)).tolist():  # few donors: find each bin's first
        donors = np.flatnonzero(filled[k])
        made[k] = np.where(filled[k], least[k], least[k, donors[np.argmin(place[:, donors], axis=1)]])
    row, column = np.nonzero(~filled & (count >= BINS // 16)[:, None])
    for turn in range(BINS):
        if not len(row):
            break
        donor = order[column, turn]
        has = filled[row, donor]
        made[row[has], column[has]] = least[row[has], donor[has]]
        row, column = row[~has], column[~has]
    return made


def packed(values: np.ndarray, worded: np.ndarray) -> list[str]:
    """Fingerprints as text, two bins a byte in base64; empty for a text without words."""
    pairs = (values[:, ::2] << BITS) | values[:, 1::2]
    return [base64.b64encode(p.tobytes()).decode() if w else "" for p, w in zip(pairs, worded.tolist(), strict=True)]


def likeness(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated Jaccard similarity of the texts behind two results of ``bin_values``, row by row.

    Two texts without words are alike (1), a text with and one without aren't (0).
    """
    chance = 2.0**-BITS
    same = np.clip(((left[0] == right[0]).mean(axis=1) - chance) / (1 - chance), 0, 1)
    return np.where(left[1] & right[1], same, (left[1] == right[1]).astype(float))
