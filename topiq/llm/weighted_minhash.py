"""BagMinHash: signatures of multisets whose agreement estimates weighted Jaccard similarity.

Each element of a multiset, seen with weight ``w``, throws points in time. Its
weight range [0, w) is cut at 1, 2, 4, 8, ...; every level is a Poisson
process of its own, twice as fast as the one below it, and a point beyond
``w`` inside the last level doesn't count. A point falls into one register
of the signature, which keeps its earliest time. Times depend on element and
level alone, so two multisets agree in a register exactly if the earliest
point of both lies in the weight that they share: with a probability equal to
the sum of the smaller weights over the sum of the larger ones.

Only points up to a horizon are drawn, about ``m * (ln m + 2)`` for a
signature of ``m`` registers however long the text is; where a register
stays empty, the horizon is doubled.
"""

from __future__ import annotations

import numpy as np

from topiq.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LEVEL = np.uint64(0xC2B2AE3D27D4EB4F)


def signatures(elements: np.ndarray, weights: np.ndarray, bag: np.ndarray, bags: int, size: int) -> np.ndarray:
    """One row of ``size`` times per multiset; a multiset without elements has infinite times.

    ``elements`` are 64-bit hashes, ``weights`` whole numbers from 1, ``bag``
    the number of the multiset, ascending, that each element belongs to.
    """
    made = np.full((bags, size), np.inf)
    total = np.bincount(bag, weights, bags)
    horizon = np.where(total > 0, size * (np.log(size) + 2) / np.maximum(total, 1), 0)
    seed, low, wide, weight, owner = _levels(elements, weights, bag)
    while len(seed):
        _throw(made.reshape(-1), size, seed, low, wide, weight, owner, horizon[owner])
        open_bags = np.isinf(made).any(axis=1) & (total > 0)
        horizon[open_bags] *= 2
        again = open_bags[owner]
        seed, low, wide, weight, owner = (x[again] for x in (seed, low, wide, weight, owner))
    return made


def _levels(elements, weights, bag):
    """A process for every element and level: its seed, where its weight range starts, and how wide it is."""
    parts, low, wide = [], 0, 1  # the ranges are [0, 1), [1, 2), [2, 4), [4, 8), ...
    left = np.arange(len(elements))
    while len(left):
        seed = mix(elements[left] + np.uint64(int(_LEVEL) * (low + 1) % 2**64))
        parts.append((seed, np.full(len(left), low), np.full(len(left), wide), weights[left], bag[left]))
        low, wide = low + wide, max(1, low + wide)
        left = left[weights[left] > low]
    return [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.uint64)] * 5


def _throw(registers, size, seed, low, wide, weight, owner, horizon) -> None:
    """Draw every process's points up to its horizon, and keep the earliest time in each register."""
    time, drawn = np.zeros(len(seed)), np.zeros(len(seed), np.uint64)
    while len(seed):
        due = np.clip((horizon - time) * wide, 1, 64).astype(np.int64)
        chunk = 1 << np.ceil(np.log2(due)).astype(np.int64)
        for n in np.unique(chunk):
            at = np.flatnonzero(chunk == n)
            draws = mix(seed[at, None] + (drawn[at, None] + np.arange(1, n + 1, dtype=np.uint64)) * _STEP)
            gaps = -np.log(((draws >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / wide[at, None]
            gaps[:, 0] += time[at]
            times = np.cumsum(gaps, axis=1)
            time[at], drawn[at] = times[:, -1], drawn[at] + np.uint64(n)
            row, k = np.nonzero(times <= horizon[at, None])
            place = mix(draws[row, k] + _LEVEL)
            which = at[row]
            inside = low[which] + ((place >> np.uint64(32)) % wide[which].astype(np.uint64)).astype(np.int64) < weight[which]
            register = owner[which] * size + ((place & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
            np.minimum.at(registers, register[inside], times[row, k][inside])
        more = time <= horizon
        seed, low, wide, weight, owner, horizon, time, drawn = (x[more] for x in (seed, low, wide, weight, owner, horizon, time, drawn))
