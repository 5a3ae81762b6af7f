"""Words of whole texts, and hashes of them, for a column of texts at a time.

A word is a run of ASCII digits, letters (lower-cased) and characters beyond
ASCII. In UTF-8 every byte of a character beyond ASCII is 0x80 or more, so
words can be found bytewise, and numpy works on all texts of an Arrow batch
at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Words of a shingle, where nothing else is asked for.
SHINGLE_WORDS = 5

_SPACE = ord(" ")
#: Lower-cases A-Z and turns ASCII characters that are no part of a word into spaces.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else _SPACE
    for b in range(256)
)
#: Bytes hashed at once; arrays of this many numbers stay in the processor's cache.
_PIECE = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each text begins (one more entry for the end).

    A null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of the first word of each text (one more entry for the end)."""
    raw, starts = text_bytes(texts)
    hashes, at = [], []
    begin = 0
    while begin < len(raw):
        end = _piece_end(raw, starts, begin)
        found, where = _hash_piece(raw[begin:end], starts[np.searchsorted(starts, begin) : np.searchsorted(starts, end)] - begin)
        hashes.append(found)
        at.append(where + begin)
        begin = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(at), starts)


def _piece_end(raw: np.ndarray, starts: np.ndarray, begin: int) -> int:
    """The end of the next piece: a place where no word is cut, about ``_PIECE`` bytes on."""
    end = begin + _PIECE
    while end < len(raw):
        following = raw[end : end + _PIECE].tobytes().translate(WORD_BYTES).find(b" ")
        text_end = int(starts[np.searchsorted(starts, end)])
        word_end = end + following if following >= 0 else end + _PIECE
        if text_end <= word_end or following >= 0:
            return min(text_end, word_end)
        end = word_end
    return len(raw)


def _hash_piece(raw: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the words of a piece: differences of prefix sums of a polynomial."""
    letters = np.frombuffer(raw.tobytes().translate(WORD_BYTES), np.uint8)
    inside = letters != _SPACE
    opens = np.empty(len(raw) + 1, bool)  # a word may start here, whatever comes before
    opens[0] = opens[-1] = True
    opens[1:-1] = ~inside[:-1]
    opens[text_starts] = True
    first = np.flatnonzero(inside & opens[:-1])
    closes = np.empty(len(raw), bool)
    closes[:-1] = ~inside[1:]
    closes[-1:] = True
    closes[text_starts[text_starts > 0] - 1] = True
    last = np.flatnonzero(inside & closes)
    power, inverse = _power_tables(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * power, out=sums[1:])
    return mix((sums[last + 1] - sums[first]) * inverse[first]), first


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, n of each."""
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(max(n, _PIECE), base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if n > 4 * _PIECE:  # one giant word: don't keep its tables
            return tables[0][:n], tables[1][:n]
        _powers = (tables[0], tables[1])
    return _powers[0][:n], _powers[1][:n]


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, whatever text they belong to."""
    made = np.empty(max(0, len(words) - size + 1), np.uint64)
    for begin in range(0, len(made), _PIECE):
        end = min(begin + _PIECE, len(made))
        total = words[begin:end].copy()
        for k in range(1, size):
            total *= _GRAM_BASE
            total += words[begin + k : end + k]
        made[begin:end] = mix(total)
    return made


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the number of the first shingle of each text.

    A text of fewer words, but not none, is one shingle.
    """
    words, starts = word_hashes(texts)
    counts = np.diff(starts)
    first = np.concatenate([[0], np.cumsum(np.where(counts >= size, counts - size + 1, np.minimum(counts, 1)))])
    if not len(words):
        return words, first
    whole = np.zeros(len(words), bool)  # where a run of full length starts
    whole[: max(0, len(words) - size + 1)] = True
    ends = starts[1:][counts > 0]
    for k in range(1, size):
        whole[np.maximum(ends - k, 0)] = False
    made = np.zeros(first[-1], np.uint64)
    short = np.zeros(first[-1], bool)
    short[first[:-1][(counts > 0) & (counts < size)]] = True
    made[~short] = grams(words, size)[whole[: max(0, len(words) - size + 1)]]
    for n in range(1, size):
        at = np.flatnonzero(counts == n)
        total = words[starts[at]]
        for k in range(1, n):
            total = total * _GRAM_BASE + words[starts[at] + k]
        made[first[at]] = mix(total + np.uint64(n))
    return made, first
