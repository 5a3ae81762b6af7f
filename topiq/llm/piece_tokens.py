"""Encode texts with a SentencePiece BPE model, and decode them again, for a column of texts at a time.

A text is cut wherever no piece holds both the character before and the one
behind: mostly into words, each with the spaces before it. Every different word
of a batch is encoded once. All words lie one after another in flat numpy
arrays of symbols, which are single characters at first. In each round every
word finds the adjacent pair that makes its best piece, joins all places where
that pair occurs, from the left, and the arrays close up. Words in which no two
neighbours make a piece are done. What is in no piece is written as bytes.

The model's own rule is to join one pair at a time over the whole text, the
best first and the leftmost of equals. Rounds give the same result, since no
piece reaches from one word into the next; and where joining a pair could make
a better pair than itself possible, only its leftmost place is joined.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from topiq.llm.words import text_bytes

#: How models write a space.
SPACE = "▁"
#: Bytes of text encoded at once.
_SLICE = 4 << 20
_NONE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class PieceTables:
    """A model as flat tables. Characters that occur in pieces without being one are numbered after the pieces."""

    surfaces: list[bytes]  #: what each id stands for in a decoded text
    kinds: np.ndarray  #: 0 piece, 1 byte, 2 unknown, 3 control, for each id
    byte_ids: np.ndarray  #: the id of each byte
    characters: np.ndarray  #: for each code point: 0, or its number among the characters that occur in pieces, from 1
    symbols: np.ndarray  #: the symbol of each of these characters; -1 for others
    pairs: np.ndarray  #: left symbol * 2**32 + right symbol, for every pair that makes a piece, ascending
    made: np.ndarray  #: the piece that each pair makes
    order: np.ndarray  #: place of each piece in the order in which pairs are joined
    one_by_one: np.ndarray  #: whether joining two parts of this piece may make a better pair possible
    touching: np.ndarray  #: a bit for every two of these characters: whether they are neighbours in a piece


def read_model(path: str) -> PieceTables:
    """The tables of a BPE model with byte pieces that changes nothing in a text but its spaces."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    if model.normalize(" Ａ  b ") != f"{SPACE * 2}Ａ{SPACE * 2}b{SPACE}":
        raise ValueError(f"{path} rewrites texts before encoding, which is not supported")
    if any(map(model.is_unused, ids)) or not any(map(model.is_byte, ids)):
        raise ValueError(f"{path} has unused pieces or no byte pieces, which is not supported")
    kinds = np.array([1 if model.is_byte(i) else 2 if model.is_unknown(i) else 3 if model.is_control(i) else 0 for i in ids])
    pieces = {model.id_to_piece(i): i for i in ids if not kinds[i]}
    surfaces = [[model.id_to_piece(i).replace(SPACE, " ").encode(), b"", " ⁇ ".encode(), b""][kinds[i]] for i in ids]
    byte_ids = np.zeros(256, np.int64)
    for i in np.flatnonzero(kinds == 1).tolist():
        byte = int(model.id_to_piece(i)[1:-1], 16)
        byte_ids[byte], surfaces[i] = i, bytes([byte])

    found = sorted({c for piece in pieces for c in piece})
    characters = np.zeros(0x110000, np.int16)
    characters[[ord(c) for c in found]] = np.arange(1, len(found) + 1)
    symbols = dict(pieces)
    for c in found:
        symbols.setdefault(c, len(ids) + len(symbols))
    order = np.zeros(len(ids), np.int64)
    order[sorted(pieces.values(), key=lambda i: (-model.get_score(i), i))] = np.arange(len(pieces))
    pairs, one_by_one = {}, np.zeros(len(ids), bool)
    touching = np.zeros((len(found) + 1, len(found) + 1), bool)
    for piece, i in pieces.items():
        numbers = characters[[ord(c) for c in piece]]
        touching[numbers[:-1], numbers[1:]] = True
        for cut in range(1, len(piece)):
            left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
            if left is not None and right is not None:
                pairs[(left << 32) + right] = i
                for part in (left, right):
                    if part < len(ids) and order[part] > order[i]:
                        one_by_one[part] = True
    keys = sorted(pairs)
    return PieceTables(surfaces, kinds, byte_ids, characters, np.array([-1] + [symbols[c] for c in found]), np.array(keys), np.array([pairs[k] for k in keys]), order, one_by_one,
                       np.packbits(touching, bitorder="little"))


def encode_texts(docs: DataFrame, tables: PieceTables, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(<key>, ids array<int>)``, one row per row of ``docs``; null and empty texts have no ids. Other columns aren't read."""
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            for begin, end in _runs(size):
                ids, first = encode(batch.column(1)[begin:end], shared.value)
                yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32)))], ["id", "ids"])

    made = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id {kind}, ids array<int>")
    return made.withColumnRenamed("id", key)


def decode_ids(encoded: DataFrame, tables: PieceTables, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``(<key>, text)``, one row per row of ``encoded``; null or no ids give an empty text. Other columns aren't read."""
    kind = encoded.schema[key].dataType.simpleString()
    shared = encoded.sparkSession.sparkContext.broadcast(tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([decode(row.values.to_numpy() if row.is_valid else (), shared.value) for row in batch.column(1)], pa.string())], ["id", "text"])

    made = encoded.select(F.col(key).alias("id"), F.col(ids).cast("array<int>").alias("ids")).mapInArrow(run, f"id {kind}, text string")
    return made.withColumnRenamed("id", key)


def _runs(size: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of texts of about ``_SLICE`` bytes, given the running total of their sizes."""
    begin = 0
    while begin < len(size):
        before = size[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(size, before + _SLICE, side="right")))
        yield begin, end
        begin = end


def encode(texts: pa.Array, tables: PieceTables) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, and where those of each text begin (one more entry for the end)."""
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.if_else(pc.equal(texts, empty), texts, pc.binary_join_element_wise(empty, texts, space))  # a text begins with a space
    raw, starts = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    begins = np.flatnonzero((raw & 0xC0) != 0x80)  # of characters
    apart = _apart(_points(raw.tobytes().decode()), tables)
    apart[np.searchsorted(begins, starts[:-1][np.diff(starts) > 0])] = True
    at = begins[apart]
    words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(np.append(at, len(raw))), pa.py_buffer(raw)).dictionary_encode()
    ids, first = _encode_words(words.dictionary, tables)
    which = words.indices.to_numpy()
    sizes = np.diff(first)[which]
    ends = np.cumsum(sizes)
    found = ids[np.repeat(first[which] - ends + sizes, sizes) + np.arange(ends[-1])]
    return found, np.concatenate([[0], ends])[np.searchsorted(at, starts)]


def _points(text: str) -> np.ndarray:
    """The code points of a text, spaces as models write them."""
    return np.frombuffer(text.replace(" ", SPACE).encode("utf-32-le"), np.uint32)


def _apart(points: np.ndarray, tables: PieceTables) -> np.ndarray:
    """Whether no piece holds a character and the one before it next to each other; true for the first."""
    number = tables.characters[points].astype(np.int64)
    pair = number[:-1] * len(tables.symbols) + number[1:]
    return np.append(True, (tables.touching[pair >> 3] >> (pair & 7).astype(np.uint8)) & 1 == 0)


def _encode_words(words: pa.Array, tables: PieceTables) -> tuple[np.ndarray, np.ndarray]:
    """The ids of different words, and where those of each word begin."""
    points = _points(text_bytes(words)[0].tobytes().decode())
    starts = np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy())]).astype(np.int64)
    word = np.repeat(np.arange(len(words)), np.diff(starts))
    symbols = _merge(tables.symbols[tables.characters[points]], word, tables)

    left = np.flatnonzero(symbols != -2)
    ids, points = symbols[left], points[left]
    as_bytes = (ids < 0) | (ids >= len(tables.kinds))
    encoded = [chr(c).encode() for c in points[as_bytes].tolist()]
    sizes = np.ones(len(ids), np.int64)
    sizes[as_bytes] = [len(e) for e in encoded]
    made = np.repeat(ids, sizes)
    made[np.repeat(as_bytes, sizes)] = tables.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
    return made, np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(left, starts)]


def _merge(symbols: np.ndarray, word: np.ndarray, tables: PieceTables) -> np.ndarray:
    """Join pairs until none is left: each piece stands where its first character was, -2 in the places of the others.

    ``word`` is the number of each symbol's word, ascending.
    """
    result = np.full(len(symbols), -2, np.int64)
    at = np.arange(len(symbols))

    def makes(left, right):
        """The piece that each pair makes and its place in the order; ``_NONE`` for no piece."""
        where, found = _look_up(tables.pairs, (left << 32) + right)
        piece = tables.made[where]
        return np.where(found, piece, -1), np.where(found, tables.order[piece], _NONE)

    piece, order = makes(symbols, np.append(symbols[1:], -1))
    order[np.append(word[1:] != word[:-1], True)] = _NONE
    while len(symbols):
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        size = np.diff(np.append(first, len(word)))
        best = np.minimum.reduceat(order, first)
        done = np.repeat(best == _NONE, size)
        result[at[done]] = symbols[done]
        hits = np.flatnonzero((order == np.repeat(best, size)) & ~done)
        # Of hits that overlap, as in "aaaa", every other one is joined.
        run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, np.arange(len(hits)), 0))
        single = tables.one_by_one[piece[hits]] & (np.diff(word[hits], prepend=-1) == 0)
        hits = hits[((np.arange(len(hits)) - run) % 2 == 0) & ~single]
        symbols[hits] = piece[hits]
        stay = ~done
        stay[hits + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[hits] = True
        symbols, word, at, piece, order, changed = (x[stay] for x in (symbols, word, at, piece, order, changed))
        if len(symbols):
            changed[:-1] |= changed[1:]
            last = np.append(word[1:] != word[:-1], True)
            order[last] = _NONE
            anew = np.flatnonzero(changed & ~last)
            piece[anew], order[anew] = makes(symbols[anew], symbols[anew + 1])
    return result


def _look_up(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in an ascending table, and whether it does."""
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return place, table[place] == values


def decode(ids, tables: PieceTables) -> str:
    """The text of some ids, without the space that every text begins with; a byte that is no part of a character gives U+FFFD."""
    ids = np.asarray(ids, np.int64)
    visible = ids[tables.kinds[ids] != 3][:1]
    skip = len(visible) and tables.kinds[visible[0]] == 0 and tables.surfaces[visible[0]].startswith(b" ")
    # Bytes on both sides of a control piece are never one character.
    parts = np.split(ids, np.flatnonzero(tables.kinds[ids] == 3))
    return "".join([b"".join([tables.surfaces[i] for i in part.tolist()]).decode(errors="topiq-each-byte") for part in parts])[1 if skip else 0 :]


codecs.register_error("topiq-each-byte", lambda error: ("�", error.start + 1))
