"""Groups of documents whose word shingles overlap as multisets, found with BagMinHash.

1. Every whole text becomes a multiset of five-word shingles, a digest of it,
   and a BagMinHash signature cut into bands.
2. Texts with equal digests are one text from here on.
3. Texts that agree in a band share a bucket. Each text is compared with the most
   central one that it shares a bucket with (that with the most company over all
   its buckets: an original among its copies).
4. A comparison counts the shingles that both whole texts have. Pairs that
   reach the similarity are links, and connected texts are a group.
5. In buckets whose members aren't all connected by then, the most central
   members are compared with all texts that are still apart from them, and then
   the next central ones.
6. Where a bucket still isn't connected, its other members get 256 longer bands.
   Similar texts meet in several of these, others rarely. Each text is compared
   with those it meets often enough among some members of each band, other ones in every band.

Two texts of similarity 0.8 miss each other in all bands once in 20,000 times,
and meet too rarely in long bands, which only matter in a crowd around a common
passage, once in 1,000 times. However large a crowd is, a text meets a bounded
number of others, so in a very large one a link can stay unseen. With
``exhaustive`` the sixth step compares all that share one of their rarest
shingles instead, as similar texts must, and takes over from the next central
members; its pairs can grow with the square of a crowd.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiq.llm.components import components
from topiq.llm.weighted_minhash import signatures
from topiq.llm.words import mix, shingles
from topiq.llm.work import saved

SIMILARITY = 0.8
BANDS, ROWS = 25, 5
#: Members of a bucket that texts still apart from them are compared with, in each of the passes.
CENTRES = (3, 12)
#: Long bands of texts in a crowd: their number, the registers of each and of the whole signature.
LONG_BANDS, LONG_ROWS, LONG_SIZE = 256, 14, 1024
#: Members of a long band that its others can meet, and how often two texts must meet to be compared.
LONG_CENTRES, MEETINGS = 12, 3

#: Shingles whose signatures are made at once.
_SLICE = 1 << 17
_ID_BITS = np.uint64(44)
_BITMAPS, _BITMAP_BITS = 2048, 8 * 4096
#: Shingles are counted in 2 ** _COUNTER_BITS counters. Those that share one only look more frequent.
_COUNTER_BITS = 22
#: Pieces in which a table of all counters is moved, and the largest number in it.
_PIECES, _MOST = 64, (1 << 32) - 1


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, exhaustive: bool = False) -> DataFrame:
    """``(<key>, group_id)``, one row per row of ``docs``.

    ``group_id`` is the smallest key among the documents connected with this one.
    Texts without words are in a group only with texts equal to them, and null
    texts or keys in none. Rows that share a key count as one document with
    several texts. Other columns aren't read. ``exhaustive`` misses no link in
    large crowds of half-similar texts, at a cost that grows with their square.
    """
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sketches = saved(docs.mapInArrow(_sketch, f"id {kind}, content binary, bands array<bigint>, length bigint"), "sketches")
    known = sketches.where("id is not null and content is not null")
    firsts = known.groupBy("content").agg(F.min(F.struct("id", "bands", "length")).alias("first")).select("content", "first.*")
    firsts = saved(firsts, "texts")
    groups = _groups(docs, firsts.select("id", "bands", "length"), similarity, exhaustive).withColumnRenamed("node", "id")
    classes = firsts.select("content", "id").join(groups, "id", "left").select("content", F.coalesce("component", "id").alias("group_id"))
    return sketches.select("id", "content").join(classes, "content", "left").select(
        F.col("id").alias(key), F.coalesce("group_id", "id").alias("group_id"))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1)
        found, first = shingles(texts)
        content, bands = [], []
        begin = 0
        while begin < len(texts):
            end = max(begin + 1, int(np.searchsorted(first, first[begin] + _SLICE, side="right")) - 1)
            made = _bags(found[first[begin] : first[end]], first[begin : end + 1] - first[begin])
            elements, weights, bag = made
            content.append(_digests(elements, weights, bag, end - begin))
            bands.append(_bands(signatures(elements, weights, bag, end - begin, BANDS * ROWS).reshape(-1, BANDS, ROWS)))
            begin = end
        if not len(texts):
            continue
        worded = np.diff(first) > 0
        digests = np.concatenate(content).view("S16").ravel() if content else []
        digest = [d.ljust(16, b"\0") if w else None for d, w in zip(digests.tolist(), worded.tolist(), strict=True)]
        for k in np.flatnonzero(~worded).tolist():  # no words: equal only to itself
            digest[k] = None if not texts[k].is_valid else b"=" + texts[k].as_py().encode()
        joint = np.concatenate(bands)[worded].reshape(-1)
        sizes = np.concatenate([[0], np.cumsum(np.where(worded, BANDS, 0))]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digest, pa.binary()), pa.ListArray.from_arrays(pa.array(sizes), pa.array(joint)), pa.array(np.diff(first).astype(np.int64))], ["id", "content", "bands", "length"])


def _bands(times: np.ndarray) -> np.ndarray:
    """A number for the registers of each band, of signatures as texts by bands by registers."""
    joint = np.broadcast_to(np.arange(times.shape[1], dtype=np.uint64), times.shape[:2]).copy()
    for k in range(times.shape[2]):
        joint = mix(joint * np.uint64(0x9E3779B97F4A7C15) + times[:, :, k].view(np.uint64))
    return joint.view(np.int64)


def _bags(found: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different shingles of each text, their counts, and the text each belongs to."""
    bag = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    if len(first) <= 1 << 20:  # both fit into one number, which sorts fast
        keys = np.sort((bag << _ID_BITS) | (found >> np.uint64(20)))
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        return keys[new] & np.uint64((1 << 44) - 1), np.diff(np.append(new, len(keys))), (keys[new] >> _ID_BITS).astype(np.int64)
    raise ValueError("over a million texts in one Arrow batch; lower spark.sql.execution.arrow.maxRecordsPerBatch")


def _digests(elements: np.ndarray, weights: np.ndarray, bag: np.ndarray, bags: int) -> np.ndarray:
    """128 bits per multiset, equal for equal multisets."""
    made = np.zeros((bags, 2), np.uint64)
    for k in range(2):
        part = mix(mix(elements + np.uint64(k + 1)) * np.uint64(2 * k + 3) + weights.astype(np.uint64))
        np.add.at(made[:, k], bag, part)
    return made


def _groups(docs: DataFrame, texts: DataFrame, similarity: float, exhaustive: bool) -> DataFrame:
    """``(node, component)`` of the texts that are linked with others."""
    members = saved(_ranked(texts), "buckets")
    groups = components(saved(_verified(docs, saved(_with_most_central(members, similarity), "pairs"), similarity), "verified"))
    rest, last = _apart(members.drop("centre"), groups), 0
    for more in CENTRES[:1] if exhaustive else CENTRES:
        last += more
        groups = _merged(groups, saved(_verified(docs, saved(_candidates(rest, last, similarity), "pairs"), similarity), "verified"))
        rest = _apart(rest.where(F.col("rank") > last), groups)
    if rest.isEmpty():
        return groups
    pairs = (_sharing_rare if exhaustive else _meeting_in_long_bands)(docs, rest, groups, similarity)
    return _merged(groups, saved(_verified(docs, saved(pairs, "pairs"), similarity), "verified"))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups (node, component)`` after some more links: only the components that these touch are joined."""
    if links.isEmpty():
        return groups
    for end in ("a", "b"):
        known = groups.select(F.col("node").alias(end), "component")
        links = links.join(known, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    joined = components(links)
    moved = groups.join(joined.select(F.col("node").alias("component"), F.col("component").alias("into")), "component", "left")
    new = joined.join(groups, "node", "left_anti").select("node", "component")
    return saved(moved.select("node", F.coalesce("into", "component").alias("component")).union(new), "labels")


def _ranked(texts: DataFrame) -> DataFrame:
    """``(bucket, id, length, rank, centre, component)`` for buckets of several texts, the most central text first, each its own component.

    ``centre`` is the first text of the bucket, as ``(company, id, length)``.
    """
    entries = texts.select("id", "length", F.explode("bands").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = saved(entries.join(sizes, "bucket"), "members")
    company = members.groupBy("id").agg(F.sum("size").alias("company"))
    by_rank = Window.partitionBy("bucket").orderBy(F.desc("company"), "id")
    centre = F.first(F.struct("company", "id", "length")).over(by_rank)
    return members.join(company, "id").select("bucket", "id", "length", F.row_number().over(by_rank).alias("rank"), centre.alias("centre"), F.col("id").alias("component"))


def _with_most_central(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` to compare first: each text with the most central one that it shares a bucket with."""
    lengths = (F.col("length"), F.col("centre.length"))
    others = members.where((F.col("id") != F.col("centre.id")) & (F.least(*lengths) / F.greatest(*lengths) >= similarity))
    met = others.groupBy("id").agg(F.max("centre").alias("centre"))
    return met.select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b"))


def _candidates(members: DataFrame, last: int, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` to compare: members up to rank ``last`` with those after them in another component.

    Texts whose numbers of shingles are too far apart can't reach the similarity and are left out.
    """
    entry = F.struct(F.col("id"), F.col("rank"), F.col("component"), F.col("length"))
    centres = members.where(F.col("rank") <= last).groupBy("bucket").agg(F.collect_list(entry).alias("centres"))

    def fits(centre):
        lengths = (F.col("length"), centre["length"])
        return (centre["rank"] < F.col("rank")) & (centre["component"] != F.col("component")) & (F.least(*lengths) / F.greatest(*lengths) >= similarity)

    # A text meets the same centres in many buckets; each is listed once, of at most BANDS * last.
    met = members.join(centres, "bucket").select("id", F.transform(F.filter("centres", fits), lambda centre: centre["id"]).alias("met"))
    met = met.where(F.size("met") > 0).groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("met"))).alias("met"))
    pairs = met.select("id", F.explode("met").alias("centre"))
    return pairs.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, with their present component."""
    columns = [c for c in members.columns if c != "component"]
    now = members.select(columns).join(groups.withColumnRenamed("node", "id"), "id", "left")
    now = saved(now.select(*columns, F.coalesce("component", "id").alias("component")), "members")
    several = now.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return saved(now.join(several.select("bucket"), "bucket", "left_semi"), "apart")


def _texts_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    ids = saved(members.select("id").distinct(), "ids")
    return saved(_possibly_in(docs, ids).join(ids, "id", "left_semi").select("id", "text"), "rest")


def _meeting_in_long_bands(docs: DataFrame, members: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of ``members`` in different components that meet in enough long bands and can reach the similarity."""
    kind = docs.schema["id"].dataType.simpleString()
    signed = saved(_texts_of(docs, members).mapInArrow(_long_bands, f"id {kind}, length bigint, bands array<bigint>"), "signed")
    placed = signed.join(groups.withColumnRenamed("node", "id"), "id", "left").select("id", "length", F.coalesce("component", "id").alias("component"), F.explode("bands").alias("bucket"))
    band = Window.partitionBy("bucket")
    order = F.row_number().over(band.orderBy(F.xxhash64("bucket", "id"), "id"))
    several = F.min("component").over(band) != F.max("component").over(band)
    apart = saved(placed.withColumns({"several": several, "rank": order}).where("several").drop("several"), "met")
    one, other = apart.where(F.col("rank") <= LONG_CENTRES).alias("one"), apart.alias("other")
    fits = F.least("one.length", "other.length") / F.greatest("one.length", "other.length") >= similarity
    met = one.join(other, (F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.rank") < F.col("other.rank")) & (F.col("one.component") != F.col("other.component")) & fits)
    pairs = met.groupBy(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b")).count()
    return pairs.where(F.col("count") >= MEETINGS).select("a", "b")


def _long_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bands that each join some registers of a long signature."""
    chosen = np.random.default_rng(1).permuted(np.tile(np.arange(LONG_SIZE), (LONG_BANDS, 1)), axis=1)[:, :LONG_ROWS]
    for batch in batches:
        found, first = shingles(batch.column(1))
        for begin in range(0, len(batch), 256):
            end = min(begin + 256, len(batch))
            elements, weights, bag = _bags(found[first[begin] : first[end]], first[begin : end + 1] - first[begin])
            bands = _bands(signatures(elements, weights, bag, end - begin, LONG_SIZE)[:, chosen])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(end - begin + 1, dtype=np.int32) * LONG_BANDS), pa.array(bands.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], pa.array(np.diff(first[begin : end + 1]).astype(np.int64)), lists], ["id", "length", "bands"])


def _sharing_rare(docs: DataFrame, members: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``(a, b)`` of ``members`` in different components that can reach the similarity.

    The shingles of every text are put in one common order, rare ones first.
    What two texts share comes after the first shingle they share, in both, so
    that one must stand early enough to leave as many as the similarity takes.
    How many that is depends on both lengths. So a shingle becomes a row only
    where a text that is short enough for this place has it early too, and only
    if such places are in several components. Components are told apart by 32 bits.
    """
    placed = _texts_of(docs, members).join(groups.withColumnRenamed("node", "id"), "id", "left")
    owner = F.xxhash64(F.coalesce("component", "id")).bitwiseAND(F.lit(0xFFFFFFFF))
    texts = saved(placed.select("id", "text", owner.alias("owner")), "owned")
    frequency = _frequencies(texts)
    least = similarity / (1 + similarity)  # of both lengths together must be shared

    def early(batch: pa.RecordBatch, shortest: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
        """Shingles that can be the first shared one, with their text, its length, the shingles left, and the longest other text that these suffice for."""
        for begin, found, bag, length in _numbered(batch.column(1)):
            order = np.lexsort((found, frequency[_counter(found)], bag))
            found, bag = found[order], bag[order]
            size = length[bag]
            left = size - np.arange(len(found)) + (np.cumsum(length) - length)[bag]
            longest = (left + 1e-6) / least - size
            # A shingle alone in its counter is in no other text.
            keep = (left >= similarity * size - 1e-6) & (frequency[_counter(found)] > 0)
            if shortest is not None:
                keep &= shortest[_counter(found)] <= longest
            yield tuple(x[keep] for x in (found, begin + bag, size, left, longest))

    def lengths(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for found, _, size, _, longest in early(batch):
            shorter = longest >= size  # the text can be the shorter one of a pair
            yield found[shorter], size[shorter]

    # Where all are longer than 16 bits can say, a lower limit only lets more pass.
    shortest = np.minimum(_by_counter(texts, lengths, np.minimum, _MOST), (1 << 16) - 1).astype(np.uint16)

    def owners(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for found, text, *_ in early(batch, shortest):
            yield found, batch.column(2).to_numpy()[text]

    several = _by_counter(texts, owners, np.minimum, _MOST) < _by_counter(texts, owners, np.maximum, 0)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, text, size, left, _ in early(batch, shortest):
                met = several[_counter(found)]
                yield pa.RecordBatch.from_arrays([pa.array(found[met].view(np.int64)), batch.column(0).take(pa.array(text[met])), pa.array(size[met]), pa.array(left[met])], ["bucket", "id", "length", "left"])

    kind = docs.schema["id"].dataType.simpleString()
    shared = _apart(texts.mapInArrow(rarest, f"bucket bigint, id {kind}, length bigint, left bigint"), groups)
    a, b = shared.where(F.col("left") >= 2 * least * F.col("length") - 1e-6).alias("a"), shared.alias("b")
    longer = F.struct("a.length", "a.id") < F.struct("b.length", "b.id")
    enough = F.least("a.left", "b.left") >= least * (F.col("a.length") + F.col("b.length")) - 1e-6
    pairs = a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.component") != F.col("b.component")) & longer & enough)
    return pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def _frequencies(texts: DataFrame) -> np.ndarray:
    """How often the shingles of each counter occur in ``texts``: the logarithm to base 2, so 0 for a single one."""

    def ones(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, found, _, _ in _numbered(batch.column(1)):
            yield found, np.ones(len(found), np.uint32)

    return np.log2(np.maximum(_by_counter(texts, ones, np.add, 0), 1)).astype(np.uint8)


def _by_counter(texts: DataFrame, values: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]], combine: np.ufunc, start: int) -> np.ndarray:
    """For each counter, ``start`` combined with the ``values`` of its shingles in all ``texts``.

    There is one task per core at most. Each fills a table of all counters and
    passes it on in pieces, so what is moved has a limit, however many shingles there are.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = np.full(1 << _COUNTER_BITS, start, np.uint32)
        for batch in batches:
            for found, value in values(batch):
                combine.at(made, _counter(found), value.astype(np.uint32))
        pieces = [piece.tobytes() for piece in np.split(made, _PIECES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_PIECES), pa.int32()), pa.array(pieces, pa.binary())], ["piece", "made"])

    def merge(tables: pa.Table) -> pa.Table:
        made = combine.reduce([np.frombuffer(x.as_buffer(), np.uint32) for x in tables["made"]], axis=0, dtype=np.uint32)
        return pa.table({"piece": tables["piece"][:1], "made": pa.array([made.tobytes()], pa.binary())})

    schema = "piece int, made binary"
    filled = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism).mapInArrow(fill, schema)
    merged = filled.groupBy("piece").applyInArrow(merge, schema).toArrow().sort_by("piece")
    return np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in merged["made"]])


def _counter(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)


def _numbered(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: the first one's place, hashes of all shingles, the text of each, and their number per text.

    Repetitions of a shingle in a text are numbered and count as different ones.
    """
    found, first = shingles(texts)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(first, first[begin] + _SLICE, side="right")) - 1)
        elements, weights, bag = _bags(found[first[begin] : first[end]], first[begin : end + 1] - first[begin])
        repetition = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
        yield begin, mix(mix(np.repeat(elements, weights)) + repetition.astype(np.uint64)), np.repeat(bag, weights), np.diff(first[begin : end + 1])
        begin = end


def _verified(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose whole texts share enough shingles."""
    texts = saved(_possibly_in(docs, pairs.select(F.explode(F.array("a", "b")).alias("id"))), "compared")
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    kind = pairs.schema["a"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = pa.array(overlap(batch.column(2), batch.column(3)) >= similarity)
            yield batch.select([0, 1]).filter(keep)

    return both.mapInArrow(compare, f"a {kind}, b {kind}").distinct()


def _possibly_in(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is among ``wanted``, and a few others.

    A bitmap of hashed ids, of ``_BITMAPS`` times 4 kB at most, reaches every
    executor, so the other texts aren't moved. The more ids are wanted, the
    more other rows stay; none is lost.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(_BITMAPS * _BITMAP_BITS))
    part, place = F.floor(bit / _BITMAP_BITS), (bit % _BITMAP_BITS).cast("int")
    maps = wanted.select(part.alias("part"), place.cast("bigint").alias("place")).groupBy("part").agg(F.bitmap_construct_agg("place").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(maps), part == F.col("part")).where(F.getbit(byte, place % 8) == 1)
    return found.select(*docs.columns)


def overlap(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts: shingles in both over shingles in either; 0 without shingles."""
    made = np.zeros(len(left))
    for begin in range(0, len(left), 256):
        (a, of_a), (b, of_b) = (shingles(x[begin : begin + 256]) for x in (left, right))
        (x, n, p), (y, m, q) = _bags(a, of_a), _bags(b, of_b)
        x, y = x | (p.astype(np.uint64) << _ID_BITS), y | (q.astype(np.uint64) << _ID_BITS)
        _, at, to = np.intersect1d(x, y, assume_unique=True, return_indices=True)
        shared = np.bincount(p[at], np.minimum(n[at], m[to]), len(of_a) - 1)
        either = np.diff(of_a) + np.diff(of_b) - shared
        made[begin : begin + 256] = shared / np.maximum(either, 1)
    return made
