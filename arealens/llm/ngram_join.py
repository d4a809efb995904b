"""Exact similarity join of documents on their sets of word n-grams.

Two documents link when the Jaccard similarity of their sets reaches a percentage. Then their sets
differ in at most (a + b)(1 - s) / (1 + s) n-grams, a and b being the sizes. The join rests on the
pigeonhole principle over a partition of the universe:

1. By hash, all possible n-grams are dealt into twice as many segments as that bound, plus two, for
   each band of sizes. A linked pair then holds the same n-grams in more than half of the segments.
2. The part of a set in a segment is indexed by its hash. A document can only have a partner if
   enough of its parts occur elsewhere; this leaves few candidates, and only their sets travel on.
3. Candidates are indexed anew. A part held by few sets proposes all its pairs. For a part held by
   many, that would be quadratic. Its members are first compared with the least one. After that, a
   set stays only in its rarest common parts, as many as it takes for a partner to share one of
   them, and there only members outside the largest group found so far are compared with the rest.
4. Proposed pairs are first held against sketches whose differing bits are never more than the
   differing n-grams, then verified on the whole sets.

No link is lost at any group size. Equal sets travel as one class throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .components import connected
from .frames import column
from .text import find_words, mix, ngrams, slices, text_bytes

PART_ENTRIES = 1_000_000
# Bytes of text whose words are hashed at once: the arrays of a step take some fifty times as much.
HASHED_BYTES = 1 << 19
COMMON = 32
CELLS = 1024
LOWEST = 16
BROADCAST_CLASSES = 1_000_000
_BITS = np.uint64(48)
_LOW = np.uint64((1 << 48) - 1)
_STEP = 4 / 3


def sets(text: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 48-bit n-gram hashes of all rows, and where each row's begin (rows + 1 values).

    A row of fewer than ``n`` words holds its whole word sequence as one n-gram; one without words
    holds none.
    """
    found = [_piece_sets(piece.column("text"), n) for piece in slices(iter([pa.record_batch([text], ["text"])]), most=HASHED_BYTES)]
    sizes = [np.zeros(1, np.int64), *(np.diff(first) for _, first in found)]
    return np.concatenate([np.zeros(0, np.uint64), *(grams for grams, _ in found)]), np.cumsum(np.concatenate(sizes))


def _piece_sets(text: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(text_bytes(text))
    grams, rows = ngrams(words, n)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for i in range(n - 1):
            at = words.first[short] + i
            has = i < counts[short]
            whole[has] = mix(whole[has] + words.hashes[at[has]] + np.uint64(i + 1))
        grams, rows = np.concatenate([grams, whole]), np.concatenate([rows, short])
    packed = np.unique(rows.astype(np.uint64) << _BITS | grams >> np.uint64(16))
    return packed & _LOW, np.searchsorted(packed, np.arange(len(counts) + 1, dtype=np.uint64) << _BITS)


def _bands(size: int, percent: int) -> list[tuple[int, int]]:
    """(band, most differing n-grams in it) for the two bands in which a set of this size is indexed."""
    step = max(_STEP, 100 / percent)
    band = int(math.log(size) / math.log(step) + 1e-9)
    ratio = (100 - percent) / (100 + percent)
    return [(b, int((step ** (b + 1) + step ** (b + 2)) * ratio + 1e-6)) for b in (band, band - 1)]


def parts(grams: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """Hashes of a set's parts in all segments of its two bands, the highest bit telling even from odd bands.

    Also, for the even and the odd band, how many of the parts any set linked there must share.
    """
    found, need = [], [1, 1]
    for band, most in _bands(len(grams), percent):
        segments = 2 * (most + 1)
        at = (grams.astype(np.float64) * (segments / 2**48)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        total = np.add.reduceat(mix(grams), first)
        part = mix(total + at[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band + 9))
        found.append(part >> np.uint64(1) | np.uint64(band % 2 << 63))
        need[band % 2] = max(1, len(first) - most)
    return np.concatenate(found), need


def _sketch(grams: np.ndarray) -> list[int]:
    """Whether the number of n-grams in each of CELLS cells is odd, as bits of longs."""
    odd = np.bincount((grams % np.uint64(CELLS)).astype(np.int64), minlength=CELLS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _key(grams: np.ndarray, need: int) -> int:
    """A 64-bit name of a set whose low byte holds ``need``, rounded down on a log scale."""
    total = mix(np.array([int(mix(grams + np.uint64(3)).sum(dtype=np.uint64))], np.uint64))[0]
    return int(total) & ~0xFF | min(255, int(8 * math.log2(need)))


def _spread(entries: np.ndarray, refs: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Entries and their refs by bucket, packed into one row for each bucket."""
    bucket = (entries % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    entries, refs = entries[order], refs[order]
    for b in np.flatnonzero(np.diff(cuts)):
        yield int(b), (entries[cuts[b] : cuts[b + 1]] >> np.uint64(32)).astype("<u4").tobytes(), refs[cuts[b] : cuts[b + 1]].tobytes()


_PACKED = "bucket int, entries binary, refs binary"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    names = [c.split() for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[k]) for i, (_, k) in enumerate(names)], [n for n, _ in names])


def _gathered(batches: Iterator[pa.RecordBatch], kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """A task's packed rows as (entry, ref), sorted, and where each entry's refs begin."""
    entries, refs = [], []
    for batch in batches:
        for b, e, r in zip(*(c.to_pylist() for c in batch.columns)):
            entries.append(np.frombuffer(e, "<u4").astype(np.uint64) | np.uint64(b << 32))
            refs.append(np.frombuffer(r, kind))
    if not entries:
        return None
    entry, ref = np.concatenate(entries), np.concatenate(refs)
    del entries, refs
    order = np.argsort(entry, kind="stable")
    entry, ref = entry[order], ref[order]
    return entry, ref, np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1]]))


def _classes(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(doc, hash of its text, size, key, second key) for every row of ``docs`` (doc, text)."""
    kind = docs.schema["doc"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams, first = sets(batch.column("text"), n)
            keys, other = np.zeros(batch.num_rows, np.uint64), np.zeros(batch.num_rows, np.uint64)
            for i in np.flatnonzero(np.diff(first)):
                own = grams[first[i] : first[i + 1]]
                keys[i] = _key(own, min(parts(own, percent)[1]))
                other[i] = mix(own * np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("hash"), pa.array(np.diff(first)), pa.array(keys.view(np.int64)), pa.array(other.view(np.int64))],
                ["doc", "hash", "size", "key", "key2"])

    rows = docs.select("doc", "text", F.xxhash64("text").alias("hash"))
    return rows.mapInArrow(work, f"doc {kind}, hash long, size long, key long, key2 long")


def _candidates(docs: DataFrame, n: int, percent: int, buckets: int) -> DataFrame:
    """Keys of the sets of which enough parts occur in other sets."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams, first = sets(batch.column("text"), n)
            seen, found, refs = set(), [], []
            for i in np.flatnonzero(np.diff(first)):
                own = grams[first[i] : first[i + 1]]
                part, need = parts(own, percent)
                key = _key(own, min(need))
                if key not in seen:
                    seen.add(key)
                    found.append(part)
                    refs.append(np.full(len(part), key, np.uint64))
            if found:
                yield _batch(list(_spread(np.concatenate(found), np.concatenate(refs), buckets)), _PACKED)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (got := _gathered(batches, "<u8")) is None:
            return
        entry, ref, first = got
        several = np.minimum.reduceat(ref, first) != np.maximum.reduceat(ref, first)
        keys, counts = np.unique(ref[np.repeat(several, np.diff(np.append(first, len(ref))))], return_counts=True)
        bucket = (keys >> np.uint64(8)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        rows = [(int(b), counts[order[cuts[b] : cuts[b + 1]]].astype("<u4").tobytes(), keys[order[cuts[b] : cuts[b + 1]]].tobytes())
                for b in np.flatnonzero(np.diff(cuts))]
        if rows:
            yield _batch(rows, _PACKED)

    def enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, keys = [], []
        for batch in batches:
            counts += [np.frombuffer(c, "<u4") for c in batch.column("entries").to_pylist()]
            keys += [np.frombuffer(k, "<u8") for k in batch.column("refs").to_pylist()]
        if keys:
            key, at = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.bincount(at, np.concatenate(counts))
            need = np.floor(2.0 ** ((key & np.uint64(0xFF)).astype(float) / 8) + 1e-9)
            yield pa.RecordBatch.from_arrays([pa.array(key[total >= need].view(np.int64))], ["key"])

    return (
        docs.select("text").mapInArrow(index, _PACKED).repartition(buckets, "bucket")
        .mapInArrow(shared, _PACKED).repartition(buckets, "bucket").mapInArrow(enough, "key long")
    )


def _sets_of(docs: DataFrame, classes: DataFrame, keys: DataFrame, n: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The n-grams (id, grams, sketch, needs) and names (id, key, key2, hash) of every candidate class."""
    few = materialize(
        classes.join(keys, "key", "left_semi").groupBy("key", "key2").agg(F.min("hash").alias("hash"))
        .select("hash", "key", "key2", F.monotonically_increasing_id().alias("id")), "candidates")
    if few.count() <= BROADCAST_CLASSES:
        few = F.broadcast(few)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column("id").to_pylist()
            once = list({v: i for i, v in enumerate(ids)}.values())
            grams, first = sets(batch.column("text"), n)
            own = [grams[first[i] : first[i + 1]] for i in once]
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i in once], pa.int64()), pa.array([g.tobytes() for g in own], pa.binary()),
                 pa.array([_sketch(g) for g in own], pa.list_(pa.int64())), pa.array([parts(g, percent)[1] for g in own], pa.list_(pa.int64()))],
                ["id", "grams", "sketch", "needs"])

    texts = docs.select("text", F.xxhash64("text").alias("hash")).join(few, "hash").select("id", "text")
    return texts.mapInArrow(work, "id long, grams binary, sketch array<long>, needs array<long>").dropDuplicates(["id"]), few


_PROPOSED = ["a", "b", "part", "held", "weight"]


def _proposals(found: DataFrame, percent: int, buckets: int) -> DataFrame:
    """Pairs of sets that share a part, as (a, b).

    A part held by more than COMMON sets gives the pairs with its least member only, and each
    member as (a, part, held, weight): by how many sets the part is held, and how many parts the
    row stands for, as parts with the same members are named once.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "grams"):
            own = [parts(np.frombuffer(g, "<u8"), percent)[0] for g in batch.column("grams").to_pylist()]
            refs = np.repeat(np.array(batch.column("id").to_pylist(), "<u8"), [len(p) for p in own])
            yield _batch(list(_spread(np.concatenate(own), refs, buckets)), _PACKED)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (got := _gathered(batches, "<u8")) is None:
            return
        entry, ref, first = got
        size = np.diff(np.append(first, len(ref)))
        a, b = [], []
        for s in range(2, COMMON + 1):
            members = np.sort(ref[first[size == s][:, None] + np.arange(s)], axis=1)
            members = np.unique(members, axis=0) if len(members) else members
            i, j = np.triu_indices(s, 1)
            a.append(members[:, i].ravel())
            b.append(members[:, j].ravel())
        common = {}
        for at in np.flatnonzero(size > COMMON):
            own = ref[first[at] : first[at] + size[at]]
            same = common.setdefault((int(entry[first[at]]) >> 31 & 1, own.tobytes()), [entry[first[at]], own, 0])
            same[2] += 1
        common = [(part, *np.unique(own, return_counts=True), times) for part, own, times in common.values()]
        for _, members, _, _ in common:
            a.append(np.full(len(members) - 1, members[0]))
            b.append(members[1:])
        both = np.unique(np.stack([np.concatenate(a), np.concatenate(b)], axis=1), axis=0)
        both = both[both[:, 0] != both[:, 1]].view(np.int64)
        none = pa.nulls(len(both), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1]), none, none, none], _PROPOSED)
        for part, members, counts, times in common:
            held = np.full(len(members), len(members))
            yield pa.RecordBatch.from_arrays(
                [pa.array(members.view(np.int64)), pa.nulls(len(members), pa.int64()), pa.array(np.full(len(members), part).view(np.int64)),
                 pa.array(held), pa.array(counts * times)], _PROPOSED)

    schema = ", ".join(f"{name} long" for name in _PROPOSED)
    return found.mapInArrow(index, _PACKED).repartition(buckets, "bucket").mapInArrow(pairs, schema)


def _rarest(common: DataFrame, found: DataFrame) -> DataFrame:
    """(part, id): every set in those of its common parts that a partner found nowhere else must meet it in.

    Such a partner shares at least ``need`` of the set's common parts. Of all but the last need - 1, in
    an order that is the same for all sets, it then shares one; parts held by few come first.
    """
    common = common.withColumn("side", F.shiftright("part", 31) % 2).join(found.select(F.col("id").alias("a"), "needs"), "a")
    own = Window.partitionBy("a", "side")
    before = F.sum("weight").over(own.orderBy("held", "part")) - F.col("weight")
    spare = F.sum("weight").over(own) - F.get("needs", F.col("side").cast("int"))
    return common.select("part", F.col("a").alias("id"), before.alias("before"), spare.alias("spare")).where("before <= spare").select("part", "id")


def _sketches(found: DataFrame, suffix: str = "") -> DataFrame:
    """(id, size, cells0, ...) of every set, names ending in ``suffix``: plain columns, which compiled joins compare fastest."""
    cells = [F.coalesce(F.get("sketch", F.lit(i)), F.lit(0)).alias(f"cells{i}{suffix}") for i in range(CELLS // 64)]
    return found.select(F.col("id").alias("id" + suffix), (F.length("grams") / 8).cast("long").alias("size" + suffix), *cells)


def _near(x: str, y: str, percent: int) -> Column:
    """Whether the sets whose columns end in ``x`` and ``y`` can be similar enough by their sizes and sketches."""
    differing = sum((F.bit_count(F.col(f"cells{i}{x}").bitwiseXOR(F.col(f"cells{i}{y}"))) for i in range(CELLS // 64)), F.lit(0))
    a, b = F.col("size" + x), F.col("size" + y)
    most = (a + b) * (100 - percent)
    return (F.abs(a - b) * (100 + percent) <= most) & (differing * (100 + percent) <= most)


def _across(members: DataFrame, found: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that meet in a part of ``members`` (part, id), lie in different groups and can be similar enough.

    Sets meet in many parts. Each carries the LOWEST least of its parts; if two sets have some of
    these in common, only the least of them gives the pair.
    """
    grouped = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select("part", "id", F.coalesce("component", "id").alias("group"))
    largest = grouped.groupBy("part", "group").count().groupBy("part").agg(
        F.max_by("group", F.struct("count", "group")).alias("largest"), F.count(F.lit(1)).alias("groups"))
    lowest = members.groupBy("id").agg(F.slice(F.array_sort(F.collect_set("part")), 1, LOWEST).alias("lowest"))
    one = grouped.join(largest.where("groups > 1").select("part", "largest"), "part").join(_sketches(found), "id").join(lowest, "id")
    other = one.where("group <> largest")
    other = other.toDF(*(name + "_b" for name in other.columns))
    once = (F.col("group") == F.col("largest")) | (F.col("id") < F.col("id_b"))
    first = F.coalesce(F.array_min(F.array_intersect("lowest", "lowest_b")), "part") == F.col("part")
    # all conditions stand inside the join, so that only pairs worth verifying leave it
    on = (F.col("part") == F.col("part_b")) & (F.col("group") != F.col("group_b")) & once & _near("", "_b", percent) & first
    return one.join(other, on).select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")).distinct()


def _plausible(pairs: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (a, b) that sizes and sketches do not rule out."""
    pairs = pairs.select("a", "b").distinct()
    for end in ("a", "b"):
        pairs = pairs.join(_sketches(found, "_" + end).withColumnRenamed("id_" + end, end), end)
    return pairs.where(_near("_a", "_b", percent)).select("a", "b")


def _verified(pairs: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), "<u8"), np.frombuffer(y.as_buffer(), "<u8")
                at = np.searchsorted(y, x)
                at[at == len(y)] = 0
                both = int((y[at] == x).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x = found.select(F.col("id").alias("a"), F.col("grams").alias("x"))
    y = found.select(F.col("id").alias("b"), F.col("grams").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(work, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 75) -> DataFrame:
    """(key, n_shingles, component_id) for every row of ``docs``.

    n_shingles is the size of the row's set of ``n``-word runs; component_id is the least key that
    links reach. Rows without words link with nothing, not even each other. Rows that repeat a key
    keep one result each; a null key is never a component's name unless no member has one.
    """
    docs = docs.select(column(key).alias("doc"), column(text).alias("text"))
    classes = materialize(_classes(docs, n, percent), "classes")
    total = classes.agg(F.sum("size")).first()[0] or 0
    keys = materialize(_candidates(docs, n, percent, total // PART_ENTRIES + 1), "keys")
    found, few = _sets_of(docs, classes, keys, n, percent)
    found = materialize(found, "sets")
    size = found.agg(F.sum(F.length("grams"))).first()[0] or 0
    proposed = materialize(_proposals(found, percent, size // 8 // PART_ENTRIES + 1), "proposed")
    links = materialize(_verified(_plausible(proposed.where("part is null"), found, percent), found, percent), "similar")
    groups = connected(links)
    members = materialize(_rarest(proposed.where("part is not null"), found), "members")
    if not members.isEmpty():
        more = materialize(_verified(_across(members, found, materialize(groups, "groups"), percent), found, percent), "similar")
        if not more.isEmpty():
            groups = connected(links.unionAll(more))
    groups = few.select("id", "key", "key2").join(groups.withColumnRenamed("node", "id"), "id").select("key", "key2", "component")
    named = classes.where("size > 0").groupBy("key", "key2").agg(F.min("doc").alias("least")).join(groups, ["key", "key2"], "left")
    merged = named.where("component is not null").groupBy("component").agg(F.min("least").alias("all"))
    named = named.join(merged, "component", "left").select("key", "key2", F.coalesce("all", "least").alias("component_id"))
    with_words = classes.where("size > 0").join(named, ["key", "key2"]).select("doc", "size", "component_id")
    return with_words.unionAll(classes.where("size = 0").select("doc", "size", F.col("doc").alias("component_id"))).select(
        F.col("doc").alias(key), F.col("size").alias("n_shingles"), "component_id")
