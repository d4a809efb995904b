"""Remove long byte strings that occur more than once in a corpus, exactly.

A string of ``length`` bytes is repeated if it starts anywhere else too, in the same text or in
another. Finding all of them by sorting every suffix of the corpus would move each byte many
times, so the suffixes are sharded by content first:

1. Each string contains an anchor, the run of half its length with the least hash, so equal strings
   have the same anchor at the same place. Anchors that occur once rule out all their strings.
2. Places whose whole surroundings (all strings of the anchor) are equal repeat each other; they
   are counted by hash and their text stays where it is.
3. For anchors with differing surroundings, one example of each goes to the anchor's shard. There
   the suffixes are ranked by prefix doubling: ranks by 2h bytes follow from pairs of ranks by h
   bytes. Suffixes of equal rank by ``length`` bytes are the repeated strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .frames import column
from .text import mix, slices, span_hashes, text_bytes

SHARD_BYTES = 1 << 22
_PLACE = np.uint64((1 << 28) - 1)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors, ascending, and where the first and the last string of each start.

    Every string of ``length`` bytes belongs to one anchor.
    """
    half, n = length // 2, len(data)
    if n < length:
        none = np.zeros(0, np.int64)
        return none, none, none
    starts = np.arange(n - half + 1)
    least = span_hashes(data, starts, starts + half) & ~_PLACE | starts.astype(np.uint64)
    width, reach = 1, length - half + 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if reach > width:
        least = np.minimum(least[: width - reach], least[reach - width :])
    places, first, counts = np.unique(least & _PLACE, return_index=True, return_counts=True)
    return places.astype(np.int64), first, first + counts - 1


def repeated_starts(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each part, where strings of ``length`` bytes start that start elsewhere in the parts too."""
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(parts), np.uint8)
    rank, width = data.astype(np.int64), 1
    while 2 * width <= length:
        pairs = rank[:-width] * (int(rank.max()) + 1) + rank[width:]
        rank, width = np.unique(pairs, return_inverse=True)[1], 2 * width
    starts = np.concatenate([np.arange(e - s, e - length + 1) for s, e in zip(sizes, ends)])
    keys = rank[starts] * (int(rank.max()) + 1) + rank[starts + length - width]
    _, at, times = np.unique(keys, return_inverse=True, return_counts=True)
    found = starts[times[at] > 1]
    cuts = np.searchsorted(found, np.concatenate([[0], ends]))
    return [found[a:b] - (e - s) for a, b, s, e in zip(cuts, cuts[1:], sizes, ends)]


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    gaps = np.flatnonzero(np.diff(starts) > 1)
    return starts[np.concatenate([[0], gaps + 1])], starts[np.concatenate([gaps, [len(starts) - 1]])]


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 400) -> DataFrame:
    """``docs`` with ``text`` cut and the columns n_bytes, n_removed, n_spans, spans and kept_sha256.

    Every byte covered by a repeated string of ``length`` bytes goes; strings are judged on the
    input. ``spans`` lists the removed runs as (start, end) in bytes; where a cut splits a
    character, the text shows a replacement mark, while kept_sha256 is that of the exact bytes. A null
    text counts as empty and stays null. Columns of the new names in ``docs`` are replaced.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "spans", "kept_sha256")
    name = [F.xxhash64("text").alias("key"), F.crc32(F.col("text").cast("binary")).alias("key2")]
    texts = docs.select(column(text).alias("text")).where(F.octet_length("text") >= length).select("text", *name)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            found = []
            for i in range(batch.num_rows):
                own = data[offsets[i] : offsets[i + 1]]
                at, a, b = anchors(own, length)
                hashes = span_hashes(own, np.concatenate([at, a]), np.concatenate([at + length // 2, b + length]))
                same = mix(hashes[len(at) :] + (at - a).astype(np.uint64))
                found.append((np.full(len(at), i), hashes[: len(at)], same, at, a - at, b - at))
            row, anchor, same, at, a, b = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row)), batch.column("key2").take(pa.array(row)), pa.array(anchor.view(np.int64)), pa.array(same.view(np.int64)), pa.array(at), pa.array(a), pa.array(b)],
                ["key", "key2", "anchor", "same", "place", "first", "last"])

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
                own = t.as_py().encode()
                for w in wanted:
                    rows.append((w["anchor"], w["same"], -w["first"], own[w["place"] + w["first"] : w["place"] + w["last"] + length]))
            if rows:
                anchor, same, left, part = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(same), pa.array(left), pa.array(part, pa.binary())], ["anchor", "same", "left", "part"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def flush() -> pa.RecordBatch:
            out = []
            for (anchor, same, left, _), starts in zip(waiting, repeated_starts([w[3] for w in waiting], length)):
                if len(starts):
                    out += [(anchor, same, int(a) - left, int(b) - left) for a, b in zip(*_runs(starts))]
            columns = list(zip(*out)) or [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "same", "first", "last"])

        for batch in batches:  # sorted by anchor, whose examples stay together
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SHARD_BYTES and row[0] != waiting[-1][0]:
                    yield flush()
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[3])
        if waiting:
            yield flush()

    places = materialize(texts.mapInArrow(index, "key long, key2 long, anchor long, same long, place long, first long, last long"), "anchors")
    groups = places.groupBy("anchor", "same").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "key2", "place", "first", "last")).alias("one"))
    several = places.groupBy("anchor").agg(F.min("same").alias("low"), F.max("same").alias("high"), F.count(F.lit(1)).alias("all")).where("all > 1")
    groups = materialize(groups.join(several, "anchor").select("anchor", "same", "n", "one", (F.col("low") != F.col("high")).alias("mixed")), "anchor-groups")
    whole = groups.where("n > 1").select("anchor", "same", "one.first", "one.last")
    wanted = groups.where("mixed").groupBy("one.key", "one.key2").agg(F.collect_list(F.struct("anchor", "same", "one.place", "one.first", "one.last")).alias("wanted"))
    parts = (
        texts.join(wanted, ["key", "key2"]).dropDuplicates(["key", "key2"]).select("text", "wanted")
        .mapInArrow(examples, "anchor long, same long, left long, part binary")
    )
    n = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranked = parts.repartition(n, "anchor").sortWithinPartitions("anchor").mapInArrow(rank, "anchor long, same long, first long, last long")
    runs = (
        places.drop("first", "last").join(whole.unionAll(ranked), ["anchor", "same"])
        .groupBy("key", "key2").agg(F.collect_set(F.struct((F.col("place") + F.col("first")).alias("a"), (F.col("place") + F.col("last")).alias("b"))).alias("runs"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for t, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                data, spans = (t or "").encode(), []
                for a, b in sorted((max(r["a"], 0), min(r["b"] + length, len(data))) for r in runs or []):
                    if b - a < length:
                        continue
                    if spans and a <= spans[-1][1]:
                        spans[-1][1] = max(b, spans[-1][1])
                    else:
                        spans.append([a, b])
                edges = [0, *(x for s in spans for x in s), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((None if t is None else kept.decode(errors="replace"), len(data), len(data) - len(kept), len(spans), spans, hashlib.sha256(kept).hexdigest()))
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.string()]
            names = ["text", "n_bytes", "n_removed", "n_spans", "spans", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array([o[i] for o in out], k) for i, k in enumerate(kinds))], ["row", *names])

    rest = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(*[column(c) for c in rest], F.lit(0).alias("_")).alias("row"), column(text).alias("text")).select("*", *name)
    joined = rows.join(runs, ["key", "key2"], "left").select("row", "text", "runs")
    added = "n_bytes long, n_removed long, n_spans long, spans array<array<long>>, kept_sha256 string"
    done = joined.mapInArrow(cut, f"row {joined.schema['row'].dataType.simpleString()}, text string, {added}")
    return done.select(*[F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns],
                       "n_bytes", "n_removed", "n_spans", "spans", "kept_sha256")
