"""Nearest vectors by largest inner product, through shifted Hilbert curves.

Vectors near each other are often near each other on a space-filling curve. Every vector is
projected to a few dimensions, several times at random, and each projection, shifted, is ordered
along a Hilbert curve. Spark range-partitions and ranks the orderings and cuts them into short
blocks; a query is compared with the blocks around its own, by exact inner products, and its
results from all curves are merged.

A long vector can have the largest inner product without pointing the query's way. All are
therefore scaled by the greatest length and lifted onto a sphere by one more coordinate, where the
nearest point is the one of the largest inner product; queries lie on it where that coordinate is 0.

Equal vectors stand on the curves once, with their smallest ids, so that a large group of copies
neither fills the blocks nor hides its own first members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import group_rank
from ..sources.tables import materialize
from .frames import column

CURVES = 32
DIMENSIONS = 8
BITS = 4
BLOCK = 1024
SHARE = 64  # a window reaches at least one part in so many of all rows to either side


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of rows of cell coordinates, each of ``bits`` bits; at most 63 bits in all.

    The coordinates are turned bit by bit, from the highest, into the frame of the sub-cube that
    the curve enters; their Gray code, read across dimensions, is the position.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            upper = (x[i] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            key = key << 1 | x[i] >> level & 1
    return key


def _matrix(vectors: pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def curve_keys(points: DataFrame, size: int, longest: float, curves: int, seed: int) -> DataFrame:
    """(curve, uid, asks, key) of every point on every curve.

    ``size`` is the number of components of the vectors and ``longest`` their greatest length.
    """
    draw = np.random.default_rng(seed)
    turns = draw.normal(size=(curves, size + 1, DIMENSIONS))
    shifts = draw.uniform(0, 1, (curves, DIMENSIONS))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, asks = _matrix(batch.column("vector")), batch.column("asks").to_numpy(zero_copy_only=False)
            x = x / np.where(asks, np.linalg.norm(x, axis=1), longest)[:, None]
            lift = np.where(asks, 0, np.sqrt(np.maximum(1 - (x * x).sum(axis=1), 0)))
            x = np.column_stack([x, lift])
            for curve in range(curves):
                cells = np.floor(((x @ turns[curve]) / 6 + 0.5 + shifts[curve] / 4) / 1.25 * (1 << BITS)).clip(0, (1 << BITS) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), curve, np.int32)), batch.column("uid"), batch.column("asks"), pa.array(hilbert_keys(cells, BITS))],
                    ["curve", "uid", "asks", "key"])

    return points.select("uid", "asks", "vector").mapInArrow(work, "curve int, uid long, asks boolean, key long")


def _distinct(rows: DataFrame, most: int) -> DataFrame:
    """(a, b, uid, id, vector, members): each different vector with its first ``most`` rows by id."""
    first = Window.partitionBy("a", "b").orderBy("id", "uid")
    few = rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= most)
    return few.groupBy("a", "b").agg(
        F.min("uid").alias("uid"), F.min("id").alias("id"), F.first("vector").alias("vector"), F.collect_list(F.struct("id", "uid")).alias("members"))


def nearest(vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20,
            curves: int = CURVES, seed: int = 3) -> DataFrame:
    """(query_id, rank, vec_id, score): for rows that meet ``queries``, the k nearest other rows found.

    The score is the inner product in double precision; ties go to the smaller key. Vectors that
    are null, empty or zero, hold null or non-finite components, or differ in length from the
    longest take no part, nor do rows without a key.
    """
    v = F.transform(column(vector), lambda x: x.cast("double") + 0.0)  # no negative zeros
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = materialize(
        vectors.select(column(key).cast("long").alias("id"), F.coalesce(queries, F.lit(False)).alias("asked"), v.alias("vector"))
        .where(F.col("id").isNotNull() & F.coalesce(fine, F.lit(False)))
        .withColumns({"uid": F.monotonically_increasing_id(), "a": F.xxhash64("vector"), "b": F.xxhash64(F.lit(1), "vector")}), "vectors")
    size = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(1))).first()[0]
    rows = rows.where(F.size("vector") == size)
    different = materialize(_distinct(rows, k + 1), "different-vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest, n = different.agg(F.coalesce(F.max(length), F.lit(1.0)), F.count(F.lit(1))).first()
    asking = rows.where("asked").select("a", "b", "id", "uid")
    asking = materialize(asking.join(different.select("a", "b", F.col("uid").alias("query")), ["a", "b"]).drop("a", "b"), "queries")

    points = different.select("uid", "id", "vector", F.lit(False).alias("asks"))
    points = points.unionAll(points.join(asking.select(F.col("query").alias("uid")).distinct(), "uid", "left_semi").withColumn("asks", F.lit(True)))
    reach = -(-n // (SHARE * BLOCK))
    ranked = group_rank(curve_keys(points, size, longest, curves, seed), ["curve"], [F.col("key"), F.col("uid"), F.col("asks")], "place")
    block = F.floor((F.col("place") - 1) / BLOCK)
    around = F.when(F.col("asks"), F.sequence(F.greatest(block - reach, F.lit(0)), block + reach)).otherwise(F.array(block))
    placed = ranked.select("curve", "uid", "asks", F.explode(around).alias("block")).join(points, ["uid", "asks"])

    def compare(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        uid, ids, x = table["uid"].to_numpy(), table["id"].to_numpy(), _matrix(table["vector"])
        u, i, y = uid[~asks], ids[~asks], x[~asks]
        widest = np.linalg.norm(y, axis=1).max(initial=0)
        out = []
        for q in np.flatnonzero(asks) if len(u) else []:
            rough = y @ x[q]  # summed in another order than the scores, so those near the limit are looked at again
            least = np.partition(rough, -k - 1)[-k - 1] if len(rough) > k else -np.inf
            near = np.flatnonzero(rough >= least - 1e-12 * widest * np.linalg.norm(x[q]))
            scores = (y[near] * x[q]).sum(axis=1)
            best = np.lexsort((i[near], -scores))[: k + 1]
            out.append((uid[q], u[near[best]], i[near[best]], scores[best]))
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.float64())]
        return pa.table([pa.array([o[j] for o in out], kind) for j, kind in enumerate(kinds)], ["query", "uids", "ids", "scores"])

    def merge(table: pa.Table) -> pa.Table:
        uid, ids, scores = (table[c].combine_chunks().flatten().to_numpy() for c in ("uids", "ids", "scores"))
        _, once = np.unique(uid, return_index=True)
        best = once[np.lexsort((ids[once], -scores[once]))][: k + 1]
        return pa.table({"query": np.full(len(best), table["query"][0].as_py()), "uid": uid[best], "score": scores[best]})

    found = placed.groupBy("curve", "block").applyInArrow(compare, "query long, uids array<long>, ids array<long>, scores array<double>")
    found = found.groupBy("query").applyInArrow(merge, "query long, uid long, score double")
    # k + 1 different vectors hold the k + 1 nearest rows, and a query is at most one of these
    member = F.transform("members", lambda m: F.struct((-F.col("score")).alias("far"), m["id"].alias("id"), m["uid"].alias("uid")))
    lists = found.join(different.select("uid", "members"), "uid").groupBy("query").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list(member))), 1, k + 1).alias("near"))
    others = F.slice(F.filter("near", lambda m: m["uid"] != F.col("own")), 1, k)
    return (
        asking.select("query", F.col("id").alias("query_id"), F.col("uid").alias("own")).join(lists, "query")
        .select("query_id", F.posexplode(others).alias("at", "row"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("row.id").alias("vec_id"), (-F.col("row.far")).alias("score"))
    )
