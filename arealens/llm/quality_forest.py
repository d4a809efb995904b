"""Keep or drop documents by an isolation forest over rule statistics.

Counts such as symbols, repeated lines and repeated word runs are taken over whole texts. A forest
of random splits isolates unusual documents after few splits; a document's mean path length gives
its anomaly. The threshold comes from labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .frames import column
from .text import find_words, mix, slices, span_hashes, text_bytes

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_distinct"]
TREES = 200
TREE_ROWS = 256
STEPS = 100_000  # anomalies are counted in steps of one part in so many
MARGIN = 2.0  # splits reach so far beyond the rows, in their ranges: what lies outside them is isolated soon

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_MARK = np.isin(np.arange(256), list(b"!?.,;:"))


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _earlier(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each item repeats an earlier one of its row; items are in order."""
    key = mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    out = np.ones(len(key), bool)
    out[np.unique(key, return_index=True)[1]] = False
    return out


def counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The rule statistics of every text."""
    text = text_bytes(texts)
    data, offsets = text
    words = find_words(text, fold=False)
    rows, n = words.rows(), len(offsets) - 1
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    solid = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    breaks = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    begins = begins[begins < len(data)]
    stops = np.concatenate([begins[1:], [len(data)]]) if len(begins) else begins
    stops = stops - ((stops > begins) & (data[stops - 1] == 10)) if len(begins) else stops
    filled = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, begins)
    begins, stops = begins[filled], stops[filled]
    line_rows = np.searchsorted(offsets, begins, "right") - 1
    again = _earlier(line_rows, span_hashes(data, begins, stops))
    repeated = np.zeros(len(rows), bool)
    if len(rows) > 2:
        h = words.hashes
        runs = mix(h[:-2] * np.uint64(3) + mix(h[1:-1]) * np.uint64(5) + mix(mix(h[2:])) + rows[:-2].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        whole = np.flatnonzero(rows[:-2] == rows[2:])
        _, at, times = np.unique(runs[whole], return_inverse=True, return_counts=True)
        for i in range(3):
            repeated[whole[times[at] > 1] + i] = True
    found = [np.diff(words.first), _per_row(solid & (data & 0xC0 != 0x80), offsets), _per_row(_IS_SYMBOL[data], offsets),
             np.bincount(line_rows[again], minlength=n), np.bincount(rows[repeated], minlength=n), np.bincount(line_rows, minlength=n),
             _per_row((data >= 65) & (data <= 90), offsets), _per_row(_IS_MARK[data], offsets), np.bincount(rows[~_earlier(rows, words.hashes)], minlength=n)]
    return dict(zip(COUNTS, (f.astype(np.int64) for f in found)))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text and with its statistics; columns of those names are replaced."""
    docs = docs.drop(*COUNTS)
    place, rest = docs.columns.index(text), [f for f in docs.schema.fields if f.name != text]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = counts(batch.column(place))
            kept = [i for i in range(batch.num_columns) if i != place]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *map(pa.array, found.values())],
                                             [*(batch.schema.names[i] for i in kept), *COUNTS])

    schema = StructType(rest)
    for name in COUNTS:
        schema = schema.add(name, "long")
    return docs.mapInArrow(work, schema)


def features(found: dict[str, np.ndarray]) -> np.ndarray:
    """What the forest splits on: shares and rates, so that long texts are not unusual as such."""
    c = {k: np.asarray(v, float) for k, v in found.items()}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.stack([c["word_chars"] / words / 10, c["n_symbols"] / words, c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
                     c["n_repeat_words"] / words, c["n_upper"] / chars, c["n_marks"] / words], axis=1)


class Forest(NamedTuple):
    """Trees as arrays over (tree, node): the feature, its split, and at leaves (feature -1) the path length."""

    feature: np.ndarray
    split: np.ndarray
    length: np.ndarray
    threshold: float = 1.0


def _average(n: int) -> float:
    """Mean path length of an unsuccessful search among n rows."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow(rows: np.ndarray, trees: int = TREES, seed: int = 5) -> Forest:
    """A forest of random splits over random subsets of ``rows``; node i has the children 2i + 1 and 2i + 2."""
    draw = np.random.default_rng(seed)
    size = min(TREE_ROWS, len(rows))
    depth = int(np.ceil(np.log2(max(size, 2))))
    nodes = 2 ** (depth + 1) - 1
    feature, split, length = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for t in range(trees):
        waiting = [(0, 0, rows[draw.choice(len(rows), size, replace=False)])]
        while waiting:
            node, level, part = waiting.pop()
            if level == depth or len(part) < 2:
                length[t, node] = level + _average(len(part))
                continue
            f = feature[t, node] = draw.integers(rows.shape[1])
            low, high = part[:, f].min(), part[:, f].max()
            at = split[t, node] = draw.uniform(low - MARGIN * (high - low) - 1e-3, high + MARGIN * (high - low) + 1e-3)
            waiting += [(2 * node + 1, level + 1, part[part[:, f] <= at]), (2 * node + 2, level + 1, part[part[:, f] > at])]
    return Forest(feature, split, length)


def anomaly(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """0 to 1 for each row; the shorter its paths, the higher."""
    total, levels = np.zeros(len(rows)), int(np.log2(forest.feature.shape[1] + 1))
    every = np.arange(len(rows))
    for feature, split, length in zip(forest.feature, forest.split, forest.length):
        node = np.zeros(len(rows), np.int64)
        for _ in range(levels - 1):
            f = feature[node]
            node = np.where(f < 0, node, 2 * node + 1 + (rows[every, f] > split[node]))
        total += length[node]
    return 2.0 ** (-total / len(forest.feature) / max(_average(TREE_ROWS), 1e-9))


def fit(stats: DataFrame, label: str = "quality", lost: float = 0.005) -> Forest:
    """Grow the forest on good labelled rows and set its threshold on all other labelled rows.

    ``stats`` has the statistics and the label (1: good, 0: bad). Each tree isolates a few random rows,
    drawn from one half of the good ones. The threshold is the one with the most rows right, among
    those at which at most the share ``lost`` of the other half goes. Without good rows, everything is kept.
    """
    order = F.xxhash64(*COUNTS)
    named = stats.select(column(label).cast("int").alias("label"), *COUNTS).where("label in (0, 1)")
    named = named.withColumn("grows", (F.col("label") == 1) & (order % 2 == 0))

    def drawn(rows: DataFrame) -> np.ndarray:
        found = rows.select(COUNTS).orderBy(order, *COUNTS).limit(TREES * TREE_ROWS).toArrow()
        return features({c: found[c].to_numpy() for c in COUNTS})

    good = drawn(named.where("grows"))
    if not len(good):
        good = drawn(named.where("label = 1"))
    if not len(good):
        return Forest(np.full((1, 1), -1), np.zeros((1, 1)), np.ones((1, 1)), 2.0)
    forest = grow(good)
    steps = judge(named, forest).groupBy(F.floor(F.col("anomaly") * STEPS).alias("step")).agg(
        F.count_if((F.col("label") == 1) & ~F.col("grows")).alias("fine"), F.count_if("grows").alias("grown"), F.count_if(F.col("label") == 0).alias("odd"))
    step, fine, grown, odd = (c.to_numpy() for c in steps.orderBy("step").toArrow().columns)
    fine = fine if fine.any() else grown
    gone, caught = (1 - np.cumsum(n) / max(n.sum(), 1) for n in (fine, odd))
    best = np.argmax(np.where(gone <= lost, caught - gone, -1))
    return forest._replace(threshold=float(np.nextafter((step[best] + 1) / STEPS, 0)))


def judge(stats: DataFrame, forest: Forest) -> DataFrame:
    """``stats`` with ``anomaly`` and ``unusual`` (above the threshold); columns of those names are replaced."""
    stats = stats.drop("anomaly", "unusual")
    shared = stats.sparkSession.sparkContext.broadcast(forest)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = anomaly(shared.value, features({c: batch.column(c).to_numpy() for c in COUNTS})) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found), pa.array(found > shared.value.threshold)],
                                             [*batch.schema.names, "anomaly", "unusual"])

    return stats.mapInArrow(work, StructType(list(stats.schema.fields)).add("anomaly", "double").add("unusual", "boolean"))
