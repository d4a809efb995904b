"""Score documents for toxicity with a small bidirectional gated recurrent network.

A word enters the network as the sum of up to four embeddings: of the word itself and of its
characters (the first five, the first four and the last three bytes). Two gated recurrent layers
read a window of words from both ends; attention pools their states into one logit. Every document
is covered by overlapping windows, and its highest window, calibrated on labelled documents, gives
the score. The network is trained in NumPy on a bounded sample of labelled documents; scoring runs
over whole texts inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..sources.tables import materialize
from .frames import column
from .text import Text, Words, find_words, mix, slices, text_bytes

WINDOW = 32
STRIDE = 16
HIDDEN = 8
EMBEDDED = 8
SAMPLE = 1200  # labelled documents of each class to learn from, at most
SLOW = 0.0003  # learning rate of the embeddings, which start from the inputs' log-odds
SEEN_IN = 4  # documents in which an input must occur to get an embedding


def _inputs(text: Text, words: Words) -> np.ndarray:
    """Hashes of each word's four inputs."""
    data, last = np.append(text.data, np.zeros(8, np.uint8)), len(text.data) - 1
    lower = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    size, out = words.ends - words.starts, [words.hashes]
    for salt, count, back in ((1, 5, False), (2, 4, False), (3, 3, True)):
        begin = np.maximum(words.ends - count, words.starts) if back else words.starts
        total = np.full(len(size), salt, np.uint64)
        for i in range(count):
            total = total << np.uint64(8) | np.where(i < size, lower[np.minimum(begin + i, last)], 0).astype(np.uint64)
        out.append(mix(total))
    return np.stack(out, axis=1)


class Model(NamedTuple):
    """Known inputs (sorted hashes), weights of the network, and the calibration of its logits."""

    known: np.ndarray
    weights: dict[str, np.ndarray]
    scale: tuple[float, float]


def _ids(known: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Row of each input's embedding; 0 for unknown ones."""
    at = np.searchsorted(known, inputs)
    at[at == len(known)] = 0
    return np.where(known[at] == inputs, at + 1, 0) if len(known) else np.zeros(inputs.shape, np.int64)


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and row of all overlapping windows; a row of any words has at least one."""
    counts = np.diff(first)
    many = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    rows = np.repeat(np.arange(len(counts)), many)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(many) - many, many)
    return first[rows] + nth * STRIDE, rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _run(w: dict, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple:
    """Logits of windows. x: projected inputs (time, window, 2, 3 * HIDDEN); mask: (time, window)."""
    steps, n = mask.shape
    states = np.zeros((steps, n, 2, HIDDEN), np.float32)
    saved = []
    for way in (0, 1):
        h = np.zeros((n, HIDDEN), np.float32)
        for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
            u = h @ w["u"][way]
            gates = _sigmoid(x[t, :, way, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            c = np.tanh(x[t, :, way, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
            m = mask[t][:, None]
            new = h + m * (1 - z) * (c - h)
            if keep:
                saved.append((way, t, h, u, z, r, c, m))
            h = states[t, :, way] = new
    flat = states.reshape(steps, n, 2 * HIDDEN)
    scores = np.where(mask > 0, flat @ w["v"], -1e9)
    scores = np.exp(scores - scores.max(axis=0))
    attention = scores / scores.sum(axis=0)
    pooled = np.einsum("tn,tnk->nk", attention, flat)
    return pooled @ w["o"] + w["b"], (flat, attention, pooled, saved)


def _gradients(w: dict, ids: np.ndarray, mask: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean logistic loss by back-propagation through time. ids: (time, window, 4)."""
    steps, n = mask.shape
    e = w["e"][ids].sum(axis=2)
    x = (e @ w["w"]).reshape(steps, n, 2, 3 * HIDDEN)
    logit, (flat, attention, pooled, saved) = _run(w, x, mask, True)
    d = (_sigmoid(logit) - target) / n
    g = {k: np.zeros_like(v) for k, v in w.items()}
    g["o"], g["b"] = pooled.T @ d, d.sum(keepdims=True)
    d_pooled = d[:, None] * w["o"]
    d_attention = np.einsum("nk,tnk->tn", d_pooled, flat)
    d_scores = attention * (d_attention - (attention * d_attention).sum(axis=0))
    g["v"] = np.einsum("tn,tnk->k", d_scores, flat)
    d_flat = (attention[..., None] * d_pooled + d_scores[..., None] * w["v"]).reshape(steps, n, 2, HIDDEN)
    dx = np.zeros_like(x)
    carry = np.zeros((2, n, HIDDEN), np.float32)
    for way, t, h, u, z, r, c, m in reversed(saved):
        dh = carry[way] + d_flat[t, :, way]
        dc = dh * m * (1 - z) * (1 - c * c)
        dz = dh * m * (h - c) * z * (1 - z)
        dr = dc * u[:, 2 * HIDDEN :] * r * (1 - r)
        du = np.concatenate([dz, dr, dc * r], axis=1)
        dx[t, :, way] = np.concatenate([dz, dr, dc], axis=1)
        g["u"][way] += h.T @ du
        carry[way] = dh * (1 - m * (1 - z)) + du @ w["u"][way].T
    flat_dx = dx.reshape(steps * n, -1)
    g["w"] = e.reshape(steps * n, -1).T @ flat_dx
    de = flat_dx @ w["w"].T
    for k in range(ids.shape[2]):
        np.add.at(g["e"], ids[..., k].ravel(), de)
    g["e"][0] = 0
    return g


def _window_ids(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Input ids (time, window, 4) and mask of windows that begin at ``starts`` in rows ending at ``ends``."""
    at = starts[None, :] + np.arange(WINDOW)[:, None]
    mask = (at < ends[None, :]).astype(np.float32)
    return ids[np.minimum(at, len(ids) - 1)], mask


def _highest(model: Model, text: Text, table: np.ndarray | None = None) -> np.ndarray:
    """Highest window logit of each row; rows without words get the logit of nothing, -30."""
    words = find_words(text)
    best = np.full(len(words.first) - 1, -30.0)
    if not len(words.hashes):
        return best
    w = model.weights
    table = w["e"] @ w["w"] if table is None else table
    ids = _ids(model.known, _inputs(text, words))
    x = table[ids[:, 0]]
    for k in (1, 2, 3):
        x += table[ids[:, k]]
    starts, rows = windows(words.first)
    for at in range(0, len(starts), 8192):
        s, r = starts[at : at + 8192], rows[at : at + 8192]
        place = s[None, :] + np.arange(WINDOW)[:, None]
        mask = (place < words.first[r + 1][None, :]).astype(np.float32)
        own = x[np.minimum(place, len(x) - 1)].reshape(WINDOW, len(s), 2, 3 * HIDDEN)
        np.maximum.at(best, r, _run(w, own, mask)[0])
    return best


def _texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[Text]:
    """The column in short slices, which bound the memory for its bytes."""
    for batch in slices(iter(pa.table({"text": texts}).to_batches())):
        yield text_bytes(batch.column("text"))


def train(texts: pa.Array, labels: np.ndarray, seed: int = 11, steps: int = 500) -> Model:
    """Fit the network to labelled texts (1: toxic).

    Of a toxic text the window with the strongest inputs is learned as toxic; of others, random
    windows and, in a second half of the training, those that the network scores highest.
    """
    draw = np.random.default_rng(seed)
    inputs, sizes = [np.zeros((0, 4), np.uint64)], [np.zeros(1, np.int64)]
    for text in _texts(texts):
        words = find_words(text)
        inputs.append(_inputs(text, words))
        sizes.append(np.diff(words.first))
    inputs, ends = np.concatenate(inputs), np.cumsum(np.concatenate(sizes))
    rows = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    labels = np.asarray(labels, np.float64)
    toxic = labels.sum()
    if not len(rows) or not 0 < toxic < len(labels):
        share = (toxic + 0.5) / (len(labels) + 1)
        zero = {"e": np.zeros((1, EMBEDDED)), "w": np.zeros((EMBEDDED, 6 * HIDDEN)), "u": np.zeros((2, HIDDEN, 3 * HIDDEN)),
                "v": np.zeros(2 * HIDDEN), "o": np.zeros(2 * HIDDEN), "b": np.zeros(1)}
        return Model(np.zeros(0, np.uint64), {k: v.astype(np.float32) for k, v in zero.items()}, (0.0, float(np.log(share / (1 - share)))))
    known, at = np.unique(inputs, return_inverse=True)
    at = at.reshape(inputs.shape)
    pair = np.unique(np.repeat(rows, 4) * len(known) + at.ravel())
    doc, item = pair // len(known), pair % len(known)
    held, bad = np.bincount(item, minlength=len(known)), np.bincount(item, labels[doc], len(known))
    odds = np.log((bad + 0.5) / (toxic + 1)) - np.log((held - bad + 0.5) / (len(labels) - toxic + 1))
    share, base = np.clip(bad / held, 1e-9, 1 - 1e-9), toxic / len(labels)
    evidence = held * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base)))
    odds *= evidence / (evidence + 8)  # inputs of few documents say little
    use = held >= SEEN_IN
    ids = np.where(use, np.cumsum(use), 0)[at]
    known, odds = known[use], np.concatenate([[0], odds[use]])
    e = draw.normal(0, 0.05, (len(known) + 1, EMBEDDED))
    e[:, 0] = odds / 4
    e[0] = 0
    w = {"e": e, "w": draw.normal(0, 0.4, (EMBEDDED, 6 * HIDDEN)), "u": draw.normal(0, 0.3, (2, HIDDEN, 3 * HIDDEN)),
         "v": draw.normal(0, 0.3, 2 * HIDDEN), "o": draw.normal(0, 0.3, 2 * HIDDEN), "b": np.zeros(1)}
    w = {k: v.astype(np.float32) for k, v in w.items()}
    starts, of = windows(ends)
    strong = np.concatenate([[0], np.cumsum(np.maximum(odds[ids].max(axis=1), 0) ** 2)])
    weight = strong[np.minimum(starts + WINDOW, ends[of + 1])] - strong[starts]
    order = np.lexsort((weight, of))
    top = order[np.append(of[order][1:] != of[order][:-1], True)]
    positive = top[labels[of[top]] == 1]
    negative = np.flatnonzero(labels[of] == 0)
    hard = top[labels[of[top]] == 0]
    if not len(negative):
        negative = hard = positive
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        if step == steps // 2:
            pool = negative[draw.permutation(len(negative))[:40_000]]
            logits = []
            for part in np.array_split(pool, len(pool) // 1000 + 1):
                i, m = _window_ids(ids, starts[part], ends[of[part] + 1])
                logits.append(_run(w, (w["e"][i].sum(axis=2) @ w["w"]).reshape(WINDOW, -1, 2, 3 * HIDDEN), m)[0])
            hard = np.concatenate([hard, pool[np.argsort(-np.concatenate(logits))[:500]]])
        pick = np.concatenate([draw.choice(positive, 48), draw.choice(negative, 48), draw.choice(hard, 32)])
        batch, mask = _window_ids(ids, starts[pick], ends[of[pick] + 1])
        g = _gradients(w, batch, mask, labels[of[pick]].astype(np.float32))
        for k in w:
            first[k] = 0.9 * first[k] + 0.1 * g[k]
            second[k] = 0.99 * second[k] + 0.01 * g[k] ** 2
            w[k] -= (SLOW if k == "e" else 0.01) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
    return Model(known, {k: v.astype(np.float32) for k, v in w.items()}, (1.0, 0.0))


def calibrate(model: Model, texts: pa.Array, labels: np.ndarray) -> Model:
    """Fit the logistic curve from highest window logits to labels on texts not trained on."""
    x = np.concatenate([np.zeros(0), *(_highest(model, text) for text in _texts(texts))])
    y = np.asarray(labels, np.float64)
    if not 0 < y.sum() < len(y) or model.scale[0] == 0:
        return model
    x, toxic = np.clip(x, -12, 12), y.sum()
    y = np.where(y == 1, (toxic + 1) / (toxic + 2), 1 / (len(y) - toxic + 2))  # so that separable labels keep the curve finite
    a, b = 0.0, float(np.log((toxic + 1) / (len(y) - toxic + 1)))
    for _ in range(30):
        p = 1 / (1 + np.exp(-(a * x + b)))
        d = p * (1 - p) + 1e-9
        hessian = np.array([[(d * x * x).sum() + 0.1, (d * x).sum()], [(d * x).sum(), d.sum() + 0.1]])
        step = np.linalg.solve(hessian, [((p - y) * x).sum() + 0.1 * a, (p - y).sum() + 0.1 * b])
        a, b = a - step[0], b - step[1]
    return model._replace(scale=(float(a), float(b)))


def training_rows(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                  sample: int = SAMPLE) -> DataFrame:
    """(text, label): at most ``sample`` different texts of each class, picked by their hash.

    Rows are picked by key and hash alone; only then are the texts of those few fetched. Copies of a
    text count once in a class. Rows without a key, text or label are left out.
    """
    hashed = docs.where(column(text).isNotNull()).select(column(key).alias("key"), F.xxhash64(column(text)).alias("hash"))
    marked = labels.select(column(key).alias("key"), column(label).cast("int").alias("label")).where("label in (0, 1)")
    once = hashed.join(marked, "key").groupBy("label", "hash").agg(F.min("key").alias("key"))
    clean, toxic = (once.where(F.col("label") == c).orderBy("hash").limit(sample) for c in (0, 1))
    picked = materialize(clean.unionAll(toxic), "training-rows")
    texts = docs.select(column(key).alias("key"), column(text).alias("text"), F.xxhash64(column(text)).alias("hash"))
    found = texts.join(F.broadcast(picked), ["key", "hash"])  # two samples at most
    return found.groupBy(F.col("label").alias(label), "hash").agg(F.first("text").alias(text)).drop("hash")


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> Model:
    """Train on at most ``sample`` labelled rows of each class, picked by the hash of their text.

    Two thirds train the network, the others calibrate it. Rows without a label are left out.
    """
    rows = labelled.select(column(text).alias("text"), column(label).cast("int").alias("label")).where("label in (0, 1)")
    parts = [rows.where(F.col("label") == c).orderBy(F.xxhash64("text"), "text").limit(sample).toArrow() for c in (0, 1)]
    table = pa.concat_tables(parts)
    labels = table["label"].to_numpy()
    last = np.arange(len(labels)) % 3 == 2
    model = train(table["text"].filter(pa.array(~last)), labels[~last])
    return calibrate(model, table["text"].filter(pa.array(last)), labels[last])


def score(docs: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with each whole text's score, 0 to 1; an empty or null text scores lowest.

    A column of that name in ``docs`` is replaced.
    """
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        table = known.weights["e"] @ known.weights["w"]
        for batch in slices(batches, text):
            a, b = known.scale
            best = np.clip(_highest(known, text_bytes(batch.column(place)), table), -12, 12)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-(a * best + b))))], [*batch.schema.names, name])

    return docs.mapInArrow(work, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def held_out(key: Column) -> Column:
    """Rows kept out of the training, a third by the checksum of their key."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1
