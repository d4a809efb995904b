"""Score texts with a probabilistic suffix tree over words.

The root of the tree is the smoothed word distribution of the corpus. Below it stand contexts of
one, two and more preceding words. A context stays only if the words after it diverge enough from
what the next shorter context predicts, and only below contexts that stay are longer ones tried, as
deep as that leads. A context holds the counts of its followers; the next shorter one shares out
what is left. Each word of a text is scored in the longest context that the tree holds, and a text
ends with an end symbol.

A word's log probability is then a sum: the root's, plus one term for each context that holds it
and one for each follower held there. These terms form a table by hash that grows with the corpus.
Its most frequent entries, few whatever the size of the corpus, go to every executor; all others
are looked up by a join. Filters of limited size keep back most of what the table does not have.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .frames import column
from .text import find_words, mix, slices, text_bytes

COMMON_SHARE = 2e-6  # of all tokens: words and terms that every executor holds
LEAST_TIMES = 10  # occurrences from which a context holds a follower, in a corpus of any size
DIVERGENCE = 12.0  # twice the log-likelihood ratio per held follower below which a context goes
PRIOR = 5.0  # tokens' worth of the shorter context in every context
END = 1  # hash of the end symbol; no word has it but by chance
GATHERED = 4_000_000
FILTER_BITS = 27  # a filter has at most two to the power of this many bits
CONTEXT = 0x5DEECE66D1234567  # tells the hash of a context from that of the same words as a run


class Tree(NamedTuple):
    """Terms (item, value, n) of contexts and followers, the most words before a follower, and the size of the corpus."""

    terms: DataFrame
    depth: int
    tokens: int
    distinct: int


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end symbol after each row, and the row of each."""
    words = find_words(text_bytes(column))
    rows, n = words.rows(), len(words.first) - 1
    out, of = np.full(len(rows) + n, END, np.uint64), np.repeat(np.arange(n), np.diff(words.first) + 1)
    out[np.arange(len(rows)) + rows] = words.hashes
    return out, of


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted value, or -1."""
    if not len(sorted_values):
        return np.full(len(wanted), -1)
    at = np.searchsorted(sorted_values, wanted)
    at[at == len(sorted_values)] = 0
    return np.where(sorted_values[at] == wanted, at, -1)


def _runs(tokens: np.ndarray, length: int) -> list[np.ndarray]:
    """Hashes of the runs of 1 to ``length`` tokens that end at each token, after an end put first; 0 if an end lies inside."""
    stream = np.concatenate([np.array([END], np.uint64), tokens])
    at = np.arange(len(stream))
    before = np.concatenate([[0], np.maximum.accumulate(np.where(stream == END, at, 0))[:-1]])
    out = [stream]
    for n in range(2, length + 1):
        run = np.zeros_like(stream)
        run[1:] = _joined(out[-1][:-1], out[-1][1:])
        out.append(np.where(at - n + 1 >= before, run, np.uint64(0)))
    return out


def _joined(context: np.ndarray, short: np.ndarray) -> np.ndarray:
    """Hash of a run from those of the run without its last and without its first token."""
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + short)


def _filter(items: DataFrame) -> np.ndarray:
    """Two bits for every item, placed by its highest bits and the next ones: 16 to 32 bits an item, up to a fixed size."""
    size = min(FILTER_BITS, max(10, items.count().bit_length() + 4))
    both = F.array(*[F.shiftrightunsigned(x, 64 - size) for x in (F.col("item"), F.shiftleft("item", size))])
    places = items.select(F.explode(both).alias("p")).withColumn("at", F.shiftright("p", 6))
    found = places.groupBy("at").agg(F.expr("bit_or(shiftleft(1L, cast(p & 63 as int)))").alias("bits")).toArrow()
    out = np.zeros(1 << (size - 6), np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint64)


def _passes(bits: np.ndarray, items: np.ndarray) -> np.ndarray:
    size = len(bits).bit_length() + 5

    def marked(x: np.ndarray) -> np.ndarray:
        p = x >> np.uint64(64 - size)
        return (bits[p >> np.uint64(6)] >> (p & np.uint64(63)) & np.uint64(1)).astype(bool)

    out = marked(items)
    out[out] = marked(items[out] << np.uint64(size))
    return out


def _vocabulary(texts: DataFrame) -> DataFrame:
    """(item, n) of all words."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def flush() -> pa.RecordBatch:
            items, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(items.view(np.int64)), pa.array(n)], ["item", "n"])

        for batch in slices(batches):
            waiting.append(_tokens(batch.column("text"))[0])
            size += len(waiting[-1])
            if size >= GATHERED:
                yield flush()
                waiting, size = [], 0
        if waiting:
            yield flush()

    return texts.mapInArrow(work, "item long, n long").groupBy("item").agg(F.sum("n").alias("n"))


def _followers(texts: DataFrame, length: int, counted: DataFrame, kept: DataFrame) -> DataFrame:
    """(context, short, item, n) of the runs of ``length`` tokens that are frequent enough.

    ``context`` is the run without its last token, one of ``counted``; ``short`` the run without its
    first, one of ``kept``.
    """
    shared = texts.sparkSession.sparkContext.broadcast((_filter(counted), _filter(kept)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def flush() -> pa.RecordBatch:
            context, short = (np.concatenate(x) for x in zip(*waiting))
            _, first, n = np.unique(_joined(context, short), return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(context[first].view(np.int64)), pa.array(short[first].view(np.int64)), pa.array(n)], ["context", "short", "n"])

        for batch in slices(batches):
            *_, parts, runs = _runs(_tokens(batch.column("text"))[0], length)
            context, short = parts[:-1], parts[1:]
            fit = np.flatnonzero((runs[1:] != 0) & _passes(shared.value[0], context) & _passes(shared.value[1], short))
            waiting.append((context[fit], short[fit]))
            size += len(fit)
            if size >= GATHERED // 2:
                yield flush()
                waiting, size = [], 0
        if waiting:
            yield flush()

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, short = (batch.column(c).to_numpy().view(np.uint64) for c in ("context", "short"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_joined(context, short).view(np.int64))], ["context", "short", "n", "item"])

    found = texts.mapInArrow(work, "context long, short long, n long").groupBy("context", "short").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") >= LEAST_TIMES).mapInArrow(named, "context long, short long, n long, item long")


def learn(texts: DataFrame, text: str = "text") -> tuple[Tree, DataFrame]:
    """The tree of a corpus, and the counts (item, n) of all its words."""
    texts = texts.select(column(text).alias("text"))
    vocabulary = materialize(_vocabulary(texts), "vocabulary")
    distinct, tokens = vocabulary.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    counted = vocabulary.where(F.col("n") >= LEAST_TIMES)
    kept = counted.select("item", ((F.col("n") + 1) / (tokens + distinct + 1)).alias("p"))
    terms, depth = texts.sparkSession.createDataFrame([], "item long, value double, n long"), 0
    free = F.col("total") - F.col("held") + PRIOR
    left = F.log10(free / (F.col("total") + PRIOR))
    while True:
        found = materialize(_followers(texts, depth + 2, counted, kept), "followers")
        runs = materialize(
            found.join(counted.select(F.col("item").alias("context"), F.col("n").alias("total")), "context")
            .join(kept.select(F.col("item").alias("short"), F.col("p").alias("below")), "short"), "runs")
        gain = F.sum(2 * F.col("n") * F.log(F.col("n") / F.col("total") / F.col("below")))
        contexts = materialize(
            runs.groupBy("context", "total").agg(F.sum("n").alias("held"), F.count(F.lit(1)).alias("size"), gain.alias("gain"))
            .where(F.col("gain") > DIVERGENCE * F.col("size")).select("context", "total", "held"), "contexts")
        if contexts.isEmpty():
            return Tree(materialize(terms, "tree"), depth, int(tokens), int(distinct)), vocabulary
        held = runs.join(contexts.select("context", "held"), "context")
        kept = materialize(held.withColumn("p", (F.col("n") + free * F.col("below")) / (F.col("total") + PRIOR)).select(
            "item", "p", (F.log10(F.col("p") / F.col("below")) - left).alias("value"), "n"), "held")
        terms = terms.unionAll(kept.select("item", "value", "n")).unionAll(
            contexts.select(F.col("context").bitwiseXOR(F.lit(CONTEXT)), left, "total"))
        counted, depth = found.select("item", "n"), depth + 1


def score(docs: DataFrame, tree: Tree, vocabulary: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text and with n_tokens, n_known, base_score and lm_score (log10 probabilities).

    A null text counts as empty: the end symbol alone. n_known counts tokens seen in the corpus,
    base_score uses the root alone. Columns of those names in ``docs`` are replaced.
    """
    docs = docs.drop("n_tokens", "n_known", "base_score", "lm_score")
    rest = [c for c in docs.columns if c != text]
    whole = float(np.log10(tree.tokens + tree.distinct + 1))
    common = F.col("n") >= max(2.0, COMMON_SHARE * tree.tokens)
    words = vocabulary.select("item", F.log10(F.col("n") + 1).alias("value"), "n")

    def held(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        found = table.where(common).select("item", "value").toArrow()
        items = found["item"].to_numpy().view(np.uint64)
        order = np.argsort(items)
        return items[order], found["value"].to_numpy()[order]

    shared = docs.sparkSession.sparkContext.broadcast((held(words), held(tree.terms), _filter(tree.terms)))
    depth = tree.depth

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (words, logs), (terms, values), bits = shared.value
        for batch in slices(batches):
            tokens, rows = _tokens(batch.column("text"))
            n = batch.num_rows
            at = _find(words, tokens)
            known = at >= 0
            base = np.bincount(rows[known], logs[at[known]], n) - np.bincount(rows, minlength=n) * whole
            more, items, of = np.zeros(n), [tokens[~known]], [rows[~known]]
            runs = _runs(tokens, depth + 1)
            # The tree holds a context only below the next shorter one, and a follower only where the shorter
            # context holds it too. So each length is looked up only where the one before may be in the tree.
            contexts = followers = np.arange(len(tokens))
            for context, run in zip(runs, runs[1:]):
                contexts = contexts[run[1:][contexts] != 0]
                contexts = contexts[_passes(bits, context[contexts] ^ np.uint64(CONTEXT))]
                followers = np.intersect1d(followers, contexts, assume_unique=True)
                followers = followers[_passes(bits, run[1:][followers])]
                for fit, item in ((contexts, context[:-1] ^ np.uint64(CONTEXT)), (followers, run[1:])):
                    at = _find(terms, item[fit])
                    more += np.bincount(rows[fit[at >= 0]], values[at[at >= 0]], n)
                    items.append(item[fit[at < 0]])
                    of.append(rows[fit[at < 0]])
            items, of = np.concatenate(items), np.concatenate(of)
            order = np.argsort(of, kind="stable")
            ends = np.searchsorted(of[order], np.arange(n + 1))
            rare = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(items[order].view(np.int64))).cast(pa.list_(pa.int64()))
            columns = [np.bincount(rows, minlength=n), np.bincount(rows[known], minlength=n), base, base + more]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, columns), rare], ["row", "tokens", "known", "base", "score", "rare"])

    named = docs.select(F.struct(*[column(c) for c in rest], F.lit(0).alias("_")).alias("row"), column(text).alias("text"))
    row = named.schema["row"].dataType.simpleString()
    scored = named.mapInArrow(work, f"row {row}, tokens long, known long, base double, score double, rare array<long>")
    scored = materialize(scored.withColumn("uid", F.monotonically_increasing_id()), "scores")
    table = words.where(~common).select("item", "value", F.lit(1).alias("word")).unionAll(
        tree.terms.where(~common).select("item", "value", F.lit(0).alias("word")))
    found = (
        scored.select("uid", F.explode("rare").alias("item")).join(table, "item")
        .groupBy("uid").agg(F.sum("word").alias("more"), F.sum(F.col("word") * F.col("value")).alias("base_more"), F.sum("value").alias("score_more"))
    )
    rest_of = {c: F.coalesce(c, F.lit(0)) for c in ("more", "base_more", "score_more")}
    return scored.join(found, "uid", "left").select(
        *[F.col("row").getField(c).alias(c) for c in rest], F.col("tokens").alias("n_tokens"), (F.col("known") + rest_of["more"]).alias("n_known"),
        (F.col("base") + rest_of["base_more"]).alias("base_score"), (F.col("score") + rest_of["score_more"]).alias("lm_score"))
