"""Find phrases whose words stand together more often than their parts would by chance.

Phrases grow word by word (Apriori): one can only be frequent if the phrases inside it are. Frequent phrases
are packed into double-array tries. Each task moves a state for every word of its texts at once through a
trie, one word at a time; where a state accepts, the phrase begins there. Accepted phrases that
overlap in all but a word give the candidates of the next length, and in the last pass the accepting states are counted. A trie
holds a bounded number of phrases, and the texts are read once more for each further trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .frames import column
from .text import mix, slices, span_hashes, text_bytes

TRIE_PHRASES = 1_000_000
DIGIT = 10  # a word's number is spelled in digits of so many bits, which keeps the array dense
SLICE_BYTES = (1 << 20) - 1
BLOCK = 64  # counts in a row of a task's vector
MISSES = 20  # rounds that place hardly any state before the arrays grow
SALTS = 64

_BLANK, _BREAK = np.zeros(256, bool), np.zeros(256, bool)
_BLANK[[9, 32]] = True
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Tokens(NamedTuple):
    """Words of texts: their bytes, keys made of group and word, and whether the next word continues the piece."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    linked: np.ndarray
    rows: np.ndarray


def tokens(texts: pa.Array, groups: pa.Array) -> Tokens:
    """Words parted by blanks, in pieces parted by marks and line ends; A-Z counts as a-z."""
    data, offsets = text_bytes(texts)
    solid = np.concatenate([[False], ~(_BLANK | _BREAK)[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # a text's last word ends with it
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    rows = np.searchsorted(offsets, starts, "right") - 1
    breaks = np.append(0, np.cumsum(_BREAK[data]))
    linked = np.zeros(len(starts), bool)
    linked[:-1] = (breaks[starts[1:]] == breaks[ends[:-1]]) & (rows[1:] == rows[:-1])
    names, at = text_bytes(groups)
    of = span_hashes(names, at[:-1], at[1:]) * np.uint64(0x9E3779B97F4A7C15)
    keys = mix(span_hashes(data, starts, ends, fold=True) + of[rows]) if len(starts) else np.zeros(0, np.uint64)
    return Tokens(data, starts, ends, keys.view(np.int64), linked, rows)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", SLICE_BYTES):
        found = tokens(batch.column(1), batch.column(0))
        keys, first, n = np.unique(found.keys, return_index=True, return_counts=True)
        size = (found.ends - found.starts)[first]
        edges = np.append(0, np.cumsum(size))
        place = np.arange(edges[-1]) + np.repeat(found.starts[first] - edges[:-1], size)
        words = pa.LargeStringArray.from_buffers(len(keys), pa.py_buffer(edges), pa.py_buffer(_LOWER[found.data[place]])).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(found.rows[first])), words, pa.array(keys), pa.array(n)], ["of", "word", "key", "n"])


class Trie:
    """Double-array trie of phrases of one length, given as rows of word keys."""

    def __init__(self, phrases: np.ndarray):
        self.phrases, self.words = phrases, np.unique(phrases)
        self.digits = max(1, -(-(len(self.words) - 1).bit_length() // DIGIT))
        self.base, self.check = np.zeros(2 << DIGIT, np.int32), np.full(2 << DIGIT, -1, np.int32)
        self.check[0] = -2  # the root
        state, draw = np.zeros(len(phrases), np.int64), np.random.default_rng(1)
        for word in np.searchsorted(self.words, phrases).T:
            for place in range(self.digits):
                state = self._place(state, self._digit(word, place), draw)
        self.base[state] = np.arange(len(phrases))  # a last state has no cells below it: it names its phrase

    def _digit(self, numbers: np.ndarray, place: int) -> np.ndarray:
        return (numbers >> (DIGIT * (self.digits - 1 - place))) & ((1 << DIGIT) - 1)

    def _place(self, state: np.ndarray, digit: np.ndarray, draw: np.random.Generator) -> np.ndarray:
        """Give every (state, digit) a cell: a state's cells lie at its base plus the digit."""
        edges, of = np.unique((state << DIGIT) | digit, return_inverse=True)
        parents, index, count = np.unique(edges >> DIGIT, return_inverse=True, return_counts=True)
        digit, base = edges & ((1 << DIGIT) - 1), np.zeros(len(parents), np.int64)
        # States with many cells choose first, while there is room. All of about a size try random places at
        # once; those that meet a taken cell, or each other, try again.
        size = np.frexp(count)[1]
        for part in np.unique(size)[::-1]:
            waiting, misses = np.flatnonzero(size == part), 0
            while waiting.size:
                base[waiting] = draw.integers(1, len(self.check) - (1 << DIGIT), len(waiting))
                mine = np.flatnonzero(np.isin(index, waiting, kind="table"))
                cell = base[index[mine]] + digit[mine]
                free = self.check[cell] == -1
                self.check[cell[free]] = mine[free]  # the last claim of a cell holds
                lost = np.zeros(len(parents), bool)
                lost[index[mine[self.check[cell] != mine]]] = True
                lost[index[mine[~free]]] = True
                back = free & lost[index[mine]]
                kept = free & ~back
                self.check[cell[back]] = -1
                self.check[cell[kept]] = parents[index[mine[kept]]]
                again = waiting[lost[waiting]]
                misses += len(again) * 10 > len(waiting) * 9
                if misses > MISSES:
                    misses = 0
                    self.base = np.append(self.base, np.zeros(len(self.base) // 2, np.int32))
                    self.check = np.append(self.check, np.full(len(self.check) // 2, -1, np.int32))
                waiting = again
        self.base[parents] = base
        return (base[index] + digit)[of]

    def begins(self, found: Tokens) -> np.ndarray:
        """Which phrase begins at each word, or -1: all words' states move through the trie together."""
        number = np.searchsorted(self.words, found.keys)
        number[number == len(self.words)] = 0
        known = self.words[number] == found.keys
        at = np.flatnonzero(known)
        state = np.zeros(len(at), np.int64)
        for step in range(self.phrases.shape[1]):
            if step:
                on = found.linked[at + step - 1]
                at, state = at[on], state[on]
                on = known[at + step]
                at, state = at[on], state[on]
            for place in range(self.digits):
                cell = self.base[state] + self._digit(number[at + step], place)
                on = self.check[cell] == state
                at, state = at[on], cell[on]
        out = np.full(len(found.keys), -1, np.int64)
        out[at] = self.base[state]
        return out


def _names(size: int) -> list[str]:
    return [f"w{i}" for i in range(size)]


def _continued(rows: DataFrame, shared: Broadcast, size: int, alone: bool) -> DataFrame:
    """Counts of the trie's phrases, with the last of the columns w0, w1, ... null, and of those a word longer.

    A longer one only counts if its last ``size`` words are a phrase too; a trie that is not ``alone`` cannot tell.
    """
    names = [*_names(size + 1), "n"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        total = np.zeros(len(trie.phrases), np.int64)
        for batch in slices(batches, "text", SLICE_BYTES):
            found = tokens(batch.column(1), batch.column(0))
            phrase = trie.begins(found)
            total += np.bincount(phrase[phrase >= 0], minlength=len(total))
            at = np.flatnonzero((phrase[:-1] >= 0) & ((phrase[1:] >= 0) | (not alone)))
            at = at[at + size < len(phrase)]
            at = at[found.linked[at + size - 1]]
            words, word = np.unique(found.keys[at + size], return_inverse=True)
            pairs, n = np.unique(phrase[at] * (len(words) + 1) + word, return_counts=True)
            first, word = np.divmod(pairs, len(words) + 1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*trie.phrases[first].T, words[word], n)], names)
        seen = np.flatnonzero(total)
        columns = [*map(pa.array, trie.phrases[seen].T), pa.nulls(len(seen), pa.int64()), pa.array(total[seen])]
        yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(work, _schema(names)).groupBy(*names[:-1]).agg(F.sum("n").alias("n"))


def _counted(rows: DataFrame, shared: Broadcast, size: int) -> DataFrame:
    """Counts of the trie's phrases: each task counts accepting states in one vector, and the vectors are summed."""
    cells, names = [f"c{i}" for i in range(BLOCK)], [*_names(size), "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        total = np.zeros(-(-len(trie.phrases) // BLOCK) * BLOCK, np.int64)
        for batch in slices(batches, "text", SLICE_BYTES):
            phrase = trie.begins(tokens(batch.column(1), batch.column(0)))
            total += np.bincount(phrase[phrase >= 0], minlength=len(total))
        total = total.reshape(-1, BLOCK)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T)], ["block", *cells])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, *n = (c.to_numpy() for c in batch.columns)
            n = np.stack(n, axis=1)
            row, cell = np.nonzero(n)
            phrases = shared.value.phrases[block[row] * BLOCK + cell]
            yield pa.RecordBatch.from_arrays([*map(pa.array, phrases.T), pa.array(n[row, cell])], names)

    sums = rows.mapInArrow(count, _schema(["block", *cells])).groupBy("block").agg(*[F.sum(c).alias(c) for c in cells])
    return sums.mapInArrow(spell, _schema(names))


def _schema(names: list[str]) -> str:
    return ", ".join(f"{c} long" for c in names)


def _scan(rows: DataFrame, phrases: DataFrame, size: int, grow: bool, least: int, most: int) -> DataFrame:
    """Counts from ``least`` on of ``phrases`` of ``size`` words in ``rows``, and with ``grow`` of those a word longer."""
    names = _names(size)
    tries = max(1, -(-phrases.count() // most))
    part = F.pmod(F.xxhash64(*names), F.lit(tries))
    found = [rows.sparkSession.createDataFrame([], _schema([*_names(size + grow), "n"]))]
    for i in range(tries):  # one trie at a time is in the tasks' memory; it alone counts its phrases and what follows them
        table = phrases.where(part == i).select(*names).toArrow()
        if table.num_rows:
            trie = rows.sparkSession.sparkContext.broadcast(Trie(np.stack([c.to_numpy() for c in table.columns], axis=1)))
            counts = _continued(rows, trie, size, tries == 1) if grow else _counted(rows, trie, size)
            found.append(materialize(counts.where(F.col("n") >= least), "phrase-counts"))
            trie.destroy()
    return reduce(DataFrame.unionByName, found)


def frequent_phrases(rows: DataFrame, words: DataFrame, most_words: int, least: int, most: int = TRIE_PHRASES) -> DataFrame:
    """All phrases of up to ``most_words`` words that occur ``least`` times or more: their word keys and count."""
    level = words.where(F.col("n") >= least).select(F.col("key").alias("w0"), "n")
    found = level.select(F.array("w0").alias("words"), "n")
    for size in range(1, most_words + 1):
        grow = size < most_words
        counts = _scan(rows, level, size, grow, least, most)
        if grow:
            after = F.col(f"w{size}")
            level, counts = counts.where(after.isNotNull()), counts.where(after.isNull())
        if size > 1:
            found = found.unionByName(counts.select(F.array(*_names(size)).alias("words"), "n"))
    return found


def mine_phrases(docs: DataFrame, group: str, text: str = "text", most_words: int = 3, least: int = 10, top: int = 2000,
                 inside: int = 50, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of 2 to ``most_words`` words of each ``group``, strongest first.

    A phrase of count a, cut into parts of counts l and r, scores floor(10^6 a a / (l r)) at its weakest cut.
    It is left out if a longer phrase that holds it occurs ``inside`` percent as often or more. Returns the
    group, rank, phrase, a, l, r, n (all words of the group) and score. Ties go to the greater a, then by text. Rows without a group form the
    group ``und``; null texts are empty; repeated rows count each time.
    """
    rows = docs.select(F.coalesce(column(group).cast("string"), F.lit("und")).alias("of"), column(text).alias("text"))
    words = materialize(rows.mapInArrow(_word_counts, "of string, word string, key long, n long")
                        .groupBy("of", "word", "key").agg(F.sum("n").alias("n")), "word-counts")
    found = materialize(frequent_phrases(rows, words, most_words, least, trie_phrases), "phrases")
    size = F.size("words")
    longer = found.where(size > 2).select("n", F.explode(F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda i: F.slice("words", i, k))))).alias("words")).groupBy("words").agg(F.max("n").alias("held"))
    kept = found.where(size > 1).join(longer, "words", "left").where(F.coalesce(100 * F.col("held") < inside * F.col("n"), F.lit(True)))
    cuts = kept.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select(F.col("words").alias(side), F.col("n").alias(name)), side)
    # 38 digits hold a million times the square of any count.
    score = F.expr("(1000000 * cast(a as decimal(16, 0)) * cast(a as decimal(16, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    weakest = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    names = words.where(F.col("n") >= least).select("key", "of", "word")
    spelled = weakest.select("words", "a", "cut", F.posexplode("words").alias("i", "key")).join(names, "key").groupBy("words", "a", "cut").agg(
        F.first("of").alias("of"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    order = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    # The best of each share of a group first, so that no task sorts a whole group.
    share = F.pmod(F.xxhash64("words"), F.lit(SALTS))
    best = spelled.withColumn("share", share).withColumn("at", F.row_number().over(Window.partitionBy("of", "share").orderBy(*order))).where(F.col("at") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("of").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    total = words.groupBy("of").agg(F.sum("n").alias("n"))
    return ranked.join(total, "of").select(F.col("of").alias(group), "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
