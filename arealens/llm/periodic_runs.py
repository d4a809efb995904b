"""Find stretches of text that repeat with a period, and collapse each to its first occurrence.

Model loops, broken templates and padded pages repeat the same few words over and over. A run is a
stretch of words equal to the words one period before them, as long as it can be, that holds
``times`` periods or more.

A run of 4 periods p holds a multiple of 3p whose word equals the one p further on, so only the points of such
grids are tried, n / 3p of them for each p. How far a match reaches to either side is answered by
a run-length grammar of the texts, made by recompression (Jez, 2015; I, 2017): blocks of one symbol become a
symbol, then pairs of symbols from two halves of the alphabet, by turns. Equal stretches get equal symbols but at their
ends, so an extension climbs over symbols of growing length and comes down where they differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from .text import Text, Words, find_words, mix, slices, text_bytes

TIMES = 4
LEAST_WORDS = 6
RUNS = ArrayType(StructType().add("start", "long").add("length", "long").add("period", "long"))
SALTS = 4


class _Level(NamedTuple):
    """One round of compression: symbols, the unit each lies in, where units begin, and whether they are blocks."""

    symbols: np.ndarray
    unit: np.ndarray
    first: np.ndarray
    blocks: bool


def _names(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


class Grammar:
    """Run-length grammar of a sequence. ``ends`` marks symbols that occur once: texts are parted by
    them, they are never compressed, and the sequence ends with one."""

    def __init__(self, symbols: np.ndarray, ends: np.ndarray):
        self.levels: list[_Level] = []
        symbols, salt = _names(symbols), 0
        while len(symbols) > 2 * ends.sum():
            first = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
            if len(first) < len(symbols):
                count = np.diff(first, append=len(symbols))
                symbols, ends = self._add(symbols, ends, first, symbols[first] * (len(symbols) + 1) + count, True)
            # The halves of the alphabet are drawn; of some draws, the one that makes most pairs counts.
            draws = []
            for _ in range(SALTS):
                salt += 1
                left = (mix(symbols.astype(np.uint64) + np.uint64(salt << 40)) & np.uint64(1)).astype(bool)
                draws.append((left & ~ends)[:-1] & (~left & ~ends)[1:])
            pair = max(draws, key=np.count_nonzero)
            if pair.any():
                first = np.flatnonzero(np.concatenate([[True], ~pair]))
                second = np.where(np.append(pair, False), np.append(symbols[1:], 0) + 1, 0)
                symbols, ends = self._add(symbols, ends, first, (symbols * (int(symbols.max()) + 2) + second)[first], False)
        self.top = symbols

    def _add(self, symbols, ends, first, keys, blocks):
        unit = np.repeat(np.arange(len(first), dtype=np.int32), np.diff(first, append=len(symbols)))
        self.levels.append(_Level(symbols.astype(np.int32), unit, np.append(first, len(symbols)).astype(np.int32), blocks))
        return _names(keys), ends[first]

    def extend(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from each place in ``a`` on equal those from the one in ``b`` on (a differs from b)."""
        a, b = a.copy(), b.copy()
        start, reached = a.copy(), np.full(len(a), len(self.levels))
        live = np.arange(len(a))
        for height, level in enumerate(self.levels):
            x, y = a[live], b[live]
            u, v = level.unit[x], level.unit[y]
            equal = level.symbols[x] == level.symbols[y]
            inside = equal & ((level.first[u] != x) | (level.first[v] != y))
            left_x, left_y = level.first[u + 1] - x, level.first[v + 1] - y
            step = np.where(inside, np.minimum(left_x, left_y), 0)
            a[live], b[live] = x + step, y + step
            stop = ~equal | (inside & (left_x != left_y))
            reached[live[stop]] = height
            live = live[~stop]
            a[live], b[live] = level.unit[a[live]], level.unit[b[live]]
        while live.size:
            live = live[self.top[a[live]] == self.top[b[live]]]
            a[live] += 1
            b[live] += 1
        for height in range(len(self.levels) - 1, -1, -1):
            level = self.levels[height]
            down = np.flatnonzero(reached > height)
            x, y = level.first[a[down]], level.first[b[down]]
            # Units that differ can still begin alike: with a shorter block, or the first half of a pair.
            equal = level.symbols[x] == level.symbols[y]
            shared = np.minimum(level.first[a[down] + 1] - x, level.first[b[down] + 1] - y) if level.blocks else 1
            step = np.where(equal, shared, 0)
            a[down], b[down] = x + step, y + step
        return a - start


def _grid_matches(x: np.ndarray, longest: int, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid points that may lie in a run, with their periods: three words in a row match there."""
    places, periods = [], []
    for p in range(1, longest // times + 1):
        step = (times - 1) * p
        at = np.flatnonzero(x[: len(x) - p : step] == x[p::step]) * step
        at = at[(at > 1) & (at < len(x) - p - 2)]
        if at.size:
            one, two, three, four = (x[at + d] == x[at + d + p] for d in (-2, -1, 1, 2))
            at = at[(one & two) | (two & three) | (three & four)]
            places.append(at)
            periods.append(np.full(len(at), p))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *places]), np.concatenate([none, *periods])


def find_runs(words: np.ndarray, first: np.ndarray, times: int = TIMES, least: int = LEAST_WORDS) -> tuple[np.ndarray, ...]:
    """All runs in rows of word hashes (row i is ``words[first[i]:first[i + 1]]``).

    Returns row, start within the row, length and smallest period of each, in order of row, start and period.
    """
    sizes, none = np.diff(first), np.zeros(0, np.int64)
    if not len(words) or sizes.max() < max(least, times):
        return none, none, none, none
    # Rows one after another, each followed by a symbol of its own, and two such symbols at either end.
    ends = np.zeros(len(words) + len(sizes) + 4, bool)
    ends[[0, 1, -2, -1]] = True
    ends[first[1:] + np.arange(len(sizes)) + 2] = True
    x = np.zeros(len(ends), np.int64)
    x[~ends] = _names(words)
    x[ends] = len(words) + np.arange(ends.sum())
    row = np.concatenate([[-1, -1], np.repeat(np.arange(len(sizes)), sizes + 1), [-1, -1]])
    at, period = _grid_matches(x, int(sizes.max()), times)
    at, period = at[row[at] >= 0], period[row[at] >= 0]
    if not at.size:
        return none, none, none, none
    # The grammar is built over the rows that have such points only.
    asked = np.zeros(len(sizes) + 1, bool)  # the last place stands for row -1
    asked[row[at]] = True
    kept = np.concatenate([[0], np.flatnonzero(asked[row])])
    x, ends, at = x[kept], ends[kept], np.searchsorted(kept, at)
    # A match that would leave its row ends at the row's own symbol; one whose rows differ never starts.
    inside = at + period < len(x)
    at, period = at[inside], period[inside]
    after = Grammar(x, ends).extend(at, at + period)
    before = Grammar(x[::-1], ends[::-1]).extend(len(x) - at, len(x) - at - period)
    start, length = at - before, before + period + after
    long = length >= np.maximum(least, times * period)
    start, length, period = start[long], length[long], period[long]
    # A run meets several points, and those of multiples of its period; the smallest one counts.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[: len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    place, length, period = kept[start[order]], length[order], period[order]
    return row[place], place - 2 - first[row[place]] - row[place], length, period


def _joined(text: Text, words: Words, keep: np.ndarray) -> pa.Array:
    """Each row's kept words, joined by one space."""
    starts, size = words.starts[keep], (words.ends - words.starts)[keep]
    row = words.rows()[keep]
    gap = np.append(False, row[1:] == row[:-1])[: len(row)].astype(np.int64)
    ends = np.cumsum(size + gap)
    out = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    steps = _steps(size)
    out[np.repeat(ends - size, size) + steps] = text.data[np.repeat(starts, size) + steps]
    edges = np.append(0, ends)[np.searchsorted(row, np.arange(len(words.first)))]
    return pa.LargeStringArray.from_buffers(len(words.first) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def _steps(size: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after another."""
    return np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)


def collapse(texts: pa.Array, times: int = TIMES, least: int = LEAST_WORDS) -> tuple[pa.Array, pa.Array]:
    """The runs of every text, and its words without the repetitions."""
    text = text_bytes(texts)
    words = find_words(text, fold=False)
    row, start, length, period = find_runs(words.hashes, words.first, times, least)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, words.first[row] + start + period, 1)
    np.add.at(change, words.first[row] + start + length, -1)
    runs = pa.StructArray.from_arrays([pa.array(v.astype(np.int64)) for v in (start, length, period)], ["start", "length", "period"])
    edges = pa.array(np.searchsorted(row, np.arange(len(words.first))).astype(np.int32))
    return pa.ListArray.from_arrays(edges, runs), _joined(text, words, np.cumsum(change[:-1]) == 0)


def collapse_runs(docs: DataFrame, text: str = "text", times: int = TIMES, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with its columns ``runs`` and ``collapsed``, which replace any of these names.

    ``runs`` lists the runs of at least ``times`` periods and ``least`` words by start and period, in words from 0;
    ``collapsed`` is the text without any word that a run repeats, joined by single spaces. A null text counts as empty.
    All rows stay, and each is judged on its own.
    """
    docs = docs.drop("runs", "collapsed")
    place = docs.columns.index(text)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays([*batch.columns, *collapse(batch.column(place), times, least)],
                                             [*batch.schema.names, "runs", "collapsed"])

    return docs.mapInArrow(work, StructType([*docs.schema.fields]).add("runs", RUNS).add("collapsed", "string"))
