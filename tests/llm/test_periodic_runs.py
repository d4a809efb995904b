import random
import re

import numpy as np
import pyarrow as pa

from arealens.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(words, times=4, least=6):
    """Runs found by comparing every stretch of every period, smallest periods first."""
    found = {}
    for p in range(1, len(words) // times + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least, times * p):
                found.setdefault((i, j + p - i), p)
            i = max(j, i + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts(count, seed):
    draw = random.Random(seed)
    out = []
    for _ in range(count):
        words = []
        while len(words) < draw.choice([0, 3, 6, 30, 120]):
            part = [draw.choice(["a", "b", "cé", "日"]) for _ in range(draw.randint(1, 9))]
            words += part * draw.choice([1, 1, 1, 3, 4, 6]) + part[: draw.randint(0, len(part))]
        out.append(draw.choice(["", " ", "\n"]) + draw.choice([" ", "\t\n", "  "]).join(words))
    return out


def test_equals_comparing_by_hand():
    rows = texts(1500, 3)
    runs, kept = periodic_runs.collapse(pa.array([*rows, None]))
    for text, found, rest in zip([*rows, ""], runs.to_pylist(), kept.to_pylist()):
        words = WORD.findall(text)
        want = by_hand(words)
        assert [(r["start"], r["length"], r["period"]) for r in found] == want, text
        assert rest == collapsed(words, want)


def test_extensions_equal_comparing_symbol_by_symbol():
    draw = np.random.default_rng(4)
    for size in (40, 700):
        x = np.concatenate([draw.integers(0, 2, size), np.tile(draw.integers(0, 3, 7), size // 7), [99]])
        ends = x == 99
        a, b = draw.integers(0, len(x), (2, 400))
        a, b = a[a != b], b[a != b]
        got = periodic_runs.Grammar(x, ends).extend(a, b)
        for i, j, n in zip(a, b, got):
            same = x[i : len(x) - max(j - i, 0)][: len(x) - j] == x[j:][: len(x) - i]
            assert n == (len(same) if same.all() else int(np.argmin(same)))


def test_long_text_and_odd_tables(spark):
    long = "x y z " * 60_000 + "end"
    rows = [(1, "s", long, 1), (1, "s", long, 1), (2, None, None, None), (3, "s", "", 2), (4, "s", "a a a a a b", 3), (5, "s", "a a a a a a", 3)]
    df = spark.createDataFrame(rows, "doc_id int, source string, text string, runs int")
    out = periodic_runs.collapse_runs(df).orderBy("doc_id").collect()
    assert [r.collapsed for r in out] == ["x y z end", "x y z end", "", "", "a a a a a b", "a"]
    assert [tuple(x) for x in out[0].runs] == [(0, 180_000, 3)] and out[4].runs == [] and out[5].text == "a a a a a a"
    assert periodic_runs.collapse_runs(df.limit(0)).count() == 0
