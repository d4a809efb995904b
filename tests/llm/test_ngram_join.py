import random

import pyarrow as pa
import pytest

from arealens.llm import ngram_join

SCHEMA = "doc_id long, text string, key string, size int"


def grams(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute(rows, n, percent):
    """(size, least id reachable by links) of every row, by comparing all pairs."""
    own = [grams(r[1], n) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(own[i] & own[j])
            if both and 100 * both >= percent * len(own[i] | own[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in set(group)}
    return sorted((r[0], len(o), least[g]) for r, o, g in zip(rows, own, group))


def table(seed, copies):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(500)]
    passage = " ".join(draw.choices(words, k=40))
    rows = []
    for _ in range(25):
        base = draw.choices(words, k=draw.choice([1, 3, 5, 8, 30, 90]))
        for _ in range(draw.choice([1, 1, 2, copies])):
            text = list(base)
            for _ in range(draw.randint(0, 3)):
                text[draw.randrange(len(text))] = draw.choice(words)
            rows.append((len(rows), " ".join(text) + draw.choice(["", " ", " " + passage]), None, 1))
    rows += [(900, None, None, None), (901, "", None, None), (902, " \n\t", None, None), (903, "W1 w2", None, None), (904, "w1\tW2 ", None, None)]
    return rows


@pytest.mark.parametrize(("n", "percent", "copies", "common"), [(5, 75, 6, 32), (5, 75, 25, 4), (3, 60, 12, 3)])
def test_equals_comparing_all_pairs(spark, monkeypatch, n, percent, copies, common):
    monkeypatch.setattr(ngram_join, "COMMON", common)
    rows = table(n + copies, copies)
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, SCHEMA), n=n, percent=percent).collect()
    assert sorted(map(tuple, found)) == brute(rows, n, percent)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c d e f", None, 1), (1, "a b c d e f", None, 1), (None, "x", None, 1)]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 2, 1), (1, 2, 1), (None, 1, None)]
    assert ngram_join.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_columns_are_hashed_in_pieces(monkeypatch):
    texts = pa.array([f"{i} one two three four {i} five six" if i % 7 else None for i in range(200)])
    whole, first = ngram_join.sets(texts, 5)
    taken, find_words = [], ngram_join.find_words
    monkeypatch.setattr(ngram_join, "find_words", lambda text: taken.append(len(text.data)) or find_words(text))
    monkeypatch.setattr(ngram_join, "HASHED_BYTES", 500)
    found, begins = ngram_join.sets(texts, 5)
    assert len(taken) > 10 and max(taken) <= 500
    assert found.tolist() == whole.tolist() and begins.tolist() == first.tolist() and len(first) == 201
