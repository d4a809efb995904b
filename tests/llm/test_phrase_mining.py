import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from arealens.llm import phrase_mining


def by_hand(rows, least=10, top=2000, inside=50, most=3):
    counts = defaultdict(Counter)
    total = Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, most + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in found.items():
            around = [b for q, b in found.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= inside * a for b in around):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def table(count, seed=5):
    draw = random.Random(seed)
    words = ["the", "The", "of", "new", "york", "city", "é", "日本", "x"] + [f"w{i}" for i in range(30)]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]
    rows = []
    for _ in range(count):
        parts = [draw.choice(["new york city", "new york", "of the", draw.choice(words), draw.choice(words)]) for _ in range(draw.randint(0, 30))]
        rows.append((draw.choice(["en", "en", "en", "de", None]), "".join(p + draw.choice(marks) for p in parts)))
    return [*rows, ("en", None), ("fr", ""), (None, "a b " * 500)]


@pytest.mark.parametrize("trie_phrases, top", [(1_000_000, 2000), (7, 15)])
def test_equals_counting_by_hand(spark, trie_phrases, top):
    rows = table(600)
    docs = spark.createDataFrame([(t, g, 1) for g, t in rows], "text string, lang string, n int").repartition(3)
    found = phrase_mining.mine_phrases(docs, "lang", top=top, trie_phrases=trie_phrases)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == by_hand(rows, top=top)


def test_longer_phrases_and_empty_tables(spark):
    rows = table(300, 6)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, phrase_mining.mine_phrases(docs, "lang", most_words=4, least=5).collect())) == by_hand(rows, least=5, most=4)
    assert phrase_mining.mine_phrases(docs.limit(0), "lang").count() == 0
    assert phrase_mining.mine_phrases(docs, "lang", least=10**6).count() == 0


def test_trie_accepts_its_phrases_only():
    draw = np.random.default_rng(2)
    words = np.unique(draw.integers(-(2**60), 2**60, 5000))
    phrases = np.unique(np.stack([words[draw.zipf(1.3, 40_000) % len(words)], words[draw.integers(0, len(words), 40_000)]], axis=1), axis=0)
    kept, other = phrases[::2], phrases[1::2]
    trie = phrase_mining.Trie(kept)
    for part, want in ((kept, np.arange(len(kept))), (other, np.full(len(other), -1))):
        keys = part.ravel()
        linked = np.tile([True, False], len(part))
        found = trie.begins(phrase_mining.Tokens(None, None, None, keys, linked, None))
        assert (found[::2] == want).all() and (found[1::2] == -1).all()


def test_words_are_parted_like_the_text():
    found = phrase_mining.tokens(pa.array(["Ab c.d", None, "", "e", "f g"]), pa.array(["x", "x", None, "x", "y"]))
    assert found.linked.tolist() == [True, False, False, False, True, False]
    assert found.rows.tolist() == [0, 0, 0, 3, 4, 4]
