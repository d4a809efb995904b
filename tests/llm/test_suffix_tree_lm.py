import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from arealens.llm import suffix_tree_lm as lm

SCHEMA = "doc_id long, text string, uid string, item int"


def corpus(n, seed):
    """Two made-up languages, so that a word tells which words follow."""
    draw = random.Random(seed)
    return [(i, " ".join(["A", "x"][i % 2] + draw.choice("bcdefgh") for _ in range(draw.randint(0, 60))) + f" r{i}", "u", 1) for i in range(n)]


def test_base_scores_equal_counting_by_hand(spark):
    rows, new = corpus(300, 1), [*corpus(40, 2), (90, None, None, None), (91, "", None, None), (91, "", None, None), (92, "never seen", None, None)]
    tree, vocabulary = lm.learn(spark.createDataFrame(rows, SCHEMA))
    found = lm.score(spark.createDataFrame(new, SCHEMA), tree, vocabulary).collect()
    counts = Counter(w for r in rows for w in [*r[1].lower().split(), None])
    total = sum(counts.values()) + len(counts) + 1
    want = [[*(r[1] or "").lower().split(), None] for r in new]
    assert sorted((r.doc_id, r.n_tokens, r.n_known) for r in found) == sorted((r[0], len(w), sum(x in counts for x in w)) for r, w in zip(new, want))
    assert sorted(r.base_score for r in found) == pytest.approx(sorted(sum(math.log10((counts[x] + 1) / total) for x in w) for w in want))
    assert sum(r.lm_score for r in found) > sum(r.base_score for r in found) * 0.9
    assert all(r.uid in ("u", None) for r in found)


def test_empty_corpus(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    tree, vocabulary = lm.learn(nothing)
    assert lm.score(nothing, tree, vocabulary).count() == 0
    assert lm.score(spark.createDataFrame([(1, "a b", None, 1)], SCHEMA), tree, vocabulary).first().lm_score == 0


def test_followers_are_held_by_count_and_contexts_go_as_deep_as_they_help(spark):
    """What follows "k" depends on up to three words before it, all of them rare among the other words."""
    draw = random.Random(4)
    rows = [(i, f"{'pq'[i % 2]} m k {'yz'[i % 2]}" if i < 200 else "r k x", "u", 1) for i in range(400)]
    rows += [(i, " ".join(f"n{draw.randrange(50)}" for _ in range(3000)), "u", 1) for i in range(1000, 1700)]
    tree, vocabulary = lm.learn(spark.createDataFrame(rows, SCHEMA))
    assert tree.depth == 3
    new = [(0, "p m k y", "u", 1), (1, "p m k z", "u", 1)]
    likely, unlikely = (r.lm_score for r in lm.score(spark.createDataFrame(new, SCHEMA), tree, vocabulary).orderBy("doc_id").collect())
    assert likely > unlikely + 1


def test_looking_up_by_join_gives_the_same(spark, monkeypatch):
    rows = spark.createDataFrame(corpus(300, 1), SCHEMA)
    tree, vocabulary = lm.learn(rows)
    want = [r.lm_score for r in lm.score(rows, tree, vocabulary).orderBy("doc_id").collect()]
    monkeypatch.setattr(lm, "COMMON_SHARE", 0.05)
    assert [r.lm_score for r in lm.score(rows, tree, vocabulary).orderBy("doc_id").collect()] == pytest.approx(want)


def test_few_unknown_items_pass_a_filter(spark):
    items = spark.range(5000).select(F.xxhash64("id").alias("item"))
    bits = lm._filter(items)
    known = items.toArrow()["item"].to_numpy().view(np.uint64)
    assert lm._passes(bits, known).all()
    assert lm._passes(bits, np.random.default_rng(1).integers(0, 2**64, 100_000, np.uint64)).mean() < 0.01
