import random

import numpy as np
import pyarrow as pa
import pytest

from arealens.llm import toxicity


def corpus(n, seed):
    """Made-up texts of invented words; the toxic ones hold a few words of a fixed invented list."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"{draw.choice('abcdefgh')}o{draw.randint(0, 300)}" for _ in range(draw.choice([5, 40, 200]))]
        toxic = i % 4 == 0
        for _ in range(3 * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(["grubbo", "Zarkel", "mulpish"]))
        rows.append((i, " ".join(words), int(toxic), "x"))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.fit(spark.createDataFrame(corpus(600, 1), "doc_id long, text string, toxic int, score string"))


def test_held_out_texts_are_told_apart(spark, model):
    docs = spark.createDataFrame(corpus(300, 2), "doc_id long, text string, toxic int, score string")
    found = toxicity.score(docs, model).toPandas()
    assert found[found.toxic == 1].score.min() > found[found.toxic == 0].score.quantile(0.98)
    assert ((found.score >= 0.7) == (found.toxic == 1)).mean() > 0.97


def test_a_toxic_end_of_a_very_long_text_counts(spark, model):
    clean = " ".join(f"bo{i % 300}" for i in range(50_000))
    docs = spark.createDataFrame([(1, clean), (2, clean + " grubbo zarkel mulpish"), (3, None), (4, ""), (4, "")], "doc_id long, text string")
    found = dict(toxicity.score(docs, model).select("doc_id", "score").collect())
    assert found[1] < 0.7 <= found[2] and 0 <= found[3] == found[4] < 0.5


def test_gradients_equal_differences():
    draw = np.random.default_rng(0)
    h, e = toxicity.HIDDEN, toxicity.EMBEDDED
    shapes = {"e": (9, e), "w": (e, 6 * h), "u": (2, h, 3 * h), "v": (2 * h,), "o": (2 * h,), "b": (1,)}
    w = {k: draw.normal(0, 0.5, s) for k, s in shapes.items()}
    ids = draw.integers(1, 9, (6, 5, 4))
    mask = (np.arange(6)[:, None] < draw.integers(1, 7, 5)[None, :]).astype(float)
    target = draw.integers(0, 2, 5).astype(float)

    def loss():
        logit = toxicity._run(w, (w["e"][ids].sum(axis=2) @ w["w"]).reshape(6, 5, 2, 3 * h), mask)[0]
        return np.mean(np.log1p(np.exp(-np.where(target > 0, logit, -logit))))

    found = toxicity._gradients(w, ids, mask, target)
    for k in w:
        at = tuple(draw.integers(0, n) for n in w[k].shape)
        if k == "e":
            at = (int(ids[0, 0, 0]), at[1])
        old = w[k][at]
        w[k][at] = old + 1e-2
        up = loss()
        w[k][at] = old - 1e-2
        down = loss()
        w[k][at] = old
        assert found[k][at] == pytest.approx((up - down) / 2e-2, rel=0.05, abs=1e-4), k


def test_windows_cover_every_word():
    first = np.array([0, 0, 5, 37, 1000])
    starts, rows = toxicity.windows(first)
    for i in range(4):
        covered = {w for s in starts[rows == i] for w in range(s, min(s + toxicity.WINDOW, first[i + 1]))}
        assert covered == set(range(first[i], first[i + 1]))


def test_without_both_classes_the_score_is_the_share(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (2, "c", 0), (3, "d", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs)
    assert {round(r.score, 3) for r in toxicity.score(docs, model).collect()} == {0.167}
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0))).count() == 0


def test_training_rows_hold_each_text_once_up_to_the_sample(spark):
    rows = [(i, "copied text") for i in range(50)] + [(50 + i, f"text {i % 40}") for i in range(80)] + [(200, None), (None, "no id"), (201, "")]
    labels = [(i, i % 2, "x") for i in range(202)] + [(None, 1, "x"), (60, None, "x")]
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int, text string")
    found = [(r.toxic, r.text) for r in toxicity.training_rows(docs, marks).collect()]
    assert sorted(found) == sorted({(i % 2, t) for i, t in rows if i is not None and t is not None})
    few = [r.toxic for r in toxicity.training_rows(docs, marks, sample=5).collect()]
    assert sorted(few) == [0] * 5 + [1] * 5
    assert toxicity.training_rows(docs.limit(0), marks).count() == 0
