import numpy as np
from pyspark.sql import functions as F

from arealens.llm import hilbert_neighbours as hn


def test_curve_visits_every_cell_in_steps_of_one():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hn.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1).max() == 1


def brute(x, ids, q, k):
    scores = (x * x[q]).sum(axis=1)
    order = [i for i in np.lexsort((ids, -scores)) if i != q][:k]
    return [int(ids[i]) for i in order]


def search(spark, x, k=10, every=50):
    """Recall of each query by id, and the rows found."""
    ids = np.arange(len(x))
    docs = spark.createDataFrame([(int(i), v.tolist(), 1) for i, v in zip(ids, x)], "vec_id long, embedding array<double>, uid int")
    found = hn.nearest(docs, F.col("vec_id") % every == 0, k=k).toPandas().sort_values(["query_id", "rank"])
    lists = found.groupby("query_id").vec_id.apply(list)
    assert (lists.map(len) == k).all() and set(lists.index) == set(range(0, len(x), every))
    return {q: len(set(brute(x, ids, q, k)) & set(near)) / k for q, near in lists.items()}, lists


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK", 100)
    x = np.random.default_rng(1).normal(size=(3000, 16)).astype(np.float32).astype(float)
    assert np.mean(list(search(spark, x)[0].values())) >= 0.9


def test_members_of_a_large_group_of_equal_vectors_find_its_smallest_ids(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK", 20)
    x = np.random.default_rng(2).normal(size=(3000, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[1000:2500] = x[0]
    _, lists = search(spark, x)
    assert lists[0] == list(range(1000, 1010))
    assert all(lists[q] == [0, *[i for i in range(1000, 1011) if i != q][:9]] for q in range(1000, 2500, 50))


def test_long_vectors_are_found_from_everywhere(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK", 100)
    x = np.random.default_rng(3).normal(size=(3000, 16))
    x[::7] *= 5
    assert np.mean(list(search(spark, x)[0].values())) >= 0.9


def test_small_tables_are_exact_and_odd_vectors_take_no_part(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [None, 1.0]), (7, []), (None, [1.0, 1.0])]
    found = hn.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 2 == 0, k=5).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0] == [(1, 1, 1.0), (2, 2, 0.5), (3, 2, 0.5)]
    assert {r.query_id for r in found} == {0, 2}
    assert hn.nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0
