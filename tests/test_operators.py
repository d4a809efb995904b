import io
import math
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from arealens.functions.labels import majority_category, plurality_category, significance_stars
from arealens.operators import distribution as D
from arealens.operators import inference as I
from arealens.operators import segment as G


def test_quintiles_are_not_equal_count_tiles(spark):
    df = spark.createDataFrame([("m", float(v)) for v in range(1, 59)], "g string, v double")
    binned, problems = G.quantile_bins(df, "v", ["g"])
    sizes = [r["count"] for r in binned.groupBy("quintile_rank").count().orderBy("quintile_rank").collect()]
    assert sizes == [12, 11, 12, 11, 12]
    assert problems.count() == 0


def test_repeated_quintile_edges_are_reported(spark):
    df = spark.createDataFrame([("m", v) for v in [1.0, 1.0, 1.0, 1.0, 2.0, 3.0]], "g string, v double")
    binned, problems = G.quantile_bins(df, "v", ["g"])
    assert binned.count() == 0 and problems.count() == 1


@pytest.mark.parametrize("n,expect", [(4, [1, 1, 2]), (7, [2, 2, 3]), (40, [13, 13, 14])])
def test_rank_tiers(spark, n, expect):
    df = spark.createDataFrame([("m", f"{i:05d}", float(i % 5)) for i in range(n)], "g string, k string, v double")
    out = G.rank_tiers(df, [F.col("v"), F.col("k")], ["g"], name="tier")
    got = {r["tier"]: r["count"] for r in out.groupBy("tier").count().collect()}
    assert [got.get(t, 0) for t in ["Low", "Medium", "High"]] == expect


def test_one_row_group_has_no_tiers(spark):
    df = spark.createDataFrame([("m", "1", 1.0)], "g string, k string, v double")
    assert G.rank_tiers(df, [F.col("v")], ["g"]).count() == 0


def test_majority_and_plurality(spark):
    df = spark.createDataFrame(
        [(50.0, 30.0, 20.0), (40.0, 40.0, 20.0), (None, 60.0, 30.0), (None, None, None), (10.0, 20.0, 51.0)],
        "pct_white double, pct_black double, pct_hispanic double",
    )
    out = df.select(majority_category().alias("maj"), plurality_category().alias("plu")).collect()
    assert [r.maj for r in out] == ["Diverse", "Diverse", "Majority Black", "Diverse", "Majority Hispanic"]
    assert [r.plu for r in out] == ["Plurality White", "Plurality White", "Plurality Black", None, "Plurality Hispanic"]


def test_quadrant_tie_is_low(spark):
    df = spark.createDataFrame([("m", 10.0, 0.3), ("m", 20.0, 0.5), ("m", 15.0, 0.4)], "g string, x double, y double")
    out = {(r.x, r.y): r.quadrant for r in G.median_quadrants(df, "x", "y", ["g"]).collect()}
    assert out[(15.0, 0.4)] == "affordable" and out[(20.0, 0.5)] == "high_pressure"


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([("m", 1.0, float(i), float(i * i)) for i in range(5)], "g string, a double, b double, c double")
    out = {(r.col_a, r.col_b): r.r for r in G.pairwise_correlation(df, ["a", "b", "c"], ["g"]).collect()}
    assert out[("a", "a")] is None and out[("a", "b")] is None
    assert out[("b", "b")] == 1.0 and math.isclose(out[("b", "c")], out[("c", "b")])
    assert math.isclose(out[("b", "c")], float(np.corrcoef(range(5), [i * i for i in range(5)])[0, 1]))


def test_histogram_counts_every_value_once(spark):
    vals = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0, 1.0, None]
    df = spark.createDataFrame([("m", v) for v in vals], "g string, v double")
    h = D.histogram(df, ["v"], ["g"], bins=4).orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, 1, 1, 3]
    assert h[0].lower == 0.0 and h[-1].upper == 1.0
    one = spark.createDataFrame([("m", 2.0)], "g string, v double")
    h1 = D.histogram(one, ["v"], ["g"], bins=40).collect()
    assert len(h1) == 40 and sum(r["count"] for r in h1) == 1 and min(r.lower for r in h1) == 1.5


def test_box_stats_whiskers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([("m", v) for v in vals], "g string, v double")
    r = D.box_stats(df, ["v"], ["g"]).collect()[0]
    assert (r.q1, r.median, r.q3) == (2.0, 3.0, 4.0)
    assert r.whisker_low == 1.0 and r.whisker_high == 4.0 and r.n_outliers == 1


def test_capped_sample_counts(spark):
    df = spark.createDataFrame([("a" if i < 30 else "b", f"{i:04d}") for i in range(40)], "g string, k string")
    s = D.capped_sample(df, 12, ["g"], ["k"], seed=7)
    counts = {r.g: r["count"] for r in s.groupBy("g").count().collect()}
    assert counts == {"a": 12, "b": 10}
    assert s.distinct().count() == 22
    assert sorted(s.collect()) == sorted(D.capped_sample(df, 12, ["g"], ["k"], seed=7).collect())


def test_sample_goes_on_until_it_is_full(spark):
    # Equal keys share their hash, which is the case in which the first limit is too low.
    df = spark.createDataFrame([("a", "same")] * 500 + [("b", f"{i}") for i in range(500)], "g string, k string")
    for seed in range(4):
        counts = {r.g: r["count"] for r in D.capped_sample(df, 20, ["g"], ["k"], seed).groupBy("g").count().collect()}
        assert counts == {"a": 20, "b": 20}


def test_anova_and_t_tests_match_formulas(spark):
    rng = np.random.default_rng(1)
    data = {"A": rng.normal(0, 1, 8), "B": rng.normal(1, 2, 6), "C": rng.normal(0.5, 1, 1)}
    df = spark.createDataFrame([("m", k, float(v)) for k, vs in data.items() for v in vs], "g string, lab string, v double")
    mom = I.label_moments(df, "lab", "v", ["g"])
    an = I.anova_oneway(mom, ["g"]).collect()[0]
    allv = np.concatenate(list(data.values()))
    between = sum(len(v) * (v.mean() - allv.mean()) ** 2 for v in data.values()) / 2
    within = sum(((v - v.mean()) ** 2).sum() for v in data.values()) / (len(allv) - 3)
    assert math.isclose(an.f_stat, between / within, rel_tol=1e-9)
    w = {(r.group_1, r.group_2): r for r in I.pairwise_welch(mom, "lab", ["g"]).collect()}
    a, b = data["A"], data["B"]
    v1, v2 = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    assert math.isclose(w[("A", "B")].t_stat, (a.mean() - b.mean()) / math.sqrt(v1 + v2), rel_tol=1e-9)
    assert w[("A", "C")].note == "too few obs" and w[("A", "C")].t_stat is None
    assert math.isclose(w[("A", "B")].adj_p, min(1.0, 3 * w[("A", "B")].p_value))
    s = {(r.group_1, r.group_2): r for r in I.pairwise_student(mom, "lab", ["g"]).collect()}
    sp2 = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
    assert math.isclose(s[("A", "B")].t_stat, (a.mean() - b.mean()) / math.sqrt(sp2 * (1 / len(a) + 1 / len(b))), rel_tol=1e-9)
    assert spark.createDataFrame([(0.0005,), (0.02,), (None,)], "p double").select(significance_stars(F.col("p")).alias("s")).collect()[2].s == "ns"


def _zip(entries: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in entries.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_group_rank_matches_window_with_a_hot_group(spark):
    import random

    from pyspark.sql import Window

    from arealens.operators.common import group_rank

    rng = random.Random(4)
    # Most rows in one group, many ties on the value, ties broken by the key.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 9)}", rng.randint(0, 5), f"{i:06d}") for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, v int, k string")
    got = group_rank(df, ["g"], [F.col("v"), F.col("k")], "r")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("v", "k")).cast("long"))
    assert got.count() == 5000
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("small_group", [100000, 50, 3])
def test_exact_quantiles_both_paths(spark, small_group):
    import random

    from arealens.operators.quantiles import exact_quantiles

    rng = random.Random(8)
    rows = []
    for _ in range(3000):
        g = "hot" if rng.random() < 0.6 else f"g{rng.randint(0, 9)}"
        # A heavy repeated value, scattered NULLs and ordinary values.
        v = 0.0 if rng.random() < 0.4 else (None if rng.random() < 0.05 else rng.gauss(10, 3))
        rows.append((g, v))
    rows += [("one", 5.0), ("two", 1.0), ("two", 2.0), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.2, 0.25, 0.5, 0.75, 0.8, 1.0]
    got = {r.g: r.q for r in exact_quantiles(df, ["g"], "v", probs, small_group=small_group).collect()}
    want = {r.g: r.q for r in df.groupBy("g").agg(F.percentile("v", probs).alias("q")).collect() if r.q is not None}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k]


def test_welch_pairs_with_too_few_values_have_no_adjusted_p(spark):
    from arealens.operators import inference

    rows = [("g", "a", 1.0), ("g", "a", 2.0), ("g", "a", 4.0), ("g", "b", 3.0)]
    moments = inference.label_moments(spark.createDataFrame(rows, "g string, lab string, v double"), "lab", "v", ["g"])
    found = inference.pairwise_welch(moments, "lab", ["g"]).collect()
    assert [(r.mean_diff, r.t_stat, r.p_value, r.adj_p) for r in found] == [(None, None, None, None)]


def test_tail_probabilities_match_closed_forms():
    from arealens.functions.distributions import f_upper, normal_two_sided, t_two_sided

    t = np.array([0.0, 0.1, 1.0, 3.0, 40.0])
    assert np.allclose(t_two_sided(t, 1), 1 - 2 / np.pi * np.arctan(t), rtol=1e-10)
    assert np.allclose(t_two_sided(t, 2), 1 - t / np.sqrt(2 + t * t), rtol=1e-10)
    assert np.allclose(f_upper(t, 2, 10), (1 + t / 5) ** -5.0, rtol=1e-10)
    assert np.allclose(t_two_sided(1.96, 1e7), normal_two_sided(1.96), rtol=1e-6)
