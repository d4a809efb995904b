import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from arealens.operators import regression as R
from arealens.operators.linalg import Cell, Design, combine, solve
from arealens.operators.quantreg import quantile_regression


def _frame(spark, seed=0, groups=3, n=40, collinear=False):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        for i in range(n + g * 7):
            x1 = rng.normal(30, 8)
            x2 = rng.uniform(0, 1)
            x3 = 100 - x1 if collinear else rng.normal(2000, 900)
            lvl = int(rng.integers(0, 3))
            y = 0.4 - 0.003 * x1 + 0.1 * x2 + 1e-5 * x3 + 0.02 * lvl + 0.01 * x1 * (lvl == 2) + rng.normal(0, 0.03)
            rows.append((f"g{g}", f"{i:05d}", float(x1), float(x2), float(x3), lvl, float(y)))
    # One row with a missing value: it must be left out of every fit.
    rows.append(("g0", "99999", None, 0.5, 10.0, 1, 0.3))
    return spark.createDataFrame(rows, "grp string, key string, x1 double, x2 double, x3 double, lvl int, y double")


def _design_matrix(pdf, terms, factor=None, inter=()):
    cols = [np.ones(len(pdf))] + [pdf[t].to_numpy() for t in terms]
    names = ["intercept", *terms]
    if factor:
        levels = sorted(pdf[factor].unique())[1:]
        for lv in levels:
            cols.append((pdf[factor] == lv).astype(float).to_numpy())
            names.append(f"{factor}={lv}")
        for t in inter:
            for lv in levels:
                cols.append(pdf[t].to_numpy() * (pdf[factor] == lv))
                names.append(f"{t}:{factor}={lv}")
    return np.column_stack(cols), names


def test_ols_matches_lstsq_with_factor_and_interactions(spark):
    df = _frame(spark)
    model = R.fit_ols(df, "y", ["x1", "x2", "x3"], ["grp"], factor="lvl", interactions=["x1"]).toPandas()
    pdf = df.toPandas().dropna()
    for rec in model.itertuples():
        g = pdf[pdf.grp == rec.grp]
        X, names = _design_matrix(g, ["x1", "x2", "x3"], "lvl", ["x1"])
        beta, rss, rank, _ = np.linalg.lstsq(X, g.y.to_numpy(), rcond=None)
        assert list(rec.terms) == names
        assert np.allclose(rec.coef, beta, rtol=1e-7, atol=1e-10)
        assert rec.rank == rank and rec.n == len(g)
        assert np.isclose(rec.rss, float(rss[0]), rtol=1e-6)
        assert np.allclose(np.reshape(rec.a_unscaled, X.shape[1:] * 2), np.linalg.inv(X.T @ X), rtol=1e-5, atol=1e-12)


def test_rank_deficient_gives_minimum_norm(spark):
    df = _frame(spark, collinear=True)
    model = R.fit_ols(df, "y", ["x1", "x2", "x3"], ["grp"]).toPandas()
    pdf = df.toPandas().dropna()
    for rec in model.itertuples():
        g = pdf[pdf.grp == rec.grp]
        X, _ = _design_matrix(g, ["x1", "x2", "x3"])
        beta = np.linalg.pinv(X) @ g.y.to_numpy()
        assert rec.rank == 3 and not rec.full_rank
        assert np.allclose(rec.coef, beta, rtol=1e-6, atol=1e-9)


def test_hc3_equals_leave_one_out_sum(spark):
    df = _frame(spark, groups=2, n=25)
    terms = ["x1", "x2"]
    model = R.fit_ols(df, "y", terms, ["grp"])
    robust = R.with_hc3(df, model, "y", terms, ["grp"]).toPandas()
    pdf = df.toPandas().dropna()
    for rec in robust.itertuples():
        g = pdf[pdf.grp == rec.grp]
        X, _ = _design_matrix(g, terms)
        y = g.y.to_numpy()
        A = np.linalg.inv(X.T @ X)
        e = y - X @ (A @ X.T @ y)
        h = np.einsum("ij,jk,ik->i", X, A, X)
        meat = (X * (e / (1 - h))[:, None] ** 2).T @ X
        assert np.allclose(np.reshape(rec.robust_cov, (3, 3)), A @ meat @ A, rtol=1e-6)


def test_hc3_is_missing_where_a_row_fixes_its_own_fit(spark):
    rows = [("line", 0.0, 1.0), ("line", 2.0, 3.0), *[("cloud", float(i), float(i * i)) for i in range(5)]]
    df = spark.createDataFrame(rows, "grp string, x1 double, y double")
    robust = R.with_hc3(df, R.fit_ols(df, "y", ["x1"], ["grp"]), "y", ["x1"], ["grp"]).collect()
    assert {r.grp: r.robust_cov is None for r in robust} == {"line": True, "cloud": False}


def test_fold_models_train_on_other_folds(spark):
    df = _frame(spark, groups=1, n=30).withColumn("fold", (F.col("key").cast("int") % 3 + 1).cast("int"))
    models = R.fit_ols_folds(df, "y", ["x1"], ["grp"], "fold").toPandas()
    pdf = df.toPandas().dropna()
    for rec in models.itertuples():
        train = pdf[pdf.fold != rec.fold]
        X, _ = _design_matrix(train, ["x1"])
        assert np.allclose(rec.coef, np.linalg.lstsq(X, train.y.to_numpy(), rcond=None)[0], rtol=1e-8)


def test_combine_cells_matches_direct_moments():
    rng = np.random.default_rng(3)
    data = rng.normal(size=(50, 3))
    parts = [data[:20], data[20:21], data[21:]]
    cells = [Cell(None, len(p), p.mean(0), (p - p.mean(0)).T @ (p - p.mean(0))) for p in parts]
    merged = combine(cells)
    assert np.allclose(merged.mean, data.mean(0))
    assert np.allclose(merged.M, (data - data.mean(0)).T @ (data - data.mean(0)))
    fit = solve(Design(["a", "b", "y"], "y", ["a", "b"]), [merged])
    X = np.column_stack([np.ones(50), data[:, :2]])
    assert np.allclose(fit.coef, np.linalg.lstsq(X, data[:, 2], rcond=None)[0])


def test_quantile_regression_reaches_the_least_loss(spark):
    rng = np.random.default_rng(5)
    rows = [("a", float(x), float(1 + 0.5 * x + rng.standard_t(3))) for x in rng.uniform(0, 10, 15)]
    rows += [("b", float(x), float(-1 + 0.2 * x + rng.normal())) for x in rng.uniform(0, 5, 9)]
    rows += [("b", 2.0, 0.0), ("b", 2.0, 0.0)]  # repeated point
    df = spark.createDataFrame(rows, "grp string, x double, y double")
    out = quantile_regression(df, "y", "x", ["grp"], [0.25, 0.5, 0.75]).toPandas()
    pdf = df.toPandas()
    for rec in out.itertuples():
        g = pdf[pdf.grp == rec.grp]
        x, y = g.x.to_numpy(), g.y.to_numpy()

        def loss(a, b):
            e = y - a - b * x
            return float(np.sum(e * (rec.tau - (e < 0))))

        best = min(loss(y[i] - (y[j] - y[i]) / (x[j] - x[i]) * x[i], (y[j] - y[i]) / (x[j] - x[i]))
                   for i, j in itertools.combinations(range(len(x)), 2) if x[i] != x[j])
        assert loss(rec.intercept, rec.slope) <= best * (1 + 1e-6) + 1e-12
        assert rec.pvalue is None or pd.isna(rec.pvalue) or 0 <= rec.pvalue <= 1


def _least_loss(x, y, tau):
    """Least check loss by narrowing the slope; the best intercept of a slope is a quantile."""
    def loss(b):
        r = y - b * x
        e = r - np.quantile(r, tau, method="inverted_cdf")
        return np.sum(e * (tau - (e < 0)))

    lo, hi = -50.0, 50.0
    for _ in range(200):
        third = (hi - lo) / 3
        lo, hi = (lo, hi - third) if loss(lo + third) < loss(hi - third) else (lo + third, hi)
    return loss((lo + hi) / 2)


@pytest.mark.parametrize("task_points", [100_000, 150])
def test_quantile_regression_is_exact_for_large_groups(spark, task_points):
    # Made-up groups: heavy tails; a third of all points at x = 0, many of them equal.
    rng = np.random.default_rng(11)
    x = np.where(rng.random(3000) < 0.35, 0.0, rng.exponential(3, 3000))
    groups = {"tails": (x, 0.4 * x + rng.standard_t(2, 3000) * (1 + x)), "steps": (x, np.round(1 + 2 * x + rng.normal(size=3000)))}
    rows = [(g, float(a), float(b)) for g, (xs, ys) in groups.items() for a, b in zip(xs, ys)]
    out = quantile_regression(spark.createDataFrame(rows, "grp string, x double, y double"), "y", "x", ["grp"], [0.25, 0.5, 0.75], task_points)
    found = out.collect()
    assert len(found) == 6
    for r in found:
        x, y = groups[r.grp]
        e = y - r.intercept - r.slope * x
        assert np.sum(e * (r.tau - (e < 0))) <= _least_loss(x, y, r.tau) * (1 + 1e-9)


def test_vif_without_intercept(spark):
    df = _frame(spark, groups=1, n=30)
    out = R.vif_table(df, ["x1", "x2", "x3"], ["grp"]).toPandas().set_index("feature")
    X = df.toPandas().dropna()[["x1", "x2", "x3"]].to_numpy()
    G = X.T @ X
    expect = np.diag(G) * np.diag(np.linalg.inv(G))
    assert np.allclose(out.loc[["x1", "x2", "x3"], "vif"].to_numpy(), expect, rtol=1e-6)


@pytest.mark.parametrize("n", [2, 3, 10])
def test_small_groups_follow_ranks(spark, n):
    df = _frame(spark, groups=1, n=n)
    model = R.fit_ols(df, "y", ["x1", "x2", "x3"], ["grp"]).toPandas()
    assert model.iloc[0]["rank"] == min(n, 4)


def test_repeated_rows_give_a_deficient_fit_not_an_error(spark):
    # Ten copies of three distinct rows: more rows than terms, but only three distinct points.
    base = [(1.0, 2.0, 1500.0, 0.3), (2.0, 2.5, 1500.0, 0.35), (3.0, 4.0, 800.0, 0.5)]
    rows = [("g", f"{i:03d}", *base[i % 3]) for i in range(30)]
    df = spark.createDataFrame(rows, "grp string, key string, x1 double, x2 double, x3 double, y double")
    m = R.fit_ols(df, "y", ["x1", "x2", "x3"], ["grp"]).collect()[0]
    assert m.n == 30 and not m.full_rank and m.rank == 3
    X = np.array([[1.0, *r[2:5]] for r in rows])
    assert np.allclose(m.coef, np.linalg.pinv(X) @ np.array([r[5] for r in rows]), rtol=1e-6, atol=1e-9)


def test_quantile_regression_of_an_exact_line(spark):
    df = spark.createDataFrame([("g", float(x), 1.0 + 2.0 * x) for x in range(12)], "grp string, x double, y double")
    row = quantile_regression(df, "y", "x", ["grp"], [0.5]).collect()[0]
    assert np.allclose([row.intercept, row.slope], [1.0, 2.0])
