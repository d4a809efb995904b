"""The model, index and cluster jobs on metro-quarters of 60 areas and more, held against NumPy."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from arealens.operators import regression as R
from arealens.plans import aci, disparity, reports, segments, snapshots
from arealens.plans.snapshots import shared_clean_table

GROUP = ["metro_key", "period"]
LINEAR = ["commute_min_proxy", "pct_car", "stops_per_km2", "total_pop"]


@pytest.fixture(scope="module")
def base(spark, small_dir, tmp_path_factory):
    """Tables whose feed holds the quarterly extracts, as these have large groups."""
    folder = str(tmp_path_factory.mktemp("quarters"))
    for name, source in (("area_snapshots", "quarter_extracts"), ("metros", "metros"), ("area_shapes", "area_shapes")):
        spark.read.parquet(os.path.join(small_dir, f"{source}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    with shared_clean_table(spark, folder):
        yield folder


@pytest.fixture(scope="module")
def clean(spark, base):
    rows = snapshots.load_clean(spark, base).toPandas()
    return rows.assign(commute_min_proxy_sq=rows.commute_min_proxy**2)


def fit(rows, terms, y="rent_to_income"):
    """Design, coefficients, residuals and standard errors; None unless every coefficient is determined."""
    x = np.column_stack([np.ones(len(rows)), *(rows[t].astype(float) for t in terms)])
    scale = np.abs(x).max(0)
    if (scale == 0).any() or np.linalg.matrix_rank(x / scale) < x.shape[1]:
        return None
    coef = np.linalg.lstsq(x / scale, rows[y].to_numpy(), rcond=None)[0] / scale
    e = rows[y].to_numpy() - x @ coef
    df = len(rows) - x.shape[1]
    inverse = np.linalg.inv((x / scale).T @ (x / scale)) / np.outer(scale, scale)
    return x, coef, e, np.sqrt(np.diag(inverse) * (e @ e) / df) if df > 0 else None, inverse


def close(a, b, rel=1e-6):
    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (a, b)


def by_group(df, keys=GROUP):
    return {k: g for k, g in df.toPandas().groupby(keys)}


def test_index_and_its_tiers(spark, base, clean):
    got = by_group(aci.aci_index(spark, base))
    tiers = aci.aci_tier_summary(spark, base).toPandas().set_index([*GROUP, "pressure_cat"])
    seen = 0
    for key, rows in clean.dropna(subset=aci.RENT_INPUTS).groupby(GROUP):
        found = fit(rows, aci.RENT_TERMS) if len(rows) > 6 else None
        assert (found is not None) == (key in got)
        if found:
            pred = found[0] @ found[1]
            z = [(v - v.mean()) / v.std() for v in (pred, rows.commute_min_proxy.to_numpy())]
            rows = rows.assign(aci=z[0] + z[1]).sort_values(["aci", "zcta"])
            n = len(rows)
            rows["tier"] = [["Low", "Medium", "High"][min(2, 3 * i // (n - 1))] for i in range(n)]
            mine = got[key].set_index("zcta").loc[rows.zcta]
            assert np.allclose(mine.aci, rows.aci) and (mine.pressure_cat.to_numpy() == rows.tier.to_numpy()).all()
            for tier, part in rows.groupby("tier"):
                close(tiers.loc[(*key, tier)].mean_aci, part.aci.mean())
                close(tiers.loc[(*key, tier)].mean_transit, part.stops_per_km2.mean())
                assert tiers.loc[(*key, tier)].n_zctas == len(part)
            seen += n >= 60
    assert seen > 3


def test_rent_model_predictions_and_fit(spark, base, clean):
    coefs = by_group(aci.rent_burden_model(spark, base))
    rows_of = by_group(aci.rent_burden_predictions(spark, base))
    metrics = aci.ols_fit_metrics(spark, base).toPandas().set_index(["model", *GROUP])
    assert coefs.keys() == rows_of.keys()
    for key, mine in coefs.items():
        rows = clean[(clean.metro_key == key[0]) & (clean.period == key[1])].dropna(subset=aci.RENT_INPUTS)
        x, coef, e, _, inverse = fit(rows, aci.RENT_TERMS)
        assert list(mine.term) == ["intercept", *aci.RENT_TERMS] and np.allclose(mine.coef, coef, rtol=1e-6)
        lever = np.einsum("ij,jk,ik->i", x, inverse, x)
        if lever.max() < 0.99:
            meat = (x * (e / (1 - lever))[:, None] ** 2).T @ x
            assert np.allclose(mine.std_err, np.sqrt(np.diag(inverse @ meat @ inverse)), rtol=1e-4)
        assert np.allclose(rows_of[key].set_index("zcta").loc[rows.zcta].residual, e, atol=1e-9)
        m, n = metrics.loc[("rent_burden", *key)], len(rows)
        if n > 20:
            r2 = 1 - e @ e / ((rows.rent_to_income - rows.rent_to_income.mean()) ** 2).sum()
            close(m.r2, r2)
            close(m.adj_r2, 1 - (1 - r2) * (n - 1) / (n - 6))
            close(m.f_stat, r2 / 5 / ((1 - r2) / (n - 6)), 1e-5)
            close(m.aic, n * (math.log(2 * math.pi * (e @ e) / n) + 1) + 12)
            close(m.bic, n * (math.log(2 * math.pi * (e @ e) / n) + 1) + 6 * math.log(n))


def test_transit_and_baseline_tables(spark, base, clean):
    jobs = [(aci.transit_ols, clean, aci.TRANSIT_TERMS, 10), (disparity.baseline_model, clean[clean.median_income > 0], disparity.BASE_TERMS, 7)]
    for job, data, terms, least in jobs:
        got = by_group(job(spark, base))
        want = {k: g for k, g in data.dropna(subset=["rent_to_income", *terms]).groupby(GROUP) if len(g) >= least and fit(g, terms)}
        assert got.keys() == want.keys() and len(got) > 3
        for key, rows in want.items():
            _, coef, _, err, _ = fit(rows, terms)
            assert np.allclose(got[key].coef, coef, rtol=1e-6)
            if err is not None:
                assert np.allclose(got[key].std_err, err, rtol=1e-5) and np.allclose(got[key].t_stat, coef / err, rtol=1e-5)


def test_cross_validation_covers_every_row_once(spark, base, clean):
    folds = aci.rent_burden_cv(spark, base).toPandas()
    sizes = clean.dropna(subset=aci.RENT_INPUTS).groupby(GROUP).size()
    for key, part in folds.groupby(GROUP):
        n = sizes[key]
        assert sorted(part.n_test) == sorted(len(range(i, n, 5)) for i in range(5)) and n - math.ceil(n / 5) > 6
    summary = aci.rent_burden_cv_summary(spark, base).toPandas().set_index(GROUP)
    for key, part in folds.groupby(GROUP):
        close(summary.loc[key].r2_mean, part.r2.mean())
        close(summary.loc[key].rmse_std, part.rmse.std(ddof=0))
        close(summary.loc[key].mae_mean, part.mae.mean())
    three = disparity.baseline_cv(spark, base).toPandas()
    assert (three.n_folds == 3).all() and len(three) > 3


def _pooled(spark, base, clean):
    quintile = segments.income_quintiles(spark, base).select(*GROUP, "zcta", "low_income").toPandas()
    rows = clean.merge(quintile, on=[*GROUP, "zcta"]).dropna(subset=["rent_to_income", *LINEAR])
    rows["commute_x_low_income"] = rows.commute_min_proxy * rows.low_income
    dummies = pd.get_dummies(rows.metro_key).astype(float)
    return {p: (g, dummies.loc[g.index, sorted(g.metro_key.unique())[1:]]) for p, g in rows.groupby("period")}


def test_pooled_models_and_their_f_test(spark, base, clean):
    tests = disparity.interaction_f_test(spark, base).toPandas().set_index("period")
    table = disparity.pooled_interaction_model(spark, base).toPandas().set_index(["variant", "period", "term"])
    for period, (rows, metros) in _pooled(spark, base, clean).items():
        rows = rows.join(metros)
        full = fit(rows, [*disparity.POOLED_TERMS, *metros.columns])
        less = fit(rows, [t for t in [*disparity.POOLED_TERMS, *metros.columns] if t != "commute_x_low_income"])
        rss, df = full[2] @ full[2], len(rows) - full[0].shape[1]
        close(tests.loc[period].f_stat, (less[2] @ less[2] - rss) / (rss / df), 1e-4)
        assert tests.loc[period].df_resid_full == df and tests.loc[period].n == len(rows)
        # With one restriction, F is the square of the term's t.
        close(table.loc[("linear", period, "commute_x_low_income")].t_stat ** 2, tests.loc[period].f_stat, 1e-4)
        square = fit(rows, [*disparity.POOLED_TERMS, "commute_min_proxy_sq", *metros.columns])
        close(table.loc[("quadratic", period, "commute_min_proxy_sq")].coef, square[1][7], 1e-4)


def test_stratified_models(spark, base, clean):
    matrix = disparity.stratified_coefficient_matrix(spark, base).toPandas()
    models = disparity.stratified_models(spark, base).toPandas().set_index([*GROUP, "stratum_var", "stratum"])
    quintile = segments.income_quintiles(spark, base).select(*GROUP, "zcta", "quintile").toPandas()
    group = segments.area_segments(spark, base).select(*GROUP, "zcta", "plurality_category").toPandas()
    rows = clean[clean.median_income > 0].merge(quintile, how="left").merge(group, how="left").dropna(subset=["rent_to_income", *LINEAR])
    strata = {(*k, var): g for var, c in (("income_quintile", "quintile"), ("plurality_category", "plurality_category"))
              for k, g in ((k, g) for k, g in rows.groupby([*GROUP, c]) if len(g) >= 10)}
    assert len(matrix) == len(models) == len(strata) > 3
    for r in matrix.itertuples():
        part = strata[r.metro_key, r.period, r.stratum, r.stratum_var]
        found = fit(part, LINEAR)
        if found:
            m = models.loc[(r.metro_key, r.period, r.stratum_var, r.stratum)]
            assert np.allclose([r.intercept, *(getattr(r, t) for t in LINEAR)], found[1], rtol=1e-5) and m.n == len(part)
            close(m.commute_coef, found[1][1], 1e-5)
            close(m.r_squared, 1 - found[2] @ found[2] / ((part.rent_to_income - part.rent_to_income.mean()) ** 2).sum(), 1e-5)


def test_residuals_of_the_baseline(spark, base, clean):
    diagnostics = disparity.residual_diagnostics(spark, base).toPandas().set_index(GROUP)
    points = by_group(disparity.residual_qq(spark, base))
    rows = clean[clean.median_income > 0].dropna(subset=["rent_to_income", *disparity.BASE_TERMS])
    for key, part in rows.groupby(GROUP):
        if len(part) < 20:
            continue
        part = part.sort_values("zcta")
        e = fit(part, disparity.BASE_TERMS)[2]
        d, n = diagnostics.loc[key], len(e)
        skew, kurtosis = (e**3).mean() / (e**2).mean() ** 1.5, (e**4).mean() / (e**2).mean() ** 2
        close(d["skew"], skew, 1e-5)
        close(d["kurtosis"], kurtosis, 1e-5)
        close(d.jarque_bera, n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4), 1e-4)
        close(d.durbin_watson, (np.diff(e) ** 2).sum() / (e @ e), 1e-5)
        close(d.log_likelihood, -n / 2 * (math.log(2 * math.pi * (e @ e) / n) + 1))
        q = points[key].sort_values("position")
        assert np.allclose(q.sample_quantile, np.sort((e - e.mean()) / e.std()), atol=1e-6)
        assert (q.theoretical.diff().dropna() > 0).all() and abs(q.theoretical.sum()) < 1e-6


def test_coefficients_align_across_metros(spark, base):
    coefs = disparity.baseline_model(spark, base).toPandas()
    got = disparity.model_comparison(spark, base).toPandas().set_index(["period", "term"])
    for key, part in coefs.groupby(["period", "term"]):
        row = got.loc[key]
        assert row.n_metros == len(part) and set(row.coefs) == set(part.metro_key)
        close(row.coef_min, part.coef.min())
        close(row.coef_max, part.coef.max())
    found = disparity.findings_summary(spark, base).toPandas()
    assert set(found.section) == {"pooled_interaction", "baseline_fit", "baseline_cv", "anova"}


def test_reports_hold_the_rows_of_their_jobs(spark, base):
    manifest = reports.aci_report_bundle(spark, base).toPandas()
    n = manifest.groupby("table_name").n_rows.sum()
    assert n["data"] == aci.aci_index(spark, base).count() and n["rent_model_coefs"] == aci.rent_burden_model(spark, base).count()
    assert manifest[manifest.table_name == "aci_tier_summary"][GROUP].isna().all(axis=None)
    assert set(manifest.table_name) == {"data", "metrics", "rent_model_coefs", "aci_ols_coefs", "vif", "descriptives", "correlations", "aci_quantiles",
                                        "predictions", "cv_results", "aci_tier_summary"}
    manifest = reports.disparity_report_bundle(spark, base).toPandas()
    n = manifest.groupby("table_name").n_rows.sum()
    assert n["baseline"] == disparity.baseline_model(spark, base).count() and n["f_test"] == disparity.interaction_f_test(spark, base).count()
    assert manifest[manifest.table_name == "pooled"].metro_key.isna().all()


def _index_rows(spark):
    """Index values of two made-up metros; in "one_stop", a single area has transit."""
    rows = [("one_stop", f"{i}", 0.5 * i * i, 4.0 if i == 3 else 0.0) for i in range(4)] + [("many", f"{i}", 0.5 * i * i, float(i)) for i in range(4)]
    df = spark.createDataFrame(rows, "metro_key string, zcta string, aci double, stops_per_km2 double")
    return df.withColumn("period", F.to_timestamp_ntz(F.lit("2024-01-01")))


def test_index_on_transit_has_no_errors_where_one_area_has_transit(spark):
    table = R.coefficient_table(aci.aci_ols_model(_index_rows(spark)), GROUP, dist="z", cov="robust").collect()
    assert {(r.metro_key, r.term): r.std_err is None for r in table} == {
        (m, t): m == "one_stop" for m in ("one_stop", "many") for t in ("intercept", "stops_per_km2")}


def test_fit_of_the_index_is_reported_where_one_area_has_transit(spark):
    found = aci.fit_metric_table([("aci_ols", aci.aci_ols_model(_index_rows(spark)))]).collect()
    assert {r.metro_key: r.n for r in found} == {"one_stop": 4, "many": 4}
    assert all(0 < r.r2 < 1 for r in found)
