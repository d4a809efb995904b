"""Jobs over the quarterly extracts and the history of areas, held against pandas and NumPy."""

import csv
import io
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from arealens.plans import aci, history, segments, snapshots

GROUP = ["metro_key", "period"]
KEY = ["metro_key", "zcta", "period"]


@pytest.fixture(scope="module")
def quarters(spark, small_dir):
    """The clean quarterly extracts."""
    return snapshots.load_clean(spark, small_dir, snapshots.QUARTERS).toPandas()


@pytest.fixture(scope="module")
def clean(spark, mid_dir):
    return snapshots.snapshot_clean(spark, mid_dir).toPandas()


def same(got: pd.DataFrame, want: pd.DataFrame, key, columns=None):
    """Equal rows by key, numbers within rounding."""
    columns = columns or [c for c in got.columns if c not in key]
    assert len(got) == len(want) > 0
    both = got.merge(want, on=key, suffixes=("", "_want"), how="left", indicator=True)
    assert len(both) == len(got) and (both._merge == "both").all()
    for c in columns:
        a, b = both[c], both[f"{c}_want"]
        if pd.api.types.is_numeric_dtype(b):
            assert np.allclose(a.astype(float), b.astype(float), rtol=1e-7, atol=1e-9, equal_nan=True), c
        else:
            assert ((a == b) | (a.isna() & b.isna())).all(), c


def fitted_rent(rows):
    """Rent burden model of one group: (rows used, coefficients) or None."""
    rows = rows.dropna(subset=aci.RENT_INPUTS)
    x = np.column_stack([np.ones(len(rows)), rows.commute_min_proxy, rows.commute_min_proxy**2, rows.renter_share, rows.pct_car, rows.pop_density])
    if len(rows) <= 6 or np.linalg.matrix_rank(x / np.abs(x).max(0)) < 6:
        return None
    scale = np.abs(x).max(0)
    return rows, x, np.linalg.lstsq(x / scale, rows.rent_to_income, rcond=None)[0] / scale


def indexed(quarters):
    """Index and predicted burden per area, and the models by group."""
    parts, models = [], {}
    for key, rows in quarters.groupby(GROUP):
        fit = fitted_rent(rows)
        if fit is None:
            continue
        rows, x, coef = fit
        models[key] = coef
        pred = x @ coef
        z = [(v - v.mean()) / v.std() for v in (pred, rows.commute_min_proxy.to_numpy())]
        parts.append(rows.assign(rent_to_income_pred=pred, aci=z[0] + z[1]))
    return pd.concat(parts), models


def test_index_correlations_per_metro_and_over_all(spark, small_dir, quarters):
    index, _ = indexed(quarters)
    want = []
    for key, rows in [*index.groupby(GROUP), *((("all", p), r) for p, r in index.groupby("period"))]:
        for a in aci.INDEX_INPUTS:
            for b in aci.INDEX_INPUTS:
                both = rows[[a, b]].to_numpy()[rows[[a, b]].notna().all(axis=1)] if a != b else np.stack([rows[a].dropna()] * 2, 1)
                r = np.corrcoef(both.T)[0, 1] if len(both) > 1 and (np.ptp(both, axis=0) > 0).all() else np.nan
                want.append((*key, a, b, r, len(both)))
    got = aci.index_correlations(spark, small_dir).toPandas()
    got["metro_key"] = got.metro_key.fillna("all")
    same(got, pd.DataFrame(want, columns=got.columns), [*GROUP, "col_a", "col_b"])


def test_burden_by_income_and_group(spark, small_dir, quarters):
    rows = quarters[quarters.median_income > 0].copy()
    edges = rows.groupby(GROUP).median_income.quantile([0, 0.2, 0.4, 0.6, 0.8, 1]).unstack()
    edges = edges[edges.nunique(axis=1) == 6]
    rows = rows.merge(edges.reset_index(), on=GROUP)
    below = sum((rows[q] < rows.median_income).astype(int) for q in (0.2, 0.4, 0.6, 0.8))
    rows["quintile"] = np.array(["Q1_Lowest", "Q2_Low", "Q3_Middle", "Q4_High", "Q5_Highest"])[below]
    shares = rows[["pct_white", "pct_black", "pct_hispanic"]]
    rows = rows[shares.notna().any(axis=1)]
    top = rows[["pct_white", "pct_black", "pct_hispanic"]].fillna(-1).to_numpy().argmax(1)
    rows["plurality_category"] = np.array(["Plurality White", "Plurality Black", "Plurality Hispanic"])[top]
    by = rows.groupby([*GROUP, "quintile", "plurality_category"]).rent_to_income
    want = pd.DataFrame({"n_areas": by.size(), "mean_rent_to_income": by.mean(), "pct_burdened": by.agg(lambda v: 100 * (v.dropna() > 0.3).mean()),
                         "pct_severe": by.agg(lambda v: 100 * (v.dropna() > 0.5).mean())}).reset_index()
    same(segments.burden_by_income_and_group(spark, small_dir).toPandas(), want, [*GROUP, "quintile", "plurality_category"])


def test_spells_of_pressure(spark, small_dir, quarters):
    medians = quarters.groupby(GROUP)[["commute_min_proxy", "rent_to_income"]].transform("median")
    known = quarters.commute_min_proxy.notna() & quarters.rent_to_income.notna()
    high = known & (quarters.commute_min_proxy > medians.commute_min_proxy) & (quarters.rent_to_income > medians.rent_to_income)
    want = []
    for metro, rows in quarters[known].assign(high=high[known]).groupby("metro_key"):
        order = sorted(rows.period.unique())
        for zcta, area in rows.groupby("zcta"):
            pressed, spell = area[area.high].set_index("period"), []
            for p in [*order, None]:
                if p in pressed.index:
                    spell.append(p)
                elif spell:
                    means = pressed.loc[spell, ["rent_to_income", "commute_min_proxy", "stops_per_km2"]].mean()
                    want.append((metro, zcta, spell[0], spell[-1], len(spell), spell[-1] == order[-1], *means))
                    spell = []
    got = history.persistent_pressure_areas(spark, small_dir).toPandas()
    same(got, pd.DataFrame(want, columns=got.columns), ["metro_key", "zcta", "start_period"])
    assert got.n_snapshots.max() > 1


def test_quadrants_at_the_medians_of_all_metros(spark, mid_dir, clean):
    medians = clean.groupby("period")[["commute_min_proxy", "rent_to_income"]].median()
    rows = clean.dropna(subset=["commute_min_proxy", "rent_to_income"]).join(medians, on="period", rsuffix="_all")
    x, y = rows.commute_min_proxy > rows.commute_min_proxy_all, rows.rent_to_income > rows.rent_to_income_all
    rows["quadrant"] = np.select([x & y, y, x], ["high_pressure", "rent_burdened", "commute_burdened"], "affordable")
    want = []
    for (period, metro), part in rows.groupby(["period", "metro_key"]):
        for q in ("high_pressure", "rent_burdened", "commute_burdened", "affordable"):
            n = (part.quadrant == q).sum()
            want.append((period, metro, q, n, 100 * n / len(part), *medians.loc[period]))
    got = segments.metro_pressure_quadrants(spark, mid_dir).toPandas()
    same(got, pd.DataFrame(want, columns=got.columns), ["period", "metro_key", "quadrant"])


def test_metros_without_quintiles_are_listed(spark, mid_dir, clean):
    income = clean[clean.median_income > 0].groupby(GROUP).median_income
    edges = income.quantile([0, 0.2, 0.4, 0.6, 0.8, 1]).unstack()
    edges.columns = [f"e{i}" for i in range(6)]
    want = edges[edges.nunique(axis=1) < 6].join(income.size().rename("n_rows")).reset_index()
    same(segments.income_quintile_problems(spark, mid_dir).toPandas(), want, GROUP)
    binned = set(map(tuple, segments.income_quintiles(spark, mid_dir).select(*GROUP).distinct().collect()))
    assert not binned & set(want[GROUP].itertuples(index=False, name=None)) and len(binned) + len(want) == len(edges)


def test_panel_has_no_gaps_and_yearly_changes(spark, mid_dir, clean):
    measures = history.PANEL_MEASURES
    rows = clean.assign(month=clean.period.dt.to_period("M")).sort_values("period").groupby(["metro_key", "zcta", "month"]).last(skipna=False)
    want = []
    for (metro, zcta), area in rows.groupby(level=[0, 1]):
        area = area.droplevel([0, 1])[measures]
        full = area.reindex(pd.period_range(area.index.min(), area.index.max(), freq="M"))
        change = full - full.shift(12)
        want.append(full.join(change.add_suffix("_change")).assign(metro_key=metro, zcta=zcta, month=full.index.to_timestamp().date, observed=full.index.isin(area.index)))
    got = history.area_time_panel(spark, mid_dir).toPandas()
    same(got, pd.concat(want)[got.columns], ["metro_key", "zcta", "month"])


def test_past_reports_can_be_rebuilt(spark, mid_dir):
    versions = snapshots.area_revision_history(spark, mid_dir)
    feed = spark.read.parquet(os.path.join(mid_dir, "area_snapshots.parquet"))
    moments = [r[0] for r in feed.selectExpr("explode(percentile_approx(unix_seconds(ingested_at), array(0.3, 0.7, 1.0)))").collect()]
    for at in moments:
        then = F.timestamp_seconds(F.lit(at + 1))
        known = versions.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
        want = snapshots.clean_feed(feed.where(F.col("ingested_at") <= then))
        got = known.withColumnRenamed("valid_from", "ingested_at").select(*want.columns)
        assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
    assert versions.where("is_current").count() == snapshots.snapshot_clean(spark, mid_dir).count()
    assert versions.groupBy(*KEY).agg((F.max("version") == F.count("*")).alias("whole")).where("not whole").count() == 0
