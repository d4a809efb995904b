"""The income and demographic disparity analysis.

Areas with a valid income are labelled by plurality and majority demographic group and by income
quintile. The jobs compare burden and commute across those groups (ANOVA, pooled and Welch
t-tests), fit the baseline commute model per metro and period, a pooled model with metro effects
testing whether commute matters differently for low-income areas, and the commute model within
each stratum, with validation and residual diagnostics.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.distributions import f_upper_udf, normal_quantile_udf, t_two_sided_udf
from ..operators import inference as I
from ..operators import regression as R
from ..operators.common import group_rank
from ..schema import GROUP, KEY_COLUMNS
from .aci import cv_folds, cv_summary
from .segments import _group_long, labelled, quintile_rows, valid_income, with_segments
from .snapshots import load_clean

Y = "rent_to_income"
BASE_INPUTS = ["rent_to_income", "commute_min_proxy", "pct_car", "stops_per_km2", "total_pop"]
BASE_TERMS = ["commute_min_proxy", "commute_min_proxy_sq", "pct_car", "stops_per_km2", "total_pop"]
LINEAR_TERMS = ["commute_min_proxy", "pct_car", "stops_per_km2", "total_pop"]
POOLED_TERMS = ["commute_min_proxy", "low_income", "commute_x_low_income", "stops_per_km2", "pct_car", "total_pop"]
ANOVA_OUTCOMES = ["rent_to_income", "pct_long_commute", "stops_per_km2", "commute_min_proxy"]
WELCH_OUTCOMES = ["rent_to_income", "commute_min_proxy", "pct_car"]


def with_square(df: DataFrame) -> DataFrame:
    return df.withColumn("commute_min_proxy_sq", F.col("commute_min_proxy") * F.col("commute_min_proxy"))


def baseline_rows(clean: DataFrame) -> DataFrame:
    """Valid-income rows with every baseline input, plus the squared commute."""
    return with_square(R.complete_rows(valid_income(clean), BASE_INPUTS))


def baseline_fit(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, model table) of the baseline model for the groups it fits (n > 6, full rank)."""
    rows = baseline_rows(clean)
    model = R.fit_ols(rows, Y, BASE_TERMS, GROUP, min_n=7).where(F.col("full_rank"))
    return rows, model


def baseline_residuals(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows, model = baseline_fit(clean)
    res = R.predict(rows, model, GROUP, BASE_TERMS, "fitted").withColumn("residual", F.col(Y) - F.col("fitted"))
    return res, model


def pooled_rows(clean: DataFrame) -> DataFrame:
    """Quintile-labelled rows with the pooled model's inputs and the commute x low-income term."""
    q, _ = quintile_rows(clean)
    rows = q.withColumn("low_income", (F.col("quintile_rank") <= 2).cast("int"))
    rows = R.complete_rows(rows, [Y, "commute_min_proxy", "low_income", "stops_per_km2", "pct_car", "total_pop"])
    return with_square(rows).withColumn("commute_x_low_income", F.col("commute_min_proxy") * F.col("low_income"))


def pooled_model(rows: DataFrame, terms) -> DataFrame:
    return R.fit_ols(rows, Y, terms, ["period"], factor="metro_key")


# ---------------------------------------------------------------------------------------------
# Jobs


def anova_oneway(spark: SparkSession, base: str) -> DataFrame:
    """One-way ANOVA of four outcomes across demographic groups and income quintiles."""
    long = _group_long(labelled(load_clean(spark, base)))
    vals = long.unpivot([*GROUP, "group_var", "group_value"], ANOVA_OUTCOMES, "outcome", "value")
    mom = I.label_moments(vals, "group_value", "value", [*GROUP, "group_var", "outcome"])
    return I.anova_oneway(mom, [*GROUP, "group_var", "outcome"]).select(
        *GROUP, "group_var", "outcome", "n_groups", "n", "f_stat", "p_value", "sig"
    )


def pairwise_student(spark: SparkSession, base: str) -> DataFrame:
    """Pooled-variance t-tests of rent burden between plurality groups."""
    rows = with_segments(valid_income(load_clean(spark, base))).where(F.col(Y).isNotNull())
    mom = I.label_moments(rows, "plurality_category", Y, GROUP)
    return I.pairwise_student(mom, "plurality_category", GROUP)


def pairwise_welch(spark: SparkSession, base: str) -> DataFrame:
    """Welch t-tests with Bonferroni adjustment between majority groups for three outcomes."""
    rows = with_segments(valid_income(load_clean(spark, base)))
    vals = rows.unpivot([*GROUP, "majority_category"], WELCH_OUTCOMES, "outcome", "value")
    mom = I.label_moments(vals, "majority_category", "value", [*GROUP, "outcome"])
    return I.pairwise_welch(mom, "majority_category", [*GROUP, "outcome"]).select(
        *GROUP, "outcome", "group_1", "group_2", "n1", "n2", "mean_diff", "t_stat", "p_value", "adj_p", "sig", "note"
    )


def baseline_model(spark: SparkSession, base: str) -> DataFrame:
    """Baseline commute model per metro and period: classic OLS coefficient table."""
    _, model = baseline_fit(load_clean(spark, base))
    return R.coefficient_table(model, GROUP, dist="t")


def baseline_cv(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Three-fold cross-validation of the linear commute model per metro and period."""
    rows = R.complete_rows(valid_income(load_clean(spark, base)), BASE_INPUTS)
    return cv_summary(cv_folds(rows, LINEAR_TERMS, 3, seed, 5), with_mae=False)


def pooled_interaction_model(spark: SparkSession, base: str) -> DataFrame:
    """Pooled model with metro effects per period, linear and quadratic in commute."""
    rows = pooled_rows(load_clean(spark, base))
    out = None
    for variant, terms in [("linear", POOLED_TERMS), ("quadratic", POOLED_TERMS + ["commute_min_proxy_sq"])]:
        m = pooled_model(rows, terms).where(F.col("full_rank") & (F.col("n") > F.col("rank")))
        t = R.coefficient_table(m, ["period"], dist="t").select(F.lit(variant).alias("variant"), "*")
        out = t if out is None else out.unionByName(t)
    return out


def interaction_f_test(spark: SparkSession, base: str) -> DataFrame:
    """Nested F-test of the commute x low-income term in the pooled model, per period."""
    rows = pooled_rows(load_clean(spark, base))
    restricted = [t for t in POOLED_TERMS if t != "commute_x_low_income"]
    r = pooled_model(rows, restricted).select("period", "n", (F.col("n") - F.col("rank")).cast("double").alias("df_resid_restricted"),
                                               F.col("rss").alias("ssr_restricted"))
    f = pooled_model(rows, POOLED_TERMS).select("period", (F.col("n") - F.col("rank")).cast("double").alias("df_resid_full"),
                                                F.col("rss").alias("ssr_full"))
    j = r.join(f, "period")
    d1 = F.col("df_resid_restricted") - F.col("df_resid_full")
    ok = (F.col("df_resid_full") > 0) & (d1 != 0)
    stat = F.when(ok & (F.col("ssr_full") > 0), ((F.col("ssr_restricted") - F.col("ssr_full")) / d1) / (F.col("ssr_full") / F.col("df_resid_full")))
    j = j.withColumn("f_stat", stat)
    return j.withColumn("p_value", F.when(F.col("f_stat").isNotNull(), f_upper_udf(F.col("f_stat"), d1, F.col("df_resid_full")))).select(
        "period", "n", "df_resid_restricted", "ssr_restricted", "df_resid_full", "ssr_full", "f_stat", "p_value"
    )


def _stratified(clean: DataFrame) -> DataFrame:
    long = _group_long(labelled(clean)).withColumnsRenamed({"group_var": "stratum_var", "group_value": "stratum"})
    rows = R.complete_rows(long, BASE_INPUTS)
    return R.fit_ols(rows, Y, LINEAR_TERMS, [*GROUP, "stratum_var", "stratum"], min_n=10)


def stratified_models(spark: SparkSession, base: str) -> DataFrame:
    """The linear commute model within each income quintile and plurality group."""
    m = _stratified(load_clean(spark, base))
    keys = [*GROUP, "stratum_var", "stratum"]
    n, r = F.col("n").cast("double"), F.col("rank").cast("double")
    r2 = F.when(F.col("tss") > 0, 1.0 - F.col("rss") / F.col("tss"))
    infer = n > r
    se = F.when(infer, F.sqrt(F.col("a_unscaled")[F.col("p") + 1] * F.col("rss") / (n - r)))
    out = m.select(*keys, "n", r2.alias("r_squared"), F.when(infer, 1.0 - (1.0 - r2) * (n - 1.0) / (n - r)).alias("adj_r_squared"),
                   F.col("coef")[1].alias("commute_coef"), se.alias("_se"), (n - r).alias("_df"))
    t = F.when(F.col("_se") > 0, F.col("commute_coef") / F.col("_se"))
    return out.withColumn("commute_pval", F.when(t.isNotNull(), t_two_sided_udf(t, F.col("_df")))).drop("_se", "_df")


def stratified_coefficient_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Stratum by term table of the stratified models' coefficients."""
    m = _stratified(load_clean(spark, base))
    names = ["intercept", *LINEAR_TERMS]
    return m.select(*GROUP, "stratum_var", "stratum", *[F.col("coef")[i].alias(t) for i, t in enumerate(names)])


def residual_qq(spark: SparkSession, base: str) -> DataFrame:
    """Standardised baseline residuals against normal quantiles at i / (n + 1)."""
    res, _ = baseline_residuals(load_clean(spark, base))
    stats = res.groupBy(*GROUP).agg(F.avg("residual").alias("_m"), F.stddev_pop("residual").alias("_s"), F.count(F.lit(1)).alias("_n"))
    z = res.join(stats, GROUP).withColumn("sample_quantile", F.when(F.col("_s") > 0, (F.col("residual") - F.col("_m")) / F.col("_s")).otherwise(0.0))
    z = group_rank(z, GROUP, [F.col("sample_quantile"), F.col("zcta")], "position")
    return z.select(*GROUP, F.col("position").cast("int").alias("position"), "zcta", "sample_quantile",
                    normal_quantile_udf(F.col("position") / (F.col("_n") + 1.0)).alias("theoretical"))


def residual_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    """Likelihood, moments, normality tests, Durbin-Watson and condition number of the baseline fit."""
    res, model = baseline_residuals(load_clean(spark, base))
    # The previous residual in zcta order, by joining each row to the row ranked just before it.
    ranked = group_rank(res.select(*GROUP, "zcta", "residual"), GROUP, [F.col("zcta")], "_r")
    prev = ranked.select(*GROUP, (F.col("_r") + 1).alias("_r"), F.col("residual").alias("_prev"))
    lagged = ranked.join(prev, [*GROUP, "_r"], "left")
    agg = lagged.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("residual") * F.col("residual")).alias("_sse"),
        F.skewness("residual").alias("skew"),
        (F.kurtosis("residual") + 3.0).alias("kurtosis"),
        F.sum(F.pow(F.col("residual") - F.col("_prev"), 2)).alias("_dw"),
    )
    n = F.col("n").cast("double")
    ll = -n / 2.0 * (F.log(2 * math.pi * F.col("_sse") / n) + 1.0)
    jb = n / 6.0 * (F.col("skew") * F.col("skew") + F.pow(F.col("kurtosis") - 3.0, 2) / 4.0)
    k2 = _omnibus(n, F.col("skew"), F.col("kurtosis"))
    out = agg.join(model.select(*GROUP, F.col("cond").alias("condition_number")), GROUP)
    return out.select(
        *GROUP, "n", F.when(F.col("_sse") > 0, ll).alias("log_likelihood"), "skew", "kurtosis",
        jb.alias("jarque_bera"), F.exp(-jb / 2.0).alias("jb_pvalue"),
        F.when(n >= 8, k2).alias("omnibus"), F.when(n >= 8, F.exp(-k2 / 2.0)).alias("omnibus_pvalue"),
        F.when(F.col("_sse") > 0, F.col("_dw") / F.col("_sse")).alias("durbin_watson"), "condition_number",
    )


def _omnibus(n, b1, b2):
    """D'Agostino-Pearson K^2 from the biased skewness b1 and kurtosis b2 (normal = 3)."""
    y = b1 * F.sqrt(((n + 1) * (n + 3)) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + F.sqrt(2 * (beta2 - 1))
    delta = 1 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2.0 / (w2 - 1))
    y = F.when(y == 0, F.lit(1.0)).otherwise(y)
    zs = delta * F.log(y / alpha + F.sqrt(F.pow(y / alpha, 2) + 1))
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (b2 - e) / F.sqrt(varb2)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt((6.0 * (n + 3) * (n + 5)) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + F.sqrt(1 + 4.0 / (sb1 * sb1)))
    t1 = 1 - 2 / (9.0 * a)
    den = 1 + x * F.sqrt(2 / (a - 4.0))
    t2 = F.signum(den) * F.pow(F.abs((1 - 2.0 / a) / den), 1 / 3.0)
    zk = (t1 - t2) / F.sqrt(2 / (9.0 * a))
    return zs * zs + zk * zk


def align_by_term(coefs: DataFrame, across: str, within) -> DataFrame:
    """Per ``within`` and term, the map of ``across`` value to coefficient with its range."""
    agg = coefs.groupBy(*within, "term").agg(F.map_from_entries(F.collect_list(F.struct(F.col(across), F.col("coef")))).alias("coefs"))
    vals = F.map_values("coefs")
    return agg.select(*within, "term", "coefs", F.size("coefs").alias("n_metros"), F.array_min(vals).alias("coef_min"),
                      F.array_max(vals).alias("coef_max"))


def model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Baseline coefficients aligned across metros by term, per period."""
    _, model = baseline_fit(load_clean(spark, base))
    coefs = model.select("metro_key", "period", F.posexplode(F.arrays_zip("terms", "coef")).alias("j", "tc")).select(
        "metro_key", "period", F.col("tc.terms").alias("term"), F.col("tc.coef").alias("coef"))
    return align_by_term(coefs, "metro_key", ["period"])


def findings_summary(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures of the pooled and baseline models, validation and ANOVA in one table:
    (section, metro_key, period, item, metric, value)."""
    pooled = pooled_interaction_model(spark, base).where(F.col("term") == "commute_x_low_income")
    parts = [
        pooled.select(F.lit("pooled_interaction").alias("section"), F.lit(None).cast("string").alias("metro_key"), "period",
                      F.col("variant").alias("item"), F.inline(F.array(
                          F.struct(F.lit("coef").alias("metric"), F.col("coef").alias("value")),
                          F.struct(F.lit("p_value").alias("metric"), F.col("p_value").alias("value"))))),
    ]
    _, model = baseline_fit(load_clean(spark, base))
    fm = R.fit_metrics(model, GROUP)
    parts.append(fm.select(F.lit("baseline_fit").alias("section"), "metro_key", "period", F.lit("baseline").alias("item"),
                           F.inline(F.array(F.struct(F.lit("r2").alias("metric"), F.col("r2").alias("value")),
                                            F.struct(F.lit("adj_r2").alias("metric"), F.col("adj_r2").alias("value"))))))
    cv = baseline_cv(spark, base)
    parts.append(cv.select(F.lit("baseline_cv").alias("section"), "metro_key", "period", F.lit("3-fold").alias("item"),
                           F.inline(F.array(F.struct(F.lit("r2_mean").alias("metric"), F.col("r2_mean").alias("value")),
                                            F.struct(F.lit("rmse_mean").alias("metric"), F.col("rmse_mean").alias("value"))))))
    an = anova_oneway(spark, base)
    parts.append(an.select(F.lit("anova").alias("section"), "metro_key", "period",
                           F.concat_ws(":", "group_var", "outcome").alias("item"),
                           F.inline(F.array(F.struct(F.lit("f_stat").alias("metric"), F.col("f_stat").alias("value")),
                                            F.struct(F.lit("p_value").alias("metric"), F.col("p_value").alias("value"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
