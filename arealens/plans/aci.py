"""The affordability-commute index (ACI) analysis.

The rent burden model regresses rent_to_income on commute, its square, renter share, car share
and density per metro and period, with HC3 errors and five-fold validation. Its fitted burden and
the commute time, each standardised within the group, add up to the index; areas are then cut
into low, medium and high pressure tiers, and the index is regressed on transit density (OLS with
HC3 errors and quantile regression).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import regression as R
from ..operators.common import group_rank, seeded_order
from ..operators.quantreg import quantile_regression
from ..operators.segment import correlation_with_total, rank_tiers, zscore
from ..schema import GROUP, KEY_COLUMNS
from ..sources.publish import publish
from ..sources.tables import fresh_folder
from .snapshots import QUARTERS, load_clean

Y = "rent_to_income"
RENT_TERMS = ["commute_min_proxy", "commute_min_proxy_sq", "renter_share", "pct_car", "pop_density"]
RENT_INPUTS = ["rent_to_income", "commute_min_proxy", "renter_share", "pct_car", "pop_density"]
TRANSIT_TERMS = ["commute_min_proxy", "stops_per_km2", "zori"]
VIF_FEATURES = ["commute_min_proxy", "renter_share", "pct_car", "pop_density"]
# The index, its two parts and the measures behind them.
INDEX_INPUTS = ["rent_to_income", "rent_to_income_pred", "commute_min_proxy", "aci", "renter_share", "pct_car", "pop_density", "stops_per_km2"]
CV_FOLDS = 5
CV_SEED = 42


def rent_rows(clean: DataFrame) -> DataFrame:
    """Clean rows with every rent-model input, plus the squared commute."""
    return R.complete_rows(clean, RENT_INPUTS).withColumn("commute_min_proxy_sq", F.col("commute_min_proxy") * F.col("commute_min_proxy"))


def rent_model(rows: DataFrame) -> DataFrame:
    """Rent burden model table of the groups it fits: more than 6 rows and a full-rank design."""
    m = R.fit_ols(rows, Y, RENT_TERMS, GROUP, min_n=7)
    return m.where((F.col("n") > 6) & F.col("full_rank"))


def rent_model_hc3(rows: DataFrame) -> DataFrame:
    return R.with_hc3(rows, rent_model(rows), Y, RENT_TERMS, GROUP)


def predictions(rows: DataFrame, model: DataFrame) -> DataFrame:
    out = R.predict(rows, model, GROUP, RENT_TERMS, "fitted")
    return out.withColumn("residual", F.col(Y) - F.col("fitted"))


def index_rows(clean: DataFrame, rows: DataFrame | None = None, model: DataFrame | None = None) -> DataFrame:
    """Rows of the fitted groups with the index, its parts and the pressure tier."""
    rows = rent_rows(clean) if rows is None else rows
    model = rent_model(rows) if model is None else model
    pred = R.predict(rows, model, GROUP, RENT_TERMS, "rent_to_income_pred")
    z = zscore(pred, ["rent_to_income_pred", "commute_min_proxy"], GROUP, ddof=0, suffix="_z")
    z = z.withColumnsRenamed({"rent_to_income_pred_z": "rent_pred_z", "commute_min_proxy_z": "commute_z"})
    z = z.withColumn("aci", F.col("rent_pred_z") + F.col("commute_z"))
    return rank_tiers(z, [F.col("aci"), F.col("zcta")], GROUP, name="pressure_cat")


def aci_ols_rows(clean: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Index rows with a transit density, in groups with at least 3 of them and varying density."""
    rows = (index_rows(clean) if index is None else index).where(F.col("stops_per_km2").isNotNull())
    ok = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_n"), F.var_pop("stops_per_km2").alias("_v"))
    return rows.join(ok.where((F.col("_n") >= 3) & (F.col("_v") > 0)).select(*GROUP), GROUP)


def aci_ols_model(rows: DataFrame) -> DataFrame:
    m = R.fit_ols(rows, "aci", ["stops_per_km2"], GROUP, min_n=3).where(F.col("full_rank"))
    return R.with_hc3(rows, m, "aci", ["stops_per_km2"], GROUP)


def transit_model(clean: DataFrame) -> DataFrame:
    rows = R.complete_rows(clean, [Y, *TRANSIT_TERMS])
    return R.fit_ols(rows, Y, TRANSIT_TERMS, GROUP, min_n=10).where((F.col("n") >= 10) & F.col("full_rank"))


def assign_folds(rows: DataFrame, k: int, seed: int, by=GROUP, key=("zcta",), name: str = "fold") -> DataFrame:
    """Fold 1..k per row: rows in a seeded random order are dealt round-robin, so the first
    (n mod k) folds get one extra row."""
    order = [seeded_order(seed, *key), *[F.col(c) for c in key]]
    ranked = group_rank(rows, by, order, "_pos")
    return ranked.withColumn(name, ((F.col("_pos") - 1) % k + 1).cast("int")).drop("_pos")


def cv_folds(rows: DataFrame, terms, k: int, seed: int, min_train: int) -> DataFrame:
    """Per group and fold: rmse, mae, r2 and n_test of the model trained on the other folds.

    Groups where some training set has ``min_train`` rows or fewer get no rows.
    """
    folded = assign_folds(rows, k, seed)
    sizes = folded.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_n"))
    # The smallest training set leaves out the largest fold, ceil(n / k) rows.
    ok = sizes.where(F.col("_n") - F.ceil(F.col("_n") / k) > min_train).select(*GROUP)
    folded = folded.join(ok, GROUP)
    models = R.fit_ols_folds(folded, Y, terms, GROUP, "fold")
    return R.fold_scores(folded, models, Y, terms, GROUP, "fold")


def cv_summary(scores: DataFrame, with_mae: bool = True) -> DataFrame:
    aggs = [F.count(F.lit(1)).cast("int").alias("n_folds"), F.avg("r2").alias("r2_mean"), F.stddev_pop("r2").alias("r2_std"),
            F.avg("rmse").alias("rmse_mean"), F.stddev_pop("rmse").alias("rmse_std")]
    if with_mae:
        aggs.append(F.avg("mae").alias("mae_mean"))
    return scores.groupBy(*GROUP).agg(*aggs)


# ---------------------------------------------------------------------------------------------
# Jobs


def rent_burden_model(spark: SparkSession, base: str) -> DataFrame:
    """Rent burden model coefficients with HC3 errors, normal p-values and 95% intervals."""
    m = rent_model_hc3(rent_rows(load_clean(spark, base)))
    return R.coefficient_table(m, GROUP, dist="z", cov="robust")


def rent_burden_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Fitted rent burden and residual of every row the rent burden model uses."""
    rows = rent_rows(load_clean(spark, base))
    return predictions(rows, rent_model(rows)).select(*KEY_COLUMNS, Y, "fitted", "residual")


def rent_burden_cv(spark: SparkSession, base: str, seed: int = CV_SEED) -> DataFrame:
    """Five-fold cross-validation errors of the rent burden model per metro and period."""
    rows = rent_rows(load_clean(spark, base))
    return rent_cv(rows, rent_model(rows), seed)


def rent_cv(rows: DataFrame, model: DataFrame, seed: int = CV_SEED) -> DataFrame:
    return cv_folds(rows.join(model.select(*GROUP), GROUP), RENT_TERMS, CV_FOLDS, seed, 6)


def rent_burden_cv_summary(spark: SparkSession, base: str, seed: int = CV_SEED) -> DataFrame:
    """Mean and population spread of the rent burden model's fold errors."""
    return cv_summary(rent_burden_cv(spark, base, seed))


def vif(spark: SparkSession, base: str) -> DataFrame:
    """Uncentred variance inflation factors of the rent model's four raw predictors."""
    return R.vif_table(rent_rows(load_clean(spark, base)), VIF_FEATURES, GROUP)


def aci_index(spark: SparkSession, base: str) -> DataFrame:
    """The index per area with its parts and pressure tier."""
    return index_rows(load_clean(spark, base)).select(
        *KEY_COLUMNS, Y, "rent_to_income_pred", "rent_pred_z", "commute_z", "aci", "pressure_cat"
    )


def tier_summary(index: DataFrame) -> DataFrame:
    return index.groupBy(*GROUP, "pressure_cat").agg(
        F.avg("aci").alias("mean_aci"),
        F.avg("rent_to_income_pred").alias("mean_pred_rent"),
        F.avg("commute_min_proxy").alias("mean_commute"),
        F.avg("stops_per_km2").alias("mean_transit"),
        F.avg("renter_share").alias("mean_renter_share"),
        F.avg("pct_car").alias("mean_vehicle"),
        F.avg("pop_density").alias("mean_density"),
        F.count_distinct("zcta").alias("n_zctas"),
    )


def aci_tier_summary(spark: SparkSession, base: str) -> DataFrame:
    """Means of the index and its inputs per metro, period and pressure tier."""
    return tier_summary(index_rows(load_clean(spark, base)))


def aci_transit_model(spark: SparkSession, base: str) -> DataFrame:
    """The index regressed on transit density, HC3 errors."""
    m = aci_ols_model(aci_ols_rows(load_clean(spark, base)))
    return R.coefficient_table(m, GROUP, dist="z", cov="robust")


def transit_ols(spark: SparkSession, base: str) -> DataFrame:
    """Rent burden on commute, transit density and rent level: classic OLS coefficient table."""
    return R.coefficient_table(transit_model(load_clean(spark, base)), GROUP, dist="t")


def ols_fit_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Fit statistics of the rent burden, index-on-transit and transit regressions."""
    clean = load_clean(spark, base)
    return fit_metric_table([
        ("rent_burden", rent_model(rent_rows(clean))),
        ("aci_ols", R.fit_ols(aci_ols_rows(clean), "aci", ["stops_per_km2"], GROUP, min_n=3).where(F.col("full_rank"))),
        ("transit", transit_model(clean)),
    ])


def fit_metric_table(parts) -> DataFrame:
    """Fit statistics of named model tables, stacked with a ``model`` column."""
    out = None
    for name, m in parts:
        t = R.fit_metrics(m, GROUP).select(F.lit(name).alias("model"), *GROUP, "n", "r2", "adj_r2", "f_stat", "f_pvalue",
                                           "log_likelihood", "aic", "bic")
        out = t if out is None else out.unionByName(t)
    return out


def correlations(index: DataFrame) -> DataFrame:
    """Correlations of the index and its inputs per metro and period, and over all metros (metro_key NULL)."""
    return correlation_with_total(index, INDEX_INPUTS, GROUP, ["period"])


def index_correlations(spark: SparkSession, base: str) -> DataFrame:
    """How the index and the predicted rent burden go with the measures behind them, in the quarterly extracts."""
    return correlations(index_rows(load_clean(spark, base, QUARTERS)))


def next_quarter_validation(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """How well each quarter's rent burden is predicted by the latest earlier model of the metro.

    The fitted models are published under ``root`` and read back for scoring, as a later run over new data would.
    """
    rows = rent_rows(load_clean(spark, base, QUARTERS))
    models = publish({"rent_models": rent_model(rows).select(*GROUP, "n", "terms", "coef")}, root or fresh_folder(spark, "rent-models"))["rent_models"]
    # One row per metro and quarter with data or a model; each takes over the last model before it.
    quarters = rows.select(*GROUP).distinct().join(models.select(*GROUP, F.col("period").alias("fitted_in")), GROUP, "full")
    earlier = Window.partitionBy("metro_key").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    quarters = quarters.withColumn("train_period", F.last("fitted_in", ignorenulls=True).over(earlier)).drop("fitted_in")
    saved = models.select("metro_key", F.col("period").alias("train_period"), "coef")
    scored = R.predict(rows, quarters.join(saved, ["metro_key", "train_period"]), GROUP, RENT_TERMS)
    error = F.col(Y) - F.col("fitted")
    sums = scored.join(quarters, GROUP).groupBy(*GROUP, "train_period").agg(
        F.count(F.lit(1)).alias("n"), F.avg(error * error).alias("_mse"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"),
        F.var_pop(Y).alias("_var"))
    return sums.select(*GROUP, "train_period", "n", F.sqrt("_mse").alias("rmse"), "mae", "bias",
                       F.when(F.col("_var") > 0, 1 - F.col("_mse") / F.col("_var")).alias("r2"))


def aci_quantile_regression(spark: SparkSession, base: str) -> DataFrame:
    """Quantile regressions of the index on transit density at the quartiles and median."""
    return aci_quantiles(aci_ols_rows(load_clean(spark, base)))


def aci_quantiles(rows: DataFrame) -> DataFrame:
    return quantile_regression(rows, "aci", "stops_per_km2", GROUP, [0.25, 0.5, 0.75]).select(
        *GROUP, "tau", "intercept", F.col("slope").alias("gamma_stops_per_km2"), "pvalue"
    )
