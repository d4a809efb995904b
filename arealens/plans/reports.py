"""Exports and report bundles: each analysis written as partitioned datasets with a manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import regression as R
from ..operators.profile import describe_numeric
from ..schema import GROUP, KEY_COLUMNS
from ..sources.export import read_csv, write_bundle, write_csv
from ..sources.tables import fresh_folder, materialize, read_table
from . import aci, clusters, disparity, profiling, segments
from .snapshots import QUARTERS, load_clean, shared_clean_table


def clean_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean table as CSV with a header into a new folder and read it back."""
    clean = load_clean(spark, base)
    path = fresh_folder(spark, "clean-csv")
    write_csv(clean, path)
    return read_csv(spark, path, clean.schema)


def aci_report_bundle(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write the ACI analysis tables per metro and period and return the manifest."""
    with shared_clean_table(spark, base):
        return _aci_bundle(spark, base, root or fresh_folder(spark, "aci-bundle"))


def _aci_bundle(spark: SparkSession, base: str, root: str) -> DataFrame:
    # The model, the index and the index-on-transit rows are computed once for all tables.
    clean = load_clean(spark, base)
    rows = aci.rent_rows(clean)
    model = aci.rent_model(rows)
    index = materialize(aci.index_rows(clean, rows, model), "aci-index")
    ols_rows = aci.aci_ols_rows(clean, index)
    ols_model = aci.aci_ols_model(ols_rows)
    tables = {
        "data": index.select(*KEY_COLUMNS, "rent_to_income", "rent_to_income_pred", "rent_pred_z", "commute_z", "aci", "pressure_cat"),
        "metrics": aci.fit_metric_table([("rent_burden", model), ("aci_ols", ols_model)]),
        "rent_model_coefs": R.coefficient_table(R.with_hc3(rows, model, aci.Y, aci.RENT_TERMS, GROUP), GROUP, dist="z", cov="robust"),
        "aci_ols_coefs": R.coefficient_table(ols_model, GROUP, dist="z", cov="robust"),
        "vif": R.vif_table(rows, aci.VIF_FEATURES, GROUP),
        "descriptives": profiling.describe_numeric(spark, base),
        "correlations": segments.correlation_matrix(spark, base),
        "aci_quantiles": aci.aci_quantiles(ols_rows),
        "predictions": aci.predictions(rows, model).select(*KEY_COLUMNS, aci.Y, "fitted", "residual"),
        "cv_results": aci.rent_cv(rows, model),
    }
    return write_bundle(tables, root, GROUP, combined={"aci_tier_summary": aci.tier_summary(index)})


def cross_metro_index_report(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Publish the index analysis of the quarterly extracts for all metros together; count its rows per period."""
    clean = load_clean(spark, base, QUARTERS)
    rows = aci.rent_rows(clean)
    model = aci.rent_model(rows)
    index = materialize(aci.index_rows(clean, rows, model), "aci-index")
    scores = [*KEY_COLUMNS, "rent_to_income", "rent_to_income_pred", "rent_pred_z", "commute_z", "aci", "pressure_cat"]
    tables = {
        "all_data": index.select(*scores, *[c for c in clean.columns if c not in scores]),
        "aci_summary": aci.tier_summary(index),
        "metrics": aci.fit_metric_table([("rent_burden", model), ("aci_ols", aci.aci_ols_model(aci.aci_ols_rows(clean, index)))]),
        "descriptives": describe_numeric(index, aci.INDEX_INPUTS, ["period"]),
        "correlations": aci.correlations(index).where(F.col("metro_key").isNull()).drop("metro_key"),
        "predictions": index.select(*scores, "stops_per_km2", "renter_share", "pct_car", "pop_density"),
    }
    written = write_bundle(tables, root or fresh_folder(spark, "index-report"), ["period"])
    return written.groupBy("table_name", "period").agg(F.sum("n_rows").alias("n_rows"))


def disparity_report_bundle(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write the disparity analysis tables partitioned by period and return the manifest."""
    with shared_clean_table(spark, base):
        return _disparity_bundle(spark, base, root or fresh_folder(spark, "disparity-bundle"))


def _disparity_bundle(spark: SparkSession, base: str, root: str) -> DataFrame:
    tables = {
        "segment_summary": segments.segment_group_summary(spark, base),
        "anova": disparity.anova_oneway(spark, base),
        "pairwise": disparity.pairwise_student(spark, base),
        "welch": disparity.pairwise_welch(spark, base),
        "baseline": disparity.baseline_model(spark, base),
        "pooled": disparity.pooled_interaction_model(spark, base),
        "f_test": disparity.interaction_f_test(spark, base),
        "stratified": disparity.stratified_models(spark, base),
        "coef_matrix": disparity.stratified_coefficient_matrix(spark, base),
        "pressure": segments.pressure_by_group(spark, base),
        "cv": disparity.baseline_cv(spark, base),
    }
    return write_bundle(tables, root, ["period"])


def cluster_report_bundle(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write the clustering analysis tables per metro and period and return the manifest."""
    with shared_clean_table(spark, base):
        return _cluster_bundle(spark, base, root or fresh_folder(spark, "cluster-bundle"))


def _cluster_bundle(spark: SparkSession, base: str, root: str) -> DataFrame:
    # One clustering at the metro's k feeds most tables, and one for every k both the elbow and the silhouette.
    a, centres = clusters.assignments(spark, base)
    a = materialize(a, "cluster-assignments")
    per_k = materialize(clusters.assignments_per_k(spark, base).select(*GROUP, "zcta", "k", "_n", "z", "cluster", "distance"), "cluster-assignments")
    inter = R.coefficient_table(clusters.cluster_model_from(a, False), GROUP, dist="t")
    models = inter.select(*GROUP, "term", "coef", "std_err", "t_stat", "p_value").withColumn("model", F.lit("cluster_interaction")) \
        .withColumn("rank", F.lit(None).cast("int"))
    comp_table = clusters.composition_table(clusters.cluster_model_from(a, True))
    comp = comp_table.withColumn("model", F.lit("composition"))
    profile = clusters._profile(a)
    shapes = read_table(spark, base, "area_shapes")
    tables = {
        "assignments": a.select(*KEY_COLUMNS, "cluster", "distance"),
        "elbow": clusters.elbow_from(per_k),
        "silhouette": clusters.silhouette_from(per_k),
        "centers": centres.select(*GROUP, "cluster", F.col("n_members").cast("long"),
                                  *[F.col("c")[i].alias(f"z_{f}") for i, f in enumerate(clusters.FEATURES)]),
        "profile": profile,
        "descriptions": clusters.describe_from(a),
        "race_long": clusters.race_long_from(profile),
        "models": models.unionByName(comp),
        "comparison": disparity.align_by_term(comp_table, "metro_key", ["period"]),
        "map": clusters.labelled_map(load_clean(spark, base), a, shapes),
    }
    return write_bundle(tables, root, ["metro_key", "period"])
