"""Distribution views of the clean table: histograms, box plots, density, samples, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import distribution as D
from ..schema import GROUP, KEY_COLUMNS, MAIN_MEASURES
from .snapshots import load_clean

PAIR_MEASURES = ["rent_to_income", "commute_min_proxy", "stops_per_km2", "pct_car"]


def histogram(spark: SparkSession, base: str, bins: int = 40) -> DataFrame:
    """40-bin equal-width histograms of the main measures per metro and period."""
    return D.histogram(load_clean(spark, base), MAIN_MEASURES, GROUP, bins)


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot figures of the main measures per metro and period."""
    return D.box_stats(load_clean(spark, base), MAIN_MEASURES, GROUP)


def density_curve(spark: SparkSession, base: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of rent burden per metro and period on a 200-point grid."""
    return D.kde_curve(load_clean(spark, base), "rent_to_income", GROUP, points)


def pair_points(spark: SparkSession, base: str, cap: int = 1500, seed: int = 42) -> DataFrame:
    """Pair-plot points of the four main measures for a capped sample per metro."""
    return D.pair_points(load_clean(spark, base), PAIR_MEASURES, ["metro_key"], ["zcta", "period"], cap, seed)


def capped_area_sample(spark: SparkSession, base: str, cap: int = 5000, seed: int = 42) -> DataFrame:
    """Reproducible sample of min(rows, cap) clean rows per metro."""
    s = D.capped_sample(load_clean(spark, base), cap, ["metro_key"], ["zcta", "period"], seed)
    return s.select(*KEY_COLUMNS, "rent_to_income", "commute_min_proxy", "stops_per_km2")


def approx_rent_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate rent-burden deciles per metro and period from a mergeable quantile sketch."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = load_clean(spark, base).where(F.col("rent_to_income").isNotNull()).groupBy(*GROUP).agg(
        F.percentile_approx("rent_to_income", probs, accuracy).alias("v")
    )
    return agg.select(*GROUP, F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("prob"), F.col("v").alias("value"))))


def approx_distinct_areas(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct areas per metro from a HyperLogLog++ sketch (1% relative sd)."""
    return load_clean(spark, base).groupBy("metro_key").agg(F.approx_count_distinct("zcta", 0.01).alias("n_areas_approx"))
