"""Area segments, income quintiles, z-scores, quadrants, group summaries and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rounding import round_half_even

from ..functions.labels import majority_category, plurality_category
from ..operators import regression as R
from ..operators import segment as G
from ..operators.common import sample_std
from ..operators.quantiles import column_medians
from ..schema import GROUP, INDEX_MEASURES, KEY_COLUMNS
from .snapshots import QUARTERS, load_clean


def long_commute(df: DataFrame, filled: bool = False):
    """Share commuting 45 minutes or more: NULL if a term is NULL, or NULL terms taken as 0."""
    a, b = F.col("pct_commute_45_59"), F.col("pct_commute_60_plus")
    if filled:
        return F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0))
    return a + b


def with_segments(df: DataFrame) -> DataFrame:
    """Add pct_long_commute, pct_long_commute_filled, majority_category and plurality_category."""
    return df.withColumns({
        "pct_long_commute": long_commute(df),
        "pct_long_commute_filled": long_commute(df, filled=True),
        "majority_category": majority_category(),
        "plurality_category": plurality_category(),
    })


def burden_shares() -> list[Column]:
    """Percent of areas with a known rent burden that pay over 30% (pct_burdened) and over 50% (pct_severe)."""
    burden = F.col("rent_to_income")
    return [(100.0 * F.avg((burden > limit).cast("int"))).alias(name) for name, limit in (("pct_burdened", 0.3), ("pct_severe", 0.5))]


def valid_income(clean: DataFrame) -> DataFrame:
    """Rows with a positive income, the population of the disparity analysis."""
    return clean.where(F.col("median_income") > 0)


def quintile_rows(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid-income rows binned into metro-period income quintiles, and the groups that cannot be."""
    return G.quantile_bins(valid_income(clean), "median_income", GROUP)


def labelled(clean: DataFrame) -> DataFrame:
    """Valid-income rows with segments and (where the group can be binned) the income quintile."""
    rows = with_segments(valid_income(clean))
    edges = G.quantile_edges(rows, "median_income", GROUP, [i / 5 for i in range(6)])
    return G.with_quantile_bin(rows, "median_income", edges, GROUP).withColumn("low_income", (F.col("quintile_rank") <= 2).cast("int"))


def quadrant_counts(rows: DataFrame, by: Sequence[str], also: Sequence[str] = ()) -> DataFrame:
    """Count and percent of the rows in each quadrant per group, empty quadrants included; ``also``
    names columns that are constant within the groups."""
    counts = rows.groupBy(*by, *also).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col("quadrant") == name).alias(name) for name in G.QUADRANTS])
    long = counts.select("*", F.inline(F.array(*[F.struct(F.lit(n).alias("quadrant"), F.col(n).alias("n")) for n in G.QUADRANTS])))
    return long.select(*by, "quadrant", "n", (100.0 * F.col("n") / F.col("_rows")).alias("pct"), *also)


def _group_long(df: DataFrame) -> DataFrame:
    """One copy of each row per grouping: plurality category and income quintile."""
    return df.select(
        "*",
        F.explode(F.array(
            F.struct(F.lit("plurality_category").alias("group_var"), F.col("plurality_category").alias("group_value")),
            F.struct(F.lit("income_quintile").alias("group_var"), F.col("quintile").alias("group_value")),
        )).alias("_g"),
    ).select("*", "_g.group_var", "_g.group_value").drop("_g").where(F.col("group_value").isNotNull())


# ---------------------------------------------------------------------------------------------
# Jobs


def area_segments(spark: SparkSession, base: str) -> DataFrame:
    """Long-commute share and majority and plurality labels for every clean row."""
    return with_segments(load_clean(spark, base)).select(
        *KEY_COLUMNS, "pct_long_commute", "pct_long_commute_filled", "majority_category", "plurality_category"
    )


def income_quintile_edges(spark: SparkSession, base: str) -> DataFrame:
    """Income quintile cut points per metro and period, rounded half to even to whole dollars."""
    probs = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
    edges = G.quantile_edges(valid_income(load_clean(spark, base)), "median_income", GROUP, probs)
    return edges.select(*GROUP, F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("prob"), F.col("edges").alias("edge")))) \
        .select(*GROUP, "prob", round_half_even("edge", 0).alias("edge"))


def income_quintiles(spark: SparkSession, base: str) -> DataFrame:
    """Income quintile and low-income flag for each valid-income area; groups whose edges repeat
    yield no rows (see ``income_quintile_problems``)."""
    q, _ = quintile_rows(load_clean(spark, base))
    return q.select(*KEY_COLUMNS, "median_income", "quintile", "quintile_rank", (F.col("quintile_rank") <= 2).cast("int").alias("low_income"))


def income_quintile_problems(spark: SparkSession, base: str) -> DataFrame:
    """Metro-periods whose income quintile edges repeat, with their row count and the edges e0 to e5.

    They have no quintiles: a report over ``income_quintiles`` should name them as left out.
    """
    _, problems = quintile_rows(load_clean(spark, base))
    return problems.select(*GROUP, F.col("n").alias("n_rows"), *[F.col("edges")[i].alias(f"e{i}") for i in range(6)])


def within_metro_zscores(spark: SparkSession, base: str) -> DataFrame:
    """Population z-scores of key measures within metro and period, and the combined pressure."""
    df = with_segments(valid_income(load_clean(spark, base)))
    cols = ["commute_min_proxy", "pct_car", "stops_per_km2", "total_pop", "pct_long_commute"]
    z = G.zscore(df, cols, GROUP, ddof=0)
    return z.select(*KEY_COLUMNS, *[f"{c}_std" for c in cols],
                    (F.col("rent_to_income") + F.col("commute_min_proxy_std")).alias("combined_pressure"))


def pressure_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Mean within-metro rent and commute z-scores (sample sd) per demographic group and quintile."""
    df = labelled(load_clean(spark, base))
    z = G.zscore(df, ["rent_to_income", "commute_min_proxy"], GROUP, ddof=1, suffix="_z", constant="null")
    return _group_long(z).groupBy(*GROUP, "group_var", "group_value").agg(
        F.avg("rent_to_income_z").alias("mean_rent_z"),
        F.avg("commute_min_proxy_z").alias("mean_commute_z"),
        F.count(F.lit(1)).alias("n"),
    )


def quadrant_labels(spark: SparkSession, base: str) -> DataFrame:
    """Commute and rent quadrant of each area against its metro-period medians."""
    q = G.median_quadrants(load_clean(spark, base), "commute_min_proxy", "rent_to_income", GROUP)
    return q.select(*KEY_COLUMNS, "commute_min_proxy", "rent_to_income", "quadrant")


def quadrant_shares(spark: SparkSession, base: str) -> DataFrame:
    """Count and percent of areas per quadrant per metro and period, empty quadrants included."""
    q = G.median_quadrants(load_clean(spark, base), "commute_min_proxy", "rent_to_income", GROUP)
    return quadrant_counts(q, GROUP)


def metro_pressure_quadrants(spark: SparkSession, base: str) -> DataFrame:
    """Share of each metro's areas per commute and rent quadrant, drawn at the medians of all metros.

    Unlike ``quadrant_shares``, whose medians are each metro's own, this compares metros with each other.
    """
    clean = load_clean(spark, base)
    cols = {"commute_min_proxy": "commute_median", "rent_to_income": "rent_median"}
    medians = column_medians(clean, ["period"], list(cols)).select("period", *[F.col("_medians")[c].alias(n) for c, n in cols.items()])
    placed = clean.join(medians, "period").withColumn(
        "quadrant", G.quadrant_label(F.col("commute_min_proxy") > F.col("commute_median"), F.col("rent_to_income") > F.col("rent_median")))
    return quadrant_counts(R.complete_rows(placed, list(cols)), ["period", "metro_key"], ["commute_median", "rent_median"])


def burden_by_income_and_group(spark: SparkSession, base: str) -> DataFrame:
    """Rent burden for each income quintile and demographic group of the quarterly extracts.

    Shows areas burdened on both counts; only combinations that occur have a row.
    """
    rows = R.complete_rows(labelled(load_clean(spark, base, QUARTERS)), ["quintile", "plurality_category"])
    return rows.groupBy(*GROUP, "quintile", "plurality_category").agg(
        F.count(F.lit(1)).alias("n_areas"), F.avg("rent_to_income").alias("mean_rent_to_income"), *burden_shares())


def metro_minmax_profile(spark: SparkSession, base: str) -> DataFrame:
    """Metro means of five measures, rescaled to 0-1 across the metros of each period."""
    cols = ["rent_to_income", "commute_min_proxy", "long45_share", "stops_per_km2", "zori"]
    means = load_clean(spark, base).groupBy("period", "metro_key").agg(*[F.avg(c).alias(f"mean_{c}") for c in cols])
    out = G.minmax_across(means, [f"mean_{c}" for c in cols], ["period"], prefix="norm_")
    return out.select("period", "metro_key", *[f"mean_{c}" for c in cols],
                      *[F.col(f"norm_mean_{c}").alias(f"norm_{c}") for c in cols])


def segment_group_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean, median and std (rounded to 3) of four measures per demographic group and quintile."""
    df = _group_long(labelled(load_clean(spark, base)))
    cols = ["rent_to_income", "commute_min_proxy", "pct_long_commute", "stops_per_km2"]
    keys = [*GROUP, "group_var", "group_value"]
    aggs = []
    for c in cols:
        aggs += [round_half_even(F.avg(c), 3).alias(f"{c}_mean"), round_half_even(sample_std(c), 3).alias(f"{c}_std")]
    agg = df.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias("n_zctas")).join(column_medians(df, keys, cols), keys, "left")
    order = [x for c in cols for x in (f"{c}_mean", f"{c}_median", f"{c}_std")]
    return agg.withColumns({f"{c}_median": round_half_even(F.col("_medians")[c], 3) for c in cols}).select(*keys, *order, "n_zctas")


def group_means(spark: SparkSession, base: str) -> DataFrame:
    """Non-NULL counts and means of burden, commute and transit per metro and period, with the
    all-metro figure of each period."""
    cols = ["rent_to_income", "commute_min_proxy", "stops_per_km2"]
    long = load_clean(spark, base).unpivot(["period", "metro_key"], cols, "column_name", "value")
    agg = long.groupingSets([["period", "metro_key", "column_name"], ["period", "column_name"]], "period", "metro_key", "column_name").agg(
        F.grouping("metro_key").cast("boolean").alias("is_total"), F.count("value").alias("n"), F.avg("value").alias("mean")
    )
    return agg.select("period", "metro_key", "is_total", "column_name", "n", "mean")


def long_commute_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Demographic groups ranked by mean long-commute share within each metro and period."""
    df = with_segments(valid_income(load_clean(spark, base))).where(F.col("plurality_category").isNotNull())
    agg = df.groupBy(*GROUP, "plurality_category").agg(
        F.avg("pct_long_commute").alias("mean_long_commute"), F.count("pct_long_commute").alias("n")
    )
    # The window runs over the aggregated rows: at most three labels per group.
    w = Window.partitionBy(*GROUP).orderBy(F.col("mean_long_commute").desc_nulls_last(), F.col("plurality_category"))
    return agg.withColumn("rank", F.row_number().over(w))


def most_burdened_areas(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The ``top`` most rent-burdened areas of each metro and period (ties by zcta)."""
    df = load_clean(spark, base).where(F.col("rent_to_income").isNotNull())
    w = Window.partitionBy(*GROUP).orderBy(F.col("rent_to_income").desc(), F.col("zcta"))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        *GROUP, "rank", "zcta", "rent_to_income", "commute_min_proxy", "median_income"
    )


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise-complete Pearson correlations among the index measures per metro and period."""
    return G.pairwise_correlation(load_clean(spark, base), INDEX_MEASURES, GROUP)


def mean_abs_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Mean |r| over the off-diagonal pairs per metro and period; NULL if any r is NULL."""
    corr = correlation_matrix(spark, base).where(F.col("col_a") != F.col("col_b"))
    return corr.groupBy(*GROUP).agg(
        F.when(F.count_if(F.col("r").isNull()) == 0, F.avg(F.abs("r"))).alias("mean_abs_r")
    )
