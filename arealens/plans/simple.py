"""Single-predictor regressions per group from Spark's ``regr_*`` aggregates (one pass, no UDF
except the p-value on the aggregated rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.distributions import t_two_sided_udf
from ..schema import GROUP
from .snapshots import load_clean

SHARES = ["pct_black", "pct_hispanic", "pct_white", "pct_asian", "pct_other"]


def line_moments(df: DataFrame, y: str, x: str, by) -> DataFrame:
    """n, sxx, syy, sxy, slope, intercept and x range per group on rows with both values."""
    yy, xx = F.col(y), F.col(x)
    return df.groupBy(*by).agg(
        F.regr_count(yy, xx).alias("n"), F.regr_sxx(yy, xx).alias("sxx"), F.regr_syy(yy, xx).alias("syy"),
        F.regr_sxy(yy, xx).alias("sxy"), F.regr_slope(yy, xx).alias("slope"), F.regr_intercept(yy, xx).alias("intercept"),
        F.min(F.when(yy.isNotNull(), xx)).alias("x_min"), F.max(F.when(yy.isNotNull(), xx)).alias("x_max"),
    )


def simple_regression(spark: SparkSession, base: str) -> DataFrame:
    """Rent burden on commute per metro and period: slope, intercept, r, p-value, slope error, n."""
    m = line_moments(load_clean(spark, base), "rent_to_income", "commute_min_proxy", GROUP)
    m = m.where((F.col("n") >= 3) & (F.col("sxx") > 0))
    r = F.when(F.col("syy") > 0, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    m = m.withColumn("r", F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r))))
    dof = (F.col("n") - 2).cast("double")
    t = F.when(F.abs(F.col("r")) < 1, F.col("r") * F.sqrt(dof / (1 - F.col("r") * F.col("r"))))
    p = F.when(F.abs(F.col("r")) == 1, F.lit(0.0)).when(t.isNotNull(), t_two_sided_udf(t, dof))
    se = F.sqrt((1 - F.col("r") * F.col("r")) * F.col("syy") / (dof * F.col("sxx")))
    return m.select(*GROUP, "slope", "intercept", "r", p.alias("p_value"),
                    F.when(F.col("syy") > 0, se).otherwise(F.lit(0.0)).alias("std_err"), F.col("n").cast("long"))


def group_slopes(spark: SparkSession, base: str) -> DataFrame:
    """Fitted line of rent burden on commute per metro and period with R2 and end points."""
    m = line_moments(load_clean(spark, base), "rent_to_income", "commute_min_proxy", GROUP)
    m = m.where((F.col("n") >= 6) & (F.col("sxx") > 0))
    r2 = F.when(F.col("syy") > 0, F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return m.select(*GROUP, "slope", "intercept", r2.alias("r2"), F.col("n").cast("long"), "x_min", "x_max",
                    (F.col("intercept") + F.col("slope") * F.col("x_min")).alias("y_at_min"),
                    (F.col("intercept") + F.col("slope") * F.col("x_max")).alias("y_at_max"))


def race_share_r2(spark: SparkSession, base: str) -> DataFrame:
    """Each population share as a single predictor of rent burden per metro and period."""
    long = load_clean(spark, base).unpivot([*GROUP, "rent_to_income"], SHARES, "share", "value")
    m = line_moments(long, "rent_to_income", "value", [*GROUP, "share"]).where(F.col("n") >= 2)
    live = F.col("sxx") > 0
    r2 = F.when(live & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return m.select(*GROUP, "share", F.when(live, F.col("slope")).alias("slope"), F.when(live, F.col("intercept")).alias("intercept"),
                    r2.alias("r2"), F.col("n").cast("long"))
