"""Hypothesis tests from group moments: one-way ANOVA, pooled and Welch two-sample t-tests.

Every test needs only n, mean and variance per (group, label), computed in one aggregation; the
pairwise tests join those moment rows with themselves on the group key (one row per label, so the
pairs are of labels, never of input rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.distributions import f_upper_udf, t_two_sided_udf
from ..functions.labels import significance_stars


def label_moments(df: DataFrame, label: str, value: str, by: Sequence[str]) -> DataFrame:
    """n, mean and sample variance of ``value`` per group and non-NULL label (NULL values dropped)."""
    return df.where(F.col(label).isNotNull()).groupBy(*by, label).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), F.var_samp(value).alias("var"),
        F.var_pop(value).alias("var_pop"),
    )


def anova_oneway(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """F test across the labels of each group, from label moments (labels with no value skipped)."""
    live = F.col("n") > 0
    agg = moments.groupBy(*by).agg(
        F.count_if(live).cast("int").alias("n_groups"),
        F.sum("n").alias("n"),
        F.sum(F.when(live, F.col("n") * F.col("mean"))).alias("_s"),
        F.sum(F.when(live, F.col("n") * F.col("mean") * F.col("mean"))).alias("_ss"),
        F.sum(F.when(live, F.col("n") * F.col("var_pop"))).alias("within"),
    )
    grand = F.col("_s") / F.col("n")
    between = F.col("_ss") - F.col("n") * grand * grand
    g, n = F.col("n_groups"), F.col("n")
    ok = (g >= 2) & (n > g) & (F.col("within") > 0)
    f = F.when(ok, (F.greatest(between, F.lit(0.0)) / (g - 1)) / (F.col("within") / (n - g)))
    out = agg.withColumn("f_stat", f)
    p = F.when(F.col("f_stat").isNotNull(), f_upper_udf(F.col("f_stat"), (g - 1).cast("double"), (n - g).cast("double")))
    return out.withColumn("p_value", p).withColumn("sig", significance_stars(F.col("p_value"))).drop("_s", "_ss", "within")


def _pairs(moments: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    a = moments.select(*by, F.col(label).alias("group_1"), F.col("n").alias("n1"), F.col("mean").alias("m1"), F.col("var").alias("v1"))
    b = moments.select(*by, F.col(label).alias("group_2"), F.col("n").alias("n2"), F.col("mean").alias("m2"), F.col("var").alias("v2"))
    return a.join(b, list(by)).where(F.col("group_1") < F.col("group_2"))


def pairwise_student(moments: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Pooled-variance t test of every label pair (group_1 < group_2) per group."""
    pr = _pairs(moments, label, by)
    dof = F.col("n1") + F.col("n2") - 2
    sp2 = ((F.col("n1") - 1) * F.coalesce(F.col("v1"), F.lit(0.0)) + (F.col("n2") - 1) * F.coalesce(F.col("v2"), F.lit(0.0))) / dof
    diff = F.col("m1") - F.col("m2")
    t = F.when((F.col("n1") + F.col("n2") >= 3) & (sp2 > 0), diff / F.sqrt(sp2 * (1.0 / F.col("n1") + 1.0 / F.col("n2"))))
    out = pr.withColumns({"mean_diff": diff, "t_stat": t, "_df": dof.cast("double")})
    out = out.withColumn("p_value", F.when(F.col("t_stat").isNotNull(), t_two_sided_udf(F.col("t_stat"), F.col("_df"))))
    return out.select(*by, "group_1", "group_2", "n1", "n2", "mean_diff", "t_stat", "p_value",
                      significance_stars(F.col("p_value")).alias("sig"))


def pairwise_welch(moments: DataFrame, label: str, by: Sequence[str], min_n: int = 2) -> DataFrame:
    """Welch t test of every label pair with a Bonferroni adjustment over the group's pairs.

    Pairs where a side has fewer than ``min_n`` values keep a row with NULL statistics and the note
    'too few obs'; they still count in the adjustment.
    """
    pr = _pairs(moments, label, by)
    small = (F.col("n1") < min_n) | (F.col("n2") < min_n)
    v1, v2 = F.col("v1") / F.col("n1"), F.col("v2") / F.col("n2")
    s = v1 + v2
    diff = F.when(~small, F.col("m1") - F.col("m2"))
    t = F.when(~small & (s > 0), (F.col("m1") - F.col("m2")) / F.sqrt(s))
    dof = F.when(~small & (s > 0), s * s / (v1 * v1 / (F.col("n1") - 1) + v2 * v2 / (F.col("n2") - 1)))
    out = pr.withColumns({"mean_diff": diff, "t_stat": t, "_df": dof})
    out = out.withColumn("p_value", F.when(F.col("t_stat").isNotNull(), t_two_sided_udf(F.col("t_stat"), F.col("_df"))))
    m = F.count(F.lit(1)).over(Window.partitionBy(*by))
    out = out.withColumn("adj_p", F.when(F.col("p_value").isNotNull(), F.least(F.lit(1.0), F.col("p_value") * m)))
    return out.select(*by, "group_1", "group_2", "n1", "n2", "mean_diff", "t_stat", "p_value", "adj_p",
                      significance_stars(F.col("adj_p")).alias("sig"),
                      F.when(small, F.lit("too few obs")).alias("note"))
