"""Segmentation operators: within-group z-scores, quantile bins, rank tiers, median quadrants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import group_rank
from .quantiles import column_medians, exact_quantiles

QUINTILE_LABELS = ["Q1_Lowest", "Q2_Low", "Q3_Middle", "Q4_High", "Q5_Highest"]
TIER_LABELS = ["Low", "Medium", "High"]
QUADRANTS = ["high_pressure", "rent_burdened", "commute_burdened", "affordable"]


def zscore(df: DataFrame, cols: Sequence[str], by: Sequence[str], ddof: int = 0, suffix: str = "_std",
           constant: str = "zero") -> DataFrame:
    """Add ``<col><suffix>`` = (x - mean) / sd within each group, over the column's non-NULL values.

    ``ddof`` 0 uses the population sd, 1 the sample sd. A NULL stays NULL. When sd is 0 the score is
    0 (``constant='zero'``) or NULL (``constant='null'``).
    """
    sd = F.stddev_pop if ddof == 0 else F.stddev_samp
    stats = df.groupBy(*by).agg(
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
        *[sd(c).alias(f"_s{i}") for i, c in enumerate(cols)],
    )
    out = df.join(stats, list(by), "left")
    zs = {}
    for i, c in enumerate(cols):
        m, s = F.col(f"_m{i}"), F.col(f"_s{i}")
        z = F.when(s > 0, (F.col(c) - m) / s)
        if constant == "zero":
            z = F.when(F.col(c).isNull(), None).when(s == 0, F.lit(0.0)).otherwise(z)
        zs[f"{c}{suffix}"] = z
    return out.withColumns(zs).drop(*[f"_m{i}" for i in range(len(cols))], *[f"_s{i}" for i in range(len(cols))])


def quantile_edges(df: DataFrame, col: str, by: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Per group, the exact quantiles of ``col`` at ``probs`` as an array column ``edges``, and n."""
    return exact_quantiles(df, by, col, probs, name="edges")


def with_quantile_bin(df: DataFrame, col: str, edges: DataFrame, by: Sequence[str], labels: Sequence[str] = QUINTILE_LABELS,
                      rank_name: str = "quintile_rank", label_name: str = "quintile") -> DataFrame:
    """``df`` with the right-closed bin of ``col`` among its group's ``edges`` (the first bin includes the minimum).

    rank = 1 + the number of inner edges strictly below the value; NULL without a value, or if the group's edges repeat.
    """
    k = len(labels)
    usable = edges.where(F.size(F.array_distinct("edges")) == k + 1).select(*by, "edges")
    below = sum(F.when(F.col("edges")[i] < F.col(col), 1).otherwise(0) for i in range(1, k))
    rank = F.when(F.col("edges").isNotNull() & F.col(col).isNotNull(), (F.lit(1) + below).cast("int"))
    lab = F.array(*[F.lit(x) for x in labels])
    return df.join(usable, list(by), "left").withColumn(rank_name, rank).withColumn(label_name, F.get(lab, F.col(rank_name) - 1)).drop("edges")


def quantile_bins(df: DataFrame, col: str, by: Sequence[str], labels: Sequence[str] = QUINTILE_LABELS,
                  rank_name: str = "quintile_rank", label_name: str = "quintile") -> tuple[DataFrame, DataFrame]:
    """Rows with a bin at the group's interpolated quantiles, and the groups whose edges repeat.

    This is not equal-count tiling: tied values always share a bin. A group whose edges repeat cannot be
    binned; it yields no rows and is returned in the second frame with its edges.
    """
    k = len(labels)
    edges = quantile_edges(df, col, by, [i / k for i in range(k + 1)])
    binned = with_quantile_bin(df, col, edges, by, labels, rank_name, label_name).where(F.col(rank_name).isNotNull())
    return binned, edges.where(F.size(F.array_distinct("edges")) < k + 1).select(*by, "n", "edges")


def rank_tiers(df: DataFrame, order: Sequence[Column], by: Sequence[str], labels: Sequence[str] = TIER_LABELS,
               name: str = "tier") -> DataFrame:
    """Cut the within-group rank r (1..n, ``order`` must break ties) into ``len(labels)`` tiers.

    tier index = min(t-1, floor(t (r-1) / (n-1))), so 4, 7 and 40 rows split 1/1/2, 2/2/3 and
    13/13/14 for three tiers. Groups of one row have no tiers and are dropped.
    """
    t = len(labels)
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    ranked = group_rank(df.join(counts.where(F.col("_n") > 1), list(by)), by, order, "_r")
    idx = F.least(F.lit(t - 1), F.floor(F.lit(t) * (F.col("_r") - 1) / (F.col("_n") - 1)).cast("int"))
    return ranked.withColumn(name, F.element_at(F.array(*[F.lit(x) for x in labels]), idx + 1)).drop("_n", "_r")


def quadrant_label(high_x: Column, high_y: Column) -> Column:
    """Name of the quadrant from whether x (commute) and y (rent) are high."""
    return (
        F.when(high_x & high_y, "high_pressure")
        .when(high_y, "rent_burdened")
        .when(high_x, "commute_burdened")
        .otherwise("affordable")
    )


def median_quadrants(df: DataFrame, x: str, y: str, by: Sequence[str], name: str = "quadrant") -> DataFrame:
    """Label rows by whether x and y lie above their group medians (a value on the median is low).

    Each median uses its own column's non-NULL rows; rows missing x or y are dropped.
    """
    medians = column_medians(df, by, [x, y]).select(*by, F.col("_medians")[x].alias("_mx"), F.col("_medians")[y].alias("_my"))
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).join(medians, list(by))
    hx, hy = F.col(x) > F.col("_mx"), F.col(y) > F.col("_my")
    return rows.withColumn(name, quadrant_label(hx, hy)).drop("_mx", "_my")


def minmax_across(df: DataFrame, cols: Sequence[str], within: Sequence[str], prefix: str = "norm_") -> DataFrame:
    """Rescale each column to 0-1 across the rows sharing ``within`` (NULL when max = min)."""
    stats = df.groupBy(*within).agg(
        *[F.min(c).alias(f"_lo{i}") for i, c in enumerate(cols)], *[F.max(c).alias(f"_hi{i}") for i, c in enumerate(cols)]
    )
    out = df.join(stats, list(within), "left")
    norms = {
        f"{prefix}{c}": F.when(F.col(f"_hi{i}") > F.col(f"_lo{i}"), (F.col(c) - F.col(f"_lo{i}")) / (F.col(f"_hi{i}") - F.col(f"_lo{i}")))
        for i, c in enumerate(cols)
    }
    return out.withColumns(norms).drop(*[f"_lo{i}" for i in range(len(cols))], *[f"_hi{i}" for i in range(len(cols))])


def correlation_with_total(df: DataFrame, cols: Sequence[str], by: Sequence[str], within: Sequence[str]) -> DataFrame:
    """``pairwise_correlation`` per group of ``by``, and over all groups that share ``within``.

    The rows over all groups have NULL in the other columns of ``by``. They come from merging the groups' moments,
    not from a second pass over the data.
    """
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    aggs, moments = [], []
    for i, j in pairs:
        both = F.col(cols[i]).isNotNull() & F.col(cols[j]).isNotNull()
        a, b = F.when(both, F.col(cols[i])), F.when(both, F.col(cols[j]))
        found = {"n": F.count_if(both), "ma": F.avg(a), "mb": F.avg(b), "ab": F.covar_pop(a, b), "aa": F.var_pop(a), "bb": F.var_pop(b),
                 "a0": F.min(a), "a1": F.max(a), "b0": F.min(b), "b1": F.max(b)}
        aggs += [value.alias(f"{i}_{j}_{name}") for name, value in found.items()]
        moments.append(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), *[F.col(f"{i}_{j}_{name}").alias(name) for name in found]))
    groups = df.groupBy(*by).agg(*aggs).select(*by, F.inline(F.array(*moments)))
    # Means over all groups first, then each group's moments about them.
    every = Window.partitionBy(*within, "i", "j")
    weight = F.sum("n").over(every)
    about = groups.withColumns({"_a": F.col("ma") - F.sum(F.col("n") * F.col("ma")).over(every) / weight,
                                "_b": F.col("mb") - F.sum(F.col("n") * F.col("mb")).over(every) / weight})
    merged = {"ab": F.col("_a") * F.col("_b"), "aa": F.col("_a") * F.col("_a"), "bb": F.col("_b") * F.col("_b")}
    total = about.groupBy(*within, "i", "j").agg(
        F.sum("n").alias("n"), *[(F.sum(F.col("n") * (F.col(m) + shift)) / F.sum("n")).alias(m) for m, shift in merged.items()],
        F.min("a0").alias("a0"), F.max("a1").alias("a1"), F.min("b0").alias("b0"), F.max("b1").alias("b1"))
    both = groups.drop("ma", "mb").unionByName(total, allowMissingColumns=True)
    # Rounding can leave a constant column some variance, so its range decides.
    r = F.when((F.col("a0") < F.col("a1")) & (F.col("b0") < F.col("b1")),
               F.when(F.col("i") == F.col("j"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("ab") / F.sqrt(F.col("aa") * F.col("bb"))))))
    names = F.array(*[F.lit(c) for c in cols])
    sides = [F.struct(names[F.col(x)].alias("col_a"), names[F.col(y)].alias("col_b")) for x, y in (("i", "j"), ("j", "i"))]
    return both.select(*by, F.inline(F.array_distinct(F.array(*sides))), r.alias("r"), F.col("n").alias("n_pairs"))


def pairwise_correlation(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair of columns per group on pairwise-complete rows, with n_pairs.

    NULL below two complete rows or when either column is constant on them (diagonal included).
    """
    aggs = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs += [
                F.count_if(both).alias(f"n{i}_{j}"),
                F.covar_pop(F.when(both, F.col(a)), F.when(both, F.col(b))).alias(f"c{i}_{j}"),
                F.var_pop(F.when(both, F.col(a))).alias(f"va{i}_{j}"),
                F.var_pop(F.when(both, F.col(b))).alias(f"vb{i}_{j}"),
            ]
    agg = df.groupBy(*by).agg(*aggs)
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            n, c, va, vb = (F.col(f"{p}{lo}_{hi}") for p in ("n", "c", "va", "vb"))
            r = F.when((n >= 2) & (va > 0) & (vb > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), c / F.sqrt(va * vb))))
            if i == j:
                r = F.when((n >= 2) & (va > 0), F.lit(1.0))
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r"), n.alias("n_pairs")))
    return agg.select(*by, F.inline(F.array(*structs)))
