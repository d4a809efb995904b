"""Distribution operators: the numbers behind histograms, box plots, density curves and samples."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .common import long_form, seeded_order
from .quantiles import column_quantiles


def histogram(df: DataFrame, cols: Sequence[str], by: Sequence[str], bins: int = 40) -> DataFrame:
    """Equal-width bins from min to max of each column per group (min-0.5 to max+0.5 when constant).

    Bin b covers [lower, upper); the last bin also holds the maximum. Empty bins are included, and the
    group's mean and median repeat on each row. Groups with no value have no rows.
    """
    long = long_form(df.select(*by, *[F.col(c).cast("double") for c in cols]), by, cols).where(F.col("value").isNotNull())
    keys = [*by, "column_name"]
    stats = long.groupBy(*keys).agg(F.min("value").alias("_lo0"), F.max("value").alias("_hi0"), F.avg("value").alias("mean"))
    med = column_quantiles(df, by, cols, [0.5], "_q").select(*keys, F.col("_q")[0].alias("median"))
    stats = stats.join(med, keys)
    stats = stats.withColumns({
        "_lo": F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")),
        "_hi": F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")),
    }).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)

    def lower(b):
        return F.col("_lo") + (b - 1) * F.col("_w")

    def upper(b):
        return F.when(b == bins, F.col("_hi")).otherwise(F.col("_lo") + b * F.col("_w"))

    guess = F.least(F.lit(bins), F.greatest(F.lit(1), (F.floor((F.col("value") - F.col("_lo")) / F.col("_w")) + 1).cast("int")))
    placed = long.join(stats.select(*keys, "_lo", "_hi", "_w"), keys).withColumn("_b", guess)
    # Settle values that rounding put one bin off, so membership agrees with the reported edges.
    placed = placed.withColumn(
        "_b",
        F.when((F.col("_b") > 1) & (F.col("value") < lower(F.col("_b"))), F.col("_b") - 1)
        .when((F.col("_b") < bins) & (F.col("value") >= upper(F.col("_b"))), F.col("_b") + 1)
        .otherwise(F.col("_b")),
    )
    counts = placed.groupBy(*keys, F.col("_b").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        lower(F.col("bin")).alias("lower"),
        upper(F.col("bin")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "median",
    )


def box_stats(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Quartiles, mean, IQR, whiskers (furthest values within 1.5 IQR) and outlier counts."""
    long = long_form(df.select(*by, *[F.col(c).cast("double") for c in cols]), by, cols).where(F.col("value").isNotNull())
    keys = [*by, "column_name"]
    means = long.groupBy(*keys).agg(F.avg("value").alias("mean"))
    q = column_quantiles(df, by, cols, [0.25, 0.5, 0.75], "_q").join(means, keys).select(
        *keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "mean")
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col("value")
    whisk = long.join(q.select(*keys, "q1", "q3", "iqr"), keys).groupBy(*keys).agg(
        F.min(F.when(v >= lo_fence, v)).alias("whisker_low"),
        F.max(F.when(v <= hi_fence, v)).alias("whisker_high"),
        F.count_if((v < lo_fence) | (v > hi_fence)).alias("n_outliers"),
    )
    # Values outside the whiskers are exactly those outside the fences, so one pass suffices.
    return q.join(whisk, keys).select(*keys, "n", "q1", "median", "q3", "mean", "iqr", "whisker_low", "whisker_high", "n_outliers")


def kde_curve(df: DataFrame, col: str, by: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``col`` per group on ``points`` evenly spaced x values.

    Bandwidth h = s n^(-1/5) (Scott's rule, s the sample sd); the grid spans min - 3h to max + 3h.
    Groups with fewer than two values or zero spread have no rows. Every task sums the kernels of its
    own values at all grid points of a group, so what is shuffled is one row per task and group.
    """
    vals = df.where(F.col(col).isNotNull()).select(*by, F.col(col).cast("double").alias("v"))
    stats = vals.groupBy(*by).agg(
        F.count("v").alias("_n"), F.stddev_samp("v").alias("_s"), F.min("v").alias("_lo"), F.max("v").alias("_hi")
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumns({"_x0": F.col("_lo") - 3 * F.col("_h"), "_step": (F.col("_hi") - F.col("_lo") + 6 * F.col("_h")) / (points - 1)})
    of = [*by, "_n", "_h", "_x0", "_step"]

    def kernel(i):
        u = (F.col("_x0") + i * F.col("_step") - F.col("v")) / F.col("_h")
        return F.exp(-0.5 * u * u)

    sums = vals.join(stats, list(by)).groupBy(*of).agg(*[F.sum(kernel(i)).alias(f"_k{i}") for i in range(points)])
    curve = sums.select(*of, F.posexplode(F.array(*[f"_k{i}" for i in range(points)])).alias("_i", "_k"))
    return curve.select(
        *by, (F.col("_i") + 1).alias("point"), (F.col("_x0") + F.col("_i") * F.col("_step")).alias("x"),
        (F.col("_k") / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))).alias("density"),
    )


def capped_sample(df: DataFrame, cap: int, by: Sequence[str], key: Sequence[str], seed: int = 42) -> DataFrame:
    """Exactly min(rows, cap) rows per group without replacement, reproducible for a seed.

    Rows are ordered by a seeded hash of their key (ties broken by the key) and the first ``cap``
    kept. As hashes are spread evenly, those lie below about cap / rows of the hash range; only rows
    below a limit somewhat above that are sorted. A group with too few of them gets a higher limit.
    """
    draw = seeded_order(seed, *key)
    order = Window.partitionBy(*by).orderBy(draw, *key)
    place = draw / float(1 << 64) + 0.5
    limits = materialize(df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_limit", (cap + 6 * math.sqrt(cap) + 6) / F.col("_n")), "sample-limits")
    while True:
        drawn = materialize(df.join(limits, list(by)).where(place <= F.col("_limit")), "sample")
        have = drawn.groupBy(*by).agg(F.count(F.lit(1)).alias("_have"))
        short = F.coalesce("_have", F.lit(0)) < F.least(F.col("_n"), F.lit(cap))
        checked = materialize(limits.join(have, list(by), "left").withColumn("_short", short), "sample-limits")
        if not checked.where("_short").take(1):
            return drawn.withColumn("_pos", F.row_number().over(order)).where(F.col("_pos") <= cap).select(*df.columns)
        limits = checked.select(*by, "_n", F.when(F.col("_short"), 2 * F.col("_limit")).otherwise(F.col("_limit")).alias("_limit"))


def pair_points(df: DataFrame, cols: Sequence[str], by: Sequence[str], keys: Sequence[str], cap: int = 1500,
                seed: int = 42) -> DataFrame:
    """Points of every column pair (x before y) for a capped sample of rows per group.

    Rows with every column NULL are left out before sampling; NULLs in a pair are kept.
    """
    any_value = F.lit(False)
    for c in cols:
        any_value = any_value | F.col(c).isNotNull()
    sampled = capped_sample(df.where(any_value), cap, by, keys, seed)
    pairs = [
        F.struct(F.lit(a).alias("x_col"), F.lit(b).alias("y_col"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for i, a in enumerate(cols) for b in cols[i + 1:]
    ]
    return sampled.select(*dict.fromkeys([*by, *keys]), F.inline(F.array(*pairs)))
