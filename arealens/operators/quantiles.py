"""Exact quantiles per group without holding a group's values in one task.

Quantiles interpolate at zero-based position (n-1)q among the sorted non-NULL values (type 7).
The values needed are those at two ranks per probability. In groups too large for one task they are
found by selection:

1. one aggregation gives each group's count and a quantile sketch (``percentile_approx``) whose
   distinct boundaries d_0 < ... < d_m split the values into buckets: the open interval between two
   boundaries, and each boundary value itself (so a heavy repeated value is one constant bucket);
2. one aggregation counts rows and the min and max per (group, bucket); running counts over that
   small table tell which bucket holds each needed rank and at which offset;
3. a needed bucket whose min equals its max gives the value at once; the rows of the others are
   searched as groups of their own, until what is left of each fits a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize

BUCKETS = 128
STEP = 16
ACCURACY = 100000
# Groups up to this many values are computed in memory by ``percentile`` (bounded memory per group).
SMALL_GROUP = 100000
# The same bound for all columns of a group together, where they are aggregated side by side.
TASK_VALUES = 1_000_000


def exact_quantiles(df: DataFrame, by: Sequence[str], col: str, probs: Sequence[float], name: str = "q",
                    small_group: int = SMALL_GROUP) -> DataFrame:
    """Per group with at least one value: ``name`` = array of the quantiles at ``probs``, and ``n``.

    A first count routes each group: small groups take the in-memory exact aggregate, large ones
    the selection below, so no task ever holds more than ``small_group`` values of one group.
    """
    by = list(by)
    probs = [float(p) for p in probs]
    # The narrow (group, value) rows are written once, so the routing and both paths read files
    # instead of recomputing the input.
    vals = materialize(df.where(F.col(col).isNotNull()).select(*by, F.col(col).cast("double").alias("_v")), "quantile-values")
    sizes = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    in_memory = F.percentile("_v", probs).alias(name)
    if not sizes.where(F.col("_n") > small_group).take(1):
        return vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), in_memory)
    small = vals.join(sizes.where(F.col("_n") <= small_group).select(*by), by, "left_semi")
    small_q = small.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), in_memory)
    large = vals.join(sizes.where(F.col("_n") > small_group).select(*by), by, "left_semi")
    return small_q.unionByName(select_quantiles(large, by, probs, name, small_group))


def select_quantiles(vals: DataFrame, by: Sequence[str], probs: Sequence[float], name: str = "q",
                     small_group: int = SMALL_GROUP) -> DataFrame:
    """Exact quantiles of ``_v`` per group by selection (for groups of any size)."""
    by = list(by)
    # Needed ranks: for each probability the floor and ceiling positions (1-based).
    need = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).select(*by, "n", F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("_j", "_p"))
    need = need.withColumn("_pos", (F.col("n") - 1) * F.col("_p"))
    need = need.withColumn("_r0", F.floor("_pos").cast("long") + 1).withColumn(
        "_r1", F.least(F.col("_r0") + 1, F.col("n"))).withColumn("_frac", F.col("_pos") - F.floor("_pos"))
    values = values_at(vals, need.select(*by, F.explode(F.array("_r0", "_r1")).alias("_rank")).distinct(), by, small_group)

    lo = values.select(*by, F.col("_rank").alias("_r0"), F.col("_val").alias("_v0"))
    hi = values.select(*by, F.col("_rank").alias("_r1"), F.col("_val").alias("_v1"))
    q = need.join(lo, [*by, "_r0"]).join(hi, [*by, "_r1"]).withColumn(
        "_q", (F.floor("_pos") + 1 - F.col("_pos")) * F.col("_v0") + F.col("_frac") * F.col("_v1"))
    # The same arithmetic as ``percentile``, so a quantile does not depend on the size of its group.
    q = q.withColumn("_q", F.when((F.col("_frac") == 0) | (F.col("_v0") == F.col("_v1")), F.col("_v0")).otherwise(F.col("_q")))
    return q.groupBy(*by).agg(
        F.first("n").alias("n"),
        F.transform(F.array_sort(F.collect_list(F.struct("_j", "_q"))), lambda s: s["_q"]).alias(name),
    )


def values_at(vals: DataFrame, ranks: DataFrame, by: Sequence[str], small_group: int = SMALL_GROUP) -> DataFrame:
    """The values ``_v`` at the given ranks: ``ranks`` holds (group, _rank), 1 being the smallest value.

    Returns (group, _rank, _val). No task holds more than ``small_group`` values of a group.
    """
    by = list(by)
    sizes = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    large = materialize(sizes.where(F.col("_n") > small_group).select(*by), "quantile-groups")
    ordered = vals.join(large, by, "left_anti").groupBy(*by).agg(F.sort_array(F.collect_list("_v")).alias("_s"))
    found = ordered.join(ranks, by).select(*by, "_rank", F.element_at("_s", F.col("_rank").cast("int")).alias("_val"))
    if not large.take(1):
        return found
    vals = vals.join(large, by, "left_semi")
    grid = [i / BUCKETS for i in range(1, BUCKETS)]
    sketch = vals.groupBy(*by).agg(F.array_distinct(F.percentile_approx("_v", grid, ACCURACY)).alias("_d"))
    # Bucket key: 2i for values strictly between d_(i-1) and d_i, 2i+1 for values equal to d_i.
    # i = number of boundaries below the value, found in two steps: the last boundary of each block
    # of STEP boundaries locates the block, then only that block's boundaries are compared.
    sketch = sketch.withColumn("_dc", F.filter(F.col("_d"), lambda d, i: i % STEP == STEP - 1))
    # Plain comparisons (``get`` is NULL past the end), so the lookup compiles with the rest of
    # the stage instead of running as an interpreted lambda per row.
    v = F.col("_v")
    n_blocks = (BUCKETS + STEP - 1) // STEP
    block = sum(F.when(F.get(F.col("_dc"), j) < v, 1).otherwise(0) for j in range(n_blocks))
    less = block * STEP + sum(F.when(F.get(F.col("_d"), block * STEP + j) < v, 1).otherwise(0) for j in range(STEP))
    equal = F.when(less < F.size("_d"), F.element_at(F.col("_d"), less + 1) == F.col("_v")).otherwise(F.lit(False))
    bucket = f"_b{len(by)}"  # a key of its own for every round of narrowing
    placed = vals.join(sketch, by).select(*by, "_v", (2 * less + equal.cast("int")).alias(bucket))
    counts = placed.groupBy(*by, bucket).agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    run = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_c").over(run), F.lit(0)))
    located = ranks.join(counts, by).where((F.col("_rank") > F.col("_before")) & (F.col("_rank") <= F.col("_before") + F.col("_c")))
    located = materialize(located.withColumn("_off", F.col("_rank") - F.col("_before")), "quantile-buckets")
    direct = located.where(F.col("_lo") == F.col("_hi")).select(*by, "_rank", F.col("_lo").alias("_val"))
    open_ = located.where(F.col("_lo") != F.col("_hi")).select(*by, bucket, "_rank", "_off")
    keys = [*by, bucket]
    left = materialize(placed.join(open_.select(*keys).distinct(), keys, "left_semi"), "quantile-values")
    inside = values_at(left, open_.select(*keys, F.col("_off").alias("_rank")), keys, small_group)
    picked = open_.join(inside.withColumnRenamed("_rank", "_off"), [*keys, "_off"]).select(*by, "_rank", "_val")
    return found.unionByName(direct).unionByName(picked)


def column_quantiles(df: DataFrame, by: Sequence[str], cols: Sequence[str], probs: Sequence[float],
                     name: str = "q", most_values: int = TASK_VALUES) -> DataFrame:
    """Exact quantiles of several columns per group, one row per (group, column_name) with a value."""
    from .common import long_form

    by, probs = list(by), [float(p) for p in probs]
    wide = materialize(df.select(*by, *[F.col(c).cast("double") for c in cols]), "quantile-values")
    large = wide.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") * len(cols) > most_values)
    if large.take(1):
        return exact_quantiles(long_form(wide, by, cols), [*by, "column_name"], "value", probs, name)
    # All columns of a group fit a task: one pass over the rows as they are, instead of a row per cell.
    aggs = [a for i, c in enumerate(cols) for a in (F.count(c).alias(f"_n{i}"), F.percentile(c, probs).alias(f"_q{i}"))]
    found = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n"), F.col(f"_q{i}").alias(name)) for i, c in enumerate(cols)]
    return wide.groupBy(*by).agg(*aggs).select(*by, F.inline(F.array(*found))).where(F.col("n") > 0)


def column_medians(df: DataFrame, by: Sequence[str], cols: Sequence[str], name: str = "_medians") -> DataFrame:
    """Per group, a map from column name to its exact median (columns with no value are absent)."""
    q = column_quantiles(df, by, cols, [0.5])
    return q.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("column_name", F.col("q")[0]))).alias(name))
