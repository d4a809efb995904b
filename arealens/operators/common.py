"""Shared building blocks: group statistics joined back, exact quantiles, ranks, long form.

Group statistics are computed with ``groupBy().agg()`` (partial aggregation before the shuffle)
and joined back to the rows on the group key. The statistics table has one row per group, so the
join is planned by Spark from its measured size (broadcast while small, shuffled otherwise); a few
very large groups never land in a single task the way a window over the group would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL_KEY = "_all_rows"


def with_group_key(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Return ``df`` and the group columns; an empty ``by`` becomes one constant key."""
    if by:
        return df, list(by)
    return df.withColumn(ALL_KEY, F.lit(0)), [ALL_KEY]


def join_back(df: DataFrame, stats: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join per-group statistics to the rows on the group columns."""
    return df.join(stats, on=list(by), how=how)


def quantiles(col: str | Column, probs: Sequence[float]) -> Column:
    """Exact quantiles interpolated at zero-based position (n-1)q, as an array (NULL when no value)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile(c, [float(p) for p in probs])


def median(col: str | Column) -> Column:
    """Exact median: the midpoint of the two middle values for an even count."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile(c, 0.5)


def sample_std(col: str | Column) -> Column:
    """Sample standard deviation, NULL below two values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count(c) >= 2, F.stddev_samp(c))


def long_form(df: DataFrame, keep: Sequence[str], cols: Sequence[str], name: str = "column_name",
              value: str = "value") -> DataFrame:
    """Unpivot ``cols`` into (name, value) rows, keeping ``keep``; NULL values are kept."""
    return df.unpivot(list(keep), list(cols), name, value)


def group_rank(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "_rank",
               partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within its group under ``order`` (a total order).

    Unlike a window over the group, no group has to fit in one task: rows are range-partitioned
    and sorted by (group, order), each task numbers its rows, and a group's rank is its count in
    earlier partitions plus the row's position in its own. Only (partition, group) counts are
    aggregated and joined back. The range bounds come from a sample, so two evaluations of the
    sort could split rows differently; the numbered rows are therefore written once to the shared
    scratch folder and both the offsets and the ranks are computed from those files.
    """
    from pyspark.sql import Window

    from ..sources.tables import materialize

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(b) for b in by]
    ordered = materialize(
        df.repartitionByRange(n, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        "rank-order",
    )
    counts = ordered.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_c"), F.min("_row").alias("_first"))
    before = F.sum("_c").over(Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("_before", F.coalesce(before, F.lit(0)))
    return ordered.join(offsets.select("_pid", *by, "_first", "_before"), ["_pid", *by]).withColumn(
        name, (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("long")
    ).drop("_pid", "_row", "_first", "_before")


def seeded_order(seed: int, *cols: str) -> Column:
    """A reproducible pseudo-random sort key from a seed and the row's key columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def levels_frame(groups: DataFrame, name: str, levels: Sequence, dtype: str = "string") -> DataFrame:
    """Every group crossed with a fixed list of levels, by exploding a literal array."""
    return groups.select("*", F.explode(F.array(*[F.lit(v).cast(dtype) for v in levels])).alias(name))
