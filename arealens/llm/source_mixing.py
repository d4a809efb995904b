"""Mix the sources of a corpus to target weights by temperature.

A source with T tokens gets a weight proportional to T ** alpha. At alpha = 1 the corpus stays as
it is; smaller values raise small sources, which are then read more than once. The exponent is
the largest at which the mixture reaches a target entropy, or the one at which the smallest
source meets a limit of repetitions, if that comes first. The budget is the least at which no
source is cut short: the largest source is read once, so no document is lost.

The weights become rows by budgeted permutations: every pass over a source is a permutation of its
documents, the last pass ends at the source's token budget, and the stream is cut into blocks in
which every source has its share, within a document. All of it is DataFrame code: running totals
inside small hash buckets of a source plus the totals of the buckets before.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .frames import column, same, spare

BUCKET_ROWS = 4000
GRID = 32


class Mixture(NamedTuple):
    """``sources``: source, docs, tokens, id, weight, repeats; the exponent; the budget in tokens."""

    sources: DataFrame
    exponent: float
    budget: float


def word_count(text: str) -> Column:
    """Words of a text, the default measure of its tokens; none for a null text."""
    return F.coalesce(F.regexp_count(column(text), F.lit(r"\S+")), F.lit(0)).cast("long")


def mixture(docs: DataFrame, source: str = "source", text: str = "text", entropy: float = 0.9,
            most_repeats: float = 2.0) -> Mixture:
    """Find the exponent and each source's weight and repetitions.

    ``entropy`` is a share of the largest possible one, that of equal weights. Rows without a
    source form one source. Sources without tokens are read once and have no weight.
    """
    totals = materialize(
        docs.select(column(source).alias("source"), word_count(text).alias("tokens"))
        .groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.sum("tokens").alias("tokens"))
        .withColumn("id", F.monotonically_increasing_id()), "source-tokens")
    filled = totals.where("tokens > 0")
    n, largest, least = filled.agg(F.count(F.lit(1)), F.max("tokens"), F.min("tokens")).first()
    if not n:
        return Mixture(totals.select("*", F.lit(0.0).alias("weight"), F.lit(1.0).alias("repeats")), 1.0, 0.0)
    size = F.log(F.col("tokens") / F.lit(float(largest)))

    def reached(exponents: list[float]) -> dict[float, bool]:
        """Whether the mixture meets the entropy or the limit, for many exponents in one pass."""
        part = filled.select(size.alias("size"), F.explode(F.array(*map(F.lit, exponents))).alias("a"))
        sums = part.groupBy("a").agg(F.sum(F.exp(F.col("a") * F.col("size"))).alias("z"),
                                     F.sum(F.exp(F.col("a") * F.col("size")) * F.col("a") * F.col("size")).alias("s"))
        return {r["a"]: math.log(r["z"]) - r["s"] / r["z"] >= entropy * math.log(n) - 1e-12
                or (1 - r["a"]) * math.log(largest / least) >= math.log(most_repeats) for r in sums.collect()}

    low, high = 0.0, 1.0
    if reached([1.0])[1.0]:
        low = 1.0
    while high - low > 1e-6:
        steps = [low + (high - low) * i / GRID for i in range(1, GRID)]
        met = reached(steps)
        low, high = max([low, *(a for a in steps if met[a])]), min([high, *(a for a in steps if not met[a])])
    z = filled.agg(F.sum(F.exp(F.lit(low) * size))).first()[0]
    has = F.col("tokens") > 0
    sources = totals.select("*", F.when(has, F.exp(F.lit(low) * size) / z).otherwise(0.0).alias("weight"),
                            F.when(has, F.exp(F.lit(low - 1) * size)).otherwise(1.0).alias("repeats"))
    return Mixture(sources, low, largest * z)


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", entropy: float = 0.9,
                most_repeats: float = 2.0, block_tokens: int = 1 << 20, seed: int = 17) -> DataFrame:
    """Every row of ``docs``, repeated as its source's weight asks, with its place in the mixture.

    Adds the columns ``mix_tokens``, ``mix_pass`` (0 for the first reading), ``mix_block`` and
    ``mix_position`` (0 to 1 within the source's stream); sort by block and position to read the
    mixture. Columns of those names in ``docs`` are replaced. Equal rows keep their number.
    """
    mixed = mixture(docs, source, text, entropy, most_repeats)
    docs = docs.drop("mix_tokens", "mix_pass", "mix_block", "mix_position")
    of, part, total, repeats, buckets, bucket, key, before, offset = spare(
        docs, "_of", "_part", "_total", "_repeats", "_buckets", "_bucket", "_key", "_before", "_offset")
    plan = mixed.sources.select(
        F.col("source").alias(of), F.col("id").alias(part), F.col("tokens").alias(total), F.col("repeats").alias(repeats),
        F.ceil(F.col("docs") / BUCKET_ROWS).alias(buckets))
    blocks = max(1, math.ceil(mixed.budget / block_tokens))
    hashed = [column(c) for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    last = F.greatest(F.ceil(F.col(repeats) - 1e-9), F.lit(1)).cast("int") - 1
    rows = (
        docs.withColumn("mix_tokens", word_count(text))
        .join(plan, same(column(source), F.col(of)))
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), last)))
        .withColumn(key, F.xxhash64(F.lit(seed), F.col("mix_pass"), *hashed))
        .withColumn(bucket, F.pmod(F.shiftright(key, 20), F.col(buckets)))
    )
    group = [part, "mix_pass", bucket]
    running = Window.partitionBy(part, "mix_pass").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(*group).agg(F.sum("mix_tokens").alias(before))
        .select(*group, F.coalesce(F.sum(before).over(running), F.lit(0)).alias(offset))
    )
    inside = Window.partitionBy(*group).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("mix_pass") * F.col(total) + F.col(offset) + F.col(before)
    budget = F.col(repeats) * F.col(total)
    return (
        rows.withColumn(before, F.coalesce(F.sum("mix_tokens").over(inside), F.lit(0)))
        .join(offsets, group)
        .where((F.col("mix_pass") + 1 <= F.col(repeats) + 1e-9) | (at < budget))
        .withColumn("mix_position", F.when(budget > 0, F.least(at / budget, F.lit(1.0))).otherwise(F.lit(0.0)))
        .withColumn("mix_block", F.least(F.floor(F.col("mix_position") * blocks), F.lit(blocks - 1)).cast("long"))
        .select(*[column(c) for c in docs.columns], "mix_tokens", "mix_pass", "mix_block", "mix_position")
    )
