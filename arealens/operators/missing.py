"""Missing-value operators: summaries, indicators, co-occurrence, patterns and imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from .quantiles import column_medians


def missing_summary(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per group, each column with at least one NULL: rows, NULLs, percent and fraction, non-NULLs."""
    aggs = [F.count(F.lit(1)).alias("total_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"{i}__m") for i, c in enumerate(cols)
    ]
    agg = df.groupBy(*by).agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"{i}__m").alias("n_missing")) for i, c in enumerate(cols)]
    long = agg.select(*by, "total_rows", F.inline(F.array(*structs)))
    return long.where(F.col("n_missing") > 0).select(
        *by,
        "column_name",
        "total_rows",
        "n_missing",
        (100.0 * F.col("n_missing") / F.col("total_rows")).alias("pct_missing"),
        (F.col("n_missing") / F.col("total_rows")).alias("fraction_missing"),
        (F.col("total_rows") - F.col("n_missing")).alias("n_non_null"),
    )


def missing_indicators(df: DataFrame, keys: Sequence[str], cols: Sequence[str], prefix: str = "miss_") -> DataFrame:
    """0/1 indicator per column: 1 where the value is NULL."""
    return df.select(*keys, *[F.col(c).isNull().cast("int").alias(f"{prefix}{c}") for c in cols])


def indicator_correlation(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Pearson correlation of the NULL indicators of every ordered pair of columns per group.

    NULL when either indicator is constant in the group (no gaps, or all NULL), diagonal included.
    One aggregation computes every pair's co-moment.
    """
    ind = {c: F.col(c).isNull().cast("double") for c in cols}
    aggs = []
    for i, a in enumerate(cols):
        aggs.append(F.var_pop(ind[a]).alias(f"v{i}"))
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_pop(ind[a], ind[cols[j]]).alias(f"c{i}_{j}"))
    agg = df.groupBy(*by).agg(*aggs)
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            vi, vj = F.col(f"v{i}"), F.col(f"v{j}")
            cov = vi if i == j else F.col(f"c{min(i, j)}_{max(i, j)}")
            r = F.when((vi > 0) & (vj > 0), cov / F.sqrt(vi * vj))
            if i == j:
                r = F.when(vi > 0, F.lit(1.0))
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
    return agg.select(*by, F.inline(F.array(*structs)))


def missing_patterns(df: DataFrame, cols: Sequence[str], pattern_cols: Sequence[str]) -> DataFrame:
    """For each column with gaps, counts of each pattern column's values on its NULL rows.

    Each row emits one (missing column, pattern column, value) entry per NULL cell it has, then a
    single aggregation counts them.
    """
    entries = []
    for m in cols:
        for p in pattern_cols:
            if p == m:
                continue
            entries.append(
                F.when(
                    F.col(m).isNull(),
                    F.struct(F.lit(m).alias("missing_column"), F.lit(p).alias("pattern_column"),
                             F.col(p).cast("string").alias("value")),
                )
            )
    exploded = df.select(F.explode(F.filter(F.array(*entries), lambda s: s.isNotNull())).alias("e"))
    return exploded.groupBy("e.missing_column", "e.pattern_column", "e.value").agg(F.count(F.lit(1)).alias("n"))


def median_impute(df: DataFrame, numeric_cols: Sequence[str], by: Sequence[str], fill_text: dict[str, str]) -> DataFrame:
    """Fill NULLs in ``numeric_cols`` with the group median and text columns with constants."""
    meds = column_medians(df, by, numeric_cols, "_medians")
    joined = df.join(meds, list(by), "left")
    filled = {c: F.coalesce(F.col(c), F.col("_medians")[c]) for c in numeric_cols}
    filled.update({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fill_text.items()})
    return joined.withColumns(filled).select(*df.columns)


def placeholder_to_null(df: DataFrame, token: str = "?") -> DataFrame:
    """Text cells equal to ``token`` become NULL; other types are untouched."""
    return df.withColumns(
        {f.name: F.when(F.col(f.name) != token, F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, StringType)}
    )


def impute_audit(df: DataFrame, text_fill: str = "Unknown") -> tuple[DataFrame, DataFrame]:
    """Clean placeholders, impute (text: constant, double: whole-table median) and audit NULL counts.

    Returns (imputed table, audit with one row per column: dtype, missing_before, missing_after). Both
    counts are taken from the rows, so the audit shows it if an imputation leaves gaps.
    """
    cleaned = placeholder_to_null(df)
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    imputed = median_impute(cleaned.withColumn("_g", F.lit(0)), doubles, ["_g"], dict.fromkeys(texts, text_fill)).drop("_g")
    nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    before, after = (t.agg(*nulls).select(F.struct("*").alias(name)) for t, name in ((cleaned, "before"), (imputed, "after")))
    rows = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString().lower()).alias("dtype"),
                 F.col("before")[f.name].alias("missing_before"), F.col("after")[f.name].alias("missing_after"))
        for f in df.schema.fields
    ]
    return imputed, before.join(after).select(F.inline(F.array(*rows)))
