"""Grouped least squares on Spark.

A fit is two steps: one aggregation computes mergeable moments per cell (group, or group and
factor level), then a small solve per group runs in a pandas function over the cell table, which
has one row per cell, never per input row. Results are *model tables* with one row per group:

    by..., n, rank, p, full_rank, terms, coef, a_unscaled, rss, tss, zbar, cinv, cond, ybar

Row-level steps (fitted values, HC3 leverages, cross-validation scores) join the model table
back to the rows on the group key and evaluate the design as column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.distributions import (
    f_upper_udf,
    normal_two_sided_udf,
    t_quantile_975_udf,
    t_two_sided_udf,
)
from ..sources.tables import materialize
from .common import with_group_key
from .linalg import Cell, Design, combine, solve, unpack_comoments, uncentred_vif

Z_975 = 1.959964

MODEL_FIELDS = [
    T.StructField("n", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("p", T.IntegerType()),
    T.StructField("full_rank", T.BooleanType()),
    T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("a_unscaled", T.ArrayType(T.DoubleType())),
    T.StructField("rss", T.DoubleType()),
    T.StructField("tss", T.DoubleType()),
    T.StructField("zbar", T.ArrayType(T.DoubleType())),
    T.StructField("cinv", T.ArrayType(T.DoubleType())),
    T.StructField("cond", T.DoubleType()),
    T.StructField("ybar", T.DoubleType()),
]


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def cell_moments(df: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Per cell: n, the means of ``cols`` and their population co-moments (upper triangle).

    ``avg`` and ``covar_pop`` are numerically stable streaming aggregates that merge partial
    results, so this is one shuffle of per-task partial states, whatever the cell sizes.
    """
    x = [F.col(c).cast("double") for c in cols]
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(v).alias(f"_m{i}") for i, v in enumerate(x)]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"_c{i}_{j}") for i in range(len(x)) for j in range(i, len(x))]
    agg = df.groupBy(*keys).agg(*aggs)
    return agg.select(
        *keys,
        F.col("_n").cast("double").alias("n"),
        F.array(*[F.col(f"_m{i}") for i in range(len(x))]).alias("mean"),
        F.array(*[F.col(f"_c{i}_{j}") for i in range(len(x)) for j in range(i, len(x))]).alias("com"),
    )


def _cells_from(cells, q: int) -> list[Cell]:
    out = []
    for c in cells:
        n = float(c["n"])
        out.append(Cell(c["level"], n, np.asarray(c["mean"], dtype=float), n * unpack_comoments(c["com"], q)))
    return out


def _fit_record(fit) -> dict:
    return {
        "n": fit.n, "rank": fit.rank, "p": len(fit.terms), "full_rank": bool(fit.full_rank), "terms": fit.terms,
        "coef": [float(v) for v in fit.coef], "a_unscaled": [float(v) for v in fit.a_unscaled.ravel()],
        "rss": fit.rss, "tss": fit.tss, "zbar": [float(v) for v in fit.zbar], "cinv": [float(v) for v in fit.cinv.ravel()],
        "cond": fit.cond, "ybar": fit.ybar,
    }


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def packed_cells(df: DataFrame, cols: Sequence[str], keys: Sequence[str], level: str | None, min_n: int = 1) -> DataFrame:
    """One row per group holding its cells (one per level of ``level``) and the group's row count.

    Groups with fewer than ``min_n`` rows are dropped before any solve.
    """
    cells = cell_moments(df, cols, [*keys, *([level] if level else [])])
    lv = F.col(level).cast("string") if level else F.lit(None).cast("string")
    cell = F.struct(lv.alias("level"), F.col("n"), F.col("mean"), F.col("com"))
    if level:
        packed = cells.groupBy(*keys).agg(F.collect_list(cell).alias("cells"), F.sum("n").alias("_total"))
    else:
        packed = cells.select(*keys, F.array(cell).alias("cells"), F.col("n").alias("_total"))
    return packed.where(F.col("_total") >= min_n)


def _level_parser(df: DataFrame, level: str | None):
    if level is None:
        return lambda v: v
    dt = df.schema[level].dataType
    if isinstance(dt, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return int
    return lambda v: v


def fit_ols(df: DataFrame, y: str, terms: Sequence[str], by: Sequence[str], factor: str | None = None,
            interactions: Sequence[str] = (), term_names: dict[str, str] | None = None, min_n: int = 1) -> DataFrame:
    """Fit y on an intercept, ``terms``, dummies of ``factor`` (levels other than the group's
    smallest) and ``interactions`` x dummies, per group, on the complete rows. Returns the model
    table. An empty ``by`` fits one pooled model. Groups with fewer than ``min_n`` rows are skipped."""
    df, keys = with_group_key(df, by)
    cols = list(dict.fromkeys([*terms, *interactions, y]))
    need = cols + ([factor] if factor else [])
    rows = complete_rows(df, need)
    design = Design(cols, y, list(terms), factor, list(interactions), dict(term_names or {}))
    packed = packed_cells(rows, cols, keys, factor, min_n)
    schema = T.StructType(_key_fields(df, keys) + MODEL_FIELDS)
    names = [f.name for f in schema.fields]
    q = len(cols)
    parse = _level_parser(df, factor)

    def solve_batches(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                cells = _cells_from(rec["cells"], q)
                for c in cells:
                    c.level = parse(c.level) if c.level is not None else None
                fit = solve(design, cells)
                row = {k: rec[k] for k in keys}
                row.update(_fit_record(fit))
                out.append(row)
            if out:
                yield pd.DataFrame(out, columns=names)

    model = materialize(packed.mapInPandas(solve_batches, schema), "ols")
    return model if by else model.drop(keys[0])


def fit_ols_folds(df: DataFrame, y: str, terms: Sequence[str], by: Sequence[str], fold: str) -> DataFrame:
    """For each group and fold, the OLS fit on the group's other folds (numeric terms only).

    Moments are computed once per (group, fold); each training set is the merge of the other
    folds' moments, so k fits cost one pass over the rows.
    """
    cols = list(dict.fromkeys([*terms, y]))
    rows = complete_rows(df, cols)
    design = Design(cols, y, list(terms))
    packed = packed_cells(rows, cols, by, fold)
    schema = T.StructType(_key_fields(df, [*by, fold]) + MODEL_FIELDS)
    names = [f.name for f in schema.fields]
    q = len(cols)

    def solve_batches(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                cells = _cells_from(rec["cells"], q)
                for c in cells:
                    others = [o for o in cells if o is not c]
                    if not others:
                        continue
                    fit = solve(design, [combine(others)])
                    row = {k: rec[k] for k in by}
                    row[fold] = int(c.level)
                    row.update(_fit_record(fit))
                    out.append(row)
            if out:
                yield pd.DataFrame(out, columns=names)

    return materialize(packed.mapInPandas(solve_batches, schema), "ols-folds")


def fitted(model_cols_prefix: str, terms: Sequence[str]) -> Column:
    """Fitted value of a numeric-terms model joined to the row: coef[0] + sum coef[j] * term_j."""
    coef = F.col(f"{model_cols_prefix}coef")
    expr = coef[0]
    for j, t in enumerate(terms):
        expr = expr + coef[j + 1] * F.col(t)
    return expr


def predict(rows: DataFrame, model: DataFrame, by: Sequence[str], terms: Sequence[str], name: str = "fitted") -> DataFrame:
    """Join each row to its group's model and add the fitted value (numeric-terms models)."""
    m = model.select(*by, F.col("coef").alias("_coef"))
    return rows.join(m, list(by)).withColumn(name, fitted("_", terms)).drop("_coef")


def coefficient_table(model: DataFrame, by: Sequence[str], dist: str = "t", cov: str = "classic") -> DataFrame:
    """One row per group and term: coef, std_err, statistic, two-sided p and 95% interval.

    ``cov='classic'`` uses a_unscaled * RSS / (n - rank) (NULL when n <= rank); ``cov='robust'``
    uses the ``robust_cov`` array. ``dist`` 't' gives Student p-values and t intervals with
    n - rank df; 'z' gives normal ones.
    """
    base = model.select(*by, "n", "rank", "p", "rss", "a_unscaled", *(["robust_cov"] if cov == "robust" else []),
                        F.posexplode(F.arrays_zip("terms", "coef")).alias("j", "tc"))
    dof = (F.col("n") - F.col("rank")).cast("double")
    diag = F.element_at(F.col("robust_cov") if cov == "robust" else F.col("a_unscaled"), F.col("j") * (F.col("p") + 1) + 1)
    var = diag if cov == "robust" else F.when(dof > 0, diag * F.col("rss") / dof)
    se = F.when(var >= 0, F.sqrt(var))
    out = base.select(*by, F.col("tc.terms").alias("term"), F.col("tc.coef").alias("coef"), se.alias("std_err"), dof.alias("_df"))
    stat = F.when(F.col("std_err") > 0, F.col("coef") / F.col("std_err"))
    out = out.withColumn("_stat", stat)
    if dist == "t":
        crit = t_quantile_975_udf(F.col("_df"))
        return out.select(
            *by, "term", "coef", "std_err", F.col("_stat").alias("t_stat"),
            F.when(F.col("_stat").isNotNull() & (F.col("_df") > 0), t_two_sided_udf(F.col("_stat"), F.col("_df"))).alias("p_value"),
            F.when(F.col("std_err").isNotNull(), F.col("coef") - crit * F.col("std_err")).alias("ci_lower"),
            F.when(F.col("std_err").isNotNull(), F.col("coef") + crit * F.col("std_err")).alias("ci_upper"),
        )
    return out.select(
        *by, "term", "coef", "std_err", F.col("_stat").alias("z_stat"),
        F.when(F.col("_stat").isNotNull(), normal_two_sided_udf(F.col("_stat"))).alias("p_value"),
        (F.col("coef") - Z_975 * F.col("std_err")).alias("ci_lower"),
        (F.col("coef") + Z_975 * F.col("std_err")).alias("ci_upper"),
    )


def fit_metrics(model: DataFrame, by: Sequence[str]) -> DataFrame:
    """n, R2, adjusted R2, F and its p, log-likelihood, AIC and BIC per fitted group."""
    n = F.col("n").cast("double")
    r = F.col("rank").cast("double")
    r2 = F.when(F.col("tss") > 0, 1.0 - F.col("rss") / F.col("tss"))
    adj = F.when(n - r > 0, 1.0 - (1.0 - r2) * (n - 1.0) / (n - r))
    f = F.when((r > 1) & (n - r > 0) & (r2 < 1), (r2 / (r - 1.0)) / ((1.0 - r2) / (n - r)))
    ll = F.when(F.col("rss") > 0, -n / 2.0 * (F.log(2.0 * np.pi * F.col("rss") / n) + 1.0))
    out = model.select(*by, "n", "rank", "rss", r2.alias("r2"), adj.alias("adj_r2"), f.alias("f_stat"), ll.alias("log_likelihood"))
    return out.select(
        *by, "n", "rank", "rss", "r2", "adj_r2", "f_stat",
        F.when(F.col("f_stat").isNotNull(), f_upper_udf(F.col("f_stat"), (F.col("rank") - 1).cast("double"), (F.col("n") - F.col("rank")).cast("double"))).alias("f_pvalue"),
        "log_likelihood",
        (-2.0 * F.col("log_likelihood") + 2.0 * F.col("rank")).alias("aic"),
        (-2.0 * F.col("log_likelihood") + F.col("rank") * F.log(F.col("n").cast("double"))).alias("bic"),
    )


def with_hc3(rows: DataFrame, model: DataFrame, y: str, terms: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Add ``robust_cov``, the HC3 covariance (MacKinnon and White), to a numeric-terms model table.

    Leverages h = 1/n + d'Cinv d (d the centred design row) and residuals are column expressions;
    one aggregation sums the weighted outer products w d d' with w = e^2 / (1 - h)^2. It is NULL when
    some leverage is 1.
    """
    p = len(terms)
    m = model.select(*by, F.col("coef").alias("_coef"), F.col("zbar").alias("_zbar"), F.col("cinv").alias("_cinv"), F.col("n").alias("_nm"))
    j = complete_rows(rows, [*terms, y]).join(m, list(by))
    d = [F.col(t) - F.col("_zbar")[i] for i, t in enumerate(terms)]
    j = j.select(*by, F.col(y).alias("_y"), "_coef", "_cinv", "_nm", *[v.alias(f"_d{i}") for i, v in enumerate(d)], *[F.col(t) for t in terms])
    quad = F.lit(0.0)
    for a in range(p):
        for b in range(p):
            quad = quad + F.col(f"_d{a}") * F.col(f"_d{b}") * F.col("_cinv")[a * p + b]
    h = F.lit(1.0) / F.col("_nm") + quad
    e = F.col("_y") - fitted("_", terms)
    j = j.withColumn("_h", h).withColumn("_e", e)
    # NULL for a leverage of exactly 1, whose group gets no covariance.
    w = F.try_divide(F.col("_e") * F.col("_e"), (1.0 - F.col("_h")) * (1.0 - F.col("_h")))
    z = [F.lit(1.0)] + [F.col(f"_d{i}") for i in range(p)]
    aggs = [F.max("_h").alias("_hmax")]
    aggs += [F.sum(w * z[a] * z[b]).alias(f"_w{a}_{b}") for a in range(p + 1) for b in range(a, p + 1)]
    meat = j.groupBy(*by).agg(*aggs).select(
        *by, "_hmax", F.array(*[F.col(f"_w{a}_{b}") for a in range(p + 1) for b in range(a, p + 1)]).alias("_meat")
    )
    joined = model.join(meat, list(by), "left")
    schema = T.StructType(joined.schema.fields + [T.StructField("robust_cov", T.ArrayType(T.DoubleType()))])

    def finish(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                cov = None
                if rec["_meat"] is not None and rec["_hmax"] is not None and rec["_hmax"] < 1.0 - 1e-10 and rec["full_rank"]:
                    k = p + 1
                    Mw = unpack_comoments(rec["_meat"], k)
                    cinv = np.asarray(rec["cinv"], dtype=float).reshape(p, p)
                    Ac = np.zeros((k, k))
                    Ac[0, 0] = 1.0 / rec["n"]
                    Ac[1:, 1:] = cinv
                    cov_c = Ac @ Mw @ Ac
                    Tm = np.eye(k)
                    Tm[0, 1:] = -np.asarray(rec["zbar"], dtype=float)
                    cov = [float(v) for v in (Tm @ cov_c @ Tm.T).ravel()]
                rec["robust_cov"] = cov
                out.append(rec)
            if out:
                yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return materialize(joined.mapInPandas(finish, schema).drop("_hmax", "_meat"), "ols-hc3")


def fold_scores(rows: DataFrame, fold_models: DataFrame, y: str, terms: Sequence[str], by: Sequence[str], fold: str) -> DataFrame:
    """Score each fold's rows with the model trained on the other folds: rmse, mae, r2, n_test."""
    m = fold_models.select(*by, fold, F.col("coef").alias("_coef"))
    j = complete_rows(rows, [*terms, y]).join(m, [*by, fold])
    e = F.col(y) - fitted("_", terms)
    agg = j.withColumn("_e", e).groupBy(*by, fold).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.col("_e") * F.col("_e")).alias("_mse"),
        F.avg(F.abs("_e")).alias("mae"),
        F.sum(F.col("_e") * F.col("_e")).alias("_sse"),
        F.var_pop(y).alias("_vy"),
    )
    return agg.select(
        *by, fold, F.sqrt("_mse").alias("rmse"), "mae",
        F.when(F.col("_vy") > 0, 1.0 - F.col("_sse") / (F.col("_vy") * F.col("n_test"))).alias("r2"),
        "n_test",
    )


def vif_table(rows: DataFrame, features: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Uncentred variance inflation factor of each feature per group (no intercept)."""
    rows = complete_rows(rows, features)
    cells = cell_moments(rows, features, by)
    schema = T.StructType(_key_fields(rows, by) + [T.StructField("feature", T.StringType()), T.StructField("vif", T.DoubleType())])
    k = len(features)

    def per_group(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                n = float(rec["n"])
                v = uncentred_vif(np.asarray(rec["mean"], dtype=float), n * unpack_comoments(rec["com"], k), n)
                for i, f in enumerate(features):
                    out.append({**{b: rec[b] for b in by}, "feature": f, "vif": None if v is None else float(v[i])})
            if out:
                yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return cells.mapInPandas(per_group, schema)
