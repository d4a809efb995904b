"""Quantile regression of y on one regressor, for many groups and quantiles at once, to the exact optimum.

The check loss sum w e (tau - [e < 0]) is convex and piecewise linear in (intercept, slope), so a
least-loss line passes through two of the points. ``best_line`` walks from such line to line,
always along the edge of steepest descent, until no edge leads down.

A group with few distinct points is solved in one task. In a larger one only the points near the
current line are handed to a task; those further away keep their side of the line and enter the
loss through sums (Portnoy and Koenker, 1997). If they are still on that side of the solution, it is
the optimum of the whole group: the loss with fixed sides is nowhere above the true one, and equal to it there.
Otherwise the search goes on around the new line with more points near it.

The p-value of the slope uses the iid sandwich tau (1 - tau) / f(0)^2 (X'X)^-1, with f(0) an
Epanechnikov kernel estimate of the residual density at zero and the Hall-Sheather bandwidth.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.distributions import normal_quantile_udf, normal_two_sided_udf
from ..sources.tables import materialize

# Distinct points of a group that one task handles.
TASK_POINTS = 100_000
ON_LINE = 1e-12


def _turn(x, y, w, tau, pull, i):
    """Slope of the least-loss line through point i, or None if the loss falls without end."""
    dx = x - x[i]
    other = dx != 0
    dx, at = dx[other], (y[other] - y[i]) / dx[other]
    order = np.argsort(at)
    weight = w[other] * np.abs(dx)
    # The derivative by the slope rises by each point's weight where the line passes that point.
    start = pull[1] - pull[0] * x[i] - np.sum(weight * np.where(dx > 0, tau, 1 - tau))
    crossed = np.searchsorted(start + np.cumsum(weight[order]), 0.0)
    return None if start > 0 or crossed == len(order) else at[order[crossed]]


def _steepest(x, w, e, on, tau, pull):
    """The point on the line about which turning it lowers the loss fastest, or None at the optimum."""
    off = ~on
    force = w[off] * (tau - (e[off] < 0))
    total, moment = force.sum() - pull[0], force @ x[off] - pull[1]
    points = np.flatnonzero(on)
    points = points[np.argsort(x[points])]
    px, pw = x[points], w[points]
    left_w, left_m = np.cumsum(pw), np.cumsum(pw * px)
    left = left_w * px - left_m
    right = (left_m[-1] - left_m) - (left_w[-1] - left_w) * px
    steeper = -(moment - total * px) + tau * left + (1 - tau) * right
    flatter = (moment - total * px) + (1 - tau) * left + tau * right
    change = np.minimum(steeper, flatter)
    best = int(np.argmin(change))
    scale = np.abs(moment) + np.abs(total * px[best]) + left[best] + right[best]
    return points[best] if change[best] < -ON_LINE * scale else None


def best_line(x: np.ndarray, y: np.ndarray, w: np.ndarray, tau: float, pull=(0.0, 0.0)) -> tuple[float, float] | None:
    """Intercept and slope of least loss over weighted points with at least two different x.

    ``pull`` is the gradient (by intercept, by slope) of further terms that are linear in the line.
    None if these leave the loss without a minimum.
    """
    centre = np.average(x, weights=w)
    x, pull = x - centre, (pull[0], pull[1] - pull[0] * centre)
    slope = np.sum(w * x * y) / np.sum(w * x * x)
    i = int(np.argmin(np.abs(y - np.average(y, weights=w) - slope * x)))
    best, line = math.inf, None
    while i is not None:
        slope = _turn(x, y, w, tau, pull, i)
        if slope is None:
            return None
        intercept = y[i] - slope * x[i]
        e = y - intercept - slope * x
        loss = np.sum(w * e * (tau - (e < 0))) + pull[0] * intercept + pull[1] * slope
        if not loss < best:
            break  # what is left to gain is below rounding
        best, line = loss, (intercept - slope * centre, slope)
        on = np.abs(e) <= ON_LINE * (np.abs(y) + abs(intercept) + np.abs(slope * x))
        on[i] = True
        i = _steepest(x, w, e, on, tau, pull)
    return line


def _solve(near: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The line of each key from its points (_x, _y, _w) and the pull of those further away."""
    schema = StructType([near.schema[k] for k in keys]).add("a", "double").add("b", "double")

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        line = None
        if pdf["_x"].nunique() > 1:
            line = best_line(pdf["_x"].to_numpy(), pdf["_y"].to_numpy(), pdf["_w"].to_numpy(float), first["tau"], (first["_pa"], first["_pb"]))
        return pd.DataFrame([[first[k] for k in keys] + list(line or (None, None))], columns=schema.names)

    return near.groupBy(*keys).applyInPandas(solve, schema)


def _large_groups(points: DataFrame, by: Sequence[str], taus, most: int) -> DataFrame:
    """Lines of groups with too many points for a task."""
    keys = [*by, "tau"]
    tau = F.explode(F.array(*taus)).alias("tau")
    sizes = points.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    # The first lines come from about ``most`` points of each group; they only set where to look first.
    chance = F.pmod(F.xxhash64("_x", "_y"), F.lit(1 << 30)) / float(1 << 30)
    some = points.join(sizes, list(by)).where(chance * F.col("_n") < most).select(*by, tau, "_x", "_y", "_w", F.lit(0.0).alias("_pa"), F.lit(0.0).alias("_pb"))
    lines = materialize(_solve(some, keys), "quantile-lines")
    solved = None
    while lines.take(1):
        e = F.col("_y") - F.col("a") - F.col("b") * F.col("_x")
        placed = points.join(lines, list(by)).withColumn("_e", e)
        # The distance within which ``most`` to twice as many points lie, read off halving shares of them.
        halved = F.floor(F.log2(F.greatest(F.lit(1.0), F.count(F.lit(1)) / most))).cast("int")
        shares = F.percentile_approx(F.abs("_e"), [0.5 ** i for i in range(31)], 1_000_000)
        reach = placed.groupBy(*keys).agg(F.get(shares, halved).alias("_reach"))
        placed = materialize(placed.join(reach, keys), "quantile-residuals")
        far = F.abs("_e") > F.col("_reach")
        side = F.when(F.col("_e") > 0, -F.col("tau")).otherwise(1 - F.col("tau")) * F.col("_w")
        pull = placed.groupBy(*keys).agg(*[F.coalesce(F.sum(F.when(far, v)), F.lit(0.0)).alias(n) for v, n in ((side, "_pa"), (side * F.col("_x"), "_pb"))])
        found = materialize(_solve(placed.where(~far).join(pull, keys), keys), "quantile-lines")
        again = placed.drop("a", "b").join(found, keys)
        crossed = F.col("a").isNull() | (far & (e * F.signum("_e") < 0))
        judged = materialize(again.groupBy(*keys, "a", "b").agg(F.max(crossed).alias("_open")), "quantile-lines")
        done = judged.where(~F.col("_open")).select(*keys, "a", "b")
        solved = done if solved is None else solved.unionByName(done)
        last = lines.withColumnsRenamed({"a": "_a", "b": "_b"})
        lines = judged.where("_open").join(last, keys).select(*keys, F.coalesce("a", "_a").alias("a"), F.coalesce("b", "_b").alias("b"))
        most *= 2
    return solved


def quantile_regression(rows: DataFrame, y: str, x: str, by: Sequence[str], taus: Sequence[float],
                        task_points: int = TASK_POINTS) -> DataFrame:
    """Per group and tau: intercept, slope and a two-sided p-value for the slope.

    Rows without x or y are left out, and groups with fewer than two different x.
    """
    keys = [*by, "tau"]
    taus = [F.lit(float(t)) for t in taus]
    # Equal points count as one with a weight, so a value that fills a group stays one point.
    points = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(
        *by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).agg(F.count(F.lit(1)).alias("_w"))
    points = materialize(points, "quantile-points")
    groups = points.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), (F.min("_x") < F.max("_x")).alias("_sloped")).where("_sloped")
    small = points.join(groups.where(F.col("_n") <= task_points).select(*by), list(by), "left_semi")
    small = small.select("*", F.explode(F.array(*taus)).alias("tau"), F.lit(0.0).alias("_pa"), F.lit(0.0).alias("_pb"))
    lines = _solve(small, keys)
    large = groups.where(F.col("_n") > task_points).select(*by)
    if large.take(1):
        lines = lines.unionByName(_large_groups(points.join(large, list(by), "left_semi"), by, taus, task_points))
    lines = materialize(lines, "quantile-lines")
    return _with_pvalue(points, lines, by).select(*keys, F.col("a").alias("intercept"), F.col("b").alias("slope"), "pvalue")


def _with_pvalue(points: DataFrame, lines: DataFrame, by: Sequence[str]) -> DataFrame:
    keys = [*by, "tau"]
    x, w = F.col("_x"), F.col("_w")
    j = points.join(lines, list(by)).withColumn("_e", F.col("_y") - F.col("a") - F.col("b") * x)
    mom = j.groupBy(*keys).agg(
        F.sum(w).alias("n"), F.sum(w * x).alias("sx"), F.sum(w * x * x).alias("sxx"),
        F.sum(w * F.col("_e")).alias("_se"), F.sum(w * F.col("_e") * F.col("_e")).alias("_see"),
    )
    spread = (F.col("_see") - F.col("_se") * F.col("_se") / F.col("n")) / (F.col("n") - 1)
    mom = mom.withColumn("sd", F.when((F.col("n") > 1) & (spread > 0), F.sqrt(spread)))
    # Hall-Sheather bandwidth on the probability scale, mapped to residual units.
    z = NormalDist().inv_cdf(0.975)
    tau = F.col("tau")
    qt = normal_quantile_udf(tau)
    phi = F.exp(-0.5 * qt * qt) / math.sqrt(2 * math.pi)
    h = F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3)) * (z ** (2.0 / 3)) * F.pow(1.5 * phi * phi / (2 * qt * qt + 1), F.lit(1.0 / 3))
    h = F.least(h, F.least(tau, 1 - tau) * 0.999)
    mom = mom.withColumn("_h", h)
    # Points on one exact line have no residual density, hence no p-value.
    mom = mom.withColumn("_hr", F.col("sd") * (normal_quantile_udf(tau + F.col("_h")) - normal_quantile_udf(tau - F.col("_h"))))
    u = F.col("_e") / F.col("_hr")
    dens = j.join(mom.select(*keys, "_hr"), keys).groupBy(*keys).agg(
        F.sum(w * F.when(F.abs(u) <= 1, 0.75 * (1 - u * u)).otherwise(0.0)).alias("_k")
    )
    out = lines.join(mom, keys).join(dens, keys)
    f0 = F.col("_k") / (F.col("n") * F.col("_hr"))
    det = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    var_b = F.col("tau") * (1 - F.col("tau")) / (f0 * f0) * F.col("n") / det
    se = F.when((f0 > 0) & (det > 0), F.sqrt(var_b))
    return out.withColumn("pvalue", F.when(se > 0, normal_two_sided_udf(F.col("b") / se)))
